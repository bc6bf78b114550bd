"""Document requirements per program. All compliance jobs take their rules from a :class:`Policy`."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from enum import Enum
from typing import Any


class StatusScheme(Enum):
    """How the status of a document kind is evaluated. See ``ladders`` for the possible statuses."""

    PRESENCE = "presence"
    EXPIRY = "expiry"
    GRADED = "graded"
    REVIEW_CYCLE = "review_cycle"


@dataclass(frozen=True)
class GenericForm:
    """A generic event type that counts as an unapproved document if any of its descriptions starts with ``topic``."""

    type: str
    topic: str


@dataclass(frozen=True)
class DocumentRule:
    """A required document kind and the event ``types`` that satisfy it.

    Graded kinds are evaluated on a client's single latest document. Other kinds are evaluated on all documents
    tied for latest within each type. The remaining fields apply to graded kinds:

    - ``required_of`` lists the programs that need the document; the others are exempt. Empty means all.
    - ``program_specific`` documents count only for the program that created them, and only until discharge.
    - ``monitored_makers_only`` ignores documents created by a program that the policy does not monitor.
    """

    kind: str
    ladder: StatusScheme
    types: Sequence[str]
    required_of: Sequence[str] = ()
    program_specific: bool = False
    monitored_makers_only: bool = False
    generic_form: GenericForm | None = None

    @property
    def all_types(self) -> tuple[str, ...]:
        """The rule's event types, including the generic form's type if there is one."""
        return (
            (*self.types, self.generic_form.type) if self.generic_form else self.types
        )

    @property
    def slots(self) -> tuple[str, ...]:
        """Column names for a client's selected documents: annual and semi-annual for review cycles, otherwise one."""
        suffixes = (
            ("annual", "semi")
            if self.ladder is StatusScheme.REVIEW_CYCLE
            else ("document",)
        )
        return tuple(f"{self.kind}_{suffix}" for suffix in suffixes)

    def slots_showing(self, field_name: str) -> tuple[str, ...]:
        """Return the slots for which reports include ``field_name``. Semi-annual reviews report only their date."""
        if field_name == "expiry" and self.ladder in (
            StatusScheme.PRESENCE,
            StatusScheme.REVIEW_CYCLE,
        ):
            return ()
        return self.slots if field_name == "plan_date" else self.slots[:1]


@dataclass(frozen=True)
class Policy:
    """The monitored ``programs`` and their document ``rules``.

    ``aliases`` maps event types to their canonical type. Types that start with ``note_prefix`` are not documents.
    ``annual_words`` and ``semi_annual_words`` are the keywords used to classify reviews by description.

    The matrix contains the Cartesian product of a client's tied documents. If a placeholder client has thousands
    of them, disable ``keep_ties`` to break ties by the highest event id, as graded kinds do.
    """

    programs: Sequence[str]
    rules: Sequence[DocumentRule]
    aliases: Mapping[str, str] = field(default_factory=dict)
    note_prefix: str = "note-"
    annual_words: Sequence[str] = ("initial", "annual")
    semi_annual_words: Sequence[str] = ("semi",)
    keep_ties: bool = True

    def __post_init__(self) -> None:
        kinds = [rule.kind for rule in self.rules]
        types = [name for rule in self.rules for name in rule.all_types]
        if not kinds or len(set(kinds)) < len(kinds) or len(set(types)) < len(types):
            raise ValueError(
                "A policy needs rules, and no two of them may share a kind or an event type"
            )

    @classmethod
    def from_settings(cls, settings: Mapping[str, Any]) -> "Policy":
        """Build a policy from parsed JSON with matching field names; ``ladder`` takes values like ``review_cycle``."""
        rules = []
        for rule in settings["rules"]:
            form = (
                GenericForm(**rule["generic_form"])
                if rule.get("generic_form")
                else None
            )
            rules.append(
                DocumentRule(
                    **{
                        **rule,
                        "ladder": StatusScheme(rule["ladder"]),
                        "generic_form": form,
                    }
                )
            )
        return cls(**{**settings, "rules": rules})

    def rule(self, kind: str) -> DocumentRule:
        """Return the rule for the given document kind."""
        for rule in self.rules:
            if rule.kind == kind:
                return rule
        raise ValueError(f"The policy has no rule of kind {kind!r}")

    def only(self, *kinds: str) -> "Policy":
        """Return a copy of the policy restricted to the given document kinds."""
        return replace(self, rules=tuple(self.rule(kind) for kind in kinds))

    def action_plans(self) -> "Policy":
        """Return a copy of the policy restricted to program-specific plans."""
        return self.only(*[rule.kind for rule in self.rules if rule.program_specific])


def _action_plan_rule(kind: str, *programs: str) -> DocumentRule:
    return DocumentRule(
        kind,
        StatusScheme.GRADED,
        (f"{kind}-1", f"{kind}-2"),
        programs,
        program_specific=True,
    )


STANDARD_POLICY = Policy(
    programs=(
        "Intensive",
        "Community",
        "Community-Self",
        "Home-Staffed",
        "Home-Visited",
        "Day",
        "Prevoc",
    ),
    rules=(
        DocumentRule("care", StatusScheme.EXPIRY, ("care-1", "care-2")),
        DocumentRule(
            "protect",
            StatusScheme.GRADED,
            ("protect-1", "protect-2"),
            ("Home-Staffed", "Home-Visited", "Prevoc"),
        ),
        DocumentRule(
            "money",
            StatusScheme.GRADED,
            ("money-1", "money-2", "money-3"),
            ("Intensive", "Home-Staffed", "Home-Visited", "Prevoc"),
            monitored_makers_only=True,
            generic_form=GenericForm("form-1", "money"),
        ),
        DocumentRule("life", StatusScheme.REVIEW_CYCLE, ("life-1", "life-2", "life-3")),
        _action_plan_rule("prevoc", "Prevoc"),
        _action_plan_rule("intensive", "Intensive"),
        _action_plan_rule("home", "Home-Staffed", "Home-Visited"),
        _action_plan_rule("community", "Community", "Community-Self"),
        _action_plan_rule("day", "Day"),
        DocumentRule("notice", StatusScheme.PRESENCE, ("notice-1",)),
        DocumentRule("packet", StatusScheme.PRESENCE, ("packet-1",)),
    ),
    aliases={"life-2": "life-1"},
)
