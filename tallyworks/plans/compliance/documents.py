"""Extract documents from the event log and select those that determine each client's compliance."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    exists,
    explode,
    lit,
    lower,
    to_date,
    when,
)

from tallyworks.functions.text import normalize_name, isin_normalized, format_last_first
from tallyworks.operators.cleaning import canonicalize_keys, fill_sentinels
from tallyworks.operators.joins import detect_skewed_values, resolve_role_names
from tallyworks.operators.periods import with_expiry
from tallyworks.operators.records import latest_per_key, preferred_latest
from tallyworks.plans.compliance.policy import (
    STANDARD_POLICY,
    DocumentRule,
    StatusScheme,
    Policy,
)

# Document fields available to reports, and the subset that references a person.
DOCUMENT_FIELDS = ("plan_date", "expiry", "approved_by", "approved_date", "staff")
_ROLES = ("approved_by", "staff")


def person_names(people: DataFrame) -> DataFrame:
    """Return ``people_id`` and ``name`` for everyone with a non-null last name."""
    return people.dropna(subset="last_name").select(
        "people_id", format_last_first("last_name", "first_name").alias("name")
    )


def _staff_bridge(staff: DataFrame | None) -> DataFrame | None:
    return None if staff is None else staff.select("staff_id", "people_id").distinct()


def extract_documents(events: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Filter events to documents and add ``canonical_type`` and the document fields. Person ids are not resolved."""
    documents = events.filter(
        ~col("event_definition_id").startswith(policy.note_prefix)
    ).withColumns(
        {
            "canonical_type": col("event_definition_id"),
            "plan_date": to_date("actual_date"),
            "approved_date": to_date("approved_date"),
            "staff": col("staff_id"),
        }
    )
    return with_expiry(
        canonicalize_keys(documents, "canonical_type", policy.aliases),
        "plan_date",
        "expiration_date",
    )


def document_register(
    events: DataFrame,
    people: DataFrame,
    policy: Policy = STANDARD_POLICY,
    staff: DataFrame | None = None,
) -> DataFrame:
    """Return every document with its canonical type, dates, and author and approver names.

    If events reference people by staff id, pass ``staff`` to map each ``staff_id`` to its ``people_id``.
    """
    documents = extract_documents(events, policy).select(
        "event_log_id",
        "people_id",
        "canonical_type",
        "event_name",
        "program_name",
        *DOCUMENT_FIELDS,
    )
    skewed_keys = detect_skewed_values(documents, _ROLES)
    with_names = resolve_role_names(
        documents,
        person_names(people),
        _ROLES,
        _staff_bridge(staff),
        skewed_keys,
        salt_by=["event_log_id"],
    )
    return fill_sentinels(with_names, [*_ROLES, "approved_date"])


def _matches_rule(rule: DocumentRule, policy: Policy) -> Column:
    """Return a predicate that is true for documents of the rule's kind."""
    event_type = col("event_definition_id")
    is_match = event_type.isin(*rule.types)
    if form := rule.generic_form:
        matches_topic = exists(
            "other_descriptions",
            lambda text: lower(text).startswith(form.topic.lower()),
        )
        is_match |= (event_type == form.type) & matches_topic
    if rule.monitored_makers_only:
        is_match &= col("program_name").isNull() | isin_normalized(
            "program_name", policy.programs
        )
    return is_match


def _candidate_documents(
    events: DataFrame, rules: Sequence[DocumentRule], policy: Policy
) -> DataFrame:
    """Return the documents matching ``rules``, exploded to one row per candidate ``slot``."""
    event_types = [name for rule in rules for name in rule.all_types]
    relevant_events = events.filter(
        col("event_definition_id").isin(event_types) & col("people_id").isNotNull()
    )
    slots = coalesce(
        *[when(_matches_rule(rule, policy), lit(list(rule.slots))) for rule in rules]
    )
    return extract_documents(relevant_events, policy).withColumn("slot", explode(slots))


def _select_latest_documents(
    events: DataFrame,
    rules: Sequence[DocumentRule],
    policy: Policy,
    fields: Sequence[str],
) -> DataFrame:
    generic_types = [rule.generic_form.type for rule in rules if rule.generic_form]
    order_by = ["actual_date", "event_log_id"]
    candidates = _candidate_documents(events, rules, policy).select(
        "people_id",
        "slot",
        *order_by,
        *fields,
        normalize_name("program_name").alias("made_by"),
        (~col("event_definition_id").isin(generic_types)).alias("needs_approval"),
    )
    return latest_per_key(candidates, ["people_id", "slot"], order_by).drop(*order_by)


def _description_matches(keywords: Sequence[str]) -> Column:
    def contains_keyword(text: Column) -> Column:
        return reduce(
            or_,
            [lower(text).contains(keyword.lower()) for keyword in keywords],
            lit(False),
        )

    return exists("other_descriptions", contains_keyword)


def _select_latest_with_ties(
    events: DataFrame,
    rules: Sequence[DocumentRule],
    policy: Policy,
    fields: Sequence[str],
) -> DataFrame:
    slot = col("slot")
    review_slots = [
        rule.slots for rule in rules if rule.ladder is StatusScheme.REVIEW_CYCLE
    ]
    is_annual = slot.isin(
        [annual for annual, _ in review_slots]
    ) & _description_matches(policy.annual_words)
    is_semi = slot.isin([semi for _, semi in review_slots]) & _description_matches(
        policy.semi_annual_words
    )

    def null_if_unreported(field: str) -> Column:
        """Null out a field for slots that do not report it, so ties differing only in that field are deduplicated."""
        reporting_slots = [
            slot_name for rule in rules for slot_name in rule.slots_showing(field)
        ]
        return when(slot.isin(reporting_slots), col(field)).alias(field)

    keys = ["people_id", "slot", "canonical_type"]
    order_by = ["actual_date"] if policy.keep_ties else ["actual_date", "event_log_id"]
    candidates = _candidate_documents(events, rules, policy).select(
        *keys,
        (is_annual | is_semi).alias("fits"),
        *order_by,
        *map(null_if_unreported, fields),
    )
    return preferred_latest(candidates, keys, col("fits"), order_by).select(
        "people_id", "slot", *fields
    )


def select_documents(
    events: DataFrame,
    people: DataFrame | None,
    policy: Policy,
    fields: Sequence[str],
    staff: DataFrame | None = None,
) -> DataFrame:
    """Select the distinct documents that determine each client's status, as ``people_id``, ``slot`` and ``fields``.

    Graded kinds are selected in one pass over the event log, and all other kinds in a second. Names are resolved
    only for the selected documents; ``people`` is required only if a field references a person.
    """
    graded_rules = [rule for rule in policy.rules if rule.ladder is StatusScheme.GRADED]
    other_rules = [
        rule for rule in policy.rules if rule.ladder is not StatusScheme.GRADED
    ]
    dfs = (
        [_select_latest_documents(events, graded_rules, policy, fields)]
        if graded_rules
        else []
    )
    dfs += (
        [_select_latest_with_ties(events, other_rules, policy, fields)]
        if other_rules
        else []
    )
    selected = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )
    roles = [name for name in _ROLES if name in fields]
    with_names = (
        resolve_role_names(selected, person_names(people), roles, _staff_bridge(staff))
        if roles
        else selected
    )
    # A null date and the sentinel look identical in reports, so fill before deduplicating to avoid double counting.
    filled = fill_sentinels(
        with_names, [name for name in ("expiry", "approved_date") if name in fields]
    )
    return filled.distinct() if other_rules else filled
