"""Pattern grammar for abusive clauses, composed from five weighted finite-state transducers.

A clause is read as a sequence of word classes followed by an end symbol, which is a set of tags. Each transducer
passes the words through and, on the end symbol, adds its own tag and multiplies in its weight. The weight of a clause
is therefore the product along its path. A clause with no tags is not abusive.
"""

from collections.abc import Callable, Hashable
from dataclasses import dataclass
from functools import reduce

# "speaker" is a first-person pronoun, "turn" is a contrastive conjunction such as "but", and "pause" is a comma.
WORD_CLASSES = tuple(
    "other insult slight violence intent target negator reporter speaker turn pause".split()
)
END: frozenset[str] = frozenset()
ALPHABET = (*WORD_CLASSES, END)

# Number of following words that a negator applies to: "not such a big idiot".
NEGATION_SCOPE = 4
# Maximum distance in words from a first-person subject to its verb: "I have already said".
SUBJECT_SCOPE = 3

# A slight is a word that is often, but not always, meant as an insult.
ABUSE_CLASSES = ("insult", "slight", "violence")

Symbol = str | frozenset[str]
Arc = tuple[Hashable, Symbol, float]


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer. ``arc`` maps (state, input symbol) to (next state, output, weight)."""

    start: Hashable
    arc: Callable[[Hashable, Symbol], Arc]

    def compose(self, other: "Transducer") -> "Transducer":
        """Return a transducer that feeds this one's output to ``other`` and multiplies their weights."""

        def arc(states: tuple, symbol: Symbol) -> Arc:
            self_state, intermediate, self_weight = self.arc(states[0], symbol)
            other_state, output, other_weight = other.arc(states[1], intermediate)
            return (self_state, other_state), output, self_weight * other_weight

        return Transducer((self.start, other.start), arc)


def _build_clause_transducer(
    start: Hashable, transition: Callable, finalize: Callable
) -> Transducer:
    """Build a transducer from ``transition`` (next state per word) and ``finalize`` (final tag and weight, or None)."""

    def arc(state: Hashable, symbol: Symbol) -> Arc:
        if isinstance(symbol, str):
            return transition(state, symbol), symbol, 1.0
        weighted_tag = finalize(state, symbol)
        return (
            (start, symbol | {weighted_tag[0]}, weighted_tag[1])
            if weighted_tag
            else (start, symbol, 1.0)
        )

    return Transducer(start, arc)


def insult() -> Transducer:
    """Count insults and slights, capped at two each. Slights only apply to clauses without an insult."""

    def transition(counts: tuple[int, int], word: str) -> tuple[int, int]:
        return min(2, counts[0] + (word == "insult")), min(
            2, counts[1] + (word == "slight")
        )

    def finalize(counts: tuple[int, int], _: frozenset) -> tuple[str, float] | None:
        insults = {1: ("insult", 1.2), 2: ("insults", 2.4)}
        slights = {1: ("slight", 0.6), 2: ("slights", 1.2)}
        return insults.get(counts[0]) or slights.get(counts[1])

    return _build_clause_transducer((0, 0), transition, finalize)


def threat() -> Transducer:
    """Tag violence after an intent word as a threat, as in "will hurt". Violence alone is weak evidence."""
    transitions = {
        ("calm", "intent"): "intent",
        ("calm", "violence"): "violence",
        ("intent", "violence"): "threat",
    }

    def finalize(state: str, tags: frozenset) -> tuple[str, float] | None:
        if tags:
            return ("threat", 2.0) if state == "threat" else None
        return {"violence": ("violence", 0.1), "threat": ("threat", 0.3)}.get(state)

    return _build_clause_transducer(
        "calm", lambda state, word: transitions.get((state, word), state), finalize
    )


def target() -> Transducer:
    """Upweight targeted abuse: an insult with a target anywhere in the clause, or violence with one as its object."""
    # The object either follows the verb, as in "hurt you", or comes between the intent word and the verb.
    transitions = {
        ("verb", "target"): "object",
        ("intent", "target"): "fronted",
        ("fronted", "violence"): "object",
    }

    def transition(state: tuple[bool, str], word: str) -> tuple[bool, str]:
        has_target, phase = state
        fallback = {"violence": "verb", "intent": "intent"}.get(word, "")
        return has_target or word == "target", (
            phase if phase == "object" else transitions.get((phase, word), fallback)
        )

    def finalize(state: tuple[bool, str], tags: frozenset) -> tuple[str, float] | None:
        has_target, phase = state
        return (
            ("aimed", 4.0)
            if phase == "object" or (has_target and tags - {"violence", "threat"})
            else None
        )

    return _build_clause_transducer((False, ""), transition, finalize)


def _build_discount_transducer(
    tag: str, weight: float, transition: Callable
) -> Transducer:
    """Discount a clause unless ``transition``, starting from state 0, returns None for any abusive word."""
    return _build_clause_transducer(
        0,
        lambda state, word: None if state is None else transition(state, word),
        lambda state, tags: (tag, weight) if tags and state is not None else None,
    )


def negation() -> Transducer:
    """Discount negated abuse, as in "you are not stupid". A new subject, contrast word or comma ends the scope."""

    def transition(state: int | str, word: str) -> int | str | None:
        """Return the number of words left in the negation scope, or "denied" right after a negated abusive word."""
        if word in ABUSE_CLASSES:
            return "denied" if state else None
        if word == "negator":
            return NEGATION_SCOPE
        if word in ("speaker", "turn", "pause"):
            # Negation carries across the commas of a list: "not stupid, pathetic or worthless".
            return int(state == "denied" and word == "pause")
        return 2 if state == "denied" else max(0, state - 1)

    return _build_discount_transducer("negated", 0.02, transition)


def reported_speech() -> Transducer:
    """Discount abuse that follows a reporting verb such as "said", unless the verb's subject is the speaker."""

    def transition(state: int | str, word: str) -> int | str | None:
        """Return the number of words left in the speaker's subject scope, or "quoting" inside reported speech."""
        if state == "quoting":
            return 0 if word == "turn" else state
        if word in ABUSE_CLASSES:
            return None
        if word == "reporter":
            return 0 if state else "quoting"
        return SUBJECT_SCOPE if word == "speaker" else max(0, state - 1)

    return _build_discount_transducer("reported", 0.05, transition)


@dataclass(frozen=True)
class Grammar:
    """A transducer compiled to lookup tables over the states reachable from state 0."""

    moves: list[list[int]]
    """Transition table: the next state, indexed by current state and position in ``ALPHABET``."""
    outcomes: list[int]
    """For each state, the index into ``patterns`` for a clause that ends there; 0 means no match."""
    patterns: list[str]
    weights: list[float]


def build_abuse_grammar() -> Grammar:
    """Compose the five transducers and compile the result to lookup tables."""
    composed = reduce(
        Transducer.compose,
        [insult(), threat(), target(), negation(), reported_speech()],
    )
    state_ids = {composed.start: 0}
    queue = [composed.start]
    transitions = []
    final_outputs = []
    for state in queue:
        arcs = [composed.arc(state, symbol) for symbol in ALPHABET]
        for next_state, _, _ in arcs:
            if next_state not in state_ids:
                state_ids[next_state] = len(state_ids)
                queue.append(next_state)
        transitions.append([state_ids[next_state] for next_state, _, _ in arcs])
        _, tags, weight = arcs[-1]
        final_outputs.append((" ".join(sorted(tags)), weight if tags else 0.0))
    distinct = sorted(set(final_outputs))
    return Grammar(
        transitions,
        [distinct.index(output) for output in final_outputs],
        *map(list, zip(*distinct))
    )
