"""Dynamic programming search for the minimum-cost edits that make conversation roles alternate.

Valid role initials match ``(s?(ua)+)?``, a four-state automaton. The search tracks the best edit path to each state.
Paths are persistent linked lists (:class:`Trail`), so they share common prefixes and extending one copies nothing.
Ties on cost go to the path whose edit script (its *audit*) comes first in ASCII order. Paths are compared at their
first difference, which is found in logarithmic time using rolling hashes and binary lifting.

Input rows are encoded as a *shape* string with one symbol per row: ``s``, ``u``, ``a`` or ``x`` for the role,
uppercased if the text is truncated, or ``-`` for a row that must be deleted.
"""

from collections.abc import Callable, Iterable, Sequence

DELETE, INSERT, KEEP, REROLE = b"DIKR"
EDIT_COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATION_COST = 1

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, CLOSED = range(5)

HASH_BASE, HASH_MODULUS = 1_000_003, (1 << 61) - 1


class Trail:
    """An immutable search path: a sequence of transition labels and their total cost."""

    __slots__ = ("letter", "cost", "length", "hash", "ancestors")

    def __init__(
        self, parent: "Trail | None" = None, letter: int = 0, step_cost: int = 0
    ):
        self.letter = letter
        self.cost = step_cost
        self.length = 0
        self.hash = 0
        self.ancestors = []
        if parent is not None:
            self.cost = parent.cost + step_cost
            self.length = parent.length + 1
            self.hash = (parent.hash * HASH_BASE + letter + 1) % HASH_MODULUS
            # Binary lifting table: ancestors[k] is the prefix that is 2**k steps shorter.
            self.ancestors.append(parent)
            for level in range(self.length.bit_length() - 1):
                self.ancestors.append(self.ancestors[level].ancestors[level])

    def prefix(self, length: int) -> "Trail":
        node = self
        while node.length > length:
            node = node.ancestors[(node.length - length).bit_length() - 1]
        return node

    def letters(self) -> bytes:
        node, reversed_letters = self, bytearray()
        while node.length:
            reversed_letters.append(node.letter)
            node = node.ancestors[0]
        return bytes(reversed_letters[::-1])

    def precedes(self, other: "Trail") -> bool:
        """Check whether this path sorts lexicographically before ``other``. Both must share the same root."""
        left = self.prefix(other.length)
        right = other.prefix(self.length)
        if left is right:
            return self.length < other.length
        left, right = _find_divergence(left, right, lambda node: node.hash)
        # Each prefix is created only once, so distinct nodes with equal hashes indicate a hash collision.
        if left.ancestors[0] is not right.ancestors[0]:
            left, right = _find_divergence(left, right, id)
        return left.letter < right.letter


def _find_divergence(
    one: Trail, other: Trail, name: Callable[[Trail], int]
) -> tuple[Trail, Trail]:
    """Return differing prefixes of two equal-length paths whose parents match under the key function ``name``."""
    for level in reversed(range(len(one.ancestors))):
        if level < len(one.ancestors) and name(one.ancestors[level]) != name(
            other.ancestors[level]
        ):
            one = one.ancestors[level]
            other = other.ancestors[level]
    return one, other


def _update_best_path(best: dict[int, Trail], state: int, path: Trail) -> None:
    current = best.get(state)
    if (
        current is None
        or path.cost < current.cost
        or (path.cost == current.cost and path.precedes(current))
    ):
        best[state] = path


def _relax_transition(
    best: dict[int, Trail], state: int, path: Trail, letter: int, step_cost: int
) -> None:
    if state not in best or path.cost + step_cost <= best[state].cost:
        _update_best_path(best, state, Trail(path, letter, step_cost))


def _expected_transition(state: int) -> tuple[str, int]:
    """Return the role expected in ``state`` and the resulting next state."""
    return (
        ("assistant", AFTER_ASSISTANT) if state == AFTER_USER else ("user", AFTER_USER)
    )


def _relax_insertions(best: dict[int, Trail]) -> None:
    # Allow inserting a user turn followed by an assistant turn; further insertions would only revisit a state.
    for state in (START, AFTER_SYSTEM, AFTER_ASSISTANT, AFTER_USER):
        if state in best:
            _relax_transition(
                best,
                _expected_transition(state)[1],
                best[state],
                INSERT,
                EDIT_COSTS[INSERT],
            )


def find_min_cost_paths(shape: str, entry: int = START) -> dict[int, Trail]:
    """Return the minimum-cost edit path through ``shape`` for each state reachable from ``entry``.

    The ``CLOSED`` path also ends the conversation validly, and is the only one that may insert after the last row.
    """
    best = {entry: Trail()}
    for symbol in shape:
        _relax_insertions(best)
        prev_best = best
        best = {}
        penalty = TRUNCATION_COST * symbol.isupper()
        for state, path in prev_best.items():
            if symbol != "-":
                role, next_state = _expected_transition(state)
                edit = KEEP if symbol.lower() == role[0] else REROLE
                _relax_transition(
                    best, next_state, path, edit, EDIT_COSTS[edit] + penalty
                )
            if symbol in "sS" and state == START:
                _relax_transition(
                    best, AFTER_SYSTEM, path, KEEP, EDIT_COSTS[KEEP] + penalty
                )
            _relax_transition(best, state, path, DELETE, EDIT_COSTS[DELETE])

    _relax_insertions(final_paths := dict(best))
    for state in final_paths.keys() & {START, AFTER_ASSISTANT}:
        _update_best_path(best, CLOSED, final_paths[state])
    return best


def replay_edits(
    audit: bytes, shape: str, state: int = START
) -> list[tuple[int | None, str | None]]:
    """Replay an edit script and return each output turn's source row (None if inserted) and new role (None if kept)."""
    turns, row = [], 0
    for edit in audit:
        if edit != DELETE:
            role, state = (
                (None, AFTER_SYSTEM)
                if edit == KEEP and shape[row] in "sS"
                else _expected_transition(state)
            )
            turns.append(
                (None if edit == INSERT else row, None if edit == KEEP else role)
            )
        row += edit != INSERT
    return turns


def crossings(shape: str, closing: bool) -> list[dict[str, int]]:
    """Return a segment's minimum-cost transition for each (``entry``, ``exit``) state pair, sorted by edit script."""
    transitions = [
        (path.letters(), entry, state, path.cost)
        for entry in range(CLOSED)
        for state, path in find_min_cost_paths(shape, entry).items()
        if (state == CLOSED) == closing
    ]
    return [
        {
            "entry": entry,
            "exit": state,
            "cost": cost,
            "turns": len(audit) - audit.count(DELETE),
        }
        for audit, entry, state, cost in sorted(transitions)
    ]


def select_segment_transitions(segments: Iterable[Sequence[dict[str, int]]]) -> bytes:
    """Return, for each segment, the index into its :func:`crossings` used by the conversation's optimal edit script.

    A segment's edit scripts are never prefixes of one another, so their order determines the order of the full
    scripts. The same search therefore applies, with transition indices as the path labels.
    """
    best = {START: Trail()}
    for transitions in segments:
        prev_best, best = best, {}
        for index, transition in enumerate(transitions):
            if transition["entry"] in prev_best:
                _relax_transition(
                    best,
                    transition["exit"],
                    prev_best[transition["entry"]],
                    index,
                    transition["cost"],
                )
    return best[CLOSED].letters()
