"""Tests for conversation repair. All chat turns are synthetic."""

import hashlib
import heapq
import random
import re
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import lit

from tallyworks.llm import audits
from tallyworks.llm.conversation_repair import (
    repair_conversations,
    build_repair_report,
    extract_repaired_turns,
)
from tests.llm.corpus import with_clashing_columns
from tests.support import column, losing_shuffle_output, rows, table

SCHEMA = "conv_id long, turn long, role string, text string"


def reference_repair(turns, faults):
    """Return the optimal repair's cost, audit and turns by searching edit sequences in (cost, audit) order."""
    queue, visited = [(0, "", 0, ())], set()
    while True:
        cost, audit, pos, repaired = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in repaired)
        if not re.fullmatch("s?(ua)*u?", initials) or (pos, initials[-1:]) in visited:
            continue
        visited.add((pos, initials[-1:]))
        if pos == len(turns) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, list(repaired)
        edits = [(2, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if pos < len(turns):
            edits.append((3, "D", 1, []))
            if faults[pos] in (None, "truncated"):
                penalty = int(faults[pos] == "truncated")
                edits.append((penalty, "K", 1, [turns[pos]]))
                edits += [
                    (2 + penalty, "R", 1, [(role, turns[pos][1])])
                    for role in ("user", "assistant")
                ]
        for edit_cost, edit_code, consumed, added in edits:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    audit + edit_code,
                    pos + consumed,
                    (*repaired, *added),
                ),
            )


def reference_fault(turn, history):
    text = turn[1].rstrip(" \t\n\v\f\r")
    return (
        "blank"
        if not text
        else (
            "duplicate"
            if turn in history
            else None if text[-1] in ".!?" else "truncated"
        )
    )


def reference_report(records, conv_ids):
    report = []
    for conv_id in sorted(conv_ids):
        group = sorted(
            (n is not None, n, role or "", text or "")
            for cid, n, role, text in records
            if cid == conv_id
        )
        turns, turn_numbers = [row[2:] for row in group], {row[1] for row in group} - {
            None
        }
        faults = [reference_fault(turn, turns[:i]) for i, turn in enumerate(turns)]
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        illegal = sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(turns)
        )
        cost, audit, repaired = reference_repair(turns, faults)
        sha256 = hashlib.sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
        fault_counts = map(faults.count, ("blank", "duplicate", "truncated"))
        report.append((conv_id, gaps, *fault_counts, illegal, cost, audit, sha256))
    return report


def reference_repair_for_shape(shape):
    faults = [
        "blank" if symbol == "-" else "truncated" if symbol.isupper() else None
        for symbol in shape
    ]
    return reference_repair([(symbol.lower(), "") for symbol in shape], faults)[:2]


def search_repair_for_shape(shape):
    path = audits.find_min_cost_paths(shape)[audits.CLOSED]
    return path.cost, path.letters().decode()


def test_search_finds_optimal_audit_for_all_short_shapes():
    for shape in [
        "".join(symbols)
        for size in range(5)
        for symbols in product("suaxUS-", repeat=size)
    ]:
        assert search_repair_for_shape(shape) == reference_repair_for_shape(shape)


@pytest.mark.parametrize("modulus", [1, 3, audits.HASH_MODULUS])
def test_breaks_ties_between_long_audits_despite_hash_collisions(monkeypatch, modulus):
    monkeypatch.setattr(audits, "HASH_MODULUS", modulus)
    rng = random.Random(2)
    for symbols in ["u", "x", "ux", "ua", "suaxA-"] * 12:
        shape = "".join(rng.choices(symbols, k=rng.randrange(90)))
        assert search_repair_for_shape(shape) == reference_repair_for_shape(shape)


def test_repair_matches_hand_computed_example(spark):
    chat = [
        ("system", "Be brief."),
        *[("user", "Hi!")] * 2,
        ("assistant", "Hello"),
        ("user", " "),
        ("user", "Bye. "),
    ]
    segments = repair_conversations(
        table(spark, SCHEMA, [(1, 2 * n, *turn) for n, turn in enumerate(chat)])
    )
    assert rows(segments, "audit", "cost", "gaps", "illegal") == [
        ("KKDKDKI", 3 + 1 + 3 + 2, 5, 2)
    ]
    assert column(segments, "faults") == [
        [None, None, "duplicate", "truncated", "blank", None]
    ]
    assert rows(extract_repaired_turns(segments)) == [
        (1, 0, "system", "Be brief."),
        (1, 1, "user", "Hi!"),
        (1, 2, "assistant", "Hello"),
        (1, 3, "user", "Bye. "),
        (1, 4, "assistant", ""),
    ]


@pytest.fixture(scope="module")
def odd_turns():
    """Generate edge-case turns with nulls, ties, duplicates and a long text.

    Conversation 0 is a hot key with a third of the rows; conversation 61 is a single row duplicated many times.
    """
    rng = random.Random(4)
    roles = ["user", "assistant"] * 5 + ["system", "tool", "", None, "User", "admin"]

    def gen_text():
        return rng.choice(
            [None, "", " \t", " ", "cut", "😀!\n", *[f"Line {rng.randrange(150)}."] * 9]
        )

    ids = [0] * 30 + [None, -5, *range(1, 60)]
    turns = [
        (
            rng.choice(ids),
            rng.choice([None, *range(-3, 200)]),
            rng.choice(roles),
            gen_text(),
        )
        for _ in range(700)
    ]
    return [
        *turns,
        *turns[:25],
        (60, None, "user", "long " * 300_000),
        *[(61, 1, "user", "Again.")] * 40,
    ]


@pytest.mark.parametrize("segment_turns", [512, 7])
def test_edge_cases_match_brute_force_regardless_of_segment_size(
    spark, odd_turns, segment_turns
):
    turns = with_clashing_columns(
        table(spark, SCHEMA, odd_turns).repartition(3)
    ).withColumn("weight", lit("x"))
    with losing_shuffle_output(spark, every_seconds=0.5):
        segments = repair_conversations(turns, segment_turns=segment_turns)
    conv_ids = {conv_id for conv_id, *_ in odd_turns if conv_id is not None} | {99}
    expected = reference_report(odd_turns, conv_ids)
    assert (
        sorted(
            rows(
                build_repair_report(
                    segments, table(spark, "conv_id long", [(99,), (1,), (None,)])
                )
            )
        )
        == expected
    )
    assert max(map(len, column(segments, "faults"))) <= segment_turns

    turn_counts = {
        conv_id: len(audit) - audit.count("D") for conv_id, *_, audit, _ in expected
    }
    expected_keys = [
        (conv_id, turn)
        for conv_id, count in turn_counts.items()
        for turn in range(count)
    ]
    assert (
        sorted(rows(extract_repaired_turns(segments), "conv_id", "turn"))
        == expected_keys
    )


def test_handles_empty_input(spark):
    assert (
        rows(build_repair_report(repair_conversations(table(spark, SCHEMA, [])))) == []
    )
