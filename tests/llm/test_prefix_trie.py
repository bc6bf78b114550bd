"""Prefix trie tests. All chat turns are synthetic."""

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tallyworks.llm.parentheses import BalancedParentheses
from tallyworks.llm.prefix_trie import build_prefix_trie, build_trie_report
from tests.llm.corpus import with_clashing_columns
from tests.support import column, losing_shuffle_output, rows, table

SCHEMA = "conv_id long, turn long, role string, text string"


@given(
    st.lists(
        st.tuples(st.integers(1, 150), st.integers(0, 150)), min_size=1, max_size=30
    )
)
def test_balanced_parentheses_match_stack_based_reference(runs):
    text = ""
    for num_open, num_close in runs:
        text += "(" * num_open
        text += ")" * min(num_close, text.count("(") - text.count(")"))
    text += ")" * (text.count("(") - text.count(")"))
    stack, closes = [], {}
    for position, char in enumerate(text):
        if char == "(":
            stack.append(position)
        else:
            closes[stack.pop()] = position

    tree = BalancedParentheses(np.array([char == "(" for char in text]))
    opens = np.array(sorted(closes))
    assert list(tree.find_close(opens)) == [closes[position] for position in opens]
    assert list(tree.leaves.rank(opens)) == [
        text[:position].count("()") for position in opens
    ]


def brute_force(conversations):
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    parents = [node[:-1] for node in ids_by_prefix if node]
    report = []
    for node, conv_ids in ids_by_prefix.items():
        subtree = [prefix for prefix in ids_by_prefix if prefix[: len(node)] == node]
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids
            if len(conversations[conv_id]) == len(node)
        )
        stats = (
            ids_by_prefix[node[:-1]][0] if node else None,
            len(conv_ids),
            parents.count(node),
            len(set(subtree) - set(parents)),
            sum(
                (len(ids_by_prefix[prefix]) - 1) * len(prefix[-1][1])
                for prefix in subtree
                if prefix
            ),
        )
        report.append(
            (
                conv_ids[0],
                len(node),
                *stats,
                hashlib.sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return sorted(report)


@pytest.fixture(scope="module")
def conversations():
    """Generate conversations that diverge at varying depths. A third are identical, and some are empty."""
    rng = random.Random(8)
    turns = [
        ("user", "Hi."),
        ("assistant", "Hi."),
        ("user", "ß😀"),
        ("", ""),
        ("a", ":b"),
        ("a:", "b"),
    ]
    generated = [
        [],
        rng.choices(turns, k=6),
        [("user", "long " * 100_000)],
        [("user", "long " * 100_000 + "!")],
    ]
    while len(generated) < 160:
        base = rng.choice(generated[1:2] + generated[4:])
        generated.append(
            base[: rng.randrange(len(base) + 4)]
            + rng.choices(turns, k=rng.randrange(5))
        )
    generated += [generated[1]] * 80 + [[], generated[2]]
    return dict(zip(rng.sample(range(-50, 2000), len(generated)), generated))


@pytest.mark.parametrize(
    ("shard_paths", "tier_turns"), [(8192, 512), (1, 512), (7, 3), (20, 1)]
)
def test_trie_matches_brute_force_regardless_of_partitioning(
    spark, many_tasks, conversations, shard_paths, tier_turns
):
    records = [
        (conv_id, 3 * position if position else None, role or None, text or None)
        for conv_id, turns in conversations.items()
        for position, (role, text) in enumerate(turns)
    ]
    turns = with_clashing_columns(
        table(spark, SCHEMA, [*records, (None, 1, "user", "Stray.")]).repartition(3)
    )
    ids = table(
        spark, "conv_id long", [(conv_id,) for conv_id in [*conversations, None]] * 2
    )
    with losing_shuffle_output(spark, every_seconds=1):
        trie = build_prefix_trie(
            turns.withColumn("tokens", lit("x")), ids, None, shard_paths, tier_turns
        )
    assert sorted(rows(build_trie_report(trie))) == brute_force(conversations)
    assert max(map(len, column(trie.endings, "ends"))) <= min(shard_paths, 60)


def test_handles_tied_and_duplicate_turns_with_custom_token_counts(spark):
    tied_turns = [("user", "One."), ("user", "Two."), ("user", "Two.")]
    records = [(1, 0, *turn) for turn in tied_turns] + [
        (2, None, *turn) for turn in reversed(tied_turns)
    ]
    trie = build_prefix_trie(table(spark, SCHEMA, records), tokens=lit(10))
    nodes = sorted(rows(trie.nodes, "depth", "n_convs", "saved_tokens"))
    assert nodes == [(0, 2, 30), (1, 2, 30), (2, 2, 20), (3, 2, 10)]
    assert rows(trie.endings) == [(1, 3, [1, 2])]


def test_handles_empty_table(spark):
    assert rows(build_trie_report(build_prefix_trie(table(spark, SCHEMA, [])))) == []
