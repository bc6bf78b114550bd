import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id, struct

from tallyworks.operators.as_of import join_as_of
from tests.support import (
    row_multiset,
    executed_plan,
    losing_shuffle_output,
    rows,
    table,
)

pytestmark = pytest.mark.usefixtures("many_tasks")


def brute_force(facts, records):
    expected = Counter()
    for key, day in facts:
        history = [
            (since, value)
            for record_key, since, value in records
            if None not in (key, day, since) and record_key == key
        ]
        eligible = [(since, value) for since, value in history if since <= day]
        latest = max(
            eligible,
            key=lambda record: (record[0], record[1] is not None, record[1]),
            default=None,
        )
        expected[
            key,
            day,
            max((value for _, value in eligible if value is not None), default=None),
            latest,
        ] += 1
    return expected


def run_as_of_join(spark, facts, records):
    facts = table(spark, "key string, day int", facts)
    records = table(spark, "key string, since int, value int", records)
    max_exprs = {"highest": col("value"), "newest": struct("since", "value")}
    return join_as_of(facts, records, ["key"], "day", "since", max_exprs)


def test_matches_brute_force_after_shuffle_output_loss(spark):
    rng = random.Random(5)
    keys = ["hot"] * 20 + [None] * 5 + [f"k{n}" for n in range(25)]
    days = [None, *range(80)]
    facts = [(rng.choice(keys), rng.choice(days)) for _ in range(2500)] + [
        ("unrecorded", 3)
    ]
    records = [
        (rng.choice(keys), rng.choice(days), rng.choice([None, *range(900)]))
        for _ in range(200)
    ]
    with losing_shuffle_output(spark, every_seconds=0.2):
        assert row_multiset(run_as_of_join(spark, facts, records * 2)) == brute_force(
            facts, records
        )


def test_effective_date_is_inclusive(spark):
    result = run_as_of_join(
        spark, [("a", 4), ("a", 5), ("a", 9)], [("a", 5, 70), ("a", 9, 20)]
    )
    assert sorted(rows(result)) == [
        ("a", 4, None, None),
        ("a", 5, 70, (5, 70)),
        ("a", 9, 70, (9, 20)),
    ]


def test_handles_empty_input_on_either_side(spark):
    assert rows(run_as_of_join(spark, [("a", 1)], [])) == [("a", 1, None, None)]
    assert rows(run_as_of_join(spark, [], [("a", 1, 1)])) == []


def test_duplicate_facts_are_spread_across_partitions_and_all_match(spark):
    result = run_as_of_join(spark, [("hot", 7)] * 20_000, [("hot", 1, 5)]).select(
        "highest", spark_partition_id()
    )
    partition_counts = row_multiset(result)
    assert {highest for highest, _ in partition_counts} == {
        5
    } and partition_counts.total() == 20_000
    assert max(partition_counts.values()) < 20_000 / 3
    assert "SortMergeJoin" not in executed_plan(
        result
    ) and "NestedLoop" not in executed_plan(result)
