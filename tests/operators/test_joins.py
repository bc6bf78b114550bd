import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    create_map,
    greatest,
    lit,
    spark_partition_id,
    to_json,
    when,
    xxhash64,
)

from tallyworks.operators import joins
from tallyworks.session import session_settings
from tests.support import (
    row_multiset,
    column,
    executed_plan,
    losing_shuffle_output,
    rows,
    table,
)


@pytest.mark.parametrize(
    "how", ["inner", "left", "right", "full", "left_semi", "left_anti"]
)
def test_salted_join_matches_plain_join_with_different_key_types(
    spark, many_tasks, how
):
    left = table(
        spark, "key int, a string", [(1, "x"), (1, "x"), (2, "y"), (None, "z")]
    )
    right = table(
        spark, "key long, b string", [(1, "p"), (1, "q"), (3, "r"), (None, "s")]
    )
    assert row_multiset(joins.salted_join(left, right, ["key"], how)) == row_multiset(
        left.join(right, "key", how)
    )


def test_salted_join_triggers_aqe_skew_split_when_plain_join_does_not(
    spark, many_tasks
):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000).alias("key")
    facts = spark.range(0, 120_000, numPartitions=8).select(
        key, xxhash64("id").alias("value")
    )
    min_per_key = facts.groupBy("key").agg(F.min("value").alias("lowest"))

    def get_aggregation_plan(joined):
        return executed_plan(
            joined.groupBy("key").agg(count_if(col("value") > col("lowest")))
        )

    skew_conf = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with session_settings(spark, skew_conf):
        assert "skew=true" not in get_aggregation_plan(facts.join(min_per_key, "key"))
        assert "skew=true" in get_aggregation_plan(
            joins.salted_join(facts, min_per_key, ["key"])
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salting_does_not_change_the_result(spark, many_tasks, how):
    pairs = [
        (1, "x"),
        (1, "x"),
        (1, "y"),
        (2, "x"),
        (2, "y"),
        (3, "y"),
        (None, "x"),
        (1, None),
    ]
    left = table(spark, "a int, b string", pairs).repartition(5)
    right = table(
        spark,
        "a long, b string, n int",
        [(*pair, n) for n, pair in enumerate(pairs) if pair != (3, "y")],
    )
    salted = joins.salted_join(
        left,
        right,
        ["a", "b"],
        how,
        {"a": {1: 4, 3: 2, None: 3}, "b": {"x": 7}, "c": {2: 2}},
    )
    assert row_multiset(salted) == row_multiset(left.join(right, ["a", "b"], how))


def measure_join_skew(spark, partitions):
    """Return the skewed values and per-partition row counts of a salted join with 1/3 hot and 1/3 null keys."""
    key = when(col("id") % 3 == 0, 7).when(col("id") % 3 == 1, col("id")).alias("key")
    facts = spark.range(0, 90_000, numPartitions=partitions).select(key)
    hot_keys = joins.detect_skewed_values(facts, ["key"])
    joined = joins.salted_join(
        facts,
        spark.range(10).select(col("id").alias("key"), "id"),
        ["key"],
        "left",
        hot_keys,
    )
    return hot_keys, dict(rows(joined.groupBy(spark_partition_id()).count()))


@pytest.mark.parametrize("partitions", [1, 32])
def test_salting_distributes_hot_and_null_keys_below_aqe_skew_threshold(
    spark, many_tasks, partitions
):
    hot_keys, partition_counts = measure_join_skew(spark, partitions)
    assert set(hot_keys["key"]) == {7, None}
    assert (
        sum(partition_counts.values()) == 90_000
        and max(partition_counts.values()) < 20_000
    )


@pytest.mark.parametrize("partitions", [1, 32])
def test_skew_detection_and_salting_are_deterministic(spark, many_tasks, partitions):
    first_run, *reruns = [measure_join_skew(spark, partitions) for _ in range(20)]
    assert reruns == [first_run] * 19


def test_row_salt_is_independent_of_input_order(spark):
    # Spark skips nulls when hashing, so these rows all have the same hash.
    records = [
        ("x", None, None),
        (None, "x", None),
        (None, None, ["x", None]),
        (None, None, [None, "x"]),
    ] * 25

    def assign_salts(seed):
        permuted_df = table(
            spark,
            "a string, b string, c array<string>",
            random.Random(seed).sample(records, 100),
        )
        df = permuted_df.coalesce(1).withColumn("odd.name", create_map(lit(1), lit(2)))
        return row_multiset(
            joins.add_row_salt(df, lit(7), "hand").select(
                "a", "b", to_json("c"), "hand"
            )
        )

    assert assign_salts(1) == assign_salts(2) == assign_salts(3)
    assert {salt for *_, salt in assign_salts(1)} == set(range(7))


def test_salted_join_of_shuffled_rows_recovers_from_lost_shuffle_output(
    spark, many_tasks
):
    facts = spark.range(0, 60_000, numPartitions=8).select(
        (col("id") % 2 * col("id")).alias("key"), "id"
    )
    lookup_df = spark.range(5).toDF("key")
    with losing_shuffle_output(spark, every_seconds=0.05):
        joined = joins.salted_join(
            facts.repartition(5, "id"), lookup_df, ["key"], "left", {"key": {0: 40}}
        )
        assert sorted(column(joined, "id")) == list(range(60_000))


def test_skewed_values_are_detected_independently_per_column(spark):
    id_col = col("id")
    facts = spark.range(400_000).select(
        (id_col % 100).alias("busy"), greatest(id_col, lit(3000)).alias("other")
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "200"}):
        hot_keys = joins.detect_skewed_values(facts, ["busy", "other"], fraction=0.1)
    assert set(hot_keys["busy"]) == set(range(100)) and set(hot_keys["other"]) == {3000}


def test_two_sided_salted_join_distributes_hot_keys_from_both_sides(spark, many_tasks):
    def make_skewed_df(hot_key: int, value_col: str):
        key = when(col("id") % 2 == 0, hot_key).otherwise(col("id"))
        return spark.range(0, 20_000, numPartitions=2).select(
            key.alias("key"), col("id").alias(value_col)
        )

    left = make_skewed_df(1, "a")
    right = make_skewed_df(3, "b")
    joined = joins.two_sided_salted_join(left, right, ["key"])
    assert row_multiset(joined) == row_multiset(left.join(right, "key"))
    assert (
        max(
            row_multiset(
                joined.filter("key < 5").select("key", spark_partition_id())
            ).values()
        )
        < 4000
    )


def test_roles_resolve_directly_or_through_a_bridge_table(spark):
    events = table(
        spark,
        "author string, id int, approver string",
        [("s1", 1, "p2"), (None, 2, "s9")],
    )
    names = table(spark, "person string, name string", [("p1", "Ash"), ("p2", "Birch")])
    staff = table(spark, "staff string, person string", [("s1", "p1"), ("s9", "p9")])
    roles = ["author", "approver"]
    assert set(rows(joins.resolve_role_names(events, names, roles))) == {
        (None, 1, "Birch"),
        (None, 2, None),
    }
    assert set(rows(joins.resolve_role_names(events, names, roles, staff))) == {
        ("Ash", 1, None),
        (None, 2, None),
    }


def test_join_latest_does_not_fall_back_to_older_rows(spark):
    enrolments = table(
        spark, "client int, program string", [(1, "Day"), (1, "Home"), (None, "Day")]
    )
    plans = table(
        spark,
        "client int, program string, at int",
        [(1, "Day", 1), (1, "Home", 2), (None, "Day", 3)],
    )
    joined = joins.join_latest(
        enrolments, plans, ["client"], ["at"], also_on=["program"]
    )
    assert set(rows(joined)) == {(1, "Day", None), (1, "Home", 2), (None, "Day", None)}


def test_join_first_match_does_not_drop_or_duplicate_rows(spark):
    left = table(spark, "batch int", [(1,), (1,), (2,), (None,)])
    right = table(
        spark, "batch int, code string", [(1, "b"), (1, "a"), (1, "c"), (None, "d")]
    )
    joined = joins.join_first_match(
        left, right, ["batch"], ["code"], {"code": "second"}
    )
    assert row_multiset(joined) == {
        (1, "a", "b"): 2,
        (2, None, None): 1,
        (None, None, None): 1,
    }
