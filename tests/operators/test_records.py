from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tallyworks.operators import records
from tests.support import row_multiset, column, executed_plan, rows, table


@pytest.fixture
def versions(spark):
    data = [
        ("a", 1, "old"),
        ("a", 2, "x"),
        ("a", 2, "y"),
        ("a", 2, "y"),
        ("a", None, "z"),
        (None, None, "undated"),
    ]
    return table(spark, "key string, at int, note string", data).repartition(3)


def test_duplicate_keys_ignores_nulls(spark):
    df = table(spark, "id int", [(1,), (1,), (2,), (None,), (None,)])
    assert rows(records.duplicate_keys(df, "id")) == [(1, 2)]


def test_latest_per_key_breaks_ties_by_the_other_columns(versions):
    assert row_multiset(records.latest_per_key(versions, ["key"], ["at"])) == Counter(
        [("a", 2, "y"), (None, None, "undated")]
    )


def test_latest_with_ties_returns_distinct_tied_rows(versions):
    latest_df = records.latest_with_ties(versions, ["key"], ["at"])
    assert sorted(column(latest_df, "note")) == ["undated", "x", "y"]
    assert "1, Partial" in executed_plan(latest_df)


def test_preferred_rows_take_precedence_over_newer_rows(spark):
    data = [
        (1, 1, "Annual"),
        (1, 3, "Other"),
        (2, 1, "Annual"),
        (2, 7, "Semi-Annual"),
        (3, 1, "Other"),
        (3, 2, None),
    ]
    reviews = table(spark, "client int, month int, title string", data)
    result = records.preferred_latest(
        reviews, ["client"], col("title").contains("Annual"), ["month"]
    )
    assert sorted(rows(result, "client", "month")) == [(1, 1), (2, 7), (3, 2)]


def test_next_value_may_equal_first_value(spark):
    codes = {
        1: ["5070", "5010", "5040"],
        2: ["5010", "5010", "5040"],
        3: ["5010"],
        4: ["1", None],
    }
    lines = table(
        spark,
        "batch int, code string",
        [(batch, code) for batch in codes for code in codes[batch]],
    )
    result = records.first_with_next_values(
        lines, ["batch"], ["code"], {"code": "next"}
    )
    assert sorted(rows(result)) == [
        (1, "5010", "5040"),
        (2, "5010", "5010"),
        (3, "5010", None),
        (4, None, "1"),
    ]
    assert "2, Partial" in executed_plan(result)


def test_repeat_rows_distributes_large_repeat_counts_across_partitions(spark):
    repeats = {
        "none": 0,
        "one": 1,
        "chunk": records.COPIES_PER_CHUNK,
        "many": 20 * records.COPIES_PER_CHUNK + 1,
    }
    result = records.repeat_rows(
        table(spark, "name string, times long", [*repeats.items(), ("null", None)]),
        "times",
    )
    partition_counts = rows(result.groupBy("name", spark_partition_id()).count())
    assert sum(
        (Counter({name: n}) for name, _, n in partition_counts), Counter()
    ) == Counter(repeats)
    assert max(n for _, _, n in partition_counts) < repeats["many"] / 2


def test_stack_blocks_unions_by_column_position(spark):
    narrow_df = table(spark, "x int", [(1,), (1,)])
    wide_df = table(spark, "a string, b int", [("two", 2)])
    result = records.stack_blocks([narrow_df, wide_df])
    assert result.dtypes == [("block_no", "int"), ("a", "string"), ("b", "int")]
    assert rows(result) == [(1, "1", None), (1, "1", None), (2, "two", 2)]
