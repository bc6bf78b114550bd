from functools import partial

import pytest
from pyspark.sql.functions import col, lit, nullif, xxhash64

from tallyworks.llm import frames
from tallyworks.operators.key_filter import KeyFilter
from tests.support import row_multiset, column


@pytest.mark.parametrize("filter_bytes", [64, 128, 1 << 20])
def test_sparse_left_join_matches_left_join_regardless_of_filter_saturation(
    spark, monkeypatch, filter_bytes
):
    monkeypatch.setattr(
        frames, "KeyFilter", partial(KeyFilter, most_bytes=filter_bytes)
    )
    left = spark.range(2000).select(nullif(col("id") % 1000, lit(5)).alias("key"), "id")
    right = spark.range(0, 1000, 5).select(
        col("id").alias("key"), (-col("id")).alias("found")
    )
    assert row_multiset(frames.sparse_left_join(left, right, ["key"])) == row_multiset(
        left.join(right, "key", "left")
    )


@pytest.mark.parametrize("size", [50, 9000])
def test_bounded_sample_returns_rows_with_lowest_hashes(spark, size):
    df = spark.range(5000, numPartitions=7)
    assert (
        column(frames.bounded_sample(df, size, "id"), "id")
        == column(df.orderBy(xxhash64("id")), "id")[:size]
    )
