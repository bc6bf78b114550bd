"""Test the stream-stream join against a batch join and check its cost per micro-batch."""

import dataclasses
import shutil

import pytest

from tallyworks.session import session_settings
from tallyworks.streaming.keyed_join import create_join_job
from tests.support import Stopped, row_multiset, measure_row_counts

SIDES = ("a", "b")


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "4"}):
        yield


def write_input_file(spark, folder, side, count, key_expr):
    """Append a file of ``count`` rows to one join side. ``key_expr`` derives the join key from the row index ``id``."""
    df = spark.range(count, numPartitions=1).selectExpr(
        f"CAST({key_expr} AS STRING) AS key", f"id % 50 AS {side}"
    )
    df.write.mode("append").parquet(f"{folder}/{side}")


def job(spark, folder):
    streams = [
        spark.readStream.schema(f"key string, {side} long").parquet(f"{folder}/{side}")
        for side in SIDES
    ]
    return create_join_job(*streams, "key", f"{folder}/out")


def batch_join(spark, folder):
    return spark.read.parquet(f"{folder}/a").join(
        spark.read.parquet(f"{folder}/b"), "key"
    )


def count_pairs(joined_df):
    return row_multiset(joined_df.groupBy("key", *SIDES).count())


def test_hot_key_rows_join_across_batches_and_bypass_state_store(spark, tmp_path):
    skewed_key_expr = (
        "CASE WHEN id < 90 THEN 'both' WHEN id < 100 THEN string(id % 5) ELSE 'hot' END"
    )
    write_input_file(spark, tmp_path, "a", 24_000, skewed_key_expr)
    write_input_file(spark, tmp_path, "a", 300, "IF(id < 30, NULL, 'hot')")
    write_input_file(spark, tmp_path, "b", 3, "IF(id = 0, 'hot', string(id))")
    assert count_pairs(job(spark, tmp_path).catch_up()) == count_pairs(
        batch_join(spark, tmp_path)
    )

    write_input_file(spark, tmp_path, "a", 2, "IF(id = 0, 'both', 'hot')")
    write_input_file(
        spark,
        tmp_path,
        "b",
        102,
        "CASE WHEN id < 60 THEN 'both' WHEN id < 100 THEN '3' ELSE 'hot' END",
    )
    job(spark, tmp_path).catch_up()

    # Copy the checkpoint without its last commit to simulate a crash after that batch's output was written.
    skip_last_commit = {
        "ignore": lambda folder, _: (
            ["1", ".1.crc"] if folder.endswith("commits") else []
        )
    }
    shutil.copytree(
        tmp_path / "out" / "checkpoint",
        tmp_path / "resumed" / "checkpoint",
        **skip_last_commit,
    )
    replayed_df = dataclasses.replace(
        job(spark, tmp_path), folder=f"{tmp_path}/resumed"
    ).catch_up()
    assert count_pairs(replayed_df) == count_pairs(batch_join(spark, tmp_path))

    state_df = (
        spark.read.format("statestore")
        .option("joinSide", "left")
        .load(f"{tmp_path}/resumed/checkpoint")
    )
    # Twelve regular rows, plus one placeholder row for each of the three hot-key groups.
    assert state_df.count() == 12 + 3


def test_crash_before_expanding_hot_key_placeholders_publishes_no_rows(
    spark, tmp_path, monkeypatch
):
    write_input_file(spark, tmp_path, "a", 100, "IF(id = 0, 'rare', 'hot')")
    write_input_file(spark, tmp_path, "b", 2, "IF(id = 0, 'rare', 'hot')")
    with monkeypatch.context() as patch, pytest.raises(Exception, match="Stopped"):
        patch.setattr("tallyworks.streaming.keyed_join._redeem", Stopped.now)
        job(spark, tmp_path).catch_up()
    assert job(spark, tmp_path).read().isEmpty()
    assert count_pairs(job(spark, tmp_path).catch_up()) == count_pairs(
        batch_join(spark, tmp_path)
    )


def test_rows_read_per_batch_do_not_grow_with_unrelated_history(spark, tmp_path):
    def measure_batch(count, key_prefix):
        for side in SIDES:
            write_input_file(
                spark, tmp_path, side, count, f"concat('{key_prefix}', id)"
            )
        return measure_row_counts(spark, job(spark, tmp_path).catch_up)

    baseline_counts = measure_batch(30_000, "first")
    measure_batch(150_000, "unrelated")
    assert measure_batch(30_000, "last") == baseline_counts
    assert (
        baseline_counts.shuffled == 2 * 30_000
        and job(spark, tmp_path).read().count() == 210_000
    )
