import random
import shutil
from collections import Counter
from pathlib import Path

import pytest

from tallyworks.sources import files, sinks
from tallyworks.sources.segments import get_partition_folders
from tallyworks.sources.tables import read_stored_table
from tallyworks.sources.versions import Versions
from tests.support import executed_plan, rows, measure_row_counts, table

SCHEMA = "year int, region string, amount int"
BY = ["year", "region"]
INITIAL_ROWS = [(2020, "north", 1), (2020, "south", 2), (2021, "north", 3)]


def write_partitions(spark, path, records, withdrawn=()):
    return sinks.overwrite_partitions(
        table(spark, SCHEMA, records), BY, str(path), withdrawn
    )


def read_stored_rows(spark, path):
    return sorted(
        rows(read_stored_table(spark, str(path), SCHEMA), "year", "region", "amount")
    )


def test_repeated_overwrites_keep_latest_rows_per_partition(spark, tmp_path):
    rng, expected = random.Random(0), {}
    keys = [
        (year, region)
        for year in (2020, None)
        for region in ("north", "a/b=c", "{x}* 5%", None)
    ]
    for batch_id in range(5):
        batch = {
            key: [(*key, batch_id)] * rng.randint(1, 2)
            for key in rng.sample(keys, (0, 8, 3, 0, 2)[batch_id])
        }
        expected |= batch
        result = write_partitions(spark, tmp_path, sum(batch.values(), []))
        assert Counter(rows(result)) == Counter(sum(expected.values(), []))


def test_overwrite_writes_only_incoming_rows_and_preserves_single_pruned_scan(
    spark, tmp_path
):
    write_partitions(spark, tmp_path, INITIAL_ROWS)
    assert (
        measure_row_counts(
            spark, lambda: write_partitions(spark, tmp_path, [(2020, "south", 9)])
        ).written
        == 1
    )
    filtered_df = read_stored_table(spark, str(tmp_path), SCHEMA).filter("year = 2020")
    assert sorted(rows(filtered_df, "amount")) == [(1,), (9,)]
    plan = executed_plan(filtered_df)
    assert "Union" not in plan and "PartitionFilters: [isnotnull(year" in plan


def test_existing_reader_keeps_its_snapshot(spark, tmp_path):
    snapshot_df = write_partitions(spark, tmp_path, INITIAL_ROWS)
    write_partitions(
        spark, tmp_path, [(2020, "north", 9)], withdrawn=["year=2021/region=north"]
    )
    assert sorted(rows(snapshot_df)) == INITIAL_ROWS
    assert read_stored_rows(spark, tmp_path) == [(2020, "north", 9), (2020, "south", 2)]


def test_crash_before_commit_leaves_table_unchanged(spark, tmp_path, monkeypatch):
    def interrupt(*_):
        raise KeyboardInterrupt

    write_partitions(spark, tmp_path, INITIAL_ROWS)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "set_marker", interrupt)
        write_partitions(spark, tmp_path, [(2020, "north", 8), (2020, "south", 9)])
    assert read_stored_rows(spark, tmp_path) == INITIAL_ROWS


def test_version_with_referenced_partition_is_not_superseded(spark, tmp_path):
    write_partitions(spark, tmp_path, INITIAL_ROWS)
    for amount in (8, 9):
        write_partitions(spark, tmp_path, [(2021, "north", amount)])
    versions = Versions(spark, str(tmp_path), kept=1)
    _, second, third = versions.history()
    assert versions.superseded() == [second]

    versions.restore(second)
    assert read_stored_rows(spark, tmp_path) == [*INITIAL_ROWS[:2], (2021, "north", 8)]
    assert versions.superseded() == [third]


@pytest.mark.parametrize(
    "write",
    [
        sinks.write_segments,
        lambda df, by, path: df.write.partitionBy(*by).parquet(path),
    ],
)
def test_table_supports_partition_overwrite_and_copy_after_full_write(
    spark, tmp_path, write
):
    write(table(spark, SCHEMA, INITIAL_ROWS), BY, str(tmp_path / "first"))
    write_partitions(spark, tmp_path / "first", [(2021, "north", 9)])
    copy = shutil.copytree(tmp_path / "first", tmp_path / "copy")
    assert read_stored_rows(spark, copy) == [*INITIAL_ROWS[:2], (2021, "north", 9)]
    assert all(
        Path(folder).is_relative_to(copy)
        for folder in get_partition_folders(spark, str(copy), BY).values()
    )


@pytest.mark.parametrize("by", [[], ["year"], ["region", "year"]])
def test_rejects_mismatched_partition_columns(spark, tmp_path, by):
    write_partitions(spark, tmp_path / "delivered", INITIAL_ROWS)
    sinks.write_segments(
        table(spark, SCHEMA, INITIAL_ROWS), BY, str(tmp_path / "whole")
    )
    for path in tmp_path.iterdir():
        with pytest.raises(ValueError, match="[Ss]egment"):
            sinks.overwrite_partitions(
                table(spark, SCHEMA, INITIAL_ROWS), by, str(path)
            )
