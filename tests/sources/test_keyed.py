import dataclasses
from functools import partial

import pytest
from pyspark.sql.functions import lit

from tallyworks.operators.records import latest_per_key
from tallyworks.sources.keyed import KeyedTable
from tallyworks.sources.sinks import write_folder
from tallyworks.sources.versions import Versions
from tests.support import Stopped, row_multiset, data_files, rows, table

SCHEMA = "id long, version int"


@pytest.fixture
def store(spark, tmp_path):
    deduplicate = partial(latest_per_key, order_by=["version"])
    return KeyedTable(spark, str(tmp_path), SCHEMA, ["id"], deduplicate, fewest_parts=3)


def upsert_records(store, *records):
    store.merge(table(store.spark, SCHEMA, records))


def test_table_is_empty_after_upserting_only_null_keys(store):
    upsert_records(store, (None, 1))
    assert (store.read().dtypes, rows(store.read())) == (
        [("id", "bigint"), ("version", "int")],
        [],
    )


def test_upsert_writes_only_incoming_rows(spark, store, tmp_path):
    store.merge(spark.range(50_000).withColumn("version", lit(1)))
    files_before = data_files(tmp_path)
    upsert_records(store, *[(i * 1000, 2) for i in range(100)])
    assert files_before < data_files(tmp_path)
    assert (
        spark.read.parquet(*map(str, data_files(tmp_path) - files_before)).count()
        == 100
    )
    assert row_multiset(store.read(), "version") == {(1,): 49_950, (2,): 100}


def test_compaction_preserves_rows_and_bounds_file_count(store, tmp_path):
    for version in range(9):
        upsert_records(store, (0, version), (version + 1, None), (1, -version))
    assert sorted(rows(store.read())) == [
        (0, 8),
        (1, 0),
        *[(key, None) for key in range(2, 10)],
    ]
    assert len(data_files(tmp_path)) <= 2 * store.fewest_parts


def test_version_cleanup_retains_referenced_parts(store):
    uncompacted_store = dataclasses.replace(store, fewest_parts=8)
    for key in range(6):
        upsert_records(uncompacted_store, (key, 1))
    assert sorted(rows(uncompacted_store.read())) == [(key, 1) for key in range(6)]


def test_compaction_preserves_files_from_previous_runs(store, tmp_path):
    upsert_records(store, (1, 0), (2, 0))
    first_run_files = data_files(tmp_path)
    second_run_store = dataclasses.replace(store)
    for version in range(1, 6):
        upsert_records(second_run_store, (1, version))
    assert sorted(rows(second_run_store.read())) == [(1, 5), (2, 0)]
    assert first_run_files < data_files(tmp_path)
    assert (
        second_run_store.versions.superseded()
        == second_run_store.versions.history()[:1]
    )


def test_restore_rolls_back_upsert(store):
    upsert_records(store, (1, 5))
    good_version = store.versions.current()
    upsert_records(store, (1, 999), (2, 999))
    store.versions.restore(good_version)
    upsert_records(store, (3, 1))
    assert sorted(rows(store.read())) == [(1, 5), (3, 1)]


def test_restore_rejects_version_referencing_deleted_part(store):
    upsert_records(store, (1, 0))
    upsert_records(dataclasses.replace(store), (2, 0))
    incomplete_version = store.versions.current()
    for version in range(1, 5):
        upsert_records(store, (1, version))
    with pytest.raises(FileNotFoundError, match="part=0 has been cleared"):
        store.versions.restore(incomplete_version)
    assert sorted(rows(store.read())) == [(1, 4), (2, 0)]


def test_crash_before_commit_leaves_table_unchanged(store, monkeypatch):
    upsert_records(store, (1, 5), (2, 5))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Versions, "_switch_to", Stopped.now)
        upsert_records(store, (1, 6))
    assert sorted(rows(store.read())) == [(1, 5), (2, 5)]
    upsert_records(store, (3, 1))
    assert sorted(rows(store.read())) == [(1, 5), (2, 5), (3, 1)]


@pytest.mark.parametrize("rows_written", [1, 3])
def test_crash_during_compaction_loses_no_data(store, monkeypatch, rows_written):
    def write_and_crash(df, path):
        if not path.endswith("part=0"):
            return write_folder(df, path)
        write_folder(df.limit(rows_written), path)
        raise Stopped

    upsert_records(store, (1, 5), (2, 5))
    store.compact()
    upsert_records(store, (11, 5))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr("tallyworks.sources.keyed.write_folder", write_and_crash)
        upsert_records(store, (1, 6))
    assert sorted(rows(store.read())) == [(1, 6), (2, 5), (11, 5)]
    upsert_records(store, (1, 6))
    assert sorted(rows(store.read())) == [(1, 6), (2, 5), (11, 5)]
