from pathlib import Path

import pytest

from tallyworks import operations
from tallyworks.sources.versions import Versions, resolve_read_path
from tests.support import Stopped, rows


def publish(versions, text):
    with versions.new() as folder:
        Path(folder).mkdir(parents=True)
        Path(folder, "note").write_text(text)
    return folder


def read_current_text(versions):
    return Path(versions.current(), "note").read_text()


def test_version_is_not_visible_until_committed(spark, tmp_path):
    versions = Versions(spark, str(tmp_path))
    with versions.new() as folder:
        Path(folder).mkdir()
        assert resolve_read_path(spark, str(tmp_path)) is None
        with pytest.raises(FileNotFoundError):
            versions.current()
    assert resolve_read_path(spark, str(tmp_path)) == versions.current() == folder


def test_failed_run_deletes_only_its_own_folder(spark, tmp_path):
    versions = Versions(spark, str(tmp_path))
    publish(versions, "old")
    with pytest.raises(Stopped), versions.new() as folder:
        Path(folder).mkdir()
        Stopped.now()
    assert read_current_text(versions) == "old" and not Path(folder).exists()


def test_retention_deletes_only_versions_from_current_run(spark, tmp_path):
    previous = publish(Versions(spark, str(tmp_path)), "earlier run")
    (orphaned := tmp_path / "version-of-a-killed-run").mkdir()
    versions = Versions(spark, str(tmp_path), kept=2)
    run_versions = [publish(versions, f"batch {batch_id}") for batch_id in range(12)]
    assert read_current_text(versions) == "batch 11"
    assert versions.history() == [previous, *run_versions[-2:]]
    assert {str(folder) for folder in tmp_path.glob("version-*")} == {
        previous,
        str(orphaned),
        *run_versions[-2:],
    }
    assert versions.superseded() == sorted([previous, str(orphaned)])


def test_last_commit_wins_for_concurrent_runs(spark, tmp_path):
    with Versions(spark, str(tmp_path)).new() as slow_run_version:
        publish(Versions(spark, str(tmp_path)), "quick")
    assert Versions(spark, str(tmp_path)).current() == slow_run_version


def test_restores_previous_version(spark, tmp_path):
    versions = Versions(spark, str(tmp_path))
    good, bad = (Path(publish(versions, text)).name for text in ("good", "bad"))
    assert dict(rows(operations.restore_version(spark, str(tmp_path), good))) == {
        good: "current",
        bad: "earlier",
    }
    assert read_current_text(versions) == "good"
    with pytest.raises(FileNotFoundError):
        operations.restore_version(spark, str(tmp_path), "version-unknown")
