from types import SimpleNamespace

import pytest

from tallyworks import scratch
from tallyworks.session import session_settings
from tests.support import column, scratch_files


def test_staged_tables_use_configured_checkpoint_folder(spark, tmp_path):
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": f"{tmp_path}/"}, sparkContext=spark.sparkContext
    )
    assert scratch.new_scratch_path(session, "trial").startswith(f"{tmp_path}/trial-")

    staged_df = scratch.stage(spark.range(3))
    assert all(
        scratch.get_checkpoint_folder(spark).removeprefix("file:") in path
        for path in staged_df.inputFiles()
    )
    assert sorted(column(staged_df, "id")) == [0, 1, 2]


def test_local_session_creates_and_reuses_default_checkpoint_folder(
    tmp_path, monkeypatch
):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    folders = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: folders[-1],
        setCheckpointDir=folders.append,
    )
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert (
        scratch.get_checkpoint_folder(session)
        == scratch.get_checkpoint_folder(session)
        == folders[1]
    )
    assert len(folders) == 2 and folders[1].startswith(str(tmp_path))


def test_cluster_session_requires_checkpoint_folder():
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(session)


def test_session_settings_are_restored_after_error(spark):
    with pytest.raises(ZeroDivisionError), session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "a.b": "c"}
    ):
        raise ZeroDivisionError
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("a.b", None),
    ) == ("8", None)


def test_workspace_deletes_only_its_own_files(spark):
    existing_df = scratch.stage(spark.range(2))
    files_before = scratch_files(spark)
    with scratch.workspace(spark):
        with scratch.workspace(spark) as keep:
            result = keep(scratch.materialize(scratch.stage(existing_df)))
        assert sorted(column(result, "id")) == [0, 1]
        assert len({file.parent for file in scratch_files(spark) - files_before}) == 1
    assert scratch_files(spark) == files_before


def test_workspace_is_cleaned_up_after_error(spark):
    files_before = scratch_files(spark)
    with pytest.raises(ZeroDivisionError), scratch.workspace(spark):
        scratch.stage(spark.range(2))
        raise ZeroDivisionError
    assert scratch_files(spark) == files_before
