"""Checkpointing and staging of intermediate results so that they survive executor loss.

All data is written to the shared folder set by ``spark.checkpoint.dir``. Data staged inside a :func:`workspace` is
deleted on exit. Data staged outside one is retained, because a returned DataFrame may still read from it.
"""

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyworks.session import session_settings
from tallyworks.sources import files

log = logging.getLogger(__name__)

# Paths created by this thread's innermost active workspace.
_scratch_paths: ContextVar[list[str] | None] = ContextVar("scratch_paths", default=None)

# A staged table is never recomputed, so its shuffle files can be deleted immediately.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary folder only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="tallyworks-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint folder. It is not registered for workspace cleanup."""
    return f"{get_checkpoint_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_store_path(spark: SparkSession, store: str | None, prefix: str) -> str:
    """Return ``store`` if given, otherwise a new scratch path, which is logged so the output can be found."""
    if store is None:
        store = new_scratch_path(spark, prefix)
        log.warning("No store was named; writing %s to %s", prefix, store)
    return store


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` eagerly and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_folder(df.sparkSession)
    checkpointed = df.checkpoint()
    if (cleanup_paths := _scratch_paths.get()) is not None:
        cleanup_paths.append(
            checkpointed._jdf.queryExecution()
            .analyzed()
            .rdd()
            .getCheckpointFile()
            .get()
        )
    return checkpointed


def _stage(df: DataFrame, cleanup_paths: list[str] | None) -> DataFrame:
    path = new_scratch_path(df.sparkSession, "stage")
    if cleanup_paths is not None:
        cleanup_paths.append(path)
    with session_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stage(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back, truncating its lineage like :func:`materialize`.

    This enables column pruning, and Spark plans downstream joins from the table's actual size instead of an
    estimate, so it broadcasts the table exactly when it is small enough.
    """
    return _stage(df, _scratch_paths.get())


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete all data staged or materialized in the ``with`` block on exit. Write any output before the block ends.

    Workspaces can be nested. The yielded function stages a DataFrame in the enclosing scope, which lets an
    operator return its result while its intermediate data is cleaned up.
    """
    parent_paths = _scratch_paths.get()
    cleanup_paths = []
    token = _scratch_paths.set(cleanup_paths)
    try:
        yield lambda df: _stage(df, parent_paths)
    finally:
        _scratch_paths.reset(token)
        for path in cleanup_paths:
            files.remove(spark, path)
