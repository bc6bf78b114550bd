"""A stream-stream inner join that handles arbitrarily late data and skewed join keys.

Regular rows go through Spark's stateful join. Each is stored once in RocksDB and matched by key lookup, so the cost of
a micro-batch does not depend on the amount of unrelated state.

That join sends all rows with the same key to one task. When a task detects a hot key, its rows for that key form a
*hot-key group*, which bypasses the join and is written to Parquet. A single *placeholder* row with the group ID enters
the join instead. Matches that contain a placeholder are then expanded by a salted batch join against only the groups
they reference.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    shiftleft,
    shiftright,
    spark_partition_id,
    when,
)

from tallyworks.operators.joins import two_sided_salted_join
from tallyworks.operators.key_filter import KeyFilter
from tallyworks.scratch import stage
from tallyworks.sources import files
from tallyworks.sources.sinks import write_folder
from tallyworks.sources.tables import create_literal_table
from tallyworks.sources.versions import Versions
from tallyworks.streaming.runner import StreamJob, for_each_batch

# Number of low bits in a group ID reserved for the task's partition ID. The higher bits hold the micro-batch ID.
_TASK_BITS = 24

_PAIR_PARTITIONS = ("kind=matched", "kind=redeemed")


def _flag_hot_keys(key: Column, threshold: int) -> Column:
    """Tag each hot-key row with its micro-batch ID (``batch``) and whether it is the ``first`` row of its group.

    Once a key has more than ``threshold`` rows in one Arrow batch, it stays hot for the rest of the task.
    """

    @arrow_udf("batch long, first boolean")
    def detect_hot_keys(arrow_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_id = int(TaskContext.get().getLocalProperty("streaming.sql.batchId"))
        hot_keys = None
        for keys in arrow_batches:
            hot_keys = keys[:0] if hot_keys is None else hot_keys
            values, counts = keys.value_counts().flatten()
            new_hot_keys = values.filter(
                pc.and_not(pc.greater(counts, threshold), pc.is_in(values, hot_keys))
            )
            hot_keys = pa.concat_arrays([hot_keys, new_hot_keys])
            is_first = np.zeros(len(keys), bool)
            is_first[pc.index_in(new_hot_keys, keys).to_numpy()] = True
            batch_ids = pc.if_else(pc.is_in(keys, hot_keys), batch_id, None)
            yield pa.StructArray.from_arrays([batch_ids, is_first], ["batch", "first"])

    return detect_hot_keys.asNondeterministic()(key)


def _split_hot_keys(
    df: DataFrame, key: str, side: str, threshold: int
) -> tuple[DataFrame, DataFrame]:
    """Split one stream into stateful join input and hot-key rows. The column named by ``side`` holds the group ID."""
    valid_df = df.filter(col(key).isNotNull())
    group_id = shiftleft(col("_crowd.batch"), _TASK_BITS) + spark_partition_id()
    flagged_df = valid_df.withColumn(
        "_crowd", _flag_hot_keys(col(key), threshold)
    ).withColumn(side, group_id)
    is_regular = col(side).isNull()
    payload_cols = [
        when(is_regular, col(name)).alias(name) for name in df.drop(key).columns
    ]
    join_input = flagged_df.filter(is_regular | col("_crowd.first")).select(
        key, *payload_cols, side
    )
    return join_input, flagged_df.filter(~is_regular).drop("_crowd").withColumn(
        "kind", lit(side)
    )


def _redeem(
    pairs: DataFrame,
    key: str,
    side: str,
    payload_cols: Sequence[str],
    get_batch_path: Callable[[int], str],
) -> DataFrame:
    """Expand each pair with a placeholder on ``side`` into one pair per row of the referenced hot-key group.

    ``get_batch_path`` maps a micro-batch ID to the directory that contains its hot-key rows.
    """
    placeholder_pairs = pairs.filter(col(side).isNotNull()).drop(*payload_cols)
    # Safe to collect: at most one row per micro-batch so far.
    batch_ids = (
        placeholder_pairs.select(shiftright(side, _TASK_BITS)).distinct().collect()
    )
    if not batch_ids:
        return pairs
    reader = pairs.sparkSession.read.schema(
        pairs.select(key, side, *payload_cols).schema
    )
    hot_df = reader.parquet(
        *[f"{get_batch_path(batch_id)}/kind={side}" for (batch_id,) in batch_ids]
    )
    expanded_pairs = two_sided_salted_join(
        KeyFilter(placeholder_pairs, [key, side]).prune(hot_df),
        placeholder_pairs,
        [key, side],
    )
    return stage(pairs.filter(col(side).isNull()).unionByName(expanded_pairs))


def _list_pair_folders(spark: SparkSession, path: str) -> list[str]:
    """List the join output directories of all published micro-batches."""
    versions = [
        version
        for batch in files.entries(spark, path)
        for version in Versions(spark, f"{path}/{batch}").history()[-1:]
    ]
    return [
        f"{version}/{kind}"
        for version in versions
        for kind in files.entries(spark, version)
        if kind in _PAIR_PARTITIONS
    ]


def create_join_job(
    left: DataFrame,
    right: DataFrame,
    key: str,
    folder: str,
    hot_key_threshold: int = 20,
) -> StreamJob:
    """Create a job that joins two streams on ``key`` and appends each match exactly once, when both rows have arrived.

    The streams must share no other column names and must come from file sources without a shuffle: each is scanned
    twice per micro-batch, for the join input and for the hot-key rows, and both scans must see rows in the same order.
    With the default Arrow batch size of 10,000 rows, a ``hot_key_threshold`` of 20 limits any key to 0.2% of the join
    input.

    Each micro-batch publishes a version of ``<folder>/rows/batch=N``, so its output appears atomically and a replay
    supersedes it. The output is in that version's ``kind=matched`` (direct matches) and ``kind=redeemed`` (expanded
    placeholders) partitions.
    """
    spark, path = left.sparkSession, f"{folder}/rows"
    sides = {"left_crowd": left, "right_crowd": right}
    (left_input, right_input), hot_dfs = zip(
        *[
            _split_hot_keys(df, key, side, hot_key_threshold)
            for side, df in sides.items()
        ]
    )
    kind = when(coalesce(*sides).isNull(), "matched").otherwise("ticketed")
    joined_df = left_input.join(right_input, key).withColumn("kind", kind)
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
        hot_dfs,
        joined_df,
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        with Versions(spark, f"{path}/batch={batch_id}").new() as version_path:

            def get_batch_path(requested_id: int) -> str:
                return (
                    version_path
                    if requested_id == batch_id
                    else Versions(spark, f"{path}/batch={requested_id}").current()
                )

            pairs = (
                write_folder(batch_df, version_path, ["kind"])
                .filter(col("kind") == "ticketed")
                .drop("kind")
            )
            if "kind=ticketed" in files.entries(spark, version_path):
                for side, df in sides.items():
                    pairs = _redeem(
                        pairs, key, side, df.drop(key).columns, get_batch_path
                    )
                write_folder(pairs, f"{version_path}/kind=redeemed")

    def read_output() -> DataFrame:
        schema = combined_df.drop("kind", *sides).schema
        folders = _list_pair_folders(spark, path)
        return (
            spark.read.schema(schema).parquet(*folders)
            if folders
            else create_literal_table(spark, [], schema)
        )

    # Pin this setting, or Spark sizes file splits by the executor count, which may change between the two scans.
    min_partitions = spark.conf.get("spark.sql.files.minPartitionNum", None) or str(
        spark.sparkContext.defaultParallelism
    )
    settings = {
        "spark.sql.files.minPartitionNum": min_partitions,
        "spark.sql.streaming.join.stateFormatVersion": "3",
    }
    return StreamJob(
        spark, for_each_batch(combined_df, write_batch), folder, read_output, settings
    )
