"""Shared utilities for streaming jobs: the file source, starting and resuming queries, and running totals."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyworks.scratch import workspace
from tallyworks.session import session_settings
from tallyworks.sources import segments
from tallyworks.sources.files import is_folder
from tallyworks.sources.keyed import KeyedTable
from tallyworks.sources.sinks import write_folder
from tallyworks.sources.tables import SCHEMAS, read_stored_table
from tallyworks.sources.versions import Versions

# Use RocksDB because state without a watermark outgrows the heap. Row count tracking is disabled to avoid a lookup
# per write, and changelog checkpointing uploads only the state changes after each batch.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_file_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read Parquet files arriving in ``path`` as a stream, using the source table's declared schema."""
    if not is_folder(spark, path):
        raise NotADirectoryError(
            f"A stream of {table} needs a folder for files to arrive in, and {path} is none"
        )
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming query with a ``read`` callback that loads its stored output.

    Progress is checkpointed in ``<folder>/checkpoint``; a job created for the same folder resumes from there.
    """

    spark: SparkSession
    writer: DataStreamWriter
    folder: str
    read: Callable[[], DataFrame]
    settings: Mapping[str, str] = field(default_factory=dict)

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` (e.g. ``5 minutes``), or process available files and stop."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        with session_settings(self.spark, {**_ROCKSDB_STATE_CONF, **self.settings}):
            return self.writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/checkpoint"
            )

    def catch_up(self) -> DataFrame:
        """Process all available files and return the stored output."""
        query = self.start()
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()


def for_each_batch(
    stream_df: DataFrame, write_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``write_batch`` with each micro-batch and its ID, then cleans up staged data."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with workspace(batch_df.sparkSession):
            write_batch(batch_df, batch_id)

    return stream_df.writeStream.foreachBatch(process_batch)


def create_append_job(
    df: DataFrame, folder: str, partition_cols: Sequence[str] = ()
) -> StreamJob:
    """Create a job that appends each row to ``<folder>/rows`` exactly once, partitioned by ``partition_cols``."""
    spark, path = df.sparkSession, f"{folder}/rows"
    writer = (
        df.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_cols)
    )
    return StreamJob(
        spark,
        writer,
        folder,
        lambda: read_stored_table(spark, path, df.schema).drop(*partition_cols),
    )


def create_upsert_job(updates_df: DataFrame, table: KeyedTable) -> StreamJob:
    """Create a job that upserts the changed rows of a streaming aggregation into ``table``."""
    writer = for_each_batch(
        updates_df, lambda batch_df, _: table.merge(batch_df)
    ).outputMode("update")
    return StreamJob(updates_df.sparkSession, writer, table.folder, table.read)


def create_publish_job(
    stream_df: DataFrame,
    output_mode: str,
    transform: Callable[[DataFrame, int], DataFrame],
    schema: str,
    folder: str,
) -> StreamJob:
    """Create a job that transforms each micro-batch and publishes the result as a new version of ``<folder>/rows``.

    Versioning keeps the table readable at all times. ``output_mode`` applies to the streaming query.
    """
    spark = stream_df.sparkSession
    store = Versions(spark, f"{folder}/rows")

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        with store.new() as version_path:
            write_folder(transform(batch_df, batch_id), version_path)

    writer = for_each_batch(stream_df, publish_batch).outputMode(output_mode)
    return StreamJob(
        spark, writer, folder, lambda: read_stored_table(spark, store.path, schema)
    )


def add_to_totals(
    df: DataFrame, keys: Sequence[str], batch_id: int, store: Versions
) -> DataFrame:
    """Add a batch's increments to the running totals, then store and return the new totals.

    All columns other than ``keys`` are summed. The totals after the last two batches are retained as segments, which
    makes replays idempotent: a replayed batch always reads the same previous totals and is never double-counted.
    """
    value_fields = [field for field in df.schema if field.name not in keys]
    if batch_id > 0:
        previous_path = segments.get_partition_folders(
            store.spark, store.path, ["batch"]
        )[f"batch={batch_id - 1}"]
        df = df.union(df.sparkSession.read.schema(df.schema).parquet(previous_path))
    sum_exprs = [
        F.sum(field.name).cast(field.dataType).alias(field.name)
        for field in value_fields
    ]
    with segments.delivery(
        store, ["batch"], withdrawn=[f"batch={batch_id - 2}"]
    ) as version_path:
        return write_folder(
            df.groupBy(*keys).agg(*sum_exprs), f"{version_path}/batch={batch_id}"
        )
