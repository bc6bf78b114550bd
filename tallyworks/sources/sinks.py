"""Idempotent writers that replace previous output, so an interrupted job can safely be rerun.

Each writes Parquet and returns a DataFrame over the stored data. Outputs are published as :mod:`versions`, so the
previous one stays readable until the new one is complete; read them with ``tables.read_stored_table``. These writers
never delete files from an earlier run or publish to a directory that contains anything other than previous output.
"""

from collections.abc import Collection, Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tallyworks.sources import catalog, segments
from tallyworks.sources.files import require_empty
from tallyworks.sources.tables import read_stored_table
from tallyworks.sources.versions import Versions


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def write_folder(df: DataFrame, path: str, by: Sequence[str] = ()) -> DataFrame:
    """Write to a new or empty directory, partitioned on the ``by`` columns. Raises if ``path`` is not empty.

    Intended for directories that are not read until the writer commits them, such as a table inside a new version.
    """
    require_empty(df.sparkSession, path)
    df.write.mode("append").partitionBy(*by).parquet(path)
    return _read_back(df, path)


def write_segments(df: DataFrame, by: Sequence[str], path: str) -> DataFrame:
    """Publish a new version at ``path``, partitioned on the ``by`` columns to allow partition pruning."""
    with Versions(df.sparkSession, path).new() as version_path:
        return write_folder(df, version_path, by)


def publish(df: DataFrame, path: str) -> DataFrame:
    """Publish a new unpartitioned version at ``path``, replacing both schema and data."""
    return write_segments(df, [], path)


def overwrite_partitions(
    df: DataFrame, by: Sequence[str], path: str, withdrawn: Collection[str] = ()
) -> DataFrame:
    """Atomically overwrite the partitions present in ``df`` and leave the others untouched.

    Existing partitions listed in ``withdrawn``, such as ``run_date=2021-06-15``, are dropped even if ``df`` has no
    rows for them.
    """
    with segments.delivery(
        Versions(df.sparkSession, path), by, withdrawn
    ) as version_path:
        df.write.partitionBy(*by).parquet(version_path)
    return read_stored_table(df.sparkSession, path, df.schema.toNullable()).select(
        *df.columns
    )


def write_report(
    sections: Mapping[str, DataFrame], path: str, as_of: date, source: str
) -> DataFrame:
    """Publish a full report partitioned by ``section``, adding ``run_date`` and ``source_name`` columns.

    Columns missing from a section are filled with nulls.
    """
    section_dfs = [
        df.select(lit(name).alias("section"), "*") for name, df in sections.items()
    ]
    report_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), section_dfs
    )
    output_df = report_df.withColumns(
        {"run_date": lit(as_of), "source_name": lit(source)}
    )
    return write_segments(output_df, ["section"], path)


def replace_table(df: DataFrame, table: str, path: str | None = None) -> DataFrame:
    """Create a catalog table from ``df``, or replace its schema and data once the write is complete.

    Versions are stored at ``path``, by default alongside the table's current files or in the warehouse.
    """
    with catalog.successor_of(df.sparkSession, table, path) as (
        staging_table,
        version_path,
    ):
        df.write.format("parquet").option("path", version_path).saveAsTable(
            staging_table
        )
    return df.sparkSession.table(table)


def reload_table(df: DataFrame, table: str) -> DataFrame:
    """Replace all rows of an existing catalog table, keeping its definition and matching columns by position.

    The data is written once, to a new version, so a failure partway through leaves the table unchanged.
    """
    with catalog.successor_of(df.sparkSession, table) as (staging_table, version_path):
        catalog.copy_table_definition(
            df.sparkSession, table, staging_table, version_path
        )
        df.write.insertInto(staging_table)
    return df.sparkSession.table(table)
