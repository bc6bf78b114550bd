"""End-to-end commerce pipeline: CSV exports to stored tables, marts and retention."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.commerce.marts import build_marts, read_mart
from tallyworks.plans.commerce.retention import retention_by_mart
from tallyworks.sources.delimited import load_csv
from tallyworks.sources.sinks import publish, write_folder
from tallyworks.sources.tables import SCHEMAS, read_tables
from tallyworks.sources.versions import Versions

STEPS = ("load", "marts", "retention")
_SOURCES = ("companies", "company_orders")


def read_loaded_tables(spark: SparkSession, folder: str) -> list[DataFrame]:
    """Read the companies and orders tables from the last successful load into ``folder``."""
    return read_tables(spark, Versions(spark, f"{folder}/tables").current(), *_SOURCES)


def refresh_commerce(
    spark: SparkSession,
    companies_csv: str,
    orders_csv: str,
    folder: str,
    start_at: str = "load",
) -> DataFrame:
    """Rebuild the two source ``tables``, the ``marts`` and ``retention`` in ``folder``; return the retention table.

    Each step publishes atomically and reads only the previous step's stored output. An interrupted run can
    therefore be rerun from the beginning, or resumed at the interrupted step with ``start_at``.
    """
    if start_at not in STEPS:
        raise ValueError(f"start_at must be one of {STEPS}, not {start_at!r}")
    steps = STEPS[STEPS.index(start_at) :]

    if "load" in steps:
        # Commit both tables as one version, so a malformed line in either export leaves both unchanged.
        with Versions(spark, f"{folder}/tables").new() as version_path:
            for name, csv_path in zip(_SOURCES, (companies_csv, orders_csv)):
                write_folder(
                    load_csv(spark, csv_path, SCHEMAS[name]),
                    f"{version_path}/{name}.parquet",
                )
    if "marts" in steps:
        build_marts(*read_loaded_tables(spark, folder), f"{folder}/marts")
    return publish(
        retention_by_mart(read_mart(spark, f"{folder}/marts")), f"{folder}/retention"
    )
