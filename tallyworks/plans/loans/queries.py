"""Loan reports that read ``loans`` and ``schools`` from a source folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyworks.functions.dates import shift_months
from tallyworks.plans.loans import report, targets
from tallyworks.scratch import resolve_store_path
from tallyworks.sources.tables import read_table, read_tables

RUN_DATE = date(2021, 6, 15)


def _read_sources(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_tables(spark, folder, "loans", "schools")


def loan_sales_targets(
    spark: SparkSession, folder: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Rank lapsed schools without a payment plan by trailing-year loan volume."""
    return targets.sales_targets(*_read_sources(spark, folder), as_of)


def sales_targets_backfill(
    spark: SparkSession, folder: str, as_of: date = RUN_DATE, store: str | None = None
) -> DataFrame:
    """Backfill sales targets for the run date and the same day in each of the previous eleven months."""
    run_dates = [shift_months(as_of, -months_ago) for months_ago in range(12)]
    path = resolve_store_path(spark, store, "sales-targets")
    return targets.backfill_sales_targets(
        *_read_sources(spark, folder), run_dates, path
    )
