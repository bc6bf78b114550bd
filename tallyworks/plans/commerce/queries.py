"""Commerce reports over a folder containing the ``companies`` and ``company_orders`` tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators.cohorts import assign_cohort
from tallyworks.plans.commerce import (
    forecast,
    marts,
    orders,
    retention,
    sketches,
    spend,
)
from tallyworks.scratch import resolve_store_path
from tallyworks.sources.sinks import publish
from tallyworks.sources.tables import read_table, read_tables

RUN_DATE = date(2021, 10, 1)


def _read_sources(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_tables(spark, folder, "companies", "company_orders")


def _unified_mart(spark: SparkSession, folder: str) -> DataFrame:
    return marts.order_mart(*_read_sources(spark, folder))


def cohort_retention(spark: SparkSession, folder: str, vertical: int = 1) -> DataFrame:
    """Compute the share of each monthly buyer cohort that reorders in each later month, for one vertical."""
    return retention.vertical_retention(*_read_sources(spark, folder), vertical)


def order_marts_build(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Rebuild the vertical and unified marts and return the unified mart."""
    return marts.build_marts(
        *_read_sources(spark, folder), resolve_store_path(spark, store, "marts")
    )


def order_cohort_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order of a known company with its buyer's cohort and its month offset from that cohort."""
    matched_orders = (
        _unified_mart(spark, folder)
        .withColumnRenamed("id", "company_id")
        .select(*orders.ORDER_COLUMNS)
    )
    return assign_cohort(matched_orders, marts.BUYER, marts.ORDER_TIME)


def company_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly cohort retention per company."""
    return retention.retention_by_company(_unified_mart(spark, folder))


def cohort_spend_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each cohort's monthly spend relative to its first month, with cumulative spend per buyer."""
    return retention.spend_retention(_unified_mart(spark, folder))


def vertical_monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate monthly orders, spend and new, retained and returned buyers per business type."""
    return retention.monthly_activity(_unified_mart(spark, folder))


def retention_forecast(
    spark: SparkSession, folder: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Forecast returning buyers per cohort and vertical for each of the next twelve months."""
    return forecast.forecast_retention(_unified_mart(spark, folder), as_of)


def retention_forecast_backtest(
    spark: SparkSession, folder: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Backtest the retention forecast and report its error over the last twelve months."""
    return forecast.backtest(_unified_mart(spark, folder), as_of)


def approx_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate retention across all verticals, counting distinct buyers with mergeable sketches."""
    return sketches.estimated_retention(
        sketches.cohort_sketches(_unified_mart(spark, folder))
    )


def approx_trailing_active_users(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Store a buyer sketch per company and month, and estimate trailing-year buyers from the sketches alone."""
    monthly_sketches = sketches.monthly_buyer_sketches(_unified_mart(spark, folder))
    return sketches.trailing_buyers(
        publish(monthly_sketches, resolve_store_path(spark, store, "buyer-sketches"))
    )


def orders_quarantine(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Store valid orders and quarantine invalid ones; return the quarantined rows with their rejection reasons."""
    companies, raw_orders = _read_sources(spark, folder)
    _, quarantined = orders.quarantine_orders(
        raw_orders, companies, resolve_store_path(spark, store, "checked-orders")
    )
    return quarantined


def duplicate_orders_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicated order ids, distinguishing exact duplicates from conflicting versions."""
    return orders.find_duplicate_orders(read_table(spark, folder, "company_orders"))


def order_spend_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact quartiles and mean of order value per company."""
    return spend.spend_quartiles(read_table(spark, folder, "company_orders"))


def lapsed_user_ranking(
    spark: SparkSession, folder: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Return all buyers without an order for over a year, ranked by total spend."""
    return spend.lapsed_buyers(read_table(spark, folder, "company_orders"), as_of)
