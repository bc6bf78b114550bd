"""Approximate distinct buyer counts from HyperLogLog sketches, which are compact and, unlike counts, mergeable."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    trunc,
)

from tallyworks.functions.dates import month_index
from tallyworks.operators.cohorts import user_months, with_retention_pct
from tallyworks.plans.commerce.marts import BUYER, ORDER_TIME

# 2^13 registers: at most 8 KB per sketch, for a standard error of about 1.2%.
REGISTER_BITS = 13


def _buyer_sketch() -> Column:
    return hll_sketch_agg(BUYER, REGISTER_BITS).alias("buyers")


def monthly_buyer_sketches(mart: DataFrame) -> DataFrame:
    """Build one ``buyers`` sketch per company and month. Only sketches are shuffled."""
    valid_orders = mart.dropna(subset=[BUYER, ORDER_TIME])
    month = trunc(ORDER_TIME, "month").alias("order_month")
    return valid_orders.groupBy(col("id").alias("company_id"), month).agg(
        _buyer_sketch()
    )


def trailing_buyers(sketches: DataFrame, months: int = 12) -> DataFrame:
    """Estimate distinct buyers per company for each month and for the ``months``-month window ending with it."""
    trailing_window = (
        Window.partitionBy("company_id")
        .orderBy(month_index("order_month"))
        .rangeBetween(1 - months, 0)
    )
    return sketches.select(
        "company_id",
        "order_month",
        hll_sketch_estimate("buyers").alias("month_users"),
        hll_sketch_estimate(hll_union_agg("buyers").over(trailing_window)).alias(
            "trailing_users"
        ),
    )


def cohort_sketches(mart: DataFrame) -> DataFrame:
    """Build one ``buyers`` sketch per exact cohort and month offset. Sketches can be rolled up to quarters or years."""
    return (
        user_months(mart, BUYER, ORDER_TIME)
        .groupBy("cohort_month", "retention_month")
        .agg(_buyer_sketch())
    )


def estimated_retention(sketches: DataFrame) -> DataFrame:
    """Estimate retention from :func:`cohort_sketches`, capped at 100% as an estimate can exceed the cohort size."""
    estimates = sketches.select(
        "cohort_month", "retention_month", hll_sketch_estimate("buyers").alias("users")
    )
    return with_retention_pct(estimates).withColumn(
        "retention_pct", least("retention_pct", lit(100))
    )
