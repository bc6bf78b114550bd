"""Buyer retention metrics computed from an order mart."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first_value,
    lag,
    lit,
    when,
)

from tallyworks.functions.amounts import MONEY_TOTAL, safe_divide
from tallyworks.functions.dates import format_month
from tallyworks.operators.cohorts import cohort_retention, user_months
from tallyworks.operators.measures import percent_of_first
from tallyworks.plans.commerce.marts import (
    BUYER,
    ORDER_TIME,
    UNIFIED,
    VERTICALS,
    order_mart,
    vertical_name,
)


def with_month_label(retention: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select the published retention columns, formatting the cohort month as ``MM-YYYY``."""
    return retention.select(
        *by,
        format_month("cohort_month").alias("month"),
        "retention_month",
        "users",
        "retention_pct"
    )


def vertical_retention(
    companies: DataFrame, orders: DataFrame, business_type: int | None
) -> DataFrame:
    """Compute the share of each monthly cohort that reorders in each later month, oldest cohort first."""
    retention = cohort_retention(
        order_mart(companies, orders, business_type), BUYER, ORDER_TIME
    )
    return with_month_label(retention.orderBy("cohort_month", "retention_month")).drop(
        "users"
    )


def retention_by_mart(mart: DataFrame) -> DataFrame:
    """Compute per-vertical and overall retention in a single pass over the unified mart."""
    in_vertical = col("business_type").isin(*VERTICALS)
    mart_names = when(in_vertical, array(vertical_name(), lit(UNIFIED))).otherwise(
        array(lit(UNIFIED))
    )
    retention = cohort_retention(
        mart.withColumn("mart", explode(mart_names)), BUYER, ORDER_TIME, ["mart"]
    )
    return with_month_label(retention, ["mart"])


def retention_by_company(mart: DataFrame) -> DataFrame:
    """Compute retention with cohorts assigned separately for each company."""
    return cohort_retention(
        mart.withColumnRenamed("id", "company_id"), BUYER, ORDER_TIME, ["company_id"]
    )


def _total(amount_col: str) -> Column:
    return coalesce(F.sum(amount_col), lit(0)).cast(MONEY_TOTAL).alias("spend")


def spend_retention(mart: DataFrame) -> DataFrame:
    """Compute each cohort's monthly spend, its percentage of first-month spend, and cumulative spend per buyer."""
    buyer_months = user_months(mart, BUYER, ORDER_TIME, measures=[_total("totalspend")])
    totals = buyer_months.groupBy("cohort_month", "retention_month").agg(
        _total("spend"), count("*").alias("users")
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("retention_month")
    spend_per_user = safe_divide(
        F.sum("spend").over(cohort_window), first_value("users").over(cohort_window)
    )
    with_spend_pct = percent_of_first(
        totals, ["cohort_month"], "retention_month", "spend", "spend_pct"
    )
    return with_spend_pct.withColumn("spend_per_user", spend_per_user).drop("users")


def monthly_activity(mart: DataFrame) -> DataFrame:
    """Aggregate orders, spend and buyers per business type and month.

    A buyer is new in their first month, retained if they also ordered the previous month, and returned otherwise.
    """
    measures = [count("*").alias("order_rows"), _total("totalspend")]
    buyer_months = user_months(mart, BUYER, ORDER_TIME, ["business_type"], measures)
    buyer_window = Window.partitionBy("business_type", BUYER).orderBy("retention_month")
    with_gap = buyer_months.withColumn(
        "pause", col("retention_month") - lag("retention_month").over(buyer_window)
    )
    order_month = add_months("cohort_month", "retention_month").alias("order_month")
    return with_gap.groupBy("business_type", order_month).agg(
        F.sum("order_rows").alias("order_rows"),
        _total("spend"),
        count_if(col("pause").isNull()).alias("new_users"),
        count_if(col("pause") == 1).alias("retained_users"),
        count_if(col("pause") > 1).alias("returned_users"),
    )
