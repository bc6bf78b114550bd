"""Buyer retention forecasting by cohort.

A cohort's retention rate at a given age is modelled as its vertical's retention curve times a cohort-specific
scale factor (the level). The curve is estimated from cohorts that have reached that age, and the level from the
cohort's recent retention relative to the curve. Orders are scanned once; the model operates on one row per
vertical, cohort and month.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    last,
    least,
    lit,
    log,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from tallyworks.functions.amounts import safe_divide
from tallyworks.functions.dates import month_diff
from tallyworks.operators.cohorts import cohort_retention
from tallyworks.plans.commerce.marts import BUYER, ORDER_TIME, VERTICALS
from tallyworks.scratch import stage

# Data is sparse at high cohort ages, so the curve pools ages within this percentage of each other.
AGE_POOLING_PERCENT = 10

# Lookback window, in months, for estimating a cohort's level. The prior adds a pseudo-count of visits that
# match the curve exactly, shrinking the level towards 1 so that small cohorts do not overfit to noise.
LEVEL_MONTHS = 6
LEVEL_PRIOR_VISITS = 100

_COHORT = ("business_type", "cohort_month")


def _build_cohort_timeline(
    mart: DataFrame, as_of: date, horizon: int, held_out: int
) -> DataFrame:
    """Build one row per cohort and month, including inactive months, up to ``horizon`` months after the cutoff.

    The cutoff is ``held_out`` months before the last month completed by ``as_of``.
    """
    if horizon < 1:
        raise ValueError(f"The horizon must be at least one month, not {horizon}")
    history = mart.filter(
        col("business_type").isin(*VERTICALS) & (col(ORDER_TIME) < as_of.replace(day=1))
    )
    users_by_age = map_from_entries(
        collect_list(struct("retention_month", "users"))
    ).alias("users_by_age")
    cohorts = stage(
        cohort_retention(history, BUYER, ORDER_TIME, ["business_type"])
        .groupBy(*_COHORT)
        .agg(users_by_age)
    )

    age_at_cutoff = month_diff("cohort_month", lit(as_of)) - 1 - held_out
    eligible_cohorts = cohorts.filter(age_at_cutoff >= 0).withColumn(
        "age_at_cutoff", age_at_cutoff
    )
    cohort_months = eligible_cohorts.withColumn(
        "retention_month", explode(sequence(lit(1), col("age_at_cutoff") + horizon))
    )
    return cohort_months.select(
        *_COHORT,
        "retention_month",
        (col("retention_month") - col("age_at_cutoff")).alias("months_ahead"),
        col("users_by_age")[0].alias("cohort_users"),
        coalesce(try_element_at("users_by_age", "retention_month"), lit(0)).alias(
            "users"
        ),
        coalesce(try_element_at("users_by_age", "age_at_cutoff"), lit(0)).alias(
            "users_at_cutoff"
        ),
    )


def _forecast_rates(timeline: DataFrame) -> DataFrame:
    """Return the months after the cutoff with a ``forecast_rate`` estimated from data up to the cutoff."""
    months_ahead = col("months_ahead")
    pooling_window = (
        Window.partitionBy("business_type")
        .orderBy(F.round(log("retention_month") * 100).cast("int"))
        .rangeBetween(-AGE_POOLING_PERCENT, AGE_POOLING_PERCENT)
    )
    totals_by_age = timeline.groupBy("business_type", "retention_month").agg(
        F.sum(when(months_ahead <= 0, col("users"))).alias("returned"),
        F.sum(when(months_ahead <= 0, col("cohort_users"))).alias("exposed"),
    )
    pooled_rates = totals_by_age.withColumn(
        "rate",
        safe_divide(
            F.sum("returned").over(pooling_window),
            F.sum("exposed").over(pooling_window),
        ),
    )
    # Forward-fill the rate beyond the age of the oldest cohort.
    last_known_rate = last("rate", ignorenulls=True).over(
        Window.partitionBy("business_type").orderBy("retention_month")
    )
    curve = pooled_rates.select(
        "business_type",
        "retention_month",
        coalesce(last_known_rate, lit(0.0)).alias("rate"),
    )

    def sum_recent_with_prior(visits: Column) -> Column:
        recent_visits = when(
            months_ahead.between(1 - LEVEL_MONTHS, 0), visits
        ).otherwise(0)
        return (
            F.sum(recent_visits).over(Window.partitionBy(*_COHORT)) + LEVEL_PRIOR_VISITS
        )

    level = sum_recent_with_prior(col("users")) / sum_recent_with_prior(
        col("rate") * col("cohort_users")
    )
    return (
        timeline.join(curve, ["business_type", "retention_month"])
        .withColumn("forecast_rate", least(col("rate") * level, lit(1.0)))
        .withColumn("forecast_users", col("forecast_rate") * col("cohort_users"))
        .filter(months_ahead > 0)
    )


def forecast_retention(mart: DataFrame, as_of: date, horizon: int = 12) -> DataFrame:
    """Forecast the monthly retention rate and returning buyer count per vertical and cohort, starting at ``as_of``."""
    return _forecast_rates(
        _build_cohort_timeline(mart, as_of, horizon, held_out=0)
    ).select(
        *_COHORT,
        add_months("cohort_month", "retention_month").alias("forecast_month"),
        "retention_month",
        "cohort_users",
        "forecast_rate",
        "forecast_users",
    )


def backtest(mart: DataFrame, as_of: date, horizon: int = 12) -> DataFrame:
    """Hold out the ``horizon`` months before ``as_of``, forecast them, and return errors per vertical and month.

    The metric is WAPE: the sum of absolute errors across cohorts divided by the actual number of returning buyers.
    ``naive_error`` is the same metric for a baseline that repeats each cohort's last observed month.
    """

    def compute_wape(prediction_col: str) -> Column:
        return safe_divide(
            F.sum(F.abs(col(prediction_col) - col("users"))), F.sum("users")
        )

    holdout_forecasts = _forecast_rates(
        _build_cohort_timeline(mart, as_of, horizon, held_out=horizon)
    )
    return holdout_forecasts.groupBy("business_type", "months_ahead").agg(
        count("*").alias("cohorts"),
        F.sum("users").alias("actual_users"),
        F.sum("forecast_users").alias("forecast_users"),
        compute_wape("forecast_users").alias("forecast_error"),
        compute_wape("users_at_cutoff").alias("naive_error"),
    )
