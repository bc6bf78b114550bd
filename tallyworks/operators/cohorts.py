"""Monthly cohorts. A user's cohort is the calendar month of their earliest row in the input.

Rows with a null user or timestamp are dropped. With ``by``, cohorts are computed separately for each segment.
Activity is aggregated by month before any window, so even the most active user contributes one row per month.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tallyworks.functions.dates import month_index, month_start
from tallyworks.operators.joins import detect_skewed_values, salted_join
from tallyworks.operators.measures import percent_of_first


def _with_month(df: DataFrame, user_col: str, ts_col: str) -> DataFrame:
    return df.filter(col(user_col).isNotNull() & col(ts_col).isNotNull()).withColumn(
        "_month", month_index(ts_col)
    )


def _with_cohort_offset(df: DataFrame) -> DataFrame:
    first_month = col("_first")
    cohort_cols = {
        "cohort_month": month_start(first_month),
        "retention_month": col("_month") - first_month,
    }
    return df.withColumns(cohort_cols).drop("_month", "_first")


def assign_cohort(df: DataFrame, user_col: str, ts_col: str) -> DataFrame:
    """Add the user's ``cohort_month`` and the months elapsed since then (``retention_month``) to each row."""
    activity = _with_month(df, user_col, ts_col)
    first_months = activity.groupBy(user_col).agg(F.min("_month").alias("_first"))
    assigned = _with_cohort_offset(
        salted_join(
            activity,
            first_months,
            [user_col],
            hot=detect_skewed_values(activity, [user_col]),
        )
    )
    return assigned.select(*df.columns, "cohort_month", "retention_month")


def user_months(
    df: DataFrame,
    user_col: str,
    ts_col: str,
    by: Sequence[str] = (),
    measures: Sequence[Column] = (),
) -> DataFrame:
    """Return one row per user and active month, with ``cohort_month``, ``retention_month`` and any ``measures``."""
    activity = _with_month(df, user_col, ts_col)
    keys = [*by, user_col, "_month"]
    monthly = (
        activity.groupBy(*keys).agg(*measures)
        if measures
        else activity.select(*keys).distinct()
    )
    return _with_cohort_offset(
        monthly.withColumn(
            "_first", F.min("_month").over(Window.partitionBy(*by, user_col))
        )
    )


def with_retention_pct(user_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``retention_pct``: each month's ``users`` as an integer percentage of the cohort's first month."""
    retention = percent_of_first(
        user_counts, [*by, "cohort_month"], "retention_month", "users", "retention_pct"
    )
    return retention.withColumn("retention_pct", col("retention_pct").cast("int"))


def cohort_retention(
    df: DataFrame, user_col: str, ts_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return distinct ``users`` and ``retention_pct`` per cohort and retention month, omitting inactive months."""
    grouped = user_months(df, user_col, ts_col, by).groupBy(
        *by, "cohort_month", "retention_month"
    )
    return with_retention_pct(grouped.agg(count("*").alias("users")), by)
