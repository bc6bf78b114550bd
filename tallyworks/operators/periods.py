"""Date-based filters and derived columns. The run date is always passed explicitly."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, coalesce, to_date

from tallyworks.functions.dates import fiscal_year, in_trailing_period, shift_months


def with_fiscal_year(
    df: DataFrame, col: str, start_month: int = 7, name: str = "fy"
) -> DataFrame:
    """Add the fiscal year of ``col``, labelled by the calendar year in which it ends."""
    return df.withColumn(name, fiscal_year(col, start_month))


def with_expiry(
    df: DataFrame,
    start_col: str,
    expiry_col: str,
    months: int = 12,
    name: str = "expiry",
) -> DataFrame:
    """Add the expiry date from ``expiry_col``, falling back to ``months`` after ``start_col`` when it is null."""
    return df.withColumn(
        name, coalesce(to_date(expiry_col), add_months(start_col, months))
    )


def within_trailing(
    df: DataFrame, col: str, as_of: date, months: int = 12
) -> DataFrame:
    """Keep rows from midnight ``months`` before ``as_of`` through midnight of ``as_of``."""
    return df.filter(in_trailing_period(F.col(col), as_of, months))


def stale_before(df: DataFrame, col: str, as_of: date, months: int = 12) -> DataFrame:
    """Keep rows dated strictly more than ``months`` before ``as_of``. Rows with a null date are dropped."""
    return df.filter(F.col(col) < shift_months(as_of, -months))


def active_since(
    df: DataFrame, end_col: str, as_of: date, months: int = 12
) -> DataFrame:
    """Keep rows that end on or after the first of the month ``months`` before ``as_of``."""
    return df.filter(F.col(end_col) >= shift_months(as_of, -months).replace(day=1))
