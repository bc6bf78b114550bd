"""Calendar arithmetic on dates and timezone-naive timestamps. Results are independent of the session time zone."""

import calendar
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, date_format, floor, lit, make_date, pmod


def month_index(date_col: Column | str) -> Column:
    """Return the number of months since January of year 0, so consecutive months differ by one."""
    return F.year(date_col) * 12 + F.month(date_col) - 1


def month_start(index: Column) -> Column:
    """Convert a :func:`month_index` value to the first day of that month."""
    return make_date(floor(index / 12).cast("int"), pmod(index, lit(12)) + 1, lit(1))


def month_diff(start: Column | str, end: Column | str) -> Column:
    """Count the month boundaries between two dates, ignoring the day of month: 31 January to 1 February is 1."""
    return month_index(end) - month_index(start)


def format_month(date_col: Column | str) -> Column:
    """Format a date as ``MM-yyyy``, e.g. ``03-2020``."""
    return date_format(date_col, "MM-yyyy")


def end_of_month(run_date: date) -> date:
    """Return the last day of the month containing ``run_date``."""
    return run_date.replace(day=calendar.monthrange(run_date.year, run_date.month)[1])


def shift_months(run_date: date, months: int) -> date:
    """Shift ``run_date`` by whole months, clamping to the last day of the target month."""
    year, month = divmod(run_date.year * 12 + run_date.month - 1 + months, 12)
    month_end = end_of_month(date(year, month + 1, 1))
    return month_end.replace(day=min(run_date.day, month_end.day))


def in_trailing_period(timestamp: Column, as_of: date, months: int = 12) -> Column:
    """Check whether ``timestamp`` is within the ``months`` before ``as_of``. Both bounds are inclusive, at midnight."""
    return timestamp.between(shift_months(as_of, -months), as_of)


def fiscal_year(date_col: Column | str, start_month: int = 7) -> Column:
    """Return the fiscal year, named for the calendar year in which it ends. By default, July 2020 is in FY2021."""
    if not 1 <= start_month <= 12:
        raise ValueError(f"start_month must be from 1 to 12, not {start_month}")
    return F.year(add_months(date_col, (13 - start_month) % 12))
