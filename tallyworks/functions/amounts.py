"""Arithmetic on monetary amounts and counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, try_divide, when
from pyspark.sql.types import DecimalType

# Amounts are decimal(19,4). These are the result types of sum(amount) and sum(debit - credit).
MONEY_TOTAL = DecimalType(29, 4)
NET_TOTAL = DecimalType(30, 4)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is zero.

    Dividing high-precision decimals directly would limit the result to six decimal places.
    """
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_percent(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` as an integer, rounded half away from zero, or null if ``total`` is zero.

    Accepts integers or decimals and uses exact arithmetic: 23 out of 40 gives 58, whereas doubles would give 57.
    """
    magnitude = call_function("div", F.abs(part) * 200 + F.abs(total), F.abs(total) * 2)
    return when(
        total != 0, when((part < 0) == (total < 0), magnitude).otherwise(-magnitude)
    )
