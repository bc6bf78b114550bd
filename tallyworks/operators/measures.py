"""Signed amounts, weighted averages and index numbers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, first_value, lit

from tallyworks.functions.amounts import safe_divide, rounded_percent


def with_signed_amount(
    df: DataFrame, debit_col: str, credit_col: str, output_col: str = "amount"
) -> DataFrame:
    """Add a column with debit minus credit, treating nulls as zero."""
    return df.withColumn(
        output_col, coalesce(debit_col, lit(0)) - coalesce(credit_col, lit(0))
    )


def weighted_sums(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Compute the partial sums for a weighted average, ``weight`` and ``weighted_value``, per key.

    Unlike averages, these can be joined, stored and re-aggregated with :func:`roll_up_weighted_sums`.
    """
    return df.groupBy(*keys).agg(
        F.sum(weight_col).alias("weight"),
        F.sum(col(weight_col) * col(value_col)).alias("weighted_value"),
    )


def roll_up_weighted_sums(sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Re-aggregate the output of :func:`weighted_sums` by ``keys``."""
    return sums.groupBy(*keys).agg(
        F.sum("weight").alias("weight"), F.sum("weighted_value").alias("weighted_value")
    )


def average_from_sums(sums: DataFrame) -> DataFrame:
    """Convert the output of :func:`weighted_sums` to ``weight`` and ``average``."""
    return sums.withColumn(
        "average", safe_divide(col("weighted_value"), col("weight"))
    ).drop("weighted_value")


def weighted_average(
    df: DataFrame, keys: Sequence[str], value_col: str, weight_col: str
) -> DataFrame:
    """Compute the total ``weight`` and weighted ``average`` per key.

    Rows with a null value still contribute their weight. The average is null where the weights sum to zero.
    """
    return average_from_sums(weighted_sums(df, keys, value_col, weight_col))


def percent_of_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    value_col: str,
    output_col: str = "percent",
) -> DataFrame:
    """Add ``value_col`` as a whole-number percentage of the first value in its series.

    Intended for aggregated series with one row per key and period.
    """
    window = Window.partitionBy(*keys).orderBy(order_by)
    return df.withColumn(
        output_col, rounded_percent(col(value_col), first_value(value_col).over(window))
    )
