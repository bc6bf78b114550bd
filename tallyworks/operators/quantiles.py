"""Exact quantiles computed without holding a group's values in memory."""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, lit, when

from tallyworks.operators.ordering import running_total


def _interpolated_quantile(fraction: float) -> Column:
    """Return an aggregate expression for a group's linearly interpolated quantile at ``fraction``."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A quantile must be from 0 to 1, not {fraction}")
    position = lit(Decimal(str(fraction))) * (col("total") - 1)
    lower = F.min(when(col("running") > floor(position), col("value")))
    upper = F.min(when(col("running") > ceil(position), col("value")))
    weight = F.max(position % 1)
    return (
        when(lower == upper, lower)
        .otherwise(lower * (1 - weight) + upper * weight)
        .cast("double")
    )


def quantiles_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    extra_aggs: Sequence[Column] = (),
    few_values: bool = False,
) -> DataFrame:
    """Compute linearly interpolated quantiles per key from a frequency table of ``value`` and count ``n``.

    ``quantiles`` maps output column names to fractions, and ``extra_aggs`` adds other aggregates over the counts.
    Set ``few_values`` when cardinality per key is bounded by the domain, as with day counts. A plain window
    is then sufficient, which saves a shuffle and a checkpoint.
    """
    if few_values:
        running_window = Window.partitionBy(*keys).orderBy("value")
        full_window = running_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        cumulative_counts = counts.withColumns(
            {
                "running": F.sum("n").over(running_window),
                "total": F.sum("n").over(full_window),
            }
        )
    else:
        cumulative_counts = running_total(counts, keys, ["value"], "n")
    quantile_aggs = [
        _interpolated_quantile(fraction).alias(name)
        for name, fraction in quantiles.items()
    ]
    return cumulative_counts.groupBy(*keys).agg(*extra_aggs, *quantile_aggs)


def mean_from_counts() -> Column:
    """Return an aggregate expression for the mean of ``value`` weighted by the count ``n``."""
    return F.sum(col("value") * col("n").cast("decimal(18,0)")).cast("double") / F.sum(
        "n"
    )
