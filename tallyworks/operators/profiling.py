"""Descriptive statistics for multiple columns, returned in long format keyed by ``column_name``.

Nulls are ignored and values are compared exactly.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    collect_list,
    count,
    create_map,
    explode,
    floor,
    get,
    least,
    lit,
    map_from_entries,
    max_by,
    percentile_approx,
    posexplode,
    sequence,
    struct,
    try_element_at,
    when,
)

from tallyworks.operators.quantiles import quantiles_from_counts
from tallyworks.sources.tables import create_literal_table


def _unpivot(
    df: DataFrame, cols: Sequence[str], as_type: str | None = None
) -> DataFrame:
    """Unpivot ``cols`` into ``(column_name, value)`` rows."""
    typed = df.select(
        *[F.col(name).cast(as_type) if as_type else name for name in cols]
    )
    return typed.unpivot([], list(cols), "column_name", "value")


def _count_values(long_df: DataFrame) -> DataFrame:
    return long_df.groupBy("column_name", "value").agg(count("*").alias("n"))


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the number of ``rows`` and ``columns``."""
    return df.agg(
        count("*").alias("rows"), lit(len(df.columns)).cast("long").alias("columns")
    )


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return the count ``n`` of each ``value`` per column, with values cast to string."""
    return _count_values(
        _unpivot(df, cols, "string").filter(F.col("value").isNotNull())
    )


def numeric_value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return :func:`value_counts` for numeric columns without casting values to string."""
    return _count_values(_unpivot(df, cols).filter(F.col("value").isNotNull()))


def most_frequent(counts: DataFrame) -> DataFrame:
    """Filter :func:`value_counts` output to the highest count per column, including ties."""
    max_counts = counts.groupBy("column_name").agg(F.max("n").alias("n"))
    # Small enough to broadcast: one row per column.
    return counts.join(broadcast(max_counts), ["column_name", "n"], "left_semi").select(
        *counts.columns
    )


def column_modes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return all modes of each column as ``value`` and count ``n``. For example, 1, 1, 4, 4 has two modes."""
    return most_frequent(value_counts(df, cols))


def column_means(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Return the ``mean`` of each numeric column, or null if it has no values."""
    means = df.agg(*[avg(F.col(name).cast("double")).alias(name) for name in cols])
    return _unpivot(means, cols).withColumnRenamed("value", "mean")


def column_quantiles(df: DataFrame, cols: Sequence[str], q: float = 0.5) -> DataFrame:
    """Return the exact, linearly interpolated ``quantile`` of each numeric column, or null if it has no values."""
    return pad_missing_statistics(
        quantiles_from_counts(
            numeric_value_counts(df, cols), ["column_name"], {"quantile": q}
        ),
        cols,
    )


def pad_missing_statistics(statistics: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Add a row of nulls for each of ``cols`` missing from ``statistics``."""
    column_names = create_literal_table(
        statistics.sparkSession, [(name,) for name in cols], "column_name string"
    )
    return column_names.join(statistics, "column_name", "left")


def approx_percentiles(
    df: DataFrame,
    cols: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.0002,
) -> DataFrame:
    """Compute an ``estimate`` of each percentile ``pct`` over each column's ``n`` values, in a single pass.

    Each estimate is an actual column value with a rank error of at most ``rank_error * n``.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = (
        _unpivot(df, cols)
        .groupBy("column_name")
        .agg(
            count("value").alias("n"),
            percentile_approx("value", fractions, round(1 / rank_error)).alias(
                "estimates"
            ),
        )
    )
    exploded = pad_missing_statistics(summaries, cols).select(
        "*", posexplode(lit(list(percentiles))).alias("i", "pct")
    )
    return exploded.select(
        "column_name", "pct", "n", get("estimates", F.col("i")).alias("estimate")
    ).fillna(0, "n")


def frequent_values(
    df: DataFrame, cols: Sequence[str], share: float = 0.005
) -> DataFrame:
    """Return each ``value`` with a relative frequency of at least ``share`` in its column, and its count ``n``.

    The columns must have a common type. The first pass builds a heavy-hitters sketch with ``2 / share`` counters
    per column, which has no false negatives. The second pass counts only those candidates, so the long tail of
    rare values is never shuffled, regardless of cardinality.
    """
    if not 0.0002 <= share <= 1:
        raise ValueError(f"share must be from 0.0002 to 1, not {share}")
    sketches = df.stat.freqItems(list(cols), share / 2).toDF(*cols)
    candidates = _unpivot(sketches, cols).select(
        "column_name", explode("value").alias("value")
    )
    # Small enough to broadcast: at most 2 / share rows per column.
    candidate_lookup = broadcast(candidates.withColumn("listed", lit(True)))

    long_df = (
        _unpivot(df, cols)
        .filter(F.col("value").isNotNull())
        .join(candidate_lookup, ["column_name", "value"], "left")
    )
    counts = _count_values(
        long_df.withColumn("value", when(F.col("listed"), F.col("value")))
    )
    shares = counts.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy("column_name"))
    )
    return shares.filter(F.col("value").isNotNull() & (F.col("share") >= share)).drop(
        "share"
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Return each column's row count, null count, exact distinct count, mode frequency and number of modes."""
    counts = _count_values(_unpivot(df, df.columns, "string"))
    frequency_counts = counts.groupBy(
        "column_name", "n", F.col("value").isNotNull().alias("known")
    ).count()
    is_not_null = F.col("known")
    num_values = F.col("count")
    profile = frequency_counts.groupBy("column_name").agg(
        F.sum(F.col("n") * num_values).alias("row_count"),
        F.sum(when(~is_not_null, F.col("n"))).alias("null_count"),
        F.sum(when(is_not_null, num_values)).alias("distinct_count"),
        F.max(when(is_not_null, F.col("n"))).alias("mode_frequency"),
        max_by(num_values, when(is_not_null, F.col("n"))).alias("mode_count"),
    )
    return pad_missing_statistics(profile, df.columns).fillna(0)


def histograms(
    counts: DataFrame, bins: Mapping[str, int], tolerance: float = 0.0
) -> DataFrame:
    """Compute counts ``n`` in equal-width bins between each column's minimum and maximum, including empty bins.

    ``counts`` is the output of :func:`numeric_value_counts` or :func:`value_counts`. ``bins`` maps each requested
    ``column_name`` to its number of bins. All histograms share one query plan and one evaluation of ``counts``.

    Each ``bin``, numbered from 1, includes its ``lower_edge``; the last also includes its ``upper_edge``. A
    value within ``tolerance`` below an edge is treated as on that edge. The range of a constant column is
    extended by 0.5 on each side, and a column with no values produces no bins.
    """
    if min(bins.values(), default=0) < 1:
        raise ValueError(f"Every histogram needs at least one bin, unlike {dict(bins)}")
    column_name = F.col("column_name")
    num_bins = create_map(*[lit(part) for entry in bins.items() for part in entry])[
        column_name
    ]
    values = (
        counts.filter(column_name.isin(list(bins)))
        .withColumn("value", F.col("value").try_cast("double"))
        .dropna()
    )

    margin = when(F.min("value") == F.max("value"), 0.5).otherwise(0.0)
    bound_exprs = [
        (F.min("value") - margin).alias("low"),
        (F.max("value") + margin).alias("high"),
    ]
    # Reference the counts here too, so both join branches have the same subplan and reuse one scan and shuffle.
    bounds = (
        values.groupBy(column_name)
        .agg(*bound_exprs, F.sum("n").alias("total"))
        .filter(F.col("total") > 0)
    )

    low = F.col("low")
    high = F.col("high")
    bin_number = F.col("bin")
    # Multiply before dividing to avoid rounding errors for integers that fall on a bin edge.
    raw_bin = floor((F.col("value") - low + tolerance) * num_bins / (high - low)) + 1
    # Only one row per column is broadcast, and the final task receives only one row per bin.
    all_bins = (
        values.join(broadcast(bounds), "column_name")
        .groupBy(column_name, low, high, least(raw_bin, num_bins).alias("bin"))
        .agg(F.sum("n").alias("n"))
        .coalesce(1)
        .groupBy(column_name, low, high)
        .agg(map_from_entries(collect_list(struct(bin_number, "n"))).alias("counts"))
        .withColumn("bin", explode(sequence(lit(1), num_bins)))
    )
    return all_bins.select(
        column_name,
        bin_number,
        (low + (high - low) * (bin_number - 1) / num_bins).alias("lower_edge"),
        when(bin_number == num_bins, high)
        .otherwise(low + (high - low) * bin_number / num_bins)
        .alias("upper_edge"),
        coalesce(try_element_at("counts", bin_number), lit(0)).alias("n"),
    )


def histogram(
    df: DataFrame,
    col: str,
    bins: int = 10,
    tolerance: float = 0.0,
    weight_col: str | None = None,
) -> DataFrame:
    """Compute :func:`histograms` for one column in two scans, without shuffling its values at any cardinality.

    Rows are weighted by ``weight_col`` if given; otherwise each row counts once.
    """
    # A plain literal would be constant-folded, leaving the join to the column bounds without a join key.
    long_df = df.select(explode(lit([col])), col, weight_col or lit(1)).toDF(
        "column_name", "value", "n"
    )
    return histograms(long_df, {col: bins}, tolerance).drop("column_name")
