"""Set operations on date intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, lit, stack


def _explode_boundaries(
    spans: DataFrame, keys: Sequence[str], delta_col: str
) -> DataFrame:
    deltas = stack(lit(2), col("start"), lit(1), col("stop"), lit(-1))
    return spans.filter(col("start") < col("stop")).select(
        *keys, deltas.alias("day", delta_col)
    )


def subtract_spans(
    required: DataFrame, covered: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the maximal date intervals per key that are in ``required`` but not in ``covered``.

    Intervals are half-open, ``[start, stop)``, and may overlap. Those that are empty or have a null bound
    are ignored. There is no range join: intervals are aggregated to one row per key and boundary day,
    so the work for a skewed key is bounded by the number of calendar days.
    """
    deltas = _explode_boundaries(required, keys, "wanted").unionByName(
        _explode_boundaries(covered, keys, "covered"), allowMissingColumns=True
    )
    daily_deltas = deltas.groupBy(*keys, "day").agg(
        F.sum("wanted").alias("wanted"), F.sum("covered").alias("covered")
    )

    window = Window.partitionBy(*keys).orderBy("day")
    is_gap = (F.sum("wanted").over(window) > 0) & (F.sum("covered").over(window) == 0)
    states = daily_deltas.fillna(0, ["wanted", "covered"]).withColumn("exposed", is_gap)
    transitions = states.withColumn(
        "flips", col("exposed") != lag("exposed", 1, False).over(window)
    ).filter("flips")
    gaps = transitions.withColumn("stop", lead("day").over(window)).filter("exposed")
    return gaps.select(*keys, col("day").alias("start"), "stop")
