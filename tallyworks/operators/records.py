"""Row-level operators for deduplication, duplicate detection, replication and unions.

Null sorts as the lowest value in all orderings.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    desc_nulls_last,
    explode,
    lead,
    least,
    lit,
    rank,
    row_number,
    sequence,
    struct,
)

from tallyworks.session import get_shuffle_partitions

COPIES_PER_CHUNK = 100_000


def duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return duplicated non-null keys with their number of ``occurrences``. Supports streaming DataFrames."""
    key_counts = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("occurrences"))
    )
    return key_counts.filter(F.col("occurrences") > 1)


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate to the latest row per key by ``order_by``, breaking ties on the remaining columns.

    Uses an aggregation, so each task shuffles only one candidate per key. Supports streaming DataFrames.
    """
    tiebreak_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *tiebreak_cols)).alias("_latest")
    )
    return latest.select(*keys, "_latest.*").select(*df.columns)


def latest_with_ties(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the distinct latest rows per key by ``order_by``, including ties.

    Exact duplicates are removed first, and Spark applies the rank limit before the shuffle, so the final task
    for a key receives only the top-ranked rows from each partition.
    """
    window = Window.partitionBy(*keys).orderBy(
        *[desc_nulls_last(name) for name in order_by]
    )
    ranked = df.distinct().withColumn("_rank", rank().over(window))
    return ranked.filter(F.col("_rank") == 1).drop("_rank")


def preferred_latest(
    df: DataFrame, keys: Sequence[str], is_preferred: Column, order_by: Sequence[str]
) -> DataFrame:
    """Apply :func:`latest_with_ties` to each key's rows matching ``is_preferred``, or to all its rows if none match."""
    flagged = df.withColumn("_preferred", coalesce(is_preferred, lit(False)))
    return latest_with_ties(flagged, keys, ["_preferred", *order_by]).drop("_preferred")


def first_with_next_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    lead_cols: Mapping[str, str],
) -> DataFrame:
    """Return the first row per key in ascending order, with selected values from the second row.

    ``lead_cols`` maps source columns in the second row to output columns, which are null for single-row keys.
    Columns outside ``order_by`` break ties. Each partition shuffles at most two rows per key.
    """
    sort_cols = [
        *order_by,
        *(name for name in df.columns if name not in (*keys, *order_by)),
    ]
    window = Window.partitionBy(*keys).orderBy(*sort_cols)
    first_two_rows = df.withColumn("_place", row_number().over(window)).filter(
        F.col("_place") <= 2
    )
    lead_exprs = {alias: lead(name).over(window) for name, alias in lead_cols.items()}
    return (
        first_two_rows.withColumns(lead_exprs)
        .filter(F.col("_place") == 1)
        .drop("_place")
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column.

    Large counts are split into chunks and repartitioned across the cluster before being exploded.
    """
    count = F.col(count_col).cast("long")
    chunk_starts = sequence(
        lit(0).cast("long"), count - 1, lit(COPIES_PER_CHUNK).cast("long")
    )
    chunks = df.filter(count > 0).withColumn("_start", explode(chunk_starts))
    # Chunks are tiny until exploded, so AQE would coalesce them without an explicit partition count.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    chunk_size = least(count - F.col("_start"), lit(COPIES_PER_CHUNK)).cast("int")
    return (
        chunks.repartition(num_partitions, *chunks.columns)
        .withColumn("_copy", explode(array_repeat(lit(True), chunk_size)))
        .drop(count_col, "_start", "_copy")
    )


def stack_blocks(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column position, keeping duplicate rows.

    Column names come from the widest input, narrower inputs are right-padded with nulls, and ``block_no`` is
    the 1-based input index. Columns whose types differ between inputs are cast to string.
    """
    if not dfs:
        raise ValueError("stack_blocks needs at least one block")
    names = max((df.columns for df in dfs), key=len)
    types = []
    for position in range(len(names)):
        input_types = {
            df.schema[position].dataType for df in dfs if position < len(df.columns)
        }
        types.append(input_types.pop() if len(input_types) == 1 else "string")

    def align_schema(block_no: int, df: DataFrame) -> DataFrame:
        cols = [df[position] for position in range(len(df.columns))]
        cols += [lit(None)] * (len(names) - len(cols))
        cast_cols = [
            col.cast(dtype).alias(name) for col, dtype, name in zip(cols, types, names)
        ]
        return df.select(lit(block_no).alias("block_no"), *cast_cols)

    return reduce(
        DataFrame.union,
        [align_schema(block_no, df) for block_no, df in enumerate(dfs, start=1)],
    )
