"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    make_valid_utf8,
    pmod,
    sequence,
    sha2,
    struct,
    when,
    xxhash64,
)

from tallyworks.llm.arrays import BLOCK_BYTES
from tallyworks.operators.joins import detect_skewed_values, salted_join
from tallyworks.operators.key_filter import KeyFilter
from tallyworks.scratch import workspace
from tallyworks.session import session_settings


@contextmanager
def text_workspace(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Open a :func:`tallyworks.scratch.workspace` with the Arrow batch size capped just below two text blocks."""
    arrow_conf = {
        "spark.sql.execution.arrow.maxBytesPerBatch": str(int(1.9 * BLOCK_BYTES))
    }
    with workspace(spark) as persist_result, session_settings(spark, arrow_conf):
        yield persist_result


def sanitize_text(text: Column | str) -> Column:
    """Convert null to an empty string and replace invalid UTF-8 bytes so that tasks can decode the text."""
    return make_valid_utf8(coalesce(text, lit("")))


def digest(text: Column | str) -> Column:
    """Return a 128-bit content hash for identifying exact duplicates."""
    return sha2(coalesce(text, lit("")), 256).substr(1, 32)


def wrap_rows(df: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct and add ``columns`` alongside it, avoiding name collisions."""
    return df.select(
        struct("*").alias("row"),
        *[column.alias(name) for name, column in columns.items()]
    )


def unwrap_rows(df: DataFrame, **output_cols: Column) -> DataFrame:
    """Undo :func:`wrap_rows` and append ``output_cols``, replacing input columns with the same name."""
    names = [
        name
        for name in df.schema["row"].dataType.names
        if name.lower() not in output_cols
    ]
    input_cols = [col("row")[name].alias(name) for name in names]
    return df.select(
        *input_cols, *[column.alias(name) for name, column in output_cols.items()]
    )


def bounded_sample(df: DataFrame, size: int, *hash_cols: str) -> DataFrame:
    """Sample at most ``size`` rows, ordered by the hash of ``hash_cols`` and independent of partitioning.

    Rows are prefiltered by a hash threshold so that the data transferred does not grow with the number of tasks.
    """
    row_hash = xxhash64(*hash_cols)
    fraction = (1.1 * size + 100) / max(1, df.count())
    return df.filter(row_hash / 2.0**64 + 0.5 <= fraction).orderBy(row_hash).limit(size)


def split_by_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match the staged ``lookup_df`` on ``keys`` and rows that definitely do not.

    The latter can skip the join shuffle. If there are too many keys for a :class:`KeyFilter` to prune any rows, all
    rows are returned as candidates.
    """
    key_filter = KeyFilter(lookup_df, keys)
    if not key_filter.blocks:
        return df, df.limit(0)
    flagged_df = key_filter.mark(df, "known")
    return flagged_df.filter("known").drop("known"), flagged_df.filter(
        "NOT known"
    ).drop("known")


def sparse_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join ``df`` to a staged ``lookup_df`` that few rows match, skipping the shuffle for definite non-matches."""
    candidates_df, unmatched_df = split_by_keys(df, lookup_df, keys)
    return salted_join(candidates_df, lookup_df, keys, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def merge_spans(spans: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge overlapping or adjacent ``[start, stop)`` spans within each document.

    The number of distinct spans in a window partition is bounded by the document's length.
    """
    window = Window.partitionBy(*keys).orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = spans.withColumn(
        "opens",
        when(prev_max_stop.isNull() | (prev_max_stop < col("start")), col("start")),
    )
    merged_start = F.max("opens").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        flagged_df.withColumn("start", merged_start)
        .groupBy(*keys, "start")
        .agg(F.max("stop").alias("stop"))
    )


def tile_pairs(members: DataFrame, target_tile_cost: int) -> DataFrame:
    """Partition the pairwise comparisons within arbitrarily large groups into tasks of bounded size.

    ``members`` is a staged DataFrame with ``group``, ``node``, ``cost`` and boolean ``probe`` columns. Probes must be
    compared with every member of their group; non-probes need not be compared with each other. Probes and non-probes
    are hash-partitioned separately into tiles costing about ``target_tile_cost``. Each member is returned with its
    ``tile`` once per tile pair (``low``, ``high``) it belongs to, so any two members to be compared share exactly one.
    """
    is_probe = col("probe")

    def count_tiles(condition: Column) -> Column:
        return least(
            ceil(F.sum(when(condition, col("cost")).otherwise(0)) / target_tile_cost),
            count_if(condition),
        )

    tile_counts = members.groupBy("group").agg(
        count_tiles(is_probe).alias("probes"),
        count_tiles(~is_probe).alias("others"),
        count("*"),
    )
    tile_counts = tile_counts.toDF("group", "probes", "others", "members").filter(
        "probes > 0 AND members > 1"
    )
    joined_df = salted_join(
        members, tile_counts, ["group"], hot=detect_skewed_values(members, ["group"])
    )

    n_probe_tiles = col("probes")
    n_other_tiles = col("others")
    node_hash = xxhash64("node")
    tile = when(is_probe, pmod(node_hash, n_probe_tiles)).otherwise(
        n_probe_tiles + pmod(node_hash, n_other_tiles)
    )
    partner_tiles = sequence(
        lit(0),
        when(is_probe, n_probe_tiles + n_other_tiles).otherwise(n_probe_tiles) - 1,
    )
    exploded_df = joined_df.select(
        *members.columns, tile.alias("tile"), explode(partner_tiles).alias("partner")
    )
    pair_cols = {"low": least("tile", "partner"), "high": greatest("tile", "partner")}
    return exploded_df.withColumns(pair_cols).drop("partner")
