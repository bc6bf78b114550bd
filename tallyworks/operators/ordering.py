"""Row numbers, running maxima and running totals for groups of any size.

A window function processes an entire group in one task. To avoid that skew, these operators range-partition
the table into equal-sized slices, compute results within each slice, and combine them with the group's
aggregates from preceding slices. Slice boundaries are sampled, so they are fixed as literals or by a checkpoint
to stay consistent across downstream steps and retries. Each operator therefore evaluates its input eagerly.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    from_json,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    size,
    spark_partition_id,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from tallyworks.scratch import materialize
from tallyworks.session import get_shuffle_partitions

# Slices are hash-partitioned, so several are needed per partition to keep partition sizes balanced.
SLICES_PER_PARTITION = 4
SAMPLES_PER_SLICE = 10


def _piece(keys: Sequence[str]) -> Column:
    """Build the composite key for one group within one slice. Using a struct makes joins on it null-safe."""
    return struct(*keys, spark_partition_id().alias("_slice"))


def _group_slices_window(keys: Sequence[str], *leading_order_by: Column) -> WindowSpec:
    return Window.partitionBy(*[col("_piece")[key] for key in keys]).orderBy(
        *leading_order_by, "_piece"
    )


def _with_unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _is_at_or_after(
    sort_key: Column, bound: Column, desc_flags: Sequence[bool]
) -> Column:
    """Check whether a sort key is at or after a boundary. Both are structs of column runs sharing a sort direction."""
    *leading_pairs, (last_left, last_right) = [
        (
            (bound[f"run_{i}"], sort_key[f"run_{i}"])
            if is_desc
            else (sort_key[f"run_{i}"], bound[f"run_{i}"])
        )
        for i, is_desc in enumerate(desc_flags)
    ]
    return coalesce(
        *[when(left != right, left > right) for left, right in leading_pairs],
        last_left >= last_right,
    )


def _compute_range_slices(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    descending: Collection[str] = (),
) -> tuple[Column, DataFrame]:
    """Return an expression for each row's (group, slice) key, using binary search over fixed, sampled boundaries.

    Also returns the rows of groups that may span multiple slices, with that key as ``_piece``. Each such group
    contains a boundary, so there are at most two of these keys per slice.
    """
    runs = [(False, [struct(*keys)])] if keys else []
    for sort_col in order_by:
        is_desc = isinstance(sort_col, str) and sort_col in descending
        if not runs or runs[-1][0] != is_desc:
            runs.append((is_desc, []))
        runs[-1][1].append(col(sort_col) if isinstance(sort_col, str) else sort_col)
    structs = [
        struct(*[column.alias(f"by_{i}") for i, column in enumerate(run)])
        for _, run in runs
    ]
    sort_key = struct(*[run.alias(f"run_{i}") for i, run in enumerate(structs)])
    desc_flags = [is_desc for is_desc, _ in runs]

    def compare(left: Column, right: Column) -> Column:
        return (
            when(left == right, 0)
            .when(_is_at_or_after(left, right, desc_flags), 1)
            .otherwise(-1)
        )

    num_slices = SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    sort_keys = df.select(sort_key.alias("place"))
    sample = sort_keys.sample(
        fraction=min(1.0, SAMPLES_PER_SLICE * num_slices / max(1, df.count())), seed=0
    )
    sampled_bounds = F.filter(
        array_sort(collect_list("place"), compare),
        lambda _, i: i % SAMPLES_PER_SLICE == 0,
    )
    bounds_json, num_bounds = (
        sample.agg(sampled_bounds.alias("bounds"))
        .select(to_json("bounds"), size("bounds"))
        .first()
    )
    bounds = from_json(lit(bounds_json), ArrayType(sort_keys.schema["place"].dataType))

    def advance_search(index: Column, stride: Column) -> Column:
        return when(
            _is_at_or_after(sort_key, get(bounds, index + stride), desc_flags),
            index + stride,
        ).otherwise(index)

    strides = lit(
        [1 << bit for bit in reversed(range(max(1, num_bounds - 1).bit_length()))]
    )
    slice_key = struct(
        *keys, aggregate(strides, lit(0), advance_search).alias("_slice")
    )
    spanning_rows = df
    if keys:
        bound_keys = df.sparkSession.range(1, numPartitions=1).select(
            explode(bounds["run_0"]["by_0"]).alias("_keys")
        )
        spanning_rows = df.join(
            broadcast(bound_keys), struct(*keys) == col("_keys"), "left_semi"
        )
    return slice_key, spanning_rows.withColumn("_piece", slice_key)


def rank_rows(
    df: DataFrame,
    order_by: Sequence[Column | str],
    keys: Sequence[str] = (),
    name: str = "rank",
    max_exprs: Mapping[str, Column] | None = None,
    descending: Collection[str] = (),
    outline: DataFrame | None = None,
) -> DataFrame:
    """Assign row numbers 1 to n per key, or globally, in one shuffle. Tied rows get different numbers.

    Null is the lowest value. Columns sort ascending unless listed in ``descending``. ``max_exprs`` maps additional
    output columns to expressions whose maximum is computed per key.

    Nothing is persisted: slice offsets come from row counts, which take three scans of only the key and sort
    columns. If those scans are expensive, stage just those columns and pass them as ``outline``, or use
    :func:`sort_and_rank`. A nondeterministic input must be staged in full.
    """
    max_exprs = max_exprs or {}
    slice_key, spanning_rows = _compute_range_slices(
        (df if outline is None else outline).withColumns(max_exprs),
        keys,
        order_by,
        descending,
    )
    sliced = df.withColumns({**max_exprs, "_piece": slice_key})

    group_window = _group_slices_window(keys)
    slice_stats = spanning_rows.groupBy("_piece").agg(
        count("*").alias("_rows"),
        *[F.max(column).alias(column) for column in max_exprs],
    )
    offsets = slice_stats.select(
        "_piece",
        (F.sum("_rows").over(group_window) - col("_rows")).alias("_earlier"),
        *[
            F.max(column)
            .over(_with_unbounded_frame(group_window))
            .alias(f"_all_{column}")
            for column in max_exprs
        ],
    )

    sort_cols = [
        desc(column) if isinstance(column, str) and column in descending else column
        for column in order_by
    ]
    slice_window = Window.partitionBy("_piece").orderBy(*sort_cols)
    local_exprs = {
        name: F.row_number().over(slice_window),
        **{
            column: F.max(column).over(_with_unbounded_frame(slice_window))
            for column in max_exprs
        },
    }
    return (
        sliced.withColumns(local_exprs)
        .join(broadcast(offsets), "_piece", "left")
        .select(
            *df.columns,
            (col(name) + coalesce("_earlier", lit(0))).alias(name),
            *[coalesce(f"_all_{column}", column).alias(column) for column in max_exprs],
        )
    )


def sort_and_rank(
    df: DataFrame,
    order_by: Sequence[Column | str],
    keys: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """Like :func:`rank_rows`, but sort and checkpoint the input. Suits narrow inputs that are expensive to compute.

    ``order_by`` accepts any sort order. Key cardinality must be low enough to broadcast one row per key.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    indexed = materialize(
        sorted_df.withColumns(
            {"_piece": _piece(keys), "_place": monotonically_increasing_id()}
        )
    )
    slice_stats = indexed.groupBy("_piece").agg(
        count("*").alias("_rows"), F.max("_place").alias("_place")
    )
    offsets = slice_stats.select(
        "_piece",
        (F.sum("_rows").over(_group_slices_window(keys)) - col("_place")).alias(
            "_shift"
        ),
    )
    row_number = (col("_place") + col("_shift")).alias(name)
    # Small enough to broadcast: one row per partition plus one per key.
    return indexed.join(broadcast(offsets), "_piece").select(*df.columns, row_number)


def running_maxima(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], cols: Sequence[str]
) -> DataFrame:
    """Replace each of ``cols`` with its running maximum per key, in ascending ``order_by`` order.

    Nulls are ignored. As in :func:`rank_rows`, the input is scanned several times.
    """
    slice_key, spanning_rows = _compute_range_slices(df, keys, order_by)
    preceding_window = _group_slices_window(keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_maxima = spanning_rows.groupBy("_piece").agg(
        *[F.max(name).alias(name) for name in cols]
    )
    preceding_maxima = slice_maxima.select(
        "_piece",
        *[
            F.max(name).over(preceding_window).alias(f"_earlier_{name}")
            for name in cols
        ],
    )

    slice_window = (
        Window.partitionBy("_piece")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_maxima = df.withColumn("_piece", slice_key).withColumns(
        {name: F.max(name).over(slice_window) for name in cols}
    )
    joined = local_maxima.join(broadcast(preceding_maxima), "_piece", "left")
    return joined.withColumns(
        {name: greatest(name, f"_earlier_{name}") for name in cols}
    ).select(*df.columns)


def running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``running``, the cumulative sum of ``value_col`` per key through the current row, and the key's ``total``.

    Rows are sorted ascending, nulls first. Null values are treated as zero.
    """
    sliced = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn("_piece", _piece(keys))
    )
    amount = coalesce(value_col, lit(0))

    group_window = _group_slices_window(keys)
    offsets = (
        sliced.groupBy("_piece")
        .agg(F.sum(amount).alias("_own"))
        .select(
            "_piece",
            (F.sum("_own").over(group_window) - col("_own")).alias("_earlier"),
            (
                F.sum("_own").over(_with_unbounded_frame(group_window)) - col("_own")
            ).alias("_elsewhere"),
            count("*").over(_with_unbounded_frame(group_window)).alias("_pieces"),
        )
        .filter(col("_pieces") > 1)
    )

    slice_window = (
        Window.partitionBy("_piece")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_totals = sliced.withColumns(
        {
            "running": F.sum(amount).over(slice_window),
            "total": F.sum(amount).over(_with_unbounded_frame(slice_window)),
        }
    )
    # Only a slice's first and last groups can span slices, so at most two rows per slice are broadcast.
    return local_totals.join(broadcast(offsets), "_piece", "left").select(
        *df.columns,
        (col("running") + coalesce("_earlier", lit(0))).alias("running"),
        (col("total") + coalesce("_elsewhere", lit(0))).alias("total"),
    )
