"""Equi-joins that handle skewed join keys.

Adaptive query execution (AQE) splits skewed keys, and callers can also opt in to salting. No broadcast hints are used.
Spark broadcasts a side when its size is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles otherwise.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    desc,
    explode,
    greatest,
    grouping,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    to_json,
    when,
    xxhash64,
)

from tallyworks.operators.records import first_with_next_values, latest_per_key
from tallyworks.session import get_shuffle_partitions

# Column name -> skewed value -> number of salt buckets.
SkewedValues = Mapping[str, Mapping[object, int]]

# A value is skewed if it alone would fill half a shuffle partition. Each salt bucket targets 1/16 of a partition.
SKEWED_VALUES_PER_PARTITION = 2
SALTS_PER_PARTITION = 16
# Minimum number of sampled rows needed to estimate a value's frequency.
MIN_SAMPLE_COUNT = 20


def detect_skewed_values(
    df: DataFrame, cols: Sequence[str], fraction: float = 0.01
) -> SkewedValues:
    """Eagerly sample ``df`` to find the values in each column, including null, that are skewed enough to salt.

    Columns are evaluated independently, so the shuffle partition count bounds each one's skewed values and salts.
    The sample only affects how a join is partitioned, never its result.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    sample = df.select(*cols).sample(fraction=fraction, seed=0)
    counts = sample.groupingSets([[], *[[name] for name in cols]], *cols).agg(
        count("*").alias("_rows"),
        coalesce(*[when(grouping(name) == 0, name) for name in cols]).alias("_of"),
    )
    # Collect the grand total plus the maximum number of values that could be skewed.
    top_counts = counts.orderBy(desc("_rows")).take(
        1 + len(cols) * num_partitions * SKEWED_VALUES_PER_PARTITION
    )
    hot = {name: {} for name in cols}
    for row in top_counts:
        partitions_filled = (
            num_partitions * row["_rows"] / max(1, top_counts[0]["_rows"])
        )
        if (
            row["_of"]
            and row["_rows"] >= MIN_SAMPLE_COUNT
            and partitions_filled * SKEWED_VALUES_PER_PARTITION >= 1
        ):
            hot[row["_of"]][row[row["_of"]]] = round(
                partitions_filled * SALTS_PER_PARTITION
            )
    return hot


def _salt_count(keys: Sequence[str], hot: SkewedValues) -> Column | None:
    """Return each row's number of salt buckets, or None if no key column has skewed values."""
    counts = []
    for key in keys:
        salts_by_value = dict(hot.get(key, {}))
        if None in salts_by_value:
            counts.append(when(col(key).isNull(), salts_by_value.pop(None)))
        if salts_by_value:
            lookup = create_map(
                *[lit(part) for entry in salts_by_value.items() for part in entry]
            )
            counts.append(when(col(key).isin(list(salts_by_value)), lookup[col(key)]))
    return greatest(lit(1), *counts) if counts else None


def add_row_salt(df: DataFrame, num_salts: Column, salt_col: str) -> DataFrame:
    """Add a salt in ``[0, num_salts)`` based on row position, so even exact duplicates are spread across buckets.

    A retried task may receive its rows in a different order. If that changed the salts, downstream tasks reading
    from different attempts would drop some rows and duplicate others. Each partition is therefore sorted by
    content first, so only identical rows can swap positions.
    """
    columns = [
        (col(f"`{name.replace('`', '``')}`"), dtype) for name, dtype in df.dtypes
    ]
    sort_cols = [
        to_json(column) if re.search(r"map<|variant\b", dtype) else column
        for column, dtype in columns
    ]
    # Sorting by the hash first avoids nearly all full-row comparisons.
    ordered = df.withColumn(salt_col, xxhash64(*sort_cols)).sortWithinPartitions(
        salt_col, *sort_cols
    )
    return ordered.withColumn(
        salt_col, pmod(xxhash64(monotonically_increasing_id()), num_salts).cast("int")
    )


def _salt(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    hot: SkewedValues,
    salt_col: str,
    by: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame, list[str]]:
    """Salt hot keys in ``skewed`` and replicate their ``other`` rows per salt. Return both sides and the join keys."""
    num_salts = _salt_count(keys, hot)
    if num_salts is None:
        return skewed, other, list(keys)
    skewed = (
        skewed.withColumn(salt_col, pmod(F.hash(*by), num_salts))
        if by
        else add_row_salt(skewed, num_salts, salt_col)
    )
    return (
        skewed,
        other.withColumn(salt_col, explode(sequence(lit(0), num_salts - 1))),
        [*keys, salt_col],
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: SkewedValues | None = None,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Join like ``left.join(right, keys, how)``, splitting skewed keys across many tasks.

    AQE splits a skewed join partition only if both sides come directly from a shuffle and no later step
    reuses the join's partitioning. Grouping by the key just before the join, or grouping after it,
    silently disables that optimisation. Joining on the keys and their hash gives the join its own
    partitioning, so the split always applies. An outer join splits its preserved side.

    AQE measures skew in compressed bytes, so it underestimates keys whose rows are similar. For unaggregated
    facts on the left, also pass the result of :func:`detect_skewed_values` as ``hot``. Those rows are then salted,
    and matching right rows are replicated per salt. Set ``salt_by`` to columns that distinguish the rows, if any.
    Otherwise :func:`add_row_salt` sorts and salts them, so filter and project the left side before the join.
    """
    if hot is not None:
        if how not in ("inner", "left"):
            raise ValueError(f"Only inner and left joins can be salted, not {how!r}")
        left, right, keys = _salt(left, right, keys, hot, "_salt", salt_by)
    # Equal values of different types hash differently, so cast both sides to a common type before hashing.
    key_schema = left.select(*keys).union(right.select(*keys)).schema
    key_hash = F.hash(*[col(field.name).cast(field.dataType) for field in key_schema])
    joined = left.withColumn("_spread", key_hash).join(
        right.withColumn("_spread", key_hash), [*keys, "_spread"], how
    )
    return joined.drop("_spread", "_salt")


def two_sided_salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an inner :func:`salted_join` of two fact tables, either of which may have skewed keys."""
    hot_left = detect_skewed_values(left, keys)
    hot_right = detect_skewed_values(right, keys)
    left, right, keys = _salt(left, right, keys, hot_left, "_down")
    right, left, keys = _salt(right, left, keys, hot_right, "_across")
    return salted_join(left, right, keys).drop("_down", "_across")


def resolve_role_names(
    df: DataFrame,
    names: DataFrame,
    roles: Sequence[str],
    bridge: DataFrame | None = None,
    hot: SkewedValues | None = None,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Replace the id in each of the ``roles`` columns with its name, or with null if there is no match.

    ``names`` is a two-column lookup table of id and name. If the role columns hold a different kind of id, such
    as a staff number, ``bridge`` is a two-column table that maps it to the id in ``names``.
    """
    names = names.toDF("_id", "_name")
    if bridge is not None:
        names = salted_join(bridge.toDF("_role_id", "_id"), names, ["_id"]).select(
            "_role_id", "_name"
        )
    resolved = df
    for role in roles:
        resolved = salted_join(
            resolved, names.toDF(role, "_name"), [role], "left", hot, salt_by
        )
        resolved = resolved.drop(role).withColumnRenamed("_name", role)
    return resolved.select(*df.columns)


def join_latest(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    also_on: Sequence[str] = (),
) -> DataFrame:
    """Left join ``left`` to the latest row of ``right`` for each key.

    ``also_on`` holds extra join keys, matched after the latest row is selected, with no fallback to older rows.
    """
    return salted_join(
        left, latest_per_key(right, keys, order_by), [*keys, *also_on], "left"
    )


def join_first_match(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    cols: Sequence[str],
    second_match_cols: Mapping[str, str] | None = None,
    hot: SkewedValues | None = None,
) -> DataFrame:
    """Add ``cols`` from the first matching row of ``right`` to each row of ``left``, in ascending ``cols`` order.

    ``second_match_cols`` names values to take from the second match. Left rows are never dropped or duplicated.
    """
    candidates = right.select(*keys, *cols).dropna(subset=list(keys))
    return salted_join(
        left,
        first_with_next_values(candidates, keys, cols, second_match_cols or {}),
        keys,
        "left",
        hot,
    )
