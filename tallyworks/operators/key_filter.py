"""Bloom filter pruning of join inputs at scan time, before the shuffle.

The other side's join keys are stored in a split-block Bloom filter: each key hashes to one block of eight 64-bit words
and sets one bit in each. The blocks form a small table, built by one aggregation and broadcast, so testing a row is a
hash lookup within the scan stage. There are no false negatives, and the few false positives are dropped by the
join itself.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

WORDS_PER_BLOCK = 8
# The false positive rate is about 1/700 at this load. At four times the load it is 1/3, too high to be worthwhile.
KEYS_PER_BLOCK = 32
MAX_KEYS_PER_BLOCK = 128


def _key_bit_masks(keys: Sequence[str]) -> dict[str, Column]:
    """Return a key's single-bit mask for each word of its block."""
    shifts = [
        shiftright(xxhash64(*keys), 6 * i).bitwiseAND(63)
        for i in range(WORDS_PER_BLOCK)
    ]
    one = lit(1).cast("long")
    return {
        f"_word_{i}": call_function("shiftleft", one, shift.cast("int"))
        for i, shift in enumerate(shifts)
    }


def _key_types(df: DataFrame, keys: Sequence[str]) -> list[str]:
    return [dtype for _, dtype in df.select(*keys).dtypes]


def _is_broadcastable(df: DataFrame) -> bool:
    """Return whether Spark's file-based size estimate for ``df`` is within the auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


@dataclass(frozen=True)
class KeyFilter:
    """A Bloom filter over the ``keys`` of ``known``, which should be cheap to read.

    Keys are counted on first use. The filter uses two bytes per key, capped at ``most_bytes``. The default cap
    supports 268 million keys; beyond that, nothing is broadcast and no rows are filtered out.
    """

    known: DataFrame
    keys: Sequence[str]
    most_bytes: int = 128 << 20

    @cached_property
    def blocks(self) -> int:
        """The number of blocks in the filter, or 0 if the key count exceeds its capacity."""
        num_keys = self.known.agg(
            approx_count_distinct(xxhash64(*self.keys), 0.1)
        ).first()[0]
        num_blocks = max(
            1,
            min(
                math.ceil(num_keys / KEYS_PER_BLOCK),
                self.most_bytes // (8 * WORDS_PER_BLOCK),
            ),
        )
        return num_blocks if num_keys <= num_blocks * MAX_KEYS_PER_BLOCK else 0

    def mark(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a flag that is false only if the row's keys are absent from ``known``. Matching is null-safe."""
        if (actual_types := _key_types(df, self.keys)) != (
            expected_types := _key_types(self.known, self.keys)
        ):
            raise TypeError(
                f"Keys of types {actual_types} hash differently from the filter's, which are {expected_types}"
            )
        if not self.blocks:
            return df.withColumn(output_col, lit(True))
        block = pmod(F.hash(*self.keys), lit(self.blocks))
        masks = _key_bit_masks(self.keys)
        bloom_filter = self.known.groupBy(block.alias("_block")).agg(
            *[bit_or(mask).alias(word) for word, mask in masks.items()]
        )
        joined = df.withColumn("_block", block).join(
            broadcast(bloom_filter), "_block", "left"
        )
        all_bits_set = reduce(
            and_, [col(word).bitwiseAND(mask) != 0 for word, mask in masks.items()]
        )
        return joined.withColumn(output_col, coalesce(all_bits_set, lit(False))).drop(
            "_block", *masks
        )

    def prune(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose keys are in ``known``, plus a few false positives.

        A table under the broadcast threshold is returned unfiltered: shuffling it costs less than building the filter.
        """
        return (
            df
            if _is_broadcastable(df)
            else self.mark(df, "_passes").filter("_passes").drop("_passes")
        )
