"""Pack documents into training sequences using best-fit bin packing with conflict constraints.

Only documents longer than a sequence are split (Ding et al., "Fewer truncations improve language modeling", 2024).
Chunks are assigned round-robin in hash order to equal-sized pools, so each pool has the corpus's source distribution
however skewed it is. A pool is packed by decreasing chunk length, with its most common source first. Open bins are
sorted by remaining capacity, each with a bitmap of the sources and duplicate clusters it contains; a chunk goes to
the first bin that has enough space and whose bitmap does not overlap its own.
"""

import math
from bisect import bisect_left
from collections import Counter
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from tallyworks.llm.frames import digest, text_workspace
from tallyworks.llm.tokens import Tokenizer
from tallyworks.operators.joins import detect_skewed_values, salted_join
from tallyworks.operators.ordering import sort_and_rank
from tallyworks.scratch import stage

_CHUNK_COLUMNS = [
    "doc_id",
    "text_digest",
    "source",
    "cluster",
    "token_start",
    "n_tokens",
]


def pack_best_fit(
    sizes: Sequence[int], bitmaps: Sequence[int], capacity: int
) -> list[tuple[int, int]]:
    """Assign each chunk in order to the tightest compatible bin, or a new one. Return (bin id, offset) pairs."""
    free_spaces = []
    bin_ids = []
    bin_bitmaps = []
    placements = []
    num_bins = 0
    # Bits shared by the first chunk of every bin. A chunk with any of them conflicts with all bins, so skip the scan.
    common_bits = -1
    for size, bitmap in zip(sizes, bitmaps):
        for index in (
            ()
            if bitmap & common_bits
            else range(bisect_left(free_spaces, size), len(free_spaces))
        ):
            if not bin_bitmaps[index] & bitmap:
                free_space = free_spaces.pop(index)
                bin_id = bin_ids.pop(index)
                bin_bitmap = bin_bitmaps.pop(index)
                break
        else:
            free_space = capacity
            bin_id = num_bins
            bin_bitmap = 0
            num_bins = num_bins + 1
            common_bits &= bitmap
        placements.append((bin_id, capacity - free_space))
        if free_space > size:
            index = bisect_left(free_spaces, free_space - size)
            free_spaces.insert(index, free_space - size)
            bin_ids.insert(index, bin_id)
            bin_bitmaps.insert(index, bin_bitmap | bitmap)
    return placements


def _conflict_bitmaps(pool: pa.Table) -> list[int]:
    """Build each chunk's bitmap, with one bit for its source and one for its cluster. Unique values need no bit."""
    bitmaps, num_bits = [0] * len(pool), 0
    for name in ("source", "cluster"):
        values = pool[name].to_numpy()
        repeated = [
            value
            for value, count in Counter(values).items()
            if count > 1 and value is not None
        ]
        mask_by_value = {
            value: 1 << bit for bit, value in enumerate(repeated, num_bits)
        }
        bitmaps = [
            bitmap | mask_by_value.get(value, 0)
            for bitmap, value in zip(bitmaps, values)
        ]
        num_bits += len(mask_by_value)
    return bitmaps


def _pack_pool(pool: pa.Table, capacity: int, pool_size: int) -> pa.Table:
    # Chunks from the most common source each need their own bin. Place them first so the others can fill those bins.
    source_counts = Counter(pool["source"].drop_null().to_numpy())
    top_source = max(sorted(source_counts), key=source_counts.get, default="")
    pool = pool.append_column(
        "follows", pc.not_equal(pool["source"], top_source).fill_null(True)
    )
    pool = pool.sort_by(
        [("follows", "ascending"), ("n_tokens", "descending"), ("rank", "ascending")]
    )
    bins, offsets = np.array(
        pack_best_fit(
            pool["n_tokens"].to_numpy().tolist(), _conflict_bitmaps(pool), capacity
        )
    ).T
    first_bin = pool["pool"][0].as_py() * pool_size
    return (
        pool.select(_CHUNK_COLUMNS)
        .append_column("bin_id", [first_bin + bins])
        .append_column("bin_offset", [offsets])
    )


def _with_clusters(chunks: DataFrame, clusters: DataFrame) -> DataFrame:
    """Join near-duplicate clusters onto chunks. Clusters with a null id are indistinguishable and treated as one."""
    cluster_label = coalesce(col("cluster_id").cast("string"), lit("nameless")).alias(
        "near"
    )
    duplicate_clusters = (
        clusters.filter("cluster_size > 1")
        .select("text_digest", cluster_label)
        .distinct()
    )
    hot_keys = detect_skewed_values(chunks, ["text_digest"])
    joined = salted_join(
        chunks,
        duplicate_clusters,
        ["text_digest"],
        "left",
        hot_keys,
        salt_by=["arrival"],
    )
    return joined.withColumn("cluster", coalesce("near", "cluster")).drop("near")


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    capacity: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str | None = "source",
    cluster_col: str | None = None,
    pool_size: int = 8192,
    clusters: DataFrame | None = None,
) -> DataFrame:
    """Plan bins of ``capacity`` tokens in which no two chunks share a source or a duplicate cluster.

    Clusters come from ``cluster_col``, or from a ``clusters`` table built by :func:`minhash.find_near_duplicates`,
    which is joined after tokens have been counted. Without either, exact duplicates form a cluster.

    Returns one row per chunk: its ``doc_id``, ``text_digest``, ``source`` and ``cluster``, its ``token_start``
    and ``n_tokens`` in the document, and its ``bin_id`` and ``bin_offset``. Bin ids are not contiguous. If a source
    has more chunks than the number of bins the tokens require, bins are underfilled; ``source_col=None`` disables
    that constraint.

    Best fit is applied within each pool of ``pool_size`` chunks, not across the whole corpus. This allows pools to be
    packed in parallel, at the cost of underfilling the last few bins of each pool.

    Every token of every row is placed exactly once. A null or empty text yields only the end-of-text token, and a long
    one fills whole bins before its last chunk. A null source or cluster never conflicts. Duplicate rows are treated
    like any other duplicates, ids may be null, and ties are broken by a hash. Empty input gives an empty plan, and
    other columns are ignored.
    """
    if capacity < 1:
        raise ValueError(f"A bin must hold a token at least, not {capacity}")
    metadata = docs.select(
        col(id_col).cast("long").alias("doc_id"),
        digest(text_col).alias("text_digest"),
        (col(source_col) if source_col else lit(None)).cast("string").alias("source"),
        (col(cluster_col).cast("string") if cluster_col else digest(text_col)).alias(
            "cluster"
        ),
        tokenizer.count(text_col).alias("length"),
    )
    chunks = metadata.withColumn(
        "token_start", explode(sequence(lit(0), col("length") - 1, lit(capacity)))
    )
    chunks = chunks.withColumn(
        "n_tokens", least(col("length") - col("token_start"), lit(capacity))
    )
    schema = f"{chunks.select(*_CHUNK_COLUMNS).schema.toNullable().toDDL()}, bin_id long, bin_offset long"

    with text_workspace(docs.sparkSession) as persist_result:
        chunks = stage(
            chunks.select(
                *_CHUNK_COLUMNS, monotonically_increasing_id().alias("arrival")
            )
        )
        num_pools = max(1, math.ceil(chunks.count() / pool_size))
        if clusters is not None:
            chunks = _with_clusters(chunks, clusters)
        pooled = sort_and_rank(
            chunks, [xxhash64(*_CHUNK_COLUMNS), "arrival"]
        ).withColumn("pool", col("rank") % num_pools)
        return persist_result(
            pooled.groupBy("pool").applyInArrow(
                lambda pool: _pack_pool(pool, capacity, pool_size), schema
            )
        )


def build_packed_sequences(
    docs: DataFrame, plan: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Apply a :func:`pack_documents` plan, returning ``token_ids`` and chunk offsets (``starts``) per ``bin_id``.

    Each distinct text is encoded once. Sequences are not padded.
    """
    texts = docs.select(coalesce(text_col, lit("")).alias("text")).distinct()
    encoded = texts.select(
        digest("text").alias("text_digest"), tokenizer.encode("text").alias("token_ids")
    )
    tokens = F.slice(
        "token_ids", (col("token_start") + 1).cast("int"), col("n_tokens").cast("int")
    )
    chunks = salted_join(plan, encoded, ["text_digest"]).select(
        "bin_id", "bin_offset", tokens.alias("token_ids")
    )
    sorted_chunks = sort_array(collect_list(struct("bin_offset", "token_ids")))
    return chunks.groupBy("bin_id").agg(
        flatten(sorted_chunks["token_ids"]).alias("token_ids"),
        sorted_chunks["bin_offset"].alias("starts"),
    )
