"""Near-duplicate text detection with weighted MinHash.

Exact duplicates are removed first. Each distinct text becomes a TF-IDF vector of word shingles, which is sketched by
improved consistent weighted sampling (Ioffe, 2010). Texts that match on a whole LSH band are candidates, and get an
edge if their exact weighted Jaccard similarity reaches the threshold. Each connected component is a cluster.

Buckets are never capped and candidate pairs are never materialized. Candidates are compared in tasks of bounded size,
which skip already connected pairs and return only spanning edges. A bucket too large for one task is first compared
with just its most representative text, which resolves a large set of near duplicates in linear time; only the
members left outside its largest cluster are then compared with all the others.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    row_number,
    struct,
    to_json,
    xxhash64,
)

from tallyworks.llm import arrays
from tallyworks.llm.frames import (
    digest,
    split_by_keys,
    text_workspace,
    tile_pairs,
    unwrap_rows,
    sanitize_text,
    wrap_rows,
)
from tallyworks.llm.linking import find_connected_components
from tallyworks.llm.shingle_weights import build_tfidf_vectors
from tallyworks.operators.components import label_groups
from tallyworks.operators.joins import detect_skewed_values, salted_join
from tallyworks.operators.records import duplicate_keys
from tallyworks.scratch import stage

_TABLE_BITS = 20
_ENTRIES_PER_BATCH = 256
_TILE_PAIR_KEYS = ("group", "low", "high")


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity, LSH and task size settings for near-duplicate detection."""

    threshold: float = 0.8
    """Minimum weighted Jaccard similarity for two texts to be near duplicates."""
    shingle_words: int = 5
    idf_floor: float = 0.5
    """Weight of a shingle that occurs in every text, relative to 1 for a unique one. At 0 (plain IDF), the content
    of a frequently copied page has negligible weight compared with its edits, so the copies are no longer similar."""
    bands: int = 25
    band_size: int = 5
    """The false negative rate at similarity ``s`` is ``(1 - s ** band_size) ** bands``: 1 in 20,000 at 0.8."""
    tile_entries: int = 200_000
    """Target number of shingles per tile. A task holds the vectors of about twice this many."""
    tile_texts: int = 256
    """Approximate limit on texts per tile, however short, as the work is quadratic in them. A task holds two tiles."""


class WeightedSampler:
    """Improved consistent weighted sampling: samples collide with probability equal to weighted Jaccard similarity.

    Each sample needs three random numbers per shingle. They are read from precomputed tables, at three indices derived
    from the shingle's hash, which is far cheaper than generating them and is deterministic across tasks.
    """

    def __init__(self, num_samples: int):
        rng = np.random.default_rng(0)
        size = (1 << _TABLE_BITS) + num_samples
        tables = (
            rng.gamma(2, size=size),
            rng.random(size),
            np.log(rng.gamma(2, size=size)),
        )
        self.tables = list(
            sliding_window_view(np.array(tables, np.float32), num_samples, axis=1)
        )
        self.columns = np.arange(num_samples)

    def sample(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return one 64-bit value per sample, identifying the selected shingle and its quantized weight."""
        minima = np.full(len(self.columns), np.inf)
        signature = np.zeros(len(self.columns), np.uint64)
        indices = [
            (shingles.view(np.int64) >> n * _TABLE_BITS) & ((1 << _TABLE_BITS) - 1)
            for n in range(3)
        ]
        log_weights = np.log(weights)[:, None]
        for start in range(0, len(shingles), _ENTRIES_PER_BATCH):
            batch = slice(start, start + _ENTRIES_PER_BATCH)
            r, beta, log_c = (
                table[index[batch]] for table, index in zip(self.tables, indices)
            )
            # Compute in place: step = floor(ln(weight) / r + beta) and log_a = log_c - r * (step - beta + 1).
            step = log_weights[batch] / r
            step += beta
            log_a = np.subtract(np.floor(step, out=step), beta, out=beta)
            log_a += 1
            log_a *= r
            best = np.subtract(log_c, log_a, out=log_a).argmin(axis=0), self.columns
            hashes = shingles[batch][best[0]] + step[best].astype(np.int64).view(
                np.uint64
            )
            batch_minima = log_a[best]
            signature = np.where(batch_minima < minima, hashes, signature)
            minima = np.minimum(batch_minima, minima)
        return signature


def _flatten_vectors(
    vectors: pa.Table | pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    shingles, offsets = arrays.flatten_bytes(vectors["shingles"])
    return (
        shingles.view(np.uint64),
        arrays.flatten_bytes(vectors["weights"])[0].view(np.float32),
        offsets // 8,
    )


def _band_keys(vectors: DataFrame, rule: MinHashConfig) -> DataFrame:
    """Compute each text's LSH ``buckets`` (one per band), its ``cost`` and its unique weight fraction (``own``)."""

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = WeightedSampler(rule.bands * rule.band_size)
        salts = arrays.mix64(sampler.columns + 1)
        for batch in batches:
            shingles, weights, offsets = _flatten_vectors(batch)
            total_weight = batch["total"].to_numpy()
            # Shingles unique to a text can never match, so a single placeholder carries their combined weight.
            placeholders = batch["stand_in"].to_numpy().view(np.uint64)
            unique_weight = np.maximum(
                total_weight - batch["shared"].to_numpy(), 1e-30
            ).astype(np.float32)
            keys = np.empty((len(batch), rule.bands), np.uint64)
            for row, span in enumerate(map(slice, offsets, offsets[1:])):
                vector = np.append(shingles[span], placeholders[row]), np.append(
                    weights[span], unique_weight[row]
                )
                keys[row] = (
                    arrays.mix64(sampler.sample(*vector) ^ salts)
                    .reshape(rule.bands, -1)
                    .sum(axis=1)
                )
            buckets = arrays.lists(
                keys.ravel().view(np.int64), np.arange(len(batch) + 1) * rule.bands
            )
            columns = [
                batch["node"],
                batch["cost"],
                unique_weight / total_weight,
                buckets,
            ]
            yield pa.record_batch(columns, ["node", "cost", "own", "buckets"])

    cost = greatest("entries", lit(rule.tile_entries // rule.tile_texts))
    sketch_input = vectors.withColumns({"stand_in": xxhash64("node"), "cost": cost})
    return sketch_input.mapInArrow(
        sketch_batches, "node string, cost long, own double, buckets array<long>"
    )


def _candidate_groups(sketches: DataFrame) -> DataFrame:
    """Assign the members of each multi-text bucket to a ``group`` keyed by its most representative text.

    Near duplicates collide in most bands. Buckets with the same representative are merged, so they are compared once.
    """
    banded = sketches.select("node", "cost", "own", explode("buckets").alias("bucket"))
    representatives = (
        banded.groupBy("bucket")
        .agg(
            F.min(struct("own", "node"))["node"].alias("group"),
            count("*").alias("members"),
        )
        .filter("members > 1")
    )
    grouped = salted_join(
        banded,
        representatives,
        ["bucket"],
        hot=detect_skewed_values(banded, ["bucket"]),
    )
    return grouped.select("group", "node", "cost").distinct()


def _rebatch_by_tile_pair(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rebatch sorted input so that no tile pair spans batches. Yield the member rows and the tile pair offsets."""
    pending = []
    for batch in filter(len, batches):
        members = pa.Table.from_batches([*pending, batch])
        pair_offsets = arrays.run_offsets(
            *[members[name].to_numpy() for name in _TILE_PAIR_KEYS]
        )[:-1]
        if pair_offsets[-1]:
            yield members.slice(0, pair_offsets[-1]), pair_offsets
        pending = members.slice(pair_offsets[-1]).to_batches()
    if pending:
        members = pa.Table.from_batches(pending)
        yield members, np.array([0, len(members)])


def _find_spanning_edges(
    members: pa.Table, pair_offsets: np.ndarray, threshold: float
) -> pa.Table:
    """For each tile pair, return just enough edges between similar texts to preserve the connected components."""
    shingles, weights, offsets = _flatten_vectors(members)
    tile, low, high, shared, total = (
        members[name].to_numpy() for name in ("tile", "low", "high", "shared", "total")
    )
    cluster = (
        members["cluster"]
        .combine_chunks()
        .dictionary_encode()
        .indices.to_numpy()
        .copy()
    )
    codes = np.empty(len(shingles), np.int64)
    dense = np.zeros(len(shingles))
    edges = []

    def filter_similar(
        overlap: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        return candidates[
            overlap >= (threshold - 1e-9) * (total[row] + total[candidates] - overlap)
        ]

    for start, stop in pairwise(pair_offsets):
        entries = slice(offsets[start], offsets[stop])
        pair_clusters = cluster[start:stop]
        codes[entries] = (
            pa.array(shingles[entries]).dictionary_encode().indices.to_numpy()
        )
        left, right = (
            start + np.flatnonzero(tile[start:stop] == side[start])
            for side in (low, high)
        )
        for row in left:
            candidates = right[
                (cluster[right] != cluster[row])
                & ((right > row) | (low[row] != high[row]))
            ]
            # Prune by upper bound: the overlap of two texts cannot exceed the non-unique weight of either.
            candidates = filter_similar(
                np.minimum(shared[row], shared[candidates]), row, candidates
            )
            if not len(candidates):
                continue
            row_entries = slice(offsets[row], offsets[row + 1])
            sizes = offsets[candidates + 1] - offsets[candidates]
            indices = arrays.concat_ranges(offsets[candidates], sizes)
            dense[codes[row_entries]] = weights[row_entries]
            overlap = np.add.reduceat(
                np.minimum(dense[codes[indices]], weights[indices]),
                np.cumsum(sizes) - sizes,
            )
            dense[codes[row_entries]] = 0
            for neighbor in filter_similar(overlap, row, candidates):
                if cluster[neighbor] != cluster[row]:
                    pair_clusters[pair_clusters == cluster[neighbor]] = cluster[row]
                    edges.append((row, neighbor))
    endpoints = np.array(edges, np.int64).reshape(-1, 2)
    return pa.table(
        {
            "a": members["node"].take(endpoints[:, 0]),
            "b": members["node"].take(endpoints[:, 1]),
        }
    )


def _verify_candidates(
    members: DataFrame, vectors: DataFrame, rule: MinHashConfig
) -> DataFrame:
    """Compare each group's ``probe`` rows with all of its members that are in a different ``cluster``.

    Most tile pairs contain only two or three texts, so a task processes many per batch.
    """

    def compare_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair_members, pair_offsets in _rebatch_by_tile_pair(batches):
            yield from _find_spanning_edges(
                pair_members, pair_offsets, rule.threshold
            ).to_batches()

    tasks = salted_join(
        tile_pairs(stage(members), rule.tile_entries), vectors, ["node"]
    )
    return stage(
        tasks.repartition(*_TILE_PAIR_KEYS)
        .sortWithinPartitions(*_TILE_PAIR_KEYS)
        .mapInArrow(compare_batches, "a string, b string")
    )


def _find_duplicate_edges(vectors: DataFrame, rule: MinHashConfig) -> DataFrame:
    """Return verified edges that give the same connected components as all similar candidate pairs."""
    members = stage(_candidate_groups(stage(_band_keys(vectors, rule))))
    hot_keys = detect_skewed_values(members, ["group"])
    group_sizes = members.groupBy("group").agg(F.sum("cost").alias("size"))
    large_groups = stage(group_sizes.filter(col("size") > rule.tile_entries))

    is_representative = col("node") == col("group")
    first_pass_cols = {
        "probe": col("size").isNull() | is_representative,
        "cluster": col("node"),
    }
    edges = _verify_candidates(
        salted_join(members, large_groups, ["group"], "left", hot_keys).withColumns(
            first_pass_cols
        ),
        vectors,
        rule,
    )
    if large_groups.isEmpty():
        return edges

    remaining = salted_join(
        members.filter(~is_representative), large_groups, ["group"], hot=hot_keys
    )
    remaining = remaining.join(find_connected_components(edges), "node", "left")
    remaining = stage(
        remaining.select(
            "group", "node", "cost", coalesce("component", "node").alias("cluster")
        )
    )
    cluster_sizes = remaining.groupBy("group", "cluster").count()
    largest = cluster_sizes.groupBy("group").agg(
        F.max(struct("count", "cluster"))["cluster"].alias("largest")
    )
    remaining = salted_join(remaining, largest, ["group"], hot=hot_keys).withColumn(
        "probe", col("cluster") != col("largest")
    )
    return edges.union(_verify_candidates(remaining, vectors, rule))


def _text_hash(text_col: str) -> Column:
    return xxhash64(coalesce(text_col, lit("")))


def _distinct_texts(
    docs: DataFrame, text_col: str, duplicate_hashes: DataFrame
) -> DataFrame:
    """Return each distinct ``text`` with its digest as ``node``. Only texts in ``duplicate_hashes`` are shuffled."""
    hashed = docs.select(_text_hash(text_col), coalesce(text_col, lit(""))).toDF(
        "hash", "text"
    )
    duplicates, unique = split_by_keys(hashed, duplicate_hashes, ["hash"])
    distinct = unique.select("text").union(duplicates.select("text").distinct())
    return distinct.select(
        digest("text").alias("node"), sanitize_text("text").alias("text")
    )


def find_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rule: MinHashConfig = MinHashConfig(),
) -> DataFrame:
    """Return ``doc_id``, ``text_digest``, ``cluster_id``, ``cluster_size`` and a ``kept`` flag for each row.

    A cluster's id is its smallest document id, and that document is kept. Exact duplicates count once in the document
    frequencies, so duplicating a text does not affect similarities. Case and punctuation are ignored.

    Null text is treated as empty. A text without words matches only its exact duplicates, a text shorter than a
    shingle is one shingle, and long texts are not truncated. Null ids sort last; among different texts with the
    same id the lowest digest is kept, and duplicate rows get identical results. Empty input gives an empty result,
    and other columns are ignored.
    """
    with text_workspace(docs.sparkSession) as persist_result:
        key_cols = [col(id_col).cast("long"), digest(text_col), _text_hash(text_col)]
        doc_keys = stage(docs.select(*key_cols).toDF("doc_id", "node", "hash"))
        texts = _distinct_texts(docs, text_col, stage(duplicate_keys(doc_keys, "hash")))
        edges = _find_duplicate_edges(
            build_tfidf_vectors(
                texts, rule.shingle_words, rule.idf_floor, rule.threshold
            ),
            rule,
        )

        rank = struct(
            col("doc_id").isNull().alias("nameless"),
            "doc_id",
            col("node").alias("text_digest"),
        )
        clustered = label_groups(
            doc_keys.select(rank.alias("rank"), "node"),
            "rank",
            find_connected_components(edges),
        )
        return persist_result(
            clustered.select(
                "rank.doc_id",
                "rank.text_digest",
                col("group_id.doc_id").alias("cluster_id"),
                col("group_size").alias("cluster_size"),
                (col("rank") == col("group_id")).alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    rule: MinHashConfig = MinHashConfig(),
) -> DataFrame:
    """Return exactly one unmodified row of ``docs`` for each cluster from :func:`find_near_duplicates`.

    Rows in singleton clusters are not shuffled.
    """
    # A struct join key also matches when the id is null.
    clusters = find_near_duplicates(docs, id_col, text_col, rule).withColumn(
        "key", struct("doc_id", "text_digest")
    )
    rows = wrap_rows(docs, doc_id=col(id_col).cast("long"))
    candidates, singletons = split_by_keys(
        rows, clusters.filter("cluster_size > 1"), ["doc_id"]
    )

    keyed = candidates.withColumn(
        "key", struct("doc_id", digest(col("row")[text_col]).alias("text_digest"))
    )
    dedup_window = Window.partitionBy("key").orderBy(
        to_json(col("row").dropFields(text_col))
    )
    # Spark drops all but the first duplicate row before the shuffle, and the join reuses that shuffle.
    deduped = keyed.withColumn("place", row_number().over(dedup_window)).filter(
        "place = 1"
    )
    return unwrap_rows(
        deduped.join(clusters.filter("kept"), "key", "left_semi")
        .select("row")
        .union(singletons.select("row"))
    )
