"""TF-IDF vectors of word shingles, with exact document frequencies over the whole corpus.

Texts are tokenized once and staged in blocks. Each block pre-aggregates its shingle counts and emits one row per
hash range; shingles that occur once in the block are sent without a count. Each range sums the counts and returns
frequencies only for shingles that occur more than once. A shingle present in every document therefore costs one
count per block, and weights are computed only for texts that consist mostly of repeated shingles.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm import arrays
from tallyworks.llm.words import fold, shingle_hashes, split_words
from tallyworks.scratch import stage, workspace

SHINGLES_PER_RANGE = 1_000_000

_BLOCKS_SCHEMA = "block long, n_texts long, n_words long, nodes array<string>, offsets binary, terms binary, codes binary"
_COUNTS_SCHEMA = (
    "range long, block long, singles binary, shingles binary, counts binary"
)
_DOC_FREQUENCIES_SCHEMA = "block long, shingles binary, counts binary"
_VECTORS_SCHEMA = "node string, shingles binary, weights binary, entries long, shared double, total double"


@dataclass(frozen=True)
class _ShinglePostings:
    """An inverted index of sorted, distinct ``shingles``.

    ``offsets`` delimits each shingle's postings in ``texts`` (text indices) and ``repeats`` (term frequencies).
    """

    shingles: np.ndarray
    offsets: np.ndarray
    texts: np.ndarray
    repeats: np.ndarray


def _compress_codes(codes: np.ndarray) -> bytes:
    """Compress 32-bit codes as separate byte planes, lowest first, which improves the compression ratio."""
    return zstandard.compress(
        np.ascontiguousarray(codes.view(np.uint8).reshape(-1, 4).T).tobytes(), level=1
    )


def _decompress_codes(compressed: pa.Buffer) -> np.ndarray:
    planes = np.split(np.frombuffer(zstandard.decompress(compressed), np.uint8), 4)
    return np.column_stack(planes).view(np.int32).ravel()


def _tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block_id, block in arrays.enumerate_blocks(arrays.iter_text_blocks(batches)):
        words = split_words(fold(block["text"]))
        yield pa.record_batch(
            {
                "block": [block_id],
                "n_texts": [len(block)],
                "n_words": [len(words.codes)],
                "nodes": arrays.lists(block["node"]),
                "offsets": [words.offsets.tobytes()],
                "terms": [words.term_hashes().tobytes()],
                "codes": [_compress_codes(words.codes)],
            }
        )


def _extract_shingles(
    block: pa.RecordBatch | pa.Table, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shingle hashes of a staged block in text order, and the offset of each text."""
    terms, codes, offsets = (
        block[name][0].as_buffer() for name in ("terms", "codes", "offsets")
    )
    word_hashes = np.frombuffer(terms, np.uint64).take(_decompress_codes(codes))
    return shingle_hashes(word_hashes, np.frombuffer(offsets, np.int64), width)


def _build_postings(hashes: np.ndarray, text_ids: np.ndarray) -> _ShinglePostings:
    order = np.argsort(hashes, kind="stable")
    hashes, text_ids = hashes[order], text_ids[order]
    pair_offsets = arrays.run_offsets(hashes, text_ids)
    hashes = hashes[pair_offsets[:-1]]
    shingle_offsets = arrays.run_offsets(hashes)
    return _ShinglePostings(
        hashes[shingle_offsets[:-1]],
        shingle_offsets,
        text_ids[pair_offsets[:-1]],
        np.diff(pair_offsets),
    )


def _split_singletons_and_duplicates(
    hashes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes that occur once and the distinct hashes that repeat, both sorted."""
    sorted_hashes = np.sort(hashes)
    is_boundary = np.ones(len(hashes) + 1, bool)
    is_boundary[1:-1] = sorted_hashes[1:] != sorted_hashes[:-1]
    return (
        sorted_hashes[is_boundary[:-1] & is_boundary[1:]],
        sorted_hashes[is_boundary[:-1] & ~is_boundary[1:]],
    )


def _prefilter_by_hash_prefix(hashes: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the indices of hashes that share a prefix with a target: all exact matches plus some false positives."""
    bits = min(len(targets).bit_length() + 6, 22)
    bitmap = np.zeros(1 << bits, bool)
    bitmap[(targets >> np.uint64(64 - bits)).view(np.int64)] = True
    return np.flatnonzero(bitmap.take((hashes >> np.uint64(64 - bits)).view(np.int64)))


def _flatten_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the concatenated shingles and counts of all rows, and the offset of each row."""
    shingles, offsets = arrays.flatten_bytes(table["shingles"])
    return (
        shingles.view(np.uint64),
        arrays.flatten_bytes(table["counts"])[0].view(np.int64),
        offsets // 8,
    )


def _pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return arrays.to_binary_array(values, offsets).cast(pa.binary())


def _count_block_shingles(
    block: pa.RecordBatch, width: int, n_ranges: int
) -> pa.RecordBatch:
    """Return a block's singletons (``singles``) and its repeated ``shingles`` with document counts, per hash range."""
    hashes, offsets = _extract_shingles(block, width)
    singletons, repeated = _split_singletons_and_duplicates(hashes)
    candidates = _prefilter_by_hash_prefix(hashes, repeated)
    postings = _build_postings(
        hashes[candidates],
        arrays.offsets_to_run_ids(np.searchsorted(candidates, offsets)),
    )
    counts = np.diff(postings.offsets)[np.searchsorted(postings.shingles, repeated)]

    lower_bounds = np.arange(n_ranges, dtype=np.uint64) * np.uint64(
        (2**64 - 1) // n_ranges
    )
    singleton_offsets, repeated_offsets = (
        np.append(np.searchsorted(values, lower_bounds), len(values))
        for values in (singletons, repeated)
    )
    columns = {
        "range": np.arange(n_ranges),
        "block": np.full(n_ranges, block["block"][0].as_py()),
        "singles": _pack_binary(singletons, singleton_offsets),
        "shingles": _pack_binary(repeated, repeated_offsets),
        "counts": _pack_binary(counts, repeated_offsets),
    }
    return pa.record_batch(columns).filter(
        np.diff(singleton_offsets + repeated_offsets) > 0
    )


def _merge_range_counts(table: pa.Table) -> pa.Table:
    """Sum a hash range's counts and return, per block, the document frequencies of shingles repeated in the corpus."""
    singletons, singleton_offsets = arrays.flatten_bytes(table["singles"])
    singletons, (repeated, counts, repeated_offsets) = singletons.view(
        np.uint64
    ), _flatten_counts(table)
    all_repeated = np.sort(
        np.concatenate([_split_singletons_and_duplicates(singletons)[1], repeated])
    )
    all_repeated = all_repeated[arrays.run_offsets(all_repeated)[:-1]]
    matches = _prefilter_by_hash_prefix(singletons, all_repeated)
    matches = matches[
        all_repeated.take(
            np.searchsorted(all_repeated, singletons[matches]), mode="clip"
        )
        == singletons[matches]
    ]

    shingles = np.concatenate([singletons[matches], repeated])
    shingle_ids = np.searchsorted(all_repeated, shingles)
    totals = np.bincount(
        shingle_ids, np.concatenate([np.ones(len(matches)), counts])
    ).astype(np.int64)[shingle_ids]
    source_rows = np.concatenate(
        [
            arrays.offsets_to_run_ids(np.searchsorted(matches, singleton_offsets // 8)),
            arrays.offsets_to_run_ids(repeated_offsets),
        ]
    )
    order = np.argsort(source_rows, kind="stable")
    offsets = arrays.run_offsets(source_rows[order])
    packed_columns = [
        _pack_binary(values[order], offsets) for values in (shingles, totals)
    ]
    return pa.table(
        [table["block"].take(source_rows[order[offsets[:-1]]]), *packed_columns],
        ["block", "shingles", "counts"],
    )


def _compute_doc_frequencies(blocks: DataFrame, width: int, n_ranges: int) -> DataFrame:
    """Return, per block, the document frequencies of its shingles that occur more than once in the corpus."""

    def count_locally(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                yield _count_block_shingles(batch.slice(row, 1), width, n_ranges)

    return (
        blocks.drop("nodes")
        .mapInArrow(count_locally, _COUNTS_SCHEMA)
        .groupBy("range")
        .applyInArrow(_merge_range_counts, _DOC_FREQUENCIES_SCHEMA)
    )


def _build_candidate_postings(
    block: pa.Table, width: int, repeated: np.ndarray, min_shared_ratio: float
) -> _ShinglePostings:
    """Build postings for the texts in a block that could share at least ``min_shared_ratio`` of their weight.

    A shingle not in ``repeated`` has weight 1 and no occurrence of any other shingle weighs more, so a text's
    fraction of shared occurrences is an upper bound on its fraction of shared weight.
    """
    hashes, offsets = _extract_shingles(block, width)
    sizes = np.diff(offsets)
    candidate_counts = np.diff(
        np.searchsorted(_prefilter_by_hash_prefix(hashes, repeated), offsets)
    )
    text_ids = np.flatnonzero(candidate_counts >= (min_shared_ratio - 1e-6) * sizes)
    return _build_postings(
        hashes[arrays.concat_ranges(offsets[text_ids], sizes[text_ids])],
        np.repeat(text_ids, sizes[text_ids]),
    )


def build_tfidf_vectors(
    texts: DataFrame, width: int, idf_floor: float, min_shared_ratio: float
) -> DataFrame:
    """Build TF-IDF shingle vectors from a DataFrame of distinct texts with ``node`` and ``text`` columns.

    A shingle that occurs ``tf`` times in a text and in ``df`` of all ``n`` texts has weight ``(1 + ln tf) * idf``,
    where ``idf = idf_floor + (1 - idf_floor) * ln((n + 1) / df) / ln(n + 1)``.

    Shingles unique to a text contribute only to its ``total`` weight. The rest are its ``entries``, stored as 64-bit
    ``shingles`` and 32-bit ``weights`` that sum to ``shared``. Texts that share less than ``min_shared_ratio`` of
    their total weight are omitted, since they cannot reach that weighted Jaccard similarity with any other text.
    """
    spark = texts.sparkSession
    schema = arrays.arrow_schema(_VECTORS_SCHEMA)

    def vectorize_block(block: pa.Table, block_frequencies: pa.Table) -> pa.Table:
        repeated, counts, _ = _flatten_counts(block_frequencies)
        postings = _build_candidate_postings(block, width, repeated, min_shared_ratio)
        if not len(postings.shingles):
            return schema.empty_table()
        indices = np.searchsorted(postings.shingles, repeated)
        is_present = postings.shingles.take(indices, mode="clip") == repeated
        doc_frequency = np.ones(len(postings.shingles), np.int64)
        doc_frequency[indices[is_present]] = counts[is_present]
        idf = 1 - (1 - idf_floor) * np.log(doc_frequency) / math.log(n_texts + 1)
        shingle_ids = arrays.offsets_to_run_ids(postings.offsets)
        weights = ((1 + np.log(postings.repeats)) * idf[shingle_ids]).astype(np.float32)

        is_shared = doc_frequency[shingle_ids] > 1
        total = np.bincount(postings.texts, weights)
        shared = np.bincount(postings.texts, weights * is_shared)
        entries = np.flatnonzero(
            is_shared & (shared >= (min_shared_ratio - 1e-9) * total)[postings.texts]
        )
        entries = entries[np.argsort(postings.texts[entries], kind="stable")]
        offsets = arrays.run_offsets(postings.texts[entries])
        text_ids = postings.texts[entries[offsets[:-1]]]
        vectors = [
            arrays.to_binary_array(values, offsets)
            for values in (postings.shingles[shingle_ids[entries]], weights[entries])
        ]
        nodes = block["nodes"][0].values.take(text_ids)
        return pa.table(
            [nodes, *vectors, np.diff(offsets), shared[text_ids], total[text_ids]],
            schema=schema,
        )

    with workspace(spark) as keep_result:
        blocks = stage(
            texts.select("node", "text").mapInArrow(_tokenize, _BLOCKS_SCHEMA)
        )
        n_texts, n_words = (
            blocks.agg(F.sum("n_texts"), F.sum("n_words")).fillna(0).first()
        )
        doc_frequencies = stage(
            _compute_doc_frequencies(blocks, width, 1 + n_words // SHINGLES_PER_RANGE)
        )
        return keep_result(
            blocks.groupBy("block")
            .cogroup(doc_frequencies.groupBy("block"))
            .applyInArrow(vectorize_block, _VECTORS_SCHEMA)
        )
