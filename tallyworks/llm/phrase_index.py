"""A distributed positional inverted index, with exact phrase search and proximity search.

The index is partitioned by document: each *segment*, a few megabytes of whole documents, has one row per term with
that term's positions. Building it needs no shuffle, and frequent terms are spread across all segments. Deduplicated
phrases are broadcast in blocks of bounded size. Each segment selects the phrases whose terms it fully contains and
intersects their posting lists, rarest term first, shifting each list by the term's offset in the phrase.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    col,
    collect_set,
    explode,
    inline,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from tallyworks.llm import arrays
from tallyworks.llm.words import split_words
from tallyworks.operators.joins import detect_skewed_values, salted_join
from tallyworks.scratch import stage
from tallyworks.sources.tables import create_literal_table

# Sentinel term that cannot be a real word. Each segment has one row for it, holding the documents' start positions.
DIRECTORY_TERM = ""
BLOCK_WORDS = 4_000_000

_POSTINGS_SCHEMA = (
    "segment long, term string, occurrences long, gaps binary, "
    "documents array<struct<doc_id: long, text_hash: long, n_words: long>>"
)
_DOCUMENT_SCHEMA = "segment long, ordinal long, doc_id long"
_MATCHES_SCHEMA = f"{_DOCUMENT_SCHEMA}, label_set long, start long, stop long"
_COVERAGE_SCHEMA = f"{_DOCUMENT_SCHEMA}, label_sets array<long>, spans array<struct<start: long, stop: long>>"
_CANDIDATES_PER_BATCH = 1 << 20


def _index_segment(
    segment_id: int, block: pa.RecordBatch, schema: pa.Schema
) -> pa.RecordBatch:
    words = split_words(block["text"])
    sorted_keys = np.sort(
        words.codes.astype(np.int64) << 32 | np.arange(len(words.codes))
    )
    positions = np.concatenate([words.offsets[:-1], sorted_keys]).astype("<u4")
    occurrences = np.concatenate([[len(block)], np.bincount(words.codes)])
    offsets = arrays.sizes_to_offsets(occurrences)
    gaps = np.diff(positions, prepend=np.uint32(0))
    gaps[offsets[:-1]] = positions[offsets[:-1]]

    terms = pa.concat_arrays(
        [pa.array([DIRECTORY_TERM]), words.terms.cast(pa.binary()).view(pa.string())]
    )
    doc_metadata = {
        "doc_id": block["doc_id"],
        "text_hash": block["text_hash"],
        "n_words": np.diff(words.offsets),
    }
    documents = arrays.lists(
        pa.record_batch(doc_metadata).to_struct_array(), np.minimum(offsets, len(block))
    )
    columns = [
        np.full(len(terms), segment_id),
        terms,
        occurrences,
        arrays.to_binary_array(gaps, offsets),
        documents,
    ]
    return pa.record_batch(columns, schema=schema)


def build_index(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    segment_bytes: int = 8 << 20,
) -> DataFrame:
    """Build the posting lists for ``docs``. Write or stage the result before use: segment ids are assigned at runtime.

    ``gaps`` holds a term's delta-encoded positions within its segment, as 32-bit integers.
    """
    schema = arrays.arrow_schema(_POSTINGS_SCHEMA)

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment_id, block in arrays.enumerate_blocks(
            arrays.iter_text_blocks(batches, segment_bytes)
        ):
            yield _index_segment(segment_id, block, schema)

    texts = docs.select(col(id_col).cast("long"), xxhash64(text_col), text_col).toDF(
        "doc_id", "text_hash", "text"
    )
    return texts.mapInArrow(index_partition, _POSTINGS_SCHEMA)


def get_indexed_documents(index: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``n_words`` for each indexed row, keyed by ``segment`` and ``ordinal``."""
    directories = index.filter(col("term") == DIRECTORY_TERM)
    exploded = directories.select(
        "segment", posexplode("documents").alias("ordinal", "document")
    )
    return exploded.select("segment", col("ordinal").cast("long"), "document.*")


class _Phrases(NamedTuple):
    """A block of phrases, dictionary-encoded against ``terms``. Phrases with the same labels share a ``label_set``."""

    terms: pa.Array
    codes: np.ndarray
    offsets: np.ndarray
    label_set: np.ndarray

    @classmethod
    def of(cls, block: pa.Table) -> "_Phrases":
        encoded = pc.list_flatten(block["terms"]).combine_chunks().dictionary_encode()
        offsets = arrays.sizes_to_offsets(
            pc.list_value_length(block["terms"]).to_numpy()
        )
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            offsets,
            block["label_set"].to_numpy(),
        )


class _SegmentSearcher:
    """Search one segment's posting lists for the phrases whose terms all occur in that segment.

    A *slot* is one word of one phrase. Posting lists are concatenated into sorted ``term << 32 | position`` keys,
    so one vectorized binary search finds a term's next position for any number of candidates.
    """

    def __init__(self, postings: pa.Table, phrases: _Phrases):
        # Terms missing from the segment map to an empty posting list appended at the end.
        self.sizes = np.append(postings["occurrences"].to_numpy(), 0)
        self.lists = arrays.sizes_to_offsets(self.sizes)
        gap_cumsum = arrays.sizes_to_offsets(
            arrays.flatten_bytes(postings["gaps"])[0].view("<u4")
        )
        bases = (np.arange(len(self.sizes)) << 32) - gap_cumsum[self.lists[:-1]]
        self.keys = np.append(
            gap_cumsum[1:] + np.repeat(bases, self.sizes), np.iinfo(np.int64).max
        )

        terms = postings["term"].combine_chunks()
        term_ids = (
            pc.index_in(phrases.terms, terms)
            .fill_null(len(terms))
            .to_numpy()
            .astype(np.int64)[phrases.codes]
        )
        has_all_terms = np.maximum.reduceat(term_ids, phrases.offsets[:-1]) < len(terms)
        self.label_set = phrases.label_set[has_all_terms]
        self.length = np.diff(phrases.offsets)[has_all_terms]
        self.term = term_ids[np.repeat(has_all_terms, np.diff(phrases.offsets))]
        self.slots = arrays.sizes_to_offsets(self.length)
        self.by_rarity = np.lexsort(
            (self.sizes[self.term], arrays.offsets_to_run_ids(self.slots))
        )

        directory_idx = pc.index(terms, DIRECTORY_TERM).as_py()
        self.segment, self.firsts = postings["segment"][0].as_py(), self.positions(
            np.array([directory_idx])
        )
        self.doc_ids = postings["documents"][directory_idx].values.field("doc_id")

    def positions(self, term_ids: np.ndarray) -> np.ndarray:
        """Return the concatenated posting lists of the given terms."""
        return (
            self.keys[arrays.concat_ranges(self.lists[term_ids], self.sizes[term_ids])]
            & 0xFFFFFFFF
        )

    def _next(self, slot: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Find each slot's term at or after ``position``, returning a position past the segment if there is none."""
        base = self.term[slot] << 32
        return np.minimum(
            self.keys[np.searchsorted(self.keys, base + position)] - base, 0xFFFFFFFF
        )

    def _intersect(
        self, phrase_ids: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return candidate phrases and starts, with every term within ``slop`` of its offset from the rarest term."""
        rarest_slot = self.by_rarity[self.slots[phrase_ids]]
        counts = self.sizes[self.term[rarest_slot]]
        phrase = np.repeat(phrase_ids, counts)
        start = self.positions(self.term[rarest_slot]) - np.repeat(
            rarest_slot - self.slots[phrase_ids], counts
        )
        for rank in range(1, self.length[phrase_ids].max()):
            slot = self.by_rarity[
                self.slots[phrase] + np.minimum(rank, self.length[phrase] - 1)
            ]
            expected_pos = start + slot - self.slots[phrase]
            within_slop = self._next(slot, expected_pos - slop) <= expected_pos + slop
            phrase = phrase[within_slop]
            start = start[within_slop]
        return phrase, start

    def _in_order(self, phrase: np.ndarray, start: np.ndarray, slop: int) -> np.ndarray:
        """Verify term order from each possible start of a candidate, greedily matching the earliest occurrences."""
        phrase, start = np.unique(
            [
                np.repeat(phrase, slop + 1),
                (start[:, None] - np.arange(slop + 1)).ravel(),
            ],
            axis=1,
        )
        stop = start
        for offset in range(self.length[phrase].max(initial=0)):
            slot = self.slots[phrase] + np.minimum(offset, self.length[phrase] - 1)
            stop = np.where(
                offset < self.length[phrase], self._next(slot, stop) + 1, stop
            )
        is_match = (self._next(self.slots[phrase], start) == start) & (
            stop - start <= self.length[phrase] + slop
        )
        return np.stack([phrase, start, stop])[:, is_match]

    def _matches(self, slop: int) -> Iterator[np.ndarray]:
        """Yield arrays of each match's document ordinal, phrase, start and stop, with segment-relative positions."""
        candidate_counts = self.sizes[self.term[self.by_rarity[self.slots[:-1]]]]
        for batch_slice in arrays.slices_by_cost(
            candidate_counts * (slop + 1), _CANDIDATES_PER_BATCH
        ):
            phrase, start = self._intersect(
                np.arange(batch_slice.start, batch_slice.stop), slop
            )
            matches = (
                self._in_order(phrase, start, slop)
                if slop
                else [phrase, start, start + self.length[phrase]]
            )
            ordinal, end_ordinal = (
                np.searchsorted(self.firsts, pos, "right") - 1
                for pos in (matches[1], matches[2] - 1)
            )
            yield np.stack([ordinal, *matches])[:, ordinal == end_ordinal]

    def _documents(self, ordinal: np.ndarray) -> list:
        return [
            np.full(len(ordinal), self.segment),
            ordinal,
            self.doc_ids.take(ordinal),
        ]

    def occurrences(self, slop: int) -> Iterator[list]:
        """Yield output columns with one row per match, in batches of bounded size."""
        for ordinal, phrase, *span in self._matches(slop):
            yield [
                *self._documents(ordinal),
                self.label_set[phrase],
                *(span - self.firsts[ordinal]),
            ]

    def coverage(self, slop: int) -> Iterator[list]:
        """Yield output columns with one row per matching document. Matches are aggregated per batch, not retained."""
        label_sets, label_set_idx = np.unique(self.label_set, return_inverse=True)
        # Shift positions by the document ordinal so that spans from adjacent documents are never merged.
        doc_starts = self.firsts + np.arange(len(self.firsts))
        doc_label_pairs = np.empty(0, np.int64)
        deltas = np.zeros(
            (self.keys[:-1] & 0xFFFFFFFF).max() + len(doc_starts) + 1, np.int32
        )
        for ordinal, phrase, start, stop in self._matches(slop):
            np.add.at(deltas, start + ordinal, 1)
            np.add.at(deltas, stop + ordinal, -1)
            doc_label_pairs = np.union1d(
                doc_label_pairs, ordinal << 32 | label_set_idx[phrase]
            )

        start, stop = (
            np.flatnonzero(np.diff(np.cumsum(deltas) > 0, prepend=False))
            .reshape(-1, 2)
            .T
        )
        doc_idx = np.searchsorted(doc_starts, start, "right") - 1
        spans = pa.StructArray.from_arrays(
            [start - doc_starts[doc_idx], stop - doc_starts[doc_idx]], ["start", "stop"]
        )
        doc_label_sets = arrays.lists(
            label_sets[doc_label_pairs & 0xFFFFFFFF],
            arrays.run_offsets(doc_label_pairs >> 32),
        )
        yield [
            *self._documents(np.unique(doc_idx)),
            doc_label_sets,
            arrays.lists(spans, arrays.run_offsets(doc_idx)),
        ]


def _search_block(
    index: DataFrame, block: DataFrame, search_fn: Callable, result_schema: str
) -> DataFrame:
    broadcast_phrases = index.sparkSession.sparkContext.broadcast(
        _Phrases.of(block.toArrow())
    )
    schema = arrays.arrow_schema(result_schema)

    def search_segment(postings: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in search_fn(
            _SegmentSearcher(pa.Table.from_batches(postings), broadcast_phrases.value)
        ):
            yield pa.record_batch(columns, schema=schema)

    query_terms = block.select(
        explode(array_append("terms", DIRECTORY_TERM)).alias("term")
    ).distinct()
    # Safe to broadcast: the block size bounds the number of terms.
    results = stage(
        index.join(broadcast(query_terms), "term", "left_semi")
        .groupBy("segment")
        .applyInArrow(search_segment, result_schema)
    )
    broadcast_phrases.destroy()
    return results


def _search_segments(
    index: DataFrame,
    phrases: DataFrame,
    block_words: int,
    search_fn: Callable,
    result_schema: str,
) -> tuple[DataFrame, DataFrame]:
    """Run ``search_fn`` per segment and block of distinct phrases. Return the results and a ``label_set`` lookup."""
    # Wrap the label in a struct so that collect_set keeps nulls.
    labels = sort_array(collect_set(struct(col("label").cast("string").alias("label"))))
    distinct_phrases = (
        phrases.filter(size("terms") > 0).groupBy("terms").agg(labels.alias("labels"))
    )
    distinct_phrases = stage(
        distinct_phrases.withColumn("label_set", xxhash64(to_json("labels")))
    )

    n_blocks = math.ceil(
        (distinct_phrases.agg(F.sum(size("terms"))).first()[0] or 0) / block_words
    )
    results = create_literal_table(index.sparkSession, [], result_schema)
    for block_id in range(n_blocks):
        block = distinct_phrases.filter(
            pmod(xxhash64("terms"), lit(n_blocks)) == block_id
        ).drop("labels")
        results = results.union(_search_block(index, block, search_fn, result_schema))
    return (
        results,
        distinct_phrases.select(
            "label_set", explode("labels.label").alias("label")
        ).distinct(),
    )


def find_phrases(
    index: DataFrame, phrases: DataFrame, slop: int = 0, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Find all phrase occurrences in a materialized :func:`build_index` result. Matches never span documents.

    ``phrases`` has a ``label``, returned as a string, and an array of ``terms``; a phrase without terms matches
    nothing. Terms must appear in order, with at most ``slop`` intervening words in total. Each match has the
    document's ``segment``, ``ordinal`` and ``doc_id``, and the word offsets ``start`` (inclusive) and ``stop``
    (exclusive). Only the shortest match is returned for each phrase and start.

    Phrases are broadcast in blocks of about ``block_words`` words, regardless of their total count. Each block
    requires one scan of the index.
    """
    matches, labels = _search_segments(
        index,
        phrases,
        block_words,
        lambda searcher: searcher.occurrences(slop),
        _MATCHES_SCHEMA,
    )
    return salted_join(
        matches, labels, ["label_set"], hot=detect_skewed_values(matches, ["label_set"])
    ).drop("label_set")


def compute_phrase_coverage(
    index: DataFrame, phrases: DataFrame, slop: int = 0, block_words: int = BLOCK_WORDS
) -> tuple[DataFrame, DataFrame]:
    """Aggregate the matches of :func:`find_phrases` per document, without materializing a row per match.

    Returns the covered spans and the matched labels, both keyed by ``segment`` and ``ordinal``. Spans from
    different phrase blocks may overlap, and labels may be duplicated.
    """
    coverage, labels = _search_segments(
        index,
        phrases,
        block_words,
        lambda searcher: searcher.coverage(slop),
        _COVERAGE_SCHEMA,
    )
    label_sets = coverage.select(
        "segment", "ordinal", explode("label_sets").alias("label_set")
    )
    doc_labels = salted_join(
        label_sets,
        labels,
        ["label_set"],
        "inner",
        detect_skewed_values(label_sets, ["label_set"]),
        ["segment", "ordinal"],
    )
    return coverage.select("segment", "ordinal", inline("spans")), doc_labels.drop(
        "label_set"
    )
