"""Exact substring deduplication with a sparse, distributed suffix array.

1. Suffixes are extracted at content-defined anchors, about one per 85 bytes. This does not miss any repeats; see
   :mod:`tallyworks.llm.suffix_sort`.
2. Splitters chosen from a sample range-partition the suffixes by prefix into equal-sized buckets. Suffixes with
   equal prefixes are ordered by position, so even the most frequent passage is split across buckets.
   If there are too many splitters to broadcast, the buckets are sorted in *waves*, each with its own input scan.
3. Each bucket is sorted with multikey quicksort, and repeats are found from the common prefixes of adjacent suffixes.
4. Only suffixes that share a prefix with a splitter can have a duplicate in another bucket. One copy of each distinct
   window is emitted from either side of each boundary, and these are compared in a second, much smaller sort.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    lit,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tallyworks.llm.arrays import (
    arrow_schema,
    flatten_bytes,
    concat_ranges,
    release_memory,
    run_offsets,
    mix64,
    iter_text_blocks,
)
from tallyworks.llm.frames import (
    sparse_left_join,
    merge_spans,
    text_workspace,
    unwrap_rows,
    wrap_rows,
)
from tallyworks.llm.suffix_sort import (
    MAX_BATCH_SIZE,
    SuffixLayout,
    to_uint64_words,
    covered_spans,
    extract_suffixes,
    find_duplicate_windows,
    windows_to_suffixes,
)
from tallyworks.operators.ordering import rank_rows
from tallyworks.scratch import stage
from tallyworks.session import get_shuffle_partitions

PREFIX_BYTES = 32
MAX_WINDOW_BYTES = 16_000
SAMPLES_PER_BUCKET = 32
SUFFIXES_PER_TASK = 1_000_000
# Limits the broadcast splitters to 40 MB. With the default bucket size, a wave sorts about 8 TB of text.
BUCKETS_PER_WAVE = 1_000_000

_DOCUMENT_KEYS = ["key", "mark"]
_PAYLOADS_SCHEMA = "bucket long, parcel binary"
# Each row is either a span or a compressed payload of windows still to be compared across a bucket boundary.
_BUCKET_RESULTS_SCHEMA = (
    "key long, mark int, start long, stop long, parcel binary, windows long"
)


def _document_key_columns(id_col: str, text_col: str) -> dict[str, Column]:
    """Return a composite key that distinguishes documents even when ids are null or duplicated."""
    return {
        "key": coalesce(col(id_col).cast("long"), xxhash64(text_col)),
        "mark": F.hash(text_col),
    }


def _iter_suffixes(
    batches: Iterable[pa.RecordBatch], layout: SuffixLayout
) -> Iterator[np.ndarray]:
    for block in iter_text_blocks(batches):
        yield from extract_suffixes(
            *flatten_bytes(block["text"]),
            block["key"].to_numpy(),
            block["mark"].to_numpy(),
            layout,
        )


def _suffix_prefixes(suffixes: np.ndarray, layout: SuffixLayout) -> np.ndarray:
    return suffixes["bytes"][:, layout.reach : layout.reach + layout.lead]


def _position_keys(suffixes: np.ndarray, layout: SuffixLayout) -> np.ndarray:
    """Return integer keys that order suffixes by document hash, then by offset."""
    doc_hash = mix64(suffixes["key"] + suffixes["mark"])
    anchor = suffixes["offset"] + layout.reach
    return doc_hash << np.uint64(32) | anchor.astype(np.uint64)


def _sort_keys(suffixes: np.ndarray, layout: SuffixLayout) -> np.ndarray:
    positions = (
        _position_keys(suffixes, layout).astype(">u8").view(np.uint8).reshape(-1, 8)
    )
    return (
        np.hstack([_suffix_prefixes(suffixes, layout), positions])
        .view(f"S{layout.lead + 8}")
        .ravel()
    )


def _choose_splitters(
    texts: DataFrame, layout: SuffixLayout, bucket_size: int
) -> Iterator[tuple[np.ndarray, range]]:
    """Yield each wave's splitters and the range of bucket indices that the wave processes.

    Splitters are evenly spaced sort keys from a sample of all suffixes. The sample is sorted on the cluster.
    """
    sample_interval = max(1, bucket_size // SAMPLES_PER_BUCKET)

    def sample_sort_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys = []
        for suffixes in _iter_suffixes(batches, layout):
            keys += _sort_keys(
                suffixes[
                    mix64(_position_keys(suffixes, layout)) % sample_interval == 0
                ],
                layout,
            ).tolist()
        yield pa.record_batch({"sort_key": pa.array(keys, pa.binary())})

    sample = stage(texts.mapInArrow(sample_sort_keys, "sort_key binary"))
    step = bucket_size // sample_interval
    n_waves = max(1, math.ceil(sample.count() // step / BUCKETS_PER_WAVE))
    all_splitters = stage(
        rank_rows(sample, ["sort_key"]).filter(col("rank") % step == 0)
    )
    for wave in range(n_waves):
        wave_splitters = all_splitters.filter(
            col("rank").between(
                *[n * BUCKETS_PER_WAVE * step for n in (wave, wave + 1)]
            )
        )
        splitters = np.unique(
            np.array(
                wave_splitters.toArrow()["sort_key"].to_pylist(), f"S{layout.lead + 8}"
            )
        )
        yield splitters, range(wave > 0, len(splitters) + (wave == n_waves - 1))


def _decompress_payloads(
    payloads: Iterable[pa.BinaryScalar], layout: SuffixLayout
) -> Iterator[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    return (
        np.frombuffer(decompressor.decompress(payload.as_buffer()), layout.record)
        for payload in payloads
    )


def _decompress_and_concat(
    payloads: Iterable[pa.BinaryScalar], layout: SuffixLayout
) -> np.ndarray:
    """Decompress all payloads into one array of suffixes without holding a second copy in memory."""
    decompressor = zstandard.ZstdDecompressor()
    records = bytearray()
    for payload in payloads:
        records += decompressor.decompress(payload.as_buffer())
    return np.frombuffer(records, layout.record)


def _coalesce_batches(batches: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Coalesce small suffix batches so that each bucket's payload compresses well.

    The buffer is reused, so each yielded batch overwrites the previous one.
    """
    buffer, count = None, 0
    for batch in batches:
        if buffer is None:
            buffer = np.empty(MAX_BATCH_SIZE, batch.dtype)
        if count + len(batch) > len(buffer):
            yield buffer[:count]
            count = 0
        buffer[count : count + len(batch)] = batch
        count += len(batch)
    if count:
        yield buffer[:count]


def _cap_duplicates(suffixes: np.ndarray) -> np.ndarray:
    """Return the indices of the suffixes to keep, allowing at most two copies of each from duplicate rows."""
    fields = [suffixes[name] for name in ("last", "first", "offset", "mark", "key")]
    order = np.lexsort(fields)
    offsets = run_offsets(*[field[order] for field in fields])
    return order[concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), 2))]


def _partition_suffixes(
    batches: Iterable[np.ndarray], partitioner: Callable[[np.ndarray], np.ndarray]
) -> Iterator[pa.RecordBatch]:
    """Partition suffixes into one compressed payload per bucket for each coalesced batch."""
    compressor = zstandard.ZstdCompressor()
    for suffixes in _coalesce_batches(batches):
        buckets = partitioner(suffixes).astype(np.int64)
        indices = _cap_duplicates(suffixes)
        order = indices[np.argsort(buckets[indices], kind="stable")]
        offsets = run_offsets(buckets[order])
        payloads = [
            compressor.compress(suffixes.take(rows).view(np.uint8))
            for rows in np.split(order, offsets[1:-1])
        ]
        yield pa.record_batch(
            {"bucket": buckets[order[offsets[:-1]]], "parcel": payloads}
        )
        del payloads, suffixes
    release_memory()


def _spread(payloads: DataFrame, n_suffixes: int) -> DataFrame:
    """Repartition payloads by bucket if ``n_suffixes`` requires more than the session's shuffle partition count."""
    n_partitions = n_suffixes // SUFFIXES_PER_TASK
    return (
        payloads.repartition(n_partitions, "bucket")
        if n_partitions > get_shuffle_partitions(payloads.sparkSession)
        else payloads
    )


def _sort_buckets(
    payloads: DataFrame, layout: SuffixLayout, splitters: Broadcast | None = None
) -> DataFrame:
    """Return the repeated spans within each bucket and, if splitters are given, the windows at its two boundaries."""
    schema = arrow_schema(_BUCKET_RESULTS_SCHEMA)

    def to_result_table(columns: dict) -> pa.Table:
        count = len(next(iter(columns.values())))
        return pa.table(
            [columns.get(field.name, pa.nulls(count, field.type)) for field in schema],
            schema=schema,
        )

    def sort_bucket(table: pa.Table) -> pa.Table:
        suffixes = _decompress_and_concat(table["parcel"], layout)
        release_memory()
        is_duplicate, is_first_occurrence = find_duplicate_windows(suffixes, layout)
        spans = to_result_table(covered_spans(suffixes, is_duplicate, layout))
        if splitters is None:
            return spans
        bucket = table["bucket"][0].as_py()
        boundaries = splitters.value[max(0, bucket - 1) : bucket + 1].astype(
            f"S{layout.lead}"
        )
        at_boundary = np.isin(
            _sort_keys(suffixes, layout).astype(boundaries.dtype), boundaries
        )
        boundary_columns = {"parcel": [], "windows": []}
        for windows in _coalesce_batches(
            windows_to_suffixes(
                suffixes[at_boundary], is_first_occurrence[at_boundary], layout
            )
        ):
            boundary_columns["parcel"].append(zstandard.compress(windows.tobytes()))
            boundary_columns["windows"].append(len(windows))
        return pa.concat_tables([spans, to_result_table(boundary_columns)])

    return payloads.groupBy("bucket").applyInArrow(sort_bucket, _BUCKET_RESULTS_SCHEMA)


def _find_spans_within_buckets(
    texts: DataFrame,
    layout: SuffixLayout,
    bucket_size: int,
    bounds: np.ndarray,
    wave_buckets: range,
) -> DataFrame:
    """Sort the buckets of one wave and stage the resulting spans and boundary windows."""
    spark = texts.sparkSession
    splitters = spark.sparkContext.broadcast(bounds)
    is_single_wave = len(wave_buckets) > len(bounds)

    def assign_buckets(suffixes: np.ndarray) -> np.ndarray:
        return np.searchsorted(splitters.value, _sort_keys(suffixes, layout))

    def filter_to_wave(suffixes: np.ndarray) -> np.ndarray:
        if is_single_wave:
            return suffixes
        buckets = assign_buckets(suffixes)
        return suffixes[(wave_buckets.start <= buckets) & (buckets < wave_buckets.stop)]

    payloads = texts.mapInArrow(
        lambda batches: _partition_suffixes(
            map(filter_to_wave, _iter_suffixes(batches, layout)), assign_buckets
        ),
        _PAYLOADS_SCHEMA,
    )
    results = stage(
        _sort_buckets(
            _spread(payloads, len(wave_buckets) * bucket_size), layout, splitters
        )
    )
    splitters.unpersist()
    return results


def _find_spans_across_buckets(
    boundary_windows: DataFrame, window: int, bucket_size: int
) -> DataFrame:
    """Hash-partition boundary windows to find cross-bucket repeats. Each bucket has emitted a window at most once."""
    layout = SuffixLayout(window, window)
    n_buckets = (
        1 + (boundary_windows.agg(F.sum("windows")).first()[0] or 0) // bucket_size
    )

    def assign_buckets(windows: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(windows), np.uint64)
        for word in to_uint64_words(windows["bytes"]).T:
            hashes = mix64(hashes + word)
        return hashes % n_buckets

    def partition_windows(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return _partition_suffixes(
            _decompress_payloads(
                (payload for batch in batches for payload in batch["parcel"]), layout
            ),
            assign_buckets,
        )

    return _sort_buckets(
        _spread(
            boundary_windows.select("parcel").mapInArrow(
                partition_windows, _PAYLOADS_SCHEMA
            ),
            n_buckets * bucket_size,
        ),
        layout,
    )


def _find_repeated_spans(
    texts: DataFrame, layout: SuffixLayout, bucket_size: int
) -> DataFrame:
    """Return the sorted, merged ``spans`` of each document that contains a repeat."""
    with text_workspace(texts.sparkSession) as keep_result:
        waves = _choose_splitters(texts, layout, bucket_size)
        within_buckets = reduce(
            DataFrame.union,
            [
                _find_spans_within_buckets(texts, layout, bucket_size, *wave)
                for wave in waves
            ],
        )
        across_buckets = _find_spans_across_buckets(
            within_buckets.filter("windows > 0"), layout.window, bucket_size
        )
        spans = (
            within_buckets.filter("start IS NOT NULL")
            .unionByName(across_buckets)
            .select(*_DOCUMENT_KEYS, "start", "stop")
        )
        sorted_spans = sort_array(collect_list(struct("start", "stop")))
        return keep_result(
            merge_spans(spans, _DOCUMENT_KEYS)
            .groupBy(*_DOCUMENT_KEYS)
            .agg(sorted_spans.alias("spans"))
        )


def _split_around_spans(text: bytes, spans: list[dict[str, int]]) -> list[bytes]:
    """Return the segments of ``text`` outside ``spans``."""
    offsets = [
        0,
        *(span[field] for span in spans for field in ("start", "stop")),
        len(text),
    ]
    return [text[start:stop] for start, stop in zip(offsets[::2], offsets[1::2])]


def _remove_spans(join_parts: Callable[[list[bytes]], bytes]) -> Column:
    """Return a column with the bytes of ``text`` outside its ``spans``. Only texts with spans are sent to Python."""

    def strip_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [
                (
                    join_parts(_split_around_spans(text, text_spans))
                    if text_spans
                    else None
                )
                for text, text_spans in pairs
            ],
            pa.binary(),
        )

    # Mark the UDF nondeterministic so that a downstream filter does not re-evaluate it in a second worker.
    strip_spans_udf = arrow_udf(strip_spans, "binary").asNondeterministic()
    return coalesce(
        strip_spans_udf(when(size("spans") > 0, col("text")), "spans"), "text"
    )


def _with_spans(
    docs: DataFrame, id_col: str, text_col: str, window: int, bucket_size: int
) -> DataFrame:
    if not 1 <= window <= MAX_WINDOW_BYTES:
        raise ValueError(f"A window has 1 to {MAX_WINDOW_BYTES} bytes, not {window}")
    rows = wrap_rows(
        docs,
        **_document_key_columns(id_col, text_col),
        text=coalesce(text_col, lit("")).cast("binary"),
    )
    spans = _find_repeated_spans(
        rows.drop("row"),
        SuffixLayout(window, min(PREFIX_BYTES, (window + 1) // 2)),
        bucket_size,
    )
    return sparse_left_join(rows, spans, _DOCUMENT_KEYS).withColumn(
        "spans", coalesce("spans", array())
    )


def find_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 200,
    bucket_size: int = 100_000,
) -> DataFrame:
    """Find every UTF-8 byte covered by a substring of ``window`` bytes that also occurs at another position.

    Adds ``spans``, the maximal ``[start, stop)`` ranges of such bytes, and ``kept``, the remaining bytes. Every
    occurrence counts, including the first, overlapping ones and those in the same document; matches never cross
    document boundaries. ``bucket_size`` is the number of suffixes a task sorts at once and does not affect the result.

    Null, empty and short texts have no spans. Texts are searched in full regardless of length. Duplicate rows
    match each other like any other copies, and null or duplicate ids do not affect the result. Empty input gives an
    empty result, and existing ``spans`` or ``kept`` columns are replaced.
    """
    return unwrap_rows(
        _with_spans(docs, id_col, text_col, window, bucket_size),
        spans=col("spans"),
        kept=_remove_spans(b"".join),
    )


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    window: int = 200,
    bucket_size: int = 100_000,
) -> DataFrame:
    """Return ``docs`` with the spans from :func:`find_repeated_passages` removed from the text column.

    Partially removed multi-byte characters are removed entirely. Documents reduced to whitespace are dropped.
    Documents without spans, including null and empty ones, are unchanged.
    """

    def join_valid_utf8(parts: list[bytes]) -> bytes:
        return "".join(part.decode(errors="ignore") for part in parts).encode()

    rows = _with_spans(docs, id_col, text_col, window, bucket_size)
    rows = rows.withColumn("text", _remove_spans(join_valid_utf8).cast("string"))
    is_unchanged = size("spans") == 0
    updated_row = when(is_unchanged, col("row")).otherwise(
        col("row").withField(text_col, col("text"))
    )
    return unwrap_rows(
        rows.filter(is_unchanged | col("text").rlike(r"\S")).withColumn(
            "row", updated_row
        )
    )
