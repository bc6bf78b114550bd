"""Helpers for converting between Arrow batches and flat NumPy arrays inside a Spark task."""

import ctypes
import platform
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Tasks process text in blocks of this size, which bounds memory usage regardless of partition size.
BLOCK_BYTES = 4 << 20


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL string to the Arrow schema that Spark expects for its batches."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def offsets_to_run_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the run index of each element in a flattened array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def slices_by_cost(costs: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total cost of at most ``limit``. An element over the limit gets its own slice."""
    offsets, start = sizes_to_offsets(costs), 0
    while start < len(costs):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def release_memory() -> None:
    """Release freed memory to the OS. Workers are reused across tasks and would otherwise retain their peak usage."""
    pa.default_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def _block_slices(texts: pa.Array, limit: int) -> Iterator[slice]:
    yield from slices_by_cost(pc.binary_length(texts).fill_null(0).to_numpy(), limit)
    release_memory()


def iter_column_blocks(texts: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[pa.Array]:
    """Split a text column into blocks of about ``limit`` bytes. Individual values are never split."""
    return (texts[row_slice] for row_slice in _block_slices(texts, limit))


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], limit: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks with about ``limit`` bytes of ``text``. Individual values are never split."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in _block_slices(batch["text"], limit)
    )


def enumerate_blocks(
    blocks: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Assign each block an id that is unique across all tasks in the stage."""
    return enumerate(blocks, TaskContext.get().partitionId() << 32)


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def flatten_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary column. Nulls are treated as empty."""
    values = _combine_chunks(column.cast(pa.large_binary()))
    if values.null_count:
        values = values.fill_null(b"")
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset :][
        : len(values) + 1
    ]
    return (
        np.frombuffer(values.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Return the 8-byte sliding window at each byte offset as a little-endian uint64, zero-padded at the end."""
    return np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array holding the raw bytes of each run of ``values``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and offsets of a numeric list column."""
    list_array = _combine_chunks(column)
    return list_array.flatten().to_numpy(), sizes_to_offsets(
        list_array.value_lengths().fill_null(0).to_numpy()
    )


def lists(values: np.ndarray | pa.Array, offsets: np.ndarray | None = None) -> pa.Array:
    """Build an Arrow list array from ``values`` and ``offsets``. By default, all values form a single list."""
    return pa.ListArray.from_arrays(
        pa.array([0, len(values)] if offsets is None else offsets, pa.int32()), values
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every output bit depends on every input bit."""
    mixed = values.astype(np.uint64)
    # Shifts and multipliers from the SplitMix64 finalizer.
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    return mixed ^ (mixed >> np.uint64(31))
