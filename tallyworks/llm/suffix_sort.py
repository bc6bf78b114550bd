"""Task-level routines for :mod:`tallyworks.llm.suffix_dedup`: suffix extraction and per-bucket sorting.

A *window* is a substring of the minimum length that counts as a repeat. Its *anchor* is the position of its
minimizer, the substring of ``lead`` bytes with the lowest hash. This depends only on the window's bytes, so equal
windows have the same relative anchor. Adjacent windows usually share an anchor and are shuffled as one *suffix*
record: the bytes from the anchor onward, preceded by the earlier bytes that its windows cover.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallyworks.llm.arrays import concat_ranges, run_offsets

# Bytes of text processed per batch, which also bounds the suffixes per batch. Offsets within a batch fit in 16 bits.
MAX_BATCH_SIZE = 1 << 16

_ROWS_PER_BATCH = 4096


@dataclass(frozen=True)
class SuffixLayout:
    """Suffix record layout, defined by the ``window`` length and the minimizer length (``lead``) in bytes."""

    window: int
    lead: int

    @property
    def reach(self) -> int:
        """The maximum distance from a window's start to its anchor, which is also the anchor's column in a record."""
        return self.window - self.lead

    @property
    def record(self) -> np.dtype:
        """The suffix dtype: document key, document offset of column 0, first and last window start columns, bytes."""
        position_fields = [
            ("key", "i8"),
            ("mark", "i4"),
            ("offset", "i4"),
            ("first", "i2"),
            ("last", "i2"),
        ]
        return np.dtype(
            [*position_fields, ("bytes", "u1", (self.reach + self.window,))]
        )


def _rolling_reduce(values: np.ndarray, width: int, combine) -> np.ndarray:
    """Reduce each sliding window of ``width`` values with ``combine``, in a logarithmic number of passes."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def _hash_pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = (left * np.uint32(0x9E3779B1) + right) * np.uint32(0x85EBCA6B)
    return mixed ^ (mixed >> np.uint32(15))


def _find_minimizers(data: np.ndarray, layout: SuffixLayout) -> np.ndarray:
    """Return the minimizer position for each window of ``data``. Hash ties resolve to the leftmost position."""
    hashes = _rolling_reduce(data.astype(np.uint32), layout.lead, _hash_pair)
    packed_keys = (hashes << np.uint32(16)) | np.arange(len(hashes), dtype=np.uint32)
    return _rolling_reduce(packed_keys, layout.reach + 1, np.minimum).astype(np.uint16)


def extract_suffixes(
    data: np.ndarray,
    offsets: np.ndarray,
    keys: np.ndarray,
    text_hashes: np.ndarray,
    layout: SuffixLayout,
) -> Iterator[np.ndarray]:
    """Yield batches of suffix records that together contain each window of the concatenated texts exactly once."""
    columns = np.arange(layout.reach + layout.window, dtype=np.int16)
    contexts = sliding_window_view(
        np.pad(data, (layout.reach, layout.window)), len(columns)
    )
    for base in range(
        0, len(data) - layout.window + 1, MAX_BATCH_SIZE - layout.window + 1
    ):
        anchors = _find_minimizers(data[base : base + MAX_BATCH_SIZE], layout)
        runs = run_offsets(anchors)
        anchor = anchors[runs[:-1]].astype(np.int64) + base
        text_ids = np.searchsorted(offsets, anchor, "right") - 1
        first = np.maximum(runs[:-1] + base, offsets[text_ids])
        last = np.minimum(runs[1:] + base - 1, offsets[text_ids + 1] - layout.window)
        anchor, text_ids, first, last = np.stack([anchor, text_ids, first, last])[
            :, first <= last
        ]

        record_start = anchor - layout.reach
        suffixes = np.empty(len(anchor), layout.record)
        suffixes["key"], suffixes["mark"], suffixes["offset"] = (
            keys[text_ids],
            text_hashes[text_ids],
            record_start - offsets[text_ids],
        )
        suffixes["first"], suffixes["last"] = first - record_start, last - record_start
        is_covered = (columns >= suffixes["first"][:, None]) & (
            columns < suffixes["last"][:, None] + layout.window
        )
        suffixes["bytes"] = contexts[anchor] * is_covered
        yield suffixes


def to_uint64_words(strings: np.ndarray) -> np.ndarray:
    """Convert rows of bytes to rows of 64-bit words, preserving sort order."""
    padded = np.zeros(
        (len(strings), strings.shape[1] + -strings.shape[1] % 8), np.uint8
    )
    padded[:, : strings.shape[1]] = strings
    return padded.view("<u8").byteswap(inplace=True)


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of a byte matrix, using the method of Bentley and Sedgewick (1997).

    Each partition is split three ways on one word of a random pivot. Only the equal partition advances to the next
    word, so a common prefix is never compared twice. All unsorted partitions are split in one vectorized pass.
    """
    words = to_uint64_words(strings)
    order = np.arange(len(strings))
    rng = np.random.default_rng(0)
    start = np.array([0])
    size = np.array([len(strings)])
    depth = np.array([0])
    while (unsorted := (size > 1) & (depth < words.shape[1])).any():
        start = start[unsorted]
        size = size[unsorted]
        depth = depth[unsorted]
        rows = order[concat_ranges(start, size)]
        value = words[rows, np.repeat(depth, size)]
        pivot = np.repeat(words[order[start + rng.integers(size)], depth], size)
        offsets, partitions = np.cumsum(size) - size, []
        for mask, depth_increment in (
            (value < pivot, 0),
            (value == pivot, 1),
            (value > pivot, 0),
        ):
            count = np.add.reduceat(mask, offsets, dtype=np.int64)
            order[concat_ranges(start, count)] = rows[mask]
            partitions.append((start, count, depth + depth_increment))
            start = start + count
        start, size, depth = np.concatenate(partitions, axis=1)
    return order


def _sort_with_lcp(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sort order and each sorted row's longest common prefix (LCP) length with the previous row."""
    order = multikey_quicksort(strings)
    lcp = np.zeros(len(strings), np.int64)
    for start in range(1, len(strings), _ROWS_PER_BATCH):
        sorted_rows = strings[order[start - 1 : start + _ROWS_PER_BATCH]]
        differs = np.ones((len(sorted_rows) - 1, strings.shape[1] + 1), bool)
        differs[:, :-1] = sorted_rows[1:] != sorted_rows[:-1]
        lcp[start : start + _ROWS_PER_BATCH] = differs.argmax(axis=1)
    return order, lcp


def find_duplicate_windows(
    suffixes: np.ndarray, layout: SuffixLayout
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks for the duplicated windows in a bucket and for the first occurrence of each distinct window.

    Both masks have a row per suffix and a column per possible window start. Two windows are equal if their suffixes
    are in the same run of the suffix array sharing all bytes after the anchor, and in the same run of the
    reversed-text suffix array sharing all bytes before it.
    """
    order, forward_lcp = _sort_with_lcp(suffixes["bytes"][:, layout.reach :])
    shares_prefix = np.maximum(forward_lcp, np.roll(forward_lcp, -1)) >= layout.lead
    rows = order[shares_prefix]
    forward_lcp = forward_lcp[shares_prefix]
    backward_order, backward_lcp = _sort_with_lcp(
        suffixes["bytes"][rows, : layout.reach][:, ::-1]
    )
    backward_rank = np.argsort(backward_order)
    first = suffixes["first"][rows]
    last = suffixes["last"][rows]

    columns = np.arange(layout.reach + 1, dtype=np.int16)
    is_first_occurrence = columns >= suffixes["first"][:, None]
    is_first_occurrence &= columns <= suffixes["last"][:, None]
    is_duplicate = np.zeros(is_first_occurrence.shape, bool)
    for column in range(layout.reach + 1):
        active = np.flatnonzero((first <= column) & (column <= last))
        forward_run = np.cumsum(forward_lcp < layout.lead + column)[active]
        backward_run = np.cumsum(backward_lcp < layout.reach - column)[
            backward_rank[active]
        ]
        group_ids = forward_run << 32 | backward_run
        group_order = np.argsort(group_ids, kind="stable")
        matches = np.flatnonzero(np.diff(group_ids[group_order]) == 0)
        earlier = rows[active[group_order[matches]]]
        later = rows[active[group_order[matches + 1]]]
        is_duplicate[earlier, column] = is_duplicate[later, column] = True
        is_first_occurrence[later, column] = False
    return is_duplicate, is_first_occurrence


def covered_spans(
    suffixes: np.ndarray, window_mask: np.ndarray, layout: SuffixLayout
) -> dict[str, np.ndarray]:
    """Return the merged document spans covered by the windows selected in ``window_mask``."""
    selected_rows = np.flatnonzero(window_mask.any(axis=1))
    row, column = np.nonzero(
        np.diff(window_mask[selected_rows], axis=1, prepend=False, append=False)
    )
    key, text_hash, offset = (
        suffixes[name][selected_rows[row[::2]]] for name in ("key", "mark", "offset")
    )
    start = offset + column[::2]
    stop = offset + column[1::2] - 1 + layout.window

    order = np.lexsort((start, text_hash, key))
    key = key[order]
    text_hash = text_hash[order]
    start = start[order]
    stop = stop[order]
    doc_offsets = run_offsets(key, text_hash)
    doc_base = np.repeat(doc_offsets[:-1], np.diff(doc_offsets)) << 32
    group_starts = np.ones(len(start), bool)
    group_starts[1:] = (doc_base + start)[1:] > np.maximum.accumulate(doc_base + stop)[
        :-1
    ]
    group_starts = np.flatnonzero(group_starts)
    return {
        "key": key[group_starts],
        "mark": text_hash[group_starts],
        "start": start[group_starts],
        "stop": np.maximum.reduceat(stop, group_starts),
    }


def windows_to_suffixes(
    suffixes: np.ndarray, window_mask: np.ndarray, layout: SuffixLayout
) -> Iterator[np.ndarray]:
    """Convert each window selected in ``window_mask`` to its own suffix record, with ``lead`` equal to ``window``."""
    windows = sliding_window_view(suffixes["bytes"], layout.window, axis=1)
    step = MAX_BATCH_SIZE // window_mask.shape[1]
    for base in range(0, len(suffixes), step):
        row, column = np.nonzero(window_mask[base : base + step])
        row += base
        records = np.zeros(len(row), SuffixLayout(layout.window, layout.window).record)
        records["key"], records["mark"] = suffixes["key"][row], suffixes["mark"][row]
        records["offset"], records["bytes"] = (
            suffixes["offset"][row] + column,
            windows[row, column],
        )
        yield records
