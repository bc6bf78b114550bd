"""Vectorized word tokenization for blocks of texts, without allocating a Python object per word.

A word is a run of digits, ASCII letters and non-ASCII characters. ASCII letters are lowercased.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all, translate

from tallyworks.llm.arrays import (
    to_binary_array,
    uint64_windows,
    flatten_bytes,
    sizes_to_offsets,
    concat_ranges,
    mix64,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Translation table that lowercases word bytes and maps all other bytes to zero.
_WORD_BYTES = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 0 for byte in range(256)
).lower()
_LOW_BYTE_MASKS = np.array([256**num_bytes - 1 for num_bytes in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a block of texts, flattened and dictionary-encoded."""

    terms: pa.Array
    """The distinct words, as UTF-8 bytes."""
    codes: np.ndarray
    """Index into ``terms`` for each word."""
    offsets: np.ndarray
    """Start offset of each text's words in ``codes``."""
    starts: np.ndarray
    """Byte offset of each word in the concatenated texts."""

    def term_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each term that is stable across blocks."""
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, self.terms.to_numpy(zero_copy_only=False)),
            np.uint64,
        )


def split_words_expr(text: Column | str) -> Column:
    """Return a Spark expression that extracts the same words as :func:`split_words`."""
    lowered = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return regexp_extract_all(lowered, lit(WORD_PATTERN), 0)


def _extract_byte_slices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    return to_binary_array(
        data.take(concat_ranges(starts, lengths)), sizes_to_offsets(lengths)
    )


def _first_occurrence_indices(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Return the index of each word's first occurrence.

    Words contain no zero bytes, so a word of up to 16 bytes is packed into two integers and compared with the first
    word in its hash slot. The few longer words and hash collisions fall back to string comparison.
    """
    windows = uint64_windows(data)
    long_indices = np.flatnonzero(lengths > 8)
    head = windows[starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
    tail = np.zeros(len(starts), np.uint64)
    tail[long_indices] = windows[starts[long_indices] + 8] & _LOW_BYTE_MASKS.take(
        lengths[long_indices] - 8, mode="clip"
    )
    slot_bits = max(1, len(starts).bit_length())
    slots = (
        (head + tail * _HASH_MULTIPLIER) * _HASH_MULTIPLIER >> np.uint64(64 - slot_bits)
    ).view(np.int64)
    slots[lengths > 16] = 1 << slot_bits
    first_by_slot = np.full((1 << slot_bits) + 1, len(starts), np.int32)
    np.minimum.at(first_by_slot, slots, np.arange(len(starts), dtype=np.int32))
    first_indices = first_by_slot.take(slots).astype(np.int64)

    unresolved = np.flatnonzero(
        (head.take(first_indices) != head)
        | (tail.take(first_indices) != tail)
        | (lengths > 16)
    )
    codes = (
        _extract_byte_slices(data, starts[unresolved], lengths[unresolved])
        .dictionary_encode()
        .indices.to_numpy()
    )
    first_indices[unresolved] = unresolved[
        np.unique(codes, return_index=True)[1][codes]
    ]
    return first_indices


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split each text into words. Null texts produce no words."""
    data, text_offsets = flatten_bytes(texts)
    lowered = np.frombuffer(data.tobytes().translate(_WORD_BYTES), np.uint8)
    is_word_byte = lowered != 0
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) - starts + 1
    first_indices = _first_occurrence_indices(lowered, starts, lengths)
    codes = np.empty(len(starts), np.int32)
    distinct = np.flatnonzero(first_indices == np.arange(len(first_indices)))
    codes[distinct] = np.arange(len(distinct))
    terms = _extract_byte_slices(lowered, starts[distinct], lengths[distinct])
    return TokenizedTexts(
        terms, codes.take(first_indices), np.searchsorted(starts, text_offsets), starts
    )


def fold(texts: pa.Array) -> pa.Array:
    """Lowercase valid UTF-8 text in any script, and replace non-ASCII punctuation and whitespace with spaces."""
    # Latin-1 symbols, general punctuation, and CJK punctuation.
    punctuation_pattern = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"
    return pc.replace_substring_regex(pc.utf8_lower(texts), punctuation_pattern, " ")


def shingle_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles of ``width`` consecutive words in each text, and their per-text offsets.

    A non-empty text with fewer than ``width`` words produces a single shingle.
    """
    sizes = np.diff(offsets)
    counts = np.maximum(sizes - width + 1, sizes > 0)
    padded = np.append(word_hashes, np.zeros(width, np.uint64))
    short_texts = np.flatnonzero((sizes > 0) & (sizes < width))
    rolling_hashes = padded[:-width].copy()
    for step in range(1, width):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += padded[step : step - width]
        # Treat positions past the end of a short text as zero padding.
        short_starts = offsets[short_texts[sizes[short_texts] <= step]]
        rolling_hashes[short_starts] -= padded[short_starts + step]
    is_shingle_start = np.repeat(
        np.tile([True, False], len(sizes)),
        np.column_stack([counts, sizes - counts]).ravel(),
    )
    return mix64(rolling_hashes[is_shingle_start]), sizes_to_offsets(counts)
