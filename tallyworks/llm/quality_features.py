"""Feature extraction for the quality classifier's content and metadata views. All features are between 0 and 1."""

import numpy as np
import pyarrow as pa
import zstandard

from tallyworks.llm import arrays
from tallyworks.llm.words import shingle_hashes, split_words

WORD_BUCKETS = 128
CATEGORY_BUCKETS = 64

# Knots for piecewise linear encoding, which lets a linear model fit a nonlinear response to each feature.
_SHARE_KNOTS = np.array([0, 0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.45, 0.7, 1])
_LOG_SIZE_KNOTS = np.array([0, 1.5, 3, 4, 5, 6, 7, 8, 10, 14])

_BYTE_CLASSES = (
    b"#$%&*+/<=>@[\\]^_`{|}~",
    b"!?",
    b".",
    b",;:",
    b"0123456789",
    bytes(range(ord("A"), ord("Z") + 1)),
)


def _piecewise_linear_encode(
    features: list[np.ndarray], knots: np.ndarray
) -> np.ndarray:
    return np.hstack(
        [
            ((feature[:, None] - knots[:-1]) / np.diff(knots)).clip(0, 1)
            for feature in features
        ]
    )


def _count_per_run(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the true values of ``mask`` in each run delimited by ``offsets``."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))


def _count_bytes(data: bytes, offsets: np.ndarray, byte_class: bytes) -> np.ndarray:
    return _count_per_run(
        np.frombuffer(
            data.translate(bytes(byte in byte_class for byte in range(256))), bool
        ),
        offsets,
    )


def _count_duplicates(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count the duplicate hashes in each run, excluding first occurrences."""
    keys = np.sort(
        arrays.offsets_to_run_ids(offsets).astype(np.uint64) << np.uint64(40)
        | hashes >> np.uint64(24)
    )
    return _count_per_run(keys[1:] == keys[:-1], offsets)


def extract_content_features(texts: pa.Array) -> np.ndarray:
    """Extract content features: a hashed bag of words, and repetition, word length and character class ratios."""
    data, byte_offsets = arrays.flatten_bytes(texts)
    data, words = data.tobytes(), split_words(texts)
    hashes = words.term_hashes()[words.codes]
    doc_idx = arrays.offsets_to_run_ids(words.offsets)
    word_lengths = np.diff(arrays.flatten_bytes(words.terms)[1])[words.codes]
    # Additive smoothing prevents extreme ratios for very short texts.
    n_bytes = np.diff(byte_offsets) + 40
    n_words = np.diff(words.offsets) + 6

    ratios = [
        _count_bytes(data, byte_offsets, byte_class) / n_bytes
        for byte_class in _BYTE_CLASSES
    ] + [
        _count_per_run(
            (hashes[1:] == hashes[:-1]) & (doc_idx[1:] == doc_idx[:-1]), words.offsets
        )
        / n_words,
        _count_duplicates(hashes, words.offsets) / n_words,
        _count_duplicates(*shingle_hashes(hashes, words.offsets, 3)) / n_words,
        (_count_per_run(word_lengths <= 3, words.offsets) + 2) / n_words,
        _count_per_run(word_lengths >= 12, words.offsets) / n_words,
    ]
    buckets = doc_idx * WORD_BUCKETS + (hashes % WORD_BUCKETS).astype(np.int64)
    bag_of_words = np.bincount(buckets, minlength=len(texts) * WORD_BUCKETS).reshape(
        -1, WORD_BUCKETS
    )
    return np.hstack(
        [
            _piecewise_linear_encode(ratios, _SHARE_KNOTS),
            np.sqrt(bag_of_words / n_words[:, None]),
        ]
    ).astype(np.float16)


def extract_metadata_features(
    texts: pa.Array, categories: pa.Array, numbers: pa.Array
) -> np.ndarray:
    """Extract metadata features without tokenizing: hashed ``categories`` such as source and language,
    ``numbers``, and the text's size, line statistics, whitespace ratio and compression ratio.
    """
    data, byte_offsets = arrays.flatten_bytes(texts)
    data, compressor, n_bytes = (
        data.tobytes(),
        zstandard.ZstdCompressor(level=1),
        np.diff(byte_offsets),
    )
    compressed_sizes = np.array(
        [
            len(compressor.compress(data[start:stop]))
            for start, stop in zip(byte_offsets, byte_offsets[1:])
        ]
    )
    n_lines = 1 + _count_bytes(data, byte_offsets, b"\n")
    numeric_values = np.nan_to_num(arrays.flatten_lists(numbers)[0]).reshape(
        len(texts), -1
    )
    log_sizes = [
        np.log1p(np.abs(size))
        for size in (n_bytes, n_lines, n_bytes / n_lines, *numeric_values.T)
    ]
    ratios = [
        byte_count / (n_bytes + 1)
        for byte_count in (compressed_sizes, _count_bytes(data, byte_offsets, b" \t"))
    ]

    hashes, offsets = arrays.flatten_lists(categories)
    multi_hot = np.zeros((len(texts), CATEGORY_BUCKETS))
    multi_hot[arrays.offsets_to_run_ids(offsets), hashes % CATEGORY_BUCKETS] = 1
    return np.hstack(
        [
            _piecewise_linear_encode(log_sizes, _LOG_SIZE_KNOTS),
            _piecewise_linear_encode(ratios, _SHARE_KNOTS),
            multi_hot,
        ]
    ).astype(np.float16)
