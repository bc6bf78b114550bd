"""Token counting and encoding with a byte-level BPE vocabulary."""

import base64
import os
from array import array
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from tallyworks.llm import arrays
from tallyworks.llm.frames import sanitize_text

# Pre-tokenization regex that the BPE vocabulary was trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Slot index width of the two per-worker hash tables that cache token counts for chunks under 8 and under 16 bytes.
_SLOT_BITS = 20
_HASH_MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9], np.uint64)


def _build_encoding(ranks: bytes) -> tiktoken.Encoding:
    merges = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, ranks.splitlines())
    }
    return tiktoken.Encoding(
        "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=merges, special_tokens={}
    )


def _ends_non_whitespace_char(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that end a one- or two-byte character known not to be whitespace."""
    is_visible = (data > ord(" ")) & (data < 0x7F)
    is_visible[1:] |= (data[:-1] > 0xC2) & (data[:-1] < 0xE0)
    return is_visible


def _is_space_or_newline(data: np.ndarray) -> np.ndarray:
    return (data == ord(" ")) | (data == ord("\n"))


def _chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that are guaranteed token boundaries, including ``text_offsets``.

    A token never spans a visible character followed by a space or newline, or a letter followed by punctuation.
    """
    is_visible = _ends_non_whitespace_char(data)
    is_letter = (data | 0x20) - ord("a") < 26
    is_digit = data - ord("0") < 10
    is_punct = is_visible & (data < 0x7F) & ~is_letter & ~is_digit
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (is_visible[:-1] & _is_space_or_newline(data[1:])) | (
        is_letter[:-1] & is_punct[1:]
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _token_lengths(encoding: tiktoken.Encoding) -> np.ndarray:
    """Return the byte length of each token, indexed by token id."""
    tokens = encoding.token_byte_values()
    lengths = np.zeros(encoding.n_vocab, np.int32)
    lengths[list(map(encoding.encode_single_token, tokens))] = list(map(len, tokens))
    return lengths


def _count_chunk_tokens(
    chunks: pa.Array, encoding: tiktoken.Encoding, token_lengths: np.ndarray
) -> np.ndarray:
    """Count the tokens in each chunk, encoding nearly all distinct chunks in a single call."""
    dict_encoded = chunks.dictionary_encode()
    distinct = dict_encoded.dictionary
    counts = np.empty(len(dict_encoded.dictionary), np.int64)
    # Chunks that start with a space or newline and end in a visible character tokenize the same when concatenated.
    data, offsets = arrays.flatten_bytes(distinct)
    can_concat = (
        _is_space_or_newline(data[offsets[:-1]])
        & _ends_non_whitespace_char(data)[offsets[1:] - 1]
    )
    counts[~can_concat] = [
        len(encoding.encode_ordinary(chunk))
        for chunk in distinct.filter(~can_concat).to_pylist()
    ]
    concatenated, offsets = arrays.flatten_bytes(distinct.filter(can_concat))
    ids = np.asarray(
        array("I", encoding.encode_ordinary(concatenated.tobytes().decode()))
    )
    counts[can_concat] = np.diff(
        np.searchsorted(arrays.sizes_to_offsets(token_lengths.take(ids)), offsets)
    )
    return counts[dict_encoded.indices]


def _count_block_tokens(
    texts: pa.Array, encoding: tiktoken.Encoding, remembered: dict[str, np.ndarray]
) -> np.ndarray:
    """Return exact token counts by chunking the texts and encoding only chunks not cached in ``remembered``.

    The cache has one hash table per key width. A key holds the chunk's bytes and length, so there are no false hits;
    chunks that collide on a slot simply evict each other.
    """
    if not remembered:
        remembered["token_lengths"] = _token_lengths(encoding)
        remembered |= {
            f"table_{width}": np.zeros((1 << _SLOT_BITS, width + 1), np.uint64)
            for width in (1, 2)
        }
    data, text_offsets = arrays.flatten_bytes(texts)
    chunk_offsets = _chunk_offsets(data, text_offsets)
    chunks = arrays.to_binary_array(data, chunk_offsets).view(pa.large_string())
    lengths = np.diff(chunk_offsets)
    windows = arrays.uint64_windows(data)
    token_counts = np.empty(len(lengths), np.int64)
    for width, fits_width in ((1, lengths < 8), (2, (lengths >= 8) & (lengths < 16))):
        table = remembered[f"table_{width}"]
        indices = np.flatnonzero(fits_width)
        starts = chunk_offsets[indices]
        keys = [windows[8 * word :][starts] for word in range(width)]
        # Mark the end of the chunk with a sentinel bit and mask out the bytes after it.
        sentinel = (1 << 8 * (lengths[indices] & 7)).view(np.uint64)
        keys[-1] = keys[-1] & (sentinel - 1) | sentinel
        slots = (
            sum(map(np.multiply, keys, _HASH_MULTIPLIERS)) >> 64 - _SLOT_BITS
        ).view(np.int64)
        *cached_keys, counts = table.take(slots, axis=0).T
        misses = np.flatnonzero(
            np.logical_or.reduce(list(map(np.not_equal, cached_keys, keys)))
        )
        counts[misses] = _count_chunk_tokens(
            chunks.take(indices[misses]), encoding, remembered["token_lengths"]
        )
        table[slots[misses]] = np.column_stack(
            [column[misses] for column in (*keys, counts)]
        )
        token_counts[indices] = counts
    long_indices = np.flatnonzero(lengths >= 16)
    token_counts[long_indices] = _count_chunk_tokens(
        chunks.take(long_indices), encoding, remembered["token_lengths"]
    )
    return np.diff(
        arrays.sizes_to_offsets(token_counts)[
            np.searchsorted(chunk_offsets, text_offsets)
        ]
    )


class Tokenizer:
    """Column functions backed by a ``.tiktoken`` rank file, by default ``byte_bpe_50k`` in ``TOKENIZER_DIR``.

    The file is read on the driver and broadcast, so executors need no local copy. Every text, including null and
    empty ones, ends with an end-of-text token, which takes the first id not used by the file.
    """

    def __init__(self, spark: SparkSession, path: str | None = None):
        if path is None and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                "Name a .tiktoken file, or set TOKENIZER_DIR to the folder of byte_bpe_50k.tiktoken"
            )
        rank_file = Path(
            path or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
        )
        self._ranks = spark.sparkContext.broadcast(rank_file.read_bytes())
        # Each worker populates its own cache and reuses it across token-counting tasks. Results do not depend on it.
        self._cache = spark.sparkContext.broadcast({})

    def count(self, text: Column | str) -> Column:
        """Count the tokens that :meth:`encode` would produce, several times faster than encoding."""

        def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            cache = self._cache.value
            if not cache:
                cache.update(encoding=_build_encoding(self._ranks.value), remembered={})
            for texts in batches:
                counts = [
                    _count_block_tokens(block, **cache)
                    for block in arrays.iter_column_blocks(texts)
                ]
                yield pa.array(1 + np.concatenate(counts))

        return arrow_udf(count_tokens, "long")(sanitize_text(text))

    def encode(self, text: Column | str) -> Column:
        """Encode each text as an array of token ids."""

        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoding = _build_encoding(self._ranks.value)
            for texts in batches:
                ids = [
                    np.array(
                        [*encoding.encode_ordinary(doc.as_py()), encoding.n_vocab],
                        np.int32,
                    )
                    for doc in texts
                ]
                yield pa.array(ids, pa.list_(pa.int32()))

        return arrow_udf(encode_texts, "array<int>")(sanitize_text(text))
