"""Correctness and efficiency tests for the array kernels used in packing and near-duplicate detection."""

import os
import re
from functools import reduce
from pathlib import Path
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.llm import arrays, minhash, shingle_weights, tokens
from tallyworks.llm.words import shingle_hashes, split_words
from tests.llm.corpus import prose

# Synthetic fragments that are concatenated to build fuzz inputs.
FRAGMENTS = [
    "a",
    "Z",
    "'ll",
    "'",
    "7",
    "!",
    "\0",
    " ",
    "\n",
    "\r",
    "\xa0",
    " ",
    "é",
    "日",
    "abcdef",
    " abcdefg",
]


@pytest.fixture(scope="module")
def encoding():
    return tokens._build_encoding(
        Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken").read_bytes()
    )


def test_uncached_words_are_encoded_in_batches(encoding):
    text = " ".join(f"word{i}" for i in range(5000))
    with mock.patch.object(
        encoding, "encode_ordinary", wraps=encoding.encode_ordinary
    ) as encode_spy:
        counts = tokens._count_block_tokens(pa.array([text]), encoding, {})
    assert counts.tolist() == [len(encoding.encode_ordinary(text))]
    assert encode_spy.call_count < 10


def test_token_counts_are_exact_despite_cache_collisions(encoding, monkeypatch):
    monkeypatch.setattr(tokens, "_SLOT_BITS", 3)
    cache = {}

    @settings(max_examples=300)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
            min_size=1,
            max_size=6,
        )
    )
    def check_counts(texts):
        counts = tokens._count_block_tokens(pa.array(texts), encoding, cache)
        assert counts.tolist() == [
            len(encoding.encode_ordinary(text)) for text in texts
        ]

    check_counts()


@given(
    st.lists(
        st.lists(st.sampled_from(["a", "B", "abcdefgh", " "]), max_size=30).map(
            "".join
        ),
        max_size=5,
    )
)
def test_split_words_dictionary_encodes_words_of_any_length(texts):
    expected = [
        word for text in texts for word in re.findall(rb"\w+", text.lower().encode())
    ]
    words = split_words(pa.array(texts, pa.string()))
    assert words.terms.to_pylist() == list(dict.fromkeys(expected))
    assert words.terms.take(words.codes).to_pylist() == expected


@given(
    st.lists(st.lists(st.integers(1, 2**64 - 1), max_size=8), max_size=5),
    st.integers(1, 5),
)
def test_shingles_do_not_cross_document_boundaries(texts, width):
    padded = [text + [0] * (width - len(text)) for text in texts if text]
    windows = [
        text[i : i + width] for text in padded for i in range(len(text) - width + 1)
    ]
    rolling_hashes = [
        reduce(lambda acc, word: (acc * 0x9E3779B97F4A7C15 + word) % 2**64, window)
        for window in windows
    ]
    hashes, _ = shingle_hashes(
        np.array(sum(texts, []), np.uint64),
        arrays.sizes_to_offsets(list(map(len, texts))),
        width,
    )
    assert hashes.tolist() == arrays.mix64(np.array(rolling_hashes, np.uint64)).tolist()


@pytest.mark.parametrize("batch_rows", [1, 2, 3, 10])
def test_rebatching_does_not_split_tile_pairs(batch_rows):
    members = pa.table(
        {
            "group": list("aaaaaabb"),
            "low": [0] * 8,
            "high": [0, 0, *[1] * 6],
            "node": range(8),
        }
    )
    node_groups = [
        nodes.tolist()
        for table, offsets in minhash._rebatch_by_tile_pair(
            members.to_batches(batch_rows)
        )
        for nodes in np.split(table["node"].to_numpy(), offsets[1:-1])
    ]
    assert node_groups == [[0, 1], [2, 3, 4, 5], [6, 7]]


def test_early_pruning_keeps_all_qualifying_vectors(spark):
    texts = [
        f"{prose('shared', 80)} {prose(seed, 2 * seed)} {'la ' * 40 * (seed % 2)}"
        for seed in range(25)
    ]
    docs = spark.createDataFrame(
        pa.table({"node": list(map(str, range(27))), "text": [*texts, "", "do " * 50]})
    )
    unpruned = shingle_weights.build_tfidf_vectors(
        docs.coalesce(1), 5, 0.5, 0.0
    ).collect()
    pruned = shingle_weights.build_tfidf_vectors(
        docs.repartition(4), 5, 0.5, 0.8
    ).collect()
    assert sorted(pruned) == sorted(
        row for row in unpruned if row.shared >= 0.8 * row.total
    )
    assert 0 < len(pruned) < len(unpruned) == 25
