import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tallyworks.llm import suffix_dedup
from tallyworks.llm.arrays import sizes_to_offsets
from tallyworks.llm.suffix_dedup import find_repeated_passages, remove_repeated_passages
from tallyworks.llm.suffix_sort import (
    SuffixLayout,
    covered_spans,
    extract_suffixes,
    find_duplicate_windows,
    multikey_quicksort,
)
from tests.llm.corpus import documents, prose, with_clashing_columns
from tests.support import row_multiset


def removed_bytes(texts: list[bytes], window: int) -> list[set[int]]:
    counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    starts = [
        [i for i in range(len(text) - window + 1) if counts[text[i : i + window]] > 1]
        for text in texts
    ]
    return [
        {offset for i in doc_starts for offset in range(i, i + window)}
        for doc_starts in starts
    ]


def brute_force(rows: list[tuple], window: int) -> Counter:
    texts = [(text or "").encode() for _, text in rows]
    expected = Counter()
    for (doc_id, _), text, removed in zip(rows, texts, removed_bytes(texts, window)):
        starts = sorted(offset for offset in removed if offset - 1 not in removed)
        stops = sorted(offset + 1 for offset in removed if offset + 1 not in removed)
        kept_bytes = bytes(
            byte for offset, byte in enumerate(text) if offset not in removed
        )
        expected[doc_id, tuple(zip(starts, stops)), kept_bytes] += 1
    return expected


def found(spark, rows: list[tuple], **options) -> Counter:
    result = find_repeated_passages(
        with_clashing_columns(documents(spark, rows)), **options
    ).collect()
    return Counter(
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept)) for row in result
    )


@given(
    st.lists(
        st.lists(st.sampled_from([0, 1, 255]), min_size=11, max_size=11),
        min_size=1,
        max_size=60,
    )
)
def test_multikey_quicksort_sorts_lexicographically(strings):
    assert [
        strings[row] for row in multikey_quicksort(np.array(strings, np.uint8))
    ] == sorted(strings)


@settings(max_examples=300)
@given(
    st.lists(st.text("ab\0", min_size=12, max_size=60), min_size=1, max_size=6),
    st.integers(1, 12),
    st.integers(1, 4),
)
def test_duplicate_windows_in_single_bucket_match_brute_force(texts, window, lead):
    layout, texts = SuffixLayout(window, min(lead, window)), [
        text.encode() for text in texts
    ]
    keys = np.arange(len(texts))
    data = np.frombuffer(b"".join(texts), np.uint8)
    suffixes = np.concatenate(
        list(
            extract_suffixes(
                data,
                sizes_to_offsets([len(text) for text in texts]),
                keys,
                keys,
                layout,
            )
        )
    )
    spans = covered_spans(suffixes, find_duplicate_windows(suffixes, layout)[0], layout)
    covered = [set() for _ in texts]
    for key, start, stop in zip(spans["key"], spans["start"], spans["stop"]):
        covered[key].update(range(start, stop))
    assert covered == removed_bytes(texts, window)


@pytest.mark.parametrize(
    ("bucket_size", "per_wave"), [(8, 1000), (8, 15), (100_000, 1000)]
)
def test_repeated_passages_match_brute_force_across_bucket_and_wave_sizes(
    spark, monkeypatch, bucket_size, per_wave
):
    monkeypatch.setattr(suffix_dedup, "BUCKETS_PER_WAVE", per_wave)
    monkeypatch.setattr(suffix_dedup, "SUFFIXES_PER_TASK", bucket_size)
    rng = random.Random(1)
    passage = prose("shared", 120)
    rows = []
    for doc_id in range(80):
        start = rng.randrange(300)
        excerpt = passage[start : start + rng.choice([60, 199, 200, 201, 230, 400])]
        rows.append((doc_id, f"{prose(doc_id, 20)}é{excerpt}ü{prose(-doc_id, 20)}"))
    assert found(spark, rows, bucket_size=bucket_size) == brute_force(rows, 200)


def test_finds_duplicates_across_bucket_boundaries(spark):
    rows = [
        (1, "<" + prose(1, 30) + ">"),
        (2, "[" + prose(1, 30) + "]"),
        (3, prose(3, 30)),
    ]
    assert found(spark, rows, window=20, bucket_size=1) == brute_force(rows, 20)


def test_heavily_duplicated_text_does_not_skew_buckets(spark):
    rows = [
        (doc_id, prose(doc_id if doc_id % 3 else "hot", 40)) for doc_id in range(3000)
    ]
    layout = SuffixLayout(200, 32)
    texts = [text.encode() for _, text in rows]
    keyed_df = documents(spark, rows).select(
        col("doc_id").alias("key"), lit(0).alias("mark"), "text"
    )
    ((splitters, _),) = suffix_dedup._choose_splitters(
        keyed_df, layout, bucket_size=128
    )
    offsets = sizes_to_offsets([len(text) for text in texts])
    keys = np.arange(3000)
    data = np.frombuffer(b"".join(texts), np.uint8)
    suffixes = np.concatenate(
        list(extract_suffixes(data, offsets, keys, 0 * keys, layout))
    )
    assert (
        np.bincount(
            np.searchsorted(splitters, suffix_dedup._sort_keys(suffixes, layout))
        ).max()
        < 2 * 128
    )


def test_handles_edge_case_rows(spark):
    passage = prose("half", 100)
    long_text = prose("long", 40_000)
    rows = [
        (1, None),
        (2, ""),
        *[(3, prose(3, 60))] * 2,
        *[(30, prose(30, 60))] * 500,
        (4, prose("4a", 60)),
        (4, prose("4b", 60) + long_text[65_400:65_700]),
        (None, prose("nameless", 60)),
        (None, "a" * 200),
        (5, "b" * 201),
        (6, long_text),
        (7, passage[:150]),
        (8, passage[150:300]),
        (9, passage),
    ]
    assert found(spark, rows) == brute_force(rows, 200)


def test_handles_empty_table(spark):
    assert found(spark, []) == Counter()


def test_removal_produces_valid_utf8_and_preserves_clean_documents(spark):
    # "é" and "è" share their first UTF-8 byte, so the repeated span ends mid-character.
    passage = prose("shared", 60)
    rows = [
        (1, f"one{passage}é!"),
        (2, f"two{passage}è?"),
        (3, passage),
        (4, prose(4, 60)),
        (5, None),
        (6, " "),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    cleaned = remove_repeated_passages(docs)
    assert cleaned.columns == docs.columns
    assert row_multiset(cleaned, "doc_id", "text") == Counter(
        itertools.chain([(1, "one!"), (2, "two?")], rows[3:])
    )
