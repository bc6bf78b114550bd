import math

import pytest
import xxhash
from pyspark.sql.functions import col, lit

from tallyworks.llm.fingerprints import (
    SketchConfig,
    compare_texts,
    estimate_containment,
    fingerprint_documents,
    merge_sketches,
)
from tests.llm.corpus import documents, prose, with_clashing_columns, words
from tests.support import row_multiset, column, rows, table

EDGE_CASE_TEXTS = [
    None,
    "",
    " ?! ",
    "one",
    "Two, words",
    "two WORDS",
    "ß 😀 é x y z",
    "again " * 500,
    prose(0, 300_000),
]


def shingles(text):
    tokens = words(text)
    return {
        tuple(tokens[start : start + 5])
        for start in range(max(len(tokens) - 4, bool(tokens)))
    }


def plain_hash(shingle):
    value = 0
    for word_hash in [
        *[xxhash.xxh3_64_intdigest(word.encode()) for word in shingle],
        0,
        0,
        0,
        0,
    ][:5]:
        value = (value * 0x9E3779B97F4A7C15 + word_hash) % 2**64
    for shift, multiplier in (
        (30, 0xBF58476D1CE4E5B9),
        (27, 0x94D049BB133111EB),
        (31, 1),
    ):
        value = (value ^ value >> shift) * multiplier % 2**64
    return value // 2


def reference_sketch(shingle_set, fraction=1 / 8):
    hashes = sorted(map(plain_hash, shingle_set))
    return [value for value in hashes if value < fraction * 2**63] or hashes[:1]


def test_sketches_match_brute_force_on_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, *[prose(size, size) for size in range(1, 200, 7)]]
    docs = with_clashing_columns(
        documents(spark, [(None, text) for text in texts + texts[:5]])
    )
    result = fingerprint_documents(docs.withColumn("sketch", lit("stale")))
    assert result.columns == [*docs.columns, "sketch", "fingerprint"]
    actual = rows(
        result.select("text", "sketch", SketchConfig().decode(col("fingerprint")))
    )
    assert len(actual) == len(texts) + 5
    assert all(
        sketch == decoded == reference_sketch(shingles(text))
        for text, sketch, decoded in actual
    )


def test_handles_empty_input_and_null_text(spark):
    assert rows(fingerprint_documents(documents(spark, []))) == []
    assert column(
        fingerprint_documents(documents(spark, [(1, None)])), "fingerprint"
    ) == ["w5f0.125:"]


def test_rejects_mismatched_or_invalid_sampling_fraction(spark):
    with pytest.raises(Exception, match="does not begin with w5f0.5:"):
        rows(spark.range(1).select(SketchConfig(0.5).decode(lit("w5f0.125:1F"))))
    with pytest.raises(ValueError):
        SketchConfig(0)


def test_estimates_containment_despite_low_similarity(spark):
    book = prose("book", 100_000).split()
    pages = [
        " ".join(book[5000 : 5000 + size]) + " " + prose("own", 1000 - size)
        for size in (0, 250, 500, 1000)
    ]
    pairs = table(
        spark, "page string, book string", [(page, " ".join(book)) for page in pages]
    )
    book_shingles = shingles(" ".join(book))
    for page, jaccard, containment in rows(
        compare_texts(pairs, "page", ["book"]), "page", "near_book", "within_book"
    ):
        expected = len(shingles(page) & book_shingles) / len(shingles(page))
        assert jaccard < 0.02 and abs(containment - expected) <= 3 * math.sqrt(
            expected * (1 - expected) * 7 / 996
        )


def test_estimates_are_exact_without_sampling(spark):
    pairs = [
        (prose(1, 40), prose(1, 25) + " " + prose(2, 9)),
        ("a", "b"),
        ("a", "A!"),
        ("a", None),
        ("", None),
    ]
    result = compare_texts(
        table(spark, "a string, b string", pairs), "a", ["b"], SketchConfig(1)
    )
    assert column(result, "near_b") == pytest.approx([21 / 45, 0, 1, 0, 1])
    assert column(result, "within_b") == [21 / 36, 0, 1, 0, None]


def test_merged_and_downsampled_sketches_match_sketch_of_union(spark):
    pairs = [
        (prose(1, 400), prose(2, 30)),
        (prose(1, 400), prose(1, 90)),
        ("a", "b"),
        ("a", prose(3, 900)),
        ("", ""),
    ]
    fine = SketchConfig(1 / 4)
    coarse = SketchConfig(1 / 32)
    sketches = (
        table(spark, "a string, b string", pairs)
        .select(fine.sketch("a"), fine.sketch("b"))
        .toDF("a", "b")
    )
    expected = [
        (reference_sketch(shingles(left) | shingles(right), 1 / 32),)
        for left, right in pairs
    ]
    assert rows(sketches.select(coarse.merge("a", "b"))) == expected


def test_corpus_containment_with_skewed_shingles(spark, many_tasks):
    corpus = [prose(seed, 200) for seed in range(30)]
    texts = [f"{corpus[0][:300]} {prose(f'own {n}', 40)}" for n in range(3000)]
    texts += [corpus[3] + " " + corpus[4], None, None]
    merged = merge_sketches(fingerprint_documents(documents(spark, enumerate(corpus))))
    result = estimate_containment(
        fingerprint_documents(documents(spark, [(7, text) for text in texts])), merged
    )

    corpus_hashes = set(reference_sketch(set().union(*map(shingles, corpus))))
    samples = [
        {value for value in reference_sketch(shingles(text)) if value < 2**60}
        for text in texts
    ]
    expected = [
        (
            7,
            len(s),
            len(s & corpus_hashes),
            len(s & corpus_hashes) / len(s) if s else None,
        )
        for s in samples
    ]
    assert row_multiset(result) == row_multiset(
        table(spark, result.schema.toDDL(), expected)
    )
