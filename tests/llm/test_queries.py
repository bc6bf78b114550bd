"""Compare query results on the sample tables against reference implementations."""

import hashlib
import html
import re
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet
import pytest

from tallyworks.llm import queries
from tests.llm import test_embedding_dedup, test_suffix_dedup
from tests.support import (
    assert_matches_sql,
    row_multiset,
    losing_shuffle_output,
    rows,
    sql_file,
)


def read_stored_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    table = pyarrow.parquet.read_table(Path(data_dir, f"{name}.parquet"))
    return list(zip(*[table[column].to_pylist() for column in columns]))


def test_contamination_matches_reference_sql(spark, sample):
    result = queries.benchmark_contamination(spark, sample)
    assert_matches_sql(
        result,
        sql_file(queries.benchmark_contamination).read_text(encoding="utf-8"),
        sample,
    )
    assert not result.filter("contaminated").isEmpty()


def test_repeated_passages_match_brute_force(spark, tiny):
    docs = read_stored_rows(tiny, "documents", "doc_id", "text")
    sizes = {doc_id: len(text.encode()) for doc_id, text in docs}
    assert row_multiset(queries.repeated_passages(spark, tiny)) == Counter(
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in test_suffix_dedup.brute_force(docs, 200)
    )


def test_shards_cover_all_documents_and_scale_out_moves_rows_only_to_new_shard(
    spark, sample
):
    result = queries.document_shards(spark, sample).collect()
    assert {(row.doc_id, row.size, row.text_crc32) for row in result} == {
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in read_stored_rows(sample, "documents", "doc_id", "text")
    }
    sizes = Counter(row.shard for row in result)
    assert sorted((row.shard, row.slot) for row in result) == [
        (n, slot) for n in range(16) for slot in range(sizes[n])
    ]
    assert {row.grown_shard for row in result if row.grown_shard != row.shard} == {16}


def test_main_text_matches_article_element(spark, sample):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.S)[1]
        )
        words = [html.unescape(re.sub("<br?>", "", block)).split() for block in blocks]
        return "\n\n".join(" ".join(block) for block in words if block)

    expected = {
        page_id: extract_article(page)
        for page_id, page in read_stored_rows(sample, "pages", "page_id", "html")
    }
    assert (
        dict(rows(queries.page_main_text(spark, sample), "page_id", "text")) == expected
    )


def test_detects_licenses_in_sample_documents(spark, sample):
    license_by_phrase = {
        "rights reserved": "All-Rights-Reserved",
        "Apache License": "Apache-2.0",
        "CC BY-NC": "CC-BY-NC-4.0",
        "General Public": "GPL-3.0",
        "MIT License": "MIT",
    }
    docs = read_stored_rows(sample, "documents", "doc_id", "text")
    expected = {
        doc_id: [name for phrase, name in license_by_phrase.items() if phrase in text]
        for doc_id, text in docs
    }
    assert any(expected.values())
    assert (
        dict(rows(queries.document_licenses(spark, sample), "doc_id", "licenses"))
        == expected
    )


def test_quality_predictions_cover_all_documents_and_agree_with_labels(spark, tiny):
    predictions = dict(rows(queries.quality_scores(spark, tiny), "doc_id", "kept"))
    labels = read_stored_rows(tiny, "labels", "doc_id", "quality")
    assert sorted(predictions) == sorted(
        doc_id for (doc_id,) in read_stored_rows(tiny, "documents", "doc_id")
    )
    assert sum(
        predictions[doc_id] == quality for doc_id, quality in labels
    ) >= 0.95 * len(labels)


def test_embedding_links_match_brute_force(spark, sample, tmp_path):
    # The sample has no similar vectors, so add synthetic near-duplicates with cumulative noise.
    vectors = np.array(
        [vector for (vector,) in read_stored_rows(sample, "embeddings", "embedding")]
    )
    noise = (
        np.random.default_rng(0)
        .normal(0, 0.25 * vectors.std(), (8, 150, vectors.shape[1]))
        .cumsum(axis=0)
    )
    vectors = np.vstack([vectors, *(vectors[:150] + noise)]).astype(np.float32)
    embeddings_df = test_embedding_dedup.embeddings(
        spark, enumerate(vectors.tolist())
    ).select("vec_id", "embedding")
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")

    links, components = test_embedding_dedup.brute_force(vectors)
    assert links.sum() > 2000
    assert sorted(rows(queries.similar_embeddings(spark, str(tmp_path)))) == [
        (n, links[n], components[n], components[n] == n) for n in range(len(vectors))
    ]


def test_toxicity_on_held_out_documents(spark, sample):
    labels = dict(read_stored_rows(sample, "labels", "doc_id", "toxic"))
    result = queries.toxicity_scores(spark, sample).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in result
    )
    confusion = Counter(
        (row.predicted, labels[row.doc_id])
        for row in result
        if row.held_out and row.doc_id in labels
    )
    assert (
        confusion[0, 0] + confusion[1, 1] >= 0.9 * confusion.total()
        and confusion[1, 1] > 4 * confusion[1, 0]
    )


@pytest.mark.parametrize(
    "name",
    [
        "near_duplicate_clusters",
        "repeated_passages",
        "benchmark_contamination",
        "packing_plan",
    ],
)
def test_results_are_unchanged_after_shuffle_output_loss(spark, tiny, name):
    expected = row_multiset(getattr(queries, name)(spark, tiny))
    with losing_shuffle_output(spark, every_seconds=0.2):
        assert row_multiset(getattr(queries, name)(spark, tiny)) == expected
