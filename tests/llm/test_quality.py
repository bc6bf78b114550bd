from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, xxhash64

from tallyworks.llm.quality import CoTrainingConfig, fit_quality_model
from tallyworks.llm.quality_features import (
    extract_content_features,
    extract_metadata_features,
)
from tallyworks.llm.tables import SCHEMAS, read_corpus_table
from tests.llm.corpus import prose, with_clashing_columns
from tests.support import row_multiset, column, rows, table


def labels(spark, records):
    return with_clashing_columns(table(spark, "doc_id long, quality int", records))


def test_held_out_accuracy_and_calibration(spark, sample):
    docs, labels_df = (
        read_corpus_table(spark, sample, name) for name in ("documents", "labels")
    )
    model = fit_quality_model(docs, labels_df.filter("doc_id % 3 > 0"))
    held_out = rows(
        model.score(docs).join(labels_df.filter("doc_id % 3 = 0"), "doc_id"),
        "score",
        "quality",
    )
    assert sum((score >= 0.5) == label for score, label in held_out) >= 0.93 * len(
        held_out
    )
    assert sum(score - label for score, label in held_out) == pytest.approx(
        0, abs=0.05 * len(held_out)
    )


def test_co_training_generalizes_to_unlabelled_sources_and_vocabularies(spark):
    # Labels cover two sources and two vocabularies. Unlabelled documents pair each with a new vocabulary or source.
    groups = [
        ("library", "fine"),
        ("farm", "spam"),
        ("library", "noble"),
        ("farm", "scam"),
    ]
    groups += [("archive", "fine"), ("mill", "spam")]
    records = [
        (
            n,
            prose(n, 60, 12).replace("w", groups[n % 6][1][:4]),
            "en",
            groups[n % 6][0],
            300,
        )
        for n in range(1200)
    ]
    docs = table(spark, SCHEMAS["documents"], records)
    labels_df = labels(spark, [(n, 1 - n % 2) for n in range(1200) if n % 6 < 2])

    def compute_max_errors(rounds: int) -> list[float]:
        scored = (
            fit_quality_model(docs, labels_df, training=CoTrainingConfig(rounds=rounds))
            .score(docs)
            .collect()
        )
        return [
            max(
                abs(row[score_col] - (1 - row.doc_id % 2))
                for row in scored
                if row.doc_id % 6 // 2 == unseen_subset
            )
            for score_col, unseen_subset in (
                ("content_score", 1),
                ("metadata_score", 2),
            )
        ]

    assert (
        min(compute_max_errors(rounds=0)) > 0.45
        and max(compute_max_errors(rounds=3)) < 0.3
    )


def reference_fit(features, targets, weights, prior, ridge):
    """Fit weighted ridge logistic regression in memory with damped Newton steps. The last feature is the intercept."""
    coefs = np.zeros(features.shape[1]) + prior
    for _ in range(40):
        probs = 1 / (1 + np.exp(-features @ coefs))
        hessian = (
            features.T * weights * probs * (1 - probs)
        ) @ features + ridge * np.eye(len(coefs))
        coefs -= 0.5 * np.linalg.solve(
            hessian,
            features.T @ (weights * (probs - targets)) + ridge * (coefs - prior),
        )
    return coefs


def test_single_co_training_round_matches_in_memory_reference(spark):
    def make_document(n: int) -> tuple:
        return (
            n,
            prose(n, 30 + n % 7, 12).replace("w", ["spam", "fine"][n % 2]),
            "en",
            "abcd"[n % 4],
            300,
        )

    docs = table(spark, SCHEMAS["documents"], map(make_document, range(400)))
    config = CoTrainingConfig(rounds=1, steps=4)
    model = fit_quality_model(
        docs, labels(spark, [(n, n % 2) for n in range(120)]), training=config
    )

    inputs = (
        docs.withColumns(config.inputs("text"))
        .orderBy(col("doc_id") >= 120, xxhash64("doc_id"))
        .toArrow()
    )
    text, categories, numbers = (
        inputs[name].combine_chunks() for name in ("text", "categories", "numbers")
    )
    views = [
        np.c_[features, np.ones(400)]
        for features in (
            extract_content_features(text),
            extract_metadata_features(text, categories, numbers),
        )
    ]
    y_true = inputs["doc_id"].to_numpy() % 2
    index = np.arange(400)
    train = (index < 120) & (index % 4 < 3)
    held_out = (index < 120) & (index % 4 == 3)
    unlabelled = index >= 120

    def compute_calibrated_logits(features, targets, weights):
        uncalibrated = np.c_[
            features @ reference_fit(features, targets, weights, 0, 1), np.ones(400)
        ]
        return uncalibrated @ reference_fit(
            uncalibrated, y_true, held_out, np.array([1, 0]), 4
        )

    student_logits = []
    for features, teacher_logits in zip(
        views,
        [compute_calibrated_logits(other, y_true, train) for other in reversed(views)],
    ):
        confident = unlabelled & (np.abs(teacher_logits) >= np.log(9))
        assert confident.any()
        student_logits.append(
            compute_calibrated_logits(
                features,
                np.where(unlabelled, teacher_logits > 0, y_true),
                train + confident * min(1, 90 / confident.sum()),
            )
        )
    stacked = np.column_stack([*student_logits, np.ones(400)])
    expected = 1 / (
        1
        + np.exp(
            -stacked @ reference_fit(stacked, y_true, held_out, np.array([1, 1, 0]), 4)
        )
    )
    scored = (
        model.score(docs).orderBy(col("doc_id") >= 120, xxhash64("doc_id")).toArrow()
    )
    assert scored["score"].to_numpy() == pytest.approx(expected, abs=1e-4)
    assert scored["content_score"].to_numpy() == pytest.approx(
        1 / (1 + np.exp(-student_logits[0])), abs=1e-4
    )


def test_content_view_is_robust_to_confidently_wrong_pseudo_labels(spark):
    # The source perfectly predicts quality for labelled documents but is misleading for 10% of unlabelled ones.
    def make_document(n: int) -> tuple:
        flip_source = n >= 3000 and n % 20 < 2
        return (
            n,
            prose(n, 60, 12).replace("w", ["spam", "fine"][n % 2]),
            "en",
            "ab"[n % 2 ^ flip_source],
            300,
        )

    docs = table(spark, SCHEMAS["documents"], map(make_document, range(9000)))
    scored = fit_quality_model(
        docs, labels(spark, [(n, n % 2) for n in range(3000)])
    ).score(docs)
    assert all(
        (score >= 0.5) == doc_id % 2
        for doc_id, score in rows(scored, "doc_id", "content_score")
    )


def test_handles_edge_case_rows(spark):
    good = [(n, prose(n, 80), "en", "a", 400) for n in range(40)]
    bad = [(n, "BUY!!! " * n, "en", "a", 400) for n in range(40, 60)]
    edge_cases = [
        (None, None, None, None, None),
        (60, "", None, None, 0),
        *[(61, prose(61, 200_000), "en", "a", -1)] * 2,
    ]
    docs = with_clashing_columns(
        table(spark, SCHEMAS["documents"], good + bad + edge_cases)
    )
    label_rows = [(n, int(n < 40)) for n in range(0, 58)] + [
        (0, 0),
        (0, 1),
        (58, None),
        (None, 1),
        (999, 0),
    ]
    model = fit_quality_model(docs, labels(spark, label_rows))

    scores = dict(rows(model.score(docs), "doc_id", "score"))
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[None] == scores[60]
    )
    filtered = model.keep_good(docs)
    assert filtered.columns == docs.columns and set(column(filtered, "score")) == {
        "extra"
    }
    assert row_multiset(filtered.filter("doc_id < 60"), "doc_id") == Counter(
        (n,) for n in range(40)
    )


@pytest.mark.parametrize(
    ("count", "marks", "kept"),
    [(0, [(1, 1)], 0), (3, [], 3), (3, [(0, 1), (1, 1), (2, 1)], 3)],
)
def test_handles_few_labels_or_documents(spark, count, marks, kept):
    docs = table(
        spark,
        SCHEMAS["documents"],
        [(n, prose(n, 30), "en", "a", 150) for n in range(count)],
    )
    assert (
        fit_quality_model(
            docs, labels(spark, marks), training=CoTrainingConfig(rounds=1)
        )
        .keep_good(docs)
        .count()
        == kept
    )
