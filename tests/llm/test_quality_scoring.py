import numpy as np

from tallyworks.llm.quality import (
    SCORE_COLUMNS,
    CoTrainingConfig,
    fit_quality_model,
    score_corpus,
)
from tallyworks.llm.tables import SCHEMAS
from tests.llm.corpus import prose, with_clashing_columns
from tests.support import capture_plans, rows, table

MINIMAL_TRAINING = CoTrainingConfig(rounds=1, steps=1)

# The spam text is synthetic test data.
TEXTS = [(n, prose(n, 80 + n) if n % 3 else "WIN!!! $$$ " * n) for n in range(90)]
EDGE_CASES = [
    (None, prose(-1, 90)),
    (100, None),
    (101, ""),
    (102, prose(-2, 100_000)),
    *[(103, prose(-3, 90))] * 2,
]


def corpus(spark, texts):
    return table(
        spark,
        SCHEMAS["documents"],
        [(doc_id, text, None, "s", len(text or "")) for doc_id, text in texts],
    )


def test_score_corpus_matches_model_scores_with_single_text_scan(spark, tmp_path):
    corpus(spark, TEXTS + EDGE_CASES).write.parquet(str(tmp_path / "documents"))
    docs = with_clashing_columns(spark.read.parquet(str(tmp_path / "documents")))
    labels = table(
        spark, SCHEMAS["labels"], [(n, int(n % 3 > 0), 0) for n in range(0, 90, 2)]
    )

    def collect_scores(scored):
        return rows(scored.orderBy("doc_id"), "doc_id", *SCORE_COLUMNS)

    actual = []
    plans = capture_plans(
        spark,
        lambda: actual.extend(
            collect_scores(score_corpus(docs, labels, training=MINIMAL_TRAINING))
        ),
    )
    expected = collect_scores(
        fit_quality_model(docs, labels, training=MINIMAL_TRAINING).score(docs)
    )
    np.testing.assert_allclose(
        np.array(actual, float), np.array(expected, float), atol=1e-5
    )
    assert (
        len(
            [
                line
                for plan in plans
                for line in plan.splitlines()
                if "FileScan" in line and "text#" in line
            ]
        )
        == 1
    )


def test_scores_default_to_one_half_without_labels(spark):
    labels = table(spark, SCHEMAS["labels"], [])
    assert rows(score_corpus(corpus(spark, [(None, None)]), labels)) == [
        (None, 0.5, 0.5, 0.5)
    ]
    assert rows(score_corpus(corpus(spark, []), labels)) == []
