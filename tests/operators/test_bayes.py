import random
from collections import Counter
from itertools import product

import pytest

from tallyworks.operators import bayes
from tests.support import assert_same_rows, rows, table


@pytest.fixture
def examples(spark):
    records = [("y", "a"), ("y", "b"), ("y", "a"), ("y", None), ("n", "a"), (None, "c")]
    return table(spark, "answer string, letter string", records)


def test_prior_denominator_includes_unlabelled_rows(examples):
    priors = bayes.class_priors(examples, "answer")
    assert_same_rows(
        rows(priors, "label", "n", "probability"), [("y", 4, 4 / 6), ("n", 1, 1 / 6)]
    )


def test_likelihood_denominator_includes_null_values(examples):
    likelihoods = bayes.class_likelihoods(examples, "answer", ["letter"])
    assert set(rows(likelihoods, "label", "value", "probability")) == {
        ("y", "a", 0.5),
        ("y", "b", 0.25),
        ("n", "a", 1),
    }


def test_unseen_and_null_values_score_zero(spark, examples):
    model = bayes.fit_model(examples, "answer", ["letter"])
    scores = bayes.naive_bayes_score(
        table(spark, "letter string", [("b",), (None,)]), model, ["letter"]
    )
    assert_same_rows(
        rows(scores),
        [("b", "y", 1 / 6), ("b", "n", 0.0), (None, "y", 0.0), (None, "n", 0.0)],
    )


def test_cross_validation_excludes_test_fold_from_training_and_breaks_ties_by_class(
    spark,
):
    records = [
        (0, "y", "a"),
        (2, "n", "a"),
        (-1, "y", "a"),
        (3, "y", "only here"),
        (5, None, "a"),
    ]
    labelled_df = table(spark, "id int, answer string, letter string", records)
    confusion_matrix = bayes.cross_validate(
        labelled_df, "id", "answer", ["letter"], folds=2
    )
    assert set(rows(confusion_matrix)) == {
        (0, "y", "y", 1),
        (0, "n", "y", 1),
        (1, "y", "n", 1),
        (1, "y", None, 1),
    }


def test_rows_without_any_training_data_get_no_prediction(spark):
    single_fold_df = table(
        spark, "id int, answer string, letter string", [(0, "y", "a"), (5, "y", "a")]
    )
    assert rows(bayes.cross_validate(single_fold_df, "id", "answer", ["letter"])) == [
        (0, "y", None, 2)
    ]


def test_inferred_labels_match_reference_implementation(spark):
    rng, classes = random.Random(7), ["x", "y", "z"]
    records = [
        (
            row_id,
            rng.choice([None, None, *classes]),
            rng.choice([None, 1, 2]),
            rng.choice("abc"),
        )
        for row_id in range(80)
    ]
    records += [(80, None, None, None), (81, None, 99, "")]
    features_by_id = {
        row[0]: [(idx, row[idx]) for idx in (2, 3) if row[idx] is not None]
        for row in records
    }
    cardinality = Counter(
        idx
        for idx, _ in {
            feature for features in features_by_id.values() for feature in features
        }
    )

    weights = {
        (row_id, label): float(label == observed)
        for row_id, observed, *_ in records
        for label in classes
    }
    unlabelled_ids = [row_id for row_id, observed, *_ in records if observed is None]
    for _ in range(2):
        totals = Counter()
        for (row_id, label), weight in weights.items():
            for key in [
                "all",
                *features_by_id[row_id],
                *(idx for idx, _ in features_by_id[row_id]),
            ]:
                totals[label, key] += weight
        for row_id in unlabelled_ids:
            scores = {label: totals[label, "all"] for label in classes}
            for label, feature in product(classes, features_by_id[row_id]):
                scores[label] *= (totals[label, feature] + 1) / (
                    totals[label, feature[0]] + cardinality[feature[0]]
                )
            weights |= {
                (row_id, label): score / sum(scores.values())
                for label, score in scores.items()
            }

    partly_labelled_df = table(
        spark, "id int, answer string, size int, letter string", records
    )
    inferred_df = bayes.infer_missing_labels(
        partly_labelled_df, "answer", ["size", "letter"], iterations=2
    )
    expected = [
        (row_id, label, weights[row_id, label])
        for row_id in unlabelled_ids
        for label in classes
    ]
    assert_same_rows(rows(inferred_df, "id", "answer", "probability"), expected)
