"""Logistic regression classifier that predicts high income from all other attributes.

All attributes are treated as categorical. Strings are lowercased and trimmed, with hyphens replaced by spaces,
and numbers are binned on a log scale. Feature hashing avoids building a vocabulary and handles missing or
unseen values as additional categories.
"""

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    floor,
    lit,
    log2,
    lower,
    replace,
    signum,
    trim,
    when,
)

from tallyworks.functions.amounts import safe_divide
from tallyworks.operators.ordering import running_total
from tallyworks.plans.census.study import LABEL, RECORD_ID, numeric_attributes
from tallyworks.sources.sinks import write_folder
from tallyworks.sources.versions import Versions
from tallyworks.sources.tables import create_literal_table

HIGH_INCOME = "High"

# One in every N labelled records goes to the holdout set.
HOLDOUT_EVERY = 5

BANDS_PER_DOUBLING = 4
HASHED_FEATURES = 1 << 14


def _categorical_features(records: DataFrame) -> dict[str, Column]:
    numeric_cols = numeric_attributes(records)
    features = {}
    for name in records.drop(RECORD_ID, LABEL).columns:
        if name in numeric_cols:
            magnitude = F.abs(col(name).cast("double"))
            category = (
                signum(name) * floor(log2(magnitude + 1) * BANDS_PER_DOUBLING)
            ).cast("string")
        else:
            category = trim(replace(lower(name), lit("-"), lit(" ")))
        features[name] = coalesce(category, lit("?"))
    return features


def _prepare_examples(records: DataFrame) -> DataFrame:
    split = (
        when(col(LABEL).isNull(), "unlabelled")
        .when(col(RECORD_ID) % HOLDOUT_EVERY == 0, "holdout")
        .otherwise("train")
    )
    is_high = (col(LABEL) == HIGH_INCOME).cast("double")
    return records.withColumns(
        {**_categorical_features(records), "split": split, "is_high": is_high}
    )


def train(records: DataFrame) -> PipelineModel:
    """Fit the model on the labelled records, excluding the holdout set."""
    feature_cols = list(_categorical_features(records))
    train_df = (
        _prepare_examples(records)
        .filter(col("split") == "train")
        .select("is_high", *feature_cols)
    )
    # Add one example with null features per class so the model can be fitted even if a class has no records.
    placeholders = create_literal_table(
        records.sparkSession, [(0.0,), (1.0,)], "is_high double"
    )
    hasher = FeatureHasher(
        inputCols=feature_cols, outputCol="features", numFeatures=HASHED_FEATURES
    )
    regression = LogisticRegression(
        labelCol="is_high",
        probabilityCol="chances",
        regParam=0.01,
        maxIter=30,
        tol=1e-4,
    )
    return Pipeline(stages=[hasher, regression]).fit(
        train_df.unionByName(placeholders, allowMissingColumns=True)
    )


def score(records: DataFrame, model: PipelineModel) -> DataFrame:
    """Return each record's ``split``, ``is_high`` label and predicted ``probability`` of high income."""
    probability = vector_to_array("chances")[1].alias("probability")
    return model.transform(_prepare_examples(records)).select(
        RECORD_ID, "split", "is_high", probability
    )


def holdout_quality(scores: DataFrame) -> DataFrame:
    """Return one row of holdout metrics: record count, actual and predicted high-income rates, and ``auc``.

    The ROC AUC is exact: the probability that a positive example scores above a negative one, counting ties as half.
    """
    score_counts = (
        scores.filter(col("split") == "holdout")
        .groupBy("probability")
        .agg(
            count("*").alias("n"),
            F.sum("is_high").alias("high"),
            F.sum(1 - col("is_high")).alias("other"),
        )
    )
    negatives_below = col("running") - col("other") / 2
    return running_total(score_counts, [], ["probability"], "other").agg(
        coalesce(F.sum("n"), lit(0)).alias("records"),
        safe_divide(F.sum("high"), F.sum("n")).alias("high_share"),
        safe_divide(F.sum(col("probability") * col("n")), F.sum("n")).alias(
            "mean_probability"
        ),
        safe_divide(
            F.sum(col("high") * negatives_below), F.sum("high") * F.sum("other")
        ).alias("auc"),
    )


def train_and_score(records: DataFrame, folder: str) -> DataFrame:
    """Publish the ``model``, ``scores`` for all records and holdout ``quality`` metrics as one version in ``folder``.

    Returns the scores, which are computed by reloading the saved model.
    """
    with Versions(records.sparkSession, folder).new() as version_path:
        train(records).save(f"{version_path}/model")
        scores = write_folder(
            score(records, PipelineModel.load(f"{version_path}/model")),
            f"{version_path}/scores",
        )
        metrics = write_folder(holdout_quality(scores), f"{version_path}/quality")
    logging.getLogger(__name__).info(
        "Held-out quality of the income model: %s", metrics.first().asDict()
    )
    return scores.drop("is_high")
