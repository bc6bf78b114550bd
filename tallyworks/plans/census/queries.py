"""Census reports and models that read the ``census`` table from a source folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyworks.operators import bayes, profiling
from tallyworks.plans.census import classifier, study
from tallyworks.plans.census.study import FEATURES, LABEL, RECORD_ID
from tallyworks.scratch import resolve_store_path
from tallyworks.sources.sinks import publish
from tallyworks.sources.tables import read_table

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)


def _read_segmented_census(spark: SparkSession, folder: str) -> DataFrame:
    return study.with_hours_segment(read_table(spark, folder, "census"))


def census_profile(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Publish all census study outputs and return the profile: shape, counts, medians, modes and means."""
    path = resolve_store_path(spark, store, "census-study")
    return study.publish_study(
        read_table(spark, folder, "census"), LABEL, FEATURES, path
    )


def census_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """Compute equal-width histograms of age and education level."""
    counts = profiling.numeric_value_counts(
        read_table(spark, folder, "census"), list(study.HISTOGRAM_BINS)
    )
    return profiling.histograms(counts, study.HISTOGRAM_BINS)


def approx_census_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate percentiles of all numeric attributes in a single pass."""
    records = read_table(spark, folder, "census")
    return profiling.approx_percentiles(
        records, study.numeric_attributes(records), PERCENTILES
    )


def naive_bayes_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return the class priors and per-feature likelihoods of a naive Bayes income model."""
    return bayes.fit_model(
        _read_segmented_census(spark, folder), LABEL, FEATURES
    ).withColumnRenamed("label", LABEL)


def likelihood_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a histogram of the model's age likelihoods."""
    return study.likelihood_histogram(
        bayes.class_likelihoods(read_table(spark, folder, "census"), LABEL, ["age"])
    )


def naive_bayes_scores(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Publish the naive Bayes model, then use the saved model to score every record for each income class."""
    records = _read_segmented_census(spark, folder)
    path = resolve_store_path(spark, store, "bayes-model")
    model = publish(bayes.fit_model(records, LABEL, FEATURES), path)
    scores = bayes.naive_bayes_score(
        records.select(RECORD_ID, *FEATURES), model, FEATURES
    )
    return scores.select(RECORD_ID, col("label").alias("scored_income"), "score")


def naive_bayes_cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Run five-fold cross-validation of the naive Bayes model and return each fold's confusion matrix."""
    return bayes.cross_validate(
        _read_segmented_census(spark, folder), RECORD_ID, LABEL, FEATURES
    )


def naive_bayes_unlabelled(spark: SparkSession, folder: str) -> DataFrame:
    """Predict income class probabilities for unlabelled records, refitting the model five times with them included."""
    inferred = bayes.infer_missing_labels(
        _read_segmented_census(spark, folder), LABEL, FEATURES
    )
    return inferred.select(RECORD_ID, LABEL, "probability")


def income_classifier(
    spark: SparkSession, folder: str, store: str | None = None
) -> DataFrame:
    """Train and save a high-income classifier that uses all attributes, and return its scores."""
    path = resolve_store_path(spark, store, "income-model")
    return classifier.train_and_score(read_table(spark, folder, "census"), path)


def income_classifier_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the income classifier's AUC and calibration on the holdout set."""
    records = read_table(spark, folder, "census")
    return classifier.holdout_quality(
        classifier.score(records, classifier.train(records))
    )
