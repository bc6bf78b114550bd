"""Categorical naive Bayes on DataFrames.

A model has the columns ``feature``, ``label``, ``value``, ``n`` and ``probability``. Rows whose feature is
``prior`` hold the class priors and the others the likelihoods. Feature values are categorical and stored as
strings. The model is never collected to the driver, so features may have any cardinality.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    pmod,
    product,
    sequence,
    stack,
    struct,
    when,
)

from tallyworks.operators.joins import salted_join
from tallyworks.scratch import materialize, stage

PRIOR = "prior"

# Relative tolerance within which a score counts as tied with the best score.
TIE_TOLERANCE = 1e-12


def _is_prior() -> Column:
    return col("feature") == PRIOR


def _explode_features(features: Sequence[str]) -> Column:
    """Unpivot ``features`` into ``feature`` and ``value`` rows, plus one row for the prior."""
    if PRIOR in features:
        raise ValueError(f"A feature cannot be called {PRIOR!r}")
    values = {PRIOR: lit(None), **{name: col(name) for name in features}}
    stack_args = [
        arg
        for name, value in values.items()
        for arg in (lit(name), value.cast("string"))
    ]
    return stack(lit(len(values)), *stack_args).alias("feature", "value")


def class_counts(
    df: DataFrame,
    label: str,
    features: Sequence[str],
    by: Sequence[str] = (),
    weight: Column | None = None,
) -> DataFrame:
    """Count rows (``n``) per class and per class and feature value, in one pass. Supports streaming input.

    Unlabelled rows are counted in a prior row with a null label; null feature values are not counted.
    """
    row_weight = lit(1) if weight is None else weight
    exploded = df.select(
        *by,
        col(label).alias("label"),
        row_weight.alias("n"),
        _explode_features(features),
    )
    filtered = exploded.filter(
        _is_prior() | (col("label").isNotNull() & col("value").isNotNull())
    )
    return filtered.groupBy(*by, "feature", "label", "value").agg(F.sum("n").alias("n"))


def build_model_from_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Build an unsmoothed model from the output of :func:`class_counts`.

    A prior is the class's share of all rows, unlabelled ones included. A likelihood is the value's share
    of all the class's rows; a value never seen with a class has no row.
    """
    counts = materialize(counts)
    # The window only processes one row per class.
    class_totals = counts.filter(_is_prior()).select(
        *by,
        "label",
        col("n").alias("_class"),
        F.sum("n").over(Window.partitionBy(*by, "feature")).alias("_all"),
    )
    denominator = when(_is_prior(), col("_all")).otherwise(col("_class"))
    return salted_join(counts, class_totals, [*by, "label"]).select(
        *counts.columns, (col("n") / denominator).alias("probability")
    )


def fit_model(df: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """Fit priors and likelihoods in one pass over ``df``."""
    return build_model_from_counts(class_counts(df, label, features))


def class_priors(df: DataFrame, label: str) -> DataFrame:
    """Return the prior rows of :func:`fit_model`."""
    return fit_model(df, label, [])


def class_likelihoods(df: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """Return the likelihood rows of :func:`fit_model`."""
    return fit_model(df, label, features).filter(~_is_prior())


def naive_bayes_score(
    df: DataFrame, model: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per input row and class (``label``), with prior times likelihoods as its ``score``.

    Scores are not normalised. A null value, or one that the model lacks for the class, makes the score
    zero. With ``by``, each row is scored by the model of its own segment, or kept unscored if there is none.
    """
    priors = model.filter(_is_prior()).select(
        *by, "label", col("probability").alias("score")
    )
    scored = (
        salted_join(df, priors, by, "left") if by else _cross_join_classes(df, priors)
    )
    for feature in features:
        likelihoods = model.filter(col("feature") == feature).select(
            *by,
            "label",
            col("value").alias("_value"),
            col("probability").alias("_factor"),
        )
        keyed = scored.withColumn("_value", col(feature).cast("string"))
        scored = salted_join(
            keyed, likelihoods, [*by, "label", "_value"], "left"
        ).select(
            *df.columns,
            "label",
            (col("score") * coalesce("_factor", lit(0.0))).alias("score"),
        )
    return scored


def _cross_join_classes(df: DataFrame, classes: DataFrame) -> DataFrame:
    """Cross join ``df`` with ``classes``, which has one row per class."""
    return df.select(
        "*", inline(classes.agg(collect_list(struct(*classes.columns))).scalar())
    )


def cross_validate(
    df: DataFrame, id_col: str, label: str, features: Sequence[str], folds: int = 5
) -> DataFrame:
    """Run k-fold cross-validation and return the confusion matrix (``fold``, the label, ``predicted``, ``n``).

    Each labelled row is assigned a fold by its id modulo ``folds`` and predicted by a model trained on the other
    folds. Ties go to the smallest label; a row whose scores are all zero gets no prediction. The input is
    read once: rows with equal values are aggregated into one weighted pattern for training and scoring.
    """
    if folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {folds}")
    pattern_cols = ["fold", "_truth", *features]
    labelled = df.filter(col(label).isNotNull()).withColumns(
        {"fold": pmod(id_col, lit(folds)).cast("int"), "_truth": col(label)}
    )
    patterns = materialize(
        labelled.groupBy(*pattern_cols).agg(count("*").alias("_rows"))
    )

    fold_counts = class_counts(patterns, "_truth", features, ["fold"], col("_rows"))
    other_folds = array_remove(sequence(lit(0), lit(folds - 1)), col("fold"))
    replicated_counts = fold_counts.withColumn("fold", explode(other_folds))
    train_counts = replicated_counts.groupBy("fold", "feature", "label", "value").agg(
        F.sum("n").alias("n")
    )
    scored = naive_bayes_score(
        patterns,
        stage(build_model_from_counts(train_counts, ["fold"])),
        features,
        ["fold"],
    )

    score = col("score")
    max_score = F.max("score").over(Window.partitionBy(*pattern_cols))
    tied = scored.withColumn(
        "_tied",
        when((score > 0) & (score >= max_score * (1 - TIE_TOLERANCE)), col("label")),
    )
    predictions = tied.groupBy(*pattern_cols, "_rows").agg(
        F.min("_tied").alias("predicted")
    )
    return predictions.groupBy("fold", col("_truth").alias(label), "predicted").agg(
        F.sum("_rows").alias("n")
    )


def _run_em_step(feature_rows: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the posterior ``probability`` of each row's class given its pattern, using the smoothed ``counts``.

    ``counts`` must list every value of a feature for every class.
    """
    totals = counts.groupBy("feature", "label").agg(F.sum(col("n") + 1).alias("_total"))
    joined = salted_join(feature_rows, counts, ["feature", "label", "value"]).join(
        totals, ["feature", "label"]
    )
    # The prior can stay a raw count because scores are normalised at the end.
    factor = when(_is_prior(), col("n")).otherwise((col("n") + 1) / col("_total"))
    score = product(factor).over(Window.partitionBy("_pattern", "label"))
    evidence = F.sum(when(_is_prior(), col("_score"))).over(
        Window.partitionBy("_pattern")
    )
    scored = joined.repartition("_pattern").withColumn("_score", score)
    return scored.select(
        *feature_rows.columns, (col("_score") / evidence).alias("probability")
    )


def infer_missing_labels(
    df: DataFrame, label: str, features: Sequence[str], iterations: int = 5
) -> DataFrame:
    """Return the ``probability`` of each class (in the label column) for each unlabelled row.

    Uses expectation maximisation: each iteration fits a model with add-one smoothing to the labelled rows
    plus the unlabelled ones, weighted by their current probabilities, and then rescores the unlabelled
    ones. Null values are excluded from the score. The iterations run on the distinct patterns of feature
    values, so the input is read twice regardless of the number of iterations.
    """
    if iterations < 1:
        raise ValueError(f"At least one iteration is needed, not {iterations}")
    pattern = struct(*features).alias("_pattern")
    patterns = stage(
        df.groupBy(col(label).alias("_truth"), *features).agg(count("*").alias("_rows"))
    )
    classes = (
        patterns.dropna(subset="_truth").select(col("_truth").alias("label")).distinct()
    )
    feature_rows = _cross_join_classes(patterns, classes).select(
        pattern, "_truth", "_rows", "label", _explode_features(features)
    )
    # Use an empty string as the prior's value, because a null join key would not match.
    feature_rows = feature_rows.filter(_is_prior() | col("value").isNotNull()).fillna(
        "", "value"
    )

    def sum_weights(weighted: DataFrame, weight: Column) -> DataFrame:
        return weighted.groupBy("feature", "label", "value").agg(
            F.sum(weight).alias("n")
        )

    unlabelled = stage(feature_rows.filter(col("_truth").isNull()))
    counts = labelled_counts = stage(
        sum_weights(
            feature_rows, when(col("_truth") == col("label"), col("_rows")).otherwise(0)
        )
    )
    for _ in range(iterations - 1):
        expected = _run_em_step(unlabelled, counts).withColumn(
            "n", col("_rows") * col("probability")
        )
        counts = stage(
            sum_weights(
                labelled_counts.unionByName(expected.select(*labelled_counts.columns)),
                col("n"),
            )
        )

    posteriors = (
        _run_em_step(unlabelled, counts)
        .filter(_is_prior())
        .select("_pattern", "label", "probability")
    )
    rows = df.filter(col(label).isNull()).drop(label).select("*", pattern)
    return salted_join(
        rows, posteriors.withColumnRenamed("label", label), ["_pattern"]
    ).select(*df.columns, "probability")
