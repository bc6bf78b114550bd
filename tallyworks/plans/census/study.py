"""Exploratory analysis of census records: a cleaned export, a data profile, probability tables and histograms."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit, replace, translate
from pyspark.sql.types import IntegerType, NumericType

from tallyworks.operators import profiling
from tallyworks.operators.bayes import fit_model
from tallyworks.operators.cleaning import segment_by_threshold
from tallyworks.operators.quantiles import mean_from_counts, quantiles_from_counts
from tallyworks.operators.records import stack_blocks
from tallyworks.scratch import stage, workspace
from tallyworks.sources.delimited import (
    export_csv,
    load_with_dictionary,
    read_data_dictionary,
)
from tallyworks.sources.sinks import write_folder
from tallyworks.sources.versions import Versions

RECORD_ID = "record_id"
LABEL = "income"
FEATURES = ("age", "education", "sex", "hours_segment")
FULL_TIME_HOURS = 40

# Columns whose full value counts appear in the profile, and the number of bins per histogram.
LISTED_ATTRIBUTES = ("workclass", "occupation", "native_country")
HISTOGRAM_BINS = {"age": 15, "education_num": 10}


def clean_records(records: DataFrame) -> DataFrame:
    """Replace hyphens with spaces in country names."""
    return records.withColumn(
        "native_country", replace("native_country", lit("-"), lit(" "))
    )


def with_hours_segment(records: DataFrame) -> DataFrame:
    """Add ``hours_segment``, which classifies weekly hours as below, equal to or above full time."""
    return segment_by_threshold(
        records, "hours_per_week", FULL_TIME_HOURS, "hours_segment"
    )


def numeric_attributes(records: DataFrame) -> list[str]:
    """Return the numeric column names, excluding the record ID."""
    fields = records.drop(RECORD_ID).schema
    return [field.name for field in fields if isinstance(field.dataType, NumericType)]


def clean_export(
    spark: SparkSession,
    dictionary_path: str,
    data_path: str,
    output_path: str,
    record_end: str | None = None,
) -> DataFrame:
    """Load headerless files using a data dictionary, clean them, then publish and return the indexed export.

    Hyphens in column names are replaced with underscores. Set ``record_end`` if fields can contain line breaks.
    """
    dictionary = read_data_dictionary(spark, dictionary_path).withColumn(
        "column", translate("column", "-", "_")
    )
    with workspace(spark), Versions(spark, output_path).new() as version_path:
        records = load_with_dictionary(
            spark, data_path, dictionary, IntegerType(), record_end
        )
        return export_csv(clean_records(records), version_path)


def profile_table(
    attributes: DataFrame,
    counts: DataFrame,
    ids: DataFrame,
    value_count_cols: Sequence[str] = LISTED_ATTRIBUTES,
) -> DataFrame:
    """Return shape, value counts, medians, modes and means as ``(section, column_name, item, value)`` rows.

    Column statistics are derived from ``counts``, the staged value counts of all attributes. The row count comes
    from ``ids``.
    """
    numeric_cols = numeric_attributes(attributes)
    numeric_counts = counts.filter(col("column_name").isin(numeric_cols)).withColumn(
        "value", col("value").try_cast("double")
    )
    numeric_stats = quantiles_from_counts(
        numeric_counts,
        ["column_name"],
        {"median": 0.5},
        [mean_from_counts().alias("mean")],
    )
    numeric_stats = profiling.pad_missing_statistics(
        numeric_stats, numeric_cols
    ).unpivot("column_name", ["median", "mean"], "section", "value")
    shape = profiling.table_shape(ids).withColumn(
        "columns", lit(len(attributes.columns))
    )
    shape = shape.unpivot([], ["rows", "columns"], "value", "n")
    null_string = lit(None).cast("string")

    def build_count_section(section: str, df: DataFrame) -> DataFrame:
        return df.select(lit(section), "column_name", "value", col("n").cast("double"))

    sections = [
        numeric_stats.select(
            "section", "column_name", null_string.alias("item"), "value"
        ),
        build_count_section(
            "value_counts",
            counts.filter(col("column_name").isin(list(value_count_cols))),
        ),
        build_count_section("mode", profiling.most_frequent(counts)),
        build_count_section("shape", shape.withColumn("column_name", null_string)),
    ]
    return stack_blocks(sections).drop("block_no")


def likelihood_histogram(model: DataFrame, feature: str = "age") -> DataFrame:
    """Compute a histogram of one feature's likelihood values to show how dispersed the probability mass is."""
    # Likelihoods are ratios, so floating-point rounding can put one just below the bin edge it should fall on.
    return profiling.histogram(
        model.filter(col("feature") == feature), "probability", tolerance=1e-12
    )


def profile_dataset(
    records: DataFrame,
    label: str = LABEL,
    features: Sequence[str] = FEATURES,
    ids: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Return the study's output tables keyed by name. The hours segment is a model feature and is not profiled.

    Pass staged record ``ids`` to save one scan of ``records``.
    """
    cleaned = clean_records(records)
    model = fit_model(with_hours_segment(cleaned), label, features)
    attributes = cleaned.drop(RECORD_ID)
    counts = stage(profiling.value_counts(attributes, attributes.columns))
    return {
        "profile": profile_table(attributes, counts, records if ids is None else ids),
        "model": model,
        "histograms": profiling.histograms(counts, HISTOGRAM_BINS),
        "likelihood_histogram": likelihood_histogram(model, features[0]),
    }


def publish_study(
    records: DataFrame, label: str, features: Sequence[str], folder: str
) -> DataFrame:
    """Publish the CSV ``export`` and the :func:`profile_dataset` tables as one version, and return the profile."""
    with workspace(records.sparkSession), Versions(
        records.sparkSession, folder
    ).new() as version_path:
        ids = stage(records.select(RECORD_ID))
        export_csv(
            clean_records(records),
            f"{version_path}/export",
            index_by=RECORD_ID,
            outline=ids,
        )
        tables = profile_dataset(records, label, features, ids)
        saved_tables = {
            name: write_folder(table, f"{version_path}/{name}")
            for name, table in tables.items()
        }
    return saved_tables["profile"].orderBy(
        "section", "column_name", desc("value"), "item"
    )
