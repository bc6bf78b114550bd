"""Build and publish the loan report."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.loans.portfolio import quarter_totals, sector_summary
from tallyworks.plans.loans.targets import sales_targets
from tallyworks.sources.sinks import write_report
from tallyworks.sources.tables import read_tables


def loan_report(
    loans: DataFrame, schools: DataFrame, labels: Sequence[str], as_of: date
) -> dict[str, DataFrame]:
    """Return the report sections by name, with each section's key column renamed to ``item``."""
    return {
        "quarter": quarter_totals(loans, labels).withColumnRenamed("label", "item"),
        "sector": sector_summary(loans, schools).withColumnRenamed("sector", "item"),
        "target": sales_targets(loans, schools, as_of).withColumnRenamed(
            "school_id", "item"
        ),
    }


def publish_loan_report(
    spark: SparkSession, source: str, labels: Sequence[str], as_of: date, path: str
) -> DataFrame:
    """Build the report from ``loans`` and ``schools`` in ``source``, overwrite ``path`` and return the result."""
    sections = loan_report(
        *read_tables(spark, source, "loans", "schools"), labels, as_of
    )
    return write_report(sections, path, as_of, source).select(
        "section",
        "item",
        "last_sales_cycle",
        "volume",
        "weighted_rate",
        "target_rank",
        "run_date",
        "source_name",
    )
