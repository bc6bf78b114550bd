"""Data quality reports that read from a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators import profiling
from tallyworks.plans.quality.links import REPORT_FOREIGN_KEYS, audit_foreign_keys
from tallyworks.sources.tables import read_table


def source_reference_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows that would be dropped or fanned out for each join key used by the reports."""
    table_names = {
        column.split(".")[0]
        for key_pair in REPORT_FOREIGN_KEYS.items()
        for column in key_pair
    }
    return audit_foreign_keys(
        {name: read_table(spark, folder, name) for name in table_names}
    )


def journal_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile nulls, distinct values and mode frequency for every journal column."""
    return profiling.column_profile(read_table(spark, folder, "journal_entries"))


def approx_frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate which companies, order ids and buyers account for at least 0.5% of all orders."""
    orders = read_table(spark, folder, "company_orders")
    return profiling.frequent_values(
        orders, ["company_id", "orderid", "userid"]
    ).withColumnRenamed("n", "estimate")
