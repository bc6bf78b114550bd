"""Load, upsert, validate and audit the order export."""

import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id, when, xxhash64

from tallyworks.operators.joins import detect_skewed_values, salted_join
from tallyworks.operators.records import latest_per_key, repeat_rows
from tallyworks.plans.commerce.marts import BUYER, ORDER_TIME
from tallyworks.session import session_settings, get_shuffle_partitions
from tallyworks.sources.delimited import load_csv
from tallyworks.sources.keyed import KeyedTable
from tallyworks.sources.sinks import reload_table, write_folder
from tallyworks.sources.tables import SCHEMAS
from tallyworks.sources.versions import Versions

ORDER_COLUMNS = ("company_id", "orderid", "totalspend", ORDER_TIME, BUYER)


def reload_orders(spark: SparkSession, csv_path: str, table: str) -> DataFrame:
    """Overwrite the orders table from a CSV export. A malformed line leaves the table unchanged."""
    return reload_table(load_csv(spark, csv_path, SCHEMAS["company_orders"]), table)


def order_store(spark: SparkSession, folder: str) -> KeyedTable:
    """Return the keyed table of each order's current version. Batches may arrive out of order or be replayed.

    The current version has the latest order time; ties are broken by highest amount, then company, then buyer.
    """
    deduplicate = partial(
        latest_per_key, order_by=[ORDER_TIME, "totalspend", "company_id", BUYER]
    )
    return KeyedTable(
        spark, folder, SCHEMAS["company_orders"], ["orderid"], deduplicate
    )


def validate_orders(orders: DataFrame, companies: DataFrame) -> DataFrame:
    """Add a rejection ``reason`` to each row, null if accepted. Only one copy of a valid duplicate is accepted."""
    versions = orders.groupBy(*ORDER_COLUMNS).agg((count("*") - 1).alias("repeats"))
    known_companies = companies.select(
        col("id").alias("company_id"), lit(True).alias("known")
    )
    rejection_reason = (
        when(col("orderid").isNull(), "no_order_id")
        .when(col("known").isNull(), "unknown_company")
        .when(col(BUYER).isNull(), "no_user")
        .when(col(ORDER_TIME).isNull(), "no_date")
        .when(col("totalspend").isNull(), "no_amount")
    )
    joined = salted_join(versions, known_companies, ["company_id"], "left")
    validated = joined.select(
        *ORDER_COLUMNS, "repeats", rejection_reason.alias("reason")
    )
    # This always-true filter stops the count being pruned, so both branches reuse the same scan and shuffle.
    deduplicated = validated.filter(col("repeats") >= 0).drop("repeats")
    return deduplicated.unionByName(
        repeat_rows(validated.fillna({"reason": "repeat"}), "repeats")
    )


def quarantine_orders(
    orders: DataFrame, companies: DataFrame, path: str
) -> tuple[DataFrame, DataFrame]:
    """Overwrite the accepted and quarantined partitions of ``path`` and return both.

    Raises without publishing if the written row count does not match the input.
    """
    verdict = when(col("reason").isNull(), "accepted").otherwise("quarantined")
    with Versions(orders.sparkSession, path).new() as folder:
        written = write_folder(
            validate_orders(orders, companies).withColumn("verdict", verdict),
            folder,
            ["verdict"],
        )
        input_count = orders.count()
        output_count = written.count()
        if input_count != output_count:
            raise RuntimeError(
                f"{input_count} orders were received, but {output_count} are accepted or quarantined"
            )
    accepted = written.filter(col("verdict") == "accepted").select(*ORDER_COLUMNS)
    return accepted, written.filter(col("verdict") == "quarantined").drop("verdict")


def _summarize_duplicate_ids(versions: DataFrame) -> DataFrame:
    """Aggregate distinct order rows and their ``count`` into one summary row per duplicated order id."""
    summary = versions.groupBy("orderid").agg(
        F.sum("count").alias("occurrences"),
        count("*").alias("versions"),
        F.min("totalspend").alias("min_spend"),
        F.max("totalspend").alias("max_spend"),
        F.min(ORDER_TIME).alias("first_time"),
        F.max(ORDER_TIME).alias("last_time"),
    )
    return summary.filter(col("occurrences") > 1)


def _count_versions_salted(orders: DataFrame, num_partitions: int) -> DataFrame:
    """Count copies of each distinct row, salting so no task receives all rows of an id or all copies of a row."""
    counts = orders.withColumn("count", lit(1))
    for salt in (
        xxhash64(*ORDER_COLUMNS, spark_partition_id()),
        xxhash64(*ORDER_COLUMNS),
    ):
        salted = counts.withColumn("lot", salt).repartition(num_partitions, "lot")
        counts = salted.groupBy("lot", *ORDER_COLUMNS).agg(
            F.sum("count").alias("count")
        )
    return counts


def find_duplicate_orders(orders: DataFrame, rows_per_task: int = 500_000) -> DataFrame:
    """Find duplicated order ids and summarize how their rows differ. One version means exact duplicates only.

    Nearly every row is unique, so map-side aggregation saves nothing and task memory grows with row count.
    Rows are therefore counted eagerly and repartitioned by id into partitions of about ``rows_per_task`` rows.
    Skewed ids are salted across all partitions.
    """
    spark = orders.sparkSession
    order_id = col("orderid")
    num_partitions = max(
        get_shuffle_partitions(spark), math.ceil(orders.count() / rows_per_task)
    )
    with_id = orders.filter(order_id.isNotNull()).select(*ORDER_COLUMNS)
    with session_settings(spark, {"spark.sql.shuffle.partitions": str(num_partitions)}):
        is_skewed = order_id.isin(
            list(detect_skewed_values(with_id, ["orderid"])["orderid"])
        )
    versions = (
        with_id.filter(~is_skewed)
        .repartition(num_partitions, "orderid")
        .groupBy(*ORDER_COLUMNS)
        .count()
    )
    return _summarize_duplicate_ids(versions).union(
        _summarize_duplicate_ids(
            _count_versions_salted(with_id.filter(is_skewed), num_partitions)
        )
    )
