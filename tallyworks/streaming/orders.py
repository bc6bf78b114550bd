"""Streaming jobs for order marts, cohort retention and duplicate detection."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    col,
    collect_set,
    concat,
    current_timestamp,
    inline,
    lit,
    spark_partition_id,
    struct,
    transform,
)

from tallyworks.functions.dates import month_index, month_start
from tallyworks.operators.cohorts import with_retention_pct
from tallyworks.operators.records import duplicate_keys, latest_per_key
from tallyworks.plans.commerce.marts import BUYER, ORDER_TIME, order_mart, vertical_name
from tallyworks.plans.commerce.retention import with_month_label
from tallyworks.sources.keyed import KeyedTable
from tallyworks.sources.versions import Versions
from tallyworks.streaming.runner import (
    StreamJob,
    add_to_totals,
    create_append_job,
    create_publish_job,
    create_upsert_job,
)

# Number of salt buckets used to spread one buyer's orders for a month across tasks.
BUYER_SALTS = 64

_RETENTION_SCHEMA = "month string, retention_month int, users bigint, retention_pct int"


def live_marts(orders: DataFrame, companies: DataFrame, folder: str) -> StreamJob:
    """Append orders to the marts at ``<folder>/rows``. Use ``marts.read_mart`` to read one or all verticals."""
    return create_append_job(
        order_mart(companies, orders).withColumn("vertical", vertical_name()),
        folder,
        ["vertical"],
    )


def live_duplicate_ids(orders: DataFrame, folder: str) -> StreamJob:
    """Upsert the occurrence count of each duplicate order ID, starting with the micro-batch where it first repeats."""
    keep_max_count = partial(latest_per_key, order_by=["occurrences"])
    table = KeyedTable(
        orders.sparkSession,
        folder,
        "orderid bigint, occurrences bigint",
        ["orderid"],
        keep_max_count,
    )
    return create_upsert_job(duplicate_keys(orders, "orderid"), table)


def _retention_contributions(months: Column, user_delta: int) -> Column:
    """Return a retention entry with ``users`` set to ``user_delta`` for each month in which a buyer ordered."""
    cohort = array_min(months)
    return transform(
        months,
        lambda month: struct(
            month_start(cohort).alias("cohort_month"),
            (month - cohort).alias("retention_month"),
            lit(user_delta).cast("long").alias("users"),
        ),
    )


def _retention_increments(mart: DataFrame) -> DataFrame:
    """For each buyer with a new active month, retract the previous retention entries (-1) and add the current (+1).

    Each visit gets the timestamp of the micro-batch in which it first appears, which is stable across replays. This
    timestamp distinguishes a buyer's previously seen months from those added by the current micro-batch.
    """
    visits = mart.dropna(subset=[BUYER, ORDER_TIME]).select(
        BUYER,
        month_index(ORDER_TIME).alias("month"),
        (spark_partition_id() % BUYER_SALTS).alias("salt"),
    )
    deduplicated_visits = visits.dropDuplicates().withColumn(
        "seen", current_timestamp()
    )
    buyers = deduplicated_visits.groupBy(BUYER).agg(
        collect_set(struct("month", "seen")).alias("visits")
    )
    previous_visits = F.filter("visits", lambda visit: visit["seen"] != col("now"))
    months = buyers.withColumn("now", current_timestamp()).select(
        array_distinct(previous_visits["month"]).alias("before"),
        array_distinct("visits.month").alias("after"),
    )
    return months.select(
        inline(
            concat(
                _retention_contributions(col("before"), -1),
                _retention_contributions(col("after"), 1),
            )
        )
    )


def live_retention(
    orders: DataFrame, companies: DataFrame, folder: str, business_type: int | None = 1
) -> StreamJob:
    """Maintain the retention table for one vertical at ``<folder>/rows``.

    A late order can move its buyer to an earlier cohort. Each micro-batch processes only the buyers it contains.
    """
    totals_store = Versions(orders.sparkSession, f"{folder}/totals")

    def update_retention(batch_df: DataFrame, batch_id: int) -> DataFrame:
        cohort_counts = add_to_totals(
            batch_df, ["cohort_month", "retention_month"], batch_id, totals_store
        )
        return with_month_label(
            with_retention_pct(cohort_counts.filter(col("users") > 0))
        )

    increments = _retention_increments(order_mart(companies, orders, business_type))
    return create_publish_job(
        increments, "update", update_retention, _RETENTION_SCHEMA, folder
    )
