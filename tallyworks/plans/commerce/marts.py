"""Order marts: orders enriched with company attributes, per business vertical and unified."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from tallyworks.operators.joins import salted_join
from tallyworks.sources.sinks import write_segments
from tallyworks.sources.versions import resolve_read_path

BUYER = "userid"
ORDER_TIME = "date_completed_localtime"

# Business types that have a dedicated mart.
VERTICALS = (1, 2, 3)
UNIFIED = "unified"

MART_SCHEMA = (
    "id bigint, business_type int, is_active boolean, orderid bigint, totalspend decimal(19,4), "
    "date_completed_localtime timestamp_ntz, userid bigint"
)


def order_mart(
    companies: DataFrame, orders: DataFrame, business_type: int | None = None
) -> DataFrame:
    """Inner join orders to company attributes, including inactive companies. ``orders`` may be a stream."""
    if business_type is not None:
        companies = companies.filter(col("business_type") == business_type)
    joined = salted_join(
        orders.withColumnRenamed("company_id", "id"), companies, ["id"]
    )
    return joined.select(
        "id", "business_type", "is_active", "orderid", "totalspend", ORDER_TIME, BUYER
    )


def vertical_name() -> Column:
    """Return the vertical label (e.g. ``vert1``), or ``other`` for rows that are only in the unified mart."""
    business_type = col("business_type")
    return when(
        business_type.isin(*VERTICALS), concat(lit("vert"), business_type)
    ).otherwise("other")


def build_marts(companies: DataFrame, orders: DataFrame, path: str) -> DataFrame:
    """Atomically replace all stored marts and return the unified mart.

    Each order is joined and written once: a vertical's mart is one partition, and the unified mart is the full table.
    """
    mart = order_mart(companies, orders).withColumn("vertical", vertical_name())
    return write_segments(mart, ["vertical"], path).drop("vertical")


def read_mart(
    spark: SparkSession, path: str, business_type: int | None = None
) -> DataFrame:
    """Read the unified mart, or a single vertical's mart using partition pruning."""
    if not (folder := resolve_read_path(spark, path)):
        raise FileNotFoundError(f"No marts have been built at {path}")
    mart = spark.read.schema(f"{MART_SCHEMA}, vertical string").parquet(folder)
    if business_type is not None:
        if business_type not in VERTICALS:
            raise ValueError(
                f"Only business types {VERTICALS} have a mart, not {business_type}"
            )
        mart = mart.filter(col("vertical") == f"vert{business_type}")
    return mart.drop("vertical")
