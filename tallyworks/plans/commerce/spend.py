"""Spend metrics per company and per buyer."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tallyworks.operators.ordering import rank_rows
from tallyworks.operators.periods import stale_before
from tallyworks.operators.quantiles import mean_from_counts, quantiles_from_counts
from tallyworks.plans.commerce.marts import BUYER, ORDER_TIME
from tallyworks.scratch import stage


def spend_quartiles(orders: DataFrame) -> DataFrame:
    """Compute the count, mean and exact quartiles of each company's order values."""
    values = orders.select("company_id", col("totalspend").alias("value")).dropna()
    counts = values.groupBy("company_id", "value").agg(count("*").alias("n"))
    agg_exprs = [F.sum("n").alias("n"), mean_from_counts().alias("mean_spend")]
    return quantiles_from_counts(
        counts, ["company_id"], {"q25": 0.25, "q50": 0.5, "q75": 0.75}, agg_exprs
    )


def lapsed_buyers(orders: DataFrame, as_of: date, months: int = 12) -> DataFrame:
    """Build a win-back list of all buyers without an order for over ``months`` months, ranked by total spend."""
    buyers = (
        orders.dropna(subset=[BUYER, ORDER_TIME])
        .groupBy(BUYER)
        .agg(
            coalesce(F.sum("totalspend"), lit(0)).alias("spend"),
            F.max(ORDER_TIME).alias("last_order"),
        )
    )
    lapsed = stage(stale_before(buyers, "last_order", as_of, months))
    ranked = rank_rows(lapsed, ["spend", BUYER], name="user_rank", descending=["spend"])
    return ranked.select("user_rank", *lapsed.columns)
