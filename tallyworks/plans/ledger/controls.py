"""Integrity checks for the ledger and its extract."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from tallyworks.functions.amounts import NET_TOTAL
from tallyworks.operators.joins import detect_skewed_values, salted_join
from tallyworks.plans.ledger.extract import batch_vendors
from tallyworks.plans.ledger.lines import (
    STANDARD_SCOPE,
    LedgerScope,
    line_count,
    revenue_total,
    with_gl_amount,
)


def unbalanced_entries(journal: DataFrame) -> DataFrame:
    """Return journal entries whose debits and credits differ.

    A ``distinct_difference`` of zero means that duplicate lines account for the entire ``difference``.
    """
    distinct_lines = with_gl_amount(
        journal.dropna(subset="je_num_short").groupBy(*journal.columns).count()
    )
    entries = distinct_lines.groupBy("je_num_short").agg(
        F.sum("count").alias("lines"),
        count("*").alias("distinct_lines"),
        F.sum(col("gl_amount") * col("count")).cast(NET_TOTAL).alias("difference"),
        F.sum("gl_amount").cast(NET_TOTAL).alias("distinct_difference"),
    )
    return entries.filter(col("difference") != 0)


def fanout_audit(
    journal: DataFrame,
    claims: DataFrame,
    invoices: DataFrame,
    scope: LedgerScope = STANDARD_SCOPE,
) -> DataFrame:
    """Return invoices whose revenue lines fan out in the extract, with the ``copies`` per line and ``excess`` revenue.

    The fan-out is computed from counts, without materializing the duplicated rows.
    """
    batch_key = ["invoice_number"]
    vendor_counts = (
        batch_vendors(invoices).groupBy(*batch_key).agg(count("*").alias("vendors"))
    )
    invoice_claims = claims.select("invoice_id", *batch_key).dropna(subset="invoice_id")
    fanout = (
        salted_join(
            invoice_claims,
            vendor_counts,
            batch_key,
            "left",
            detect_skewed_values(invoice_claims, batch_key),
        )
        .groupBy("invoice_id")
        .agg(
            count("*").alias("claim_rows"),
            F.sum(coalesce("vendors", lit(1))).alias("copies"),
        )
        .filter(col("copies") > 1)
    )
    invoice_revenue = (
        scope.revenue(journal).groupBy("invoice_id").agg(line_count(), revenue_total())
    )
    return fanout.join(invoice_revenue, "invoice_id").withColumn(
        "excess", col("revenue") * (col("copies") - 1)
    )
