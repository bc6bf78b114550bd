"""Revenue reports. Each journal line is counted once, regardless of how many claims and vendors it has."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    grouping,
    lit,
    when,
)

from tallyworks.functions.amounts import safe_divide
from tallyworks.functions.dates import month_diff
from tallyworks.operators.joins import salted_join
from tallyworks.plans.ledger.lines import (
    STANDARD_SCOPE,
    LedgerScope,
    line_count,
    net_total,
    revenue_total,
)


def fiscal_revenue(
    journal: DataFrame, scope: LedgerScope = STANDARD_SCOPE
) -> DataFrame:
    """Return revenue and distinct client counts per fiscal year, program and department, with subtotals.

    ``detail`` identifies each row's most granular grouping column; columns below that level are null.
    """
    # Pre-aggregate by client so the three grouping sets do not triple the journal rows.
    per_client = (
        scope.revenue(journal)
        .groupBy("fy", "program", "dep", "people_id")
        .agg(revenue_total())
    )
    grouping_sets = [["fy", "program", "dep"], ["fy", "program"], ["fy"]]
    detail = (
        when(grouping("program") == 1, "fy")
        .when(grouping("dep") == 1, "program")
        .otherwise("dep")
    )
    totals = per_client.groupingSets(grouping_sets, "fy", "program", "dep").agg(
        detail.alias("detail"),
        net_total("revenue"),
        count_distinct("people_id").alias("persons"),
    )
    return totals.select("detail", "fy", "program", "dep", "revenue", "persons")


def late_postings(journal: DataFrame, scope: LedgerScope = STANDARD_SCOPE) -> DataFrame:
    """Aggregate revenue lines by service fiscal year, posting fiscal year and posting delay in months."""
    months_late = month_diff("invoice_from_date", "month_end").alias("months_late")
    return (
        scope.revenue(journal)
        .groupBy("fy", "fy_je", months_late)
        .agg(line_count(), net_total())
    )


def vendor_revenue(
    journal: DataFrame, invoices: DataFrame, scope: LedgerScope = STANDARD_SCOPE
) -> DataFrame:
    """Return invoice count, billed units and revenue per vendor and fiscal year, counting each invoice's units once."""
    per_invoice = (
        scope.revenue(journal).groupBy("invoice_id", "fy").agg(revenue_total())
    )
    totals = (
        salted_join(per_invoice, invoices, ["invoice_id"])
        .groupBy("vendor_name", "fy")
        .agg(
            count("*").alias("invoice_count"),
            F.sum(coalesce("units", lit(0))).alias("units"),
            net_total("revenue"),
        )
    )
    return totals.withColumn(
        "revenue_per_unit", safe_divide(col("revenue"), col("units"))
    )
