"""Referential integrity checks that count the rows each report join would drop or fan out."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from tallyworks.sources.tables import create_literal_table

# Maps each foreign key that the reports join on to the column it references.
REPORT_FOREIGN_KEYS = {
    "company_orders.company_id": "companies.id",
    "loans.school_id": "schools.school_id",
    "journal_entries.invoice_id": "invoices.invoice_id",
    "claims.invoice_id": "invoices.invoice_id",
    "journal_entries.people_id": "people.people_id",
    "roster.client_people_id": "people.people_id",
    "event_log.people_id": "people.people_id",
    "event_log.staff_id": "people.people_id",
    "event_log.approved_by": "people.people_id",
}


def audit_foreign_keys(
    tables: Mapping[str, DataFrame],
    foreign_keys: Mapping[str, str] = REPORT_FOREIGN_KEYS,
) -> DataFrame:
    """For each foreign key (``table.column``), count rows with a null key and with zero, one or multiple matches.

    Both sides are aggregated by key before the join to avoid skew and fan-out. Foreign keys that reference the
    same column share one join.
    """

    def select_key_values(column: str) -> DataFrame:
        table, name = column.split(".")
        return tables[table].select(
            lit(column).alias("reference"), col(name).alias("value")
        )

    def count_matches(target: str) -> DataFrame:
        source_values = reduce(
            DataFrame.union,
            [
                select_key_values(column)
                for column in foreign_keys
                if foreign_keys[column] == target
            ],
        )
        source_counts = source_values.groupBy("reference", "value").agg(
            count("*").alias("rows")
        )
        target_counts = (
            select_key_values(target).groupBy("value").agg(count("*").alias("matches"))
        )
        return source_counts.join(target_counts, "value", "left").select(
            "reference",
            "rows",
            when(col("value").isNotNull(), coalesce("matches", lit(0))).alias(
                "matches"
            ),
        )

    match_count = col("matches")
    conditions = {
        "null_rows": match_count.isNull(),
        "unmatched_rows": match_count == 0,
        "single_rows": match_count == 1,
        "multiple_rows": match_count > 1,
    }
    per_value = reduce(
        DataFrame.union,
        [count_matches(target) for target in dict.fromkeys(foreign_keys.values())],
    )
    totals = per_value.groupBy("reference").agg(
        *[
            F.sum(when(condition, col("rows"))).alias(name)
            for name, condition in conditions.items()
        ]
    )
    all_references = create_literal_table(
        totals.sparkSession, [(column,) for column in foreign_keys], "reference string"
    )
    return all_references.join(totals, "reference", "left").fillna(0)
