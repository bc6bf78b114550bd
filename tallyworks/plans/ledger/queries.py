"""Ledger reports that read ``journal_entries``, ``claims``, ``invoices`` and ``people`` from a source folder.

The compliance audit also reads ``roster`` and ``event_log``.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.compliance.policy import STANDARD_POLICY, Policy
from tallyworks.plans.ledger import billing, controls, extract, revenue
from tallyworks.sources.tables import read_table, read_tables

CLOSING_DATE = date(2021, 5, 31)


def unbalanced_journal_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Report journal entries whose debits and credits differ, and whether duplicate lines explain the difference."""
    return controls.unbalanced_entries(read_table(spark, folder, "journal_entries"))
