"""End-to-end contact cleaning pipeline: turn worksheet exports into a contact list and a list of rows to fix."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallyworks.operators.joins import detect_skewed_values, salted_join
from tallyworks.operators.ordering import rank_rows
from tallyworks.operators.records import duplicate_keys
from tallyworks.plans.contacts.worksheets import (
    AREA_UNITS,
    MARKERS,
    audit_sizes,
    realign_fields,
)
from tallyworks.scratch import stage, workspace
from tallyworks.sources.delimited import RECORD_END, load_ragged_csv
from tallyworks.sources.sinks import write_folder
from tallyworks.sources.versions import Versions

# Schema of the fixed leading fields in every export record. The row's cells follow them.
LEADING_FIELDS = (
    "row_id bigint, sheet_id bigint, area_no int, account_id bigint, scope_field string"
)
_IDS = ("row_id", "sheet_id", "area_no", "account_id")


def contact_list(
    contacts: DataFrame,
    markers: Mapping[str, str] = MARKERS,
    units: Sequence[str] = AREA_UNITS,
) -> DataFrame:
    """Return every row with its position in the stacked sheet, its realigned fields and its data quality issues.

    ``offending_text`` holds invalid site size text; ``repeated_account`` flags an account id duplicated in any sheet.
    Rows are cleaned map-side, so their cells are never shuffled.
    """
    derived_cols = [*markers, "postal_code", "offending_text"]
    cleaned = stage(
        audit_sizes(realign_fields(contacts, markers), units).select(
            *_IDS, *derived_cols
        )
    )
    stacked = rank_rows(cleaned, ["area_no", "row_id"], ["sheet_id"], "stacked_row")

    join_keys = ["account_id"]
    duplicates = duplicate_keys(cleaned, *join_keys)
    skewed_values = detect_skewed_values(cleaned, join_keys)
    joined = salted_join(
        stacked,
        duplicates,
        join_keys,
        "left",
        skewed_values,
        salt_by=["sheet_id", "stacked_row"],
    )
    return joined.select(
        *_IDS,
        "stacked_row",
        *derived_cols,
        col("occurrences").isNotNull().alias("repeated_account"),
    )


def fix_list(contact_list_df: DataFrame) -> DataFrame:
    """Return the contact list rows that need manual review."""
    return contact_list_df.filter(
        col("repeated_account") | (col("offending_text") != "")
    )


def refresh_contact_lists(
    spark: SparkSession,
    exports: str,
    store: str,
    markers: Mapping[str, str] = MARKERS,
    units: Sequence[str] = AREA_UNITS,
    record_end: str = RECORD_END,
) -> DataFrame:
    """Publish the contact and fix lists to ``store`` from the headerless CSV ``exports``; return the contact list.

    Records can have any number of cells and may span lines. Both lists are published atomically as one version.
    A malformed record, or any other failure or interruption, leaves the previous version unchanged.
    """
    with workspace(spark), Versions(spark, store).new() as folder:
        contacts = load_ragged_csv(
            spark, exports, LEADING_FIELDS, "cells", record_end=record_end
        )
        contact_list_df = write_folder(
            contact_list(contacts, markers, units), f"{folder}/contacts"
        )
        write_folder(fix_list(contact_list_df), f"{folder}/fixes")
    return contact_list_df


def read_contact_lists(spark: SparkSession, store: str) -> tuple[DataFrame, DataFrame]:
    """Read the contact list and the fix list from the same published version."""
    folder = Versions(spark, store).current()
    return spark.read.parquet(f"{folder}/contacts"), spark.read.parquet(
        f"{folder}/fixes"
    )
