"""Jobs that modify stored data or access a database, exposed as commands that a scheduler can run."""

import os
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.census.study import clean_export
from tallyworks.plans.commerce import orders, refresh
from tallyworks.plans.compliance.changes import StatusStore
from tallyworks.plans.compliance.policy import STANDARD_POLICY, Policy
from tallyworks.plans.compliance.queries import action_plan_status, compliance_matrix
from tallyworks.plans.contacts.master import ContactMaster
from tallyworks.plans.contacts.refresh import refresh_contact_lists
from tallyworks.plans.contacts.worksheets import AREA_UNITS, MARKERS
from tallyworks.plans.ledger.periods import overwrite_periods
from tallyworks.plans.ledger.receivables import totals_with_remote_people
from tallyworks.plans.loans.portfolio import (
    REMOTE_QUARTER_TOTALS,
    remote_quarter_totals,
)
from tallyworks.sources.database import Database
from tallyworks.sources.sinks import replace_table
from tallyworks.sources.tables import create_literal_table, read_table
from tallyworks.sources.versions import Versions
from tallyworks.streaming.census import live_bayes_model
from tallyworks.streaming.claims import live_claim_matches
from tallyworks.streaming.documents import live_latest_documents
from tallyworks.streaming.loans import live_sector_totals
from tallyworks.streaming.orders import live_duplicate_ids, live_marts, live_retention
from tallyworks.streaming.runner import read_file_stream

# The database password comes from this environment variable because command-line arguments are visible to others.
PASSWORD_VARIABLE = "TALLYWORKS_DB_PASSWORD"

# Streaming job name -> (job factory, streaming input tables, static input tables).
STREAMS = {
    "marts": (live_marts, ["company_orders"], ["companies"]),
    "retention": (live_retention, ["company_orders"], ["companies"]),
    "duplicate_ids": (live_duplicate_ids, ["company_orders"], []),
    "sector_totals": (live_sector_totals, ["loans"], ["schools"]),
    "latest_documents": (live_latest_documents, ["event_log"], []),
    "claim_matches": (live_claim_matches, ["journal_entries", "claims"], []),
    "bayes_model": (live_bayes_model, ["census"], []),
}


def refresh_commerce(
    spark: SparkSession,
    companies_csv: str,
    orders_csv: str,
    store: str,
    start_at: str = "load",
) -> DataFrame:
    """Load both CSV exports and rebuild the marts and retention; --start-at is load, marts or retention."""
    return refresh.refresh_commerce(spark, companies_csv, orders_csv, store, start_at)


def reload_orders(spark: SparkSession, orders_csv: str, table: str) -> DataFrame:
    """Overwrite a catalog table of orders with a CSV export."""
    return orders.reload_orders(spark, orders_csv, table)


def merge_orders(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Merge the folder's company_orders into the store of current order versions."""
    table = orders.order_store(spark, store)
    table.merge(read_table(spark, folder, "company_orders"))
    return table.read()


def merge_contacts(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Merge the folder's contacts into the master record of each account."""
    master = ContactMaster(spark, store)
    master.merge(read_table(spark, folder, "contacts"))
    return master.read()


def refresh_contacts(
    spark: SparkSession,
    exports: str,
    store: str,
    email: str = MARKERS["email"],
    phone: str = MARKERS["phone"],
    address: str = MARKERS["address"],
    units: str = ",".join(AREA_UNITS),
) -> DataFrame:
    """Clean worksheet exports using the given markers and units, and publish the contact list and its fix list."""
    markers = {"email": email, "phone": phone, "address": address}
    return refresh_contact_lists(spark, exports, store, markers, units.split(","))


def deliver_ledger(spark: SparkSession, folder: str, store: str) -> DataFrame:
    """Overwrite the stored ledger's posting periods that are present in the folder's journal_entries."""
    return overwrite_periods(read_table(spark, folder, "journal_entries"), store)


def publish_compliance(
    spark: SparkSession,
    folder: str,
    as_of: date,
    table: str,
    store: str,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Overwrite a catalog table with the compliance matrix, and record action-plan status changes."""
    # Merge first, because it rejects a run that is older than the published one.
    changes_df = StatusStore(spark, store).merge(
        action_plan_status(spark, folder, as_of, policy), as_of
    )
    replace_table(
        compliance_matrix(spark, folder, as_of, policy), table, f"{store}/matrix"
    )
    return changes_df


def export_census(
    spark: SparkSession, dictionary: str, data_csv: str, store: str
) -> DataFrame:
    """Load headerless census files using their data dictionary, clean them and export them with a row index."""
    return clean_export(spark, dictionary, data_csv, store)


def list_versions(spark: SparkSession, store: str) -> DataFrame:
    """List the versions of a published output as current, earlier or superseded; superseded ones can be deleted."""
    versions = Versions(spark, store)
    states = dict.fromkeys(versions.superseded(), "superseded")
    states |= dict.fromkeys(versions.history()[-versions.kept :], "earlier") | {
        versions.current(): "current"
    }
    rows = [(folder.rpartition("/")[2], state) for folder, state in states.items()]
    return create_literal_table(spark, rows[::-1], "version string, state string")


def restore_version(spark: SparkSession, store: str, version: str) -> DataFrame:
    """Roll back a published output to an earlier version."""
    Versions(spark, store).restore(f"{store}/{version}")
    return list_versions(spark, store)


def remote_loan_totals(
    spark: SparkSession, url: str, user: str | None = None, query: str | None = None
) -> DataFrame:
    """Total loans by quarter, pushing the aggregation down to the database at a JDBC URL."""
    database = Database(url, user, os.environ.get(PASSWORD_VARIABLE))
    return remote_quarter_totals(spark, database, query or REMOTE_QUARTER_TOTALS)


def ledger_by_agency_id(
    spark: SparkSession, folder: str, url: str, table: str, user: str | None = None
) -> DataFrame:
    """Total the folder's journal_entries by agency id, looked up in a database table of people."""
    database = Database(url, user, os.environ.get(PASSWORD_VARIABLE))
    return totals_with_remote_people(
        read_table(spark, folder, "journal_entries"), database, table
    )


def follow(
    spark: SparkSession,
    stream: str,
    folder: str,
    store: str,
    interval: str | None = None,
) -> DataFrame:
    """Run a streaming job over the available files, or keep it running with a trigger --interval."""
    if stream not in STREAMS:
        raise ValueError(f"stream must be one of {', '.join(STREAMS)}, not {stream!r}")
    build_job, streaming_tables, static_tables = STREAMS[stream]
    streams = [
        read_file_stream(spark, f"{folder}/{table}.parquet", table)
        for table in streaming_tables
    ]
    job = build_job(
        *streams, *[read_table(spark, folder, table) for table in static_tables], store
    )
    job.start(interval).awaitTermination()
    return job.read()
