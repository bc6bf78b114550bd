"""Tests for the billing audits and aging report against hand-computed results. All test data is synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import lit

from tallyworks.plans.ledger import billing, queries
from tallyworks.sources.tables import read_table
from tests.support import rows, source_table

CLOSING_DATE = date(2021, 5, 31)


@pytest.fixture(scope="module")
def findings(spark):
    """Return the audit finding and last expiry date of each uncovered charge, keyed by client and service date."""
    service_dates = {
        "ann": [
            "2019-12-31",
            "2020-01-01",
            "2020-02-28",
            "2020-02-29",
            "2021-02-27",
            "2021-02-28",
            "2021-07-01",
        ],
        "bob": [
            "2020-04-01",
            "2020-08-31 23:00",
            "2020-09-01",
            "2020-12-31 23:00",
            "2021-01-01",
        ],
        "cat": ["2020-06-01"],
        "stranger": ["2015-12-31 23:59", "2020-06-01"],
        None: ["2020-06-01"],
    }
    journal_lines = [
        (client_id, day, "5010", 10)
        for client_id, days in service_dates.items()
        for day in days
    ]
    enrolments = [
        ("ann", "2020-01-01", "2021-06-30"),
        *[("bob", "2020-01-01", "2020-12-31")] * 2,
        ("bob", "2020-02-01", "2020-03-01"),
        ("cat", "2020-01-01", None),
        ("cat", None, "2099-01-01"),
        ("cat", "2020-07-01", "2020-05-01"),
    ]
    documents = [
        ("ann", "care-1", "2020-02-29 17:00", None),
        ("ann", "protect-1", "2019-06-01", None),
        ("ann", "care-1", None, "2030-01-01"),
        *[("bob", "care-2", "2020-01-01", "2020-09-01 12:00")] * 2,
        ("bob", "care-1", "2020-02-01", "2020-03-01"),
    ]
    result = billing.uncovered_charges(
        source_table(
            spark,
            "journal_entries",
            "people_id invoice_from_date gl_code credit_amount",
            journal_lines * 2,
        ),
        source_table(
            spark, "roster", "client_people_id program_start program_end", enrolments
        ),
        source_table(
            spark,
            "event_log",
            "people_id event_definition_id actual_date expiration_date",
            documents,
        ),
    ).collect()
    assert all(
        (row.invoice_id, row.lines, row.revenue) == (None, 2, 20) for row in result
    )
    return {
        client_id: {
            f"{row.service_date}": (row.finding, row.last_expiry)
            for row in result
            if row.people_id == client_id
        }
        for client_id in service_dates
    }


def test_leap_day_document_covers_its_start_date_and_expires_on_28_february(findings):
    assert findings["ann"] == {
        "2019-12-31": ("Not Enrolled", None),
        "2020-01-01": ("Missing", None),
        "2020-02-28": ("Missing", None),
        "2021-02-28": ("Overdue", date(2021, 2, 28)),
        "2021-07-01": ("Not Enrolled", date(2021, 2, 28)),
    }


def test_newer_shorter_document_or_enrolment_does_not_truncate_coverage(findings):
    expiry = date(2020, 9, 1)
    assert findings["bob"] == {
        "2020-09-01": ("Overdue", expiry),
        "2020-12-31": ("Overdue", expiry),
        "2021-01-01": ("Not Enrolled", expiry),
    }


def test_audit_ignores_invalid_enrolments_null_clients_and_lines_before_cutoff(
    findings,
):
    assert (
        findings["cat"]
        == findings["stranger"]
        == {"2020-06-01": ("Not Enrolled", None)}
    )
    assert findings[None] == {}


def test_reconcile_reports_each_finding_type(spark):
    invoices = [
        ("fine", "b1"),
        ("unclaimed", "b1"),
        ("unposted", "b1"),
        ("moved", "b1"),
        ("unbatched", None),
    ]
    claims = [
        ("fine", "b1"),
        ("fine", None),
        ("unposted", "b9"),
        ("moved", "b1"),
        ("moved", "b0"),
        ("unbatched", "b2"),
    ]
    revenue_lines = [
        (key, "5010", 3, None)
        for key in ("fine", "fine", "unclaimed", "moved", "unbatched", "stray", None)
    ]
    journal_lines = [
        *revenue_lines,
        ("unposted", "1527", None, 3),
        ("moved", "5040", None, 3),
    ]
    result = billing.reconcile(
        source_table(spark, "invoices", "invoice_id invoice_number", invoices),
        source_table(
            spark, "claims", "invoice_id invoice_number", [*claims, (None, "b1")]
        ),
        source_table(
            spark,
            "journal_entries",
            "invoice_id gl_code credit_amount debit_amount",
            journal_lines,
        ),
    )
    assert {
        invoice_id: tuple(rest)
        for invoice_id, *rest in rows(result.drop("vendor_name"))
    } == {
        "fine": ("b1", 2, 2, 6, "Matched"),
        "unclaimed": ("b1", 0, 1, 3, "Not Claimed"),
        "unposted": ("b1", 1, 0, 0, "Not Posted"),
        "moved": ("b1", 2, 2, 0, "Other Batch"),
        "unbatched": (None, 1, 1, 3, "Matched"),
        "stray": (None, 0, 1, 3, "No Invoice"),
        None: (None, 1, 1, 3, "No Invoice"),
    }


def test_duplicate_services_are_detected_across_linked_client_records(spark):
    day = "2020-03-02"
    journal_lines = [
        *[("ann", "first", day, 10, None)] * 2,
        ("ann again", "second", f"{day} 18:00", 7, None),
        ("ann", "reversed", day, 5, None),
        ("ann again", "reversed", day, None, 5),
        ("ann", "other procedure", day, 5, None),
        ("ann", "next day", "2020-03-03", 5, None),
        ("bob", "other client", day, 5, None),
        ("stranger", "third", day, 1, None),
        ("stranger", "fourth", day, 2, None),
    ]
    claimed_ids = [
        "first",
        "first",
        "second",
        "reversed",
        "next day",
        "other client",
        "third",
        "fourth",
    ]
    claims = [(key, "A") for key in claimed_ids] + [
        ("other procedure", "B"),
        ("third", None),
        ("fourth", None),
    ]
    result = billing.find_duplicate_services(
        source_table(
            spark,
            "journal_entries",
            "people_id invoice_id invoice_from_date credit_amount debit_amount",
            journal_lines,
        ).withColumn("gl_code", lit("5010")),
        source_table(spark, "claims", "invoice_id procedure_code", claims),
        source_table(
            spark,
            "people",
            "people_id medicaid_number",
            [("ann", "7"), ("ann again", "7"), ("bob", "8")],
        ),
    )
    assert sorted(rows(result.drop("service_date"))) == [
        ("ann", "A", "first", 2, 20),
        ("ann", "A", "second", 2, 7),
        ("stranger", "A", "fourth", 2, 2),
        ("stranger", "A", "third", 2, 1),
    ]
