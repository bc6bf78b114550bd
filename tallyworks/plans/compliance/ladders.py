"""Compliance status schemes. Each evaluates its conditions in order and uses the first match.

A document is a struct column with ``plan_date`` and, if it can expire, ``expiry``. The expiry date is
exclusive: the document is no longer valid on that day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import datediff, greatest, lit, when

from tallyworks.functions.dates import month_diff
from tallyworks.functions.text import isin_normalized
from tallyworks.operators.cleaning import NOT_APPLICABLE
from tallyworks.plans.compliance.policy import DocumentRule

MISSING = "Missing"
INCOMPLETE = "Incomplete"
COMPLIANT = "Compliant"
EXPIRING = "Compliant < 6 Months"
SEMI_ANNUAL_DUE = "Semi-Annual Due"
RECENTLY_OVERDUE = "Overdue < 60 Days"
OVERDUE = "Overdue"
DISCHARGED = "N/A Discharged"

# Exclusive thresholds: calendar months until expiry for EXPIRING, and days since expiry for RECENTLY_OVERDUE.
WARNING_MONTHS = 6
GRACE_DAYS = 60

REVIEW_MONTHS = 12
# Sentinel for the months until the next review when the client is discharged and none is due.
NO_REVIEW_DUE = 99


def is_exempt(rule: DocumentRule) -> Column:
    """Return a predicate that is true when an enrolment's ``program`` does not require the rule's document."""
    return (
        ~isin_normalized("program", rule.required_of)
        if rule.required_of
        else lit(False)
    )


def presence_status(
    df: DataFrame, doc: Column, output_col: str = "status"
) -> DataFrame:
    """Add a status column for a document that never expires."""
    return df.withColumn(
        output_col, when(doc["plan_date"].isNull(), MISSING).otherwise(COMPLIANT)
    )


def expiry_status(
    df: DataFrame,
    doc: Column,
    discharged: Column,
    as_of: date,
    output_col: str = "status",
) -> DataFrame:
    """Add a status column for a document that only has to be unexpired."""
    status = (
        when(doc["plan_date"].isNull(), MISSING)
        .when(doc["expiry"] > as_of, COMPLIANT)
        .when(discharged, DISCHARGED)
        .otherwise(OVERDUE)
    )
    return df.withColumn(output_col, status)


def graded_status(
    df: DataFrame,
    doc: Column,
    rule: DocumentRule,
    discharged: Column,
    as_of: date,
    output_col: str = "status",
) -> DataFrame:
    """Assign one of eight statuses to a document that also has ``approved_by`` and ``needs_approval`` fields.

    The warning period uses calendar months, so a document that expired earlier this month is still ``EXPIRING``.
    """
    expiry = doc["expiry"]
    unapproved = doc["needs_approval"] & doc["approved_by"].isNull()
    status = (
        when(is_exempt(rule), NOT_APPLICABLE)
        .when(discharged & lit(rule.program_specific), DISCHARGED)
        .when(doc["plan_date"].isNull(), MISSING)
        .when((expiry > as_of) & unapproved, INCOMPLETE)
        .when(month_diff(lit(as_of), expiry).between(0, WARNING_MONTHS - 1), EXPIRING)
        .when(expiry > as_of, COMPLIANT)
        .when(discharged, DISCHARGED)
        .when(datediff(lit(as_of), expiry) < GRACE_DAYS, RECENTLY_OVERDUE)
        .otherwise(OVERDUE)
    )
    return df.withColumn(output_col, status)


def review_cycle_status(
    df: DataFrame,
    annual_date: Column,
    semi_date: Column,
    discharged: Column,
    as_of: date,
    prefix: str = "",
) -> DataFrame:
    """Derive a plan's review status from its annual and semi-annual review dates.

    Adds ``status``, ``months_to_next`` (until the annual review) and ``semi_outstanding``, which is 1 unless a
    semi-annual review is dated on or after the annual one. Each column name starts with ``prefix``.
    """
    months_left = month_diff(lit(as_of), annual_date) + REVIEW_MONTHS
    status = (
        when(discharged, DISCHARGED)
        .when(annual_date.isNull(), MISSING)
        .when(
            months_left.between(0, WARNING_MONTHS - 1)
            & (semi_date.isNull() | (semi_date <= annual_date)),
            SEMI_ANNUAL_DUE,
        )
        .when(months_left.between(0, REVIEW_MONTHS), COMPLIANT)
        .otherwise(OVERDUE)
    )
    months_to_next = (
        when(annual_date.isNull(), 0)
        .when(discharged, NO_REVIEW_DUE)
        .otherwise(greatest(months_left, lit(0)))
    )
    outstanding = when(semi_date.isNull() | (semi_date < annual_date), 1).otherwise(0)
    return df.withColumns(
        {
            f"{prefix}status": status,
            f"{prefix}months_to_next": months_to_next,
            f"{prefix}semi_outstanding": outstanding,
        }
    )
