"""Compliance reports that read the ``roster``, ``event_log`` and ``people`` tables from a folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tallyworks.plans.compliance import documents, history, matrix, workload
from tallyworks.plans.compliance.policy import STANDARD_POLICY, Policy
from tallyworks.sources.tables import read_tables

RUN_DATE = date(2021, 6, 15)


def _read_sources(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_tables(spark, folder, "roster", "event_log", "people")


def _graded_statuses(
    spark: SparkSession, folder: str, as_of: date, policy: Policy
) -> DataFrame:
    roster, events, people = _read_sources(spark, folder)
    return matrix.status_by_kind(
        roster.select(*matrix.ENROLMENT), events, people, as_of, policy
    )


def _ungraded_statuses(
    spark: SparkSession, folder: str, as_of: date, policy: Policy
) -> DataFrame:
    roster, events = read_tables(spark, folder, "roster", "event_log")
    return matrix.status_by_kind(
        roster.select(*matrix.ENROLMENT), events, None, as_of, policy
    )


def _read_staff(spark: SparkSession, path: str | None) -> DataFrame | None:
    return spark.read.parquet(path) if path else None


def compliance_matrix(
    spark: SparkSession,
    folder: str,
    as_of: date = RUN_DATE,
    policy: Policy = STANDARD_POLICY,
    staff: str | None = None,
) -> DataFrame:
    """Report all eleven required documents per recent enrolment in wide format, with approvers and authors."""
    return matrix.compliance_matrix(
        *_read_sources(spark, folder), as_of, policy, _read_staff(spark, staff)
    )


def document_register(
    spark: SparkSession,
    folder: str,
    policy: Policy = STANDARD_POLICY,
    staff: str | None = None,
) -> DataFrame:
    """List every client document with its canonical type, dates, author and approver."""
    return documents.document_register(
        *read_tables(spark, folder, "event_log", "people"),
        policy,
        _read_staff(spark, staff)
    )


def level_of_care_status(
    spark: SparkSession,
    folder: str,
    as_of: date = RUN_DATE,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Report whether each recent enrolment has an unexpired level-of-care document."""
    return _ungraded_statuses(spark, folder, as_of, policy.only("care")).drop("kind")


def admission_document_status(
    spark: SparkSession,
    folder: str,
    as_of: date = RUN_DATE,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Report whether the two admission documents are on file for each recent enrolment."""
    return _ungraded_statuses(
        spark, folder, as_of, policy.only("notice", "packet")
    ).drop("expiry")


def protection_plan_status(
    spark: SparkSession,
    folder: str,
    as_of: date = RUN_DATE,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Report the graded status of each recent enrolment's latest protection plan."""
    return _graded_statuses(spark, folder, as_of, policy.only("protect")).drop("kind")


def money_management_status(
    spark: SparkSession,
    folder: str,
    as_of: date = RUN_DATE,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Report the graded status of each recent enrolment's latest money-management assessment."""
    return _graded_statuses(spark, folder, as_of, policy.only("money")).drop("kind")


def action_plan_status(
    spark: SparkSession,
    folder: str,
    as_of: date = RUN_DATE,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Report the graded statuses of the five program-specific action plans for each recent enrolment."""
    return _graded_statuses(spark, folder, as_of, policy.action_plans())


def life_plan_status(
    spark: SparkSession,
    folder: str,
    as_of: date = RUN_DATE,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Report each recent enrolment's status in the annual and semi-annual life-plan review cycle."""
    roster, events = read_tables(spark, folder, "roster", "event_log")
    return matrix.review_cycles(roster.select(*matrix.ENROLMENT), events, as_of, policy)


def compliance_rates_by_facility(
    spark: SparkSession,
    folder: str,
    as_of: date = RUN_DATE,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Compute the share of each action-plan status per region and facility."""
    statuses = matrix.status_by_kind(
        *_read_sources(spark, folder), as_of, policy.action_plans()
    )
    return matrix.rates_by_facility(statuses)


def document_coverage_gaps(
    spark: SparkSession,
    folder: str,
    as_of: date = RUN_DATE,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Find the date ranges in which an enrolled client had no valid level-of-care document."""
    return history.coverage_gaps(
        *read_tables(spark, folder, "roster", "event_log"), as_of, policy
    )


def compliance_month_end_history(
    spark: SparkSession,
    folder: str,
    as_of: date = RUN_DATE,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Report level-of-care compliance at each of the last 24 month ends."""
    return history.month_end_history(
        *read_tables(spark, folder, "roster", "event_log"), as_of, policy
    )


def document_renewal_worklist(
    spark: SparkSession,
    folder: str,
    as_of: date = RUN_DATE,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """List each author's documents that expire within six months or expired less than 60 days ago."""
    return workload.renewal_worklist(
        *read_tables(spark, folder, "event_log", "roster"), as_of, policy
    )


def enrolment_last_activity(
    spark: SparkSession, folder: str, as_of: date = RUN_DATE
) -> DataFrame:
    """Report the days since each open enrolment's program last recorded an event for the client."""
    return workload.last_activity(
        *read_tables(spark, folder, "roster", "event_log"), as_of
    )


def approval_lag_by_approver(spark: SparkSession, folder: str) -> DataFrame:
    """Report the approval lag in days for each approver."""
    return workload.approval_lag(*read_tables(spark, folder, "event_log", "people"))
