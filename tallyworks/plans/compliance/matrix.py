"""Required-document statuses for recent enrolments, in wide or long format.

An enrolment can have multiple rows, because ungraded document kinds keep all documents tied for latest.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, when
from pyspark.sql.types import StructField

from tallyworks.functions.text import normalize_name, isin_normalized
from tallyworks.operators.cleaning import NO_DATE, NOT_APPLICABLE, value_or_sentinel
from tallyworks.operators.periods import active_since
from tallyworks.plans.compliance import ladders
from tallyworks.plans.compliance.attachment import attach_documents
from tallyworks.plans.compliance.documents import DOCUMENT_FIELDS, select_documents
from tallyworks.plans.compliance.policy import (
    STANDARD_POLICY,
    DocumentRule,
    StatusScheme,
    Policy,
)

ENROLMENT = ("client_people_id", "program", "program_start", "program_end")


def is_discharged() -> Column:
    """Return whether an enrolment is discharged. Open enrolments have the sentinel end date."""
    return col("program_end") != NO_DATE


def recent_enrolments(
    roster: DataFrame, as_of: date, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return distinct enrolments in monitored programs that are open or ended within about the last year."""
    return active_since(
        roster.filter(isin_normalized("program", policy.programs)), "program_end", as_of
    ).distinct()


def _document_for_rule(rule: DocumentRule) -> Column:
    document = col(rule.slots[0])
    # The latest plan is selected per client, so if it belongs to another program, this program's counts as missing.
    return (
        when(document["made_by"] == normalize_name("program"), document)
        if rule.program_specific
        else document
    )


def _review_dates(rule: DocumentRule) -> list[Column]:
    return [col(slot)["plan_date"] for slot in rule.slots]


def _with_status(df: DataFrame, rule: DocumentRule, as_of: date) -> DataFrame:
    status_col = f"{rule.kind}_status"
    match rule.ladder:
        case StatusScheme.PRESENCE:
            return ladders.presence_status(df, _document_for_rule(rule), status_col)
        case StatusScheme.EXPIRY:
            return ladders.expiry_status(
                df, _document_for_rule(rule), is_discharged(), as_of, status_col
            )
        case StatusScheme.GRADED:
            return ladders.graded_status(
                df, _document_for_rule(rule), rule, is_discharged(), as_of, status_col
            )
        case StatusScheme.REVIEW_CYCLE:
            return ladders.review_cycle_status(
                df, *_review_dates(rule), is_discharged(), as_of, f"{rule.kind}_"
            )


def _output_columns(rule: DocumentRule, fields: Sequence[StructField]) -> list[Column]:
    """Return a rule's status and document columns, prefixed with its kind."""
    columns = {"status": col(f"{rule.kind}_status")}
    if rule.ladder is StatusScheme.REVIEW_CYCLE:
        annual, semi = _review_dates(rule)
        columns |= {
            name: col(f"{rule.kind}_{name}")
            for name in ("months_to_next", "semi_outstanding")
        }
        columns |= {"annual_date": annual, "semi_date": semi}
        # If there is no semi-annual review, both slots hold the annual review.
        columns["semi_plan_date"] = when(
            semi.isNull() | (semi == annual), NO_DATE
        ).otherwise(semi)

    document = _document_for_rule(rule)
    is_masked = None if rule.program_specific else ladders.is_exempt(rule)
    for field in fields:
        if rule.slots_showing(field.name):
            columns[field.name] = value_or_sentinel(
                document[field.name], field.dataType, is_masked
            )
    return [value.alias(f"{rule.kind}_{name}") for name, value in columns.items()]


def _evaluate_rules(
    roster: DataFrame, documents: DataFrame, as_of: date, policy: Policy
) -> DataFrame:
    fields = [
        documents.schema[name] for name in DOCUMENT_FIELDS if name in documents.columns
    ]
    wide_df = attach_documents(
        recent_enrolments(roster, as_of, policy), documents, policy
    )
    for rule in policy.rules:
        wide_df = _with_status(wide_df, rule, as_of)
    # Spark eagerly analyses each projection of this wide table, so build all output columns in a single select.
    return wide_df.select(
        *roster.columns,
        *[value for rule in policy.rules for value in _output_columns(rule, fields)],
    )


def compliance_matrix(
    roster: DataFrame,
    events: DataFrame,
    people: DataFrame,
    as_of: date,
    policy: Policy = STANDARD_POLICY,
    staff: DataFrame | None = None,
) -> DataFrame:
    """Return the roster columns followed by the status, dates, approver and author of each document kind.

    Missing values are replaced with sentinels. The standard policy produces 77 columns. If events identify their
    author and approver by staff number, ``staff`` maps each ``staff_id`` to its ``people_id``.
    """
    return _evaluate_rules(
        roster,
        select_documents(events, people, policy, DOCUMENT_FIELDS, staff),
        as_of,
        policy,
    )


def status_by_kind(
    roster: DataFrame,
    events: DataFrame,
    people: DataFrame | None,
    as_of: date,
    policy: Policy = STANDARD_POLICY,
    staff: DataFrame | None = None,
) -> DataFrame:
    """Return the roster columns with ``kind``, ``status``, ``plan_date`` and ``expiry``, one kind per row.

    ``people`` and ``staff`` only affect graded kinds. ``expiry`` is null for kinds that never expire.
    """
    is_graded = [rule.ladder is StatusScheme.GRADED for rule in policy.rules]
    fields = (
        ["plan_date", "expiry", "approved_by"]
        if any(is_graded)
        else ["plan_date", "expiry"]
    )

    def build_status_struct(rule: DocumentRule) -> Column:
        expiry = (
            col(f"{rule.kind}_expiry")
            if rule.slots_showing("expiry")
            else lit(None).cast("date")
        )
        return struct(
            lit(rule.kind).alias("kind"),
            col(f"{rule.kind}_status").alias("status"),
            col(f"{rule.kind}_plan_date").alias("plan_date"),
            expiry.alias("expiry"),
        )

    wide_df = _evaluate_rules(
        roster, select_documents(events, people, policy, fields, staff), as_of, policy
    )
    long_df = wide_df.select(
        *roster.columns, inline(array(*map(build_status_struct, policy.rules)))
    )
    # Tied documents of one kind produce duplicate rows for the other kinds.
    return (
        long_df.distinct() if len(policy.rules) > 1 and not all(is_graded) else long_df
    )


def review_cycles(
    roster: DataFrame,
    events: DataFrame,
    as_of: date,
    policy: Policy = STANDARD_POLICY,
    kind: str = "life",
) -> DataFrame:
    """Return the roster columns with both review dates, the status and the months to the next review of ``kind``."""
    policy = policy.only(kind)
    wide_df = _evaluate_rules(
        roster, select_documents(events, None, policy, ["plan_date"]), as_of, policy
    )
    columns = [
        col(f"{kind}_{name}").alias(name)
        for name in ("annual_date", "semi_date", "status", "months_to_next")
    ]
    return wide_df.select(*roster.columns, *columns)


def rates_by_facility(statuses: DataFrame) -> DataFrame:
    """Compute each status's count and share per facility for the required documents in :func:`status_by_kind`."""
    required = statuses.filter(col("status") != NOT_APPLICABLE)
    counts = required.groupBy("service_region", "facility", "status").agg(
        count("*").alias("enrolments")
    )
    facility_total = F.sum("enrolments").over(
        Window.partitionBy("service_region", "facility")
    )
    return counts.withColumn("share", col("enrolments") / facility_total)
