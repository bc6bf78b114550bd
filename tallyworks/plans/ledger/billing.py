"""Billing audits: compliance coverage, reconciliation against claims and the journal, and duplicate billing."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, to_date, when

from tallyworks.functions.amounts import NET_TOTAL
from tallyworks.operators.as_of import join_as_of
from tallyworks.operators.joins import detect_skewed_values, salted_join
from tallyworks.operators.key_filter import KeyFilter
from tallyworks.plans.compliance.history import dated_documents, dated_enrolments
from tallyworks.plans.compliance.ladders import MISSING, OVERDUE
from tallyworks.plans.compliance.policy import STANDARD_POLICY, Policy
from tallyworks.plans.contacts.duplicates import canonical_people
from tallyworks.plans.ledger.lines import (
    STANDARD_SCOPE,
    LedgerScope,
    line_count,
    net_total,
    revenue_total,
    with_gl_amount,
)
from tallyworks.scratch import stage

NOT_ENROLLED = "Not Enrolled"


def daily_charges(journal: DataFrame, scope: LedgerScope) -> DataFrame:
    """Aggregate in-scope ``lines`` and ``revenue`` by non-null ``people_id``, invoice and ``service_date``."""
    service_date = to_date("invoice_from_date").alias("service_date")
    client_lines = scope.revenue(journal).filter(col("people_id").isNotNull())
    return client_lines.groupBy("people_id", "invoice_id", service_date).agg(
        line_count(), revenue_total()
    )


def uncovered_charges(
    journal: DataFrame,
    roster: DataFrame,
    events: DataFrame,
    scope: LedgerScope = STANDARD_SCOPE,
    policy: Policy = STANDARD_POLICY,
    kind: str = "care",
) -> DataFrame:
    """Return charges that a payer could recoup, with the first ``finding`` that applies on the service date.

    * ``Not Enrolled``: the client was not enrolled in any program on that date.
    * ``Missing``: the client had no document of the given ``kind`` dated on or before that date.
    * ``Overdue``: all such documents had expired. ``last_expiry`` is the first day without coverage.

    Of the enrolments and documents that start on or before a date, only the latest end date matters. A single
    as-of join therefore carries both forward, and overlapping or duplicate records cause no fan-out.
    """
    enrolments = dated_enrolments(roster).withColumnRenamed("program_start", "since")
    documents = dated_documents(events, policy, kind).select(
        "people_id", col("plan_date").alias("since"), "expiry"
    )
    with_coverage = join_as_of(
        daily_charges(journal, scope),
        enrolments.unionByName(documents, allowMissingColumns=True),
        ["people_id"],
        "service_date",
        "since",
        {"enrolled_through": col("program_end"), "last_expiry": col("expiry")},
    )
    service_date = col("service_date")
    enrolled_through = col("enrolled_through")
    last_expiry = col("last_expiry")
    finding = (
        when(
            enrolled_through.isNull() | (enrolled_through < service_date), NOT_ENROLLED
        )
        .when(last_expiry.isNull(), MISSING)
        .when(last_expiry <= service_date, OVERDUE)
    )
    audited = with_coverage.select(
        "people_id",
        "invoice_id",
        service_date,
        finding.alias("finding"),
        last_expiry,
        "lines",
        "revenue",
    )
    return audited.filter(col("finding").isNotNull())


def reconcile(
    invoices: DataFrame,
    claims: DataFrame,
    journal: DataFrame,
    scope: LedgerScope = STANDARD_SCOPE,
) -> DataFrame:
    """Return each invoice id in the three sources with its claim count, revenue and first applicable ``finding``.

    The findings are ``No Invoice``, ``Not Claimed``, ``Not Posted``, ``Other Batch`` (a claim's batch differs from
    the invoice's) and ``Matched``. Revenue is not filtered by date, and null ids are grouped into one row.

    The sources are unioned and aggregated in one shuffle, which avoids join skew and fan-out.
    """
    revenue = with_gl_amount(
        journal.filter(col("gl_code").isin(list(scope.revenue_codes)))
    )
    sources = [
        invoices.select(
            "invoice_id", lit("invoice").alias("book"), "vendor_name", "invoice_number"
        ),
        claims.select(
            "invoice_id",
            lit("claim").alias("book"),
            col("invoice_number").alias("claimed_in"),
        ),
        revenue.select("invoice_id", lit("line").alias("book"), "gl_amount"),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sources
    )

    batch = F.max("invoice_number")
    num_invoices, num_claims, num_lines = (
        count_if(col("book") == source) for source in ("invoice", "claim", "line")
    )
    finding = (
        when(num_invoices == 0, "No Invoice")
        .when(num_claims == 0, "Not Claimed")
        .when(num_lines == 0, "Not Posted")
        .when(
            (F.min("claimed_in") != batch) | (F.max("claimed_in") != batch),
            "Other Batch",
        )
        .otherwise("Matched")
    )
    return combined.groupBy("invoice_id").agg(
        batch.alias("batch"),
        F.max("vendor_name").alias("vendor_name"),
        num_claims.alias("claim_rows"),
        num_lines.alias("lines"),
        coalesce(revenue_total(), lit(0).cast(NET_TOTAL)).alias("revenue"),
        finding.alias("finding"),
    )


def _filter_duplicate_charges(charges: DataFrame, keys: list[str]) -> DataFrame:
    """Return the staged charges with duplicate ``keys``, adding the ``invoice_count`` per key."""
    counts = (
        charges.groupBy(*keys)
        .agg(count("*").alias("invoice_count"))
        .filter(col("invoice_count") > 1)
    )
    return salted_join(
        charges,
        counts,
        keys,
        hot=detect_skewed_values(charges, ["client_id"]),
        salt_by=["invoice_id"],
    )


def find_duplicate_services(
    journal: DataFrame,
    claims: DataFrame,
    people: DataFrame,
    scope: LedgerScope = STANDARD_SCOPE,
) -> DataFrame:
    """Find invoices that bill the same client, service date and procedure, with the invoice count per group.

    Duplicate client records are resolved to their canonical id. Only invoices with positive revenue for the client
    and date are included, which excludes reversed invoices. An invoice is matched to every procedure in its claims
    and reports its full revenue under each.

    Invoices are counted per service to avoid a pairwise self-join. Few share a client and date, and only their
    claims are shuffled.
    """
    aliases = (
        canonical_people(people)
        .filter(col("canonical_id") != col("people_id"))
        .drop("group_size")
    )
    daily_totals = daily_charges(journal.filter(col("invoice_id").isNotNull()), scope)
    skewed_values = detect_skewed_values(scope.revenue(journal), ["people_id"])
    charges = (
        salted_join(
            daily_totals,
            aliases,
            ["people_id"],
            "left",
            skewed_values,
            salt_by=["invoice_id", "service_date"],
        )
        .groupBy(
            coalesce("canonical_id", "people_id").alias("client_id"),
            "service_date",
            "invoice_id",
        )
        .agg(net_total("revenue"))
        .filter(col("revenue") > 0)
    )
    candidates = stage(
        _filter_duplicate_charges(stage(charges), ["client_id", "service_date"]).drop(
            "invoice_count"
        )
    )

    candidate_claims = KeyFilter(candidates, ["invoice_id"]).prune(claims)
    procedures = (
        candidate_claims.select("invoice_id", "procedure_code").dropna().distinct()
    )
    service_keys = ["client_id", "service_date", "procedure_code"]
    duplicates = _filter_duplicate_charges(
        stage(salted_join(candidates, procedures, ["invoice_id"])), service_keys
    )
    return duplicates.select(*service_keys, "invoice_id", "invoice_count", "revenue")
