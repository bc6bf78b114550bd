"""The ledger extract: receivable and revenue lines enriched with client, claim, vendor and cost centre."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    month,
    sequence,
    to_date,
    when,
    xxhash64,
    year,
)

from tallyworks.functions.text import format_full_name
from tallyworks.operators.joins import (
    SkewedValues,
    detect_skewed_values,
    join_first_match,
    salted_join,
)
from tallyworks.operators.key_filter import KeyFilter
from tallyworks.operators.records import duplicate_keys
from tallyworks.plans.ledger.lines import STANDARD_SCOPE, LedgerScope, with_gl_amount
from tallyworks.scratch import stage

# Columns that receivable lines inherit from revenue lines. Also the sort order for ranking revenue lines.
_REVENUE_DETAILS = ("rev_gl", "account_description", "cost_center", "dep", "program")
_SIBLING_JOIN_KEYS = ("invoice_number", "agency_id_no")
_SECOND_ACCOUNT = {"rev_gl": "rev_gl2", "account_description": "account_description2"}
# These values pass through to the extract unchanged, so lines that differ in any of them cannot produce the same row.
_DUPLICATE_CHECK_COLUMNS = (
    "known_id",
    "invoice_number",
    "gl_code",
    "je_num_short",
    "line_number",
    "month_order",
    "entry_year",
)


def batch_vendors(invoices: DataFrame) -> DataFrame:
    """Return the distinct vendors and billed units for each invoice batch."""
    vendor_invoices = invoices.dropna(subset=["invoice_number", "payor_vendor_id"])
    return vendor_invoices.select(
        "invoice_number", "vendor_name", col("units").alias("vendor_units")
    ).distinct()


def _build_billing_lookup(
    claim_counts: DataFrame, invoices: DataFrame, invoice_filter: KeyFilter
) -> DataFrame:
    """Build a lookup of distinct billing details for the ids in ``invoice_filter``, so each line needs only one join.

    Units are needed only for those invoices, while vendors come from every invoice in the batches they were claimed
    in. ``invoices`` is therefore filtered and projected separately for each.
    """
    batch_key = ["invoice_number"]
    invoice_key = ["invoice_id"]
    vendors = batch_vendors(KeyFilter(claim_counts, batch_key).prune(invoices))
    with_vendors = salted_join(
        claim_counts,
        vendors,
        batch_key,
        "left",
        detect_skewed_values(claim_counts, batch_key),
        salt_by=invoice_key,
    )
    # Deduplicate to each invoice's distinct code, plan and vendor combinations, regardless of its claim count.
    combinations = with_vendors.drop(*batch_key, "claim_rows").distinct()
    return (
        invoice_filter.prune(invoices.select(*invoice_key, "units"))
        .distinct()
        .join(combinations, invoice_key, "full")
    )


def _replicate_per_claim(
    revenue: DataFrame, claim_counts: DataFrame, skewed_values: SkewedValues
) -> DataFrame:
    """Replicate revenue lines once per claim, capped at two because receivables only use the first two matches."""
    multi_claim_invoices = (
        claim_counts.groupBy("invoice_id")
        .agg((F.sum("claim_rows") > 1).alias("reclaimed"))
        .filter("reclaimed")
    )
    revenue_details = revenue.select(
        "invoice_id", *_SIBLING_JOIN_KEYS, *_REVENUE_DETAILS
    )
    flagged = salted_join(
        revenue_details, multi_claim_invoices, ["invoice_id"], "left", skewed_values
    )
    return flagged.withColumn(
        "place", explode(sequence(lit(1), when(col("reclaimed"), 2).otherwise(1)))
    )


def _revenue_lines(journal_lines: DataFrame, scope: LedgerScope) -> DataFrame:
    return scope.revenue(journal_lines).withColumn("rev_gl", col("gl_code"))


def _split_duplicate_candidates(
    journal_lines: DataFrame, scope: LedgerScope
) -> tuple[DataFrame, DataFrame]:
    """Split lines into those that cannot produce duplicate extract rows and those that may.

    Only a hash of each line is shuffled. Lines that can produce the same row have the same hash and end up on the
    same side of the split. A hash collision or a false positive from the filter only adds an extra candidate.
    """
    line_hash = xxhash64(
        *_DUPLICATE_CHECK_COLUMNS, to_date("invoice_from_date"), "gl_amount"
    )
    hashed = with_gl_amount(journal_lines).withColumn("look", line_hash)
    flagged = KeyFilter(stage(duplicate_keys(hashed, "look")), ["look"]).mark(
        hashed, "repeated"
    )
    # A line whose account is in both lists is output as a receivable and as revenue, and the rows can be identical.
    in_both_lists = col("gl_code").isin(
        list(set(scope.receivable_codes) & set(scope.revenue_codes))
    )
    is_candidate = col("repeated") | in_both_lists
    return flagged.filter(~is_candidate).select(*journal_lines.columns), stage(
        flagged.filter(is_candidate).select(*journal_lines.columns)
    )


def _rows(
    journal_lines: DataFrame,
    revenue_lookup: DataFrame,
    billing_lookup: DataFrame,
    scope: LedgerScope,
    skewed_values: SkewedValues,
) -> DataFrame:
    """Build the extract rows for a subset of lines. A single receivable or revenue line never yields duplicates."""
    receivables = scope.receivables(journal_lines).drop(*_REVENUE_DETAILS)
    enriched_receivables = join_first_match(
        receivables,
        revenue_lookup,
        _SIBLING_JOIN_KEYS,
        _REVENUE_DETAILS,
        _SECOND_ACCOUNT,
        skewed_values,
    )
    lines = enriched_receivables.unionByName(
        _revenue_lines(journal_lines, scope), allowMissingColumns=True
    )
    with_billing = salted_join(
        lines, billing_lookup, ["invoice_id"], "left", skewed_values
    )
    return with_billing.select(
        col("known_id").alias("people_id"),
        "medicaid_number",
        col("invoice_number").alias("batch"),
        "gl_code",
        "rev_gl",
        "account_description",
        "rev_gl2",
        "account_description2",
        "je_num_short",
        "line_number",
        "cost_center",
        col("agency_id_no").alias("agency_id"),
        format_full_name("last_name", "first_name", "middle_name").alias("child"),
        "dep",
        "program",
        col("month_order").alias("gl_month"),
        col("entry_year").alias("gl_year"),
        month("invoice_from_date").alias("serv_month"),
        year("invoice_from_date").alias("serv_year"),
        "gl_amount",
        to_date("invoice_from_date").alias("service_date"),
        col("procedure_code").alias("proc_code"),
        "units",
        "fy",
        "fy_je",
        "plan_name",
        "vendor_name",
        "vendor_units",
    )


def ledger_extract(
    journal: DataFrame,
    claims: DataFrame,
    invoices: DataFrame,
    people: DataFrame,
    scope: LedgerScope = STANDARD_SCOPE,
) -> DataFrame:
    """Build the 28-column extract of distinct receivable and revenue lines in ``scope``.

    A receivable has no cost centre. It inherits the cost centre and revenue account from the first revenue line
    with the same batch and client. The second line's account goes in the columns ending in 2.

    Each line fans out to one row per claim of its invoice and vendor in that claim's batch, so amounts in
    the extract must not be summed; ``controls.fanout_audit`` measures the resulting error.

    Claims and invoices have no date column to filter on. They are pruned at scan time by the invoice ids of the
    in-scope lines, so the shuffle size for a one-month extract does not grow with the full history.

    Output rows are wide and outnumber the input lines, so only duplicate candidates are shuffled for deduplication.
    """
    in_scope = scope.covered(journal)
    skewed_values = detect_skewed_values(
        in_scope, ["people_id", "invoice_id", "invoice_number"]
    )
    journal_lines = stage(
        salted_join(
            in_scope,
            people.withColumn("known_id", col("people_id")),
            ["people_id"],
            "left",
            skewed_values,
        )
    )

    invoice_filter = KeyFilter(journal_lines, ["invoice_id"])
    claim_counts = stage(
        invoice_filter.prune(claims.filter(col("invoice_id").isNotNull()))
        .groupBy("invoice_id", "invoice_number", "procedure_code", "plan_name")
        .agg(count("*").alias("claim_rows"))
    )
    revenue_lookup = _replicate_per_claim(
        _revenue_lines(journal_lines, scope), claim_counts, skewed_values
    )
    billing_lookup = _build_billing_lookup(claim_counts, invoices, invoice_filter)

    unique_rows, duplicate_candidates = (
        _rows(lines, revenue_lookup, billing_lookup, scope, skewed_values)
        for lines in _split_duplicate_candidates(journal_lines, scope)
    )
    return unique_rows.unionByName(duplicate_candidates.distinct())
