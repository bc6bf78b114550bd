"""Historical compliance, reconstructed from enrolment and document dates across all programs."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    last_day,
    least,
    lit,
    sequence,
    struct,
    when,
)

from tallyworks.functions.dates import month_index, month_start
from tallyworks.operators.intervals import subtract_spans
from tallyworks.plans.compliance.documents import extract_documents
from tallyworks.plans.compliance.ladders import COMPLIANT, MISSING, OVERDUE
from tallyworks.plans.compliance.policy import STANDARD_POLICY, Policy


def dated_enrolments(roster: DataFrame) -> DataFrame:
    """Select ``people_id``, ``program_start`` and ``program_end``, dropping enrolments where any is null."""
    return roster.select(
        col("client_people_id").alias("people_id"), "program_start", "program_end"
    ).dropna()


def dated_documents(events: DataFrame, policy: Policy, kind: str) -> DataFrame:
    """Return the documents of one kind that have a non-null client and date."""
    matching_events = events.filter(
        col("event_definition_id").isin(*policy.rule(kind).types)
    )
    return extract_documents(
        matching_events.dropna(subset=["people_id", "actual_date"]), policy
    )


def coverage_gaps(
    roster: DataFrame,
    events: DataFrame,
    as_of: date,
    policy: Policy = STANDARD_POLICY,
    kind: str = "care",
) -> DataFrame:
    """Find each contiguous date range up to ``as_of`` in which an enrolled client had no valid document."""
    enrolled = dated_enrolments(roster).select(
        "people_id",
        col("program_start").alias("start"),
        date_add(least("program_end", lit(as_of)), 1).alias("stop"),
    )
    covered = dated_documents(events, policy, kind).withColumnsRenamed(
        {"plan_date": "start", "expiry": "stop"}
    )
    return subtract_spans(enrolled, covered, ["people_id"]).select(
        "people_id",
        col("start").alias("gap_start"),
        date_sub("stop", 1).alias("gap_end"),
        datediff("stop", "start").alias("gap_days"),
    )


def month_end_history(
    roster: DataFrame,
    events: DataFrame,
    as_of: date,
    policy: Policy = STANDARD_POLICY,
    kind: str = "care",
    months: int = 24,
) -> DataFrame:
    """Count enrolled ``persons`` by ``status`` at each of the ``months`` month ends before the month of ``as_of``.

    A client's status is based on their latest document as of that month end. Enrolments and documents are
    aggregated to one row per client and month, and the latest document is forward-filled.
    """
    last_month = month_index(lit(as_of)) - 1
    first_month = last_month - months + 1

    enrolled_from = greatest(month_index("program_start"), first_month)
    enrolled_to = least(month_index(date_add("program_end", 1)) - 1, last_month)
    enrolled = (
        dated_enrolments(roster)
        .filter(enrolled_from <= enrolled_to)
        .select(
            "people_id",
            explode(sequence(enrolled_from, enrolled_to)).alias("month"),
            lit(True).alias("enrolled"),
        )
    )
    documents = (
        dated_documents(events, policy, kind)
        .filter(col("actual_date") < as_of.replace(day=1))
        .select(
            "people_id",
            greatest(month_index("actual_date"), first_month).alias("month"),
            struct("actual_date", "event_log_id", "expiry").alias("document"),
        )
    )
    timeline = (
        enrolled.unionByName(documents, allowMissingColumns=True)
        .groupBy("people_id", "month")
        .agg(bool_or("enrolled").alias("enrolled"), F.max("document").alias("document"))
    )

    latest_document = F.max("document").over(
        Window.partitionBy("people_id").orderBy("month")
    )
    month_end = last_day(month_start(col("month")))
    status = (
        when(col("expiry").isNull(), MISSING)
        .when(col("expiry") > month_end, COMPLIANT)
        .otherwise(OVERDUE)
    )
    snapshots = timeline.withColumn("expiry", latest_document["expiry"]).filter(
        "enrolled"
    )
    return snapshots.groupBy(month_end.alias("month_end"), status.alias("status")).agg(
        count("*").alias("persons")
    )
