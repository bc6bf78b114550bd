"""Staff workload reports: document renewals per author and approval lag per approver."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    lit,
    substring_index,
    to_date,
    when,
)

from tallyworks.functions.dates import end_of_month, shift_months
from tallyworks.functions.text import normalize_name
from tallyworks.operators.cleaning import fill_sentinels
from tallyworks.operators.joins import join_latest, resolve_role_names
from tallyworks.operators.ordering import rank_rows
from tallyworks.operators.quantiles import mean_from_counts, quantiles_from_counts
from tallyworks.operators.records import latest_per_key
from tallyworks.plans.compliance.documents import extract_documents, person_names
from tallyworks.plans.compliance.ladders import GRACE_DAYS, WARNING_MONTHS
from tallyworks.plans.compliance.matrix import ENROLMENT, is_discharged
from tallyworks.plans.compliance.policy import STANDARD_POLICY, StatusScheme, Policy
from tallyworks.scratch import stage


def renewal_worklist(
    events: DataFrame, roster: DataFrame, as_of: date, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """Return active clients' latest documents that are expiring or recently expired, ranked per author by expiry.

    A document's kind is its type up to the first hyphen, so new versions of a form are included as well.
    """
    kinds = [
        rule.kind
        for rule in policy.rules
        if rule.ladder in (StatusScheme.EXPIRY, StatusScheme.GRADED)
    ]
    kind = substring_index("event_definition_id", "-", 1)
    documents = extract_documents(
        events.dropna(subset=["people_id", "actual_date"]).filter(kind.isin(kinds)),
        policy,
    )
    latest = latest_per_key(
        documents.select(
            "people_id",
            kind.alias("kind"),
            "actual_date",
            "event_log_id",
            "staff_id",
            "expiry",
        ),
        ["people_id", "kind"],
        ["actual_date", "event_log_id"],
    )

    since = as_of - timedelta(GRACE_DAYS - 1)
    until = end_of_month(shift_months(as_of, WARNING_MONTHS - 1))
    active_clients = (
        roster.filter(~is_discharged())
        .select(col("client_people_id").alias("people_id"))
        .distinct()
    )
    due = latest.filter(col("expiry").between(since, until)).join(
        active_clients, "people_id", "left_semi"
    )
    worklist = due.drop("actual_date").withColumn(
        "days_left", datediff("expiry", lit(as_of))
    )
    return rank_rows(
        stage(worklist), ["expiry", "event_log_id"], ["staff_id"], "list_position"
    )


def last_activity(roster: DataFrame, events: DataFrame, as_of: date) -> DataFrame:
    """Join each open enrolment to the latest document or note its program recorded on or before ``as_of``.

    A high ``days_silent``, or null when there are no events, suggests the program has lost contact with the client.
    """
    enrolments = roster.filter(~is_discharged()).select(*ENROLMENT).distinct()
    past_events = events.filter(col("actual_date") < as_of + timedelta(1)).select(
        col("people_id").alias("client_people_id"),
        normalize_name("program_name").alias("service"),
        "actual_date",
        "event_log_id",
    )
    keyed = enrolments.withColumn("service", normalize_name("program"))
    return join_latest(
        keyed,
        past_events,
        ["client_people_id", "service"],
        ["actual_date", "event_log_id"],
    ).select(
        *ENROLMENT,
        "event_log_id",
        to_date("actual_date").alias("event_date"),
        datediff(lit(as_of), "actual_date").alias("days_silent"),
    )


def approval_lag(events: DataFrame, people: DataFrame) -> DataFrame:
    """Compute the approval count, backdated approval count, and mean and median lag in days per approver."""
    lag = datediff("approved_date", "actual_date")
    lags = events.select(
        col("approved_by").alias("approver_id"), lag.alias("value")
    ).dropna()
    counts = lags.groupBy("approver_id", "value").agg(count("*").alias("n"))
    aggregations = [
        col("approver_id").alias("approver"),
        F.sum("n").alias("approvals"),
        F.sum(when(col("value") < 0, col("n")).otherwise(0)).alias("backdated"),
        mean_from_counts().alias("mean_days"),
    ]
    approvers = quantiles_from_counts(
        counts, ["approver_id"], {"median_days": 0.5}, aggregations, few_values=True
    )
    return fill_sentinels(
        resolve_role_names(approvers, person_names(people), ["approver"]), ["approver"]
    )
