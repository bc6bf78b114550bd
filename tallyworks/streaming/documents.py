"""Track each client's latest documents from events that may arrive out of order."""

from functools import partial

from pyspark.sql import DataFrame

from tallyworks.operators.records import latest_per_key
from tallyworks.plans.compliance.documents import extract_documents
from tallyworks.plans.compliance.policy import STANDARD_POLICY, Policy
from tallyworks.sources.keyed import KeyedTable
from tallyworks.streaming.runner import StreamJob, for_each_batch

_SCHEMA = (
    "people_id string, canonical_type string, actual_date timestamp_ntz, event_log_id string, "
    "plan_date date, expiry date"
)


def live_latest_documents(
    events: DataFrame, folder: str, policy: Policy = STANDARD_POLICY
) -> StreamJob:
    """Upsert the latest document per client and canonical type, breaking ties by the highest event ID.

    The stored table is the only state, and merging a micro-batch is idempotent.
    """
    keep_latest = partial(latest_per_key, order_by=["actual_date", "event_log_id"])
    table = KeyedTable(
        events.sparkSession,
        folder,
        _SCHEMA,
        ["people_id", "canonical_type"],
        keep_latest,
    )
    documents = extract_documents(events.dropna(subset="people_id"), policy)
    writer = for_each_batch(documents, lambda batch_df, _: table.merge(batch_df))
    return StreamJob(
        events.sparkSession, writer, folder, lambda: table.read().drop("actual_date")
    )
