"""Streaming loan totals by sector."""

from pyspark.sql import DataFrame

from tallyworks.plans.loans.portfolio import quarterly_sector_sums, volume_and_rate
from tallyworks.sources.versions import Versions
from tallyworks.streaming.runner import StreamJob, add_to_totals, create_publish_job

_SCHEMA = (
    "sector string, quarter_start date, volume decimal(29,4), weighted_rate double"
)


def live_sector_totals(loans: DataFrame, schools: DataFrame, folder: str) -> StreamJob:
    """Maintain the quarterly loan volume and weighted rate per sector at ``<folder>/rows``.

    Each micro-batch is pre-aggregated by school before the join, so a school with most of the loans does not cause
    skew. A native streaming aggregation would not allow this.
    """
    totals_store = Versions(loans.sparkSession, f"{folder}/totals")

    def update_totals(batch_df: DataFrame, batch_id: int) -> DataFrame:
        sums = add_to_totals(
            quarterly_sector_sums(batch_df, schools),
            ["sector", "quarter_start"],
            batch_id,
            totals_store,
        )
        return volume_and_rate(sums)

    return create_publish_job(loans, "append", update_totals, _SCHEMA, folder)
