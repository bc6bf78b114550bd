"""Incremental loads of a ledger partitioned by posting period."""

from pyspark.sql import DataFrame

from tallyworks.plans.ledger.lines import line_count, net_total, with_gl_amount
from tallyworks.sources.sinks import overwrite_partitions

PERIOD = ("entry_year", "month_order")


def overwrite_periods(batch: DataFrame, path: str) -> DataFrame:
    """Overwrite only the posting period partitions present in ``batch`` and return the full ledger.

    A batch contains complete periods, so the load is idempotent: an interrupted or finished load can be rerun.
    """
    # Rebalance to compact a period's late-arriving lines into few files while splitting large periods across tasks.
    return overwrite_partitions(batch.hint("rebalance", *PERIOD), PERIOD, path)


def period_totals(journal: DataFrame) -> DataFrame:
    """Return the line count and net amount per posting period and account."""
    return (
        with_gl_amount(journal)
        .groupBy(*PERIOD, "gl_code")
        .agg(line_count(), net_total())
    )
