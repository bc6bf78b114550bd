"""Sales targets: schools with recent loans, no payment plan and a last sales cycle over a year ago."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    col,
    desc_nulls_last,
    inline,
    lit,
    struct,
    when,
)

from tallyworks.functions.amounts import MONEY_TOTAL
from tallyworks.functions.dates import in_trailing_period, shift_months
from tallyworks.operators.joins import salted_join
from tallyworks.operators.ordering import sort_and_rank
from tallyworks.operators.periods import stale_before, within_trailing
from tallyworks.plans.loans.portfolio import AMOUNT, ORIGINATED
from tallyworks.sources.sinks import overwrite_partitions


def _filter_prospects(schools: DataFrame, as_of: date) -> DataFrame:
    without_plan = schools.filter(~col("payment_plan_enabled")).select(
        "school_id", "last_sales_cycle"
    )
    return stale_before(without_plan, "last_sales_cycle", as_of)


def _rank_targets(
    prospect_volumes: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    totals = prospect_volumes.groupBy(
        *partition_by, "school_id", "last_sales_cycle"
    ).agg(F.sum("volume").cast(MONEY_TOTAL).alias("volume"))
    order_by = [desc_nulls_last("volume"), "school_id", "last_sales_cycle"]
    ranked = sort_and_rank(totals, order_by, partition_by, "target_rank")
    return ranked.select(
        *partition_by, "target_rank", "school_id", "volume", "last_sales_cycle"
    )


def sales_targets(loans: DataFrame, schools: DataFrame, as_of: date) -> DataFrame:
    """Return all sales targets, ranked by loan volume in the year up to ``as_of``."""
    trailing_volumes = (
        within_trailing(loans, ORIGINATED, as_of)
        .groupBy("school_id")
        .agg(F.sum(AMOUNT).alias("volume"))
    )
    return _rank_targets(
        salted_join(_filter_prospects(schools, as_of), trailing_volumes, ["school_id"])
    )


def sales_targets_by_date(
    loans: DataFrame, schools: DataFrame, run_dates: Sequence[date]
) -> DataFrame:
    """Compute :func:`sales_targets` for each ``run_date`` in a single pass over the loans."""
    sorted_dates = sorted(set(run_dates))
    if not sorted_dates:
        raise ValueError("At least one run date is needed")
    origination_date = col(ORIGINATED)
    trailing_year_aggs = [
        struct(
            lit(run_date).alias("run_date"),
            bool_or(in_trailing_period(origination_date, run_date)).alias("borrowed"),
            F.sum(
                when(in_trailing_period(origination_date, run_date), col(AMOUNT))
            ).alias("volume"),
        )
        for run_date in sorted_dates
    ]
    loans_in_range = loans.filter(
        origination_date.between(shift_months(sorted_dates[0], -12), sorted_dates[-1])
    )
    per_school = loans_in_range.groupBy("school_id").agg(
        array(*trailing_year_aggs).alias("years")
    )
    prospect_volumes = salted_join(
        _filter_prospects(schools, sorted_dates[-1]), per_school, ["school_id"]
    )
    per_run_date = prospect_volumes.select(
        "school_id", "last_sales_cycle", inline("years")
    )
    is_lapsed = col("last_sales_cycle") < add_months("run_date", -12)
    return _rank_targets(per_run_date.filter(col("borrowed") & is_lapsed), ["run_date"])


def backfill_sales_targets(
    loans: DataFrame, schools: DataFrame, run_dates: Sequence[date], path: str
) -> DataFrame:
    """Overwrite only the partitions for ``run_dates`` and return the stored targets for all dates."""
    targets = sales_targets_by_date(loans, schools, run_dates)
    # Also clear the stale partition of any run date that no longer has targets.
    return overwrite_partitions(
        targets,
        ["run_date"],
        path,
        withdrawn={f"run_date={run_date.isoformat()}" for run_date in run_dates},
    )
