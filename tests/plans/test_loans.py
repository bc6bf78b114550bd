from datetime import date

import pytest

from tallyworks.plans.loans import queries, targets
from tests.support import data_files, rows, source_table

LOAN_COLUMNS = "school_id original_loan_amount loan_origination_date"
SCHOOL_COLUMNS = "school_id payment_plan_enabled last_sales_cycle"
MAY, JUNE = date(2021, 5, 15), date(2021, 6, 15)


def test_sales_targets_handle_date_boundaries_duplicates_and_nulls(spark):
    before_cutoff = "2020-06-14"
    schools = [
        (name, False, before_cutoff)
        for name in ("twice", "twice", "b", "a", "unpriced", "late")
    ]
    schools += [
        ("called", False, "2020-06-15"),
        ("planned", True, before_cutoff),
        ("unknown", None, before_cutoff),
    ]
    loans = [
        (name, 10, "2020-06-15")
        for name in ("twice", "a", "called", "planned", "unknown")
    ]
    loans += [
        ("b", 10, "2021-06-15"),
        ("unpriced", None, "2021-01-01"),
        ("late", 10, "2021-06-15 00:00:01"),
    ]
    tables = source_table(spark, "loans", LOAN_COLUMNS, loans), source_table(
        spark, "schools", SCHOOL_COLUMNS, schools
    )
    ranked_df = targets.sales_targets(*tables, JUNE)
    expected = [(1, "twice", 20), (2, "a", 10), (3, "b", 10), (4, "unpriced", None)]
    assert sorted(rows(ranked_df, "target_rank", "school_id", "volume")) == expected


def test_backfill_rerun_overwrites_only_requested_date_partition(spark, tmp_path):
    schools_df = source_table(
        spark, "schools", SCHOOL_COLUMNS, [("a", False, "2019-01-01")]
    )

    def backfill(amounts, run_dates):
        loans_df = source_table(
            spark,
            "loans",
            LOAN_COLUMNS,
            [("a", amount, "2021-01-01") for amount in amounts],
        )
        return sorted(
            rows(
                targets.backfill_sales_targets(
                    loans_df, schools_df, run_dates, str(tmp_path)
                ),
                "run_date",
                "volume",
            )
        )

    assert backfill([1], [MAY, JUNE]) == [(MAY, 1), (JUNE, 1)]
    may_files = data_files(*tmp_path.glob(f"*/run_date={MAY}"))
    assert backfill([2], [JUNE]) == [(MAY, 1), (JUNE, 2)]
    assert backfill([], [JUNE]) == [(MAY, 1)]
    assert may_files and data_files(*tmp_path.glob(f"*/run_date={MAY}")) == may_files
