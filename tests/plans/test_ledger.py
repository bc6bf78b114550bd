import pytest
from pyspark.sql.functions import concat, explode, lit, md5, sequence

from tallyworks.plans.ledger import periods
from tallyworks.plans.ledger.extract import ledger_extract
from tallyworks.scratch import stage
from tallyworks.sources.tables import read_tables
from tests.support import (
    row_multiset,
    data_files,
    rows,
    measure_row_counts,
    source_table,
)


def test_out_of_scope_claims_and_invoices_add_minimal_shuffle_and_do_not_affect_results(
    spark, tiny, many_tasks
):
    journal_df, claims_df, invoices_df, people_df = read_tables(
        spark, tiny, "journal_entries", "claims", "invoices", "people"
    )

    def add_out_of_scope_rows(df):
        exploded_df = df.withColumn("year", explode(sequence(lit(1), lit(200))))
        out_of_scope_df = exploded_df.withColumns(
            {name: concat(name, "year") for name in ("invoice_id", "invoice_number")}
        )
        return stage(
            df.union(
                out_of_scope_df.drop("year").withColumn(
                    "invoice_number", md5("invoice_number")
                )
            )
        )

    results = []
    expanded_dfs = [
        add_out_of_scope_rows(claims_df),
        add_out_of_scope_rows(invoices_df),
    ]
    shuffled_before, shuffled_after = (
        measure_row_counts(
            spark,
            lambda: results.append(
                row_multiset(ledger_extract(journal_df, *billing_dfs, people_df))
            ),
        ).shuffled
        for billing_dfs in ([claims_df, invoices_df], expanded_dfs)
    )
    assert results[0] == results[1]
    assert (
        shuffled_after - shuffled_before < 0.01 * sum(df.count() for df in expanded_dfs)
        and shuffled_after < 1.1 * shuffled_before
    )


def test_rows_known_to_be_unique_are_not_shuffled_after_join_fan_out(spark, many_tasks):
    # Synthetic ledger: 500 lines plus one duplicate, across five invoices with 20 claims each.
    lines = [
        (n, "1527" if n % 2 else "5010", f"i{n % 5}", "2020-07-01")
        for n in [0, *range(500)]
    ]
    tables = (
        source_table(
            spark,
            "journal_entries",
            "line_number gl_code invoice_id invoice_from_date",
            lines,
        ),
        source_table(
            spark,
            "claims",
            "invoice_id plan_name",
            [(f"i{n % 5}", f"plan {n}") for n in range(100)],
        ),
        source_table(spark, "invoices", "invoice_id", []),
        source_table(spark, "people", "people_id", []),
    )
    output_rows = []
    row_counts = measure_row_counts(
        spark, lambda: output_rows.extend(rows(ledger_extract(*tables)))
    )
    assert len(output_rows) == len(set(output_rows)) == 10_000
    assert row_counts.shuffled < len(output_rows) / 2


def test_batch_overwrites_only_its_own_period_partitions(spark, tmp_path):
    def load_batch(*lines):
        batch_df = source_table(
            spark, "journal_entries", "entry_year month_order debit_amount", lines
        )
        totals_df = periods.period_totals(
            periods.overwrite_periods(batch_df, str(tmp_path))
        )
        return set(rows(totals_df, "entry_year", "month_order", "lines", "gl_amount"))

    load_batch((2021, 1, 1), (2021, 2, 2), (2021, None, 3), (None, None, 4))
    january_files = data_files(*tmp_path.glob("*/entry_year=2021/month_order=1"))
    for _ in range(2):
        totals = load_batch((2021, 2, 10), (2021, 2, 10), (2021, None, 30))
        assert totals == {
            (2021, 1, 1, 1),
            (2021, 2, 2, 20),
            (2021, None, 1, 30),
            (None, None, 1, 4),
        }
    assert january_files and january_files <= data_files(tmp_path)
