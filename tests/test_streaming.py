"""Test streaming jobs against their batch equivalents, covering late data, restarts and batch replay."""

import dataclasses
import shutil
from datetime import date
from pathlib import Path

import pyarrow.parquet
import pytest
from pyspark.sql.functions import lit
from tallyworks.operators.cohorts import cohort_retention
from tallyworks.operators.records import duplicate_keys, latest_per_key
from tallyworks.plans.census.queries import naive_bayes_tables
from tallyworks.plans.commerce.marts import BUYER, ORDER_TIME, order_mart, read_mart
from tallyworks.session import session_settings
from tallyworks.sources.tables import read_table
from tallyworks.sources.versions import Versions
from tallyworks.streaming.census import live_bayes_model
from tallyworks.streaming.claims import live_claim_matches
from tallyworks.streaming.documents import live_latest_documents
from tallyworks.streaming.orders import live_marts, live_retention
from tallyworks.streaming.runner import add_to_totals, read_file_stream
from tests.support import row_multiset, column, rows, scratch_files, source_table


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


def test_add_to_totals_is_idempotent_on_batch_replay(spark, tmp_path):
    totals_store = Versions(spark, str(tmp_path), kept=1)
    for batch_id in (0, 1, 1, 1, 2, 3, 3):
        increments = spark.range(1).select("id", lit(10**batch_id).alias("amount"))
        totals = add_to_totals(increments, ["id"], batch_id, totals_store)
    assert rows(totals) == [(0, 1111)]
    assert sorted(folder.name for folder in tmp_path.glob("*/batch=*")) == [
        "batch=2",
        "batch=3",
    ]


def test_late_order_moves_buyer_to_earlier_cohort(spark, tmp_path):
    companies = source_table(spark, "companies", "id business_type", [(1, 1)])

    def process_orders(*records):
        orders = source_table(
            spark, "company_orders", "userid date_completed_localtime", records
        )
        orders.withColumn("company_id", lit(1).cast("long")).write.mode(
            "append"
        ).parquet(f"{tmp_path}/in")
        order_stream = read_file_stream(spark, f"{tmp_path}/in", "company_orders")
        return sorted(
            rows(live_retention(order_stream, companies, f"{tmp_path}/out").catch_up())
        )

    assert process_orders((1, "2021-03-05"), (2, "2021-01-09")) == [
        ("01-2021", 0, 1, 100),
        ("03-2021", 0, 1, 100),
    ]
    updated_retention = [("01-2021", 0, 2, 100), ("01-2021", 2, 1, 50)]
    assert process_orders((1, "2021-01-31")) == updated_retention
    assert process_orders((None, "2020-01-01"), (1, None)) == updated_retention
    assert (
        process_orders((2, "2021-01-01"), (1, "2021-01-02"), (1, "2021-03-05"))
        == updated_retention
    )


def test_streaming_mart_can_be_read_by_vertical(spark, tmp_path):
    companies = source_table(
        spark, "companies", "id business_type", [(1, 1), (2, 2), (3, None)]
    )
    source_table(
        spark, "company_orders", "company_id", [(1,), (2,), (2,), (3,)]
    ).write.parquet(f"{tmp_path}/in")
    live_marts(
        read_file_stream(spark, f"{tmp_path}/in", "company_orders"),
        companies,
        f"{tmp_path}/out",
    ).catch_up()
    assert column(read_mart(spark, f"{tmp_path}/out/rows", 2), "id") == [2, 2]


def append_to_stream(spark, folder, name, columns, *records):
    """Append a file to a streaming source and return the streaming DataFrame."""
    source_table(spark, name, columns, records).coalesce(1).write.mode(
        "append"
    ).parquet(f"{folder}/{name}")
    return read_file_stream(spark, f"{folder}/{name}", name, files_per_batch=1)


def test_latest_documents_match_expected_rows(spark, tmp_path):
    def process_events(*events):
        columns = (
            "event_log_id people_id event_definition_id actual_date expiration_date"
        )
        event_stream = append_to_stream(spark, tmp_path, "event_log", columns, *events)
        return row_multiset(
            live_latest_documents(event_stream, f"{tmp_path}/out").catch_up()
        )

    leap_day_row = ("ann", "life-1", "e1", date(2020, 2, 29), date(2021, 2, 28))
    assert process_events(
        ("e1", "ann", "life-2", "2020-02-29 09:00", None),
        ("e2", "ann", "care-1", None, None),
        ("e3", "ann", "note-1", "2021-01-01", None),
        ("e4", None, "care-1", "2021-01-01", None),
    ) == {leap_day_row: 1, ("ann", "care-1", "e2", None, None): 1}
    assert process_events(
        ("e5", "ann", "life-1", "2020-02-29 08:59", None),
        ("e0", "ann", "care-1", "2019-05-01", None),
        ("e6", "ann", "care-1", "2019-05-01", "2019-07-01 12:00"),
    ) == {
        leap_day_row: 1,
        ("ann", "care-1", "e6", date(2019, 5, 1), date(2019, 7, 1)): 1,
    }


def test_claims_and_journal_lines_are_stored_once_and_joined_in_any_arrival_order(
    spark, tmp_path
):
    def process_batch(lines, claims):
        lines = [
            (invoice_id, line_number, "5010", "2020-01-01")
            for invoice_id, line_number in lines
        ]
        journal_stream = append_to_stream(
            spark,
            tmp_path,
            "journal_entries",
            "invoice_id line_number gl_code invoice_from_date",
            *lines,
        )
        claim_stream = append_to_stream(
            spark, tmp_path, "claims", "invoice_id plan_name", *claims
        )
        return row_multiset(
            live_claim_matches(
                journal_stream, claim_stream, f"{tmp_path}/out"
            ).catch_up(),
            "line_number",
            "plan_name",
        )

    assert process_batch([("a", 1), (None, 2)], []) == {}
    assert process_batch(
        [("a", 3)], [("a", "x"), ("b", "y"), ("b", "y"), (None, "z")]
    ) == {(1, "x"): 1, (3, "x"): 1}
    assert process_batch([("b", 4)], []) == {(1, "x"): 1, (3, "x"): 1, (4, "y"): 2}
    state_reader = spark.read.format("statestore").option(
        "path", f"{tmp_path}/out/checkpoint"
    )
    assert [state_reader.load(joinSide=side).count() for side in ("left", "right")] == [
        3,
        3,
    ]


def test_scratch_files_do_not_accumulate_across_batches(spark, tmp_path):
    files_before = scratch_files(spark)
    for age in range(10):
        census_stream = append_to_stream(
            spark, tmp_path, "census", "age income", (age, "Low")
        )
    assert (
        live_bayes_model(census_stream, f"{tmp_path}/out")
        .catch_up()
        .filter("feature = 'age'")
        .count()
        == 10
    )
    assert scratch_files(spark) == files_before
