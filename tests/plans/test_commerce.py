from datetime import date

import pytest

from tallyworks.functions.dates import shift_months
from tallyworks.plans.commerce import (
    forecast,
    marts,
    orders,
    queries,
    refresh,
    sketches,
)
from tallyworks.sources.sinks import replace_table
from tallyworks.sources.tables import read_tables
from tests.support import (
    Stopped,
    assert_same_rows,
    row_multiset,
    column,
    connect_duckdb,
    executed_plan,
    rows,
    source_table,
)

ORDER = "company_id orderid totalspend date_completed_localtime userid"


@pytest.fixture
def companies(spark):
    return source_table(
        spark, "companies", "id business_type", [(1, 1), (2, 2), (4, 4), (5, None)]
    )


def test_rebuilding_marts_clears_verticals_with_no_orders(spark, companies, tmp_path):
    def build(*company_ids):
        orders_df = source_table(
            spark,
            "company_orders",
            "company_id",
            [(company_id,) for company_id in company_ids],
        )
        marts.build_marts(companies, orders_df, str(tmp_path))
        return [
            sorted(column(marts.read_mart(spark, str(tmp_path), vertical), "id"))
            for vertical in (None, 1, 2, 3)
        ]

    assert build(1, 1, 2, 4, 5, 9, None) == [[1, 1, 2, 4, 5], [1, 1], [2], []]
    assert build(1) == [[1], [1], [], []]


def test_reload_is_idempotent_and_rejects_malformed_export(spark, tmp_path):
    replace_table(
        source_table(spark, "company_orders", "orderid", [(99,)]), "stored_orders"
    )
    orders_csv = tmp_path / "orders.csv"
    orders_csv.write_text(
        "a,b,c,d,e\n1,7,2.5,2021-01-01 10:00:00,3\n1,7,2.5,2021-01-01 10:00:00,3\n"
    )
    for _ in range(2):
        assert column(
            orders.reload_orders(spark, str(orders_csv), "stored_orders"), "orderid"
        ) == [7, 7]

    # The truncated record is synthetic test data.
    orders_csv.write_text("a,b,c,d,e\n1,8,,,\n1,9\n")
    with pytest.raises(Exception, match="MALFORMED"):
        orders.reload_orders(spark, str(orders_csv), "stored_orders")
    assert column(spark.table("stored_orders"), "orderid") == [7, 7]


# The malformed records are synthetic test data.
@pytest.mark.parametrize("line", ['1,9,"1,5",,', "1,9,1,2021,", '1,9,,,"3', "", " "])
def test_refresh_and_reload_preserve_existing_rows_on_malformed_export(
    spark, tmp_path, line
):
    companies_csv, orders_csv, store_path = (
        tmp_path / name for name in ("companies.csv", "orders.csv", "store")
    )
    companies_csv.write_text("id,type,active\n1,1,true\n")
    orders_csv.write_text("a,b,c,d,e\n1,7,,,\n")
    refresh.refresh_commerce(
        spark, str(companies_csv), str(orders_csv), str(store_path)
    )
    replace_table(
        refresh.read_loaded_tables(spark, str(store_path))[1],
        "kept_orders",
        str(tmp_path / "table"),
    )

    companies_csv.write_text("id,type,active\n2,1,true\n")
    orders_csv.write_text(f"a,b,c,d,e\n1,8,,,\n{line}\n")
    with pytest.raises(Exception, match="MALFORMED"):
        refresh.refresh_commerce(
            spark, str(companies_csv), str(orders_csv), str(store_path)
        )
    with pytest.raises(Exception, match="MALFORMED"):
        orders.reload_orders(spark, str(orders_csv), "kept_orders")
    assert column(refresh.read_loaded_tables(spark, str(store_path))[0], "id") == [1]
    assert column(refresh.read_loaded_tables(spark, str(store_path))[1], "orderid") == [
        7
    ]
    assert column(spark.table("kept_orders"), "orderid") == [7]


@pytest.mark.parametrize(
    ("stop_at", "resume_at"),
    [("build_marts", "load"), ("retention_by_mart", "retention")],
)
def test_interrupted_refresh_can_be_resumed(
    spark, tmp_path, monkeypatch, stop_at, resume_at
):
    (tmp_path / "companies.csv").write_text(
        "id,type,active\n1,1,TRUE\n2,2,FALSE\n3,,\n"
    )
    (tmp_path / "orders.csv").write_text(
        "a,b,c,d,e\n1,1,,2021-01-31,7\n2,2,,2021-02-01,7\n3,3,,2021-01-09,8\n"
    )
    paths = [str(tmp_path / name) for name in ("companies.csv", "orders.csv", "store")]
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(refresh, stop_at, Stopped.now)
        refresh.refresh_commerce(spark, *paths)

    assert sorted(
        rows(refresh.refresh_commerce(spark, *paths, start_at=resume_at))
    ) == [
        ("unified", "01-2021", 0, 2, 100),
        ("unified", "01-2021", 1, 1, 50),
        ("vert1", "01-2021", 0, 1, 100),
        ("vert2", "02-2021", 0, 1, 100),
    ]
    assert refresh.read_loaded_tables(spark, paths[2])[1].count() == 3


@pytest.mark.parametrize("sequence", [(0, 1, 2), (2, 1, 1, 0)])
def test_order_upsert_is_independent_of_batch_order(spark, tmp_path, sequence):
    batches = [
        [
            (1, 1, 9, "2021-01-01", 1),
            (1, 2, None, "2021-01-01", 1),
            (1, None, 1, "2021-01-01", 1),
        ],
        [(1, 1, 5, "2021-01-02", 1), (1, 3, 1, None, 1)],
        [(1, 1, 99, None, 1), (1, 2, -4, "2021-01-01", 1)],
    ]
    store = orders.order_store(spark, str(tmp_path))
    for batch_index in sequence:
        store.merge(source_table(spark, "company_orders", ORDER, batches[batch_index]))
    assert sorted(rows(store.read(), "orderid", "totalspend")) == [
        (1, 5),
        (2, -4),
        (3, 1),
    ]


def test_quarantine_reports_first_failed_check_and_deduplicates(
    spark, companies, tmp_path
):
    day = "2021-01-01"
    valid = (1, 1, -5, day, 1)
    all_null = (None, None, None, None, None)
    invalid = [
        (9, 2, 1, day, None),
        (1, 3, 1, None, None),
        (1, 4, None, None, 1),
        (1, 5, None, day, 1),
    ]
    orders_df = source_table(
        spark,
        "company_orders",
        ORDER,
        [valid] * 3 + [(1, 1, 0, day, 1)] + [all_null] * 2 + invalid,
    )
    for _ in range(2):
        accepted_df, quarantined_df = orders.quarantine_orders(
            orders_df, companies, str(tmp_path)
        )
    assert sorted(column(accepted_df, "totalspend")) == [-5, 0]
    assert row_multiset(quarantined_df, "orderid", "reason") == {
        (1, "repeat"): 2,
        (None, "no_order_id"): 2,
        (2, "unknown_company"): 1,
        (3, "no_user"): 1,
        (4, "no_date"): 1,
        (5, "no_amount"): 1,
    }


def test_validation_scans_orders_once(spark, tiny):
    plan = executed_plan(
        orders.validate_orders(*read_tables(spark, tiny, "company_orders", "companies"))
    )
    assert plan.count("FileScan parquet [company_id") == 1


def test_quarantine_raises_on_row_count_mismatch(
    spark, companies, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        orders, "repeat_rows", lambda df, count_col: df.drop(count_col).limit(0)
    )
    orders_df = source_table(spark, "company_orders", "orderid", [(1,), (1,)])
    with pytest.raises(RuntimeError, match="2 orders were received, but 1"):
        orders.quarantine_orders(orders_df, companies, str(tmp_path))


def assert_estimates_close(estimated, exact):
    assert estimated.keys() == exact.keys()
    scaled_errors = [
        abs(estimated[key] - count) / max(2, 0.05 * count)
        for key, count in exact.items()
    ]
    assert max(scaled_errors) <= 2 and sum(
        error > 1 for error in scaled_errors
    ) <= 0.05 * len(scaled_errors)


VISITS_SQL = """
WITH visits AS (
    SELECT DISTINCT company_id, userid, CAST(date_trunc('month', date_completed_localtime) AS DATE) AS month
    FROM company_orders JOIN companies ON id = company_id
    WHERE userid IS NOT NULL AND month IS NOT NULL
)
"""


def test_approx_retention_is_close_to_exact(spark, rough):
    exact = connect_duckdb(rough).sql(
        f"""{VISITS_SQL} SELECT cohort, date_diff('month', cohort, month), count(DISTINCT userid)
        FROM (SELECT *, min(month) OVER (PARTITION BY userid) AS cohort FROM visits) GROUP BY ALL"""
    )
    result = rows(queries.approx_cohort_retention(spark, rough))
    user_counts = {row[:2]: row[2] for row in result}
    assert_estimates_close(user_counts, {row[:2]: row[2] for row in exact.fetchall()})
    for cohort, _, count, percent in result:
        assert percent == min(
            100, (200 * count + user_counts[cohort, 0]) // (2 * user_counts[cohort, 0])
        )


def test_approx_trailing_active_users_are_close_to_exact(spark, rough):
    exact = (
        connect_duckdb(rough)
        .sql(
            f"""{VISITS_SQL} SELECT company_id, m.month, count(*) FILTER (v.month = m.month), count(DISTINCT userid)
        FROM (SELECT DISTINCT company_id, month FROM visits) m JOIN visits v USING (company_id)
        WHERE date_diff('month', v.month, m.month) BETWEEN 0 AND 11 GROUP BY company_id, m.month"""
        )
        .fetchall()
    )
    result = rows(queries.approx_trailing_active_users(spark, rough))
    for col_index in (2, 3):
        assert_estimates_close(
            {row[:2]: row[col_index] for row in result},
            {row[:2]: row[col_index] for row in exact},
        )


def test_sketches_stay_compact_and_accurate_at_high_cardinality(spark):
    # Each of the 14 months has 20,000 buyers, of whom 5,000 are new.
    mart_df = spark.range(0, 14 * 20_000, numPartitions=8).selectExpr(
        "1 AS id",
        "id div 20000 * 5000 + id % 20000 AS userid",
        "CAST(add_months(DATE '2020-01-31', int(id div 20000)) AS TIMESTAMP_NTZ) AS date_completed_localtime",
    )
    sketches_df = sketches.monthly_buyer_sketches(mart_df)
    assert max(map(len, column(sketches_df, "buyers"))) < 9000
    estimates = column(
        sketches.trailing_buyers(sketches_df).orderBy("order_month"), "trailing_users"
    )
    assert_estimates_close(
        dict(enumerate(estimates)),
        {month: 20_000 + 5000 * min(month, 11) for month in range(14)},
    )


def test_forecast_recovers_retention_curve_shared_by_all_cohorts(spark, companies):
    retention_curve = [8, 4, 0, 2, 1, 1]
    order_rows = [
        (1, f"{shift_months(date(2021, 1, 15), cohort + age)}", 100 * cohort + buyer)
        for cohort in range(6)
        for age in range(6 - cohort)
        for buyer in range(retention_curve[age])
    ]
    edge_cases = [
        (1, None, 1),
        (1, "2021-01-01", None),
        (9, "2021-01-01", 1),
        (1, "2999-01-01", 1),
        (2, "2021-06-30", 1),
    ]
    orders_df = source_table(
        spark,
        "company_orders",
        "company_id date_completed_localtime userid",
        order_rows * 2 + edge_cases,
    )
    result = forecast.forecast_retention(
        marts.order_mart(companies, orders_df), date(2021, 7, 9), 3
    ).collect()

    assert len(result) == 7 * 3
    assert {row.forecast_month for row in result} == {
        date(2021, month, 1) for month in (7, 8, 9)
    }
    for row in result:
        expected = (
            retention_curve[min(row.retention_month, 5)]
            if row.business_type == 1
            else 0
        )
        assert row.forecast_users == pytest.approx(expected)


def test_forecast_outperforms_naive_baseline_on_holdout_months(spark, sample):
    backtest_rows = queries.retention_forecast_backtest(spark, sample).collect()
    actual_users = sum(row.actual_users for row in backtest_rows)
    assert sum(row.forecast_users for row in backtest_rows) == pytest.approx(
        actual_users, rel=0.15
    )
    weighted_error = sum(
        (row.forecast_error or 0) * row.actual_users for row in backtest_rows
    )
    assert (
        weighted_error
        < sum((row.naive_error or 0) * row.actual_users for row in backtest_rows) / 2
    )


def test_backtest_does_not_leak_holdout_data(spark, tiny):
    mart_df = marts.order_mart(*read_tables(spark, tiny, "companies", "company_orders"))
    results = forecast.backtest(
        mart_df, date(2021, 10, 1)
    ), forecast.forecast_retention(mart_df, date(2020, 10, 1))
    assert_same_rows(
        *[rows(df.groupBy("business_type").sum("forecast_users")) for df in results]
    )
