from datetime import date

import pytest

from tallyworks.operators import measures, periods
from tests.support import column, rows, table

AS_OF = date(2021, 6, 15)


@pytest.fixture
def moments(spark):
    timestamps = [
        "2020-05-31 23:59:59",
        "2020-06-01",
        "2020-06-15",
        "2021-06-15",
        "2021-06-15 00:00:01",
        None,
    ]
    return table(spark, "id int, at timestamp_ntz", enumerate(timestamps))


def test_trailing_year_includes_both_midnight_boundaries(moments):
    assert column(periods.within_trailing(moments, "at", AS_OF), "id") == [2, 3]


def test_stale_before_returns_rows_strictly_older_than_a_year(moments):
    assert column(periods.stale_before(moments, "at", AS_OF), "id") == [0, 1]


def test_active_since_truncates_cutoff_to_month_start(moments):
    assert column(periods.active_since(moments, "at", AS_OF), "id") == [1, 2, 3, 4]


def test_explicit_expiry_overrides_default(spark):
    records = [("2020-02-29", None), ("2020-02-29", "2020-01-01 23:00"), (None, None)]
    result = periods.with_expiry(
        table(spark, "made date, ends timestamp_ntz", records), "made", "ends"
    )
    assert column(result, "expiry") == [date(2021, 2, 28), date(2020, 1, 1), None]


def test_signed_amount_treats_null_debit_or_credit_as_zero(spark):
    lines = table(
        spark,
        "debit decimal(19,4), credit decimal(19,4)",
        [(None, 5), (7, None), (None, None), (7, 5)],
    )
    result = measures.with_signed_amount(lines, "debit", "credit")
    assert column(result, "amount") == [-5, 7, 0, 2]
    assert dict(result.dtypes)["amount"] == "decimal(20,4)"


def test_weighted_average_denominator_includes_weights_of_null_values(spark):
    records = [
        ("a", 100, 0.05),
        ("a", 300, 0.07),
        ("a", 100, None),
        ("b", 5, 0.1),
        ("b", -5, 0.2),
        ("c", 5, None),
    ]
    loans = table(spark, "key string, amount decimal(19,4), rate decimal(9,6)", records)
    result = sorted(rows(measures.weighted_average(loans, ["key"], "rate", "amount")))
    assert result == [("a", 500, pytest.approx(0.052)), ("b", 0, None), ("c", 5, None)]


def test_percent_of_first_follows_the_order_column(spark):
    series = table(
        spark,
        "key string, period int, n long",
        [(None, 2, 23), (None, 1, 40), ("z", 1, 0), ("z", 2, 9)],
    )
    result = measures.percent_of_first(series, ["key"], "period", "n")
    assert set(rows(result, "n", "percent")) == {
        (40, 100),
        (23, 58),
        (0, None),
        (9, None),
    }
