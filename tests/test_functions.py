import random
import re
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import col

from tallyworks.functions import amounts, dates, text
from tests.support import rows, table


def evaluate(spark, expression, schema, records):
    return [
        value for (value,) in rows(table(spark, schema, records).select(expression))
    ]


def test_rounded_percent_rounds_half_away_from_zero(spark):
    cases = [
        (1, 8),
        (23, 40),
        (-23, 40),
        (23, -40),
        (-23, -40),
        (0, 5),
        (5, 0),
        (None, 5),
        (5, None),
    ]
    result = evaluate(
        spark, amounts.rounded_percent(col("a"), col("b")), "a long, b long", cases
    )
    assert result == [13, 58, -58, -58, 58, 0, None, None, None]


def test_rounded_percent_is_exact_for_large_amounts_near_rounding_boundary(spark):
    rng = random.Random(1)
    cases = []
    for _ in range(300):
        unit = rng.randrange(1, 10**22)
        amount = unit * (2 * rng.randrange(300) + 1) + rng.choice([-1, 0, 1])
        cases.append((Decimal(amount).scaleb(-4), Decimal(unit * 200).scaleb(-4)))
    percent = amounts.rounded_percent(col("a"), col("b"))
    expected = [
        int(100 * Fraction(amount) / Fraction(total) + Fraction(1, 2))
        for amount, total in cases
    ]
    assert (
        evaluate(spark, percent, "a decimal(29,4), b decimal(29,4)", cases) == expected
    )


def test_month_diff_counts_month_boundaries(spark):
    cases = [
        ("2021-01-31", "2021-02-01"),
        ("2021-01-01", "2021-01-31"),
        ("2021-01-01", "2019-12-31"),
        (None, None),
    ]
    assert evaluate(spark, dates.month_diff("a", "b"), "a date, b date", cases) == [
        1,
        0,
        -13,
        None,
    ]


def test_month_start_inverts_month_index(spark):
    days = [(date(1, 1, 9),), (date(1969, 12, 31),), (date(9999, 12, 1),)]
    result = evaluate(spark, dates.month_start(dates.month_index("a")), "a date", days)
    assert result == [day.replace(day=1) for (day,) in days]


@pytest.mark.parametrize(
    ("start_month", "expected"),
    [(7, [2020, 2021]), (1, [2020, 2020]), (4, [2021, 2021])],
)
def test_fiscal_year_uses_ending_calendar_year(spark, start_month, expected):
    days = [("2020-06-30",), ("2020-07-01",)]
    assert (
        evaluate(spark, dates.fiscal_year("a", start_month), "a date", days) == expected
    )


def test_shift_months_clamps_to_month_end():
    assert dates.shift_months(date(2020, 2, 29), -12) == date(2019, 2, 28)
    assert dates.shift_months(date(2020, 12, 31), 2) == date(2021, 2, 28)


def test_name_formatting_handles_null_parts(spark):
    people = [("Doe", "Sam", None), ("Doe", None, "J"), (None, None, None)]
    schema = "l string, f string, m string"
    assert evaluate(spark, text.format_full_name("l", "f", "m"), schema, people) == [
        "Doe, Sam",
        "Doe,  J",
        ",",
    ]
    assert evaluate(spark, text.format_last_first("l", "f"), schema, people) == [
        "Doe, Sam",
        "Doe, ",
        None,
    ]


def test_isin_normalized_ignores_only_case_and_trailing_spaces(spark):
    names = [("DAY  ",), (" Day",), ("Day\t",), (None,)]
    assert evaluate(spark, text.isin_normalized("a", ["Day"]), "a string", names) == [
        True,
        False,
        False,
        None,
    ]


def test_strip_measurements_matches_token_based_reference(spark):
    units = ["sf", "m.", "acres"]
    rng = random.Random(2)
    fragments = [*units, "mx", " ", ";", ",", "7", "\n", "\t", "٣", "SF"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(8))) for _ in range(2000)]
    without_units = [
        "".join(token for token in re.split("[ ;]", value) if token not in units)
        for value in texts
    ]
    result = evaluate(
        spark,
        text.strip_measurements("a", units),
        "a string",
        [(value,) for value in texts],
    )
    assert result == [re.sub("[,0-9]", "", value) for value in without_units]
