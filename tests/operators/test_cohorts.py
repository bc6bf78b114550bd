from datetime import date

import pytest

from tallyworks.operators import cohorts
from tests.support import row_multiset, rows, table

JANUARY = date(2021, 1, 1)
FEBRUARY = date(2021, 2, 1)


@pytest.fixture
def visits(spark):
    records = [
        (1, "2021-01-05", "a"),
        (1, "2021-01-05", "a"),
        (1, "2021-02-01", "b"),
        (2, "2021-01-31 23:59:59", "a"),
        (2, "2021-04-02", "a"),
        (3, "2021-01-10", "a"),
        (4, "2021-02-14", None),
        (None, "2020-01-01", "a"),
        (4, None, "a"),
    ]
    return table(spark, "user int, at timestamp_ntz, shop string", records)


def test_retention_omits_months_without_activity(visits):
    expected = [
        (JANUARY, 0, 3, 100),
        (JANUARY, 1, 1, 33),
        (JANUARY, 3, 1, 33),
        (FEBRUARY, 0, 1, 100),
    ]
    assert sorted(rows(cohorts.cohort_retention(visits, "user", "at"))) == expected


def test_cohorts_are_computed_per_segment(visits):
    assert set(rows(cohorts.cohort_retention(visits, "user", "at", ["shop"]))) == {
        ("a", JANUARY, 0, 3, 100),
        ("a", JANUARY, 3, 1, 33),
        ("b", FEBRUARY, 0, 1, 100),
        (None, FEBRUARY, 0, 1, 100),
    }


def test_assign_cohort_preserves_duplicate_rows(visits):
    assert row_multiset(
        cohorts.assign_cohort(visits, "user", "at"),
        "user",
        "cohort_month",
        "retention_month",
    ) == {
        (1, JANUARY, 0): 2,
        (1, JANUARY, 1): 1,
        (2, JANUARY, 0): 1,
        (2, JANUARY, 3): 1,
        (3, JANUARY, 0): 1,
        (4, FEBRUARY, 0): 1,
    }
