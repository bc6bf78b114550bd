import random
from datetime import date, timedelta

from tallyworks.operators.intervals import subtract_spans
from tests.support import rows, table

SCHEMA = "key int, start date, stop date"
DAY = timedelta(1)


def expand_to_days(spans):
    non_null_spans = [span for span in spans if None not in span]
    return [
        (key, start + offset * DAY)
        for key, start, stop in non_null_spans
        for offset in range((stop - start).days)
    ]


def test_subtract_spans_returns_maximal_uncovered_intervals(spark):
    rng = random.Random(5)

    def generate_spans(count, length_limit):
        starts = [date(2020, 2, 1) + rng.randrange(60) * DAY for _ in range(count)]
        spans = [
            (rng.randrange(80), start, start + rng.randrange(-2, length_limit) * DAY)
            for start in starts
        ]
        return [
            *spans,
            *spans[:20],
            (1, None, date(2021, 1, 1)),
            (2, date(2019, 1, 1), None),
        ]

    required = generate_spans(240, 30)
    covered = generate_spans(300, 12)
    gaps = rows(
        subtract_spans(
            table(spark, SCHEMA, required), table(spark, SCHEMA, covered), ["key"]
        )
    )

    uncovered_days = set(expand_to_days(required)) - set(expand_to_days(covered))
    assert sorted(expand_to_days(gaps)) == sorted(uncovered_days)
    assert not any(
        {(key, start - DAY), (key, stop)} & uncovered_days for key, start, stop in gaps
    )
