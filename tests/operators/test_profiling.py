import bisect
import random
from collections import Counter

import numpy
import pandas
import pytest

from tallyworks.operators import profiling
from tests.support import column, capture_plans, rows, table

SCHEMA = "whole int, real double, word string, nothing int"
NUMERIC = ["whole", "real", "nothing"]


@pytest.fixture(scope="module")
def records():
    rng = random.Random(6)
    integers = [None, *range(-7, 60)]
    words = [None, "", " ", "a", "A", "?"]
    return [
        (rng.choice(integers), rng.gauss(0, 9), rng.choice(words), None)
        for _ in range(2001)
    ]


@pytest.fixture
def frames(spark, records):
    df = table(spark, SCHEMA, records).repartition(4)
    return df, pandas.DataFrame(records, columns=df.columns)


def numbers(spark, *values):
    return table(spark, "x double", [(value,) for value in values])


def test_shape_and_value_counts_match_pandas(frames):
    df, pdf = frames
    assert rows(profiling.table_shape(df)) == [pdf.shape]
    assert (
        dict(rows(profiling.value_counts(df, ["word"]), "value", "n"))
        == pdf["word"].value_counts().to_dict()
    )


def test_means_and_quantiles_match_pandas(frames):
    df, pdf = frames
    numeric_pdf = pdf[["whole", "real"]]
    assert dict(rows(profiling.column_means(df, NUMERIC))) == pytest.approx(
        {**numeric_pdf.mean(), "nothing": None}
    )
    quantiles = dict(rows(profiling.column_quantiles(df, NUMERIC, 0.3333)))
    assert quantiles == pytest.approx({**numeric_pdf.quantile(0.3333), "nothing": None})


def test_all_tied_modes_are_listed(spark):
    df = table(spark, "x int", [(1,), (1,), (4,), (4,), (None,), (None,), (None,)])
    assert sorted(rows(profiling.column_modes(df, ["x"]))) == [
        ("x", "1", 2),
        ("x", "4", 2),
    ]
    assert rows(profiling.column_quantiles(df, ["x"])) == [("x", 2.5)]
    assert rows(profiling.column_profile(df)) == [("x", 7, 3, 2, 2, 2)]


@pytest.mark.parametrize("name", ["whole", "real"])
def test_histogram_matches_numpy(frames, name):
    df, pdf = frames
    counts, edges = numpy.histogram(pdf[name].dropna(), 11)
    bins = profiling.histogram(df, name, 11).orderBy("bin")
    assert column(bins, "n") == list(counts)
    assert column(bins, "upper_edge") == pytest.approx(edges[1:])


def test_histograms_of_many_columns_share_one_query_and_one_scan(spark, tmp_path):
    bins = {f"c{i}": 3 + i for i in range(12)}
    exprs = [
        f"hash(id, '{name}') % {count * 7} AS {name}" for name, count in bins.items()
    ]
    spark.range(500).selectExpr(*exprs, "int(NULL) AS blank").write.parquet(
        f"{tmp_path}/wide"
    )
    df = spark.read.parquet(f"{tmp_path}/wide")
    result = []

    def collect_histograms():
        result.extend(
            rows(
                profiling.histograms(
                    profiling.numeric_value_counts(df, df.columns), {**bins, "blank": 2}
                )
            )
        )

    (plan,) = capture_plans(spark, collect_histograms)
    assert plan.count("FileScan") == 1 and "Subquery" not in plan
    pdf = df.toPandas()
    assert [(name, n) for name, *_, n in sorted(result)] == [
        (name, n)
        for name in sorted(bins)
        for n in numpy.histogram(pdf[name], bins[name])[0]
    ]


def test_histogram_edge_cases(spark):
    assert column(
        profiling.histogram(numbers(spark, 0, 1, 2, 10, None), "x", 5), "n"
    ) == [2, 1, 0, 0, 1]
    assert rows(profiling.histogram(numbers(spark, 3, 3), "x", 2)) == [
        (1, 2.5, 3.0, 0),
        (2, 3.0, 3.5, 2),
    ]
    assert rows(profiling.histogram(numbers(spark, None), "x")) == []


def test_histogram_tolerance_assigns_value_just_below_edge_to_upper_bin(spark):
    df = numbers(spark, 0, 0.5 - 1e-14, 1)
    assert column(profiling.histogram(df, "x", 2), "n") == [2, 1]
    assert column(profiling.histogram(df, "x", 2, tolerance=1e-12), "n") == [1, 2]


def test_approximate_percentiles_are_within_rank_error(spark):
    df = spark.range(0, 150_000, numPartitions=8).selectExpr(
        "hash(id) % 40000 AS x", "int(NULL) AS nothing"
    )
    sorted_values = sorted(column(df, "x"))
    result = rows(
        profiling.approx_percentiles(
            df, ["x", "nothing"], [1, 50, 99], rank_error=0.001
        )
    )
    assert [row for row in result if row[0] == "nothing"] == [
        ("nothing", pct, 0, None) for pct in (1, 50, 99)
    ]
    for _, pct, n, approx in (row for row in result if row[0] == "x"):
        min_rank = bisect.bisect_left(sorted_values, approx) + 1
        max_rank = bisect.bisect_right(sorted_values, approx)
        assert n == len(sorted_values) and min_rank <= max_rank
        assert min_rank - 0.001 * n - 1 <= n * pct / 100 <= max_rank + 0.001 * n + 1


def test_frequent_values_are_found_among_rare_values_and_nulls(spark):
    mostly_null = "CASE WHEN id % 10 > 0 THEN NULL WHEN id % 1990 = 0 THEN -1 WHEN id < 900 THEN -2 ELSE id END AS x"
    df = spark.range(0, 150_000, numPartitions=7).selectExpr(
        mostly_null, "id AS unique"
    )
    counts = Counter(value for value in column(df, "x") if value is not None)
    result = profiling.frequent_values(df, ["x", "unique"])
    assert sorted(rows(result)) == [("x", -2, counts[-2]), ("x", -1, counts[-1])]
