import bisect

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, when

from tallyworks.plans.census import classifier, queries, study
from tallyworks.sources.tables import read_table
from tallyworks.sources.versions import Versions
from tests.support import column, connect_duckdb, rows, source_table


def test_clean_export_only_replaces_hyphens_in_country(spark, tmp_path):
    (tmp_path / "names.txt").write_text(
        "age: continuous.\nwork-class: a, b.\nnative-country: x, y.\n"
    )
    (tmp_path / "data.csv").write_text(
        "39, Own-account, Great-North-Isle\n,?,\n39, Own-account, Great-North-Isle\n"
    )
    result = study.clean_export(
        spark, *[str(tmp_path / name) for name in ("names.txt", "data.csv", "export")]
    )
    assert (
        result.schema.simpleString()
        == "struct<row_index:bigint,age:int,work_class:string,native_country:string>"
    )
    cleaned_row = (39, " Own-account", " Great North Isle")
    assert sorted(rows(result)) == [
        (0, *cleaned_row),
        (1, None, "?", None),
        (2, *cleaned_row),
    ]


def test_approximate_percentiles_are_within_rank_error(spark, rough):
    conn = connect_duckdb(rough)
    result = rows(queries.approx_census_quantiles(spark, rough))
    assert len(result) == 6 * 7
    for name, pct, n, approx in result:
        count_exprs = f"count({name}), count(*) FILTER ({name} < {approx}) + 1, count(*) FILTER ({name} <= {approx})"
        ((total, min_rank, max_rank),) = conn.sql(
            f"SELECT {count_exprs} FROM census"
        ).fetchall()
        assert n == total and min_rank <= max_rank
        assert min_rank - 0.001 * n - 1 <= n * pct / 100 <= max_rank + 0.001 * n + 1


@pytest.fixture(scope="module")
def trained(spark, sample, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("income"))
    scores = queries.income_classifier(spark, sample, output_dir).collect()
    return Versions(spark, output_dir).current(), scores


def test_holdout_metrics_are_correct_and_meet_thresholds(spark, sample, trained):
    version_dir, scores = trained
    incomes = dict(rows(read_table(spark, sample, "census"), "record_id", "income"))
    assert len(scores) == len(incomes) and all(
        0 <= row.probability <= 1 for row in scores
    )

    holdout = [row for row in scores if row.split == "holdout"]
    assert {row.record_id for row in holdout} == {
        key for key, income in incomes.items() if income and key % 5 == 0
    }
    positives = [row.probability for row in holdout if incomes[row.record_id] == "High"]
    negatives = sorted(
        row.probability for row in holdout if incomes[row.record_id] != "High"
    )
    u_statistic = (
        sum(
            bisect.bisect_left(negatives, p) + bisect.bisect_right(negatives, p)
            for p in positives
        )
        / 2
    )

    metrics = spark.read.parquet(f"{version_dir}/quality").first()
    assert metrics.records == len(holdout)
    assert (
        metrics.auc == pytest.approx(u_statistic / len(positives) / len(negatives))
        and metrics.auc > 0.85
    )
    assert metrics.mean_probability == pytest.approx(
        len(positives) / len(holdout), abs=0.02
    )


def test_missing_and_unseen_values_are_scored(spark, trained):
    edge_cases = [
        (1, None, None),
        (2, -(2**31), "Never-seen"),
        (3, 30, "Trade-cert"),
        (4, 30, " trade cert"),
    ]
    df = source_table(spark, "census", "record_id age education", edge_cases)
    probabilities = column(
        classifier.score(df, PipelineModel.load(f"{trained[0]}/model")), "probability"
    )
    assert (
        all(0 < p < 1 for p in probabilities) and probabilities[2] == probabilities[3]
    )


def test_holdout_labels_do_not_leak_into_training(spark, sample, trained):
    df = read_table(spark, sample, "census")
    relabelled_df = df.withColumn(
        "income", when(col("record_id") % 5 == 0, "High").otherwise(col("income"))
    )
    probabilities = dict(
        rows(
            classifier.score(df, classifier.train(relabelled_df)),
            "record_id",
            "probability",
        )
    )
    assert probabilities == pytest.approx(
        {row.record_id: row.probability for row in trained[1]}
    )
