import json
from dataclasses import asdict
from datetime import date

import pytest

from tallyworks import cli
from tallyworks.plans.commerce.queries import cohort_retention
from tallyworks.plans.compliance.changes import StatusStore
from tallyworks.plans.compliance.policy import STANDARD_POLICY
from tallyworks.plans.compliance.queries import money_management_status
from tallyworks.sources.tables import read_table
from tests.support import row_multiset, column, scratch_files


def test_help_lists_every_report(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text
        for name in [*cli.discover_reports(), "refresh_commerce", "follow"]
    )


def test_report_accepts_parameters_and_writes_output(spark, tiny, tmp_path):
    cli.main(
        ["cohort_retention", tiny, "--vertical", "2", "--output", f"{tmp_path}/result"]
    )
    assert row_multiset(spark.read.parquet(f"{tmp_path}/result")) == row_multiset(
        cohort_retention(spark, tiny, 2)
    )


def test_loads_policy_from_file(spark, tiny, tmp_path):
    (tmp_path / "policy.json").write_text(
        json.dumps(asdict(STANDARD_POLICY), default=lambda member: member.value)
    )
    cli.main(
        [
            "money_management_status",
            tiny,
            "--policy",
            f"{tmp_path}/policy.json",
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert row_multiset(spark.read.parquet(f"{tmp_path}/result")) == row_multiset(
        money_management_status(spark, tiny)
    )


def test_existing_output_folder_is_not_overwritten(spark, tiny, tmp_path):
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        cli.main(["duplicate_account_ids", tiny, "--output", str(tmp_path)])


def test_publish_compliance_writes_matrix_and_status_changes(
    spark, tiny, tmp_path, capsys
):
    files_before = scratch_files(spark)
    cli.main(
        ["publish_compliance", tiny, "2021-05-01", "published_matrix", str(tmp_path)]
    )
    assert scratch_files(spark) == files_before
    assert "insert" in capsys.readouterr().out
    assert len(spark.table("published_matrix").columns) == 77
    assert set(column(StatusStore(spark, str(tmp_path)).changes(), "run_date")) == {
        date(2021, 5, 1)
    }


@pytest.mark.parametrize(
    "command", ["merge_orders", "merge_contacts", "deliver_ledger"]
)
def test_incremental_load_commands_write_output(spark, tiny, tmp_path, command):
    cli.main([command, tiny, f"{tmp_path}/store", "--output", f"{tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").count() > 0


def test_follow_runs_streaming_job(spark, tiny, tmp_path, capsys):
    read_table(spark, tiny, "census").write.parquet(f"{tmp_path}/census.parquet")
    cli.main(["follow", "bayes_model", str(tmp_path), f"{tmp_path}/store"])
    assert "education" in capsys.readouterr().out


def test_exports_census_files(spark, tmp_path, capsys):
    (tmp_path / "names.txt").write_text("age: continuous.\nnative_country: any.\n")
    (tmp_path / "data.csv").write_text("39,North-Isle\n")
    cli.main(
        [
            "export_census",
            *[str(tmp_path / name) for name in ("names.txt", "data.csv", "export")],
        ]
    )
    assert "North Isle" in capsys.readouterr().out
