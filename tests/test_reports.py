"""Test each report against its reference SQL and check its physical plan."""

import re

import pytest

from tallyworks.cli import discover_reports
from tallyworks.session import session_settings
from tests.support import assert_matches_sql, executed_plan, capture_plans, sql_file

REPORTS = discover_reports()
REPORTS_WITH_SQL = [
    name for name, report in REPORTS.items() if sql_file(report).exists()
]


def check_report(spark, name, folder):
    result = REPORTS[name](spark, folder)
    assert_matches_sql(
        result, sql_file(REPORTS[name]).read_text(encoding="utf-8"), folder
    )
    return result


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_matches_sql_without_python_udfs_or_nested_loop_joins(spark, sample, name):
    plan = executed_plan(check_report(spark, name, sample))
    assert not re.search(
        "CartesianProduct|NestedLoop|EvalPython|InPandas|InArrow", plan
    )


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_matches_sql_on_dirty_data_in_another_time_zone(spark, rough, many_tasks, name):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        check_report(spark, name, rough)


@pytest.mark.parametrize("name", REPORTS_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty, name):
    check_report(spark, name, empty)


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("cohort_retention", "EqualTo(business_type,1)", "totalspend"),
        ("protection_plan_status", "In(event_definition_id", "other_descriptions"),
        ("level_of_care_status", "In(event_definition_id", "other_descriptions"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, tiny, name, pushed, unread
):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = executed_plan(REPORTS[name](spark, tiny))
    assert pushed in plan
    assert unread not in plan


def find_table_scans(table: str, plans: list[str]) -> list[str]:
    return [
        line
        for plan in plans
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    ]


@pytest.mark.parametrize(
    ("name", "table", "most"),
    [
        ("census_histograms", "census", 1),
        ("census_profile", "census", 4),
        ("contact_channel_list", "contacts", 1),
    ],
)
def test_avoids_redundant_table_scans(spark, tiny, name, table, most):
    assert (
        0
        < len(
            find_table_scans(
                table,
                capture_plans(spark, lambda: REPORTS[name](spark, tiny).collect()),
            )
        )
        <= most
    )


def test_stack_sheet_areas_shuffles_cells_once(spark, tiny, many_tasks):
    plans = capture_plans(
        spark, lambda: REPORTS["stack_sheet_areas"](spark, tiny).collect(), "formatted"
    )
    # AQE lists each exchange twice: once in the initial plan and once in the final plan.
    assert (
        len(
            [
                exchange
                for plan in plans
                for exchange in re.findall(r"\) Exchange\nInput .*cells#", plan)
            ]
        )
        == 2
    )
