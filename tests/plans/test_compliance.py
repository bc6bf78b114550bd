from datetime import date

import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id, struct

from tallyworks.plans.compliance import (
    attachment,
    changes,
    documents,
    ladders,
    matrix,
    queries,
)
from tallyworks.plans.compliance.policy import (
    STANDARD_POLICY,
    DocumentRule,
    StatusScheme,
    Policy,
)
from tallyworks.session import session_settings
from tests.support import (
    Stopped,
    row_multiset,
    column,
    data_files,
    rows,
    source_table,
    table,
)

MAY, AS_OF = date(2021, 5, 15), date(2021, 6, 15)
OPEN_END_DATE = date(2099, 1, 1)
SOON = "Compliant < 6 Months"
JUST_OVERDUE = "Overdue < 60 Days"
DISCHARGED = "N/A Discharged"


@pytest.mark.parametrize("kind", ["protect", "prevoc"])
def test_graded_status(spark, kind):
    cases = [
        ("2021-12-01", "x", False, "Compliant"),
        ("2021-11-30", "x", False, SOON),
        ("2021-06-16", None, False, "Incomplete"),
        ("2021-06-15", None, False, SOON),
        ("2021-06-01", "x", False, SOON),
        ("2021-05-31", "x", False, JUST_OVERDUE),
        ("2021-04-17", "x", False, JUST_OVERDUE),
        ("2021-04-16", "x", False, "Overdue"),
        ("2021-12-01", "x", True, "Compliant" if kind == "protect" else DISCHARGED),
        ("2021-05-31", "x", True, DISCHARGED),
        (None, None, True, "Missing" if kind == "protect" else DISCHARGED),
    ]
    plans_df = table(
        spark,
        "expiry date, approved_by string, discharged boolean, expected string",
        cases,
    )
    document = expr(
        "struct(expiry, approved_by, expiry AS plan_date, true AS needs_approval)"
    )
    for program, expected in [
        ("PREVOC ", column(plans_df, "expected")),
        ("Day", ["N/A"] * len(cases)),
    ]:
        enrolled_df = plans_df.withColumn("program", lit(program))
        status_df = ladders.graded_status(
            enrolled_df, document, STANDARD_POLICY.rule(kind), col("discharged"), AS_OF
        )
        assert column(status_df, "status") == expected


def test_document_is_invalid_on_its_expiry_date(spark):
    cases = [
        ("2021-06-16", True),
        ("2021-06-15", False),
        ("2021-06-15", True),
        (None, True),
    ]
    document = struct("expiry", col("expiry").alias("plan_date"))
    status_df = ladders.expiry_status(
        table(spark, "expiry date, gone boolean", cases), document, col("gone"), AS_OF
    )
    assert column(status_df, "status") == [
        "Compliant",
        "Overdue",
        DISCHARGED,
        "Missing",
    ]
    assert column(ladders.presence_status(status_df, document), "status") == [
        "Compliant"
    ] * 3 + ["Missing"]


def test_review_cycle_status(spark):
    cases = {
        (None, None, False): ("Missing", 0, 1),
        ("2020-09-10", "2020-09-10", False): ("Semi-Annual Due", 3, 0),
        ("2020-09-10", "2020-03-10", False): ("Semi-Annual Due", 3, 1),
        ("2020-09-10", "2021-03-10", False): ("Compliant", 3, 0),
        ("2021-05-20", "2021-05-20", False): ("Compliant", 11, 0),
        ("2020-05-31", "2020-11-30", False): ("Overdue", 0, 0),
        ("2021-07-01", "2021-07-01", False): ("Overdue", 13, 0),
        ("2021-05-20", None, True): (DISCHARGED, 99, 1),
        (None, None, True): (DISCHARGED, 0, 1),
    }
    reviews_df = table(spark, "annual date, semi date, gone boolean", cases)
    status_df = ladders.review_cycle_status(
        reviews_df, col("annual"), col("semi"), col("gone"), AS_OF
    )
    assert rows(status_df, "status", "months_to_next", "semi_outstanding") == list(
        cases.values()
    )


def make_roster(spark, *programs):
    records = [("p", program, OPEN_END_DATE) for program in programs]
    return source_table(
        spark, "roster", "client_people_id program program_end", records
    )


def make_event_log(spark, *events):
    columns = "people_id event_log_id event_definition_id actual_date expiration_date program_name"
    records = [("p", f"e{index}", *event) for index, event in enumerate(events)]
    return source_table(spark, "event_log", columns, records)


def test_status_is_missing_when_latest_plan_belongs_to_another_program(spark):
    older = ("home-1", "2021-01-01", None, "Home-Staffed")
    newer = ("home-2", "2021-02-01", None, "HOME-VISITED")
    events_df = make_event_log(spark, older, newer)
    people_df = source_table(spark, "people", "people_id", [])
    roster_df = make_roster(spark, "Home-Staffed", "Home-Visited", "Home-Repair")
    status_df = matrix.status_by_kind(
        roster_df, events_df, people_df, AS_OF, STANDARD_POLICY.only("home")
    )
    assert sorted(rows(status_df, "program", "status")) == [
        ("Home-Staffed", "Missing"),
        ("Home-Visited", "Incomplete"),
    ]


def test_ties_fan_out_matrix_rows_only_when_output_values_differ(spark):
    rules = DocumentRule("permit", StatusScheme.EXPIRY, ("a", "b")), DocumentRule(
        "photo_semi", StatusScheme.PRESENCE, ("c",)
    )
    events_df = make_event_log(
        spark,
        ("a", "2021-01-01 09:00", "2021-03-01", None),
        ("a", "2021-01-01 09:00", None, None),
        ("a", "2021-01-01 08:00", "2030-01-01", None),
        ("b", None, None, None),
        ("b", None, "2099-01-01", None),
        ("c", "2020-01-01", "2020-02-01", None),
        ("c", "2020-01-01", "2020-03-01", None),
    )
    people_df = source_table(spark, "people", "people_id", [])
    roster_df = make_roster(spark, "Club", "Club")
    matrix_df = matrix.compliance_matrix(
        roster_df, events_df, people_df, AS_OF, Policy(("Club",), rules)
    )
    assert sorted(rows(matrix_df, "permit_status", "photo_semi_status")) == [
        (status, "Compliant") for status in ("Compliant", "Missing", "Overdue")
    ]
    no_ties_df = matrix.compliance_matrix(
        roster_df,
        events_df,
        people_df,
        AS_OF,
        Policy(("Club",), rules, keep_ties=False),
    )
    assert sorted(column(no_ties_df, "permit_status")) == ["Compliant", "Missing"]


def test_policy_rejects_rules_with_overlapping_event_types():
    with pytest.raises(ValueError):
        Policy(
            ("Club",),
            (
                DocumentRule("x", StatusScheme.EXPIRY, ("a",)),
                DocumentRule("y", StatusScheme.GRADED, ("a",)),
            ),
        )


def test_sample_data_covers_every_matrix_status(spark, sample):
    matrix_df = queries.compliance_matrix(spark, sample)
    statuses = rows(
        matrix_df,
        "care_status",
        "protect_status",
        "money_status",
        "life_status",
        "notice_status",
    )
    assert len(matrix_df.columns) == 77
    assert [len(set(values)) for values in zip(*statuses)] == [4, 8, 8, 5, 2]


def make_run(spark, **statuses):
    schema = "program string, status string, kind string, client_people_id string, program_start date, program_end date"
    run_df = table(
        spark,
        schema,
        [
            (program, status, "day", None, None, OPEN_END_DATE)
            for program, status in statuses.items()
        ],
    )
    return run_df.withColumns(
        {"plan_date": lit(OPEN_END_DATE), "expiry": lit(OPEN_END_DATE)}
    )


def test_merge_records_each_change_exactly_once(spark, tmp_path, monkeypatch):
    store = changes.StatusStore(spark, str(tmp_path))
    may_df = make_run(spark, same="Missing", moved="Missing", left=SOON)
    june_df = make_run(spark, same="Missing", moved=SOON, new=SOON)
    assert column(store.merge(may_df, MAY), "change") == ["insert"] * 3

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(changes, "status_changes", Stopped.now)
        store.merge(june_df, AS_OF)
    assert row_multiset(store.read(), "program", "status") == row_multiset(
        may_df, "program", "status"
    )

    files_after_failure = data_files(tmp_path)
    for _ in range(2):
        assert sorted(
            rows(
                store.merge(june_df, AS_OF),
                "program",
                "old_status",
                "new_status",
                "change",
            )
        ) == [
            ("left", SOON, None, "delete"),
            ("moved", "Missing", SOON, "update"),
            ("new", None, SOON, "insert"),
        ]
        assert row_multiset(store.read(), "program", "status") == row_multiset(
            june_df, "program", "status"
        )
    assert store.changes().count() == 6 and files_after_failure < data_files(tmp_path)
    with pytest.raises(ValueError, match="merged already"):
        store.merge(may_df, MAY)


@pytest.mark.parametrize(
    "step",
    ["changes.write_folder", "changes.status_changes", "changes.files.set_marker"],
)
def test_interrupted_merge_rerun_preserves_committed_run(
    spark, tmp_path, monkeypatch, step
):
    store = changes.StatusStore(spark, str(tmp_path))
    june_df = make_run(spark, moved="Compliant")
    store.merge(make_run(spark, moved="Missing"), MAY)
    store.merge(june_df, AS_OF)
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(f"tallyworks.plans.compliance.{step}", Stopped.now)
        store.merge(june_df, AS_OF)
    assert column(store.read(), "status") == ["Compliant"]

    store.merge(june_df, date(2021, 7, 15))
    assert sorted(rows(store.changes(), "run_date", "new_status")) == [
        (MAY, "Missing"),
        (AS_OF, "Compliant"),
    ]


def build_matrix_with_ties(spark, tie_counts: dict[str, tuple[int, ...]]):
    """Build a matrix from each client's count of tied documents (same date, different expiry) for four kinds."""
    rules = [
        DocumentRule(f"k{n}", StatusScheme.EXPIRY, (f"type-{n}",)) for n in range(4)
    ]
    roster_rows = [(client_id, "Club", OPEN_END_DATE) for client_id in tie_counts]
    roster_df = source_table(
        spark, "roster", "client_people_id program program_end", roster_rows
    )
    event_rows = [
        (client_id, f"type-{n}", "2021-01-01", f"{2022 + tie_index}-01-01")
        for client_id, counts in tie_counts.items()
        for n, count in enumerate(counts)
        for tie_index in range(count)
    ]
    events_df = source_table(
        spark,
        "event_log",
        "people_id event_definition_id actual_date expiration_date",
        event_rows,
    )
    people_df = source_table(spark, "people", "people_id", [])
    return matrix.compliance_matrix(
        roster_df, events_df, people_df, AS_OF, Policy(("Club",), tuple(rules))
    )


def test_skewed_client_fan_out_is_distributed_across_partitions(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        partition_sizes = row_multiset(
            build_matrix_with_ties(spark, {"crowded": (20, 20, 20, 20)}).select(
                spark_partition_id()
            )
        )
    assert (
        partition_sizes.total() == 160_000 and max(partition_sizes.values()) <= 40_000
    )


def test_skew_handling_does_not_change_matrix_rows(spark, monkeypatch):
    tie_counts = {
        "wide": (70, 0, 2, 1),
        "ordinary": (1, 2, 0, 1),
        "blank": (0, 0, 0, 0),
    }
    baseline = row_multiset(build_matrix_with_ties(spark, tie_counts))
    monkeypatch.setattr(attachment, "MOST_ROWS_IN_PLACE", 10)
    monkeypatch.setattr(attachment, "TILE_ROWS", 2)
    assert (
        baseline.total() == 143
        and row_multiset(build_matrix_with_ties(spark, tie_counts)) == baseline
    )


def test_authors_and_approvers_are_resolved_via_staff_lookup(spark):
    columns = "people_id event_definition_id actual_date staff_id approved_by"
    events_df = source_table(
        spark, "event_log", columns, [("client", "care-1", "2021-01-01", "s1", "s2")]
    )
    people_df = source_table(
        spark,
        "people",
        "people_id last_name first_name",
        [("p1", "Ash", "Jo"), ("s2", "No", "No")],
    )
    staff_df = table(
        spark, "people_id string, staff_id string", [("p1", "s1"), ("p1", "s1")]
    )
    roster_df = source_table(
        spark,
        "roster",
        "client_people_id program program_end",
        [("client", "Day", OPEN_END_DATE)],
    )

    expected = [("Ash, Jo", "NO DATA")]
    assert (
        rows(
            documents.document_register(events_df, people_df, staff=staff_df),
            "staff",
            "approved_by",
        )
        == expected
    )
    matrix_df = matrix.compliance_matrix(
        roster_df, events_df, people_df, AS_OF, staff=staff_df
    )
    assert rows(matrix_df, "care_staff", "care_approved_by") == expected
