from datetime import date

import pytest
from pyspark.sql.functions import col, expr, raise_error, when

from tallyworks.session import session_settings
from tallyworks.sources import sinks
from tallyworks.sources.delimited import write_csv
from tallyworks.sources.tables import read_stored_table
from tallyworks.sources.versions import Versions
from tests.support import data_files, rows, measure_row_counts, table

SCHEMA = "part int, note string"
DYNAMIC_OVERWRITE_CONF = {"spark.sql.sources.partitionOverwriteMode": "dynamic"}


@pytest.mark.parametrize(
    "write",
    [
        sinks.write_folder,
        sinks.publish,
        write_csv,
        lambda df, path: sinks.write_segments(df, ["part"], path),
        lambda df, path: sinks.replace_table(df, "misplaced", path),
    ],
)
def test_write_rejects_path_with_unrelated_data(spark, tmp_path, write):
    unrelated_file = tmp_path / "loans.parquet"
    unrelated_file.write_text("kept")
    for path in (tmp_path, unrelated_file):
        with pytest.raises(FileExistsError):
            write(table(spark, SCHEMA, [(1, "new")]), str(path))
    assert unrelated_file.read_text() == "kept"


@pytest.mark.parametrize("write", [sinks.write_folder, write_csv])
def test_unversioned_folder_is_never_overwritten(spark, tmp_path, write):
    write(table(spark, SCHEMA, [(1, "old")]), str(tmp_path))
    files_before = data_files(tmp_path)
    with pytest.raises(FileExistsError, match="in use"):
        write(table(spark, SCHEMA, [(1, "new")]), str(tmp_path))
    assert files_before and data_files(tmp_path) == files_before


def test_publish_supersedes_partial_output_without_deleting_it(spark, tmp_path):
    (tmp_path / "_temporary").mkdir()
    # Simulate a truncated Parquet file.
    (tmp_path / "part-00000.parquet").write_text("PAR1")
    assert rows(sinks.publish(table(spark, SCHEMA, [(1, "new")]), str(tmp_path))) == [
        (1, "new")
    ]
    assert rows(read_stored_table(spark, str(tmp_path), SCHEMA)) == [(1, "new")]
    assert (tmp_path / "part-00000.parquet").read_text() == "PAR1"


def test_full_write_drops_old_partitions_even_in_dynamic_overwrite_mode(
    spark, tmp_path
):
    with session_settings(spark, DYNAMIC_OVERWRITE_CONF):
        sinks.write_segments(
            table(spark, SCHEMA, [(1, "old"), (2, "old")]), ["part"], str(tmp_path)
        )
        stored_df = sinks.write_segments(
            table(spark, SCHEMA, [(None, "new")]), ["part"], str(tmp_path)
        )
    assert rows(stored_df) == [(None, "new")]


def test_partition_overwrite_leaves_other_partitions_untouched(spark, tmp_path):
    sinks.overwrite_partitions(
        table(spark, SCHEMA, [(1, "old"), (None, "old"), (None, "old")]),
        ["part"],
        str(tmp_path),
    )
    (untouched,) = tmp_path.glob("*/part=1")
    files_before = data_files(untouched)
    stored_df = sinks.overwrite_partitions(
        table(spark, SCHEMA, [(None, "new"), (3, "new")]), ["part"], str(tmp_path)
    )
    assert sorted(rows(stored_df), key=str) == [(1, "old"), (3, "new"), (None, "new")]
    assert (
        files_before
        and data_files(untouched) == files_before
        and list(tmp_path.glob("*/part=1")) == [untouched]
    )


def test_report_sections_include_run_metadata_and_are_readable_separately(
    spark, tmp_path
):
    sections = {
        "a": table(spark, "x int", [(1,)]),
        "b": table(spark, "y string", [("two",)]),
    }
    sinks.write_report(sections, str(tmp_path), date(2021, 6, 15), "books")
    current_version = Versions(spark, str(tmp_path)).current()
    assert rows(spark.read.parquet(f"{current_version}/section=b")) == [
        (None, "two", date(2021, 6, 15), "books")
    ]


def test_replace_table_changes_schema(spark, tmp_path):
    sinks.replace_table(spark.range(3), "replaced", str(tmp_path))
    assert rows(
        sinks.replace_table(
            table(spark, SCHEMA, [(1, "new")]), "replaced", str(tmp_path)
        )
    ) == [(1, "new")]


def test_reload_table_preserves_definition_and_survives_input_failure(spark):
    spark.sql(
        "CREATE TABLE reloaded (note string COMMENT 'kept', part bigint) USING parquet PARTITIONED BY (part)"
    )
    spark.sql("INSERT INTO reloaded VALUES ('old', 1)")
    with pytest.raises(Exception, match="unreadable"):
        sinks.reload_table(
            spark.range(3).select(raise_error("unreadable").cast("string"), "id"),
            "reloaded",
        )
    assert rows(spark.table("reloaded")) == [("old", 1)]

    with session_settings(spark, DYNAMIC_OVERWRITE_CONF):
        stored_df = sinks.reload_table(
            table(spark, "a string, b int", [("new", 2)]), "reloaded"
        )
    assert rows(stored_df) == [("new", 2)]
    assert stored_df.dtypes == [("note", "string"), ("part", "bigint")]
    assert stored_df.schema["note"].metadata["comment"] == "kept"


def make_partially_failing_df(spark):
    """Return a DataFrame whose last task fails after earlier tasks have written their rows."""
    note = when(col("id") < 63_999, "new").otherwise(raise_error("halfway"))
    return (
        spark.range(0, 64_000, numPartitions=16)
        .select(expr("int(id % 2)"), note)
        .toDF("part", "note")
    )


@pytest.mark.parametrize(
    "write",
    [
        sinks.publish,
        lambda df, path: sinks.write_segments(df, ["part"], path),
        lambda df, path: sinks.write_report(
            {"only": df}, path, date(2021, 6, 15), "books"
        ),
    ],
)
def test_failed_write_leaves_previous_output_readable(spark, tmp_path, write):
    previous_df = write(table(spark, SCHEMA, [(1, "old")]), str(tmp_path))
    with pytest.raises(Exception, match="halfway"):
        write(make_partially_failing_df(spark), str(tmp_path))
    assert rows(read_stored_table(spark, str(tmp_path), SCHEMA), "part", "note") == [
        (1, "old")
    ]

    write(table(spark, SCHEMA, [(2, "new")]), str(tmp_path))
    assert rows(read_stored_table(spark, str(tmp_path), SCHEMA), "part", "note") == [
        (2, "new")
    ]
    assert rows(previous_df, "part", "note") == [(1, "old")]


def test_failed_overwrite_replaces_no_partitions(spark, tmp_path):
    sinks.overwrite_partitions(
        table(spark, SCHEMA, [(0, "old"), (1, "old")]), ["part"], str(tmp_path)
    )
    with pytest.raises(Exception, match="halfway"):
        sinks.overwrite_partitions(
            make_partially_failing_df(spark), ["part"], str(tmp_path)
        )
    assert sorted(
        rows(read_stored_table(spark, str(tmp_path), SCHEMA), "part", "note")
    ) == [(0, "old"), (1, "old")]


@pytest.mark.parametrize("write", [sinks.replace_table, sinks.reload_table])
def test_table_is_swapped_only_after_successful_write(spark, write):
    name = f"switched_by_{write.__name__}"
    previous_df = sinks.replace_table(table(spark, SCHEMA, [(1, "old")]), name)
    with pytest.raises(Exception, match="halfway"):
        write(make_partially_failing_df(spark), name)
    assert rows(spark.table(name)) == [(1, "old")]

    derived_df = previous_df.withColumn("part", col("part") + 1)
    assert measure_row_counts(spark, lambda: write(derived_df, name)).written == 1
    assert rows(spark.table(name)) == [(2, "old")]
    assert [
        table_info.name for table_info in spark.catalog.listTables(pattern=f"{name}*")
    ] == [name]


@pytest.mark.parametrize("layout", ["", "PARTITIONED BY (part)"])
def test_reload_table_preserves_format_comment_and_properties(spark, layout):
    name = f"described_{len(layout)}"
    clauses = f"USING orc {layout} COMMENT 'kept' TBLPROPERTIES ('a' = 'b')"
    spark.sql(f"CREATE TABLE {name} (note string, part int) {clauses}")
    for note in ("first", "second"):
        assert rows(
            sinks.reload_table(table(spark, "x string, y int", [(note, 2)]), name)
        ) == [(note, 2)]
    metadata = dict(
        rows(spark.sql(f"DESCRIBE TABLE EXTENDED {name}"), "col_name", "data_type")
    )
    assert (
        metadata["Provider"],
        metadata["Comment"],
        metadata["Table Properties"],
    ) == ("orc", "kept", "[a=b]")
