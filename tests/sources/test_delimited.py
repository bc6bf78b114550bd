import csv
import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType

from tallyworks.operators.ordering import SLICES_PER_PARTITION
from tallyworks.session import session_settings
from tallyworks.sources import delimited
from tallyworks.sources.tables import SCHEMAS
from tests.support import (
    row_multiset,
    losing_shuffle_output,
    capture_plans,
    rows,
    measure_row_counts,
    scratch_files,
    table,
)

SCHEMA = "id bigint, amount decimal(19,4), at timestamp_ntz"


def test_columns_map_by_position_and_every_header_is_skipped(spark, tmp_path):
    (tmp_path / "a.csv").write_text("at,amount,id\n1,2.5,2021-03-14 02:30:00\n")
    (tmp_path / "b.csv").write_bytes(
        b'anything\r\n"2",,2021-01-01T00:00:00.000001\r\n,,\r\n'
    )
    assert set(rows(delimited.load_csv(spark, str(tmp_path), SCHEMA))) == {
        (1, Decimal("2.5"), datetime(2021, 3, 14, 2, 30)),
        (2, None, datetime(2021, 1, 1, microsecond=1)),
        (None, None, None),
    }


def test_empty_fields_of_any_type_are_null_and_duplicates_are_preserved(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text('header\n,,,,\n"","","","",""\n7,,, ,t\n7,,, ,t\n')
    loaded_df = delimited.load_csv(
        spark, str(tmp_path), f"{SCHEMA}, note string, paid boolean"
    )
    assert row_multiset(loaded_df) == {(None,) * 5: 2, (7, None, None, " ", True): 2}


def test_order_export_validation_codegen_stays_under_jit_method_size_limit(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text("header\n")
    loaded_df = delimited.load_csv(spark, str(tmp_path), SCHEMAS["company_orders"])
    stages = loaded_df._jdf.queryExecution().debug().codegenToSeq()
    assert (
        0
        < max(stages.apply(n)._3().maxMethodCodeSize() for n in range(stages.size()))
        < 8000
    )


# The malformed records are synthetic test data.
MALFORMED_RECORDS = [
    "1,2",
    "1,2,2021-01-01,4",
    "1,2,2021-01-01,",
    "",
    "  ",
    '1,2,"2021-01-01',
    '1,"2"3,',
]
INVALID_VALUES = [
    "one,2,",
    "1.5,2,",
    "1,two,",
    "1,1e20,",
    '1,"1,5",',
    "1, 2,",
    "1,2,2021-02-30",
    "1,2,2021",
]


@pytest.mark.parametrize("line", MALFORMED_RECORDS + INVALID_VALUES)
def test_malformed_record_fails_read_regardless_of_column_pruning(
    spark, tmp_path, line
):
    (tmp_path / "a.csv").write_text(f"header\n1,2,2021-01-01\n{line}\n")
    loaded_df = delimited.load_csv(spark, str(tmp_path), SCHEMA)
    for action in (loaded_df.collect, loaded_df.select("id").collect, loaded_df.count):
        with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
            action()


@pytest.mark.parametrize(
    "line", ["1,2", "", '1,2,"2021-01-01', '1,"2"3,', '1,2"3,\n4",5,', "one,2,"]
)
def test_malformed_record_fails_multiline_read(spark, tmp_path, line):
    (tmp_path / "a.csv").write_text(f"header\n{line}\n1,2,2021-01-01\n")
    with pytest.raises(Exception, match="MALFORMED_RECORD_IN_PARSING"):
        delimited.load_csv(spark, str(tmp_path), SCHEMA, record_end="\n").count()


@pytest.mark.parametrize("record_end", [None, "\n"])
def test_split_and_bin_packed_files_are_scanned_once_and_only_headers_are_dropped(
    spark, tmp_path, record_end
):
    for name, count in {"a": 2, "b": 0, "c": 3, "d": 400}.items():
        (tmp_path / f"{name}.csv").write_text("7|x\n" * (1 + count))
    loaded_rows = []

    def load():
        loaded_rows.extend(
            rows(
                delimited.load_csv(
                    spark, str(tmp_path), "n int, t string", "|", record_end=record_end
                )
            )
        )

    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        plans = "".join(capture_plans(spark, load))
    assert loaded_rows == [(7, "x")] * 405
    assert plans.count("FileScan text") == 1 and "FileScan csv" not in plans


def test_ragged_records_keep_extra_fields_in_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text('"head\ner"\n1\n2,,""\n3, a ,"b,""c""\n\nd"\n')
    loaded_df = delimited.load_ragged_csv(
        spark, str(tmp_path), "id int", "rest", header=True, record_end="\n"
    )
    assert sorted(rows(loaded_df)) == [
        (1, []),
        (2, [None, None]),
        (3, [" a ", 'b,"c"\n\nd']),
    ]


def test_edge_case_values_round_trip_across_time_zones(spark, tmp_path):
    texts = [
        "\r",
        "a\r\nb\n",
        " padded ",
        'a "quote", a comma',
        "back\\slash\\",
        "#",
        "null",
        "ß😀",
        "x" * 50_000,
    ]
    records = [
        (text, "-999999999999999.9999", "2021-03-14 02:30:00.123456") for text in texts
    ] + [(None,) * 3] * 2
    original_df = table(
        spark, "text string, amount decimal(19,4), at timestamp_ntz", records
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "America/Los_Angeles"}):
        delimited.write_csv(original_df, str(tmp_path))
    assert row_multiset(
        delimited.load_csv(spark, str(tmp_path), original_df.schema, record_end="\n")
    ) == row_multiset(original_df)


def test_export_is_zero_indexed_and_does_not_overwrite(spark, tmp_path):
    df = table(spark, "name string, id int", [("c", 30), ("a", 4), ("b", 11)])
    assert sorted(rows(delimited.export_csv(df, str(tmp_path), index_by="id"))) == [
        (0, "a"),
        (1, "b"),
        (2, "c"),
    ]
    with pytest.raises(FileExistsError):
        delimited.export_csv(spark.range(9), str(tmp_path))
    assert {file.read_text().splitlines()[0] for file in tmp_path.glob("part-*")} == {
        "row_index,name"
    }


def test_indexed_export_writes_rows_once_and_recovers_from_lost_shuffle_output(
    spark, tmp_path, many_tasks
):
    df = spark.range(0, 30_000, numPartitions=5).select(
        (col("id") * 7919 % 30_000).alias("serial")
    )
    df, files_before = df.withColumn("id", col("serial") * 3), scratch_files(spark)
    row_counts = measure_row_counts(
        spark, lambda: delimited.export_csv(df, f"{tmp_path}/calm", index_by="id")
    )
    assert row_counts.written == 30_000 and scratch_files(spark) == files_before
    # In addition to the data rows, each task shuffles one count per slice.
    assert row_counts.shuffled < 30_000 + 100 * SLICES_PER_PARTITION

    with losing_shuffle_output(spark, every_seconds=0.05):
        exported_df = delimited.export_csv(df, f"{tmp_path}/disturbed", index_by="id")
    assert sorted(rows(exported_df)) == [(serial, serial) for serial in range(30_000)]


@pytest.fixture
def dictionary(spark, tmp_path):
    path = tmp_path / "dictionary.txt"
    path.write_bytes(b"serial: continuous. \r\n\r\nratio-class: 1:2, 1:3.\r\n")
    return delimited.read_data_dictionary(spark, str(path))


def test_data_dictionary_preserves_column_order_and_colons_in_descriptions(dictionary):
    assert rows(dictionary, "column", "description") == [
        ("serial", "continuous."),
        ("ratio-class", "1:2, 1:3."),
    ]
    assert (
        delimited.schema_from_dictionary(dictionary).simpleString()
        == "struct<serial:double,ratio-class:string>"
    )


def test_row_index_follows_input_order_across_files_and_splits(
    spark, tmp_path, dictionary
):
    data_dir = tmp_path / "data"
    data_dir.mkdir()
    for name, serials in {
        "a": range(3),
        "b": range(3, 2500),
        "c": range(0),
        "d": range(2500, 2900),
    }.items():
        (data_dir / f"{name}.csv").write_text(
            "".join(f"{serial}, ?\n" for serial in serials)
        )
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "1",
        },
    ):
        loaded_df = delimited.load_with_dictionary(
            spark, str(data_dir), dictionary, IntegerType()
        )
    assert sorted(rows(loaded_df)) == [(serial, serial, " ?") for serial in range(2900)]


@pytest.mark.parametrize(("split_bytes", "least_tasks"), [(9000, 20), (1 << 27, 1)])
def test_single_file_with_multiline_fields_is_read_in_parallel(
    spark, tmp_path, dictionary, split_bytes, least_tasks
):
    rng = random.Random(1)
    fragments = ['"', "\n", "\n\n", ",", "\r", "1,ß"]
    texts = [
        "x" + "".join(rng.choices(fragments, k=rng.randrange(5))) for _ in range(12_000)
    ]
    # This field spans several input splits, and its lines look like CSV records.
    texts[500] = "7,seven\n" * 9000
    with open(tmp_path / "data.csv", "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows(enumerate(texts))

    files_before = scratch_files(spark)
    with session_settings(
        spark, {"spark.sql.files.maxPartitionBytes": str(split_bytes)}
    ):
        loaded_df = delimited.load_with_dictionary(
            spark, f"{tmp_path}/data.csv", dictionary, IntegerType(), "\n"
        )
    assert len(scratch_files(spark) - files_before) >= least_tasks
    assert sorted(rows(loaded_df)) == [
        (serial, serial, text) for serial, text in enumerate(texts)
    ]


def test_file_names_use_natural_sort_order(spark, tmp_path, dictionary):
    (tmp_path / "data").mkdir()
    for serial, name in enumerate(["part-99998", "part-99999", "part-100000"]):
        (tmp_path / "data" / name).write_text(f"{serial},x\n")
    loaded_df = delimited.load_with_dictionary(
        spark, str(tmp_path / "data"), dictionary, IntegerType()
    )
    assert sorted(rows(loaded_df, "row_index", "serial")) == [(0, 0), (1, 1), (2, 2)]
