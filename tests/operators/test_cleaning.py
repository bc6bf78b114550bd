from datetime import date

import pytest
from pyspark.sql.functions import col

from tallyworks.operators import cleaning
from tests.support import column, rows, table


def texts(spark, *values):
    return table(spark, "text string", [(value,) for value in values])


def test_last_token_is_not_trimmed_after_split(spark):
    result = cleaning.extract_last_token(
        texts(spark, "a;b;c", "a; b ", "a;", "abc", "  ", None, "a;b\t"), "text", ";"
    )
    assert column(result, "last_token") == ["c", " b", "", "abc", "", "", "b\t"]


@pytest.mark.parametrize("separator", [".", "|", "\\", "--"])
def test_separator_is_literal(spark, separator):
    result = cleaning.extract_last_token(
        texts(spark, f"a{separator}bc"), "text", separator
    )
    assert column(result, "last_token") == ["bc"]


def test_extract_fields_returns_last_match_across_scalar_and_array_columns(spark):
    records = [
        ("a@x", ["555", " b@y "], 7),
        ("Tel a@x", None, None),
        (None, [None, "", "TEL"], 1),
    ]
    df = table(spark, "a string, b array<string>, c int", records)
    result = cleaning.extract_fields(df, ["a", "b", "c"], {"mail": "@", "phone": "Tel"})
    assert rows(result, "mail", "phone") == [
        ("b@y", ""),
        ("Tel a@x", "Tel a@x"),
        ("", ""),
    ]


def test_last_match_follows_the_order_column_not_the_storage_order(spark):
    records = [(1, 2, " b@y "), (1, 3, "555"), (1, 1, "z@x"), (2, 1, None)]
    df = table(spark, "area int, row int, cell string", records)
    result = cleaning.last_match_per_group(df, ["area"], "row", ["cell"], {"mail": "@"})
    assert sorted(rows(result)) == [(1, "b@y"), (2, "")]


def test_count_character_handles_unicode_case_expansion(spark):
    df = texts(spark, "Banana", "ßa", "xyz", "äÄ", "", None)
    assert column(cleaning.count_character(df, "text", "a"), "occurrences") == [
        3,
        1,
        0,
        0,
        0,
        0,
    ]
    assert column(cleaning.count_character(df, "text", "Ä"), "occurrences") == [
        0,
        0,
        0,
        2,
        0,
        0,
    ]
    with pytest.raises(ValueError):
        cleaning.count_character(df, "text", "ab")


def test_audit_measure_text_reports_invalid_characters(spark):
    df = texts(spark, "1,200 sf", "2.5 acres", "100sf", "5 SF", "ca ca 3 sm", None)
    result = cleaning.audit_measure_text(df, "text", ["sf", "sm", "acres"])
    assert column(result, "offending_text") == ["", ".", "sf", "SF", "caca", None]


def test_fill_blanks_preserves_whitespace_and_is_idempotent(spark):
    df = table(
        spark,
        "n int, s string, a array<string>",
        [(None, "", [None, "", " "]), (3, " ", None)],
    )
    defaults = {"n": 0, "s": "0", "a": "-"}
    result = cleaning.fill_blanks(df, defaults)
    assert (
        rows(result)
        == rows(cleaning.fill_blanks(result, defaults))
        == [(0, "0", ["-", "-", " "]), (3, " ", [])]
    )
    assert result.dtypes == df.dtypes


def test_sentinels_fill_nulls_and_mask_exempt_rows(spark):
    records = [
        (None, None, False),
        ("2020-01-01", "x", None),
        ("2020-01-01", "x", True),
    ]
    result = cleaning.fill_sentinels(
        table(spark, "d date, s string, e boolean", records), ["d", "s"], col("e")
    )
    assert rows(result, "d", "s") == [
        (date(2099, 1, 1), "NO DATA"),
        (date(2020, 1, 1), "x"),
        (date(2099, 1, 1), "N/A"),
    ]


def test_aliases_are_not_resolved_transitively(spark):
    result = cleaning.canonicalize_keys(
        texts(spark, "a", "b", "z", None), "text", {"a": "b", "b": "c"}
    )
    assert column(result, "text") == ["b", "c", "z", None]


def test_segments_values_below_at_and_above_threshold(spark):
    df = table(spark, "hours int", [(39,), (40,), (41,), (None,)])
    assert column(cleaning.segment_by_threshold(df, "hours", 40), "segment") == [
        "<40",
        "40",
        ">40",
        None,
    ]
