"""Cleaning operators for manually entered data. Only :func:`last_match_per_group` shuffles."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    lit,
    octet_length,
    replace,
    split_part,
    struct,
    transform,
    trim,
    when,
)
from pyspark.sql.types import ArrayType, DataType, DateType, StringType

from tallyworks.functions.text import last_match, strip_measurements

# Sentinel values shown in reports for missing dates, missing text and fields that do not apply.
NO_DATE = date(2099, 1, 1)
NO_DATA = "NO DATA"
NOT_APPLICABLE = "N/A"


def extract_last_token(
    df: DataFrame, col: str, sep: str, output_col: str = "last_token"
) -> DataFrame:
    """Add the substring after the last literal ``sep`` in the trimmed text, or all of it if ``sep`` is absent.

    The token is not trimmed again. Null or blank input yields an empty string.
    """
    return df.withColumn(
        output_col, split_part(trim(coalesce(col, lit(""))), lit(sep), lit(-1))
    )


def _cells_as_array(df: DataFrame, cols: Sequence[str]) -> Column:
    """Combine ``cols`` in order into one string array, flattening array columns."""
    arrays = [
        (
            coalesce(F.col(name).cast("array<string>"), array())
            if isinstance(df.schema[name].dataType, ArrayType)
            else array(F.col(name).cast("string"))
        )
        for name in cols
    ]
    return concat(*arrays) if len(arrays) > 1 else arrays[0]


def extract_fields(
    df: DataFrame, cols: Sequence[str], markers: Mapping[str, str]
) -> DataFrame:
    """Extract fields by substring match rather than by position.

    ``markers`` maps each output column to a literal, case-sensitive marker. The column gets the last value
    in ``cols`` that contains the marker, trimmed, or an empty string if none matches.
    """
    values = _cells_as_array(df, cols)
    return df.withColumns(
        {
            name: coalesce(last_match(values, marker), lit(""))
            for name, marker in markers.items()
        }
    )


def last_match_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    cols: Sequence[str],
    markers: Mapping[str, str],
) -> DataFrame:
    """Apply :func:`extract_fields` and keep each field's last match per key, in ascending ``order_by`` order."""
    extracted = extract_fields(df, cols, markers)
    last_matches = [
        F.max(when(F.col(name) != "", struct(order_by, name)))[name].alias(name)
        for name in markers
    ]
    return extracted.groupBy(*keys).agg(*last_matches).fillna("", list(markers))


def count_character(
    df: DataFrame, col: str, char: str, output_col: str = "occurrences"
) -> DataFrame:
    """Add the case-insensitive count of ``char`` in ``col``. Null input yields 0."""
    if len(char) != 1 or len(char.upper()) != 1:
        raise ValueError(
            f"Expected one character with a one-character upper case, not {char!r}"
        )
    # Upper-casing can lengthen a string, so measure both lengths afterwards.
    upper = F.upper(coalesce(col, lit("")))
    removed_bytes = octet_length(upper) - octet_length(
        replace(upper, lit(char.upper()))
    )
    return df.withColumn(
        output_col, (removed_bytes / len(char.upper().encode())).cast("long")
    )


def audit_measure_text(
    df: DataFrame, col: str, units: Iterable[str], output_col: str = "offending_text"
) -> DataFrame:
    """Add the text left after stripping whole numbers, separators and known units; empty means valid."""
    return df.withColumn(output_col, strip_measurements(col, units))


def _fill_blank_value(value: Column, dtype: DataType, default: object) -> Column:
    if isinstance(dtype, ArrayType):
        return transform(
            coalesce(value, array()),
            lambda x: _fill_blank_value(x, dtype.elementType, default),
        )
    non_empty = when(value != "", value) if isinstance(dtype, StringType) else value
    return coalesce(non_empty, lit(default).cast(dtype))


def fill_blanks(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace nulls and empty strings, including in arrays, with each column's default. Whitespace is preserved."""
    return df.withColumns(
        {
            name: _fill_blank_value(F.col(name), df.schema[name].dataType, default)
            for name, default in defaults.items()
        }
    )


def value_or_sentinel(
    value: Column, dtype: DataType, not_applicable: Column | None = None
) -> Column:
    """Replace a date or string with the matching sentinel where it is null or ``not_applicable`` is true."""
    null_sentinel, na_sentinel = (
        (NO_DATE, NO_DATE) if isinstance(dtype, DateType) else (NO_DATA, NOT_APPLICABLE)
    )
    filled = coalesce(value, lit(null_sentinel))
    return (
        filled
        if not_applicable is None
        else when(not_applicable, na_sentinel).otherwise(filled)
    )


def fill_sentinels(
    df: DataFrame, cols: Sequence[str], not_applicable: Column | None = None
) -> DataFrame:
    """Fill null dates and strings with sentinels, and mask ``cols`` in rows where ``not_applicable`` is true."""
    return df.withColumns(
        {
            name: value_or_sentinel(
                F.col(name), df.schema[name].dataType, not_applicable
            )
            for name in cols
        }
    )


def canonicalize_keys(
    df: DataFrame, col: str, mapping: Mapping[object, object]
) -> DataFrame:
    """Replace alias ids with their canonical id; unmapped ids are unchanged."""
    return df.replace(dict(mapping), subset=[col]) if mapping else df


def segment_by_threshold(
    df: DataFrame, col: str, cutoff: float, output_col: str = "segment"
) -> DataFrame:
    """Label rows as below, at or above ``cutoff``, e.g. ``<40``, ``40`` and ``>40``. Null stays null."""
    value = F.col(col)
    label = (
        when(value < cutoff, f"<{cutoff}")
        .when(value == cutoff, f"{cutoff}")
        .when(value > cutoff, f">{cutoff}")
    )
    return df.withColumn(output_col, label)
