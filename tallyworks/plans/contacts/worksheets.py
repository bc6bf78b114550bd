"""Parse rows of free-form worksheet cells into structured tables."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    count,
    count_distinct,
    inline,
    lit,
    size,
    struct,
)

from tallyworks.operators.cleaning import (
    audit_measure_text,
    extract_fields,
    extract_last_token,
)
from tallyworks.operators.ordering import rank_rows

# The substring that identifies each field, regardless of its position in the row.
MARKERS = {"email": "@", "phone": "Tel", "address": ";"}

# The accepted units for site sizes.
AREA_UNITS = ("sf", "sm", "acres", "hectares")


def realign_fields(
    contacts: DataFrame, markers: Mapping[str, str] = MARKERS
) -> DataFrame:
    """Add ``email``, ``phone``, ``address`` and ``postal_code`` (the address's last token); '' if missing."""
    extracted = extract_fields(contacts, ["cells"], markers)
    return extract_last_token(extracted, "address", markers["address"], "postal_code")


def channel_list(contacts: DataFrame) -> DataFrame:
    """Unpivot contacts to one row per non-empty channel: email, phone or address."""

    def build_channel_struct(block_no: int, name: str) -> Column:
        postal_code = (
            col("postal_code") if name == "address" else lit(None).cast("string")
        )
        channel_cols = {
            "channel": lit(name),
            "detail": col(name),
            "postal_code": postal_code,
        }
        fields = [column.alias(field) for field, column in channel_cols.items()]
        return struct(lit(block_no).alias("block_no"), "row_id", "account_id", *fields)

    channels = array(
        *[
            build_channel_struct(block_no, name)
            for block_no, name in enumerate(MARKERS, start=1)
        ]
    )
    return realign_fields(contacts).select(inline(channels)).filter(col("detail") != "")


def stack_areas(contacts: DataFrame) -> DataFrame:
    """Stack each sheet's areas in order: number its rows as ``stacked_row`` and pad them to equal width."""
    rows = contacts.select("row_id", "sheet_id", "area_no", "cells")
    stacked = rank_rows(
        rows,
        ["area_no", "row_id"],
        ["sheet_id"],
        "stacked_row",
        {"width": size("cells")},
    )
    padding = array_repeat(lit(None).cast("string"), col("width") - size("cells"))
    return stacked.select(
        "row_id",
        "sheet_id",
        "area_no",
        "stacked_row",
        concat("cells", padding).alias("cells"),
    )


def audit_sizes(contacts: DataFrame, units: Sequence[str] = AREA_UNITS) -> DataFrame:
    """Add ``offending_text``: any text in the site size that is not a number, separator or unit of area."""
    return audit_measure_text(contacts, "scope_field", units)


def size_offenders(contacts: DataFrame) -> DataFrame:
    """Return the row count, distinct sheet count and first row id for each ``offending_text`` value."""
    invalid_df = audit_sizes(contacts).filter(col("offending_text") != "")
    return invalid_df.groupBy("offending_text").agg(
        count("*").alias("n"),
        count_distinct("sheet_id").alias("sheets"),
        F.min("row_id").alias("first_row_id"),
    )
