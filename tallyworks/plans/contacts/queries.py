"""Contact and text jobs that read the ``contacts``, ``people`` and ``documents`` tables from a folder."""

from pyspark.sql import DataFrame, SparkSession

from tallyworks.operators import cleaning
from tallyworks.operators.records import duplicate_keys
from tallyworks.plans.contacts import duplicates, matching, worksheets
from tallyworks.sources.tables import read_table


def _read_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "contacts")


def contact_field_realign(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each row's email address, phone, postal address and postal code, regardless of cell position."""
    return worksheets.realign_fields(_read_contacts(spark, folder)).select(
        "row_id", *worksheets.MARKERS, "postal_code"
    )


def contact_channel_list(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot email addresses, phones and postal addresses into one list, for mailings and call lists."""
    return worksheets.channel_list(_read_contacts(spark, folder))


def sheet_area_last_match(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last email address and the last phone in each area of each sheet."""
    markers = {name: worksheets.MARKERS[name] for name in ("email", "phone")}
    group_keys = ["sheet_id", "area_no"]
    return cleaning.last_match_per_group(
        _read_contacts(spark, folder), group_keys, "row_id", ["cells"], markers
    )


def stack_sheet_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Stack each sheet's areas, in selection order, into one rectangular table."""
    return worksheets.stack_areas(_read_contacts(spark, folder))


def area_text_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Return the text in each site size that is not a number, separator or unit of area."""
    return worksheets.audit_sizes(_read_contacts(spark, folder)).select(
        "row_id", "offending_text"
    )


def area_text_offenders(spark: SparkSession, folder: str) -> DataFrame:
    """Count each invalid text value in site sizes, so the most common errors can be fixed first."""
    return worksheets.size_offenders(_read_contacts(spark, folder))


def last_token_extract(
    spark: SparkSession, folder: str, separator: str = ";"
) -> DataFrame:
    """Extract the last site size listed in each row."""
    extracted = cleaning.extract_last_token(
        _read_contacts(spark, folder), "scope_field", separator
    )
    return extracted.select("row_id", "last_token")


def fill_blanks(spark: SparkSession, folder: str) -> DataFrame:
    """Fill null or empty account ids, cells and site sizes with zero."""
    defaults = {"account_id": 0, "cells": "0", "scope_field": "0"}
    return cleaning.fill_blanks(_read_contacts(spark, folder), defaults).select(
        "row_id", *defaults
    )


def character_counts(
    spark: SparkSession, folder: str, character: str = "A"
) -> DataFrame:
    """Count the occurrences of a character in each document, ignoring case."""
    counts = cleaning.count_character(
        read_table(spark, folder, "documents"), "text", character
    )
    return counts.select("doc_id", "occurrences")


def duplicate_account_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate account ids with their counts."""
    return duplicate_keys(_read_contacts(spark, folder), "account_id")


def duplicate_contact_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group rows linked directly or transitively by a shared email address or phone number."""
    return duplicates.contact_groups(_read_contacts(spark, folder))


def duplicate_people_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign one canonical id to each client with duplicate registrations."""
    return duplicates.canonical_people(read_table(spark, folder, "people"))


def fuzzy_contact_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Find likely duplicate contacts that share no identifier, by fuzzy matching on name and address."""
    return matching.find_fuzzy_matches(_read_contacts(spark, folder))


def contact_match_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Report the estimated confidence of each fuzzy match rule, with the supporting link counts."""
    return matching.estimate_rule_confidence(
        matching.candidate_links(_read_contacts(spark, folder))
    )
