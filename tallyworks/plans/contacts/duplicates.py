"""Deterministic entity resolution: group records that share an identifier."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, nullif

from tallyworks.functions.text import ascii_lower, extract_digits, last_match
from tallyworks.operators.components import link_by_keys
from tallyworks.plans.contacts.worksheets import MARKERS


def contact_keys() -> dict[str, Column]:
    """Return the normalized email and phone match keys, which are null if the field is missing."""
    return {
        "mail_key": ascii_lower(last_match("cells", MARKERS["email"])),
        "phone_key": nullif(
            extract_digits(last_match("cells", MARKERS["phone"])), lit("")
        ),
    }


def contact_groups(contacts: DataFrame) -> DataFrame:
    """Group rows into connected components linked by a shared email address or phone number."""
    keys = contact_keys()
    return link_by_keys(contacts.withColumns(keys), "row_id", list(keys))


def canonical_people(people: DataFrame) -> DataFrame:
    """Assign each person a ``canonical_id``: the lowest id among records linked by insurance or agency number."""
    keys = {name: nullif(name, lit("")) for name in ("medicaid_number", "agency_id_no")}
    groups = link_by_keys(people.withColumns(keys), "people_id", list(keys))
    return groups.withColumnRenamed("group_id", "canonical_id")
