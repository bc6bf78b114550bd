"""Column expressions for manually entered text. Trimming removes only ASCII spaces, not tabs or non-breaking spaces."""

import re
import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    regexp_replace,
    rtrim,
    translate,
    trim,
    try_element_at,
)


def normalize_name(text: Column | str) -> Column:
    """Normalize a name for comparison by lowercasing it and trimming trailing spaces."""
    return lower(rtrim(text))


def isin_normalized(text: Column | str, names: Iterable[str]) -> Column:
    """Check whether ``text`` is in ``names``, ignoring case and trailing spaces."""
    return normalize_name(text).isin([name.rstrip(" ").lower() for name in names])


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_digits(text: Column | str) -> Column:
    """Remove all characters except the digits 0-9."""
    return regexp_replace(text, "[^0-9]+", "")


def format_last_first(last_col: str, first_col: str) -> Column:
    """Format a name as ``Last, First``, or return null if the last name is null."""
    return concat(col(last_col), lit(", "), coalesce(first_col, lit("")))


def format_full_name(last_col: str, first_col: str, middle_col: str) -> Column:
    """Format a name as ``Last, First Middle`` and trim it. Null parts are treated as empty."""
    return trim(concat_ws("", last_col, lit(", "), first_col, lit(" "), middle_col))


def last_match(array_col: Column | str, substring: str) -> Column:
    """Return the last array element containing the literal ``substring``, trimmed, or null if none matches."""
    return trim(
        try_element_at(F.filter(array_col, lambda x: x.contains(substring)), lit(-1))
    )


def strip_measurements(text: Column | str, units: Iterable[str]) -> Column:
    """Remove digits, commas, delimiters and standalone units from ``text``.

    Tokens are delimited by spaces and semicolons, and a unit must match a whole token.
    """
    pattern = "|".join(re.escape(unit) for unit in units)
    return regexp_replace(
        text,
        f"(?<![^ ;])(?:{pattern})(?![^ ;])|[ ;,0-9]+" if pattern else "[ ;,0-9]+",
        "",
    )
