"""String helpers for account descriptions, names and file names."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Keywords that classify an account as a claim expense or as revenue.
CLAIM_KEYWORDS = ("EVENTO", "SINISTRO")
REVENUE_KEYWORDS = ("RECEITA",)


def replace_literal(text: Column, old: str, new: str) -> Column:
    """Replace all occurrences of ``old`` with ``new``, treating both as literals."""
    return F.replace(text, F.lit(old), F.lit(new))


def contains_any(text: Column, keywords: Sequence[str]) -> Column:
    """Return whether the text contains any keyword, ignoring case. Null text returns false."""
    return text.isNotNull() & text.rlike("(?iu)" + "|".join(map(re.escape, keywords)))


def is_claim(description: Column) -> Column:
    """Return whether an account description contains a claim keyword."""
    return contains_any(description, CLAIM_KEYWORDS)


def normalize_name(name: Column) -> Column:
    """Trim spaces and convert to uppercase, preserving accents."""
    return F.upper(F.trim(name))


def normalize_description(description: Column) -> Column:
    """Like :func:`normalize_name`, but also collapse consecutive spaces, tabs and line breaks into one space."""
    return normalize_name(F.regexp_replace(description, r"[ \t\r\n]+", " "))


def base_name(path: Column) -> Column:
    """Return the part of a path after the last slash, unmodified."""
    return F.substring_index(path, "/", -1)


def is_csv_name(path: Column) -> Column:
    """Return whether a path ends in ``.csv``, ignoring case."""
    return path.rlike(r"(?i)\.csv\z")
