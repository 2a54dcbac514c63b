"""Validity checks and first-failure verdicts shared by the validators."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A wallet address: exactly 40 hex digits in any case, optionally after "0x", nothing else.
ADDRESS_PATTERN = r"\A(?:0x)?[0-9a-fA-F]{40}\z"

# An email address, matched in full. The local part is runs of letters and digits joined by one
# separator character; the domain is one label of letters, digits or hyphens followed by one or
# more dot-separated labels of at least two letters or pipes.
EMAIL_PATTERN = (r"\A[A-Za-z0-9]+(?:[./:;<=>?@\[\\\]^_][A-Za-z0-9]+)*"
                 r"@[A-Za-z0-9-]+(?:\.[A-Za-z|]{2,})+\z")

# Whitespace trimmed from numeric text, as a general-purpose number parser would.
TRIM_PATTERN = r"^[\s]+|[\s]+$"


def first_failure(checks: Iterable[tuple[Column, Column | str]]) -> Column:
    """The message of the first check whose condition is true, else null.

    Conditions are treated as false when null, so every check must state its own null case.
    """
    out = None
    for cond, message in checks:
        msg = F.lit(message) if isinstance(message, str) else message
        out = F.when(F.coalesce(cond, F.lit(False)), msg) if out is None else out.when(
            F.coalesce(cond, F.lit(False)), msg)
    return out.otherwise(F.lit(None).cast("string")) if out is not None else F.lit(None).cast("string")


def is_blank(col: Column) -> Column:
    """Null or empty."""
    return col.isNull() | (col == F.lit(""))


def is_valid_address(col: Column) -> Column:
    return F.coalesce(col.rlike(ADDRESS_PATTERN), F.lit(False))


def normalize_address(col: Column) -> Column:
    """``0x`` plus the 40 hex digits in lower case, or null when the text is not an address."""
    return F.when(is_valid_address(col),
                  F.concat(F.lit("0x"), F.lower(F.substring(col, -40, 40))))


def is_valid_email(col: Column) -> Column:
    return F.coalesce(col.rlike(EMAIL_PATTERN), F.lit(False))


def trimmed(col: Column) -> Column:
    return F.regexp_replace(col, TRIM_PATTERN, "")
