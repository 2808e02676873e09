"""Strict parsers for dates, amounts and flags stored as strings; malformed input becomes null.

Spark's casts are more lenient (they accept ``2023-2-3`` and ``1e3``), so each parser validates
the format first. The results are the same with ANSI mode on or off.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowguard.functions.text import as_column

# Accepted string format for each declared type.
TYPE_PATTERNS = {
    "date": r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
    "decimal(12,2)": r"\A-?[0-9]{1,10}(?:\.[0-9]{1,2})?\z",
    "smallint": r"\A\s*[+-]?[0-9]+\s*\z",
    "int": r"\A\s*[+-]?[0-9]+\s*\z",
}

# Matches any representation of the integer 1, the only flag value that hides a patient.
EXCLUSION_FLAG_PATTERN = r"\A\s*\+?0*1\s*\z"

MONEY_TOTAL_TYPE = "decimal(22,2)"


def try_parse_as(column: Column | str, data_type: str) -> Column:
    """Parse a value as one of the types in `TYPE_PATTERNS`, returning null if it is invalid."""
    text = as_column(column).cast("string")
    return F.when(text.rlike(TYPE_PATTERNS[data_type]), text.try_cast(data_type))


def as_date(column: Column | str) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return try_parse_as(column, "date")


def as_amount(column: Column | str) -> Column:
    """Parse an amount with an optional minus sign, up to ten digits and up to two decimal places."""
    return try_parse_as(column, "decimal(12,2)")


def as_flag(column: Column | str) -> Column:
    """Parse a 32-bit integer, allowing a sign, leading zeros and surrounding whitespace."""
    return try_parse_as(column, "int")


def excludes(flag: Column | str = "is_excluded") -> Column:
    """Check whether a crosswalk flag parses as 1. Never null.

    The common values "0" and "1" use plain comparisons, which also allow predicate pushdown.
    """
    text = as_column(flag).cast("string")
    return (
        text.isNotNull()
        & (text != "0")
        & ((text == "1") | text.rlike(EXCLUSION_FLAG_PATTERN))
    )


def money_total(amount: Column | str) -> Column:
    """Aggregate the non-null amounts into an exact sum, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_TOTAL_TYPE)
