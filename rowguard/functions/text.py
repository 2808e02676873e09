"""Predicates, normalization and SQL quoting helpers for strings."""

from __future__ import annotations

import re
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Return a Column unchanged, or resolve a name literally, including dots and spaces."""
    return F.col(quote_identifier(column)) if isinstance(column, str) else column


def quote_identifier(name: str) -> str:
    """Quote a name as a single SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def sql_string(text: str) -> str:
    """Escape text as a SQL string literal, also preventing ``${variable}`` substitution."""
    return "'" + re.sub(r"([\\'{])", r"\\\1", text) + "'"


def is_filled(*columns: Column | str) -> Column:
    """Check whether every column is non-null and non-empty after trimming spaces. Never null."""
    values = map(as_column, columns)
    return reduce(and_, (value.isNotNull() & (F.trim(value) != "") for value in values))


def is_blank(column: Column | str) -> Column:
    """Check whether a value is null, empty or only spaces. Never null."""
    return ~is_filled(column)


def normalize_text(column: Column | str) -> Column:
    """Trim spaces and lowercase text for finding near matches."""
    return F.lower(F.trim(as_column(column)))
