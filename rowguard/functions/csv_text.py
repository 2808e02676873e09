"""Parse CSV content stored in a column, where each value has its own header.

``from_csv`` requires one record per row and a fixed column order; delivered files guarantee
neither. The regexes use possessive quantifiers, so they run in linear time and constant stack
depth on fields of any length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A quote is special only at the start of a field; a carriage return only before a line feed.
_QUOTED_PREFIX_PATTERN = r'"(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:{_QUOTED_PREFIX_PATTERN}")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_PREFIX_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_PREFIX_PATTERN}\z'
)


def split_csv_records(text: Column | str) -> Column:
    """Split CSV text into records in order, including the header and skipping empty lines."""
    return F.regexp_extract_all(text, F.lit(_RECORD_PATTERN), 0)


def split_csv_fields(record: Column | str) -> Column:
    """Split a record into raw fields, preserving quotes."""
    return F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )


def ends_inside_quotes(line: Column) -> Column:
    """Check whether the first line of a record ends inside a quoted field."""
    return (
        line.contains('"')
        & ~_ends_with_closing_quote(line)
        & line.rlike(_UNCLOSED_QUOTE_PATTERN)
    )


def continuation_ends_inside_quotes(line: Column) -> Column:
    """Check whether a line that starts inside a quoted field also ends inside one."""
    has_unclosed_quote = F.concat(F.lit('"'), line).rlike(_UNCLOSED_QUOTE_PATTERN)
    return ~line.contains('"') | (~_ends_with_closing_quote(line) & has_unclosed_quote)


def _ends_with_closing_quote(line: Column) -> Column:
    """Check, without a regex, for a trailing quote that neither opens a field nor is doubled."""
    may_be_open = (line == '"') | line.endswith(',"') | line.endswith('""')
    return line.endswith('"') & ~may_be_open


def parse_csv_values(record: Column) -> Column:
    """Parse a record into values.

    Uses a plain split when all fields or none are quoted and no value contains a quote.
    """
    inner = record.substr(F.lit(2), F.length(record) - 2)
    is_all_quoted = record.like('"%"') & ~F.replace(inner, F.lit('","')).contains('"')
    return (
        F.when(~record.contains('"'), F.split(record, ","))
        .when(is_all_quoted, F.split(inner, '","'))
        .otherwise(F.transform(split_csv_fields(record), unquoted))
    )


def unquoted(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape doubled quotes."""
    inner = field.substr(F.lit(2), F.length(field) - 2)
    is_quoted = field.startswith('"') & field.endswith('"') & (F.length(field) > 1)
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)
