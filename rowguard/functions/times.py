"""Arithmetic on ``timestamp_ntz`` columns that is independent of the session time zone.

``date_trunc`` and ``unix_timestamp`` convert through the session time zone, which shifts
timestamps in a daylight-saving gap. These expressions use offsets from the epoch instead.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowguard.functions.text import as_column

MICROSECOND = timedelta(microseconds=1)
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def interval(length: timedelta) -> Column:
    """Convert a timedelta to an interval literal."""
    return F.expr(f"INTERVAL '{length.total_seconds():.6f}' SECOND")


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function(
        "div", dividend - F.pmod(dividend, F.lit(divisor)), F.lit(divisor)
    )


def epoch_micros(moment: Column | str) -> Column:
    """Convert a timestamp to microseconds since the Unix epoch."""
    return F.call_function(
        "div", as_column(moment) - F.expr(_EPOCH), interval(MICROSECOND)
    )


def time_bucket_index(moment: Column | str, length: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of size `length` that contains a timestamp."""
    return floor_div(epoch_micros(moment), length // MICROSECOND)


def time_bucket_start(moment: Column | str, length: timedelta) -> Column:
    """Truncate a timestamp to the start of its time bucket."""
    return F.expr(_EPOCH) + interval(length) * time_bucket_index(moment, length)


def month_of(day: Column | str) -> Column:
    """Format a date or timestamp as yyyy-MM."""
    return F.substring_index(as_column(day).cast("date").cast("string"), "-", 2)
