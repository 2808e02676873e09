"""Tests for parsing strings as flags, dates and amounts, and for timestamp arithmetic."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from rowguard.functions.text import is_blank
from rowguard.functions.times import epoch_micros, month_of, time_bucket_start
from rowguard.functions.values import (
    as_amount,
    as_date,
    as_flag,
    excludes,
    try_parse_as,
)
from tests.support import session_settings, make_dataframe


def evaluate_expression(spark, expression, values, data_type="string"):
    df = make_dataframe(spark, f"v {data_type}", [[value] for value in values])
    return dict(df.select("v", expression("v")).collect())


@pytest.fixture(params=["true", "false"], autouse=True)
def with_and_without_ansi_mode(request, spark):
    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


def test_flag_parsing_and_exclusion(spark):
    expected = {
        **dict.fromkeys(["1", "01", "+1", " 1 ", "\t1\r\n", "0" * 40 + "1"], 1),
        **{"0": 0, "-0": 0, "2": 2, "-1": -1, "2147483647": 2**31 - 1},
        **dict.fromkeys(
            ["", None, "1.0", "true", "1e0", "+ 1", "\x001", "１", "4294967297"]
        ),
    }
    assert evaluate_expression(spark, as_flag, expected) == expected
    assert evaluate_expression(spark, excludes, expected) == {
        text: flag == 1 for text, flag in expected.items()
    }


def test_excludes_accepts_smallint_flags(spark):
    assert evaluate_expression(spark, excludes, [0, 1, None], "smallint") == {
        0: False,
        1: True,
        None: False,
    }


def test_smallint_parsing_enforces_16_bit_range(spark):
    expected = {"32767": 32767, "-32768": -32768, "32768": None}
    assert (
        evaluate_expression(
            spark, lambda column: try_parse_as(column, "smallint"), expected
        )
        == expected
    )


def test_date_parsing(spark):
    expected = {
        **{
            "2024-02-29": date(2024, 2, 29),
            "0001-01-01": date.min,
            "9999-12-31": date.max,
        },
        **dict.fromkeys(
            ["2023-02-29", "0000-01-01", "2024-2-9", "2024-02-09\n", "2024", "", None]
        ),
    }
    assert evaluate_expression(spark, as_date, expected) == expected


def test_amount_parsing(spark):
    expected = {
        **{text: Decimal(text) for text in ["12.5", "-0.01", "007", "9999999999.99"]},
        **dict.fromkeys(
            ["12,50", "+1", "1.", ".5", "1.234", "1e2", "1\n", "0" * 11, "", None]
        ),
    }
    assert evaluate_expression(spark, as_amount, expected) == expected


def test_is_blank_matches_only_null_empty_or_spaces(spark):
    expected = {None: True, "": True, "  ": True, "\t": False, " a ": False}
    assert evaluate_expression(spark, is_blank, expected) == expected


def test_time_functions_ignore_dst_and_handle_pre_epoch_timestamps(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 5),
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
    ]
    expected_micros = {
        ts: (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1)
        for ts in timestamps
    }
    hourly_buckets = evaluate_expression(
        spark,
        lambda column: time_bucket_start(column, timedelta(hours=1)),
        timestamps,
        "timestamp_ntz",
    )
    assert (
        evaluate_expression(spark, epoch_micros, timestamps, "timestamp_ntz")
        == expected_micros
    )
    assert hourly_buckets == {
        ts: ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    }
    assert evaluate_expression(spark, month_of, timestamps, "timestamp_ntz") == {
        ts: f"{ts:%Y-%m}" for ts in timestamps
    }
