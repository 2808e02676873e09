"""Test time-series operators against brute force, using a hot key with many blocks and ties."""

from __future__ import annotations

from datetime import timedelta
from random import Random

from rowguard.operators.timeline import as_of_join, with_trailing_count
from tests.awkward import BASE_TIMESTAMP
from tests.support import to_multiset, make_dataframe


def generate_events(seed, count):
    rng = Random(seed)

    def random_ts():
        return BASE_TIMESTAMP + timedelta(
            minutes=5 * rng.randrange(90), microseconds=rng.randrange(2)
        )

    return [
        (rng.choice(["hot"] * 6 + ["a", f"only{seed}"]), random_ts(), n)
        for n in range(count)
    ]


def test_as_of_join(spark):
    rows = [*generate_events(1, 400), (None, BASE_TIMESTAMP, -1)]
    versions = generate_events(2, 40) * 2

    def get_version_as_of(key, event_ts):
        candidates = [
            (ts, version) for k, ts, version in versions if k == key and ts <= event_ts
        ]
        return max(candidates)[1] if candidates else None

    result_df = as_of_join(
        make_dataframe(spark, "key string, moment timestamp_ntz, n int", rows),
        make_dataframe(
            spark, "key string, moment timestamp_ntz, version int", versions
        ),
        ["key"],
        "moment",
    )
    assert to_multiset(result_df) == to_multiset(
        (*row, get_version_as_of(*row[:2])) for row in rows
    )


def test_trailing_count(spark):
    rows = generate_events(3, 400)
    lookback = timedelta(minutes=10)

    def count_in_window(key, event_ts):
        return sum(
            k == key and event_ts - lookback <= ts <= event_ts for k, ts, _ in rows
        )

    events_df = make_dataframe(spark, "key string, moment timestamp_ntz, n int", rows)
    result_df = with_trailing_count(events_df, "recent", ["key"], "moment", lookback)
    assert to_multiset(result_df) == to_multiset(
        (*row, count_in_window(*row[:2])) for row in rows
    )
