"""Test that approximate queries stay within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from rowguard.operators.sketches import (
    BloomFilter,
    estimate_distinct_counts,
    find_frequent_values,
)
from rowguard.plans import reads, requests, spending
from rowguard.plans.fragments import (
    DISTINCT_REQUESTS,
    VISIBLE_CLAIMS,
    parse_amount_sql,
    non_blank_sql,
    hidden,
)
from tests.support import to_multiset, query_duckdb


@pytest.fixture(params=["clinic_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_patients_per_user(spark, data_dir):
    exact = query_duckdb(
        data_dir,
        f"""
        SELECT user_email, coalesce(month, 'all'), count(DISTINCT patient_id)
        FROM (SELECT *, strftime(requested_at, '%Y-%m') AS month FROM access_requests)
        WHERE {non_blank_sql('user_email', 'patient_id')} GROUP BY user_email, ROLLUP (month)
        """,
    )
    estimated = sorted(requests.approx_patients_per_user(spark, data_dir).collect())
    assert [row[:2] for row in estimated] == [row[:2] for row in sorted(exact)]
    for row, (_, _, exact_count) in zip(estimated, sorted(exact)):
        assert abs(row.patients - exact_count) <= max(2, 0.05 * exact_count)


def test_most_requested_patients(spark, data_dir):
    query = f"SELECT patient_id, count(*) FROM {DISTINCT_REQUESTS} WHERE {non_blank_sql('patient_id')} GROUP BY 1"
    exact = dict(query_duckdb(data_dir, query))
    total = sum(exact.values())
    estimated = dict(requests.approx_most_requested_patients(spark, data_dir).collect())
    assert {patient for patient, n in exact.items() if n >= 0.01 * total} <= set(
        estimated
    )
    for patient, estimate in estimated.items():
        assert exact[patient] >= 0.005 * total
        assert abs(estimate - exact[patient]) <= 0.005 * total


def test_amount_quantiles(spark, data_dir):
    query = f"""
        SELECT payer, list(billed ORDER BY billed)
        FROM (SELECT payer, {parse_amount_sql('billed_amount')} AS billed FROM {VISIBLE_CLAIMS})
        WHERE billed IS NOT NULL GROUP BY payer
    """
    exact = dict(query_duckdb(data_dir, query))
    rows = spending.approx_visible_amount_quantiles(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in rows) == to_multiset(
        (payer, len(amounts)) for payer, amounts in exact.items()
    )
    for payer, n, *quantiles in rows:
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(exact[payer], value) + 1
            max_rank = bisect_right(exact[payer], value)
            assert min_rank <= max_rank
            assert min_rank - 0.01 * n - 1 <= probability * n <= max_rank + 0.01 * n + 1


def test_exclusion_prefilter_has_no_false_negatives(spark, data_dir):
    query = f"""
        SELECT DISTINCT user_email, patient_id, {hidden('r.patient_id', 'user_email')}
        FROM access_requests r WHERE user_email IS NOT NULL AND patient_id IS NOT NULL
    """
    exact = sorted(query_duckdb(data_dir, query))
    estimated = sorted(requests.approx_exclusion_prefilter(spark, data_dir).collect())
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    confusion_matrix = to_multiset(
        (exact_row[2], row.maybe_hidden) for exact_row, row in zip(exact, estimated)
    )
    assert confusion_matrix[True, True] > 0 and confusion_matrix[True, False] == 0
    assert confusion_matrix[False, True] <= 0.01 * confusion_matrix[False, False] + 5


def test_persisted_bloom_filter_is_reusable_and_selective(spark, tmp_path):
    BloomFilter.build(spark.range(100_000), str(tmp_path))
    flagged_df = BloomFilter.load(spark, str(tmp_path)).screen(
        spark.range(400_000), ["id"], "maybe"
    )
    assert flagged_df.filter("id < 100000 AND NOT maybe").isEmpty()
    assert flagged_df.filter("id >= 100000 AND maybe").count() < 300_000 * 0.002


def test_sketches_stay_accurate_on_million_events_with_duplicates(spark):
    event_id = F.col("id") % 1_000_000
    value = (
        F.when(event_id < 900_000, -1)
        .when(event_id < 910_000, -2)
        .otherwise(event_id % 500)
    )
    events_df = spark.range(1_500_000).select(
        event_id.alias("event"), value.alias("value")
    )
    frequent_counts = dict(
        find_frequent_values(events_df, "value", "event", 0.0075).collect()
    )
    assert frequent_counts == pytest.approx({-1: 900_000, -2: 10_000}, abs=5_000)
    parity = (F.col("event") % 2).cast("string")
    estimates_df = estimate_distinct_counts(
        events_df.filter("value = -1"), "value", parity, "event"
    )
    expected = {"0": 450_000, "1": 450_000, "all": 900_000}
    assert dict(estimates_df.drop("value").collect()) == pytest.approx(
        expected, rel=0.05
    )


def test_finds_frequent_value_among_heavily_duplicated_events(spark):
    event_id = F.when(F.col("id") < 50, -F.col("id") - 1).otherwise(F.col("id") % 3000)
    value = F.greatest(event_id, F.lit(-1))
    events_df = spark.range(300_000).select(
        event_id.alias("event"), value.alias("value")
    )
    assert dict(find_frequent_values(events_df, "value", "event", 0.01).collect()) == {
        -1: 50
    }


def test_preview_returns_five_source_rows(spark, data_dir):
    preview_rows = to_multiset(reads.preview(spark, data_dir))
    assert preview_rows.total() == 5
    assert preview_rows <= to_multiset(
        query_duckdb(data_dir, "SELECT * FROM patient_claims")
    )
