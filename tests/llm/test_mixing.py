"""Test source mixing against a sequential reference scheduler and its per-prefix lag bound."""

from __future__ import annotations

from collections import Counter
from fractions import Fraction
from math import ceil, floor
from random import Random

import pytest
from pyspark.sql import functions as F

from rowguard.errors import InvalidSettingError
from rowguard.llm.mixing import mix_sources, schedule_sources
from rowguard.llm.pfair import PfairSchedule
from tests.llm.corpus import (
    documents,
    preserves_other_columns,
    with_conflicting_columns,
)
from tests.support import to_multiset, column, get_executed_plan, session_settings


def schedule_earliest_deadline_first(shares, num_slots):
    block_counts = Counter()
    for slot in range(num_slots):
        released = (
            source
            for source, share in shares.items()
            if floor(block_counts[source] / share) <= slot
        )
        source = min(
            released,
            key=lambda name: (ceil((block_counts[name] + 1) / shares[name]), name),
        )
        yield slot, source, block_counts[source]
        block_counts[source] += 1


def test_every_prefix_is_within_one_block_of_target_shares(spark):
    """Without release times, the heavy source would run five blocks ahead of the light sources."""
    weights = {"heavy": 12, "middle": 5, **{f"light{n}": 1 for n in range(10)}}
    shares = {source: Fraction(weight, 27) for source, weight in weights.items()}
    rows = [
        (n, "x", None, source)
        for source, weight in weights.items()
        for n in range(weight * 8 + 3)
    ]
    schedule_df = schedule_sources(
        documents(spark, rows), weights, size=F.lit(1), block_size=1
    )
    assert not [
        operator
        for operator in ("Python", "Arrow")
        if operator in get_executed_plan(schedule_df)
    ]
    blocks = sorted(schedule_df.collect(), key=lambda row: row.slot)
    mixed_rows = [row for row in blocks if row.in_mix]
    assert len({row.slot for row in blocks}) == len(rows) > len(mixed_rows) > 8 * 27
    assert [(r.slot, r.source, r.block) for r in mixed_rows] == list(
        schedule_earliest_deadline_first(shares, len(mixed_rows))
    )
    assert all(row.release <= row.slot < row.deadline for row in blocks)
    block_counts = Counter()
    for row in mixed_rows:
        block_counts[row.source] += 1
        assert all(
            abs(block_counts[source] - share * (row.slot + 1)) < 1
            for source, share in shares.items()
        )


@pytest.fixture(scope="module")
def skewed(spark):
    random = Random(1)
    sources = random.choices(["hot", "a", "b", "c", None], [12, 2, 2, 2, 1], k=900)
    rows = [
        (n, "x" * random.randrange(200), None, source)
        for n, source in enumerate(sources)
    ]
    edge_cases = [
        (None, None, None, "a"),
        (1000, "x" * 5000, None, "b"),
        *[(1001, "twice", None, "rare")] * 2,
    ]
    return with_conflicting_columns(documents(spark, rows + edge_cases))


def test_pieces_cover_all_texts_and_fill_blocks_regardless_of_partitioning(
    spark, skewed
):
    pieces = schedule_sources(skewed, block_size=500).collect()
    doc_sizes = Counter()
    slot_sizes = Counter()
    expected_doc_sizes = Counter()
    source_sizes = Counter()
    for piece in pieces:
        doc_sizes[piece.doc_id] += piece.piece_end - piece.piece_start
        slot_sizes[piece.slot] += piece.piece_end - piece.piece_start
    for row in skewed.collect():
        expected_doc_sizes[row.doc_id] += len(row.text or "") + 1
        source_sizes[row.source] += len(row.text or "") + 1
    assert doc_sizes == expected_doc_sizes
    assert max(slot_sizes.values()) == 500
    assert {
        (p.source, p.block, slot_sizes[p.slot])
        for p in pieces
        if slot_sizes[p.slot] < 500
    } == {
        (source, *divmod(total, 500))
        for source, total in source_sizes.items()
        if total % 500
    }
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert to_multiset(
            schedule_sources(skewed.repartition(5), block_size=500)
        ) == to_multiset(pieces)


def test_mix_downsamples_dominant_source_and_keeps_small_sources(skewed):
    mixed_df = mix_sources(skewed, block_size=500)
    first_pieces_df = schedule_sources(skewed, block_size=500).filter(
        "in_mix AND piece_start = 0"
    )
    assert set(column(mixed_df, "doc_id")) == set(column(first_pieces_df, "doc_id"))
    counts_before = column(skewed, "source")
    counts_after = column(mixed_df, "source")
    assert 0.5 < counts_after["hot"] / counts_before["hot"] < 0.65
    assert all(
        counts_after[source] > 0.9 * counts_before[source]
        for source in ("a", "b", "c", None)
    )
    assert mixed_df.columns == skewed.columns and preserves_other_columns(mixed_df)


def test_unweighted_and_missing_sources_get_no_slots(skewed):
    weights = {"a": 0.3, "b": 0.1, "hot": 0, "absent": 0.6}
    schedule_df = schedule_sources(skewed, weights, block_size=500)
    result_df = schedule_df.select("source", "weight", F.isnull("slot")).distinct()
    unweighted = [(source, 0, True) for source in ("hot", "c", "rare", None)]
    assert to_multiset(result_df) == to_multiset(
        [("a", 0.75, False), ("b", 0.25, False), *unweighted]
    )


def test_rejects_negative_weight(skewed):
    with pytest.raises(InvalidSettingError):
        schedule_sources(skewed, {"a": -1})


def make_single_block_documents(spark, counts_by_source):
    sources = [
        source for source, count in counts_by_source.items() for _ in range(count)
    ]
    return documents(
        spark, [(n, "x", None, source) for n, source in enumerate(sources)]
    )


def assert_within_one_block(mixed_rows, shares):
    """Assert that each source stays within one block of its target share in every prefix.

    A source's lag peaks just before one of its slots, and its lead peaks just after.
    """
    block_counts = Counter()
    for slot, row in enumerate(sorted(mixed_rows, key=lambda row: row.slot)):
        assert (
            row.slot == slot
            and shares[row.source] * slot - block_counts[row.source] < 1
        )
        block_counts[row.source] += 1
        assert block_counts[row.source] - shares[row.source] * (slot + 1) < 1
    assert all(
        share * len(mixed_rows) - block_counts[source] < 1
        for source, share in shares.items()
    )


def test_downsamples_dominant_source_among_many_small_sources(spark):
    small_source_counts = {f"small{n}": 4 for n in range(300)}
    docs_df = make_single_block_documents(spark, {"hot": 600, **small_source_counts})
    expected_counts = {"hot": round((600 * 1800 / 301) ** 0.5), **small_source_counts}
    shares = {
        source: Fraction(count, sum(expected_counts.values()))
        for source, count in expected_counts.items()
    }
    mixed_rows = schedule_sources(docs_df, block_size=2).filter("in_mix").collect()
    assert {row.source: row.weight for row in mixed_rows} == {
        s: float(w) for s, w in shares.items()
    }
    assert_within_one_block(mixed_rows, shares)
    # "hot" also gets the first slot of the second period, before an exhausted source ends the mix.
    expected_counts["hot"] += 1
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert column(mix_sources(docs_df, block_size=2), "source") == expected_counts


@pytest.mark.parametrize("span", [1, 7, 64])
def test_independently_computed_spans_match_sequential_schedule(spark, span):
    random = Random(span)
    weights = random.sample([1, 2, 3, 211, *random.sample(range(4, 60), 8)], 12)
    cohorts = [(weight, random.randint(1, 4), weight) for weight in weights]
    pfair = PfairSchedule(cohorts, span)
    shares = {
        (cohort, member): Fraction(weight, pfair.period)
        for cohort, (weight, num_members, _) in enumerate(cohorts)
        for member in range(num_members)
    }
    assert to_multiset(pfair.phases(spark)) == to_multiset(
        (weights[cohort], block * cohorts[cohort][1] + member, slot)
        for slot, (cohort, member), block in schedule_earliest_deadline_first(
            shares, pfair.period
        )
    )


def test_explicit_weights_do_not_drift_in_long_mix(spark):
    weights = {"a": 2**0.5, "b": 3**0.5, "c": 0.7**0.5, "rare": 0.0005}
    total_weight = sum(map(Fraction, weights.values()))
    shares = {
        source: Fraction(weight) / total_weight for source, weight in weights.items()
    }
    docs_df = make_single_block_documents(
        spark, {s: ceil(share * 30_000) for s, share in shares.items()}
    )
    blocks = schedule_sources(docs_df, weights, block_size=2).collect()
    mixed_rows = [row for row in blocks if row.in_mix]
    assert (
        len({row.slot for row in blocks})
        == docs_df.count()
        >= len(mixed_rows)
        >= 30_000
    )
    assert all(row.release <= row.slot < row.deadline for row in blocks)
    assert_within_one_block(mixed_rows, shares)


def test_smaller_than_average_sources_are_fully_retained_in_long_mix(spark):
    small_source_counts = {f"small{n}": 110 + n % 7 for n in range(100)}
    docs_df = make_single_block_documents(spark, {"hot": 5000, **small_source_counts})
    assert (
        Counter(small_source_counts)
        - column(mix_sources(docs_df, block_size=2), "source")
        == {}
    )
