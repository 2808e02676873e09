"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest
from pyspark.sql import functions as F

from rowguard.errors import InvalidSettingError
from rowguard.operators.similarity import (
    generate_candidate_pairs,
    find_shared_items,
    find_similar_sets,
)
from tests.support import to_multiset, make_dataframe


@pytest.mark.parametrize("threshold", [0.1, 0.3, 0.5, 1.0])
def test_all_similar_pairs_are_found(spark, threshold):
    rng = Random(5)
    weights = [1 / (n + 1) for n in range(40)]
    sets = {
        n: set(rng.choices(range(40), weights, k=rng.randint(1, 14)))
        for n in range(120)
    }
    sets |= {120: set(range(100, 110)), 121: {100, 101, 102}}
    scored_pairs = (
        (a, b, len(sets[a] & sets[b]), len(sets[a] & sets[b]) / len(sets[a] | sets[b]))
        for a, b in combinations(sets, 2)
    )
    members = [(owner, item) for owner, items in sets.items() for item in items]
    result_df = find_similar_sets(
        make_dataframe(spark, "owner int, item int", members), threshold
    )
    assert to_multiset(result_df) == to_multiset(
        pair for pair in scored_pairs if pair[3] >= threshold
    )


def test_item_shared_by_all_sets_does_not_cause_join_explosion(spark):
    """Enumerating all pairs of these 100,000 owners would take hours."""
    unique_item = F.col("id") * 2
    items = F.explode(F.array(F.lit(-1), unique_item, unique_item + 1)).alias("item")
    members_df = spark.range(100_000).select(F.col("id").alias("owner"), items)
    assert find_similar_sets(members_df, 0.3).isEmpty()


def test_candidate_pairs_are_pruned_for_low_cardinality_items(spark):
    rng = Random(3)
    members = [
        (owner, item) for owner in range(1000) for item in rng.sample(range(200), 20)
    ]
    shared_items = find_shared_items(
        make_dataframe(spark, "owner int, item int", members)
    )
    assert generate_candidate_pairs(shared_items, 0.3).count() < 0.02 * 1000 * 999 / 2


def test_zero_threshold_is_rejected(spark):
    with pytest.raises(InvalidSettingError):
        find_similar_sets(make_dataframe(spark, "owner int, item int", []), 0)
