"""Tests for histogram-based top-k selection against a full sort of the scores."""

from __future__ import annotations

from math import inf, nan
from random import Random

import pytest
from pyspark.sql import functions as F

from rowguard.llm.top_k import quantize, top_inner_products
from tests.llm.corpus import with_conflicting_columns
from tests.support import to_multiset, make_dataframe

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_top_k(queries, candidates, k):
    def drop_nulls(rows):
        return [
            (vec_id, vector)
            for vec_id, vector in rows
            if None not in (vec_id, vector, *(vector or ()))
        ]

    for query_id, query in drop_nulls(queries):
        scores = [
            (
                vec_id,
                max(
                    -(2**63), min(2**63 - 1, sum(a * b for a, b in zip(query, vector)))
                ),
            )
            for vec_id, vector in drop_nulls(candidates)
            if vec_id != query_id
        ]
        top_k = sorted(scores, key=lambda pair: (-pair[1], pair[0]))[:k]
        yield from ((query_id, rank, *pair) for rank, pair in enumerate(top_k, start=1))


def run_top_k_search(spark, queries, candidates, k, **options):
    dfs = (
        with_conflicting_columns(make_dataframe(spark, VECTORS_SCHEMA, rows))
        for rows in (queries, candidates)
    )
    return to_multiset(top_inner_products(*dfs, k, **options))


@pytest.mark.parametrize(
    ("k", "options"), [(5, {}), (40, {"bin_bits": 2, "block_size": 300})]
)
def test_breaks_ties_by_id_on_skewed_data(spark, k, options):
    rng = Random(1)
    rows = [
        (n, [3, 3, -3] if n % 3 == 0 else rng.choices(range(-3, 4), k=3))
        for n in range(400)
    ]
    rng.shuffle(rows)
    assert run_top_k_search(spark, rows[:70], rows, k, **options) == to_multiset(
        brute_force_top_k(rows[:70], rows, k)
    )


@pytest.mark.parametrize("k", [2, 50])
def test_handles_edge_case_vectors_and_overflow(spark, k):
    rows = [
        (1, [0, 0]),
        (2, []),
        (3, [-5]),
        (4, [1, 2, 3]),
        (4, [1, 2, 3]),
        (5, None),
        (6, [1, None]),
    ]
    rows += [
        (None, [9, 9]),
        (7, [2**30 + 1, 1]),
        (8, [2**30 + 1, 2]),
        (9, [2**62, 0]),
        (10, [-(2**62), 0]),
    ]
    assert run_top_k_search(spark, rows, rows, k, bin_bits=12) == to_multiset(
        brute_force_top_k(rows, rows, k)
    )


def test_query_without_candidates_returns_no_rows(spark):
    assert not run_top_k_search(spark, [(1, [1])], [(1, [1])], 5)


def test_quantize_rounds_down_and_returns_null_for_non_finite_vectors(spark):
    embeddings = [[0.5, -0.001, 0.999], [], None, [1.0, None], [nan], [inf], [-inf]]
    df = make_dataframe(
        spark, "n int, embedding array<float>", enumerate(embeddings)
    ).orderBy("n")
    vectors = [row[0] for row in df.select(quantize(F.col("embedding"))).collect()]
    assert vectors == [[128, -1, 255], [], *[None] * 5]
