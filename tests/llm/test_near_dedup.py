"""Test near-duplicate detection against brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from rowguard.llm.arrays import random_uint64
from rowguard.llm.components import find_components
from rowguard.llm.minmax_hash import MinMaxHash, shingle_sets, compute_signatures
from rowguard.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from rowguard.llm.set_links import SimilarityLinker
from tests.llm.corpus import (
    documents,
    preserves_other_columns,
    prose,
    with_conflicting_columns,
    words,
)
from tests.support import to_multiset, column, make_dataframe


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[n : n + width]) for n in range(max(len(tokens) - width + 1, 1))
    } - {()}


def brute_force_near_dedup(texts, width):
    sets, labels = [shingles(text, width) for text in texts], list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            labels[a] != labels[b]
            and sets[a]
            and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (n, len(sets[n]), min_label, n == min_label, labels.count(min_label))
        for n, min_label in enumerate(labels)
    ]


def apply_random_edits(random, tokens, num_edits):
    edited_tokens = list(tokens)
    for index in random.sample(range(len(edited_tokens)), num_edits):
        edited_tokens[index] = f"edit{random.randrange(3)}"
    return edited_tokens


@pytest.fixture(scope="module")
def texts():
    """Return a corpus of difficult cases for near-duplicate detection.

    Includes a cluster of borderline matches, a chain of edits, texts with a shared passage,
    pairs at the Jaccard threshold of 0.8, and edge cases.
    """
    random = Random(2)
    base = words(random, 100)
    passage = words(random, 70)
    edit_chain = [words(random, 90)]
    for _ in range(25):
        edit_chain.append(apply_random_edits(random, edit_chain[-1], 2))
    variants = [
        apply_random_edits(random, base, random.randint(1, 4)) for _ in range(150)
    ]
    shared_prefix_docs = [
        passage + words(random, random.randint(5, 30)) for _ in range(80)
    ]
    at_threshold = [
        [f"w{n}.{k}" for k in range(size)] for n in range(20) for size in (7, 8)
    ]
    long_doc = words(random, 60_000)
    tokenized_docs = [
        *variants,
        *edit_chain,
        *shared_prefix_docs,
        *at_threshold,
        long_doc,
        apply_random_edits(random, long_doc, 500),
        long_doc[:30_000],
    ]
    edge_cases = [
        None,
        "",
        " \n",
        " \n",
        "a",
        "A",
        "a b",
        "a\tB ",
        "b a",
        "É",
        "é",
        "a b",
        "x " * 9,
        "x " * 5,
    ]
    return [*map(" ".join, tokenized_docs), *edge_cases, *[" ".join(base)] * 40]


@pytest.mark.parametrize(("width", "block_size"), [(4, 512), (4, 3), (5, 16)])
def test_duplicate_groups_match_brute_force_at_any_block_size(
    spark, texts, width, block_size
):
    result_df = find_near_duplicates(
        documents(spark, enumerate(texts)), MinMaxHash(width), block_size=block_size
    )
    assert to_multiset(result_df) == to_multiset(brute_force_near_dedup(texts, width))


def test_shingle_set_sizes_are_independent_of_adjacent_texts(texts):
    _, sizes = shingle_sets(pa.array(texts), 5)
    assert sizes.tolist() == [len(shingles(text, 5)) for text in texts]


def test_minmax_hash_is_unbiased_with_lower_variance_than_minhash():
    """Min-max hashing yields 40 samples from 20 permutations, whereas MinHash needs 40."""
    elements = random_uint64(5 * 4000, seed=9).reshape(-1, 5)
    left = elements[:, :4].ravel()
    right = elements[:, 1:].ravel()
    sizes = np.full(4000, 4)
    minmax_estimates = (
        compute_signatures(left, sizes, 20, 1)
        == compute_signatures(right, sizes, 20, 1)
    ).mean(axis=1)
    minhash_estimates = (
        compute_signatures(left, sizes, 40, 1)
        == compute_signatures(right, sizes, 40, 1)
    )[:, :40].mean(axis=1)
    assert minmax_estimates.mean() == pytest.approx(3 / 5, abs=0.005)
    assert minmax_estimates.var() < 0.85 * minhash_estimates.var()


def test_large_groups_and_shared_passages_scale_linearly(spark, monkeypatch):
    random = Random(3)
    row_counts = []
    original_links = SimilarityLinker._links

    def record_row_count(linker, df, tile):
        row_counts.append(df.count())
        return original_links(linker, df, tile)

    monkeypatch.setattr(SimilarityLinker, "_links", record_row_count)
    base = prose(random, 100)
    passage = prose(random, 70)
    near_duplicates = [f"{base} own{n}" for n in range(2000)]
    shared_prefix_docs = [
        passage + "".join(f" own{n}.{k}" for k in range(12)) for n in range(2000)
    ]
    result_df = find_near_duplicates(
        documents(spark, enumerate(near_duplicates + shared_prefix_docs)), block_size=16
    )
    assert column(result_df, "component_size") == {2000: 2000, 1: 2000}
    assert sum(row_counts) < 12 * 4000


def test_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    text_a, text_b = (prose(Random(seed), 80) for seed in (4, 5))
    rows = [
        (2, text_a),
        (2, text_a),
        (2, text_a + " x"),
        (None, text_a),
        (2, "other"),
        (3, None),
        (4, ""),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*rows, (None, text_b), (None, text_b + " x")])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert column(deduplicated_df, "doc_id") == {2: 2, 3: 1, 4: 1, None: 1}
    assert deduplicated_df.columns == docs_df.columns and preserves_other_columns(
        deduplicated_df
    )


@pytest.mark.parametrize("edges_per_task", [40, 1000])
def test_components_are_merged_across_tasks(spark, edges_per_task):
    edges = [(n, n + 2) for n in range(100)] + [(7, 7), (500, 500)]
    result_rows = find_components(
        make_dataframe(spark, "source bigint, target bigint", edges), edges_per_task
    ).collect()
    assert sorted(row.node for row in result_rows) == list(range(102))
    assert len({(row.node % 2, row.component) for row in result_rows}) == 2
    assert all(row.node % 2 == row.component % 2 for row in result_rows)
