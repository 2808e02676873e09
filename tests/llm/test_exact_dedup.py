"""Test exact deduplication and its radix trie against a dictionary-based reference."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowguard.errors import InvalidSettingError
from rowguard.llm import exact_dedup
from rowguard.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from rowguard.llm.radix_trie import Entry, RadixTrie
from tests.llm.corpus import (
    documents,
    preserves_other_columns,
    prose,
    with_conflicting_columns,
)
from tests.support import to_multiset

KEYS_STRATEGY = st.lists(st.text("ab\0", max_size=6).map(str.encode), max_size=60)


def merge_entries_by_key(entries):
    groups = defaultdict(list)
    for entry in entries:
        groups[entry.key].append(entry)
    return sorted(
        Entry(key, min(e.owner for e in group), sum(e.copies for e in group))
        for key, group in groups.items()
    )


@settings(max_examples=300)
@given(KEYS_STRATEGY, st.sampled_from([0, 1500, 5000, 10**9]))
def test_each_key_is_either_in_memory_or_fully_spilled(keys, memory_budget):
    entries = [Entry(key, -n, 1) for n, key in enumerate(keys)]
    trie = RadixTrie()
    spilled = []
    for entry in entries:
        if not trie.insert(entry):
            spilled.append(entry)
        while trie.weight > memory_budget and (subtree := trie.spill()) is not None:
            spilled.extend(subtree)
    in_memory = list(trie.entries())
    assert sorted(in_memory + merge_entries_by_key(spilled)) == merge_entries_by_key(
        entries
    )
    assert bool(in_memory) == bool(keys)
    assert trie.weight <= memory_budget or len(in_memory) == 1


def test_trie_depth_can_exceed_recursion_limit():
    trie = RadixTrie()
    for length in range(1500):
        trie.insert(Entry(b"a" * length, length, 1))
    assert len(list(trie.entries())) == 1500


def test_combiner_emits_hot_key_once_per_task(monkeypatch):
    monkeypatch.setattr(exact_dedup, "_COMBINER_BYTES", 2000)
    batches = (
        pa.record_batch(
            {
                "key": ["hot", f"a{n}", "hot", f"b{n}"],
                "owner": [n] * 4,
                "copies": [1] * 4,
            }
        )
        for n in range(50)
    )
    emitted_rows = pa.Table.from_batches(
        exact_dedup._combine_duplicates(batches, fold_case=False)
    ).to_pylist()
    assert [row["copies"] for row in emitted_rows if row["key"] == b"hot"] == [100]
    assert len(emitted_rows) == 101


@pytest.mark.parametrize(
    ("keep", "fold_case", "trie_bytes"),
    [("largest", True, 2**20), ("smallest", False, 6000)],
)
def test_duplicate_groups_match_reference_with_and_without_spilling(
    spark, keep, fold_case, trie_bytes
):
    random = Random(1)
    long_text = prose(random, 200_000)
    pool = [prose(random, 3) for _ in range(200)]
    edge_cases = [
        None,
        "",
        " ",
        "É",
        "é",
        "Ab",
        "aB",
        "a\0",
        "a",
        long_text,
        long_text,
        long_text + ".",
    ]
    rows = list(
        enumerate([*random.choices(pool, k=500), *["hot"] * 250, *edge_cases], start=-5)
    )
    groups = defaultdict(list)
    for doc_id, text in rows:
        key = (text or "").encode()
        groups[key.lower() if fold_case else key].append(doc_id)
    choose_id = max if keep == "largest" else min
    expected = [
        (
            doc_id,
            choose_id(ids),
            len(ids),
            doc_id == choose_id(ids),
            hashlib.sha256(key).hexdigest(),
        )
        for key, ids in groups.items()
        for doc_id in ids
    ]
    docs_df = documents(spark, rows)
    result_df = find_exact_duplicates(
        docs_df, keep=keep, fold_case=fold_case, trie_bytes=trie_bytes
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (1, "A"),
        (2, "a"),
        (1, "b"),
        (None, "b"),
        (None, "c"),
        (None, "c"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    result_df = find_exact_duplicates(docs_df, fold_case=True).drop("text_sha256")
    assert to_multiset(result_df) == {
        (1, 1, 4, True): 3,
        (2, 1, 4, False): 1,
        (1, 1, 2, True): 1,
        (None, 1, 2, False): 1,
        (None, None, 2, True): 2,
    }
    deduplicated_df = drop_exact_duplicates(docs_df, fold_case=True)
    assert to_multiset(
        deduplicated_df.selectExpr("doc_id", "lower(text)")
    ) == to_multiset([(1, "a"), (1, "b"), (None, "c")])
    assert deduplicated_df.columns == docs_df.columns and preserves_other_columns(
        deduplicated_df
    )


def test_rejects_unknown_keep_option(spark):
    with pytest.raises(InvalidSettingError):
        find_exact_duplicates(documents(spark, []), keep="first")
