"""Test length bucketing against a brute-force boundary search, and the resulting batches."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rowguard.errors import InvalidSettingError
from rowguard.llm.packing import find_optimal_bucket_widths, pack_batches
from rowguard.llm.tokens import SPLIT_PATTERN, read_vocabulary, token_count
from tests.llm.corpus import documents, prose, with_conflicting_columns
from tests.support import to_multiset


def padded_size(histogram, widths):
    return sum(
        count * min(w for w in widths if w >= length)
        for length, count in histogram.items()
    )


@settings(max_examples=300)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(1, 50), min_size=1, max_size=11),
    st.integers(1, 5),
)
def test_bucket_widths_minimize_padding(histogram, num_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidate_boundaries = combinations(
        shorter_lengths, min(num_buckets - 1, len(shorter_lengths))
    )
    widths = find_optimal_bucket_widths(histogram, num_buckets)
    assert len(widths) <= num_buckets and widths == sorted(set(widths))
    assert padded_size(histogram, widths) == min(
        padded_size(histogram, (*c, max_length)) for c in candidate_boundaries
    )


def test_packs_each_token_once_within_token_budget(spark):
    random = Random(1)
    rows = [(n, "x" * int(random.expovariate(1 / 30))) for n in range(600)]
    rows += [
        (700, None),
        (None, ""),
        (701, "x" * 10_000),
        (702, "x" * 99),
        *[(703, "same")] * 300,
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))

    def pack(df):
        return pack_batches(
            df, F.length("text"), context=100, buckets=4, token_budget=512
        ).collect()

    sequences = pack(docs_df)
    token_counts = Counter()
    expected_counts = Counter()
    batches = defaultdict(list)
    for doc_id, text in rows:
        expected_counts[doc_id] += len(text or "") + 1
    for row in sequences:
        token_counts[row.doc_id] += row.n_tokens
        batches[row.batch_id].append(row)
    assert token_counts == expected_counts
    assert sorted(batches) == list(range(len(batches)))
    partial_batch_counts = Counter()
    for batch in batches.values():
        (width,) = {row.padded_length for row in batch}
        assert sorted(row.batch_row for row in batch) == list(range(len(batch)))
        assert max(row.n_tokens for row in batch) <= width <= 512 / len(batch)
        partial_batch_counts[width] += len(batch) < 512 // width
    assert sorted(partial_batch_counts) == find_optimal_bucket_widths(
        Counter(row.n_tokens for row in sequences), 4
    )
    assert max(partial_batch_counts.values()) <= 1
    assert to_multiset(pack(docs_df.repartition(7))) == to_multiset(sequences)


def test_token_counts_match_full_text_encoding(spark):
    random = Random(2)
    long_text = "\n\n".join(
        f"{prose(random, 40, 'south')}.  It's  1,5" for _ in range(900)
    )
    texts = [None, "", " ", "<|endoftext|> 霧", long_text]
    encoding = tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=read_vocabulary(),
        special_tokens={},
    )
    docs_df = documents(spark, enumerate([*texts, " " * 1_200_000]))
    counts = dict(docs_df.select("doc_id", token_count(F.col("text"))).collect())
    assert counts.pop(len(texts)) > 0
    assert counts == {
        n: len(encoding.encode_ordinary(text or "")) for n, text in enumerate(texts)
    }


def test_rejects_token_budget_below_context_length(spark):
    with pytest.raises(InvalidSettingError):
        pack_batches(documents(spark, []), F.lit(1), context=10, token_budget=9)
