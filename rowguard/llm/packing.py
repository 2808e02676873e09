"""Build training batches from length buckets whose boundaries minimise padding.

Every sequence is padded to the width of its bucket. The widths are chosen by dynamic programming
over the exact histogram of sequence lengths, whose size is bounded by the context length.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Mapping
from itertools import accumulate

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowguard.errors import InvalidSettingError
from rowguard.llm.arrays import counts_to_offsets
from rowguard.llm.rows import floor_div, with_offsets
from rowguard.sources.scratch import materialize

CONTEXT, BUCKETS, TOKEN_BUDGET = 4096, 16, 65536

_SEQUENCE_COLUMNS = ("doc_id", "token_start", "n_tokens")


def find_optimal_bucket_widths(histogram: Mapping[int, int], buckets: int) -> list[int]:
    """Return up to `buckets` ascending widths that minimise padding for a length histogram.

    `cost[j]` is the minimum padded size of the j shortest lengths using the buckets so far. The
    optimal start of the last bucket is non-decreasing in j, so each layer is computed by divide
    and conquer.
    """
    lengths = sorted(histogram)
    offsets = counts_to_offsets(
        np.array([histogram[length] for length in lengths], dtype=np.int64)
    )
    cost = offsets * np.array([0, *lengths])
    layers = []
    for _ in range(min(buckets, len(lengths)) - 1):
        next_cost, starts = cost.copy(), [0] * len(cost)
        stack = [(1, len(lengths), 0, len(lengths) - 1)]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low <= high:
                end = (low + high) // 2
                candidates = slice(min_start, min(max_start + 1, end))
                costs = (
                    cost[candidates]
                    + (offsets[end] - offsets[candidates]) * lengths[end - 1]
                )
                starts[end], next_cost[end] = (
                    min_start + int(costs.argmin()),
                    costs.min(),
                )
                stack.append((low, end - 1, min_start, starts[end]))
                stack.append((end + 1, high, starts[end], max_start))
        cost = next_cost
        layers.append(starts)
    ends = [len(lengths)]
    for starts in reversed(layers):
        ends.append(starts[ends[-1]])
    return [lengths[end - 1] for end in reversed(ends) if end]


def _document_key(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "text").alias("document_key")


def _sequence_key() -> Column:
    return F.xxhash64("document_key", "token_start").alias("shuffle_key")


def _sequence_starts(total_tokens: Column, context: int) -> Column:
    return F.sequence(F.lit(0), total_tokens - 1, F.lit(context))


def _split_into_sequences(
    docs: DataFrame, n_tokens: Column, context: int, seed: int
) -> DataFrame:
    total_tokens = F.greatest(n_tokens.cast("bigint"), F.lit(0)) + 1
    doc_lengths = docs.select(
        "doc_id", total_tokens.alias("total"), _document_key(seed)
    )
    starts = F.explode(_sequence_starts(F.col("total"), context))
    return (
        materialize(doc_lengths)
        .withColumn("token_start", starts)
        .select(
            "doc_id",
            "token_start",
            F.least(F.col("total") - F.col("token_start"), F.lit(context)).alias(
                "n_tokens"
            ),
            _sequence_key(),
        )
    )


def _validate_batch_settings(context: int, buckets: int, token_budget: int) -> None:
    if not 1 <= context <= token_budget or buckets < 1:
        raise InvalidSettingError(
            "there must be a bucket, and a batch must hold a whole context"
        )


def _assign_batches(
    sequences: DataFrame, context: int, buckets: int, token_budget: int
) -> DataFrame:
    """Assign each sequence a bucket, batch and batch row, and drop its `shuffle_key`."""
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    widths = find_optimal_bucket_widths(histogram, buckets) or [context]
    counts = [0] * len(widths)
    for length, count in histogram.items():
        counts[bisect_left(widths, length)] += count
    batch_counts = (
        -(-count // (token_budget // width)) for count, width in zip(counts, widths)
    )
    first_batch_id = F.lit(list(accumulate(batch_counts, initial=0)))[F.col("bucket")]

    bucket = F.size(F.filter(F.lit(widths), lambda width: width < F.col("n_tokens")))
    indexed = with_offsets(
        sequences.withColumn("bucket", bucket), "bucket", F.lit(1), _SEQUENCE_COLUMNS
    )
    width = F.lit(widths)[F.col("bucket")]
    batch_size = floor_div(F.lit(token_budget), width)
    return indexed.select(
        *sequences.drop("shuffle_key").columns,
        "bucket",
        width.alias("padded_length"),
        (first_batch_id + floor_div(F.col("offset"), batch_size)).alias("batch_id"),
        (F.col("offset") % batch_size).cast("int").alias("batch_row"),
    )


def pack_batches(
    docs: DataFrame,
    n_tokens: Column,
    *,
    context: int = CONTEXT,
    buckets: int = BUCKETS,
    token_budget: int = TOKEN_BUDGET,
    seed: int = 0,
) -> DataFrame:
    """Assign all tokens of `docs` (`doc_id`, `text`) to batches of at most `token_budget` tokens.

    `n_tokens` is a document's token count; one is added for the end token. Documents longer than
    `context` are split into several sequences rather than truncated. Each bucket's sequences are
    shuffled and grouped into batches that fit the budget, padding included. Only the last batch of
    a bucket may be partial.

    Returns one row per sequence: `doc_id`, `token_start`, `n_tokens`, `bucket`, `padded_length`,
    `batch_id` (consecutive from 0) and `batch_row`.

    A null or empty text becomes a one-token sequence. Duplicate rows are each packed, and ids may
    be null. Ties between bucket boundaries resolve to the lower ones. Other columns are ignored,
    and empty input returns no rows.
    """
    _validate_batch_settings(context, buckets, token_budget)
    return _assign_batches(
        _split_into_sequences(docs, n_tokens, context, seed),
        context,
        buckets,
        token_budget,
    )


def build_padded_batches(
    docs: DataFrame,
    token_ids: Column,
    end_token: int,
    *,
    context: int = CONTEXT,
    buckets: int = BUCKETS,
    token_budget: int = TOKEN_BUDGET,
    seed: int = 0,
) -> DataFrame:
    """Build padded batches of `token_ids` using the same layout as `pack_batches`.

    Returns one row per batch: `batch_id`, `bucket`, `padded_length`, the `input_ids` matrix, and
    `doc_ids`, `token_starts` and `lengths` with one entry per matrix row. `end_token` is appended
    to every document, counts towards its length, and is also the padding token. Edge cases are
    handled as in `pack_batches`.
    """
    _validate_batch_settings(context, buckets, token_budget)
    ids, eos = F.col("ids"), F.lit(end_token)
    ids_with_eos = F.array_append(F.coalesce(token_ids, F.array()), eos)
    # Slice before exploding to avoid copying a long document for each of its sequences.
    chunks = F.transform(
        _sequence_starts(F.size(ids).cast("bigint"), context),
        lambda start: F.struct(start, F.slice(ids, (start + 1).cast("int"), context)),
    )
    sequences = materialize(
        docs.select("doc_id", ids_with_eos.alias("ids"), _document_key(seed))
        .select("doc_id", "document_key", F.inline(chunks).alias("token_start", "ids"))
        .select(
            "doc_id", "token_start", F.size(ids).alias("n_tokens"), _sequence_key(), ids
        )
    )
    padding = F.array_repeat(eos, F.col("padded_length") - F.col("n_tokens"))
    assigned = _assign_batches(sequences, context, buckets, token_budget)
    row = F.struct("batch_row", *_SEQUENCE_COLUMNS, F.concat(ids, padding).alias("ids"))
    batches = assigned.groupBy("batch_id", "bucket", "padded_length").agg(
        F.sort_array(F.collect_list(row)).alias("rows")
    )
    names = zip(
        ("input_ids", "doc_ids", "token_starts", "lengths"), ("ids", *_SEQUENCE_COLUMNS)
    )
    return batches.withColumns(
        {name: F.col("rows")[field] for name, field in names}
    ).drop("rows")
