"""Exact top-k inner-product search by distributed histogram selection.

Query blocks are scored against candidate blocks without shuffling the score matrix. Each pass
returns only histograms, which are summed to locate the bin containing each query's kth score. The
next pass subdivides that bin, until it covers a single value. A final pass selects the candidates
that meet this threshold. Shuffles therefore carry only vectors and about k rows per query and
block, and neither is collected to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowguard.errors import InvalidSettingError
from rowguard.session import get_shuffle_partitions
from rowguard.sources.scratch import materialize

_SCORES_AT_ONCE, _QUERIES_AT_ONCE = 2**20, 256
_INT64_INFO = np.iinfo(np.int64)

# Per-row overhead used when sizing blocks, measured in vector components.
_ROW_OVERHEAD = 4


def quantize(embedding: Column, scale: int = 256) -> Column:
    """Quantize each component as floor(scale * x). Return null if any is null, infinite or NaN."""
    values = embedding.cast("array<double>")
    is_finite = F.forall(values, lambda x: F.abs(x) < math.inf)
    return F.when(is_finite, F.transform(values, lambda x: F.floor(x * scale)))


def _iter_matrices_by_dimension(
    vectors: pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Group vectors by dimension and yield the row indices and matrix of each group."""
    lengths = pc.list_value_length(vectors).to_numpy()
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        yield indices, pc.list_flatten(vectors.take(indices)).to_numpy().reshape(
            len(indices), length
        )


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute exact pairwise inner products, clamped to the int64 range.

    Doubles are exact below 2 ** 53. The rare products that could lose precision fall back to
    Python integers.
    """
    common_dim = min(left.shape[1], right.shape[1])
    left = left[:, :common_dim]
    right = right[:, :common_dim]
    left_norms = np.linalg.norm(left, axis=1)
    right_norms = np.linalg.norm(right, axis=1)
    products = left.astype(np.float64) @ right.astype(np.float64).T
    if left_norms.max() * right_norms.max() < 2**52:
        return products.astype(np.int64)
    is_large = np.outer(left_norms, right_norms) >= 2**52
    products = np.where(is_large, 0, products).astype(np.int64)
    for row, column in np.argwhere(is_large):
        exact_product = left[row].astype(object) @ right[column].astype(object)
        products[row, column] = min(
            max(exact_product, _INT64_INFO.min), _INT64_INFO.max
        )
    return products


def _iter_score_batches(
    queries: pa.Table, candidates: pa.Table
) -> Iterator[tuple[pa.Table, np.ndarray, np.ndarray]]:
    """Yield each query batch, its scores for all candidates, and a mask excluding self-matches."""
    if not len(queries) or not len(candidates):
        return
    candidate_groups = list(_iter_matrices_by_dimension(candidates["vector"]))
    candidate_ids = candidates["vec_id"].to_numpy()
    query_states = queries.drop_columns("query_vector")
    batch_size = min(max(1, _SCORES_AT_ONCE // len(candidate_ids)), _QUERIES_AT_ONCE)
    for query_indices, query_matrix in _iter_matrices_by_dimension(
        queries["query_vector"]
    ):
        for start in range(0, len(query_indices), batch_size):
            batch = query_states.take(query_indices[start : start + batch_size])
            scores = np.empty((len(batch), len(candidate_ids)), dtype=np.int64)
            for columns, vectors in candidate_groups:
                scores[:, columns] = _inner_products(
                    query_matrix[start : start + batch_size], vectors
                )
            yield batch, scores, batch["query_id"].to_numpy()[:, None] != candidate_ids


def _build_table(names: list[str], chunks: list[list[np.ndarray]]) -> pa.Table:
    columns = np.concatenate(
        [np.empty((len(names), 0), np.int64), *map(np.stack, chunks)], axis=1
    )
    return pa.table(list(columns), names)


def _compute_score_histograms(
    queries: pa.Table, candidates: pa.Table, shift: int, bins: int
) -> pa.Table:
    """Bin the scores in each query's search range, keeping the top bins covering `wanted` scores."""
    chunks = []
    for batch, scores, mask in _iter_score_batches(queries, candidates):
        query, first_bin, remaining = (
            batch[c].to_numpy() for c in ("query", "first_bin", "wanted")
        )
        bin_offsets = (scores >> shift) - first_bin[:, None]
        mask &= bin_offsets.view(np.uint64) < bins
        bin_offsets += np.arange(len(batch))[:, None] * bins
        counts = np.bincount(bin_offsets[mask], minlength=len(batch) * bins).reshape(
            -1, bins
        )
        counts_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
        row, offset = np.nonzero((counts > 0) & (counts_above < remaining[:, None]))
        chunks.append(
            [query[row], remaining[row], first_bin[row] + offset, counts[row, offset]]
        )
    return _build_table(["query", "wanted", "bin", "count"], chunks)


def _select_top_candidates(queries: pa.Table, candidates: pa.Table) -> pa.Table:
    """Select candidates above each query's kth score, plus up to `wanted` ties by ascending id."""
    candidates = candidates.sort_by("vec_id")
    chunks = []
    for batch, scores, mask in _iter_score_batches(queries, candidates):
        kth_score = batch["bin"].to_numpy()[:, None]
        max_ties = batch["wanted"].to_numpy()[:, None]
        is_tied = mask & (scores == kth_score)
        row, column = np.nonzero(
            mask & (scores > kth_score) | is_tied & (is_tied.cumsum(axis=1) <= max_ties)
        )
        query_keys = [batch[name].to_numpy()[row] for name in ("query", "query_id")]
        chunks.append(
            [*query_keys, candidates["vec_id"].to_numpy()[column], scores[row, column]]
        )
    return _build_table(["query", "query_id", "vec_id", "score"], chunks)


@dataclass(frozen=True)
class _PreparedVectors:
    """Valid vectors with unique row ids, their total size in components, and their maximum norm."""

    rows: DataFrame
    size: int
    norm: float

    @classmethod
    def of(cls, df: DataFrame) -> _PreparedVectors:
        vector = F.col("vector").cast("array<bigint>")
        valid_df = df.filter(
            F.col("vec_id").isNotNull() & F.forall(vector, F.isnotnull)
        )
        row_id = F.monotonically_increasing_id().alias("number")
        indexed_df = materialize(
            valid_df.select(row_id, F.col("vec_id").cast("bigint"), vector)
        )
        squared_norm = F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
        size, max_squared_norm = indexed_df.agg(
            F.sum(F.size(vector) + _ROW_OVERHEAD), F.max(squared_norm)
        ).first()
        return cls(indexed_df, size or 0, math.sqrt(max_squared_norm or 0))


def _map_block_pairs(
    queries: DataFrame,
    candidates: DataFrame,
    num_blocks: tuple[int, int],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to every pair of query block and candidate block."""
    keys = ("query_block", "candidate_block")
    num_partitions = get_shuffle_partitions(queries.sparkSession)

    def replicate_and_group(df: DataFrame, id_column: str, side: int):
        block_id = F.pmod(F.xxhash64(id_column), F.lit(num_blocks[side])).cast("int")
        other_block_ids = F.explode(
            F.sequence(F.lit(0), F.lit(num_blocks[1 - side] - 1))
        )
        replicated = df.withColumn(keys[side], block_id).withColumn(
            keys[1 - side], other_block_ids
        )
        return replicated.repartition(num_partitions, *keys).groupBy(*keys)

    cogrouped = replicate_and_group(queries, "query", 0).cogroup(
        replicate_and_group(candidates, "number", 1)
    )
    return cogrouped.applyInArrow(lambda left, right: func(left, right), schema)


def _find_kth_score_bins(histograms: DataFrame) -> DataFrame:
    """Find the `bin` containing each query's kth score and the count needed from it (`wanted`)."""
    bin_counts = histograms.groupBy("query", "wanted", "bin").agg(
        F.sum("count").alias("count")
    )
    window = Window.partitionBy("query").orderBy(F.desc("bin"))
    remaining = F.col("wanted") - F.sum("count").over(window) + F.col("count")
    top_bins = bin_counts.withColumn("wanted", remaining).filter(F.col("wanted") > 0)
    return top_bins.groupBy("query").agg(
        F.min("bin").alias("bin"), F.min("wanted").alias("wanted")
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    bin_bits: int = 10,
    block_size: int = 2**20,
) -> DataFrame:
    """Return up to `k` top-scoring candidates per query, excluding those with the query's id.

    Both inputs need `vec_id` and an integer `vector`, such as the output of `quantize`. Histograms
    have 2 ** `bin_bits` bins and blocks hold about `block_size` components. Neither setting affects
    the result.

    The output has `query_id`, a 1-based `rank`, `vec_id` and `score`. Ties are broken by ascending
    `vec_id`.

    Rows with a null id, vector or component are dropped. Neither queries nor candidates are
    deduplicated. Vectors of unequal length are treated as zero-padded, and scores are clamped to
    the int64 range. Other columns are ignored. If either input is empty, the result is empty.
    """
    if min(k, block_size) < 1 or not 1 <= bin_bits <= 12:
        raise InvalidSettingError(
            "k and the block size must be positive, and bin_bits from 1 to 12"
        )
    query_set = _PreparedVectors.of(queries)
    candidate_set = _PreparedVectors.of(candidates)
    num_blocks = tuple(
        max(1, math.ceil(side.size / block_size)) for side in (query_set, candidate_set)
    )
    # By the Cauchy-Schwarz inequality, every score fits in this many bits plus a sign bit.
    magnitude_bits = min(
        int(query_set.norm * candidate_set.norm * 1.001).bit_length(), 63
    )
    query_vectors = query_set.rows.toDF("query", "query_id", "query_vector")
    state = query_vectors.withColumns(
        {
            "first_bin": F.lit(-(2 ** (bin_bits - 1))).cast("bigint"),
            "wanted": F.lit(k).cast("bigint"),
        }
    )
    for shift in range(magnitude_bits // bin_bits * bin_bits, -1, -bin_bits):
        compute_histograms = partial(
            _compute_score_histograms, shift=shift, bins=2**bin_bits
        )
        schema = "query bigint, wanted bigint, bin bigint, count bigint"
        kth_bins = _find_kth_score_bins(
            _map_block_pairs(
                state, candidate_set.rows, num_blocks, compute_histograms, schema
            )
        )
        next_ranges = kth_bins.withColumn("first_bin", F.shiftleft("bin", bin_bits))
        state = materialize(query_vectors.join(next_ranges, "query"))
    schema = "query bigint, query_id bigint, vec_id bigint, score bigint"
    top_candidates = _map_block_pairs(
        state, candidate_set.rows, num_blocks, _select_top_candidates, schema
    )
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    )
    ranked = top_candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.filter(F.col("rank") <= k)
