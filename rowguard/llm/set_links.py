"""Exact Jaccard similarity linking of candidate sets, without enumerating candidate pairs.

Candidates are grouped into neighbourhoods: a `pivot` and the `node`s that share a bucket with it.
Two nodes only need to be compared if they share a neighbourhood.

1. Split each neighbourhood into blocks of bounded size. A task compares the full sets of a block
   and its pivot, and returns only a spanning forest. With linear work, this resolves every
   single-block neighbourhood and every larger one whose nodes all end up in one component.
2. Apply a prefix filter to the unresolved neighbourhoods, such as pages that share a long passage.
   Similar sets must share one of their rarest shingles, so these neighbourhoods can be partitioned
   into candidate groups (families) without losing a link.
3. In each family, compare the blocks outside its largest component with all other blocks. Only
   this step can be quadratic, when very many sets all fall just below the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowguard.llm.arrays import enumerate_groups, group_sums, random_uint64, iter_slices
from rowguard.llm.components import find_components, min_reachable_nodes
from rowguard.llm.minmax_hash import MinMaxHash, shingle_sets
from rowguard.llm.rows import ceil_div
from rowguard.operators.joins import hot_key_join, lookup_join
from rowguard.session import get_shuffle_partitions
from rowguard.sources.scratch import materialize

# A set occupies ceil(n_shingles / _SHINGLES_PER_SLOT) slots in a block.
_SHINGLES_PER_SLOT = 1024

_COLUMN_BATCH_SIZE = 2048


def _intersection_sizes(sets: list[np.ndarray]) -> np.ndarray:
    """Compute intersection sizes between different sets by multiplying membership matrices.

    Shingles that occur in the same sets share one weighted column, keeping the matrices narrow.
    """
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    shingles = shingles[order]
    set_ids = set_ids[order]
    starts = np.flatnonzero(np.concatenate(([True], shingles[1:] != shingles[:-1])))
    counts = np.diff(starts, append=len(shingles))
    signatures = group_sums(random_uint64(len(sets), seed=0)[set_ids], counts)
    shared = np.flatnonzero(counts > 1)
    _, unique_idx, weights = np.unique(
        signatures[shared], return_index=True, return_counts=True
    )
    intersections = np.zeros((len(sets), len(sets)))
    for offset in range(0, len(unique_idx), _COLUMN_BATCH_SIZE):
        shingle_idx = shared[unique_idx[offset : offset + _COLUMN_BATCH_SIZE]]
        column, position = enumerate_groups(counts[shingle_idx])
        membership = np.zeros((len(sets), len(shingle_idx)))
        membership[set_ids[starts[shingle_idx][column] + position], column] = 1
        intersections += (
            membership * weights[offset : offset + _COLUMN_BATCH_SIZE]
        ) @ membership.T
    return intersections.astype(np.int64)


def _iter_shingle_sets(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[tuple[int, int, np.ndarray]]:
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_slices(batch["text"])
    ):
        shingles, sizes = shingle_sets(rows["text"], width)
        sets = np.split(shingles, np.cumsum(sizes)[:-1])
        yield from zip(rows["tile"].to_pylist(), rows["node"].to_pylist(), sets)


def _build_spanning_forests(
    batches: Iterator[pa.RecordBatch], width: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    for _, tile_rows in groupby(_iter_shingle_sets(batches, width), itemgetter(0)):
        _, nodes, sets = zip(*tile_rows)
        nodes = np.array(nodes)
        sizes = np.array(list(map(len, sets)))
        intersections = _intersection_sizes(sets)
        unions = sizes[:, None] + sizes - intersections
        adjacency = (
            intersections * threshold.denominator >= unions * threshold.numerator
        )
        roots = nodes[min_reachable_nodes(len(nodes), *np.nonzero(adjacency))]
        if (is_non_root := roots != nodes).any():
            yield pa.record_batch(
                {"source": nodes[is_non_root], "target": roots[is_non_root]}
            )


def _slot_count() -> Column:
    return ceil_div(F.col("n_shingles"), _SHINGLES_PER_SLOT)


def _block_index(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(block_count_col))


def _has_several_components() -> Column:
    return (F.min("component") != F.max("component")).alias("is_open")


@dataclass(frozen=True)
class SimilarityLinker:
    """Links the `texts` (`node`, `text`) whose shingle sets have at least `threshold` similarity.

    Texts are shuffled instead of shingle hashes because they compress to half the size. A block
    holds about `block_size` sets, or fewer if they are large. Block size does not affect the result.
    """

    texts: DataFrame
    hashing: MinMaxHash
    threshold: Fraction
    block_size: int

    def components(self, neighbours: DataFrame) -> DataFrame:
        """Return the `component` of each linked `node` in `neighbours` (pivot, node, n_shingles)."""
        block_counts = materialize(
            neighbours.groupBy("pivot").agg(self._blocks(F.sum(_slot_count())))
        )
        members = lookup_join(neighbours, block_counts, "pivot", "inner")
        block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        assignments = members.select(
            "pivot", _block_index("blocks").alias("block"), "node"
        ).union(block_counts.select("pivot", block_ids, "pivot"))
        components = find_components(
            self._links(assignments, F.xxhash64("pivot", "block"))
        )
        if (multi_block := block_counts.filter(F.col("blocks") > 1)).isEmpty():
            return components
        unresolved = self._crowds(
            lookup_join(neighbours, multi_block, "pivot", "left_semi"), components
        )
        if unresolved.isEmpty():
            return components
        families = lookup_join(unresolved, self._families(unresolved), "node", "inner")
        families = materialize(
            families.withColumn("family", F.xxhash64("pivot", "family"))
        )
        links = self._links(
            self._remaining_seats(families), F.xxhash64("family", "low", "high")
        )
        return find_components(links.union(components))

    def _blocks(self, num_slots: Column, alias: str = "blocks") -> Column:
        return ceil_div(num_slots, self.block_size).alias(alias)

    def _links(self, assignments: DataFrame, tile: Column) -> DataFrame:
        """Return a spanning forest of the similarity graph within each tile."""
        tile_texts = lookup_join(
            assignments.select(tile.alias("tile"), "node"), self.texts, "node", "inner"
        )
        tiles = tile_texts.repartition(
            get_shuffle_partitions(assignments.sparkSession), "tile"
        )
        link_fn = partial(
            _build_spanning_forests,
            width=self.hashing.shingle_words,
            threshold=self.threshold,
        )
        return tiles.sortWithinPartitions("tile").mapInArrow(
            link_fn, "source bigint, target bigint"
        )

    @staticmethod
    def _crowds(neighbours: DataFrame, components: DataFrame) -> DataFrame:
        """Return the unresolved neighbourhoods, whose nodes still span more than one `component`."""
        labelled = lookup_join(neighbours, components, "node")
        labelled = materialize(
            labelled.withColumn("component", F.coalesce("component", "node"))
        )
        unresolved_pivots = (
            labelled.groupBy("pivot").agg(_has_several_components()).filter("is_open")
        )
        return materialize(
            lookup_join(labelled, unresolved_pivots, "pivot", "left_semi")
        )

    def _families(self, unresolved: DataFrame) -> DataFrame:
        """Assign a `family` to each `node` that may have more links. These never cross families.

        Uses the prefix filter of Xiao, Wang, Lin and Yu (2008). With shingles ordered from rare to
        common, the short prefix of the smaller set in a similar pair overlaps the other's long prefix.
        """
        nodes = materialize(
            unresolved.select("node", "component", "n_shingles").distinct()
        )
        shingles = self.hashing.shingles(F.col("text")).alias("shingles")
        texts = hot_key_join(self.texts, nodes, "node", "inner")
        sets = materialize(texts.select(*nodes.columns, shingles))
        node_shingles = sets.select(
            *nodes.columns, F.explode("shingles").alias("shingle")
        )
        shared_counts = (
            node_shingles.groupBy("shingle").count().filter(F.col("count") > 1)
        )
        node_window = Window.partitionBy("node")
        set_size = F.col("n_shingles")
        rank_from_end = F.row_number().over(
            node_window.orderBy(F.desc("count"), "shingle")
        )
        numerator = self.threshold.numerator
        denominator = self.threshold.denominator
        in_long_prefix = F.col("from_end") * denominator >= set_size * numerator
        in_short_prefix = (
            F.col("from_end") * (denominator + numerator) >= set_size * 2 * numerator
        )
        shared_shingles = lookup_join(node_shingles, shared_counts, "shingle", "inner")
        prefixes = materialize(
            shared_shingles.withColumn("from_end", rank_from_end.cast("bigint")).filter(
                in_long_prefix
            )
        )
        shingle_targets = prefixes.groupBy("shingle").agg(
            F.min(F.when(in_short_prefix, F.col("node"))).alias("target"),
            _has_several_components(),
        )
        edges = lookup_join(
            prefixes, shingle_targets.filter("is_open").dropna(), "shingle", "inner"
        )
        edges = edges.select(F.col("node").alias("source"), "target").distinct()
        return find_components(edges).toDF("node", "family")

    def _remaining_seats(self, families: DataFrame) -> DataFrame:
        """Assign nodes to block pairs (`low`, `high`), with `low` outside the largest component."""
        slot_counts = families.groupBy("family", "component").agg(
            F.sum(_slot_count()).alias("places")
        )
        layouts = slot_counts.groupBy("family").agg(
            F.max(F.struct("places", "component"))["component"].alias("largest"),
            self._blocks(F.max("places"), "inner_blocks"),
            self._blocks(F.sum("places") - F.max("places"), "outer_blocks"),
        )
        num_outer = F.col("outer_blocks")
        in_largest = F.col("component") == F.col("largest")
        block = F.when(in_largest, num_outer + _block_index("inner_blocks"))
        block = block.otherwise(_block_index("outer_blocks"))
        num_pairs = F.when(in_largest, num_outer).otherwise(
            num_outer + F.col("inner_blocks")
        )
        return (
            lookup_join(families, layouts.filter(num_outer > 0), "family", "inner")
            .withColumn("partner", F.explode(F.sequence(F.lit(0), num_pairs - 1)))
            .withColumns(
                {"low": F.least(block, "partner"), "high": F.greatest(block, "partner")}
            )
        )
