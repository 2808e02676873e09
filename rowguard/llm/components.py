"""Connected components for graphs with integer node IDs, contracted per partition first."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rowguard.operators.graphs import connected_components
from rowguard.sources.scratch import materialize


def min_reachable_nodes(
    node_count: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable node ID for each node from 0 to `node_count` - 1."""
    parents = np.arange(node_count)
    while len(sources):
        np.minimum.at(
            parents, np.maximum(sources, targets), np.minimum(sources, targets)
        )
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        roots_differ = parents[sources] != parents[targets]
        sources = parents[sources[roots_differ]]
        targets = parents[targets[roots_differ]]
    return parents


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [np.stack([batch["source"], batch["target"]]) for batch in batches]
    if endpoints:
        nodes, node_indices = np.unique(
            np.concatenate(endpoints, axis=1), return_inverse=True
        )
        roots = nodes[min_reachable_nodes(len(nodes), *node_indices.reshape(2, -1))]
        yield pa.record_batch({"source": nodes, "target": roots})


def find_components(edges: DataFrame, edges_per_task: int = 2**20) -> DataFrame:
    """Label each `node` with a representative node of its `component`, dropping self-loops first.

    Each task contracts a bounded partition of the edges (`source`, `target`) into star graphs.
    Stars from different partitions are then merged by distributed contraction.
    """
    edges = materialize(edges.filter("source != target"))
    num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
    star_edges = edges.repartition(num_partitions).mapInArrow(
        _contract_edges, "source bigint, target bigint"
    )
    return materialize(
        connected_components(star_edges)
        if num_partitions > 1
        else star_edges.toDF("node", "component")
    )
