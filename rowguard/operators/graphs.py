"""Iterative graph algorithms. Edges are rows with the columns `source` and `target`.

Every algorithm runs to convergence, regardless of graph depth. Each iteration uses only
aggregations and lookup joins, so a high-degree node is never collected into a single task, and
is materialized to shared storage to truncate lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowguard.operators.joins import hot_key_join, lookup_join, one_to_one_join
from rowguard.sources.scratch import materialize, materialize_all

_LONGEST_PATH = 2**31 - 1


def _drop_self_loops(edges: DataFrame) -> DataFrame:
    return edges.filter(F.col("source") != F.col("target"))


def _relabel_nodes(rows: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in `column` with its component; unmapped nodes are left unchanged."""
    joined = lookup_join(rows, components.toDF("node", "_new_name"), {"node": column})
    return joined.withColumn(column, F.coalesce("_new_name", column)).drop("_new_name")


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours (by name for seed 0, else hash)."""

    def sort_key(endpoint: str) -> Column:
        rank = F.xxhash64(F.lit(seed), endpoint) if seed else F.lit(0)
        return F.struct(rank.alias("rank"), F.col(endpoint).alias("node"))

    min_endpoint = F.least(sort_key("source"), sort_key("target")).alias("lower_end")
    endpoints = edges.select(
        F.explode(F.array("source", "target")).alias("node"), min_endpoint
    )
    return endpoints.groupBy("node").agg(F.min("lower_end")["node"].alias("component"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the connected `component` of each `node` that shares an edge with another node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into its
    minimum neighbour, which shrinks each component by a constant factor, so the iteration count
    is logarithmic. Each ordering is used for two iterations, enough to collapse a star of any
    size. Orderings are hash-based, so task retries are deterministic.
    """
    edges = materialize(_drop_self_loops(edges).distinct())
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        mappings.append(
            materialize(_find_min_neighbours(edges, seed=len(mappings) // 2))
        )
        contracted = _relabel_nodes(
            _relabel_nodes(edges, "source", mappings[-1]), "target", mappings[-1]
        )
        edges = materialize(_drop_self_loops(contracted).distinct())
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = _relabel_nodes(mapping, "component", components)
    return components


def cluster_by_shared_value(memberships: DataFrame) -> DataFrame:
    """Cluster the `member`s that share a non-null `value`, directly or transitively.

    Returns each distinct `member` with its `cluster` (the smallest member) and `cluster_size`.
    Members that share a value link to one representative, not pairwise, so the edge count stays
    linear.
    """
    non_null = memberships.filter(F.col("value").isNotNull())
    min_member = F.min("member")
    is_shared = F.min("member") != F.max("member")
    representatives = (
        non_null.groupBy("value")
        .agg(F.when(is_shared, min_member).alias("target"))
        .dropna()
    )
    edges = hot_key_join(non_null, materialize(representatives), "value", "inner")
    components = materialize(
        connected_components(edges.select(F.col("member").alias("source"), "target"))
    )
    component_stats = components.groupBy("component").agg(
        F.min("node").alias("cluster"), F.count("*").alias("cluster_size")
    )
    clustered = lookup_join(components, component_stats, "component")
    members = memberships.select("member").distinct()
    return one_to_one_join(members, clustered, {"node": "member"}).select(
        "member",
        F.coalesce("cluster", "member").alias("cluster"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def _shortcut_single_parent_edges(edges: DataFrame) -> DataFrame:
    """Extend each edge back to its source's parent if there is exactly one (pointer jumping).

    Edges that can no longer improve a distance are dropped.
    """
    parents = edges.groupBy(F.col("target").alias("node")).agg(
        F.min("source").alias("parent"),
        F.min("length").alias("extra"),
        F.count("*").alias("n"),
    )
    has_single_parent = F.col("n") == 1
    shortcuts = lookup_join(edges, parents, {"node": "source"}, "inner").select(
        F.when(has_single_parent, F.col("parent"))
        .otherwise(F.col("source"))
        .alias("source"),
        "target",
        (
            F.col("length") + F.when(has_single_parent, F.col("extra")).otherwise(0)
        ).alias("length"),
    )
    # Edge lengths on a cycle double indefinitely, so prune edges longer than any possible path.
    pruned = _drop_self_loops(shortcuts).filter(F.col("length") <= _LONGEST_PATH)
    return pruned.groupBy("source", "target").agg(F.min("length").alias("length"))


def _propagate_distances(
    edges: DataFrame, origins: DataFrame, *, per_origin: bool
) -> DataFrame:
    """Return each reachable `node` with its minimum (`hops`, `origin`), overall or per origin.

    Edges are relaxed until no distance improves. After each iteration they are shortcut past
    single-parent nodes, so long chains converge in a logarithmic number of iterations and the
    edge count never grows.
    """
    edges = (
        _drop_self_loops(edges).distinct().withColumn("length", F.lit(1).cast("bigint"))
    )
    edges = materialize(edges)
    zero_distance = F.struct(
        F.lit(0).cast("bigint").alias("hops"), F.col("node").alias("origin")
    )
    distances = origins.select("node", zero_distance.alias("best"))
    while True:
        hops = (F.col("best.hops") + F.col("length")).alias("hops")
        candidates = lookup_join(edges, distances, {"node": "source"}, "inner").select(
            F.col("target").alias("node"), F.struct(hops, "best.origin").alias("best")
        )
        previous = distances.withColumn("before", F.col("best"))
        updated = (
            previous.unionByName(candidates, allowMissingColumns=True)
            .groupBy(["node", "best.origin"] if per_origin else ["node"])
            .agg(F.min("best").alias("best"), F.min("before").alias("before"))
        )
        updated, edges = materialize_all(updated, _shortcut_single_parent_edges(edges))
        distances = updated.select("node", "best")
        if updated.filter(~F.col("best").eqNullSafe(F.col("before"))).isEmpty():
            return distances.select("node", "best.*").withColumn(
                "hops", F.col("hops").cast("int")
            )


def shortest_paths(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return the minimum `hops` from each `node` in `origins` (`source`) to each other `target`.

    Only paths that start at an origin are tracked, so the cost scales with the size of the result.
    """
    distances = _propagate_distances(
        edges, origins.select("node").distinct(), per_origin=True
    )
    return _drop_self_loops(
        distances.select("origin", "node", "hops").toDF("source", "target", "hops")
    )


def find_nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each reachable `node` with its nearest `origin` (smallest on ties) and `hops`."""
    edges = lookup_join(edges, origins, {"node": "target"}, "left_anti")
    return _propagate_distances(edges, origins, per_origin=False)
