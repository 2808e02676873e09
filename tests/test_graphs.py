"""Test iterative graph algorithms against a reference breadth-first search."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest

from rowguard.operators import graphs
from rowguard.sources import scratch
from rowguard.operators.groups import nested_users
from rowguard.schemas import GROUP_MEMBERS
from tests.support import to_multiset, make_dataframe

EDGES_SCHEMA = "source string, target string"


def make_chain_edges(length):
    return [(f"n{n:04}", f"n{n + 1:04}") for n in range(length)]


def tangle(seed):
    rng = Random(seed)
    return [(f"n{rng.randrange(60):04}", f"n{rng.randrange(60):04}") for _ in range(70)]


GRAPHS = {
    "long chain": make_chain_edges(150),
    "cycle with a loop and repeats": [
        *make_chain_edges(6) * 2,
        ("n0006", "n0000"),
        ("n0003", "n0003"),
    ],
    "hub": [("n0000", f"n{n:04}") for n in range(500)] + [(None, "n0001")],
    "tangle": tangle(3),
}


def compute_shortest_distances(start, edges):
    neighbours = defaultdict(set)
    for source, target in edges:
        if source is not None and target is not None:
            neighbours[source].add(target)
    distances, frontier, hops = {}, {start}, 0
    while frontier:
        distances.update(dict.fromkeys(frontier, hops))
        frontier = set().union(*(neighbours[node] for node in frontier)) - set(
            distances
        )
        hops += 1
    return distances


def get_nodes(edges):
    return {node for edge in edges if edge[0] != edge[1] for node in edge} - {None}


@pytest.fixture(params=GRAPHS)
def edges(request):
    return GRAPHS[request.param]


def test_connected_components(spark, edges):
    nodes_by_component = defaultdict(list)
    for node, component in graphs.connected_components(
        make_dataframe(spark, EDGES_SCHEMA, edges)
    ).collect():
        nodes_by_component[component].append(node)
    undirected_edges = edges + [(target, source) for source, target in edges]
    expected = {
        tuple(sorted(compute_shortest_distances(node, undirected_edges)))
        for node in get_nodes(edges)
    }
    assert to_multiset(map(sorted, nodes_by_component.values())) == to_multiset(
        expected
    )


def test_shortest_paths(spark, edges):
    expected = [
        (source, target, hops)
        for source in get_nodes(edges)
        for target, hops in compute_shortest_distances(source, edges).items()
        if hops > 0
    ]
    edges_df = make_dataframe(spark, EDGES_SCHEMA, edges)
    assert to_multiset(
        graphs.shortest_paths(edges_df, edges_df.select("source").toDF("node"))
    ) == to_multiset(expected)


def test_nested_group_intermediates_are_bounded_by_membership_count(spark, monkeypatch):
    row_counts = []
    original_materialize_all = graphs.materialize_all

    def materialize_and_count(*dfs):
        materialized_dfs = original_materialize_all(*dfs)
        row_counts.extend(df.count() for df in materialized_dfs)
        return materialized_dfs

    monkeypatch.setattr(graphs, "materialize_all", materialize_and_count)
    memberships = [
        *((str(n), "group", str(n + 1)) for n in range(499)),
        ("499", "user", "ann"),
    ]
    users_df = nested_users(make_dataframe(spark, GROUP_MEMBERS, memberships))
    assert to_multiset(users_df) == to_multiset(
        (str(n), "ann", 500 - n) for n in range(500)
    )
    assert max(row_counts) <= 500 and len(row_counts) <= 2 * 11


def test_nearest_origins(spark, edges):
    origins = ["n0000", "n0004", "n0011", "n0020"]
    candidates_by_node = defaultdict(list)
    for origin in origins:
        for node, hops in compute_shortest_distances(origin, edges).items():
            candidates_by_node[node].append((hops, origin))
    origins_df = make_dataframe(spark, "node string", [[origin] for origin in origins])
    nearest_df = graphs.find_nearest_origins(
        make_dataframe(spark, EDGES_SCHEMA, edges), origins_df
    )
    assert to_multiset(nearest_df) == to_multiset(
        (node, *min(candidates)) for node, candidates in candidates_by_node.items()
    )


def test_long_chain_converges_in_few_iterations(spark, monkeypatch):
    calls = []
    original_materialize = graphs.materialize
    for module in (graphs, scratch):
        monkeypatch.setattr(
            module,
            "materialize",
            lambda df: calls.append(1) or original_materialize(df),
        )
    origins_df = make_dataframe(spark, "node string", [["n0000"]])
    nearest_df = graphs.find_nearest_origins(
        make_dataframe(spark, EDGES_SCHEMA, make_chain_edges(2000)), origins_df
    )
    assert nearest_df.filter("node = 'n2000'").first().hops == 2000
    assert len(calls) <= 25
