"""Tests for task-local and join-based graph algorithms against all-pairs shortest paths."""

from itertools import pairwise, product
from random import Random

import pytest
from pyspark.sql import functions as F

from stocktake.operators.graphs import algorithms
from stocktake.queries.registry import QUERIES
from tests.support import assert_rows, assert_same_rows, run_reference_query, table

EDGE_SCHEMA = "graph string, source string, target string"


def generate_random_edges() -> list[tuple]:
    rng, edges = Random(11), []
    for i, (n_nodes, n_edges) in enumerate(
        [(1, 1), (3, 0), (6, 5), (20, 16), (24, 30), (14, 40)]
    ):
        nodes = [
            f"{letter}{number}"
            for number, letter in zip(range(n_nodes), "ｚ😀aB" * n_nodes)
        ]
        edges += [
            (f"g{i}", rng.choice(nodes), rng.choice(nodes)) for _ in range(n_edges)
        ]
        edges += [(f"g{i}", None, node) for node in rng.choices(nodes, k=3)]
    cyclic_edges = [*pairwise("abcadefgefh"), ("h", "h"), (None, "b")]
    return edges + edges[:20] + [("rings", *edge) for edge in cyclic_edges]


def compute_shortest_distances(edges: list[tuple]) -> tuple[set, dict]:
    """Return the nodes and the shortest path length (at least one edge) for each reachable pair."""
    nodes = {node for _, *endpoints in edges for node in endpoints} - {None}
    hops = {(source, target): 1 for _, source, target in edges if source}
    for via, source, target in product(nodes, repeat=3):
        if (source, via) in hops and (via, target) in hops:
            candidate_hops = hops[source, via] + hops[via, target]
            hops[source, target] = min(
                hops.get((source, target), candidate_hops), candidate_hops
            )
    return nodes, hops


def solve_by_brute_force(algorithm: str, edges: list[tuple]) -> list[tuple]:
    nodes, hops = compute_shortest_distances(edges)
    seeds = {target for _, source, target in edges if source is None}
    paths = hops | {(node, node): 0 for node in nodes}
    if algorithm == "hops_from_each":
        return [(*pair, length) for pair, length in paths.items() if pair[0] in seeds]
    if algorithm == "hops_from_any":
        distances = {
            node: [paths[s, node] for s in seeds if (s, node) in paths]
            for node in nodes
        }
        return [(node, min(lengths)) for node, lengths in distances.items() if lengths]
    if algorithm == "levels":

        def get_level(node):
            if any(
                (node, other) in paths and (other, other) in hops for other in nodes
            ):
                return None
            return max(
                (
                    get_level(target) + 1
                    for _, source, target in edges
                    if source == node
                ),
                default=0,
            )

        return [(node, get_level(node)) for node in nodes]
    if algorithm == "islands":
        undirected = edges + [
            (graph, target, source or target) for graph, source, target in edges
        ]
        hops = compute_shortest_distances(undirected)[1]
    components = {
        a: [b for b in nodes if (a, b) in hops and (b, a) in hops] for a in nodes
    }
    return [
        (node, min(members), len(members))
        for node, members in components.items()
        if members
    ]


@pytest.mark.parametrize(
    "task_links", [1000, 9], ids=["in tasks", "large ones by joins"]
)
@pytest.mark.parametrize(
    "name", ["hops_from_any", "hops_from_each", "islands", "cycles", "levels"]
)
def test_matches_brute_force(spark, monkeypatch, name, task_links):
    monkeypatch.setattr(algorithms, "TASK_LINKS", task_links)
    edges = generate_random_edges()
    expected = [
        (graph, *row)
        for graph in {edge[0] for edge in edges}
        for row in solve_by_brute_force(
            name, [edge for edge in edges if edge[0] == graph]
        )
    ]
    assert_rows(getattr(algorithms, name)(table(spark, EDGE_SCHEMA, edges)), expected)


@pytest.mark.parametrize("task_links", [1000, 4], ids=["one block", "many blocks"])
def test_reachability_spans_graphs(spark, monkeypatch, task_links):
    monkeypatch.setattr(algorithms, "TASK_LINKS", task_links)
    chain = [(f"g{i % 3}", f"n{i}", f"n{i + 1}") for i in range(12)]
    edges = table(
        spark, EDGE_SCHEMA, [*chain, ("g0", "n12", "n4"), ("g1", "unused", "n3")]
    )
    seeds = table(spark, "node string", [("n2",), ("alone",)])

    reachable = algorithms.reachable_across_graphs(edges, seeds).distinct()
    assert_rows(reachable, [("alone",), *[(f"n{i}",) for i in range(2, 13)]])


def test_long_chains_do_not_hit_recursion_limit(spark):
    nodes = [f"n{i:05d}" for i in range(20_000)]
    chain = [("g", *pair) for pair in pairwise(nodes)]

    levels = algorithms.levels(table(spark, EDGE_SCHEMA, chain))
    cycles = algorithms.cycles(
        table(spark, EDGE_SCHEMA, [*chain, ("g", nodes[-1], nodes[0])])
    )

    assert_rows(levels.selectExpr("max(level)"), [(19_999,)])
    assert_rows(
        cycles.groupBy("group_name", "group_size").count(), [(nodes[0], 20_000, 20_000)]
    )


def test_long_chain_traversals_are_distributed_across_partitions(spark):
    nodes = [f"n{i}" for i in range(3001)]
    edges = [
        *[("g", *pair) for pair in pairwise(nodes)],
        *[("g", None, node) for node in nodes],
    ]
    distances = algorithms.hops_from_each(table(spark, EDGE_SCHEMA, edges))
    row_counts = [
        count
        for _, count in distances.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(row_counts) == 3001 * 3002 // 2 and max(row_counts) < 0.7 * sum(
        row_counts
    )


@pytest.mark.parametrize(
    "name", ["used_object_closure", "measure_lineage", "column_change_impact"]
)
def test_large_graph_strategies_match_reference_queries(
    spark, odd_folder, monkeypatch, name
):
    monkeypatch.setattr(algorithms, "TASK_LINKS", 100)
    monkeypatch.setattr(algorithms, "TASK_STEPS", 20)
    assert_same_rows(
        QUERIES[name](spark, odd_folder).toArrow(),
        run_reference_query(name, odd_folder),
    )
