"""Shortest paths, cycles, connected components and topological levels for many graphs in parallel.

The input is a DataFrame of links with string columns `graph`, `source` and `target`. A row with a
null `source` is a marker rather than an edge: it declares its `target` as a node or start node.

Each dataset is a separate graph, typically with a few hundred edges but long paths. Iterative joins
would shuffle every graph once per hop of the longest path, so graphs are first split by size. Those
with at most `TASK_LINKS` links are shuffled once and solved within a task; larger ones use
distributed joins. Both strategies are exact and return the same rows.
"""

from collections.abc import Callable
from itertools import count
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktake.operators.graphs import by_joins, in_task
from stocktake.sources.scratch import checkpoint, materialize

TASK_LINKS = 200_000

# Target number of steps per task. Searching from each start node can take starts * edges steps.
TASK_STEPS = 2_000_000

# Edges into visited nodes are filtered on read; the rest are rematerialized after this many passes.
_PASSES_PER_TABLE = 8

_HOPS_SCHEMA = "node string, hops int"
_GROUPS_SCHEMA = "node string, group_name string, group_size bigint"


def marker_links(df: DataFrame, graph_column: str, node: Column | str) -> DataFrame:
    """Build marker links (rows with a null `source`) for the given nodes."""
    markers_df = df.select(graph_column, F.lit(None).cast("string"), node)
    return markers_df.toDF("graph", "source", "target")


def _large_graphs(links: DataFrame) -> DataFrame:
    return links.groupBy("graph").count().filter(f"count > {TASK_LINKS}")


def _solve(
    links: DataFrame,
    columns: str,
    local_solver: in_task.Solver,
    distributed_solver: Callable[[DataFrame], DataFrame],
    run: Callable[[DataFrame, in_task.Solver, str], DataFrame] = in_task.solve,
) -> DataFrame:
    links = checkpoint(links.select("graph", "source", "target").distinct())
    if _large_graphs(links).isEmpty():
        return run(links, local_solver, columns)
    large_graphs_df = materialize(_large_graphs(links), "large-graphs")
    local_result_df = run(
        links.join(large_graphs_df, "graph", "left_anti"), local_solver, columns
    )
    return local_result_df.unionByName(
        distributed_solver(
            materialize(links.join(large_graphs_df, "graph", "left_semi"))
        )
    )


def _solve_in_shards(
    links: DataFrame, solver: in_task.Solver, columns: str
) -> DataFrame:
    """Solve each graph in shards of about `TASK_STEPS` steps.

    Start nodes are hash-partitioned across the shards, and edges are replicated to all of them.
    """
    steps_expr = "count_if(source IS NULL) * count(source) AS steps"
    costs_df = materialize(
        links.groupBy("graph").agg(F.expr(steps_expr)), "graph-loads"
    )
    num_tasks = ceil((costs_df.agg(F.sum("steps")).first()[0] or 0) / TASK_STEPS)
    num_shards_expr = f"greatest(ceil(steps / {TASK_STEPS}), 1)"
    shard_ids_expr = f"if(source IS NULL, array(pmod(hash(target), {num_shards_expr})), sequence(0, {num_shards_expr} - 1))"
    sharded_df = links.join(costs_df, "graph").withColumn(
        "share", F.explode(F.expr(shard_ids_expr))
    )
    parallelism = links.sparkSession.sparkContext.defaultParallelism
    return in_task.solve(sharded_df, solver, columns, max(num_tasks, parallelism))


def hops_from_any(links: DataFrame) -> DataFrame:
    """Return each `node` reachable from the marked nodes, with the minimum `hops` from any."""
    return _solve(links, _HOPS_SCHEMA, in_task.hops_from_any, by_joins.hops_from_any)


def hops_from_each(links: DataFrame) -> DataFrame:
    """Return the minimum `hops` from each marked `start` to itself and every reachable `node`."""
    solvers = in_task.hops_from_each, by_joins.hops_from_each
    return _solve(
        links, f"start string, {_HOPS_SCHEMA}", *solvers, run=_solve_in_shards
    )


def islands(links: DataFrame) -> DataFrame:
    """Return each `node` with the smallest node name and size of its weakly connected component."""
    return _solve(links, _GROUPS_SCHEMA, in_task.islands, by_joins.islands)


def cycles(links: DataFrame) -> DataFrame:
    """Return each `node` on a cycle, with the name and size of its strongly connected component.

    Each component is named after its smallest node.
    """

    def trim_and_find_cycles(large_df: DataFrame) -> DataFrame:
        """Recheck graph sizes while trimming is effective; the remainder usually fits one task."""
        trimmed_df = by_joins.trim_dangling_edges(large_df)
        return (
            cycles(trimmed_df)
            if trimmed_df.count() < 0.9 * large_df.count()
            else by_joins.cycles(trimmed_df)
        )

    return _solve(links, _GROUPS_SCHEMA, in_task.cycles, trim_and_find_cycles)


def levels(links: DataFrame) -> DataFrame:
    """Return each node's `level`: its longest outgoing path length, null if it reaches a cycle."""
    return _solve(links, "node string, level int", in_task.levels, by_joins.levels)


def reachable_across_graphs(edges_df: DataFrame, starts_df: DataFrame) -> DataFrame:
    """Return the `node` values reachable from `starts_df`, possibly with duplicates.

    Nodes are matched by name across graphs. This forms one very large graph, but most paths stay
    within their original graph and among similar names. Edges are therefore range-partitioned by
    graph and then name into blocks of about `TASK_LINKS`. Each pass fully traverses the paths
    within each block, and newly reached nodes are exchanged between passes.

    `edges_df` is read more than once, so it should be materialized.
    """
    visited_df = frontier_df = starts_df.select("node")
    edges_df = edges_df.select("graph", "source", "target")
    num_blocks = max(ceil(edges_df.count() / TASK_LINKS), 1)
    edges_df = edges_df.repartitionByRange(num_blocks, *edges_df.columns).distinct()
    edges_df = edges_df.withColumn("graph", F.expr("string(spark_partition_id())"))
    # Drop edges into visited nodes so that each pass discovers at least one new node.
    edges_df = materialize(_drop_edges_into(edges_df, visited_df), "blocks")
    if num_blocks == 1:
        return visited_df.union(
            _traverse_within_blocks(edges_df, _entry_markers(edges_df, frontier_df))
        )

    for step in count(1):
        entries_df = materialize(_entry_markers(edges_df, frontier_df), "entries")
        if entries_df.isEmpty():
            return visited_df
        active_edges_df = edges_df.join(
            F.broadcast(entries_df.select("graph").distinct()), "graph"
        )
        frontier_df = materialize(
            _traverse_within_blocks(active_edges_df, entries_df).distinct()
        )
        visited_df = by_joins.append_step_rows(visited_df, frontier_df, step)
        # Later passes find few nodes. Broadcast them so that only active blocks are shuffled.
        is_small = frontier_df.count() <= TASK_LINKS
        frontier_df = F.broadcast(frontier_df) if is_small else frontier_df
        edges_df = _drop_edges_into(edges_df, frontier_df)
        if not is_small or step % _PASSES_PER_TABLE == 0:
            edges_df = materialize(edges_df, "blocks")


def _drop_edges_into(edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    return edges_df.join(
        nodes_df.withColumnRenamed("node", "target"), "target", "left_anti"
    )


def _entry_markers(edges_df: DataFrame, nodes_df: DataFrame) -> DataFrame:
    outgoing_df = edges_df.join(
        nodes_df.withColumnRenamed("node", "source"), "source", "left_semi"
    )
    return marker_links(outgoing_df, "graph", "source").distinct()


def _traverse_within_blocks(edges_df: DataFrame, entries_df: DataFrame) -> DataFrame:
    visited_df = in_task.solve(
        edges_df.unionByName(entries_df), in_task.hops_from_any, _HOPS_SCHEMA
    )
    return visited_df.filter("hops > 0").select("node")
