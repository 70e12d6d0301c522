"""Graph algorithms implemented as iterative joins, for graphs too large for a single task.

Each loop runs to convergence with no iteration limit and materializes every step as a table.
Checkpoints are unsuitable: they inherit the plan's size estimate, which each step's join squares.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.operators.common import salted_join
from stocktake.sources.scratch import materialize

# Results accumulate as a union of tables; compact them into one after this many steps.
_STEPS_PER_COMPACTION = 8

_NODE_KEY = ["graph", "node"]


def _edges(links: DataFrame) -> DataFrame:
    return links.filter("source IS NOT NULL")


def _nodes(links: DataFrame) -> DataFrame:
    endpoints_df = links.selectExpr("graph", "explode(array(source, target)) AS node")
    return endpoints_df.filter("node IS NOT NULL").distinct()


def _random_priority_sql(column: str, step: int) -> str:
    """Build SQL that pairs a node with a pseudo-random priority.

    Prioritising by name would converge slowly on paths whose nodes are in sorted order.
    """
    return f"struct(xxhash64({step}, {column}) AS priority, {column} AS node)"


def _name_groups(labelled_df: DataFrame) -> DataFrame:
    """Replace each `label` with its group's smallest node name and size."""
    groups_df = labelled_df.groupBy("graph", "label").agg(
        F.min("node").alias("group_name"), F.count("*").alias("group_size")
    )
    return salted_join(
        labelled_df, groups_df, ["graph", "label"], spread_by=["node"]
    ).drop("label")


def append_step_rows(result_df: DataFrame, step_df: DataFrame, step: int) -> DataFrame:
    """Append one step's rows to the result, materializing periodically to truncate the plan."""
    result_df = result_df.unionByName(step_df)
    return (
        result_df
        if step % _STEPS_PER_COMPACTION
        else materialize(result_df.hint("rebalance"))
    )


def _breadth_first_search(links: DataFrame, frontier_df: DataFrame) -> DataFrame:
    """Run BFS; frontier columns other than `graph` and `node` identify independent searches."""
    state_columns = frontier_df.columns
    edges_df = _edges(links).withColumnRenamed("source", "node")
    visited_df = frontier_df.withColumn("hops", F.lit(0))
    for hops in count(1):
        neighbours_df = (
            frontier_df.join(edges_df, _NODE_KEY)
            .withColumn("node", F.col("target"))
            .select(*state_columns)
        )
        active_visited_df = visited_df
        if "start" in state_columns:
            # Most searches finish early; exclude their results to avoid shuffling them again.
            active_visited_df = visited_df.join(
                frontier_df, ["graph", "start"], "left_semi"
            )
        frontier_df = materialize(
            neighbours_df.distinct().join(active_visited_df, state_columns, "left_anti")
        )
        if frontier_df.isEmpty():
            return visited_df
        visited_df = append_step_rows(
            visited_df, frontier_df.withColumn("hops", F.lit(hops)), hops
        )


def hops_from_any(links: DataFrame) -> DataFrame:
    """Run a multi-source BFS from the marked nodes and return (graph, node, hops) rows."""
    return _breadth_first_search(
        links, links.filter("source IS NULL").selectExpr("graph", "target AS node")
    )


def hops_from_each(links: DataFrame) -> DataFrame:
    """Run a separate BFS from each marked node and return (graph, start, node, hops) rows."""
    starts_df = links.filter("source IS NULL").selectExpr(
        "graph", "target AS start", "target AS node"
    )
    return _breadth_first_search(links, starts_df)


def islands(links: DataFrame) -> DataFrame:
    """Find weakly connected components by randomised contraction.

    Takes O(log n) steps for any graph topology (Bögeholz, Brand and Todor, 2020).
    """
    labelled_df = _nodes(links).withColumn("label", F.col("node"))
    edges_df = links.filter("source <> target")
    for step in count():
        if edges_df.isEmpty():
            return _name_groups(labelled_df)
        min_priority_expr = f"least({_random_priority_sql('source', step)}, {_random_priority_sql('target', step)}) AS best"
        leaders_df = materialize(
            edges_df.selectExpr(
                "graph", "explode(array(source, target)) AS member", min_priority_expr
            )
            .groupBy("graph", "member")
            .agg(F.min("best")["node"].alias("leader"))
        )
        labelled_df = materialize(_map_to_leader(labelled_df, "label", leaders_df))
        contracted_df = _map_to_leader(
            _map_to_leader(edges_df, "source", leaders_df), "target", leaders_df
        ).selectExpr(
            "graph",
            "least(source, target) AS source",
            "greatest(source, target) AS target",
        )
        edges_df = materialize(contracted_df.filter("source <> target").distinct())


def _map_to_leader(df: DataFrame, column: str, leaders_df: DataFrame) -> DataFrame:
    return (
        df.join(
            leaders_df.withColumnRenamed("member", column), ["graph", column], "left"
        )
        .withColumn(column, F.coalesce("leader", column))
        .drop("leader")
    )


def _propagate_labels(edges_df: DataFrame, step: int) -> DataFrame:
    """Find each node's top-ranked ancestor (`label`) and descendant (`back`), including itself."""
    state_columns = ["graph", "forward", "node"]
    bidirectional_df = edges_df.selectExpr(
        "graph",
        "stack(2, true, source, target, false, target, source) AS (forward, node, next)",
    )
    labels_df = _nodes(edges_df).selectExpr(
        "*",
        "explode(array(true, false)) AS forward",
        f"{_random_priority_sql('node', step)} AS ticket",
        "true AS changed",
    )
    while not labels_df.filter("changed").isEmpty():
        messages_df = (
            labels_df.filter("changed")
            .join(bidirectional_df, state_columns)
            .groupBy("graph", "forward", F.expr("next AS node"))
            .agg(F.min("ticket").alias("offer"))
        )
        labels_df = materialize(
            labels_df.join(messages_df, state_columns, "left").selectExpr(
                *state_columns,
                "least(ticket, offer) AS ticket",
                "offer < ticket AS changed",
            )
        )
    return labels_df.groupBy(*_NODE_KEY).agg(
        F.expr("max(ticket.node) FILTER (WHERE forward) AS label"),
        F.expr("max(ticket.node) FILTER (WHERE NOT forward) AS back"),
    )


def trim_dangling_edges(links: DataFrame) -> DataFrame:
    """Drop edges with no predecessor or no successor, since they cannot be part of a cycle."""
    has_incoming_df = links.selectExpr("graph", "target AS source")
    has_outgoing_df = links.selectExpr("graph", "source AS target")
    trimmed_df = links.join(has_incoming_df, has_incoming_df.columns, "left_semi").join(
        has_outgoing_df, has_outgoing_df.columns, "left_semi"
    )
    return materialize(trimmed_df)


def cycles(links: DataFrame) -> DataFrame:
    """Find the nodes on cycles using forward-backward colouring.

    A node whose two colours match is strongly connected to the node that the colour identifies.
    Edges between different colours cannot be on a cycle and are dropped; the rest are recoloured.
    """
    self_loops_df = links.filter("source = target").selectExpr(
        "graph", "source AS node", "source AS label"
    )
    edges_df = links.filter("source <> target")
    assigned_df = self_loops_df.limit(0)
    for step in count(1):
        if edges_df.isEmpty():
            components_df = _name_groups(assigned_df).filter("group_size > 1")
            return components_df.unionByName(
                _name_groups(self_loops_df.join(components_df, _NODE_KEY, "left_anti"))
            )
        colours_df = materialize(_propagate_labels(edges_df, step))
        assigned_df = append_step_rows(
            assigned_df, colours_df.filter("label = back").drop("back"), step
        )
        sources_df, targets_df = (
            colours_df.filter("label <> back").withColumnRenamed("node", endpoint)
            for endpoint in ("source", "target")
        )
        edges_df = materialize(
            edges_df.join(sources_df, ["graph", "source"])
            .join(targets_df, ["graph", "target", "label", "back"])
            .select("graph", "source", "target")
        )


def levels(links: DataFrame) -> DataFrame:
    """Assign topological levels by repeatedly removing nodes with no outgoing edges."""
    edges_df = _edges(links).selectExpr("graph", "source AS node", "target")
    remaining_df = materialize(_nodes(links))
    assigned_df = remaining_df.limit(0).withColumn("level", F.lit(0))
    for level in count():
        sinks_df = materialize(remaining_df.join(edges_df, _NODE_KEY, "left_anti"))
        if sinks_df.isEmpty():
            return assigned_df.unionByName(remaining_df, allowMissingColumns=True)
        assigned_df = append_step_rows(
            assigned_df, sinks_df.withColumn("level", F.lit(level)), level + 1
        )
        remaining_df = edges_df.select(*_NODE_KEY).distinct()
        resolved_targets_df = sinks_df.withColumnRenamed("node", "target")
        edges_df = materialize(
            edges_df.join(resolved_targets_df, ["graph", "target"], "left_anti")
        )
