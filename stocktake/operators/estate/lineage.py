"""Trace formula lineage and table relationships within each dataset."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.functions.names import build_qualified_name
from stocktake.operators.estate.catalog import FIELD_TYPES
from stocktake.operators.graphs import algorithms as graphs
from stocktake.sources.scratch import checkpoint


def formula_edges(dependencies: DataFrame) -> DataFrame:
    """Build edges from each object to the fields that its formula depends on."""
    return (
        dependencies.filter(f"referenced_object_type IN {FIELD_TYPES}")
        .selectExpr(
            "dataset_id AS graph",
            "full_object_name AS source",
            "referenced_full_object_name AS target",
        )
        .filter("source <> '' AND target <> ''")
    )


def _field_nodes(fields: DataFrame, node_col: str) -> DataFrame:
    return fields.withColumnRenamed("dataset_id", "graph").withColumn(
        node_col, build_qualified_name("table_name", "field_name")
    )


def _reachable_from_fields(edges: DataFrame, fields: DataFrame) -> DataFrame:
    """Find the nodes reachable from each field, skipping fields with no outgoing edges."""
    seeds = _field_nodes(fields, "source").join(edges, ["graph", "source"], "left_semi")
    return graphs.hops_from_each(
        edges.unionByName(graphs.marker_links(seeds, "graph", "source"))
    )


def measure_lineage(fields: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Return each measure's upstream columns, with the shortest path length to each."""
    return (
        _reachable_from_fields(formula_edges(dependencies), fields.filter("is_measure"))
        .filter("hops > 0")
        .join(
            _field_nodes(fields.filter("NOT is_measure"), "node"),
            ["graph", "node"],
            "left_semi",
        )
        .selectExpr(
            "graph AS dataset_id",
            "start AS measure_name",
            "node AS column_name",
            "hops",
        )
    )


def change_impact(
    fields: DataFrame, dependencies: DataFrame, report_objects: DataFrame
) -> DataFrame:
    """For each column, count the formulas and reports that would break if it were dropped.

    Reports are graph nodes downstream of the fields they use. The traversal therefore visits each
    formula and report once per column, and its results are aggregated without being materialized.
    """
    columns = fields.filter("NOT is_measure")
    # Report nodes start with a space. Escape field names that do too by adding a second space.
    escape_node_sql = "if(startswith({0}, ' '), ' ' || {0}, {0})".format
    reversed_edges = formula_edges(dependencies).selectExpr(
        "graph", *map(escape_node_sql, ["target", "source"])
    )
    report_edges = report_objects.filter(
        "object_type <> 'Table' AND dataset_id IS NOT NULL"
    ).selectExpr("dataset_id", "full_reference", "' report ' || report_id")
    edges = checkpoint(
        reversed_edges.union(report_edges).toDF("graph", "source", "target")
    )
    is_report = F.col("node").startswith(" report ")
    conditions = {
        "dependant_count": ~is_report & (F.col("hops") > 0),
        "report_count": is_report,
        "direct_report_count": is_report & (F.col("hops") == 1),
    }
    impact = _reachable_from_fields(edges, columns).groupBy("graph", "start")
    impact = impact.agg(
        *[F.count_if(cond).alias(name) for name, cond in conditions.items()]
    )
    return (
        _field_nodes(columns, "start")
        .join(impact, ["graph", "start"], "left")
        .selectExpr("graph AS dataset_id", "table_name", "field_name", *conditions)
        .fillna(0, list(conditions))
    )


def find_dependency_cycles(dependencies: DataFrame) -> DataFrame:
    """Find formulas with circular dependencies, grouped by strongly connected component."""
    return graphs.cycles(formula_edges(dependencies)).selectExpr(
        "graph AS dataset_id",
        "node AS full_name",
        "group_name AS cycle_name",
        "group_size AS cycle_size",
    )


def _table_links(tables: DataFrame, relationships: DataFrame) -> DataFrame:
    """Build edges to lookup tables. A self-referencing relationship adds a node but no edge."""
    edges = relationships.selectExpr(
        "dataset_id AS graph",
        "nullif(from_table, to_table) AS source",
        "to_table AS target",
    )
    return edges.unionByName(graphs.marker_links(tables, "dataset_id", "table_name"))


def find_relationship_components(
    tables: DataFrame, relationships: DataFrame
) -> DataFrame:
    """Group related tables into connected components, which can be migrated independently."""
    return graphs.islands(_table_links(tables, relationships)).selectExpr(
        "graph AS dataset_id",
        "node AS table_name",
        "group_name AS island_name",
        "group_size AS island_size",
    )


def compute_load_order(tables: DataFrame, relationships: DataFrame) -> DataFrame:
    """Assign each table a topological level above all of its lookup tables.

    Tables that are part of a cycle, or depend on one, are flagged as blocked.
    """
    return graphs.levels(_table_links(tables, relationships)).selectExpr(
        "graph AS dataset_id",
        "node AS table_name",
        "level AS load_level",
        "level IS NULL AS is_blocked",
    )
