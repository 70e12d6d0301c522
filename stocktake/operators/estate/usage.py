"""Identify the tables, columns and measures used directly or through formula dependencies.

Unless stated otherwise, relationships and dependencies are expected to come from the scanned
datasets, and `report_objects_df` is the output of `report_usage.object_usage`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.functions.names import build_qualified_name
from stocktake.operators.common import (
    build_hot_key_condition,
    salted_join,
    sparse_left_join,
)
from stocktake.operators.estate.catalog import FIELD_TYPE, with_endpoint_names
from stocktake.operators.graphs import algorithms as graphs
from stocktake.operators.key_filters import KeySet
from stocktake.sources.scratch import materialize

NAME = ["object_type", "full_name"]
FLAG_COLUMNS = [
    "dataset_id",
    "object_type",
    "table_name",
    "object_name",
    "full_name",
    "is_used",
]


def direct_uses(report_objects_df: DataFrame, relationships_df: DataFrame) -> DataFrame:
    """Return one row per object reference from a report or a relationship endpoint."""
    report_uses_df = report_objects_df.selectExpr(
        "dataset_id", "object_type", "full_reference AS full_name", "true AS by_report"
    )
    relationship_uses_df = with_endpoint_names(relationships_df).selectExpr(
        "dataset_id",
        "'Column' AS object_type",
        "explode(array(qualified_from, qualified_to)) AS full_name",
        "false AS by_report",
    )
    return report_uses_df.unionByName(relationship_uses_df)


def seed(uses_df: DataFrame) -> DataFrame:
    """Return the distinct objects used directly anywhere in the estate."""
    return uses_df.groupBy(*NAME).agg(
        F.expr("bool_or(by_report) AS in_report"),
        F.expr("bool_or(NOT by_report) AS in_relationship"),
    )


def _dependency_edges(dependencies_df: DataFrame) -> DataFrame:
    """Build edges from a field to each table, column or measure (`object_type`) it depends on."""
    return (
        dependencies_df.filter(
            "referenced_object_type IN ('Table', 'Column', 'Measure')"
        )
        .selectExpr(
            "dataset_id AS graph",
            "full_object_name AS source",
            "if(referenced_object_type = 'Table', referenced_table, referenced_full_object_name)"
            " AS target",
            "referenced_object_type AS object_type",
        )
        .filter("source <> '' AND target <> ''")
    )


def estate_closure(seed_df: DataFrame, dependencies_df: DataFrame) -> DataFrame:
    """Extend the output of `seed` with all transitive dependencies of the used fields.

    Names match across datasets: a name used in one counts as used in all. This errs on the side of
    keeping objects, which suits copied models and reports rebound to another dataset.
    """
    edges_df = materialize(_dependency_edges(dependencies_df), "needs")
    is_field = "object_type <> 'Table'"
    used_fields_df = graphs.reachable_across_graphs(
        edges_df.filter(is_field),
        seed_df.filter(is_field).selectExpr("full_name AS node"),
    )
    used_edges_df = edges_df.join(
        used_fields_df.withColumnRenamed("node", "source"), "source", "left_semi"
    )
    return (
        used_edges_df.selectExpr(
            "object_type", "target AS full_name", "false AS is_direct"
        )
        .unionByName(seed_df.selectExpr(*NAME, "true AS is_direct"))
        .groupBy(*NAME)
        .agg(F.bool_or("is_direct").alias("is_direct"))
    )


def dataset_closure(uses_df: DataFrame, dependencies_df: DataFrame) -> DataFrame:
    """Return the objects used within each dataset, with the minimum `hops` from a direct use."""
    edges_df = _dependency_edges(dependencies_df)
    is_field = "object_type <> 'Table'"
    starts_df = graphs.marker_links(uses_df.filter(is_field), "dataset_id", "full_name")
    used_fields_df = graphs.hops_from_any(
        edges_df.filter(is_field).drop("object_type").unionByName(starts_df)
    )
    used_edges_df = edges_df.join(
        used_fields_df.withColumnRenamed("node", "source"), ["graph", "source"]
    )
    return (
        used_edges_df.selectExpr(
            "graph AS dataset_id",
            "object_type",
            "target AS full_name",
            "hops + 1 AS hops",
        )
        .unionByName(uses_df.selectExpr("dataset_id", *NAME, "0 AS hops"))
        .groupBy("dataset_id", *NAME)
        .agg(F.min("hops").alias("hops"))
    )


def flag_objects(
    tables_df: DataFrame, fields_df: DataFrame, closure_df: DataFrame
) -> DataFrame:
    """Return every table and field with its catalog columns and `FLAG_COLUMNS`.

    Using a field does not mark its table as used. The join must support splitting skewed
    partitions, because a name like `Calendar` appears in half of all datasets.
    """
    tables_df = tables_df.selectExpr(
        "*",
        "'Table' AS object_type",
        "table_name AS object_name",
        "table_name AS full_name",
    )
    fields_df = fields_df.selectExpr(
        "*", f"{FIELD_TYPE} AS object_type", "field_name AS object_name"
    )
    fields_df = fields_df.withColumn(
        "full_name", build_qualified_name("table_name", "field_name")
    )
    objects_df = fields_df.unionByName(tables_df, allowMissingColumns=True)
    used_df = closure_df.selectExpr(*NAME, "true AS is_used")
    return sparse_left_join(objects_df, used_df, NAME).fillna({"is_used": False})


def find_broken_references(
    report_objects_df: DataFrame,
    datasets_df: DataFrame,
    tables_df: DataFrame,
    fields_df: DataFrame,
) -> DataFrame:
    """Return field references with no match in the report's dataset, whether scanned or not.

    One dataset may serve a large share of all reports, so hot keys are salted and only their
    lookup rows are replicated. A report without a dataset gets its own non-matching join key to
    avoid null skew. The lookup tables grow with the estate, so they are not broadcast.
    """
    output_columns = ["report_id", "object_type", "full_reference", "dataset_id"]
    owner_expr = "coalesce('dataset ' || dataset_id, 'report ' || report_id) AS owner"
    refs_df = report_objects_df.filter("object_type <> 'Table'")
    refs_df = materialize(
        refs_df.selectExpr(*output_columns, owner_expr, "table_name", "object_name"),
        "used-fields",
    )

    def join_catalog(
        df: DataFrame, catalog_df: DataFrame, join_keys: list[str], value_expr: str
    ) -> DataFrame:
        lookup_df = catalog_df.selectExpr(
            "'dataset ' || dataset_id AS owner", *join_keys, value_expr
        )
        join_keys = ["owner", *join_keys]
        is_hot_key = build_hot_key_condition(refs_df, join_keys)
        return salted_join(
            df, lookup_df.hint("merge"), join_keys, ["report_id"], "left", is_hot_key
        )

    fields_df = fields_df.withColumnRenamed("field_name", "object_name")
    fields_df = KeySet(
        refs_df.select("dataset_id", "table_name", "object_name")
    ).prefilter(fields_df)
    joined_df = join_catalog(
        refs_df, fields_df, ["table_name", "object_name"], f"{FIELD_TYPE} AS listed_as"
    )
    joined_df = joined_df.filter("listed_as IS DISTINCT FROM object_type")
    joined_df = join_catalog(joined_df, tables_df, ["table_name"], "true AS has_table")
    return join_catalog(joined_df, datasets_df, [], "true AS has_dataset").selectExpr(
        *output_columns,
        """CASE WHEN has_dataset IS NULL THEN 'no_dataset'
                WHEN listed_as IS NOT NULL THEN 'wrong_kind'
                WHEN has_table IS NULL THEN 'no_table'
                ELSE 'no_field' END AS reason""",
    )
