"""Build per-dataset migration specs listing migrated tables, relationships and exclusions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktake.operators.estate.catalog import CONTEXT
from stocktake.operators.estate.features import TABLE_KEY

_RELATIONSHIP_STRUCT = (
    "struct(relationship_id, from_table, from_column, to_table, to_column, is_active)"
)
_TABLE_SPEC_STRUCT = """
    struct(
        table_name,
        transform(columns, one -> struct(
            one.column_name AS column_name,
            one.data_type AS original_data_type,
            one.sql_type AS tsql_data_type,
            one.is_nullable AS is_nullable,
            one.is_primary_key AS is_primary_key,
            one.is_foreign_key AS is_foreign_key,
            one.referenced_table AS referenced_table,
            one.referenced_column AS referenced_column)) AS columns,
        coalesce(relationships_from, array()) AS relationships_from,
        coalesce(relationships_to, array()) AS relationships_to,
        struct(table_measure_count AS measures_count,
               table_relationship_count AS relationships_count,
               dependencies AS dependencies_count) AS usage_metrics)"""


def build_dataset_specs(
    datasets: DataFrame, tables: DataFrame, relationships: DataFrame
) -> DataFrame:
    """Build one nested spec per dataset, even if empty. `tables` comes from `tables_with_columns`."""
    endpoints_expr = (
        "stack(2, from_table, true, to_table, false) AS (table_name, refers)"
    )
    table_relationships = (
        relationships.selectExpr(
            "dataset_id", endpoints_expr, f"{_RELATIONSHIP_STRUCT} AS link"
        )
        .groupBy(*TABLE_KEY)
        .agg(
            F.expr(
                "sort_array(collect_list(link) FILTER (WHERE refers)) AS relationships_from"
            ),
            F.expr(
                "sort_array(collect_list(link) FILTER (WHERE NOT refers)) AS relationships_to"
            ),
        )
    )
    dataset_tables = (
        tables.join(table_relationships, TABLE_KEY, "left")
        .groupBy("dataset_id")
        .agg(
            F.expr(
                f"sort_array(collect_list({_TABLE_SPEC_STRUCT}) FILTER (WHERE is_used)) AS tables"
            ),
            F.expr(
                "sort_array(collect_list(table_name) FILTER (WHERE NOT is_used)) AS excluded"
            ),
            F.sum("unused_columns").alias("unused_columns"),
        )
    )
    relationship_counts = relationships.groupBy("dataset_id").agg(
        F.count("*").alias("relationships")
    )
    return (
        datasets.select(*CONTEXT)
        .join(dataset_tables, "dataset_id", "left")
        .join(relationship_counts, "dataset_id", "left")
        .selectExpr(
            *CONTEXT,
            "coalesce(tables, array()) AS tables",
            "coalesce(excluded, array()) AS excluded_tables",
            "coalesce(unused_columns, 0) AS excluded_columns_count",
            "0L AS excluded_measures_count",
            "coalesce(relationships, 0) AS total_relationships",
        )
    )


def summarize_specs(specs: DataFrame) -> DataFrame:
    """Summarize specs, reducing columns to their names and relationships to their IDs."""
    return specs.selectExpr(
        *CONTEXT,
        """transform(tables, one -> struct(
               one.table_name AS table_name,
               one.columns.column_name AS column_names,
               one.relationships_from.relationship_id AS relationships_from,
               one.relationships_to.relationship_id AS relationships_to,
               one.usage_metrics.measures_count AS measures_count,
               one.usage_metrics.relationships_count AS relationships_count,
               one.usage_metrics.dependencies_count AS dependencies_count)) AS spec_tables""",
        "excluded_tables",
        "excluded_columns_count",
        "excluded_measures_count",
        "total_relationships",
    )


def spec_to_json(exported_at: Column) -> Column:
    """Serialize a row from `build_dataset_specs` as a JSON document."""
    exclusions = F.struct(
        "excluded_tables", "excluded_columns_count", "excluded_measures_count"
    )
    document = F.struct(
        F.struct(*CONTEXT).alias("dataset_metadata"),
        "tables",
        exclusions.alias("exclusions"),
        F.struct("total_relationships", exported_at.alias("exported_at")).alias(
            "metadata"
        ),
    )
    return F.to_json(document, {"ignoreNullFields": "false", "pretty": "true"})
