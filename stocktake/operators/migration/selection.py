"""Select the tables and columns to migrate to the warehouse.

`features` is the estate analysis feature table, or any table with the columns in `FEATURE_TYPES`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktake.functions.warehouse_types import warehouse_type
from stocktake.operators.common import sparse_left_join, splittable_join
from stocktake.operators.estate.features import TABLE_KEY, TABLE_METRICS
from stocktake.sources.scratch import materialize

FEATURE_TYPES = {
    "dataset_id": "string",
    "table_name": "string",
    "object_name": "string",
    "object_type": "string",
    "data_type": "string",
    "is_used": "boolean",
    "usage_score": "double",
    "used_by_dependencies": "bigint",
    "table_measure_count": "bigint",
    "table_column_count": "bigint",
    "table_relationship_count": "bigint",
    "table_is_isolated": "boolean",
}

COLUMN_ATTRIBUTES = [
    "column_name",
    "data_type",
    "sql_type",
    "is_nullable",
    "is_primary_key",
    "is_foreign_key",
    "referenced_table",
    "referenced_column",
]


def map_column_types(fields: DataFrame) -> DataFrame:
    """Map each column's data type to a warehouse type, excluding measures."""
    return fields.filter("NOT is_measure").select(
        *TABLE_KEY,
        "field_name",
        "data_type",
        warehouse_type("data_type").alias("sql_type"),
    )


def table_rollup(features: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate field usage by table, along with any `extra_aggs`.

    A table is migrated (`is_used`) if a formula or relationship references any of its fields.
    Unlike in the analysis usage flags, appearing in a report is not sufficient.
    """
    return features.groupBy(*TABLE_KEY).agg(
        F.avg("usage_score").alias("usage_score"),
        F.sum("used_by_dependencies").alias("dependencies"),
        *[F.max(metric).alias(metric) for metric in TABLE_METRICS],
        F.expr("max(usage_score) > 0 AS is_used"),
        *extra_aggs,
    )


def _used_columns(features: DataFrame, relationships: DataFrame) -> DataFrame:
    """Return the stored columns in use, with their foreign keys.

    The foreign key is the first relationship, in any dataset, from the same table and column name.
    """
    join_keys = ["table_name", "column_name"]
    fk_targets = (
        relationships.groupBy("from_table", "from_column")
        .agg(F.expr("min(struct(relationship_id, to_table, to_column))"))
        .toDF(*join_keys, "target")
    )
    columns = features.filter("object_type = 'column' AND is_used").selectExpr(
        *TABLE_KEY, "object_name AS column_name", "data_type"
    )
    return (
        sparse_left_join(columns, materialize(fk_targets, "key-targets"), join_keys)
        .withColumn("sql_type", warehouse_type("data_type"))
        .selectExpr(
            *TABLE_KEY,
            "column_name",
            "data_type",
            "sql_type",
            "true AS is_nullable",
            "false AS is_primary_key",
            "target IS NOT NULL AS is_foreign_key",
            "target.to_table AS referenced_table",
            "target.to_column AS referenced_column",
        )
    )


def select_migrated_columns(features: DataFrame, relationships: DataFrame) -> DataFrame:
    """Return the used stored columns of migrated tables, with their types and foreign keys."""
    migrated_tables = table_rollup(features).filter("is_used").select(*TABLE_KEY)
    return splittable_join(
        _used_columns(features, relationships), migrated_tables, TABLE_KEY
    )


def tables_with_columns(features: DataFrame, relationships: DataFrame) -> DataFrame:
    """Extend `table_rollup` with used stored `columns` sorted by name and an unused column count."""
    unused_count = F.count_if((F.col("object_type") == "column") & ~features["is_used"])
    columns = (
        _used_columns(features, relationships)
        .groupBy(*TABLE_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct(*COLUMN_ATTRIBUTES))).alias("columns")
        )
    )
    return (
        table_rollup(features, unused_count.alias("unused_columns"))
        .join(columns, TABLE_KEY, "left")
        .withColumn("columns", F.expr("coalesce(columns, array())"))
    )
