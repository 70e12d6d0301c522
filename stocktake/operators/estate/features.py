"""Compute table and field metrics and build the feature table for all columns and measures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.functions.names import build_qualified_name
from stocktake.operators.common import splittable_join
from stocktake.operators.estate.catalog import CONTEXT, FIELD_TYPE
from stocktake.operators.key_filters import KeySet

TABLE_KEY = ["dataset_id", "table_name"]
TABLE_METRICS = [
    "table_measure_count",
    "table_column_count",
    "table_relationship_count",
    "table_is_isolated",
]
REFERENCE_METRICS = [
    "used_by_measures",
    "used_by_relationships",
    "used_by_dependencies",
]
_DATASET_METRICS = {
    "total_tables": "dataset_total_tables",
    "relationship_health": "dataset_relationship_health",
    "usage_efficiency": "dataset_usage_efficiency",
}

# Weighted sum of reference counts, divided by the value at which a field counts as fully used.
_MEASURE_SCORE = "(0.5D * used_by_measures + 0.5D * used_by_dependencies) / 3"
_COLUMN_SCORE = "(0.4D * used_by_measures + 0.4D * used_by_relationships + 0.2D * used_by_dependencies) / 5"


def build_table_context(
    tables: DataFrame, fields: DataFrame, relationships: DataFrame
) -> DataFrame:
    """Count the columns, measures and relationships of every table that is listed or has fields."""
    endpoints_sql = "explode(array_distinct(array(from_table, to_table))) AS table_name"
    table_objects = (
        tables.selectExpr(*TABLE_KEY, "'Table' AS part")
        .union(fields.selectExpr(*TABLE_KEY, FIELD_TYPE))
        .union(relationships.selectExpr("dataset_id", endpoints_sql, "'Relationship'"))
    )
    return (
        table_objects.groupBy(*TABLE_KEY)
        .agg(
            F.expr("count_if(part = 'Column') AS table_column_count"),
            F.expr("count_if(part = 'Measure') AS table_measure_count"),
            F.expr("count_if(part = 'Relationship') AS table_relationship_count"),
            F.expr("count_if(part = 'Relationship') = 0 AS table_is_isolated"),
            F.expr("bool_or(part <> 'Relationship') AS is_known"),
        )
        .filter("is_known")
        .drop("is_known")
    )


def count_references(
    fields: DataFrame, relationships: DataFrame, dependencies: DataFrame
) -> DataFrame:
    """Add each field's `full_name`, direct reference counts, referrer names and `usage_score`.

    Most fields are never referenced. Those ruled out by a Bloom filter skip the shuffle and keep
    their order. All inputs are scanned multiple times and should be cheap to re-read.
    """
    join_keys = ["dataset_id", "full_name"]
    references = dependencies.withColumn(
        "full_name", F.col("referenced_full_object_name")
    )
    formula_counts = references.groupBy(*join_keys).agg(
        F.expr("count_if(object_type = 'Measure') AS used_by_measures"),
        F.expr("count(*) AS used_by_dependencies"),
        F.expr("sort_array(collect_set(object_name)) AS referenced_by_list"),
    )
    endpoints_sql = """inline(array_distinct(array(
        struct(from_table AS table_name, from_column AS field_name),
        struct(to_table AS table_name, to_column AS field_name))))"""
    # Use the same join keys as the formula counts so the fields are shuffled only once. Qualified
    # names can collide across tables, so the map holds a separate count for each table.
    full_name = build_qualified_name("table_name", "field_name").alias("full_name")
    endpoints = relationships.selectExpr("dataset_id", endpoints_sql).select(
        *TABLE_KEY, full_name
    )
    relationship_counts = (
        endpoints.groupBy(*TABLE_KEY, "full_name")
        .count()
        .groupBy(*join_keys)
        .agg(
            F.expr("map_from_entries(collect_list(struct(table_name, count))) AS ends")
        )
    )
    bloom = KeySet(
        references.select(*join_keys).union(endpoints.select(*join_keys))
    ).bloom_filter()
    flagged_fields = bloom.mark(fields.select("*", full_name), "_may_match")
    score_sql = f"round(least(if(is_measure, {_MEASURE_SCORE}, {_COLUMN_SCORE}), 1), 3)"
    return (
        flagged_fields.filter("_may_match")
        .join(formula_counts, join_keys, "left")
        .join(relationship_counts, join_keys, "left")
        .unionByName(flagged_fields.filter("NOT _may_match"), allowMissingColumns=True)
        .withColumn(
            "used_by_relationships", F.expr("if(is_measure, 0, ends[table_name])")
        )
        .fillna(0, REFERENCE_METRICS)
        .withColumn(
            "referenced_by_list", F.expr("coalesce(referenced_by_list, array())")
        )
        .withColumn("usage_score", F.expr(score_sql))
        .drop("ends", "_may_match")
    )


def without_formulas(fields: DataFrame) -> DataFrame:
    """Replace `formula` with a `has_dax` flag, since the features do not need the formula text."""
    if "formula" not in fields.columns:
        return fields
    return fields.withColumn("has_dax", F.expr("formula IS DISTINCT FROM ''")).drop(
        "formula"
    )


def build_field_profiles(
    tables: DataFrame,
    fields: DataFrame,
    relationships: DataFrame,
    dependencies: DataFrame,
) -> DataFrame:
    """Build field features from catalog metadata alone, without reading any reports.

    Keeps only fields in `tables` (rows from `build_table_context`) and adds all of its columns.
    An existing `is_used` column on `fields` is preserved.
    """
    properties = without_formulas(fields).selectExpr(
        *TABLE_KEY,
        "field_name",
        "is_measure",
        """CASE WHEN is_measure THEN 'measure'
                WHEN lower(column_type) = 'calculated' THEN 'calculated_column'
                ELSE 'column' END AS field_kind""",
        "if(is_measure, 'Measure', data_type) AS data_type",
        "is_hidden",
        "has_dax",
        *{"is_used"}.intersection(fields.columns),
    )
    fields_with_counts = count_references(properties, relationships, dependencies)
    return splittable_join(fields_with_counts, tables, TABLE_KEY)


def to_feature_schema(profiles: DataFrame) -> DataFrame:
    """Rename the columns from `build_field_profiles` to match the feature table schema."""
    return profiles.withColumnsRenamed(
        {"field_kind": "object_type", "field_name": "object_name"}
    )


def with_dataset_metrics(tables: DataFrame, context: DataFrame) -> DataFrame:
    """Add dataset context and metrics to each table, so its fields inherit them when joined."""
    datasets = context.select(*CONTEXT, *_DATASET_METRICS).withColumnsRenamed(
        _DATASET_METRICS
    )
    return splittable_join(tables, datasets, ["dataset_id"])


def object_features(profiles: DataFrame) -> DataFrame:
    """Build the feature table from profiles with `is_used` and `with_dataset_metrics` columns."""
    return profiles.selectExpr(
        "workspace_id",
        "workspace_name",
        "dataset_id",
        "dataset_name",
        "table_name",
        "object_name",
        "object_type",
        "data_type",
        "is_hidden",
        "object_type <> 'column' AS is_calculated",
        "has_dax",
        *TABLE_METRICS,
        *_DATASET_METRICS.values(),
        *REFERENCE_METRICS,
        "is_used",
        "usage_score",
        "referenced_by_list",
    )
