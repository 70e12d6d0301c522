"""Scope filters and catalog listings for the estate analysis."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.functions import names
from stocktake.functions.text import error_brief
from stocktake.operators.common import salted_join, splittable_join

# Exclude the service's built-in monitoring workspaces. Only interactive reports have a layout.
SKIPPED_WORKSPACE_TYPE = "AdminInsights"
ANALYSED_REPORT_TYPE = "PowerBIReport"

# Dependency target types that represent table fields.
FIELD_TYPES = ("Column", "Calc Column", "Measure")

CONTEXT = ["dataset_id", "dataset_name", "workspace_id", "workspace_name"]
FIELD_TYPE = "if(is_measure, 'Measure', 'Column')"

# Columns that identify rows within a dataset, used to salt joins on large datasets.
_ROW_NAMES = (
    "table_name",
    "field_name",
    "full_name",
    "full_object_name",
    "relationship_id",
)


def filter_scanned_workspaces(workspaces: DataFrame) -> DataFrame:
    """Return the ID and name of each workspace in scope for the analysis."""
    in_scope = workspaces.filter(
        f"workspace_type IS DISTINCT FROM '{SKIPPED_WORKSPACE_TYPE}'"
    )
    return in_scope.select("workspace_id", "workspace_name")


def scanned(items: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Filter datasets or reports to scanned workspaces and add `workspace_name`."""
    id_col = "report_id" if "report_id" in items.columns else "dataset_id"
    return salted_join(
        items, filter_scanned_workspaces(workspaces), ["workspace_id"], [id_col]
    )


def filter_by_datasets(df: DataFrame, datasets: DataFrame) -> DataFrame:
    """Keep the rows that belong to the given datasets."""
    dataset_ids = datasets.select("dataset_id")
    return splittable_join(
        df, dataset_ids, ["dataset_id"], "left_semi", may_broadcast=True
    )


def with_dataset_context(
    df: DataFrame, datasets: DataFrame, *extra_cols: str
) -> DataFrame:
    """Filter to the given datasets and add each dataset's name, workspace and `extra_cols`."""
    context = datasets.select(*CONTEXT, *extra_cols)
    salt_cols = [name for name in _ROW_NAMES if name in df.columns]
    if not salt_cols:
        return df.join(context, "dataset_id")
    return salted_join(df, context, ["dataset_id"], salt_cols)


def with_endpoint_names(relationships: DataFrame) -> DataFrame:
    """Add the qualified names of the two columns that each relationship links."""
    return relationships.withColumns(
        {
            "qualified_from": names.build_qualified_name("from_table", "from_column"),
            "qualified_to": names.build_qualified_name("to_table", "to_column"),
        }
    )


def build_analysis_scope(datasets: DataFrame, reports: DataFrame) -> DataFrame:
    """Union the scanned datasets and reports, flagging those included in the analysis."""

    def to_scope_items(df: DataFrame, kind: str, is_analysed_sql: str) -> DataFrame:
        return df.selectExpr(
            f"'{kind}' AS item_kind",
            f"{kind}_id AS item_id",
            f"{kind}_name AS item_name",
            "workspace_id",
            "workspace_name",
            "dataset_id",
            f"{is_analysed_sql} AS is_analysed",
        )

    return to_scope_items(datasets, "dataset", "true").unionByName(
        to_scope_items(reports, "report", f"report_type <=> '{ANALYSED_REPORT_TYPE}'")
    )


def build_inventory(
    datasets: DataFrame, tables: DataFrame, fields: DataFrame, expressions: DataFrame
) -> DataFrame:
    """Union tables, fields and M expressions; columns that do not apply to a type are null."""
    tables = tables.selectExpr("*", "'Table' AS object_type", "table_name AS full_name")
    fields = fields.selectExpr(
        "*",
        f"{FIELD_TYPE} AS object_type",
        "field_name AS object_name",
        "formula AS definition",
    ).withColumn("full_name", names.build_qualified_name("table_name", "field_name"))
    expressions = expressions.selectExpr(
        "*", "'Expression' AS object_type", "m_code AS definition"
    )
    objects = tables.unionByName(fields, True).unionByName(expressions, True)
    return with_dataset_context(objects, datasets).select(
        "workspace_id",
        "workspace_name",
        "dataset_id",
        "dataset_name",
        "object_type",
        "table_name",
        "object_name",
        "full_name",
        "data_type",
        "is_hidden",
        "definition",
    )


def sanitize_column_names(fields: DataFrame) -> DataFrame:
    """Sanitize each column name and count the columns in its table that share the result."""
    columns = fields.filter("NOT is_measure").select(
        "dataset_id",
        "table_name",
        "field_name",
        names.safe_column_name("field_name").alias("safe_name"),
    )
    join_keys = ["dataset_id", "table_name", "safe_name"]
    collisions = columns.groupBy(*join_keys).count().filter("count > 1")
    return salted_join(
        columns, collisions, join_keys, ["field_name"], "left"
    ).selectExpr(*columns.columns, "coalesce(count, 1) AS same_name_count")


def failed_calls(datasets: DataFrame) -> DataFrame:
    """Return one row per failed catalog call, with the error line that states the cause."""
    return datasets.selectExpr(
        "*", "posexplode(scan_errors) AS (error_no, error)"
    ).select(
        "dataset_id",
        "error_no",
        "dataset_name",
        "error.call_name",
        error_brief("error.error_text").alias("brief"),
    )


def dependency_targets(dependencies: DataFrame, fields: DataFrame) -> DataFrame:
    """Return the fields referenced by formulas, flagging those still listed in their dataset."""
    referenced_fields = (
        dependencies.filter(f"referenced_object_type IN {FIELD_TYPES}")
        .filter("referenced_full_object_name <> ''")
        .groupBy("dataset_id", F.expr("referenced_full_object_name AS full_name"))
        .agg(F.count("*").alias("mention_count"))
    )
    catalog_fields = fields.select(
        "dataset_id",
        names.build_qualified_name("table_name", "field_name").alias("full_name"),
        F.lit(True).alias("is_listed"),
    ).distinct()
    return (
        referenced_fields.withColumn("parsed_table", names.table_of("full_name"))
        .withColumn("parsed_field", names.field_of("full_name"))
        .join(catalog_fields, ["dataset_id", "full_name"], "left")
        .fillna({"is_listed": False})
    )
