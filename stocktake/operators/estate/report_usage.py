"""Extract the tables, columns and measures each report uses from its object list or its layout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktake.functions.nested import flat_map, or_empty
from stocktake.operators.common import with_column_computed_once
from stocktake.operators.estate import catalog
from stocktake.operators.estate import report_layouts as layouts
from stocktake.operators.estate.report_layouts import (
    object_ref_struct,
    table_ref_struct,
)

# The report format for which the service provides the list of used objects.
LISTED_FORMAT = "PBIR"

_OBJECT_TYPES = ("Table", "Column", "Measure")
_REPORT_COLUMNS = [
    "report_id",
    "report_name",
    "workspace_id",
    "workspace_name",
    "dataset_id",
]

# Deduplicate a sorted array by comparing each object with the previous one.
_DISTINCT_OBJECTS = """
    filter(objects, (object, at) ->
        object.full_reference IS DISTINCT FROM get(objects, at - 1).full_reference
        OR object.object_type <> get(objects, at - 1).object_type)"""


def _objects_in_listing() -> Column:
    """Return the table and field references in `listed_objects`, including duplicates."""

    def build_object_refs(entry: Column) -> Column:
        object_type = entry["object_type"]
        table = entry["table_name"]
        field = entry["object_name"]
        field_ref = object_ref_struct(object_type, F.coalesce(table, F.lit("")), field)
        return F.array(
            table_ref_struct(table),
            F.when(object_type.isin("Column", "Measure"), field_ref),
        )

    refs = flat_map("listed_objects", build_object_refs)
    return F.filter(refs, lambda ref: ref["full_reference"].isNotNull())


def listed_objects(reports_df: DataFrame) -> DataFrame:
    """Return the distinct objects in each report's raw object list, with their mention counts."""
    return (
        reports_df.select("report_id", F.inline(_objects_in_listing()))
        .groupBy("report_id", "object_type", "full_reference")
        .agg(F.count("*").alias("mention_count"))
    )


def extract_reports(reports_df: DataFrame) -> DataFrame:
    """Return one row per report with its distinct `objects` and the extraction method.

    Unparseable reports are retained with no objects and an `error_message`. All transformations
    are row-level, so this also runs as a stateless streaming query.
    """
    parsed_df = layouts.decode_layouts(
        reports_df.withColumn(
            "is_listed",
            F.expr(
                f"(report_format = '{LISTED_FORMAT}' AND size(listed_objects) > 0) IS TRUE"
            ),
        ).withColumn("layout_json", F.expr("if(is_listed, NULL, layout_json)"))
    )
    parsed_df = with_column_computed_once(
        parsed_df, "fields", or_empty(layouts.fields_in_visuals())
    )
    layout_objects = F.concat(
        "fields",
        layouts.objects_in_filters(),
        F.transform(
            F.array_distinct(
                F.concat(
                    "fields.table_name",
                    layouts.tables_in_from(),
                    layouts.tables_in_projections(),
                )
            ),
            lambda table: table_ref_struct(table),
        ),
    )
    objects = F.when(F.col("is_listed"), _objects_in_listing()).otherwise(
        layout_objects
    )
    return (
        with_column_computed_once(parsed_df, "objects", F.sort_array(objects))
        .withColumn("filters", flat_map("containers.filters", layouts.filter_heads))
        .selectExpr(
            *[name for name in _REPORT_COLUMNS if name in reports_df.columns],
            "coalesce(report_format, 'Unknown') AS report_format",
            """CASE WHEN is_listed THEN 'object_list'
                    WHEN layout_problem IS NULL THEN 'json_parsing'
                    ELSE 'None' END AS extraction_method""",
            f"{_DISTINCT_OBJECTS} AS objects",
            "bigint(coalesce(array_size(array_compact(containers.visual)), 0)) AS visuals_count",
            "bigint(size(filters)) AS filters_count",
            "if(is_listed, '', coalesce(layout_problem, '')) AS error_message",
        )
    )


def extract_analysed_reports(
    reports_df: DataFrame, workspaces_df: DataFrame
) -> DataFrame:
    """Apply `extract_reports` to the interactive reports in scanned workspaces.

    Layouts are parsed in the scan stage, so only the small result is joined to the workspaces.
    """
    interactive_df = reports_df.filter(
        F.col("report_type") == catalog.ANALYSED_REPORT_TYPE
    )
    return catalog.scanned(extract_reports(interactive_df), workspaces_df)


def object_usage(extracted_df: DataFrame) -> DataFrame:
    """Explode the extracted reports into one row per report and used object."""
    return (
        extracted_df.selectExpr("*", "inline_outer(objects)")
        .filter("object_type IS NOT NULL")
        .select(
            "report_id",
            "object_type",
            "full_reference",
            "table_name",
            "object_name",
            "extraction_method",
            *_REPORT_COLUMNS[1:],
        )
    )


def object_lists(extracted_df: DataFrame) -> DataFrame:
    """Return sorted arrays of table, column and measure names for each report."""
    name_exprs = [
        f"{_filter_by_type_sql(object_type)}.full_reference AS {object_type.lower()}_names"
        for object_type in _OBJECT_TYPES
    ]
    return extracted_df.selectExpr("report_id", *name_exprs)


def _filter_by_type_sql(object_type: str) -> str:
    return f"filter(objects, object -> object.object_type = '{object_type}')"


def extraction_metadata(extracted_df: DataFrame) -> DataFrame:
    """Return the extraction method, status, object counts and error message for each report."""
    return extracted_df.selectExpr(
        "report_id",
        "report_format",
        "extraction_method",
        "extraction_method <> 'None' AS extraction_success",
        *[
            f"bigint(size({_filter_by_type_sql(object_type)})) AS {object_type.lower()}_count"
            for object_type in _OBJECT_TYPES
        ],
        "visuals_count",
        "filters_count",
        "error_message",
    )
