"""Queries on report definitions: visuals, filters and referenced objects."""

from pyspark.sql import DataFrame, SparkSession

from stocktake.operators.estate import report_layouts, report_usage, usage
from stocktake.plans.estate_analysis import Estate
from stocktake.queries.defaults import create_scratch_output
from stocktake.sources.tables import (
    read_table,
    read_tables,
    repartition_for_parsing,
    stream_table,
)
from stocktake.streaming import object_popularity


def _read_reports(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_for_parsing(read_table(spark, folder, "reports"))


def report_visuals(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per visual in each parseable layout."""
    return report_layouts.extract_visuals(_read_reports(spark, folder))


def report_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per page-level or visual-level filter in each parseable layout."""
    return report_layouts.extract_filters(_read_reports(spark, folder))


def report_query_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tables (not aliases) in each report's visual queries and projections."""
    return report_layouts.extract_query_tables(_read_reports(spark, folder))


def report_field_refs(spark: SparkSession, folder: str) -> DataFrame:
    """Count column and measure references at any depth of visual queries and formatting."""
    return report_layouts.count_field_refs(_read_reports(spark, folder))


def report_filter_refs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tables and columns referenced by each report's filters."""
    return report_layouts.extract_filter_refs(_read_reports(spark, folder))


def report_listed_objects(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct tables, columns and measures that the service lists for each report."""
    return report_usage.listed_objects(read_table(spark, folder, "reports"))


def report_object_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the tables, columns and measures used by each analysed report."""
    return Estate.from_folder(spark, folder).report_objects


def report_object_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return each analysed report's tables, columns and measures as three sorted lists."""
    return report_usage.object_lists(
        Estate.from_folder(spark, folder).extracted_reports
    )


def report_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Return the extraction method and object counts for each analysed report."""
    return report_usage.extraction_metadata(
        Estate.from_folder(spark, folder).extracted_reports
    )


def broken_report_references(spark: SparkSession, folder: str) -> DataFrame:
    """Find fields that a report references but its dataset does not list, with the reason."""
    catalog_tables = read_tables(
        spark, folder, "datasets", "model_tables", "model_fields"
    )
    return usage.find_broken_references(
        report_object_usage(spark, folder), *catalog_tables
    )


def stream_object_popularity(spark: SparkSession, folder: str) -> DataFrame:
    """Stream all available reports and return the number of reports using each object."""
    output = create_scratch_output(spark)
    stream = stream_table(spark, folder, "reports")
    workspaces = read_table(spark, folder, "workspaces")
    object_popularity.start(stream, workspaces, output).awaitTermination()
    return object_popularity.table(output).read()
