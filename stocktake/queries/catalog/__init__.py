"""Queries that use only the catalog listings of a BI estate and do not need report layouts."""

from pyspark.sql import DataFrame, SparkSession

from stocktake.operators.estate import (
    catalog,
    datasources,
    duplication,
    features,
    lineage,
)
from stocktake.plans.catalog_collection import collect_estate
from stocktake.plans.estate_analysis import Estate
from stocktake.queries.defaults import create_scratch_output
from stocktake.sources.scratch import checkpoint
from stocktake.sources.tables import read_table, read_tables


def catalog_harvest(spark: SparkSession, folder: str) -> DataFrame:
    """Collect all estate listings and return each catalog call with its items or error."""
    return collect_estate(
        Estate.from_folder(spark, folder), create_scratch_output(spark)
    )


def catalog_scope(spark: SparkSession, folder: str) -> DataFrame:
    """Return the datasets and reports in scope for the analysis, with their workspaces."""
    estate = Estate.from_folder(spark, folder)
    return catalog.build_analysis_scope(estate.datasets, estate.reports)


def catalog_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Return a single inventory of all scanned tables, fields and load queries."""
    listings = read_tables(
        spark, folder, "model_tables", "model_fields", "model_expressions"
    )
    return catalog.build_inventory(
        Estate.from_folder(spark, folder).datasets, *listings
    )


def sanitized_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """Sanitize each model column name for use in a table, and flag name collisions."""
    return catalog.sanitize_column_names(read_table(spark, folder, "model_fields"))


def scan_error_briefs(spark: SparkSession, folder: str) -> DataFrame:
    """Return a one-line cause for each failed catalog call."""
    return catalog.failed_calls(read_table(spark, folder, "datasets"))


def dependency_targets(spark: SparkSession, folder: str) -> DataFrame:
    """Parse formula references into table and field names, and check that each target exists."""
    listings = read_tables(spark, folder, "model_dependencies", "model_fields")
    return catalog.dependency_targets(*listings)


def normalized_datasources(spark: SparkSession, folder: str) -> DataFrame:
    """Return each dataset's data sources as rows with type, server and source."""
    return Estate.from_folder(spark, folder).datasources


def datasource_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count data sources by type, most frequent first."""
    return datasources.count_by_type(checkpoint(normalized_datasources(spark, folder)))


def datasource_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Count the datasets, workspaces and reports that depend on each data source."""
    estate = Estate.from_folder(spark, folder)
    return datasources.reach(estate.datasources, estate.reports)


def table_context(spark: SparkSession, folder: str) -> DataFrame:
    """Return the column, measure and relationship counts for each table."""
    estate = Estate.from_folder(spark, folder)
    return estate.scanned(estate.tables)


def field_reference_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the direct references to each column and measure, and the resulting usage score."""
    fields = Estate.from_folder(spark, folder).scanned_listing("model_fields")
    reference_tables = read_tables(
        spark, folder, "model_relationships", "model_dependencies"
    )
    metric_columns = [*features.REFERENCE_METRICS, "referenced_by_list", "usage_score"]
    reference_counts = features.count_references(fields, *reference_tables)
    return reference_counts.select(*features.TABLE_KEY, "field_name", *metric_columns)


def measure_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Return all columns that each measure depends on, directly or transitively."""
    return lineage.measure_lineage(
        *read_tables(spark, folder, "model_fields", "model_dependencies")
    )


def dependency_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of formulas with circular dependencies."""
    return lineage.find_dependency_cycles(
        read_table(spark, folder, "model_dependencies")
    )


def relationship_islands(spark: SparkSession, folder: str) -> DataFrame:
    """Find the connected components of each dataset's table relationship graph."""
    listings = read_tables(spark, folder, "model_tables", "model_relationships")
    return lineage.find_relationship_components(*listings)


def table_load_order(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a load order for each dataset's tables, with lookup tables first."""
    return lineage.compute_load_order(
        *read_tables(spark, folder, "model_tables", "model_relationships")
    )


def workspace_distinct_names_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct table and field names, per workspace and overall."""
    estate = Estate.from_folder(spark, folder)
    fields = catalog.with_dataset_context(
        estate.listing("model_fields"), estate.datasets
    )
    return duplication.estimate_distinct_names(fields)


def _find_duplicate_groups(estate: Estate) -> DataFrame:
    fingerprints = duplication.compute_fingerprints(estate.listing("model_fields"))
    return duplication.group_duplicates(checkpoint(estate.scanned(fingerprints)))


def identical_dataset_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return datasets with identical fields, each with the original of its duplicate group."""
    return _find_duplicate_groups(Estate.from_folder(spark, folder)).filter(
        "copies > 1"
    )


def similar_datasets(
    spark: SparkSession, folder: str, threshold: float = 0.8
) -> DataFrame:
    """Find pairs of datasets with near-identical fields, which could be migrated as one."""
    estate = Estate.from_folder(spark, folder)
    fields = estate.listing("model_fields")
    return duplication.find_similar_pairs(
        _find_duplicate_groups(estate), fields, threshold
    )
