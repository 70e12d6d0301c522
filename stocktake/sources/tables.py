"""Schemas and readers for the landed input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.sources.paths import exists

SCHEMAS = {
    "sheet_cells": "city string, row_idx bigint, col_idx bigint, cell_text string",
    "sheet_downloads": """
        download_id bigint, city string, fetched_at timestamp_ntz, http_status int,
        csv_text string""",
    "workspaces": "workspace_id string, workspace_name string, workspace_type string",
    "datasets": """
        dataset_id string, dataset_name string, workspace_id string, datasource_json string,
        scan_errors array<struct<call_name: string, error_text: string>>""",
    "reports": """
        report_id string, report_name string, report_type string, workspace_id string,
        dataset_id string, report_format string,
        listed_objects array<struct<table_name: string, object_name: string, object_type: string>>,
        layout_json string""",
    "model_tables": "dataset_id string, table_name string, is_hidden boolean",
    "model_fields": """
        dataset_id string, table_name string, field_name string, is_measure boolean,
        column_type string, data_type string, is_hidden boolean, formula string""",
    "model_relationships": """
        relationship_id bigint, dataset_id string, from_table string, from_column string,
        to_table string, to_column string, is_active boolean""",
    "model_dependencies": """
        dataset_id string, object_type string, object_name string, full_object_name string,
        referenced_object_type string, referenced_table string,
        referenced_full_object_name string""",
    "model_expressions": """
        dataset_id string, table_name string, expression_type string, object_name string,
        m_code string""",
    "script_files": "file_path string, file_text string",
    "stg_mobility": """
        country_region_code string, country_region string, sub_region_1 string,
        sub_region_2 string, metro_area string, iso_3166_2_code string, census_fips_code string,
        place_id string, report_date string, retail_pct string, grocery_pct string,
        parks_pct string, transit_pct string, workplaces_pct string, residential_pct string""",
    "staging_columns": "dataset_id string, table_name string, column_no bigint, column_name string",
    "staging_rows": "row_id bigint, dataset_id string, table_name string, cells array<string>",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`, which may be one file or a folder of files."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables from the same folder."""
    return [read_table(spark, folder, name) for name in names]


def stream_table(
    spark: SparkSession, folder: str, name: str, max_bytes_per_trigger: int = 64 * 2**30
) -> DataFrame:
    """Read `<folder>/<name>.parquet` as a streaming file source."""
    if not exists(spark, f"{folder}/{name}.parquet"):
        raise FileNotFoundError(f"{folder}/{name}.parquet")
    # The braces make the path a glob pattern; a plain path would have to be a folder.
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxBytesPerTrigger", max_bytes_per_trigger)
        .option("maxFileAge", "36500d")
        .parquet(f"{folder}/{{{name}.parquet}}")
    )


def with_origin(scan: DataFrame) -> DataFrame:
    """Add an `origin` row ID to a Parquet scan to distinguish duplicate rows.

    The ID is derived from the file path and row index, so it is stable across reads.
    """
    return scan.withColumn(
        "origin", F.expr("xxhash64(_metadata.file_path) ^ _metadata.row_index")
    )


def repartition_for_parsing(
    df: DataFrame, *keys: str, scan: DataFrame | None = None
) -> DataFrame:
    """Repartition rows that are expensive to parse across all cores.

    Compressed documents concentrate a lot of work in a few file splits. If the source scan (`scan`,
    or `df` by default) already has a split per core, `df` is returned unchanged, so large inputs
    avoid a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = (df if scan is None else scan).rdd.getNumPartitions()
    return df.repartition(num_cores, *keys) if num_splits < num_cores else df
