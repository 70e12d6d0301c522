"""Generate specs, DDL scripts, schema patches and load scripts from the saved analysis tables."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.operators.estate.catalog import filter_by_datasets
from stocktake.operators.migration import ddl, load_queries, patches, selection, specs
from stocktake.operators.migration.scripts import (
    SCRIPT_FOLDER,
    SCRIPT_SUFFIX,
    extract_table_scripts,
)
from stocktake.plans.dataset_selection import DatasetIds, Selection
from stocktake.plans.estate_analysis import RESULT_TABLES, is_analysis_complete
from stocktake.plans.running import log_totals, run_timestamp, run_concurrently
from stocktake.sources.scratch import checkpoint, materialize
from stocktake.sources.sinks import OutputFolder
from stocktake.sources.tables import SCHEMAS, repartition_for_parsing
from stocktake.sources.text_files import sanitize_path_segment, write_text_files

log = logging.getLogger(__name__)

SPEC_FOLDER = "migration_specs"
MIGRATION_LOG_TABLE = "tsql_migration_results"
TRANSLATION_LOG_TABLE = "m_to_sql_transformations"
PATCH_FOLDER = "schema_patches"
PATCH_LOG = "patch_statements"

# Columns that the migration requires from the saved analysis tables.
_NAME_COLUMNS_SCHEMA = "dataset_name string, workspace_id string, workspace_name string"
_RESULT_SCHEMAS = {
    "context": f"dataset_id string, {_NAME_COLUMNS_SCHEMA}",
    "features": ", ".join(
        f"{name} {data_type}" for name, data_type in selection.FEATURE_TYPES.items()
    ),
    "relationships": SCHEMAS["model_relationships"],
    "expressions": f"{SCHEMAS['model_expressions']}, {_NAME_COLUMNS_SCHEMA}",
}


def _read_analysis_result(analysis: OutputFolder, result_name: str) -> DataFrame:
    if not is_analysis_complete(analysis):
        raise FileNotFoundError(
            f"There is no finished estate analysis in {analysis.root}"
        )
    return analysis.read(RESULT_TABLES[result_name], _RESULT_SCHEMAS[result_name])


def write_specs(
    dataset_specs: DataFrame, output: OutputFolder, complete: bool = True
) -> int:
    """Write `migration_specs/<id>.json` for each dataset; return the number of files.

    If `tables` is null, no spec is written and any existing spec for that dataset is removed.
    """
    spec_json = F.when(F.col("tables").isNull(), "").otherwise(
        specs.spec_to_json(run_timestamp())
    )
    files = dataset_specs.select(
        F.concat(sanitize_path_segment("dataset_id"), F.lit(".json")).alias(
            "file_path"
        ),
        spec_json.alias("file_text"),
    )
    return write_text_files(files, output.path(SPEC_FOLDER), "specs", complete)


def write_table_scripts(
    scripts: DataFrame, output: OutputFolder, complete: bool = True
) -> int:
    """Write `sql_scripts/<id>/<id>_create_tables.sql` for each script that is not empty."""
    files = scripts.select(
        F.format_string(
            f"%1$s/%1$s{SCRIPT_SUFFIX}", sanitize_path_segment("dataset_id")
        ).alias("file_path"),
        F.col("script_text").alias("file_text"),
    )
    return write_text_files(files, output.path(SCRIPT_FOLDER), "tables", complete)


def run_migration(
    analysis: OutputFolder,
    output: OutputFolder,
    dataset_ids: DatasetIds = None,
    all_datasets: bool = False,
    describe: ddl.Describer | None = None,
) -> DataFrame:
    """Write a JSON spec and a DDL script per dataset; save and return the migration log.

    An id missing from the analysis is logged as failed and its existing files are removed; other
    datasets are unaffected. With `describe`, scripts include a comment on every table and column.
    """
    if all_datasets != (dataset_ids is None):
        raise ValueError("Either name the datasets to migrate, or ask for all of them")
    selected = Selection.of(output.spark, dataset_ids)

    features, datasets = (
        selected.narrow(_read_analysis_result(analysis, name))
        for name in ("features", "context")
    )
    # Keys are looked up across all datasets, so relationships must stay unfiltered.
    relationships = _read_analysis_result(analysis, "relationships")
    tables = checkpoint(
        filter_by_datasets(
            selection.tables_with_columns(features, relationships), datasets
        )
    )
    statements = (
        ddl.build_documented_statements(tables, describe)
        if describe
        else ddl.build_create_statements(tables)
    )
    dataset_specs = specs.build_dataset_specs(datasets, tables, relationships)
    dataset_specs = (
        dataset_specs
        if all_datasets
        else selected.ids.join(dataset_specs, "dataset_id", "left")
    )
    scripts = selected.covered(datasets)
    scripts = scripts.join(ddl.scripts(statements), "dataset_id", "left").fillna(
        {"script_text": ""}
    )

    def checkpoint_and_write(writer: Callable[..., int], df: DataFrame) -> DataFrame:
        writer(df := checkpoint(df), output, complete=all_datasets)
        return df

    dataset_specs, scripts = run_concurrently(
        output.spark,
        lambda: checkpoint_and_write(write_specs, dataset_specs),
        lambda: checkpoint_and_write(write_table_scripts, scripts),
    )
    # Save the log last so that it never lists files an interrupted run did not write.
    results = _build_migration_results(dataset_specs, scripts).withColumn(
        "timestamp", run_timestamp()
    )
    results = output.save(MIGRATION_LOG_TABLE, results)
    log_totals(
        results,
        "Migration",
        datasets="count(*)",
        successes="count_if(status = 'success')",
        failures="count_if(status = 'failed')",
        tables="sum(tables_count)",
        columns="sum(columns_count)",
    )
    return results


def _build_migration_results(dataset_specs: DataFrame, scripts: DataFrame) -> DataFrame:
    results = dataset_specs.selectExpr(
        "dataset_id",
        "coalesce(dataset_name, 'Unknown') AS dataset_name",
        "coalesce(workspace_name, 'Unknown') AS workspace_name",
        "if(tables IS NULL, 'failed', 'success') AS status",
        "bigint(coalesce(array_size(tables), 0)) AS tables_count",
        "bigint(coalesce(array_size(flatten(tables.columns)), 0)) AS columns_count",
        "if(tables IS NULL, concat('Dataset ', dataset_id, ' not found'), '') AS error_message",
    )
    return results.join(scripts, "dataset_id").selectExpr(
        *results.columns[:-1], "script_text AS create_table_sql", "error_message"
    )


def write_patches(
    scripts: DataFrame,
    migrated_columns: DataFrame,
    output: OutputFolder,
    selected: Selection,
) -> DataFrame:
    """Write `schema_patches/<id>.sql` where a script differs from the spec; return the statements.

    Stale patches are removed for selected datasets that no longer need one. Patches for
    unselected datasets are left unchanged.
    """
    scripts = materialize(selected.narrow(scripts), "table-scripts")
    statements = materialize(
        patches.build_patch_statements(scripts, migrated_columns), "patches"
    )
    patch_scripts = selected.covered(scripts).join(
        patches.build_patch_scripts(statements), "dataset_id", "left"
    )
    files = patch_scripts.select(
        F.concat(sanitize_path_segment("dataset_id"), F.lit(".sql")).alias("file_path"),
        F.coalesce("script_text", F.lit("")).alias("file_text"),
    )
    write_text_files(
        checkpoint(files), output.path(PATCH_FOLDER), "patches", selected.is_all
    )
    patch_log = output.save(PATCH_LOG, statements, ["dataset_id"], ["statement_no"])
    log_totals(
        patch_log,
        "Patches",
        safe="count_if(is_safe)",
        to_review="count_if(NOT is_safe)",
    )
    return patch_log


def patch_schemas(
    analysis: OutputFolder,
    files: DataFrame,
    output: OutputFolder,
    dataset_ids: DatasetIds = None,
) -> DataFrame:
    """Run `write_patches` for the analysed datasets that have a DDL script in `files`."""
    selected = Selection.of(output.spark, dataset_ids)
    features = selected.narrow(_read_analysis_result(analysis, "features"))
    migrated_columns = selection.select_migrated_columns(
        features, _read_analysis_result(analysis, "relationships")
    )
    scripts = filter_by_datasets(
        extract_table_scripts(files), _read_analysis_result(analysis, "context")
    )
    return write_patches(scripts, migrated_columns, output, selected)


def export_load_scripts(
    analysis: OutputFolder,
    staging_columns: DataFrame,
    output: OutputFolder,
    dataset_ids: DatasetIds = None,
    translator: load_queries.Translator = load_queries.by_rules,
    prefix: str = load_queries.STAGING_PREFIX,
) -> DataFrame:
    """Write a SQL file per translated load query; save and return the translation log.

    The log has the `file_path` of each success, and the translator's `verdict` for every query.
    Stale scripts for the selected datasets are removed, even if the dataset no longer exists.
    Scripts for other datasets are left unchanged.
    """
    selected = Selection.of(output.spark, dataset_ids)
    timestamp = run_timestamp()
    all_expressions = _read_analysis_result(analysis, "expressions")
    staging_columns = selected.narrow(staging_columns)
    expressions = repartition_for_parsing(
        selected.narrow(all_expressions), scan=all_expressions
    )
    selected.warn_of_absent(expressions, "load query")
    translations = load_queries.translate(
        expressions, staging_columns, translator, prefix
    )
    results = checkpoint(
        load_queries.with_file_paths(checkpoint(translations))
        .withColumnRenamed("status", "verdict")
        .withColumn("status", F.expr("if(file_path IS NULL, 'failed', 'success')"))
    )
    files = results.filter("status = 'success'").select(
        F.substr("file_path", F.lit(len(SCRIPT_FOLDER) + 2)).alias("file_path"),
        load_queries.script_text(timestamp).alias("file_text"),
    )
    overwrite_scope = True if selected.is_all else selected.ids
    file_count = write_text_files(
        files, output.path(SCRIPT_FOLDER), "loads", overwrite_scope
    )
    log.info("Load scripts: %d files", file_count)
    return output.save(
        TRANSLATION_LOG_TABLE, results.withColumn("timestamp", timestamp)
    )
