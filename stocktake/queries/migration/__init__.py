"""Queries that prepare and validate a warehouse migration: specs, scripts and staging loads."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from stocktake.operators.estate.catalog import with_dataset_context
from stocktake.operators.estate.features import TABLE_KEY, TABLE_METRICS
from stocktake.operators.migration import (
    ddl,
    key_checks,
    load_queries,
    scripts,
    selection,
    specs,
)
from stocktake.operators.migration.staging import Step, apply_steps
from stocktake.plans import (
    load_review,
    migration,
    readiness,
    script_run,
    staging_load,
    warehouse_load,
)
from stocktake.plans.estate_analysis import Estate, save_results
from stocktake.queries.defaults import create_scratch_output
from stocktake.sources.scratch import checkpoint, materialize
from stocktake.sources.tables import read_table, read_tables, repartition_for_parsing

_LOAD_QUERY_COLUMNS = [*TABLE_KEY, "expression_type", "object_name", "target_table"]


def _analyse_estate(estate: Estate) -> tuple[DataFrame, DataFrame]:
    """Return the features and relationships of the scanned datasets without saving any outputs."""
    features = materialize(
        estate.flagged_profiles.select(*selection.FEATURE_TYPES), "features"
    )
    return features, estate.scanned_listing("model_relationships")


def _load_tables_with_columns(spark: SparkSession, folder: str) -> DataFrame:
    return selection.tables_with_columns(
        *_analyse_estate(Estate.from_folder(spark, folder))
    )


def column_type_mapping(spark: SparkSession, folder: str) -> DataFrame:
    """Map each model column to its warehouse type."""
    return selection.map_column_types(read_table(spark, folder, "model_fields"))


def table_usage_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up field usage to table level, which determines what is migrated."""
    estate = Estate.from_folder(spark, folder)
    return with_dataset_context(
        selection.table_rollup(estate.profiles), estate.datasets
    ).select(
        *TABLE_KEY,
        "dataset_name",
        "workspace_id",
        "workspace_name",
        "usage_score",
        "dependencies",
        *TABLE_METRICS,
        "is_used",
    )


def migration_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the columns to migrate, with their warehouse types and the columns they reference."""
    return selection.select_migrated_columns(
        *_analyse_estate(Estate.from_folder(spark, folder))
    )


def migration_spec_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write each dataset's JSON spec and return a summary of the specs."""
    estate = Estate.from_folder(spark, folder)
    features, relationships = _analyse_estate(estate)
    tables = selection.tables_with_columns(features, relationships)
    dataset_specs = checkpoint(
        specs.build_dataset_specs(estate.datasets, tables, relationships)
    )
    migration.write_specs(dataset_specs, create_scratch_output(spark))
    return specs.summarize_specs(dataset_specs)


def create_table_scripts(spark: SparkSession, folder: str) -> DataFrame:
    """Write each dataset's table script and return its statements."""
    statements = checkpoint(
        ddl.build_create_statements(_load_tables_with_columns(spark, folder))
    )
    migration.write_table_scripts(
        checkpoint(ddl.scripts(statements)), create_scratch_output(spark)
    )
    return statements


def ddl_documentation(
    spark: SparkSession, folder: str, describe: ddl.Describer = ddl.restate_facts
) -> DataFrame:
    """Return the DDL statements with a comment describing each table and column.

    Comments use catalog metadata by default; `ddl.make_llm_describer` generates them with an LLM.
    """
    return ddl.build_documented_statements(
        checkpoint(_load_tables_with_columns(spark, folder)), describe
    )


def migration_run(spark: SparkSession, folder: str) -> DataFrame:
    """Analyse the estate, then migrate every dataset that is scanned or referenced by a report."""
    estate = Estate.from_folder(spark, folder)
    analysis_output = create_scratch_output(spark)
    save_results(estate, analysis_output, ["context", "features", "relationships"])
    dataset_ids = estate.context.select("dataset_id").union(
        estate.listing("reports").select("dataset_id")
    )
    return migration.run_migration(
        analysis_output, create_scratch_output(spark), dataset_ids
    ).drop("timestamp")


def expression_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return each dataset's load query count and the tables those queries load."""
    estate = Estate.from_folder(spark, folder)
    return load_queries.summarize_load_queries(
        estate.listing("model_expressions"), estate.datasets
    )


def expression_step_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the table steps used by the load queries and whether each is a standard step."""
    return load_queries.step_usage(read_table(spark, folder, "model_expressions"))


def m_to_sql_translation(spark: SparkSession, folder: str) -> DataFrame:
    """Translate each M load query to T-SQL over its staging table, or report the failure reason."""
    expressions, staging_columns = read_tables(
        spark, folder, "model_expressions", "staging_columns"
    )
    translations = load_queries.translate(
        repartition_for_parsing(expressions), staging_columns
    )
    generated_sql_expr = (
        "if(status = 'translated', generated_sql, NULL) AS generated_sql"
    )
    return translations.selectExpr(
        *TABLE_KEY, "m_code", "status", "output_columns", generated_sql_expr
    )


def transformation_scripts_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write a SQL file for every scanned load query, and return the log."""
    analysis_output = create_scratch_output(spark)
    staging_columns = read_table(spark, folder, "staging_columns")
    save_results(Estate.from_folder(spark, folder), analysis_output, ["expressions"])
    return migration.export_load_scripts(
        analysis_output, staging_columns, create_scratch_output(spark)
    ).select(
        *_LOAD_QUERY_COLUMNS,
        "file_name",
        "m_snippet",
        "generated_sql",
        "status",
        "file_path",
    )


def load_query_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run each load query on its staged rows, then save and return the resulting rows."""
    estate = Estate.from_folder(spark, folder)
    rows, _ = warehouse_load.run_load_queries(estate, create_scratch_output(spark))
    return rows


def warehouse_table_load(spark: SparkSession, folder: str) -> DataFrame:
    """Populate the migrated tables from the load queries; each row is loaded or quarantined."""
    return warehouse_load.load_warehouse(
        Estate.from_folder(spark, folder), create_scratch_output(spark)
    )


def load_step_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the input rows, output rows and lost values for each load query step."""
    step_counts, _ = load_review.audit_loads(
        Estate.from_folder(spark, folder), create_scratch_output(spark)
    )
    return step_counts


def load_lost_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return each value that becomes null in a load query cast, with its row and column."""
    _, lost_values = load_review.audit_loads(
        Estate.from_folder(spark, folder), create_scratch_output(spark)
    )
    return lost_values


def load_column_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each loaded column to the staged columns that supply its values or filter its rows."""
    lineage, _ = load_review.trace_loads(
        Estate.from_folder(spark, folder), create_scratch_output(spark)
    )
    return lineage


def staged_column_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each staged column as loaded, used only to filter rows, or unused."""
    _, usage = load_review.trace_loads(
        Estate.from_folder(spark, folder), create_scratch_output(spark)
    )
    return usage


def relationship_key_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check each relationship against the staged rows for orphans and duplicate lookup keys."""
    listings = read_tables(
        spark, folder, "model_relationships", "staging_columns", "staging_rows"
    )
    return key_checks.check_keys(*listings)


def staging_profile_run(spark: SparkSession, folder: str) -> DataFrame:
    """Save and return each staged column's profile: blanks, distinct values, top value and type."""
    return readiness.profile_staging(
        Estate.from_folder(spark, folder), create_scratch_output(spark)
    )


def report_cutover_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check that the migration includes every column each report needs, and list any missing."""
    report_readiness, _ = readiness.check_cutover(
        Estate.from_folder(spark, folder), create_scratch_output(spark)
    )
    return report_readiness


def cutover_blockers(spark: SparkSession, folder: str) -> DataFrame:
    """Count the reports each excluded column blocks, and how many migrating it would unblock."""
    _, blockers = readiness.check_cutover(
        Estate.from_folder(spark, folder), create_scratch_output(spark)
    )
    return blockers


def script_file_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each dataset's table script with Markdown code fences stripped."""
    return scripts.extract_table_scripts(read_table(spark, folder, "script_files"))


def script_folder_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Audit the contents of each dataset's script folder, and flag orphaned folders."""
    files, datasets = read_tables(spark, folder, "script_files", "datasets")
    listing = files.selectExpr("file_path", "octet_length(file_text) AS size")
    return scripts.audit_folders(listing, datasets)


def script_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Split the scripts into individual CREATE TABLE statements, with their table names."""
    return scripts.split_statements(script_file_scan(spark, folder))


def script_spec_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Detect column-level schema drift between the stored scripts and the migration spec."""
    estate = Estate.from_folder(spark, folder)
    scanned_scripts = estate.scanned(script_file_scan(spark, folder))
    return scripts.detect_schema_drift(
        scanned_scripts, selection.select_migrated_columns(*_analyse_estate(estate))
    )


def schema_patch_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write patches that align the stored scripts' tables with the spec; one row per statement."""
    analysis_output = create_scratch_output(spark)
    files = read_table(spark, folder, "script_files")
    estate = Estate.from_folder(spark, folder)
    save_results(estate, analysis_output, ["context", "features", "relationships"])
    return migration.patch_schemas(analysis_output, files, create_scratch_output(spark))


def warehouse_name_collisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find table names that more than one dataset's script would create."""
    return scripts.find_name_collisions(script_statements(spark, folder))


def ddl_statement_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return each statement with its dry-run outcome: executed, rejected or skipped."""
    plan = scripts.check_statements(script_statements(spark, folder))
    return plan.select("dataset_id", "statement_no", "table_name", "outcome")


def ddl_script_run(spark: SparkSession, folder: str) -> DataFrame:
    """Dry-run the scripts for all datasets that are listed or have a script, and return the log."""
    files = read_table(spark, folder, "script_files")
    listed_ids = read_table(spark, folder, "datasets").select("dataset_id")
    dataset_ids = listed_ids.union(
        scripts.extract_table_scripts(files).select("dataset_id")
    )
    return script_run.run_scripts(files, create_scratch_output(spark), dataset_ids)


def warehouse_ddl_deploy(spark: SparkSession, folder: str) -> DataFrame:
    """Predict statement outcomes for deploying all scripts to one warehouse, up to the first error.

    No warehouse is contacted; `sources.warehouse.deploy` executes the statements in this order.
    """
    plan = scripts.plan_deployment(script_statements(spark, folder))
    return plan.drop("statement_text", "log_name", "snippet")


def generated_script_run(spark: SparkSession, folder: str) -> DataFrame:
    """Generate table scripts, read the files back and dry-run them; return one row per script."""
    output = create_scratch_output(spark)
    generated_scripts = checkpoint(
        ddl.scripts(
            ddl.build_create_statements(_load_tables_with_columns(spark, folder))
        )
    )
    migration.write_table_scripts(generated_scripts, output)
    files = script_run.discover_scripts(spark, output.root)
    return script_run.run_scripts(files, output)


def staging_transform(spark: SparkSession, folder: str) -> DataFrame:
    """Save and return the typed mobility table for countries and metro areas."""
    staging = read_table(spark, folder, "stg_mobility")
    return staging_load.load_typed_table(staging, create_scratch_output(spark))


def staging_step_list(
    spark: SparkSession,
    folder: str,
    steps: Iterable[Step] = staging_load.REGION_MOBILITY_STEPS,
) -> DataFrame:
    """Apply `steps` to the mobility staging table, defaulting to the region-level steps."""
    return apply_steps(read_table(spark, folder, "stg_mobility"), steps)
