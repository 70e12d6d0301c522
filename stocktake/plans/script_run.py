"""Run each table script statement by statement, stopping at its first error, and log the results."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.operators.migration import scripts
from stocktake.plans.dataset_selection import DatasetIds, Selection
from stocktake.plans.running import log_totals, run_concurrently, log_findings
from stocktake.sources.file_tree import FileTree
from stocktake.sources.scratch import checkpoint
from stocktake.sources.sinks import OutputFolder
from stocktake.sources.text_files import (
    list_active_files,
    sanitize_path_segment,
    read_active_files,
)

# Adds `outcome` and `error_message` to statements. Either a dry run or `sources.warehouse.deploy`.
Executor = Callable[[DataFrame], DataFrame]


def discover_scripts(
    spark: SparkSession, root: str, dataset_ids: DatasetIds = None
) -> DataFrame:
    """Read the table scripts in `sql_scripts` under `root` as `file_path` and `file_text`.

    The executors check each dataset's folder for the expected script file name. Passing
    `dataset_ids` skips directory listing entirely.
    """
    tree = FileTree(spark, root)
    selection = Selection.of(spark, dataset_ids)
    if selection.is_all:
        folders = tree.entries(scripts.SCRIPT_FOLDER).filter("is_folder")
        paths = folders.select(
            scripts.table_script_path(F.substring_index("file_path", "/", -1))
        )
    else:
        paths = selection.ids.select(
            scripts.table_script_path(sanitize_path_segment("dataset_id"))
        )
    return read_active_files(tree, paths.toDF("file_path"))


def audit_scripts(root: str, datasets: DataFrame, output: OutputFolder) -> DataFrame:
    """Audit each dataset's script folder under `root`, then save and return `script_folders`."""
    files = list_active_files(FileTree(output.spark, root), scripts.SCRIPT_FOLDER)
    audit = output.save("script_folders", scripts.audit_folders(files, datasets))
    missing_scripts = audit.filter("is_listed AND table_script <> 'present'")
    log_findings(
        missing_scripts.select("dataset_id", "table_script"),
        "datasets have no table script to run",
    )
    log_findings(
        audit.filter("NOT is_listed").select("dataset_id"),
        "folders belong to no dataset",
    )
    return audit


def run_scripts(
    files: DataFrame,
    output: OutputFolder,
    dataset_ids: DatasetIds = None,
    execute: Executor = scripts.check_statements,
) -> DataFrame:
    """Run the given datasets' scripts (all scripts by default) and return `script_results`.

    The `statement_plan` table lists every statement in order with its outcome. A dataset without a
    script counts as a failure but does not abort the run.
    """
    selection = Selection.of(output.spark, dataset_ids)
    table_scripts = checkpoint(selection.narrow(scripts.extract_table_scripts(files)))
    selected_ids = selection.covered(table_scripts)
    outcomes = checkpoint(execute(scripts.split_statements(table_scripts)))
    results, _ = run_concurrently(
        output.spark,
        lambda: output.save(
            "script_results",
            scripts.summarize_script_outcomes(selected_ids, table_scripts, outcomes),
        ),
        lambda: output.save(
            "statement_plan", outcomes, ["dataset_id"], ["statement_no"]
        ),
    )
    log_totals(
        results,
        "Table scripts",
        datasets="count(*)",
        successes="count_if(status = 'success')",
        failures="count_if(status IN ('failed', 'missing'))",
    )
    return results
