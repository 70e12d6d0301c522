"""Audit load queries and trace their column lineage before use. Reruns overwrite the outputs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.operators.estate.features import TABLE_KEY
from stocktake.operators.migration import load_audit, load_lineage
from stocktake.operators.migration.staged_loads import QUERY_KEY
from stocktake.plans.dataset_selection import DatasetIds, Selection
from stocktake.plans.estate_analysis import Estate
from stocktake.plans.running import log_totals, run_concurrently, log_findings
from stocktake.plans.warehouse_load import get_planned_queries, get_staged_rows
from stocktake.sources.scratch import materialize
from stocktake.sources.sinks import OutputFolder

STEP_COUNTS = "load_step_counts"
LOST_VALUES = "load_lost_values"
LINEAGE = "load_column_lineage"
COLUMN_USAGE = "staged_column_usage"


def audit_loads(
    estate: Estate, output: OutputFolder, dataset_ids: DatasetIds = None
) -> tuple[DataFrame, DataFrame]:
    """Save and return per-step row counts and the values that fail type conversion."""
    selected = Selection.of(output.spark, dataset_ids)
    plans = get_planned_queries(
        estate, selected, outline=load_audit.build_step_outline(F.col("steps"))
    )
    row_outcomes = materialize(
        load_audit.compute_row_outcomes(plans, get_staged_rows(estate, selected)),
        "row-fates",
    )
    counts = load_audit.step_counts(plans, row_outcomes)
    failures = load_audit.find_failed_conversions(plans, row_outcomes)
    saved_counts, saved_failures = run_concurrently(
        output.spark,
        lambda: output.save(STEP_COUNTS, counts, TABLE_KEY, ["query_no", "step_no"]),
        lambda: output.save(LOST_VALUES, failures, TABLE_KEY, ["query_no", "row_id"]),
    )
    log_totals(
        saved_counts, "Load audit", steps="count(*)", values_lost="sum(values_lost)"
    )
    empty_output_steps = saved_counts.filter("rows_in > 0 AND rows_out = 0")
    log_findings(
        empty_output_steps.select(*QUERY_KEY, "step_name"), "steps drop all their rows"
    )
    return saved_counts, saved_failures


def trace_loads(
    estate: Estate, output: OutputFolder, dataset_ids: DatasetIds = None
) -> tuple[DataFrame, DataFrame]:
    """Save and return the lineage of each loaded column and the usage of each staged column."""
    selected = Selection.of(output.spark, dataset_ids)
    origins = load_lineage.trace_origins(F.col("steps"), F.col("staged"))
    plans = get_planned_queries(estate, selected, origins=origins)
    staging_columns = selected.narrow(estate.listing("staging_columns"))
    lineage = load_lineage.column_lineage(plans)
    usage = load_lineage.column_usage(plans, staging_columns)
    saved_lineage, saved_usage = run_concurrently(
        output.spark,
        lambda: output.save(LINEAGE, lineage, TABLE_KEY, ["query_no", "position"]),
        lambda: output.save(COLUMN_USAGE, usage, TABLE_KEY, ["column_no"]),
    )
    log_totals(
        saved_usage, "Staging", columns="count(*)", unused="count_if(usage = 'unused')"
    )
    return saved_lineage, saved_usage
