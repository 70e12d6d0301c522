"""Collect the listings of a BI estate from previously ingested API responses.

This is the second stage of ingestion: `catalog_harvest` makes the calls and saves the responses.
This module filters them to the scanned workspaces, adds workspace and dataset context, and
records the outcome of each call. A failed call is logged and contributes no rows.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.operators.estate.catalog import (
    CONTEXT,
    filter_scanned_workspaces,
    with_dataset_context,
)
from stocktake.plans.estate_analysis import Estate
from stocktake.plans.running import log_totals, run_concurrently, log_findings
from stocktake.sources.scratch import materialize
from stocktake.sources.sinks import OutputFolder

CALL_LOG_TABLE = "collection_log"

# Maps each per-dataset listing to a SQL expression naming the call that produced a row.
_CALL_NAME_EXPRS = {
    "model_tables": "'tables'",
    "model_fields": "if(is_measure, 'measures', 'columns')",
    "model_relationships": "'relationships'",
    "model_dependencies": "'dependencies'",
    "model_expressions": "'expressions'",
    "datasources": "'datasources'",
}
_WORKSPACE_CALLS = ["datasets", "reports"]
_DATASET_CALLS = [
    "tables",
    "columns",
    "measures",
    "relationships",
    "dependencies",
    "expressions",
    "datasources",
]


def _collect_listings(estate: Estate, datasets: DataFrame) -> dict[str, DataFrame]:
    """Return per-dataset listings with dataset and workspace context, excluding failed calls."""
    datasources = datasets.filter("datasource_json NOT IN ('', '[]')")
    enriched_listings = {
        name: with_dataset_context(estate.listing(name), datasets, "failed_calls")
        for name in _CALL_NAME_EXPRS
        if name != "datasources"
    } | {"datasources": datasources.select(*CONTEXT, "datasource_json", "failed_calls")}
    return {
        name: df.filter(
            f"array_contains(failed_calls, {_CALL_NAME_EXPRS[name]}) IS NOT TRUE"
        )
        for name, df in enriched_listings.items()
    }


def _build_call_log(workspaces: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return one row per call with its first recorded `error`, if any."""
    root_call = workspaces.sparkSession.sql(
        "SELECT 'workspaces' AS call_name, '' AS scope_id"
    )
    workspace_calls = filter_scanned_workspaces(workspaces).select(
        F.explode(F.lit(_WORKSPACE_CALLS)).alias("call_name"),
        F.col("workspace_id").alias("scope_id"),
        "workspace_id",
    )
    dataset_calls = datasets.withColumn(
        "call_name", F.explode(F.lit(_DATASET_CALLS))
    ).selectExpr(
        "call_name",
        "dataset_id AS scope_id",
        "workspace_id",
        "get(filter(scan_errors, one -> one.call_name = call_name), 0) AS error",
    )
    return root_call.unionByName(workspace_calls, True).unionByName(dataset_calls, True)


def _count_items(listings: dict[str, DataFrame]) -> DataFrame:
    key_exprs = {"workspaces": ("'workspaces'", "''")}
    key_exprs |= {name: (f"'{name}'", "workspace_id") for name in _WORKSPACE_CALLS}
    key_exprs |= {
        name: (call_expr, "dataset_id") for name, call_expr in _CALL_NAME_EXPRS.items()
    }
    items = reduce(
        DataFrame.union,
        [listings[name].selectExpr(*exprs) for name, exprs in key_exprs.items()],
    )
    return items.toDF("call_name", "scope_id").groupBy("call_name", "scope_id").count()


def collect_estate(estate: Estate, output: OutputFolder) -> DataFrame:
    """Save each of the nine listings under its name, then save and return the call log."""
    datasets = estate.datasets.withColumn(
        "failed_calls", F.col("scan_errors.call_name")
    )
    datasets = materialize(datasets, "datasets")
    workspaces = estate.listing("workspaces")
    listings = {
        "workspaces": workspaces,
        "datasets": datasets,
        "reports": estate.reports,
    }
    listings |= _collect_listings(estate, datasets)
    save_actions = [
        partial(output.save, name, df.drop("failed_calls"))
        for name, df in listings.items()
    ]
    saved_listings = dict(zip(listings, run_concurrently(output.spark, *save_actions)))

    calls = _build_call_log(workspaces, datasets).join(
        _count_items(saved_listings), ["call_name", "scope_id"], "left"
    )
    call_log = output.save(
        CALL_LOG_TABLE,
        calls.selectExpr(
            "call_name",
            "scope_id",
            "workspace_id",
            "error IS NOT NULL AS failed",
            "error.error_text",
            "coalesce(count, 0) AS item_count",
        ),
    )
    log_findings(
        call_log.filter("failed").select("scope_id", "call_name"),
        "catalog calls failed",
    )
    call_names = ["workspaces", *_WORKSPACE_CALLS, *_DATASET_CALLS]
    total_exprs = {
        name: f"sum(item_count) FILTER (WHERE call_name = '{name}')"
        for name in call_names
    }
    log_totals(call_log, "Collected", **total_exprs)
    return call_log
