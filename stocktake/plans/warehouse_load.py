"""Run load queries on the staged rows and load the results into the migrated tables.

Each output holds the rows of all datasets, clustered by dataset and table so that filters on these
columns skip most row groups. A rerun overwrites the outputs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktake.operators.estate.features import TABLE_KEY
from stocktake.operators.migration import selection, staged_loads
from stocktake.operators.migration.staged_loads import ROW_KEY
from stocktake.plans.dataset_selection import DatasetIds, Selection
from stocktake.plans.estate_analysis import Estate
from stocktake.plans.running import log_totals, run_concurrently
from stocktake.sources.scratch import materialize
from stocktake.sources.sinks import OutputFolder
from stocktake.sources.tables import repartition_for_parsing

QUERY_LOG = "load_query_log"
QUERY_ROWS = "load_query_rows"
LOADED = "loaded_rows"
QUARANTINED = "quarantined_rows"
LOAD_REPORT = "table_load_report"

_LAYOUT = {"found_by": TABLE_KEY, "order": ["query_no", "row_id"]}


def _filter_and_repartition(
    estate: Estate, dataset_selection: Selection, listing_name: str, *keys: str
) -> DataFrame:
    listing = estate.listing(listing_name)
    return repartition_for_parsing(
        dataset_selection.narrow(listing), *keys, scan=listing
    )


def get_staged_rows(estate: Estate, dataset_selection: Selection) -> DataFrame:
    """Return the staged rows of the selected datasets."""
    return _filter_and_repartition(estate, dataset_selection, "staging_rows", "row_id")


def get_planned_queries(
    estate: Estate, dataset_selection: Selection, **extra_columns: Column
) -> DataFrame:
    """Return the materialized result of `staged_loads.plan_queries` for the selected datasets."""
    expressions = _filter_and_repartition(
        estate, dataset_selection, "model_expressions", *TABLE_KEY
    )
    staging_columns = dataset_selection.narrow(estate.listing("staging_columns"))
    plans = materialize(
        staged_loads.plan_queries(expressions, staging_columns, **extra_columns),
        "load-plans",
    )
    dataset_selection.warn_of_absent(plans, "load query")
    return plans


def run_load_queries(
    estate: Estate, output: OutputFolder, dataset_ids: DatasetIds = None
) -> tuple[DataFrame, DataFrame]:
    """Run the given datasets' load queries (all by default); save and return the rows and the log.

    The log lists each distinct query with its column names or the reason it was not run.
    """
    return _run_load_queries(estate, output, Selection.of(output.spark, dataset_ids))


def _run_load_queries(
    estate: Estate, output: OutputFolder, dataset_selection: Selection
) -> tuple[DataFrame, DataFrame]:
    plans = get_planned_queries(estate, dataset_selection)
    rows = staged_loads.run_queries(plans, get_staged_rows(estate, dataset_selection))
    rows = output.save(QUERY_ROWS, rows, **_LAYOUT)
    query_log = output.save(QUERY_LOG, plans.drop("column_nos", "actions"))
    log_totals(
        query_log,
        "Load queries",
        run="count_if(status = 'run')",
        not_run="count_if(status <> 'run')",
    )
    return rows, query_log


def load_warehouse(
    estate: Estate, output: OutputFolder, dataset_ids: DatasetIds = None
) -> DataFrame:
    """Load the migrated tables, quarantining schema violations, and return each row's status."""
    dataset_selection = Selection.of(output.spark, dataset_ids)
    features, query_results = run_concurrently(
        output.spark,
        lambda: materialize(
            dataset_selection.narrow(estate.flagged_profiles).select(
                *selection.FEATURE_TYPES
            )
        ),
        lambda: _run_load_queries(estate, output, dataset_selection),
    )
    target_columns = selection.select_migrated_columns(
        features, estate.scanned_listing("model_relationships")
    )
    rows = materialize(
        staged_loads.conform_to_target_schema(*query_results, target_columns),
        "fitted-rows",
    )

    is_loaded = F.col("status") == "loaded"
    loaded = rows.filter(is_loaded).select(*ROW_KEY, "converted")
    quarantined = rows.filter(~is_loaded).select(*ROW_KEY, "unconverted", "bad_columns")
    counts_by_table = rows.groupBy(*TABLE_KEY).agg(
        F.count_if(is_loaded).alias("loaded"),
        F.count_if(~is_loaded).alias("quarantined"),
    )
    run_concurrently(
        output.spark,
        lambda: output.save(LOADED, loaded, **_LAYOUT),
        lambda: output.save(QUARANTINED, quarantined, **_LAYOUT),
    )
    aggregations = {
        "tables": "count(*)",
        "loaded": "sum(loaded)",
        "quarantined": "sum(quarantined)",
    }
    log_totals(output.save(LOAD_REPORT, counts_by_table), "Warehouse", **aggregations)
    return rows.drop("converted", "unconverted")
