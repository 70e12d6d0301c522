"""Analyse a BI estate from its catalog listings and report layouts, and save the results."""

from collections.abc import Callable, Sequence
from functools import cache, cached_property, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.operators.common import salted_join
from stocktake.operators.estate import (
    catalog,
    datasources,
    features,
    report_usage,
    scores,
    usage,
)
from stocktake.plans.running import run_timestamp, run_concurrently, log_findings
from stocktake.sources.paths import read_text, write_text
from stocktake.sources.scratch import checkpoint, materialize
from stocktake.sources.sinks import OutputFolder
from stocktake.sources.tables import read_table, repartition_for_parsing


class Estate:
    """The analysis DataFrames, derived lazily from the listings that `read` returns.

    Expensive results shared by several downstream steps are checkpointed on first use.
    """

    def __init__(self, read: Callable[[str], DataFrame]):
        self.listing = cache(read)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Estate":
        """Create an estate from listings stored as Parquet tables in `folder`."""
        return cls(partial(read_table, spark, folder))

    def scanned(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the scanned datasets."""
        return catalog.filter_by_datasets(df, self._scanned_ids)

    def scanned_listing(self, name: str) -> DataFrame:
        """Return a `model_` listing filtered to the scanned datasets."""
        return self.scanned(self.listing(name))

    @cached_property
    def _scanned_ids(self) -> DataFrame:
        """Scanned dataset ids. Spark can estimate a semi-join's size, which may avoid a shuffle."""
        workspaces = catalog.filter_scanned_workspaces(self.listing("workspaces"))
        datasets = self.listing("datasets").select("dataset_id", "workspace_id")
        return salted_join(
            datasets, workspaces, ["workspace_id"], ["dataset_id"], "left_semi"
        )

    @cached_property
    def datasets(self) -> DataFrame:
        """The scanned datasets."""
        return catalog.scanned(self.listing("datasets"), self.listing("workspaces"))

    @cached_property
    def reports(self) -> DataFrame:
        """The scanned reports, of any type."""
        return catalog.scanned(self.listing("reports"), self.listing("workspaces"))

    @cached_property
    def extracted_reports(self) -> DataFrame:
        """The analysed reports, each with the objects it references."""
        reports = repartition_for_parsing(self.listing("reports"))
        workspaces = self.listing("workspaces")
        return report_usage.extract_analysed_reports(reports, workspaces)

    def keep_extracted_reports(self) -> None:
        """Parse and checkpoint the reports, for runs that reuse them beyond computing `closure`."""
        self.extracted_reports = checkpoint(self.extracted_reports)

    @property
    def report_objects(self) -> DataFrame:
        """One row per analysed report and referenced object."""
        return report_usage.object_usage(self.extracted_reports)

    @property
    def direct_uses(self) -> DataFrame:
        """One row per direct reference to an object name from a report or relationship."""
        return usage.direct_uses(
            self.report_objects, self.scanned_listing("model_relationships")
        )

    @cached_property
    def closure(self) -> DataFrame:
        """The transitive closure of usage: all object names referenced directly or indirectly."""
        seeds = checkpoint(usage.seed(self.direct_uses))
        return checkpoint(
            usage.estate_closure(seeds, self.scanned_listing("model_dependencies"))
        )

    @cached_property
    def _flagged(self) -> DataFrame:
        """The listings joined to the closure, materialized once for all scores and features."""
        tables = self.listing("model_tables")
        fields = self.listing("model_fields")
        flagged_objects = usage.flag_objects(
            tables, features.without_formulas(fields), self.closure
        )
        return materialize(flagged_objects, "flagged")

    @property
    def _flagged_fields(self) -> DataFrame:
        return self._flagged.filter("object_type <> 'Table'")

    @property
    def flags(self) -> DataFrame:
        """Usage flags for every listed table and field, whether scanned or not."""
        return self._flagged.select(*usage.FLAG_COLUMNS)

    @cached_property
    def context(self) -> DataFrame:
        """Counts and scores for each scanned dataset."""
        relationships = self.listing("model_relationships")
        return checkpoint(
            scores.build_dataset_context(
                self.datasets, self.flags, relationships, self.reports
            )
        )

    @property
    def tables(self) -> DataFrame:
        """Counts for each table, whether scanned or not."""
        listing_names = ("model_tables", "model_fields", "model_relationships")
        return features.build_table_context(*map(self.listing, listing_names))

    @property
    def profiles(self) -> DataFrame:
        """Report-independent features of the scanned fields."""
        return self._profiles_of(
            self.scanned(self.tables), self.listing("model_fields")
        )

    @property
    def flagged_profiles(self) -> DataFrame:
        """Field profiles with usage flags: all features except the dataset-level scores."""
        profiles = self._profiles_of(self.scanned(self.tables), self._flagged_fields)
        return features.to_feature_schema(profiles)

    @property
    def features(self) -> DataFrame:
        """The feature table of the scanned columns and measures."""
        tables = features.with_dataset_metrics(self.tables, self.context)
        profiles = self._profiles_of(tables, self._flagged_fields)
        return features.object_features(features.to_feature_schema(profiles))

    @property
    def datasources(self) -> DataFrame:
        """The data sources of the scanned datasets."""
        return datasources.normalize_datasources(self.datasets)

    @property
    def relationships(self) -> DataFrame:
        """The scanned relationships, with dataset context and both endpoint names."""
        return catalog.with_endpoint_names(self._with_context("model_relationships"))

    @property
    def dependencies(self) -> DataFrame:
        """The scanned dependencies, with dataset context."""
        return self._with_context("model_dependencies")

    @property
    def expressions(self) -> DataFrame:
        """The scanned load queries, with dataset context."""
        return self._with_context("model_expressions")

    @property
    def errors(self) -> DataFrame:
        """Failed catalog calls and unreadable reports."""
        call_errors = catalog.failed_calls(self.datasets).selectExpr(
            "'dataset'", "dataset_id", "dataset_name", "call_name", "brief"
        )
        report_errors = self.extracted_reports.filter("error_message <> ''").selectExpr(
            "'report'", "report_id", "report_name", "'layout'", "error_message"
        )
        return call_errors.union(report_errors).toDF(
            "item_kind", "item_id", "item_name", "step", "message"
        )

    def _profiles_of(self, tables: DataFrame, fields: DataFrame) -> DataFrame:
        listing_names = ("model_relationships", "model_dependencies")
        return features.build_field_profiles(
            tables, fields, *map(self.listing, listing_names)
        )

    def _with_context(self, name: str) -> DataFrame:
        return catalog.with_dataset_context(self.listing(name), self.datasets)


# Maps `Estate` attributes to their output table names.
RESULT_TABLES = {
    "context": "ai_dataset_context",
    "features": "ai_object_features",
    "relationships": "dataset_relationships",
    "dependencies": "dataset_dependencies",
    "expressions": "dataset_expressions",
    "datasources": "dataset_datasources",
}

_STATE_FILE = "_analysis_state"

# Predicates on the dataset context that check if these results have rows without running their joins.
_NON_EMPTY_CONDITIONS = {
    "features": "total_columns + total_measures > 0",
    "relationships": "total_relationships > 0",
}


def save_results(
    estate: Estate,
    output: OutputFolder,
    result_names: Sequence[str] = tuple(RESULT_TABLES),
) -> dict[str, DataFrame]:
    """Overwrite and return the result tables, adding the same `analysis_date` to every row."""
    analysis_date = run_timestamp()

    def save_result(name: str, df: DataFrame) -> DataFrame:
        table = RESULT_TABLES[name]
        df = df.withColumn("analysis_date", analysis_date)
        check_df = (
            estate.context.filter(_NON_EMPTY_CONDITIONS[name])
            if name in _NON_EMPTY_CONDITIONS
            else df
        )
        return df if output.skips(table, check_df.isEmpty()) else output.save(table, df)

    save_actions = [
        partial(save_result, name, getattr(estate, name)) for name in result_names
    ]
    write_text(output.spark, output.path(_STATE_FILE), "saving")
    saved_results = run_concurrently(output.spark, *save_actions)
    write_text(output.spark, output.path(_STATE_FILE), "saved")
    return dict(zip(result_names, saved_results))


def is_analysis_complete(output: OutputFolder) -> bool:
    """Return whether the folder holds one complete analysis, not an interrupted run's output."""
    return read_text(output.spark, output.path(_STATE_FILE)) == "saved"


def run_analysis(estate: Estate, output: OutputFolder) -> DataFrame:
    """Save the six result tables and `analysis_errors`; return the run's totals as rows.

    Failed catalog calls and unreadable reports are logged and never abort the run.
    """
    estate.keep_extracted_reports()
    saved_results = save_results(estate, output)
    log_findings(
        output.save("analysis_errors", estate.errors), "calls or reports failed"
    )

    metric_sources = {
        "workspaces": estate.listing("workspaces"),
        "datasets": saved_results["context"],
        "reports": estate.extracted_reports,
        **{f"saved_{name}": df for name, df in saved_results.items()},
    }
    counts = [
        df.agg(F.lit(metric), F.count("*")) for metric, df in metric_sources.items()
    ]
    return reduce(
        DataFrame.union, counts, scores.object_totals(saved_results["context"])
    )
