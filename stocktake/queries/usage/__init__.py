"""Queries on object usage in a BI estate, and the scores, features and models derived from it."""

from pyspark.sql import DataFrame, SparkSession

from stocktake.operators.estate import advice, learning, lineage, scores, usage
from stocktake.plans.estate_analysis import Estate, run_analysis
from stocktake.queries.defaults import create_scratch_output
from stocktake.sources.scratch import checkpoint, materialize


def usage_seed(spark: SparkSession, folder: str) -> DataFrame:
    """Return the object names directly referenced by any report or relationship in the estate."""
    return usage.seed(Estate.from_folder(spark, folder).direct_uses)


def used_object_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Return all object names used directly or transitively through formula dependencies."""
    return Estate.from_folder(spark, folder).closure


def object_usage_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Flag each scanned table, column and measure as used or unused."""
    estate = Estate.from_folder(spark, folder)
    return estate.scanned(estate.flags)


def dataset_usage_closure(spark: SparkSession, folder: str) -> DataFrame:
    """Return the objects used within each dataset, with their dependency depth from direct use."""
    estate = Estate.from_folder(spark, folder)
    direct_uses = checkpoint(estate.scanned(estate.direct_uses))
    return usage.dataset_closure(direct_uses, estate.listing("model_dependencies"))


def column_change_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Count the formulas and reports that would break if each column were dropped."""
    estate = Estate.from_folder(spark, folder)
    fields = estate.scanned_listing("model_fields")
    return lineage.change_impact(
        fields, estate.listing("model_dependencies"), estate.report_objects
    )


def dataset_context(spark: SparkSession, folder: str) -> DataFrame:
    """Return the size, usage and health scores of each scanned dataset."""
    return Estate.from_folder(spark, folder).context


def weakest_datasets(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three lowest-scoring datasets per workspace as cleanup candidates."""
    return scores.lowest_scoring_datasets(dataset_context(spark, folder))


def object_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each column and measure with its properties, table and dataset context, and usage."""
    return Estate.from_folder(spark, folder).features


def estate_error_log(spark: SparkSession, folder: str) -> DataFrame:
    """Return the failed catalog calls and unreadable reports that the analysis skipped."""
    return Estate.from_folder(spark, folder).errors


def estate_analysis_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full analysis, save its six tables and return its totals."""
    return run_analysis(Estate.from_folder(spark, folder), create_scratch_output(spark))


def unused_field_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each column and measure is unused."""
    return learning.predict_unused_fields(
        materialize(object_features(spark, folder), "features")
    )


def dataset_score_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each dataset's optimization score from basic catalog counts."""
    return learning.predict_scores(dataset_context(spark, folder))


def model_improvement_advice(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the changes that would most improve each dataset's score, based on peer benchmarks."""
    estate = Estate.from_folder(spark, folder)
    return advice.rank_recommendations(estate.context, estate.flagged_profiles)
