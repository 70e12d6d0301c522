"""Readiness checks to run before the warehouse migration. Reruns overwrite the outputs."""

from pyspark.sql import DataFrame

from stocktake.operators.estate.features import TABLE_KEY
from stocktake.operators.migration import cutover, selection, staging_profile
from stocktake.plans.dataset_selection import DatasetIds, Selection
from stocktake.plans.estate_analysis import Estate
from stocktake.plans.running import log_totals, run_concurrently
from stocktake.sources.scratch import materialize
from stocktake.sources.sinks import OutputFolder

PROFILE = "staging_profile"
CUTOVER = "report_cutover"
BLOCKERS = "cutover_blockers"


def profile_staging(
    estate: Estate, output: OutputFolder, dataset_ids: DatasetIds = None
) -> DataFrame:
    """Save and return a profile of each staged column in the given datasets (all by default)."""
    selected = Selection.of(output.spark, dataset_ids)
    staging_tables = (
        selected.narrow(estate.listing(name))
        for name in ("staging_columns", "staging_rows")
    )
    profile = staging_profile.profile_columns(*staging_tables)
    profile = output.save(PROFILE, profile, found_by=TABLE_KEY, order=["column_no"])
    log_totals(
        profile, "Staging", columns="count(*)", blank="count_if(fitting_type IS NULL)"
    )
    return profile


def check_cutover(estate: Estate, output: OutputFolder) -> tuple[DataFrame, DataFrame]:
    """Save and return each report's cutover readiness and the columns that block cutover."""
    estate.keep_extracted_reports()
    features, report_fields = run_concurrently(
        output.spark,
        lambda: materialize(
            estate.flagged_profiles.select(*selection.FEATURE_TYPES), "features"
        ),
        lambda: materialize(
            cutover.get_report_fields(estate.extracted_reports, estate.datasets)
        ),
    )
    migrated_columns = selection.select_migrated_columns(
        features, estate.scanned_listing("model_relationships")
    )
    stored_columns = cutover.get_stored_columns(features, migrated_columns)
    required_columns = cutover.get_required_columns(
        report_fields, estate.listing("model_dependencies"), stored_columns
    )
    required_columns = materialize(required_columns, "needed-columns")
    readiness, blockers = run_concurrently(
        output.spark,
        lambda: output.save(
            CUTOVER, cutover.assess_report_readiness(report_fields, required_columns)
        ),
        lambda: output.save(BLOCKERS, cutover.find_blocking_columns(required_columns)),
    )
    statuses = ("ready", "blocked", "no_fields", "no_dataset")
    log_totals(
        readiness,
        "Reports",
        **{status: f"count_if(status = '{status}')" for status in statuses},
    )
    return readiness, blockers
