"""Queries on `sheet_downloads`: CSV parsing, the extraction job, history and streaming."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stocktake.operators.sheets import history
from stocktake.operators.sheets.cells import Period
from stocktake.operators.sheets.downloads import assess
from stocktake.plans import sheet_extraction, sheet_history
from stocktake.queries.defaults import AS_OF, create_scratch_output
from stocktake.sources import sheet_fetch
from stocktake.sources.scratch import checkpoint
from stocktake.sources.sheet_csv import split_cells
from stocktake.sources.tables import read_table, stream_table, with_origin
from stocktake.streaming import download_health, tank_levels


def _read_downloads(spark: SparkSession, folder: str) -> DataFrame:
    return with_origin(read_table(spark, folder, "sheet_downloads"))


def sheet_csv_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Return the non-empty cells of every readable download."""
    readable = sheet_history.quarantine_unreadable_downloads(
        _read_downloads(spark, folder), create_scratch_output(spark)
    )
    return split_cells(readable).select(
        "download_id", "row_idx", "col_idx", "city", "cell_text"
    )


def sheet_download_status(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each city's extraction status, with the selected download or the failure reason."""
    downloads = _read_downloads(spark, folder)
    assessed = assess(downloads)
    layout = sheet_extraction.get_latest_sheet_layout(assessed, downloads)
    return sheet_extraction.get_download_status(assessed, layout, as_of)


def sheet_fetch_with_retry(spark: SparkSession, folder: str) -> DataFrame:
    """Fetch sheets with retries by replaying recorded responses, and return one row per attempt."""
    recorded_responses = read_table(spark, folder, "sheet_downloads")
    cities = recorded_responses.select("city").distinct()
    return sheet_fetch.fetch_sheets(
        cities, sheet_fetch.make_replay_transport(recorded_responses), retry_seconds=0
    )


def sheet_extraction_run(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Write the six CSV outputs from each city's latest sheet and return a summary."""
    return sheet_extraction.run_extraction(
        _read_downloads(spark, folder), create_scratch_output(spark), as_of
    )


def readings_upsert(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Upsert the readings from all downloads into one persistent table, in batches."""
    output = create_scratch_output(spark)
    return sheet_history.upsert_readings(
        _read_downloads(spark, folder), output, Period.until(as_of)
    )


def reading_revisions(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the readings that were changed or removed between consecutive downloads."""
    readable = sheet_history.quarantine_unreadable_downloads(
        _read_downloads(spark, folder), create_scratch_output(spark)
    )
    observations = checkpoint(
        history.extract_observations(readable, Period.until(as_of))
    )
    return history.detect_revisions(readable, observations)


def tank_size_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the validity period of each tank capacity."""
    return sheet_history.save_size_history(
        _read_downloads(spark, folder), create_scratch_output(spark)
    )


def stream_latest_tank_levels(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Stream all available downloads and return the latest reading for each tank."""
    output = create_scratch_output(spark)
    stream = stream_table(spark, folder, "sheet_downloads")
    tank_levels.start(with_origin(stream), output, as_of).awaitTermination()
    return tank_levels.table(output).read().drop("fetched_at")


def stream_download_health(spark: SparkSession, folder: str) -> DataFrame:
    """Stream available downloads; count successes, rate limits and timeouts per six-hour window."""
    output = create_scratch_output(spark)
    stream = stream_table(spark, folder, "sheet_downloads")
    download_health.start(stream, output).awaitTermination()
    return download_health.table(output).read()
