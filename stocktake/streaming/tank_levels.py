"""Maintain the latest reading for each tank as sheet downloads arrive."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stocktake.operators.common import greatest_per_key
from stocktake.operators.sheets import history
from stocktake.operators.sheets.cells import Period
from stocktake.operators.sheets.downloads import RECENCY_ORDER
from stocktake.plans.sheet_history import (
    OBSERVATION_SCHEMA,
    SITE_KEY,
    quarantine_unreadable_downloads,
)
from stocktake.sources.merged_table import MergedTable
from stocktake.sources.sinks import OutputFolder
from stocktake.streaming.merging import merge_stream


def table(output: OutputFolder) -> MergedTable:
    """Return the target table: one row per tank, versioned by sheet date, then download recency."""
    key_cols = ["city", *history.TANK_KEY]
    version_cols = ["sheet_date", *RECENCY_ORDER]
    path = output.path("tank_levels")
    return MergedTable(
        output.spark,
        path,
        OBSERVATION_SCHEMA,
        key_cols,
        version_cols,
        bucket_by=SITE_KEY,
    )


def start(
    downloads_df: DataFrame,
    output: OutputFolder,
    as_of: date | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Start upserting readings dated up to `as_of`, which defaults to each batch's run date.

    The target table holds the state, so downloads are processed however late they arrive.
    """
    levels_table = table(output)

    def get_latest_readings(batch_df: DataFrame) -> DataFrame:
        period = Period.until(as_of or date.today())
        observations_df = history.extract_observations(
            quarantine_unreadable_downloads(batch_df, output), period
        )
        return greatest_per_key(
            observations_df, levels_table.keys, levels_table.version
        )

    return merge_stream(
        downloads_df, levels_table, interval, prepare=get_latest_readings
    )
