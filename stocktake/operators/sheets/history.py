"""Track changes between consecutive downloads of a sheet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktake.operators.common import salted_join
from stocktake.operators.sheets.cells import Period
from stocktake.operators.sheets.daily import (
    deduplicate_date_columns,
    build_strips,
    unpack_strips,
)
from stocktake.operators.sheets.downloads import RECENCY_ORDER, with_next_download
from stocktake.operators.sheets.layout import SheetLayout
from stocktake.operators.sheets.sections import READINGS, TANK_SIZES, Section
from stocktake.operators.sheets.settings import extract_section_settings
from stocktake.sources.sheet_csv import split_cells

DOWNLOAD_COLUMNS = ["download_id", "city", "fetched_at"]
TANK_KEY = ["site", "product", "tank_number"]


def _build_download_layout(
    downloads: DataFrame, sections: Sequence[Section]
) -> SheetLayout:
    """Build a layout that treats each readable download as a separate sheet."""
    return SheetLayout(split_cells(downloads), sections, key=DOWNLOAD_COLUMNS)


def extract_observations(downloads: DataFrame, period: Period) -> DataFrame:
    """Extract the non-null readings from each readable download, at most one per tank and day."""
    layout = _build_download_layout(downloads, [READINGS])
    return (
        unpack_strips(
            build_strips(
                layout, [READINGS], deduplicate_date_columns(layout.dates(period))
            )
        )
        .filter("amount IS NOT NULL")
        .selectExpr(*DOWNLOAD_COLUMNS, *TANK_KEY, "sheet_date", "amount AS reading")
    )


def detect_revisions(downloads: DataFrame, observations: DataFrame) -> DataFrame:
    """Find the observations that were changed or removed in the city's next readable download."""
    superseded = with_next_download(downloads).filter("next_download_id IS NOT NULL")
    old_readings = salted_join(
        observations, superseded, DOWNLOAD_COLUMNS, spread_by=TANK_KEY
    ).selectExpr(
        "next_download_id AS download_id",
        *TANK_KEY,
        "sheet_date",
        "city",
        "download_id AS previous_download_id",
        "reading AS old_reading",
    )
    new_readings = observations.selectExpr(
        "download_id", *TANK_KEY, "sheet_date", "reading AS new_reading"
    )
    return (
        old_readings.join(
            new_readings, ["download_id", *TANK_KEY, "sheet_date"], "left"
        )
        .filter("new_reading IS DISTINCT FROM old_reading")
        .selectExpr(
            "* EXCEPT (old_reading, new_reading)",
            "if(new_reading IS NULL, 'removed', 'changed') AS change_kind",
            "old_reading",
            "new_reading",
        )
    )


def build_capacity_history(downloads: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of tank capacities from readable downloads.

    Returns one row per run of consecutive downloads with the same capacity for a tank. Each size
    emits a start event (+1) at its download and an end event (-1) at the next. The events cancel
    out when the size is unchanged, leaving only actual changes to pair into validity intervals.
    """
    sizes = extract_section_settings(
        _build_download_layout(downloads, [TANK_SIZES]), TANK_SIZES, "tank_size"
    )
    size_key = ["city", *TANK_KEY, "tank_size"]
    changes = (
        salted_join(
            sizes, with_next_download(downloads), DOWNLOAD_COLUMNS, spread_by=TANK_KEY
        )
        .selectExpr(
            *size_key,
            """stack(2, fetched_at, download_id, 1, next_fetched_at, next_download_id, -1)
               AS (fetched_at, download_id, change)""",
        )
        .filter("download_id IS NOT NULL")
        .groupBy(*size_key, *RECENCY_ORDER)
        .agg(F.sum("change").alias("change"))
        .filter("change <> 0")
    )
    next_change = F.lead(F.struct(*RECENCY_ORDER)).over(
        Window.partitionBy(*size_key).orderBy(*RECENCY_ORDER)
    )
    return (
        changes.withColumn("ending", next_change)
        .filter("change = 1")
        .selectExpr(
            "city",
            *TANK_KEY,
            "download_id AS from_download_id",
            "tank_size",
            "fetched_at AS valid_from",
            "ending.download_id AS to_download_id",
            "ending.fetched_at AS valid_to",
            "ending IS NULL AS is_current",
        )
    )
