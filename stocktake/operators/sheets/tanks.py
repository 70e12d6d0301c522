"""Per-tank validation checks and reports based on daily readings."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktake.operators.sheets.cells import Period
from stocktake.operators.sheets.daily import (
    build_site_strips,
    build_site_strips_for_rows,
    build_strips,
    unpack_strips,
)
from stocktake.operators.sheets.layout import SheetLayout
from stocktake.operators.sheets.sections import (
    DESIRED_LEVELS,
    READINGS,
    TANK_SIZES,
    ULLAGE,
)
from stocktake.operators.sheets.settings import extract_section_settings
from stocktake.sources.scratch import materialize

TANK_KEY = ["city", "site", "product", "tank_number"]


def _build_daily_tank_records(layout: SheetLayout, period: Period) -> DataFrame:
    """Return reading, ullage and tank_size per date column for each tank with a known size."""
    tank_sizes = extract_section_settings(layout, TANK_SIZES, "tank_size")
    tank_rows = materialize(
        layout.rows(READINGS, ULLAGE).join(tank_sizes, TANK_KEY), "sized-tanks"
    )
    return (
        unpack_strips(
            build_site_strips_for_rows(layout, tank_rows, layout.dates(period))
        )
        .groupBy(*TANK_KEY, "col_idx", "sheet_date", "tank_size")
        .agg(
            F.expr(
                f"max(amount) FILTER (WHERE section_name = '{READINGS.name}') AS reading"
            ),
            F.expr(
                f"max(amount) FILTER (WHERE section_name = '{ULLAGE.name}') AS ullage"
            ),
        )
    )


def check_ullage(cells: DataFrame, period: Period, tolerance: float = 1.0) -> DataFrame:
    """Count the days per tank when ullage is not within `tolerance` of capacity minus reading."""
    layout = SheetLayout(cells, [READINGS, ULLAGE, TANK_SIZES])
    abs_diff = F.expr("abs(tank_size - reading - ullage)")
    return (
        _build_daily_tank_records(layout, period)
        .filter("reading IS NOT NULL AND ullage IS NOT NULL")
        .groupBy(*TANK_KEY, "tank_size")
        .agg(
            F.count("*").alias("checked"),
            F.count_if(abs_diff > tolerance).alias("violations"),
            F.max(abs_diff).alias("max_abs_gap"),
            F.max(F.when(abs_diff > tolerance, F.col("sheet_date"))).alias(
                "last_violation_date"
            ),
        )
    )


def compute_reorder_needs(cells: DataFrame, period: Period) -> DataFrame:
    """Compute each tank's latest fill ratio and the gallons needed to reach its desired level."""
    layout = SheetLayout(cells, [READINGS, TANK_SIZES, DESIRED_LEVELS])
    latest_in_strip_sql = """array_max(transform(days, (day, slot) ->
        if(day IS NULL OR amounts[slot] IS NULL, NULL,
           struct(day AS reading_date, strip, slot, amounts[slot] AS reading))))"""
    latest_readings = (
        build_strips(layout, [READINGS], layout.dates(period))
        .filter("NOT is_total")
        .groupBy(*TANK_KEY)
        .agg(F.expr(f"max({latest_in_strip_sql}) AS latest"))
        .selectExpr(*TANK_KEY, "latest.reading_date", "latest.reading")
        .filter("reading IS NOT NULL")
    )
    return (
        latest_readings.join(
            extract_section_settings(layout, TANK_SIZES, "tank_size"), TANK_KEY, "left"
        )
        .join(
            extract_section_settings(layout, DESIRED_LEVELS, "desired_level"),
            TANK_KEY,
            "left",
        )
        .selectExpr(
            "*",
            "reading / tank_size AS fill_ratio",
            "if(desired_level < reading, 0, desired_level - reading) AS shortfall",
        )
    )


def impossible_readings(cells: DataFrame, period: Period) -> DataFrame:
    """Return readings below zero or above tank capacity, usually caused by a mistyped digit.

    `implied_reading` is the capacity minus that day's ullage, or null if that is out of range.
    """
    layout = SheetLayout(cells, [READINGS, ULLAGE, TANK_SIZES])
    return (
        _build_daily_tank_records(layout, period)
        .filter("reading NOT BETWEEN 0 AND tank_size")
        .selectExpr(
            "* EXCEPT (ullage)",
            "if(ullage BETWEEN 0 AND tank_size, tank_size - ullage, NULL) AS implied_reading",
        )
    )


def find_reading_gaps(cells: DataFrame, period: Period) -> DataFrame:
    """Return one row per tank and run of missing readings; `is_open` marks trailing gaps."""
    layout = SheetLayout(cells, [READINGS])
    latest_first_window = (
        Window.partitionBy(*TANK_KEY)
        .orderBy(F.desc("sheet_date"), F.desc("col_idx"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Gaps and islands: rows in the same gap have the same count of later non-null readings.
    return (
        unpack_strips(
            build_site_strips(layout, [READINGS], layout.dates(period)).filter(
                "NOT is_total"
            )
        )
        .withColumn("later_readings", F.count("amount").over(latest_first_window))
        .filter("amount IS NULL")
        .groupBy(*TANK_KEY, "later_readings")
        .agg(
            F.expr("min(struct(sheet_date, col_idx)).col_idx AS first_col_idx"),
            F.min("sheet_date").alias("first_date"),
            F.max("sheet_date").alias("last_date"),
            F.count("*").alias("missing_readings"),
            F.expr("later_readings = 0 AS is_open"),
        )
        .drop("later_readings")
    )
