"""Queries on `sheet_cells`: sheet structure, data extracts and fuel reports."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from stocktake.operators.sheets import (
    cells,
    forecast,
    ledger,
    sections,
    settings,
    sites,
    tanks,
)
from stocktake.operators.sheets.cells import Period
from stocktake.operators.sheets.daily import daily_values_long
from stocktake.operators.sheets.layout import SheetLayout
from stocktake.plans import sheet_exports
from stocktake.queries.defaults import AS_OF, create_scratch_output
from stocktake.sources.tables import read_table

_PRODUCT_KEY = ["city", "site", "product"]
_DATE_COLUMNS = ["col_idx", "sheet_date"]


def _read_cells(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sheet_cells")


def _read_section_values(
    spark: SparkSession, folder: str, section: sections.Section, as_of: date
) -> DataFrame:
    layout = SheetLayout(_read_cells(spark, folder), [section])
    return daily_values_long(layout, [section], layout.dates(Period.until(as_of)))


def _select_tank_values(values_df: DataFrame, name: str) -> DataFrame:
    return values_df.selectExpr(
        *_PRODUCT_KEY, "tank_number", *_DATE_COLUMNS, f"amount AS {name}"
    )


def _build_ledger(
    spark: SparkSession, folder: str, as_of: date, *measures: str
) -> DataFrame:
    return ledger.build_daily_ledger(
        _read_cells(spark, folder), Period.until(as_of), *measures
    )


def sheet_date_axis(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return each sheet's date columns up to `as_of`."""
    return cells.build_date_axis(_read_cells(spark, folder), Period.until(as_of))


def sheet_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each cell in the daily columns as a number, or flag it as blank or invalid."""
    return cells.classify_numbers(_read_cells(spark, folder))


def product_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product label in use with its classification under the extraction rules."""
    return cells.classify_labels(_read_cells(spark, folder))


def sheet_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Return the sites in each sheet, with cleaned names."""
    return sites.find_sites(_read_cells(spark, folder))


def section_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bounds of each site's eight sections, flagging missing or overlapping ones."""
    return sites.section_bounds(_read_cells(spark, folder))


def site_structure_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each site has readings, tank sizes and inventory settings."""
    return sheet_exports.validate_sheets(
        _read_cells(spark, folder), create_scratch_output(spark)
    )


def sheet_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Count total and complete sites per sheet, including sheets with no sites."""
    cells_df = _read_cells(spark, folder)
    return sites.compute_completeness_by_city(cells_df, sites.validate_sites(cells_df))


def tank_readings(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return the morning stock per tank and date, with null for missing readings."""
    return _select_tank_values(
        _read_section_values(spark, folder, sections.READINGS, as_of), "reading"
    )


def tank_readings_wide(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Save readings in wide format, with one row per product and date and a column per tank."""
    period = Period.until(as_of)
    return sheet_exports.save_wide_readings(
        _read_cells(spark, folder), create_scratch_output(spark), period
    )


def tank_ullage(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return the ullage (free space) per tank and date for the main fuels."""
    return _select_tank_values(
        _read_section_values(spark, folder, sections.ULLAGE, as_of), "ullage"
    )


def three_week_averages(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the three-week average sales as reported in the sheets."""
    values_df = _read_section_values(spark, folder, sections.THREE_WEEK_AVERAGES, as_of)
    return _select_tank_values(values_df, "three_week_avg")


def two_month_averages(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return the two-month average sales as reported in the sheets."""
    return _select_tank_values(
        _read_section_values(spark, folder, sections.TWO_MONTH_AVERAGES, as_of),
        "two_month_avg",
    )


def fuel_loads(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return gallons delivered per site, product and date, excluding null amounts."""
    loads_df = _read_section_values(spark, folder, sections.LOADS, as_of).filter(
        "amount IS NOT NULL"
    )
    return loads_df.selectExpr(*_PRODUCT_KEY, *_DATE_COLUMNS, "amount AS load_total")


def actual_sales(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Return gallons sold per site, product and date, excluding null amounts."""
    sales_df = _read_section_values(spark, folder, sections.ACTUAL_SALES, as_of).filter(
        "amount IS NOT NULL"
    )
    return sales_df.selectExpr(
        *_PRODUCT_KEY, *_DATE_COLUMNS, "amount AS sales_actual", "is_total"
    )


def tank_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the capacity per tank, or the product total if no individual tank is listed."""
    layout = SheetLayout(_read_cells(spark, folder), [sections.TANK_SIZES])
    return settings.extract_section_settings(layout, sections.TANK_SIZES, "tank_size")


def inventory_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the desired level per tank, or the product total if no individual tank is listed."""
    layout = SheetLayout(_read_cells(spark, folder), [sections.DESIRED_LEVELS])
    return settings.extract_section_settings(
        layout, sections.DESIRED_LEVELS, "desired_level"
    )


def monthly_readings_export(
    spark: SparkSession, folder: str, year: int = 2025, month: int = 9
) -> DataFrame:
    """Export one month of readings for the main fuels, with a column per tank."""
    output = create_scratch_output(spark)
    return sheet_exports.export_monthly_readings(
        _read_cells(spark, folder), output, year, month
    )


def monthly_ullage_export(
    spark: SparkSession, folder: str, year: int = 2025, month: int = 9
) -> DataFrame:
    """Export one month of ullage for the main fuels, with a column per tank."""
    output = create_scratch_output(spark)
    return sheet_exports.export_monthly_ullage(
        _read_cells(spark, folder), output, year, month
    )


def tank_capacity_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export tank capacities for the main fuels, keeping totals as tank 0."""
    return sheet_exports.export_tank_capacities(
        _read_cells(spark, folder), create_scratch_output(spark)
    )


def desired_levels_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export desired levels for the main fuels, keeping totals as tank 0."""
    return sheet_exports.export_desired_levels(
        _read_cells(spark, folder), create_scratch_output(spark)
    )


def site_capacity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the exported capacities and desired levels per site and main fuel."""
    return settings.summarize_capacity(_read_cells(spark, folder))


def ullage_identity_check(
    spark: SparkSession, folder: str, as_of: date = AS_OF, tolerance: float = 1.0
) -> DataFrame:
    """Count mismatches per tank between reported ullage and capacity minus reading."""
    return tanks.check_ullage(
        _read_cells(spark, folder), Period.until(as_of), tolerance
    )


def tank_reorder_needs(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return each tank's latest fill level and the gallons needed to reach its desired level."""
    return tanks.compute_reorder_needs(_read_cells(spark, folder), Period.until(as_of))


def impossible_readings(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Find readings out of range for the tank's capacity, with the value implied by its ullage."""
    return tanks.impossible_readings(_read_cells(spark, folder), Period.until(as_of))


def reading_gaps(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Find each run of consecutive days in which a tank has no valid reading."""
    return tanks.find_reading_gaps(_read_cells(spark, folder), Period.until(as_of))


def daily_fuel_ledger(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Return stock, deliveries and sales per site, fuel and day."""
    return _build_ledger(spark, folder, as_of)


def stock_reconciliation(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Reconcile morning stock against the previous day to detect losses and data entry errors."""
    return ledger.reconcile_stock(_build_ledger(spark, folder, as_of))


def days_of_supply(spark: SparkSession, folder: str, as_of: date = AS_OF) -> DataFrame:
    """Compute days of supply from the latest stock per site and fuel."""
    return ledger.days_of_supply(_build_ledger(spark, folder, as_of, "stock", "sold"))


def rolling_sales_averages(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compute rolling averages of actual sales, independently of the sheet formulas."""
    return ledger.compute_rolling_sales(_build_ledger(spark, folder, as_of, "sold"))


def monthly_volume_totals(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Roll up gallons delivered and sold per month and fuel at site, city and network level."""
    return ledger.compute_monthly_totals(_build_ledger(spark, folder, as_of))


def sales_quantiles_approx(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Estimate the median and peak daily site sales per fuel and month."""
    return ledger.estimate_sales_quantiles(_build_ledger(spark, folder, as_of, "sold"))


def sales_projection_review(
    spark: SparkSession, folder: str, as_of: date = AS_OF
) -> DataFrame:
    """Compare manual sales projections with actual sales per site and fuel."""
    period = Period.until(as_of)
    return sheet_exports.review_projections(
        _read_cells(spark, folder), create_scratch_output(spark), period
    )


def sales_forecast(
    spark: SparkSession,
    folder: str,
    cutoff: date = date(2025, 10, 17),
    horizon: int = 14,
) -> DataFrame:
    """Forecast sales for `horizon` days after `cutoff`, alongside a baseline and actual sales."""
    sales_df = _build_ledger(spark, folder, cutoff + timedelta(days=horizon), "sold")
    return forecast.forecast_sales(sales_df, cutoff, horizon)
