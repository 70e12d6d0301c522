"""Single-purpose jobs that validate sheet structure or export one sheet section."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.operators.sheets import projections, sections, sites
from stocktake.operators.sheets.cells import Period
from stocktake.operators.sheets.daily import (
    pad_amounts,
    tank_columns,
    daily_values_wide,
)
from stocktake.operators.sheets.layout import SheetLayout
from stocktake.operators.sheets.settings import extract_main_fuel_settings
from stocktake.plans.running import run_concurrently, log_findings
from stocktake.sources.scratch import checkpoint
from stocktake.sources.sinks import OutputFolder

log = logging.getLogger(__name__)

PREVIEW_ROWS = 15

_RECORD_KEY = ["city", "site", "product", "col_idx", "sheet_date"]


def validate_sheets(cells: DataFrame, output: OutputFolder) -> DataFrame:
    """Check that every site has its required sections, and save `sheets_without_sites`."""
    validated = checkpoint(sites.validate_sites(cells))
    completeness = checkpoint(sites.compute_completeness_by_city(cells, validated))
    cities_without_sites = completeness.filter("city_sites = 0").select("city")
    log_findings(
        output.save("sheets_without_sites", cities_without_sites), "sheets have no site"
    )
    return sites.with_city_counts(validated, completeness)


def review_projections(
    cells: DataFrame, output: OutputFolder, period: Period
) -> DataFrame:
    """Save `daily_projections` with actual sales, then save and return `projection_review`."""
    daily_projections = output.save(
        "daily_projections", projections.daily_projections(cells, period)
    )
    return output.save(
        "projection_review",
        projections.summarize_projection_accuracy(daily_projections),
    )


def save_wide_readings(
    cells: DataFrame, output: OutputFolder, period: Period
) -> DataFrame:
    """Save `tank_readings_wide` and return it with the tank columns as a `readings` array."""
    records, max_tanks = _build_wide_records(
        SheetLayout(cells, [sections.READINGS]), period
    )
    base_columns = [*_RECORD_KEY, "tank_count"]
    saved = output.save(
        "tank_readings_wide",
        records.select(*base_columns, *tank_columns(max_tanks, "Reading")),
    )
    readings = F.array(*saved.columns[len(base_columns) :]).cast("array<double>")
    return saved.select(*base_columns, readings.alias("readings"))


def export_monthly_readings(
    cells: DataFrame, output: OutputFolder, year: int, month: int
) -> DataFrame:
    """Export one month of stock readings for the main fuels, with one column per tank."""
    layout = SheetLayout(cells, [sections.MAIN_FUEL_READINGS])
    return _export_month(layout, output, year, month, "readings", "Reading")


def export_monthly_ullage(
    cells: DataFrame, output: OutputFolder, year: int, month: int
) -> DataFrame:
    """Export one month of ullage (free tank space) for the main fuels, with one column per tank."""
    layout = SheetLayout(cells, [sections.ULLAGE])
    return _export_month(layout, output, year, month, "ullages", "Ullage")


def export_tank_capacities(cells: DataFrame, output: OutputFolder) -> DataFrame:
    """Export the capacity of each main fuel tank, with totals as tank 0."""
    layout = SheetLayout(cells, [sections.MAIN_FUEL_SIZES])
    return _export_settings(layout, output, "tank_capacities", "Tank_Size")


def export_desired_levels(cells: DataFrame, output: OutputFolder) -> DataFrame:
    """Export the desired level of each main fuel tank, with totals as tank 0."""
    layout = SheetLayout(cells, [sections.MAIN_FUEL_LEVELS])
    return _export_settings(layout, output, "desired_levels", "Desired_Level")


def _build_wide_records(layout: SheetLayout, period: Period) -> tuple[DataFrame, int]:
    """Return wide-format records and the maximum tank count, which needs only the layout."""
    dates = layout.dates(period)
    max_tanks_by_city = (
        layout.rows(*layout.sections)
        .groupBy("city")
        .agg(F.max("tank_count").alias("tanks"))
    )
    max_tanks = (
        max_tanks_by_city.join(dates, "city", "left_semi")
        .agg(F.max("tanks"))
        .first()[0]
    )
    return daily_values_wide(layout, layout.sections, dates), max_tanks or 0


def _report_missing(
    layout: SheetLayout, output: OutputFolder, export_name: str
) -> None:
    """Warn about sites missing the section and write the full list alongside the export."""
    (section,) = layout.sections
    skipped_sites = layout.sites_without(section)
    log_findings(skipped_sites, f"sites have no {section.name} section")
    output.export_csv(
        f"{export_name}_skipped_sites", skipped_sites.toDF("City", "Site")
    )


def _export_month(
    layout: SheetLayout,
    output: OutputFolder,
    year: int,
    month: int,
    array_column: str,
    value_label: str,
) -> DataFrame:
    records, max_tanks = _build_wide_records(layout, Period.month(year, month))
    records = checkpoint(records)
    export_name = f"{array_column}_{year:04d}_{month:02d}"
    sort_columns = ["Date", "Site", "Product", "City"]
    export_df = records.selectExpr(
        "sheet_date AS Date",
        "site AS Site",
        "product AS Product",
        "city AS City",
        "amounts",
    ).select(*sort_columns, *tank_columns(max_tanks, value_label))

    def log_preview() -> None:
        preview_rows = [
            export_df.columns,
            *export_df.orderBy(*sort_columns).take(PREVIEW_ROWS),
        ]
        preview_text = "\n".join(", ".join(map(str, row)) for row in preview_rows)
        log.info(
            "%s: %d records, starting with\n%s",
            export_name,
            records.count(),
            preview_text,
        )

    run_concurrently(
        output.spark,
        lambda: output.export_csv(export_name, export_df, sort_columns),
        lambda: _report_missing(layout, output, export_name),
        log_preview,
    )
    return records.select(*_RECORD_KEY, pad_amounts(max_tanks).alias(array_column))


def _export_settings(
    layout: SheetLayout, output: OutputFolder, export_name: str, value_column: str
) -> DataFrame:
    """Export tank settings along with a summary of the row count and sum per site and product."""
    settings = checkpoint(
        extract_main_fuel_settings(layout, *layout.sections).drop("section_name")
    )
    export_df = settings.selectExpr(
        "site AS Site",
        "product AS Product",
        "tank_number AS Tank_Number",
        f"setting AS {value_column}",
        "is_total AS Is_Total",
        "city AS City",
    )
    group_keys = ["Site", "Product", "City"]
    summary = export_df.groupBy(*group_keys).agg(
        F.count("*").alias("Rows"), F.sum(value_column).alias("Sum")
    )
    run_concurrently(
        output.spark,
        lambda: output.export_csv(
            export_name, export_df, ["Site", "Product", "Tank_Number", "City"]
        ),
        lambda: output.export_csv(f"{export_name}_summary", summary, group_keys),
        lambda: _report_missing(layout, output, export_name),
    )
    return settings.withColumnRenamed("setting", value_column.lower())
