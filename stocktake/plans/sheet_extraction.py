"""Extract the downloaded sheets of all cities into six sorted, tidy CSV outputs."""

import logging
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.operators.sheets import downloads as sheet_downloads
from stocktake.operators.sheets import sections
from stocktake.operators.sheets.cells import Period
from stocktake.operators.sheets.daily import tank_columns, daily_values_wide
from stocktake.operators.sheets.layout import SheetLayout
from stocktake.operators.sheets.settings import extract_tank_settings
from stocktake.operators.sheets.sites import find_sites
from stocktake.plans.running import run_concurrently, log_findings
from stocktake.sources.scratch import materialize
from stocktake.sources.sheet_csv import split_cells
from stocktake.sources.sinks import OutputFolder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OutputSpec:
    """Definition of a CSV output: its source section and the label for its value columns."""

    name: str
    section: sections.Section
    title: str
    dated: bool = True
    column_per_tank: bool = False

    @property
    def keys(self) -> list[str]:
        """The leading columns of the export, also used as its sort keys."""
        base_keys = ["City", "Site", "Product"]
        return ["Date", *base_keys] if self.dated else [*base_keys, "Tank_Number"]


OUTPUT_SPECS = (
    OutputSpec("fuel_readings", sections.READINGS, "Reading", column_per_tank=True),
    OutputSpec("fuel_loads", sections.LOADS, "Load_Total"),
    OutputSpec("tank_sizes", sections.TANK_SIZES, "Tank_Size", dated=False),
    OutputSpec("inv_settings", sections.DESIRED_LEVELS, "Desired_Level", dated=False),
    OutputSpec(
        "three_week_avg",
        sections.THREE_WEEK_AVERAGES,
        "3_Week_Avg",
        column_per_tank=True,
    ),
    OutputSpec(
        "two_month_avg",
        sections.TWO_MONTH_AVERAGES,
        "2_Month_Avg",
        column_per_tank=True,
    ),
)


def get_latest_sheet_layout(assessed: DataFrame, downloads: DataFrame) -> SheetLayout:
    """Return the layout of each city's latest readable download, parsing its CSV only once."""
    latest_downloads = sheet_downloads.fetch_download_texts(
        sheet_downloads.newest_per_city(assessed), downloads
    )
    cells = materialize(
        split_cells(latest_downloads.select("city", "csv_text")), "sheet-cells"
    )
    return SheetLayout(cells, [spec.section for spec in OUTPUT_SPECS])


def get_latest_cells(downloads: DataFrame) -> DataFrame:
    """Return the cells of each city's latest readable download in the `sheet_cells` format."""
    return get_latest_sheet_layout(sheet_downloads.assess(downloads), downloads).cells


def get_download_status(
    assessed: DataFrame, layout: SheetLayout, as_of: date
) -> DataFrame:
    """Return each city's attempts, selected download and outcome ("ready" or a failure reason)."""
    dates = layout.dates(Period.until(as_of))
    return sheet_downloads.city_status(assessed, find_sites(layout.frame), dates)


def run_extraction(
    downloads: DataFrame, output: OutputFolder, as_of: date
) -> DataFrame:
    """Write the six exports and `city_status`, and return a summary per output and city.

    Cities whose sheet is unreadable or has no sites are reported and skipped.
    """
    assessed = sheet_downloads.assess(downloads)
    layout = get_latest_sheet_layout(assessed, downloads)
    records = materialize(
        _extract_records(layout, Period.until(as_of)), "sheet-records"
    )

    def report_city_status() -> None:
        status = output.save(
            "city_status", get_download_status(assessed, layout, as_of)
        )
        log_findings(
            status.filter("outcome <> 'ready'").select("city", "outcome"),
            "cities were skipped",
        )

    totals = records.groupBy("output_name").agg(
        F.count("*").alias("records"), F.max(F.size("amounts")).alias("tanks")
    )
    counts_by_output = {
        row.output_name: (row.records, row.tanks)
        for row in totals.take(len(OUTPUT_SPECS))
    }
    export_tasks = [
        partial(
            _export_output,
            records,
            spec,
            *counts_by_output.get(spec.name, (0, 0)),
            output,
        )
        for spec in OUTPUT_SPECS
    ]
    run_concurrently(output.spark, report_city_status, *export_tasks)
    return _summarize_outputs(records)


def _extract_records(layout: SheetLayout, period: Period) -> DataFrame:
    """Extract the records of all six outputs into one DataFrame so the cells are read only once."""
    daily = daily_values_wide(
        layout,
        [spec.section for spec in OUTPUT_SPECS if spec.dated],
        layout.dates(period),
    )
    daily = daily.filter(
        f"section_name <> '{sections.LOADS.name}' OR amounts[0] IS NOT NULL"
    )
    settings = extract_tank_settings(
        layout, *[spec.section for spec in OUTPUT_SPECS if not spec.dated]
    )
    return (
        daily.unionByName(
            settings.withColumn("amounts", F.array("setting")), allowMissingColumns=True
        )
        .replace(
            {spec.section.name: spec.name for spec in OUTPUT_SPECS},
            subset="section_name",
        )
        .selectExpr(
            "section_name AS output_name",
            "sheet_date AS Date",
            "city AS City",
            "site AS Site",
            "product AS Product",
            "tank_number AS Tank_Number",
            "amounts",
        )
    )


def _export_output(
    records: DataFrame, one: OutputSpec, count: int, tanks: int, output: OutputFolder
) -> None:
    if output.skips(one.name, is_empty=count == 0):
        return
    single_column = [F.get("amounts", 0).alias(one.title)]
    value_columns = (
        tank_columns(tanks, one.title) if one.column_per_tank else single_column
    )
    export_df = records.filter(F.col("output_name") == one.name).select(
        *one.keys, *value_columns
    )
    output.export_csv(one.name, export_df, order=one.keys)
    log.info("%s: %d records", one.name, count)


def _summarize_outputs(records: DataFrame) -> DataFrame:
    return (
        records.selectExpr(
            "output_name", "City AS city", "Date", "posexplode(amounts) (tank, amount)"
        )
        .groupBy("output_name", "city")
        .agg(
            F.expr("count_if(tank = 0) AS record_count"),
            F.min("Date").alias("first_date"),
            F.max("Date").alias("last_date"),
            F.count("amount").alias("value_count"),
            F.sum("amount").alias("value_sum"),
        )
    )
