"""End-to-end tests for the sheet jobs, from input data to output files."""

import csv
import logging
from datetime import date, datetime
from pathlib import Path

import pytest

from stocktake.operators.sheets import daily, ledger, sites, tanks
from stocktake.operators.sheets.cells import Period
from stocktake.plans import sheet_exports, sheet_history
from stocktake.plans.sheet_extraction import run_extraction
from stocktake.queries import sheets
from stocktake.sources.sheet_csv import read_sheet_files
from stocktake.sources.tables import read_table
from tests import sample_sheet
from tests.sample_sheet import DAY_1, DAY_2
from tests.support import assert_rows, assert_same_rows, run_reference_query, table

AS_OF = date(2025, 10, 31)
MONDAY = datetime(2025, 10, 27)
TUESDAY = datetime(2025, 10, 28)


def read_export_lines(output, name: str) -> list[str]:
    """Return an export's header and data lines, reading its part files in filename order."""
    parts = [
        part.read_text().splitlines()
        for part in sorted(Path(output.path(name)).glob("*.csv"))
    ]
    return [parts[0][0], *[line for part in parts for line in part[1:]]]


@pytest.fixture
def cells(spark):
    return table(
        spark, "sheet_cells", [*sample_sheet.cells(), ("Bare", 0, 6, "Sep-29-25")]
    )


def test_extraction_writes_six_outputs_and_reports_skipped_cities(
    spark, output, caplog
):
    downloads = [
        (3, "Ash", MONDAY, 200, sample_sheet.SAMPLE_CSV.replace("4200", "1")),
        (1, "Ash", TUESDAY, 200, sample_sheet.SAMPLE_CSV),
        (2, "Ash", TUESDAY, 200, 'cut,"off'),
        (4, "Bare", MONDAY, 200, "a,b"),
        (5, "Down", MONDAY, 429, None),
    ]
    run_extraction(table(spark, "sheet_downloads", downloads), output, AS_OF)

    assert read_export_lines(output, "fuel_readings") == [
        "Date,City,Site,Product,Tank_1_Reading,Tank_2_Reading",
        "2025-09-29,Ash,Oak Mart,87,5000.0,3000.0",
        "2025-09-29,Ash,Oak Mart,87 total,8000.0,",
        "2025-09-29,Ash,Oak Mart,dsl,,",
        "2025-09-30,Ash,Oak Mart,87,4200.0,",
        "2025-09-30,Ash,Oak Mart,87 total,7100.0,",
        "2025-09-30,Ash,Oak Mart,dsl,,",
    ]
    assert read_export_lines(output, "fuel_loads") == [
        "Date,City,Site,Product,Load_Total",
        "2025-09-29,Ash,Oak Mart,87,500.0",
        "2025-09-30,Ash,Oak Mart,87,0.0",
    ]
    assert read_export_lines(output, "tank_sizes") == [
        "City,Site,Product,Tank_Number,Tank_Size",
        "Ash,Oak Mart,87,1,10000.0",
        "Ash,Oak Mart,87,2,10000.0",
        "Ash,Oak Mart,dsl,1,6000.0",
    ]
    assert read_export_lines(output, "inv_settings") == [
        "City,Site,Product,Tank_Number,Desired_Level",
        "Ash,Oak Mart,87,1,9000.0",
        "Ash,Oak Mart,87,2,8000.0",
    ]
    assert read_export_lines(output, "three_week_avg") == [
        "Date,City,Site,Product,Tank_1_3_Week_Avg",
        "2025-09-29,Ash,Oak Mart,87,1300.0",
        "2025-09-29,Ash,Oak Mart,dsl,30.0",
        "2025-09-30,Ash,Oak Mart,87,1310.0",
        "2025-09-30,Ash,Oak Mart,dsl,",
    ]
    # The last product has no two-month average because the section's end row directly follows it.
    assert read_export_lines(output, "two_month_avg") == [
        "Date,City,Site,Product,Tank_1_2_Month_Avg",
        "2025-09-29,Ash,Oak Mart,87,1200.0",
        "2025-09-30,Ash,Oak Mart,87,1210.0",
    ]
    assert "2 cities were skipped: Bare / no_sites; Down / unreadable" in caplog.text


def test_empty_outputs_are_skipped_but_stale_rows_are_cleared(spark, output):
    def extract_sheet(csv_text):
        run_extraction(
            table(spark, "sheet_downloads", [(1, "Ash", MONDAY, 200, csv_text)]),
            output,
            AS_OF,
        )

    extract_sheet(sample_sheet.SAMPLE_CSV.replace("3 WK AVG", ""))
    assert (
        not output.has("three_week_avg")
        and len(read_export_lines(output, "fuel_loads")) == 3
    )

    extract_sheet(sample_sheet.SAMPLE_CSV.replace("LOADS", ""))
    assert (
        output.has("three_week_avg")
        and len(read_export_lines(output, "fuel_loads")) == 1
    )
    assert len(read_export_lines(output, "fuel_readings")) == 7


def test_monthly_export_logs_skipped_sites_and_preview(cells, output, caplog):
    caplog.set_level(logging.INFO, "stocktake")
    sheet_exports.export_monthly_ullage(cells, output, 2025, 9)

    assert read_export_lines(output, "ullages_2025_09") == [
        "Date,Site,Product,City,Tank_1_Ullage,Tank_2_Ullage",
        "2025-09-29,Oak Mart,87,Ash,5000.0,7000.0",
        "2025-09-30,Oak Mart,87,Ash,5700.0,7100.0",
    ]
    assert "1 sites have no tank_ullage section: Ash / Elm Stop" in caplog.text
    assert read_export_lines(output, "ullages_2025_09_skipped_sites") == [
        "City,Site",
        "Ash,Elm Stop",
    ]
    assert "2 records, starting with" in caplog.text


def test_large_export_is_complete_and_sorted_across_part_files(
    spark, large_sample_folder, output
):
    cells = read_table(spark, large_sample_folder, "sheet_cells")
    records = sheet_exports.export_monthly_readings(cells, output, 2025, 9)

    keys = [
        record[:3]
        for record in csv.reader(read_export_lines(output, "readings_2025_09")[1:])
    ]
    assert len(keys) == records.count() and keys == sorted(keys)


def test_capacity_export_keeps_totals_as_tank_zero(cells, output):
    sheet_exports.export_tank_capacities(cells, output)

    assert read_export_lines(output, "tank_capacities")[1:] == [
        "Oak Mart,87,1,10000.0,false,Ash",
        "Oak Mart,87,2,10000.0,false,Ash",
        "Oak Mart,dsl,0,6000.0,true,Ash",
    ]
    summary = read_export_lines(output, "tank_capacities_summary")
    assert summary[1:] == ["Oak Mart,87,Ash,2,20000.0", "Oak Mart,dsl,Ash,1,6000.0"]


def test_validation_reports_sheets_without_sites(cells, output, caplog):
    assert_rows(
        sheet_exports.validate_sheets(cells, output),
        [
            ("Ash", "Oak Mart", 1, True, True, True, True, 2, 1),
            ("Ash", "Elm Stop", 21, False, False, True, False, 2, 1),
        ],
    )
    assert "1 sheets have no site: Bare" in caplog.text


def test_validation_failures_are_saved_without_truncation(spark, output):
    cities = [f"City {i}" for i in range(25)]
    failed = table(
        spark, "sheet_downloads", [(*pair, MONDAY, 429) for pair in enumerate(cities)]
    )
    for batch in (failed.limit(5), failed):
        sheet_history.quarantine_unreadable_downloads(batch, output)
    sheet_exports.validate_sheets(
        table(spark, "sheet_cells", [(c, 0, 0) for c in cities]), output
    )

    assert_rows(output.read("unreadable_downloads", "city string"), zip(cities))
    assert_rows(output.read("sheets_without_sites", "city string"), zip(cities))


def test_empty_file_marks_city_as_unreadable(spark, output, tmp_path):
    (tmp_path / "sheets").mkdir()
    (tmp_path / "sheets" / "Åsh.csv").write_text(sample_sheet.SAMPLE_CSV)
    (tmp_path / "sheets" / "Port Void.csv").touch()
    run_extraction(read_sheet_files(spark, str(tmp_path / "sheets")), output, AS_OF)
    status = output.read("city_status", "city string, attempts bigint, outcome string")
    assert_rows(status, [("Åsh", 1, "ready"), ("Port Void", 1, "unreadable")])


def test_ledger_prefers_totals_and_reconciliation_detects_shortfall(cells):
    daily_ledger = ledger.build_daily_ledger(cells, Period.until(AS_OF))
    key = ("Ash", "Oak Mart", "87")

    assert_rows(
        daily_ledger, [(*key, DAY_1, 8000, 500, 1350), (*key, DAY_2, 7100, 0, 1400)]
    )
    assert_rows(
        ledger.reconcile_stock(daily_ledger), [(*key, DAY_1, 7150, 7100, -50, -50)]
    )


def test_ullage_tolerance_is_configurable(cells):
    def get_violations(tolerance):
        results = tanks.check_ullage(cells, Period.until(AS_OF), tolerance)
        return results.select(
            "tank_number", "checked", "violations", "last_violation_date"
        )

    assert_rows(get_violations(99), [(1, 2, 1, DAY_2), (2, 1, 0, None)])
    assert_rows(get_violations(100), [(1, 2, 0, None), (2, 1, 0, None)])


def test_results_are_independent_of_band_size_and_broadcast(
    spark, odd_folder, monkeypatch
):
    monkeypatch.setattr(sites, "BAND_ROWS", 7)
    monkeypatch.setattr(daily, "BROADCAST_ROWS", 0)
    bounds = sheets.section_bounds(spark, odd_folder)
    assert_same_rows(
        bounds.toArrow(), run_reference_query("section_bounds", odd_folder)
    )
    loads = sheets.fuel_loads(spark, odd_folder)
    assert_same_rows(loads.toArrow(), run_reference_query("fuel_loads", odd_folder))
