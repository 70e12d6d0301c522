"""Sheet queries, tested on small synthetic sheets against hand-computed results."""

from datetime import date, datetime

import pytest

from stocktake.queries import downloads, sheets
from tests import sample_sheet
from tests.support import assert_rows, write_input_tables

# October 3 is duplicated, and the date columns are out of order.
SHEET = """\
,,,,,,Aug-04-25,Sep-11-25,Sep-12-25,Oct-03-25,Oct-02-25,Oct-03-25
,Oak,,,,,,,,,,
,INV. SETTING,,READINGS,,,,,,,,
,800,,,87,,500,,,1,9000,600
,100,,,87,,-5,200,#REF!,,300,
,900,,,87 total,,,,,,,
,TANK SIZE,,,,,,,,,,
,1000,,ULLAGE,87,,500,,,,100,400
,500,,,87,,9999,,,,,
,SALES,,LOADS,87,,,70,30,,,
,SALES (actual),,ACTUAL,87,,1000,10,20,999,40,90
,Elm,,,,,,,,,,
,INV SETTING,,,,,,,,,,
"""
OAK_KEY = ("Ash", "Oak", "87")
AUG_4 = date(2025, 8, 4)
SEP_11 = date(2025, 9, 11)
SEP_12 = date(2025, 9, 12)
OCT_1, OCT_2, OCT_3 = (date(2025, 10, day) for day in (1, 2, 3))


def make_sheet_csv(tank_size: str, first_reading: str, second_reading: str) -> str:
    return f"""\
,,,,,,Oct-01-25,Oct-02-25
,Oak,,,,,,
,INV. SETTING,,READINGS,,,,
,,,,87,,{first_reading},{second_reading}
,TANK SIZE,,ULLAGE,,,,
,{tank_size},,,87,,,
"""


def make_timestamp(hour: int) -> datetime:
    return datetime(2025, 10, 5, hour)


# Readable download IDs, oldest first: 9, 2, 3 (same timestamp as 2), 4. The rest are unreadable.
DOWNLOADS = [
    (9, "Ash", make_timestamp(0), 200, make_sheet_csv("500", '"1,200"', "20")),
    *[(2, "Ash", make_timestamp(5), 200, make_sheet_csv("500", "1200", "21"))] * 2,
    (3, "Ash", make_timestamp(5), 200, make_sheet_csv("", "1100", "")),
    (5, "Ash", make_timestamp(6), 429, None),
    (6, "Ash", make_timestamp(7), None, None),
    (7, "Ash", make_timestamp(11), 200, 'cut,"off'),
    (4, "Ash", make_timestamp(18), 200, make_sheet_csv("500", "1100", "")),
    (8, "Ash", make_timestamp(23), 500, make_sheet_csv("1", "1", "1")),
]

EXPECTED = {
    sheets.reading_gaps: [
        (*OAK_KEY, 1, 7, SEP_11, SEP_12, 2, False),
        (*OAK_KEY, 2, 8, SEP_12, SEP_12, 1, False),
        (*OAK_KEY, 2, 9, OCT_3, OCT_3, 2, True),
    ],
    sheets.tank_reorder_needs: [
        (*OAK_KEY, 1, OCT_3, 600, 1000, 800, 0.6, 200),
        (*OAK_KEY, 2, OCT_2, 300, 500, 100, 0.6, 0),
    ],
    # For October 2, the three-week window starts on September 12 and the 60-day window on August 4.
    sheets.rolling_sales_averages: [
        (*OAK_KEY, AUG_4, 1000, 1000, 1, 1000, 1),
        (*OAK_KEY, SEP_11, 10, 10, 1, 505, 2),
        (*OAK_KEY, SEP_12, 20, 15, 2, 1030 / 3, 3),
        (*OAK_KEY, OCT_2, 40, 30, 2, 267.5, 4),
        (*OAK_KEY, OCT_3, 90, 65, 2, 40, 4),
    ],
    # The rightmost October 3 column is used; that day's sales are excluded from the trailing average.
    sheets.days_of_supply: [(*OAK_KEY, OCT_3, 600, 2, 30, 20)],
    sheets.monthly_volume_totals: [
        (*level, "87", date(2025, month, 1), delivered, sold, 1, days)
        for level in [
            ("site", "Ash", "Oak"),
            ("city", "Ash", None),
            ("all", None, None),
        ]
        for month, delivered, sold, days in [
            (8, None, 1000, 1),
            (9, 100, 30, 2),
            (10, None, 130, 2),
        ]
    ],
    sheets.desired_levels_export: [
        ("Ash", "Oak", 3, "87", 1, 800, False),
        ("Ash", "Oak", 4, "87", 2, 100, False),
        ("Ash", "Oak", 5, "87", 0, 900, True),
    ],
    sheets.site_capacity_summary: [(*OAK_KEY, 2, 1500, 3, 1800, 1500, 900)],
    downloads.readings_upsert: [
        (*OAK_KEY, 1, OCT_1, 1100, 4),
        (*OAK_KEY, 1, OCT_2, 21, 2),
    ],
    downloads.stream_latest_tank_levels: [(*OAK_KEY, 1, OCT_2, 21, 2)],
    downloads.reading_revisions: [
        (2, "Oak", "87", 1, OCT_2, "Ash", 9, "changed", 20, 21),
        (3, "Oak", "87", 1, OCT_1, "Ash", 2, "changed", 1200, 1100),
        (3, "Oak", "87", 1, OCT_2, "Ash", 2, "removed", 21, None),
    ],
    # The tank is missing from one download, then reappears with the same size.
    downloads.tank_size_history: [
        (*OAK_KEY, 1, 9, 500, make_timestamp(0), 3, make_timestamp(5), False),
        (*OAK_KEY, 1, 4, 500, make_timestamp(18), None, None, True),
    ],
    downloads.stream_download_health: [
        (make_timestamp(0), 3, 3, 0, 0, 0),
        (make_timestamp(6), 3, 1, 1, 1, 0),
        (make_timestamp(18), 2, 1, 0, 0, 1),
    ],
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    cells = sample_sheet.cells(text=SHEET)
    return write_input_tables(
        tmp_path_factory.mktemp("sheets"), sheet_cells=cells, sheet_downloads=DOWNLOADS
    )


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.__name__)
def test_query_returns_expected_rows(spark, folder, query):
    assert_rows(query(spark, folder), EXPECTED[query])


def test_bounds_of_label_terminated_overrunning_and_missing_sections(spark, folder):
    null_bounds = [None] * 4
    assert_rows(
        sheets.section_bounds(spark, folder)
        .filter("site = 'Oak'")
        .drop("city", "site"),
        [
            ("tank_readings", 2, 7, False, False),
            ("tank_ullage", 7, 9, False, False),
            ("fuel_loads", 9, 10, False, False),
            ("tank_sizes", 6, 9, False, False),
            ("inventory_settings", 2, 6, False, False),
            ("actual_sales", 10, 20, True, True),
            ("three_week_averages", *null_bounds),
            ("two_month_averages", *null_bounds),
        ],
    )


def test_detects_out_of_range_readings(spark, folder):
    invalid_readings = sheets.impossible_readings(spark, folder)
    assert_rows(
        invalid_readings.select(
            "tank_number", "sheet_date", "reading", "implied_reading"
        ),
        [(1, OCT_2, 9000, 900), (2, AUG_4, -5, None)],
    )
