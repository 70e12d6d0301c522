"""Check sales projections from a synthetic sheet against manually calculated results."""

from datetime import date

import pytest

from stocktake.operators.sheets.cells import Period
from stocktake.operators.sheets.sites import BAND_ROWS
from stocktake.plans.sheet_exports import review_projections
from tests.support import assert_rows, table

DISTANT_ROW_INDEX = 5 * BAND_ROWS

# Keyed by row index. October 1 is duplicated, and October 3 is after the reporting period.
SHEET = {
    0: ",,,,,,Oct-01-25,Oct-02-25,Oct-01-25,Oct-03-25",
    1: ",Oak,,PROJECTED,87,,,999,,",
    2: ",INV. SETTING,,,87,,,999,,",
    3: ",projected,,actual to follow,87,,999,10,20,999",
    4: ",,,,87,,,5,#REF!,",
    5: ",,,,87 Total,,,,70,",
    6: ",,,,DSL ,,,8,,",
    7: ",,,,3 WK AVG,,,999,,",
    8: ",SALES (actual),,,87,,,19,,",
    9: ",,,PROJECTED,91,,,,,",
    # This block exceeds every other rule's search range and ends at a marker with no site name.
    50: ",Elm,,,,,,,,",
    51: ",INV SETTING,,,,,,,,",
    DISTANT_ROW_INDEX: ",,,PROJECTED,,,,,,",
    2 * DISTANT_ROW_INDEX: ",,,,red,,,3,4,",
    2 * DISTANT_ROW_INDEX + 2: ",INV SETTING,,,red,,,999,,",
    2 * DISTANT_ROW_INDEX + 3: ",,,PROJECTED,red,,,999,,",
    # When two blocks share a site name, only the first is used.
    3 * DISTANT_ROW_INDEX: ",Oak,,,,,,,,",
    3 * DISTANT_ROW_INDEX + 1: ",INV SETTING,,PROJECTED,88,,,999,,",
}


@pytest.fixture
def cells(spark):
    rows = [
        ("Ash", row_idx, col_idx, text)
        for row_idx, line in SHEET.items()
        for col_idx, text in enumerate(line.split(","))
        if text
    ]
    return table(spark, "sheet_cells", rows)


def test_projections_are_extracted_per_block_and_scored(spark, cells, output):
    oct_1 = date(2025, 10, 1)
    oct_2 = date(2025, 10, 2)
    assert_rows(
        review_projections(cells, output, Period.until(oct_2)),
        [
            ("Ash", "Oak", "87", 2, 1, 15, 19, 4),
            ("Ash", "Oak", "dsl", 1, 0, None, None, None),
            ("Ash", "Elm", "red", 2, 0, None, None, None),
        ],
    )
    daily_df = spark.read.parquet(output.path("daily_projections"))
    assert_rows(
        daily_df.filter("site = 'Oak'").drop("city", "site"),
        [("87", oct_1, 70, None), ("87", oct_2, 15, 19), ("dsl", oct_2, 8, None)],
    )

    assert review_projections(cells.limit(0), output, Period.until(oct_2)).isEmpty()
    assert spark.read.parquet(output.path("daily_projections")).isEmpty()
