"""A synthetic test sheet small enough that its expected extracts can be computed by hand."""

import csv
import io
from datetime import date

DAY_1 = date(2025, 9, 29)
DAY_2 = date(2025, 9, 30)

SAMPLE_CSV = """\
,,,,,,Sep-29-25,Sep-30-25,Nov-05-25
,12b Oak Mart | ,,,,,,,
,INV. SETTING,,READINGS,,,,,
,"9,000",,,87,,"5,000",4200,1
,8000,,,87,,3000,#REF!,1
,17000,,,87 total,,8000,7100,1
,0,,,dsl,,,,
,TANK SIZE,,,,,,,
,10000,,ULLAGE,87,,5000,5700,
,10000,,,87,,7000,7100,
,6000,,,dsl total,,1,1,
,,,LOADS,87,,500,0,
,,,,87,,99,99,
,SALES (projected),,SALES,87,,,,
,,,,3 WK AVG,,1300,1310,
,,,,2 MO AVG,,1200,1210,
,,,,dsl,,,,
,,,,3 WK AVG,,30,n/a,
,,,,2 MO AVG,,20,21,
,SALES (actual),,ACTUAL,87,,1350,1400,
,,,,READING,,,,
,Elm Stop,,,,,,,
,inv setting,,,,,,,
"""


def cells(city: str = "Ash", text: str = SAMPLE_CSV) -> list[tuple]:
    """Parse CSV text into `sheet_cells` rows, skipping empty cells."""
    return [
        (city, row, column, field)
        for row, record in enumerate(csv.reader(io.StringIO(text)))
        for column, field in enumerate(record)
        if field
    ]
