"""Parse dates, numbers and labels from individual cells, independently of site layout."""

import calendar
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.functions import products
from stocktake.functions.parsing import cell_number, header_date
from stocktake.functions.text import strip
from stocktake.operators.common import with_column_computed_once
from stocktake.operators.sheets.sections import (
    FIRST_DAY_COLUMN,
    HEADER_ROW,
    LABEL_COLUMNS,
)
from stocktake.operators.sheets.sites import CITY_KEY


@dataclass(frozen=True)
class Period:
    """An inclusive date range to extract."""

    first: date
    last: date

    @classmethod
    def until(cls, as_of: date) -> "Period":
        """Return the period through `as_of`, excluding placeholder columns for future dates."""
        return cls(date.min, as_of)

    @classmethod
    def month(cls, year: int, month: int) -> "Period":
        """Return the period covering one calendar month."""
        return cls(
            date(year, month, 1), date(year, month, calendar.monthrange(year, month)[1])
        )


def build_date_axis(
    cells: DataFrame, period: Period, key: Sequence[str] = CITY_KEY
) -> DataFrame:
    """Return one row per sheet column whose header is a date within the period."""
    headers = cells.filter(f"row_idx = {HEADER_ROW} AND col_idx >= {FIRST_DAY_COLUMN}")
    return (
        with_column_computed_once(headers, "sheet_date", header_date("cell_text"))
        .filter(f"sheet_date BETWEEN DATE '{period.first}' AND DATE '{period.last}'")
        .select(*key, "col_idx", "sheet_date")
    )


def classify_numbers(cells: DataFrame) -> DataFrame:
    """Parse each cell in the daily columns and classify it as "number", "blank" or "invalid"."""
    status_expr = r"""
        CASE WHEN amount IS NOT NULL THEN 'number'
             WHEN cell_text RLIKE r'(?U)[^\s,]' THEN 'invalid'
             ELSE 'blank' END AS status"""
    return (
        cells.filter(f"row_idx > {HEADER_ROW} AND col_idx >= {FIRST_DAY_COLUMN}")
        .withColumn("amount", cell_number("cell_text"))
        .selectExpr("city", "row_idx", "col_idx", "amount", status_expr)
    )


def classify_labels(cells: DataFrame) -> DataFrame:
    """Return the distinct product labels with their occurrence counts and classifications."""
    label = F.col("label")
    return (
        cells.filter(f"col_idx = {LABEL_COLUMNS['product']}")
        .select("city", strip("cell_text").alias("label"))
        .filter("label <> ''")
        .groupBy("label")
        .agg(
            F.count("*").alias("cell_count"),
            F.count_distinct("city").alias("city_count"),
        )
        .withColumns(
            {
                "is_fuel": products.is_fuel(label),
                "is_main_fuel": products.is_main_fuel(label),
                "main_fuel": products.main_fuel(label),
                "is_total": products.is_total(label),
                "base_product": products.base_product(label),
            }
        )
    )
