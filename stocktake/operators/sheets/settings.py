"""Extract per-tank settings from the sheets: capacity and desired stock level."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktake.functions import products
from stocktake.operators.sheets.layout import SheetLayout
from stocktake.operators.sheets.sections import (
    MAIN_FUEL_LEVELS,
    MAIN_FUEL_SIZES,
    Section,
)


def _assign_tank_numbers(layout: SheetLayout, rows: DataFrame) -> DataFrame:
    """Keep rows with a positive `setting` and number the individual tanks of each product."""
    product_window = Window.partitionBy(*layout.key, "site", "section_name", "product")
    tank_count = F.expr("count_if(NOT is_total)")
    return rows.filter("setting > 0").withColumns(
        {
            "tank_number": tank_count.over(product_window.orderBy("row_idx")).cast(
                "int"
            ),
            "tank_count": tank_count.over(product_window),
            "last_row": F.max("row_idx").over(product_window),
        }
    )


def extract_tank_settings(layout: SheetLayout, *sections: Section) -> DataFrame:
    """Extract one `setting` per section and tank. A product with only totals counts as one tank."""
    product = products.base_product(F.col("product"))
    rows = layout.rows_with_setting(*sections).withColumn("product", product)
    return (
        _assign_tank_numbers(layout, rows)
        .filter("NOT is_total OR (tank_count = 0 AND row_idx = last_row)")
        .selectExpr(
            *layout.key,
            "site",
            "section_name",
            "product",
            "greatest(tank_number, 1) AS tank_number",
            "setting",
        )
    )


def extract_section_settings(
    layout: SheetLayout, section: Section, output_column: str
) -> DataFrame:
    """Extract the tank settings of one section, renaming `setting` to `output_column`."""
    return (
        extract_tank_settings(layout, section)
        .drop("section_name")
        .withColumnRenamed("setting", output_column)
    )


def extract_main_fuel_settings(layout: SheetLayout, *sections: Section) -> DataFrame:
    """Extract one `setting` per main fuel row, keeping total rows with `tank_number` 0."""
    product = products.main_fuel(F.col("product"))
    rows = layout.rows_with_setting(*sections).withColumn("product", product)
    return _assign_tank_numbers(layout, rows).selectExpr(
        *layout.key,
        "site",
        "section_name",
        "row_idx",
        "product",
        "if(is_total, 0, tank_number) AS tank_number",
        "setting",
        "is_total",
    )


def summarize_capacity(cells: DataFrame) -> DataFrame:
    """Count and sum the capacities and desired levels per site and main fuel.

    `size_sum` and `level_sum` include total rows to match the exports, so they double-count
    tanks. `tank_size_sum` and `tank_level_sum` exclude total rows.
    """
    sections = (MAIN_FUEL_SIZES, MAIN_FUEL_LEVELS)
    is_size, is_level = (f"section_name = '{section.name}'" for section in sections)
    return (
        extract_main_fuel_settings(SheetLayout(cells, sections), *sections)
        .groupBy("city", "site", "product")
        .agg(
            F.expr(f"count_if({is_size}) AS size_rows"),
            F.expr(f"sum(setting) FILTER (WHERE {is_size}) AS size_sum"),
            F.expr(f"count_if({is_level}) AS level_rows"),
            F.expr(f"sum(setting) FILTER (WHERE {is_level}) AS level_sum"),
            F.expr(
                f"sum(setting) FILTER (WHERE {is_size} AND NOT is_total) AS tank_size_sum"
            ),
            F.expr(
                f"sum(setting) FILTER (WHERE {is_level} AND NOT is_total) AS tank_level_sum"
            ),
        )
    )
