"""Declarative layout rules for the sections of a site block.

A sheet lists its sites from top to bottom and its dates from left to right. Three columns
hold all the labels:

    column 1, `setting`   the site name, then titles, each followed by one value per tank
    column 3, `heading`   the title of a daily section
    column 4, `product`   the row's fuel product

Labels are edited by hand and may be moved, renamed or missing, so each section is searched for
within a fixed distance of the site name. The search does not stop at the next site: a block that
lacks a section can match the next site's section instead, which `section_bounds` flags.
"""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column

from stocktake.functions import products

LABEL_COLUMNS = {"setting": 1, "heading": 3, "product": 4}
HEADER_ROW = 0
FIRST_DAY_COLUMN = 6


def contains_any_sql(column: str, *keywords: str) -> str:
    """Build a SQL predicate that checks whether the uppercased column contains any keyword."""
    return (
        "("
        + " OR ".join(f"contains(upper({column}), '{keyword}')" for keyword in keywords)
        + ")"
    )


@dataclass(frozen=True)
class Section:
    """Rules for locating one section of a site and selecting its rows.

    Attributes:
        anchor: SQL predicate on the labels of the row that starts the section.
        anchor_within: maximum number of rows from the site name to the anchor.
        follows: search from just below this section's anchor instead of from the site name.
        closing: SQL predicate on the labels of the first row after the section.
        closing_within: maximum number of rows from the anchor to the closing row.
        closes_at_anchor: whether the anchor row itself may close the section.
        default_length: offset from the anchor to the end if no closing row is found.
        first_row: offset from the anchor to the first product row.
        figures_below: offset from a product row to the row with its daily values.
        rows_below: number of rows required below a product row, in both the section and the sheet.
        accepts: predicate that selects the product labels to include.
        keeps: SQL predicate that filters the rows of one product, which are numbered by
            `tank_number` from 1 to `tank_count`.
    """

    name: str
    anchor: str
    anchor_within: int
    follows: "Section | None" = None
    closing: str = "false"
    closing_within: int = 0
    closes_at_anchor: bool = False
    default_length: int = 0
    first_row: int = 0
    figures_below: int = 0
    rows_below: int = 0
    accepts: Callable[[Column], Column] = products.is_fuel
    keeps: str = "true"

    @property
    def reach(self) -> int:
        """The maximum number of rows below the site name at which a label can affect the bounds."""
        start_offset = self.follows.anchor_within if self.follows else 0
        return start_offset + self.anchor_within + self.closing_within


# Matches the row directly below each site name.
SITE_MARKER = contains_any_sql("setting", "INV. SETTING", "INV SETTING")

READINGS = Section(
    "tank_readings",
    anchor=contains_any_sql("heading", "READINGS"),
    anchor_within=19,
    closing=contains_any_sql("heading", "ULLAGE", "LOADS", "CARRIER", "NOTES"),
    closing_within=15,
    default_length=11,
    first_row=1,
)
ULLAGE = Section(
    "tank_ullage",
    anchor=contains_any_sql("heading", "ULLAGE"),
    anchor_within=29,
    closing=contains_any_sql(
        "heading", "LOADS", "SALES", "PROJECTED", "ACTUAL", "CARRIER"
    ),
    closing_within=14,
    default_length=10,
    accepts=products.is_main_fuel,
)
LOADS = Section(
    "fuel_loads",
    anchor=contains_any_sql("heading", "LOADS"),
    anchor_within=19,
    follows=ULLAGE,
    closing=(
        f"{contains_any_sql('heading', 'SALES', 'CARRIER', 'NOTES')}"
        f" OR {contains_any_sql('setting', 'SALES', 'CARRIER')}"
    ),
    closing_within=14,
    default_length=10,
    keeps="tank_number = if(is_total, tank_count, 1)",
)
TANK_SIZES = Section(
    "tank_sizes",
    anchor=contains_any_sql("setting", "TANK SIZE"),
    anchor_within=39,
    closing=f"{contains_any_sql('setting', 'SALES')} OR {contains_any_sql('heading', 'SALES')}",
    closing_within=19,
    default_length=20,
    first_row=1,
)
DESIRED_LEVELS = Section(
    "inventory_settings",
    anchor=SITE_MARKER,
    anchor_within=19,
    closing=contains_any_sql("setting", "TANK SIZE"),
    closing_within=19,
    default_length=20,
    first_row=1,
)
THREE_WEEK_AVERAGES = Section(
    "three_week_averages",
    anchor=contains_any_sql("product", "3 WK AVG"),
    anchor_within=199,
    closing=contains_any_sql("heading", "ACTUAL"),
    closing_within=200,
    default_length=101,
    first_row=-1,
    figures_below=1,
    rows_below=2,
)
TWO_MONTH_AVERAGES = replace(
    THREE_WEEK_AVERAGES,
    name="two_month_averages",
    anchor=contains_any_sql("product", "2 MO AVG"),
    first_row=-2,
    figures_below=2,
    rows_below=3,
)
ACTUAL_SALES = Section(
    "actual_sales",
    anchor=(
        f"{contains_any_sql('setting', 'SALES')}"
        f" AND ({contains_any_sql('setting', 'ACTUAL')} OR {contains_any_sql('heading', 'ACTUAL')})"
    ),
    anchor_within=39,
    closing=contains_any_sql("product", "READING"),
    closing_within=9,
    closes_at_anchor=True,
    default_length=10,
    accepts=products.is_fuel_in_any_case,
    keeps="tank_number = tank_count",
)

# Projected sales have no fixed search range: these rows delimit them anywhere in the site's block.
PROJECTION_START_CONDITION = f"{contains_any_sql('setting', 'PROJECTED')} OR {contains_any_sql('heading', 'PROJECTED')}"
PROJECTION_END_CONDITION = f"{contains_any_sql('setting', 'ACTUAL')} OR {contains_any_sql('heading', 'ACTUAL')}"

ALL_SECTIONS = (
    READINGS,
    ULLAGE,
    LOADS,
    TANK_SIZES,
    DESIRED_LEVELS,
    THREE_WEEK_AVERAGES,
    TWO_MONTH_AVERAGES,
    ACTUAL_SALES,
)


def _contains_main_fuel(label: Column) -> Column:
    return products.main_fuel(label).isNotNull()


# The monthly exports read the same sections, but only for the three main fuels.
MAIN_FUEL_READINGS = replace(READINGS, accepts=products.is_main_fuel)
MAIN_FUEL_SIZES = replace(TANK_SIZES, accepts=_contains_main_fuel)
MAIN_FUEL_LEVELS = replace(DESIRED_LEVELS, accepts=_contains_main_fuel)
