"""Map sheet rows to their site, section and tank."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktake.functions import products
from stocktake.functions.parsing import cell_number
from stocktake.functions.text import strip
from stocktake.operators.common import salted_join, with_column_computed_once
from stocktake.operators.sheets.cells import Period, build_date_axis
from stocktake.operators.sheets.sections import HEADER_ROW, LABEL_COLUMNS, Section
from stocktake.operators.sheets.sites import CITY_KEY, find_sites, unpivot_sections
from stocktake.sources.scratch import checkpoint, materialize


class SheetLayout:
    """The structure of any number of sheets, resolved once for the given sections.

    The header row and label columns define the structure and make up a few percent of the cells.
    They are checkpointed in one scan and used for all layout searches. Extracts then need only one
    more scan to read the daily values.

    `cells` has one row per `key` (the columns that identify a sheet), `row_idx` and `col_idx`.
    """

    def __init__(
        self,
        cells: DataFrame,
        sections: Sequence[Section],
        key: Sequence[str] = CITY_KEY,
    ):
        self.cells = cells
        self.sections = tuple(sections)
        self.key = tuple(key)

    def dates(self, period: Period) -> DataFrame:
        """Return each sheet's date columns that fall within the period."""
        return build_date_axis(self.frame, period, self.key)

    def rows(self, *sections: Section) -> DataFrame:
        """Return the product rows of the given sections.

        Columns: the sheet key, site, section_name, product, is_total, tank_number, tank_count and
        row_idx, the index of the row that contains the values.
        """
        return self._resolved_for(sections).filter("row_idx IS NOT NULL")

    def rows_with_setting(self, *sections: Section) -> DataFrame:
        """Return the product rows with `setting`, the numeric value in column 1, if any."""
        rows = self._with_label(self.rows(*sections), "setting")
        return with_column_computed_once(rows, "setting", cell_number("setting"))

    def sites_without(self, section: Section) -> DataFrame:
        """Return the sites where the section's anchor was not found."""
        return (
            self._resolved_for([section])
            .filter("row_idx IS NULL")
            .select(*self.key, "site")
        )

    @cached_property
    def frame(self) -> DataFrame:
        """The checkpointed cells of the header row and label columns."""
        is_header_or_label = (
            f"row_idx = {HEADER_ROW} OR col_idx IN {tuple(LABEL_COLUMNS.values())}"
        )
        return checkpoint(self.cells.filter(is_header_or_label))

    def _resolved_for(self, sections: Sequence[Section]) -> DataFrame:
        unresolved = [
            section.name for section in sections if section not in self.sections
        ]
        if unresolved:
            raise ValueError(
                f"The layout was not resolved for: {', '.join(unresolved)}"
            )
        return self._resolved.filter(
            F.col("section_name").isin([s.name for s in sections])
        )

    @cached_property
    def _resolved(self) -> DataFrame:
        """The numbered product rows, plus one row with a null `row_idx` per missing section."""
        product_window = Window.partitionBy(
            *self.key, "site", "section_name", "product"
        )
        numbered_rows = self._product_rows().withColumns(
            {
                "is_total": products.is_total(F.col("product")),
                "tank_number": F.row_number().over(product_window.orderBy("row_idx")),
                "tank_count": F.count("*").over(product_window).cast("int"),
            }
        )
        filtered_rows = numbered_rows.filter(
            f"row_idx IS NULL OR {self._rule('keeps')}"
        ).select(
            *self.key,
            "site",
            "section_name",
            "product",
            "is_total",
            "tank_number",
            "tank_count",
            F.expr(f"row_idx + {self._rule('figures_below')} AS row_idx"),
        )
        return materialize(filtered_rows, "sheet-layout")

    def _product_rows(self) -> DataFrame:
        """Find product rows, exploding section bounds to turn the range join into an equi-join."""
        bounds = unpivot_sections(
            find_sites(self.frame, self.sections, self.key), self.sections
        )
        if any(section.rows_below for section in self.sections):
            bounds = self._cut_at_sheet_end(bounds)
        first_row_sql = f"anchor_row + {self._rule('first_row')}"
        last_row_sql = f"end_row - 1 - {self._rule('rows_below')}"
        candidates = bounds.filter(
            f"anchor_row IS NULL OR {first_row_sql} <= {last_row_sql}"
        ).withColumn(
            "row_idx",
            F.expr(f"explode_outer(sequence({first_row_sql}, {last_row_sql}))"),
        )
        return (
            self._with_label(candidates, "product")
            .withColumn("product", strip("product"))
            .filter(self._is_accepted())
        )

    def _with_label(self, rows: DataFrame, label_column: str) -> DataFrame:
        """Left join a label column onto the rows.

        Hints a sort-merge join to avoid a broadcast: labels are repetitive, so they use far more
        memory than their compressed size suggests.
        """
        labels = self.frame.filter(f"col_idx = {LABEL_COLUMNS[label_column]}").hint(
            "merge"
        )
        join_keys = [*self.key, "row_idx"]
        return rows.join(
            labels.selectExpr(*join_keys, f"cell_text AS {label_column}"),
            join_keys,
            "left",
        )

    def _cut_at_sheet_end(self, bounds: DataFrame) -> DataFrame:
        row_counts = self.cells.groupBy(*self.key).agg(
            F.expr("max(row_idx) + 1 AS sheet_rows")
        )
        return salted_join(
            bounds, row_counts, self.key, spread_by=["site_row"]
        ).withColumn("end_row", F.least("end_row", "sheet_rows"))

    def _is_accepted(self) -> Column:
        section_name = F.col("section_name")
        product = F.col("product")
        is_accepted = F.when(F.isnull("row_idx"), True)
        for section in self.sections:
            is_accepted = is_accepted.when(
                section_name == section.name, section.accepts(product)
            )
        return is_accepted

    def _rule(self, attribute: str) -> str:
        """Build a SQL CASE expression that looks up an attribute of the row's section."""
        cases = [f"WHEN '{s.name}' THEN {getattr(s, attribute)}" for s in self.sections]
        return f"CASE section_name {' '.join(cases)} END"
