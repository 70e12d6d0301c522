"""Extract the manual sales projections from the sheets and evaluate them against actual sales.

Unlike other sections, the search for this one covers a site's entire block, regardless of length,
and never extends past it. A block runs from one site marker to the next.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktake.functions import products
from stocktake.functions.text import strip
from stocktake.operators.sheets import ledger, sites
from stocktake.operators.sheets.cells import Period
from stocktake.operators.sheets.daily import (
    deduplicate_date_columns,
    build_site_strips_for_rows,
)
from stocktake.operators.sheets.layout import SheetLayout
from stocktake.operators.sheets.sections import (
    ACTUAL_SALES,
    PROJECTION_END_CONDITION,
    PROJECTION_START_CONDITION,
    SITE_MARKER,
)
from stocktake.sources.scratch import materialize

_SECTION = "projected_sales"
_BLOCK_KEY = ["city", "marker_row"]
_ROW_KEY = ["city", "site", "section_name", "product", "is_total", "row_idx"]


def _assign_blocks(rows: DataFrame) -> DataFrame:
    """Assign each row its block's `marker_row`, and drop rows above a sheet's first marker.

    Markers are forward-filled within each band of rows, falling back to the last marker of the
    preceding bands. Only one row per band therefore has to be sorted across a whole sheet.
    """
    band_key = ["city", "band"]
    last_marker = F.max(F.when(F.col("is_marker"), F.col("row_idx")))
    preceding_bands = (
        Window.partitionBy("city")
        .orderBy("band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    inherited_markers = (
        rows.groupBy(*band_key)
        .agg(last_marker.alias("last_marker"))
        .select(
            *band_key, F.max("last_marker").over(preceding_bands).alias("inherited")
        )
    )
    marker_in_band = last_marker.over(Window.partitionBy(*band_key).orderBy("row_idx"))
    return (
        rows.join(inherited_markers, band_key)
        .withColumn("marker_row", F.coalesce(marker_in_band, "inherited"))
        .filter("marker_row IS NOT NULL")
    )


def find_projected_rows(cells: DataFrame) -> DataFrame:
    """Find each site's fuel rows from its first PROJECTED label up to the next ACTUAL label."""
    labels = sites.extract_label_rows(cells).select(
        "city",
        "row_idx",
        F.expr(f"row_idx div {sites.BAND_ROWS} AS band"),
        F.expr(SITE_MARKER).alias("is_marker"),
        F.expr(PROJECTION_START_CONDITION).alias("opens"),
        F.expr(PROJECTION_END_CONDITION).alias("closes"),
        F.when(products.is_fuel_in_any_case(F.col("product")), strip("product")).alias(
            "product"
        ),
    )
    relevant_labels = labels.filter(
        "is_marker OR opens OR closes OR product IS NOT NULL"
    )

    block_window = Window.partitionBy(*_BLOCK_KEY)
    first_row = F.expr("min(if(opens, row_idx, NULL))").over(block_window)
    end_row = F.expr("min(if(closes AND row_idx > first_row, row_idx, NULL))").over(
        block_window
    )
    site_markers = sites.find_sites(cells).selectExpr(
        "city", "site", "site_row + 1 AS marker_row"
    )
    return (
        _assign_blocks(materialize(relevant_labels, "labels"))
        .withColumn("first_row", first_row)
        .withColumn("end_row", end_row)
        .filter(
            "product IS NOT NULL AND row_idx >= first_row AND (row_idx < end_row) IS NOT FALSE"
        )
        .join(site_markers, _BLOCK_KEY)
        .withColumn("section_name", F.lit(_SECTION))
        .withColumn("is_total", products.is_total(F.col("product")))
        .select(*_ROW_KEY)
    )


def daily_projections(cells: DataFrame, period: Period) -> DataFrame:
    """Return one row per site, fuel and day with `projected` sales and, where available, `sold`.

    Both sections are read in one scan and combined in one aggregation to avoid joining daily rows.
    """
    layout = SheetLayout(cells, [ACTUAL_SALES])
    projected_rows = materialize(find_projected_rows(layout.frame), "projected-rows")
    rows = projected_rows.union(layout.rows(ACTUAL_SALES).select(*_ROW_KEY))
    strips = build_site_strips_for_rows(
        layout, rows, deduplicate_date_columns(layout.dates(period))
    )
    measure_sections = {"projected": _SECTION, "sold": ACTUAL_SALES.name}
    daily_measures = ledger.aggregate_daily_measures(strips, measure_sections)
    return daily_measures.filter("projected IS NOT NULL")


def summarize_projection_accuracy(projections: DataFrame) -> DataFrame:
    """Compute day counts, totals and mean absolute error per site and fuel.

    `projected_days` counts all projected days; the other metrics cover only days with sales data.
    """
    return projections.groupBy(*ledger.SERIES_KEY).agg(
        F.expr("count(*) AS projected_days"),
        F.expr("count(sold) AS compared_days"),
        F.expr("sum(projected) FILTER (WHERE sold IS NOT NULL) AS projected_sum"),
        F.expr("sum(sold) AS sold_sum"),
        F.expr("avg(abs(projected - sold)) AS mean_abs_error"),
    )
