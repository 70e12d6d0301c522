"""Extract the daily values of product rows in long or wide format.

Before shuffling, values are packed into strips: arrays of `STRIP_COLUMNS` consecutive cells from
one row. Shuffles then move one record per strip instead of one per cell, and record size stays
bounded regardless of sheet width. Strips are unpacked in the final step.
"""

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktake.functions.parsing import cell_number
from stocktake.operators.common import salted_join
from stocktake.operators.sheets.layout import SheetLayout
from stocktake.operators.sheets.sections import FIRST_DAY_COLUMN, Section

STRIP_COLUMNS = 16

# Maximum number of product rows whose 8-byte hashes are broadcast to prefilter the cells.
BROADCAST_ROWS = 2_000_000

# Target number of unpacked values per task when grouping or sorting.
FIGURES_PER_TASK = 500_000

# Approximate maximum number of packed strips per join task.
STRIPS_PER_TASK = 150_000


def deduplicate_date_columns(dates: DataFrame) -> DataFrame:
    """Keep only the rightmost column for each date in a sheet."""
    group_keys = [name for name in dates.columns if name != "col_idx"]
    return dates.groupBy(*group_keys).agg(F.max("col_idx").alias("col_idx"))


def _pack_strips(
    cells: DataFrame, row_key: Sequence[str], value_column: str, name: str
) -> DataFrame:
    """Pivot `value_column` into strips. Unlike `collect_list`, this needs no sort."""
    slot_exprs = [
        f"max({value_column}) FILTER (WHERE slot = {slot})"
        for slot in range(STRIP_COLUMNS)
    ]
    return (
        cells.withColumn("slot", F.expr(f"col_idx % {STRIP_COLUMNS}"))
        .groupBy(*row_key, F.expr(f"col_idx div {STRIP_COLUMNS} AS strip"))
        .agg(F.expr(f"array({', '.join(slot_exprs)}) AS {name}"))
    )


def _count_rows_and_values(
    layout: SheetLayout, rows: DataFrame, dates: DataFrame
) -> tuple[int, int]:
    """Return the row count and the maximum number of values those rows can hold for these dates."""
    row_counts = rows.groupBy(*layout.key).agg(F.count("*").alias("height"))
    date_counts = dates.groupBy(*layout.key).agg(F.count("*").alias("width"))
    sheet_sizes = row_counts.join(date_counts, list(layout.key), "left")
    row_count, value_count = sheet_sizes.selectExpr(
        "sum(height)", "sum(height * width)"
    ).first()
    return row_count or 0, value_count or 0


def _prefilter_cells(
    cells: DataFrame, rows: DataFrame, row_key: Sequence[str]
) -> DataFrame:
    """Drop other rows' cells before parsing, using a broadcast semi join to avoid a shuffle."""
    row_hash = F.xxhash64(*row_key).alias("row_hash")
    broadcast_hashes = F.broadcast(rows.select(row_hash))
    return cells.select("*", row_hash).join(broadcast_hashes, "row_hash", "left_semi")


def build_strips(
    layout: SheetLayout, sections: Sequence[Section], dates: DataFrame
) -> DataFrame:
    """Build one record per product row and strip, with the `days` and `amounts` of its columns."""
    return build_strips_for_rows(layout, layout.rows(*sections), dates)


def build_strips_for_rows(
    layout: SheetLayout, rows: DataFrame, dates: DataFrame
) -> DataFrame:
    """Build strips for arbitrary sheet rows, identified by the layout key and `row_idx`."""
    return _build_strips(
        layout, rows, dates, *_count_rows_and_values(layout, rows, dates)
    )


def _build_strips(
    layout: SheetLayout,
    rows: DataFrame,
    dates: DataFrame,
    row_count: int,
    value_count: int,
) -> DataFrame:
    row_key = [*layout.key, "row_idx"]
    cells = layout.cells.filter(f"col_idx >= {FIRST_DAY_COLUMN}")
    if row_count <= BROADCAST_ROWS:
        cells = _prefilter_cells(cells, rows, row_key)
    parsed_cells = cells.withColumn("amount", cell_number("cell_text"))
    # Force sort-merge joins: rows and cells compress so well that file size understates the cost
    # of broadcasting them.
    days = _pack_strips(dates, layout.key, "sheet_date", "days").hint("merge")
    strip_key = [*row_key, "strip"]
    rows_with_days = _repartition_strips(
        salted_join(rows, days, layout.key, ["row_idx"]), strip_key, value_count
    )
    amounts = _repartition_strips(
        _pack_strips(parsed_cells, row_key, "amount", "amounts"), strip_key, value_count
    )
    return rows_with_days.join(amounts.hint("merge"), strip_key, "left")


def _repartition_strips(
    packed: DataFrame, keys: Sequence[str], value_count: int
) -> DataFrame:
    """Repartition so that Spark does not coalesce highly compressed strips into too few tasks.

    If the session has enough shuffle partitions, this adds no shuffle beyond the join's own.
    """
    spark = packed.sparkSession
    min_partitions = ceil(value_count / (STRIP_COLUMNS * STRIPS_PER_TASK))
    if min_partitions <= spark.sparkContext.defaultParallelism:
        return packed
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return packed.repartition(max(min_partitions, shuffle_partitions), *keys)


def _explode_by_day(
    packed: DataFrame, value_expr: str, *packed_columns: str
) -> DataFrame:
    passthrough_columns = [
        name
        for name in packed.columns
        if name not in ("strip", "days", *packed_columns)
    ]
    return (
        packed.selectExpr("*", "posexplode(days) AS (slot, sheet_date)")
        .filter("sheet_date IS NOT NULL")
        .selectExpr(
            *passthrough_columns,
            f"strip * {STRIP_COLUMNS} + slot AS col_idx",
            "sheet_date",
            value_expr,
        )
    )


def unpack_strips(packed: DataFrame) -> DataFrame:
    """Explode strips into one row per date column; `amount` is null where there is no number."""
    return _explode_by_day(packed, "amounts[slot] AS amount", "amounts")


def daily_values_long(
    layout: SheetLayout, sections: Sequence[Section], dates: DataFrame
) -> DataFrame:
    """Expand `layout.rows` to one row per date column, adding `col_idx`, `sheet_date`, `amount`."""
    return unpack_strips(build_strips(layout, sections, dates))


def build_site_strips(
    layout: SheetLayout, sections: Sequence[Section], dates: DataFrame
) -> DataFrame:
    """Build strips partitioned by site, so per-site grouping after unpacking needs no extra shuffle.

    A site cannot become a hot key because the section rules limit the row count of each section.
    """
    return build_site_strips_for_rows(layout, layout.rows(*sections), dates)


def build_site_strips_for_rows(
    layout: SheetLayout, rows: DataFrame, dates: DataFrame
) -> DataFrame:
    """Build strips partitioned by site for arbitrary sheet rows with a `site` column.

    Spark would size partitions by the compressed strips, which use many times more memory once
    unpacked. The partition count is therefore derived from the number of values.
    """
    row_count, value_count = _count_rows_and_values(layout, rows, dates)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(ceil(value_count / FIGURES_PER_TASK), parallelism)
    packed = _build_strips(layout, rows, dates, row_count, value_count)
    return packed.repartition(num_partitions, *layout.key, "site")


def daily_values_wide(
    layout: SheetLayout, sections: Sequence[Section], dates: DataFrame
) -> DataFrame:
    """Return one row per section, product and date column, with `tank_count` and per-tank `amounts`."""
    product_strips = (
        build_strips(layout, sections, dates)
        .groupBy(*layout.key, "site", "section_name", "product", "strip")
        .agg(
            F.expr("any_value(days) AS days"),
            F.expr("int(count(*)) AS tank_count"),
            F.expr(
                "sort_array(collect_list(struct(tank_number, amounts))).amounts AS tanks"
            ),
        )
    )
    return _explode_by_day(
        product_strips, "transform(tanks, tank -> tank[slot]) AS amounts", "tanks"
    )


def tank_columns(num_tanks: int, suffix: str) -> list[Column]:
    """Expand `amounts` into the columns `Tank_1_<suffix>` through `Tank_<num_tanks>_<suffix>`."""
    return [
        F.get("amounts", i).alias(f"Tank_{i + 1}_{suffix}") for i in range(num_tanks)
    ]


def pad_amounts(num_tanks: int) -> Column:
    """Right-pad `amounts` with nulls to length `num_tanks`."""
    return F.expr(
        f"concat(amounts, array_repeat(double(NULL), {num_tanks} - tank_count))"
    )
