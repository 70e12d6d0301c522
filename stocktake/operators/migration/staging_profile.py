"""Profile the columns of all staging tables in one job, before loading them into the warehouse.

Cells are first aggregated to a count per column and value. This distributes large tables across all
tasks, combines frequent values map-side, and runs type checks only once per distinct value.

Small tables gain little from partial aggregation, and regrouping their values would need a second
shuffle. They are partitioned by table instead, so one task both counts values and profiles columns.
"""

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktake.functions.warehouse_values import is_castable
from stocktake.operators.estate.features import TABLE_KEY
from stocktake.operators.key_filters import BloomFilter
from stocktake.sources.scratch import materialize

# Warehouse types for type inference, in order of preference. The last accepts any value.
CANDIDATE_TYPES = (
    "BIGINT",
    "FLOAT",
    "DATE",
    "DATETIME2",
    "TIME",
    "BIT",
    "UNIQUEIDENTIFIER",
    "VARCHAR(255)",
    "VARCHAR(8000)",
    "VARCHAR(MAX)",
)

# Maximum row count of a small table, and target number of small-table cells per task.
SMALL_TABLE_ROWS = 1_000
CELLS_PER_TASK = 250_000

# Caps the large-table Bloom filter at 1 MB. False positives are harmless: the small table is just
# distributed across tasks like a large one.
_BLOOM_FILTER_PAGES = 2_048

_COLUMN_KEY = [*TABLE_KEY, "column_no"]


def _compatible_types_mask(value: Column) -> Column:
    """Return a bitmask of the candidate types that the value can be cast to."""
    return sum(
        is_castable(value, sql_type).cast("int") * 2**bit
        for bit, sql_type in enumerate(CANDIDATE_TYPES)
    )


def _profile_values(staging_rows: DataFrame) -> DataFrame:
    value_counts = (
        staging_rows.selectExpr(*TABLE_KEY, "posexplode(cells) AS (column_no, value)")
        .filter("trim(value) <> ''")
        .groupBy(*TABLE_KEY, F.col("column_no").cast("bigint"), "value")
        .agg(F.count("*").alias("n"))
    )
    return value_counts.groupBy(*_COLUMN_KEY).agg(
        F.expr("sum(n) AS filled_count"),
        F.expr("count(*) AS distinct_count"),
        F.expr("max(length(value)) AS max_length"),
        F.expr("min(struct(-n AS rank, value)) AS top"),
        F.bit_and(_compatible_types_mask(F.col("value"))).alias("types"),
    )


def _split_by_table_size(
    staging_columns: DataFrame, staging_rows: DataFrame, row_counts: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return small-table rows repartitioned by table, and the remaining rows without a shuffle."""
    is_small = F.col("row_count") <= SMALL_TABLE_ROWS
    small_table_columns = row_counts.filter(is_small).join(
        staging_columns.hint("merge"), TABLE_KEY, "left"
    )
    cell_count = small_table_columns.agg(F.sum("row_count")).first()[0] or 0
    parallelism = staging_rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(ceil(cell_count / CELLS_PER_TASK), parallelism)

    large_table_filter = BloomFilter.of(
        row_counts.filter(~is_small).select(*TABLE_KEY), _BLOOM_FILTER_PAGES
    )
    flagged = large_table_filter.mark(staging_rows, "_is_large")
    return flagged.filter("NOT _is_large").repartition(
        num_partitions, *TABLE_KEY
    ), flagged.filter("_is_large")


def profile_columns(staging_columns: DataFrame, staging_rows: DataFrame) -> DataFrame:
    """Compute row, blank and distinct counts, max length, mode and inferred type per staged column.

    A value is blank if it is missing, null or only spaces. Other values are compared as exact
    strings, and ties for `top_value` resolve to the smallest. `fitting_type` is the first of
    `CANDIDATE_TYPES` for which the warehouse load would quarantine no values. If a column has no
    non-blank values, its max length, top value and type are null.
    """
    row_counts = materialize(
        staging_rows.groupBy(*TABLE_KEY).agg(F.count("*").alias("row_count")), "sizes"
    )
    small_table_rows, large_table_rows = _split_by_table_size(
        staging_columns, staging_rows, row_counts
    )
    first_type_index = F.expr("bit_count((types & -types) - 1)")
    return (
        staging_columns.join(row_counts.hint("merge"), TABLE_KEY, "left")
        .join(
            _profile_values(small_table_rows).union(_profile_values(large_table_rows)),
            _COLUMN_KEY,
            "left",
        )
        .fillna(0, ["row_count", "filled_count", "distinct_count"])
        .withColumn(
            "fitting_type", F.get(F.lit(list(CANDIDATE_TYPES)), first_type_index)
        )
        .selectExpr(
            *_COLUMN_KEY,
            "column_name",
            "row_count",
            "row_count - filled_count AS blank_count",
            "distinct_count",
            "max_length",
            "top.value AS top_value",
            "coalesce(-top.rank, 0) AS top_count",
            "fitting_type",
        )
    )
