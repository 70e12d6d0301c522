"""Tests that larger inputs increase the number of tasks or batches rather than their size."""

import os
import tracemalloc
from datetime import date

import pytest
from pyspark.sql import functions as F

from stocktake.functions.field_mentions import extract_field_mentions
from stocktake.operators.sheets import daily, forecast
from stocktake.operators.sheets.cells import Period
from stocktake.operators.sheets.layout import SheetLayout
from stocktake.operators.sheets.sections import READINGS, TANK_SIZES
from stocktake.queries.registry import QUERIES
from stocktake.sources import text_files
from stocktake.sources.tables import read_table
from tests import sample_sheet
from tests.support import assert_same_rows, write_input_tables

DAILY_QUERIES = [
    "impossible_readings",
    "stock_reconciliation",
    "ullage_identity_check",
    "days_of_supply",
    "sales_forecast",
]


@pytest.fixture(scope="module")
def month_folder(spark, tmp_path_factory):
    """Write one copy of the sample sheet per core, with synthetic values for all of October."""
    labels = [cell[1:] for cell in sample_sheet.cells() if cell[2] < 6]
    header = [(0, 5 + day, f"Oct-{day:02}-25") for day in range(1, 32)]
    values = [
        (row, 5 + day, str(400 * day + row))
        for row in range(3, 20)
        for day in range(1, 32)
    ]
    cities = range(spark.sparkContext.defaultParallelism)
    cells = [
        (f"City {city}", *cell) for city in cities for cell in labels + header + values
    ]
    return write_input_tables(tmp_path_factory.mktemp("month"), sheet_cells=cells)


@pytest.mark.parametrize("name", DAILY_QUERIES)
def test_partition_count_scales_with_daily_value_count(
    spark, month_folder, monkeypatch, name
):
    expected = QUERIES[name](spark, month_folder).toArrow()
    monkeypatch.setattr(daily, "FIGURES_PER_TASK", 25)
    result = QUERIES[name](spark, month_folder)

    assert result.rdd.getNumPartitions() > spark.sparkContext.defaultParallelism
    assert expected.num_rows > 0
    assert_same_rows(result.toArrow(), expected)


def test_join_partition_count_scales_with_strip_count(spark, month_folder, monkeypatch):
    layout = SheetLayout(read_table(spark, month_folder, "sheet_cells"), [])
    rows = layout.cells.select("city", "row_idx").distinct()
    dates = layout.dates(Period.month(2025, 10))
    expected = daily.build_strips_for_rows(layout, rows, dates).toArrow()
    monkeypatch.setattr(daily, "STRIPS_PER_TASK", 8)
    strips = daily.build_strips_for_rows(layout, rows, dates)

    partition_sizes = [
        count for _, count in strips.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) <= 4 * daily.STRIPS_PER_TASK < sum(partition_sizes)
    assert_same_rows(strips.toArrow(), expected)


def test_product_rows_and_labels_are_not_broadcast(spark, month_folder):
    layout = SheetLayout(
        read_table(spark, month_folder, "sheet_cells"), [READINGS, TANK_SIZES]
    )
    strips = daily.build_strips(
        layout, [READINGS], layout.dates(Period.month(2025, 10))
    )
    for result in (strips, layout.rows_with_setting(TANK_SIZES)):
        assert result.collect()
        plan_lines = result._jdf.queryExecution().executedPlan().toString().splitlines()
        assert all(
            "row_hash" in line for line in plan_lines if "BroadcastHashJoin" in line
        )


def test_forecast_plan_has_single_sort(spark):
    cutoff = date(2025, 10, 17)
    key_exprs = [f"string(id div 28) AS {name}" for name in ("city", "site", "fuel")]
    ledger = spark.range(28).selectExpr(
        *key_exprs,
        f"DATE '{cutoff}' - int(id) AS sheet_date",
        "100D + 10 * pmod(-id, 7) AS sold",
    )
    result = forecast.forecast_sales(ledger, cutoff, horizon=7)

    assert [row.forecast for row in result.collect()] == [
        110,
        120,
        130,
        140,
        150,
        160,
        100,
    ]
    plan = result._jdf.queryExecution().executedPlan().executedPlan().toString()
    assert plan.count("Sort [") == 1


def test_write_text_files_bounds_python_worker_memory(spark, tmp_path, monkeypatch):
    original_write = text_files._write_each
    peak_bytes = spark.sparkContext.accumulator(0)

    def write_with_memory_tracing(uri, files):
        tracemalloc.start()
        yield from original_write(uri, files)
        peak_bytes.add(tracemalloc.get_traced_memory()[1])
        tracemalloc.stop()

    monkeypatch.setattr(text_files, "_write_each", write_with_memory_tracing)
    files = spark.range(400, numPartitions=1).selectExpr(
        "id || '.txt' AS file_path", "rpad(id, 100000, 'x') AS file_text"
    )

    assert text_files.write_text_files(files, str(tmp_path), "texts") == 400
    assert sum(map(os.path.getsize, tmp_path.glob("*.txt"))) == 40_000_000
    assert 0 < peak_bytes.value < 10_000_000


def test_field_mentions_stay_aligned_with_rows_across_batches(spark):
    documents = spark.range(250, numPartitions=1).selectExpr(
        """array('{"Column": {"Property": "' || id || '"}}') AS documents"""
    )
    mentions = documents.select(
        extract_field_mentions(documents.documents)["property"]
    ).collect()
    assert [row[0] for row in mentions] == [[str(i)] for i in range(250)]
