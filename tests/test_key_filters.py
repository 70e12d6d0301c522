"""Test that key filters are exact under every strategy and avoid shuffling wide rows."""

import re
from random import Random

import pytest
from pyspark.sql import DataFrame

from stocktake.operators import key_filters
from stocktake.operators.key_filters import KeySet
from stocktake.operators.sheets.downloads import (
    assess,
    newest_per_city,
    readable,
    fetch_download_texts,
)
from stocktake.sources.tables import read_table, with_origin
from tests.support import assert_rows, settings, table

FILTER_CONFIGS = {
    "broadcast": {},
    "cascade": {"BROADCAST_BYTES": 0},
    "crowded": {"BROADCAST_BYTES": 0, "MAX_FILTER_BYTES": 2048},
}


@pytest.fixture
def way(request, spark, monkeypatch):
    for name, value in FILTER_CONFIGS[request.param].items():
        monkeypatch.setattr(key_filters, name, value)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield request.param


def count_plan_operators(df: DataFrame, operator: str, column: str) -> int:
    """Count the physical plan nodes that match the operator pattern and reference the column."""
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    nodes = [
        node for node in plan.split("\n\n") if re.match(rf"\s*\(\d+\) {operator}", node)
    ]
    return sum(column in node for node in nodes)


@pytest.mark.parametrize(
    "way, share",
    [("broadcast", 0.3), ("cascade", 0.3), ("cascade", 0.9), ("crowded", 0.3)],
    indirect=["way"],
)
def test_every_strategy_returns_exactly_the_matching_rows(spark, way, share):
    rng = Random(2)
    keys = [rng.randrange(-(2**63), 2**63) for _ in range(20_000)]
    rows = [("heavy", key) for key in [*keys, *keys[:50], None]]
    selected_keys = {key for key in keys if rng.random() < share}
    key_set = KeySet(
        table(spark, "key long", zip([*selected_keys, *selected_keys, None, 7]))
    )
    payload_df = table(spark, "`odd.``name` string, key long", rows)

    matched_df = key_set.keep(payload_df)
    assert count_plan_operators(matched_df, "Exchange", "odd") == (way == "crowded")
    assert_rows(matched_df, [row for row in rows if row[1] in selected_keys])
    if share < 0.5:
        assert_rows(
            key_set.drop(payload_df),
            [row for row in rows if row[1] not in selected_keys],
        )


@pytest.mark.parametrize("way", ["cascade"], indirect=True)
def test_bloom_filter_has_low_false_positive_rate(spark, way):
    df = KeySet(spark.range(0, 200_000, 10)).thin(spark.range(200_000))
    matches, false_positives = df.selectExpr(
        "count_if(id % 10 = 0)", "count_if(id % 10 > 0)"
    ).first()
    assert matches == 20_000 and false_positives < 1_800


@pytest.mark.parametrize("way", ["broadcast", "cascade"], indirect=True)
def test_selected_sheet_text_is_scanned_once_and_not_shuffled(spark, tmp_path, way):
    parallelism = spark.sparkContext.defaultParallelism
    spark.range(600, numPartitions=2 * parallelism).selectExpr(
        "id % 400 AS id"
    ).selectExpr(
        "id AS download_id",
        "'city ' || id % 40 AS city",
        "TIMESTAMP_NTZ '2025-10-01' + id * INTERVAL 1 MINUTE AS fetched_at",
        "if(id >= 380, 429, 200) AS http_status",
        "'sheet,' || id AS csv_text",
    ).write.parquet(
        str(tmp_path / "sheet_downloads.parquet")
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "1m"}):
        downloads = with_origin(read_table(spark, str(tmp_path), "sheet_downloads"))
        assessed = assess(downloads)
        for selector, expected_ids in (
            (newest_per_city, range(340, 380)),
            (readable, range(380)),
        ):
            texts = fetch_download_texts(selector(assessed), downloads).select(
                "download_id", "csv_text"
            )
            assert count_plan_operators(texts, "Scan", "csv_text") == 1
            assert count_plan_operators(texts, r"\w*Exchange", "csv_text") == 0
            assert_rows(texts, [(i, f"sheet,{i}") for i in expected_ids])
