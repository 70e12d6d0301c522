"""Tests for physical plan properties that matter at cluster scale but don't show up in small results."""

import re

import pytest
from pyspark.sql import DataFrame

from stocktake.operators.common import salted_join
from stocktake.operators.estate import report_usage
from stocktake.queries import migration, sheets, usage
from stocktake.sources.tables import read_table
from tests.support import settings


def get_final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_aqe_splits_skewed_partitions_after_salting(spark):
    facts_df = spark.range(300_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id % 5000) AS key", "id"
    )
    simulated_scale_conf = {
        "spark.sql.shuffle.partitions": "200",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with settings(spark, simulated_scale_conf):
        joined_df = salted_join(
            facts_df, facts_df.groupBy("key").count(), ["key"], ["id"]
        )
        totals_df = joined_df.selectExpr("count(*)", "max(count)", "sum(id)")
        assert "skew=true" in get_final_plan(totals_df)
        assert totals_df.first()[0] == 300_000


@pytest.mark.parametrize(
    "query",
    [
        sheets.stock_reconciliation,
        sheets.sales_forecast,
        sheets.reading_gaps,
        sheets.tank_readings,
    ],
)
def test_no_shuffle_after_exploding_daily_values(spark, sample_folder, query):
    plan = get_final_plan(query(spark, sample_folder))
    plan_after_explode, _ = plan.split("Generate posexplode(days")

    assert "Exchange" not in plan_after_explode
    assert len(re.findall(r"FileScan parquet \[[^\]]*cell_text", plan)) == 1


def test_report_extraction_uses_one_python_eval_and_no_shuffle(spark, sample_folder):
    reports_df = read_table(spark, sample_folder, "reports").selectExpr(
        "*", "'' AS workspace_name"
    )
    plan = get_final_plan(report_usage.extract_reports(reports_df))
    assert "Exchange" not in plan and plan.count("EvalPython") == 1


def test_joins_do_not_shuffle_layout_json(spark, sample_folder):
    input_dfs = [
        read_table(spark, sample_folder, name) for name in ("reports", "workspaces")
    ]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        query_execution = report_usage.extract_analysed_reports(
            *input_dfs
        )._jdf.queryExecution()
        plan_nodes = spark._jvm.PythonSQLUtils.explainString(
            query_execution, "formatted"
        ).split("\n\n")
    shuffles = [node for node in plan_nodes if re.match(r"\s*\(\d+\) Exchange", node)]
    assert len(shuffles) == 2 and not any("layout_json" in node for node in shuffles)


def test_lowest_scoring_datasets_apply_group_limit_before_shuffle(spark, sample_folder):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_final_plan(usage.weakest_datasets(spark, sample_folder)),
    )


def test_staging_steps_allow_predicate_pushdown_and_column_pruning(
    spark, sample_folder
):
    plan = get_final_plan(migration.staging_step_list(spark, sample_folder))
    assert "Not(EqualTo(sub_region_1,))" in plan and "parks_pct" not in plan
