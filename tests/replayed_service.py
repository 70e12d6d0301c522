"""A fake BI service that replays responses from the landing tables.

Each row is converted back into the JSON response page the service would have returned, and each
`scan_errors` entry becomes a failed call.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.plans.catalog_harvest import CALL_KEY, Service
from stocktake.sources.scratch import materialize
from stocktake.sources.tables import read_table

_PAGE_JSON_EXPR = "to_json(array(struct(*)))"


def make_replay_service(spark: SparkSession, folder: str) -> Service:
    """Create a service that replays the landing tables, with one record per response page."""

    def load_table(name: str) -> DataFrame:
        return read_table(spark, folder, name)

    datasets = load_table("datasets")
    reports = load_table("reports")
    pages = [
        load_table("workspaces").selectExpr("'workspaces'", "''", _PAGE_JSON_EXPR),
        datasets.drop("datasource_json", "scan_errors").selectExpr(
            "'datasets'", "workspace_id", _PAGE_JSON_EXPR
        ),
        reports.drop("listed_objects", "layout_json").selectExpr(
            "'reports'", "workspace_id", _PAGE_JSON_EXPR
        ),
        load_table("model_fields").selectExpr(
            "if(is_measure, 'measures', 'columns')", "dataset_id", _PAGE_JSON_EXPR
        ),
        *[
            load_table(f"model_{name}").selectExpr(
                f"'{name}'", "dataset_id", _PAGE_JSON_EXPR
            )
            for name in ("tables", "relationships", "dependencies", "expressions")
        ],
        datasets.selectExpr("'datasources'", "dataset_id", "datasource_json"),
        reports.selectExpr("'report_objects'", "report_id", "to_json(listed_objects)"),
        reports.selectExpr("'report_layout'", "report_id", "layout_json"),
    ]
    failures = datasets.selectExpr(
        "dataset_id AS subject", "inline(scan_errors)", "true AS failed"
    )
    recorded_responses = materialize(
        reduce(DataFrame.union, pages)
        .toDF("call_name", "subject", "response")
        .unionByName(failures, allowMissingColumns=True),
        "recording",
    )

    def replay_calls(calls: DataFrame) -> DataFrame:
        return (
            calls.withColumn(
                "subject", F.coalesce("item_id", "workspace_id", F.lit(""))
            )
            .join(recorded_responses.hint("merge"), ["call_name", "subject"], "left")
            .selectExpr(*CALL_KEY, "response", "failed IS TRUE AS failed", "error_text")
        )

    return replay_calls
