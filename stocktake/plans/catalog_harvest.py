"""Ingest the listings of a BI estate from its service and save them as the input tables.

The estate is crawled in three stages: workspaces, their datasets and reports, and the details of
each item. Each stage is a DataFrame of calls, so the executors run them in parallel.

A service takes calls (`call_name`, `workspace_id`, `item_id`) and adds `response`, `failed` and
`error_text`, which may be null even for a failure. A listing response is a JSON array of records,
and a long listing may span several rows. JSON keys are normalized before matching: "Dataset ID"
maps to the column `dataset_id`.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from stocktake.functions.names import safe_column_name
from stocktake.functions.nested import decode_json, is_json
from stocktake.functions.text import error_brief
from stocktake.operators.estate.catalog import (
    ANALYSED_REPORT_TYPE,
    filter_scanned_workspaces,
)
from stocktake.plans.running import run_concurrently, log_findings
from stocktake.sources.remote import Client, execute_requests
from stocktake.sources.scratch import materialize
from stocktake.sources.sinks import OutputFolder
from stocktake.sources.tables import SCHEMAS

Service = Callable[[DataFrame], DataFrame]

CALL_KEY = ["call_name", "workspace_id", "item_id"]

# Maps each per-dataset listing call to its target table.
_MODEL_LISTINGS = {
    "tables": "model_tables",
    "columns": "model_fields",
    "measures": "model_fields",
    "relationships": "model_relationships",
    "dependencies": "model_dependencies",
    "expressions": "model_expressions",
}

# Calls whose response is stored as a whole document.
_DOCUMENT_CALLS = ("datasources", "report_objects", "report_layout")

# Fallback values derived from the call, used when a record does not provide them.
_DERIVED_COLUMN_EXPRS = {
    "workspace_id": "workspace_id",
    "dataset_id": "item_id",
    "is_measure": "call_name = 'measures'",
}


def make_client_service(
    connect: Callable[[], Client], connections: int = 8, delay: float = 0.0
) -> Service:
    """Create a service that calls `client(call_name, workspace_id, item_id)` on the executors."""

    def service(calls: DataFrame) -> DataFrame:
        responses = execute_requests(calls, CALL_KEY, connect, connections, delay)
        return responses.withColumn("failed", F.isnotnull("error_text"))

    return service


def _build_calls(items: DataFrame, id_column: str, *call_names: str) -> DataFrame:
    return items.select(
        F.explode(F.lit(list(call_names))), "workspace_id", id_column
    ).toDF(*CALL_KEY)


def _execute_calls(service: Service, calls: DataFrame) -> DataFrame:
    """Execute the calls, marking non-null listing responses that are not JSON arrays as failed."""
    is_json_array = F.col("response").rlike(r"\A\s*\[") & is_json("response")
    is_malformed = (
        F.expr(f"response IS NOT NULL AND call_name NOT IN {_DOCUMENT_CALLS}")
        & ~is_json_array
    )
    error_text = F.coalesce(
        "error_text", F.when(is_malformed, "The response is not a JSON list")
    )
    status_columns = {
        "failed": F.col("failed") | is_malformed,
        "error_text": error_text,
    }
    return materialize(service(calls).withColumns(status_columns), "responses")


def _parse_listings(responses: DataFrame, table: str, *call_names: str) -> DataFrame:
    """Parse successful responses to the given calls into the table's non-array columns."""
    normalized_keys = F.transform(
        F.map_keys("record"), lambda key: safe_column_name(key)
    )
    records = (
        responses.filter(F.col("call_name").isin(*call_names) & ~F.col("failed"))
        .withColumn(
            "record", F.explode(decode_json("response", "array<map<string, string>>"))
        )
        .withColumns({"names": normalized_keys, "members": F.map_values("record")})
    )

    def build_column_expr(field: StructField) -> str:
        value_expr = f"get(members, int(array_position(names, '{field.name}')) - 1)"
        cast_expr = f"try_cast({value_expr} AS {field.dataType.simpleString()})"
        return f"coalesce({cast_expr}, {_DERIVED_COLUMN_EXPRS.get(field.name, 'NULL')}) AS {field.name}"

    schema = StructType.fromDDL(SCHEMAS[table])
    return records.selectExpr(
        *[build_column_expr(f) for f in schema if not isinstance(f.dataType, ArrayType)]
    )


def harvest_catalog(service: Service, output: OutputFolder) -> DataFrame:
    """Write the eight catalog tables and the call log to `output`, and return the call log.

    A failed call is logged, and only the records it would have returned are omitted.
    """
    root_call = output.spark.range(1).selectExpr(
        "'workspaces'", "string(NULL)", "string(NULL)"
    )
    root_responses = _execute_calls(service, root_call.toDF(*CALL_KEY))
    workspaces = _parse_listings(root_responses, "workspaces", "workspaces")

    scanned_workspaces = filter_scanned_workspaces(workspaces).withColumn(
        "no_item", F.lit(None).cast("string")
    )
    item_responses = _execute_calls(
        service, _build_calls(scanned_workspaces, "no_item", "datasets", "reports")
    )
    datasets, reports = (
        _parse_listings(item_responses, name, name) for name in ("datasets", "reports")
    )

    analysed_reports = reports.filter(f"report_type = '{ANALYSED_REPORT_TYPE}'")
    detail_responses = _execute_calls(
        service,
        _build_calls(datasets, "dataset_id", *_MODEL_LISTINGS, "datasources").union(
            _build_calls(
                analysed_reports, "report_id", "report_objects", "report_layout"
            )
        ),
    )
    tables = {
        "workspaces": workspaces,
        "datasets": _with_documents(
            datasets, "datasets", "dataset_id", detail_responses
        ),
        "reports": _with_documents(reports, "reports", "report_id", detail_responses),
    }
    for table in dict.fromkeys(_MODEL_LISTINGS.values()):
        call_names = [
            name
            for name, target_table in _MODEL_LISTINGS.items()
            if target_table == table
        ]
        tables[table] = _parse_listings(detail_responses, table, *call_names)

    call_log, *_ = run_concurrently(
        output.spark,
        partial(
            output.save,
            "harvest_log",
            _build_call_log(
                root_responses.union(item_responses).union(detail_responses)
            ),
        ),
        *[partial(output.save, f"{name}.parquet", df) for name, df in tables.items()],
    )
    log_findings(
        call_log.filter("failed").select(*CALL_KEY, "brief"), "catalog calls failed"
    )
    return call_log


def _with_documents(
    items: DataFrame, table: str, id_column: str, responses: DataFrame
) -> DataFrame:
    """Enrich datasets or reports with their response documents and call errors."""
    schema = StructType.fromDDL(SCHEMAS[table])
    datasource_json, objects_json, layout_json = (
        F.expr(f"max(response) FILTER (WHERE call_name = '{name}')")
        for name in _DOCUMENT_CALLS
    )
    objects_type = StructType.fromDDL(SCHEMAS["reports"])[
        "listed_objects"
    ].dataType.simpleString()
    documents = (
        responses.filter(f"call_name IN {_DOCUMENT_CALLS} OR failed")
        .groupBy(F.col("item_id").alias(id_column))
        .agg(
            datasource_json.alias("datasource_json"),
            decode_json(objects_json, objects_type).alias("listed_objects"),
            layout_json.alias("layout_json"),
            F.expr("""sort_array(collect_set(struct(call_name, error_text))
                                 FILTER (WHERE failed)) AS scan_errors"""),
        )
    )
    base_items = items.drop("datasource_json", "layout_json")
    return base_items.join(documents, id_column, "left").select(*schema.names)


def _build_call_log(responses: DataFrame) -> DataFrame:
    return (
        responses.groupBy(*CALL_KEY)
        .agg(
            F.expr("coalesce(sum(octet_length(response)), 0) AS response_bytes"),
            F.bool_or("failed").alias("failed"),
            F.min("error_text").alias("error_text"),
        )
        .withColumn("brief", error_brief("error_text"))
    )
