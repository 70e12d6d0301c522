"""Find reports that would break in the warehouse because a required column is not migrated.

Formula dependencies are traversed once per dataset and displayed field, not once per report, so
the traversal cost does not grow with the number of reports that share a dataset.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.functions.names import build_qualified_name
from stocktake.operators.common import salted_join, splittable_join
from stocktake.operators.estate.lineage import formula_edges
from stocktake.operators.graphs import algorithms as graphs

_COLUMN_KEY = ["dataset_id", "column_name"]
_REFERENCE_KEY = ["dataset_id", "full_reference"]


def get_report_fields(extracted_reports: DataFrame, datasets: DataFrame) -> DataFrame:
    """Return the `fields` each report displays, or null if its dataset was not scanned."""
    scanned_datasets = datasets.selectExpr("dataset_id", "true AS is_scanned")
    fields_expr = "array_distinct(filter(objects, one -> one.object_type <> 'Table').full_reference)"
    reports = extracted_reports.selectExpr(
        "report_id", "dataset_id", f"{fields_expr} AS fields"
    )
    return salted_join(
        reports, scanned_datasets, ["dataset_id"], ["report_id"], "left"
    ).selectExpr(
        "report_id",
        "dataset_id",
        "if(is_scanned, coalesce(fields, array()), NULL) AS fields",
    )


def get_stored_columns(features: DataFrame, migrated_columns: DataFrame) -> DataFrame:
    """Return each stored column's qualified `column_name` and whether it is migrated (`keeps`)."""
    stored = features.filter("object_type = 'column'").select(
        "dataset_id", build_qualified_name("table_name", "object_name"), F.lit(False)
    )
    migrated = migrated_columns.select(
        "dataset_id", build_qualified_name("table_name", "column_name"), F.lit(True)
    )
    combined = stored.union(migrated).toDF(*_COLUMN_KEY, "keeps")
    return combined.groupBy(*_COLUMN_KEY).agg(F.max("keeps").alias("keeps"))


def get_required_columns(
    reports: DataFrame, dependencies: DataFrame, columns: DataFrame
) -> DataFrame:
    """Return one row per report and required stored column; `is_direct` flags direct references."""
    report_fields = reports.select(
        "report_id", "dataset_id", F.explode("fields").alias("full_reference")
    )
    distinct_fields = report_fields.select(*_REFERENCE_KEY).distinct()
    edges = formula_edges(dependencies)
    computed_fields = distinct_fields.toDF("graph", "source").join(
        edges, ["graph", "source"], "left_semi"
    )
    paths = graphs.hops_from_each(
        edges.unionByName(graphs.marker_links(computed_fields, "graph", "source"))
    )
    reachable = distinct_fields.withColumn(
        "column_name", F.col("full_reference")
    ).union(paths.filter("hops > 0").select("graph", "start", "node"))
    required_columns = splittable_join(reachable, columns, _COLUMN_KEY)
    return (
        splittable_join(report_fields, required_columns, _REFERENCE_KEY)
        .groupBy("report_id", *_COLUMN_KEY, "keeps")
        .agg(F.expr("max(column_name = full_reference) AS is_direct"))
    )


def assess_report_readiness(
    reports: DataFrame, required_columns: DataFrame
) -> DataFrame:
    """Assign each report a `status`: "no_dataset", "no_fields", "blocked" or "ready"."""
    counts = required_columns.groupBy("report_id").agg(
        F.expr("count(*) AS needed_count"),
        F.expr(
            "sort_array(collect_list(if(keeps, NULL, column_name))) AS missing_columns"
        ),
        F.expr("count_if(NOT keeps AND NOT is_direct) AS indirect_count"),
    )
    defaults = {
        "needed_count": "0",
        "missing_columns": "array()",
        "indirect_count": "0",
    }
    return reports.join(counts, "report_id", "left").selectExpr(
        "report_id",
        "dataset_id",
        """CASE WHEN fields IS NULL THEN 'no_dataset'
                WHEN size(fields) = 0 THEN 'no_fields'
                WHEN size(missing_columns) > 0 THEN 'blocked'
                ELSE 'ready' END AS status""",
        *[
            f"if(size(fields) > 0, coalesce({name}, {default}), NULL) AS {name}"
            for name, default in defaults.items()
        ],
    )


def find_blocking_columns(required_columns: DataFrame) -> DataFrame:
    """Count the reports each unmigrated column blocks, and those where it is the only blocker."""
    missing = required_columns.filter("NOT keeps")
    sole_blocker_flags = missing.groupBy("report_id").agg(
        F.expr("count(*) = 1 AS is_alone")
    )
    return (
        missing.join(sole_blocker_flags, "report_id")
        .groupBy(*_COLUMN_KEY)
        .agg(
            F.expr("count(*) AS blocked_reports"),
            F.expr("count_if(is_direct) AS naming_reports"),
            F.expr("count_if(is_alone) AS freed_reports"),
        )
    )
