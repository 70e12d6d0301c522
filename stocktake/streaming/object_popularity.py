"""Count the reports that use each table, column and measure as report definitions arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stocktake.operators.estate import report_usage
from stocktake.sources.merged_table import MergedTable
from stocktake.sources.sinks import OutputFolder
from stocktake.streaming.merging import merge_stream

_OBJECT_KEY = ["dataset_id", "object_type", "full_reference"]
_POPULARITY_SCHEMA = (
    "dataset_id string, object_type string, full_reference string, report_count bigint"
)


def table(output: OutputFolder) -> MergedTable:
    """Return the target table: one row per object, versioned by the monotonic `report_count`."""
    path = output.path("object_popularity")
    return MergedTable(
        output.spark, path, _POPULARITY_SCHEMA, _OBJECT_KEY, ["report_count"]
    )


def start(
    reports: DataFrame,
    workspaces: DataFrame,
    output: OutputFolder,
    interval: str | None = None,
) -> StreamingQuery:
    """Start counting object usage from the `reports` stream and the static `workspaces` table.

    Objects are deduplicated within each report row, so the counts are the only streaming state.
    """
    analysed_df = report_usage.extract_analysed_reports(
        reports.filter("dataset_id IS NOT NULL"), workspaces
    )
    usage_df = report_usage.object_usage(analysed_df)
    counts_df = usage_df.groupBy(*_OBJECT_KEY).agg(F.count("*").alias("report_count"))
    return merge_stream(counts_df, table(output), interval)
