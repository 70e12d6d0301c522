"""Streaming counts of sheet download successes, rate limits and timeouts per six-hour window."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stocktake.sources.merged_table import MergedTable
from stocktake.sources.sinks import OutputFolder
from stocktake.streaming.merging import merge_stream

PERIOD = "6 hours"

_HEALTH_SCHEMA = """
    period_start timestamp_ntz, attempts bigint, succeeded bigint, rate_limited bigint,
    timed_out bigint, other_errors bigint"""


def table(output: OutputFolder) -> MergedTable:
    """Return the target table: one row per window, versioned by the monotonic `attempts` count."""
    path = output.path("download_health")
    key = "period_start"
    return MergedTable(
        output.spark, path, _HEALTH_SCHEMA, [key], ["attempts"], buckets=1, month_of=key
    )


def start(
    downloads_df: DataFrame, output: OutputFolder, interval: str | None = None
) -> StreamingQuery:
    """Start the streaming query that upserts download counts per window.

    There is deliberately no watermark, so duplicates are dropped and late rows are counted in their
    event-time window however late they arrive. The cost is one ID per download in the on-disk
    state store.
    """
    counts_df = (
        downloads_df.select("download_id", "fetched_at", "http_status")
        .dropDuplicates(["download_id"])
        .groupBy(F.window("fetched_at", PERIOD)["start"].alias("period_start"))
        .agg(
            F.expr("count(*) AS attempts"),
            F.expr("count_if(http_status = 200) AS succeeded"),
            F.expr("count_if(http_status = 429) AS rate_limited"),
            F.expr("count_if(http_status IS NULL) AS timed_out"),
            F.expr("count_if(http_status NOT IN (200, 429)) AS other_errors"),
        )
    )
    return merge_stream(counts_df, table(output), interval)
