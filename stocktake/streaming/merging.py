"""Upsert a stream into a `MergedTable`."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from stocktake.sources.merged_table import MergedTable
from stocktake.sources.scratch import materialize, temporary_tables

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def merge_stream(
    stream_df: DataFrame,
    table: MergedTable,
    interval: str | None = None,
    prepare: Callable[[DataFrame], DataFrame] = lambda batch_df: batch_df,
) -> StreamingQuery:
    """Start a query that applies `prepare` to each micro-batch and merges it into the table.

    With a trigger `interval` such as "5 minutes", the query keeps running; otherwise it processes
    the available data and stops. The checkpoint is stored next to the table, so a restart resumes
    where it left off. Merging is idempotent, so replaying a batch after a crash is safe. State is
    unbounded without a watermark, so it is kept in RocksDB rather than on the executor heap.
    """

    def merge_batch(batch_df: DataFrame, _: int) -> None:
        with temporary_tables(batch_df.sparkSession):
            table.merge(materialize(prepare(batch_df), "batch"))

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{table.path}_progress")
        .foreachBatch(merge_batch)
        .trigger(**trigger)
    )
    # A query copies the session config on start, so the provider can be restored afterwards.
    conf = stream_df.sparkSession.conf
    original_provider = conf.get(_STATE_STORE_PROVIDER_KEY)
    conf.set(_STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER)
    try:
        return writer.start()
    finally:
        conf.set(_STATE_STORE_PROVIDER_KEY, original_provider)
