"""A partitioned Parquet table that supports upserts of versioned rows."""

import re
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from stocktake.operators.common import greatest_per_key
from stocktake.sources.paths import exists, read_text, write_text
from stocktake.sources.sinks import empty_table

# Compact a partition after this many writes to remove superseded rows.
COMPACT_AFTER = 8

# Up to this many rows, a batch's write time is dominated by the overhead of opening files.
SMALL_BATCH_ROWS = 2_000_000


@dataclass(frozen=True)
class MergedTable:
    """Merge-on-read table that keeps the row with the highest `version` for each value of `keys`.

    A merge appends its batch without reading the table, and a read deduplicates to the latest row
    per key. Taking the maximum is order-independent and idempotent, so late or duplicate batches
    are safe and an interrupted merge can be rerun. Only one job may write at a time.

    Rows are partitioned by a hash of the `bucket_by` keys (default: all keys) and, if set, by the
    month of the `month_of` key. Partitions are compacted independently. If `buckets`, `bucket_by`
    or `month_of` changes, reads stay correct, but a key's last row in its old partition is never
    removed.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    version: Sequence[str]
    buckets: int = 16
    bucket_by: Sequence[str] = ()
    month_of: str | None = None

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        stored_df = self._stored()
        if self._is_compacting():
            stored_df = stored_df.unionByName(self._stored(self._draft))
        return greatest_per_key(stored_df.drop("part"), self.keys, self.version)

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch: insert new keys and update those for which it has a newer version."""
        if self._is_compacting():
            self._finish_compaction()
        batch = batch.withColumn("part", self._part())
        # Safe to collect: at most one row per bucket and month.
        row_counts = dict(batch.groupBy("part").count().collect())
        columns = empty_table(self.spark, self.schema).columns
        latest_df = greatest_per_key(
            batch.select(*columns, "part"), self.keys, self.version
        )
        is_small = sum(row_counts.values()) <= SMALL_BATCH_ROWS
        _partitioned_writer(latest_df, is_small).mode("append").parquet(self.path)

        write_counts = self._writes() + Counter(row_counts.keys())
        to_compact = [
            part for part in row_counts if write_counts[part] >= COMPACT_AFTER
        ]
        if to_compact:
            self._compact(to_compact)
        # Save the counts last so that retrying an interrupted merge compacts the re-appended rows.
        lines = [
            f"{part} {1 if part in to_compact else n}\n"
            for part, n in write_counts.items()
        ]
        write_text(self.spark, f"{self.path}_writes", "".join(lines))

    def _part(self) -> Column:
        bucket = F.pmod(F.xxhash64(*(self.bucket_by or self.keys)), F.lit(self.buckets))
        month = (
            F.date_format(self.month_of, "yyyy-MM") if self.month_of else F.lit("all")
        )
        return F.concat_ws("_", month, bucket)

    def _stored(self, path: str | None = None) -> DataFrame:
        path = path or self.path
        schema = f"{self.schema}, part string"
        if not exists(self.spark, path):
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(path)

    def _writes(self) -> Counter:
        """Return the write count per partition. A lost count only delays compaction."""
        entries = re.findall(
            r"(\S+) (\d+)\n", read_text(self.spark, f"{self.path}_writes") or ""
        )
        return Counter({part: int(count) for part, count in entries})

    @property
    def _draft(self) -> str:
        return f"{self.path}_compacted"

    def _is_compacting(self) -> bool:
        return read_text(self.spark, f"{self._draft}_state") == "replacing"

    def _compact(self, partitions: list[str]) -> None:
        """Replacing partitions is not atomic, so their rows are first saved as a draft."""
        df = self._stored().filter(F.col("part").isin(partitions))
        greatest_per_key(df, self.keys, self.version).write.mode("overwrite").parquet(
            self._draft
        )
        write_text(self.spark, f"{self._draft}_state", "replacing")
        self._finish_compaction()

    def _finish_compaction(self) -> None:
        writer = _partitioned_writer(self._stored(self._draft)).mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(self.path)
        write_text(self.spark, f"{self._draft}_state", "replaced")


def _partitioned_writer(df: DataFrame, is_small: bool = False) -> DataFrameWriter:
    """Return a writer that emits few files per partition but splits large partitions across tasks.

    Rebalancing is based on size in bytes, so it would write a small batch in a single task.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    balanced_df = (
        df.repartition(parallelism, "part")
        if is_small
        else df.hint("rebalance", "part")
    )
    return balanced_df.write.partitionBy("part")
