"""Shared DataFrame helpers for intermediate tables, size-aware lookup joins and row numbering."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from math import ceil
from threading import Lock

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.operators.common import salted_join
from stocktake.sources.paths import resolve_path
from stocktake.sources.scratch import scratch_path

BROADCAST_BYTES = 16 * 2**20
TASK_BYTES = 16 * 2**20

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Some tables have rows of several megabytes. Small row groups bound reader memory usage.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 * 2**20),
    "parquet.page.size.row.check.min": "1",
}


class _ShuffleCleanupState(dict):
    """Maps each session to its count of active `releasing_shuffles` contexts and original setting."""

    def __init__(self) -> None:
        self.lock = Lock()

    def __reduce__(self) -> tuple:
        """Pickle as an empty dict, so this driver-only state is not shipped with task closures."""
        return dict, ()


_shuffle_cleanup_state = _ShuffleCleanupState()


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each action in this context as soon as it completes.

    The setting is session-wide. Contexts may overlap across threads; the last to exit restores the
    original value. Concurrent jobs may have to recompute a shuffle.
    """
    with _shuffle_cleanup_state.lock:
        ref_count, original_setting = _shuffle_cleanup_state.get(spark) or (
            0,
            spark.conf.get(_SHUFFLE_CLEANUP_KEY),
        )
        _shuffle_cleanup_state[spark] = ref_count + 1, original_setting
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        with _shuffle_cleanup_state.lock:
            ref_count, original_setting = _shuffle_cleanup_state.pop(spark)
            if ref_count > 1:
                _shuffle_cleanup_state[spark] = ref_count - 1, original_setting
            else:
                spark.conf.set(_SHUFFLE_CLEANUP_KEY, original_setting)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and return a DataFrame that reads it."""
    with releasing_shuffles(df.sparkSession):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` in the shared checkpoint directory, so it survives executor loss."""
    return write_table(df, scratch_path(df.sparkSession, label))


def reduce_partitions(df: DataFrame, n_bytes: int = 0) -> DataFrame:
    """Coalesce small data (ids, counts, samples), since shuffles are sized for full texts.

    If the input size `n_bytes` is given, each task reads at most about `TASK_BYTES`.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cores = spark.sparkContext.defaultParallelism
    return df.coalesce(max(shuffle_partitions // 16, cores, ceil(n_bytes / TASK_BYTES)))


def materialize_compacted(df: DataFrame, label: str, n_bytes: int = 0) -> DataFrame:
    """Materialize `df` like `stored`, coalescing first to write fewer files."""
    return stored(reduce_partitions(df, n_bytes), label)


@contextmanager
def stored_meanwhile(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Materialize a large temporary table like `stored`, and delete it when the context exits."""
    path = scratch_path(df.sparkSession, label)
    try:
        yield write_table(df, path)
    finally:
        file_system, location = resolve_path(df.sparkSession, path)
        file_system.delete(location, True)


def can_broadcast(df: DataFrame) -> bool:
    """Return whether a materialized table's estimated size is within `BROADCAST_BYTES`."""
    size_bytes = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    return size_bytes <= BROADCAST_BYTES


def with_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Join facts to a materialized lookup table, broadcasting it if it fits in `BROADCAST_BYTES`.

    Larger lookups use a shuffle join. For skewed keys, pass the fact columns to salt on as
    `spread_by`.
    """
    if can_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(keys), how)
    if spread_by:
        return salted_join(facts, lookup, keys, spread_by, how)
    return facts.join(lookup, list(keys), how)


def numbered(df: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    """Add a global zero-based row number in the given order, without a single-partition sort.

    Range partitions are sorted and numbered independently; only their row counts are collected.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    indexed_df = stored(
        sorted_df.withColumn(name, F.monotonically_increasing_id()), "numbered"
    )
    partition_id = F.shiftright(name, 33).cast("int")
    local_index = F.col(name) % 2**33
    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = np.cumsum(
        [0, *(row_counts.get(i, 0) for i in range(max(row_counts, default=0)))]
    )
    return indexed_df.withColumn(
        name, F.get(F.lit(offsets), partition_id) + local_index
    )


def uniform(seed: int, *columns: Column | str) -> Column:
    """Return a deterministic pseudorandom value in [0, 1) by hashing the seed and the columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 11) / float(2**53)
