"""Intermediate results, kept in the shared folder that `spark.checkpoint.dir` names.

They outlive any executor. Those of a batch job stay, as a returned DataFrame may still read them;
give the folder a retention rule.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from stocktake.sources.paths import resolve_path

# Paths written by `materialize` within the current `temporary_tables` block.
_scratch_paths: ContextVar[list[str]] = ContextVar("written")


def _checkpoint_folder(spark: SparkSession) -> str:
    """Return this application's subfolder of the shared checkpoint folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not checkpoint_dir and sc.master.split("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(checkpoint_dir or tempfile.mkdtemp(prefix="stocktake-"))
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared checkpoint folder."""
    return f"{_checkpoint_folder(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame and truncate its lineage, for iteration or reuse."""
    _checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, label: str = "step") -> DataFrame:
    """Write a DataFrame to a scratch Parquet table and read it back, truncating its lineage.

    Unlike `checkpoint`, this allows column pruning and gives Spark accurate size statistics for
    choosing between broadcast and shuffle joins.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    _scratch_paths.get([]).append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the tables that `materialize` created within the block."""
    token = _scratch_paths.set([])
    try:
        yield
    finally:
        for path in _scratch_paths.get():
            file_system, hadoop_path = resolve_path(spark, path)
            file_system.delete(hadoop_path, True)
        _scratch_paths.reset(token)
