"""Readers for the tables of a corpus folder, and the train/holdout split."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.sources.tables import repartition_for_parsing


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read `<folder>/<name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table, repartitioned so that even a small corpus uses every core."""
    return repartition_for_parsing(read_table(spark, folder, "documents"), "doc_id")


def held_out(folds: int = 4, fold: int = 2) -> Column:
    """Return a predicate for the holdout fold. Fold assignment depends only on `doc_id`."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False)
    )
