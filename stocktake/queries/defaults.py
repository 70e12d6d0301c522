"""Defaults shared by the predefined queries."""

from datetime import date

from pyspark.sql import SparkSession

from stocktake.sources.scratch import scratch_path
from stocktake.sources.sinks import OutputFolder

# A fixed date keeps results reproducible; the CLI uses the current date instead.
AS_OF = date(2025, 10, 31)


def create_scratch_output(spark: SparkSession) -> OutputFolder:
    """Return an empty output folder in the shared scratch space."""
    return OutputFolder(spark, scratch_path(spark, "output"))
