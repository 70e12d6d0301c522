"""Writers for tables and CSV exports. Each overwrites only the named output it is given."""

import logging
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stocktake.sources.paths import exists, has_non_spark_files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class OutputFolder:
    """A job's output folder, with one subfolder per output.

    If `database` is set, saved tables are also registered by name in the session catalog.
    """

    spark: SparkSession
    root: str
    database: str | None = None

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.root}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the named output exists."""
        return exists(self.spark, self.path(name))

    def skips(self, name: str, is_empty: bool) -> bool:
        """Return whether to skip the write: the output is empty and has nothing to overwrite."""
        should_skip = is_empty and not self.has(name)
        if should_skip:
            log.warning("%s is empty and was not written", name)
        return should_skip

    def save(
        self,
        name: str,
        df: DataFrame,
        found_by: Sequence[str] = (),
        order: Sequence[str] = (),
    ) -> DataFrame:
        """Overwrite a Parquet table and return a DataFrame that reads it back.

        If `found_by` is set, rows are clustered by those columns and then sorted by `order`, so
        filters on them skip most row groups. Unlike a global sort, rebalancing needs no sampling
        pass, and it splits groups that are too large for one task.
        """
        if found_by:
            df = df.hint("rebalance", *found_by).sortWithinPartitions(*found_by, *order)
        writer = (
            df.write.mode("overwrite")
            .format("parquet")
            .option("path", self._target(name))
        )
        if self.database:
            writer.saveAsTable(f"{self.database}.{name}")
        else:
            writer.save()
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def read(self, name: str, schema: str) -> DataFrame:
        """Read the `schema` columns of a saved table. A table skipped as empty yields no rows."""
        if not self.has(name):
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.path(name))

    def export_csv(self, name: str, df: DataFrame, order: Sequence[str] = ()) -> None:
        """Overwrite a CSV export. Each part file has a header; file name order follows `order`."""
        (df.orderBy(*order) if order else df).write.csv(
            self._target(name),
            mode="overwrite",
            header=True,
            escape='"',
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
        )

    def _target(self, name: str) -> str:
        """Validate the name and return its path, raising if the path contains non-Spark files."""
        if not re.fullmatch(r"\w[\w.-]*", name):
            raise ValueError(f"Not a name for an output: {name!r}")
        if has_non_spark_files(self.spark, self.path(name)):
            raise FileExistsError(
                f"{self.path(name)} is not an earlier output; it was left alone"
            )
        return self.path(name)


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)
