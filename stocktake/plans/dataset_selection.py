"""Select the datasets a job processes. Only None selects all datasets."""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.operators.key_filters import KeySet
from stocktake.plans.running import log_findings
from stocktake.sources.scratch import materialize

# An iterable of ids, a DataFrame with a `dataset_id` column, or None for all datasets.
DatasetIds = Iterable[str] | DataFrame | None

# Maximum number of ids for predicate pushdown, which lets a Parquet scan skip row groups.
PUSHED_IDS = 1_000


@dataclass(frozen=True)
class Selection:
    """Distinct dataset `ids` to process (None for all). Short lists are also kept in `listed`."""

    ids: DataFrame | None = None
    listed: tuple[str, ...] = ()

    @classmethod
    def of(cls, spark: SparkSession, dataset_ids: DatasetIds) -> "Selection":
        """Validate the ids and build a selection before the job reads or overwrites anything.

        A list with no ids is most likely a mistake and is rejected. An empty DataFrame is a valid
        query result and selects nothing. Null ids are ignored.
        """
        if dataset_ids is None:
            return cls()
        if isinstance(dataset_ids, DataFrame):
            ids_df = (
                dataset_ids.selectExpr("string(dataset_id) AS dataset_id")
                .dropna()
                .distinct()
            )
            return cls(materialize(ids_df, "selection"))
        if isinstance(dataset_ids, str):
            raise TypeError(f"Give a list of dataset ids, such as [{dataset_ids!r}]")
        unique_ids = tuple(sorted(set(dataset_ids) - {None}))
        if not unique_ids:
            raise ValueError("The list of datasets is empty; name at least one")
        ids_df = spark.createDataFrame(
            pa.table({"dataset_id": pa.array(unique_ids, pa.string())})
        )
        return cls(ids_df, unique_ids if len(unique_ids) <= PUSHED_IDS else ())

    @property
    def is_all(self) -> bool:
        """Whether all datasets are selected."""
        return self.ids is None

    @cached_property
    def _keys(self) -> KeySet:
        return KeySet(self.ids)

    def narrow(self, df: DataFrame) -> DataFrame:
        """Filter `df` to the selected datasets at scan time."""
        if self.listed:
            return df.filter(F.col("dataset_id").isin(*self.listed))
        return df if self.is_all else self._keys.keep(df)

    def covered(self, known_datasets: DataFrame) -> DataFrame:
        """Return the requested ids, or every known id if all datasets are selected."""
        return known_datasets.select("dataset_id") if self.is_all else self.ids

    def warn_of_absent(self, df: DataFrame, record_type: str) -> None:
        """Warn about requested datasets with no rows in `df`, which may indicate a mistyped id."""
        if not self.is_all:
            missing_ids = self.ids.join(
                df.select("dataset_id").distinct(), "dataset_id", "left_anti"
            )
            log_findings(missing_ids, f"selected datasets have no {record_type}")
