"""Check referential integrity on staged rows, since warehouse tables have no key constraints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.operators.common import salted_join, splittable_join
from stocktake.operators.estate.features import TABLE_KEY
from stocktake.sources.scratch import materialize

_COLUMN_KEY = [*TABLE_KEY, "column_no"]
_FROM, _TO = (["dataset_id", f"{side}_table", f"{side}_no"] for side in ("from", "to"))
_ENDPOINT_COLUMNS = [*_FROM, *_TO[1:]]
_COUNT_COLUMNS = [
    "from_rows",
    "blank_rows",
    "orphan_rows",
    "orphan_keys",
    "duplicate_keys",
]


def _with_staging_positions(
    relationships: DataFrame, staging_columns: DataFrame
) -> DataFrame:
    """Add staging column positions `from_no` and `to_no`, using the first for duplicate names."""
    columns = staging_columns.groupBy(*TABLE_KEY, "column_name").agg(F.min("column_no"))
    for side in ("from", "to"):
        join_keys = ["dataset_id", f"{side}_table", f"{side}_column"]
        positions = columns.toDF(*join_keys, f"{side}_no")
        relationships = splittable_join(relationships, positions, join_keys, "left")
    return relationships


def _value_counts(column_pairs: DataFrame, staging_rows: DataFrame) -> DataFrame:
    """Count occurrences of each `value` per key column, treating empty strings as null."""
    key_columns = (
        column_pairs.select(*_FROM).union(column_pairs.select(*_TO)).toDF(*_COLUMN_KEY)
    )
    key_positions = key_columns.groupBy(*TABLE_KEY).agg(
        F.collect_set("column_no").alias("column_nos")
    )
    return (
        salted_join(staging_rows, key_positions, TABLE_KEY, spread_by=["row_id"])
        .withColumn("column_no", F.explode("column_nos"))
        .groupBy(
            *_COLUMN_KEY,
            F.expr("nullif(get(cells, try_cast(column_no AS int)), '') AS value"),
        )
        .count()
    )


def check_keys(
    relationships: DataFrame, staging_columns: DataFrame, staging_rows: DataFrame
) -> DataFrame:
    """Return each relationship's `status` and its row, blank, orphan and duplicate key counts.

    Values are compared as exact strings. Staged rows are scanned once and pre-aggregated to counts
    per value, so neither a large table nor a hot key is concentrated in a single task.
    """
    resolved = materialize(
        _with_staging_positions(relationships, staging_columns), "relationships"
    )
    is_staged = "from_no IS NOT NULL AND to_no IS NOT NULL"
    column_pairs = resolved.filter(is_staged).select(*_ENDPOINT_COLUMNS).distinct()
    value_counts = materialize(_value_counts(column_pairs, staging_rows), "key-values")
    lookup_keys = value_counts.filter("value IS NOT NULL").toDF(
        *_TO, "value", "holders"
    )

    is_orphan = "value IS NOT NULL AND holders IS NULL"
    foreign_key_counts = (
        splittable_join(value_counts.toDF(*_FROM, "value", "n"), column_pairs, _FROM)
        .join(lookup_keys, [*_TO, "value"], "left")
        .groupBy(*_ENDPOINT_COLUMNS)
        .agg(
            F.expr("sum(n) AS from_rows"),
            F.expr("sum(n) FILTER (WHERE value IS NULL) AS blank_rows"),
            F.expr(f"sum(n) FILTER (WHERE {is_orphan}) AS orphan_rows"),
            F.expr(f"count_if({is_orphan}) AS orphan_keys"),
        )
    )
    duplicate_counts = (
        lookup_keys.filter("holders > 1")
        .groupBy(*_TO)
        .agg(F.count("*").alias("duplicate_keys"))
    )
    return (
        resolved.join(foreign_key_counts, _ENDPOINT_COLUMNS, "left")
        .join(duplicate_counts, _TO, "left")
        .selectExpr(
            "relationship_id",
            "dataset_id",
            f"""CASE WHEN NOT ({is_staged}) THEN 'not_staged'
                     WHEN orphan_rows > 0 OR duplicate_keys > 0 THEN 'broken'
                     ELSE 'sound' END AS status""",
            *[
                f"if({is_staged}, coalesce({name}, 0), NULL) AS {name}"
                for name in _COUNT_COLUMNS
            ],
        )
    )
