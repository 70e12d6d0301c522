"""Helpers to write small input tables, run the reference SQL and compare results."""

import math
from collections import Counter
from collections.abc import Iterable
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stocktake.queries.plain_sql import build_sql
from stocktake.sources.tables import SCHEMAS


def build_arrow_table(schema: str, rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from a DDL schema or input table name, padding short rows with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from a DDL schema or input table name, padding short rows with nulls."""
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    return spark.createDataFrame(build_arrow_table(schema, rows), spark_schema)


def write_input_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write every input table to the folder as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            build_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]):
    """Temporarily override Spark session config, restoring it on exit."""
    original_conf = {name: spark.conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


def run_sql(statement: str, folder: str) -> pa.Table:
    """Run a SQL statement in DuckDB against the Parquet tables in the folder."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(connection.sql(statement))


def run_reference_query(name: str, folder: str) -> pa.Table:
    """Run the named query's reference SQL in DuckDB against the tables in the folder."""
    return run_sql(build_sql(name), folder)


def _lists_to_tuples(value):
    if isinstance(value, dict):
        return tuple(map(_lists_to_tuples, value.values()))
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value


def _to_sort_key(value):
    if isinstance(value, tuple):
        return tuple(map(_to_sort_key, value))
    return f"{value + 0.0:.5g}" if isinstance(value, float) else repr(value)


def _is_close(one, other) -> bool:
    if isinstance(one, tuple) and isinstance(other, tuple):
        return len(one) == len(other) and all(map(_is_close, one, other))
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-6)
    return one == other


def get_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return the rows as nested tuples in a deterministic order."""
    arrow_table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(map(_lists_to_tuples, arrow_table.to_pylist()), key=repr)


def assert_rows(result: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the result contains exactly the expected rows, in any order."""
    got = Counter(get_sorted_rows(result))
    want = Counter(expected)
    assert (
        got == want
    ), f"extra: {list(got - want)[:5]}, missing: {list(want - got)[:5]}"


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, tolerating float error from summation order."""
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    got = Counter(get_sorted_rows(actual))
    want = Counter(get_sorted_rows(expected))

    def exact_columns_first(row: tuple) -> str:
        return repr(
            ([cell for cell in row if not isinstance(cell, float)], _to_sort_key(row))
        )

    extra = sorted((got - want).elements(), key=exact_columns_first)
    missing = sorted((want - got).elements(), key=exact_columns_first)
    assert len(extra) == len(
        missing
    ), f"{len(extra)} extra {extra[:3]}, {len(missing)} missing {missing[:3]}"
    mismatches = [pair for pair in zip(extra, missing) if not _is_close(*pair)]
    assert not mismatches, f"{len(mismatches)} rows differ: {mismatches[:3]}"
