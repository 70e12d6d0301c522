"""Apply a load query, defined as a list of steps, to a staging table of string columns.

Each step is a JSON-compatible mapping:

    {"step": "select", "columns": ["a", "b"]}
    {"step": "filter", "condition": "a <> ''"}
    {"step": "replace", "column": "a", "old": " Province", "new": ""}
    {"step": "add", "column": "c", "expression": "a || ' / ' || b"}
    {"step": "rename", "names": {"a": "region"}}
    {"step": "convert", "types": {"b": "integer"}}

Conditions and expressions are Spark SQL. Any list of steps executes in a single scan.
"""

from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktake.functions.names import column_named
from stocktake.functions.parsing import decimal_number, iso_date, whole_number

Step = Mapping[str, Any]

CONVERSIONS = {
    "text": lambda text: text,
    "date": iso_date,
    "integer": whole_number,
    "number": decimal_number,
}


def _resolve_column(df: DataFrame, name: str) -> Column:
    if name not in df.columns:
        raise ValueError(
            f"No column {name!r} at this step; there are: {', '.join(df.columns)}"
        )
    return column_named(name)


def _select(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*[_resolve_column(df, name) for name in columns])


def _filter(df: DataFrame, condition: str) -> DataFrame:
    return df.filter(condition)


def _replace(df: DataFrame, column: str, old: str, new: str) -> DataFrame:
    return df.withColumn(
        column, F.replace(_resolve_column(df, column), F.lit(old), F.lit(new))
    )


def _add(df: DataFrame, column: str, expression: str) -> DataFrame:
    return df.withColumn(column, F.expr(expression))


def _rename(df: DataFrame, names: dict[str, str]) -> DataFrame:
    renamed = {old: _resolve_column(df, old).alias(new) for old, new in names.items()}
    return df.select(
        *[renamed.get(name, _resolve_column(df, name)) for name in df.columns]
    )


def _convert(df: DataFrame, types: dict[str, str]) -> DataFrame:
    if unknown_types := set(types.values()) - set(CONVERSIONS):
        raise ValueError(
            f"Unknown types {sorted(unknown_types)}; choose from {', '.join(CONVERSIONS)}"
        )
    return df.withColumns(
        {
            name: CONVERSIONS[dtype](_resolve_column(df, name).cast("string"))
            for name, dtype in types.items()
        }
    )


_STEPS = {
    "select": _select,
    "filter": _filter,
    "replace": _replace,
    "add": _add,
    "rename": _rename,
    "convert": _convert,
}


def apply_steps(df: DataFrame, steps: Iterable[Step]) -> DataFrame:
    """Apply the steps in order. Values that fail conversion become null; their rows are kept."""
    for step in steps:
        kwargs = dict(step)
        step_type = kwargs.pop("step", None)
        if step_type not in _STEPS:
            raise ValueError(
                f"Unknown step {step_type!r}; choose from {', '.join(_STEPS)}"
            )
        df = _STEPS[step_type](df, **kwargs)
    return df
