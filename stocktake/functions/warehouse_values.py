"""Cast staged strings to warehouse types, where the target type can vary per value."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from stocktake.functions.parsing import (
    TIME_PATTERN,
    cell_number,
    iso_date,
    whole_number,
)
from stocktake.functions.text import extract_first_match, null_if_empty, strip
from stocktake.functions.warehouse_types import EXACT_TYPES, INFERRED_TYPES

_GUID_PATTERN = r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}"


def _parse_decimal(text: Column, precision: int, scale: int) -> Column:
    """Parse a decimal, rounding half up. Tiny values become 0 to avoid expanding extreme exponents."""
    magnitude = F.abs(cell_number(text))
    numeric_text = strip(F.replace(text, F.lit(",")))
    bounded_text = F.when(magnitude < 1e-40, "0").when(magnitude < 1e40, numeric_text)
    return bounded_text.try_cast(f"decimal({precision}, {scale})")


def _cast_to_type(text: Column, sql_type: str) -> Column:
    match sql_type.split("(")[0], *map(int, re.findall(r"\b\d+", sql_type)):
        case "VARCHAR", length:
            return F.when(F.length(text) <= length, text)
        case ("VARCHAR",):
            return text
        case ("VARBINARY",):
            return text.cast("binary")
        case (("BIGINT" | "INT") as integer_type,):
            return whole_number(text).try_cast(integer_type)
        case ("FLOAT",):
            return cell_number(text)
        case "NUMERIC", precision, scale:
            return _parse_decimal(text, precision, scale)
        case ("DATE",):
            return iso_date(text)
        case "TIME", *_:
            return extract_first_match(text, rf"\A({TIME_PATTERN})\z")
        case "DATETIME2", *_:
            date_part = iso_date(
                extract_first_match(text, rf"\A(\S{{10}})(?: {TIME_PATTERN})?\z")
            )
            return F.when(date_part.isNotNull(), text.try_cast("timestamp_ntz"))
        case ("BIT",):
            return extract_first_match(text, r"(?i)\A(0|1|true|false)\z").cast(
                "boolean"
            )
        case ("UNIQUEIDENTIFIER",):
            return F.lower(extract_first_match(text, rf"\A({_GUID_PATTERN})\z"))
    raise ValueError(f"No conversion to {sql_type}")


def normalize_value(text: Column, sql_type: Column) -> Column:
    """Trim the text and replace empty strings with null, except for VARCHAR and VARBINARY."""
    return F.when(sql_type.startswith("VAR"), text).otherwise(
        null_if_empty(F.trim(text))
    )


def is_castable(text: Column, sql_type: str) -> Column:
    """Check whether a non-blank string can be cast to `sql_type`."""
    return _cast_to_type(normalize_value(text, F.lit(sql_type)), sql_type).isNotNull()


def to_warehouse_value(normalized_text: Column, sql_type: Column) -> Column:
    """Cast a `normalize_value` result to `sql_type`. Return a variant, or null if the cast fails."""
    value = F.when(normalized_text.isNull(), None)
    for supported_type in dict.fromkeys(
        [*EXACT_TYPES.values(), *INFERRED_TYPES.values()]
    ):
        value = value.when(
            sql_type == supported_type,
            _cast_to_type(normalized_text, supported_type).cast("variant"),
        )
    return value
