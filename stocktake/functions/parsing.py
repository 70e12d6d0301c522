"""Strict string parsers. Invalid values become null instead of failing the job.

Spark's casts are too lenient for dirty input: they parse "12d" as 12 and "2025" as a date. Each
parser therefore validates the format before casting.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stocktake.functions.text import extract_first_match

DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
INTEGER_PATTERN = r"[+-]?[0-9]++"
ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def _finite_or_null(number: Column) -> Column:
    """Replace infinities with null using inf * 0 = NaN. Branchless, so `number` is parsed once."""
    return F.nanvl(number + number * 0.0, F.lit(None))


def cell_number(text: Column | str) -> Column:
    """Parse a manually entered number such as " 1,250 " or "4.5e3" as a finite double."""
    numeric_text = extract_first_match(
        F.replace(text, F.lit(",")), rf"(?U)\A\s*+({DECIMAL_PATTERN})\s*+\z"
    )
    return _finite_or_null(numeric_text.cast("double"))


def header_date(text: Column | str) -> Column:
    """Parse a column header such as "Sep-05-25" as a date. Years 69-99 map to 1969-1999."""
    header = extract_first_match(text, r"\A([A-Za-z]{3}-[0-9]{1,2}-[0-9]{2})\z")
    year = F.substring_index(header, "-", -1)
    century = F.when(year >= "69", "-19").otherwise("-20")
    return F.try_to_date(
        F.concat(F.substring_index(header, "-", 2), century, year), "MMM-d-yyyy"
    )


def iso_date(text: Column | str) -> Column:
    """Parse a date in strict yyyy-mm-dd format, for years 1 to 9999."""
    return extract_first_match(text, rf"\A *+({ISO_DATE_PATTERN}) *+\z").try_cast(
        "date"
    )


def whole_number(text: Column | str) -> Column:
    """Parse ASCII digits with an optional sign as a 64-bit integer."""
    return extract_first_match(text, rf"\A *+({INTEGER_PATTERN}) *+\z").try_cast(
        "bigint"
    )


def decimal_number(text: Column | str) -> Column:
    """Parse a number in decimal or scientific notation as a finite double."""
    return _finite_or_null(
        extract_first_match(text, rf"\A *+({DECIMAL_PATTERN}) *+\z").cast("double")
    )
