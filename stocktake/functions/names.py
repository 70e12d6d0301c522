"""Build and parse model object names, and sanitize them for use in tables, files and SQL."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stocktake.functions.text import strip

# Identifiers that report queries use as aliases, never as table names.
QUERY_ALIASES = ("subquery", "temp", "alias", "src", "tgt")


def build_qualified_name(table: Column | str, field: Column | str) -> Column:
    """Build `'table'[field]` in the catalog's format: unescaped, with a null table as empty."""
    return F.concat(
        F.lit("'"), F.coalesce(table, F.lit("")), F.lit("'["), field, F.lit("]")
    )


def table_of(name: Column | str) -> Column:
    """Extract the table from a qualified name. Unreliable if either part contains apostrophes."""
    return F.get(F.split(name, "'"), 1)


def field_of(name: Column | str) -> Column:
    """Extract the field from a qualified name. Unreliable if either part contains apostrophes."""
    return F.btrim(F.get(F.split(name, "'"), 2), F.lit("[]"))


def is_real_table(name: Column | str) -> Column:
    """Check that a table name is not a single-letter or well-known query alias."""
    return (F.length(name) > 1) & ~F.lower(name).isin(*QUERY_ALIASES)


def safe_column_name(name: Column | str) -> Column:
    """Lowercase a name and replace each run of punctuation and spaces with an underscore."""
    return F.regexp_replace(F.lower(strip(name)), r"[^\p{L}\p{N}_]+", "_")


def safe_file_part(name: Column | str) -> Column:
    """Remove punctuation other than `_` and `-` from a name and replace spaces with underscores."""
    sanitized = F.regexp_replace(name, r"(?U)[^\p{L}\p{N}\s_-]", "")
    return F.replace(strip(sanitized), F.lit(" "), F.lit("_"))


def bracketed(name: Column | str) -> Column:
    """Quote an identifier for T-SQL."""
    return F.concat(F.lit("["), F.replace(name, F.lit("]"), F.lit("]]")), F.lit("]"))


def column_named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
