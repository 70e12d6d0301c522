"""Map model column data types to warehouse types."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stocktake.functions.text import strip

DEFAULT_TYPE = "VARCHAR(255)"

# Model data types mapped to T-SQL types. Spelling and spacing are significant in keys and values.
EXACT_TYPES = {
    "Int64": "BIGINT",
    "Int32": "INT",
    "Integer": "INT",
    "Whole Number": "INT",
    "NUMERIC": "NUMERIC(18, 2)",
    "Fixed DECIMAL Number": "NUMERIC(18, 2)",
    "Currency": "NUMERIC(19, 4)",
    "Double": "NUMERIC(18,2)",
    "Percentage": "NUMERIC(18,2)",
    "String": "VARCHAR(255)",
    "Variant": "VARCHAR(255)",
    "Unknown": "VARCHAR(255)",
    "Text": "VARCHAR(8000)",
    "Large Text": "VARCHAR(MAX)",
    "DateTime": "DATETIME2(6)",
    "DateTimeZone": "DATETIME2(6)",
    "Date": "DATE",
    "Time": "TIME(6)",
    "Boolean": "BIT",
    "True/False": "BIT",
    "Binary": "VARBINARY(MAX)",
    "Guid": "UNIQUEIDENTIFIER",
}

# Fallback patterns, matched against the lowercased type name. The first match is used.
INFERRED_TYPES = {
    "int|whole": "INT",
    "number|currency": "NUMERIC(18, 2)",
    "double|float": "FLOAT",
    "text|string": "VARCHAR(255)",
    "(?s)date.*time|time.*date": "DATETIME2",
    "date": "DATE",
    "bool": "BIT",
}


def warehouse_type(data_type: Column | str) -> Column:
    """Map a model data type to a T-SQL type. Unknown and null types map to `DEFAULT_TYPE`."""
    exact_type_map = F.map_from_arrays(
        F.lit(list(EXACT_TYPES)), F.lit(list(EXACT_TYPES.values()))
    )
    lowercase_type = F.lower(data_type)
    inferred_types = [
        F.when(lowercase_type.rlike(pattern), sql_type)
        for pattern, sql_type in INFERRED_TYPES.items()
    ]
    return F.coalesce(
        F.try_element_at(exact_type_map, strip(data_type)),
        *inferred_types,
        F.lit(DEFAULT_TYPE)
    )
