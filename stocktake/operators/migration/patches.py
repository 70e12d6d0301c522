"""Generate T-SQL patches that update tables from earlier scripts to the current migration spec.

Running a fresh table script would require dropping populated tables. A patch instead creates
missing tables, adds missing columns and widens types. Any change that could lose data is unsafe and
is emitted only as a comment for manual review.

Names are compared exactly, as under a case-sensitive collation. A migrated table without columns is
not created, and the placeholder column of such a table is never dropped. Each dataset's statements
are collected in a single task because they form one file.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktake.functions.names import bracketed
from stocktake.functions.nested import lookup, make_struct
from stocktake.functions.text import to_single_line
from stocktake.operators.estate.features import TABLE_KEY
from stocktake.operators.migration.ddl import PLACEHOLDER_NAME
from stocktake.operators.migration.scripts import detect_schema_drift, split_statements

# T-SQL integer types and their precision in decimal digits.
_INTEGER_DIGITS = {"TINYINT": 3, "SMALLINT": 5, "INT": 10, "BIGINT": 19}
_SQL_TYPE_PATTERN = r"\A(\w+)(?:\(([0-9]{1,4}|MAX)(?:,([0-9]{1,2}))?\))?\z"

# Matches a CREATE TABLE whose table name has no schema qualifier and no embedded bracket.
_UNQUALIFIED_CREATE_PATTERN = r"(?i)\ACREATE\s+TABLE\s*(?:\[[^\]]+\]\s*|\w+\s+)\("


def _parse_sql_type(sql_type: Column | str) -> tuple[Column, Column, Column]:
    """Return a type's family, its length or integer digits (null if unspecified), and its scale."""
    normalized = F.upper(F.replace(sql_type, F.lit(" ")))
    name, size, raw_scale = (
        F.regexp_extract(normalized, _SQL_TYPE_PATTERN, group) for group in (1, 2, 3)
    )
    length = F.when(size == "MAX", 2**31 - 1).otherwise(size.try_cast("int"))
    scale = F.coalesce(raw_scale.try_cast("int"), F.lit(0))
    digits = lookup(_INTEGER_DIGITS, name).cast("int")
    family = F.when(digits.isNotNull(), "integer").when(
        name.isin("NUMERIC", "DECIMAL"), "decimal"
    )
    return family.otherwise(name), F.coalesce(digits, length - scale), scale


def is_widening_conversion(old_type: Column | str, new_type: Column | str) -> Column:
    """Return whether the new type can represent every value of the old type; false if unknown."""
    old_family, old_width, old_scale = _parse_sql_type(old_type)
    new_family, new_width, new_scale = _parse_sql_type(new_type)
    is_compatible = (old_family == new_family) | (
        (old_family == "integer") & (new_family == "decimal")
    )
    has_capacity = (new_width >= old_width) & (new_scale >= old_scale)
    return F.coalesce(is_compatible & has_capacity, F.lit(False))


def _step(column: Column, action: str, is_safe: Column | bool, sql: Column) -> Column:
    return make_struct(
        column_name=column, action=F.lit(action), is_safe=is_safe, statement_text=sql
    )


def _column_definition(column: Column) -> Column:
    return F.concat_ws(" ", bracketed(column["column_name"]), column["spec_type"])


def _alter_table_step(column: Column) -> Column:
    def build_step(action: str, clause: str, is_safe: Column | bool) -> Column:
        template = f"ALTER TABLE %s {clause} %s;"
        sql = F.format_string(
            template, bracketed("table_name"), _column_definition(column)
        )
        return _step(column["column_name"], action, is_safe, sql)

    is_widening = is_widening_conversion(column["script_type"], column["spec_type"])
    return (
        F.when(column["drift"] == "missing", build_step("add_column", "ADD", True))
        .when(
            column["drift"] == "type",
            build_step("change_type", "ALTER COLUMN", is_widening),
        )
        .otherwise(build_step("drop_column", "DROP COLUMN", False))
    )


def _create_table_step(columns: str, is_safe: Column) -> Column:
    definitions = F.array_join(F.transform(columns, _column_definition), ", ")
    sql = F.format_string("CREATE TABLE %s (%s);", bracketed("table_name"), definitions)
    return _step(F.lit(None).cast("string"), "create_table", is_safe, sql)


def build_patch_statements(
    scripts: DataFrame, migrated_columns: DataFrame
) -> DataFrame:
    """Build numbered patch statements for each dataset whose stored script differs from its spec.

    `action` is "create_table", "add_column", "change_type" or "drop_column". Tables without a
    simple unqualified name in the script, such as `dbo.Sales`, are not altered. Such a table could
    be any of those that appear to be missing, so creating them is marked unsafe.
    """
    is_unqualified = F.col("statement_text").rlike(_UNQUALIFIED_CREATE_PATTERN)
    existing_tables = (
        split_statements(scripts)
        .groupBy("dataset_id")
        .agg(
            F.collect_set(F.when(is_unqualified, F.col("table_name"))).alias("created"),
            F.every(is_unqualified).alias("all_plain"),
        )
    )
    column_drift = F.struct("column_name", "drift", "spec_type", "script_type")
    create_step = _create_table_step("columns", F.expr("all_plain IS NOT FALSE"))
    table_exists = F.array_contains("created", F.col("table_name"))
    steps = F.when(table_exists, F.transform("columns", _alter_table_step))
    steps = steps.when(
        F.expr("forall(columns, one -> one.drift = 'missing')"), F.array(create_step)
    )
    dataset_window = Window.partitionBy("dataset_id").orderBy(
        "table_name", "column_name"
    )
    return (
        detect_schema_drift(scripts, migrated_columns)
        .filter(f"drift <> 'extra' OR column_name <> '{PLACEHOLDER_NAME}'")
        .groupBy(*TABLE_KEY)
        .agg(F.sort_array(F.collect_list(column_drift)).alias("columns"))
        .join(existing_tables, "dataset_id", "left")
        .select(*TABLE_KEY, F.inline(steps))
        .withColumn("statement_no", F.row_number().over(dataset_window))
    )


def build_patch_scripts(statements: DataFrame) -> DataFrame:
    """Concatenate each dataset's statements into `script_text`, commenting out unsafe ones."""
    comment = F.concat(F.lit("-- To review: "), to_single_line("statement_text"))
    line = F.when(F.col("is_safe"), F.col("statement_text")).otherwise(comment)
    ordered = F.sort_array(F.collect_list(F.struct("statement_no", line.alias("line"))))
    return statements.groupBy("dataset_id").agg(
        F.array_join(ordered["line"], "\n").alias("script_text")
    )
