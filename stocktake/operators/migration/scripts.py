"""Read stored DDL scripts, split them into statements and validate the statements.

Many scripts are LLM-generated, so they contain Markdown fences and prose. Grouping by dataset is
safe here because all statements of a dataset come from a single input row.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktake.functions.text import extract_first_match, snippet, strip
from stocktake.operators.common import salted_join
from stocktake.operators.estate.catalog import filter_by_datasets
from stocktake.sources.scratch import checkpoint

SCRIPT_FOLDER = "sql_scripts"
SCRIPT_SUFFIX = "_create_tables.sql"
LOAD_FOLDER = "m_to_sql"

# A statement spans its opening line through the first subsequent line that ends with a semicolon.
_STATEMENT_START = r"[^\S\n]*+CREATE[^\S\n]++TABLE"
_STATEMENT_END = r".*;[^\S\n]*+$"
_STATEMENT_PATTERN = rf"(?dimU)^{_STATEMENT_START}.*+(?:\n(?!{_STATEMENT_START}|{_STATEMENT_END}).*+)*+(?:\n(?!{_STATEMENT_START}).*+)?"

# Match a table name up to the first whitespace, a full bracketed name, and a column with its type.
_LOG_NAME_PATTERN = r"(?iU)CREATE\s+TABLE\s+\[?([^\s\]]+)"
_TABLE_NAME_PATTERN = r"(?iU)\ACREATE\s+TABLE\s*\[([^\]]+)\]"
_COLUMN_PATTERN = r"\[((?:[^\]\n]++|\]\])++)\] +([A-Za-z0-9]+(?:\([^)\n]*\))?)"


def table_script_path(folder: Column | str) -> Column:
    """Return the path of the table script in a dataset's folder."""
    return F.format_string(f"{SCRIPT_FOLDER}/%1$s/%1$s{SCRIPT_SUFFIX}", folder)


def audit_folders(files: DataFrame, datasets: DataFrame) -> DataFrame:
    """Reconcile a (`file_path`, `size`) listing with the datasets, one row per folder or dataset.

    `table_script` is "present", "empty" or "missing". `other_files` counts files that are neither
    table nor load scripts and are never executed. `is_listed` is false for orphaned folders.
    """
    folder_pattern = rf"\A{SCRIPT_FOLDER}/([^/]+)/"
    is_table_script = F.col("file_path") == table_script_path("dataset_id")
    is_load_script = F.col("file_path").rlike(
        rf"{folder_pattern}{LOAD_FOLDER}/[^/]+\.sql\z"
    )
    folders = (
        files.withColumn("dataset_id", extract_first_match("file_path", folder_pattern))
        .filter("dataset_id IS NOT NULL")
        .groupBy("dataset_id")
        .agg(
            F.max(F.when(is_table_script, F.col("size"))).alias("script_size"),
            F.count_if(is_load_script).alias("load_scripts"),
            F.count_if(~is_table_script & ~is_load_script).alias("other_files"),
            F.sum("size").alias("total_bytes"),
        )
    )
    return (
        folders.join(
            datasets.selectExpr("dataset_id", "true AS is_listed"), "dataset_id", "full"
        )
        .selectExpr(
            "dataset_id",
            "is_listed IS TRUE AS is_listed",
            """CASE WHEN script_size > 0 THEN 'present'
                    WHEN script_size = 0 THEN 'empty'
                    ELSE 'missing' END AS table_script""",
            *folders.columns[2:],
        )
        .fillna(0)
    )


def extract_table_scripts(files: DataFrame) -> DataFrame:
    """Extract each dataset's script from (`file_path`, `file_text`) and strip Markdown fences."""
    text = F.regexp_replace("file_text", r"\r\n?", "\n")
    for fence_pattern in (r"(?dmU)^```sql\s*", r"(?dmU)^```\s*$"):
        text = F.regexp_replace(text, fence_pattern, "")
    dataset_id = extract_first_match(
        "file_path", rf"\A{SCRIPT_FOLDER}/([^/]+)/\1\Q{SCRIPT_SUFFIX}\E\z"
    )
    return (
        files.filter(F.col("file_path").endswith(SCRIPT_SUFFIX))
        .select(
            dataset_id.alias("dataset_id"),
            "file_path",
            strip(text).alias("script_text"),
        )
        .filter("dataset_id IS NOT NULL")
    )


def split_statements(scripts: DataFrame) -> DataFrame:
    """Return one row per CREATE TABLE statement, ignoring all other lines."""
    matches = F.posexplode(
        F.regexp_extract_all("script_text", F.lit(_STATEMENT_PATTERN), 0)
    )
    fallback_name = F.expr("concat('Statement ', statement_no)")
    return (
        scripts.select("dataset_id", matches.alias("position", "lines"))
        .select(
            "dataset_id",
            F.expr("position + 1 AS statement_no"),
            strip("lines").alias("statement_text"),
        )
        .withColumn(
            "log_name",
            F.coalesce(
                extract_first_match("statement_text", _LOG_NAME_PATTERN), fallback_name
            ),
        )
        .withColumn(
            "table_name",
            F.coalesce(
                extract_first_match("statement_text", _TABLE_NAME_PATTERN), "log_name"
            ),
        )
        .withColumn("snippet", snippet("statement_text"))
    )


def _syntax_error() -> Column:
    is_unbalanced = (
        "length(replace(statement_text, '(')) <> length(replace(statement_text, ')'))"
    )
    return F.when(F.expr(is_unbalanced), "Unbalanced parentheses")


def check_statements(statements: DataFrame) -> DataFrame:
    """Dry-run each script, adding the expected `outcome` and `error_message` to its statements.

    The first statement with unbalanced parentheses, or that creates a table its script has already
    created, is "rejected". Earlier statements are "executed" and later ones are "skipped".
    """
    table_window = Window.partitionBy("dataset_id", F.lower("table_name")).orderBy(
        "statement_no"
    )
    error = _syntax_error().when(
        F.row_number().over(table_window) > 1, "The script creates this table twice"
    )
    first_invalid_no = F.expr(
        "min(if(fault IS NULL, NULL, statement_no)) OVER (PARTITION BY dataset_id)"
    )
    return (
        statements.repartition("dataset_id")
        .withColumn("fault", error)
        .withColumn("first_fault", first_invalid_no)
        .selectExpr(
            *statements.columns,
            """CASE WHEN statement_no = first_fault THEN 'rejected'
                    WHEN statement_no > first_fault THEN 'skipped'
                    ELSE 'executed' END AS outcome""",
            "if(statement_no = first_fault, fault, NULL) AS error_message",
        )
    )


def plan_deployment(statements: DataFrame) -> DataFrame:
    """Predict statement outcomes when deploying all scripts to one warehouse in dataset ID order.

    `fault` is set if a statement has unbalanced parentheses or an earlier valid statement creates
    the same table. The first invalid statement is "rejected" and all later ones are "skipped".
    Skipped statements still report their own `fault`, so all errors can be fixed in one pass.
    """
    order_key = "struct(dataset_id, statement_no)"
    keyed = statements.withColumns(
        {"table_key": F.lower("table_name"), "fault": _syntax_error()}
    )
    first_definitions = (
        keyed.filter("fault IS NULL")
        .groupBy("table_key")
        .agg(F.expr(f"min({order_key}) AS creator"))
    )
    collision_error = f"if(creator < {order_key}, 'Dataset ' || creator.dataset_id || ' has this table', NULL)"
    validated = salted_join(
        keyed, first_definitions, ["table_key"], spread_by=["dataset_id"], how="left"
    )
    validated = checkpoint(
        validated.selectExpr(
            *statements.columns, f"coalesce(fault, {collision_error}) AS fault"
        )
    )
    first_error_key = (
        validated.filter("fault IS NOT NULL").selectExpr(f"min({order_key})").scalar()
    )
    return validated.withColumn("halt", first_error_key).selectExpr(
        *statements.columns,
        f"""CASE WHEN {order_key} = halt THEN 'rejected'
                 WHEN {order_key} > halt THEN 'skipped'
                 ELSE 'executed' END AS outcome""",
        f"if({order_key} = halt, fault, NULL) AS error_message",
        "fault",
    )


def with_reached_flag(df: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add `reached`, which is true for datasets that a fail-fast run in ID order would attempt."""
    first_failed_id = (
        outcomes.filter("outcome = 'rejected'").agg(F.min("dataset_id")).scalar()
    )
    return df.withColumn(
        "reached", F.coalesce(F.col("dataset_id") <= first_failed_id, F.lit(True))
    )


def summarize_script_outcomes(
    dataset_ids: DataFrame, scripts: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Summarize statement outcomes per dataset. `dataset_ids` must be distinct."""
    rejected_expr = "max(struct(statement_no, log_name, snippet)) FILTER (WHERE outcome = 'rejected')"
    script_stats = outcomes.groupBy("dataset_id").agg(
        F.expr("count(*) AS total_statements"),
        F.expr("count_if(outcome = 'executed') AS executed"),
        F.expr(f"{rejected_expr} AS rejected"),
    )
    return (
        with_reached_flag(dataset_ids, outcomes)
        .join(scripts.select("dataset_id", "file_path"), "dataset_id", "left")
        .join(script_stats, "dataset_id", "left")
        .selectExpr(
            "dataset_id",
            """CASE WHEN file_path IS NULL THEN 'missing'
                    WHEN total_statements IS NULL THEN 'empty'
                    WHEN rejected IS NOT NULL THEN 'failed'
                    WHEN executed < total_statements THEN 'halted'
                    ELSE 'success' END AS status""",
            "coalesce(total_statements, 0) AS total_statements",
            "coalesce(executed, 0) AS executed",
            "rejected.statement_no AS failed_statement_no",
            "rejected.log_name AS failed_name",
            "rejected.snippet AS failed_snippet",
            "reached",
        )
    )


def find_name_collisions(statements: DataFrame) -> DataFrame:
    """Find table names that scripts from multiple datasets would create in the same warehouse."""
    return (
        statements.groupBy(F.lower("table_name").alias("table_key"))
        .agg(
            F.count_distinct("dataset_id").alias("dataset_count"),
            F.count("*").alias("statement_count"),
            F.sort_array(F.collect_set("table_name")).alias("spellings"),
            F.min("dataset_id").alias("first_dataset_id"),
        )
        .filter("dataset_count > 1")
    )


def detect_schema_drift(scripts: DataFrame, migrated_columns: DataFrame) -> DataFrame:
    """Compare scripts with their dataset specs for missing, extra or type-mismatched columns."""
    column_key = ["dataset_id", "table_name", "column_name"]
    names, types = (
        F.regexp_extract_all("statement_text", F.lit(_COLUMN_PATTERN), group)
        for group in (1, 2)
    )
    script_columns = (
        split_statements(scripts)
        .select(
            "*",
            F.posexplode(F.arrays_zip(names.alias("name"), types.alias("type"))).alias(
                "at", "one"
            ),
        )
        .groupBy(
            "dataset_id",
            "table_name",
            F.expr("replace(one.name, ']]', ']') AS column_name"),
        )
        .agg(F.expr("min_by(one.type, struct(statement_no, at)) AS script_type"))
    )
    return (
        filter_by_datasets(migrated_columns, scripts)
        .selectExpr(*column_key, "sql_type AS spec_type")
        .join(script_columns, column_key, "full")
        .filter(
            "upper(replace(spec_type, ' ')) IS DISTINCT FROM upper(replace(script_type, ' '))"
        )
        .selectExpr(
            *column_key,
            """CASE WHEN script_type IS NULL THEN 'missing'
                    WHEN spec_type IS NULL THEN 'extra'
                    ELSE 'type' END AS drift""",
            "spec_type",
            "script_type",
        )
    )
