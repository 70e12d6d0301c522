"""Take stock of the load queries of the datasets, and translate them to SQL over staging tables."""

from collections.abc import Callable
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.functions import m_steps
from stocktake.functions.m_sql import DIALECTS, TSQL, Dialect
from stocktake.functions.names import safe_file_part
from stocktake.functions.nested import bind
from stocktake.functions.text import null_if_empty, to_single_line, snippet, strip
from stocktake.operators.common import (
    build_hot_key_condition,
    replicate_rows,
    salted_join,
    with_column_computed_once,
)
from stocktake.operators.estate.features import TABLE_KEY
from stocktake.operators.migration.scripts import LOAD_FOLDER, SCRIPT_FOLDER
from stocktake.sources.remote import Client, execute_requests
from stocktake.sources.text_files import sanitize_path_segment

STAGING_PREFIX = "stg_"

# The table steps that every translator is required to handle.
STANDARD_STEPS = (
    "SelectColumns",
    "SelectRows",
    "ReplaceValue",
    "AddColumn",
    "RenameColumns",
    "TransformColumnTypes",
)

# Adds `generated_sql`, null where it fails, and a `status` that tells why, to rows that have
# `m_code`, `target_table` and the `staged` columns.
Translator = Callable[[DataFrame], DataFrame]

_PROMPT_TEMPLATE = (
    "The source data of this M query is already loaded into the table [%s], which has the text "
    "columns: %s. Answer with nothing but one T-SQL SELECT over that table which does the same and "
    "keeps the column names. %s\n\n%s"
)


def summarize_load_queries(expressions: DataFrame, datasets: DataFrame) -> DataFrame:
    """Per dataset, how many load queries it has and for which tables, with two estate totals."""
    per_dataset = expressions.groupBy("dataset_id").agg(
        F.count("*").alias("expression_rows"),
        F.count("m_code").alias("total_expressions"),
        F.sort_array(F.collect_set("table_name")).alias("table_names"),
    )
    totals = expressions.join(datasets, "dataset_id", "left_semi").selectExpr(
        """struct(count(DISTINCT dataset_id) AS all_datasets,
                  count(DISTINCT table_name) AS all_table_names)"""
    )
    return (
        datasets.select("dataset_id", "dataset_name", "workspace_name")
        .join(per_dataset, "dataset_id")
        .withColumn("totals", totals.scalar())
        .selectExpr(
            "* EXCEPT (totals)",
            "bigint(size(table_names)) AS unique_tables",
            "totals.*",
        )
    )


def step_usage(expressions: DataFrame) -> DataFrame:
    """How often each table step is called, in how many load queries and in how many datasets."""
    calls = r"sort_array(regexp_extract_all(m_code, r'Table\.([A-Za-z]+) *\(', 1))"
    return (
        with_column_computed_once(expressions, "calls", F.expr(calls))
        .selectExpr("dataset_id", "calls", "posexplode(calls) AS (at, step_name)")
        .groupBy("step_name")
        .agg(
            F.expr("count(*) AS call_count"),
            F.expr(
                "count_if(step_name IS DISTINCT FROM get(calls, at - 1)) AS expression_count"
            ),
            F.expr("count(DISTINCT dataset_id) AS dataset_count"),
            F.expr(f"step_name IN {STANDARD_STEPS} AS has_sql_rule"),
        )
    )


def with_staged_columns(
    expressions: DataFrame, staging_columns: DataFrame
) -> DataFrame:
    """Add the `staged` columns of each query's table, in order; of namesakes, the first counts."""
    tables = (
        staging_columns.groupBy(*TABLE_KEY, "column_name")
        .agg(F.min("column_no").alias("column_no"))
        .groupBy(*TABLE_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("column_no", "column_name"))).alias(
                "staged"
            )
        )
    )
    is_hot = build_hot_key_condition(expressions, TABLE_KEY)
    return salted_join(
        expressions, tables, TABLE_KEY, spread_by=["m_code"], how="left", is_hot=is_hot
    )


@lru_cache(maxsize=1)
def _parser_columns(session: SparkSession) -> tuple[tuple[str, Column], ...]:
    """The columns that `read_steps` adds, in order.

    They depend on no data and take thousands of calls into the JVM, so a session builds them once.
    """
    code, steps = F.col("code"), F.col("steps")
    status = (
        F.when(~m_steps.is_query(code), "no_query")
        .when(F.col("staged").isNull(), "not_staged")
        .when(steps.isNull() | ~F.forall(steps, m_steps.has_rules), "unsupported")
        .when(F.forall(steps, m_steps.columns_fit), "translated")
        .otherwise("bad_column")
    )
    return (
        ("code", m_steps.strip_comments("m_code")),
        ("steps", m_steps.parse_step_chain(code)),
        ("steps", m_steps.resolve_steps(steps, F.col("staged.column_name"))),
        ("status", status),
    )


@lru_cache(maxsize=len(DIALECTS))
def _sql_text_column(session: SparkSession, dialect: Dialect) -> Column:
    """The SQL for a row of `read_steps`; like `_reading`, built once per session."""
    select = dialect.select(F.col("steps"), F.col("target_table"))
    value = bind(
        m_steps.extract_parameter_value(F.col("code")),
        lambda word: dialect.literal(word),
    )
    constant = F.concat(F.lit("SELECT "), value, F.lit(" AS parameter_value"))
    status = F.col("status")
    return F.when(status == "translated", select).when(status == "no_query", constant)


def parse_steps(queries: DataFrame) -> DataFrame:
    """From `m_code` and `staged`, add the bare `code`, its `steps`, `status` and `output_columns`.

    The status is the first that holds of "no_query" (no `let` expression, as in a parameter),
    "not_staged", "unsupported" (a step or formula has no rule), "bad_column" (a step names a column
    that is not there, makes one twice or leaves none) and "translated". Every translated query can
    be both written as SQL and run.
    """
    for name, value in _parser_columns(queries.sparkSession):
        queries = with_column_computed_once(queries, name, value)
    outputs = F.expr("if(status = 'translated', element_at(steps, -1).outputs, NULL)")
    return queries.withColumn("output_columns", outputs)


def by_rules(queries: DataFrame, dialect: Dialect = TSQL) -> DataFrame:
    """The translator that rewrites each step by a fixed rule. A parameter becomes a constant."""
    sql = _sql_text_column(queries.sparkSession, dialect)
    return with_column_computed_once(parse_steps(queries), "generated_sql", sql).drop(
        "code", "steps"
    )


def make_llm_translator(
    connect: Callable[[], Client],
    connections: int = 4,
    pause: float = 1.0,
    context: str = "",
) -> Translator:
    """The translator that sends each distinct query once to `client(prompt)`, asking for T-SQL.

    `context` goes into every prompt, for example the naming rules of the warehouse.
    """

    def translator(queries: DataFrame) -> DataFrame:
        columns = F.coalesce(F.to_json("staged.column_name"), F.lit("unknown"))
        prompt = F.format_string(
            _PROMPT_TEMPLATE, "target_table", columns, F.lit(context), "m_code"
        )
        queries = queries.withColumn("prompt", F.when(F.col("m_code") != "", prompt))
        prompts = queries.select("prompt").dropna().distinct()
        unfenced = strip(F.regexp_replace("response", r"(?m)^```\w*[ \t]*$", ""))
        answers = execute_requests(prompts, ["prompt"], connect, connections, pause)
        answers = answers.select("prompt", unfenced.alias("generated_sql"))
        status = """CASE WHEN prompt IS NULL THEN 'no_query'
                         WHEN generated_sql <> '' THEN 'translated'
                         ELSE 'no_answer' END"""
        return (
            queries.join(answers, "prompt", "left")
            .withColumn("status", F.expr(status))
            .drop("prompt")
        )

    return translator


def translate(
    expressions: DataFrame,
    staging_columns: DataFrame,
    translator: Translator = by_rules,
    prefix: str = STAGING_PREFIX,
) -> DataFrame:
    """Give every load query a staging target, a file name and its SQL; failures keep their row."""
    planned = with_staged_columns(
        expressions.fillna({"expression_type": "table"}), staging_columns
    )
    planned = planned.withColumn("target_table", F.concat(F.lit(prefix), "table_name"))
    parts = map(
        safe_file_part, ["table_name", "expression_type", null_if_empty("object_name")]
    )
    return (
        translator(planned)
        .drop("staged")
        .fillna({"generated_sql": ""})
        .withColumn("file_name", F.concat(F.concat_ws("_", *parts), F.lit(".sql")))
        .withColumn("m_snippet", snippet("m_code"))
    )


def with_file_paths(translations: DataFrame) -> DataFrame:
    """Give every translation that has SQL a `file_path` of its own, below the output folder.

    Where several rows of a dataset claim one file name, ignoring case, each gets a digest of its
    content and a copy number added. So none overwrites another, and every run gives the same paths.
    """
    content = F.to_json(F.struct(*translations.columns))
    rows = translations.groupBy(*translations.columns).count()
    rows = rows.withColumns(
        {"claim": F.lower("file_name"), "digest": F.sha2(content, 256)}
    )
    claim = ["dataset_id", "claim"]
    claims = (
        translations.groupBy("dataset_id", F.lower("file_name"))
        .count()
        .toDF(*claim, "claims")
    )
    contested = salted_join(
        rows, claims.filter("claims > 1"), claim, ["digest"], "left"
    )

    ending = "concat('.', left(digest, 16), '.', copy, '.sql')"
    name = F.expr(
        f"if(claims IS NULL, file_name, replace(file_name, '.sql', {ending}))"
    )
    path = F.format_string(
        f"{SCRIPT_FOLDER}/%s/{LOAD_FOLDER}/%s",
        sanitize_path_segment("dataset_id"),
        sanitize_path_segment(name),
    )
    return replicate_rows(contested, "count", "copy").select(
        *translations.columns,
        F.when(F.col("generated_sql") != "", path).alias("file_path"),
    )


def script_text(generated_at: Column) -> Column:
    """The file for a translation: a header that tells where it came from, and its SQL."""
    header = {
        "Generated": F.date_format(generated_at, "yyyy-MM-dd HH:mm:ssXXX"),
        "Dataset": F.expr("concat(dataset_name, ' (', dataset_id, ')')"),
        "Workspace": F.col("workspace_name"),
        "Table": F.col("table_name"),
        "Expression type": F.col("expression_type"),
        "Object": F.expr("coalesce(nullif(object_name, ''), 'none')"),
        "Target table": F.col("target_table"),
        "Original M code": F.col("m_snippet"),
    }
    lines = [
        F.concat(F.lit(f"-- {title}: "), to_single_line(value))
        for title, value in header.items()
    ]
    return F.concat_ws("\n", *lines, F.lit(""), "generated_sql", F.lit(""))
