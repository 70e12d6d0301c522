"""Generate CREATE TABLE statements with exact names, mapped types, and no keys or indexes.

Statements are derived deterministically from the spec. Only the descriptions in their comments may
come from an LLM, so an LLM can never change a name or a type.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktake.functions.names import bracketed
from stocktake.functions.text import null_if_empty, to_single_line, strip
from stocktake.operators.estate.features import TABLE_KEY
from stocktake.sources.remote import Client, execute_requests

# A SQL table requires at least one column.
PLACEHOLDER_NAME = "PlaceholderColumn"
PLACEHOLDER_COLUMN = f"[{PLACEHOLDER_NAME}] VARCHAR(1)"

# Adds a `description` to rows that hold table or column metadata in `facts`.
Describer = Callable[[DataFrame], DataFrame]

_PROMPT = (
    "Describe this part of a data warehouse for its users, in one plain sentence. "
)

# Catalog metadata as text: one entry for the table, followed by one per column.
_METADATA_TEXTS = """
    array_prepend(
        transform(columns, one -> concat(
            'Column ', one.column_name, ' of table ', table_name,
            ' holds ', coalesce(nullif(one.data_type, ''), 'untyped'), ' values',
            if(one.is_foreign_key,
               concat(' that refer to ', one.referenced_column, ' in ', one.referenced_table), ''),
            '.')),
        concat('Table ', table_name, ' keeps ', size(columns), ' of its ', table_column_count,
               ' columns. Its fields are mentioned ', dependencies, ' times in the model.'))"""


def _column_definitions() -> Column:
    definitions = F.transform(
        "columns",
        lambda column: F.concat_ws(
            " ", bracketed(column["column_name"]), column["sql_type"]
        ),
    )
    return F.when(F.size("columns") > 0, definitions).otherwise(
        F.array(F.lit(PLACEHOLDER_COLUMN))
    )


def _create_table_statement(
    lines: Column | str, description: Column | None = None
) -> Column:
    return F.concat_ws(
        "\n",
        F.concat(F.lit("-- Table: "), to_single_line("table_name")),
        *([] if description is None else [F.concat(F.lit("-- "), description)]),
        F.format_string(
            "-- Usage: %d measures, %d relationships",
            "measures_count",
            "relationships_count",
        ),
        F.concat(F.lit("CREATE TABLE "), bracketed("table_name"), F.lit(" (")),
        F.concat(F.lit("    "), F.array_join(lines, ",\n    ")),
        F.lit(");"),
    )


def _filter_migrated_tables(tables: DataFrame) -> DataFrame:
    return (
        tables.filter("is_used")
        .withColumnsRenamed(
            {
                "table_measure_count": "measures_count",
                "table_relationship_count": "relationships_count",
            }
        )
        .withColumn("column_definitions", _column_definitions())
    )


def build_create_statements(tables: DataFrame) -> DataFrame:
    """Build one CREATE TABLE statement per migrated table in `selection.tables_with_columns`."""
    return _filter_migrated_tables(tables).select(
        *TABLE_KEY,
        "measures_count",
        "relationships_count",
        "column_definitions",
        _create_table_statement("column_definitions").alias("statement_text"),
    )


def scripts(table_statements: DataFrame) -> DataFrame:
    """Concatenate each dataset's statements into `script_text`, ordered by table name."""
    ordered = F.sort_array(F.collect_list(F.struct("table_name", "statement_text")))
    return table_statements.groupBy("dataset_id").agg(
        F.array_join(ordered["statement_text"], "\n\n").alias("script_text")
    )


def restate_facts(metadata: DataFrame) -> DataFrame:
    """Use the catalog metadata in `facts` as the description, without calling an LLM."""
    return metadata.withColumn("description", F.col("facts"))


def make_llm_describer(
    connect: Callable[[], Client], connections: int = 4, pause: float = 1.0
) -> Describer:
    """Return a describer that calls `client(prompt)` and falls back to `facts` on failure.

    Copied datasets share the same metadata, so prompts are deduplicated before they are sent.
    """

    def describe(metadata: DataFrame) -> DataFrame:
        prompts = (
            metadata.select("facts")
            .distinct()
            .withColumn("prompt", F.concat(F.lit(_PROMPT), "facts"))
        )
        descriptions = execute_requests(
            prompts, ["prompt"], connect, connections, pause
        ).select(
            "facts",
            F.coalesce(null_if_empty(strip("response")), "facts").alias("description"),
        )
        return metadata.join(descriptions, "facts")

    return describe


def build_documented_statements(
    tables: DataFrame, describe: Describer = restate_facts
) -> DataFrame:
    """Build CREATE TABLE statements with a descriptive comment above the table and each column."""
    migrated = _filter_migrated_tables(tables)
    metadata = migrated.selectExpr(
        *TABLE_KEY, f"posexplode({_METADATA_TEXTS}) AS (position, facts)"
    )
    # Sanitize punctuation so a comment cannot be mistaken for SQL syntax or a statement terminator.
    comment = strip(F.translate(to_single_line("description"), ";()[]", ","))
    comments = (
        describe(metadata)
        .withColumn("comment", comment)
        .groupBy(*TABLE_KEY)
        .agg(
            F.expr(
                "sort_array(collect_list(struct(position, comment))).comment AS comments"
            )
        )
        .selectExpr(
            *TABLE_KEY,
            "comments[0] AS table_description",
            "slice(comments, 2, size(comments)) AS column_descriptions",
        )
    )
    lines = F.expr(
        r"""zip_with(column_descriptions, column_definitions,
                                (text, line) -> concat_ws('\n    ', '-- ' || text, line))"""
    )
    return migrated.join(comments, TABLE_KEY).select(
        *TABLE_KEY,
        "table_description",
        F.col("columns.column_name").alias("column_names"),
        "column_descriptions",
        _create_table_statement(lines, F.col("table_description")).alias(
            "statement_text"
        ),
    )
