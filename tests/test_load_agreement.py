"""Check that translated queries run and that the Spark job, generated SQL and Python reference match."""

import re
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from stocktake.functions.m_rules import RULES
from stocktake.functions.m_sql import SPARK_SQL, TSQL
from stocktake.operators.migration import load_queries, staged_loads
from stocktake.sources.scratch import materialize
from tests.plain_loads import VALUES, RandomQuery, as_text, staged_rows
from tests.support import table

STAGED_ROWS = staged_rows(80)
RANDOM_QUERIES = [RandomQuery(seed, STAGED_ROWS) for seed in range(66)]

# Synthetic single-column inputs and their expected outputs, keyed by cast sequence or formula.
MANUAL_CASES = {
    "Int64.Type": {"+07": "7", "1e2": None, "\t1": None, str(2**63): None, "": None},
    "Int32.Type": {"-2147483648": "-2147483648", "2147483648": None},
    "type date": {"2024": None, "2024-1-5": None, " 2024-02-29 ": "2024-02-29"},
    "type number": {"1e2": "100", ".5": "0.5", "12d": None, "1e999": None, "NaN": None},
    "Currency.Type": {"1.23456": "1.2346"},
    "type number, Int64.Type": {"2.5": "2", "3.5": "4", "-2.6": "-3", "1e30": None},
    "Int64.Type, type text": {"007": "7", "x": None},
    "type datetime": {
        "2025-10-05 02:30:00": "2025-10-05 02:30:00",
        "2025-10-05T02:30": None,
    },
    "type datetime, type date": {"2025-10-05 23:59:59": "2025-10-05"},
    "type logical": {"TRUE": "true", " false": "false", "yes": None},
    'each "" = [V]': {None: "true", "": "true", " ": "false"},
    "each [V] = null": {None: "true", "": "false"},
    "each [V] <> Text.Trim([V])": {None: "false", "a": "false", "a\xa0": "true"},
    'each [V] = "a" or [V] = "b" and [V] = "c"': {"a": "true", "b": "false"},
    'each ([V] < "b") = false': {
        "a": "false",
        "B": "false",
        "b": "true",
        None: "false",
    },
    'each if [V] = "a" then 1 else if [V] = "b" then 2.5 else null': {
        "a": "1",
        "b": "2.5",
        "c": None,
    },
    "each 8 - 2 - - Text.Length([V]) * 3": {"😀": "12", None: None},
}


def build_manual_query(formula: str) -> str:
    type_pairs = ", ".join(f'{{"V", {m_type}}}' for m_type in formula.split(", "))
    adds_column = formula.startswith("each")
    step = (
        f'AddColumn(S, "W", {formula})'
        if adds_column
        else f"TransformColumnTypes(S, {{{type_pairs}}})"
    )
    return f'let S = Csv.Document("made-up.csv"), R = Table.{step} in R'


# Staging table name -> (columns, rows, M queries).
TABLES = {
    "T": (list(VALUES), STAGED_ROWS, [query.code for query in RANDOM_QUERIES])
} | {
    f"H{idx}": (
        ["V"],
        {row_id: [text] for row_id, text in enumerate(cases)},
        [build_manual_query(formula)],
    )
    for idx, (formula, cases) in enumerate(MANUAL_CASES.items())
}


@pytest.fixture(scope="module")
def listings(spark):
    expressions, columns, rows = [], [], []
    for table_name, (column_names, rows_by_id, m_queries) in TABLES.items():
        expressions += [("d", table_name, None, None, m_code) for m_code in m_queries]
        columns += [("d", table_name, *column) for column in enumerate(column_names)]
        rows += [
            (row_id, "d", table_name, cells) for row_id, cells in rows_by_id.items()
        ]
    rows_by_table = {
        "model_expressions": expressions,
        "staging_columns": columns,
        "staging_rows": rows,
    }
    return [materialize(table(spark, *entry)) for entry in rows_by_table.items()]


@pytest.fixture(scope="module")
def job_rows(listings) -> dict[str, dict[int, tuple]]:
    plans_df = materialize(staged_loads.plan_queries(*listings[:2]))
    assert plans_df.filter("status <> 'run'").select("m_code", "status").collect() == []
    result_df = staged_loads.run_queries(plans_df, listings[2])
    rows_by_query = defaultdict(dict)
    for row in result_df.join(plans_df, staged_loads.QUERY_KEY).collect():
        rows_by_query[row.m_code][row.row_id] = tuple(row.cell_values)
    return rows_by_query


def translate_to_sql(input_dfs, dialect) -> dict[str, str]:
    translator = partial(load_queries.by_rules, dialect=dialect)
    translations_df = load_queries.translate(*input_dfs[:2], translator)
    return dict(translations_df.select("m_code", "generated_sql").collect())


def test_random_queries_match_python_reference(job_rows):
    assert sum(bool(query.rows) for query in RANDOM_QUERIES) > 50
    for query in RANDOM_QUERIES:
        assert job_rows[query.code] == query.result(), query.code


@pytest.mark.parametrize("formula", MANUAL_CASES)
def test_casts_and_formulas_return_expected_values(job_rows, formula):
    cases = MANUAL_CASES[formula]
    rows = job_rows[build_manual_query(formula)]
    assert {text: rows[row_id][-1] for row_id, text in enumerate(cases)} == cases


def test_generated_sql_matches_job_output(spark, listings, job_rows):
    for table_name, (column_names, rows_by_id, _) in TABLES.items():
        schema = ", ".join(
            ["row_id bigint", *[f"`{column}` string" for column in column_names]]
        )
        rows = [(row_id, *cells) for row_id, cells in rows_by_id.items()]
        table(spark, schema, rows).coalesce(1).createOrReplaceTempView(
            f"stg_{table_name}"
        )

    statements = translate_to_sql(listings, SPARK_SQL)
    with ThreadPoolExecutor(4) as pool:
        results = pool.map(lambda sql: spark.sql(sql).collect(), statements.values())
    for m_code, rows in zip(statements, results):
        sql_row_counts = Counter(tuple(map(as_text, row)) for row in rows)
        assert sql_row_counts == Counter(job_rows[m_code].values()), statements[m_code]


def test_tsql_is_compatible_with_sql_server_2019(listings):
    # SQL Server 2019 functions and parameterized types allowed in the generated SQL.
    allowed_names = set(
        """ABS AVG CAST CHARINDEX COALESCE COUNT_BIG DATALENGTH DATETIME2 FLOOR IIF LEFT LOWER MAX
        MIN NCHAR NULLIF NVARCHAR REPLACE RIGHT ROUND ROW_NUMBER SIGN SUM TRIM TRY_CAST
        UPPER""".split()
    )
    statements = translate_to_sql(listings, TSQL).values()
    assert all(
        sql.startswith("-- Prerequisite: the source Csv.Document(")
        for sql in statements
    )
    for sql in [*statements, *[rule.tsql for rule in RULES]]:
        masked_sql = re.sub(r"--.*|'(?:[^']|'')*'|\[(?:[^\]]|\]\])*\]", " x ", sql)
        assert set(re.findall(r"(\w+)\(", masked_sql)) <= allowed_names
        assert not re.search(
            r"\|\||<=>|DISTINCT FROM|\b(TRUE|FALSE|null)\b", masked_sql
        )
        assert masked_sql.count("(") == masked_sql.count(")")
