"""Tests for load queries defined as M code or step lists, using synthetic queries and a stub LLM."""

from datetime import date
from functools import partial

import pytest
from pyspark.sql import functions as F

from stocktake.functions.m_sql import SPARK_SQL
from stocktake.operators.migration import load_queries, staged_loads
from stocktake.operators.migration.staging import apply_steps
from stocktake.queries import migration
from stocktake.sources.scratch import materialize
from stocktake.sources.tables import read_table, read_tables
from tests.support import (
    assert_rows,
    assert_same_rows,
    get_sorted_rows,
    run_reference_query,
    table,
)

SOURCE_STEP = (
    'Source = Sql.Database("host.example", "db"){[Schema="dbo", Item="T"]}[Data]'
)
COLUMNS = ["Name", "Qty [kg]", "Day"]
STAGED_ROWS = [
    ("a-x", "1", "2025-01-31"),
    ("a-x", "2", "soon"),
    ("", "x", None),
    (None, "4", None),
]
TO_SPARK = partial(load_queries.by_rules, dialect=SPARK_SQL)

# M steps after the source step -> (expected columns, expected rows).
QUERIES = {
    'R = Table.SelectColumns(Source, {"Qty [kg]"})': (
        ["Qty [kg]"],
        [(row[1],) for row in STAGED_ROWS],
    ),
    "R = Table.PromoteHeaders(Source, [PromoteAllScalars=true])": (
        COLUMNS,
        STAGED_ROWS,
    ),
    'R = Table.SelectRows(Source, each [Name] <> "" and not ([Day] = "soon"))': (
        COLUMNS,
        STAGED_ROWS[:1],
    ),
    f'R = Table.SelectRows(Source, each {"(" * 50}[Name] = ""{")" * 50})': (
        COLUMNS,
        STAGED_ROWS[2:],
    ),
    """#"Typed, at last" = Table.TransformColumnTypes(Source,
           {{"Day", type text}, {"Qty [kg]", Int64.Type}, {"Day", type date}}), // in comments
       Kept = Table.SelectRows(#"Typed, at last", each [#"Qty [kg]"] * 2 < 5), /* a, b */
       Unused = Table.Pivot(Kept, {"a"}, "Name", "Day"),
       R = Table.RenameColumns(Kept, {{"Name", "Day"}, {"Day", "It`s"}})""": (
        ["Day", "Qty [kg]", "It`s"],
        [("a-x", 1, date(2025, 1, 31)), ("a-x", 2, None)],
    ),
    """A = Table.ReplaceValue(Source, "-x", "'s ""\\\\", Replacer.ReplaceText, {"Name"}),
       B = Table.ReplaceValue(A, null, "none", Replacer.ReplaceValue, {"Day"}),
       C = Table.AddColumn(B, "Both", each Text.Upper([Name]) & "// " & [Day], type text),
       R = Table.RemoveColumns(C, {"Name", "Day", "Qty [kg]"})""": (
        ["Both"],
        [("A'S \"\\\\// 2025-01-31",), ("A'S \"\\\\// soon",), ("// none",), (None,)],
    ),
    """A = Table.TransformColumnTypes(Source, {{"Qty [kg]", Int64.Type}}),
       B = Table.AddColumn(A, "Share", each 1 + 3 / -Number.Abs(2 - 4 / [Qty [kg]]) / 2),
       R = Table.SelectColumns(B, {"Share"})""": (
        ["Share"],
        [(0.25,), (None,), (None,), (-0.5,)],
    ),
    """R = Table.Group(Source, {"Name"},
           {{"Rows", each Table.RowCount (_)}, {"Last", each List.Max([Day]), type text}})""": (
        ["Name", "Rows", "Last"],
        [("a-x", 2, "soon"), ("", 1, None), (None, 1, None)],
    ),
    'R = Table.Distinct(Source, {"Name"})': (
        COLUMNS,
        [STAGED_ROWS[0], *STAGED_ROWS[2:]],
    ),
    """A = Table.SelectColumns(Source, {"Name"}), B = Table.RenameColumns(A, {{"Name", "N"}}),
       R = Table.Distinct(B)""": (
        ["N"],
        [("a-x",), ("",), (None,)],
    ),
}
UNSUPPORTED_QUERIES = [
    'R = Table.Pivot(Source, {"a"}, "Name", "Day")',
    "R = Table.SelectRows(Source, each Date.IsInCurrentYear([Day]))",
    'R = Table.SelectColumns(Table.Skip(Source, 1), {"Name"})',
    'R = Table.SelectColumns(Source, {"Name"}) & Table.Skip(Source)',
    'R = Table.TransformColumnTypes(Source, {{"Day", type date}}, "de-DE")',
    'R = Table.TransformColumnTypes(Source, {{"Day", type duration}})',
    'R = Table.AddColumn(Source, "Tab", each "#(tab)")',
    'R = Table.AddColumn(Source, "Row", each _)',
    'R = Table.SelectColumns(Source, {"Name"}',
    'R = Csv.Document("a") & Csv.Document("b")',
    "R = Table.SelectRows(Source, each [Name] > 1)",
    "R = Table.SelectRows(Source, each [Name])",
    'R = Table.SelectRows(Source, each [Name] = "a" "b")',
    'R = Table.SelectRows(Source, each [Name] = "a" and)',
    'R = Table.AddColumn(Source, "Big", each Text.Upper([Name], "tr-TR"))',
    'R = Table.AddColumn(Source, "Most", each List.Max([Name]))',
    'R = Table.Group(Source, {"Name"}, {{"Days", each [Day]}})',
]
INVALID_COLUMN_QUERIES = [
    'R = Table.SelectColumns(Source, {"name"})',
    'A = Table.RemoveColumns(Source, {"Day"}), R = Table.SelectRows(A, each [Day] = "")',
    'R = Table.RenameColumns(Source, {{"Name", "Day"}})',
    'R = Table.RemoveColumns(Source, {"Name", "Qty [kg]", "Day"})',
    'R = Table.SelectColumns(Source, {"Name", "Name"})',
    'R = Table.Group(Source, {"Name"}, {{"Name", each Table.RowCount(_)}})',
    'R = Table.TransformColumnTypes(Source, {{"Gone", type text}})',
]


def build_metadata_tables(spark, m_queries, columns) -> tuple:
    return (
        table(
            spark,
            "model_expressions",
            [("d", "T", None, None, m_code) for m_code in m_queries],
        ),
        table(
            spark,
            "staging_columns",
            [("d", "T", *column) for column in enumerate(columns)],
        ),
    )


def translate_queries(
    spark, m_queries, columns=COLUMNS, show="generated_sql", **options
) -> dict[str, str]:
    translations_df = load_queries.translate(
        *build_metadata_tables(spark, m_queries, columns), **options
    )
    return dict(translations_df.select("m_code", show).collect())


def query(steps: str) -> str:
    return f"let\n    {SOURCE_STEP},\n    {steps}\nin\n    R"


def test_translated_queries_return_expected_columns_and_rows(spark):
    rows_with_ids = [(row_id, *row) for row_id, row in enumerate(STAGED_ROWS)]
    staged_df = table(
        spark,
        "row_id bigint, Name string, `Qty [kg]` string, Day string",
        rows_with_ids,
    )
    staged_df.createOrReplaceTempView("stg_T")
    parameter_query = '"it\'s" meta [IsParameterQuery=true, Type="Text"]'
    sql_by_query = translate_queries(
        spark, [*map(query, QUERIES), parameter_query], translator=TO_SPARK
    )

    for steps, (expected_columns, expected_rows) in QUERIES.items():
        result_df = spark.sql(sql_by_query[query(steps)])
        assert result_df.columns == expected_columns
        assert_rows(result_df, expected_rows)
    assert_rows(spark.sql(sql_by_query[parameter_query]), [("it's",)])


def test_translates_six_standard_steps_to_tsql(spark):
    m_code = query("""
        A = Table.SelectColumns(Source, {"Qty [kg]", "Name"}),
        B = Table.SelectRows(A, each [Name] <> "it's"),
        C = Table.ReplaceValue(B, "-x", "", Replacer.ReplaceText, {"Name"}),
        D = Table.RenameColumns(C, {{"Qty [kg]", "Qty"}}),
        E = Table.TransformColumnTypes(D, {{"Qty", Int64.Type}}),
        R = Table.AddColumn(E, "Each", each 10 / [Qty])""")
    collate_binary = (
        "CAST({} AS NVARCHAR(MAX)) COLLATE Latin1_General_100_BIN2 AS {}".format
    )
    select_list = ", ".join(
        collate_binary(name, name) for name in ("[Name]", "[Qty [kg]]]", "[Day]")
    )
    lines = translate_queries(spark, [m_code])[m_code].splitlines()
    assert [line for line in lines if not line.startswith("--")] == [
        "WITH",
        f"step_1 AS (SELECT [row_id], {select_list} FROM [stg_T]),",
        "step_2 AS (SELECT [row_id], [Qty [kg]]], [Name] FROM step_1),",
        "step_3 AS (SELECT [row_id], [Qty [kg]]], [Name] FROM step_2"
        " WHERE (COALESCE([Name], N'') + N'|' <> N'it''s' + N'|')),",
        "step_4 AS (SELECT [row_id], [Qty [kg]]], "
        + collate_binary("REPLACE([Name], N'-x', N'')", "[Name]")
        + " FROM step_3),",
        "step_5 AS (SELECT [row_id], [Qty [kg]]] AS [Qty], [Name] FROM step_4),",
        "step_6 AS (SELECT [row_id], CASE WHEN TRIM([Qty]) LIKE N'[-+0-9]%'"
        " AND TRIM([Qty]) LIKE N'%[0-9]' AND TRIM([Qty]) NOT LIKE N'_%[^0-9]%'"
        " THEN TRY_CAST(LEFT(TRIM([Qty]), 4000) AS BIGINT) END AS [Qty], [Name] FROM step_5),",
        "step_7 AS (SELECT [row_id], [Qty], [Name],"
        " (CAST(10 AS FLOAT) / NULLIF(CAST([Qty] AS FLOAT), 0)) AS [Each] FROM step_6)",
        "SELECT [Qty], [Name], [Each] FROM step_7",
    ]
    assert (
        lines[0]
        == f"-- Prerequisite: the source {SOURCE_STEP.removeprefix('Source = ')}"
    )
    assert lines[9:11] == [
        "-- B: keep the rows that meet the condition",
        """--   M: Table.SelectRows(A, each [Name] <> "it's")""",
    ]


def test_mobility_query_matches_typed_reference_table(spark, sample_folder):
    staged_df = read_table(spark, sample_folder, "stg_mobility")
    indexed_df = staged_df.withColumn("row_id", F.monotonically_increasing_id())
    indexed_df.createOrReplaceTempView("stg_T")
    integer_casts = ", ".join(
        f'{{"{name}", Int64.Type}}' for name in staged_df.columns if "_pct" in name
    )
    m_code = query(f"""
        Headers = Table.PromoteHeaders(Source, [PromoteAllScalars=true]),
        Typed = Table.TransformColumnTypes(Headers, {{{integer_casts}, {{"report_date", type date}}}}),
        Kept = Table.RemoveColumns(Typed, {{"iso_3166_2_code", "census_fips_code", "place_id"}}),
        R = Table.SelectRows(Kept, each ([sub_region_1] = ""))""")
    result_df = spark.sql(
        translate_queries(spark, [m_code], staged_df.columns, translator=TO_SPARK)[
            m_code
        ]
    )
    assert_same_rows(
        result_df.toArrow(), run_reference_query("staging_transform", sample_folder)
    )

    plans_df = materialize(
        staged_loads.plan_queries(
            *build_metadata_tables(spark, [m_code], staged_df.columns)
        )
    )
    cells_expr = f"array({', '.join(staged_df.columns)}) AS cells"
    rows_df = indexed_df.selectExpr(
        "row_id", "'d' AS dataset_id", "'T' AS table_name", cells_expr
    )
    expected_df = result_df.select(
        F.array(*[F.col(name).cast("string") for name in result_df.columns])
    )
    assert_rows(
        staged_loads.run_queries(plans_df, rows_df).select("cell_values"),
        get_sorted_rows(expected_df),
    )


def test_unsupported_or_invalid_queries_produce_no_partial_sql(spark):
    expected = dict.fromkeys(map(query, UNSUPPORTED_QUERIES), "unsupported")
    expected |= dict.fromkeys(map(query, INVALID_COLUMN_QUERIES), "bad_column")
    expected |= dict.fromkeys(["", None, "let", "letter in box"], "no_query")
    assert translate_queries(spark, expected, show="status") == expected
    assert translate_queries(spark, expected) == dict.fromkeys(expected, "")


def test_missing_staging_table_is_flagged(spark):
    expected = dict.fromkeys(
        map(query, [next(iter(QUERIES)), UNSUPPORTED_QUERIES[0]]), "not_staged"
    )
    expected[None] = "no_query"
    assert translate_queries(spark, expected, columns=[], show="status") == expected


def test_load_order_column_avoids_name_collision(spark):
    rows = [(2, "a", "late"), (1, "a", "soon")]
    schema = "row_id_ bigint, ROW_ID string, copy_no string"
    table(spark, schema, rows).createOrReplaceTempView("stg_T")
    m_code = query('R = Table.Distinct(Source, "ROW_ID")')
    sql = translate_queries(
        spark, [m_code], ["ROW_ID", "copy_no"], translator=TO_SPARK
    )[m_code]
    assert_rows(spark.sql(sql), [("a", "soon")])


def test_all_sample_queries_are_supported_and_generate_valid_sql(spark, sample_folder):
    parser = spark._jsparkSession.sessionState().sqlParser()
    metadata_dfs = read_tables(
        spark, sample_folder, "model_expressions", "staging_columns"
    )
    translations = load_queries.translate(*metadata_dfs, TO_SPARK).collect()
    for row in translations:
        is_let = (row.m_code or "").startswith("let")
        assert row.status != "unsupported" and (row.status != "no_query") == is_let
        if row.generated_sql:
            parser.parsePlan(row.generated_sql)
            assert row.generated_sql.count(" AS (SELECT") == row.m_code.count(" = ")
    tsql_status_df = migration.m_to_sql_translation(spark, sample_folder).select(
        "m_code", "status"
    )
    assert_rows(tsql_status_df, [(row.m_code, row.status) for row in translations])


def test_llm_translator_can_replace_rule_based_translator(spark):
    def stub_llm(prompt):
        if "hard" in prompt:
            raise RuntimeError("no answer")
        match_count = sum(
            fragment in prompt for fragment in ("[raw_T]", "Day", "Be brief")
        )
        return f"```sql\nSELECT {match_count}\n```"

    translator = load_queries.make_llm_translator(
        lambda: stub_llm, pause=0, context="Be brief."
    )
    sql_by_query = translate_queries(
        spark, ["easy", "hard", None], translator=translator, prefix="raw_"
    )
    assert sql_by_query == {"easy": "SELECT 3", "hard": "", None: ""}


def test_steps_apply_in_any_order(spark):
    staged_df = table(
        spark, "`a.b` string, c string", [("1,5", "x"), ("2", "y"), ("?", "z")]
    )
    steps = [
        {"step": "rename", "names": {"a.b": "c", "c": "a.b"}},
        {"step": "replace", "column": "c", "old": ",", "new": "."},
        {"step": "convert", "types": {"c": "number"}},
        {"step": "add", "column": "twice", "expression": "c * 2"},
        {"step": "filter", "condition": "twice IS DISTINCT FROM 4"},
        {"step": "select", "columns": ["twice", "a.b"]},
    ]
    assert get_sorted_rows(apply_steps(staged_df, steps)) == [(3.0, "x"), (None, "z")]


@pytest.mark.parametrize(
    "step",
    [
        {"step": "pivot"},
        {"step": "rename", "names": {"missing": "b"}},
        {"step": "convert", "types": {"a": "money"}},
    ],
)
def test_invalid_step_raises_value_error(spark, step):
    with pytest.raises(ValueError):
        apply_steps(table(spark, "a string", []), [step])
