"""Tests for staging-to-warehouse loads, using synthetic tables with deliberately invalid values."""

from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

from stocktake.functions.m_sql import SPARK_SQL
from stocktake.functions.warehouse_values import normalize_value, to_warehouse_value
from stocktake.operators.migration import load_queries, staged_loads
from stocktake.plans import warehouse_load
from stocktake.plans.estate_analysis import Estate
from stocktake.queries.migration import relationship_key_check
from tests.support import assert_rows, write_input_tables, get_sorted_rows, table

STAGED_ROWS = {
    1: ["+07", "a n/k n/k", "shadowed", " 2025-02-28"],
    2: ["7", "", "shadowed", "2025-02-30"],
    3: ["x", None, "shadowed", "", "overlong"],
    4: ["3000000000", "A"],
    5: None,
}

# Expected output rows for each sequence of M steps. `_` refers to the previous step.
EXPECTED_ROWS_BY_STEPS = {
    (
        'TransformColumnTypes(_, {{"Id", Int64.Type}, {"Day", type date}, {"Name", type text}})',
    ): {
        1: ("7", "a n/k n/k", "2025-02-28"),
        2: ("7", "", None),
        3: (None, None, None),
        4: ("3000000000", "A", None),
        5: (None, None, None),
    },
    ('SelectRows(_, each [Name] = "")', 'RemoveColumns(_, {"Name", "Day"})'): {
        2: ("7",),
        3: ("x",),
        5: (None,),
    },
    (
        'ReplaceValue(_, "n/k", "", Replacer.ReplaceText, {"Name"})',
        'RenameColumns(_, {{"Id", "Key"}})',
        'AddColumn(_, "Id", each [Key] & "&" & [Name])',
        'SelectRows(_, each [Key] <> "7")',
        'SelectColumns(_, {"Id"})',
        "Distinct(_)",
    ): {1: ("+07&a  ",), 3: (None,), 4: ("3000000000&A",)},
    ("PromoteHeaders(_)", 'Group(_, {"Name"}, {{"N", each Table.RowCount( _ )}})'): {
        1: ("a n/k n/k", "1"),
        2: ("", "1"),
        3: (None, "2"),
        4: ("A", "1"),
    },
    (
        'TransformColumnTypes(_, {{"Id", Int64.Type}})',
        'Distinct(_, {"Id", "Name"})',
        'Group(_, {"Id"}, {{"N", each Table.RowCount( _ )}})',
        'Group(_, {"N"}, {{"M", each Table.RowCount( _ )}})',
    ): {1: ("2", "1"), 3: ("1", "2")},
    (
        'SelectRows(_, each (("" = [Name]) and [Id] <> "x" or [Name] = "A"))',
        'Distinct(_, "Day")',
    ): {
        2: ("7", "", "2025-02-30"),
        4: ("3000000000", "A", None),
    },
    ('TransformColumnTypes(_, {"Id", Int64.Type})', "SelectRows(_, each [Id] > 7)"): {
        4: ("3000000000", "A", None)
    },
}
# In M, comparing text with a number is an error.
UNSUPPORTED_STEPS = ("SelectRows(_, each [Id] > 1)",)


def code(*steps: str) -> str:
    lines = [
        f"S{i + 1} = Table.{step.replace('_', f'S{i}', 1)}"
        for i, step in enumerate(steps)
    ]
    return (
        f"""let {", ".join(['S0 = Csv.Document("file")', *lines])} in S{len(steps)}"""
    )


@pytest.fixture
def estate(spark, tmp_path):
    skipped_queries = [
        None,
        '"p" meta [a=1]',
        code('SelectColumns(_, {"id"})'),
        code(*UNSUPPORTED_STEPS),
    ]
    folder = write_input_tables(
        tmp_path / "landed",
        workspaces=[("w", "Team")],
        datasets=[("d", "D", "w"), ("e", "E", "w")],
        model_tables=[("e", "T")],
        model_fields=[
            ("e", "T", name, False, "Data", dtype)
            for name, dtype in [
                ("Id", "Int32"),
                ("Day", "Date"),
                ("Absent", "Guid"),
                ("Name", "Int64"),
            ]
        ],
        model_relationships=[
            (1, "e", "T", "Id", "T", "Day"),
            (2, "e", "T", "Absent", "T", "Id"),
        ],
        model_expressions=[
            *[
                ("d", "T", None, None, m_code)
                for m_code in [
                    *[code(*steps) for steps in EXPECTED_ROWS_BY_STEPS] * 2,
                    *skipped_queries,
                ]
            ],
            ("d", "Unstaged", None, None, code()),
            ("e", "T", None, None, code()),
        ],
        staging_columns=[
            (dataset_id, "T", *column)
            for dataset_id in "de"
            for column in enumerate("Id Name Id Day".split())
        ],
        staging_rows=[
            (row_id + 10 * (dataset_id == "e"), dataset_id, "T", row)
            for dataset_id in "de"
            for row_id, row in STAGED_ROWS.items()
        ],
    )
    return Estate.from_folder(spark, folder)


def test_load_steps_produce_expected_rows(estate, output):
    results, log = warehouse_load.run_load_queries(estate, output, ["d"])

    expected_results = [
        EXPECTED_ROWS_BY_STEPS[steps]
        for steps in sorted(EXPECTED_ROWS_BY_STEPS, key=lambda steps: code(*steps))
    ]
    expected_by_query = enumerate(expected_results, 1)
    assert_rows(
        results,
        [
            ("d", "T", query_no, *row)
            for query_no, query_rows in expected_by_query
            for row in query_rows.items()
        ],
    )
    assert_rows(
        log.groupBy("status").count(),
        [
            ("run", 7),
            ("no_query", 2),
            ("bad_column", 1),
            ("unsupported", 1),
            ("not_staged", 1),
        ],
    )
    assert (("N", "M"),) in get_sorted_rows(log.select("output_columns"))


def test_rows_are_loaded_or_quarantined_and_reruns_are_idempotent(
    spark, estate, output
):
    for _ in range(2):
        outcomes = warehouse_load.load_warehouse(estate, output)

    assert_rows(
        outcomes.drop("dataset_id", "table_name", "query_no"),
        [
            (11, "loaded", (), 2),
            (12, "quarantined", ("Day",), 1),
            (13, "quarantined", ("Id",), 0),
            (14, "quarantined", ("Id",), 0),
            (15, "loaded", (), 0),
        ],
    )
    loaded, quarantined, report = (
        spark.read.parquet(output.path(name))
        for name in (
            warehouse_load.LOADED,
            warehouse_load.QUARANTINED,
            warehouse_load.LOAD_REPORT,
        )
    )
    assert_rows(
        loaded.selectExpr("to_json(converted)"),
        [
            ('{"Absent":null,"Day":"2025-02-28","Id":7}',),
            ('{"Absent":null,"Day":null,"Id":null}',),
        ],
    )
    assert_rows(quarantined.select("unconverted.Id"), [("7",), ("x",), ("3000000000",)])
    assert_rows(report, [("e", "T", 2, 3)])


def test_value_conversion_for_each_sql_type(spark):
    guid = "0123abcd-0123-ABCD-0123-0123456789ab"
    cases = {
        "VARCHAR(255)": {"😀" * 255: "😀" * 255, " " * 256: None, "": ""},
        "VARCHAR(MAX)": {" a" * 9000: " a" * 9000},
        "VARBINARY(MAX)": {" a ": " a "},
        "INT": {
            " -2147483648 ": "-2147483648",
            "2147483648": None,
            "1.0": None,
            "\t1": None,
        },
        "BIGINT": {"007": "7", "1,200": None, str(2**63): None},
        "FLOAT": {"1,2e1\xa0": "120.0", "inf": None, "1e999": None},
        "NUMERIC(18, 2)": {
            "9" * 16 + ".994": "9" * 16 + ".99",
            "-" + "9" * 16 + ".995": None,
            "1,200.005": "1200.01",
            "0e99": "0",
            "1e-999999999": "0",
            "+.5e1": "5",
            "1e16": None,
        },
        "DATE": {
            "2024-02-29": "2024-02-29",
            "2025-02-29": None,
            "2024-02-29 00:00:00": None,
        },
        "TIME(6)": {"23:59:59": "23:59:59", "24:00:00": None, "8:30:00": None},
        "DATETIME2": {
            "2025-10-05 02:30:00": "2025-10-05 02:30:00",
            "2025-10-17": "2025-10-17 00:00:00",
            "2025-10-17T08:30:00": None,
            "0000-01-01": None,
        },
        "BIT": {"TRUE": "true", "0": "false", "yes": None},
        "UNIQUEIDENTIFIER": {guid: guid.lower(), guid[1:]: None},
    }
    rows = [
        (sql_type, *case)
        for sql_type, type_cases in cases.items()
        for case in type_cases.items()
    ]
    sql_type, text = F.col("kind"), F.col("text")
    value = to_warehouse_value(normalize_value(text, sql_type), sql_type).cast("string")
    assert_rows(
        table(spark, "kind string, text string", rows).withColumn("value", value), rows
    )


def test_sample_results_match_translated_sql(spark, sample_folder, output):
    estate = Estate.from_folder(spark, sample_folder)
    results, log = warehouse_load.run_load_queries(estate, output)
    result_rows = get_sorted_rows(results)
    staged_columns = estate.listing("staging_columns")
    queries = log.filter("status = 'run'")
    to_spark_sql = partial(load_queries.by_rules, dialect=SPARK_SQL)
    queries = load_queries.with_staged_columns(queries, staged_columns).withColumn(
        "target_table", F.lit("staged")
    )
    longest_queries = to_spark_sql(queries).orderBy(F.desc(F.length("m_code"))).take(15)
    assert any("Distinct" in query.m_code for query in longest_queries)

    for query in longest_queries:
        staged_rows = estate.listing("staging_rows").filter(
            (F.col("dataset_id") == query.dataset_id)
            & (F.col("table_name") == query.table_name)
        )
        columns = [
            F.get("cells", column_no).alias(name) for column_no, name in query.staged
        ]
        staged_rows.select("row_id", *columns).createOrReplaceTempView("staged")
        sql_rows = spark.sql(query.generated_sql).collect()
        assert Counter(
            tuple(None if v is None else str(v) for v in row) for row in sql_rows
        ) == Counter(
            row[4]
            for row in result_rows
            if row[:3] == (query.dataset_id, query.table_name, query.query_no)
        )


def test_only_grouped_rows_are_materialized_between_passes(spark, monkeypatch):
    materialized_dfs = []
    materialize = staged_loads.materialize

    def materialize_spy(df, label):
        materialized_dfs.append(materialize(df, label))
        return materialized_dfs[-1]

    monkeypatch.setattr(staged_loads, "materialize", materialize_spy)
    queries = [
        ("d", "T", None, None, code(step))
        for step in ("Distinct(_)", "PromoteHeaders(_)")
    ]
    plans = staged_loads.plan_queries(
        table(spark, "model_expressions", queries),
        table(spark, "staging_columns", [("d", "T", 0, "Id")]),
    )
    staged_rows = table(
        spark, "staging_rows", [(i, "d", "T", [str(i % 3)]) for i in range(300)]
    )
    results = staged_loads.run_queries(materialize(plans), staged_rows)
    assert_rows(results.groupBy("query_no").count(), [(1, 3), (2, 300)])
    assert [df.count() for df in materialized_dfs] == [3]


def test_key_check_validates_referential_integrity(spark, tmp_path):
    facts = [["a", "ignored"], ["a"], ["A"], ["A"], ["a "], [""], [None], [], None]
    folder = write_input_tables(
        tmp_path,
        model_relationships=[
            (1, "d", "Facts", "Key", "Items", "Key"),
            (2, "d", "Items", "Key", "Facts", "Key"),
            (3, "d", "Empty", "Key", "Items", "Key"),
            (4, "d", "Items", "Key", "Empty", "Key"),
            (5, "d", "Facts", "key", "Items", "Key"),
            (6, "other", "Facts", "Key", "Items", "Key"),
        ],
        staging_columns=[
            *[("d", name, 0, "Key") for name in ("Facts", "Items", "Empty")],
            ("d", "Facts", 1, "Key"),
        ],
        staging_rows=[
            *[(row_id, "d", "Facts", cells) for row_id, cells in enumerate(facts)],
            *[
                (row_id, "d", "Items", [key])
                for row_id, key in enumerate(["a", "", ""], 20)
            ],
        ],
    )
    assert_rows(
        relationship_key_check(spark, folder).drop("dataset_id"),
        [
            (1, "broken", 9, 4, 3, 2, 0),
            (2, "broken", 3, 2, 0, 0, 2),
            (3, "sound", 0, 0, 0, 0, 0),
            (4, "broken", 3, 2, 1, 1, 0),
            *[
                (relationship_id, "not_staged", *[None] * 5)
                for relationship_id in (5, 6)
            ],
        ],
    )
