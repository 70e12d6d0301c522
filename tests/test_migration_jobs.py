"""End-to-end tests from analysis to specs, scripts and deployment, using synthetic catalogs."""

import json
import re
import sqlite3
from collections import Counter
from contextlib import closing
from functools import partial
from pathlib import Path

import pytest

from stocktake.operators.migration import ddl, scripts
from stocktake.plans import migration, script_run
from stocktake.plans.estate_analysis import (
    RESULT_TABLES,
    Estate,
    run_analysis,
    save_results,
)
from stocktake.queries.migration import (
    ddl_documentation,
    generated_script_run,
    warehouse_ddl_deploy,
)
from stocktake.sources import warehouse
from stocktake.sources.sinks import OutputFolder
from stocktake.sources.text_files import WITHDRAWN_SQL
from tests.support import (
    assert_rows,
    write_input_tables,
    get_sorted_rows,
    run_reference_query,
    table,
)

LOAD_QUERY_TEMPLATE = (
    'let S = Csv.Document("x"), R = Table.SelectColumns(S, {"%s"}) in R'
)
LONG_NAME = "é" * 150

SALES_SCRIPT = """\
-- Table: Days
-- Usage: 0 measures, 1 relationships
CREATE TABLE [Days] (
    [Day] DATE
);

-- Table: Net Sales
-- Usage: 1 measures, 1 relationships
CREATE TABLE [Net Sales] (
    [Due Date] DATE,
    [Größe [kg]]] VARCHAR(MAX)
);"""


@pytest.fixture(scope="module")
def analysis(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("estate")
    total_measure = "'Net Sales'[Total]"
    size_column = "'Net Sales'[Größe [kg]]"
    input_folder = write_input_tables(
        root / "landed",
        workspaces=[("w", "Team", "Workspace"), ("admin", "Admin", "AdminInsights")],
        datasets=[
            ("sales", "Sales", "w"),
            ("empty", "Empty", "w", None, [("tables", "Failed\nCaused by\nNo access")]),
            ("hidden", "Hidden", "admin"),
        ],
        reports=[
            (
                "r1",
                "Good",
                "PowerBIReport",
                "w",
                "sales",
                "PBIR",
                [("Net Sales", "Total", "Measure")],
            ),
            ("r2", "Cut", "PowerBIReport", "w", "sales", None, None, '{"sections": ['),
        ],
        model_tables=[("sales", "Net Sales"), ("sales", "Days"), ("sales", "Spare")],
        model_fields=[
            ("sales", "Net Sales", "Total", True),
            ("sales", "Net Sales", "Größe [kg]", False, "Data", "Large Text"),
            ("sales", "Net Sales", "Due Date", False, "Data", "Date"),
            ("sales", "Days", "Day", False, "Data", "Date"),
            ("sales", "Spare", "Note", False, "Data", "String"),
        ],
        model_relationships=[
            (7, "sales", "Net Sales", "Due Date", "Days", "Day", True)
        ],
        model_dependencies=[
            (
                "sales",
                "Measure",
                "Total",
                total_measure,
                "Column",
                "Net Sales",
                size_column,
            )
        ],
        model_expressions=[
            *[
                ("sales", name, None, None, LOAD_QUERY_TEMPLATE % "Day")
                for name in ("Days", "DAYS", "Items", LONG_NAME)
            ],
            ("sales", "Net Sales", None, None, LOAD_QUERY_TEMPLATE % "a"),
            *[("sales", "Net Sales", None, None, LOAD_QUERY_TEMPLATE % "b")] * 201,
            ("sales", "Spare", None, None, "untranslatable"),
        ],
    )
    analysis_output = OutputFolder(spark, str(root / "analysis"))
    for _ in range(2):
        run_analysis(Estate.from_folder(spark, input_folder), analysis_output)
    return analysis_output


def read_output_files(output, name: str) -> dict[str, str]:
    root = Path(output.path(name))
    paths = [*root.rglob("*.sql"), *root.rglob("*.json")]
    return {str(path.relative_to(root)): path.read_text("utf-8") for path in paths}


def test_analysis_rerun_overwrites_results_with_single_timestamp(spark, analysis):
    result_dfs = [
        spark.read.parquet(analysis.path(name)) for name in RESULT_TABLES.values()
    ]
    timestamps = [get_sorted_rows(df.select("analysis_date")) for df in result_dfs]

    assert list(map(len, timestamps)) == [2, 5, 1, 1, 207, 2]
    assert len({timestamp for rows in timestamps for timestamp in rows}) == 1
    assert_rows(
        result_dfs[2].select("qualified_to", "workspace_name"),
        [("'Days'[Day]", "Team")],
    )
    errors_df = spark.read.parquet(analysis.path("analysis_errors"))
    assert_rows(
        errors_df.select("item_id", "step"), [("empty", "tables"), ("r2", "layout")]
    )


def test_migration_writes_specs_and_executable_scripts(spark, analysis, output):
    results_df = migration.run_migration(
        analysis, output, ["sales", "empty", "hidden", "sales"]
    )

    assert_rows(
        results_df.select(
            "dataset_id", "status", "tables_count", "columns_count", "error_message"
        ),
        [
            ("sales", "success", 2, 3, ""),
            ("empty", "success", 0, 0, ""),
            ("hidden", "failed", 0, 0, "Dataset hidden not found"),
        ],
    )
    assert read_output_files(output, "sql_scripts") == {
        "sales/sales_create_tables.sql": SALES_SCRIPT
    }

    specs = {
        path: json.loads(text)
        for path, text in read_output_files(output, "migration_specs").items()
    }
    spec = specs["sales.json"]
    assert (
        set(specs) == {"sales.json", "empty.json"} and spec["metadata"]["exported_at"]
    )
    assert list(spec) == ["dataset_metadata", "tables", "exclusions", "metadata"]
    assert spec["exclusions"]["excluded_tables"] == ["Spare"]
    assert spec["tables"][1]["columns"][0]["referenced_table"] == "Days"
    assert spec["tables"][0]["relationships_to"][0]["from_column"] == "Due Date"

    scripts_df = script_run.discover_scripts(spark, output.root)
    run_results_df = script_run.run_scripts(scripts_df, output, ["sales", "empty"])
    assert_rows(
        run_results_df.select("dataset_id", "status", "executed"),
        [("sales", "success", 2), ("empty", "missing", 0)],
    )


def test_migration_requires_datasets_and_analysis_output(analysis, output):
    with pytest.raises(ValueError):
        migration.run_migration(analysis, output, [])
    with pytest.raises(FileNotFoundError):
        migration.run_migration(output, output, all_datasets=True)


def test_failed_analysis_blocks_migration_until_rerun(
    spark, output, tmp_path, monkeypatch
):
    estate = Estate.from_folder(
        spark,
        write_input_tables(
            tmp_path / "landed", workspaces=[("w", "Team")], datasets=[("d", "D", "w")]
        ),
    )

    def fail_on_save(*_):
        raise RuntimeError("made-up crash")

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(OutputFolder, "save", fail_on_save)
        run_analysis(estate, output)
    with pytest.raises(FileNotFoundError):
        migration.run_migration(output, output, all_datasets=True)

    run_analysis(estate, output)
    results_df = migration.run_migration(output, output, all_datasets=True)
    assert not output.has(RESULT_TABLES["features"])
    assert_rows(results_df.select("dataset_id", "status"), [("d", "success")])


def test_llm_output_only_affects_sql_comments(analysis, output):
    def stub_llm(prompt):
        if "Column Day" in prompt:
            raise RuntimeError("no answer")
        return "Made up :)\nDROP TABLE [Days];"

    describe = ddl.make_llm_describer(lambda: stub_llm, pause=0)
    migration.run_migration(analysis, output, all_datasets=True, describe=describe)
    (script,) = read_output_files(output, "sql_scripts").values()

    assert strip_comment_lines(script) == strip_comment_lines(SALES_SCRIPT)
    assert script.count("-- Made up") == 4 and "-- Column Day of table Days" in script


def strip_comment_lines(script: str) -> list[str]:
    return [line for line in script.splitlines() if not line.lstrip().startswith("--")]


def test_documentation_covers_every_migrated_column(spark, odd_folder):
    reference_ddl = {
        row[:2]: row[-1]
        for row in get_sorted_rows(
            run_reference_query("create_table_scripts", odd_folder)
        )
    }
    documented_rows = ddl_documentation(spark, odd_folder).collect()

    assert len(documented_rows) == len(reference_ddl)
    for row in documented_rows:
        assert strip_comment_lines(row.statement_text) == strip_comment_lines(
            reference_ddl[row[:2]]
        )
        assert row.statement_text.count("-- Column ") == len(row.column_names)


def test_load_scripts_never_overwrite_each_other(spark, analysis, output):
    table_names = ["Days", "DAYS", "Net Sales", LONG_NAME, "Items"]
    staging_columns = [
        ("sales", name, *column)
        for name in table_names
        for column in enumerate(["Day", "a", "b"])
    ]
    outcomes_df = migration.export_load_scripts(
        analysis, table(spark, "staging_columns", staging_columns), output
    )
    files = read_output_files(output, "sql_scripts")

    assert_rows(
        outcomes_df.select("file_name", "target_table", "status"),
        [
            *[
                (f"{name}_table.sql", f"stg_{name}", "success")
                for name in table_names
                if " " not in name
            ],
            *[("Net_Sales_table.sql", "stg_Net Sales", "success")] * 202,
            ("Spare_table.sql", "stg_Spare", "failed"),
        ],
    )
    assert len({path.lower() for path in files}) == 206
    assert_rows(
        outcomes_df.select("file_path"),
        [(None,), *[(f"sql_scripts/{path}",) for path in files]],
    )
    assert files["sales/m_to_sql/Items_table.sql"].splitlines()[1:8] == [
        "-- Dataset: Sales (sales)",
        "-- Workspace: Team",
        "-- Table: Items",
        "-- Expression type: table",
        "-- Object: none",
        "-- Target table: stg_Items",
        f"-- Original M code: {LOAD_QUERY_TEMPLATE % 'Day'}",
    ]


def test_deployment_halts_on_error_and_can_resume(spark, tmp_path):
    def build_script(dataset_id, *table_names):
        sql = "\n".join(f"CREATE TABLE [{name}] (\n[id] INT);" for name in table_names)
        return f"sql_scripts/{dataset_id}/{dataset_id}_create_tables.sql", sql

    remaining_scripts = [build_script(name, name) for name in "cdefgh"]
    files_df = table(
        spark,
        "script_files",
        [build_script("a", "One"), build_script("b", "ONE", "Two"), *remaining_scripts],
    )
    statements_df = scripts.split_statements(scripts.extract_table_scripts(files_df))
    connect = partial(sqlite3.connect, str(tmp_path / "warehouse.db"), timeout=60)

    initial_outcomes = [("One", "executed"), ("ONE", "rejected"), ("Two", "skipped")]
    for halt, remaining_outcome in [
        (True, "skipped"),
        (False, "executed"),
        (True, "executed"),
    ]:
        outcomes_df = warehouse.deploy(statements_df, connect, halt=halt)
        assert_rows(
            outcomes_df.select("table_name", "outcome"),
            [*initial_outcomes, *[(name, remaining_outcome) for name in "cdefgh"]],
        )
    with closing(connect()) as connection:
        created_tables = connection.execute("SELECT name FROM sqlite_master").fetchall()
    assert set(created_tables) == set(zip(["One", *"cdefgh", warehouse.JOURNAL_TABLE]))


def test_all_generated_scripts_are_discovered_and_executed(spark, sample_folder):
    dataset_ids = run_reference_query("create_table_scripts", sample_folder)[
        "dataset_id"
    ].to_pylist()
    assert_rows(
        generated_script_run(spark, sample_folder).select(
            "dataset_id", "status", "executed"
        ),
        [
            (dataset_id, "success", count)
            for dataset_id, count in Counter(dataset_ids).items()
        ],
    )


def test_deployment_plan_skips_statements_after_first_rejection(spark, odd_folder):
    plan_df = warehouse_ddl_deploy(spark, odd_folder)
    outcomes_pdf = plan_df.orderBy("dataset_id", "statement_no").toPandas()

    assert (
        len(outcomes_pdf)
        == run_reference_query("script_statements", odd_folder).num_rows
    )
    assert re.fullmatch("e*rs+", outcomes_pdf.outcome.str[0].sum())
    assert (
        outcomes_pdf.error_message.notna() == (outcomes_pdf.outcome == "rejected")
    ).all()


@pytest.mark.parametrize("ids", [["sales"], None], ids=["listed", "all"])
def test_deleted_dataset_leaves_no_deployable_scripts(
    spark, analysis, output, tmp_path, ids
):
    migration.run_migration(analysis, output, ids, all_datasets=not ids)
    Path(output.path("sql_scripts/sales/mine.sql")).write_text("by hand")
    empty_analysis = OutputFolder(spark, str(tmp_path / "later"))
    save_results(
        Estate.from_folder(spark, write_input_tables(tmp_path / "nothing")),
        empty_analysis,
        ["expressions"],
    )
    migration.run_migration(empty_analysis, output, ids, all_datasets=not ids)

    assert json.loads(read_output_files(output, "migration_specs")["sales.json"]) == {
        "withdrawn": True
    }
    assert read_output_files(output, "sql_scripts") == {
        "sales/sales_create_tables.sql": WITHDRAWN_SQL,
        "sales/mine.sql": "by hand",
    }
    assert script_run.discover_scripts(spark, output.root).isEmpty()


def test_distinguishes_empty_and_missing_scripts(spark, output):
    path = Path(output.path("sql_scripts/blank é/blank é_create_tables.sql"))
    path.parent.mkdir(parents=True)
    path.touch()
    scripts_df = script_run.discover_scripts(spark, output.root)
    run_results_df = script_run.run_scripts(scripts_df, output, ["blank é", "absent"])
    assert_rows(
        run_results_df.select("dataset_id", "status"),
        [("blank é", "empty"), ("absent", "missing")],
    )
