"""Schema patches from stored DDL to the current spec. All scripts and catalogs are synthetic."""

import sqlite3
from contextlib import closing
from pathlib import Path

from stocktake.operators.migration import ddl, patches
from stocktake.plans.dataset_selection import Selection
from stocktake.plans.migration import PATCH_FOLDER, write_patches
from stocktake.sources.text_files import WITHDRAWN_SQL
from tests.support import assert_rows, table

SCRIPTS_SCHEMA = "dataset_id string, script_text string"
COLUMNS_SCHEMA = (
    "dataset_id string, table_name string, column_name string, sql_type string"
)

STORED_SCRIPT = "CREATE TABLE [Sales] (\n[Id] BIGINT,\n[Old] DATE\n);"
SPEC = [("Sales", "Id", "INT"), ("Sales", "Due", "DATE"), ("Days", "Day", "DATE")]


def test_only_lossless_conversions_are_widening(spark):
    cases = [
        ("int", "BIGINT", True),
        ("BIGINT", "INT", False),
        ("INT", "NUMERIC(18, 2)", True),
        ("BIGINT", "NUMERIC(19, 4)", False),
        ("NUMERIC(10)", "INT", False),
        ("DECIMAL(10,2)", "NUMERIC(18, 2)", True),
        ("NUMERIC(18,2)", "NUMERIC(19, 4)", False),
        ("NUMERIC(19,4)", "NUMERIC(18, 2)", False),
        ("VARCHAR(8000)", "VARCHAR(MAX)", True),
        ("VARCHAR(MAX)", "VARCHAR(8000)", False),
        ("NVARCHAR(10)", "VARCHAR(255)", False),
        ("DATETIME2", "DATETIME2(6)", False),
        (None, "INT", False),
    ]
    types = table(spark, "old string, new string", cases)
    assert_rows(
        types.withColumn("widens", patches.is_widening_conversion("old", "new")), cases
    )


def test_special_characters_in_names_cannot_escape_quotes_or_comments(spark):
    scripts = table(
        spark, SCRIPTS_SCHEMA, [("a", "CREATE TABLE dbo.T (\n[x] INT\n);"), ("b", "")]
    )
    columns = table(spark, COLUMNS_SCHEMA, [(d, "T\nDROP", "kg]", "INT") for d in "ab"])
    assert_rows(
        patches.build_patch_scripts(patches.build_patch_statements(scripts, columns)),
        [
            ("a", "-- To review: CREATE TABLE [T DROP] ([kg]]] INT);"),
            ("b", "CREATE TABLE [T\nDROP] ([kg]]] INT);"),
        ],
    )


def test_placeholder_only_table_needs_no_patch(spark):
    scripts = table(
        spark,
        SCRIPTS_SCHEMA,
        [("a", f"CREATE TABLE [T] (\n{ddl.PLACEHOLDER_COLUMN}\n);")],
    )
    assert patches.build_patch_statements(
        scripts, table(spark, COLUMNS_SCHEMA, [])
    ).isEmpty()


def test_patch_preserves_rows_and_rerun_withdraws_only_selected_patches(spark, output):
    def generate_patches(stored_scripts, dataset_ids):
        columns = table(
            spark, COLUMNS_SCHEMA, [(d, *column) for d in "ab" for column in SPEC]
        )
        selection = Selection.of(spark, dataset_ids)
        write_patches(
            table(spark, SCRIPTS_SCHEMA, stored_scripts.items()),
            columns,
            output,
            selection,
        )
        return [Path(output.path(PATCH_FOLDER), f"{d}.sql").read_text() for d in "ab"]

    patch_a, patch_b = generate_patches({"a": STORED_SCRIPT, "b": STORED_SCRIPT}, None)
    assert patch_a.splitlines() == [
        "CREATE TABLE [Days] ([Day] DATE);",
        "ALTER TABLE [Sales] ADD [Due] DATE;",
        "-- To review: ALTER TABLE [Sales] ALTER COLUMN [Id] INT;",
        "-- To review: ALTER TABLE [Sales] DROP COLUMN [Old];",
    ]
    with closing(sqlite3.connect(":memory:")) as conn:
        conn.executescript(
            f"{STORED_SCRIPT} INSERT INTO Sales VALUES (7, '2025-01-02'); {patch_a}"
        )
        sales_rows = conn.execute("SELECT Id, Old, Due FROM Sales").fetchall()
        assert sales_rows == [(7, "2025-01-02", None)]
        assert conn.execute("SELECT Day FROM Days").fetchall() == []

    current_ddl = "CREATE TABLE [Sales] (\n[Id] INT, [Due] DATE);\nCREATE TABLE [Days] (\n[Day] DATE);"
    assert generate_patches({"a": current_ddl, "b": current_ddl}, ["a"]) == [
        WITHDRAWN_SQL,
        patch_b,
    ]
    assert generate_patches({"a": STORED_SCRIPT}, None) == [patch_a, WITHDRAWN_SQL]
