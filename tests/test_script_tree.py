"""Script directory discovery, auditing and refresh. All files and catalogs are synthetic."""

from pathlib import Path

from stocktake.plans import migration, script_run
from stocktake.plans.estate_analysis import Estate, save_results
from stocktake.sources import file_tree
from stocktake.sources.file_tree import FileTree
from stocktake.sources.sinks import OutputFolder
from stocktake.sources.tables import read_table
from stocktake.sources.text_files import WITHDRAWN_SQL
from tests.support import (
    assert_rows,
    assert_same_rows,
    write_input_tables,
    get_sorted_rows,
    run_reference_query,
    table,
)


def write_files(root: Path, files: dict[str, str | bytes]) -> str:
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(
            content if isinstance(content, bytes) else content.encode()
        )
    return str(root)


def get_script_path(dataset_id: str) -> str:
    return f"sql_scripts/{dataset_id}/{dataset_id}_create_tables.sql"


def test_file_tree_lists_and_reads_visible_files_in_full(spark, tmp_path):
    visible = {
        "top.sql": "",
        "a [1]/{b}/c*/é %20+.gz": "plain\r\n😀",
        "a [1]/long": "x" * 3_000_000,
    }
    hidden = {"_manifest/part": "x", "a [1]/.draft": "x"}
    tree = FileTree(
        spark, write_files(tmp_path / "my tree", visible | hidden | {"bad": b"\xff!"})
    )
    (tmp_path / "my tree" / "bare").mkdir()

    assert_rows(
        tree.read(tree.files()).drop("modified_micros"),
        [
            *[(name, len(text.encode()), text) for name, text in visible.items()],
            ("bad", 2, "�!"),
        ],
    )
    assert tree.files("absent").isEmpty()
    assert tree.read(
        table(spark, "file_path string", zip(["absent", "bare", "bad/x"]))
    ).isEmpty()


def test_dataset_folders_are_distributed_across_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(file_tree, "PATHS_PER_TASK", 20)
    scripts = {get_script_path(f"d{i}"): "x" * i for i in range(400)}
    unrelated_files = {
        "sql_scripts/d1/d2_create_tables.sql": "x",
        "sql_scripts/notes": "x",
    }
    root = write_files(
        tmp_path, scripts | unrelated_files | {get_script_path("gone"): WITHDRAWN_SQL}
    )

    discovered = script_run.discover_scripts(spark, root)
    assert_rows(discovered, scripts.items())
    assert discovered.rdd.getNumPartitions() >= 20


def test_discovery_by_dataset_id_skips_directory_listing(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(FileTree, "entries")
    root = write_files(
        tmp_path,
        {
            get_script_path("a"): "A",
            get_script_path("b"): "B",
            ".._create_tables.sql": "x",
        },
    )
    discovered = script_run.discover_scripts(spark, root, ["a", "absent", ".."])
    assert_rows(discovered, [(get_script_path("a"), "A")])


def test_directory_audit_matches_reference_query(
    spark, sample_folder, tmp_path, output
):
    files = dict(get_sorted_rows(read_table(spark, sample_folder, "script_files")))
    root = write_files(
        tmp_path / "tree", files | {get_script_path("gone"): WITHDRAWN_SQL}
    )
    audit = script_run.audit_scripts(
        root, read_table(spark, sample_folder, "datasets"), output
    )
    assert_same_rows(
        audit.toArrow(), run_reference_query("script_folder_audit", sample_folder)
    )


def test_rerun_withdraws_stale_load_scripts_only_for_selected_datasets(
    spark, tmp_path, output
):
    m_template = 'let S = Csv.Document("x"), R = Table.SelectColumns(S, {"%s"}) in R'
    datasets = ["edited", "../vanished", "other"]
    tables = ["Kept", "Broken", "Dropped"]
    staging_columns = table(
        spark, "staging_columns", [(d, t, 0, "Id") for d in datasets for t in tables]
    )

    def export_scripts(
        run_name: str, queries: list[tuple], dataset_ids=None
    ) -> dict[tuple, str]:
        input_folder = write_input_tables(
            tmp_path / run_name,
            workspaces=[("w", "Team")],
            datasets=[(d, d, "w") for d in {query[0] for query in queries}],
            model_expressions=[
                (d, t, None, None, m_template % column) for d, t, column in queries
            ],
        )
        analysis = OutputFolder(spark, f"{input_folder}/analysis")
        save_results(Estate.from_folder(spark, input_folder), analysis, ["expressions"])
        migration.export_load_scripts(analysis, staging_columns, output, dataset_ids)
        return {
            (path.parts[-3].split("_")[-1], path.name.split("_")[0]): path.read_text()
            for path in Path(output.root).rglob("*.sql")
        }

    before = export_scripts("first", [(d, t, "Id") for d in datasets for t in tables])
    write_files(
        Path(output.root), {"sql_scripts/edited/m_to_sql/Mine_by_hand.sql": "SELECT 1"}
    )
    after = export_scripts(
        "second", [("edited", "Kept", "Id"), ("edited", "Broken", "No")], datasets[:2]
    )

    withdrawn = {name for name, text in after.items() if text == WITHDRAWN_SQL}
    assert withdrawn == {("edited", t) for t in tables[1:]} | {
        ("vanished", t) for t in tables
    }
    assert all(after["other", name] == before["other", name] for name in tables)
    assert "SELECT" in after["edited", "Kept"] and after["edited", "Mine"] == "SELECT 1"
