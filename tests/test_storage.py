"""Tests for output locations and overwrite behavior on reruns."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from stocktake.sources import scratch
from stocktake.sources.file_tree import FileTree
from stocktake.sources.paths import exists
from stocktake.sources.sinks import OutputFolder
from stocktake.sources.text_files import (
    sanitize_path_segment,
    read_active_files,
    write_text_files,
)
from tests.support import assert_rows, table


def test_text_files_round_trip_and_stale_files_are_deactivated(spark, output):
    def write(files, **options):
        return write_text_files(
            table(spark, "script_files", files.items()),
            output.path("tree"),
            "demo",
            **options,
        )

    def assert_active_files(files):
        tree = FileTree(spark, output.root)
        actual_df = read_active_files(tree, tree.files("tree").select("file_path"))
        assert_rows(actual_df, [(f"tree/{path}", text) for path, text in files.items()])

    initial_files = {"a b/ü+%20.sql": "é\r\n😀", "c/old.sql": "old"}
    assert write(initial_files | {"d/none.sql": ""}) == 2
    assert not Path(output.path("tree/d")).exists()
    Path(output.path("tree/c/mine.sql")).write_text("by hand")

    write({"e/part.sql": "part"}, complete=False)
    assert_active_files(initial_files | {"e/part.sql": "part", "c/mine.sql": "by hand"})

    write({"a b/ü+%20.sql": "new"})
    assert_active_files({"a b/ü+%20.sql": "new", "c/mine.sql": "by hand"})


def test_sanitize_path_segment_prevents_path_traversal(spark):
    # Synthetic malicious file names.
    names = [
        "..",
        "../x",
        "/etc",
        "a\\b",
        "",
        "_manifest",
        "a:b",
        "\0",
        "é" * 200,
        "é" * 201,
    ]
    names_df = table(
        spark, "name string", [(name,) for name in [*names, "Größe 1.sql"]]
    )
    segments = [
        row[0] for row in names_df.select(sanitize_path_segment("name")).collect()
    ]

    assert len(set(segments)) == len(segments) and segments.pop() == "Größe 1.sql"
    assert all(
        segment[0].isalnum()
        and segment.isascii()
        and "/" not in segment
        and len(segment) < 100
        for segment in segments
    )


def test_saved_tables_can_be_registered_in_the_catalog(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path), database="default")
    for row_count in (3, 2):
        output.save("numbers", spark.range(row_count))
    assert (
        spark.table("default.numbers").count()
        == output.read("numbers", "id bigint").count()
        == 2
    )


def test_only_previous_outputs_are_overwritten(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    (tmp_path / "notes").mkdir()
    (tmp_path / "notes" / "mine.txt").write_text("by hand")
    (tmp_path / "table.parquet").write_text("by hand")

    for name in ("notes", "table.parquet"):
        with pytest.raises(FileExistsError):
            output.export_csv(name, spark.range(1))
    with pytest.raises(ValueError):
        output.save("..", spark.range(1))
    assert (tmp_path / "notes" / "mine.txt").exists()


def test_temporary_tables_removes_only_tables_created_in_scope(spark):
    outer_files = scratch.materialize(spark.range(1)).inputFiles()
    with scratch.temporary_tables(spark):
        scoped_files = scratch.materialize(spark.range(1)).inputFiles()
    assert exists(spark, outer_files[0]) and not exists(spark, scoped_files[0])


def make_fake_cluster_session(settings: dict[str, str]) -> SimpleNamespace:
    """Return a fake SparkSession with a YARN master and the given settings."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=settings)


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    assert scratch.scratch_path(session, "step").startswith("hdfs:///shared/step-")
    with pytest.raises(ValueError):
        scratch.scratch_path(make_fake_cluster_session({}), "step")
