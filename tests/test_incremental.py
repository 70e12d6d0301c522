"""Test that upsert and streaming results are independent of input order and batching."""

from datetime import date
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from stocktake.operators.sheets.cells import Period
from stocktake.plans.sheet_history import upsert_readings
from stocktake.sources import merged_table
from stocktake.sources.merged_table import MergedTable
from stocktake.sources.tables import read_table, stream_table
from stocktake.streaming import download_health, object_popularity, tank_levels
from tests.support import assert_rows, assert_same_rows, run_reference_query, table

AS_OF = date(2025, 10, 31)


def crash_after_next_merge(monkeypatch):
    """Raise after the next merge completes, simulating a crash before progress is checkpointed."""
    original_merge = MergedTable.merge

    def merge_and_crash(self, batch):
        monkeypatch.setattr(MergedTable, "merge", original_merge)
        original_merge(self, batch)
        raise RuntimeError("made-up crash")

    monkeypatch.setattr(MergedTable, "merge", merge_and_crash)


def test_merge_upserts_only_new_keys_and_newer_versions(spark, output, monkeypatch):
    monkeypatch.setattr(merged_table, "COMPACT_AFTER", 3)
    schema = "key string, version int, value string"
    target = MergedTable(spark, output.path("table"), schema, ["key"], ["version"])
    batch = table(
        spark, schema, [("a", 1, "late"), ("b", 3, "new"), ("b", 2, "x"), ("c", 1, "c")]
    )

    assert target.read().isEmpty()
    target.merge(table(spark, schema, [("a", 2, "kept"), ("b", 1, "old")]))
    for _ in range(2):
        target.merge(batch)
        assert_rows(target.read(), [("a", 2, "kept"), ("b", 3, "new"), ("c", 1, "c")])
    # The partitions for a and b were compacted on their third write; c's has had only two writes.
    assert spark.read.parquet(target.path).count() == 4


DATED_SCHEMA = "key int, day date, version int"


def make_dated_table(spark, output) -> MergedTable:
    path = output.path("table")
    return MergedTable(
        spark,
        path,
        DATED_SCHEMA,
        ["key", "day"],
        ["version"],
        buckets=4,
        month_of="day",
    )


@pytest.mark.parametrize("is_small", [True, False])
def test_merge_appends_one_file_per_partition(spark, output, monkeypatch, is_small):
    monkeypatch.setattr(merged_table, "SMALL_BATCH_ROWS", 90 if is_small else 89)
    target = make_dated_table(spark, output)
    rows = [(key, date(2025, key % 3 + 1, 2), 1) for key in range(90)]
    target.merge(table(spark, DATED_SCHEMA, rows))

    assert_rows(target.read(), rows)
    task_ids = [
        file.name.split("-")[1] for file in Path(target.path).glob("part=*/*.parquet")
    ]
    assert len(task_ids) == 3 * 4
    if is_small:
        assert len(set(task_ids)) >= min(2, spark.sparkContext.defaultParallelism)


def test_merge_reads_no_existing_rows_and_compaction_prunes_partitions(
    spark, output, monkeypatch
):
    target = make_dated_table(spark, output)
    merge_key = (0, date(2025, 1, 1))
    target.merge(table(spark, DATED_SCHEMA, [(*merge_key, 1)]))
    (partition_dir,) = Path(target.path).glob("part=*")
    target.merge(
        table(
            spark,
            DATED_SCHEMA,
            [(key, date(2025, key % 3 + 1, 2), 1) for key in range(90)],
        )
    )

    assert len(list(Path(target.path).glob("part=*"))) == 3 * 4
    for file in Path(target.path).glob("part=*/*.parquet"):
        if file.parent != partition_dir:
            file.write_text("corrupted on purpose, so that reading it fails")
    target.merge(
        table(
            spark,
            DATED_SCHEMA,
            [(key, date(2025, key % 3 + 1, 2), 1) for key in range(90)],
        )
    )
    monkeypatch.setattr(merged_table, "COMPACT_AFTER", 4)
    target.merge(table(spark, DATED_SCHEMA, [(*merge_key, 2)]))
    assert_rows(
        spark.read.parquet(str(partition_dir)).filter("day = '2025-01-01'"),
        [(*merge_key, 2)],
    )


def test_compaction_removes_superseded_rows_after_crash(spark, output, monkeypatch):
    monkeypatch.setattr(merged_table, "COMPACT_AFTER", 3)
    target = make_dated_table(spark, output)

    def make_rows(keys, version):
        return [(key, AS_OF, version) for key in keys]

    def truncate_partition_and_crash(self):
        for file in next(Path(self.path).glob("part=*")).iterdir():
            file.unlink()
        raise RuntimeError("made-up crash while replacing partitions")

    target.merge(table(spark, DATED_SCHEMA, make_rows(range(60), 1)))
    target.merge(table(spark, DATED_SCHEMA, make_rows(range(40), 2)))
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(MergedTable, "_finish_compaction", truncate_partition_and_crash)
        target.merge(table(spark, DATED_SCHEMA, make_rows(range(40), 3)))
    expected = make_rows(range(40), 3) + make_rows(range(40, 60), 1)
    assert_rows(target.read(), expected)

    target.merge(table(spark, DATED_SCHEMA, make_rows(range(40), 3)))
    assert_rows(spark.read.parquet(target.path).drop("part"), expected)


def test_upsert_handles_crash_and_late_arriving_downloads(
    spark, odd_folder, output, monkeypatch
):
    downloads = read_table(spark, odd_folder, "sheet_downloads")
    period = Period.until(AS_OF)
    is_recent = "fetched_at >= TIMESTAMP_NTZ '2025-10-05 02:20'"

    crash_after_next_merge(monkeypatch)
    with pytest.raises(RuntimeError):
        upsert_readings(downloads.filter(is_recent), output, period)
    upsert_readings(downloads.filter(is_recent), output, period, batches=2)
    result = upsert_readings(
        downloads.filter(f"NOT {is_recent}"), output, period, batches=1
    )

    assert_same_rows(
        result.toArrow(), run_reference_query("readings_upsert", odd_folder)
    )


@pytest.mark.parametrize(
    "name, source, job",
    [
        ("stream_latest_tank_levels", "sheet_downloads", tank_levels),
        ("stream_download_health", "sheet_downloads", download_health),
        ("stream_object_popularity", "reports", object_popularity),
    ],
)
def test_stream_resumes_after_crash(
    spark, odd_folder, output, tmp_path, monkeypatch, name, source, job
):
    rows = pq.read_table(Path(odd_folder, f"{source}.parquet"))
    rows = rows.take(Random(5).sample(range(rows.num_rows), rows.num_rows))
    landing_dir = tmp_path / f"{source}.parquet"
    landing_dir.mkdir()
    job_args = {
        tank_levels: (output, AS_OF),
        download_health: (output,),
        object_popularity: (read_table(spark, odd_folder, "workspaces"), output),
    }

    def run_stream():
        job.start(
            stream_table(spark, str(tmp_path), source), *job_args[job]
        ).awaitTermination()

    pq.write_table(rows[: rows.num_rows // 2], landing_dir / "first.parquet")
    crash_after_next_merge(monkeypatch)
    with pytest.raises(StreamingQueryException):
        run_stream()
    pq.write_table(rows[rows.num_rows // 2 :], landing_dir / "second.parquet")
    run_stream()
    run_stream()

    result = job.table(output).read().drop("fetched_at")
    assert_same_rows(result.toArrow(), run_reference_query(name, odd_folder))


def test_stream_table_raises_on_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_table(spark, str(tmp_path), "reports")
