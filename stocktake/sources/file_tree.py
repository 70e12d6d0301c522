"""List and read a directory tree of many small files on the executors.

Spark's built-in readers collect every path on the driver and skip zero-byte files. This module
keeps the listing in a DataFrame instead. The folders at each depth are distributed across tasks
and listed in parallel, so entries are only ever collected per folder. As in Spark, names that
start with a dot or an underscore are treated as hidden.
"""

import posixpath
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from itertools import batched
from math import ceil

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stocktake.sources.paths import open_storage, qualify_path
from stocktake.sources.scratch import materialize

PATHS_PER_TASK = 2_000
BYTES_PER_TASK = 128 * 2**20

# Maximum in-flight requests per task. Concurrency hides the high latency of object stores.
_MAX_CONCURRENT_REQUESTS = 8
_ENTRIES_PER_BATCH = 10_000
_ENTRY_SCHEMA = (
    "file_path string, is_folder boolean, size bigint, modified_micros bigint"
)


def _list_entries(
    file_system: fs.FileSystem, root: str, folder: str
) -> list[fs.FileInfo]:
    entries = file_system.get_file_info(
        fs.FileSelector(posixpath.join(root, folder), True)
    )
    return [entry for entry in entries if not entry.base_name.startswith((".", "_"))]


def _read_file_bytes(file_system: fs.FileSystem, root: str, path: str) -> bytes | None:
    path = posixpath.join(root, path)
    try:
        with file_system.open_input_stream(path, compression=None) as stream:
            return stream.read()
    except OSError:
        if file_system.get_file_info(path).is_file:
            raise
        return None


def _map_file_requests(
    request_fn: Callable, uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Apply `request_fn` to each `file_path` concurrently, yielding (chunk, results) pairs."""
    request_fn = partial(request_fn, *open_storage(uri))
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        for batch in batches:
            for offset in range(0, len(batch), _MAX_CONCURRENT_REQUESTS):
                chunk = batch.slice(offset, _MAX_CONCURRENT_REQUESTS)
                yield chunk, list(pool.map(request_fn, chunk["file_path"].to_pylist()))


def _list_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = (
        {
            "file_path": posixpath.join(folder, entry.base_name),
            "is_folder": entry.type == fs.FileType.Directory,
            "size": entry.size or 0,
            "modified_micros": (entry.mtime_ns or 0) // 1000,
        }
        for folders, listings in _map_file_requests(_list_entries, uri, batches)
        for folder, listing in zip(folders["file_path"].to_pylist(), listings)
        for entry in listing
    )
    return map(pa.RecordBatch.from_pylist, batched(entries, _ENTRIES_PER_BATCH))


def _read_batches(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for files, contents in _map_file_requests(_read_file_bytes, uri, batches):
        yield files.append_column("file_text", pa.array(contents, pa.binary()))


@dataclass(frozen=True)
class FileTree:
    """Distributed reader for a directory tree. Every `file_path` is relative to `root`."""

    spark: SparkSession
    root: str

    def entries(self, folder: str = "") -> DataFrame:
        """List a folder's direct children: `file_path`, `is_folder`, `size` and `modified_micros`.

        Returns an empty DataFrame if the folder does not exist.
        """
        folder_df = self.spark.range(1, numPartitions=1).select(
            F.lit(folder).alias("file_path")
        )
        return self._listing(folder_df)

    def files(self, folder: str = "") -> DataFrame:
        """Recursively list the files under a folder, including empty files."""
        level = all_entries = self.entries(folder)
        while count := (
            folders := level.filter("is_folder").select("file_path")
        ).count():
            level = self._listing(self._dealt_out(folders, count))
            all_entries = all_entries.union(level)
        return all_entries.filter("NOT is_folder").drop("is_folder")

    def read(self, files: DataFrame) -> DataFrame:
        """Read each `file_path` into a `file_text` column, dropping rows for missing files.

        Invalid UTF-8 bytes are replaced. An optional `size` column helps to size the partitions.
        """
        size_expr = F.sum("size") if "size" in files.columns else F.lit(0)
        count, total_bytes = files.agg(F.count("*"), size_expr).first()
        schema = StructType([*files.schema]).add("file_text", "binary")
        return (
            self._dealt_out(files, count, total_bytes or 0)
            .mapInArrow(
                partial(_read_batches, qualify_path(self.spark, self.root)), schema
            )
            .filter("file_text IS NOT NULL")
            .withColumn(
                "file_text", F.make_valid_utf8(F.col("file_text").cast("string"))
            )
        )

    def _listing(self, folders: DataFrame) -> DataFrame:
        entries = folders.mapInArrow(
            partial(_list_batches, qualify_path(self.spark, self.root)), _ENTRY_SCHEMA
        )
        return materialize(entries, "listing")

    def _dealt_out(self, paths: DataFrame, count: int, size: int = 0) -> DataFrame:
        """Repartition explicitly, since path rows are tiny compared with the I/O they trigger."""
        parallelism = min(
            count / _MAX_CONCURRENT_REQUESTS, self.spark.sparkContext.defaultParallelism
        )
        num_partitions = ceil(
            max(count / PATHS_PER_TASK, size / BYTES_PER_TASK, parallelism, 1)
        )
        return paths.repartition(num_partitions, "file_path")
