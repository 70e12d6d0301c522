"""Read and write directory trees of named text files, such as one SQL script per dataset.

Spark's built-in writers generate their own file names. Users and deployment tools look scripts up
by name, so the executors write these files directly. Each file is committed with an atomic rename,
and writes are idempotent, so task retries are safe.
"""

import logging
import posixpath
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from operator import add

from pyarrow import fs
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from stocktake.operators.key_filters import KeySet
from stocktake.sources.file_tree import FileTree
from stocktake.sources.paths import exists, open_storage, qualify_path

log = logging.getLogger(__name__)

# Tombstones that overwrite stale files. Each is valid in its format and contains only the marker.
WITHDRAWN_SQL = "-- Withdrawn: the latest run no longer produces this file.\n"
WITHDRAWN_JSON = '{"withdrawn": true}\n'

_MAX_NAME_BYTES = 200


def read_active_files(tree: FileTree, files_df: DataFrame) -> DataFrame:
    """Read files with `FileTree.read`, excluding tombstones."""
    return tree.read(files_df).filter(
        ~F.col("file_text").isin(WITHDRAWN_SQL, WITHDRAWN_JSON)
    )


def list_active_files(tree: FileTree, folder: str) -> DataFrame:
    """List files with `FileTree.files`, excluding tombstones. Opens only tombstone-sized files."""
    files_df = tree.files(folder)
    has_tombstone_size = F.col("size").isin(len(WITHDRAWN_SQL), len(WITHDRAWN_JSON))
    verified_df = read_active_files(tree, files_df.filter(has_tombstone_size)).drop(
        "file_text"
    )
    return files_df.filter(~has_tombstone_size).union(verified_df)


def sanitize_path_segment(name: Column | str) -> Column:
    """Convert a column value into a safe file or folder name.

    Safe names are unchanged. Names that allow path traversal, are hidden from readers or are too
    long are replaced with a hash plus a sanitized suffix, so distinct names stay distinct.
    """
    is_unsafe = F.rlike(name, F.lit(r"\A(?:[._]|\z)|[/\\:\p{Cntrl}]"))
    suffix = F.right(F.regexp_replace(name, r"[^A-Za-z0-9._-]", "_"), F.lit(80))
    safe_name = F.concat(F.left(F.sha2(name, 256), F.lit(16)), F.lit("-"), suffix)
    return F.coalesce(
        F.when(is_unsafe | (F.octet_length(name) > _MAX_NAME_BYTES), safe_name), name
    )


def _replace_file(storage: fs.FileSystem, path: str, text: str) -> None:
    folder = posixpath.dirname(path)
    temp_path = posixpath.join(folder, f".{uuid.uuid4().hex}.tmp")
    storage.create_dir(folder)
    with storage.open_output_stream(temp_path, compression=None) as stream:
        stream.write(text.encode())
    storage.move(temp_path, path)


def _write_tombstone(storage: fs.FileSystem, path: str) -> bool:
    """Overwrite a file with a tombstone if it is active, and return whether it was."""
    if not storage.get_file_info(path).size:
        return False
    tombstone = WITHDRAWN_JSON if path.endswith(".json") else WITHDRAWN_SQL
    with storage.open_input_stream(path, compression=None) as stream:
        is_active = stream.read(len(tombstone) + 1) != tombstone.encode()
    if is_active:
        _replace_file(storage, path, tombstone)
    return is_active


def _write_each(uri: str, rows: Iterable[Row]) -> Iterator[str]:
    storage, root = open_storage(uri)
    for file_path, text in rows:
        path = posixpath.join(root, file_path)
        if text:
            _replace_file(storage, path, text)
            yield "written"
        elif _write_tombstone(storage, path):
            yield "withdrawn"


def _find_stale_files(
    manifest_df: DataFrame, files_df: DataFrame, complete: bool | DataFrame
) -> DataFrame:
    """Return manifest entries that are in this run's scope but are no longer produced."""
    if isinstance(complete, DataFrame):
        subfolders_df = complete.select(
            sanitize_path_segment(complete.columns[0]).alias("subfolder")
        )
        manifest_df = manifest_df.withColumn(
            "subfolder", F.substring_index("file_path", "/", 1)
        )
        manifest_df = KeySet(subfolders_df).keep(manifest_df).drop("subfolder")
    elif not complete:
        return manifest_df.limit(0)
    return manifest_df.join(files_df, "file_path", "left_anti").distinct()


def write_text_files(
    files_df: DataFrame, folder: str, kind: str, complete: bool | DataFrame = True
) -> int:
    """Write each `file_text` to its `file_path` under `folder` and return the number written.

    Empty text creates no file, but overwrites an existing one with a tombstone. A manifest tracks
    every file of this `kind` that any run attempted to write. If `complete` is true, the input is
    a full snapshot and all other files in the manifest are tombstoned, so no stale content stays
    active. `complete` may also be a DataFrame of names, such as dataset IDs, which limits the
    snapshot to those subfolders. Nothing is deleted, and unrelated files are not modified.
    """
    spark = files_df.sparkSession
    manifest_path = f"{folder}/_written_{kind}"
    files_df = files_df.select("file_path", "file_text")
    new_paths_df = files_df.filter("file_text <> ''").select("file_path")
    if exists(spark, manifest_path):
        manifest_df = spark.read.schema("file_path string").parquet(manifest_path)
        new_paths_df = new_paths_df.join(manifest_df, "file_path", "left_anti")
        files_df = files_df.union(
            _find_stale_files(manifest_df, files_df, complete).withColumn(
                "file_text", F.lit("")
            )
        )
    new_paths_df.write.mode("append").parquet(manifest_path)
    # Use an RDD to stream rows to Python; an Arrow batch would hold thousands of whole files.
    outcomes_rdd = files_df.rdd.mapPartitions(
        partial(_write_each, qualify_path(spark, folder))
    )
    counts = outcomes_rdd.mapPartitions(lambda outcomes: [Counter(outcomes)]).fold(
        Counter(), add
    )
    if counts["withdrawn"]:
        log.warning(
            "%d outdated files in %s were withdrawn", counts["withdrawn"], folder
        )
    return counts["written"]
