"""A memory-mapped trie of word ids with Elias-Fano coded levels (Pibiri and Venturini, 2017).

Nodes in a level are sorted by parent, then by word. `pointers` holds the start offset of each
parent's children. `words` holds each node's id offset by the last value under the previous parent,
which makes the level one increasing sequence. A child is found by a successor search for its id
relative to that base. Nodes also store probabilities, quantised to one byte each.
"""

import posixpath
import uuid
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyarrow import fs

from stocktake.llm.batches import mark_run_starts
from stocktake.llm.ngram_model import elias_fano

# Maps codes to probabilities from 1 down to 1e-16, with the finest steps near 1, followed by 0.
_DECADES, _LAST_CODE = 16, 254
PROBABILITY_CODEBOOK = np.append(
    10 ** -(_DECADES * (np.arange(_LAST_CODE + 1) / _LAST_CODE) ** 2), 0.0
)
CERTAIN, IMPOSSIBLE = 0, 255


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Return the nearest one-byte code for each positive probability."""
    scaled = np.sqrt((-np.log10(probabilities) / _DECADES).clip(0, 1)) * _LAST_CODE
    return np.rint(scaled).astype(np.uint8)


def build(
    columns: Sequence[np.ndarray], codes: Sequence[Sequence[np.ndarray]]
) -> pa.Table:
    """Build a trie from sorted distinct paths. `codes` holds each level's per-path code arrays."""
    levels = []
    is_parent_start = np.arange(len(columns[0])) == 0
    for column, level_codes in zip(columns, codes):
        is_node_start = is_parent_start | mark_run_starts(column)
        nodes = np.flatnonzero(is_node_start)
        words = column[nodes].astype(np.int64)
        child_starts = np.flatnonzero(is_parent_start[nodes])
        deltas = np.diff(words, prepend=0)
        deltas[child_starts] = words[child_starts] + 1
        # Position 0 holds the first parent's base, so node positions start at 1.
        levels.append(
            {
                "pointers": elias_fano.encode(np.append(child_starts, len(nodes)) + 1),
                "words": elias_fano.encode(np.cumsum(np.append(0, deltas))),
                "codes": [code_array[nodes].tobytes() for code_array in level_codes],
            }
        )
        is_parent_start = is_node_start
    binary = pa.large_binary()
    schema = pa.schema({"pointers": binary, "words": binary, "codes": pa.list_(binary)})
    return pa.Table.from_pylist(levels, schema)


def _storage(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def save(levels: pa.Table, uri: str) -> None:
    """Write an Arrow file to a temporary path and rename it, so duplicate task runs are safe."""
    filesystem, path = _storage(uri)
    folder = posixpath.dirname(path)
    filesystem.create_dir(folder)
    tmp_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(tmp_path) as sink, pa.ipc.new_file(
        sink, levels.schema
    ) as writer:
        writer.write(levels)
    filesystem.move(tmp_path, path)


def memory_map_table(uri: str) -> pa.Table:
    """Memory-map an Arrow file, falling back to a full read on non-local filesystems."""
    filesystem, path = _storage(uri)
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    source = pa.memory_map(path) if is_local else filesystem.open_input_file(path)
    return pa.ipc.open_file(source).read_all()


class Trie:
    """Vectorised path lookups over the levels produced by `build`."""

    def __init__(self, levels: pa.Table):
        def as_uint8(value: pa.Scalar) -> np.ndarray:
            return np.frombuffer(value.as_buffer(), np.uint8)

        self._pointers = [
            elias_fano.EliasFano(as_uint8(blob)) for blob in levels["pointers"]
        ]
        self._words = [elias_fano.EliasFano(as_uint8(blob)) for blob in levels["words"]]
        self._codes = [
            [as_uint8(blob) for blob in level.values] for level in levels["codes"]
        ]

    def _children(self, level: int, parents: np.ndarray, ids: np.ndarray) -> np.ndarray:
        pointers = self._pointers[level]
        words = self._words[level]
        is_run_start = mark_run_starts(parents)
        parents = parents[is_run_start]
        inverse = np.cumsum(is_run_start) - 1
        starts = pointers[parents]
        ends = pointers[parents + 1]
        targets = words[starts - 1][inverse] + ids + 1
        ends = ends[inverse]
        positions = np.minimum(
            words.successor(targets, starts[inverse], ends), ends - 1
        )
        return np.where(words[positions] == targets, positions - 1, -1)

    def find(self, columns: Sequence[np.ndarray]) -> list[np.ndarray]:
        """Return each path's node index per level, or -1. Sorted paths share prefix lookups."""
        is_empty = self._words[0].length == 1
        nodes = np.full(len(columns[0]), -1 if is_empty else 0)
        nodes_by_level = []
        for level, column in enumerate(columns):
            is_run_start = mark_run_starts(nodes, column)
            run_nodes = nodes[is_run_start]
            ids = column[is_run_start]
            matched = np.flatnonzero(run_nodes >= 0)
            run_nodes[matched] = self._children(level, run_nodes[matched], ids[matched])
            nodes_by_level.append(nodes := run_nodes[np.cumsum(is_run_start) - 1])
        return nodes_by_level

    def codes(
        self, level: int, array_index: int, nodes: np.ndarray, default: int
    ) -> np.ndarray:
        """Return each node's code from the selected array, or `default` for missing nodes (-1)."""
        codes = self._codes[level][array_index]
        if not len(codes):
            return np.full(len(nodes), default, np.uint8)
        return np.where(nodes >= 0, codes[nodes], np.uint8(default))
