"""Pack rows of small integers into compact binary values to reduce shuffle bytes and row counts.

Integers are encoded as varints: seven bits per byte, with the continuation bit set on all bytes
but the last. Frequent words have the smallest ids, so an id takes about two bytes.
"""

from collections.abc import Sequence
from itertools import count

import numpy as np
import pyarrow as pa

from stocktake.llm.batches import (
    make_binary_array,
    lengths_to_offsets,
    get_string_buffers,
)

# Number of values encoded or decoded at a time, sized to fit in the CPU cache.
_CHUNK_SIZE = 2**15


def _encode_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    max_bytes = (max(int(values.max(initial=0)).bit_length(), 1) + 6) // 7
    remaining = values.astype(np.uint32 if max_bytes <= 4 else np.uint64)
    encoded = np.empty((len(remaining), max_bytes), np.uint8)
    is_used = np.empty((len(remaining), max_bytes), bool)
    sizes = np.zeros(len(remaining), np.uint8)
    has_more = np.ones(len(remaining), bool)
    for byte_index in range(max_bytes):
        is_used[:, byte_index] = has_more
        sizes += has_more
        has_more = remaining > 127
        encoded[:, byte_index] = remaining.astype(np.uint8) | has_more.view(
            np.uint8
        ) * np.uint8(128)
        remaining >>= 7
    return encoded.take(np.flatnonzero(is_used)), sizes


def _decode_varints(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Decode varints by reading backwards from `ends`, the indices of their last bytes."""
    values = data.take(ends).astype(np.int32)
    has_more = True
    for offset in count(1):
        encoded = data.take(ends - offset, mode="wrap")
        has_more &= encoded > 127
        if not has_more.any():
            return values
        values = values.astype(np.int64) if offset == 4 else values
        values <<= has_more * np.uint8(7)
        values |= has_more * (encoded & 127)


def _split_into_chunks(values: np.ndarray) -> list[np.ndarray]:
    return np.split(values, range(_CHUNK_SIZE, len(values), _CHUNK_SIZE))


def pack(columns: Sequence[np.ndarray], run_starts: Sequence[int] = (0,)) -> pa.Array:
    """Encode each run of rows as one binary value, given the index of each run's first row."""
    encoded = [
        _encode_varints(np.column_stack(chunk).ravel())
        for chunk in zip(*map(_split_into_chunks, columns))
    ]
    data, sizes = (np.concatenate(arrays) for arrays in zip(*encoded))
    lengths = np.add.reduceat(
        sizes, np.asarray(run_starts, np.int64) * len(columns), dtype=np.int64
    )
    return make_binary_array(data, lengths_to_offsets(lengths))


def unpack(packed: pa.Array | pa.ChunkedArray, n_columns: int = 1) -> list[np.ndarray]:
    """Decode packed binary values into columns, preserving row order."""
    data, _ = get_string_buffers(packed)
    values = np.concatenate(
        [
            _decode_varints(data, ends)
            for ends in _split_into_chunks(np.flatnonzero(data < 128))
        ]
    )
    return [np.ascontiguousarray(column) for column in values.reshape(-1, n_columns).T]
