"""Array helpers for the work that a task does on one batch of texts."""

import ctypes
import platform
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# An odd number with well-mixed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15

_BYTES_PER_ROW = 64

# M_TRIM_THRESHOLD and M_MMAP_THRESHOLD of glibc: during a task's work, and afterwards. They cannot
# be read, so afterwards they get the values at which glibc itself settles under large arrays.
_ACTIVE_MALLOC_OPTIONS = {-1: 2**28, -3: 2**25}
_IDLE_MALLOC_OPTIONS = {-1: 2**26, -3: 2**25}


def _tune_allocator(options: dict[int, int]) -> None:
    if platform.libc_ver()[0] == "glibc":
        for option, value in options.items():
            ctypes.CDLL(None).mallopt(option, value)


@contextmanager
def reusing_freed_memory() -> Iterator[None]:
    """Within the block, keep freed arrays for the next slice, rather than fault pages in anew.

    On virtual machines, page faults can otherwise cost as much as the work itself. A reused worker
    gets its own Arrow pool back, also if the block fails.
    """
    pool = pa.default_memory_pool().backend_name
    _tune_allocator(_ACTIVE_MALLOC_OPTIONS)
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.set_memory_pool(getattr(pa, f"{pool}_memory_pool")())
        _tune_allocator(_IDLE_MALLOC_OPTIONS)


def release_freed_memory() -> None:
    """Give it back at the end of a task: an idle worker's memory counts against its executor."""
    if "mimalloc" in pa.supported_memory_backends():
        pa.mimalloc_memory_pool().release_unused()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)


def iter_slices(values: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Deal whole strings or lists into runs of about `max_bytes`, to bound temporary arrays."""
    length = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    sizes = length(values).fill_null(0).to_numpy() + _BYTES_PER_ROW
    firsts = np.flatnonzero(mark_run_starts(np.cumsum(sizes) // max_bytes)).tolist()
    return (slice(*ends) for ends in pairwise([*firsts, len(values)]))


def make_text_udf(
    compute: Callable[[pa.Array], pa.Array], return_type: str, max_bytes: int
) -> Callable[[Column | str], Column]:
    """Make a column function of `compute`, which gets whole texts in slices, null as empty."""

    def on_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with reusing_freed_memory():
            for texts in batches:
                for part in iter_slices(texts, max_bytes):
                    yield compute(texts[part].fill_null(""))
        release_freed_memory()

    return F.arrow_udf(on_slices, return_type)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine arrays of one length into an array of structs."""
    return pa.record_batch(fields).to_struct_array()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these lengths begin, and where the last ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def make_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Cut values into consecutive lists of these lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def get_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each member of consecutive runs of these lengths, the number of its run."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The concatenation of `range(start, start + length)` for all pairs."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Mark the first row, and each that differs from the row before in some column."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Like `np.unique`, but by a plain sort, which is many times faster for integers."""
    values = np.sort(values)
    return values[mark_run_starts(values)]


def _pack_radix_digits(columns: Sequence[np.ndarray], bits: int) -> list[np.ndarray]:
    """Each row as one number, in digits that fill the top bits of a word; the lowest first."""
    digits = [np.zeros(len(columns[0]), np.uint64)]
    used = 0
    for column in reversed(columns):
        rest = column.astype(np.uint64)
        width = int(column.max(initial=0)).bit_length()
        digits[-1] |= rest << (64 - bits + used)
        while used + width > bits:
            rest = rest >> (bits - used)
            width = width - (bits - used)
            used = 0
            digits.append(rest << (64 - bits))
        used += width
    return digits


def factorize_rows(
    columns: Sequence[np.ndarray],
) -> tuple[list[np.ndarray], np.ndarray]:
    """The sorted distinct rows of non-negative integers, and each row's number among them.

    Digit by digit, values are sorted with their place in the low bits: far faster than an argsort.
    """
    places, order = np.arange(len(columns[0]), dtype=np.uint64), None
    place_bits = len(places).bit_length()
    digits = _pack_radix_digits(columns, 64 - place_bits)
    for digit in digits:
        keys = (digit if order is None else digit.take(order)) | places
        keys.sort()
        moves = (keys & (2**place_bits - 1)).view(np.int64)
        order = moves if order is None else order.take(moves)
    starts = mark_run_starts(
        keys >> place_bits, *[digit.take(order) for digit in digits[:-1]]
    )
    numbers = np.empty(len(order), np.int64)
    numbers[order] = np.cumsum(starts) - 1
    firsts = order.take(np.flatnonzero(starts))
    return [column.take(firsts) for column in columns], numbers


def to_contiguous_array(values: pa.Array | pa.ChunkedArray) -> pa.Array:
    """A table's column as one array."""
    return values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values


def get_string_buffers(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of consecutive strings, and the offsets of the strings in them."""
    strings = to_contiguous_array(strings).cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, strings.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def make_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The reverse of `raw_bytes`: cut an array's bytes at these offsets, without copying them."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def flatten_lowercase_chars(
    texts: pa.Array, padding: str
) -> tuple[np.ndarray, np.ndarray]:
    """All lower-cased characters, with padding before each text and after the last.

    Also returns the length of each text together with the padding before it.
    """
    joined = padding.join(["", *pc.utf8_lower(texts).to_pylist(), ""])
    lengths = pc.utf8_length(texts).to_numpy() + len(padding)
    return np.frombuffer(joined.encode("utf-32-le"), "<U1"), lengths


def flatten_words(split_texts: pa.ListArray) -> tuple[pa.Array, np.ndarray]:
    """The non-empty words of all split texts, and the number that each text has."""
    words = split_texts.flatten()
    filled = pc.binary_length(words).to_numpy() > 0
    texts = get_parent_indices(pc.list_value_length(split_texts).to_numpy())
    return words.filter(filled), np.bincount(texts[filled], minlength=len(split_texts))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values one to one, so that every bit depends on all others."""
    values = values.astype(np.uint64)
    for shift in (32, 29):
        values ^= values >> shift
        values *= GOLDEN_RATIO_64
    return values ^ (values >> 32)


def make_span_hasher(
    symbols: np.ndarray,
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function from starts and ends to 64-bit hashes of `symbols[start:end]`, each in O(1)."""
    powers = np.cumprod(np.full(len(symbols), GOLDEN_RATIO_64, np.uint64))
    inverses = np.cumprod(
        np.full(len(symbols) + 1, pow(GOLDEN_RATIO_64, -1, 2**64), np.uint64)
    )
    sums = np.zeros(len(symbols) + 1, np.uint64)
    np.cumsum(powers * symbols + powers, out=sums[1:])
    return lambda starts, ends: mix_bits((sums[ends] - sums[starts]) * inverses[starts])


def hash_strings(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    data, offsets = get_string_buffers(strings)
    return make_span_hasher(data)(offsets[:-1], offsets[1:])
