"""Elias-Fano encoding of a non-decreasing sequence, with vectorized lookups on the encoded bytes.

Each value is split into high and low bits. The low bits are bit-packed. The high part of the i-th
value sets bit `high + i` of a bit vector, so ones represent values and zeros represent increments
of the high part. Each value takes about 2 + log2(mean gap) bits.
"""

import numpy as np

_HEADER_BYTES = 16

# Lookup table for the position of the j-th set bit in each byte value.
_BITS_BY_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
)
_SELECT_IN_BYTE = (
    np.argsort(1 - _BITS_BY_BYTE, axis=1, kind="stable").astype(np.uint8).ravel()
)


def encode(values: np.ndarray) -> bytes:
    """Encode `values` as a header (length and low-bit width), the low bits and the high bit vector."""
    values = np.ascontiguousarray(values, "<i8")
    max_value = int(values.max(initial=0))
    width = min(max((max_value // max(len(values), 1)).bit_length() - 1, 0), 56)
    low = np.unpackbits(
        values.view(np.uint8).reshape(-1, 8), 1, width, bitorder="little"
    )
    high = np.zeros(len(values) + (max_value >> width) + 2, bool)
    high[(values >> width) + np.arange(len(values))] = True
    header = np.array([len(values), width], "<i8")
    packed_low, packed_high = (
        np.packbits(bits, bitorder="little") for bits in (low, high)
    )
    return b"".join([header, packed_low, bytes(8), packed_high])


class _SelectIndex:
    """Index for finding the j-th set bit of a bit vector, using cumulative per-byte popcounts."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits
        self.before = np.concatenate(
            [[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)]
        )

    def __call__(self, ranks: np.ndarray) -> np.ndarray:
        byte_index = np.searchsorted(self.before, ranks, "right") - 1
        rank_in_byte = ranks - self.before[byte_index]
        return (
            8 * byte_index
            + _SELECT_IN_BYTE[
                self.bits[byte_index].astype(np.int64) << 3 | rank_in_byte
            ]
        )


class EliasFano:
    """A zero-copy view of an encoded sequence, queried without unpacking it."""

    def __init__(self, data: np.ndarray):
        self.length, self.width = map(int, data[:_HEADER_BYTES].view("<i8"))
        low_bytes = (self.length * self.width + 7) // 8
        # Overlapping 64-bit windows, one starting at each byte offset.
        self._windows = np.ndarray(
            (low_bytes + 1,), "<i8", data, _HEADER_BYTES, strides=(1,)
        )
        high = data[_HEADER_BYTES + low_bytes + 8 :]
        self._ones = _SelectIndex(high)
        self._zeros = _SelectIndex(~high)

    def _low(self, places: np.ndarray) -> np.ndarray:
        bit_offsets = places * self.width
        return self._windows[bit_offsets >> 3] >> (bit_offsets & 7) & (
            (1 << self.width) - 1
        )

    def __getitem__(self, places: np.ndarray) -> np.ndarray:
        return (self._ones(places) - places) << self.width | self._low(places)

    def successor(
        self, targets: np.ndarray, begin: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        """Return the first index in each range whose value is >= the target, or `end` if none is."""
        high = np.minimum(targets >> self.width, self._zeros.before[-1] - 1)
        # Values with the same high part lie between two zeros, so binary search only their low bits.
        start = np.where(high > 0, self._zeros(np.maximum(high - 1, 0)) - high + 1, 0)
        start = start.clip(begin, end)
        stop = (self._zeros(high) - high).clip(begin, end)
        low = targets & ((1 << self.width) - 1)
        active = np.flatnonzero(start < stop)
        while len(active):
            lower, upper = start[active], stop[active]
            middle = (lower + upper) >> 1
            is_below = self._low(middle) < low[active]
            start[active] = lower = lower + is_below * (middle + 1 - lower)
            stop[active] = upper = middle + is_below * (upper - middle)
            active = active[lower < upper]
        return start
