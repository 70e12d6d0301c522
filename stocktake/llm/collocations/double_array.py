"""A double-array trie (Aoe, 1989) with matching vectorized across text positions."""

from typing import NamedTuple

import numpy as np

from stocktake.llm.batches import factorize_rows, mark_run_starts

# Sentinel for an empty slot, and for a symbol with no transition from any state.
NONE = -1
ROOT = 0

_PROBED_SLOTS = 256
_PROBED_CHILDREN = 16


class _SlotAllocator:
    """Allocate free slots during trie construction. The search cursor only moves forward."""

    def __init__(self) -> None:
        self.is_free = np.zeros(ROOT + 1, bool)
        self.cursor = ROOT + 1

    def claim_pattern(self, offsets: np.ndarray) -> int:
        """Allocate slots at the given ascending offsets from a start slot, and return that slot."""
        while True:
            self._reserve(self.cursor + _PROBED_SLOTS + offsets[-1])
            starts = np.arange(self.cursor, self.cursor + _PROBED_SLOTS)
            for i in range(0, len(offsets), _PROBED_CHILDREN):
                probed = starts[:, None] + offsets[i : i + _PROBED_CHILDREN]
                starts = starts[self.is_free[probed].all(axis=1)]
                if not len(starts):
                    break
            else:
                self.is_free[starts[0] + offsets] = False
                return starts[0]
            self.cursor += _PROBED_SLOTS

    def claim_any(self, count: int) -> np.ndarray:
        """Allocate the first `count` free slots, filling the gaps left by `claim_pattern`."""
        self._reserve(np.count_nonzero(~self.is_free) + count)
        slots = np.flatnonzero(self.is_free)[:count]
        self.is_free[slots] = False
        return slots

    def place(self, parents: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Allocate a slot per sorted transition, preserving the symbol offsets between siblings."""
        starts = np.flatnonzero(mark_run_starts(parents))
        sizes = np.diff(starts, append=len(parents))
        slots = np.empty(len(parents), np.int64)
        for group in np.argsort(-sizes, kind="stable")[: np.count_nonzero(sizes > 1)]:
            siblings = slice(starts[group], starts[group] + sizes[group])
            offsets = symbols[siblings] - symbols[siblings.start]
            slots[siblings] = self.claim_pattern(offsets) + offsets
        slots[starts[sizes == 1]] = self.claim_any(np.count_nonzero(sizes == 1))
        return slots

    def _reserve(self, size: int) -> None:
        if size > len(self.is_free):
            self.is_free = np.append(self.is_free, np.ones(size, bool))


class DoubleArray(NamedTuple):
    """A trie where the transition to slot `base[state] + symbol` exists if `check[slot] == state`.

    `accepts` holds the index of the path that ends at each state. The first and last slots have no
    parent, so out-of-bounds transitions can safely be clipped to them.
    """

    base: np.ndarray
    check: np.ndarray
    accepts: np.ndarray

    @classmethod
    def build(cls, paths: np.ndarray) -> "DoubleArray":
        """Build a trie from distinct rows of symbols, with shorter rows padded with `NONE`."""
        allocator = _SlotAllocator()
        states = np.full(len(paths), ROOT)
        levels = []
        for column in paths.T:
            active = np.flatnonzero(column != NONE)
            (parents, symbols), transition_ids = factorize_rows(
                [states[active], column[active]]
            )
            children = allocator.place(parents, symbols)
            states[active] = children[transition_ids]
            levels.append((parents, symbols, children))

        size = np.flatnonzero(~allocator.is_free)[-1] + 2
        trie = cls(np.zeros(size, np.int32), *np.full((2, size), NONE, np.int32))
        for parents, symbols, children in levels:
            trie.base[parents], trie.check[children] = children - symbols, parents
        trie.accepts[states] = np.arange(len(paths))
        return trie

    @property
    def nbytes(self) -> int:
        """Total size of the arrays in bytes."""
        return sum(array.nbytes for array in self)

    def advance(
        self, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of states with a transition for their symbol, and the next states."""
        slots = self.base[states] + symbols
        matched = np.flatnonzero(self.check.take(slots, mode="clip") == states)
        return matched, slots[matched]

    def count_into(self, counts: np.ndarray, prefix: int, symbols: np.ndarray) -> None:
        """Increment `counts` for each path matching `prefix` followed by a slice of `symbols`.

        `symbols` must end with `NONE`. All positions advance together, one trie level per step.
        """
        _, start = self.advance(np.array([ROOT]), np.array([prefix]))
        states = np.repeat(start, len(symbols))
        positions = np.arange(len(states))
        while len(states):
            matched, states = self.advance(states, symbols[positions])
            positions = positions[matched] + 1
            counts += np.bincount(
                self.accepts[states] - NONE, minlength=len(counts) + 1
            )[1:]
