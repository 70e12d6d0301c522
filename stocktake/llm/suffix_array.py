"""Suffix array over one shard of texts, with vectorized search for all suffixes of a query."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from stocktake.llm.batches import concat_ranges, mark_run_starts
from stocktake.llm.words import STOP


class Matches(NamedTuple):
    """Query `suffixes` that match for `length` words, with suffix array ranges [`low`, `high`)."""

    length: int
    suffixes: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _build_suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those still tied (Larsson and Sadakane)."""
    rank = tokens.astype(np.int64)
    order = np.arange(len(tokens), dtype=np.int32)
    tied, step = np.arange(len(tokens)), 1
    while len(tied):
        suffixes = order[tied]
        keys = rank[suffixes] << 32 | rank.take(suffixes + step, mode="clip")
        key_order = np.argsort(keys)
        order[tied] = suffixes = suffixes[key_order]
        is_run_start = mark_run_starts(keys[key_order])
        rank[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        step *= 2
    return order


class SuffixArray:
    """Suffix array over a sequence of word IDs. Matches never cross a `STOP`."""

    def __init__(self, numbers: np.ndarray):
        # Replace each stop with a unique sentinel so that suffix comparisons terminate there.
        self.stops = np.flatnonzero(numbers == STOP)
        self.tokens = numbers.copy()
        self.tokens[self.stops] = (
            numbers.max(initial=0) + 1 + np.arange(len(self.stops))
        )
        self.order = _build_suffix_array(self.tokens)

    def search(self, query: np.ndarray, prune_after: int) -> Iterator[Matches]:
        """Yield the matches of all query suffixes, extending one word at a time until none remain.

        The query must end in a `STOP`. After `prune_after` words, a suffix is pruned once it can
        only match the tail of the preceding suffix's matches. A long passage is therefore scanned
        once rather than once per word.
        """
        suffixes = np.flatnonzero(query != STOP)
        low = np.zeros_like(suffixes)
        high = np.full_like(suffixes, len(self.order))
        length = 0
        while len(suffixes):
            targets = query[suffixes + length]
            prev_counts = high - low
            low = self._first_at_least(targets, length, low, high)
            high = self._first_at_least(targets + 1, length, low, high)
            active = low < high
            if length >= prune_after:
                active[1:] &= (np.diff(suffixes) > 1) | (
                    prev_counts[1:] > (high - low)[:-1]
                )
            suffixes = suffixes[active]
            low = low[active]
            high = high[active]
            length = length + 1
            yield Matches(length, suffixes, low, high)

    def positions(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the concatenated token positions of the ranges [`low`, `high`)."""
        return self.order[concat_ranges(low, high - low)]

    def first_positions(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Return the minimum token position in each range [`low`, `high`)."""
        range_order = np.argsort(low)
        min_positions = np.empty(len(low), np.int64)
        boundaries = np.column_stack([low, high])[range_order].ravel()
        min_positions[range_order] = np.minimum.reduceat(
            np.append(self.order, 0), boundaries
        )[::2]
        return min_positions

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for its target's lower bound, comparing at offset `depth`."""
        for _ in range(int((high - low).max()).bit_length()):
            middle = (low + high) >> 1
            mid_tokens = self.tokens.take(
                self.order.take(middle, mode="clip") + depth, mode="clip"
            )
            is_below = (mid_tokens < targets) & (middle < high)
            low = np.where(is_below, middle + 1, low)
            high = np.where(is_below, high, middle)
        return low
