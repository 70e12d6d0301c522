"""p-stable LSH tables (Datar et al., 2004) with multi-probe querying (Lv et al., 2007)."""

import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import astuple, dataclass
from itertools import islice

import numpy as np

_MAX_PROJECTIONS = 24
_BUCKET_WIDTH_FACTOR = 3.0


def perturbation_sets(projections: int) -> Iterator[tuple[int, ...]]:
    """Yield sets of slot boundaries to cross, by decreasing likelihood of finding a neighbour.

    A vector's 2M boundaries are indexed from nearest to farthest. The cost of a set is the sum of
    the expected squared distances to its boundaries. Boundaries j and 2M-1-j are opposite sides of
    the same slot, so they are mutually exclusive.
    """
    m, j = projections, np.arange(1, projections + 1)
    near_cost = j * (j + 1) / (4 * (m + 1) * (m + 2))
    cost = np.concatenate([near_cost, (1 - j / (m + 1) + near_cost)[::-1]])
    yield ()
    heap = [(cost[0], (0,))]
    while heap:
        total, indices = heapq.heappop(heap)
        last = indices[-1]
        is_valid = 2 * m - 1 - last not in indices
        if is_valid:
            yield indices
        if last + 1 < 2 * m:
            heapq.heappush(
                heap, (total - cost[last] + cost[last + 1], (*indices[:-1], last + 1))
            )
            if is_valid:
                heapq.heappush(heap, (total + cost[last + 1], (*indices, last + 1)))


@dataclass(frozen=True)
class HashTables:
    """LSH tables that quantize Gaussian random projections into fixed-width slots.

    A bucket key is a random linear combination of the slot indices, so the key of an adjacent
    bucket can be computed with a single addition.
    """

    directions: np.ndarray  # table x projection x dimension, divided by the width
    shifts: np.ndarray  # table x projection
    multipliers: np.ndarray  # table x projection
    crossings: np.ndarray  # boundary x probe

    @classmethod
    def draw(
        cls,
        dimension: int,
        n_tables: int,
        projections: int,
        width: float,
        probes: int,
        seed: int = 0,
    ) -> "HashTables":
        """Generate random hash tables that probe up to `probes` buckets per table and query."""
        rng = np.random.default_rng(seed)
        shape = (n_tables, projections)
        perturbations = list(islice(perturbation_sets(projections), probes))
        crossings = np.zeros((2 * projections, len(perturbations)), np.int64)
        for probe, boundaries in enumerate(perturbations):
            crossings[list(boundaries), probe] = 1
        directions = rng.standard_normal((*shape, dimension)) / width
        return cls(
            directions, rng.random(shape), rng.integers(2**63, size=shape), crossings
        )

    def _locate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        positions = np.tensordot(vectors, self.directions, (1, 2)) + self.shifts
        slots = np.floor(positions.clip(-(2.0**62), 2.0**62))
        return (slots.astype(np.int64) * self.multipliers).sum(
            axis=2
        ), positions - slots

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket key of each vector in each table."""
        return self._locate(vectors)[0]

    def probes(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket keys to probe per vector and table, starting with the vector's own."""
        keys, offsets = self._locate(vectors)
        boundary_order = np.argsort(
            np.concatenate([offsets, 1 - offsets], axis=2), axis=2
        )
        key_deltas = np.concatenate([-self.multipliers, self.multipliers], axis=1)[None]
        return (
            keys[..., None]
            + np.take_along_axis(key_deltas, boundary_order, 2) @ self.crossings
        )

    def finds(self, queries: np.ndarray, neighbours: np.ndarray) -> int:
        """Count the pairs in which the query probes a bucket that contains its neighbour."""
        return sum(
            (self.probes(queries[batch]) == self.keys(neighbours[batch])[..., None])
            .any((1, 2))
            .sum()
            for batch in np.array_split(np.arange(len(queries)), 16)
        )


@dataclass(frozen=True)
class HashFamily:
    """LSH parameters that deterministically generate hash tables for any vector dimension."""

    n_tables: int
    projections: int
    width: float
    probes: int

    def tables(self, dimension: int) -> HashTables:
        """Build the hash tables for vectors of the given dimension."""
        return HashTables.draw(dimension, *astuple(self), seed=dimension)


def tune_hash_family(
    pairs: Iterable[tuple[list, list]], target_recall: float, n_tables: int, probes: int
) -> HashFamily:
    """Return the family with the smallest buckets that meets the target recall on true neighbours.

    Pairs of identical vectors are excluded because they always collide and would inflate recall.
    """
    pairs_by_dim = defaultdict(list)
    for query, neighbour in pairs:
        if query != neighbour:
            pairs_by_dim[len(query)].append((query, neighbour))
    if not pairs_by_dim:
        return HashFamily(n_tables, 1, 1.0, probes)
    groups = {
        dim: np.array(group).swapaxes(0, 1) for dim, group in pairs_by_dim.items()
    }
    distances = np.concatenate(
        [np.linalg.norm(a - b, axis=1) for a, b in groups.values()]
    )
    width = _BUCKET_WIDTH_FACTOR * np.quantile(distances, 0.9) or 1.0
    for projections in range(_MAX_PROJECTIONS, 0, -1):
        family = HashFamily(n_tables, projections, width, probes)
        hits = sum(family.tables(dim).finds(*group) for dim, group in groups.items())
        if hits >= target_recall * len(distances):
            break
    return family
