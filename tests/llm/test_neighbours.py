"""Tests for nearest neighbour search, using brute force as the reference."""

from itertools import product

import numpy as np
import pyarrow.parquet as pq
import pytest

from stocktake.llm import neighbours
from stocktake.llm.queries import nearest_neighbours
from stocktake.llm.stable_hashing import HashTables, perturbation_sets
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows, get_sorted_rows, table

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def recall(
    results: list[tuple], vectors: dict[int, np.ndarray], query_ids: list[int]
) -> float:
    """Assert that the results are ranked by exact distance and return mean recall@10."""
    hits = 0
    for query_id in query_ids:
        ground_truth = sorted(
            (np.linalg.norm(v - vectors[query_id]), i)
            for i, v in vectors.items()
            if i != query_id
        )
        matches = sorted(row[1:] for row in results if row[0] == query_id)
        ids = [vec_id for _, vec_id, _ in matches]
        assert [rank for rank, _, _ in matches] == list(range(1, 11))
        assert ids == [i for _, i in ground_truth if i in ids]
        assert [score for *_, score in matches] == pytest.approx(
            [d for d, i in ground_truth if i in ids], 1e-12
        )
        hits += len(set(ids) & {i for _, i in ground_truth[:10]})
    return hits / len(query_ids) / 10


def test_probes_cover_adjacent_buckets_in_descending_probability():
    sets = list(perturbation_sets(3))
    assert len(set(sets)) == 3**3 and sets[:4] == [(), (0,), (1,), (0, 1)]

    rng = np.random.default_rng(0)
    tables = HashTables.draw(8, 1, 3, 2.0, 27)
    queries = 10 * rng.standard_normal((20_000, 8))
    nearby_points = queries + rng.standard_normal(queries.shape) / 8**0.5
    hits = (tables.probes(queries) == tables.keys(nearby_points)[..., None]).mean(
        axis=(0, 1)
    )
    assert hits[0] > hits[1] > hits[2] > hits[3] > hits[6:12].mean() > hits[12:].mean()
    offsets = {
        int(np.array(step) @ tables.multipliers[0])
        for step in product([-1, 0, 1], repeat=3)
    }
    assert (
        set((tables.probes(queries[:1]) - tables.keys(queries[:1])).ravel()) == offsets
    )


def test_recall_on_clustered_vectors_with_skewed_bucket(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "NUMBERS_PER_TASK", 32 * 150)
    rng = np.random.default_rng(1)
    points = rng.standard_normal((100, 16)).repeat(30, 0) + 0.1 * rng.standard_normal(
        (3000, 16)
    )
    points[:990] = points[0]
    df = table(spark, VECTOR_SCHEMA, enumerate(points.tolist()))
    index = neighbours.build_index(df)
    results = get_sorted_rows(index.search(df.filter("vec_id % 50 = 0")))

    assert recall(results, dict(enumerate(points)), list(range(0, 3000, 50))) >= 0.95
    tables = index.family.tables(16)
    is_candidate = np.isin(tables.keys(points), tables.probes(points[-1:])).any(axis=1)
    assert is_candidate.mean() < 0.05


def test_cost_per_query_stays_bounded_as_clusters_are_added(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "NUMBERS_PER_TASK", 32 * 100)
    rng, costs = np.random.default_rng(2), []
    for n_clusters in (60, 600):
        points = rng.standard_normal((n_clusters, 16)).repeat(30, 0)
        points += 0.1 * rng.standard_normal(points.shape)
        df = table(spark, VECTOR_SCHEMA, enumerate(points.tolist()))
        visits_df = neighbours.build_index(df).visits(df.filter("vec_id % 100 = 0"))
        n_cells, n_candidates = visits_df.selectExpr(
            "count(*)", "sum(candidates)"
        ).first()
        costs.append(np.array([n_cells, n_candidates]) / (len(points) / 100))
    assert (costs[1] < 2 * costs[0]).all() and costs[1][1] < 200


def test_vectors_of_different_dimensions_are_searched_separately(spark):
    rng = np.random.default_rng(3)
    vectors_8d = dict(enumerate(rng.standard_normal((300, 8))))
    vectors_5d = dict(enumerate(rng.standard_normal((40, 5)), 300))
    df = table(
        spark,
        VECTOR_SCHEMA,
        [(i, v.tolist()) for i, v in (vectors_8d | vectors_5d).items()],
    )
    results = get_sorted_rows(
        neighbours.build_index(df).search(df.filter("vec_id % 10 = 0"))
    )
    for vectors in (vectors_8d, vectors_5d):
        assert recall(results, vectors, list(vectors)[::10]) >= 0.9


def test_recall_on_sample_data(spark, large_sample_folder):
    rows = pq.read_table(f"{large_sample_folder}/embeddings.parquet").to_pylist()
    vectors = {row["vec_id"]: np.array(row["embedding"]) for row in rows}
    results = get_sorted_rows(nearest_neighbours(spark, large_sample_folder))
    assert recall(results, vectors, [i for i in vectors if i % 100 == 0]) >= 0.9


def test_skips_invalid_vectors_and_returns_all_candidates_below_limit(spark):
    valid = [
        (1, [1.0, 0.0]),
        (2, [1.0, 3.0]),
        (2, [1.0, 3.0]),
        (0, [1.0, -3.0]),
        (9, [1e9 + 1, 0.0]),
    ]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, np.nan],
        [-np.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    df = with_conflicting_columns(
        table(
            spark, VECTOR_SCHEMA, [*valid, *enumerate(invalid, 10), (None, [1.0, 1.0])]
        )
    )
    result_df = neighbours.build_index(df, k=1).search(
        df.filter("vec_id = 1 OR vec_id >= 10")
    )
    assert_rows(result_df, [(1, 1, 0, 3), (1, 2, 2, 3), (1, 3, 9, 1e9)])


def test_handles_empty_table(spark):
    df = table(spark, VECTOR_SCHEMA, [])
    assert (
        neighbours.build_index(df)
        .search(table(spark, VECTOR_SCHEMA, [(1, [1.0])]))
        .isEmpty()
    )
