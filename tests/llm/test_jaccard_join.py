"""Tests for the Jaccard similarity join, using an all-pairs comparison as the reference."""

from itertools import pairwise
from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from stocktake.llm import frames, jaccard_join
from stocktake.llm.components import connected_components
from stocktake.llm.minhash import Banding
from stocktake.llm.queries import near_duplicate_clusters
from stocktake.operators import key_filters
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_sorted_rows, settings, table


def grams(text: str | None) -> set[tuple]:
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}


def brute_force(rows: list[tuple]) -> list[tuple]:
    sets = [grams(text) for _, text in rows]

    def is_similar(a: set, b: set) -> bool:
        return 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b)) and 9 * len(
            a & b
        ) >= 4 * (len(a) + len(b))

    graph = [
        [i for i, right in enumerate(sets) if is_similar(left, right)] for left in sets
    ]
    labels, previous = [doc_id for doc_id, _ in rows], None
    while labels != previous:
        previous, labels = labels, [
            min(labels[i] for i in matches) for matches in graph
        ]
    return [
        (row[0], label, len(matches) - 1)
        for row, label, matches in zip(rows, labels, graph)
    ]


def corpus() -> list[tuple]:
    rng = Random(10)
    numbers = list(map(str, range(400)))
    base = generate_text(rng, 150).split()
    long = generate_text(rng, 30_000)

    def generate_variant() -> str:
        positions = rng.sample(range(150), rng.randint(0, 3))
        return " ".join(
            f"e{rng.random()}" if i in positions else w for i, w in enumerate(base)
        )

    chain = [" ".join(numbers[start : start + 60]) for start in range(0, 150, 5)]
    # One pair shares 8 of 10 n-grams (exactly at the threshold), the other 7 of 9 (just below).
    boundary = [
        " ".join(numbers[start:end])
        for start, end in [(300, 312), (300, 314), (350, 361), (350, 363)]
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *chain,
        *boundary,
        long,
        f"{long} more",
        "A  b",
        "a b\n",
        "a b c",
    ]
    texts += [generate_variant() for _ in range(90)] + [
        generate_text(rng, 40) for _ in range(40)
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    return rows + rows[8:12]


def test_banding_meets_target_recall():
    banding = Banding.for_recall(0.8, 0.9999, 192)
    assert banding == Banding(31, 6) and Banding(30, 6).recall(
        0.8
    ) < 0.9999 < banding.recall(0.8)
    with pytest.raises(ValueError):
        Banding.for_recall(0.1, 0.9999, 8)


def test_band_collision_rate_matches_theory():
    texts = [
        " ".join(f"{pair}-{i}" for i in range(n))
        for pair in range(2000)
        for n in (44, 54)
    ]
    buckets = Banding(31, 6).sketch(pa.array(texts), 5).field("buckets").to_pylist()
    collisions = (np.array(buckets[::2]) == np.array(buckets[1::2])).sum(axis=1)
    assert collisions.mean() == pytest.approx(31 * 0.8**6, rel=0.03)
    assert collisions.var() == pytest.approx(31 * 0.8**6 * (1 - 0.8**6), rel=0.15)


@pytest.mark.parametrize(
    "is_large", [False, True], ids=["whole groups", "split and shuffled"]
)
def test_clusters_match_brute_force(spark, monkeypatch, is_large):
    if is_large:
        monkeypatch.setattr(jaccard_join, "BLOCK_TEXTS", 7)
        monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(key_filters, "BROADCAST_BYTES", 0)
    docs = with_conflicting_columns(documents(spark, [*corpus(), (None, "a b")]))
    assert_rows(jaccard_join.cluster_near_duplicates(docs), brute_force(corpus()))


def test_sample_clusters_match_brute_force(spark, sample_folder):
    columns = pq.read_table(f"{sample_folder}/documents.parquet").to_pydict()
    expected = brute_force(list(zip(columns["doc_id"], columns["text"])))
    assert_rows(near_duplicate_clusters(spark, sample_folder), expected)


def test_shuffles_only_candidates_above_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(key_filters, "BROADCAST_BYTES", 0)
    texts_df = spark.range(20_000).selectExpr("id AS doc_id", "string(id) AS text")
    candidates_df = frames.stored(
        spark.range(0, 20_000, 200).toDF("doc_id"), "meetings"
    )
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, conf):
        joined_df = jaccard_join._join_texts(candidates_df, texts_df)
        assert len(joined_df.collect()) == 100
    node = joined_df._jdf.queryExecution().executedPlan()
    while node.nodeName() != "Exchange":
        node = node.children().head()
    assert "text" in node.schema().fieldNames()
    assert 100 <= node.metrics().apply("shuffleRecordsWritten").value() < 300


@pytest.mark.parametrize("broadcast_bytes", [key_filters.BROADCAST_BYTES, 0])
def test_keeps_one_row_per_cluster(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(key_filters, "BROADCAST_BYTES", broadcast_bytes)
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (3, None),
        (4, ""),
        (5, "c"),
        (None, "c"),
    ]
    docs = with_conflicting_columns(documents(spark, rows)).select(
        "text", "doc_id", "class_id", "digest"
    )
    docs = docs.selectExpr("*", "1 AS `odd``na.me`", "2 AS _member")
    expected_df = docs.filter("doc_id IS NULL OR doc_id IN (1, 3, 5)").distinct()
    assert_rows(jaccard_join.drop_near_duplicates(docs), get_sorted_rows(expected_df))


def test_handles_empty_table(spark):
    assert jaccard_join.drop_near_duplicates(documents(spark, [])).isEmpty()


def test_long_chain_forms_one_component(spark):
    nodes = Random(11).sample(range(1, 200), 199)
    edges = [(max(pair), min(pair)) for pair in pairwise([0, *nodes])] + [(301, 300)]
    components_df = connected_components(table(spark, "node long, root long", edges))
    assert_rows(components_df, [*[(node, 0) for node in nodes], (301, 300)])
