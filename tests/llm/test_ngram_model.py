"""Tests for the trigram model and its encodings, using a dict-based reference and round trips."""

import re
from collections import Counter
from math import log10
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import fs
from pyspark.sql import functions as F

from stocktake.llm.ngram_model import corpus, elias_fano, model, packing, trie
from stocktake.llm.queries import trigram_scores
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_sorted_rows

quick_settings = settings(deadline=None, database=None)
NUMBERS = st.integers(0, 9) | st.integers(0, 70_000) | st.integers(0, 2**50)


@quick_settings
@given(st.lists(NUMBERS), st.lists(NUMBERS), st.integers(0, 5))
def test_elias_fano_access_and_successor(values, targets, begin):
    values, targets = np.array(sorted(values), np.int64), np.array(
        targets + values, np.int64
    )
    encoded = elias_fano.EliasFano(np.frombuffer(elias_fano.encode(values), np.uint8))
    begin, end = min(begin, len(values)), len(values)

    assert encoded[np.arange(end)].tolist() == values.tolist()
    expected = np.searchsorted(values, targets).clip(begin, end)
    assert encoded.successor(targets, begin, end).tolist() == expected.tolist()


def test_elias_fano_is_compact():
    values = np.cumsum(np.random.default_rng(0).integers(0, 2**11, 10_000))
    assert 8 * len(elias_fano.encode(values)) / len(values) < 2 + 10.1


@quick_settings
@given(st.lists(st.tuples(NUMBERS, NUMBERS), min_size=2))
def test_packed_rows_round_trip(rows):
    packed = packing.pack(np.array(rows).T, [0, 1])
    assert list(zip(*packing.unpack(packed, 2))) == rows
    assert list(zip(*packing.unpack(packed[1:], 2))) == rows[1:]


@quick_settings
@given(*[st.lists(st.tuples(*[st.sampled_from([0, 1, 2, 900, 10**9])] * 3))] * 2)
def test_trie_finds_exactly_the_stored_prefixes(paths, other_paths):
    paths, queries = sorted(set(paths)), other_paths + paths
    path_trie = trie.Trie(
        trie.build(np.array(paths, np.int64).reshape(-1, 3).T, [[]] * 3)
    )
    for depth, nodes in enumerate(
        path_trie.find(np.array(queries, np.int64).reshape(-1, 3).T), 1
    ):
        node_ids = {
            prefix: i
            for i, prefix in enumerate(sorted({path[:depth] for path in paths}))
        }
        assert nodes.tolist() == [node_ids.get(path[:depth], -1) for path in queries]


def test_reads_trie_from_remote_storage(tmp_path, monkeypatch):
    filesystem = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(trie, "_storage", lambda uri: (filesystem, uri))
    levels = trie.build([np.array([3, 8])], [[trie.quantise(np.array([1, 0.01]))]])
    trie.save(levels, "shards/one")
    loaded = trie.Trie(trie.memory_map_table("shards/one"))
    codes = loaded.codes(0, 0, loaded.find([np.array([8, 5, 3])])[0], trie.IMPOSSIBLE)
    assert trie.PROBABILITY_CODEBOOK[codes] == pytest.approx([0.01, 0, 1], rel=0.06)


def tokens_of(text: str | None) -> list[bytes]:
    return [*re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower()), b""]


def brute_force(training_texts: list, texts: list) -> list[tuple]:
    counts = Counter()
    for tokens in map(tokens_of, training_texts):
        padded = [b"", *tokens]
        counts.update(
            [*zip(tokens), *zip(padded, tokens), *zip(padded, tokens, tokens[1:])]
        )
    totals = Counter()
    n_successors = Counter(gram[:-1] for gram in counts)
    for gram, count in counts.items():
        totals[gram[:-1]] += count

    def round_to_codebook(value: float) -> float:
        return (
            trie.PROBABILITY_CODEBOOK[trie.quantise(np.array(value))]
            if value > 0
            else 0
        )

    def estimate_prob(gram: tuple) -> float:
        context = gram[:-1]
        if not context:
            return (counts[gram] + 0.1) / (totals[()] + 0.1 * (n_successors[()] + 1))
        if not totals[context]:
            return estimate_prob(gram[1:])
        mass = counts[gram] - model.DISCOUNT
        backoff = model.DISCOUNT * n_successors[context]
        lower_order = round_to_codebook(backoff / totals[context]) * estimate_prob(
            gram[1:]
        )
        return round_to_codebook(mass / totals[context]) + lower_order

    def score_tokens(tokens: list[bytes]) -> tuple:
        padded = (b"", *tokens)
        grams = [padded[max(i - 2, 0) : i + 1] for i in range(1, len(padded))]
        n_in_vocab = sum(counts[gram] > 0 for gram in zip(tokens))
        scores = [
            sum(log10(min(estimate_prob(g), 1)) for g in seq)
            for seq in (zip(tokens), grams)
        ]
        return len(tokens), n_in_vocab, totals[()], *scores

    return [score_tokens(tokens_of(text)) for text in texts]


@pytest.mark.parametrize(
    "shard_tokens", [10**6, 500], ids=["one shard", "hot contexts"]
)
def test_scores_match_brute_force(spark, monkeypatch, shard_tokens):
    monkeypatch.setattr(corpus, "BLOCK_BYTES", 8 * shard_tokens)
    rng = Random(12)
    skewed = [
        " ".join(f"Of the {generate_text(rng, 1)}" for _ in range(20))
        for _ in range(40)
    ]
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *skewed,
        *[generate_text(rng, 60) for _ in range(60)],
        generate_text(rng, 9000),
        "É é",
    ]
    rows = [
        *enumerate(texts),
        (1000, "of the unseen of unseen"),
        (5, texts[5]),
        (-1, "no fold"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    is_training = F.when(F.col("doc_id") >= 0, F.col("doc_id") % 4 != 0)
    actual = sorted(
        get_sorted_rows(model.fit_and_score(docs, is_training, shard_tokens))
    )

    rows.sort(key=lambda row: row[0])
    expected = brute_force(
        [t for i, t in rows if i >= 0 and i % 4], [text for _, text in rows]
    )
    assert np.array(actual) == pytest.approx(
        np.array([(r[0], *e) for r, e in zip(rows, expected)])
    )


def test_saved_model_scores_new_texts_and_probabilities_sum_to_one(spark, tmp_path):
    folder = str(tmp_path / "a model")
    training_texts = ["a", "a a", "a", "", "a a a", "a"] * 30
    fitted = model.fit(
        documents(spark, enumerate(training_texts)), folder, shard_tokens=100
    )
    assert (
        len(fitted.sharding.hot)
        and len(list(Path(folder).glob("depth-3/*.arrow"))) == 5
    )

    loaded = model.TrigramModel.load(spark, folder)
    scores_df = loaded.score(documents(spark, [(n, "a " * n) for n in range(30)]))
    assert sum(10**row.score for row in scores_df.collect()) == pytest.approx(
        1, abs=0.05
    )
    with pytest.raises(FileNotFoundError):
        model.TrigramModel.load(spark, str(tmp_path))


def test_handles_empty_training_set_and_empty_table(spark):
    docs = documents(spark, [(1, "a b"), (None, None)])
    assert_rows(
        model.fit_and_score(docs, F.lit(False)),
        [(1, 3, 0, 0, 0, 0), (None, 1, 0, 0, 0, 0)],
    )
    assert model.fit_and_score(docs.limit(0), F.lit(True)).isEmpty()


def test_outperforms_unigram_baseline_on_held_out_documents(spark, large_sample_folder):
    scores_pdf = trigram_scores(spark, large_sample_folder).where("held_out").toPandas()
    assert scores_pdf.score.sum() > scores_pdf.base_score.sum()
    assert (scores_pdf.score > scores_pdf.base_score).mean() > 0.5
