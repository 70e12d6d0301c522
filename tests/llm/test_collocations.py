"""Test collocation mining against brute-force n-gram counting. All texts are synthetic."""

import re
from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from stocktake.llm import queries
from stocktake.llm.collocations import blocks, candidates, counting
from stocktake.llm.collocations.double_array import NONE, DoubleArray
from stocktake.llm.collocations.mining import mine_collocations, score_phrases
from stocktake.llm.frames import stored
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, assert_same_rows, run_sql, table


def brute_force(rows, min_count, subsumed_percent, top_k):
    counts_by_lang = {}
    for _, text, lang in rows:
        counts = counts_by_lang.setdefault("und" if lang is None else lang, Counter())
        for clause in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", clause)
            for size in range(1, 6):
                counts.update(zip(*[words[i:] for i in range(size)]))
    for lang, counts in counts_by_lang.items():
        total = sum(count for words, count in counts.items() if len(words) == 1)
        frequent = {
            " ".join(words): count
            for words, count in counts.items()
            if words[1:] and count >= min_count
        }
        scored = []
        for phrase, count in frequent.items():
            superphrases = [
                other
                for other in frequent
                if other != phrase and f" {phrase} " in f" {other} "
            ]
            if all(
                100 * frequent[other] < subsumed_percent * count
                for other in superphrases
            ):
                words = tuple(phrase.split(" "))
                split_counts = [
                    (counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
                ]
                head_count, tail_count = min(
                    split_counts,
                    key=lambda pair: 1000 * count * total // (pair[0] * pair[1]),
                )
                scored.append(
                    (
                        phrase,
                        count,
                        head_count,
                        tail_count,
                        total,
                        1000 * count * total // (head_count * tail_count),
                    )
                )
        scored.sort(key=lambda row: (-row[5], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1))


def corpus():
    rng = Random(3)
    phrases = ["New\tYORK  city", "É é\xa0x \x00 😀 ￿ z", "a b;c d\re f", "aa und aa"]
    rows = [
        (
            i,
            f"{generate_text(rng, 60)} {rng.choice(phrases)}",
            rng.choice(["aa", "a b", "und", None]),
        )
        for i in range(300)
    ]
    edge_cases = [(None, text, "") for text in EDGE_CASE_TEXTS] * 5
    return [
        *rows,
        *edge_cases,
        rows[0],
        (7, "la " * 300_000 + "end", "aa"),
        (8, "rare words", "few"),
    ]


def test_collocations_match_brute_force(spark):
    result_df = mine_collocations(
        with_conflicting_columns(documents(spark, corpus())), min_count=4, top=30
    )
    assert_rows(result_df, brute_force(corpus(), 4, 100, 30))


def test_results_are_exact_with_small_tries_and_sieve_collisions(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(candidates, "MAX_SIEVE_BITS", 64)
    monkeypatch.setattr(counting, "MAX_TRIE_BYTES", 3000)
    monkeypatch.setattr(counting, "_BYTES_PER_PHRASE", 16)
    monkeypatch.setattr(counting, "_STRIP", 16)
    passes, original_one_pass = [], counting._one_pass
    monkeypatch.setattr(
        counting,
        "_one_pass",
        lambda *args: passes.append(args[1]) or original_one_pass(*args),
    )

    result_df = mine_collocations(
        documents(spark, corpus()), min_count=7, subsumed_percent=60
    )
    assert_rows(result_df, brute_force(corpus(), 7, 60, 2000))
    assert len(passes) > 1 and all(
        sum(part.nbytes for part in parts) <= 3000 for parts in passes
    )


def test_range_partitioned_tries_scan_only_their_languages(spark, monkeypatch):
    monkeypatch.setattr(counting, "MAX_TRIE_BYTES", 3000)
    monkeypatch.setattr(counting, "_STRIP", 4)
    blocks_per_pass = []
    original_one_pass = counting._one_pass
    monkeypatch.setattr(
        counting,
        "_one_pass",
        lambda *args: blocks_per_pass.append(args[0].count())
        or original_one_pass(*args),
    )
    languages = ["", "aa", "é", "😀"]
    words = [f"w{i}" for i in range(50)]
    texts_df = table(
        spark,
        "lang string, text string",
        [(lang, " ".join(words)) for lang in languages],
    )
    bigram_rows = [
        (lang, " ".join(pair)) for pair in pairwise(words) for lang in languages
    ]

    blocks_df = stored(blocks.pack_blocks(texts_df), "blocks")
    counts_df = counting.count_phrases(
        blocks_df, table(spark, "lang string, phrase string", bigram_rows)
    )
    assert_rows(counts_df, [(*row, 1) for row in bigram_rows])
    # A language is scanned twice only if it spans the boundary between two tries.
    assert len(blocks_per_pass) > 3 and sum(blocks_per_pass) < len(languages) + len(
        blocks_per_pass
    )


def test_finds_phrases_missing_from_representative_block(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(candidates, "MAX_SIEVE_BITS", 64)
    monkeypatch.setattr(candidates, "_BUCKET_BITS", 6)
    result_df = mine_collocations(documents(spark, corpus()), min_count=7)
    assert_rows(result_df, brute_force(corpus(), 7, 100, 2000))


def test_each_candidate_is_emitted_by_one_block(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 100)
    monkeypatch.setattr(type(spark.range(0)), "distinct", lambda df: df)
    texts_df = table(spark, "lang string, text string", [("aa", "one two three")] * 40)
    buckets = candidates.FrequentBuckets(
        stored(blocks.pack_blocks(texts_df), "blocks"), 2, 40
    )
    assert_rows(buckets.witnessed().select("phrase"), [("one two",), ("two three",)])


def test_empty_input_has_no_collocations(spark):
    assert mine_collocations(documents(spark, [])).isEmpty()


def test_scores_are_exact_beyond_64_bits(spark):
    count = 10**14 + 7
    head_count = 3 * 10**14 + 1
    tail_count = 7 * 10**14 + 3
    total = 9 * 10**17 + 11
    rows = [("en", "x y", count), ("en", "x", head_count), ("en", "y", tail_count)]
    counts_df = table(spark, "lang string, phrase string, count long", rows)
    scored_df = score_phrases(
        counts_df, table(spark, "lang string, n long", [("en", total)])
    )
    assert_rows(
        scored_df,
        [
            (
                "en",
                "x y",
                count,
                head_count,
                tail_count,
                total,
                1000 * count * total // (head_count * tail_count),
            )
        ],
    )


@settings(deadline=None, database=None)
@given(
    st.sets(
        st.lists(st.sampled_from([0, 1, 2, 5, 700]), min_size=2, max_size=4).map(tuple)
    ),
    st.lists(st.sampled_from([NONE, 0, 1, 2, 3, 5, 700, 9000])),
)
def test_trie_counts_every_occurrence(paths, tokens):
    padded = np.array([[*path, NONE, NONE][:4] for path in paths], int).reshape(-1, 4)
    counts = np.zeros(len(paths), np.int64)
    DoubleArray.build(padded).count_into(counts, 1, np.array([*tokens, NONE]))
    for path, count in zip(paths, counts):
        assert count == sum(
            (1, *tokens[i : i + len(path) - 1]) == path for i in range(len(tokens))
        )


def test_query_matches_reference_sql(spark, sample_folder):
    expected = run_sql(queries.load_sql("phrase_collocations"), sample_folder)
    assert expected.num_rows > 50
    assert_same_rows(
        queries.phrase_collocations(spark, sample_folder).toArrow(), expected
    )
