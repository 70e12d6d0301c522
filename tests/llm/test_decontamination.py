"""Test benchmark decontamination against brute-force matching. All texts are synthetic."""

import re
from itertools import groupby
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stocktake.llm import decontamination, queries
from stocktake.llm.decontamination import (
    drop_contaminated,
    find_longest_matches,
    with_contamination,
)
from stocktake.llm.suffix_array import SuffixArray
from stocktake.llm.words import STOP
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import assert_rows, assert_same_rows, get_sorted_rows, run_sql, table

BENCHMARK_SCHEMA = "item_id long, text string"
WINDOW = 6


def tokenize(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def find_matching_runs(item_tokens, doc_tokens):
    """Yield (item offset, document offset, match length) for every pair of token positions."""
    for i in range(len(item_tokens)):
        yield from (
            (i, j, len(commonprefix([item_tokens[i:], doc_tokens[j:]])))
            for j in range(len(doc_tokens))
        )


def reference_contamination(text, items):
    doc_tokens = tokenize(text)
    matched_positions = set()
    item_ids = set()
    max_length = 0
    for item_id, item_text in items:
        for _, start, length in find_matching_runs(tokenize(item_text), doc_tokens):
            if length >= min(WINDOW, len(tokenize(item_text))):
                matched_positions.update(range(start, start + length))
                item_ids.add("" if item_id is None else str(item_id))
                max_length = max(max_length, length)
    runs = [
        list(run)
        for is_match, run in groupby(
            range(len(doc_tokens)), matched_positions.__contains__
        )
        if is_match
    ]
    spans = tuple((run[0], run[-1] + 1) for run in runs)
    return (
        len(doc_tokens),
        len(matched_positions),
        spans,
        max_length,
        tuple(sorted(item_ids)),
    )


def reference_passages(rows, items, min_words):
    docs = [(doc_id, tokenize(text)) for doc_id, text in rows if doc_id is not None]
    for item_id, item_text in set(items):
        matches = sorted(
            (item_start, -length, doc_id, doc_start)
            for doc_id, doc_tokens in docs
            for item_start, doc_start, length in find_matching_runs(
                tokenize(item_text), doc_tokens
            )
            if length >= min_words
        )
        max_end = 0
        for item_start, neg_length, doc_id, doc_start in matches:
            if item_start - neg_length > max_end:
                max_end = item_start - neg_length
                yield (
                    "" if item_id is None else str(item_id)
                ), item_start, -neg_length, doc_id, doc_start


def corpus():
    rng = Random(5)

    def make_text(num_words):
        return "".join(
            rng.choice("abBé7") + rng.choice(" _\n-") for _ in range(num_words)
        )

    items = [(i, make_text(rng.randint(6, 25))) for i in range(2, 14)]
    items += [
        (100, "same " * 8),
        (20, "X"),
        (21, "12, 34"),
        (None, "b a é b"),
        (2, "é é 7 a a"),
    ]
    items += [(22, None), (23, "?!"), items[0], (24, "two halves of one passage here")]
    texts = [
        f"{make_text(i)}{rng.choice(items[:12])[1][i % 9 :]}{make_text(9)}"
        for i in range(25)
    ]
    texts += (
        [make_text(40) for _ in range(25)]
        + EDGE_CASE_TEXTS
        + ["two halves of", "one passage here"]
    )
    rows = list(enumerate([*texts, texts[3]]))
    return [*reversed(rows), rows[0], (None, texts[1]), *rows[-3:-1]], items


@pytest.mark.parametrize("limit", [2**20, 300], ids=["broadcast", "streamed in blocks"])
def test_contamination_and_longest_matches_equal_brute_force(spark, monkeypatch, limit):
    monkeypatch.setattr(decontamination, "SHARD_BYTES", limit)
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", limit)
    rows, items = corpus()
    docs_df = (
        with_conflicting_columns(documents(spark, rows))
        .selectExpr("*", "1 AS contamination")
        .coalesce(2)
    )
    benchmark_df = table(spark, BENCHMARK_SCHEMA, items)

    result_df = with_contamination(docs_df, benchmark_df, WINDOW).select(
        "doc_id", "contamination"
    )
    assert_rows(
        result_df,
        [(doc_id, reference_contamination(text, items)) for doc_id, text in rows],
    )
    assert_rows(
        find_longest_matches(docs_df, benchmark_df, 3),
        reference_passages(rows, items, 3),
    )
    clean_rows = [
        row
        for row in get_sorted_rows(docs_df)
        if not reference_contamination(row[1], items)[1]
    ]
    assert 10 < len(clean_rows) < len(rows) - 10
    assert_rows(drop_contaminated(docs_df, benchmark_df, WINDOW), clean_rows)


def test_reports_exposure_for_every_item_in_one_pass(spark):
    rows, items = corpus()
    doc_ids_by_item = {
        "" if item_id is None else str(item_id): [] for item_id, _ in items
    }
    for doc_id, text in rows:
        for item_id in reference_contamination(text, items)[-1]:
            doc_ids_by_item[item_id].append(doc_id)

    docs_df = with_conflicting_columns(documents(spark, rows))
    benchmark_df = table(spark, BENCHMARK_SCHEMA, items)
    exposure_df = decontamination.compute_item_exposure(docs_df, benchmark_df, WINDOW)
    assert (
        exposure_df._jdf.queryExecution()
        .sparkPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    assert_rows(
        exposure_df,
        [
            (item_id, len(doc_ids), min(set(doc_ids) - {None}, default=None))
            for item_id, doc_ids in doc_ids_by_item.items()
        ],
    )


def test_finds_long_item_at_end_of_long_document(spark):
    item_text = " ".join(f"w{i}" for i in range(20_000))
    docs_df = documents(
        spark, [(doc_id, "la " * 300_000 + item_text) for doc_id in (4, 9)]
    )
    benchmark_df = table(spark, BENCHMARK_SCHEMA, [(1, f"new {item_text}")])

    expected = (320_000, 20_000, ((300_000, 320_000),), 20_000, ("1",))
    assert_rows(
        with_contamination(docs_df, benchmark_df).select("contamination.*"),
        [expected] * 2,
    )
    assert_rows(
        find_longest_matches(docs_df, benchmark_df), [("1", 1, 20_000, 4, 300_000)]
    )


def test_handles_empty_inputs(spark):
    docs_df = documents(spark, [(1, "a b"), (2, None)])
    benchmark_df = table(spark, BENCHMARK_SCHEMA, [(1, "a")])
    assert drop_contaminated(docs_df, benchmark_df.limit(0)).count() == 2
    assert with_contamination(docs_df.limit(0), benchmark_df).isEmpty()
    assert find_longest_matches(docs_df, benchmark_df.limit(0)).isEmpty()


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from([STOP, 0, 0, 0, 1, 2]), max_size=80))
def test_suffixes_are_sorted(token_ids):
    suffix_array = SuffixArray(np.array([*token_ids, STOP], np.int32))
    tokens = suffix_array.tokens.tolist()
    assert suffix_array.order.tolist() == sorted(
        range(len(tokens)), key=lambda i: tokens[i:]
    )


def test_query_matches_reference_sql(spark, sample_folder):
    expected = run_sql(queries.load_sql("benchmark_overlap"), sample_folder)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(
        queries.benchmark_overlap(spark, sample_folder).toArrow(), expected
    )
