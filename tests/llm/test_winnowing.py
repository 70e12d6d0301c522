"""Tests for winnowing against a pure-Python reference that uses an incremental rolling hash."""

from random import Random

import pytest
import regex
from pyspark.sql import functions as F

from stocktake.llm import versions, winnowing
from stocktake.llm.winnowing import BASE, MODULUS, fingerprint
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.plain_hashes import spark_hash
from tests.support import assert_rows, table


def hash_tokens(text: str | None) -> list[int]:
    token_pattern = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{So}]|[\p{Latin}\p{M}\p{N}]+"
    tokens = regex.findall(token_pattern, text or "") or "".join((text or "").split())
    signed_hashes = (
        (spark_hash(token.lower()) + 2**63) % 2**64 - 2**63 for token in tokens
    )
    return [value % MODULUS for value in signed_hashes]


def reference_rolling_hashes(tokens: list[int], k: int) -> list[int]:
    tokens = tokens and tokens + [0] * (k - len(tokens))
    value = 0
    hashes = []
    for i, token in enumerate(tokens):
        outgoing_term = tokens[i - k] * BASE**k if i >= k else 0
        hashes.append(value := (value * BASE + token - outgoing_term) % MODULUS)
    return hashes[k - 1 :]


def reference_winnow(hashes: list[int], window: int) -> list[tuple[int, int]]:
    starts = range(max(len(hashes) - window + 1, min(len(hashes), 1)))
    windows = (range(start, min(start + window, len(hashes))) for start in starts)
    selected = {
        min(reversed(positions), key=hashes.__getitem__) for positions in windows
    }
    return [(hashes[i], i) for i in sorted(selected)]


def test_winnow_matches_example_from_paper(spark):
    hashes = F.lit([77, 74, 42, 17, 98, 50, 17, 98, 8, 88, 67, 39, 77, 74, 42, 17, 98])
    selected_df = spark.range(1).select(F.inline(winnowing.winnow(hashes, 4)))
    assert_rows(selected_df, [(17, 3), (17, 6), (8, 8), (39, 11), (17, 15)])


@pytest.mark.parametrize("k, window", [(3, 4), (1, 1), (5, 9)])
def test_fingerprints_match_python_reference(spark, k, window):
    rng = Random(1)
    texts_with_ties = [" ".join(rng.choices("ab", k=length)) for length in range(1, 30)]
    docs = with_conflicting_columns(
        documents(
            spark,
            enumerate(
                [*EDGE_CASE_TEXTS, *texts_with_ties * 2, generate_text(rng, 30_000)]
            ),
        )
    )
    result_df = winnowing.with_fingerprints(docs, k, window)

    assert (
        result_df.columns == docs.columns
        and winnowing.with_fingerprints(docs.limit(0)).isEmpty()
    )
    for text, actual in result_df.select("text", "fingerprint").collect():
        assert list(map(tuple, actual)) == reference_winnow(
            reference_rolling_hashes(hash_tokens(text), k), window
        )


def test_locates_shared_passage_at_guarantee_threshold(spark):
    length = winnowing.K + winnowing.WINDOW - 1
    pairs = []
    for offset in range(200):
        rng = Random(offset)
        passage = " ".join(f"p{offset}x{i}" for i in range(length))
        text = f"{generate_text(rng, offset)} {passage} {generate_text(rng, 9)}"
        pairs.append(
            (
                offset,
                text,
                f"{generate_text(rng, 9, 'bb')} {passage.upper()}, {generate_text(rng, 9, 'bb')}",
            )
        )
    matches_df = table(spark, "before int, one string, other string", pairs).select(
        "before", winnowing.matching_positions(fingerprint("one"), fingerprint("other"))
    )
    for offset, positions in matches_df.collect():
        assert positions and all(
            0 <= pos - offset < winnowing.WINDOW for pos in positions
        )


def test_jaccard_similarity(spark):
    pairs = [
        ("A b, c d!", "a  b c d", 1),
        ("a b c", "d e f", 0),
        (None, "", 1),
        ("a", None, 0),
    ]
    pairs_df = table(spark, "one string, other string, expected double", pairs)
    similarity = winnowing.jaccard_similarity(fingerprint("one"), fingerprint("other"))
    assert pairs_df.filter(similarity == F.col("expected")).count() == len(pairs)


def test_punctuation_and_emoji_texts_have_distinct_fingerprints(spark):
    texts = [
        "",
        "!!! ??? +++ ### $$$",
        "--- *** ---",
        "😀 🎉 🚀",
        "🐍 🌵 🍋",
        "ok 😀",
        "ok 🐍",
    ]
    fingerprints_df = winnowing.with_fingerprints(
        documents(spark, enumerate(texts))
    ).select("fingerprint")
    assert fingerprints_df.distinct().count() == len(texts)


def test_compare_versions_matches_python_reference(spark):
    def reference_fingerprint(text):
        return reference_winnow(
            reference_rolling_hashes(hash_tokens(text), winnowing.K), winnowing.WINDOW
        )

    def jaccard(left, right):
        union_size = len(dict(left) | dict(right))
        return (
            len(dict(left).keys() & dict(right).keys()) / union_size
            if union_size
            else 1.0
        )

    rng = Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        "?!",
        *[generate_text(rng, 3**power) for power in range(9)],
        "x",
        "x",
    ]
    rows = [(7 * i - 20, text) for i, text in enumerate(texts[:-1])]
    docs = with_conflicting_columns(
        documents(spark, [*rows, rows[-1], (None, "no id")])
    )
    edited_df = versions.with_next_document(docs).withColumn(
        "edited_text", F.substr("text", F.lit(30))
    )
    result_df = versions.compare_versions(edited_df)

    expected = []
    for (doc_id, text), next_text in zip([*rows, rows[-1]], [*texts[1:], texts[0]]):
        original_fp, edited_fp = reference_fingerprint(text), reference_fingerprint(
            (text or "")[29:]
        )
        edited_hashes = dict(edited_fp)
        kept_positions = tuple(
            position for value, position in original_fp if value in edited_hashes
        )
        expected.append(
            (
                doc_id,
                jaccard(original_fp, edited_fp),
                jaccard(original_fp, reference_fingerprint(next_text)),
                kept_positions,
            )
        )
    assert_rows(
        result_df.select("doc_id", "near_edited", "near_next", "kept_positions"),
        expected,
    )
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()
    assert versions.with_next_document(docs.limit(0)).isEmpty()


def test_unspaced_scripts_are_tokenized_by_character(spark):
    token_count_df = spark.range(1).select(
        F.size(winnowing.token_hashes(F.lit("abc日本語のx1")))
    )
    assert_rows(token_count_df, [(6,)])


def test_plan_has_no_python_udf_or_shuffle(spark, sample_folder):
    result_df = winnowing.with_fingerprints(
        spark.read.parquet(f"{sample_folder}/documents.parquet")
    )
    plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan
