"""Tests for source mixing, using hand-computed targets and a plain Python reference."""

from collections import Counter
from fractions import Fraction
from random import Random

import pytest

from stocktake.llm import frames, mixing
from stocktake.llm.queries import compute_cyclic_rates, sample_source_mix
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.plain_hashes import spark_hash
from tests.support import assert_rows, get_sorted_rows, table

SOURCE_SCHEMA = "source string, source_size long, weight double"


def reference_mix(rows: list[tuple]) -> list[tuple]:
    """Return (doc_id, source_size, copies) for each row, computed with exact fractions."""
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len((text or "").encode().split())
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: i % 3 + 1 for i, source in enumerate(sorted_sources)}
    rates, remaining = {}, sizes.total()
    while weights:
        unit_share = Fraction(remaining, sum(weights.values()))
        capped = [
            source
            for source in weights
            if unit_share * weights[source] > 3 * sizes[source]
        ]
        for source in capped or list(weights):
            target = min(unit_share * weights.pop(source), 3 * sizes[source])
            rates[source], remaining = (
                Fraction(target, sizes[source] or 1),
                remaining - target,
            )

    def count_copies(doc_id: int, rate: Fraction) -> int:
        uniform = Fraction(
            spark_hash(bytes(4), doc_id.to_bytes(8, "little")) >> 11, 2**53
        )
        return rate // 1 + (uniform < rate % 1)

    return [
        (row[0], sizes[row[3]], count_copies(row[0], rates[row[3]])) for row in rows
    ]


def test_matches_python_reference(spark):
    rng = Random(5)
    sources = ["hot"] * 20 + ["a", "a", "a", "B", "é", None, None]
    texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(rng, rng.randint(1, 900)) for _ in range(400)],
    ]
    rows = [
        (doc_id, text, None, rng.choice(sources)) for doc_id, text in enumerate(texts)
    ]
    rows += [
        *rows[:12],
        (998, "", None, "blank"),
        (999, "long text " * 200_000, None, "hot"),
    ]
    docs = documents(spark, rows)
    copies_df = mixing.with_copies(docs, compute_cyclic_rates(docs))
    assert_rows(
        copies_df.select("doc_id", "source_size", "copies"), reference_mix(rows)
    )


def test_word_count_splits_on_ascii_whitespace(spark):
    sizes_df = documents(spark, enumerate(EDGE_CASE_TEXTS)).select(
        "doc_id", mixing.word_count("text")
    )
    assert_rows(sizes_df, enumerate([0, 0, 0, 1, 3, 2, 6, 40, 1]))


def test_weights_cycle_by_code_point_with_null_last(spark):
    names = ["B", "a", "é", "ｚ", "😀", None]
    weighted_df = mixing.with_cyclic_weights(
        table(spark, "source string", zip(reversed(names)))
    )
    assert_rows(weighted_df, zip(names, [1, 2, 3, 1, 2, 3]))


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # Of 1000 words, a is capped at 30. This raises b from 222 to 323, above its cap of 300,
    # leaving 670 for the other sources.
    sources = [
        ("a", 10, 3.0),
        ("b", 100, 2.0),
        ("c", 490, 1.0),
        (None, 400, 3.0),
        ("e", 0, 2.0),
    ]
    rates_df = mixing.compute_sampling_rates(table(spark, SOURCE_SCHEMA, sources))
    assert_rows(
        rates_df.select("source", "target"),
        [("a", 30), ("b", 300), ("c", 167.5), (None, 502.5), ("e", 0)],
    )


def test_oversized_budget_samples_weighted_sources_at_max_rate(spark):
    sources_df = table(
        spark, SOURCE_SCHEMA, [("a", 10, 1.0), ("b", 10, 0.0), ("c", 10, None)]
    )
    rates_df = mixing.compute_sampling_rates(sources_df, budget=5)
    assert_rows(rates_df.select("source", "rate"), [("a", 3), ("b", 0), ("c", 0)])


def test_copy_counts_use_seeded_stochastic_rounding(spark, monkeypatch):
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", "if(id % 2 = 0, 'a', NULL) AS source"
    )
    rates_df = table(
        spark,
        "source string, source_size long, target double, rate double",
        [("a", 1, 1.0, 2.25), (None, 1, 1.0, 0.6)],
    )
    copy_counts = Counter(get_sorted_rows(mixing.resample_documents(docs, rates_df)))
    histogram = Counter((source, count) for (_, source), count in copy_counts.items())
    assert histogram == pytest.approx(
        {("a", 2): 7500, ("a", 3): 2500, (None, 1): 6000}, abs=150
    )
    assert (
        Counter(get_sorted_rows(mixing.resample_documents(docs, rates_df, seed=1)))
        != copy_counts
    )

    monkeypatch.setattr(frames, "BROADCAST_BYTES", 0)
    assert (
        Counter(
            get_sorted_rows(mixing.resample_documents(docs.repartition(3), rates_df))
        )
        == copy_counts
    )


def test_handles_edge_case_rows_and_conflicting_columns(spark):
    rows = [
        (1, "a b", None, "s"),
        (1, "a b", None, "s"),
        (None, "c d"),
        (3, None),
        (4, "", "", "z"),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    rates_df = compute_cyclic_rates(docs)
    assert_rows(rates_df, [("s", 4, 1.5, 0.375), ("z", 0, 0, 0), (None, 2, 4.5, 2.25)])

    mixed_df = mixing.resample_documents(docs, rates_df)
    copies_df = mixing.with_copies(docs, rates_df)
    assert mixed_df.columns == docs.columns and set(get_sorted_rows(mixed_df)) <= set(
        get_sorted_rows(docs)
    )
    assert sorted(copies_df.columns) == sorted(docs.columns)
    assert sum(row.copies for row in copies_df.collect()) == mixed_df.count()
    assert mixing.resample_documents(
        docs.limit(0), compute_cyclic_rates(docs.limit(0))
    ).isEmpty()


def test_sampled_source_sizes_are_close_to_targets(spark, large_sample_folder):
    mix_pdf = sample_source_mix(spark, large_sample_folder).toPandas()
    by_source = mix_pdf.assign(square=mix_pdf["size"] ** 2).groupby("source")
    # The standard deviation of a document's sampled word count is at most half its size.
    max_stddev = by_source.square.sum() ** 0.5 / 2

    assert by_source.target.first().sum() == pytest.approx(mix_pdf["size"].sum())
    assert (
        (by_source.taken.sum() - by_source.target.first()).abs() < 4 * max_stddev
    ).all()
    assert (mix_pdf.taken <= 3 * mix_pdf["size"]).all()
