"""Tests for toxicity scoring on held-out documents. All texts and insults are synthetic."""

import re
from math import exp, prod
from random import Random

import numpy as np
import pytest

from stocktake.llm import toxicity
from stocktake.llm.batches import GOLDEN_RATIO_64, mix_bits
from stocktake.llm.queries import toxicity_scores
from stocktake.llm.tables import read_table
from tests.llm.corpora import (
    INSULTS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_sorted_rows, table

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def labelled(spark):
    rng, rows, labels = Random(2), [], []
    for doc_id in range(100, 400):
        insult = rng.choice(INSULTS) if doc_id % 5 == 0 else ""
        rows.append(
            (
                doc_id,
                f"{generate_text(rng, rng.randint(0, 90))} {insult} {generate_text(rng, 30)}",
            )
        )
        labels.append((doc_id, int(bool(insult))))
    edge_case_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), *rows[:3]]
    edge_case_labels = [
        (0, 1),
        (1, 1),
        (2, 1),
        (3, None),
        (None, 1),
        (100, 0),
        (999, 1),
        *labels[:3],
    ]
    docs = with_conflicting_columns(documents(spark, rows + edge_case_rows))
    return docs, table(spark, LABEL_SCHEMA, labels + edge_case_labels)


@pytest.fixture(scope="module")
def model(labelled):
    return toxicity.fit_toxicity(*labelled)


def reference_score(model: toxicity.ToxicityModel, text: str) -> float:
    """Compute the noisy-OR of sentence scores in pure Python from word and n-gram weights."""
    weights = dict(zip(model.features.tolist(), model.weights))

    def get_weight(ngram: str) -> float:
        raw_hash = (
            sum((ord(char) + 1) * GOLDEN_RATIO_64**i for i, char in enumerate(ngram))
            % 2**64
        )
        return weights.get(mix_bits(np.array([raw_hash], np.uint64)).item(), 0)

    def non_toxic_probability(sentence: str) -> float:
        words = {f"\0{word}\0" for word in re.findall(r"[^\W_]+", sentence.lower())}
        spans = [
            (word, i, n)
            for word in words
            for n in range(4, 8)
            for i in range(len(word))
        ]
        ngrams = [word[i : i + n] for word, i, n in spans if i + n <= len(word) > n]
        logit = model.bias + sum(map(get_weight, [*words, *ngrams]))
        return (1 + exp(model.bias)) / (1 + exp(logit))

    return 1 - prod(map(non_toxic_probability, re.split(r"[.!?]\s|[\n\r。！？]", text)))


def score_toxicity(spark, model, texts, **options):
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    scored_df = toxicity.with_toxicity(docs, model, **options).orderBy("doc_id")
    return [row.toxicity for row in scored_df.select("toxicity").collect()]


def test_locates_toxic_sentences_from_document_level_labels(spark, model):
    text = "İ 😀 kako ti. Ra NITWIT, mu!\nMimi to 3.5 na\ndunderhead"
    (result,) = score_toxicity(spark, model, [text])
    assert [text[span.start : span.end] for span in result.sentences] == [
        "Ra NITWIT, mu",
        "dunderhead",
    ]


def test_document_score_is_noisy_or_of_sentence_scores(spark, model):
    (result,) = score_toxicity(
        spark, model, ["Kako ti. Nitw mu. Mimi to. Numbs ra"], threshold=0
    )
    assert len(result.sentences) == 4
    assert result.score == pytest.approx(
        1 - prod(1 - sentence.score for sentence in result.sentences)
    )


def test_scores_match_python_reference(spark, model):
    rng = Random(6)
    fragments = ["nitw", "Numbs", "dunder", "head", "skull", "twit.x", "wit!", "\n"]
    texts = [
        " ".join(
            f"{generate_text(rng, rng.randint(0, 9))} {fragment}"
            for fragment in rng.choices(fragments, k=3)
        )
        for _ in range(60)
    ]
    expected = [reference_score(model, text) for text in texts]
    assert len({round(score, 9) for score in expected}) > 10
    assert [
        result.score for result in score_toxicity(spark, model, texts)
    ] == pytest.approx(expected)


def test_reports_all_sentences_tied_for_highest_score(spark, model):
    text = "Nitwi ka. Kako ti. Nitwi ka"
    sentence_score, doc_score = (
        reference_score(model, part) for part in (text[:8], text)
    )
    (result,) = score_toxicity(
        spark, model, [text], threshold=(sentence_score + doc_score) / 2
    )
    assert [(sentence.start, sentence.end) for sentence in result.sentences] == [
        (0, 8),
        (19, 27),
    ]


def test_tuning_ranks_hyperparameters_by_cross_validation_loss(labelled):
    best, worst = toxicity.tune_toxicity(
        *labelled, penalties=[1e6, 0.3], min_lifts=[3]
    ).collect()
    # The large penalty shrinks all weights to zero, so every toxic text (20% of the data) is missed.
    assert best.penalty == 0.3 and best.loss < 0.01
    assert worst.loss == pytest.approx(0.2, abs=0.01)


def test_long_text_is_not_truncated(spark, model):
    long_text = generate_text(Random(3), 20_000)
    clean, toxic = score_toxicity(
        spark, model, [long_text, f"{long_text * 10} numbskull"]
    )
    assert clean.score < toxicity.THRESHOLD < toxic.score
    assert toxic.sentences[-1].end == len(long_text) * 10 + 10


def test_edge_case_texts_are_not_flagged(spark, model):
    results = score_toxicity(spark, model, EDGE_CASE_TEXTS)
    assert [result.score for result in results[:3]] == [0, 0, 0]
    assert all(
        result.score < toxicity.THRESHOLD and not result.sentences for result in results
    )


def test_only_toxic_rows_are_dropped(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [(1, "ka"), (1, "ka"), (2, "ka nitwit"), (None, None)])
    )
    assert_rows(
        toxicity.drop_toxic(docs, model),
        get_sorted_rows(docs.where("doc_id IS DISTINCT FROM 2")),
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, 0)], [(1, 1)]], ids=["none", "clean", "toxic"]
)
def test_model_trained_without_both_classes_flags_nothing(spark, labels):
    docs = documents(spark, [(1, "Nitwit. Nitwit!")])
    model = toxicity.fit_toxicity(docs, table(spark, LABEL_SCHEMA, labels))
    assert toxicity.drop_toxic(docs, model).count() == 1
    assert toxicity.drop_toxic(docs.limit(0), model).isEmpty()


def test_held_out_recall_and_precision(spark, large_sample_folder):
    labels = read_table(spark, large_sample_folder, "labels")
    scores = toxicity_scores(spark, large_sample_folder).where("held_out")
    pdf = scores.join(labels, "doc_id").toPandas()
    true_positives = (pdf.predicted * pdf.toxic).sum()
    assert (
        true_positives / pdf.toxic.sum() > 0.85
        and true_positives / pdf.predicted.sum() > 0.9
    )
