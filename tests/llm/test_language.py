"""Tests for language identification, using set-kernel ridge regression and held-out documents."""

from random import Random

import numpy as np
import pytest

from stocktake.llm import language
from stocktake.llm.queries import language_predictions
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, get_sorted_rows

RNG = Random(4)
TRAINING = [
    (generate_text(RNG, RNG.randint(3, 25), lang), lang) for lang in [*SYLLABLES] * 15
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_examples = [(None, "aa"), ("1 2 3", "bb"), ("no label", None)]
    rows = [(doc_id, *row) for doc_id, row in enumerate(TRAINING + invalid_examples)]
    return language.fit_languages(with_conflicting_columns(documents(spark, rows)))


def identify_languages(spark, model, texts):
    docs = with_conflicting_columns(documents(spark, enumerate(texts)))
    predictions_df = language.with_language(docs, model).orderBy("doc_id")
    return predictions_df.select("language.*").collect()


def spectrum(text: str) -> set[str]:
    padded = "   " + "".join(c if c.isalpha() else " " for c in text.lower()) + "   "
    return {padded[i : i + n] for n in range(1, 5) for i in range(len(padded) - 3)}


def kernel(texts_a: list[str], texts_b: list[str]) -> np.ndarray:
    sets_a = list(map(spectrum, texts_a))
    sets_b = list(map(spectrum, texts_b))
    return np.array(
        [[len(a & b) / (len(a) * len(b)) ** 0.5 for b in sets_b] for a in sets_a]
    )


def test_matches_kernel_ridge_regression_when_all_texts_are_landmarks(spark, model):
    texts, labels = zip(*TRAINING)
    targets = np.array(
        [[label == lang for lang in SYLLABLES] for label in labels], float
    )
    dual_coefs = np.linalg.solve(
        kernel(texts, texts) + 0.01 * np.eye(len(texts)), targets
    )
    mixed = [
        f"{generate_text(Random(n), n, 'aa')} {generate_text(Random(n), 9 - n, 'bb')}"
        for n in range(10)
    ]
    raw_scores = (kernel(mixed, texts) @ dual_coefs).clip(0)

    predictions = identify_languages(spark, model, mixed)
    assert [row.lang for row in predictions] == [
        list(SYLLABLES)[i] for i in raw_scores.argmax(axis=1)
    ]
    assert [row.score for row in predictions] == pytest.approx(
        raw_scores.max(1) / raw_scores.sum(1), abs=1e-3
    )


def test_fits_with_few_landmarks_and_small_sample(spark):
    rows = [(doc_id, *row) for doc_id, row in enumerate(TRAINING * 4)]
    small_model = language.fit_languages(documents(spark, rows), 20, n_landmarks=9)
    texts = [generate_text(Random(5), 12, lang) for lang in SYLLABLES]
    assert [row.lang for row in identify_languages(spark, small_model, texts)] == list(
        SYLLABLES
    )
    assert len(small_model.grams) <= 9 * max(
        len(spectrum(text)) for text, _ in TRAINING
    )


def test_long_landmarks_keep_all_ngrams(spark):
    rng = Random(7)
    alphabets = {"x": "abcdefghijklmnop ", "y": "ijklmnopqrstuvwx "}
    labels = [*alphabets] * 3
    texts = ["".join(rng.choices(alphabets[lang], k=6000)) for lang in labels]
    assert min(len(spectrum(text)) for text in texts) > 8000
    model = language.fit_languages(documents(spark, zip(range(6), texts, labels)))

    dual_coefs = np.linalg.solve(
        kernel(texts, texts) + 0.01 * np.eye(6), np.eye(2)[[0, 1] * 3]
    )
    mixed = [texts[0][:offset] + texts[1][offset:] for offset in (1000, 2500, 5000)]
    raw_scores = (kernel(mixed, texts) @ dual_coefs).clip(0)
    scores = [row.score for row in identify_languages(spark, model, mixed)]
    assert scores == pytest.approx(raw_scores.max(1) / raw_scores.sum(1), abs=1e-3)


def test_supports_hundreds_of_languages(spark):
    scripts = {
        f"l{i}": [chr(0x4E00 + 5 * i + offset) for offset in range(5)]
        for i in range(300)
    }
    texts = ["".join(Random(8).choices(chars, k=60)) for chars in scripts.values()]
    model = language.fit_languages(documents(spark, zip(range(300), texts, scripts)))
    assert [
        row.lang for row in identify_languages(spark, model, [t[::-1] for t in texts])
    ] == [*scripts]


def test_ties_resolve_to_first_language(spark, model):
    tied_model = language.LanguageModel(
        ("a", "b"), model.grams, model.weights[:, [0, 0]]
    )
    assert identify_languages(spark, tied_model, [TRAINING[0][0]]) == [("a", 0.5)]


def test_long_text_is_not_truncated(spark, model):
    (prediction,) = identify_languages(
        spark, model, ["ka " + "0 " * 500_000 + generate_text(Random(6), 30, "cc")]
    )
    assert prediction.lang == "cc"


def test_texts_without_letters_are_undetermined_and_rejected(spark, model):
    predictions = identify_languages(spark, model, EDGE_CASE_TEXTS)
    assert [i for i, row in enumerate(predictions) if tuple(row) == ("und", 0)] == [
        0,
        1,
        2,
        4,
    ]
    assert all(0 <= row.score <= 1 for row in predictions)

    docs = with_conflicting_columns(
        documents(spark, [(1, "kako"), (1, "kako"), (2, "12"), (None, None)])
    )
    assert_rows(
        language.keep_identified(docs, model),
        get_sorted_rows(docs.filter("doc_id = 1")),
    )


def test_unknown_script_is_rejected(spark, model):
    words = (
        "".join(Random(seed).choices("αβγδεζηθικλμνξοπρστυφχψω", k=6))
        for seed in range(60)
    )
    assert language.keep_identified(
        documents(spark, [(1, " ".join(words))]), model
    ).isEmpty()


def test_handles_empty_training_set(spark):
    docs = documents(spark, [(1, "text"), (2, "")])
    model = language.fit_languages(docs)
    assert identify_languages(spark, model, ["text"]) == [("und", 0)]
    assert language.keep_identified(docs, model).count() == 1
    assert language.fit_languages(docs.limit(0)).languages == ()


def test_held_out_accuracy(spark, sample_folder):
    labels_df = spark.read.parquet(f"{sample_folder}/documents.parquet").select(
        "doc_id", "lang"
    )
    eval_df = (
        language_predictions(spark, sample_folder)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    assert eval_df.selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.98
