"""Sentence-level toxicity scoring, trained on document labels by multiple-instance learning.

A sentence is toxic with probability sigmoid(bias + the weights of its words and of their character
n-grams). Sentences are pooled by noisy-or: a document is toxic if any of its sentences is. Fitting
this to document labels assigns weight to the sentences that explain them, so the model can locate
toxic sentences without sentence-level labels.

Weights are sparse and non-negative, so benign words cannot offset toxic ones. The bias-only
probability is a leak term that absorbs unexplained labels. It is excluded from scores so that length
alone does not make a document toxic. Null texts and texts without words score 0. Long texts are not
truncated, tied sentences are all reported, and empty input returns no rows.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktake.llm.batches import (
    make_list_array,
    flatten_lowercase_chars,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    mark_run_starts,
    iter_slices,
    sorted_distinct,
    make_span_hasher,
    make_struct_array,
    make_text_udf,
)
from stocktake.llm.frames import materialize_compacted

THRESHOLD = 0.3

# Hyperparameter grid for `tune_toxicity`.
PENALTIES = (1.0, 0.3, 0.1)
MIN_LIFTS = (6.0, 3.0, 1.5)

_GRAM_SIZES = (4, 5, 6, 7)
_INITIAL_BIAS = -7.0
_MIN_BIAS = -14.0
_MOMENTUM = 0.9
_SLICE_BYTES = 2**17


@dataclass(frozen=True)
class _Sentences:
    """Sentences of a batch of texts, as two sparse matrices: sentence x word and word x feature."""

    n_texts: int
    n_words: int
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    sentence_words: tuple[np.ndarray, np.ndarray]
    word_features: tuple[np.ndarray, np.ndarray]

    def restricted(self, vocab: pd.Index) -> "_Sentences":
        """Map feature hashes to their indices in `vocab`, dropping out-of-vocabulary features."""
        word, hashes = self.word_features
        feature = vocab.get_indexer(hashes)
        word = word[feature >= 0]
        feature = feature[feature >= 0]
        has_features = (
            np.bincount(word, minlength=self.n_words)[self.sentence_words[1]] > 0
        )
        sentence_words = tuple(column[has_features] for column in self.sentence_words)
        return replace(
            self, sentence_words=sentence_words, word_features=(word, feature)
        )

    def logits(self, weights: np.ndarray, bias: float) -> np.ndarray:
        word, feature = self.word_features
        word_weights = np.bincount(word, weights[feature], self.n_words)
        sentence, word = self.sentence_words
        return bias + np.bincount(sentence, word_weights[word], len(self.text))

    def noisy_or(self, probabilities: np.ndarray) -> np.ndarray:
        """Return each text's probability of containing at least one toxic sentence."""
        log_clean_probs = np.log1p(-probabilities.clip(max=1 - 1e-16))
        return 1 - np.exp(np.bincount(self.text, log_clean_probs, self.n_texts))

    def feature_sums(self, per_sentence: np.ndarray, n_features: int) -> np.ndarray:
        """Sum per-sentence values by feature (the transpose of the linear map in `logits`)."""
        sentence, word = self.sentence_words
        per_word = np.bincount(word, per_sentence[sentence], self.n_words)
        word, feature = self.word_features
        return np.bincount(feature, per_word[word], n_features)


def _split_sentences(texts: pa.Array) -> _Sentences:
    """Tokenize and featurize texts. Sentences end at a line break, or at .!? before whitespace."""
    characters, lengths = flatten_lowercase_chars(texts, "\n")
    codes = characters.view(np.uint32)
    in_word = np.strings.isalnum(characters)
    starts, ends = (np.flatnonzero(np.diff(in_word)) + 1).reshape(-1, 2).T

    gaps = np.flatnonzero(~in_word[:-1])
    is_stop = np.isin(codes[gaps], [*map(ord, ".!?")]) & np.strings.isspace(
        characters[gaps + 1]
    )
    stops = gaps[is_stop | np.isin(codes[gaps], [*map(ord, "\n\r。！？")])]
    is_sentence_start = mark_run_starts(np.searchsorted(stops, starts))
    text_offsets = lengths_to_offsets(lengths) + 1
    text_indices = np.searchsorted(text_offsets, starts[is_sentence_start], "right") - 1

    # Include the separator on either side of a word so that its n-grams encode word boundaries.
    hash_spans = make_span_hasher(codes * in_word)
    word_ids, word_hashes = pd.factorize(hash_spans(starts - 1, ends + 1))
    representatives = np.empty(len(word_hashes), np.int64)
    representatives[word_ids] = np.arange(len(word_ids))
    words = [np.arange(len(representatives))]
    features = [word_hashes]
    for size in _GRAM_SIZES:
        counts = (ends - starts)[representatives] + 3 - size
        counts[counts < 2] = 0
        gram_starts = concat_ranges(starts[representatives] - 1, counts)
        words.append(get_parent_indices(counts))
        features.append(hash_spans(gram_starts, gram_starts + size))

    pairs = sorted_distinct((np.cumsum(is_sentence_start) - 1) << 32 | word_ids)
    return _Sentences(
        n_texts=len(texts),
        n_words=len(representatives),
        text=text_indices,
        start=starts[is_sentence_start] - text_offsets[text_indices],
        end=ends[np.roll(is_sentence_start, -1)] - text_offsets[text_indices],
        sentence_words=(pairs >> 32, pairs & 0xFFFFFFFF),
        word_features=(np.concatenate(words), np.concatenate(features)),
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-logits))


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse sentence classifier: feature hashes, their non-zero weights, and a bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def sentence_scores(self, texts: pa.Array) -> tuple[_Sentences, np.ndarray]:
        """Split texts into sentences and return them with their toxicity scores."""
        sentences = _split_sentences(texts).restricted(pd.Index(self.features))
        leak = _sigmoid(self.bias)
        return sentences, (
            _sigmoid(sentences.logits(self.weights, self.bias)) - leak
        ).clip(0) / (1 - leak)

    def assess(self, text: Column | str, threshold: float = THRESHOLD) -> Column:
        """Return a struct column with the text's `score` and its flagged `sentences`.

        A sentence is flagged if its score reaches the threshold, or if the text's score does and no
        sentence scores higher. [`start`, `end`) spans its words, as zero-based code point offsets.
        """

        def score_batch(texts: pa.Array) -> pa.Array:
            sentences, probs = self.sentence_scores(texts)
            scores = sentences.noisy_or(probs)
            max_probs = np.zeros(len(texts))
            np.maximum.at(max_probs, sentences.text, probs)
            cutoffs = np.where(
                scores >= threshold, np.minimum(max_probs, threshold), np.inf
            )
            flagged = probs >= cutoffs[sentences.text]
            spans = make_struct_array(
                start=sentences.start, end=sentences.end, score=probs
            ).filter(flagged)
            counts = np.bincount(sentences.text[flagged], minlength=len(texts))
            return make_struct_array(
                score=scores, sentences=make_list_array(spans, counts)
            )

        schema = "score double, sentences array<struct<start: long, end: long, score: double>>"
        return make_text_udf(score_batch, schema, _SLICE_BYTES)(text)


def _sample_by_label(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_chars: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the texts, labels and sample weights of a hash-based stratified sample.

    Both limits apply per label, and texts are never truncated. The weights restore the class
    distribution from before sampling.
    """
    doc_labels = (
        labels.groupBy("doc_id")
        .agg((F.max("toxic").cast("int") > 0).alias("toxic"))
        .dropna()
    )
    sizes = docs.select("doc_id", F.length("text").alias("chars"))
    sizes = sizes.where(F.col("chars").between(1, max_chars))
    labelled = materialize_compacted(sizes.join(doc_labels, "doc_id"), "labelled")
    totals = dict(labelled.groupBy("toxic").count().collect())
    strata = []
    for toxic in (False, True):
        ordered = labelled.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"))
        candidates = ordered.limit(max_rows).toArrow()
        strata.append(
            candidates.filter(np.cumsum(candidates["chars"].to_numpy()) <= max_chars)
        )
    selected = docs.sparkSession.createDataFrame(pa.concat_tables(strata))
    sample = (
        docs.select("doc_id", "text")
        .dropna()
        .join(F.broadcast(selected.distinct()), "doc_id")
    )
    deduplicated = sample.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))
    rows = deduplicated.toArrow().sort_by("doc_id")
    toxic = rows["toxic"].to_numpy().astype(bool)
    weights = {
        label: totals.get(label, 1) / max((toxic == label).sum(), 1) for label in (0, 1)
    }
    return (
        rows["text"].combine_chunks(),
        toxic,
        np.where(toxic, 1.0, weights[0] / weights[1]),
    )


def _split_in_slices(texts: pa.Array) -> Iterator[tuple[slice, _Sentences]]:
    return (
        (chunk, _split_sentences(texts[chunk]))
        for chunk in iter_slices(texts, _SLICE_BYTES)
    )


def _select_features(texts: pa.Array, toxic: np.ndarray, min_lift: float) -> pd.Index:
    """Select features that recur in toxic texts with a lift over clean texts above `min_lift`."""
    counts, n_toxic, n_clean = [], 1, 1
    for _, sentences in _split_in_slices(texts.filter(toxic)):
        word, hashes = sentences.word_features
        word_freq = np.bincount(
            sentences.sentence_words[1], minlength=sentences.n_words
        )
        counts.append(
            pd.Series(word_freq[word], dtype=np.int32).groupby(hashes, sort=False).sum()
        )
        if len(counts) == 8:
            counts = [pd.concat(counts).groupby(level=0, sort=False).sum()]
        n_toxic += len(sentences.text)
    toxic_freq = (
        pd.concat(counts).groupby(level=0, sort=False).sum().loc[lambda freq: freq > 1]
    )
    clean_freq = np.zeros(len(toxic_freq))
    for _, sentences in _split_in_slices(texts.filter(~toxic)):
        ones = np.ones(len(sentences.text))
        clean_freq += sentences.restricted(toxic_freq.index).feature_sums(
            ones, len(clean_freq)
        )
        n_clean += len(ones)
    return toxic_freq.index[toxic_freq / n_toxic > min_lift * clean_freq / n_clean]


def _train(
    texts: pa.Array,
    toxic: np.ndarray,
    sample_weights: np.ndarray,
    steps: int,
    penalty: float,
    min_lift: float,
) -> ToxicityModel:
    """Minimise the noisy-or log loss plus an L1 penalty by projected gradient descent with momentum.

    All weights share one step size, so features that explain many toxic texts gain weight faster
    than those that appear in a few by chance.
    """
    if toxic.all() or not toxic.any():
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), _MIN_BIAS)
    vocab = _select_features(texts, toxic, min_lift)
    batches = [
        (chunk, sentences.restricted(vocab))
        for chunk, sentences in _split_in_slices(texts)
    ]
    # The parameter vector holds the feature weights, followed by the bias.
    params, min_params = (
        np.append(np.zeros(len(vocab)), bias) for bias in (_INITIAL_BIAS, _MIN_BIAS)
    )
    velocity, grad_scale = np.zeros(len(params)), 1e-9
    for _ in range(steps):
        gradient = np.append(np.full(len(vocab), penalty), 0.0)
        for chunk, sentences in batches:
            probs = _sigmoid(sentences.logits(params[:-1], params[-1]))
            text_grad = sample_weights[chunk] * (
                1 - toxic[chunk] / sentences.noisy_or(probs).clip(1e-12)
            )
            logit_grad = text_grad[sentences.text] * probs
            gradient[:-1] += sentences.feature_sums(logit_grad, len(vocab))
            gradient[-1] += logit_grad.sum()
        velocity = _MOMENTUM * velocity + gradient
        grad_scale = np.hypot(grad_scale, np.abs(gradient).max())
        params = np.maximum(params - velocity / grad_scale, min_params)
    nonzero = np.flatnonzero(params[:-1])
    return ToxicityModel(vocab.to_numpy()[nonzero], params[nonzero], float(params[-1]))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows_per_label: int = 5_000,
    max_chars_per_label: int = 4_000_000,
    steps: int = 150,
    penalty: float = 0.1,
    min_lift: float = 6.0,
) -> ToxicityModel:
    """Fit a toxicity model to `docs` (`doc_id`, `text`) and 0/1 `labels` (`doc_id`, `toxic`).

    Training uses a sample of whole texts, reweighted to the true class distribution. The two
    per-label limits bound the sample size and hence the model size. Null labels and empty texts are
    ignored, rows are deduplicated, and conflicting labels resolve to 1. If either class is missing,
    every text scores 0. Use `tune_toxicity` to choose `penalty` and `min_lift` for a corpus.
    """
    sample = _sample_by_label(docs, labels, max_rows_per_label, max_chars_per_label)
    return _train(*sample, steps, penalty, min_lift)


def tune_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows_per_label: int = 5_000,
    max_chars_per_label: int = 4_000_000,
    steps: int = 150,
    penalties: Sequence[float] = PENALTIES,
    min_lifts: Sequence[float] = MIN_LIFTS,
    folds: int = 4,
) -> DataFrame:
    """Grid search `penalty` and `min_lift` by cross-validated Brier score (`loss`), best first.

    Folds come from the sample that `fit_toxicity` would train on, so held-out test labels do not
    leak into model selection. Each combination of hyperparameters and fold runs in its own task.
    """
    spark = docs.sparkSession
    trials = list(product(penalties, min_lifts, range(folds)))
    sample = _sample_by_label(docs, labels, max_rows_per_label, max_chars_per_label)
    broadcast_sample = spark.sparkContext.broadcast(sample)

    def run_trials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts, toxic, sample_weights = broadcast_sample.value
        for trial_id in (
            trial_id for batch in batches for trial_id in batch["id"].to_pylist()
        ):
            penalty, min_lift, fold = trials[trial_id]
            is_train = np.arange(len(toxic)) % folds != fold
            train_data = (
                texts.filter(is_train),
                toxic[is_train],
                sample_weights[is_train],
            )
            model = _train(*train_data, steps, penalty, min_lift)
            scores = np.zeros(len(toxic))
            for chunk in iter_slices(texts, _SLICE_BYTES):
                sentences, probs = model.sentence_scores(texts[chunk])
                scores[chunk] = sentences.noisy_or(probs)
            loss = (sample_weights / sample_weights.sum() * (scores - toxic) ** 2)[
                ~is_train
            ].sum()
            row = {"penalty": penalty, "min_lift": min_lift, "loss": loss}
            yield pa.record_batch({name: [float(value)] for name, value in row.items()})

    return (
        spark.range(len(trials), numPartitions=len(trials))
        .mapInArrow(run_trials, "penalty double, min_lift double, loss double")
        .groupBy("penalty", "min_lift")
        .agg(F.sum("loss").alias("loss"))
        .orderBy("loss", F.desc("penalty"), F.desc("min_lift"))
    )


def with_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add or replace the `toxicity` column with the result of `ToxicityModel.assess`."""
    return docs.withColumn("toxicity", model.assess("text", threshold))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to the rows whose text scores below the threshold, leaving them unchanged."""
    return docs.where(model.assess("text", threshold)["score"] < threshold)
