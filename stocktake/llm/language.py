"""Language identification with a string kernel and kernel ridge regression.

The kernel is a blended spectrum kernel: the number of distinct character n-grams (n = 1 to 4) that
two texts share, divided by the geometric mean of their own n-gram counts. Case is ignored, and
non-letters are treated as spaces. The Nystrom method approximates the kernel matrix using a few
hundred landmarks, and a one-vs-rest ridge regression is fitted for each language. A batch of texts
is scored with one matrix product.

Texts that are null or have no letters are labeled `und` with score 0, as are all texts if there was
no training data. Ties between languages are broken by code point order.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, prod

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktake.llm.batches import (
    GOLDEN_RATIO_64,
    make_list_array,
    flatten_lowercase_chars,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    iter_slices,
    sorted_distinct,
    make_struct_array,
    make_text_udf,
)
from stocktake.llm.frames import materialize_compacted, uniform

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4

_KNOWN_NGRAM_THRESHOLD = 0.25
_HASH_BITS = 44
_SLICE_BYTES = 2**17
_MATRIX_CELLS = 2**22
_FITTING_TASKS = 8
_LETTER_PATTERN = r"\p{L}"


def _compute_ngram_spectra(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct n-gram hashes, concatenated, and the count per text."""
    characters, lengths = flatten_lowercase_chars(texts, " " * (MAX_NGRAM_LENGTH - 1))
    code_points = np.where(
        np.strings.isalpha(characters), characters.view(np.uint32), ord(" ")
    )
    text_bits = get_parent_indices(lengths).astype(np.uint64) << _HASH_BITS
    rolling_hash = np.zeros(len(text_bits), np.uint64)
    keys = []
    for offset in range(MAX_NGRAM_LENGTH):
        rolling_hash += code_points[offset : offset + len(rolling_hash)]
        rolling_hash *= GOLDEN_RATIO_64
        keys.append(sorted_distinct(text_bits | rolling_hash >> (64 - _HASH_BITS)))
    keys = np.sort(np.concatenate(keys)).view(np.int64)
    return keys & (2**_HASH_BITS - 1), np.bincount(
        keys >> _HASH_BITS, minlength=len(texts)
    )


class _Landmarks:
    """The full landmark spectra as a sparse matrix, with n-grams as rows and landmarks as columns."""

    def __init__(self, spectra: pa.ChunkedArray):
        sizes = pc.list_value_length(spectra).to_numpy()
        ngram_idx, ngrams = pd.factorize(pc.list_flatten(spectra).to_numpy())
        self.grams = pd.Index(ngrams)
        self.norms = np.sqrt(sizes)
        self.shape = len(ngrams), len(sizes)
        self._holders = get_parent_indices(sizes)[np.argsort(ngram_idx)].astype(
            np.int32
        )
        self._offsets = lengths_to_offsets(np.bincount(ngram_idx))

    def __getitem__(self, rows: np.ndarray) -> np.ndarray:
        counts = self._offsets[rows + 1] - self._offsets[rows]
        dense = np.zeros((len(rows), self.shape[1]), np.float32)
        dense[
            get_parent_indices(counts),
            self._holders[concat_ranges(self._offsets[rows], counts)],
        ] = 1
        return dense

    def unit_strips(self) -> Iterator[np.ndarray]:
        """Iterate over the rows in dense chunks, with each landmark column L2-normalized."""
        row_chunks = np.array_split(
            np.arange(self.shape[0]), ceil(prod(self.shape) / _MATRIX_CELLS)
        )
        return (self[rows] / self.norms for rows in row_chunks)


def _project_presence_vectors(
    texts: pa.Array, ngrams: pd.Index, matrix: np.ndarray | _Landmarks
) -> np.ndarray:
    """Multiply the texts' L2-normalized presence vectors by a matrix with one row per n-gram.

    Only the rows for n-grams present in these texts are read, regardless of the matrix size.
    """
    hashes, sizes = _compute_ngram_spectra(texts)
    ngram_idx = ngrams.get_indexer(hashes)
    is_present = np.zeros(len(ngrams) + 1, bool)
    is_present[ngram_idx] = True
    rows = np.flatnonzero(is_present[:-1])
    column_by_ngram = np.full(len(is_present), -1)
    column_by_ngram[rows] = np.arange(len(rows))
    text_idx = get_parent_indices(sizes)
    column_idx = column_by_ngram[ngram_idx]

    product = np.zeros((len(texts), matrix.shape[1]))
    chunk_size = _MATRIX_CELLS // max(product.shape)
    for start in range(0, len(rows), chunk_size):
        matrix_chunk = matrix[rows[start : start + chunk_size]]
        in_chunk = np.flatnonzero(
            (column_idx >= start) & (column_idx < start + chunk_size)
        )
        presence = np.zeros((len(texts), len(matrix_chunk)), np.float32)
        presence[text_idx[in_chunk], column_idx[in_chunk] - start] = 1
        product += presence @ matrix_chunk
    return product / np.sqrt(sizes)[:, None]


@dataclass(frozen=True)
class LanguageModel:
    """The fitted regressions in primal form: one weight per landmark n-gram and language."""

    languages: tuple[str, ...]
    grams: np.ndarray
    weights: np.ndarray

    def identify(self, text: Column | str) -> Column:
        """Return a struct of the predicted `lang` and `score`, its share of the positive responses.

        For in-distribution text these sum to about 1. If the sum is below `_KNOWN_NGRAM_THRESHOLD`,
        as for an unseen script, the threshold is the denominator instead, keeping the score low.
        """
        if not self.languages:
            return F.struct(
                F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score")
            )
        ngrams = pd.Index(self.grams)

        def predict_batch(texts: pa.Array) -> pa.Array:
            responses = _project_presence_vectors(texts, ngrams, self.weights)
            positive_responses = responses.clip(min=0)
            scores = positive_responses.max(axis=1) / positive_responses.sum(
                axis=1
            ).clip(min=_KNOWN_NGRAM_THRESHOLD)
            has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN)
            predictions = pa.array(self.languages).take(responses.argmax(axis=1))
            return make_struct_array(
                lang=pc.if_else(has_letter, predictions, UNDETERMINED),
                score=pc.if_else(has_letter, scores, 0.0),
            )

        return make_text_udf(predict_batch, "lang string, score double", _SLICE_BYTES)(
            text
        )


def _sample_by_language(
    docs: DataFrame, rows_per_language: int
) -> tuple[list[str], DataFrame]:
    """Return the languages and a stratified sample of about `rows_per_language` texts each.

    `label` is the language index, and `draw` is the pseudorandom value used for sampling.
    """
    labeled_docs = docs.select("doc_id", "text", "lang").where(
        F.col("lang").isNotNull()
    )
    counts = sorted(labeled_docs.groupBy("lang").count().collect())
    languages = [lang for lang, _ in counts]
    label = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")).cast(
            "int"
        )
        - 1
    )
    sampling_rates = F.lit([rows_per_language / count for _, count in counts]).cast(
        "array<double>"
    )
    candidates = labeled_docs.select(
        "text", label.alias("label"), uniform(9, "doc_id").alias("draw")
    )
    is_sampled = F.col("draw") < F.get(sampling_rates, F.col("label"))
    sample = candidates.where(is_sampled & F.col("text").rlike(_LETTER_PATTERN))
    dedup_groups = sample.repartition(_FITTING_TASKS, "draw").groupBy("draw", "label")
    return languages, materialize_compacted(
        dedup_groups.agg(F.min("text").alias("text")), "language-sample"
    )


def _select_landmarks(sample: DataFrame, per_language: int) -> _Landmarks:
    """Select the `per_language` texts with the lowest `draw` in each language as landmarks."""
    cutoff = F.array_max(F.slice(F.sort_array(F.collect_list("draw")), 1, per_language))
    labels, cutoffs = map(list, zip(*sample.groupBy("label").agg(cutoff).collect()))
    label_cutoff = F.map_from_arrays(F.lit(labels), F.lit(cutoffs))[F.col("label")]
    spectrum_udf = make_text_udf(
        lambda texts: make_list_array(*_compute_ngram_spectra(texts)),
        "array<long>",
        _SLICE_BYTES,
    )
    landmark_docs = sample.where(F.col("draw") <= label_cutoff).withColumn(
        "grams", spectrum_udf("text")
    )
    return _Landmarks(
        landmark_docs.select("draw", "grams").toArrow().sort_by("draw")["grams"]
    )


def _accumulate_normal_equations(
    landmarks: _Landmarks, n_languages: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one partition's partial sum of K'[K Y], for landmark kernels K and one-hot labels Y."""
    ngrams, norms = landmarks.grams, landmarks.norms
    sums = np.zeros((len(norms), len(norms) + n_languages))
    for batch in batches:
        for row_slice in iter_slices(batch["text"], 8 * _SLICE_BYTES):
            kernels = (
                _project_presence_vectors(batch["text"][row_slice], ngrams, landmarks)
                / norms
            )
            targets = np.eye(n_languages)[batch["label"][row_slice].to_numpy()]
            sums += kernels.T @ np.hstack([kernels, targets])
    yield pa.record_batch({"sums": [sums.tobytes()]})


def _solve_ridge_weights(
    landmarks: _Landmarks, sums: np.ndarray, ridge: float
) -> np.ndarray:
    """Solve the ridge regressions in the Nystrom basis and convert the result to n-gram weights."""
    n_landmarks = landmarks.shape[1]
    eigenvalues, eigenvectors = np.linalg.eigh(
        sum(chunk.T @ chunk for chunk in landmarks.unit_strips())
    )
    is_nonzero = eigenvalues > 1e-8
    basis = eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
    normal_matrix = basis.T @ sums[:, :n_landmarks] @ basis + ridge * np.eye(
        is_nonzero.sum()
    )
    dual_coefs = basis @ np.linalg.solve(normal_matrix, basis.T @ sums[:, n_landmarks:])
    weights = np.concatenate([chunk @ dual_coefs for chunk in landmarks.unit_strips()])
    # Quantize the weights so that float32 sums are exact and scores do not depend on batching.
    step_size = 2.0 ** (np.ceil(np.log2(np.abs(weights).sum(axis=0).max())) - 23)
    return (np.round(weights / step_size) * step_size).astype(np.float32)


def fit_languages(
    docs: DataFrame,
    rows_per_language: int = 2_000,
    n_landmarks: int = 256,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model on `text` and non-null `lang` labels, sampling rows by a hash of `doc_id`.

    The sample has about `rows_per_language` full texts per language. Landmarks are drawn from it
    evenly, at least one per language, and the model has a weight for each of their n-grams.
    Texts without letters are ignored, and duplicate rows count once.
    """
    languages, sample = _sample_by_language(docs, rows_per_language)
    if sample.isEmpty():
        return LanguageModel((), np.empty(0, np.int64), np.empty((0, 0), np.float32))
    landmarks = _select_landmarks(sample, ceil(n_landmarks / len(languages)))
    partial_sums = sample.coalesce(_FITTING_TASKS).mapInArrow(
        partial(_accumulate_normal_equations, landmarks, len(languages)), "sums binary"
    )
    sums = sum(np.frombuffer(row.sums) for row in partial_sums.collect())
    weights = _solve_ridge_weights(
        landmarks, sums.reshape(landmarks.shape[1], -1), ridge
    )
    return LanguageModel(tuple(languages), landmarks.grams.to_numpy(), weights)


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the `language` column with the result of `LanguageModel.identify`."""
    return docs.withColumn("language", model.identify("text"))


def keep_identified(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep rows whose predicted language scores above `min_score`, leaving them unchanged.

    An empty model cannot score texts, so it only filters out those without letters.
    """
    if not model.languages:
        return docs.where(F.col("text").rlike(_LETTER_PATTERN))
    return docs.where(model.identify("text")["score"] > min_score)
