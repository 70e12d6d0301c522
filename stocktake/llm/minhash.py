"""Task-local MinHash LSH banding and exact Jaccard similarity for sets of word n-grams."""

from dataclasses import dataclass
from math import ceil, log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stocktake.llm.batches import (
    factorize_rows,
    flatten_words,
    make_list_array,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    mix_bits,
    sorted_distinct,
    hash_strings,
    make_struct_array,
)

_MATRIX_CELLS = 2**22


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    # Trim first: after trailing whitespace, Arrow decodes past the text and may fail to split.
    trimmed = pc.utf8_trim_whitespace(pc.utf8_lower(texts))
    return flatten_words(pc.utf8_split_whitespace(trimmed))


def _build_ngrams(
    words: np.ndarray, lengths: np.ndarray, n: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return all n-grams as n columns, and the n-gram count per text. Short texts are zero-padded."""
    padded_lengths = np.maximum(lengths, n)
    offsets = lengths_to_offsets(padded_lengths)
    padded = np.zeros(offsets[-1], words.dtype)
    padded[concat_ranges(offsets[:-1], lengths)] = words
    counts = padded_lengths - (n - 1)
    ngram_starts = concat_ranges(offsets[:-1], counts)
    return [padded[ngram_starts + i] for i in range(n)], counts


@dataclass(frozen=True)
class Banding:
    """LSH banding of `bands` times `rows` MinHash values. Texts matching in any band are compared."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> "Banding":
        """Choose the banding with the most rows that reaches `recall`, to minimize false positives."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError("The threshold must be in (0, 1] and the recall in (0, 1)")
        for rows in range(max_hashes, 0, -1):
            if cls(max_hashes // rows, rows).recall(threshold) >= recall:
                miss_prob = 1 - threshold**rows
                return cls(ceil(log(1 - recall, miss_prob)) if miss_prob else 1, rows)
        raise ValueError(f"{max_hashes} hashes cannot reach a recall of {recall}")

    def recall(self, similarity: float) -> float:
        """Return the probability that two texts of this similarity match in at least one band."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def sketch(self, texts: pa.Array, n: int) -> pa.Array:
        """Return each text's n-gram count as `size` and its band hashes as `buckets`."""
        words, lengths = _words(texts)
        columns, counts = _build_ngrams(hash_strings(words), lengths, n)
        hashes = columns[0]
        for column in columns[1:]:
            hashes = mix_bits(hashes) + column
        hashes, offsets = (mix_bits(hashes) >> 32).astype(
            np.uint32
        ), lengths_to_offsets(counts)[:-1]

        # Multiplying by an odd number permutes the 32-bit hashes.
        factors = (
            mix_bits(np.arange(1, self.bands * self.rows + 1)).astype(np.uint32) | 1
        )
        signatures = np.array(
            [np.minimum.reduceat(hashes * factor, offsets) for factor in factors]
        )
        buckets = mix_bits(np.arange(self.bands))[:, None]
        for row in signatures.reshape(self.rows, self.bands, -1):
            buckets = mix_bits(buckets + row)
        band_counts = np.full(len(texts), self.bands)
        return make_struct_array(
            size=counts,
            buckets=make_list_array(buckets.T.ravel().view(np.int64), band_counts),
        )


def compute_jaccard_similarities(
    texts: pa.Array, left: slice, right: slice, n: int
) -> np.ndarray:
    """Compute exact pairwise n-gram Jaccard similarities between `texts[left]` and `texts[right]`.

    N-grams are dictionary-encoded, not hashed. Intersection sizes are a product of incidence
    matrices, which only need columns for n-grams found on both sides and in at least two texts.
    """
    words, lengths = _words(texts)
    columns, counts = _build_ngrams(
        words.dictionary_encode().indices.to_numpy() + 1, lengths, n
    )
    pair_keys = sorted_distinct(
        factorize_rows(columns)[1] * len(texts) + get_parent_indices(counts)
    )
    ngram_ids, text_ids = np.divmod(pair_keys, len(texts))
    set_sizes = np.bincount(text_ids)

    is_shared = np.bincount(ngram_ids) > 1
    for side in (left, right):
        is_shared &= (
            np.bincount(ngram_ids, (side.start <= text_ids) & (text_ids < side.stop))
            > 0
        )
    text_ids = text_ids[is_shared[ngram_ids]]
    column_ids = (np.cumsum(is_shared) - 1)[ngram_ids[is_shared[ngram_ids]]]

    intersections = np.zeros((left.stop - left.start, right.stop - right.start))
    n_columns = int(is_shared.sum())
    chunk_size = ceil(_MATRIX_CELLS / len(texts))
    for start in range(0, n_columns, chunk_size):
        chunk = slice(*np.searchsorted(column_ids, [start, start + chunk_size]))
        incidence = np.zeros(
            (len(texts), min(chunk_size, n_columns - start)), np.float32
        )
        incidence[text_ids[chunk], column_ids[chunk] - start] = 1
        intersections += incidence[left] @ incidence[right].T
    return intersections / (set_sizes[left, None] + set_sizes[right] - intersections)
