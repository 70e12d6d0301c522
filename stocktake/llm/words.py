"""Encode a batch of texts as a single array of word IDs."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stocktake.llm.batches import (
    make_binary_array,
    lengths_to_offsets,
    get_string_buffers,
)

# Sentinel word ID that marks a boundary. As an index, it selects the last entry of a lookup table.
STOP = -1

_LOWER_CASE = bytes(range(256)).lower()


def _byte_mask(text: bytes, characters: bytes) -> np.ndarray:
    return np.frombuffer(
        text.translate(bytes(byte in characters for byte in range(256))), bool
    )


def encode_words(
    texts: pa.Array, delimiters: bytes, stop_chars: bytes = b""
) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode words, lowercasing A to Z, and return the vocabulary and the word IDs.

    Texts are split on `delimiters` and `stop_chars`, which must be ASCII. A `STOP` is inserted at
    each stop character and at the end of each text. Null texts are treated as empty.
    """
    filled = texts.fill_null("").cast(pa.binary())
    data, offsets = get_string_buffers(
        pc.binary_join_element_wise(filled, b"", delimiters[:1])
    )
    joined = data.tobytes()
    boundaries = np.flatnonzero(
        np.diff(_byte_mask(joined, delimiters + stop_chars), prepend=True)
    )
    starts = boundaries[::2].copy()
    ends = boundaries[1::2]
    word_bytes = np.frombuffer(
        joined.translate(_LOWER_CASE, delimiters + stop_chars), np.uint8
    )
    words = make_binary_array(
        word_bytes, lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    stop_offsets = offsets[1:] - 1
    if stop_chars:
        stop_offsets = np.concatenate(
            [stop_offsets, np.flatnonzero(_byte_mask(joined, stop_chars))]
        )
    word_ids = np.insert(
        words.indices.to_numpy(), np.searchsorted(starts, stop_offsets), STOP
    )
    return words.dictionary.view(pa.string()), word_ids


def remap_word_ids(
    word_ids: np.ndarray, vocab: pa.Array, target_vocab: pa.Array
) -> np.ndarray:
    """Map word IDs from `vocab` to `target_vocab`; out-of-vocabulary words become `STOP`."""
    return np.append(
        pc.index_in(vocab, target_vocab).fill_null(STOP).to_numpy(), np.int32(STOP)
    )[word_ids]
