"""Encode texts to SentencePiece ids and decode them, with the `tokenizers` library as the backend.

The model file is read once and serialised with the tasks. If no piece spans two words, batches are
split into words and a task encodes or decodes each distinct word only once. The backend processes
a batch in parallel on the task's cores (`spark.task.cpus`), using at least two threads.

Nulls are preserved, and an empty text has no ids. Strings such as `</s>` are treated as plain text.
Decoding skips control ids, null ids and out-of-vocabulary ids. As in SentencePiece itself, a
literal space marker (U+2581) decodes to a space. Duplicate rows are each encoded, and an empty
table returns no rows. Long texts are never truncated and must fit in a task's memory.
"""

import os
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from stocktake.llm.batches import (
    make_binary_array,
    make_list_array,
    lengths_to_offsets,
    get_parent_indices,
    get_string_buffers,
    release_freed_memory,
    reusing_freed_memory,
    iter_slices,
    make_struct_array,
)
from stocktake.llm.piece_model import MARKER, Kind, PieceModel

DEFAULT_MODEL = "piece_bpe_32k.model"

_SLICE_SIZE = 2**22
# The backend uses on the order of a hundred bytes of memory per input byte or id in a call.
_BACKEND_SLICE_SIZE = 2**18
_MAX_CACHE_BYTES = 2**25
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def read_model(path: str | None = None) -> bytes:
    """Read and validate a model file, defaulting to `DEFAULT_MODEL` in `$TOKENIZER_DIR`."""
    serialized = Path(
        path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    ).read_bytes()
    PieceModel.parse(serialized)
    return serialized


def _split_at_boundaries(
    values: np.ndarray, offsets: np.ndarray, is_boundary: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split rows before each boundary; return dictionary-encoded segments and the count per row."""
    boundaries = np.append(is_boundary, True)
    boundaries[offsets] = True
    boundaries = np.flatnonzero(boundaries)
    segments = make_binary_array(values, boundaries * values.itemsize)
    return segments.dictionary_encode(), np.diff(np.searchsorted(boundaries, offsets))


def _to_pylist(values: pa.Array) -> list:
    """Convert to a list much faster than `to_pylist`. Binary values are read as int32 id lists."""
    if values.type != pa.binary():
        return values.to_numpy(zero_copy_only=False).tolist()
    data, offsets = get_string_buffers(values)
    ids = data.view(np.int32).tolist()
    return [ids[start:end] for start, end in pairwise((offsets // 4).tolist())]


class _CachedBackend:
    """Calls a backend only on cache misses. The cache resets once it exceeds `_MAX_CACHE_BYTES`."""

    def __init__(self, backend: Callable[[list], list], result_type: pa.DataType):
        self.backend = backend
        self.nothing = pa.array([], result_type)
        self.seen = self.results = self.nothing

    def __call__(self, values: pa.Array) -> pa.Array:
        if (
            not len(self.seen)
            or self.seen.nbytes + self.results.nbytes > _MAX_CACHE_BYTES
        ):
            self.seen, self.results = values[:0], self.nothing
        indices = pc.index_in(values, self.seen).fill_null(-1).to_numpy().copy()
        misses = values.filter(indices < 0)
        indices[indices < 0] = len(self.seen) + np.arange(len(misses))
        outputs = (
            self.backend(_to_pylist(misses[chunk]))
            for chunk in iter_slices(misses, _BACKEND_SLICE_SIZE)
        )
        outputs = [pa.array(output, self.nothing.type) for output in outputs]
        self.seen = pa.concat_arrays([self.seen, misses])
        self.results = pa.concat_arrays([self.results, *outputs])
        return self.results.take(indices)


def _encode_batch(tokenizer: Tokenizer, texts: list[str]) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    ]


class Codec:
    """Per-task encoder and decoder for Arrow arrays without nulls."""

    def __init__(self, serialized: bytes):
        self.original = SentencePieceProcessor(model_proto=serialized)
        model = PieceModel.parse(serialized)
        self.tokenizer = model.tokenizer()
        self.by_words = model.keeps_words_apart
        self.opens_word = np.array(
            [piece.text.startswith(MARKER) for piece in model.pieces]
        )
        self.is_text = np.array(
            [piece.kind != Kind.CONTROL for piece in model.pieces] + [False]
        )
        self._encode_each = _CachedBackend(
            partial(_encode_batch, self.tokenizer), _TOKEN_IDS_TYPE
        )
        self._decode_each = _CachedBackend(self.tokenizer.decode_batch, pa.string())
        self._verify_each = _CachedBackend(
            partial(self.original.encode, num_threads=1), _TOKEN_IDS_TYPE
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        words, word_indices, counts = self._words(texts)
        return self._joined(self._encode_each(words).take(word_indices), counts)

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy().clip(-1, len(self.opens_word))
        flat_ids = flat_ids.astype(np.int32, copy=False)
        offsets = lengths_to_offsets(pc.list_value_length(ids).to_numpy())
        skipped = np.flatnonzero(~self.is_text[flat_ids])
        flat_ids = np.delete(flat_ids, skipped)
        offsets = offsets - np.searchsorted(skipped, offsets)
        segments, counts = _split_at_boundaries(
            flat_ids, offsets, self.opens_word[flat_ids] & self.by_words
        )
        words = self._decode_each(segments.dictionary).take(segments.indices)
        return pc.binary_join(make_list_array(words, counts), " ")

    def encode_and_verify(self, texts: pa.Array) -> pa.Array:
        """Return each text's `ids` with its SentencePiece `parity` and `round_trip` checks."""
        words, word_indices, counts = self._words(texts)
        word_ids = self._encode_each(words)
        reference_ids = self._verify_each(words)
        parity = np.ones(len(texts), bool)
        if not word_ids.equals(reference_ids):
            is_mismatch = np.array(
                [
                    actual != expected
                    for actual, expected in zip(word_ids, reference_ids)
                ]
            )
            parity[get_parent_indices(counts)[is_mismatch[word_indices]]] = False
        ids = self._joined(word_ids.take(word_indices), counts)
        return make_struct_array(
            ids=ids, parity=parity, round_trip=pc.equal(self.decode(ids), texts)
        )

    def _words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return the distinct segments to encode, their indices in text order, and counts per text.

        Texts are split at the first space of each run. That space is dropped because the model's
        dummy prefix replaces it, except for a text's final space, which stays with the last word.
        """
        if not self.by_words:
            return texts, np.arange(len(texts)), np.ones(len(texts), np.int64)
        prefixed = pc.binary_join_element_wise("", texts.cast(pa.string()), " ")
        data, offsets = get_string_buffers(prefixed)
        is_space = data == ord(" ")
        is_boundary = is_space & ~np.roll(is_space | (data == MARKER.encode()[-1]), 1)
        is_boundary[offsets[1:] - 1] = False
        segments, counts = _split_at_boundaries(data, offsets, is_boundary)
        words = pc.utf8_slice_codeunits(segments.dictionary.view(pa.string()), 1)
        return words, segments.indices.to_numpy(), counts

    @staticmethod
    def _joined(word_ids: pa.ListArray, counts: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(
            word_ids.offsets.take(lengths_to_offsets(counts)), word_ids.values
        )


def _apply_codec(
    method: Callable, model: bytes, return_type: str, column: Column | str
) -> Column:
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ.setdefault(
            "RAYON_NUM_THREADS", str(max(TaskContext.get().cpus(), 2))
        )
        with reusing_freed_memory():
            codec = Codec(model)
            for batch in batches:
                fill_value = pa.scalar(
                    [] if pa.types.is_nested(batch.type) else "", batch.type
                )
                for chunk in iter_slices(batch, _SLICE_SIZE):
                    result = method(codec, batch[chunk].fill_null(fill_value))
                    if batch[chunk].null_count:
                        result = pc.if_else(batch[chunk].is_null(), None, result)
                    yield result
        del codec
        release_freed_memory()

    return F.arrow_udf(process_batches, return_type)(column)


def encode(text: Column | str, model: bytes) -> Column:
    """Encode a text column as arrays of token ids, using a model returned by `read_model`."""
    return _apply_codec(Codec.encode, model, "array<int>", text)


def decode(ids: Column | str, model: bytes) -> Column:
    """Decode a column of token id arrays to text."""
    return _apply_codec(Codec.decode, model, "string", ids)


def encode_verified(docs: DataFrame, model: bytes) -> DataFrame:
    """Encode `text` and return `doc_id`, `ids`, `n_tokens` and two validation flags per row.

    `parity` is true if the SentencePiece library produces the same ids for every word of the text,
    and `round_trip` is true if the ids decode back to the text. Only `doc_id` and `text` are read.
    """
    schema = "ids array<int>, parity boolean, round_trip boolean"
    encoded = _apply_codec(Codec.encode_and_verify, model, schema, "text").alias(
        "encoded"
    )
    return docs.select("doc_id", encoded).select(
        "doc_id", "encoded.*", F.array_size("encoded.ids").alias("n_tokens")
    )


def count_failures(encoded: DataFrame) -> dict[str, int]:
    """Count the rows from `encode_verified` that fail each check. Null texts fail neither."""
    failure_counts = [
        F.count_if(~F.col(check)).alias(check) for check in ("parity", "round_trip")
    ]
    return encoded.agg(*failure_counts).first().asDict()
