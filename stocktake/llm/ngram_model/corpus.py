"""Encode documents as blocks of word ids, using a vocabulary of any size.

Texts are split on ASCII whitespace, with A-Z lowercased, and followed by an end-of-sequence (EOS)
token, represented by the empty string. Each block holds about a million tokens and a local
dictionary, so only its distinct words, never its tokens, are shuffled to the vocabulary partitions.
Words are joined with spaces and integers are packed to avoid per-element overhead in Spark.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from stocktake.llm.batches import (
    flatten_words,
    to_contiguous_array,
    make_list_array,
    lengths_to_offsets,
    reusing_freed_memory,
    iter_slices,
    hash_strings,
)
from stocktake.llm.frames import numbered, stored
from stocktake.llm.ngram_model.packing import pack, unpack

UNKNOWN = 0
BLOCK_BYTES = 2**23

_DOCUMENT_SCHEMA = "doc_ids array<long>, training array<boolean>, lengths array<long>"
_BLOCKS_PER_PARTITION = 4


def _joined(words: pa.Array, lengths: np.ndarray) -> pa.Array:
    return pc.binary_join(make_list_array(words, lengths), " ")


def _split_words(joined: pa.Array | pa.ChunkedArray) -> pa.ListArray:
    return pc.split_pattern(to_contiguous_array(joined), " ")


def _encode_block(batch: pa.RecordBatch) -> pa.RecordBatch:
    doc_ids, texts, training = batch.columns
    words, counts = flatten_words(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    words = words.dictionary_encode()
    tokens = np.insert(words.indices.to_numpy() + 1, np.cumsum(counts), 0)
    dictionary = pa.concat_arrays([pa.array([""]), words.dictionary.cast(pa.string())])
    training_mask = np.repeat(training.to_numpy(zero_copy_only=False), counts + 1)
    doc_columns = {"doc_ids": doc_ids, "training": training, "lengths": counts + 1}
    return pa.record_batch(
        {
            **{
                name: make_list_array(values, [len(texts)])
                for name, values in doc_columns.items()
            },
            "words": _joined(dictionary, [len(dictionary)]),
            "counts": pack(
                [np.bincount(tokens[training_mask], minlength=len(dictionary))]
            ),
            "tokens": pack([tokens]),
        }
    )


def _tokenise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    with reusing_freed_memory():
        for batch in batches:
            for chunk in iter_slices(batch["text"], BLOCK_BYTES):
                yield _encode_block(batch[chunk])


def word_blocks(docs: DataFrame, training: Column) -> DataFrame:
    """Build blocks of `tokens` that index a local `words` dictionary, with its training `counts`.

    Block ids are nondeterministic, so materialize the result before using it.
    """
    normalized = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(training, F.lit(False)).alias("training"),
    )
    schema = f"{_DOCUMENT_SCHEMA}, words string, counts binary, tokens binary"
    return normalized.mapInArrow(_tokenise, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )


def _group_words_by_partition(blocks: DataFrame, n_partitions: int) -> GroupedData:
    """Hash-partition each block's `words`, with their local ids and counts, and group by `part`."""

    def partition_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches):
            words, (counts,) = _split_words(block["words"]).flatten(), unpack(
                block["counts"]
            )
            hashes = np.concatenate(
                [hash_strings(words[chunk]) for chunk in iter_slices(words, 2**20)]
            )
            partition_ids = (hashes % n_partitions).astype(
                np.min_scalar_type(n_partitions)
            )
            local_ids = np.argsort(partition_ids, kind="stable")
            partitions = np.unique_counts(partition_ids)
            yield pa.record_batch(
                {
                    "block": pa.repeat(block["block"][0], len(partitions.values)),
                    "part": partitions.values.astype(np.int32),
                    "words": _joined(words.take(local_ids), partitions.counts),
                    "numbers": pack(
                        [local_ids, counts[local_ids]],
                        lengths_to_offsets(partitions.counts)[:-1],
                    ),
                }
            )

    schema = "block long, part int, words string, numbers binary"
    return (
        blocks.select("block", "words", "counts")
        .mapInArrow(partition_words, schema)
        .groupBy("part")
    )


def _count_partition_words(partition: pa.Table) -> pa.Table:
    words = _split_words(partition["words"]).flatten().dictionary_encode()
    counts = np.bincount(words.indices, unpack(partition["numbers"], 2)[1]).astype(
        np.int64
    )
    partition_ids = pa.repeat(partition["part"][0], len(counts))
    return pa.table(
        {"part": partition_ids, "word": words.dictionary, "count": counts}
    ).filter(counts > 0)


def build_vocabulary(blocks: DataFrame) -> tuple[DataFrame, int]:
    """Return the vocabulary, hash-partitioned by word, and its number of partitions.

    Each training `word` has a `part`, `count` and `id`. Ids start at 1 for the most frequent word.
    """
    n_partitions = ceil(blocks.count() / _BLOCKS_PER_PARTITION) or 1
    grouped = _group_words_by_partition(blocks, n_partitions)
    counts = stored(
        grouped.applyInArrow(
            _count_partition_words, "part int, word string, count long"
        ),
        "counts",
    )
    ranked = numbered(counts, [F.desc("count"), "word"], "id")
    return ranked.withColumn("id", F.col("id") + 1), n_partitions


def _look_up_word_ids(requests: pa.Table, known: pa.Table) -> pa.Table:
    """Return the local ids and vocabulary ids of the words requested by each block."""
    words, (local_ids, _) = _split_words(requests["words"]), unpack(
        requests["numbers"], 2
    )
    row_indices = pc.index_in(words.flatten(), to_contiguous_array(known["word"]))
    ids = known["id"].take(row_indices).fill_null(UNKNOWN).to_numpy()
    return pa.table(
        {
            "block": requests["block"],
            "numbers": pack([local_ids, ids], words.offsets[:-1]),
        }
    )


def _remap_tokens(block: pa.Table, id_mappings: pa.Table) -> pa.Table:
    (tokens,), (local_ids, ids) = unpack(block["tokens"]), unpack(
        id_mappings["numbers"], 2
    )
    local_to_global = np.empty_like(ids)
    local_to_global[local_ids] = ids
    return block.drop_columns("tokens").append_column(
        "tokens", pack([local_to_global[tokens]])
    )


def apply_vocabulary(
    blocks: DataFrame, vocabulary: DataFrame, n_partitions: int
) -> DataFrame:
    """Remap each block's `tokens` to vocabulary ids and drop its local dictionary."""
    id_mappings = (
        _group_words_by_partition(blocks, n_partitions)
        .cogroup(vocabulary.drop("count").groupBy("part"))
        .applyInArrow(_look_up_word_ids, "block long, numbers binary")
    )
    return (
        blocks.drop("words", "counts")
        .groupBy("block")
        .cogroup(id_mappings.groupBy("block"))
        .applyInArrow(_remap_tokens, f"{_DOCUMENT_SCHEMA}, block long, tokens binary")
    )


def iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each block as a single-row batch."""
    with reusing_freed_memory():
        yield from (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        )


def get_token_windows(block: pa.RecordBatch) -> list[np.ndarray]:
    """Return the previous, current and next id for each token in a block.

    Windows are padded with the EOS token at both ends of each document.
    """
    (tokens,) = unpack(block["tokens"])
    lengths = block["lengths"].flatten().to_numpy()
    next_tokens = np.roll(tokens, -1)
    next_tokens[np.cumsum(lengths) - 1] = tokens[-1]
    return [np.roll(tokens, 1), tokens, next_tokens]


def get_training_mask(block: pa.RecordBatch) -> np.ndarray:
    """Return a boolean mask of the block's tokens that are used for training."""
    flags = block["training"].flatten().to_numpy(zero_copy_only=False)
    return np.repeat(flags, block["lengths"].flatten().to_numpy())


@dataclass(frozen=True)
class WordCounts:
    """Word counts by id, run-length encoded since ids are ordered by count.

    N tokens have at most sqrt(2N) distinct counts, so this stays small for any corpus.
    """

    last_ids: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, vocabulary: DataFrame) -> "WordCounts":
        runs = (
            vocabulary.groupBy("count")
            .agg(F.max("id").alias("id"))
            .toArrow()
            .sort_by("id")
        )
        return cls(np.append(UNKNOWN, runs["id"]), np.append(0, runs["count"]))

    def __getitem__(self, ids: np.ndarray) -> np.ndarray:
        return self.counts[np.searchsorted(self.last_ids, ids)]

    @property
    def n_words(self) -> int:
        return int(self.last_ids[-1])

    @property
    def n_tokens(self) -> int:
        return int(np.diff(self.last_ids) @ self.counts[1:])
