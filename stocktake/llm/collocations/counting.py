"""Compute exact phrase counts by matching corpus blocks against broadcast tries.

Each trie's size is checked before it is broadcast. Phrases that do not fit in one trie are split
across several, with one pass per trie. Each trie holds a range of the sorted phrases, so its pass
processes only the blocks in its languages, and its first step discards every position whose word
only starts phrases in another trie.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.llm.batches import (
    to_contiguous_array,
    get_parent_indices,
    concat_ranges,
    mark_run_starts,
)
from stocktake.llm.collocations.blocks import unpack_blocks
from stocktake.llm.collocations.double_array import NONE, DoubleArray
from stocktake.llm.frames import reduce_partitions, materialize_compacted
from stocktake.llm.words import remap_word_ids

MAX_TRIE_BYTES = 128 * 2**20

# Estimated trie overhead per phrase, excluding its text.
_BYTES_PER_PHRASE = 64

# Tasks emit counts in packed chunks of this many phrases instead of one row per phrase.
_STRIP = 4096

Batches = Iterator[pa.RecordBatch]


class _PhraseCounter(NamedTuple):
    """A trie of (language, words...) paths, with its symbol `alphabet` and each path's phrase ID."""

    trie: DoubleArray
    alphabet: pa.Array
    ids: np.ndarray


def _build_counter(phrases: pa.Table) -> _PhraseCounter:
    words = pc.split_pattern(to_contiguous_array(phrases["phrase"]), " ")
    lengths = pc.list_value_length(words).to_numpy()
    encoded = pa.concat_arrays(
        [to_contiguous_array(phrases["lang"]), words.flatten()]
    ).dictionary_encode()
    # Assign low symbol IDs to frequent words to keep a state's children close together.
    by_frequency = np.argsort(-np.bincount(encoded.indices.to_numpy()), kind="stable")
    symbols = np.argsort(by_frequency)[encoded.indices.to_numpy()]
    paths = np.full((len(phrases), 1 + lengths.max(initial=0)), NONE)
    paths[:, 0] = symbols[: len(phrases)]
    paths[
        get_parent_indices(lengths), concat_ranges(np.ones_like(lengths), lengths)
    ] = symbols[len(phrases) :]
    ids = phrases["phrase_id"].to_numpy()
    return _PhraseCounter(
        DoubleArray.build(paths), encoded.dictionary.take(by_frequency), ids
    )


def _build_bounded_counters(phrases: pa.Table) -> Iterator[_PhraseCounter]:
    counter = _build_counter(phrases)
    if sum(part.nbytes for part in counter) <= MAX_TRIE_BYTES or len(phrases) <= 1:
        yield counter
    else:
        yield from _build_bounded_counters(phrases[: len(phrases) // 2])
        yield from _build_bounded_counters(phrases[len(phrases) // 2 :])


def _count(counter_bc: Broadcast, batches: Batches) -> Batches:
    *arrays, alphabet, ids = counter_bc.value
    trie = DoubleArray(*arrays)
    counts = np.zeros(len(ids), np.int64)
    for block in unpack_blocks(batches):
        symbols = remap_word_ids(block.numbers, block.words, alphabet)
        trie.count_into(counts, alphabet.index(block.lang).as_py(), symbols)
    for first in range(0, len(counts), _STRIP):
        chunk = counts[first : first + _STRIP]
        if chunk.any():
            packed = chunk.astype(np.min_scalar_type(chunk.max()))
            yield pa.record_batch({"first": [first], "counts": [packed.tobytes()]})


def _count_block_group(
    counter_bc: Broadcast, first: int, batches: Batches
) -> pa.RecordBatch:
    ids = counter_bc.value[-1][first : first + _STRIP]
    counts = np.zeros(len(ids), np.int64)
    for batch in batches:
        for packed in batch["counts"].to_pylist():
            counts += np.frombuffer(packed, f"u{len(packed) // len(ids)}").astype(
                np.int64
            )
    return pa.record_batch({"phrase_id": ids[counts > 0], "count": counts[counts > 0]})


def _one_pass(blocks: DataFrame, counter: _PhraseCounter) -> DataFrame:
    # Broadcast plain arrays so that executors can unpickle them without this package.
    counter_bc = blocks.sparkSession.sparkContext.broadcast(
        (*counter.trie, *counter[1:])
    )

    def sum_chunk(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        yield _count_block_group(counter_bc, key[0].as_py(), batches)

    partial_counts = blocks.mapInArrow(
        partial(_count, counter_bc), "first long, counts binary"
    )
    totals = partial_counts.groupBy("first").applyInArrow(
        sum_chunk, "phrase_id long, count long"
    )
    totals = materialize_compacted(totals, "sums")
    counter_bc.destroy()
    return totals


def _iter_phrase_chunks(phrases: DataFrame) -> Iterator[pa.Table]:
    """Collect phrases to the driver one ID range at a time, each estimated to fill one trie."""
    size = F.octet_length("lang") + F.octet_length("phrase") + _BYTES_PER_PHRASE
    chunks = phrases.groupBy(F.expr(f"phrase_id DIV {_STRIP}")).agg(
        F.min("phrase_id").alias("first"), F.sum(size).alias("size")
    )
    chunks = reduce_partitions(chunks).toArrow().sort_by("first")
    is_range_start = mark_run_starts(
        np.cumsum(chunks["size"].to_numpy()) // MAX_TRIE_BYTES
    )
    boundaries = chunks["first"].to_numpy()[is_range_start][1:].tolist()
    for start, end in pairwise([0, *boundaries, 2**63]):
        yield phrases.filter(F.col("phrase_id").between(start, end - 1)).toArrow()


def _filter_blocks_by_language(phrases: pa.Table, blocks: DataFrame) -> DataFrame:
    lang_range = pc.min_max(phrases["lang"]).as_py()
    return blocks.filter(F.col("lang").between(lang_range["min"], lang_range["max"]))


def count_phrases(blocks: DataFrame, phrases: DataFrame) -> DataFrame:
    """Add `count` to distinct rows of `lang` and `phrase`, dropping phrases that never occur."""
    sort_cols = ["lang", "phrase"]
    ordered = phrases.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    phrase_id = F.monotonically_increasing_id().alias("phrase_id")
    phrases = materialize_compacted(ordered.select(*sort_cols, phrase_id), "phrases")
    counts = [
        _one_pass(_filter_blocks_by_language(chunk, blocks), counter)
        for chunk in _iter_phrase_chunks(phrases)
        for counter in _build_bounded_counters(chunk)
    ]
    return phrases.join(reduce(DataFrame.union, counts), "phrase_id").drop("phrase_id")
