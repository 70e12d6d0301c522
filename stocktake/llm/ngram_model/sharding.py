"""Assign n-grams to model shards.

Trigrams are hash-partitioned by their context (the first two words), so each shard can smooth its
counts independently. To limit skew, hot contexts are salted with the third word, which spreads
them across all shards, and their totals are precomputed. Unigrams have separate shards, one per
vocabulary partition.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.llm.batches import GOLDEN_RATIO_64, factorize_rows, mark_run_starts
from stocktake.llm.ngram_model.corpus import (
    WordCounts,
    iter_blocks,
    get_training_mask,
    get_token_windows,
)
from stocktake.llm.ngram_model.packing import pack

# A hot context must exceed this fraction of all tokens, so there are fewer than 100,000 of them.
HOT_KEY_FRACTION = 1e-5

# Schema of the requests and responses exchanged between blocks and shards.
MESSAGE_SCHEMA = "depth long, shard int, block long, size long, packed binary"


def _pack_context_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first.astype(np.int64) << 32 | second


@dataclass(frozen=True)
class Sharding:
    """Shard counts by depth, and each hot context's `total` and successor count (`followers`)."""

    shards: dict[int, int]
    hot: pd.DataFrame

    def hot_places(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return each context's row index in `hot`, or -1 if it is not hot."""
        return self.hot.index.get_indexer(_pack_context_keys(first, second))

    def route(
        self, paths: list[np.ndarray]
    ) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
        """Return shard ids and distinct paths, sorted by (shard, path), and the inverse indices."""
        keys = paths[0].astype(np.uint64)
        if len(paths) == 3:
            keys = keys * GOLDEN_RATIO_64 + paths[1].astype(np.uint64)
            is_hot = self.hot_places(*paths[:2]) >= 0
            keys[is_hot] += paths[2][is_hot].astype(np.uint64)
        shards = (
            (keys * GOLDEN_RATIO_64 >> 32) * self.shards[len(paths)] >> 32
        ).astype(np.int32)
        (shards, *distinct_paths), inverse = factorize_rows([shards, *paths])
        return shards, distinct_paths, inverse


def messages(
    depth: int, block_id: int, shards: np.ndarray, columns: list[np.ndarray]
) -> pa.RecordBatch:
    """Pack shard-sorted rows into one `MESSAGE_SCHEMA` record per shard; `size` counts its rows."""
    run_starts = np.flatnonzero(mark_run_starts(shards))
    return pa.record_batch(
        {
            "depth": np.full(len(run_starts), depth),
            "shard": shards[run_starts],
            "block": np.full(len(run_starts), block_id),
            "size": np.diff(run_starts, append=len(shards)),
            "packed": pack(columns, run_starts),
        }
    )


def _count_contexts(
    max_word_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        first, second, _ = get_token_windows(block)
        candidates = np.flatnonzero(
            (np.maximum(first, second) <= max_word_id) & get_training_mask(block)
        )
        contexts = np.unique_counts(
            _pack_context_keys(first[candidates], second[candidates])
        )
        yield pa.record_batch({"context": contexts.values, "total": contexts.counts})


def _list_successors(
    hot: pd.Index, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_blocks(batches):
        first, second, third = get_token_windows(block)
        hot_rows = hot.get_indexer(_pack_context_keys(first, second))
        matches = np.flatnonzero((hot_rows >= 0) & get_training_mask(block))
        (hot_rows, third), _ = factorize_rows([hot_rows[matches], third[matches]])
        yield pa.record_batch(
            {"context": hot.to_numpy()[hot_rows], "word": third.astype(np.int64)}
        )


def plan_sharding(
    blocks: DataFrame, counts: WordCounts, n_partitions: int, shard_tokens: int
) -> Sharding:
    """Choose the shard counts and detect hot contexts that would fill more than half a shard."""
    hot_threshold = max(shard_tokens / 2, HOT_KEY_FRACTION * counts.n_tokens)
    # A context is no more frequent than either of its words, so rarer words can be skipped.
    max_word_id = int(counts.last_ids[counts.counts > hot_threshold].max(initial=0))
    totals = blocks.mapInArrow(
        partial(_count_contexts, max_word_id), "context long, total long"
    )
    totals = totals.groupBy("context").agg(F.sum("total").alias("total"))
    hot = (
        totals.where(F.col("total") > hot_threshold)
        .toArrow()
        .to_pandas()
        .set_index("context")
    )
    hot["followers"] = 0
    if len(hot):
        successors = blocks.mapInArrow(
            partial(_list_successors, hot.index), "context long, word long"
        )
        hot["followers"] = pd.Series(
            dict(successors.distinct().groupBy("context").count().collect())
        )
    return Sharding(
        {1: n_partitions, 3: ceil(counts.n_tokens / shard_tokens) or 1}, hot
    )
