"""Generate candidate frequent phrases using Apriori with hashed counts (Park, Chen and Yu).

A phrase's count is bounded by the counts of its two subphrases that are one word shorter, and by
the total of its hash bucket. So at each length, a position is counted only if both subphrases hash
to frequent buckets. Both are upper bounds, so there are no false negatives. Unlike a self-join of
frequent subphrases, this avoids the cross product of a common word's neighbours.

Frequent buckets are broadcast as a bitmap filter of bounded size. A saturated filter produces more
false positives and a larger shuffle, but the candidate set remains complete.

A frequent phrase appears in most blocks, but its text is extracted from only one representative
block per bucket (the witness). Exact counts then verify completeness: if a bucket's residual count
is high enough to contain another frequent phrase, its phrases are extracted from every block.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.llm.batches import (
    GOLDEN_RATIO_64,
    make_binary_array,
    factorize_rows,
    get_parent_indices,
    get_string_buffers,
    mark_run_starts,
    mix_bits,
    hash_strings,
)
from stocktake.llm.collocations.blocks import Block, unpack_blocks
from stocktake.llm.frames import (
    reduce_partitions,
    stored,
    materialize_compacted,
    with_lookup,
)
from stocktake.llm.words import STOP

# Corpus words per bucket aggregation task, and the maximum bitmap size per phrase length.
WORDS_PER_SHARD = 2**21
MAX_SIEVE_BITS = 2**27

_FILTER_BITS_PER_BUCKET = 64

# A bucket ID stores its shard above the low 32 bits; this many low bits identify it in the shard.
_BUCKET_BITS = 32


def _might_contain(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    entries = bitmap.take((hashes >> 3).view(np.int64) & (len(bitmap) - 1))
    return (entries >> (hashes.astype(np.uint8) & 7) & 1).view(bool)


def _iter_phrases_by_length(
    block: Block, bitmaps: list[Broadcast]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield offsets and hashes of the phrases passing each filter, then of those one word longer."""
    word_hashes = mix_bits(
        hash_strings(block.words) ^ hash_strings(pa.array([block.lang]))
    )
    starts = np.flatnonzero(block.numbers != STOP)
    hashes = word_hashes[block.numbers[starts]]
    for bitmap in bitmaps:
        matches = np.flatnonzero(_might_contain(bitmap.value, hashes))
        starts, hashes = starts[matches], hashes[matches]
        yield starts, hashes
        left = np.flatnonzero(np.diff(starts) == 1)
        starts = starts[left]
        hashes = mix_bits(hashes[left] * GOLDEN_RATIO_64 + hashes[left + 1])
    yield starts, hashes


def _count_buckets(
    bitmaps: list[Broadcast], mask: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each block's bucket counts for the next phrase length, packed as one row per shard."""
    for block in unpack_blocks(batches):
        *_, (_, hashes) = _iter_phrases_by_length(block, bitmaps)
        buckets = np.sort(hashes.view(np.int64) & mask)
        run_starts = np.flatnonzero(mark_run_starts(buckets))
        buckets = buckets[run_starts]
        counts = np.diff(run_starts, append=len(hashes))
        shard_starts = np.flatnonzero(mark_run_starts(buckets >> 32))
        offsets = 4 * np.append(shard_starts, len(buckets))
        yield pa.record_batch(
            {
                "shard": buckets[shard_starts] >> 32,
                "block_id": pa.repeat(block.row["block_id"][0], len(shard_starts)),
                "buckets": make_binary_array(buckets.astype(np.uint32), offsets),
                "counts": make_binary_array(counts.astype(np.uint32), offsets),
            }
        )


def _find_frequent_buckets(rows: pa.Table, min_count: int) -> pa.Table:
    """Return each frequent `bucket`, its `total`, and the block with its highest count (witness)."""
    buckets, counts = (
        get_string_buffers(rows[name])[0].view(np.uint32)
        for name in ("buckets", "counts")
    )
    packed = buckets.astype(np.uint64) << 32 | counts
    sorted_packed = np.sort(packed)
    is_run_start = mark_run_starts(sorted_packed >> 32)
    totals = np.add.reduceat(
        sorted_packed & (2**32 - 1), np.flatnonzero(is_run_start)
    ).view(np.int64)
    max_entries = sorted_packed[np.roll(is_run_start, -1)][totals >= min_count]
    source_rows = get_parent_indices(pc.binary_length(rows["buckets"]).to_numpy() // 4)
    match_indices = pc.index_in(pa.array(packed), pa.array(max_entries))
    witness_rows = np.empty(len(max_entries), np.int64)
    witness_rows[match_indices.drop_null().to_numpy()] = source_rows[
        np.asarray(match_indices.is_valid())
    ]
    return pa.table(
        {
            "bucket": rows["shard"][0].as_py() << 32
            | (max_entries >> 32).view(np.int64),
            "total": totals[totals >= min_count],
            "block_id": rows["block_id"].take(witness_rows),
        }
    )


def _build_bitmap_filter(buckets: DataFrame, n_buckets: int) -> np.ndarray:
    n_bits = min(
        1 << (n_buckets * _FILTER_BITS_PER_BUCKET).bit_length(), MAX_SIEVE_BITS
    )
    entries = buckets.groupBy(
        F.expr(f"shiftright(bucket & {n_bits - 1}, 6) AS place")
    ).agg(F.expr("bit_or(shiftleft(1L, int(bucket & 63))) AS bits"))
    nonzero = reduce_partitions(entries).toArrow()
    bitmap = np.zeros(n_bits // 64, "<i8")
    bitmap[nonzero["place"].to_numpy()] = nonzero["bits"].to_numpy()
    return bitmap.view(np.uint8)


def _extract_candidate_phrases(
    bitmaps: list[Broadcast],
    mask: int,
    bucket_filter: Callable[[Block, np.ndarray], np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct multi-word phrases in frequent buckets passing `bucket_filter`."""
    for block in unpack_blocks(batches):
        phrases_by_length = islice(
            _iter_phrases_by_length(block, bitmaps), 1, len(bitmaps)
        )
        for length, (starts, hashes) in enumerate(phrases_by_length, 2):
            bucket_ids = hashes.view(np.int64) & mask
            selected = np.flatnonzero(bucket_filter(block, bucket_ids))
            word_ids = [
                block.numbers[starts[selected] + offset] for offset in range(length)
            ]
            columns, phrase_indices = factorize_rows(word_ids)
            buckets = np.empty(len(columns[0]), np.int64)
            buckets[phrase_indices] = bucket_ids[selected]
            yield pa.record_batch(
                {
                    "lang": pa.repeat(block.lang, len(buckets)),
                    "phrase": pc.binary_join_element_wise(
                        *map(block.words.take, columns), " "
                    ),
                    "length": np.full(len(buckets), length),
                    "bucket": buckets,
                }
            )


class FrequentBuckets:
    """Hash buckets of 2- to `max_words`-word phrases that reach `min_count` in materialized blocks.

    Candidates are distinct rows of `lang`, `phrase`, `length` and `bucket`. They include a few
    infrequent phrases due to hash collisions.
    """

    def __init__(self, blocks: DataFrame, max_words: int, min_count: int):
        sc = blocks.sparkSession.sparkContext
        n_words = blocks.agg(F.sum("n_words")).first()[0] or 0
        n_shards = (
            1 << max(n_words // WORDS_PER_SHARD, sc.defaultParallelism).bit_length()
        )
        self._blocks = blocks
        self._min_count = min_count
        self._sieves = []
        levels = []
        self._mask = (n_shards - 1) << 32 | (2**_BUCKET_BITS - 1)
        for length in range(1, max_words + 1):
            count_buckets = partial(_count_buckets, self._sieves.copy(), self._mask)
            bucket_totals = (
                blocks.mapInArrow(
                    count_buckets,
                    "shard long, block_id long, buckets binary, counts binary",
                )
                .groupBy("shard")
                .applyInArrow(
                    lambda rows: _find_frequent_buckets(rows, min_count),
                    "bucket long, total long, block_id long",
                )
            )
            frequent = stored(bucket_totals.coalesce(n_shards), "heavy-buckets")
            levels.append(frequent.withColumn("length", F.lit(length).cast("long")))
            if not (n_frequent := frequent.count()):
                break
            self._sieves.append(
                sc.broadcast(_build_bitmap_filter(frequent, n_frequent))
            )
        self._heavy = reduce(DataFrame.union, levels).filter("length > 1")

    def witnessed(self) -> DataFrame:
        """Return the candidates from each frequent bucket's witness block."""

        def is_assigned(block: Block, buckets: np.ndarray) -> np.ndarray:
            return np.asarray(
                pc.is_in(pa.array(buckets), block.row["duties"].flatten())
            )

        assignments = self._heavy.groupBy("block_id").agg(
            F.collect_list("bucket").alias("duties")
        )
        witness_blocks = with_lookup(
            self._blocks, materialize_compacted(assignments, "duties"), ["block_id"]
        )
        return self._spelled(witness_blocks, is_assigned)

    def overlooked(self, candidate_counts: DataFrame) -> DataFrame | None:
        """Return all candidates from buckets still frequent after subtracting `candidate_counts`.

        Takes the `witnessed` rows with their exact `count`. Returns None if, as usual, none remain.
        """
        negated_counts = candidate_counts.selectExpr("length", "bucket", "-count")
        signed_counts = self._heavy.select("length", "bucket", "total").union(
            negated_counts
        )
        residuals = signed_counts.groupBy("length", "bucket").agg(
            F.sum("total").alias("rest")
        )
        unresolved = materialize_compacted(
            residuals.filter(F.col("rest") >= self._min_count), "suspects"
        )
        if not (n_unresolved := unresolved.count()):
            return None
        bitmap = unresolved.sparkSession.sparkContext.broadcast(
            _build_bitmap_filter(unresolved, n_unresolved)
        )
        return self._spelled(
            self._blocks, lambda _, buckets: _might_contain(bitmap.value, buckets)
        )

    def _spelled(self, blocks: DataFrame, bucket_filter: Callable) -> DataFrame:
        extract = partial(
            _extract_candidate_phrases, self._sieves, self._mask, bucket_filter
        )
        candidates = blocks.mapInArrow(
            extract, "lang string, phrase string, length long, bucket long"
        )
        return materialize_compacted(candidates.distinct(), "candidates")
