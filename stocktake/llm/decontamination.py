"""Detect benchmark contamination with suffix arrays and remove contaminated documents.

Each task splits its documents into shards and builds a word-level suffix array per shard. Every
suffix of every benchmark item is searched in every shard for its longest matching prefix. The
corpus is scanned once and never shuffled, so duplicates and common passages cause no skew.

A to Z are lowercased, and words are runs of letters, digits and non-ASCII characters. A window is
`window` consecutive words of an item; a shorter, non-empty item is a single window. A document is
contaminated if it contains any window. Matches never cross document or item boundaries.

A null text has no words. A very long text gets its own shard, using about 30 bytes of memory per
character. Duplicate documents get identical results. Items that share an id count as one item, and
a null id is treated as the empty string. An empty benchmark produces no matches, and an empty
corpus produces no rows.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktake.llm.batches import (
    factorize_rows,
    to_contiguous_array,
    make_list_array,
    lengths_to_offsets,
    get_parent_indices,
    concat_ranges,
    iter_slices,
    make_struct_array,
)
from stocktake.llm.frames import write_table
from stocktake.llm.suffix_array import SuffixArray
from stocktake.llm.words import STOP, encode_words, remap_word_ids
from stocktake.sources.paths import open_storage, qualify_path
from stocktake.sources.scratch import scratch_path

WINDOW_SIZE = 10

# Target text size per corpus shard (one suffix array) and per block of benchmark items.
SHARD_BYTES = 4 * 2**20
BLOCK_BYTES = 8 * 2**20

_SEPARATOR_BYTES = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_ITEM_ID_SQL = "coalesce(string(item_id), '') AS item_id"
_CONTAMINATION_SCHEMA = """
    n_words long, n_hit long, spans array<struct<start: long, end: long>>, longest_match long,
    item_ids array<string>"""
_MATCH_SCHEMA = "item_id string, text_hash long, item_start long, length long, doc_id long, start long"


class _TokenizedTexts:
    """A batch of texts as one flat array of word ids, with each text's offset and length."""

    def __init__(self, texts: pa.Array):
        self.words, self.numbers = encode_words(texts, _SEPARATOR_BYTES)
        self.sizes = np.diff(np.flatnonzero(self.numbers == STOP), prepend=-1) - 1
        self.starts = lengths_to_offsets(self.sizes + 1)[:-1]

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, positions, side="right") - 1


class _BenchmarkBlock(_TokenizedTexts):
    """A block of tokenized benchmark items, with their ids and text hashes."""

    def __init__(self, batch: pa.Table | pa.RecordBatch):
        super().__init__(to_contiguous_array(batch["text"]))
        self.ids = to_contiguous_array(batch["item_id"])
        self.hashes = to_contiguous_array(batch["text_hash"])

    def as_query(self, shard: _TokenizedTexts) -> np.ndarray:
        return remap_word_ids(self.numbers, self.words, shard.words)


# Factory for a per-task reader. Each call to the reader iterates over all benchmark blocks.
_BenchmarkSource = Callable[[], Callable[[], Iterable[_BenchmarkBlock]]]


def _make_benchmark_source(benchmark: DataFrame) -> _BenchmarkSource:
    """Broadcast the benchmark if it fits in one block; otherwise write it for tasks to stream."""
    spark = benchmark.sparkSession
    items = benchmark.filter("text <> ''").selectExpr(
        _ITEM_ID_SQL, "xxhash64(text) AS text_hash", "text"
    )
    size_bytes = items.selectExpr(
        "sum(octet_length(item_id) + octet_length(text) + 16)"
    ).first()[0]
    if (size_bytes or 0) <= BLOCK_BYTES:
        broadcast_items = spark.sparkContext.broadcast(items.toArrow())
        return lambda: cache(lambda: [_BenchmarkBlock(broadcast_items.value)])

    path = scratch_path(spark, "benchmark")
    block_bytes = BLOCK_BYTES
    write_table(items, path)
    uri = qualify_path(spark, path)

    def stream_blocks() -> Iterator[_BenchmarkBlock]:
        file_system, directory = open_storage(uri)
        dataset = ds.dataset(directory, filesystem=file_system)
        for batch in dataset.to_batches(batch_readahead=1, fragment_readahead=1):
            yield from (
                _BenchmarkBlock(batch[row_slice])
                for row_slice in iter_slices(batch["text"], block_bytes)
            )

    return lambda: stream_blocks


def _find_text_item_pairs(
    shard: _TokenizedTexts,
    index: SuffixArray,
    low: np.ndarray,
    high: np.ndarray,
    items: np.ndarray,
) -> list[np.ndarray]:
    """Return the distinct (text, item) pairs, given the suffix array ranges of the items' windows.

    Identical windows are looked up once, and repeated occurrences within a text are deduplicated.
    """
    (low, high), window_ids = factorize_rows([low, high])
    (window_ids, items), _ = factorize_rows([window_ids, items])
    occurrence_text_idx = shard.text_at(index.positions(low, high))
    (matched_window_ids, text_idx), _ = factorize_rows(
        [get_parent_indices(high - low), occurrence_text_idx]
    )
    counts = np.bincount(matched_window_ids)
    pair_idx = concat_ranges(lengths_to_offsets(counts)[window_ids], counts[window_ids])
    return factorize_rows([text_idx[pair_idx], np.repeat(items, counts[window_ids])])[0]


def _merge_match_spans(match_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent matches, given as a length per position, into (starts, ends)."""
    starts = np.flatnonzero(match_lengths)
    ends = np.maximum.accumulate(starts + match_lengths[starts])
    is_span_start = starts > np.append(-1, ends)[:-1]
    return starts[is_span_start], ends[np.roll(is_span_start, -1)]


def _compute_contamination(
    texts: pa.Array, blocks: Iterable[_BenchmarkBlock], window: int
) -> pa.Array:
    shard = _TokenizedTexts(texts)
    index = SuffixArray(shard.numbers)
    match_lengths = np.zeros(len(shard.numbers), np.int32)
    pair_tables = [
        pa.table({"text": pa.array([], pa.int64()), "item": pa.array([], pa.string())})
    ]
    for items in blocks:
        item_by_position = get_parent_indices(items.sizes + 1)
        min_lengths = np.minimum(items.sizes, window)[item_by_position]
        for length, suffixes, low, high in index.search(items.as_query(shard), window):
            if (covers_window := min_lengths[suffixes] <= length).any():
                positions = index.positions(
                    *factorize_rows([low[covers_window], high[covers_window]])[0]
                )
                match_lengths[positions] = np.maximum(match_lengths[positions], length)
            if (is_exact_window := min_lengths[suffixes] == length).any():
                matched_items = item_by_position[suffixes[is_exact_window]]
                text_idx, item_idx = _find_text_item_pairs(
                    shard,
                    index,
                    low[is_exact_window],
                    high[is_exact_window],
                    matched_items,
                )
                pair_tables.append(
                    pa.table(
                        [text_idx, items.ids.take(item_idx)], pair_tables[0].schema
                    )
                )

    pairs = (
        pa.concat_tables(pair_tables)
        .group_by(["text", "item"], use_threads=False)
        .aggregate([])
    )
    pairs = pairs.sort_by([("text", "ascending"), ("item", "ascending")])
    starts, ends = _merge_match_spans(match_lengths)
    span_text_idx = shard.text_at(starts)
    spans = make_struct_array(
        start=starts - shard.starts[span_text_idx],
        end=ends - shard.starts[span_text_idx],
    )
    n_items = np.bincount(pairs["text"].to_numpy(), minlength=len(texts))
    return make_struct_array(
        n_words=shard.sizes,
        n_hit=np.bincount(span_text_idx, ends - starts, len(texts)).astype(np.int64),
        spans=make_list_array(spans, np.bincount(span_text_idx, minlength=len(texts))),
        longest_match=np.maximum.reduceat(match_lengths, shard.starts).astype(np.int64),
        item_ids=make_list_array(to_contiguous_array(pairs["item"]), n_items),
    )


def contamination(
    text: Column | str, benchmark: DataFrame, window: int = WINDOW_SIZE
) -> Column:
    """Return a struct describing a text's overlap with a benchmark of (`item_id`, `text`) rows.

    `n_words` is the word count, and `n_hit` the number of words covered by a matching window.
    `spans` holds the covered ranges as zero-based, end-exclusive word offsets. `longest_match` is
    the length of the longest single-item match containing a full window, or 0 if there is none.
    `item_ids` lists the items with a matching window, sorted as strings.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    make_reader = _make_benchmark_source(benchmark)
    shard_bytes = SHARD_BYTES

    @F.arrow_udf(_CONTAMINATION_SCHEMA)
    def search_shards(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        read_blocks = make_reader()
        for texts in batches:
            for row_slice in iter_slices(texts, shard_bytes):
                yield _compute_contamination(texts[row_slice], read_blocks(), window)

    return search_shards(text)


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_SIZE
) -> DataFrame:
    """Add or replace the `contamination` column, computed from `text`."""
    return docs.withColumn("contamination", contamination("text", benchmark, window))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_SIZE
) -> DataFrame:
    """Drop rows whose `text` contains a benchmark window, leaving the other rows unchanged."""
    return docs.filter(contamination("text", benchmark, window)["n_hit"] == 0)


def compute_item_exposure(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_SIZE
) -> DataFrame:
    """Return the matching document count (`n_docs`) and the `first_doc_id` for each `item_id`.

    Useful when a model was already trained on the corpus: items with no matching document are
    still valid for evaluation.
    """
    leaked_item_id = F.explode(contamination("text", benchmark, window)["item_ids"])
    exposure = (
        docs.select("doc_id", leaked_item_id.alias("item_id"))
        .groupBy("item_id")
        .agg(F.count("*").alias("n_docs"), F.min("doc_id").alias("first_doc_id"))
    )
    items = benchmark.selectExpr(_ITEM_ID_SQL).distinct()
    return items.join(exposure, "item_id", "left").fillna(0, "n_docs")


def _find_longest_in_shard(
    docs: pa.RecordBatch, blocks: Iterable[_BenchmarkBlock], min_words: int
) -> Iterator[pa.RecordBatch]:
    docs = docs.sort_by("doc_id")
    shard = _TokenizedTexts(docs["text"])
    index = SuffixArray(shard.numbers)
    for items in blocks:
        lengths, lows, highs = np.zeros((3, len(items.numbers)), np.int64)
        for length, suffixes, low, high in index.search(items.as_query(shard), 1):
            lengths[suffixes], lows[suffixes], highs[suffixes] = length, low, high
        query_positions = np.flatnonzero(lengths >= min_words)
        shard_positions = index.first_positions(
            lows[query_positions], highs[query_positions]
        )
        item_idx = items.text_at(query_positions)
        text_idx = shard.text_at(shard_positions)
        yield pa.record_batch(
            {
                "item_id": items.ids.take(item_idx),
                "text_hash": items.hashes.take(item_idx),
                "item_start": query_positions - items.starts[item_idx],
                "length": lengths[query_positions],
                "doc_id": docs["doc_id"].take(text_idx),
                "start": shard_positions - shard.starts[text_idx],
            }
        )


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, min_words: int = WINDOW_SIZE
) -> DataFrame:
    """Return the maximal benchmark passages that appear verbatim in the corpus.

    Each row has the `item_id`, the `item_start` and `length` in words (at least `min_words`), and
    the first occurrence, ordered by `doc_id`, then `start`. Documents with a null id are ignored.
    """
    if min_words < 1:
        raise ValueError("A match needs at least one word")
    make_reader = _make_benchmark_source(benchmark)
    shard_bytes = SHARD_BYTES

    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read_blocks = make_reader()
        for batch in batches:
            for row_slice in iter_slices(batch["text"], shard_bytes):
                yield from _find_longest_in_shard(
                    batch[row_slice], read_blocks(), min_words
                )

    item_window = Window.partitionBy("item_id", "text_hash").orderBy("item_start")
    match_end = F.col("item_start") + F.col("length")
    return (
        docs.filter("doc_id IS NOT NULL")
        .selectExpr("bigint(doc_id) AS doc_id", "text")
        .mapInArrow(search_shards, _MATCH_SCHEMA)
        .groupBy("item_id", "text_hash", "item_start")
        .agg(F.expr("min(struct(-length AS shortness, length, doc_id, start)) AS best"))
        .select("item_id", "text_hash", "item_start", "best.*")
        .withColumn(
            "reached",
            F.max(match_end).over(
                item_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .filter(match_end > F.coalesce("reached", F.lit(0)))
        .select("item_id", "item_start", "length", "doc_id", "start")
    )
