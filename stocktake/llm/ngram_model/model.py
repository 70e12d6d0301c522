"""Score texts with an unpruned trigram language model.

The model uses interpolated absolute discounting. `DISCOUNT` is subtracted from each n-gram count,
and the probability mass freed in a context becomes its backoff weight:

    P(c | a b) = mass(a b c) + backoff(a b) * P(c | b)
    P(c | b)   = mass(b c)   + backoff(b)   * P(c)
    P(c)       = (count(c) + 0.1) / (tokens + 0.1 * (words + 1))

The model is stored in a folder: the vocabulary as a table, and the masses and backoff weights as
quantised tries in size-bounded shards. No machine ever loads the whole model. Each corpus block
sends its distinct n-grams to their shards. A task memory-maps one shard, building it first when
training, and responds with a few bytes per n-gram.

A null text is treated as empty and contains only the end token. Duplicate rows are each counted
and scored. Without training data, all tokens are out of vocabulary and all scores are 0. Only
`doc_id` and `text` are read.
"""

import json
from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.llm.batches import (
    make_binary_array,
    factorize_rows,
    lengths_to_offsets,
    get_string_buffers,
    reusing_freed_memory,
    mark_run_starts,
    iter_slices,
)
from stocktake.llm.frames import stored, stored_meanwhile, write_table
from stocktake.llm.ngram_model import trie
from stocktake.llm.ngram_model.corpus import (
    WordCounts,
    build_vocabulary,
    iter_blocks,
    apply_vocabulary,
    get_training_mask,
    get_token_windows,
    word_blocks,
)
from stocktake.llm.ngram_model.packing import unpack
from stocktake.llm.ngram_model.sharding import (
    MESSAGE_SCHEMA,
    Sharding,
    messages,
    plan_sharding,
)
from stocktake.sources.paths import qualify_path, read_text, write_text
from stocktake.sources.scratch import scratch_path

DISCOUNT = 0.9
PSEUDO_COUNT = 0.1
SHARD_TOKENS = 1_000_000

Batches = Iterator[pa.RecordBatch]

# Sentinel block id for messages that need no response.
_NO_BLOCK = -1

_MESSAGE_BYTES = 2**24
_PATHS_PER_LOOKUP = 2**15
_SCORE_SCHEMA = """
    doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"""


@dataclass(frozen=True)
class _Mail:
    """A shard's merged requests: distinct trie paths, total counts, and each row's path index."""

    addresses: pa.RecordBatch
    paths: list[np.ndarray]
    counts: np.ndarray
    rows: np.ndarray

    @classmethod
    def merged(cls, batches: Batches, depth: int) -> "_Mail":
        """Unpack messages one slice at a time, deduplicating paths and summing their counts."""
        headers, row_indices = [], np.empty(0, np.int64)
        paths = [np.empty(0, np.int32)] * depth
        counts = np.empty(0)
        for batch in batches:
            headers.append(batch.drop_columns("packed").take(np.arange(len(batch))))
            for chunk in iter_slices(batch["packed"], _MESSAGE_BYTES):
                unpacked = unpack(batch["packed"][chunk], depth + 1)
                n_existing = len(counts)
                *paths, counts = map(np.concatenate, zip([*paths, counts], unpacked))
                paths, inverse = factorize_rows(paths)
                counts = np.bincount(inverse, counts)
                row_indices = np.append(inverse[row_indices], inverse[n_existing:])
        return cls(pa.concat_batches(headers), paths, counts, row_indices)

    def learned(self) -> list[np.ndarray]:
        """Return the path columns followed by the counts, for paths with a nonzero count."""
        nonzero = np.flatnonzero(self.counts)
        return [column.take(nonzero) for column in (*self.paths, self.counts)]

    def answers(self, shard_trie: trie.Trie) -> pa.RecordBatch:
        """Build the responses by replacing each request's rows with their probability codes."""
        splits = range(_PATHS_PER_LOOKUP, len(self.counts), _PATHS_PER_LOOKUP)
        chunks = zip(*[np.split(column, splits) for column in self.paths])
        codes = np.concatenate(
            [_look_up_codes(shard_trie, chunk) for chunk in chunks]
        ).take(self.rows, axis=0)
        offsets = lengths_to_offsets(self.addresses["size"].to_numpy() * codes.shape[1])
        responses = self.addresses.append_column(
            "packed", make_binary_array(codes.ravel(), offsets)
        )
        return responses.filter(responses["block"].to_numpy() != _NO_BLOCK)


def _look_up_codes(shard_trie: trie.Trie, paths: list[np.ndarray]) -> np.ndarray:
    """Look up codes: backoff(a) for unigrams; mass(a b), backoff(a b), mass(a b c) for trigrams."""
    nodes = shard_trie.find(paths)
    if len(paths) == 1:
        return shard_trie.codes(0, 0, nodes[0], trie.CERTAIN)[:, None]
    return np.column_stack(
        [
            shard_trie.codes(1, 0, nodes[1], trie.IMPOSSIBLE),
            shard_trie.codes(1, 1, nodes[1], trie.CERTAIN),
            shard_trie.codes(2, 0, nodes[2], trie.IMPOSSIBLE),
        ]
    )


@dataclass(frozen=True)
class TrigramModel:
    """A trained model's location and the lightweight metadata that every task needs."""

    folder: str
    counts: WordCounts
    sharding: Sharding

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "TrigramModel":
        """Load a model that `fit` has finished writing."""
        sharding_json = read_text(spark, f"{folder}/sharding.json")
        if sharding_json is None:
            raise FileNotFoundError(f"{folder} holds no finished model")
        shards, hot = json.loads(sharding_json)
        counts = WordCounts.of(spark.read.parquet(f"{folder}/vocabulary"))
        return cls(
            folder, counts, Sharding(dict(shards), pd.DataFrame(**hot, dtype=np.int64))
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score` per row.

        `base_score` and `score` are the unigram and trigram log10 probabilities of the whole text.
        """
        vocabulary = docs.sparkSession.read.parquet(f"{self.folder}/vocabulary")
        with stored_meanwhile(word_blocks(docs, F.lit(False)), "words") as blocks:
            blocks = stored(
                apply_vocabulary(blocks, vocabulary, self.sharding.shards[1]), "tokens"
            )
        tasks = _Tasks.of(self, docs.sparkSession)
        # Serve each shard from several tasks when the corpus is much larger than the model.
        readers = ceil(blocks.count() / (2 * self.sharding.shards[3])) or 1
        requests = tasks.questions(blocks, 1).union(tasks.questions(blocks, 3))
        return tasks.scores(
            blocks, tasks.served(requests, learn=False, readers=readers)
        )


@dataclass(frozen=True)
class _Tasks:
    """Spark stages that exchange requests and responses between corpus blocks and model shards."""

    uri: str
    counts: WordCounts
    sharding: Sharding

    @classmethod
    def of(cls, model: TrigramModel, spark: SparkSession) -> "_Tasks":
        return cls(qualify_path(spark, model.folder), model.counts, model.sharding)

    def _file(self, depth: int, shard: int) -> str:
        return f"{self.uri}/depth-{depth}/{shard:08}.arrow"

    def questions(self, blocks: DataFrame, depth: int) -> DataFrame:
        """Build requests for each block's distinct n-grams. Only trigrams carry training counts."""

        def build_requests(batches: Batches) -> Batches:
            for block in iter_blocks(batches):
                shards, paths, inverse = self.sharding.route(
                    get_token_windows(block)[:depth]
                )
                counts = np.bincount(
                    inverse[get_training_mask(block) & (depth == 3)],
                    minlength=len(shards),
                )
                yield messages(
                    depth, block["block"][0].as_py(), shards, [*paths, counts]
                )

        return blocks.mapInArrow(build_requests, MESSAGE_SCHEMA)

    def served(self, requests: DataFrame, learn: bool, readers: int = 1) -> DataFrame:
        """Shuffle the requests to their shards and materialise the responses."""

        def serve_shard(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
            with reusing_freed_memory():
                depth, shard, _ = (value.as_py() for value in key)
                shard_requests = _Mail.merged(batches, depth)
                if learn and depth == 3:
                    yield self._build_trigram_shard(shard, *shard_requests.learned())
                elif learn:
                    self._build_word_shard(shard, *shard_requests.learned())
                yield shard_requests.answers(
                    trie.Trie(trie.memory_map_table(self._file(depth, shard)))
                )

        salt = F.pmod(F.hash("block"), F.lit(readers))
        responses = requests.groupBy("depth", "shard", salt).applyInArrow(
            serve_shard, MESSAGE_SCHEMA
        )
        return stored(responses, "replies")

    def learned_from(self, requests: DataFrame, depth: int) -> DataFrame:
        """Build and serve the shards. An empty message per shard ensures each writes its file."""
        shards = requests.sparkSession.range(
            self.sharding.shards[depth], numPartitions=1
        )
        empty_messages = shards.selectExpr(
            f"{depth}L", "int(id)", f"{_NO_BLOCK}L", "0L", "x''"
        )
        return self.served(requests.union(empty_messages), learn=True)

    def scores(self, blocks: DataFrame, responses: DataFrame) -> DataFrame:
        """Cogroup the responses with their blocks and compute each document's scores."""
        cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda left, right: self._add_up(left, right), _SCORE_SCHEMA
        )

    def _build_trigram_shard(self, shard: int, *columns: np.ndarray) -> pa.RecordBatch:
        """Write a trigram shard and return its per-word successor counts for the unigram shards."""
        first, second, third, counts = columns
        is_context_start = mark_run_starts(first, second)
        context_ids = np.cumsum(is_context_start) - 1
        words = first[is_context_start]
        totals = np.bincount(context_ids, counts)
        n_successors = np.bincount(context_ids)
        hot_rows = self.sharding.hot_places(words, second[is_context_start])
        totals[hot_rows >= 0], n_successors[hot_rows >= 0] = (
            self.sharding.hot.to_numpy()[hot_rows[hot_rows >= 0]].T
        )

        bigram_weights = [
            (totals - DISCOUNT) / self.counts[words],
            DISCOUNT * n_successors / totals,
        ]
        trigram_codes = [trie.quantise((counts - DISCOUNT) / totals[context_ids])]
        codes = [
            [],
            [trie.quantise(weights)[context_ids] for weights in bigram_weights],
            trigram_codes,
        ]
        trie.save(trie.build([first, second, third], codes), self._file(3, shard))

        # Hot contexts span many shards, so only shard 0 reports them to avoid double counting.
        words = words[hot_rows < 0]
        if shard == 0:
            words = np.append(words, self.sharding.hot.index.to_numpy(np.int64) >> 32)
        shards, paths, inverse = self.sharding.route([words])
        return messages(1, _NO_BLOCK, shards, [*paths, np.bincount(inverse)])

    def _build_word_shard(
        self, shard: int, words: np.ndarray, n_successors: np.ndarray
    ) -> None:
        backoffs = trie.quantise(DISCOUNT * n_successors / self.counts[words])
        trie.save(trie.build([words], [[backoffs]]), self._file(1, shard))

    def _add_up(self, blocks: pa.Table, responses: pa.Table) -> pa.Table:
        """Score a block, recomputing its routing to align the responses with its tokens."""
        (block,) = iter_blocks(blocks.to_batches())
        responses = responses.sort_by([("depth", "ascending"), ("shard", "ascending")])
        codes, _ = get_string_buffers(responses["packed"])
        windows = get_token_windows(block)
        lengths = block["lengths"].flatten().to_numpy()
        doc_starts = lengths_to_offsets(lengths)[:-1]

        _, (words,), prev_word_indices = self.sharding.route(windows[:1])
        counts = self.counts[words][np.roll(prev_word_indices, -1)]
        smoothed_total = self.counts.n_tokens + PSEUDO_COUNT * (self.counts.n_words + 1)
        unigram_probs = (counts + PSEUDO_COUNT) / smoothed_total

        trigram_indices = self.sharding.route(windows)[2]
        mass, backoff, next_mass = (
            codes[len(words) :].reshape(-1, 3).take(trigram_indices, axis=0).T
        )
        bigram_probs = (
            trie.PROBABILITY_CODEBOOK[mass]
            + trie.PROBABILITY_CODEBOOK[codes[prev_word_indices]] * unigram_probs
        )
        # A token's trigram is the previous token's window, except at the start of a document.
        backoff = np.roll(backoff, 1)
        mass = np.roll(next_mass, 1)
        backoff[doc_starts], mass[doc_starts] = trie.CERTAIN, trie.IMPOSSIBLE
        trigram_probs = (
            trie.PROBABILITY_CODEBOOK[mass]
            + trie.PROBABILITY_CODEBOOK[backoff] * bigram_probs
        )
        return pa.table(
            {
                "doc_id": block["doc_ids"].flatten(),
                "n_tokens": lengths,
                "n_known": np.add.reduceat(counts > 0, doc_starts, dtype=np.int64),
                "train_tokens": np.full(len(lengths), self.counts.n_tokens),
                "base_score": np.add.reduceat(np.log10(unigram_probs), doc_starts),
                "score": np.add.reduceat(
                    np.log10(trigram_probs.clip(max=1)), doc_starts
                ),
            }
        )


def _fit_and_score(
    docs: DataFrame, is_training: Column, folder: str, shard_tokens: int
) -> tuple[TrigramModel, DataFrame]:
    spark = docs.sparkSession
    with stored_meanwhile(word_blocks(docs, is_training), "words") as blocks:
        vocabulary, n_partitions = build_vocabulary(blocks)
        vocabulary = write_table(vocabulary, f"{folder}/vocabulary")
        blocks = stored(apply_vocabulary(blocks, vocabulary, n_partitions), "tokens")
    counts = WordCounts.of(vocabulary)
    sharding = plan_sharding(blocks, counts, n_partitions, shard_tokens)
    model = TrigramModel(folder, counts, sharding)

    tasks = _Tasks.of(model, spark)
    trigram_output = tasks.learned_from(tasks.questions(blocks, 3), 3)
    successor_counts = trigram_output.where("depth = 1")
    unigram_output = tasks.learned_from(
        tasks.questions(blocks, 1).union(successor_counts), 1
    )
    sharding_json = json.dumps(
        [list(sharding.shards.items()), sharding.hot.to_dict("split")]
    )
    write_text(spark, f"{folder}/sharding.json", sharding_json)
    return model, tasks.scores(
        blocks, unigram_output.union(trigram_output.where("depth = 3"))
    )


def fit(docs: DataFrame, folder: str, shard_tokens: int = SHARD_TOKENS) -> TrigramModel:
    """Train on all texts. `folder` must be new and accessible to Spark and pyarrow in all tasks."""
    return _fit_and_score(docs, F.lit(True), folder, shard_tokens)[0]


def fit_and_score(
    docs: DataFrame, is_training: Column, shard_tokens: int = SHARD_TOKENS
) -> DataFrame:
    """Train on the rows where `is_training` is true and score all rows in the same exchange."""
    return _fit_and_score(
        docs, is_training, scratch_path(docs.sparkSession, "model"), shard_tokens
    )[1]
