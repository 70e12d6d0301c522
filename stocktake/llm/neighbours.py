"""Approximate nearest neighbour search by Euclidean distance, using multiprobe p-stable LSH.

The index stores every vector with its bucket in each hash table, plus a bucket directory. Buckets
are partitioned into cells of bounded size, and oversized buckets are split across as many cells as
needed. Each query's probes are computed once and looked up in the directory, so the query is only
routed to the cells of buckets that exist. Each cell reranks its candidates by exact distance, and
the per-cell top k are merged. Queries with fewer than k results fall back to an exact scan.

Only `vec_id` and `embedding` are read. A row is dropped if its id is null, or its vector is null,
all zeros, or contains a null or non-finite value. Only vectors of the same dimension are compared.
Rows are deduplicated by id. Ties are broken by the smaller id, and a query never matches its own
id. An empty index or an empty query table produces no rows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import repeat
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stocktake.llm.batches import make_list_array, lengths_to_offsets, concat_ranges
from stocktake.llm.frames import (
    reduce_partitions,
    stored,
    materialize_compacted,
    with_lookup,
)
from stocktake.llm.stable_hashing import HashFamily, HashTables, tune_hash_family

# Per-task budget of vector components, applied separately to the index and to the queries.
NUMBERS_PER_TASK = 2**22

_VECTORS_PER_SLICE = 512
_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_VECTOR_COST_SQL = "greatest(size(embedding), 32)"


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return one valid vector per id. Float32 is preserved for shuffles; distances use float64."""
    is_float32 = df.select("embedding").dtypes[0][1] == "array<float>"
    vector = F.col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_finite = F.forall(vector, lambda x: F.abs(x) < float("inf"))
    valid_df = df.where(is_finite & F.exists(vector, lambda x: x != 0)).dropna(
        subset="vec_id"
    )
    return valid_df.groupBy(F.expr("bigint(vec_id) AS vec_id")).agg(
        F.min(vector).alias("embedding")
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return (
        pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1).astype(np.float64)
    )


def _hash_to_buckets(family: HashFamily, method: Callable) -> Column:
    """Hash `embedding` to an array of bucket keys using the given `HashTables` method."""

    def hash_slice(vectors: pa.Array) -> pa.Array:
        dims = pc.list_value_length(vectors).to_numpy()
        chunks = []
        for dim in np.unique(dims):
            keys = method(
                family.tables(int(dim)), _to_matrix(vectors.filter(dims == dim))
            )
            chunks.append(
                make_list_array(keys.ravel(), np.full(len(keys), keys[0].size))
            )
        return pa.concat_arrays(chunks).take(
            np.argsort(np.argsort(dims, kind="stable"))
        )

    @F.arrow_udf("array<long>")
    def buckets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _VECTORS_PER_SLICE):
                yield hash_slice(batch.slice(start, _VECTORS_PER_SLICE))

    return buckets("embedding")


def _iter_candidates(queries: pa.Table, cell: pa.Table) -> Iterator[np.ndarray]:
    """For each query, yield the row indices of the cell's distinct vectors in its `buckets`."""
    bucket_codes, bucket_keys = pd.factorize(cell["bucket"].to_numpy())
    _, first_rows, vector_codes = np.unique(
        cell["vec_id"].to_numpy(), return_index=True, return_inverse=True
    )
    directory = pd.Index(bucket_keys)
    members = first_rows[vector_codes[np.argsort(bucket_codes, kind="stable")]]
    sizes = np.bincount(bucket_codes)
    offsets = lengths_to_offsets(sizes)
    for probes in queries["buckets"]:
        probed = directory.get_indexer(probes.values.to_numpy())
        probed = probed[probed >= 0]
        yield pd.unique(members[concat_ranges(offsets[probed], sizes[probed])])


def _find_top_k_in_cell(k: int, queries: pa.Table, cell: pa.Table) -> pa.Table:
    """Return each query's k nearest candidates. Without `buckets`, every row is a candidate."""
    if not len(queries) or not len(cell):
        return _NEIGHBOUR_SCHEMA.empty_table()
    ids = cell["vec_id"].to_numpy()
    vectors = _to_matrix(cell["embedding"])
    is_probing = "buckets" in queries.column_names
    candidates = (
        _iter_candidates(queries, cell) if is_probing else repeat(np.arange(len(ids)))
    )
    results = []
    query_vectors = _to_matrix(queries["embedding"])
    for query_id, query_vector, rows in zip(
        queries["vec_id"].to_numpy(), query_vectors, candidates
    ):
        rows = rows[ids[rows] != query_id]
        diffs = vectors.take(rows, axis=0)
        diffs -= query_vector
        distances = np.sqrt(np.square(diffs, out=diffs).sum(axis=1))
        if len(rows) > k:
            within_cutoff = distances <= np.partition(distances, k - 1)[k - 1]
            rows = rows[within_cutoff]
            distances = distances[within_cutoff]
        top_k = np.lexsort([ids[rows], distances])[:k]
        results.append(
            (np.full(len(top_k), query_id), ids[rows[top_k]], distances[top_k])
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], _NEIGHBOUR_SCHEMA
    )


def _find_nearest(
    queries: DataFrame, vectors: DataFrame, n_tiles: int, k: int
) -> DataFrame:
    """Cogroup queries and vectors by `cell`, `block` and dimension, then merge the top-k results."""

    def group_by_tile(df: DataFrame) -> GroupedData:
        tile = F.struct("cell", "block", F.size("embedding")).cast("string")
        # Fix the partition count so AQE does not coalesce tiles that are small but slow to compute.
        partitioned = df.withColumn("tile", tile).repartition(
            min(4 * n_tiles, 2**20), "tile"
        )
        return partitioned.select(
            *[F.col(name).alias(name) for name in partitioned.columns]
        ).groupBy("tile")

    neighbours = (
        group_by_tile(queries)
        .cogroup(group_by_tile(vectors))
        .applyInArrow(
            lambda block, cell: _find_top_k_in_cell(k, block, cell),
            from_arrow_schema(_NEIGHBOUR_SCHEMA),
        )
    )
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy("score", "vec_id")
    )
    ranked = neighbours.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked.where(F.col("rank") <= k).distinct()


def _estimate_task_count(vectors: DataFrame, copies: int = 1) -> int:
    return ceil(
        copies
        * (vectors.selectExpr(f"sum({_VECTOR_COST_SQL})").first()[0] or 1)
        / NUMBERS_PER_TASK
    )


def _assign_partition(shares: Column | int, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "vec_id"), F.lit(shares))


def _explode_partitions(shares: Column | int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(shares) - 1))


def _search_exact(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """Run a blockwise brute-force search for a small query set. Expects materialized inputs."""
    n_cells = max(
        _estimate_task_count(vectors),
        vectors.sparkSession.sparkContext.defaultParallelism,
    )
    n_blocks = _estimate_task_count(queries)
    queries = queries.select(
        "*",
        _assign_partition(n_blocks, 0).alias("block"),
        _explode_partitions(n_cells).alias("cell"),
    )
    vectors = vectors.select(
        "*",
        _assign_partition(n_cells, 1).alias("cell"),
        _explode_partitions(n_blocks).alias("block"),
    )
    return _find_nearest(queries, vectors.drop("keys"), n_cells * n_blocks, k)


@dataclass(frozen=True)
class VectorIndex:
    """LSH index: materialized `rows` of `vec_id`, `embedding` and bucket `keys`, plus a `directory`.

    The directory holds the `size` of each `bucket` and the number of `parts` it is split into.
    A bucket's parts are assigned to consecutive cells, out of `cells` in total.
    """

    family: HashFamily
    rows: DataFrame
    directory: DataFrame
    cells: int

    def search(self, queries: DataFrame, k: int = 10) -> DataFrame:
        """Return the approximate top k: `query_id`, 1-based `rank`, `vec_id` and distance as `score`."""
        queries = materialize_compacted(_select_valid_vectors(queries), "queries")
        neighbours = stored(self._probe(queries, k), "neighbours")
        complete_ids = neighbours.where(F.col("rank") == k).select("query_id")
        incomplete = materialize_compacted(
            queries.join(complete_ids.toDF("vec_id"), "vec_id", "left_anti"), "short"
        )
        if incomplete.isEmpty():
            return neighbours
        return neighbours.join(complete_ids, "query_id", "left_semi").unionByName(
            _search_exact(incomplete, self.rows, k)
        )

    def visits(self, queries: DataFrame) -> DataFrame:
        """Return the probed `buckets` and estimated number of `candidates` per query and `cell`."""
        bucket = F.explode(_hash_to_buckets(self.family, HashTables.probes)).alias(
            "bucket"
        )
        probes = queries.select(
            "vec_id", F.expr(f"{_VECTOR_COST_SQL} AS weight"), bucket
        )
        return (
            with_lookup(probes, self.directory, ["bucket"], spread_by=["vec_id"])
            .withColumn("part", _explode_partitions(F.col("parts")))
            .groupBy("vec_id", "weight", self._cell(F.col("part")).alias("cell"))
            .agg(
                F.collect_list("bucket").alias("buckets"),
                F.expr("sum(size / parts) candidates"),
            )
        )

    def _cell(self, part: Column) -> Column:
        return (F.pmod(F.xxhash64("bucket"), F.lit(self.cells)) + part) % self.cells

    def _probe(self, queries: DataFrame, k: int) -> DataFrame:
        """Search the probed buckets, splitting each cell's queries into `blocks` that fit a task."""
        routes = materialize_compacted(self.visits(queries), "visits")
        n_blocks = F.ceil(F.sum(F.col("weight") + F.size("buckets")) / NUMBERS_PER_TASK)
        probed_cells = materialize_compacted(
            routes.groupBy("cell").agg(n_blocks.alias("blocks")), "visited"
        )
        cell_queries = with_lookup(routes, probed_cells, ["cell"], spread_by=["vec_id"])
        cell_queries = cell_queries.join(queries, "vec_id").withColumn(
            "block", _assign_partition(F.col("blocks"), 0)
        )

        entries = self.rows.select(
            "vec_id", "embedding", F.explode("keys").alias("bucket")
        )
        split_buckets = self.directory.where("parts > 1").drop("size")
        entries = with_lookup(
            entries, split_buckets, ["bucket"], "left", spread_by=["vec_id"]
        )
        entries = entries.withColumn(
            "cell", self._cell(_assign_partition(F.expr("nvl(parts, 1)"), 1))
        )
        cell_entries = with_lookup(
            entries, probed_cells, ["cell"], spread_by=["vec_id"]
        )
        n_tiles = probed_cells.agg(F.sum("blocks")).first()[0] or 1
        return _find_nearest(
            cell_queries,
            cell_entries.withColumn("block", _explode_partitions(F.col("blocks"))),
            n_tiles,
            k,
        )


def build_index(
    df: DataFrame,
    k: int = 10,
    recall: float = 0.98,
    n_tables: int = 4,
    n_probes: int = 512,
    tuning_queries: int = 200,
) -> VectorIndex:
    """Index every vector in hash tables tuned for the target `recall` of the k nearest neighbours.

    Tuning samples `tuning_queries` vectors by hash and finds their exact neighbours among all rows.
    A search shuffles each vector once per table, so few tables with many probes are cheapest.
    """
    vectors = stored(_select_valid_vectors(df), "vectors")
    sample = stored(
        vectors.orderBy(F.hash("vec_id"), "vec_id").limit(tuning_queries), "tuning"
    )
    pairs = (
        _search_exact(sample, vectors, k)
        .join(sample.toDF("query_id", "query"), "query_id")
        .hint("broadcast")
        .join(vectors, "vec_id")
        .select("query", "embedding")
    )
    family = tune_hash_family(
        reduce_partitions(pairs).collect(), recall, n_tables, n_probes
    )
    indexed = stored(
        vectors.withColumn("keys", _hash_to_buckets(family, HashTables.keys)), "index"
    )

    n_cells = max(
        _estimate_task_count(indexed, n_tables),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    max_part_size = max(indexed.count() * n_tables / n_cells / 4, 1)
    directory = (
        indexed.select(F.explode("keys").alias("bucket"))
        .groupBy("bucket")
        .agg(
            F.count("*").alias("size"),
            F.least(F.ceil(F.count("*") / max_part_size), F.lit(n_cells)).alias(
                "parts"
            ),
        )
    )
    return VectorIndex(
        family, indexed, materialize_compacted(directory, "buckets"), n_cells
    )
