"""Self-join a corpus on the Jaccard similarity of word n-grams, using MinHash LSH banding.

1. Exact duplicates are collapsed into one representative with a copy count.
2. Representatives are shuffled by band hash. Those that share a bucket are candidates.
3. Candidates are partitioned into bounded-size blocks by the smallest id they share a bucket with.
   A text is sent to every block pair in which it has a candidate match, usually just one.
4. Each task verifies a block pair on the full n-gram sets. It returns each text's link count and
   enough links to preserve connectivity, never the full list of pairs.
5. The connected components of the link graph are the near-duplicate clusters.

Bucket sizes are not capped: a huge bucket's quadratic work is spread over many block pairs.

Words are lowercased and split on whitespace. A text with fewer than n words is a single n-gram.
Null is treated as empty, so all texts without words are duplicates of each other. Repeated rows
count as ordinary duplicates. Only `doc_id` and `text` are read, and rows with a null `doc_id` are
ignored. Empty input produces no rows. Long texts are compared in full and must fit in task memory.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.llm.batches import mark_run_starts, make_text_udf
from stocktake.llm.components import connected_components
from stocktake.llm.frames import (
    can_broadcast,
    reduce_partitions,
    stored,
    materialize_compacted,
    with_lookup,
)
from stocktake.llm.minhash import Banding, compute_jaccard_similarities
from stocktake.operators.common import salted_join
from stocktake.operators.key_filters import KeySet

# Approximate upper limits on the number of n-grams and texts per block.
BLOCK_GRAMS = 400_000
BLOCK_TEXTS = 1_500

# Size of one shuffled (text, band) row.
_BAND_BYTES = 24


def _compute_sketches(texts: DataFrame, banding: Banding, n: int) -> DataFrame:
    sketch_udf = make_text_udf(
        partial(banding.sketch, n=n), "size long, buckets array<long>", 2**18
    )
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    sketches = texts.select("doc_id", digest, sketch_udf("text").alias("sketch"))
    return stored(sketches.select("doc_id", "digest", "sketch.*"), "sketches")


def _deduplicate_sketches(sketches: DataFrame, band_bytes: int) -> DataFrame:
    representatives = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"),
        F.count("*").alias("copies"),
        *[F.any_value(name).alias(name) for name in ("size", "buckets")],
    )
    return materialize_compacted(representatives, "originals", band_bytes)


def _find_candidates(representatives: DataFrame, band_bytes: int) -> DataFrame:
    """Return representatives with shared `buckets`; `leader` is the smallest id in those buckets."""
    members = representatives.select(
        "doc_id", "size", "copies", F.explode("buckets").alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.min("doc_id").alias("leader"), F.count("*").alias("n")
    )
    shared_buckets = materialize_compacted(
        buckets.filter("n > 1").drop("n"), "shared-buckets", band_bytes
    )
    candidates = (
        with_lookup(members, shared_buckets, ["bucket"], spread_by=["doc_id"])
        .groupBy("doc_id", "size", "copies")
        .agg(F.min("leader").alias("leader"), F.collect_list("bucket").alias("buckets"))
    )
    return materialize_compacted(candidates, "candidates", band_bytes)


def _assign_blocks(candidates: DataFrame) -> DataFrame:
    """Add a `block` id per `leader`, hash-splitting oversized groups into multiple blocks."""
    load_factor = F.greatest(F.sum("size") / BLOCK_GRAMS, F.count("*") / BLOCK_TEXTS)
    oversized_groups = (
        candidates.groupBy("leader")
        .agg(F.ceil(load_factor).alias("parts"))
        .filter("parts > 1")
    )
    oversized_groups = materialize_compacted(oversized_groups, "crowds")
    joined = with_lookup(
        candidates, oversized_groups, ["leader"], "left", spread_by=["doc_id"]
    )
    salt = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    return joined.withColumn("block", F.xxhash64("leader", salt))


def _find_partner_blocks(assignments: DataFrame, band_bytes: int) -> DataFrame:
    """For each (`bucket`, `block`), collect the blocks of the bucket's other texts as `partners`.

    Only block ids are paired, and the join is salted to spread hot buckets over several tasks.
    """
    bucket_blocks = reduce_partitions(
        assignments.groupBy("bucket", "block").count(), band_bytes
    )
    partner_blocks = bucket_blocks.selectExpr("bucket", "block AS partner")
    partners = (
        reduce_partitions(
            salted_join(bucket_blocks, partner_blocks, ["bucket"], spread_by=["block"]),
            band_bytes,
        )
        .filter("block <> partner OR count > 1")
        .groupBy("bucket", "block")
        .agg(F.sort_array(F.collect_list("partner")).alias("partners"))
    )
    return reduce_partitions(partners, band_bytes)


def _pair_candidates_with_blocks(candidates: DataFrame, band_bytes: int) -> DataFrame:
    """Return one row per candidate and `partner` block that it shares a bucket with."""
    assignments = _assign_blocks(candidates).select(
        "doc_id", "copies", "block", F.explode("buckets").alias("bucket")
    )
    candidate_blocks = (
        reduce_partitions(
            assignments.join(
                _find_partner_blocks(assignments, band_bytes), ["bucket", "block"]
            ),
            band_bytes,
        )
        .groupBy("doc_id", "copies", "block")
        .agg(F.array_distinct(F.flatten(F.collect_set("partners"))).alias("partners"))
        .select("doc_id", "copies", "block", F.explode("partners").alias("partner"))
    )
    return materialize_compacted(candidate_blocks, "meetings", band_bytes)


def _find_min_connected_ids(
    adjacency: np.ndarray, ids: np.ndarray, left: slice, right: slice
) -> np.ndarray:
    """Return the smallest id in each text's connected component, given `left`-`right` links."""
    order = np.argsort(ids)
    labels = np.argsort(order).astype(np.int32)
    previous_labels = None
    while not np.array_equal(labels, previous_labels):
        previous_labels = labels.copy()
        for side, other_side, links in (
            (left, right, adjacency),
            (right, left, adjacency.T),
        ):
            min_neighbor_labels = np.where(links, labels[other_side], len(ids)).min(
                axis=1
            )
            labels[side] = np.minimum(labels[side], min_neighbor_labels)
        labels = labels[order[labels]]
    return ids[order[labels]]


def _verify_block_pair(texts: pa.Table, n: int, threshold: float) -> pa.Table:
    """Compare all pairs of texts within one block, or across two blocks, by Jaccard similarity."""
    blocks = texts["block"].to_numpy()
    ids = texts["doc_id"].to_numpy()
    order = np.lexsort([ids, blocks])
    order = order[mark_run_starts(ids[order])]
    ids = ids[order]
    copies = texts["copies"].to_numpy()[order]
    left = slice(0, np.count_nonzero(blocks[order] == blocks.min()))
    right = slice(left.stop % len(ids), len(ids))
    adjacency = (
        compute_jaccard_similarities(
            texts["text"].take(order).combine_chunks(), left, right, n
        )
        >= threshold
    )
    if left == right:
        np.fill_diagonal(adjacency, False)
    link_counts = np.zeros(len(ids), np.int64)
    link_counts[left], link_counts[right] = (
        adjacency @ copies[right],
        adjacency.T @ copies[left],
    )
    return pa.table(
        {
            "node": ids,
            "root": _find_min_connected_ids(adjacency, ids, left, right),
            "links": link_counts,
        }
    )


def _join_texts(candidate_blocks: DataFrame, texts: DataFrame) -> DataFrame:
    """Join candidates to their texts, by broadcast if possible, else prefiltering texts by id."""
    if can_broadcast(candidate_blocks):
        return texts.join(F.broadcast(candidate_blocks), "doc_id")
    return (
        KeySet(candidate_blocks.select("doc_id"))
        .thin(texts)
        .join(candidate_blocks, "doc_id")
    )


def _verify_candidates(
    texts: DataFrame, candidate_blocks: DataFrame, n: int, threshold: float
) -> DataFrame:
    """Return each linked `node` with its `links` count and component `root`, per block pair."""
    pair_key = [
        F.least("block", "partner").alias("low"),
        F.greatest("block", "partner").alias("high"),
    ]
    verified = (
        _join_texts(candidate_blocks, texts)
        .select(*pair_key, "block", "doc_id", "copies", "text")
        .groupBy("low", "high")
        .applyInArrow(
            lambda table: _verify_block_pair(table, n, threshold),
            "node long, root long, links long",
        )
    )
    return stored(verified.filter("links > 0"), "links")


def cluster_near_duplicates(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.9999,
    max_hashes: int = 192,
) -> DataFrame:
    """Return each row's `doc_id`, cluster (`class_id`) and number of similar rows (`n_links`).

    Rows are linked if their similarity is at least `threshold`. A cluster is a connected component,
    identified by its smallest `doc_id`. There are no false positives. A pair exactly at the
    threshold is found with probability `recall`, and the false negative rate drops rapidly above it.
    """
    texts = docs.dropna(subset="doc_id").select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")
    )
    banding = Banding.for_recall(threshold, recall, max_hashes)
    sketches = _compute_sketches(texts, banding, n)
    bytes_per_text = banding.bands * _BAND_BYTES
    representatives = _deduplicate_sketches(
        sketches, band_bytes := bytes_per_text * sketches.count()
    )
    candidates = _find_candidates(representatives, band_bytes)
    links = _verify_candidates(
        texts,
        _pair_candidates_with_blocks(candidates, bytes_per_text * candidates.count()),
        n,
        threshold,
    )
    roots = connected_components(links.filter("root < node").select("node", "root"))

    clusters = (
        representatives.selectExpr("digest", "doc_id AS node", "copies")
        .join(links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(roots, "node", "left")
        .selectExpr(
            "digest", "nvl(root, node) AS root", "copies - 1 + nvl(links, 0) AS links"
        )
        .filter("links > 0")
    )
    clusters = materialize_compacted(clusters, "classes")
    members = with_lookup(sketches, clusters, ["digest"], "left", spread_by=["doc_id"])
    return members.selectExpr(
        "doc_id", "nvl(root, doc_id) AS class_id", "nvl(links, 0) AS n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep only the row with the smallest `doc_id` in each cluster, leaving it unchanged.

    Duplicates are filtered out during the scan, so the retained texts are not shuffled.
    """
    root_counts = (
        cluster_near_duplicates(docs, n, threshold)
        .filter("n_links > 0")
        .groupBy("doc_id")
        .agg(F.count_if(F.col("doc_id") == F.col("class_id")).alias("firsts"))
    )
    duplicate_ids = materialize_compacted(root_counts.filter("firsts <> 1"), "surplus")
    keyed_docs = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("doc"))
    unique_docs = (
        KeySet(duplicate_ids.select("doc_id")).drop(keyed_docs).select("doc.*")
    )
    repeated_root_ids = duplicate_ids.filter("firsts > 1").select("doc_id")
    if repeated_root_ids.isEmpty():
        return unique_docs
    repeated_root_docs = (
        KeySet(repeated_root_ids).keep(keyed_docs).withColumn("text", F.col("doc.text"))
    )
    return unique_docs.union(
        repeated_root_docs.dropDuplicates(["doc_id", "text"]).select("doc.*")
    )
