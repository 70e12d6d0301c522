"""Merkle tree manifest of a corpus: a root hash over all rows and an inclusion proof for each.

A row's leaf hash is the SHA-256 of its fields, each encoded as `-` if null and otherwise as its
length in UTF-8 bytes, a colon and its text. The leaves of a group, ordered by `doc_id`, form a
Merkle tree with a `subroot`. The subroots, ordered by group with nulls first, form a top-level tree
with the `root`. Digests are lowercase hex strings and are hashed in that form.

Rows are never sorted: `bitmaps` computes the rank of each leaf, and `tiles` builds the levels from
those ranks. Texts are hashed before any shuffle, and proofs are assembled after the last one.

Empty and very long texts get no special handling, and unused columns are not read. Leaves are
deduplicated by group and id: identical rows share one leaf, and among conflicting rows the smallest
leaf hash is kept, so the others fail verification. Rows with a null `doc_id` have no rank and also
fail. The manifest of an empty table has no root, and no row verifies against it.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.llm.frames import (
    reduce_partitions,
    numbered,
    stored_meanwhile,
    write_table,
)
from stocktake.llm.manifest import tiles
from stocktake.llm.manifest.bitmaps import explode_index, build_rank_index, with_rank
from stocktake.operators.common import with_column_computed_once
from stocktake.sources.paths import read_text, write_text
from stocktake.sources.scratch import scratch_path

DEFAULT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_SUMMARY_FILENAME = "manifest.json"


def _quote_column(name: str) -> Column:
    return F.col("`" + name.replace("`", "``") + "`")


def hash_leaf(fields: Sequence[str] = DEFAULT_FIELDS) -> Column:
    """Return the SHA-256 leaf hash of the given fields of a row."""
    values = [_quote_column(name).cast("string") for name in fields]
    prefixed = [
        F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
        for value in values
    ]
    return F.sha2(F.concat(*[F.coalesce(value, F.lit("-")) for value in prefixed]), 256)


def hash_proof(proof: Column | str) -> Column:
    """Return the SHA-256 of a proof's sibling hashes, concatenated from leaf to root."""
    siblings = F.transform(proof, lambda step: F.concat(step["left"], step["right"]))
    return F.sha2(F.array_join(siblings, ""), 256)


def _build_leaves(docs: DataFrame, fields: Sequence[str], group_by: str) -> DataFrame:
    # Wrap the group in a struct to make it a null-safe join key.
    group = F.struct(_quote_column(group_by).alias("value")).alias("group")
    return docs.select(
        group, F.expr("bigint(doc_id) AS id"), hash_leaf(fields).alias("digest")
    )


def _get_leaf(rank: Column) -> Column:
    """Return the leaf hash at `rank`. The row must have the `levels` of the leaf's tile."""
    return F.get(F.get("levels", 0), (rank % 2**tiles.TILE_LEVELS).cast("int"))


@dataclass(frozen=True)
class Manifest:
    """The Merkle `root` of a corpus and the `folder` holding the tables used to build proofs."""

    folder: str
    root: str | None
    fields: Sequence[str]
    group_by: str

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Manifest":
        """Load a completed manifest that `build_manifest` wrote to `folder`."""
        summary = read_text(spark, f"{folder}/{_SUMMARY_FILENAME}")
        if summary is None:
            raise FileNotFoundError(f"There is no finished manifest in {folder}")
        return cls(folder, **json.loads(summary))

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify arbitrary rows against the manifest, producing one result per row.

        Returns `doc_id`, the `leaf` and `subroot` recorded for its id and group, the `root`, and
        the inclusion `proof` of that leaf. `folded_root` is the root recomputed from the proof and
        the row's current content, and `verified` is whether it matches `root`. A row that is not
        in the manifest has only its id, the root and false. Use `missing` to find deleted rows.
        """
        read_parquet = docs.sparkSession.read.parquet
        ranked = with_rank(
            _build_leaves(docs, self.fields, self.group_by),
            read_parquet(f"{self.folder}/index"),
        )
        rank = F.col("rank")
        root = F.lit(self.root).cast("string")
        # Salt unranked rows with nonexistent tile ids to avoid skew in the join.
        salted_tile = -1 - F.pmod(F.xxhash64("id", "digest"), F.lit(2**31))
        tile = F.coalesce(F.shiftright(rank, tiles.TILE_LEVELS), salted_tile)
        joined = ranked.withColumn("tile", tile).join(
            read_parquet(f"{self.folder}/tiles").hint("shuffle_hash"),
            ["group", "tile"],
            "left",
        )
        record = F.struct(
            _get_leaf(rank).alias("leaf"), tiles.build_proof_path(rank).alias("proof")
        )
        return (
            with_column_computed_once(joined, "record", record)
            .withColumn("folded_root", tiles.fold("digest", "record.proof"))
            .select(
                F.col("id").alias("doc_id"),
                "record.leaf",
                "subroot",
                root.alias("root"),
                "record.proof",
                "folded_root",
                F.coalesce(F.col("folded_root") == root, F.lit(False)).alias(
                    "verified"
                ),
            )
        )

    def missing(self, docs: DataFrame) -> DataFrame:
        """Return the `group` and `doc_id` of manifest rows absent from `docs`. Reads no text."""
        recorded = explode_index(docs.sparkSession.read.parquet(f"{self.folder}/index"))
        present = (
            _build_leaves(docs, self.fields, self.group_by)
            .select("group", "id")
            .distinct()
        )
        missing_keys = recorded.join(present, ["group", "id"], "left_anti")
        return missing_keys.selectExpr("group.value AS group", "id AS doc_id")

    def changes_since(self, spark: SparkSession, previous: "Manifest") -> DataFrame:
        """Diff two versions of a corpus using only their manifests.

        Returns `group`, `doc_id`, the `change` ("added", "removed" or "changed"), `old_leaf` and
        `new_leaf`. A row that moved to another group is removed from one and added to the other.
        If the leaf hash includes `doc_id`, tiles with the same top hash in both trees are skipped.
        """
        if (list(self.fields), self.group_by) != (
            list(previous.fields),
            previous.group_by,
        ):
            raise ValueError(
                "Only manifests of the same fields and groups can be compared"
            )
        old = previous._leaves_unlike(spark, self).withColumnRenamed("leaf", "old_leaf")
        new = self._leaves_unlike(spark, previous).withColumnRenamed("leaf", "new_leaf")
        return (
            old.join(new, ["group", "id"], "full")
            .filter("old_leaf IS DISTINCT FROM new_leaf")
            .selectExpr(
                "group.value AS group",
                "id AS doc_id",
                """CASE WHEN old_leaf IS NULL THEN 'added'
                        WHEN new_leaf IS NULL THEN 'removed'
                        ELSE 'changed' END AS change""",
                "old_leaf",
                "new_leaf",
            )
        )

    def _leaves_unlike(self, spark: SparkSession, other: "Manifest") -> DataFrame:
        """Return the `group`, `id` and `leaf` of rows in tiles that have no match in `other`."""
        candidate_tiles = spark.read.parquet(f"{self.folder}/tiles")
        if "doc_id" in self.fields:
            other_tiles = spark.read.parquet(f"{other.folder}/tiles")
            candidate_tiles = candidate_tiles.join(
                other_tiles, ["group", "tile", "top"], "left_anti"
            )
        return (
            explode_index(spark.read.parquet(f"{self.folder}/index"))
            .withColumn("tile", F.shiftright("rank", tiles.TILE_LEVELS))
            .join(candidate_tiles.hint("shuffle_hash"), ["group", "tile"])
            .select("group", "id", _get_leaf(F.col("rank")).alias("leaf"))
        )


def _build_top_tree(subroots: DataFrame) -> tuple[str | None, DataFrame]:
    """Return the Merkle root over (`group`, `subroot`) rows, and the rows with their proof `path`."""
    ranked = numbered(subroots, ["group"], "rank")
    nodes = ranked.selectExpr("0 AS group", "rank", "subroot AS digest")
    tiers = tiles.build_tiers(nodes, ranked.count())
    roots = tiers[-1].selectExpr("group", f"{tiles.EMPTY_PATH_SQL} AS path")
    paths = tiles.build_node_paths(tiles.propagate_paths(tiers, roots)).drop("group")
    return tiers[-1].agg(F.max("top")).first()[0], ranked.join(paths, "rank").drop(
        "rank"
    )


def build_manifest(
    docs: DataFrame,
    folder: str | None = None,
    fields: Sequence[str] = DEFAULT_FIELDS,
    group_by: str = "lang",
) -> Manifest:
    """Write the manifest of `docs` to a new folder, by default under the checkpoint directory."""
    spark = docs.sparkSession
    folder = folder or scratch_path(spark, "manifest")
    raw_leaves = _build_leaves(docs, fields, group_by).filter("id IS NOT NULL")
    deduplicated = raw_leaves.groupBy("group", "id").agg(
        F.min("digest").alias("digest")
    )
    with stored_meanwhile(reduce_partitions(deduplicated), "leaves") as leaves:
        index = write_table(
            reduce_partitions(build_rank_index(leaves)), f"{folder}/index"
        )
        max_group_size = index.agg(F.max(F.element_at("before", -1))).first()[0] or 0
        tiers = tiles.build_tiers(with_rank(leaves, index), max_group_size)
    root, subroots = _build_top_tree(tiers[-1].selectExpr("group", "top AS subroot"))
    write_table(
        reduce_partitions(tiles.propagate_paths(tiers, subroots)), f"{folder}/tiles"
    )
    # Write the summary last as a commit marker, so a partially written manifest cannot be read.
    summary = {"root": root, "fields": list(fields), "group_by": group_by}
    write_text(spark, f"{folder}/{_SUMMARY_FILENAME}", json.dumps(summary))
    return Manifest(folder, **summary)
