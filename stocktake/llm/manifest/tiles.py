"""Binary Merkle trees, one per group, built from ranked nodes several levels per shuffle.

A tile is an array of adjacent nodes, keyed by group and by the high bits of their ranks. Each tile
is reduced within a single row, and its top hash becomes a node of the next tier. Nodes are paired
from the left, and an unpaired node is hashed alone, until only the root of the tree remains.

A proof path runs from a node towards the root. Each step holds the sibling digests to the `left`
and `right` of the node; at least one of them is empty.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktake.llm.frames import materialize_compacted
from stocktake.llm.manifest.bitmaps import collect_by_slot

TILE_LEVELS = 8

EMPTY_PATH_SQL = "CAST(array() AS array<struct<left: string, right: string>>)"


def _hash_parent_level(nodes: Column) -> Column:
    left_indices = F.sequence(F.lit(0), F.size(nodes) - 1, F.lit(2))
    return F.transform(
        left_indices,
        lambda i: F.sha2(F.concat_ws("", F.get(nodes, i), F.get(nodes, i + 1)), 256),
    )


def _build_tiles(nodes: DataFrame) -> DataFrame:
    """Group nodes into tiles and compute each tile's `levels`, from its slots up to its `top`."""

    def append_parent_level(levels: Column, _: Column) -> Column:
        last_level = F.element_at(levels, -1)
        # If tile 0 reduces to a single node early, it is not full and so holds the entire tree.
        is_root = (F.col("tile") == 0) & (F.size(last_level) == 1)
        return F.when(is_root, levels).otherwise(
            F.concat(levels, F.array(_hash_parent_level(last_level)))
        )

    slot = (F.col("rank") % 2**TILE_LEVELS).cast("int")
    initial_levels = F.array("slots").cast("array<array<string>>")
    return (
        nodes.groupBy("group", F.shiftright("rank", TILE_LEVELS).alias("tile"))
        .agg(collect_by_slot(slot, "digest", 2**TILE_LEVELS).alias("slots"))
        .withColumn(
            "levels",
            F.aggregate(
                F.array_repeat(F.lit(0), TILE_LEVELS),
                initial_levels,
                append_parent_level,
            ),
        )
        .selectExpr("group", "tile", "levels", "element_at(levels, -1)[0] AS top")
    )


def build_tiers(nodes: DataFrame, max_group_size: int) -> list[DataFrame]:
    """Build and materialize the tiers of tiles over (`group`, `rank`, `digest`) rows, lowest first.

    The last tier has one tile per group, whose `top` is the root of that group's tree.
    """
    tiers = [materialize_compacted(_build_tiles(nodes), "tiles")]
    while max_group_size > 2 ** (TILE_LEVELS * len(tiers)):
        tile_roots = tiers[-1].selectExpr("group", "tile AS rank", "top AS digest")
        tiers.append(materialize_compacted(_build_tiles(tile_roots), "tiles"))
    return tiers


def build_proof_path(rank: Column) -> Column:
    """Build the proof path of the node at `rank` from its tile's `levels` and `above` columns."""

    def build_step(level: int) -> Column:
        slot = F.shiftright(rank % 2**TILE_LEVELS, level).cast("int")
        sibling = F.coalesce(
            F.get(F.get("levels", level), slot.bitwiseXOR(1)), F.lit("")
        )
        sides = {"left": slot % 2 == 1, "right": slot % 2 == 0}
        return F.struct(
            *[
                F.when(cond, sibling).otherwise("").alias(side)
                for side, cond in sides.items()
            ]
        )

    steps = F.array(*map(build_step, range(TILE_LEVELS)))
    return F.concat(F.slice(steps, 1, F.array_size("levels") - 1), "above")


def build_node_paths(tiles: DataFrame) -> DataFrame:
    """Explode tiles that have an `above` path into `group`, `rank` and `path` per bottom node."""

    def build_node(_: Column, slot: Column) -> Column:
        rank = F.shiftleft("tile", TILE_LEVELS) + slot
        return F.struct(rank.alias("rank"), build_proof_path(slot).alias("path"))

    passthrough_cols = [
        name for name in tiles.columns if name not in ("tile", "levels", "top", "above")
    ]
    return tiles.select(
        *passthrough_cols, F.inline(F.transform(F.col("levels")[0], build_node))
    )


def propagate_paths(tiers: list[DataFrame], roots: DataFrame) -> DataFrame:
    """Return the lowest tiles with their `above` paths, given the `path` of each `group`'s root.

    Other columns of `roots` are propagated too. Each join matches a tile to exactly one node.
    """
    nodes = roots.withColumn("rank", F.lit(0).cast("long"))
    for tier in reversed(tiers):
        tile_roots = nodes.withColumnsRenamed({"rank": "tile", "path": "above"})
        tiles = tier.join(tile_roots, ["group", "tile"])
        if tier is not tiers[0]:
            nodes = build_node_paths(tiles)
    return tiles


def fold(digest: Column | str, path: Column | str) -> Column:
    """Hash `digest` along a proof path. The result is the root if the proof is valid for it."""
    return F.aggregate(
        path,
        digest,
        lambda acc, step: F.sha2(F.concat(step["left"], acc, step["right"]), 256),
    )
