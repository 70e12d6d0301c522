"""Compressed bitmaps of each group's ids, used to rank ids without sorting the rows.

A container covers 4,096 ids as 64 words of 64 bits. Only non-empty containers and words are stored,
and `mask` marks which words are present. The popcount directory `before` holds, for each word, the
number of the group's ids that precede it, so a rank lookup takes two popcounts.

Each key covers at most one container of ids, so large groups cause no skew.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktake.llm.frames import materialize_compacted

# Each task sums the sizes of at most 2**DIRECTORY_BITS containers or container ranges.
DIRECTORY_BITS = 13

_CONTAINER_KEY_SQL = "shiftright(id, 12)"
_WORD_BIT_SQL = "shiftleft(1L, int(shiftright(id, 6) & 63))"
_ID_BIT_SQL = "shiftleft(1L, int(id & 63))"


def collect_by_slot(slot: Column | str, value: Column | str, size: int) -> Column:
    """Aggregate values into an array ordered by slot, skipping empty slots. Slots must be unique."""
    slot_maps = F.array(F.map_from_entries(F.collect_list(F.struct(slot, value))))
    slots = F.sequence(F.lit(0), F.lit(size - 1))
    return F.array_compact(
        F.transform(
            slot_maps, lambda slot_map: F.transform(slots, lambda i: slot_map[i])
        )[0]
    )


def _build_containers(ids: DataFrame) -> DataFrame:
    """Build containers by computing partial bitmaps in each task and merging them in the shuffle."""
    words = ids.groupBy("group", F.expr("shiftright(id, 6) AS word")).agg(
        F.expr(f"bit_or({_ID_BIT_SQL}) AS bits")
    )
    slot = F.expr("int(word & 63)")
    return words.groupBy("group", F.expr("shiftright(word, 6) AS key")).agg(
        F.expr("bit_or(shiftleft(1L, int(word & 63))) AS mask"),
        collect_by_slot(slot, "bits", 64).alias("words"),
        F.sum(F.bit_count("bits")).alias("size"),
    )


def _with_offsets(ranges: DataFrame, min_key: int, max_key: int) -> DataFrame:
    """Add `offset`, the exclusive prefix sum of `size` within each group, ordered by `key`.

    Wide key spans are aggregated recursively into coarser ranges.
    """
    is_top_level = max_key - min_key < 2**DIRECTORY_BITS
    ranges = ranges.withColumn(
        "wider", F.lit(0) if is_top_level else F.shiftright("key", DIRECTORY_BITS)
    )
    local_offset = F.sum("size").over(
        Window.partitionBy("group", "wider").orderBy("key")
    ) - F.col("size")
    offset_ranges = ranges.withColumn("offset", local_offset)
    if is_top_level:
        return offset_ranges.drop("wider")
    parent_ranges = ranges.groupBy("group", F.col("wider").alias("key")).agg(
        F.sum("size").alias("size")
    )
    parent_ranges = _with_offsets(
        parent_ranges, min_key >> DIRECTORY_BITS, max_key >> DIRECTORY_BITS
    )
    return (
        offset_ranges.join(
            parent_ranges.selectExpr("group", "key AS wider", "offset AS base"),
            ["group", "wider"],
        )
        .withColumn("offset", F.col("base") + F.col("offset"))
        .drop("wider", "base")
    )


def build_rank_index(ids: DataFrame) -> DataFrame:
    """Build the bitmap rank index from the `group` and `id` columns, which must be non-null."""
    containers = materialize_compacted(_build_containers(ids), "containers")
    min_key, max_key = containers.agg(F.min("key"), F.max("key")).first()
    add_popcount_sql = (
        "(sums, word) -> array_append(sums, element_at(sums, -1) + bit_count(word))"
    )
    prefix_sums_sql = f"aggregate(words, array(offset), {add_popcount_sql})"
    return _with_offsets(containers, min_key or 0, max_key or 0).selectExpr(
        "group", "key AS container", "mask", "words", f"{prefix_sums_sql} AS before"
    )


def with_rank(df: DataFrame, index: DataFrame) -> DataFrame:
    """Add the zero-based `rank` of each `id` within its `group`, or null if it is not indexed."""
    word_index_sql = "bit_count(mask & ~shiftleft(-1L, int(shiftright(id, 6) & 63)))"
    rank_in_word_sql = (
        f"bit_count(get(words, {word_index_sql}) & ~shiftleft(-1L, int(id & 63)))"
    )
    is_indexed_sql = f"(mask & {_WORD_BIT_SQL}) <> 0 AND (get(words, {word_index_sql}) & {_ID_BIT_SQL}) <> 0"
    return (
        df.withColumn("container", F.expr(_CONTAINER_KEY_SQL))
        .join(index.hint("shuffle_hash"), ["group", "container"], "left")
        .selectExpr(
            *df.columns,
            f"if({is_indexed_sql}, before[{word_index_sql}] + {rank_in_word_sql}, NULL) AS rank",
        )
    )


def explode_index(index: DataFrame) -> DataFrame:
    """Decode the bitmaps into one (`group`, `id`, `rank`) row per indexed id, without a shuffle."""

    def explode_set_bits(word_sql: str) -> str:
        return (
            f"posexplode(filter(sequence(0, 63), bit -> bit_get({word_sql}, bit) = 1))"
        )

    return (
        index.selectExpr("*", f"{explode_set_bits('mask')} AS (at, slot)")
        .selectExpr(
            "group",
            "shiftleft(container, 12) + 64 * slot AS first",
            "before[at] AS below",
            f"{explode_set_bits('words[at]')} AS (place, bit)",
        )
        .selectExpr("group", "first + bit AS id", "below + place AS rank")
    )
