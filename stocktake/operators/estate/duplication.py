"""Detect duplicate and near-duplicate data models."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktake.operators.common import salted_join
from stocktake.sources.scratch import checkpoint

FIELD_KEY = ["table_name", "field_name"]

# 2^14 HyperLogLog buckets give a 0.8% standard error and near-exact results at low cardinality.
SKETCH_BITS = 14

# Approximate block size used to split large groups for pairwise joins.
BLOCK_MEMBERS = 500


def estimate_distinct_names(fields: DataFrame) -> DataFrame:
    """Estimate distinct table and field counts per `workspace_id` and overall.

    The overall estimate merges the per-workspace sketches instead of hashing the rows again.
    """
    sketches = fields.groupBy("workspace_id").agg(
        F.count("*").alias("field_count"),
        F.hll_sketch_agg(F.xxhash64("table_name"), SKETCH_BITS).alias("tables"),
        F.hll_sketch_agg(F.xxhash64(*FIELD_KEY), SKETCH_BITS).alias("fields"),
    )
    overall = sketches.agg(
        F.expr("coalesce(sum(field_count), 0) AS field_count"),
        F.hll_union_agg("tables", True).alias("tables"),
        F.hll_union_agg("fields", True).alias("fields"),
    )
    return sketches.unionByName(overall, allowMissingColumns=True).selectExpr(
        "if(workspace_id IS NULL, 'all', 'workspace') AS total_level",
        "workspace_id",
        "field_count",
        "hll_sketch_estimate(tables) AS distinct_tables",
        "hll_sketch_estimate(fields) AS distinct_fields",
    )


def compute_fingerprints(fields: DataFrame) -> DataFrame:
    """Compute each dataset's `field_count` and a 128-bit hash of its set of distinct fields.

    Field hashes are combined with XOR, which avoids sorting or collecting them.
    """
    hash_parts = [F.bit_xor(F.xxhash64(F.lit(seed), *FIELD_KEY)) for seed in (1, 2)]
    return fields.groupBy("dataset_id").agg(
        F.count("*").alias("field_count"), F.array(*hash_parts).alias("fingerprint")
    )


def group_duplicates(fingerprints: DataFrame) -> DataFrame:
    """Group datasets with identical fingerprints, as returned by `compute_fingerprints`.

    Returns one row per dataset with `original_id` (the smallest ID in its group), `copies` (the
    group size) and `field_count`.
    """
    group_keys = ["field_count", "fingerprint"]
    groups = fingerprints.groupBy(*group_keys).agg(
        F.min("dataset_id").alias("original_id"), F.count("*").alias("copies")
    )
    return salted_join(
        fingerprints, groups, group_keys, spread_by=["dataset_id"]
    ).select("dataset_id", "original_id", "copies", "field_count")


def find_similar_pairs(
    groups: DataFrame, fields: DataFrame, threshold: float = 0.8
) -> DataFrame:
    """Find all dataset pairs whose field sets have a Jaccard similarity of at least `threshold`.

    `groups` is the output of `group_duplicates`. The search is exact. It uses one representative
    per duplicate group, compares only those that share one of their rarest fields, and then
    expands the matches to all group members.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    ratio = Fraction(threshold).limit_denominator(10_000)
    members = checkpoint(groups)
    representatives = members.filter("dataset_id = original_id")
    field_sets = checkpoint(
        salted_join(
            fields, representatives, ["dataset_id"], spread_by=FIELD_KEY
        ).select("dataset_id", *FIELD_KEY, "field_count")
    )
    similar_pairs = _count_shared_fields(
        _generate_candidate_pairs(_prefix_filter(field_sets, ratio), ratio), field_sets
    ).filter(f"shared_fields * {ratio.denominator} >= all_fields * {ratio.numerator}")
    identical_pairs = representatives.filter("copies > 1").selectExpr(
        "dataset_id AS a",
        "dataset_id AS b",
        "field_count AS shared_fields",
        "field_count AS all_fields",
    )
    return _expand_to_duplicates(similar_pairs.unionByName(identical_pairs), members)


def _prefix_filter(field_sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Apply the prefix filter of Chaudhuri, Ganti and Kaushik (2006).

    With fields in a global order, rarest first, two similar sets must overlap within the first
    `size - ceil(ratio * size) + 1` fields of each. Fields are bucketed into a bounded number of
    tiers, so finding the cutoff never sorts all of a dataset's fields in a single task.
    """
    shared = (
        field_sets.groupBy(*FIELD_KEY)
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    tiered_fields = checkpoint(
        salted_join(field_sets, shared, FIELD_KEY, spread_by=["dataset_id"]).withColumn(
            "tier",
            F.expr(
                "int(4 * log2(holders)) * 256 + pmod(hash(table_name, field_name), 256)"
            ),
        )
    )
    tier_desc_window = Window.partitionBy("dataset_id").orderBy(F.desc("tier"))
    prefix_tiers = (
        tiered_fields.groupBy("dataset_id", "field_count", "tier")
        .count()
        .withColumn("from_here_on", F.sum("count").over(tier_desc_window))
        .filter(
            f"from_here_on * {ratio.denominator} >= field_count * {ratio.numerator}"
        )
        .select("dataset_id", "tier", "from_here_on")
    )
    return tiered_fields.join(prefix_tiers, ["dataset_id", "tier"])


def _generate_candidate_pairs(prefixes: DataFrame, ratio: Fraction) -> DataFrame:
    """Pair datasets that share a prefix field and both have enough fields remaining to match.

    The smaller set `a` must pass this test even against a set of its own size (Xiao et al., 2008).
    This is checked before the join, so datasets that only share a template are never paired.
    """
    num_blocks = f"ceil(holders / {BLOCK_MEMBERS})"

    def build_join_side(alias: str, block_sql: str) -> DataFrame:
        return prefixes.selectExpr(
            *FIELD_KEY,
            f"{block_sql} AS block",
            f"dataset_id AS {alias}",
            f"field_count AS size_{alias}",
            f"from_here_on AS left_{alias}",
        )

    def meets_threshold(overlap: str, sizes: str) -> str:
        return f"{overlap} * {ratio.numerator + ratio.denominator} >= ({sizes}) * {ratio.numerator}"

    return (
        build_join_side("a", f"pmod(hash(dataset_id), {num_blocks})")
        .filter(meets_threshold("left_a", "size_a + size_a"))
        .join(
            build_join_side("b", f"explode(sequence(0, {num_blocks} - 1))"),
            [*FIELD_KEY, "block"],
        )
        .filter("size_a < size_b OR (size_a = size_b AND a < b)")
        .filter(meets_threshold("least(left_a, left_b)", "size_a + size_b"))
        .selectExpr("a", "b", "size_a + size_b AS both_sizes")
        .distinct()
    )


def _count_shared_fields(pairs: DataFrame, field_sets: DataFrame) -> DataFrame:
    fields_a = field_sets.selectExpr("dataset_id AS a", *FIELD_KEY).join(
        pairs, "a", "left_semi"
    )
    return (
        salted_join(pairs, fields_a, ["a"], spread_by=["b"])
        .join(
            field_sets.selectExpr("dataset_id AS b", *FIELD_KEY),
            ["b", *FIELD_KEY],
            "left_semi",
        )
        .groupBy("a", "b", "both_sizes")
        .agg(F.count("*").alias("shared_fields"))
        .selectExpr(
            "a", "b", "shared_fields", "both_sizes - shared_fields AS all_fields"
        )
    )


def _expand_to_duplicates(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand pairs of representatives to all group members, exploding one block pair per row."""
    blocks = (
        members.groupBy(
            "original_id",
            F.expr(f"pmod(hash(dataset_id), ceil(copies / {BLOCK_MEMBERS}))"),
        )
        .agg(F.collect_list("dataset_id").alias("ids"))
        .select("original_id", "ids")
    )
    return (
        pairs.join(blocks.toDF("a", "ids_a"), "a")
        .join(blocks.toDF("b", "ids_b"), "b")
        .hint("rebalance")
        .withColumn("one", F.explode("ids_a"))
        .withColumn("other", F.explode("ids_b"))
        .filter("a <> b OR one < other")
        .selectExpr(
            "least(one, other) AS dataset_a",
            "greatest(one, other) AS dataset_b",
            "shared_fields",
            "shared_fields / all_fields AS similarity",
        )
    )
