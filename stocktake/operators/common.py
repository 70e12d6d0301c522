"""Relational operators that are robust to data skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktake.operators.key_filters import KeySet

NUM_SALTS = 8
HOT_KEYS = 100
COPIES_PER_BLOCK = 100


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    is_hot: Column | None = None,
) -> DataFrame:
    """Join a fact table to a much smaller lookup (inner, left or semi), salting to reduce skew.

    Each key's facts are hashed on the `spread_by` columns into `NUM_SALTS` buckets, and the lookup
    is replicated once per salt. The salt also forces a dedicated shuffle on both sides. This lets
    adaptive query execution (AQE) split skewed partitions further, which it otherwise cannot do
    when the lookup is an aggregate on the join key.

    If `is_hot`, a predicate on the join keys, is given, only those keys are salted and replicated.
    """
    salt_count = (
        F.lit(NUM_SALTS) if is_hot is None else F.when(is_hot, NUM_SALTS).otherwise(1)
    )
    salted_facts = facts.withColumn("_salt", F.pmod(F.hash(*spread_by), salt_count))
    # Unlike `explode`, `unpivot` is reflected in the size estimate Spark uses for broadcast joins.
    salts = [F.expr(f"{salt} AS salt_{salt}") for salt in range(NUM_SALTS)]
    replicated = lookup.unpivot(lookup.columns, salts, "_name", "_salt").drop("_name")
    replicated = (
        replicated if is_hot is None else replicated.filter(F.col("_salt") < salt_count)
    )
    return salted_facts.join(replicated, [*keys, "_salt"], how).drop("_salt")


def build_hot_key_condition(facts: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate that matches the `HOT_KEYS` most frequent keys in `facts`."""
    counts = facts.groupBy(F.xxhash64(*keys).alias("key")).count()
    top_keys = counts.orderBy(F.desc("count"), "key").take(HOT_KEYS)
    return F.xxhash64(*keys).isin([row.key for row in top_keys])


def splittable_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    may_broadcast: bool = False,
) -> DataFrame:
    """Join facts to a lookup too large to replicate (inner, left or semi), shuffling each row once.

    A constant salt forces a dedicated shuffle on both sides so that AQE can split skewed
    partitions. The lookup is never broadcast unless `may_broadcast` is set: names compress so well
    that their size on disk is a poor estimate of their size in memory.
    """
    salt = F.pmod(F.hash(*keys), F.lit(1))  # A literal would be optimized away.
    facts, lookup = (side.withColumn("_salt", salt) for side in (facts, lookup))
    lookup = lookup if may_broadcast else lookup.hint("merge")
    return facts.join(lookup, [*keys, "_salt"], how).drop("_salt")


def sparse_left_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run a left `splittable_join`, optimized for fact tables in which most rows have no match.

    Rows rejected by a Bloom filter skip the shuffle. They also keep their order, which compresses
    much better downstream. Both inputs are scanned more than once and should be materialized.
    """
    marked = KeySet(lookup.select(*keys)).bloom_filter().mark(facts, "_may_match")
    joined = splittable_join(
        marked.filter("_may_match").drop("_may_match"), lookup, keys, "left"
    )
    unmatched = marked.filter("NOT _may_match").drop("_may_match")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Keep the row that sorts last by `order` for each key, using map-side partial aggregation."""
    other_cols = [name for name in df.columns if name not in (*keys, *order)]
    return (
        df.groupBy(*keys)
        .agg(F.max(F.struct(*order, *other_cols)).alias("_greatest"))
        .select(*keys, "_greatest.*")
        .select(*df.columns)
    )


def replicate_rows(df: DataFrame, count: str, name: str) -> DataFrame:
    """Replicate each row `count` times, numbered from 1, spreading large counts across tasks."""
    block_end = f"least(_first + {COPIES_PER_BLOCK - 1}, {count})"
    return (
        df.withColumn(
            "_first", F.expr(f"explode(sequence(1, {count}, {COPIES_PER_BLOCK}))")
        )
        .hint("rebalance")
        .withColumn(name, F.expr(f"explode(sequence(_first, {block_end}))"))
        .drop("_first")
    )


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once per row.

    The optimizer inlines a regular column's expression into every filter that references it, and
    pushes those filters below a repartition. It does neither for the output of a generator.
    """
    return df.withColumn(name, F.explode(F.array(value)))
