"""Mix the sources of a corpus to target weights by upsampling and downsampling their documents.

A source's sampling rate is its target divided by its size, both in words. Each of its documents is
emitted floor(rate) times, plus once more with probability equal to the fractional part. Sampling
uses a hash of the seed and `doc_id`, so it is deterministic across reruns and task retries. Texts
are not shuffled as long as the rates table is small enough to broadcast.

A null text has no words, and a null source is treated as its own source. A source with no words or
no positive weight gets a target of 0 and is dropped. Duplicate rows are each counted and get the
same number of copies. Other columns pass through; added columns overwrite any of the same name.
Very long texts are counted in full, and empty input produces no rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktake.llm.frames import numbered, materialize_compacted, uniform, with_lookup

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def word_count(text: Column | str) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(_WORD_PATTERN)), F.lit(0)).cast("long")


def compute_source_sizes(docs: DataFrame) -> DataFrame:
    """Return the total word count of each `source` as `source_size`."""
    sizes = docs.groupBy("source").agg(F.sum(word_count("text")).alias("source_size"))
    return materialize_compacted(sizes, "source-sizes")


def with_cyclic_weights(
    sources: DataFrame, cycle: Sequence[float] = (1, 2, 3)
) -> DataFrame:
    """Assign a `weight` round-robin from `cycle`, ordering sources by code point, nulls last."""
    weights = F.array(*[F.lit(float(weight)) for weight in cycle])
    ranked = numbered(sources, [F.asc_nulls_last("source")], "weight")
    return ranked.withColumn(
        "weight", F.get(weights, (F.col("weight") % len(cycle)).cast("int"))
    )


def compute_sampling_rates(
    sources: DataFrame, budget: float = 1.0, max_rate: float = 3.0
) -> DataFrame:
    """Compute each source's `target` and `rate` from `source`, `source_size` and `weight`.

    Allocates `budget` times the total word count by weight. Each target is capped at `max_rate`
    times its source's size, and the excess is redistributed by weight until no cap is exceeded.
    """
    size = F.col("source_size")
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.when(weight > 0, size * float(max_rate)).otherwise(0.0)

    # Water-filling: the allocation per unit of weight rises as more sources reach their cap.
    words_per_weight = 0.0
    while True:
        is_capped = cap <= weight * words_per_weight
        remaining_words, remaining_weight = sources.agg(
            F.sum(size) * float(budget) - F.sum(F.when(is_capped, cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not remaining_weight
            or remaining_words / remaining_weight <= words_per_weight
        ):
            break
        words_per_weight = remaining_words / remaining_weight

    target = F.least(weight * words_per_weight, cap)
    rate = F.when(size > 0, F.least(target / size, F.lit(float(max_rate)))).otherwise(
        0.0
    )
    return sources.select(
        "source", "source_size", target.alias("target"), rate.alias("rate")
    )


def _sample_copy_counts(docs: DataFrame, rates: DataFrame, seed: int) -> DataFrame:
    """Return each document as a `doc` struct, with its source's statistics and sampled `copies`."""
    join_key = F.struct("source").alias("key")
    joined = with_lookup(
        docs.select(join_key, "doc_id", F.struct("*").alias("doc")),
        rates.select(join_key, "source_size", "target", "rate"),
        ["key"],
        "left",
        spread_by=["doc_id"],
    )
    rate = F.coalesce("rate", F.lit(0.0))
    has_extra_copy = uniform(seed, "doc_id") < rate - F.floor(rate)
    return joined.withColumn("copies", F.floor(rate) + has_extra_copy.cast("long"))


def with_copies(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Add each row's number of `copies` and its source's `source_size`, `target` and `rate`."""
    added_cols = ["source_size", "target", "rate", "copies"]
    doc = F.col("doc").dropFields(*added_cols).alias("doc")
    return (
        _sample_copy_counts(docs, rates, seed)
        .select(doc, *added_cols)
        .select("doc.*", *added_cols)
    )


def resample_documents(docs: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Emit each document unchanged, once per copy assigned by `with_copies`."""
    exploded_copies = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return (
        _sample_copy_counts(docs, rates, seed)
        .select("doc", exploded_copies)
        .select("doc.*")
    )
