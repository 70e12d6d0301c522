"""Mine collocations per language: frequent phrases whose parts rarely occur separately.

ASCII letters are lowercased. Texts are split into segments on `. , ; : ! ?` and line breaks, then
into words on spaces and tabs. Phrases never span segments, and overlapping occurrences all count.
`candidates` generates the potentially frequent phrases, and `counting` computes their exact counts.

Only `text` and `lang` are read. Null text is treated as empty, and a null language as `und`. Rows
are not deduplicated. A very long text gets its own block, using about 20 bytes of memory per
character. Input that is empty or has no frequent phrases returns no rows.
"""

from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktake.llm.collocations.blocks import pack_blocks
from stocktake.llm.collocations.candidates import FrequentBuckets
from stocktake.llm.collocations.counting import count_phrases
from stocktake.llm.frames import (
    reduce_partitions,
    stored_meanwhile,
    materialize_compacted,
    with_lookup,
)

# Use decimals because the product of two counts can overflow 64 bits.
_SCORE_SQL = "(decimal_a * n * 1000) DIV (CAST(l AS DECIMAL(19, 0)) * r)"


def _count_candidates(blocks: DataFrame, candidates: DataFrame) -> DataFrame:
    words_and_phrase = F.explode(
        F.array_append(F.split("phrase", " "), F.col("phrase"))
    )
    phrases = candidates.select("lang", words_and_phrase.alias("phrase")).distinct()
    return materialize_compacted(count_phrases(blocks, phrases), "phrase-counts")


def compute_phrase_counts(
    docs: DataFrame, max_words: int, min_count: int
) -> tuple[DataFrame, DataFrame]:
    """Return frequent phrases and their words (`lang`, `phrase`, `count`), and word totals `n`."""
    texts = docs.selectExpr(
        "coalesce(string(lang), 'und') AS lang", "string(text) AS text"
    )
    with stored_meanwhile(pack_blocks(texts), "word-blocks") as blocks:
        totals = materialize_compacted(
            blocks.groupBy("lang").agg(F.sum("n_words").alias("n")), "totals"
        )
        buckets = FrequentBuckets(blocks, max_words, min_count)
        counts = _count_candidates(blocks, candidates := buckets.witnessed())
        extra_candidates = buckets.overlooked(
            reduce_partitions(candidates.join(counts, ["lang", "phrase"]))
        )
        if extra_candidates is not None:
            combined = counts.union(_count_candidates(blocks, extra_candidates))
            counts = materialize_compacted(combined.distinct(), "phrase-counts")
    return counts.filter(F.col("count") >= min_count), totals


def score_phrases(
    counts: DataFrame, totals: DataFrame, subsumed_percent: int = 100
) -> DataFrame:
    """Score the non-subsumed phrases from `compute_phrase_counts` by their lowest-scoring split.

    Extending a phrase never raises its count, so subsumption only checks one-word extensions.
    """
    phrases = counts.selectExpr(
        "lang", "phrase", "count AS a", "size(split(phrase, ' ')) AS size"
    ).filter("size > 1")
    subphrases_sql = (
        "substring_index(phrase, ' ', size - 1), substring_index(phrase, ' ', 1 - size)"
    )
    extension_counts = (
        phrases.filter("size > 2")
        .selectExpr("lang", f"explode(array({subphrases_sql})) AS phrase", "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    splits = (
        phrases.join(extension_counts, ["lang", "phrase"], "left")
        .filter(
            F.col("longer").isNull()
            | (F.col("longer") * 100 < F.col("a") * subsumed_percent)
        )
        .withColumn("k", F.expr("explode(sequence(1, size - 1))"))
    )
    for side, index_sql in (("l", "k"), ("r", "k - size")):
        splits = splits.withColumn(
            "part", F.expr(f"substring_index(phrase, ' ', {index_sql})")
        )
        part_counts = counts.selectExpr("lang", "phrase AS part", f"count AS {side}")
        splits = with_lookup(
            splits, part_counts, ["lang", "part"], spread_by=["phrase"]
        )
    return (
        with_lookup(splits, totals, ["lang"], spread_by=["phrase"])
        .withColumn("decimal_a", F.col("a").cast("decimal(19, 0)"))
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.expr(f"min(struct({_SCORE_SQL} AS score, k, l, r)) AS weakest"))
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score")
    )


def _select_top_phrases(scored: DataFrame, top: int, shares: int) -> DataFrame:
    """Select each language's top phrases, ranking within salted partitions first to avoid skew."""
    for partition_cols in (
        ["lang", F.pmod(F.xxhash64("phrase"), F.lit(shares))],
        ["lang"],
    ):
        window = Window.partitionBy(*partition_cols).orderBy(
            F.desc("score"), F.desc("a"), "phrase"
        )
        scored = scored.withColumn("rank", F.row_number().over(window).cast("long"))
        scored = scored.filter(F.col("rank") <= top)
    return scored


def mine_collocations(
    docs: DataFrame,
    max_words: int = 5,
    min_count: int = 100,
    subsumed_percent: int = 100,
    top: int = 2000,
) -> DataFrame:
    """Find each language's `top` phrases of 2 to `max_words` words seen at least `min_count` times.

    Returns `lang`, `rank` (1-based), `phrase`, its count `a`, the counts `l` and `r` of its two
    parts, the language's word count `n`, and `score`: floor(1000 * a * n / (l * r)). The
    lowest-scoring split is used, with ties going to the leftmost. A phrase is dropped as subsumed
    if a longer frequent phrase contains it and has at least `subsumed_percent` percent of its
    count. Ranking ties are broken by `a` descending, then by the phrase's UTF-8 bytes.
    """
    if max_words < 2 or min_count < 1 or top < 1:
        raise ValueError(
            "max_words must be at least 2, and min_count and top at least 1"
        )
    counts, totals = compute_phrase_counts(docs, max_words, min_count)
    scored = materialize_compacted(
        score_phrases(counts, totals, subsumed_percent), "scored-phrases"
    )
    top_phrases = _select_top_phrases(
        scored, top, shares=isqrt(scored.count() // top) + 1
    )
    return top_phrases.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
