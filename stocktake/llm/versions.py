"""Compare fingerprints to measure how much of each document is retained after an edit, and where.

Similarity to the next document by ID serves as a baseline for unrelated text. Only Spark SQL
functions are used. Texts are shuffled once and fingerprinted once. Null texts are treated as empty,
rows with a null `doc_id` are dropped, and empty input returns no rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktake.llm.winnowing import (
    fingerprint,
    binary_search_right,
    jaccard_similarity,
    matching_positions,
)

RANGES_PER_PARTITION = 16


def _compute_range_boundaries(docs: DataFrame, n_ranges: int) -> list[int]:
    """Return existing IDs that split `docs` into roughly equal ranges, starting at the minimum."""
    fractions = F.from_json(
        F.lit(str([i / n_ranges for i in range(1, n_ranges)])), "array<double>"
    )
    quantiles = F.percentile_approx("doc_id", fractions, 4 * n_ranges)
    min_id, split_points = docs.agg(F.min("doc_id"), quantiles).first()
    return sorted({min_id or 0, *(split_points or [])})


def _partition_by_id_range(docs: DataFrame) -> DataFrame:
    """Partition documents by ID range in a single shuffle.

    The first document of each range is also copied to the preceding range and flagged as `guest`,
    so that every document's successor is available within the same range.
    """
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    boundaries = _compute_range_boundaries(docs, RANGES_PER_PARTITION * n_partitions)
    starts = F.from_json(F.lit(str(boundaries)), "array<long>")
    range_id = F.col("home")
    offsets = F.when(
        F.get(starts, range_id) == F.col("doc_id"), F.lit([0, 1])
    ).otherwise(F.lit([0]))
    return (
        docs.withColumn("home", binary_search_right(starts, F.col("doc_id")))
        .withColumn("guest", F.explode(offsets))
        .withColumn("range", F.pmod(range_id - F.col("guest"), F.lit(len(boundaries))))
        .repartition(n_partitions, "range")
    )


def with_next_document(docs: DataFrame) -> DataFrame:
    """Return each `doc_id`, `text` and `fingerprint`, with `next_text` and `next_fingerprint`.

    Rows are ordered by ID and then by text, wrapping around from the last row to the first.
    """
    texts = docs.dropna(subset="doc_id").selectExpr(
        "doc_id", "coalesce(text, '') AS text"
    )
    range_window = Window.partitionBy("range").orderBy("guest", "doc_id", "text")
    return (
        _partition_by_id_range(texts)
        .withColumn("fingerprint", fingerprint("text"))
        .withColumn("next_text", F.lead("text").over(range_window))
        .withColumn("next_fingerprint", F.lead("fingerprint").over(range_window))
        .filter("guest = 0")
        .drop("home", "guest", "range")
    )


def _digest(fingerprint_col: Column) -> Column:
    return F.sha2(F.to_json(fingerprint_col), 256)


def compare_versions(docs: DataFrame) -> DataFrame:
    """Compare each row from `with_next_document` with its `edited_text` and the next document.

    Fingerprints are returned as SHA-256 digests. `kept_positions` holds the token positions, in the
    original text, of the hashes that are still present in the edited text.
    """
    original, edited = F.col("own"), F.col("edited")
    return (
        docs.fillna({"edited_text": ""})
        .withColumns(
            {"own": F.col("fingerprint"), "edited": fingerprint("edited_text")}
        )
        .select(
            "doc_id",
            F.length("text").cast("long").alias("n_chars"),
            F.sha2("edited_text", 256).alias("edited_sha256"),
            _digest(original).alias("fingerprint"),
            _digest(edited).alias("edited_fingerprint"),
            jaccard_similarity(original, edited).alias("near_edited"),
            jaccard_similarity(original, F.col("next_fingerprint")).alias("near_next"),
            F.size(original).alias("n_hashes"),
            matching_positions(original, edited).alias("kept_positions"),
        )
    )
