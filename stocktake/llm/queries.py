"""Queries that run each operator with production parameters, given a session and corpus folder."""

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktake.llm import (
    jaccard_join,
    language,
    mixing,
    neighbours,
    pieces,
    toxicity,
    url_rules,
)
from stocktake.llm.collocations.mining import mine_collocations
from stocktake.llm.decontamination import with_contamination
from stocktake.llm.ngram_model.model import fit_and_score
from stocktake.llm.tables import held_out, read_documents, read_table

# URL blocklist and allowlist rules, as (host, path, verdict).
SITE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]

# Brute-force DuckDB equivalent of `classify_page_urls` that tests every rule against every page.
URL_VERDICTS_SQL = f"""
WITH rules(rule_host, rule_path, verdict) AS (VALUES {", ".join(map(repr, SITE_RULES))}),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules
  ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def load_sql(name: str) -> str:
    """Read the statement in `<name>.sql` from this module's directory."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def compute_cyclic_rates(docs: DataFrame) -> DataFrame:
    """Compute sampling rates for source weights cycling through 1, 2, 3, preserving corpus size."""
    return mixing.compute_sampling_rates(
        mixing.with_cyclic_weights(mixing.compute_source_sizes(docs))
    )


def train_toxicity_model(docs: DataFrame, folder: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the documents labelled in `folder`, excluding the held-out set."""
    labels = read_table(docs.sparkSession, folder, "labels")
    return toxicity.fit_toxicity(docs, labels.filter(~held_out()))


def train_language_model(docs: DataFrame) -> language.LanguageModel:
    """Train a language identification model on the documents, excluding the held-out set."""
    return language.fit_languages(docs.filter(~held_out()))


def sample_source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's word count, its source's size and target, and the words sampled."""
    docs = read_documents(spark, folder).select("doc_id", "source", "text")
    doc_sizes = docs.withColumn("size", mixing.word_count("text")).drop("text")
    return mixing.with_copies(doc_sizes, compute_cyclic_rates(docs)).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's toxicity `score`, `predicted` label and flagged sentences."""
    model = train_toxicity_model(read_table(spark, folder, "documents"), folder)
    return toxicity.with_toxicity(read_documents(spark, folder), model).select(
        "doc_id",
        held_out().alias("held_out"),
        "toxicity.score",
        (F.col("toxicity.score") >= toxicity.THRESHOLD).cast("int").alias("predicted"),
        "toxicity.sentences",
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each with an id divisible by 100."""
    vectors = read_table(spark, folder, "embeddings")
    return neighbours.build_index(vectors).search(
        vectors.filter(F.col("vec_id") % 100 == 0)
    )


def piece_ids(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids with parity and round-trip checks."""
    return pieces.encode_verified(
        read_documents(spark, folder), pieces.read_model(model_path)
    )


def classify_page_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL using `SITE_RULES`. Pages that match no rule are allowed."""
    rules = spark.range(1, numPartitions=1).select(
        F.inline(F.array(*[F.struct(*map(F.lit, rule)) for rule in SITE_RULES]))
    )
    pages = read_table(spark, folder, "pages")
    return url_rules.classify_urls(pages, rules.toDF("host", "path", "verdict"))


def near_duplicate_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and link count, for word 5-grams at Jaccard threshold 0.8."""
    return jaccard_join.cluster_near_duplicates(read_documents(spark, folder))


def language_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted language and confidence score."""
    model = train_language_model(read_table(spark, folder, "documents"))
    return language.with_language(read_documents(spark, folder), model).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("language.lang").alias("lang_pred"),
        "language.score",
    )


def trigram_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained with 10% held out."""
    is_held_out = held_out(folds=10, fold=0)
    scores = fit_and_score(read_documents(spark, folder), ~is_held_out)
    return scores.select("doc_id", is_held_out.alias("held_out"), *scores.columns[1:])


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each language's top 2,000 collocations of 2 to 5 words, with minimum frequency 100."""
    return mine_collocations(read_documents(spark, folder))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each document's contamination as its word 10-gram overlap with benchmark items."""
    docs = read_documents(spark, folder)
    benchmark = read_table(spark, folder, "benchmark")
    return (
        with_contamination(docs, benchmark)
        .select("doc_id", "contamination.*")
        .selectExpr(
            "doc_id",
            "n_words",
            "n_hit",
            "bigint(size(item_ids)) AS n_items",
            "sha2(array_join(item_ids, ','), 256) AS items_sha256",
            "n_hit > 0 AS contaminated",
            "longest_match",
            "spans",
        )
    )
