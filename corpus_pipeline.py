"""Build a tokenized training mix from raw documents.

    spark-submit corpus_pipeline.py CORPUS_FOLDER OUTPUT_FOLDER

Each stage takes the Spark session, the previous stage's output, and the corpus folder. All stages
except the last preserve the input schema, including extra columns. Empty input yields empty output.
Long texts are processed in full, without truncation.
"""

import argparse
import logging
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from stocktake.llm import jaccard_join, language, mixing, pieces, queries, toxicity
from stocktake.llm.frames import stored, stored_meanwhile
from stocktake.llm.tables import read_documents
from stocktake.session import build_session

log = logging.getLogger(__name__)


def identify_language(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or clearly match no labelled language.

    If there are no language labels to train on, only the first two filters apply.
    """
    return language.keep_identified(docs, queries.train_language_model(docs))


def drop_toxic(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the corpus `labels`; a no-op without labels."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(docs, corpus_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Drop exact duplicates, near duplicates and repeated rows, keeping the first of each group."""
    return jaccard_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Resample documents with source weights cycling through 1, 2, 3. Copies keep their id."""
    return mixing.resample_documents(docs, queries.compute_cyclic_rates(docs))


def encode(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Encode each text as SentencePiece `ids`, verified by decoding. Null text yields null ids."""
    return pieces.encode_verified(docs, pieces.read_model())


STAGES = [
    ("language_id", identify_language),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("sentencepiece", encode),
]


def _log_row_count(stage_name: str, docs: DataFrame) -> DataFrame:
    if log.isEnabledFor(logging.INFO):
        log.info("%s: %d rows", stage_name, docs.count())
    return docs


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each as Parquet in the checkpoint folder.

    Each checkpoint is deleted as soon as the next is written, so at most two exist at a time. Rows
    whose token ids fail validation are kept, flagged, and counted in a warning.
    """
    docs = read_documents(spark, corpus_dir)
    *upstream_stages, (last_name, last_stage) = STAGES
    with ExitStack() as input_stack:
        for name, stage in upstream_stages:
            with ExitStack() as output_stack:
                checkpoint = stored_meanwhile(stage(spark, docs, corpus_dir), name)
                docs = _log_row_count(name, output_stack.enter_context(checkpoint))
                input_stack.close()
                input_stack.push(output_stack.pop_all())
        encoded = _log_row_count(
            last_name, stored(last_stage(spark, docs, corpus_dir), last_name)
        )
    for check, failure_count in pieces.count_failures(encoded).items():
        if failure_count:
            log.warning("%d rows fail the %s check of their ids", failure_count, check)
    return encoded


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    run(build_session(), args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
