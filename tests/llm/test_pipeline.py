"""End-to-end pipeline tests on a synthetic corpus with invalid, toxic and duplicate documents."""

from pathlib import Path
from random import Random
from urllib.parse import urlparse

import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from stocktake.llm.frames import stored
from stocktake.llm.pieces import read_model
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    INSULTS,
    SYLLABLES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import build_arrow_table


def write_input_tables(folder, rows, labels) -> str:
    pq.write_table(
        build_arrow_table(DOCUMENT_SCHEMA, rows), folder / "documents.parquet"
    )
    pq.write_table(
        build_arrow_table("doc_id long, toxic int", labels), folder / "labels.parquet"
    )
    return str(folder)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    rng = Random(13)
    texts = dict(
        enumerate((generate_text(rng, 120, lang), lang) for lang in [*SYLLABLES] * 50)
    )
    long_text = generate_text(rng, 60_000)
    texts[190] = long_text, "aa"
    clean_ids = set(texts)
    texts[290] = f"{generate_text(rng, 60_000)} {INSULTS[0]}", "aa"
    texts |= {
        200 + i: (f"{generate_text(rng, 60)} {INSULTS[i % 3]}", "aa") for i in range(45)
    }
    duplicates = {300 + i: (texts[i % 3][0] + " ka" * (i % 2), None) for i in range(12)}
    duplicates[390] = f"{long_text} ka", None
    invalid = {400: (None, "aa"), 401: ("", None), 402: ("12 34", "bb")}
    texts |= duplicates | invalid
    rows = [
        (i, text, lang, ["a", "b", None][i // 7 % 3])
        for i, (text, lang) in texts.items()
    ]
    folder = write_input_tables(
        tmp_path, rows, [(i, int(200 <= i < 300)) for i in texts if i % 10]
    )

    docs, stage_ids = with_conflicting_columns(documents(spark, rows + rows[:2])), []
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stored(stage(spark, docs, folder), name)
        stage_ids.append(sorted(row.doc_id for row in docs.select("doc_id").collect()))

    assert set(stage_ids[0]) == set(texts) - set(invalid)
    assert set(stage_ids[1]) == clean_ids | set(duplicates)
    assert stage_ids[2] == sorted(clean_ids)
    assert (
        set(stage_ids[3]) < clean_ids
        and len(set(stage_ids[3])) < len(stage_ids[3])
        and stage_ids[4] == stage_ids[3]
    )
    tokenizer = SentencePieceProcessor(model_proto=read_model())
    assert all(
        tokenizer.decode(row.ids) == texts[row.doc_id][0] for row in docs.collect()
    )
    encoded_df = corpus_pipeline.encode(
        spark, documents(spark, [(190, long_text)]), folder
    )
    assert encoded_df.first().ids == tokenizer.encode(long_text)


def test_logs_failed_checks_and_deletes_intermediate_tables(spark, tmp_path, caplog):
    def list_stage_tables():
        checkpoint_dir = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
        return {
            path
            for name, _ in corpus_pipeline.STAGES
            for path in checkpoint_dir.glob(f"{name}-*")
        }

    stored(spark.range(1), "first-use")
    before = list_stage_tables()
    # SentencePiece decodes its own space marker as a space.
    encoded_df = corpus_pipeline.run(
        spark, write_input_tables(tmp_path, [(1, "ka\u2581to"), (2, "mi mu")], [])
    )
    assert dict(encoded_df.select("doc_id", "round_trip").collect()) == {
        1: False,
        2: True,
    }
    assert caplog.messages == ["1 rows fail the round_trip check of their ids"]
    assert [path.name.split("-")[0] for path in list_stage_tables() - before] == [
        "sentencepiece"
    ]


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_input_tables(tmp_path, [], [])).isEmpty()
