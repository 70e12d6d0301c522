"""Tests for the reimplemented tokenizer, using SentencePiece on full texts as the reference."""

import struct
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from stocktake.llm import pieces
from stocktake.llm.piece_model import Kind, PieceModel
from stocktake.llm.queries import piece_ids
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, table

EDGE_CASE_FRAGMENTS = [
    *" \n\t▁abāé😀.",
    "  ",
    " " * 19,
    "the",
    "aaa",
    "</s>",
    "<s>",
    "<unk>",
    "<0x41>",
    "日本",
]
BATCHES = st.lists(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=4)).map("".join),
    min_size=1,
)


def field(number: int, value: int | float | bytes) -> bytes:
    """Encode a single protobuf message field."""

    def encode_varint(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + encode_varint(n >> 7)

    if isinstance(value, bytes):
        return encode_varint(number * 8 + 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(number * 8 + 5) + struct.pack("<f", value)
    return encode_varint(number * 8) + encode_varint(value)


def unigram_model(
    byte_fallback=True, dummy_prefix=True, squeeze=False, extra=()
) -> bytes:
    """Build a small serialized unigram model with synthetic pieces and scores."""
    rng = Random(7)
    texts = [*"▁abthe.<>0x41", "▁the", "th", "he", "▁a", "ab", "▁ab", "ba"]
    entries = [("<unk>", 0.0, Kind.UNKNOWN), ("<s>", 0.0, Kind.CONTROL), *extra]
    entries += [
        (f"<0x{byte:02X}>", 0.0, Kind.BYTE) for byte in range(256 * byte_fallback)
    ]
    entries += [(text, -rng.uniform(2, 6), Kind.NORMAL) for text in texts]
    encoded = [
        field(1, field(1, t.encode()) + field(2, s) + field(3, k))
        for t, s, k in entries
    ]
    trainer_spec = field(2, field(3, 1) + field(35, byte_fallback))
    return b"".join(
        [*encoded, trainer_spec, field(3, field(3, dummy_prefix) + field(4, squeeze))]
    )


MODELS = {
    "bpe": pieces.read_model,
    "unigram": unigram_model,
    "without prefix": lambda: unigram_model(dummy_prefix=False),
    "without bytes": lambda: unigram_model(byte_fallback=False),
    "across words": lambda: unigram_model(extra=[("a▁b", -1.0, Kind.NORMAL)]),
}


@pytest.fixture(scope="module", params=MODELS)
def codec(request):
    return pieces.Codec(MODELS[request.param]())


@settings(deadline=None, database=None, derandomize=True, max_examples=150)
@given(BATCHES)
def test_encode_and_decode_match_sentencepiece(codec, texts):
    ids = codec.encode(pa.array(texts))
    assert ids.to_pylist() == codec.original.encode(texts)
    assert codec.decode(ids).to_pylist() == [
        codec.original.decode(seq) for seq in ids.to_pylist()
    ]


def test_removes_extra_whitespace_when_enabled_in_model():
    codec = pieces.Codec(unigram_model(squeeze=True))
    texts = ["  a   b ", "   ", "a \n b"]
    assert codec.encode(pa.array(texts)).to_pylist() == codec.original.encode(texts)


def test_mismatches_are_flagged_per_text():
    codec = pieces.Codec(unigram_model(extra=[("tt", -1.0, Kind.NORMAL)]))
    codec.original.load(model_proto=unigram_model(extra=[("tt", -99.0, Kind.NORMAL)]))
    result = codec.encode_and_verify(pa.array(["a b", "a tt b", "a▁b"]))
    assert result.field("parity").to_pylist() == [True, False, True]
    assert result.field("round_trip").to_pylist() == [True, True, False]


@pytest.mark.parametrize(
    "model", [b"", b"{}", unigram_model(extra=[("x", 0.0, Kind.UNUSED)])]
)
def test_rejects_invalid_or_unsupported_models(model):
    with pytest.raises(ValueError):
        PieceModel.parse(model)


def test_edge_case_rows_round_trip(spark):
    model = pieces.read_model()
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(Random(8), 200_000)]))
    docs = with_conflicting_columns(
        documents(spark, [*rows, *rows[:4], (None, "no id")])
    )
    decoded = pieces.decode(pieces.encode("text", model), model)
    assert docs.filter(~decoded.eqNullSafe(docs.text)).isEmpty()

    encoded_df = pieces.encode_verified(docs, model)
    assert encoded_df.filter("parity AND round_trip").count() == docs.count() - 2
    assert_rows(
        encoded_df.filter("doc_id < 2"),
        [(0, None, None, None, None), (1, (), True, True, 0)] * 2,
    )
    assert pieces.encode_verified(docs.limit(0), model).isEmpty()


def test_decode_skips_control_and_invalid_ids(spark):
    model = pieces.read_model()
    id_one, id_two = SentencePieceProcessor(model_proto=model).encode("one two")
    df = table(
        spark,
        "ids array<long>",
        [([1, id_one, None, -5, 10**10, id_two, 2],), ([2],), (None,)],
    )
    assert_rows(df.select(pieces.decode("ids", model)), [("one two",), ("",), (None,)])


def test_sample_token_ids_match_sentencepiece(spark, sample_folder):
    docs = spark.read.parquet(f"{sample_folder}/documents.parquet")
    result = piece_ids(spark, sample_folder).join(docs, "doc_id").toArrow().to_pydict()
    assert result["ids"] == SentencePieceProcessor(
        model_proto=pieces.read_model()
    ).encode(result["text"])
    assert (
        all(result["parity"])
        and all(result["round_trip"])
        and len(result["ids"]) == docs.count()
    )
