"""Encode the corpus as blocks of word IDs, so it is tokenized once and reused by every pass."""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktake.llm.batches import make_list_array, iter_slices
from stocktake.llm.words import STOP, encode_words

BLOCK_BYTES = 8 * 2**20

# Word delimiters, and boundary characters that a phrase cannot span.
BLANKS, STOPS = b" \t", b".,;:!?\n\v\f\r"

_BLOCK_SCHEMA = "lang string, n_words long, words string, numbers binary"


class Block(NamedTuple):
    """Complete texts in one language, encoded as a vocabulary (`words`) and IDs (`numbers`)."""

    lang: str
    words: pa.Array
    numbers: np.ndarray
    row: pa.RecordBatch


def _encode_block(lang: str, texts: pa.Array) -> pa.RecordBatch:
    words, word_ids = encode_words(texts, BLANKS, STOPS)
    return pa.record_batch(
        {
            "lang": [lang],
            "n_words": [np.count_nonzero(word_ids != STOP)],
            "words": pc.binary_join(
                make_list_array(words, np.array([len(words)])), " "
            ),
            "numbers": [word_ids.tobytes()],
        }
    )


def _pack_batches(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]):
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            yield from (
                _encode_block(lang.as_py(), texts[part])
                for part in iter_slices(texts, block_bytes)
            )


def pack_blocks(texts: DataFrame) -> DataFrame:
    """Pack rows of non-null `lang` and `text` (nullable) into blocks without a shuffle.

    Materialize the result to keep each `block_id` stable.
    """
    blocks = texts.mapInArrow(
        partial(_pack_batches, BLOCK_BYTES), _BLOCK_SCHEMA
    ).filter("n_words > 0")
    return blocks.withColumn("block_id", F.monotonically_increasing_id())


def unpack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    """Deserialize a task's record batches into blocks."""
    for batch in batches:
        for i in range(len(batch)):
            words = pc.split_pattern(batch["words"][i : i + 1], " ").flatten()
            word_ids = np.frombuffer(batch["numbers"][i].as_buffer(), np.int32)
            yield Block(batch["lang"][i].as_py(), words, word_ids, batch[i : i + 1])
