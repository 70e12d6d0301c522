"""Format conversations and compute digests of the turns and loss masks parsed from the output.

The digests verify that formatting is lossless and that the mask covers exactly the assistant's
content. Nulls and duplicates are handled as in `chat`, and empty input returns no rows.
"""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from stocktake.llm.chat import (
    format_by_length,
    get_loss_spans,
    parse_marked_turns,
    unescape,
)

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def _digest_conversation(conv_id: int, segments: Iterable[dict]) -> dict:
    """Hash a conversation incrementally. Segments must be in order, as SHA-256 is sequential."""
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for segment in segments:
        text = segment["text"]
        formatted_chars += len(text)
        for message in parse_marked_turns(text):
            n_turns += 1
            turns_hash.update(f"{message['role']}\n{message['content']}\n".encode())
        for span in segment["mask"]:
            loss_text = unescape(text[span["start"] : span["end"]])
            loss_chars += len(loss_text)
            loss_hash.update(loss_text.encode())
    values = (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
    return dict(zip(_DIGEST_SCHEMA.names, values))


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    results = (
        _digest_conversation(*group) for group in groupby(rows, itemgetter("conv_id"))
    )
    return (
        pa.RecordBatch.from_pylist(chunk, _DIGEST_SCHEMA)
        for chunk in batched(results, 4096)
    )


def _digest_sorted_segments(sorted_segments: DataFrame) -> DataFrame:
    masked = sorted_segments.select(
        "conv_id", "text", get_loss_spans("spans").alias("mask")
    )
    return masked.mapInArrow(_digest_batches, from_arrow_schema(_DIGEST_SCHEMA))


def compute_digests(conversations: DataFrame) -> DataFrame:
    """Compute the size and SHA-256 of each conversation's turns and of the text in its loss mask.

    Only multi-segment conversations are shuffled again after formatting.
    """
    single_segment, multi_segment = format_by_length(conversations)
    if multi_segment is None:
        return _digest_sorted_segments(single_segment)
    sorted_segments = multi_segment.repartition("conv_id").sortWithinPartitions(
        "conv_id", "segment"
    )
    return _digest_sorted_segments(single_segment).union(
        _digest_sorted_segments(sorted_segments)
    )
