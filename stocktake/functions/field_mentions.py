"""Extract column and measure nodes from arbitrarily nested JSON documents.

This is the only report parsing step that needs a UDF, because Spark's JSON functions require a
known nesting depth. It only locates the nodes; column expressions resolve their references.
"""

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

_MENTION_FIELDS = ("object_type", "name", "entity", "property")
_MENTIONS_TYPE = pa.list_(
    pa.struct([(field, pa.string()) for field in _MENTION_FIELDS])
)

# Maximum number of rows from a batch to materialize as Python objects at a time.
_ROWS_PER_SLICE = 100


def _sanitize_string(value: object) -> str | None:
    """Replace lone surrogates, which JSON allows but UTF-8 does not; None for non-strings."""
    return value.encode(errors="replace").decode() if isinstance(value, str) else None


def _get_child_object(node: dict, key: str) -> dict:
    return node[key] if isinstance(node.get(key), dict) else {}


def _iter_mentions(document: str) -> Iterator[tuple]:
    try:
        stack = [{"": json.loads(document)}]
    except ValueError:
        return
    while stack:
        node = stack.pop()
        object_type = "Column" if "Column" in node else "Measure"
        if isinstance(field := node.get(object_type), dict):
            source = _get_child_object(
                _get_child_object(field, "Expression"), "SourceRef"
            )
            entity = source.get("Entity", source.get("Source"))
            yield object_type, _sanitize_string(node.get("Name")), _sanitize_string(
                entity
            ), _sanitize_string(field.get("Property"))
        for value in node.values():
            if isinstance(value, dict):
                stack.append(value)
            elif isinstance(value, list):
                stack.extend(item for item in value if isinstance(item, dict))


def _extract_slice_mentions(batch_slice: pa.Array) -> pa.Array:
    mentions = [
        [
            mention
            for document in documents or ()
            for mention in _iter_mentions(document)
        ]
        for documents in batch_slice.to_pylist()
    ]
    return pa.array(mentions, _MENTIONS_TYPE)


@F.arrow_udf(from_arrow_type(_MENTIONS_TYPE))
def _extract_batch_mentions(batch: pa.Array) -> pa.Array:
    offsets = range(0, max(len(batch), 1), _ROWS_PER_SLICE)
    return pa.concat_arrays(
        [
            _extract_slice_mentions(batch.slice(offset, _ROWS_PER_SLICE))
            for offset in offsets
        ]
    )


def extract_field_mentions(documents: Column) -> Column:
    """Extract `Column` and `Measure` nodes from an array of JSON strings, skipping invalid JSON.

    Traverses nested objects and objects in array fields, but not arrays directly inside arrays.
    Each mention has an `object_type`, the sibling `name`, an `entity` and a `property`.
    """
    return _extract_batch_mentions(F.array_compact(documents))
