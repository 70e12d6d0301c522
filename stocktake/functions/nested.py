"""Helpers for JSON strings and nested arrays that may be null at any level."""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def decode_json(text: Column | str, schema: str) -> Column:
    """Parse a JSON string. Fields declared as strings receive nested JSON as text."""
    return F.from_json(text, schema, _STRICT_JSON_OPTIONS)


def is_json(text: Column | str) -> Column:
    """Check whether the text is exactly one JSON value. Return false for null.

    Spark's parsers ignore anything after the first value. Wrapping the text in an envelope makes
    trailing content either cause a syntax error or stop the parser before the sentinel field.
    """
    envelope = F.concat(F.lit('{"value":'), text, F.lit(',"envelope closed":true}'))
    parsed = decode_json(envelope, "`envelope closed` boolean, _corrupt_record string")
    return parsed.eqNullSafe(F.struct(F.lit(True), F.lit(None).cast("string")))


def is_non_empty_object(json_text: Column | str) -> Column:
    """Check whether valid JSON text is an object with at least one field. Return false for null."""
    return F.coalesce(F.rlike(json_text, F.lit(r'\A\s*+\{\s*+"')), F.lit(False))


def or_empty(items: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return F.coalesce(items, F.array())


def flat_map(items: Column | str, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to each item and flatten the results, treating null arrays as empty."""
    return F.flatten(F.transform(or_empty(items), lambda item: or_empty(func(item))))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once no matter how often it is referenced."""
    return F.get(F.transform(F.array(value), lambda bound: func(bound)), 0)


def make_struct(**fields: Column | int | bool) -> Column:
    """Build a struct from named columns and literals."""
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def lookup(mapping: Mapping[str, object], key: Column) -> Column:
    """Look up a key in a small static mapping. Return the value as a string, or null if missing."""
    return F.try_element_at(
        F.from_json(F.lit(json.dumps(mapping)), "map<string, string>"), key
    )
