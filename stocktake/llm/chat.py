"""Format conversations with any chat template and compute the character span of each turn.

The template is a black box: a function from a list of `{"role", "content"}` messages to a string.
It is applied to successively longer prefixes of a conversation. A turn's span is the output that
it appends; the content is located within that span by diffing two renderings with different
placeholder contents. If the output for a prefix does not start with the output for the previous
prefix, the spans are unreliable and `rewrites_history` is reported instead.

By default the template receives every full prefix, so a single task renders a whole conversation,
at a cost quadratic in the number of turns. A template can declare a bounded lookback using
`with_lookback`. Long conversations are then split into segments that are rendered in parallel,
each with that many preceding turns as context. Concatenating them in order gives the full text.

A null role or text is treated as empty. Rows are ordered by `turn` (nulls last), then by role and
text; duplicate rows count as separate turns. Rows with a null `conv_id` form one conversation. No
other column is read. Each text must fit in a task's memory, and empty input returns no rows.
"""

import re
from collections.abc import Callable, Iterator
from functools import partial
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from stocktake.llm.frames import numbered, materialize_compacted, with_lookup

Message = dict[str, str]
Template = Callable[[list[Message]], str]

_FORMATTED_SCHEMA = """
    text string,
    spans array<struct<role: string, start: int, end: int, content_start: int, content_end: int>>,
    rewrites_history boolean"""
_SEGMENTS_PER_BATCH = 256

START = "<|im_start|>"
SEPARATOR = "<|im_sep|>"
END = "<|im_end|>"

# The default template's delimiters, plus strings that common tokenizers treat as control tokens.
CONTROL_STRINGS = (
    START,
    SEPARATOR,
    END,
    "<|endoftext|>",
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
)

# Matches the position after the first character of a control string, even if already escaped.
_ESCAPE_POSITION_PATTERN = "|".join(
    rf"(?<={re.escape(token[0])})(?=\\*{re.escape(token[1:])})"
    for token in CONTROL_STRINGS
)
_CONTROL_FIRST_CHARS = re.escape(
    "".join(sorted({token[0] for token in CONTROL_STRINGS}))
)
_ESCAPE_PATTERN = re.compile(rf"[{_CONTROL_FIRST_CHARS}](?:{_ESCAPE_POSITION_PATTERN})")
_UNESCAPE_PATTERN = re.compile(rf"({_ESCAPE_PATTERN.pattern})\\")
_TURN_PATTERN = re.compile(
    "(.*?)".join(map(re.escape, (START, SEPARATOR, END))), re.DOTALL
)


def escape(text: str) -> str:
    """Escape each control string by inserting a backslash after its first character."""
    return _ESCAPE_PATTERN.sub(r"\g<0>\\", text)


def unescape(text: str) -> str:
    """Restore escaped control strings; the exact inverse of `escape`."""
    return _UNESCAPE_PATTERN.sub(r"\1", text)


def with_lookback(turns: int) -> Callable[[Template], Template]:
    """Declare that a template's output for a turn depends on at most `turns` preceding turns.

    A template that treats the first turn specially needs a lookback of at least 1.
    """

    def decorator(template: Template) -> Template:
        template.look_back = turns
        return template

    return decorator


@with_lookback(0)
def marked_turns(messages: list[Message]) -> str:
    """Render the default template, escaping roles and content to prevent delimiter injection."""
    return "".join(
        f"{START}{escape(message['role'])}{SEPARATOR}{escape(message['content'])}{END}\n"
        for message in messages
    )


def parse_marked_turns(text: str) -> list[Message]:
    """Parse formatted text into messages; the exact inverse of `marked_turns`."""
    turns = _TURN_PATTERN.findall(text)
    return [
        {"role": unescape(role), "content": unescape(content)}
        for role, content in turns
    ]


def _get_turn_affixes(
    template: Template, history: list[Message], role: str
) -> tuple[str, str]:
    """Return the rendered text before and after the content of a next turn with this role."""
    text_a, text_b = (
        template([*history, {"role": role, "content": probe}]) for probe in "ab"
    )
    return (
        commonprefix([text_a, text_b]),
        commonprefix([text_a[::-1], text_b[::-1]])[::-1],
    )


def locate_turns(
    template: Template, messages: list[Message], n_context: int = 0
) -> dict:
    """Return `text`, `spans` and `rewrites_history` for messages after the first `n_context`."""
    before = template(messages[:n_context]) if n_context else ""
    offset, spans = len(before), []
    for index in range(n_context, len(messages)):
        role, after = messages[index]["role"], template(messages[: index + 1])
        if not after.startswith(before):
            return {
                "text": template(messages[n_context:]),
                "spans": None,
                "rewrites_history": True,
            }
        prefix, suffix = _get_turn_affixes(template, messages[:index], role)
        # The content span is empty if the template omits the turn or its content.
        start = (
            max(len(prefix), len(before)) if after.startswith(prefix) else len(after)
        )
        end = max(len(after.removesuffix(suffix)), start)
        spans.append(
            (role, *(pos - offset for pos in (len(before), len(after), start, end)))
        )
        before = after
    return {"text": before[offset:], "spans": spans, "rewrites_history": False}


def _format_batches(
    template: Template, result: pa.DataType, batches: Iterator
) -> Iterator:
    for batch in batches:
        for offset in range(0, len(batch), _SEGMENTS_PER_BATCH):
            segments = batch.slice(offset, _SEGMENTS_PER_BATCH)
            inputs = zip(
                segments["messages"].to_pylist(), segments["lead_in"].to_pylist()
            )
            formatted = pa.array(
                [locate_turns(template, *args) for args in inputs], result
            )
            yield segments.select(["conv_id", "segment"]).append_column(
                "formatted", formatted
            )


def _assign_segments(
    long_turns: DataFrame, segment_turns: int, lookback: int
) -> DataFrame:
    """Assign each turn a `segment`, and copy context turns to later segments with `leads_in` set."""
    ordered = numbered(long_turns, ["key", "turn"], "number")
    offsets = materialize_compacted(
        ordered.groupBy("key").agg(F.min("number").alias("first")), "firsts"
    )
    turn_index = F.col("number") - F.col("first")
    first_segment = F.floor(turn_index / segment_turns)
    last_segment = F.floor(
        F.least(turn_index + lookback, F.col("n_turns") - 1) / segment_turns
    )
    return (
        with_lookup(ordered, offsets, ["key"], spread_by=["number"])
        .withColumn("segment", F.explode(F.sequence(first_segment, last_segment)))
        .withColumn("leads_in", F.col("segment") > first_segment)
    )


def _format_segments(turns: DataFrame, template: Template) -> DataFrame:
    sorted_turns = F.sort_array(F.collect_list("turn"))
    messages = F.transform(
        sorted_turns, lambda turn: turn.dropFields("unnumbered", "turn")
    )
    segments = turns.groupBy(F.col("key.conv_id").alias("conv_id"), "segment").agg(
        messages.alias("messages"), F.count_if("leads_in").alias("lead_in")
    )
    formatted_type = StructType.fromDDL(_FORMATTED_SCHEMA)
    schema = StructType(segments.schema.fields[:2]).add("formatted", formatted_type)
    render = partial(_format_batches, template, to_arrow_type(formatted_type))
    return segments.mapInArrow(render, schema).select(
        "conv_id", "segment", "formatted.*"
    )


def format_by_length(
    df: DataFrame, template: Template = marked_turns, segment_turns: int = 32
) -> tuple[DataFrame, DataFrame | None]:
    """Like `format_conversations`, but return (single-segment, multi-segment or None) results."""
    turn = F.struct(
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("content"),
    )
    turns = df.select(F.struct("conv_id").alias("key"), turn.alias("turn"))
    turns = turns.withColumns(
        {"segment": F.lit(0).cast("long"), "leads_in": F.lit(False)}
    )
    if not hasattr(template, "look_back"):
        return _format_segments(turns, template), None

    turn_counts = turns.groupBy("key").agg(F.count("*").alias("n_turns"))
    long_convs = materialize_compacted(
        turn_counts.where(F.col("n_turns") > segment_turns), "long-conversations"
    )
    if long_convs.isEmpty():
        return _format_segments(turns, template), None
    turns = with_lookup(turns, long_convs, ["key"], "left", spread_by=["turn"])
    segmented = _assign_segments(
        turns.where("n_turns IS NOT NULL"), segment_turns, template.look_back
    )
    return _format_segments(turns.where("n_turns IS NULL"), template), _format_segments(
        segmented, template
    )


def format_conversations(
    df: DataFrame, template: Template = marked_turns, segment_turns: int = 32
) -> DataFrame:
    """Apply a chat template to rows of `conv_id`, `turn`, `role` and `text`.

    Returns `conv_id`, `segment` (0-based), the segment's `text`, its turn `spans` as 0-based code
    point offsets, and `rewrites_history`. If that flag is true, `spans` is null and `text` is
    rendered from the segment's turns alone. Only templates using `with_lookback` are segmented.
    """
    single_segment, multi_segment = format_by_length(df, template, segment_turns)
    return (
        single_segment if multi_segment is None else single_segment.union(multi_segment)
    )


def get_loss_spans(spans: Column | str, role: str = "assistant") -> Column:
    """Return a segment's loss mask: the content `start` and `end` of each turn with this role."""
    return F.transform(
        F.filter(spans, lambda span: span["role"] == role),
        lambda span: F.struct(
            span["content_start"].alias("start"), span["content_end"].alias("end")
        ),
    )
