"""Tests for chat formatting. All conversations and templates are synthetic."""

from hashlib import sha256
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stocktake.llm import chat, frames
from stocktake.llm.chat_digests import compute_digests
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows, table

TURN_SCHEMA = "conv_id long, turn long, role string, text string"
PARTS = [*chat.CONTROL_STRINGS, *"<[\\\n😀ab", "/s>", "|im_end|>", "INST]"]
TEXTS = st.lists(st.sampled_from(PARTS)).map("".join)


def make_messages(*turns: tuple[str, str]) -> list[chat.Message]:
    return [{"role": role, "content": content} for role, content in turns]


def instruction_style(messages: list[chat.Message]) -> str:
    """Render messages with a single BOS token, trimming content and omitting system turns."""
    formats = {"user": "[INST] {} [/INST]", "assistant": " {}</s>", "system": ""}
    return "<s>" + "".join(
        formats[msg["role"]].format(msg["content"].strip()) for msg in messages
    )


@settings(deadline=None, database=None)
@given(st.lists(st.tuples(TEXTS, TEXTS), max_size=4))
def test_escaping_prevents_turn_injection(turns):
    result = chat.locate_turns(chat.marked_turns, make_messages(*turns))
    contents = [result["text"][start:end] for *_, start, end in result["spans"]]

    assert chat.parse_marked_turns(result["text"]) == make_messages(*turns)
    assert list(map(chat.unescape, contents)) == [content for _, content in turns]
    assert not any(
        marker in content for marker in chat.CONTROL_STRINGS for content in contents
    )


def test_ordinary_text_is_not_escaped():
    assert chat.escape(r"a < b [c] \n <div>") == r"a < b [c] \n <div>"


def test_locates_spans_in_custom_template():
    messages = make_messages(
        ("user", " hi "), ("system", "unseen"), ("assistant", "a"), ("assistant", "")
    )
    result = chat.locate_turns(instruction_style, messages)
    text = result["text"]
    assert [
        (text[start:end], text[content_start:content_end])
        for _, start, end, content_start, content_end in result["spans"]
    ] == [
        ("<s>[INST] hi [/INST]", "hi"),
        ("", ""),
        (" a</s>", "a"),
        (" </s>", ""),
    ]


def test_flags_template_that_strips_earlier_reasoning(spark):
    def strip_earlier_reasoning(messages):
        *earlier, last = (msg["content"] for msg in messages)
        return "".join(f"{content.split('|')[-1]};" for content in earlier) + f"{last};"

    rows = [
        (1, 0, "assistant", "hm|yes"),
        (1, 1, "user", "ok"),
        (2, 0, "user", "a"),
        (2, 1, "", "b"),
    ]
    result_df = chat.format_conversations(
        table(spark, TURN_SCHEMA, rows), strip_earlier_reasoning
    ).orderBy("conv_id")
    assert [
        (row.text, row.spans is None, row.rewrites_history)
        for row in result_df.collect()
    ] == [
        ("yes;ok;", True, True),
        ("a;b;", False, False),
    ]


def test_turn_numbering_template_receives_full_history(spark):
    def number_turns(messages):
        return "".join(
            f"[Turn {i}] {msg['content']}\n" for i, msg in enumerate(messages)
        )

    rows = [
        (length, i, "user", f"text {i}") for length in (33, 200) for i in range(length)
    ]
    results = chat.format_conversations(
        table(spark, TURN_SCHEMA, rows), number_turns
    ).collect()
    assert {row.conv_id: (row.text, len(row.spans)) for row in results} == {
        length: (
            number_turns(make_messages(*[row[2:] for row in rows if row[0] == length])),
            length,
        )
        for length in (33, 200)
    }


def test_flags_template_that_truncates_history(spark):
    def render_last_turns(messages):
        return chat.marked_turns(messages[-40:])

    rows = [(1, i, "user", f"text {i}") for i in range(60)]
    (result,) = chat.format_conversations(
        table(spark, TURN_SCHEMA, rows), render_last_turns
    ).collect()
    assert result.rewrites_history and result.text == render_last_turns(
        make_messages(*[row[2:] for row in rows])
    )


def test_computes_digests_for_short_and_segmented_conversations(spark):
    roles, expected = ["user", "assistant"], []
    rows = [
        (length, i, roles[i % 2], f"</s>{i}")
        for length in (2, 70)
        for i in range(length)
    ]
    for length in (2, 70):
        turns = [row[2:] for row in rows if row[0] == length]
        full_bytes = "".join(f"{role}\n{text}\n" for role, text in turns).encode()
        loss_bytes = "".join(text for _, text in turns[1::2]).encode()
        expected.append(
            (
                length,
                length,
                sha256(full_bytes).hexdigest(),
                sha256(loss_bytes).hexdigest(),
            )
        )
    result_df = compute_digests(table(spark, TURN_SCHEMA, rows))
    assert_rows(result_df.drop("loss_chars", "formatted_chars"), expected)


@pytest.mark.parametrize("broadcast_bytes", [10**9, 0])
def test_segments_concatenate_to_full_conversation(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(frames, "BROADCAST_BYTES", broadcast_bytes)

    @chat.with_lookback(1)
    def template(messages):
        return "<s>" + chat.marked_turns(messages)

    roles = ["user", "assistant"]
    lengths = {1: 3, 2: 32, 3: 33, 4: 64, None: 3001}
    rows = [
        (conv_id, i * i, roles[i % 2], f"😀{i}")
        for conv_id, n in lengths.items()
        for i in range(n)
    ]
    results = chat.format_conversations(
        table(spark, TURN_SCHEMA, Random(1).sample(rows, len(rows))), template
    )
    results = (
        results.withColumn("mask", chat.get_loss_spans("spans"))
        .orderBy("segment")
        .collect()
    )

    assert max(len(row.spans) for row in results) == 32
    for conv_id in lengths:
        turns = [row[2:] for row in rows if row[0] == conv_id]
        segments = [row for row in results if row.conv_id == conv_id]
        assert "".join(row.text for row in segments) == template(make_messages(*turns))
        loss_texts = [
            row.text[span.start : span.end] for row in segments for span in row.mask
        ]
        assert loss_texts == [text for _, text in turns[1::2]]


def test_handles_edge_case_rows(spark):
    long_text = "x" * 2_000_000
    rows = [
        (1, None, "user", long_text),
        (1, 2, "user", "b"),
        (1, 2, "user", "a"),
        *[(1, -1)] * 2,
    ]
    turns_df = with_conflicting_columns(table(spark, TURN_SCHEMA, rows))
    (result,) = chat.format_conversations(turns_df).collect()

    expected = make_messages(
        ("", ""), ("", ""), ("user", "a"), ("user", "b"), ("user", long_text)
    )
    assert chat.parse_marked_turns(result.text) == expected
    assert chat.format_conversations(turns_df.limit(0)).isEmpty()
