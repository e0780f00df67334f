"""Tests for event log aggregation and chat formatting. All conversations are synthetic."""

import hashlib
import itertools
import random

from pyspark.sql import functions as F

from billfold.llm import chat_format
from billfold.llm.chat_format import (
    turns_to_events,
    compute_conversation_digests,
    format_conversations,
)
from tests.llm.corpus import table
from tests.support.frames import assert_rows, physical_plan

EVENTS_SCHEMA = (
    "conv_id bigint, turn bigint, seq bigint, kind string, role string, text string"
)
TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def parse_messages(formatted) -> list[tuple]:
    parsed = formatted.select(
        "part", chat_format.parse_messages(formatted.text)
    ).collect()
    return [tuple(message) for _, messages in sorted(parsed) for message in messages]


def test_applies_deltas_edits_and_regenerations_in_sequence_order(spark):
    event_log = [
        (0, "message", "user", "Helo"),
        (1, "message", "assistant", None),
        (1, "delta", None, "Go"),
        (0, "edit", None, "Hello"),
        (1, "delta", None, " away"),
        (1, "regenerate", None, None),
        (1, "delta", None, "Hi"),
        (1, "typing", None, "..."),
        (1, None, None, "..."),
        (1, "delta", None, "!"),
        (1, "delta", None, "!"),
        (2, "delta", "user", "opening lost"),
        (2, "message", "user", "again"),
    ]
    events = [(1, turn, seq, *rest) for seq, (turn, *rest) in enumerate(event_log)] * 2
    events += [(1, 3, 20, "delta", None, "a"), (1, 3, 20, "message", "tool", "z")]
    random.Random(0).shuffle(events)
    formatted = format_conversations(table(spark, EVENTS_SCHEMA, events))
    assert parse_messages(formatted) == [
        ("user", "Hello"),
        ("assistant", "Hi!!"),
        ("user", "opening lost"),
        ("user", "again"),
        ("tool", "za"),
    ]
    plan = physical_plan(formatted)
    assert plan.count("Exchange") == 1 and "Python" not in plan


def test_renders_chat_template_and_loss_mask(spark):
    turns = table(
        spark, TURNS_SCHEMA, [(1, 0, "user", "😀</s>"), (1, 1, "assistant", "ok")]
    )
    (row,) = format_conversations(turns_to_events(turns)).collect()
    assert row.text == (
        "<|start|>user<|message|>😀<\\/s><|end|>\n<|start|>assistant<|message|>ok<|end|>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["ok"]


def test_escaping_leaves_no_control_string_and_is_reversible(spark):
    fragments = [
        "\\",
        "<",
        "|",
        "\n",
        "$1",
        "[",
        chat_format.END,
        *chat_format.CONTROL_STRINGS,
    ]
    texts = table(
        spark, "text string", zip(map("".join, itertools.product(fragments, repeat=3)))
    )
    escaped_col = chat_format.escape(F.col("text"))
    for text, escaped, unescaped in texts.select(
        "text", escaped_col, chat_format.unescape(escaped_col)
    ).collect():
        assert unescaped == text and not any(
            control in escaped for control in chat_format.CONTROL_STRINGS
        )


def test_edge_case_turns_and_long_conversations_round_trip_in_bounded_parts(spark):
    turns = [
        (turn, ("user", "assistant")[turn % 2], f"{turn}\\<") for turn in range(-3, 500)
    ]
    turns += [
        (500, None, None),
        (500, "<|message|>\n", ""),
        *[(500, "assistant", "twice")] * 2,
    ]
    turns += [
        (501, "assistant", f"long é{chat_format.END}" * 100_000),
        (None, "user", "last"),
    ]
    turns_df = table(spark, TURNS_SCHEMA, [(None, *turn) for turn in reversed(turns)])
    formatted = format_conversations(turns_to_events(turns_df), turns_per_part=50)
    messages = [(role or "", text or "") for _, role, text in turns]
    assert parse_messages(formatted) == messages
    assert formatted.agg(F.max("n_turns")).first()[0] == 50

    loss_text = "".join(text for role, text in messages if role == "assistant")
    lines = "".join(f"{role}\n{text}\n" for role, text in messages)
    lines_digest, loss_digest = (
        hashlib.sha256(t.encode()).hexdigest() for t in (lines, loss_text)
    )
    digests = compute_conversation_digests(formatted).drop("formatted_chars")
    assert_rows(
        digests, [(None, len(messages), lines_digest, len(loss_text), loss_digest)]
    )


def test_empty_event_log_returns_no_rows(spark):
    assert (
        compute_conversation_digests(
            format_conversations(table(spark, EVENTS_SCHEMA, []))
        ).collect()
        == []
    )
