"""Tests for chat event replay and chat template round trips. All chats are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from rankroute.llm import chat
from tests.compare import assert_rows
from tests.llm.corpus import LONG_TEXT, is_native, physical_plan

EVENT_SCHEMA = (
    "conv_id LONG, seq LONG, turn LONG, kind STRING, role STRING, text STRING"
)


def make_events_df(spark, events):
    events = random.Random(8).sample(events, len(events))
    conflicting_cols = dict.fromkeys(
        ("part", "event", "history", "appends", "span"), F.lit("mine")
    )
    return spark.createDataFrame(events, EVENT_SCHEMA).withColumns(conflicting_cols)


@pytest.mark.parametrize("stretch", [chat.EVENTS_PER_STRETCH, 3, 2])
def test_replay_applies_deltas_edits_regenerations_and_deletes(
    spark, monkeypatch, stretch
):
    monkeypatch.setattr(chat, "EVENTS_PER_STRETCH", stretch)
    events = [
        (0, "message", "user", "Helo"),
        (1, "delta", "assistant", "Wh"),
        (0, "edit", None, "Hello"),
        (1, "delta", None, "at?"),
        (1, "regenerate", None, None),
        (1, "delta", None, "Hi"),
        (1, "delta", None, "!"),
        (1, "delta", None, "!"),
        (2, "message", "user", "Oops"),
        (2, "delete", None, None),
        (2, "delta", None, "late"),
        (3, "delete", "user", None),
        (3, "edit", None, "Back"),
        (3, "typing", None, "ignored"),
    ]
    rows = [(1, seq, *event) for seq, event in enumerate(events)]
    messages = chat.replay_events(make_events_df(spark, rows + rows[4:7])).select(
        "turn", "role", "text"
    )
    assert_rows(
        messages, [(0, "user", "Hello"), (1, "assistant", "Hi!!"), (3, "user", "Back")]
    )


def test_replay_handles_nulls_and_sequence_ties(spark):
    events = [
        (None, None, None, "delta", None, "a"),
        (None, 1, None, "delta", None, "b"),
        (1, 5, -1, "delta", "user", "y"),
        (1, 5, -1, "delta", "user", "x"),
        (1, 5, -1, "message", "user", "w"),
        (1, 6, 0, "message", "user", None),
        (2, 1, 0, None, "user", "no kind"),
    ]
    expected = [
        (None, None, None, "", "ab"),
        (1, -1, -1, "user", "wxy"),
        (1, 0, 0, "user", ""),
    ]
    assert_rows(chat.replay_events(make_events_df(spark, events)), expected)


def test_format_chats_renders_template_and_loss_spans(spark):
    events = [
        (1, 0, 0, "message", "user", "1<2 😀"),
        (1, 1, 1, "message", "assistant", "A&B"),
    ]
    formatted = "<turn>user\n1&lt;2 😀</turn>\n<turn>assistant\nA&amp;B</turn>\n"
    spans = [{"start": formatted.index("A&"), "end": formatted.rindex("</turn>")}]
    assert_rows(
        chat.format_chats(make_events_df(spark, events)), [(1, 0, formatted, spans)]
    )


def test_format_chats_escapes_delimiters_and_splits_long_chats(spark):
    rng = random.Random(9)
    fragments = [
        chat.TURN_START,
        chat.TURN_END,
        "user",
        "\n",
        "&",
        "lt;",
        "amp;",
        "#10;",
        "\\",
        "😀",
    ]
    roles = ["user", "assistant", "assistant", "assistant\n", "<&#10;", ""]
    turns = [
        (rng.choice(roles), "".join(rng.choices(fragments, k=n % 9)))
        for n in range(299)
    ]
    turns.append(("assistant", LONG_TEXT))
    events = [(1, n, n, "message", *turn) for n, turn in enumerate(turns)]
    parts = chat.format_chats(make_events_df(spark, events), turns_per_part=50)
    loss_text_col = chat.extract_loss_text(parts.formatted, parts.loss_spans)
    result = parts.select("part", chat.parse_turns(parts.formatted), loss_text_col)
    part_ids, parsed, loss_texts = zip(*sorted(result.collect()))
    assert (
        part_ids == tuple(range(6))
        and [tuple(turn) for part in parsed for turn in part] == turns
    )
    assert "".join(loss_texts) == "".join(
        text for role, text in turns if role == "assistant"
    )


def test_format_chats_handles_empty_input_and_runs_natively_in_two_shuffles(spark):
    assert_rows(chat.format_chats(make_events_df(spark, [])), [])
    events = spark.range(9).selectExpr(
        "id % 2 AS conv_id",
        "id AS seq",
        "id % 3 AS turn",
        "'delta' AS kind",
        "'' role",
        "'' text",
    )
    formatted = chat.format_chats(events)
    assert is_native(formatted) and physical_plan(formatted).count("Exchange") == 2
