"""Build training text from chat event logs using only Spark SQL.

A log has rows ``(conv_id, seq, turn, kind, role, text)``. ``turn`` identifies a message by its
position in the conversation, and ``seq`` orders that message's events:

- ``delta`` appends streamed text;
- ``message`` and ``edit`` overwrite the message text;
- ``regenerate`` discards the text, and subsequent deltas form the new response;
- ``delete`` removes the message until a ``message``, ``edit`` or ``regenerate`` restores it.

Events are first compacted within ``seq`` ranges, so a message's full history never has to fit in
one task. The results are partitioned by conversation and compacted again. Long conversations are
split into parts of consecutive turns, so they never have to fit in one task or one row either.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURNS_PER_PART = 256
EVENTS_PER_STRETCH = 65_536
RESET_EVENT_KINDS = ("message", "edit", "regenerate")

# Chat template: each turn is TURN_START, the role, a newline, the text and TURN_END.
TURN_START, TURN_END = "<turn>", "</turn>\n"
# Applied in order. Escaping "<" prevents message text from injecting template markers.
ESCAPES = (("&", "&amp;"), ("<", "&lt;"))
ROLE_ESCAPES = (*ESCAPES, ("\n", "&#10;"))


def replay_events(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Return the final state of each message as ``(conv_id, part, turn, role, text)``.

    Events may arrive out of order, and redelivered events are deduplicated. For equal ``seq``,
    deltas sort after other events; remaining ties are broken by kind, then text. Nulls sort first,
    and a null ``conv_id`` or ``turn`` is a valid key. Null text is treated as empty. The role is
    the last non-null one, or empty. Unknown event kinds and other columns are ignored. Texts may
    be of any length, and an empty log returns no rows.
    """
    valid_events = events.filter(
        F.col("kind").isin(*RESET_EVENT_KINDS, "delta", "delete")
    )
    seq_bucket = _floor_div("seq", EVENTS_PER_STRETCH).alias("seq")
    compacted = _compact_events(valid_events, "conv_id", "turn", seq_bucket)
    with_part = compacted.withColumn("part", _floor_div("turn", turns_per_part))
    messages = _compact_events(
        with_part.repartition("conv_id", "part"), "conv_id", "part", "turn"
    )
    return messages.filter("kind != 'delete'").drop("kind").fillna("", ["role"])


def render_messages(messages: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """Render the output of ``replay_events`` as ``(conv_id, part, formatted, loss_spans)``.

    Spans are ``(start, end)`` code point offsets into ``formatted``. They cover the text of
    ``loss_role`` messages and exclude the template.
    """
    header = F.concat(
        F.lit(TURN_START), _escape(F.col("role"), ROLE_ESCAPES), F.lit("\n")
    )
    rendered = messages.select(
        "conv_id",
        "part",
        "turn",
        (F.col("role") == loss_role).alias("learned"),
        F.length(header).alias("head_chars"),
        F.concat(header, _escape(F.col("text")), F.lit(TURN_END)).alias("marked"),
    )
    turn_window = Window.partitionBy("conv_id", "part").orderBy("turn")
    end = F.sum(F.length("marked")).over(
        turn_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    span = F.struct(
        (end - F.length("marked") + F.col("head_chars")).alias("start"),
        (end - len(TURN_END)).alias("end"),
    )
    turns = F.sort_array(F.collect_list(F.struct("turn", "marked")))
    return (
        rendered.withColumn("span", F.when(F.col("learned"), span))
        .groupBy("conv_id", "part")
        .agg(
            F.array_join(turns["marked"], "").alias("formatted"),
            F.sort_array(F.collect_list("span")).alias("loss_spans"),
        )
    )


def format_chats(events: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Replay and render events. Concatenate a conversation's parts in order for its full text."""
    return render_messages(replay_events(events, turns_per_part))


def parse_turns(formatted: Column) -> Column:
    """Parse formatted text back into the exact original ``(role, text)`` of each turn."""

    def parse_turn(raw_turn: Column) -> Column:
        fields = F.split(raw_turn, "\n", 2)
        role = _unescape(fields[0], ROLE_ESCAPES)
        text = _unescape(fields[1])
        return F.struct(role.alias("role"), text.alias("text"))

    raw_turns = F.regexp_extract_all(formatted, F.lit(f"{TURN_START}([^<]*){TURN_END}"))
    return F.transform(raw_turns, parse_turn)


def extract_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of all loss spans, concatenated without a separator."""
    texts = F.transform(
        loss_spans,
        lambda span: formatted.substr(span["start"] + 1, span["end"] - span["start"]),
    )
    return _unescape(F.array_join(texts, ""))


def _floor_div(column: str, size: int) -> Column:
    return F.expr(f"{column} DIV {size} - int({column} % {size} < 0)")


def _compact_events(events: DataFrame, *keys: str | Column) -> DataFrame:
    """Compact the events for each key into one equivalent ``(kind, role, text)`` event."""
    event = F.struct(
        "seq",
        (F.col("kind") == "delta").alias("appends"),
        "kind",
        F.coalesce("text", F.lit("")).alias("text"),
        "role",
    )
    histories = events.groupBy(*keys).agg(
        F.sort_array(F.collect_set(event)).alias("history")
    )
    return histories.select(
        "*", F.inline(F.array(_reduce_history(F.col("history"))))
    ).drop("history")


def _reduce_history(history: Column) -> Column:
    """Reduce sorted events in linear time by tracking the text's start index, not its content."""

    def make_state(
        n_seen: Column, start_index: Column, kind: Column, role: Column
    ) -> Column:
        return F.struct(
            n_seen.alias("seen"),
            start_index.alias("begins"),
            kind.alias("kind"),
            role.alias("role"),
        )

    def apply_event(acc: Column, event: Column) -> Column:
        return make_state(
            acc["seen"] + 1,
            F.when(event["appends"], acc["begins"]).otherwise(acc["seen"] + 1),
            F.when(event["appends"], acc["kind"]).otherwise(event["kind"]),
            F.coalesce(event["role"], acc["role"]),
        )

    def finish(acc: Column) -> Column:
        text = F.array_join(F.slice(history["text"], acc["begins"], acc["seen"]), "")
        return F.struct(
            acc["kind"].alias("kind"), acc["role"].alias("role"), text.alias("text")
        )

    initial_state = make_state(
        F.lit(0), F.lit(1), F.lit("delta"), F.lit(None).cast("string")
    )
    return F.aggregate(history, initial_state, apply_event, finish)


def _escape(text: Column, escapes: tuple = ESCAPES) -> Column:
    return reduce(lambda acc, pair: F.replace(acc, *map(F.lit, pair)), escapes, text)


def _unescape(text: Column, escapes: tuple = ESCAPES) -> Column:
    return _escape(text, tuple(pair[::-1] for pair in reversed(escapes)))
