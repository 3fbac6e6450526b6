r"""Format conversations for training and parse them back, using only native Spark expressions.

Consecutive turns with the same role are merged into one message:

    <s>[INST]user[/INST]first turn<sep>second turn</s><s>[INST]assistant[/INST]the answer</s>

A control string inside a role or text is escaped with a backslash after its first character, so `</s>`
becomes `<\/s>`. Strings that already look escaped get another backslash, which keeps escaping
reversible. All other text is unchanged.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    flatten,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    split_part,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

from duebook.operators.groups import Groups, apply_per_group

OPEN, CLOSE, ROLE_OPEN, ROLE_CLOSE, SEPARATOR = CONTROL_STRINGS = (
    "<s>",
    "</s>",
    "[INST]",
    "[/INST]",
    "<sep>",
)
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Escape all control strings in `text`."""
    pattern = "|".join(
        rf"{re.escape(marker[0])}(?=\\*+{re.escape(marker[1:])})"
        for marker in CONTROL_STRINGS
    )
    return regexp_replace(text, pattern, r"$0\\")


def unescape(text: Column) -> Column:
    """Reverse the escaping applied by `escape`."""
    pattern = "|".join(
        rf"(?<={re.escape(marker[0])}\\)(?=\\*+{re.escape(marker[1:])})"
        for marker in CONTROL_STRINGS
    )
    return regexp_replace(text, rf"\\(?:{pattern})", "")


def format_conversations(turns: DataFrame, turns_per_part: int = 256) -> DataFrame:
    """Format rows of `conv_id, turn, role, text` as `conv_id, part, formatted, loss_spans`.

    Conversations longer than `turns_per_part` are split into parts, numbered from 0, so that no single
    row or task has to hold a whole conversation. `loss_spans` marks each assistant text in `formatted`
    as a zero-based, half-open range of code points.

    A null role or text counts as empty, and rows with a null `conv_id` form one conversation. Null turn
    numbers sort last, ties are broken by role and text, and duplicate rows are kept as separate turns.
    Other columns are ignored. Empty input gives empty output.
    """
    if turns_per_part < 1:
        raise ValueError("a part must have room for a turn")
    normalized_turns = turns.select(
        "conv_id",
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )

    def collect_turns(conversations: Groups) -> DataFrame:
        order = [asc_nulls_last("turn"), "role", "text"]
        numbered = conversations.number(
            conversations.select(normalized_turns), "position", order
        )
        by_part = numbered.groupBy(
            "conv_id", expr(f"(position - 1) div {turns_per_part}").alias("part")
        )
        turn = struct(
            "position",
            escape(col("role")).alias("role"),
            escape(col("text")).alias("text"),
        )
        return by_part.agg(sort_array(collect_list(turn)).alias("turns"))

    merged = apply_per_group(["conv_id"], [normalized_turns], collect_turns).withColumn(
        "messages", _merge_consecutive_turns(col("turns"))
    )
    return merged.select(
        "conv_id",
        "part",
        array_join(transform("messages", _render_message), "").alias("formatted"),
        _loss_spans(col("messages")).alias("loss_spans"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse `formatted` back into an array of `(role, text)` turns."""

    def parse_message(message: Column) -> Column:
        role, texts = (split_part(message, lit(ROLE_CLOSE), lit(n)) for n in (1, 2))
        role = unescape(substr(role, lit(len(OPEN + ROLE_OPEN) + 1))).alias("role")
        texts = split(texts, re.escape(SEPARATOR))
        return transform(texts, lambda text: struct(role, unescape(text).alias("text")))

    return flatten(
        transform(array_remove(split(formatted, re.escape(CLOSE)), ""), parse_message)
    )


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Extract and unescape the text covered by each loss span."""
    return transform(
        loss_spans,
        lambda span: unescape(formatted.substr(span.start + 1, span.end - span.start)),
    )


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format `turns`, parse them back, and return round-trip counts and digests per conversation.

    SHA-256 needs its whole input in one row, so unlike formatting, this audit concatenates all parts.
    """
    formatted = col("formatted")
    parts = format_conversations(turns).withColumn("turns", parse_turns(formatted))
    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    texts = struct(
        "part",
        array_join(lines, "").alias("lines"),
        array_join(extract_loss_texts(formatted, col("loss_spans")), "").alias("loss"),
    )
    conversations = parts.groupBy("conv_id").agg(
        F.sum(size("turns")).alias("n_turns"),
        sort_array(collect_list(texts)).alias("texts"),
        F.sum(length(formatted)).alias("formatted_chars"),
    )
    loss_text = array_join("texts.loss", "")
    return conversations.select(
        "conv_id",
        "n_turns",
        sha2(array_join("texts.lines", ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into `(role, texts)` messages. `turns` must be sorted."""

    def append_turn(messages: Column, turn: Column) -> Column:
        last_message = try_element_at(messages, lit(-1))
        is_same_role = last_message.role.eqNullSafe(turn.role)
        texts = when(
            is_same_role, array_append(last_message.texts, turn.text)
        ).otherwise(array(turn.text))
        previous_messages = F.slice(
            messages, 1, size(messages) - is_same_role.cast("int")
        )
        return array_append(
            previous_messages, struct(turn.role.alias("role"), texts.alias("texts"))
        )

    return aggregate(
        turns,
        array().cast("array<struct<role: string, texts: array<string>>>"),
        append_turn,
    )


def _render_header(message: Column) -> Column:
    return concat(lit(OPEN + ROLE_OPEN), message.role, lit(ROLE_CLOSE))


def _render_message(message: Column) -> Column:
    return concat(
        _render_header(message), array_join(message.texts, SEPARATOR), lit(CLOSE)
    )


def _loss_spans(messages: Column) -> Column:
    def measure_segments(message: Column) -> Column:
        """Return each text's length, the length of the markup before it, and whether it counts toward the loss."""
        return transform(
            message.texts,
            lambda text, index: struct(
                when(index == 0, len(CLOSE) + length(_render_header(message)))
                .otherwise(len(SEPARATOR))
                .alias("gap"),
                length(text).alias("length"),
                (message.role == TRAINED_ROLE).alias("trained"),
            ),
        )

    def accumulate_spans(acc: Column, segment: Column) -> Column:
        start = acc.end + segment.gap
        end = (start + segment.length).alias("end")
        spans = when(
            segment.trained, array_append(acc.spans, struct(start.alias("start"), end))
        )
        return struct(end, spans.otherwise(acc.spans).alias("spans"))

    empty_spans = array().cast("array<struct<start: int, end: int>>")
    # Start at a negative offset because no closing tag precedes the first message.
    initial = struct(lit(-len(CLOSE)).alias("end"), empty_spans.alias("spans"))
    return aggregate(
        flatten(transform(messages, measure_segments)),
        initial,
        accumulate_spans,
        lambda acc: acc.spans,
    )
