"""Tests for chat formatting. All conversation turns are synthetic."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

from pyspark.sql.functions import col

from duebook.llm.chat import (
    CONTROL_STRINGS,
    conversation_digests,
    escape,
    format_conversations,
    parse_turns,
    unescape,
)
from tests.llm.support import (
    to_row_counts,
    create_df,
    generate_text,
    with_dummy_columns,
)

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
FRAGMENTS = [
    *CONTROL_STRINGS,
    "<",
    "[",
    "\\",
    "/",
    "s>",
    "sep>",
    "INST]",
    "\n",
    "$0",
    "é🙂",
    "",
]


def generate_adversarial_text(seed: int) -> str:
    return "".join(random.Random(seed).choices(FRAGMENTS, k=seed % 9))


def compute_expected_digests(rows: list) -> Counter:
    conversations = defaultdict(list)
    result = Counter()
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    for conv_id, turns in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        transcript_digest, loss_digest = (
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        )
        result[conv_id, len(turns), transcript_digest, len(loss_text), loss_digest] += 1
    return result


def test_merges_consecutive_same_role_turns_and_limits_loss_spans_to_assistant_text(
    spark,
):
    rows = [
        (1, 3, "assistant", "d"),
        (1, 0, "user", "a"),
        (1, 2, "assistant", "c</s>"),
        (1, 1, "user", "b < [c]"),
    ]
    result = format_conversations(create_df(spark, rows, TURNS_SCHEMA)).first()
    assert (
        result.formatted
        == r"<s>[INST]user[/INST]a<sep>b < [c]</s><s>[INST]assistant[/INST]c<\/s><sep>d</s>"
    )
    assert [result.formatted[start:end] for start, end in result.loss_spans] == [
        r"c<\/s>",
        "d",
    ]


def test_escape_leaves_no_control_strings_and_round_trips(spark):
    escaped_col = escape(col("text"))
    rows = (
        create_df(spark, [(n, generate_adversarial_text(n)) for n in range(3000)])
        .select("text", escaped_col, unescape(escaped_col))
        .collect()
    )
    assert all(text == unescaped for text, _, unescaped in rows)
    assert not any(
        control_string in escaped
        for _, escaped, _ in rows
        for control_string in CONTROL_STRINGS
    )


def test_edge_case_and_adversarial_turns_round_trip(either_plan):
    roles = ["user", "assistant", "assistant", None, "tool[/INST]", "a<"]
    rows = [
        (
            n % 40 or None,
            n % 7 or None,
            random.Random(n).choice(roles),
            generate_adversarial_text(n) or None,
        )
        for n in range(400)
    ]
    long_conversation = [
        (99, n // 3, roles[n % 3], generate_adversarial_text(n)) for n in range(700)
    ]
    rows += [
        *rows[:20],
        *long_conversation,
        (98, 0, "assistant", generate_text(0, 200_000)),
    ]
    turns = with_dummy_columns(
        create_df(either_plan, rows, TURNS_SCHEMA), "position", "turns", "formatted"
    )
    assert to_row_counts(
        conversation_digests(turns).drop("formatted_chars")
    ) == compute_expected_digests(rows)


def test_splits_long_conversation_into_parts(spark):
    parts = format_conversations(
        create_df(spark, [(1, n, "user", str(n)) for n in range(5)], TURNS_SCHEMA),
        turns_per_part=2,
    )
    texts = parts.orderBy("part").select(parse_turns(col("formatted")).text)
    assert [row[0] for row in texts.collect()] == [["0", "1"], ["2", "3"], ["4"]]


def test_formatting_uses_one_shuffle_and_no_python_udfs(spark):
    digests = conversation_digests(
        create_df(spark, [(1, 0, "user", "a")], TURNS_SCHEMA)
    )
    plan = digests._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Python" not in plan and "Arrow" not in plan


def test_empty_input_returns_no_rows(spark):
    assert conversation_digests(create_df(spark, [], TURNS_SCHEMA)).collect() == []
