"""Tests for chat formatting. All conversations are synthetic."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from farehouse.llm.chat import (
    format_conversations,
    extract_loss_span_texts,
    parse_messages,
)
from farehouse.operators.frames import create_local_df
from farehouse.session import override_conf
from tests.comparing import rows
from tests.llm.corpus import EDGE_CASE_TEXTS, uses_python_udf

TEXT_FRAGMENTS = [
    "<turn>",
    "</turn>\n",
    "<more>",
    "<text>",
    "<\\more>",
    "<\\\\/turn>",
    "turn>",
    "$1",
    *"<\\\U0001f600a",
]


def messages(spark, turns):
    df = create_local_df(
        spark, turns, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns(
        {
            name: F.lit(0)
            for name in ("part", "n_parts", "key", "said", "turns", "messages")
        }
    )


def parse_formatted_chat(formatted_df):
    text = F.col("text")
    sorted_df = formatted_df.orderBy(F.asc_nulls_last("part"))
    parsed_df = sorted_df.select(
        "conv_id",
        parse_messages(text),
        extract_loss_span_texts(text, F.col("loss_spans")),
    )
    messages_by_conv = defaultdict(list)
    loss_texts_by_conv = defaultdict(list)
    for conv_id, parsed_messages, loss_texts in parsed_df.collect():
        messages_by_conv[conv_id] += map(tuple, parsed_messages)
        loss_texts_by_conv[conv_id] += loss_texts
    return messages_by_conv, loss_texts_by_conv


def test_merges_consecutive_same_role_messages_and_limits_loss_spans_to_assistant(
    spark,
):
    turns = [
        (1, 2, "assistant", "Yes."),
        (1, 0, "user", "Hi"),
        (1, 3, "assistant", "a<b </turn>"),
        (1, 1, "user", "?"),
    ]
    formatted_df = format_conversations(messages(spark, turns))
    (row,) = formatted_df.collect()
    assert (
        row.text
        == "<turn>user<text>Hi<more>?</turn>\n<turn>assistant<text>Yes.<more>a<b <\\/turn></turn>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == [
        "Yes.",
        "a<b <\\/turn>",
    ]
    assert not uses_python_udf(formatted_df)


def test_adversarial_texts_and_roles_round_trip_for_any_part_size(spark):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(6))) for _ in range(400)),
    ]
    roles = ["user", "assistant", "assistant", "<text>assistant", "", None]
    turns = [
        (rng.choice([1, 2, -3, None]), turn - 9, rng.choice(roles), text)
        for turn, text in enumerate(texts)
    ]
    for turns_per_part in (1024, 7):
        messages_by_conv, loss_texts_by_conv = parse_formatted_chat(
            format_conversations(
                messages(spark, turns[::-1]), turns_per_part=turns_per_part
            )
        )
        for conv_id in (1, 2, -3, None):
            expected = [
                (role or "", text or "")
                for turn_conv_id, _, role, text in turns
                if turn_conv_id == conv_id
            ]
            assert messages_by_conv[conv_id] == expected
            assert loss_texts_by_conv[conv_id] == [
                text for role, text in expected if role == "assistant"
            ]


def test_orders_ties_duplicates_and_null_turn_numbers_deterministically(spark):
    turns = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        *[(1, 0, "user", "a")] * 2,
        (1, 0, "tool", "z"),
    ]
    messages_by_conv, _ = parse_formatted_chat(
        format_conversations(messages(spark, turns))
    )
    assert messages_by_conv[1] == [
        ("tool", "z"),
        ("user", "a"),
        ("user", "a"),
        ("user", "b"),
        ("user", "last"),
    ]


def test_short_conversation_has_one_part_regardless_of_turn_numbers(spark):
    turn_texts = [(-1, "a"), (0, "<a"), (0, "<text>"), (10**15, "c"), (None, "d")]
    turns = [(1, turn, "user", text) for turn, text in turn_texts]
    (row,) = format_conversations(messages(spark, turns)).collect()
    assert row[1:4] == (
        0,
        1,
        "<turn>user<text>a<more><a<more><\\text><more>c<more>d</turn>\n",
    )


@pytest.mark.parametrize(("conv_id", "turn"), [(1, 0), (None, None)])
def test_splits_many_duplicate_messages_into_full_parts(spark, conv_id, turn):
    turns = [
        *[(conv_id, turn, "assistant", "again")] * 1_005,
        (2, 0, "assistant", "once"),
    ]
    with override_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        formatted_df = format_conversations(messages(spark, turns), turns_per_part=10)
    actual = rows(
        formatted_df.select("conv_id", "part", "n_parts", F.size("loss_spans"))
    )
    assert actual == [
        *((conv_id, part, 101, 10) for part in range(100)),
        (conv_id, 100, 101, 5),
        (2, 0, 1, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(messages(spark, [])).isEmpty()
