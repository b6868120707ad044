"""Tests for prefix-target chat examples and their lossless round trip, using synthetic turns."""

import hashlib
import random
import re

import pytest
from pyspark.sql.functions import col, spark_partition_id

from bomcast.llm.chat_examples import (
    audit_examples,
    expand_conversations,
    loss_text,
    parse_turns,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import with_clashing_columns
from tests.tables import make_df


def make_chat_examples(spark, rows, **options):
    turns_df = make_df(
        spark, rows, "conv_id bigint, turn bigint, role string, text string"
    )
    return expand_conversations(with_clashing_columns(turns_df), **options)


def test_each_reply_is_the_target_of_one_example(spark):
    chat = [("system", "S"), ("user", "茶?"), ("assistant", "A</s>"), ("tool", "T")]
    chat += [("assistant", "\U0001f375"), ("user", "bye")]
    rows = [(7, turn, *message) for turn, message in enumerate(chat)]
    first_text = "<s>[SYSTEM]S[/SYSTEM][INST]茶?[/INST]A<\\/s></s>"
    second_text = f"{first_text}[ROLE]tool[/ROLE]T[/TURN]\U0001f375</s>"
    examples = sorted(make_chat_examples(spark, rows[::-1]).collect())
    actual = [
        (row.text, row.text[row.loss_start : row.loss_end], row.trainable)
        for row in examples
    ]
    assert actual == [
        (first_text, "A<\\/s>", True),
        (second_text, "\U0001f375", True),
        (f"{second_text}[INST]bye[/INST]", "", False),
    ]


def test_texts_and_roles_with_special_tokens_round_trip(spark):
    rng = random.Random(2)
    fragments = r"<s> </s> [INST] [/INST] [ROLE] [/ROLE] [/TURN] [/SYSTEM] < [ \ \ /s> INST] $1".split()

    def make_adversarial_text():
        return "".join(rng.choices([*fragments, "\n", " "], k=rng.randrange(6)))

    chats = [
        [
            (
                rng.choice(["user", "assistant", "system", make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(length)
        ]
        for length in [1, 2, 3, 5] * 50
    ]
    rows = [
        (id_, turn, *message)
        for id_, chat in enumerate(chats)
        for turn, message in enumerate(chat)
    ]
    parsed_df = make_chat_examples(spark, rows).select(
        "conv_id", parse_turns(col("text")), loss_text()
    )
    expected = [
        (id_, chat[: turn + 1], text if role == "assistant" else "")
        for id_, chat in enumerate(chats)
        for turn, (role, text) in enumerate(chat)
        if role == "assistant" or turn == len(chat) - 1
    ]
    assert sorted(map(tuple, parsed_df.collect())) == sorted(expected)


def test_audit_covers_edge_case_rows_with_one_shuffle(spark, plan_of):
    long_text = "word " * 200_000
    rows = [(1, None, "assistant", "last"), (1, 5, "user", "b"), (1, 5, "user", "a")]
    rows += [
        (1, 0, None, None),
        *[(2, 0, "assistant", long_text)] * 2,
        (None, 0, "user", ""),
    ]
    expected = [
        (1, 4, "\n\nuser\na\nuser\nb\nassistant\nlast\n", "last"),
        (2, 2, f"assistant\n{long_text}\n" * 2, long_text * 2),
        (None, 1, "user\n\n", ""),
    ]

    def sha256_hex(text):
        return hashlib.sha256(text.encode()).hexdigest()

    audit_df = audit_examples(make_chat_examples(spark, rows))
    plan = plan_of(audit_df)
    assert plan.count("Exchange") == 1 and not re.search("Python|Arrow|Pandas", plan)
    assert_rows_equal(
        audit_df.drop("formatted_chars"),
        [
            (id_, num_turns, sha256_hex(transcript), len(target), sha256_hex(target))
            for id_, num_turns, transcript, target in expected
        ],
    )


@pytest.mark.parametrize("long_id", [3, None])
def test_tiling_spreads_long_conversation_across_partitions_with_same_results(
    spark, nothing_broadcast, plan_of, long_id
):
    rows = [
        (long_id, turn, ("user", "assistant")[turn % 2], f"say {turn}")
        for turn in range(401)
    ]
    rows += [
        (long_id, None, None, None),
        (8, 0, "assistant", "short"),
        (9, 0, None, "no reply"),
    ]
    tiled_df = make_chat_examples(spark, rows, replies_per_tile=5)
    baseline_df = make_chat_examples(spark, rows)
    assert_rows_equal(tiled_df, baseline_df)
    assert_rows_equal(audit_examples(tiled_df), audit_examples(baseline_df))
    partition_sizes = [
        n for _, n in tiled_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 203 and max(partition_sizes) < 203 / 3
    assert not re.search("Python|Arrow|Pandas", plan_of(tiled_df))


def test_empty_input_returns_no_rows(spark):
    assert audit_examples(make_chat_examples(spark, [])).collect() == []
