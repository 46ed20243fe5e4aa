"""Tests for chat formatting and validation. All conversations are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import spark_partition_id

from fleetgauge.llm import chat, queries
from fleetgauge.llm.tables import SCHEMAS
from fleetgauge.runtime import create_small_dataframe
from tests.llm.corpus import sort_rows, generate_text, with_conflicting_columns
from tests.support import get_physical_plan, collect_sorted_rows


def make_conversations_df(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, SCHEMAS["conversations"])
    )


def test_segments_and_loss_flags(spark):
    rows = [
        (1, 5, "assistant", "Hi </s>"),
        (1, 0, "system", "Be kind"),
        (1, 2, "user", "a\\b"),
    ]
    (example,) = chat.format_conversations(make_conversations_df(spark, rows)).collect()
    assert example.text == r"<s>[SYS]Be kind[/SYS][INST]a\\b[/INST][REPLY]Hi <\/s></s>"
    assert [segment.text for segment in example.segments if segment.loss] == [
        r"Hi <\/s>"
    ]
    assert example.valid
    segments_by_turn = collect_sorted_rows(
        chat.format_turns(make_conversations_df(spark, rows)), "turn", "segments"
    )
    assert [
        segment for _, segments in segments_by_turn for segment in segments
    ] == example.segments


def test_state_machine_validates_turn_order(spark):
    roles = {
        "s": "system",
        "u": "user",
        "a": "assistant",
        "t": "tool",
        "x": "narrator",
        "-": None,
    }
    cases = {
        "suaua": (0, True),
        "uatta": (0, True),
        "uau": (0, False),
        "aua": (1, False),
        "uuaa": (2, False),
        "usua": (1, False),
        "uxa": (2, False),
        "u-a": (2, False),
    }
    rows = [
        (conv_id, 700 * index - 900, roles[role_code], "text")
        for conv_id, role_codes in enumerate(cases)
        for index, role_code in enumerate(role_codes)
    ]
    rows += [(20, 0, "user", "a"), (20, 0, "user", "a"), (20, 1, "assistant", "b")]
    rows += [(21, 0, "user", "a"), (21, None, "assistant", "b")]
    expected = [(conv_id, *result) for conv_id, result in enumerate(cases.values())]
    actual_df = chat.validate_conversations(make_conversations_df(spark, rows))
    assert collect_sorted_rows(actual_df) == [*expected, (20, 2, False), (21, 1, False)]
    examples_df = chat.format_conversations(make_conversations_df(spark, rows))
    assert collect_sorted_rows(examples_df, *actual_df.columns) == collect_sorted_rows(
        actual_df
    )


def test_random_conversations_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *chat.INSTRUCT_TEMPLATE.markers,
        "\\",
        "[",
        "<",
        "/s>",
        "INST]",
        "\n",
        "é😀",
        "$1",
        " ",
    ]
    roles = ["user", "assistant", "assistant", "system", "tool", None, "[SAYS]\\"]

    def generate_message():
        if rng.random() > 0.1:
            return "".join(rng.choices(fragments, k=rng.randrange(8)))

    choices = [None, *range(40)], [None, *range(9)], roles
    rows = [(*map(rng.choice, choices), generate_message()) for _ in range(300)]
    rows += [*rows[:20], (50, 0, "assistant", generate_text(50_000, 1) + "\\" * 20_001)]
    expected = []
    for conv_id in {row[0] for row in rows}:
        turns = sorted(
            (turn is None, turn or 0, role or "", text or "")
            for row_conv_id, turn, role, text in rows
            if row_conv_id == conv_id
        )
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in turns)
        loss_text = "".join(text for *_, role, text in turns if role == "assistant")
        digests = [
            sha256(value.encode()).hexdigest() for value in (full_text, loss_text)
        ]
        expected.append((conv_id, len(turns), digests[0], len(loss_text), digests[1]))
    digests_df = queries.chat_digests(make_conversations_df(spark, rows))
    assert collect_sorted_rows(digests_df, *digests_df.columns[:5]) == sort_rows(
        expected
    )
    assert "Python" not in get_physical_plan(digests_df)


def test_long_conversation_is_formatted_without_partition_skew(spark, like_a_cluster):
    turns_df = spark.range(40_000).selectExpr(
        "1 AS conv_id",
        "id AS turn",
        "if(id % 2 = 0, 'user', 'assistant') AS role",
        "'hi' AS text",
    )
    valid_df = chat.format_turns(turns_df).filter("legal")
    partition_sizes = [
        size for _, size in valid_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 8_000


def test_formats_with_custom_template(spark):
    roles = {
        "user": chat.RoleSpec("<|user|>", "<|end|>", follows=(chat.START_STATE, "bot")),
        "bot": chat.RoleSpec(
            "<|bot|>", "<|end|>", follows=("user",), loss=True, loss_on_closing=True
        ),
    }
    template = chat.ChatTemplate(roles, final=("bot",))
    turns_df = make_conversations_df(
        spark, [(1, 0, "user", "<|bot|>"), (1, 1, "bot", "no")]
    )
    (example,) = chat.format_conversations(turns_df, template).collect()
    assert (
        example.text == r"<s><|user|><\|bot|><|end|><|bot|>no<|end|>" and example.valid
    )
    assert [segment.text for segment in example.segments if segment.loss] == [
        "no",
        "<|end|>",
    ]


@pytest.mark.parametrize("opening", ["#", "###", "a\\b", "<s>>", "[ROLE]"])
def test_rejects_ambiguous_markers(opening):
    with pytest.raises(ValueError):
        chat.ChatTemplate(
            {"user": chat.RoleSpec(opening, "[END]", (chat.START_STATE,))}, ("user",)
        )


def test_empty_input_returns_no_rows(spark):
    assert queries.chat_digests(make_conversations_df(spark, [])).isEmpty()
