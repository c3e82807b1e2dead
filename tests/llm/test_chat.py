"""Tests for chat template formatting. All conversations are synthetic."""

import hashlib
import random
from dataclasses import replace

import pytest

from tests.llm.support import collect_by_id, create_docs_df
from wardlight.errors import InvalidSettingsError
from wardlight.llm.chat import (
    INSTRUCT_TEMPLATE,
    Role,
    ChatTemplate,
    conversation_digests,
    format_conversations,
)

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "x": "narrator"}


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_loss_mask_covers_only_assistant_text(spark):
    turns_df = create_docs_df(
        spark,
        [
            (1, 2, "assistant", "Hi </s>"),
            (1, 1, "user", None),
            (1, 0, "system", "Be\\"),
        ],
        SCHEMA,
    )
    (row,) = format_conversations(turns_df).collect()
    assert row.text == "<s>[SYS]Be\\\\[/SYS][INST][/INST][REPLY]Hi <\\/s></s>"
    assert [segment.text for segment in row.segments if segment.loss] == [
        "Hi <\\/s>"
    ] and row.valid


@pytest.mark.parametrize("turns_per_part", [1, 2, 1024])
def test_state_machine_flags_out_of_order_turns_across_parts(spark, turns_per_part):
    cases = {
        "ua": [],
        "suattaua": [],
        "uau": [],
        "a": [0],
        "uuaaua": [1, 3],
        "uasua": [2],
        "uxa": [1],
    }
    rows = [
        (conv_id, turn, ROLES[role], "x")
        for conv_id, roles in enumerate(cases)
        for turn, role in enumerate(roles)
    ]
    parts = (
        format_conversations(
            create_docs_df(spark, rows, SCHEMA), INSTRUCT_TEMPLATE, turns_per_part
        )
        .orderBy("part")
        .collect()
    )
    for conv_id, (roles, invalid_turns) in enumerate(cases.items()):
        conv_parts = [part for part in parts if part.conv_id == conv_id]
        assert [
            turn for part in conv_parts for turn in part.faulty_turns
        ] == invalid_turns
        assert {part.valid for part in conv_parts} == {
            not invalid_turns and roles.endswith("a")
        }
        assert "".join(part.text for part in conv_parts).rfind("<s>") == 0
        assert max(part.n_turns for part in conv_parts) <= turns_per_part


def test_adversarial_and_long_texts_round_trip(spark):
    rng = random.Random(0)
    fragments = [
        *INSTRUCT_TEMPLATE.controls,
        "\\",
        "\\\\",
        "<",
        "[",
        "/s>",
        "<\\/s>",
        "\n",
        "\r",
        "$1",
        "😀",
        " ",
        "INST]",
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(8)))

    conversations = {
        conv_id: [
            (
                rng.choice([*ROLES.values(), make_adversarial_text()]),
                make_adversarial_text(),
            )
            for _ in range(6)
        ]
        for conv_id in range(100)
    }
    conversations |= {
        -1: [("user", "a"), ("assistant", "[INST]\\ é" * 100_000)],
        -2: [("assistant", make_adversarial_text())] * 3000,
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in conversations.items()
        for turn, message in enumerate(messages)
    ]
    parts_df = format_conversations(create_docs_df(spark, rows, SCHEMA))
    loss_texts = [
        segment.text
        for part in parts_df.collect()
        for segment in part.segments
        if segment.loss
    ]
    assert not any(
        control_token in loss_text
        for loss_text in loss_texts
        for control_token in INSTRUCT_TEMPLATE.controls
    )
    digests = collect_by_id(conversation_digests(parts_df), "conv_id")
    for conv_id, messages in conversations.items():
        assistant_text = "".join(text for role, text in messages if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        assert digests[conv_id][1:5] == (
            len(messages),
            sha256(transcript),
            len(assistant_text),
            sha256(assistant_text),
        )


def test_nulls_ties_and_duplicate_rows_are_kept_and_flagged(spark):
    rows = [
        (None, 0, "user", "b"),
        (None, 0, "user", "a"),
        (None, 0, "user", "a"),
        (None, None, None, None),
    ]
    first, last = (
        format_conversations(create_docs_df(spark, rows, SCHEMA))
        .orderBy("part")
        .collect()
    )
    assert (
        first.text + last.text
        == "<s>[INST]a[/INST][INST]a[/INST][INST]b[/INST][ROLE][TEXT][/TEXT]"
    )
    assert (first.faulty_turns, last.faulty_turns, first.valid) == (
        [0, 0],
        [None],
        False,
    )


def test_handles_empty_input_and_extra_columns(spark):
    assert format_conversations(create_docs_df(spark, [], SCHEMA)).collect() == []
    turns_df = create_docs_df(spark, [(1, 0, "user", "a")], SCHEMA)
    extended_df = turns_df.selectExpr(
        "*", "1 AS place", "2 AS part", "3 AS segments", "4 AS valid", "5 AS state"
    )
    assert (
        format_conversations(extended_df).collect()
        == format_conversations(turns_df).collect()
    )


def test_applies_custom_template_and_rejects_invalid_templates(spark):
    bot_role = Role(
        "<|bot|>", "<|end|>", ["bot"], loss=True, closing_loss=True, final=True
    )
    turns_df = create_docs_df(spark, [(1, 0, "bot", "a")], SCHEMA)
    (row,) = format_conversations(
        turns_df, ChatTemplate({"bot": bot_role}, ["bot"])
    ).collect()
    assert (
        row.segments
        == [("<s>", False), ("<|bot|>", False), ("a", True), ("<|end|>", True)]
        and row.valid
    )
    for override in (
        {"closing": "##"},
        {"closing": "<s>>"},
        {"opening": "<s>"},
        {"followed_by": ["ghost"]},
    ):
        with pytest.raises(InvalidSettingsError):
            ChatTemplate({"bot": replace(bot_role, **override)}, ["bot"])
