"""Tests for chat formatting, using synthetic conversations."""

import random
from dataclasses import replace
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from loanloom.llm.chat import format_chats, summarize_formatted_chats
from loanloom.llm.chat_template import INSTRUCT, ChatTemplate, Role
from tests.comparing import assert_rows_equal
from tests.llm.made_up import EDGE_CASE_TEXTS, generate_text, table

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
ROLES = {
    "s": "system",
    "u": "user",
    "a": "assistant",
    "t": "tool",
    "x": "[TEXT]narrator",
}
TEMPLATE_WITH_HEADERS = ChatTemplate(
    roles={
        "user": Role("<|start|>user\n", "<|end|>\n", ("assistant",)),
        "assistant": Role("<|start|>assistant\n", "<|end|>\n", ("user",), True, True),
    },
    first=("user",),
    last=("assistant",),
    controls=("<|start|>", "<|says|>", "<|end|>"),
    other=("<|start|>other ", "<|says|>", "<|end|>\n"),
)


def make_conversation(conv_id, roles):
    return [
        (conv_id, turn, ROLES[role], f"{role}{turn}") for turn, role in enumerate(roles)
    ]


def reference_summary(rows):
    for conv_id in {row[0] for row in rows}:
        turns = [
            (t is None, t or 0, r or "", x or "") for c, t, r, x in rows if c == conv_id
        ]
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests = [
            sha256(text.encode()).hexdigest() for text in (transcript, loss_text)
        ]
        yield conv_id, len(turns), digests[0], len(loss_text), digests[1]


def test_segments_and_loss_flags(spark):
    rows = [(1, 1, "assistant", "a\\b</s>"), (1, 0, "user", "[INST]hi")]
    (segments,) = (
        format_chats(table(spark, rows, TURNS_SCHEMA)).select("segments").first()
    )
    assert list(map(tuple, segments)) == [
        ("<s>", False),
        ("[INST]", False),
        ("[\\INST]hi", False),
        ("[/INST]", False),
        ("[REPLY]", False),
        ("a\\\\b<\\/s>", True),
        ("</s>", False),
    ]


def test_custom_template_can_include_closing_marker_in_loss(spark):
    rows = [(1, 0, "user", "<|end|>"), (1, 1, "assistant", "ok")]
    (segments,) = (
        format_chats(table(spark, rows, TURNS_SCHEMA), TEMPLATE_WITH_HEADERS)
        .select("segments")
        .first()
    )
    text = "".join(segment.text for segment in segments)
    assert text == "<|start|>user\n<\\|end|><|end|>\n<|start|>assistant\nok<|end|>\n"
    assert [segment.text for segment in segments if segment.loss] == ["ok", "<|end|>\n"]
    assert list(TEMPLATE_WITH_HEADERS.parse(text)) == [
        ("user", "<|end|>"),
        ("assistant", "ok"),
    ]


@pytest.mark.parametrize("turns_per_part", [2, 100])
def test_state_machine_reports_misplaced_turns_across_parts(spark, turns_per_part):
    role_sequences = ["suatta", "uau", "aua", "uaaua", "uasua", "uxa"]
    rows = [
        row
        for conv_id, roles in enumerate(role_sequences)
        for row in make_conversation(conv_id, roles)
    ]
    validation_df = (
        format_chats(table(spark, rows, TURNS_SCHEMA), turns_per_part=turns_per_part)
        .groupBy("conv_id")
        .agg(
            F.sort_array(F.flatten(F.collect_list("misplaced"))),
            F.collect_list("finished"),
        )
    )
    assert_rows_equal(
        validation_df,
        [
            (0, [], [True]),
            (1, [], [False]),
            (2, [0], [True]),
            (3, [2], [True]),
            (4, [2], [True]),
            (5, [1, 2], [True]),
        ],
    )


@pytest.mark.parametrize("turns_per_part", [7, 1000])
def test_edge_case_turns_round_trip(spark, turns_per_part):
    rng = random.Random(3)
    fragments = [*INSTRUCT.controls, "\\", "[", "<", "/", "s>", "INST]", "\n", "$0"]
    injection_texts = ["".join(rng.choices(fragments, k=6)) for _ in range(200)]
    texts = [*injection_texts, *EDGE_CASE_TEXTS, generate_text(1, 200_000)]
    ids = [1, 1, 1, 2, None]
    turns = [*range(20), None]
    roles = [*ROLES.values(), None]
    rows = [
        (rng.choice(ids), rng.choice(turns), rng.choice(roles), text) for text in texts
    ]
    rows += rows[:9] + make_conversation(3, "ua")

    input_df = table(spark, rows, TURNS_SCHEMA).withColumns(
        {"said": F.lit(1), "part": F.lit(2)}
    )
    formatted = format_chats(input_df, turns_per_part=turns_per_part).checkpoint()
    summary_columns = [
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
    ]
    assert_rows_equal(
        summarize_formatted_chats(formatted).select(summary_columns),
        reference_summary(rows),
    )
    assert formatted.agg(F.max(F.size("segments"))).first()[0] <= 1 + 3 * turns_per_part


def test_empty_input_returns_no_conversations(spark):
    assert (
        summarize_formatted_chats(format_chats(table(spark, [], TURNS_SCHEMA))).count()
        == 0
    )


@pytest.mark.parametrize(
    "change",
    [
        {"first": ("nobody",)},
        {"controls": ("<s>",)},
        {"controls": (*INSTRUCT.controls, "x[")},
        {"controls": (*INSTRUCT.controls, "#")},
        {"other": ("[INST]", "[TEXT]", "[/TEXT]")},
    ],
)
def test_rejects_ambiguous_template(change):
    with pytest.raises(ValueError):
        replace(INSTRUCT, **change)
