"""Tests for chat formatting round trips and turn order validation. All turns are synthetic."""

from collections import defaultdict
from dataclasses import replace
from hashlib import sha256
from random import Random

import pytest

from tests.llm import corpora
from tests.support import collect_sorted_tuples
from wattyard.llm.chat import (
    INSTRUCT_TEMPLATE,
    Role,
    Template,
    assemble_conversations,
    format_turns,
)
from wattyard.llm.chat_audit import audit_conversations

TAGGED_TEMPLATE = Template(
    roles={
        "user": Role("<|turn|>user\n", "<|end|>\n", ["assistant"], may_start=True),
        "assistant": Role(
            "<|turn|>assistant\n", "<|end|>\n", may_end=True, learn_text=True
        ),
    },
    controls=["<|turn|>", "<|end|>", "<|as|>"],
    stranger=("<|as|>", "<|as|>\n", "<|end|>\n"),
    escape="\\",
)


def turns(spark, *rows: tuple):
    schema = "conv_id bigint, turn bigint, role string, text string"
    return spark.createDataFrame(list(rows), schema)


def digests(rows: list[tuple]) -> dict[int | None, tuple]:
    """Compute the expected round-trip counts and digests directly from the input rows."""
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    expected = {}
    for conv_id, conv_turns in conversations.items():
        transcript = "".join(
            f"{role}\n{text}\n" for *_, role, text in sorted(conv_turns)
        )
        loss_text = "".join(
            text for *_, role, text in sorted(conv_turns) if role == "assistant"
        )
        hashes = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
        expected[conv_id] = (len(conv_turns), hashes[0], len(loss_text), hashes[1])
    return expected


def round_trip(
    turns_df, template: Template = INSTRUCT_TEMPLATE, max_turns: int = 1000
) -> dict:
    assembled = assemble_conversations(
        format_turns(turns_df, template, max_turns), max_turns
    )
    return {
        row[0]: row[1:5] for row in audit_conversations(assembled, template).collect()
    }


def test_formats_conversation_with_expected_text_and_loss_mask(spark):
    turns_df = turns(
        spark,
        (1, 9, "assistant", "No </s>"),
        (1, 0, "system", "S"),
        (1, 2, "user", "Hi"),
    )

    conversation = assemble_conversations(format_turns(turns_df)).first()

    assert conversation.text == "<s>[SYSTEM] S [/SYSTEM][INST] Hi [/INST]No <␛/s></s>"
    assert [part.text for part in conversation.segments if part.loss] == ["No <␛/s>"]
    assert conversation.violation is None


def test_template_can_include_closing_token_in_loss_mask(spark):
    assistant = replace(INSTRUCT_TEMPLATE.roles["assistant"], learn_closing=True)
    template = replace(
        INSTRUCT_TEMPLATE, roles={**INSTRUCT_TEMPLATE.roles, "assistant": assistant}
    )

    turn = format_turns(turns(spark, (1, 0, "assistant", "Yes")), template).first()

    assert turn.segments == [("<s>", False), ("Yes", True), ("</s>", True)]


@pytest.mark.parametrize("max_turns", [1000, 2])
def test_reports_first_turn_order_violation(spark, many_partitions, max_turns):
    cases = {
        "system user assistant tool tool assistant": None,
        "assistant user assistant": "bad_start",
        "user assistant user user assistant": "out_of_turn",
        "user assistant system": "out_of_turn",
        "user assistant user": "unfinished",
        "user narrator assistant": "unknown_role",
    }
    rows = [
        (conv_id, turn, role, "")
        for conv_id, roles in enumerate(cases)
        for turn, role in enumerate(roles.split())
    ]

    conversations = assemble_conversations(
        format_turns(turns(spark, *rows), max_turns=max_turns)
    )

    assert collect_sorted_tuples(conversations, "conv_id", "violation") == list(
        enumerate(cases.values())
    )


@pytest.mark.parametrize(
    ("template", "max_turns"),
    [(INSTRUCT_TEMPLATE, 1000), (INSTRUCT_TEMPLATE, 7), (TAGGED_TEMPLATE, 1000)],
)
def test_round_trip_preserves_adversarial_input(
    spark, small_batches, template, max_turns
):
    rng = Random(max_turns)
    fragments = [
        *template.controls,
        template.escape,
        " ",
        "\n",
        "$1",
        "\\",
        "😀",
        "user",
    ]
    fragments += [
        part for control in template.controls for part in (control[:1], control[1:])
    ]

    def make_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    roles = [*template.roles, "assistant", None]
    rows = [
        (
            rng.randrange(40),
            turn,
            rng.choice([*roles, make_adversarial_text()]),
            make_adversarial_text(),
        )
        for turn in range(300)
    ]

    assert round_trip(turns(spark, *rows), template, max_turns) == digests(rows)
    for turn in format_turns(turns(spark, *rows), template).collect():
        assert not any(
            control in turn.segments[1].text for control in template.controls
        )


def test_rejects_role_delimiter_without_control_token():
    with pytest.raises(ValueError, match="must hold a control"):
        replace(INSTRUCT_TEMPLATE, roles={"user": Role("User: ", "</s>")})


def test_handles_edge_case_rows(spark):
    rows = [
        *[(1, 0, "user", "again")] * 2,
        (1, 0, "assistant", "a tie"),
        (1, None, "assistant", "last"),
        (2, 0, "user", None),
        (2, 1, "assistant", corpora.prose(1, 60_000)),
        (None, None, None, None),
    ]

    assert round_trip(
        corpora.with_clashing_columns(turns(spark, *rows), "position")
    ) == digests(rows)
    assert round_trip(turns(spark)) == {}
