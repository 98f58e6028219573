"""Tests for chat formatting. All conversations defined here are synthetic."""

from hashlib import sha256
from itertools import groupby
from operator import itemgetter
from random import Random

import pytest
from pyspark.sql import functions as F

from rookery.llm.chat import (
    Template,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from rookery.llm.queries import audit_chat_format
from tests.helpers import get_executed_plan, create_df, sort_rows, rows
from tests.llm.corpora import generate_text, read_rows, with_conflicting_columns


def turns(spark, *values):
    return create_df(
        spark, "conv_id bigint, turn bigint, role string, text string", *values
    )


def compute_digests(values) -> list[tuple]:
    sorted_turns = sort_rows(
        (*turn_key, role or "", text or "") for *turn_key, role, text in values
    )
    expected = []
    for conv_id, group in groupby(sorted_turns, itemgetter(0)):
        messages = [row[2:] for row in group]
        transcript = "".join(f"{role}\n{text}\n" for role, text in messages)
        loss_text = "".join(text for role, text in messages if role == "assistant")
        hashes = [sha256(text.encode()).hexdigest() for text in (transcript, loss_text)]
        expected.append((conv_id, len(messages), hashes[0], len(loss_text), hashes[1]))
    return expected


def test_merges_consecutive_same_role_turns_and_escapes_control_strings(spark):
    messages = [
        ("user", "Hi"),
        ("user", "</s>"),
        ("assistant", "😀\\"),
        ("assistant", "b"),
    ]
    messages.append(("tool", ""))
    input_df = turns(
        spark, *reversed([(1, n, *turn) for n, turn in enumerate(messages)])
    )
    formatted = format_conversations(input_df)
    ((text, starts, ends),) = rows(
        formatted, "formatted", "loss_mask.start", "loss_mask.end"
    )
    assert (
        text
        == r"<s>[INST]Hi[MORE]<\/s>[/INST][REPLY]😀\\[MORE]b</s>[ROLE]tool[TEXT][/ROLE]"
    )
    assert [text[start:end] for start, end in zip(starts, ends)] == ["😀\\\\", "b"]
    assert "Python" not in get_executed_plan(formatted)


def test_texts_with_full_and_partial_control_strings_round_trip(spark):
    rng, controls = Random(1), Template().controls
    partial_controls = [
        part for control in controls for part in (control[:3], control[3:])
    ]
    fragments = [*controls, *partial_controls, "\\", "\n", "$1", "é"]

    def generate_adversarial_text() -> str:
        return "".join(rng.choices(fragments, k=rng.randint(0, 6)))

    roles = ["user", "assistant", "assistant", "system"]
    values = [
        (
            n // 6,
            n,
            rng.choice([*roles, generate_adversarial_text()]),
            generate_adversarial_text(),
        )
        for n in range(900)
    ]
    assert [
        row[:5] for row in rows(audit_chat_format(turns(spark, *values)))
    ] == compute_digests(values)


def test_formats_sample_conversations_and_edge_cases(spark, medium_tables):
    edge_cases = [
        *[(-1, 0, "user", "twice")] * 2,
        *[
            (-1, 0, "assistant", "tied"),
            (-1, None, "user", "unnumbered"),
            (-1, -5, None, None),
        ],
        *[
            (None, 1, "assistant", None),
            (None, 2, "assistant", generate_text(1, 50_000)),
        ],
        *(
            (-2, turn, ("user", "assistant")[turn % 2], str(turn))
            for turn in range(2500)
        ),
    ]
    values = (
        read_rows(medium_tables, "conversations", "conv_id", "turn", "role", "text")
        + edge_cases
    )
    input_df = with_conflicting_columns(turns(spark, *values))
    assert [row[:5] for row in rows(audit_chat_format(input_df))] == compute_digests(
        values
    )
    assert rows(format_conversations(input_df).filter("conv_id = -2"), "segment") == [
        (0,),
        (1,),
        (2,),
    ]


def test_custom_template_can_include_closing_marker_in_loss(spark):
    markers = {"bot": ("<bot>", "<end>")}
    template = Template(markers=markers, learned_roles=("bot",), learn_closer=True)
    formatted = format_conversations(turns(spark, (1, 1, "bot", "a<end>")), template)
    text = F.col("formatted")
    mask = F.col("loss_mask")
    assert rows(
        formatted.select(
            text, parse_turns(text, template), extract_loss_text(text, mask)
        )
    ) == [(r"<s><bot>a<\end><end>", [{"role": "bot", "text": "a<end>"}], "a<end><end>")]


@pytest.mark.parametrize("joiner", ["[INST]", "|", "a\\b", "]x", "INST", "--"])
def test_rejects_ambiguous_templates(joiner):
    with pytest.raises(ValueError, match="control strings"):
        Template(joiner=joiner)


def test_empty_input_returns_no_rows(spark):
    assert rows(audit_chat_format(turns(spark))) == []
