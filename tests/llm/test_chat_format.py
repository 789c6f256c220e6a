"""Tests for chat formatting. All chat turns are synthetic."""

import random

import pytest
from pyspark.sql.functions import col, size

from needlemill.llm.chat_format import (
    ChatTemplate,
    format_conversations,
    extract_loss_text,
    parse_turns,
)
from tests.brute_force.basics import group_by_key
from tests.llm.support import table, with_conflicting_columns
from tests.support import assert_rows_equal, collect_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
BRACKET_TEMPLATE = ChatTemplate(
    "[TURN]", "«:»", "</s>\n", ("[INST]",), "¦", trained_role="user"
)


def parse_formatted_conversations(formatted_df, template=ChatTemplate()):
    """Return each conversation's parsed turns and loss span texts, concatenated across parts."""
    text = col("text")
    columns = parse_turns(text, template), extract_loss_text(
        text, col("loss_spans"), template
    )
    parts = collect_rows(
        formatted_df.sort("conv_id", "part").select("conv_id", *columns)
    )
    return {
        conv_id: tuple(sum(column, ()) for column in zip(*parsed_parts))
        for conv_id, parsed_parts in group_by_key(
            (part[0], part[1:]) for part in parts
        ).items()
    }


def test_formats_text_and_loss_spans(spark):
    turns = [
        (1, 1, "assistant", "é </s>"),
        (1, 0, "user", "😀\\"),
        (1, 2, "assistant", None),
    ]
    text = (
        "<|im_start|>user<|im_sep|>😀\\\\<|im_end|>"
        "<|im_start|>assistant<|im_sep|>é <\\/s><|im_end|>"
        "<|im_start|>assistant<|im_sep|><|im_end|>"
    )
    first_start = text.index("é")
    last_start = text.rindex("<|im_end|>")
    formatted_df = format_conversations(table(spark, turns, TURNS_SCHEMA))
    assert_rows_equal(
        formatted_df,
        [(1, 0, text, [(first_start, first_start + 7), (last_start, last_start)])],
    )


@pytest.mark.parametrize("template", [ChatTemplate(), BRACKET_TEMPLATE])
def test_adversarial_text_round_trips_without_control_token_injection(
    cramped, template
):
    rng = random.Random(0)
    fragments = [*template.controls, template.escape, "\n", "\0", "é", "$1", "x"]
    fragments += [
        part for c in template.controls for part in (c[:1], c[1:], c[:-1], c[-1:])
    ]

    def make_adversarial_text():
        return "".join(rng.choices(fragments, k=rng.randrange(9)))

    turns = [
        (
            n % 40 if n % 3 else 0,
            n - 50,
            rng.choice(["user", "assistant", make_adversarial_text()]),
            make_adversarial_text(),
        )
        for n in range(600)
    ]
    formatted_df = format_conversations(
        table(cramped, turns[::-1], TURNS_SCHEMA), template, part_turns=64
    )
    expected = {
        conv_id: (
            tuple(messages),
            tuple(text for role, text in messages if role == template.trained_role),
        )
        for conv_id, messages in group_by_key(
            (turn[0], turn[2:]) for turn in turns
        ).items()
    }
    assert parse_formatted_conversations(formatted_df, template) == expected
    full_text = "".join(row.text for row in formatted_df.collect())
    counts = [full_text.count(token) for token in template.controls]
    assert counts == [600] * 3 + [0] * len(template.reserved)


def test_handles_edge_case_rows(spark):
    long_text = "é</s>" * 400_000
    turns = [
        (1, 1, "user", "b"),
        (1, 1, "user", "a"),
        (1, 1, "user", "a"),
        (1, None, None, None),
    ]
    turns += [(None, 0, "user", "lost"), (2, 0, "assistant", long_text)]
    formatted_df = format_conversations(
        with_conflicting_columns(table(spark, turns, TURNS_SCHEMA), "part loss_spans")
    )
    assert parse_formatted_conversations(formatted_df) == {
        1: ((("", ""), ("user", "a"), ("user", "a"), ("user", "b")), ()),
        2: ((("assistant", long_text),), (long_text,)),
    }


def test_splits_conversation_with_null_turn_numbers(cramped):
    messages = [("user", f"{i:03}") for i in range(100)]
    turns = [*((1, None, *turn) for turn in messages[::-1]), (2, 0, "user", "short")]
    formatted_df = format_conversations(
        table(cramped, turns, TURNS_SCHEMA), part_turns=10
    )
    assert formatted_df.count() == 11
    assert parse_formatted_conversations(formatted_df) == {
        1: (tuple(messages), ()),
        2: ((("user", "short"),), ()),
    }


def test_splits_by_turn_count_regardless_of_turn_numbers(spark):
    turn_numbers = {1: [1_000, 2_000], 2: [-1, 0], 3: [-7, 0, 10**12, 10**12 + 1]}
    turns = [
        (conv_id, turn, "user", "hi")
        for conv_id, numbers in turn_numbers.items()
        for turn in numbers
    ]
    formatted_df = format_conversations(table(spark, turns, TURNS_SCHEMA), part_turns=3)
    sizes_df = formatted_df.select("conv_id", "part", size(parse_turns(col("text"))))
    assert_rows_equal(sizes_df, [(1, 0, 2), (2, 0, 2), (3, 0, 3), (3, 1, 1)])


def test_empty_input_returns_no_rows(spark):
    assert format_conversations(table(spark, [], TURNS_SCHEMA)).collect() == []


@pytest.mark.parametrize(
    "options",
    [
        {"escape": "|"},
        {"turn_end": "\n"},
        {"turn_end": "##"},
        {"reserved": ("im_sep",)},
    ],
)
def test_rejects_template_that_cannot_round_trip(options):
    with pytest.raises(ValueError):
        ChatTemplate(**options)
