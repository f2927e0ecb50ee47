"""Tests for chat template formatting and round-trip parsing. All conversation turns are synthetic."""

import hashlib
import random
from itertools import groupby

import pytest

from cardlake.errors import SettingsError
from cardlake.llm.chat import ChatTemplate, format_conversations
from cardlake.llm.queries import chat_round_trip
from tests.llm.corpus import (
    collect_sorted,
    make_df,
    get_physical_plan,
    with_conflicting_columns,
)

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def summarize_conversations(rows):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    sorted_rows = sorted(
        (c is None, c or 0, n is None, n or 0, role or "", text or "")
        for c, n, role, text in rows
    )
    for (is_null_id, conv_id), group in groupby(sorted_rows, lambda row: row[:2]):
        turns = [row[4:] for row in group]
        loss_text = "".join(text for role, text in turns if role == "assistant")
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        yield None if is_null_id else conv_id, len(turns), sha256(transcript), len(
            loss_text
        ), sha256(loss_text)


def test_merges_consecutive_turns_with_same_role(spark):
    rows = [
        (1, 3, "assistant", "Yes 😀"),
        (1, 1, "user", "Hi"),
        (1, 2, "user", "a<b </s>"),
        (1, 9, "assistant", "Go"),
    ]
    result_df = format_conversations(
        with_conflicting_columns(
            make_df(spark, TURNS_SCHEMA, rows), "part", "turns", "key", "chars"
        )
    )
    (row,) = result_df.collect()
    assert row.text == (
        "<|im_start|>user<|im_sep|>Hi<|im_next|>a<b <\\/s><|im_end|>"
        "<|im_start|>assistant<|im_sep|>Yes 😀<|im_next|>Go<|im_end|>"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["Yes 😀", "Go"]
    assert (
        "Python" not in get_physical_plan(result_df)
        and get_physical_plan(result_df.select("*")).count("Exchange") == 1
    )


@pytest.mark.parametrize("part_chars", [2**20, 1500])
def test_adversarial_and_edge_case_turns_round_trip(spark, many_partitions, part_chars):
    rng = random.Random(0)
    fragments = [
        *ChatTemplate().controls,
        "<",
        "[",
        "\\",
        "|im_end|>",
        "/s>",
        "INST]",
        "\n",
        "😀",
        "$0",
        "ok",
    ]

    def make_text():
        return rng.choice((None, "", *["".join(rng.choices(fragments, k=6))] * 6))

    roles = ("user", "assistant", "assistant", None, "<|im_sep|>\n")
    conv_ids = (None, 0, 0, 0, *range(40))
    turn_numbers = (None, *range(6))
    rows = [
        (*map(rng.choice, (conv_ids, turn_numbers, roles)), make_text())
        for _ in range(300)
    ]
    rows += [*rows[:20], (99, 0, "assistant", "long " * 300_000)]
    actual = collect_sorted(
        chat_round_trip(make_df(spark, TURNS_SCHEMA, rows), part_chars=part_chars),
        "conv_id",
    )
    assert [row[:5] for row in actual] == list(summarize_conversations(rows))


def test_escapes_control_strings_in_turn_text(spark):
    template = ChatTemplate()
    text = "".join(template.controls) + "<<s>[[INST]"
    formatted = (
        format_conversations(make_df(spark, TURNS_SCHEMA, [(1, 0, "user", text)]))
        .first()
        .text
    )
    assert [formatted.count(control) for control in template.controls] == [
        1,
        1,
        0,
        1,
        0,
        0,
        0,
        0,
        0,
    ]


def test_splits_oversized_conversation_with_identical_turns(spark, many_partitions):
    parts = format_conversations(
        make_df(spark, TURNS_SCHEMA, [(1, 0, "user", "x" * 40)] * 1000),
        part_chars=30_000,
    ).collect()
    actual = sorted((row.part, row.is_whole, row.text.count("x" * 40)) for row in parts)
    assert actual == [(number, False, 100) for number in range(10)]


def test_empty_input_returns_no_rows(spark):
    assert chat_round_trip(make_df(spark, TURNS_SCHEMA, [])).collect() == []


@pytest.mark.parametrize("reserved", ["<<SYS>>", "<", "<a\\b>", "<|im_end"])
def test_rejects_ambiguous_control_strings(reserved):
    with pytest.raises(SettingsError):
        ChatTemplate(reserved=(reserved,))
