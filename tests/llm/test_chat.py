"""Tests for chat formatting. All conversations are synthetic."""

from __future__ import annotations

import re
from hashlib import sha256
from itertools import product
from random import Random

import pytest
from pyspark.sql import functions as F

from giftloom.llm.chat import (
    DEFAULT_TEMPLATE,
    ChatTemplate,
    check_turn_order,
    digest_conversations,
    format_conversations,
)
from giftloom.sources.tables import create_small_dataframe
from tests.helpers import assert_same_rows, evaluate, physical_plan
from tests.llm.corpus import with_conflicting_columns


def turns(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return with_conflicting_columns(create_small_dataframe(spark, rows, schema))


def expected_digest_row(conv_id, messages):
    transcript = "".join(f"{role or ''}\n{text or ''}\n" for role, text in messages)
    assistant_text = "".join(
        text or "" for role, text in messages if role == "assistant"
    )
    transcript_hash, assistant_hash = (
        sha256(text.encode()).hexdigest() for text in (transcript, assistant_text)
    )
    return conv_id, len(messages), transcript_hash, len(assistant_text), assistant_hash


def generate_adversarial_texts(count):
    fragments = ["&", "&#60;", "&#38;", "#91;", "<", "/s>", "s>", "\n", "💛"]
    pieces = [*DEFAULT_TEMPLATE.controls, *fragments]
    rng = Random(0)
    return ["".join(rng.choices(pieces, k=n % 7)) for n in range(count)]


def test_formats_turns_into_segments_with_loss_mask(spark):
    rows = [(1, 1, "assistant", "Bye</s>"), (1, 0, "user", "Hi")]
    formatted_df = format_conversations(
        turns(spark, rows), ChatTemplate(train_on_turn_end=True)
    )
    assert formatted_df.first().segments == [
        ("<s>user<|text|>", False),
        ("Hi", False),
        ("</s>", False),
        ("<s>assistant<|text|>", False),
        ("Bye&#60;/s>", True),
        ("</s>", True),
    ]
    assert not re.search("Python|Arrow", physical_plan(formatted_df))


def test_escaping_replaces_all_control_strings_and_round_trips(spark):
    texts = generate_adversarial_texts(500)
    escaped = evaluate(spark, DEFAULT_TEMPLATE.escape, texts)
    assert not any(
        control in text for text in escaped for control in DEFAULT_TEMPLATE.controls
    )
    assert evaluate(spark, DEFAULT_TEMPLATE.unescape, escaped) == texts


@pytest.mark.parametrize("marker", ["", "&x", "<<x>", "s!"])
def test_template_rejects_markers_vulnerable_to_injection(marker):
    with pytest.raises(ValueError):
        ChatTemplate(turn_end=marker)


def test_blockwise_turn_order_check_matches_regex(cluster_like):
    roles = ("system", "user", "assistant", "tool")
    role_sequences = [
        sequence for length in range(1, 6) for sequence in product(roles, repeat=length)
    ]
    rows = [
        (n, *turn, "")
        for n, sequence in enumerate(role_sequences)
        for turn in enumerate(sequence)
    ]
    role_initials = [
        "".join(role[0] for role in sequence) for sequence in role_sequences
    ]
    expected = [
        (
            n,
            bool(re.fullmatch("s?(ua)*u?", initials)),
            bool(re.fullmatch("s?(ua)+", initials)),
        )
        for n, initials in enumerate(role_initials)
    ]
    result_df = check_turn_order(turns(cluster_like, rows), block_turns=2)
    assert_same_rows(result_df.drop("end_state"), expected)


def test_edge_case_and_long_conversations_round_trip(cluster_like):
    long_conversation = [
        (("user", "assistant")[n % 2], text)
        for n, text in enumerate(generate_adversarial_texts(900))
    ]
    edge_case_turns = [
        (-300, "</s>\n", "x" * 300_000),
        (0, None, "a"),
        (0, "assistant", None),
        (0, "assistant", "b"),
        (0, "assistant", "b"),
        (None, "assistant", "last"),
    ]
    rows = [(1, n, *turn) for n, turn in enumerate(long_conversation)] + [
        (None, *turn) for turn in edge_case_turns
    ]
    formatted_df = format_conversations(turns(cluster_like, rows[::-1]))
    assert formatted_df.agg(F.max(F.size("segments"))).first()[0] < len(
        long_conversation
    )
    assert_same_rows(
        digest_conversations(formatted_df).drop("formatted_chars", "complete"),
        [
            (*expected_digest_row(1, long_conversation), True),
            (*expected_digest_row(None, [turn[1:] for turn in edge_case_turns]), False),
        ],
    )


def test_empty_input_returns_no_conversations(spark):
    assert digest_conversations(format_conversations(turns(spark, []))).collect() == []
