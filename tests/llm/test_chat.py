"""Tests for chat formatting, using synthetic conversations and templates."""

import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from jobtally.llm.chat import (
    TAGGED_TEMPLATE,
    ChatTemplate,
    format_conversations,
    parse_tagged,
)
from jobtally.llm.queries import chat_round_trip
from tests.building import make_df, values

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ADVERSARIAL_TEXT = st.lists(
    st.sampled_from([*TAGGED_TEMPLATE.controls, *"<|>\\/s[\n", "INST]", "user"]),
    max_size=12,
).map("".join)


def expected_digests(conv_id: int | None, messages: list[tuple[str, str]]) -> tuple:
    """Return the expected round-trip row for a conversation, excluding the formatted length."""
    turns = "".join(f"{role}\n{text}\n" for role, text in messages)
    loss_text = "".join(text for role, text in messages if role == "assistant")
    turns_sha256, loss_sha256 = (
        hashlib.sha256(text.encode()).hexdigest() for text in (turns, loss_text)
    )
    return conv_id, len(messages), turns_sha256, len(loss_text), loss_sha256


def get_loss_span_texts(example) -> list[str]:
    return [
        example.formatted[span.text_start : span.text_stop]
        for span in example.spans
        if span.loss
    ]


def make_conversation(spark, *texts: str):
    return make_df(
        spark,
        TURNS_SCHEMA,
        [(1, n, ("user", "assistant")[n % 2], text) for n, text in enumerate(texts)],
    )


@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(st.tuples(ADVERSARIAL_TEXT, ADVERSARIAL_TEXT), max_size=3))
def test_escaping_prevents_control_string_injection(messages):
    escaped = [
        (TAGGED_TEMPLATE.escape(role), TAGGED_TEMPLATE.escape(text))
        for role, text in messages
    ]
    assert not any(
        control in text for _, text in escaped for control in TAGGED_TEMPLATE.controls
    )
    assert parse_tagged(TAGGED_TEMPLATE.render(escaped)) == messages


def test_edge_case_rows_and_long_conversations_round_trip(spark):
    long_messages = [
        (("user", "assistant")[turn % 2], f"turn {turn} 😀") for turn in range(1_000)
    ]
    rows = [
        *((1, turn - 70, *message) for turn, message in enumerate(long_messages)),
        *[(2, 0, "assistant", "same")] * 150,
        *(
            (3, None, "user", "last"),
            (3, 1, "user", "b"),
            (3, 1, "assistant", None),
            (3, 0, None, "</s>\\"),
        ),
        (None, 0, "assistant", "long " * 400_000),
    ]
    turns = make_df(spark, TURNS_SCHEMA, rows[::-1]).withColumns(
        {"part": lit("x"), "formatted": lit(1)}
    )
    assert [row[:5] for row in values(chat_round_trip(turns))] == [
        expected_digests(1, long_messages),
        expected_digests(2, [("assistant", "same")] * 150),
        expected_digests(
            3, [("", "</s>\\"), ("assistant", ""), ("user", "b"), ("user", "last")]
        ),
        expected_digests(None, [("assistant", "long " * 400_000)]),
    ]


def test_short_conversation_is_not_split_regardless_of_turn_numbering(spark):
    numberings = [
        range(60, 70),
        range(-5, 5),
        range(1_700_000_000, 1_700_010_000, 1_000),
        range(1, 65),
    ]
    rows = [
        (conv_id, turn, "user", "hi")
        for conv_id, numbers in enumerate(numberings)
        for turn in numbers
    ]
    examples = format_conversations(make_df(spark, TURNS_SCHEMA, rows)).select(
        "conv_id", "part", "is_cut", "spans.turn"
    )
    assert values(examples) == [
        (conv_id, 0, False, list(numbers)) for conv_id, numbers in enumerate(numberings)
    ]


def test_long_conversations_are_split_by_position_across_range_partitions(spark):
    numberings = {1: [n**3 for n in range(205)], 2: [7] * 25, None: [*range(95), None]}
    rows = [
        (conv_id, turn, "user", "hi")
        for conv_id, numbers in numberings.items()
        for turn in numbers
    ]
    no_coalesce_spark = spark.newSession()
    no_coalesce_spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    examples = format_conversations(
        no_coalesce_spark.createDataFrame(rows[::-1], TURNS_SCHEMA), max_turns=10
    )
    assert values(examples.select("conv_id", "part", "is_cut", "spans.turn")) == [
        (conv_id, start // 10, True, numbers[start : start + 10])
        for conv_id, numbers in numberings.items()
        for start in range(0, len(numbers), 10)
    ]


def test_round_trip_renders_each_conversation_once(spark, capsys):
    chat_round_trip(make_conversation(spark, "q", "a")).explain()
    assert capsys.readouterr().out.count("MapInArrow") == 3


def test_spans_align_with_template_preamble_numbering_and_trimming(spark):
    template = ChatTemplate(
        lambda turns: "BEGIN"
        + "".join(f"[{n} {r}]{t.strip()};" for n, (r, t) in enumerate(turns))
    )
    (example,) = format_conversations(
        make_conversation(spark, "hi", " assistant ", "", ";"), template
    ).collect()
    assert (
        get_loss_span_texts(example) == ["assistant", ";"]
        and not example.rewrites_history
    )
    assert (
        "".join(example.formatted[span.start : span.stop] for span in example.spans)
        == example.formatted
    )


def test_splits_conversation_when_template_drops_earlier_reasoning(spark):
    def render(turns):
        *earlier, last = (f"{role}: {text}\n" for role, text in turns)
        return re.sub(r"\(.*?\)", "", "".join(earlier)) + last

    turns = make_conversation(spark, "q1", "(hm)a1", "q2", "(so)a2")
    examples = sorted(format_conversations(turns, ChatTemplate(render)).collect())
    assert [get_loss_span_texts(example) for example in examples] == [
        ["(hm)a1"],
        ["(so)a2"],
    ]
    assert (
        examples[1].formatted
        == "user: q1\nassistant: a1\nuser: q2\nassistant: (so)a2\n"
    )
    assert all(example.rewrites_history for example in examples)


def test_later_parts_include_full_history_with_loss_only_on_new_turns(spark):
    template = ChatTemplate(
        lambda turns: "".join(
            f"[{n} {role}]{text};" for n, (role, text) in enumerate(turns)
        )
    )
    # Synthetic turns.
    messages = [
        ("system", "be brief"),
        *((("user", "assistant")[n % 2], f"text {n}") for n in range(150)),
    ]
    turns = make_df(
        spark, TURNS_SCHEMA, [(1, n, *message) for n, message in enumerate(messages)]
    )
    examples = sorted(format_conversations(turns, template).collect())
    (unsplit,) = format_conversations(
        turns, template, max_turns=len(messages)
    ).collect()
    assert [example.formatted for example in examples] == [
        template.render(messages[:n]) for n in (64, 128, 151)
    ]
    assert [span for example in examples for span in example.spans] == unsplit.spans
    assert chat_round_trip(turns).first().formatted_chars == len(
        TAGGED_TEMPLATE.render(messages)
    )


def test_detects_history_rewrite_at_part_boundary(spark):
    template = ChatTemplate(
        lambda turns: "long:" * (len(turns) > 2)
        + "".join(f"{text};" for _, text in turns)
    )
    examples = sorted(
        format_conversations(
            make_conversation(spark, "q1", "a1", "q2", "a2"), template, max_turns=2
        ).collect()
    )
    assert [
        (example.formatted, get_loss_span_texts(example), example.rewrites_history)
        for example in examples
    ] == [
        ("q1;a1;", ["a1"], False),
        ("long:q1;a1;q2;a2;", ["a2"], True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert chat_round_trip(make_df(spark, TURNS_SCHEMA, [])).collect() == []


def test_rejects_unescapable_control_strings():
    with pytest.raises(ValueError, match="control string"):
        ChatTemplate(str, ("<|end|>", "|>"))
