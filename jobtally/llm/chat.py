"""Chat formatting with loss masks, treating the chat template as a black box.

A conversation is rendered incrementally, one more turn at a time. The suffix added by each render is the new
turn's span, and rendering that turn with a sentinel in place of its text locates the text within the span. If
the previous render is not a prefix of the new one, the template has rewritten history and the earlier spans are
invalid. The previous render is then emitted as a separate example, so each turn is still trained on once.
"""

import re
from collections.abc import Callable, Collection, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from jobtally.llm.batches import to_batches
from jobtally.llm.frames import checkpoint_and_clean_shuffle, sanitize_text
from jobtally.operators.partitioning import broadcast_if_small

Message = tuple[str, str]

MAX_TURNS = 64

# A Unicode noncharacter, reserved for internal use by applications.
_SENTINEL_CHAR = chr(0xFDD0)
_OFFSET_FIELDS = dict.fromkeys(("start", "stop", "text_start", "text_stop"), pa.int32())
_EXAMPLE_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "part": pa.int64(),
        "example": pa.int32(),
        "formatted": pa.string(),
        "spans": pa.list_(
            pa.struct(
                {
                    "turn": pa.int64(),
                    "role": pa.string(),
                    **_OFFSET_FIELDS,
                    "loss": pa.bool_(),
                }
            )
        ),
        "rewrites_history": pa.bool_(),
    }
)


@dataclass(frozen=True)
class ChatTemplate:
    """A function from ``(role, text)`` messages to a string, and the control strings with which it marks them.

    Inside a text, a control string is broken by a backslash after its first character. One that has
    backslashes there already gets one more, so escaping can be undone and touches no other backslash.
    """

    render: Callable[[Sequence[Message]], str]
    controls: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        first_chars = {control[:1] for control in self.controls}
        if any(
            len(control) < 2 or "\\" in control or first_chars & set(control[1:-1])
            for control in self.controls
        ):
            raise ValueError(
                "a control string needs two characters, no backslash, and no other's start inside it"
            )

    def escape(self, text: str) -> str:
        """The text without any control string."""
        for first, rest in self._halves():
            text = re.sub(rf"{first}(?=\\*+{rest})", r"\g<0>\\", text)
        return text

    def unescape(self, text: str) -> str:
        """Reverse ``escape``, restoring the original text."""
        for first, rest in self._halves():
            text = re.sub(rf"({first})\\(?=\\*+{rest})", r"\1", text)
        return text

    def _halves(self) -> Iterator[tuple[str, str]]:
        return (
            (re.escape(control[0]), re.escape(control[1:])) for control in self.controls
        )


def _render_tagged(messages: Sequence[Message]) -> str:
    return "".join([f"<|{role}|>\n{text}</s>\n" for role, text in messages])


# Also escape instruction markers, because vocabularies that include </s> often treat them as special tokens.
TAGGED_TEMPLATE = ChatTemplate(
    _render_tagged, ("<|", "|>", "</s>", "<s>", "[INST]", "[/INST]")
)


def parse_tagged(formatted: str) -> list[Message]:
    """Parse a string rendered with ``TAGGED_TEMPLATE`` back into its messages."""
    matches = re.findall(r"(?s)<\|(.*?)\|>\n(.*?)</s>\n", formatted)
    return [
        (TAGGED_TEMPLATE.unescape(role), TAGGED_TEMPLATE.unescape(text))
        for role, text in matches
    ]


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = TAGGED_TEMPLATE,
    *,
    loss_roles: Collection[str] = ("assistant",),
    max_turns: int = MAX_TURNS,
) -> DataFrame:
    """Build training examples from rows of ``conv_id``, ``turn``, ``role`` and ``text``.

    Each example has the ``formatted`` text, ``spans`` with the code point offsets of each turn and its text,
    and ``rewrites_history``, set if the template rewrote earlier output on these turns. Spans with ``loss``
    set form the loss mask. Turn numbers are used only for ordering and may have gaps. A conversation longer
    than ``max_turns`` is flagged ``is_cut`` and split into parts of that size, rendered by separate tasks.
    Each part includes all earlier turns as context, without spans or loss, so compute and output size are
    quadratic in conversation length. ``part`` and ``example`` are zero-based, and the examples of a part are
    emitted contiguously and in order.

    Null roles and texts become empty strings, and long texts are not truncated. Null turn numbers sort last,
    ties are broken by role and text, and duplicate rows are kept as repeated turns. Rows with a null id form
    one conversation. Other columns are ignored, and empty input produces empty output.
    """
    if max_turns < 1:
        raise ValueError("max_turns must be positive")

    def render_examples(parts_df: DataFrame, is_cut: bool) -> DataFrame:
        sorted_df = parts_df.repartition("conv_id", "part").sortWithinPartitions(
            "conv_id", "part", *_turn_order()
        )
        rendered_df = sorted_df.mapInArrow(
            partial(_format_parts, template, set(loss_roles)),
            from_arrow_schema(_EXAMPLE_SCHEMA),
        )
        return rendered_df.withColumn("is_cut", lit(is_cut))

    normalized_df = turns.select(
        col("conv_id").cast("long"),
        col("turn").cast("long"),
        sanitize_text("role").alias("role"),
        sanitize_text("text").alias("text"),
    )
    short_df, long_df = _split_by_length(normalized_df, max_turns)
    single_part_df = short_df.withColumns(
        {"part": lit(0).cast("long"), "is_context": lit(False)}
    )
    turn_part = expr(f"position div {max_turns}")
    last_part = expr(f"(length - 1) div {max_turns}")
    exploded_df = _add_turn_position(long_df).withColumn(
        "part", explode(sequence(turn_part, last_part))
    )
    multi_part_df = exploded_df.withColumn("is_context", col("part") > turn_part).drop(
        "position", "length"
    )
    return render_examples(single_part_df, False).union(
        render_examples(multi_part_df, True)
    )


def _turn_order() -> list[Column]:
    return [asc_nulls_last("turn"), asc("role"), asc("text")]


def _split_by_length(turns: DataFrame, max_turns: int) -> tuple[DataFrame, DataFrame]:
    """Split turns into those from conversations of at most ``max_turns`` turns and those from longer ones."""
    turn_counts = turns.groupBy(col("conv_id").alias("long_id")).count()
    long_ids = checkpoint_and_clean_shuffle(
        turn_counts.where(col("count") > max_turns).select("long_id")
    )
    long_ids = broadcast_if_small(long_ids, long_ids.count())
    join_condition = expr("conv_id <=> long_id")
    return turns.join(long_ids, join_condition, "left_anti"), turns.join(
        long_ids, join_condition, "left_semi"
    )


def _add_turn_position(turns: DataFrame) -> DataFrame:
    """Add each turn's zero-based ``position`` and its conversation's ``length``.

    To avoid moving a whole conversation into one task, a global sort range-partitions the turns and each
    partition numbers its own rows. The window functions only see one count per conversation and partition.
    """
    index_columns = {
        "range": spark_partition_id(),
        "place": monotonically_increasing_id(),
    }
    indexed_df = checkpoint_and_clean_shuffle(
        turns.orderBy("conv_id", *_turn_order()).withColumns(index_columns)
    )
    range_stats_df = indexed_df.groupBy("conv_id", "range").agg(
        count("*").alias("turns"), F.min("place").alias("first")
    )
    preceding_turns = F.sum("turns").over(
        Window.partitionBy("conv_id").orderBy("range")
    ) - col("turns")
    length = F.sum("turns").over(Window.partitionBy("conv_id")).alias("length")
    join_key = struct("conv_id", "range")
    offsets_df = range_stats_df.select(
        join_key.alias("stretch"),
        (preceding_turns - col("first")).alias("shift"),
        length,
    )
    joined_df = indexed_df.join(offsets_df, join_key == col("stretch"))
    return joined_df.select(
        *turns.columns, (col("place") + col("shift")).alias("position"), "length"
    )


def _format_parts(
    template: ChatTemplate, loss_roles: set[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    examples = (
        example | {"conv_id": conv_id, "part": part, "example": index}
        for (conv_id, part), turns in groupby(rows, itemgetter("conv_id", "part"))
        for index, example in enumerate(
            _render_incrementally(list(turns), template, loss_roles)
        )
    )
    return to_batches(
        examples, _EXAMPLE_SCHEMA, lambda example: len(example["formatted"])
    )


def _render_incrementally(
    turns: list[dict], template: ChatTemplate, loss_roles: set[str]
) -> list[dict]:
    history = [
        (template.escape(turn["role"]), template.escape(turn["text"]))
        for turn in turns
        if turn["is_context"]
    ]
    examples = []
    spans = []
    previous = template.render(history) if history else ""
    for turn in (turn for turn in turns if not turn["is_context"]):
        role = template.escape(turn["role"])
        prefix, sentinel, suffix = template.render(
            [*history, (role, _SENTINEL_CHAR)]
        ).rpartition(_SENTINEL_CHAR)
        history.append((role, template.escape(turn["text"])))
        current = template.render(history)

        start = len(previous)
        if not current.startswith(previous):
            examples.append({"formatted": previous, "spans": spans})
            spans = []
            start = len(commonprefix([previous, current]))
        # A template may defer a text or vary its delimiters by content; then treat all the turn adds as its text.
        is_delimited = (
            sentinel
            and current.startswith(prefix)
            and current.endswith(suffix, len(prefix))
        )
        text_start, text_stop = (
            (len(prefix), len(current) - len(suffix))
            if is_delimited
            else (start, len(current))
        )
        offsets = zip(
            _OFFSET_FIELDS,
            (min(start, text_start), len(current), text_start, text_stop),
        )
        spans.append(
            dict(
                offsets,
                turn=turn["turn"],
                role=turn["role"],
                loss=turn["role"] in loss_roles,
            )
        )
        previous = current
    examples.append({"formatted": previous, "spans": spans})
    # A rewrite on a part's first turn produces an example with no spans. Skip it: the previous part emitted that text.
    return [
        example | {"rewrites_history": len(examples) > 1}
        for example in examples
        if example["spans"]
    ]
