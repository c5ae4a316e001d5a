"""Render conversations as training sequences with a loss mask, using only native Spark expressions."""

import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_remove,
    col,
    collect_list,
    concat,
    flatten,
    inline,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_element_at,
    when,
)

from subledger.functions.columns import with_columns_evaluated_once, alias_columns
from subledger.llm.columns import let
from subledger.llm.conversations import MAX_TURNS_PER_PART, split_conversations
from subledger.operators.merging import union_by_name


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings of a sequence: ``start``, then for each message ``role_open role role_close text end``.

    A message consists of consecutive turns with the same role, separated by ``turn_break``.
    """

    start: str = "<s>"
    role_open: str = "[INST]"
    role_close: str = "[/INST]"
    turn_break: str = "[SEP]"
    end: str = "</s>"

    def __post_init__(self) -> None:
        markers = astuple(self)
        non_leading_chars = {
            character for marker in markers for character in marker[1:]
        }
        for marker in markers:
            is_prefix = sum(other.startswith(marker) for other in markers) > 1
            if (
                len(marker) < 2
                or "\\" in marker
                or marker[0] in non_leading_chars
                or is_prefix
            ):
                raise ValueError(
                    f"{marker!r} could not be told apart from the text and the other control strings"
                )

    def _openings(self, quantifier: str) -> str:
        """Build a regex matching the first character of a control string.

        ``quantifier`` sets how many backslashes may separate that character from the rest of the string.
        """
        return "|".join(
            rf"{re.escape(marker[0])}(?=\\{quantifier}{re.escape(marker[1:])})"
            for marker in astuple(self)
        )

    def escape(self, text: Column) -> Column:
        r"""Escape control strings by adding a backslash: ``</s>`` becomes ``<\/s>``, which becomes ``<\\/s>``."""
        return regexp_replace(text, f"({self._openings('*')})", r"$1\\")

    def unescape(self, text: Column) -> Column:
        return regexp_replace(text, rf"({self._openings('+')})\\", "$1")


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    loss_roles: Sequence[str] = ("assistant",),
    part_turns: int = MAX_TURNS_PER_PART,
) -> DataFrame:
    """Transform ``(conv_id, turn, role, text)`` into ``(conv_id, part, is_cut, formatted, loss_spans)``.

    ``loss_spans`` lists the ``start`` (zero-based, in code points) and ``length`` within ``formatted`` of each text
    whose role is in ``loss_roles``. Control strings in texts and roles are escaped to prevent turn injection.

    To bound row size, a sequence with more than ``part_turns`` turns is split across rows and flagged ``is_cut``. The
    split is for storage only: concatenate the rows in ``part`` order before training to restore the exact sequence.

    A null text or role is treated as empty. Turns are ordered by ``turn``, nulls first, then by role and text;
    duplicate rows are kept as separate turns. Rows with a null ``conv_id`` form one conversation. Texts are never split
    or truncated. Other columns are ignored, and empty input gives empty output.
    """
    rendered = let(
        _build_segments(_merge_adjacent_turns(col("turns")), template, loss_roles),
        lambda segments: struct(
            *alias_columns(
                formatted=array_join(segments["text"], ""), loss_spans=_spans(segments)
            )
        ),
    )
    parts = union_by_name(split_conversations(turns, part_turns))
    return parts.select(
        "conversation.conv_id", "part", "is_cut", inline(array(rendered))
    )


def _merge_adjacent_turns(turns: Column) -> Column:
    """Merge adjacent turns of the same role into ``(role, texts)``."""

    def merge_turn(messages: Column, turn: Column) -> Column:
        last_message = try_element_at(messages, lit(-1))
        merged_message = last_message.withField(
            "texts", array_append(last_message["texts"], turn["text"])
        )
        new_message = struct(
            *alias_columns(role=turn["role"], texts=array(turn["text"]))
        )
        return when(
            last_message["role"] == turn["role"],
            array_append(F.slice(messages, 1, size(messages) - 1), merged_message),
        ).otherwise(array_append(messages, new_message))

    return aggregate(
        turns,
        array().cast("array<struct<role: string, texts: array<string>>>"),
        merge_turn,
    )


def _build_segments(
    messages: Column, template: ChatTemplate, loss_roles: Sequence[str]
) -> Column:
    """Render a conversation part as an array of ``(text, has_loss)`` segments.

    The delimiter after a turn depends on the next turn, so it is emitted as that turn's prefix.
    """

    def make_segment(text: Column | str, has_loss: Column | bool = False) -> Column:
        return struct(*alias_columns(text=lit(text), has_loss=lit(has_loss)))

    def render_message(message: Column, message_index: Column) -> Column:
        header = concat(
            lit(template.role_open),
            template.escape(message["role"]),
            lit(template.role_close),
        )
        delimiter = when(
            (message_index == 0) & col("previous").isNull(), template.start
        ).otherwise(template.end)
        is_continuation = (message_index == 0) & (
            message["role"] == col("previous.role")
        )

        def render_turn(text: Column, turn_index: Column) -> Column:
            prefix = when(
                (turn_index > 0) | is_continuation, template.turn_break
            ).otherwise(concat(delimiter, header))
            return array(
                make_segment(prefix),
                make_segment(template.escape(text), message["role"].isin(*loss_roles)),
            )

        return flatten(transform(message["texts"], render_turn))

    suffix = when(col("is_last"), template.end).otherwise("")
    return array_append(
        flatten(transform(messages, render_message)), make_segment(suffix)
    )


def _spans(segments: Column) -> Column:
    def add_segment(acc: Column, segment: Column) -> Column:
        start = acc["position"]
        length = F.length(segment["text"])
        extended_spans = array_append(
            acc["spans"], struct(*alias_columns(start=start, length=length))
        )
        spans = when(segment["has_loss"], extended_spans).otherwise(acc["spans"])
        return struct(*alias_columns(position=start + length, spans=spans))

    initial_value = struct(
        *alias_columns(
            position=0, spans=array().cast("array<struct<start: int, length: int>>")
        )
    )
    return aggregate(segments, initial_value, add_segment)["spans"]


def parse_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Parse a formatted sequence back into its original ``(role, text)`` turns."""

    def parse_message(message: Column) -> Column:
        role = template.unescape(
            substring(message[0], len(template.role_open) + 1, F.length(message[0]))
        )
        texts = split(message[1], re.escape(template.turn_break))
        return transform(
            texts,
            lambda text: struct(
                *alias_columns(role=role, text=template.unescape(text))
            ),
        )

    body = substring(formatted, len(template.start) + 1, F.length(formatted))
    messages = array_remove(split(body, re.escape(template.end)), "")
    role_text_pairs = transform(
        messages, lambda message: split(message, re.escape(template.role_close))
    )
    return flatten(transform(role_text_pairs, parse_message))


def extract_loss_texts(
    formatted: Column, loss_spans: Column, template: ChatTemplate = ChatTemplate()
) -> Column:
    """Return the unescaped text of each loss span."""

    def extract_span(span: Column) -> Column:
        return template.unescape(
            substring(formatted, span["start"] + 1, span["length"])
        )

    return transform(loss_spans, extract_span)


def compute_chat_digests(
    chats: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse formatted chats into one row of counts and SHA-256 digests per conversation, to audit an export.

    ``turns_sha256`` hashes each turn's role and text, both newline-terminated, and ``loss_sha256`` hashes the text in
    the loss spans. Hashing is sequential, so unlike in ``format_chats``, a conversation must fit in one row. Only
    conversations that were split are shuffled for reassembly.
    """

    def serialize_turn(turn: Column) -> Column:
        return concat(turn["role"], lit("\n"), turn["text"], lit("\n"))

    def concat_parts(column: str) -> Column:
        return array_join(
            sort_array(collect_list(struct("part", column)))[column], ""
        ).alias(column)

    formatted = col("formatted")
    with_loss_text = chats.withColumn(
        "loss",
        array_join(extract_loss_texts(formatted, col("loss_spans"), template), ""),
    )
    reassembled = (
        with_loss_text.filter("is_cut")
        .groupBy("conv_id")
        .agg(concat_parts("formatted"), concat_parts("loss"))
    )
    conversations = (
        with_loss_text.filter("NOT is_cut")
        .select(reassembled.columns)
        .unionByName(reassembled)
    )
    parsed = with_columns_evaluated_once(
        conversations, turns=transform(parse_turns(formatted, template), serialize_turn)
    )
    return parsed.select(
        "conv_id",
        *alias_columns(
            n_turns=size("turns").cast("bigint"),
            turns_sha256=sha2(array_join("turns", ""), 256),
            loss_chars=F.length("loss").cast("bigint"),
            loss_sha256=sha2("loss", 256),
            formatted_chars=F.length(formatted).cast("bigint"),
        ),
    )
