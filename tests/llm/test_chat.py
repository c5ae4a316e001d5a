"""Tests for chat formatting. All turns defined here are synthetic."""

import random
from hashlib import sha256

import pytest
from pyspark.sql.functions import col, lit

from subledger.llm.chat import (
    ChatTemplate,
    compute_chat_digests,
    format_chats,
    extract_loss_texts,
    parse_turns,
)
from subledger.llm.queries import chat_audit
from subledger.llm.tables import SCHEMAS
from tests.llm.corpus import generate_text, uses_python_udf, read_stored_rows
from tests.tables import row_multiset, collect_by_key, get_query_plan


def make_turns_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["conversations"]).coalesce(2)


def reference_digest(turns):
    loss_text = "".join(text for role, text in turns if role == "assistant")
    transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
    return (
        len(turns),
        sha256(transcript.encode()).hexdigest(),
        len(loss_text),
        sha256(loss_text.encode()).hexdigest(),
    )


def collect_digests(chats):
    return collect_by_key(
        compute_chat_digests(chats),
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
    )


def test_turns_are_sorted_merged_escaped_and_masked(spark):
    rows = [
        (1, 2, "assistant", "😀</s>"),
        (1, 0, "user", "hi"),
        (1, 1, "assistant", "yo"),
    ]
    chats = format_chats(make_turns_df(spark, rows))
    assert collect_by_key(chats, "conv_id", "part", "formatted", "loss_spans") == {
        1: (
            0,
            "<s>[INST]user[/INST]hi</s>[INST]assistant[/INST]yo[SEP]😀<\\/s></s>",
            ((48, 2), (55, 6)),
        ),
    }
    assert not uses_python_udf(chats)


@pytest.mark.parametrize(
    "template",
    [ChatTemplate(), ChatTemplate("<|bos|>", "<|role|>", "<|text|>", "<|+|>", "<|$|>")],
)
def test_round_trip_preserves_special_tokens_in_texts_and_roles(spark, template):
    rng = random.Random(1)
    fragments = [
        *vars(template).values(),
        "<",
        "[",
        "\\",
        "/s>",
        "s>",
        "INST]",
        "|bos|>",
        "$1",
        "\n",
        "é",
        "",
    ]

    def make_random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(7)))

    chats = {
        conv_id: [
            (rng.choice(["user", "assistant", make_random_text()]), make_random_text())
            for _ in range(6)
        ]
        for conv_id in range(150)
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id, turns in chats.items()
        for turn, message in enumerate(turns)
    ]
    parsed = format_chats(make_turns_df(spark, rows), template).select(
        "conv_id",
        parse_turns(col("formatted"), template).alias("turns"),
        extract_loss_texts(col("formatted"), col("loss_spans"), template).alias("loss"),
    )
    assert collect_by_key(parsed, "conv_id", "turns", "loss") == {
        conv_id: (
            tuple(turns),
            tuple(text for role, text in turns if role == "assistant"),
        )
        for conv_id, turns in chats.items()
    }


def test_handles_nulls_ties_duplicates_long_texts_and_extra_columns(spark):
    long_text = generate_text(50_000)
    rows = [
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 0, "user", "a"),
        (1, None, None, None),
        (1, 1, "assistant", None),
        (None, 1, "assistant", long_text),
        (None, 0, "tool", ""),
    ]
    turns = make_turns_df(spark, rows).withColumns(
        {"part": lit("x"), "formatted": lit(1), "turns": lit(2)}
    )
    assert collect_digests(format_chats(turns)) == {
        1: reference_digest(
            [("", ""), ("user", "a"), ("user", "a"), ("user", "b"), ("assistant", "")]
        ),
        None: reference_digest([("tool", ""), ("assistant", long_text)]),
    }


def test_splits_long_conversation_without_data_loss(as_if_large):
    turns = [(["user", "assistant", "assistant"][n % 3], str(n)) for n in range(25)]
    rows = [(7, n, *message) for n, message in enumerate(turns)] + [
        (8, 0, "user", "short")
    ]
    chats = format_chats(make_turns_df(as_if_large, rows[::-1]), part_turns=10)
    assert sorted((row.conv_id, row.part) for row in chats.collect()) == [
        (7, 0),
        (7, 1),
        (7, 2),
        (8, 0),
    ]
    assert row_multiset(chats, "conv_id", "is_cut") == {(7, True): 3, (8, False): 1}
    assert collect_digests(chats) == {
        7: reference_digest(turns),
        8: reference_digest([("user", "short")]),
    }


@pytest.mark.parametrize("part_turns", [1, 4])
def test_concatenated_parts_match_unsplit_output(spark, part_turns):
    rng = random.Random(3)
    turns = make_turns_df(
        spark,
        [
            (7, n, rng.choice(["user", "assistant", None]), f"{n}</s>é")
            for n in range(24)
        ],
    )
    concatenated, spans = "", []
    for part in format_chats(turns, part_turns=part_turns).orderBy("part").collect():
        spans += [
            (len(concatenated) + start, length) for start, length in part.loss_spans
        ]
        concatenated += part.formatted
    assert row_multiset(format_chats(turns), "formatted", "loss_spans") == {
        (concatenated, tuple(spans)): 1
    }


def test_round_trip_preserves_sample_conversations(spark, sample_dir):
    chats = {}
    for row in sorted(
        read_stored_rows(sample_dir, "conversations"), key=lambda row: row["turn"]
    ):
        chats.setdefault(row["conv_id"], []).append((row["role"], row["text"]))
    actual = collect_by_key(
        chat_audit(spark, sample_dir),
        "conv_id",
        "n_turns",
        "turns_sha256",
        "loss_chars",
        "loss_sha256",
    )
    assert actual == {
        conv_id: reference_digest(turns) for conv_id, turns in chats.items()
    }


def test_digests_of_unsplit_conversations_require_no_shuffle(spark, out):
    format_chats(
        make_turns_df(spark, [(1, 0, "user", "hi"), (1, 1, "assistant", "yo")])
    ).write.parquet(out)
    unsplit_chats = spark.read.parquet(out).withColumn("is_cut", lit(False))
    assert "Exchange" not in get_query_plan(compute_chat_digests(unsplit_chats))
    assert collect_digests(unsplit_chats) == {
        1: reference_digest([("user", "hi"), ("assistant", "yo")])
    }


def test_empty_input_returns_no_chats(spark):
    assert collect_digests(format_chats(make_turns_df(spark, []))) == {}


@pytest.mark.parametrize("marker", ["<s>", "<s>x", "|", "a<b", "\\x"])
def test_rejects_ambiguous_template(marker):
    with pytest.raises(ValueError):
        ChatTemplate(turn_break=marker)
