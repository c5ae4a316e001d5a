"""Tests for conversation repair. All turns defined here, and their defects, are synthetic."""

import random
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql.functions import lit

from subledger.llm import auction
from subledger.llm.auction import EMPTY, END, Lattice
from subledger.llm.queries import conversation_repairs
from subledger.llm.repair import repair_conversations, build_repair_report
from subledger.llm.tables import SCHEMAS
from subledger.operators import folds
from tests.llm.corpus import generate_text, read_stored_rows
from tests.llm.repair_by_hand import find_min_cost_repair, reference_repair_report
from tests.tables import row_multiset, collect_by_key


def make_turns_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["conversations"]).coalesce(2)


def reference_repair_reports(rows):
    conversations = defaultdict(list)
    for conv_id, *turn in rows:
        conversations[conv_id].append(turn)
    return Counter(
        (conv_id, *reference_repair_report(turns))
        for conv_id, turns in conversations.items()
    )


def solve_by_auction(pattern):
    path, _ = Lattice(pattern + END).trace(EMPTY)
    return sum(arc.cost for arc in path), "".join(arc.edit for arc in path)


def turns_from_pattern(pattern):
    return [
        (symbol.lower(), "" if symbol == "-" else f"{i}{'.' * symbol.islower()}")
        for i, symbol in enumerate(pattern)
    ]


def test_auction_matches_exhaustive_search_on_all_short_patterns():
    for pattern in (
        "".join(symbols)
        for length in range(4)
        for symbols in product("suaxUA-", repeat=length)
    ):
        assert (
            solve_by_auction(pattern)
            == find_min_cost_repair(turns_from_pattern(pattern), exhaustive=True)[:2]
        ), pattern


@pytest.mark.parametrize("rows_between_origins", [3, 16, 1000])
def test_auction_result_is_independent_of_origin_spacing(
    monkeypatch, rows_between_origins
):
    monkeypatch.setattr(auction, "ROWS_BETWEEN_ORIGINS", rows_between_origins)
    rng = random.Random(rows_between_origins)
    for _ in range(60):
        pattern = "".join(rng.choices("suuuaaaxSUAX--", k=rng.randrange(50)))
        assert (
            solve_by_auction(pattern)
            == find_min_cost_repair(turns_from_pattern(pattern))[:2]
        ), pattern


def test_auction_scales_linearly_with_row_count():
    assert solve_by_auction("ua-" * 20_000) == (60_000, "KKD" * 20_000)


def test_fault_counts_edits_and_turns_match_hand_computed_values(spark):
    rows = [
        (1, 0, "system", "Be kind."),
        (1, 1, "user", "Hi!"),
        (1, 2, "user", "Hello"),
        (1, 5, "user", "Hi!"),
        (1, 6, "user", "Well? \n"),
        (1, 7, "assistant", " \t"),
        (2, 0, "assistant", "Alone."),
    ]
    repairs = repair_conversations(make_turns_df(spark, rows))
    # KKRDKDI also costs 11, but ties are broken lexicographically.
    assert collect_by_key(
        repairs,
        "conv_id",
        "gaps",
        "blank",
        "duplicate",
        "truncated",
        "illegal",
        "cost",
        "audit",
    ) == {
        1: (2, 1, 1, 1, 3, 11, "KKDDRD"),
        2: (0, 0, 0, 0, 0, 2, "IK"),
    }
    assert collect_by_key(repairs, "conv_id", "turns") == {
        1: (("system", "Be kind."), ("user", "Hi!"), ("assistant", "Well? \n")),
        2: (("user", ""), ("assistant", "Alone.")),
    }


def test_sample_repairs_match_reference(spark, sample_dir):
    rows = [
        tuple(row.values()) for row in read_stored_rows(sample_dir, "conversations")
    ]
    assert row_multiset(
        conversation_repairs(spark, sample_dir)
    ) == reference_repair_reports(rows)


@pytest.mark.parametrize("part_turns", [3, 1024])
def test_edge_case_repairs_match_reference_regardless_of_chunk_size(
    spark, monkeypatch, part_turns
):
    monkeypatch.setattr(folds, "BLOCK_ROWS", 32)
    rng = random.Random(1)
    roles = ["user", "assistant"] * 4 + ["system", "tool", "admin", "User", "", None]

    def generate_turn_text():
        edge_case = rng.choice([None, "", "\v", " ", "Again.", "cut 😀", "?\r\n", ". "])
        return rng.choice([edge_case, f"{rng.random()}.", f"{rng.random()}!"])

    lengths = {
        None: 5,
        0: 300,
        **{conv_id: rng.randrange(1, 12) for conv_id in range(1, 80)},
    }
    rows = [
        (
            conv_id,
            rng.choice([None, *range(2 * length)]),
            rng.choice(roles),
            generate_turn_text(),
        )
        for conv_id, length in lengths.items()
        for _ in range(length)
    ]
    rows += [
        *rows[::9],
        (100, None, "user", generate_text(50_000)),
        *[(101, None, None, None)] * 7,
    ]
    turns = make_turns_df(spark, rows).withColumns(
        {name: lit("x") for name in ("part", "turns", "cost", "count")}
    )
    assert row_multiset(
        build_repair_report(repair_conversations(turns, part_turns), turns)
    ) == reference_repair_reports(rows)


def test_conversation_missing_from_repairs_is_reported_as_empty(spark):
    repairs = repair_conversations(make_turns_df(spark, []))
    assert repairs.isEmpty()
    assert row_multiset(
        build_repair_report(
            repairs, make_turns_df(spark, [(4, 0, "user", "Lost.")] * 2)
        )
    ) == {(4, *reference_repair_report([])): 1}
