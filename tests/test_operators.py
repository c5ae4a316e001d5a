"""Tests comparing the skew-safe operators with sequential reference implementations on data with a hot key."""

import random
from collections import Counter
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, desc, lit, max_by, struct, xxhash64

from subledger.billing.wallet import apply_charges_in_order
from subledger.functions.times import HOUR
from subledger.operators import chains, folds, matching
from subledger.operators.chains import find_ancestor_paths, find_chain_roots
from subledger.operators.components import connected_components
from subledger.operators.cooldowns import with_cooldown
from subledger.operators.joins import (
    broadcast_if_small,
    find_hot_keys,
    lookup,
    aggregate_per_key,
)
from subledger.operators.matching import first_come_matching, min_within_distance
from subledger.operators.merging import upsert
from subledger.operators.ordering import (
    first_per_key,
    nulls_last,
    with_row_number,
    top_per_key,
)
from subledger.operators.ranges import to_contiguous_ranges, join_ranges
from subledger.operators.series import trailing_sum
from tests.tables import ahead, row_multiset, collect_by_key, get_query_plan


def generate_skewed_keys(count: int, seed: int = 1) -> list[int | None]:
    rng = random.Random(seed)
    return [rng.choice([7, 7, 7, None, rng.randrange(40)]) for _ in range(count)]


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_lookup_matches_plain_join(as_if_large, how):
    facts_df = as_if_large.createDataFrame(
        enumerate(generate_skewed_keys(600)), "id bigint, key bigint"
    )
    lookup_df = as_if_large.createDataFrame(
        [(7, "a"), (7, "b"), (8, "c"), (None, "d")], "key int, label string"
    )
    salted_df = lookup(facts_df, lookup_df, "key", spread="id", how=how)
    assert "_salt" in get_query_plan(salted_df)
    assert row_multiset(salted_df) == row_multiset(facts_df.join(lookup_df, "key", how))


def test_lookup_joins_on_struct_keys_with_different_nullability(as_if_large):
    facts_df = as_if_large.range(3).select(struct("id").alias("key"))
    lookup_df = as_if_large.createDataFrame(
        [((1,),), ((None,),)], "key struct<id: bigint>"
    )
    assert row_multiset(
        lookup(facts_df, lookup_df, "key", spread="key", how="semi")
    ) == {((1,),): 1}


def test_lookup_distributes_hot_key_across_partitions(as_if_large):
    facts_df = as_if_large.range(3000).withColumn("key", lit(7))
    joined_df = lookup(facts_df, as_if_large.range(10).toDF("key"), "key", spread="id")
    partition_sizes = row_multiset(joined_df, "spark_partition_id()")
    assert len(partition_sizes) == 3 and max(partition_sizes.values()) < 2000


def test_aqe_applies_skew_join_to_lookup_between_aggregations(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    facts_df = session.range(40_000, numPartitions=8).selectExpr(
        "id", "IF(id % 10 = 0, id, 7) AS key"
    )
    totals_df = (
        lookup(facts_df, facts_df.groupBy("key").count(), "key", spread="id")
        .groupBy("key")
        .agg(max_by("count", "id"))
    )
    assert dict(totals_df.collect())[7] == 36_000
    assert "skew=true" in get_query_plan(totals_df)


def test_find_hot_keys_detects_hundreds_of_keys_with_thousands_of_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "8000")
    facts_df = session.range(1_000_000).selectExpr(
        "IF(id < 300000, id % 300, id) AS key"
    )
    hot_keys = find_hot_keys(facts_df, ["key"])
    assert hot_keys.keys() == {
        row[0] for row in session.range(300).select(xxhash64("id")).collect()
    }
    assert all(7.5 < partitions_filled < 8.5 for partitions_filled in hot_keys.values())


def test_connected_components_handles_chain_star_and_degenerate_edges(spark):
    chain_nodes = random.Random(6).sample(range(300), 300)
    star_edges = [(leaf, 1500) for leaf in range(1000, 1400)]
    degenerate_edges = [
        (2000, 2000),
        (2001, None),
        (2003, 2002),
        (2002, 2003),
        (2003, 2002),
    ]
    edges_df = spark.createDataFrame(
        [*zip(chain_nodes, chain_nodes[1:]), *star_edges, *degenerate_edges],
        "a bigint, b bigint",
    )
    assert collect_by_key(connected_components(edges_df), "node", "root") == {
        **dict.fromkeys(range(1, 300), 0),
        **dict.fromkeys([*range(1001, 1400), 1500], 1000),
        2003: 2002,
    }
    assert connected_components(edges_df.limit(0)).isEmpty()


def test_only_small_tables_are_marked_for_broadcast(as_if_large):
    facts_df = as_if_large.range(100)
    assert "Broadcast" in get_query_plan(
        facts_df.join(broadcast_if_small(as_if_large.range(10)), "id")
    )
    assert "Broadcast" not in get_query_plan(
        facts_df.join(broadcast_if_small(as_if_large.range(10**8)), "id")
    )


def test_aggregate_per_key_matches_plain_aggregation(as_if_large):
    facts_df = as_if_large.createDataFrame(
        [(key, n % 9) for n, key in enumerate(generate_skewed_keys(400))],
        "key int, n int",
    )

    def sum_distinct(df):
        return df.distinct().groupBy("key").sum("n")

    assert row_multiset(
        aggregate_per_key(facts_df, "key", sum_distinct)
    ) == row_multiset(sum_distinct(facts_df))


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_row_numbers_are_consecutive_across_partitions(as_if_large, keys):
    rows = list(enumerate(generate_skewed_keys(500)))
    key_counts, expected = Counter(), {}
    for row_id, key in reversed(rows):
        key_counts[key if keys else None] += 1
        expected[row_id] = key_counts[key if keys else None]
    facts_df = as_if_large.createDataFrame(rows, "id int, key int")
    assert (
        collect_by_key(with_row_number(facts_df, keys, [desc("id")], "n"), "id", "n")
        == expected
    )


@pytest.mark.parametrize("count", [3, 1001])
def test_top_per_key_below_and_above_window_limit(spark, count):
    top_df = top_per_key(
        spark.range(3000).withColumn("key", col("id") % 2), ["key"], ["id"], count
    )
    assert collect_by_key(top_df, "id", "place") == {
        row_id: row_id // 2 + 1 for row_id in range(2 * count)
    }


def test_first_per_key_respects_null_ordering(spark):
    facts_df = spark.createDataFrame(
        [(1, None, "undated"), (1, 5, "late"), (1, 2, "early")],
        "key int, at int, name string",
    )
    assert collect_by_key(first_per_key(facts_df, ["key"], ["at"]), "key", "name") == {
        1: "undated"
    }
    assert collect_by_key(
        first_per_key(facts_df, ["key"], [nulls_last("at")]), "key", "name"
    ) == {1: "early"}


def test_wallet_charges_match_sequential_reference_across_blocks(
    as_if_large, monkeypatch
):
    monkeypatch.setattr(folds, "BLOCK_ROWS", 8)
    rng = random.Random(2)
    opening_balances = {1: 9_000, 2: -50, 3: 320}
    charges = []
    for seq in range(160):
        user_id = rng.choice([1] * 12 + [2, 2, 3]) if seq % 40 else 3
        price = rng.choice([0, 10, 300, 700])
        charges.append((seq, user_id, opening_balances[user_id], price // 2, price))
    balances = dict(opening_balances)
    charged_users = set()
    expected = {}
    for seq, user_id, _, first_price, later_price in charges:
        price = later_price if user_id in charged_users else first_price
        if is_paid := 0 < price <= balances[user_id]:
            balances[user_id] -= price
            charged_users.add(user_id)
        expected[seq] = (price, is_paid, balances[user_id])
    schema = "turn int, user_id bigint, balance_kopeks bigint, first_kopeks bigint, later_kopeks bigint"
    settled_df = apply_charges_in_order(
        as_if_large.createDataFrame(charges, schema), ["turn"]
    )
    assert (
        collect_by_key(settled_df, "turn", "price_kopeks", "is_paid", "balance_after")
        == expected
    )


def test_cooldown_is_measured_from_last_alert_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(folds, "BLOCK_ROWS", 10)
    spikes_df = spark.createDataFrame(
        [("a", ahead(minutes=10 * n), n) for n in range(35)],
        "key string, ts timestamp, n int",
    )
    assert collect_by_key(
        with_cooldown(spikes_df, "key", ["ts"], HOUR), "n", "alerted"
    ) == {n: n % 7 == 0 for n in range(35)}


def test_cooldown_pass_count_is_logarithmic_in_block_count(spark, monkeypatch):
    materialize_spy = Mock(wraps=chains.materialize_counting)
    monkeypatch.setattr(chains, "materialize_counting", materialize_spy)
    monkeypatch.setattr(folds, "BLOCK_ROWS", 10)
    spikes_df = spark.range(500).selectExpr(
        "'a' AS key", "timestamp_seconds(600 * id) AS ts", "id"
    )
    assert collect_by_key(
        with_cooldown(spikes_df, "key", ["ts"], HOUR), "id", "alerted"
    ) == {n: n % 7 == 0 for n in range(500)}
    assert materialize_spy.call_count <= 8


@pytest.mark.parametrize("served_in_order", [2, 1000])
def test_first_come_matching_matches_sequential_reference(
    as_if_large, monkeypatch, served_in_order
):
    monkeypatch.setattr(matching, "SERVED_IN_ORDER", served_in_order)
    rng = random.Random(3)
    conflict_chain = [(100 + (n + 1) // 2, 100 + n // 2) for n in range(6)]
    requests = list(
        enumerate(
            [(rng.choice([0, rng.randrange(25)]), rng.randrange(25)) for _ in range(90)]
            + conflict_chain
        )
    )
    matched_left = set()
    matched_right = set()
    expected = {}
    for seq, (left, right) in requests:
        if left not in matched_left and right not in matched_right:
            matched_left.add(left)
            matched_right.add(right)
            expected[seq] = (left, right)
    requests_df = as_if_large.createDataFrame(
        [(seq, *pair) for seq, pair in requests], "turn int, a int, b int"
    )
    assert (
        collect_by_key(
            first_come_matching(requests_df, "a", "b", "turn"), "turn", "a", "b"
        )
        == expected
    )


@pytest.mark.parametrize("reach", [0, 5])
def test_min_within_distance_matches_brute_force(as_if_large, reach):
    rng = random.Random(4)
    points = [
        (rng.choice([1, 1, 2]), rng.randrange(-60, 60), value) for value in range(50)
    ]
    probes = [
        (probe_id, rng.choice([1, 2, 3]), rng.randrange(-70, 70))
        for probe_id in range(200)
    ]
    expected = {
        probe_id: min(
            (
                value
                for k, pos, value in points
                if k == key and abs(pos - probe_pos) <= reach
            ),
            default=None,
        )
        for probe_id, key, probe_pos in probes
    }
    result_df = min_within_distance(
        as_if_large.createDataFrame(
            [*probes, (-1, 1, None)], "probe_id int, key int, at bigint"
        ),
        as_if_large.createDataFrame(points, "key int, at bigint, value int"),
        reach,
    )
    assert collect_by_key(result_df, "probe_id", "value") == {**expected, -1: None}


def test_ancestor_paths_stop_at_roots_missing_parents_and_max_depth(spark):
    parents = {
        1: None,
        2: 1,
        3: 2,
        4: 3,
        5: 4,
        6: 5,
        7: 99,
        8: 8,
        10: 11,
        11: 10,
        12: 10,
    }
    paths_df = find_ancestor_paths(
        spark.createDataFrame(parents.items(), "id bigint, parent_id bigint"), 4
    )
    assert collect_by_key(paths_df, "id", "path", "reaches_root") == {
        1: ((), True),
        2: ((1,), True),
        3: ((2, 1), True),
        4: ((3, 2, 1), True),
        5: ((4, 3, 2, 1), True),
        6: ((5, 4, 3, 2), False),
        7: ((), True),
        8: ((8, 8, 8, 8), False),
        10: ((11, 10, 11, 10), False),
        11: ((10, 11, 10, 11), False),
        12: ((10, 11, 10, 11), False),
    }


def test_find_chain_roots_resolves_any_depth_and_excludes_cyclic_chains(spark):
    parents = {
        0: None,
        **{n: n - 1 for n in range(1, 70)},
        100: 101,
        101: 100,
        102: 100,
        103: 999,
    }
    roots_df = find_chain_roots(
        spark.createDataFrame(parents.items(), "id bigint, parent_id bigint")
    )
    assert collect_by_key(roots_df, "id", "end_id") == dict.fromkeys(range(70), 0)


def test_contiguous_ranges_include_start_and_break_ties_by_last_entry(spark):
    entries_df = spark.createDataFrame(
        [(10, 1), (20, 2), (20, 3), (10**15, 4), (None, 5)], "start bigint, entry int"
    )
    facts_df = spark.createDataFrame(
        [(9,), (10,), (19,), (20,), (10**16,), (None,)], "at bigint"
    )
    joined_df = join_ranges(
        facts_df,
        col("at"),
        to_contiguous_ranges(entries_df, col("start"), ["entry"]),
        "left",
    )
    assert collect_by_key(joined_df, "at", "entry") == {
        9: None,
        10: 1,
        19: 1,
        20: 3,
        10**16: 4,
        None: None,
    }


def test_trailing_sum_spans_time_buckets(spark):
    seconds = sorted(random.Random(5).sample(range(400), 200))
    facts_df = spark.createDataFrame(
        [(1, ahead(seconds=s), s, 1) for s in seconds],
        "key int, at timestamp, s int, n int",
    )
    expected = {s: sum(s - 5 < other <= s for other in seconds) for s in seconds}
    assert (
        collect_by_key(
            trailing_sum(facts_df, ["key"], "at", "n", 5, "recent"), "s", "recent"
        )
        == expected
    )


@pytest.mark.parametrize(
    ("policy", "merged"),
    [
        ("overwrite", ("new", None, "new")),
        ("supplied", ("new", "old", "new")),
        ("fill", ("old", "old", "new")),
    ],
)
def test_upsert_policies(spark, policy, merged):
    schema = "id int, a string, b string, c string"
    target_df = spark.createDataFrame(
        [(1, "old", "old", None), (2, "kept", None, None)], schema
    )
    source_df = spark.createDataFrame(
        [(1, "new", None, "new"), (3, "added", None, None)], schema
    )
    assert collect_by_key(
        upsert(target_df, source_df, policy=policy), "id", "a", "b", "c"
    ) == {
        1: merged,
        2: ("kept", None, None),
        3: ("added", None, None),
    }
