"""Tests for referral graph traversal, using hand-built and random chains and cycles."""

import random
from collections import defaultdict

import pytest

from subledger.operators import chains
from subledger.operators.cycles import strongly_connected_components
from subledger.referrals.lost_links import referral_link_check
from subledger.referrals.network import (
    referral_ancestry,
    referral_branch_rollup,
    scoped_network,
    user_network,
)
from subledger.referrals.rings import referral_rings
from subledger.storage.scratch import materialize_counting
from tests.tables import (
    NOW,
    row_multiset,
    collect_by_key,
    catalog_entry,
    earning,
    ledger_row,
    record,
    registration,
    subscription,
    user,
)

REFERRER_BY_USER = {1: None, 2: 1, 3: 2, 4: 3, 5: 4, 7: 8, 8: 7, 9: 7}


@pytest.fixture
def graph_dir(shop_dir):
    return shop_dir(
        app_users=[
            user(
                n,
                referred_by_id=referrer,
                partner_status="approved" if n == 7 else "none",
            )
            for n, referrer in REFERRER_BY_USER.items()
        ],
        ledger_entries=[
            ledger_row(n, n, "subscription_payment", -(10**n)) for n in (1, 2, 3, 4, 5)
        ],
        subscriptions=[
            subscription(1, 2),
            subscription(2, 2, status="limited"),
            subscription(3, 3, is_trial=True),
            subscription(4, 4, end_date=NOW),
            subscription(5, 7, is_trial=None),
        ],
        shop_catalog=[
            {**catalog_entry("campaign", 1), "partner_user_id": 7},
            catalog_entry("campaign", 2),
        ],
        campaign_registrations=[
            registration(n, 1, user_id) for n, user_id in enumerate([2, 2, 404])
        ],
    )


def test_ancestry_distinguishes_roots_cycles_and_depth_limit(spark, graph_dir):
    assert collect_by_key(
        referral_ancestry(spark, graph_dir, max_depth=3),
        "user_id",
        "ancestors",
        "root_id",
        "chain_state",
    ) == {
        1: (0, 1, "rooted"),
        2: (1, 1, "rooted"),
        3: (2, 1, "rooted"),
        4: (3, 1, "rooted"),
        5: (3, None, "too_deep"),
        7: (1, None, "on_loop"),
        8: (1, None, "on_loop"),
        9: (2, None, "below_loop"),
    }


def test_branch_rollup_counts_each_descendant_within_max_depth_once(spark, graph_dir):
    assert set(
        row_multiset(
            referral_branch_rollup(spark, graph_dir, max_depth=3).filter(
                "user_id IN (1, 4, 7, 9)"
            )
        )
    ) == {
        (1, 3, 3, 11_100),
        (4, 1, 1, 100_000),
        (7, 3, 2, 0),
        (9, 0, 0, 0),
    }


def test_partner_scope_includes_owned_campaigns(spark, graph_dir):
    assert set(row_multiset(scoped_network(spark, graph_dir, max_depth=2))) == {
        ("campaign", 1, 1, 3, 2, 11_100),
        ("campaign", 2, 0, 0, 0, 0),
        ("partner", 7, 2, 6, 5, 11_100),
    }


def test_user_network_returns_ancestors_and_descendants_of_selected_users(
    spark, graph_dir
):
    assert set(
        row_multiset(user_network(spark, graph_dir, centres=(3, 7), max_depth=1))
    ) == {
        (3, 2, "ancestor", 1, None, 2, "paid_expired"),
        (3, 3, "self", 0, 2, 3, "trial_active"),
        (3, 4, "descendant", 1, 3, 4, "paid_expired"),
        (7, 7, "self", 0, 8, 5, None),
        (7, 8, "ancestor", 1, 7, None, None),
        (7, 9, "descendant", 1, 7, None, None),
    }


def test_link_check_flags_deep_and_multi_link_cycles(spark, shop_dir):
    chain_referrers = {n: n - 1 or None for n in range(1, 201)}
    other_referrers = {301: None, 302: None, 401: None, 402: 403, 403: None, 500: None}
    expected_flags = {
        (1, 200): True,
        (301, 302): True,
        (302, 301): True,
        (401, 402): True,
        (403, 401): True,
        (402, 402): True,
        (500, 200): False,
        (500, 301): False,
        (150, 999): False,
    }
    data_dir = shop_dir(
        app_users=[
            user(n, referred_by_id=referrer)
            for n, referrer in (chain_referrers | other_referrers).items()
        ],
        referral_earnings=[
            earning(n, referrer, user_id, 1)
            for n, (user_id, referrer) in enumerate([*expected_flags, (2, 1)])
        ],
    )
    assert (
        collect_by_key(
            referral_link_check(spark, data_dir),
            "(user_id, referrer_id)",
            "closes_loop",
        )
        == expected_flags
    )


def test_link_check_scales_to_100k_chained_missing_links(spark, shop_dir):
    """The first half of the chain forms a cycle; the second half descends from it without being part of it."""
    user_ids = random.Random(1).sample(range(100_000), 100_000)
    referrers = dict(zip(user_ids, [user_ids[49_999], *user_ids]))
    data_dir = shop_dir(
        app_users=map(user, user_ids),
        referral_earnings=(
            earning(n, referrer, n, 1) for n, referrer in referrers.items()
        ),
    )
    flags = collect_by_key(
        referral_link_check(spark, data_dir), "user_id", "closes_loop"
    )
    assert flags == {n: position < 50_000 for position, n in enumerate(user_ids)}


def find_strongly_connected_components(edges):
    successors = defaultdict(list)
    index = {}
    lowlink = {}
    stack = []
    roots = {}
    for source, target in edges:
        successors[source].append(target)

    def visit(node):
        index[node] = lowlink[node] = len(index)
        start = len(stack)
        stack.append(node)
        for successor in successors[node]:
            if successor not in index:
                visit(successor)
            if successor in stack:
                lowlink[node] = min(lowlink[node], lowlink[successor])
        if lowlink[node] == index[node]:
            component, stack[start:] = stack[start:], []
            roots.update(
                {member: min(component) for member in component if len(component) > 1}
            )

    for node in list(successors):
        if node not in index:
            visit(node)
    return roots


def test_strongly_connected_components_match_tarjan_on_random_graphs(spark):
    rng, edges = random.Random(1), []
    for graph_index in range(60):
        nodes = range(
            100 * graph_index - 3000, 100 * graph_index - 3000 + rng.randint(2, 50)
        )
        edges += [
            (rng.choice(nodes), rng.choice(nodes))
            for _ in range(int(len(nodes) * rng.uniform(0.8, 2.5)))
        ]
    chained_cycle_edges = [
        (n, n + step)
        for n in range(5000, 5060)
        for step in ([1, -2] if n % 3 == 1 else [1])
    ]
    edges += chained_cycle_edges
    components_df = strongly_connected_components(
        spark.createDataFrame(
            [*edges, (None, 1), (1, None)], "a int, b bigint"
        ).coalesce(2)
    )
    assert collect_by_key(
        components_df, "node", "root"
    ) == find_strongly_connected_components(edges)


def test_user_network_materializes_only_networks_of_selected_users(
    spark, shop_dir, monkeypatch
):
    def materialize_spy(df):
        materialized_df, count = materialize_counting(df)
        frontier_sizes.append(count)
        return materialized_df, count

    rng = random.Random(2)
    frontier_sizes = []
    centres = (3, 40, 41, 77, 404)
    referrers = {
        n: rng.choice([None, 404, *range(n - n % 20, n - n % 20 + 20)])
        for n in range(400)
    }
    data_dir = shop_dir(
        app_users=[
            user(n, referred_by_id=referrer) for n, referrer in referrers.items()
        ]
    )
    all_networks_df = user_network(spark, data_dir, max_depth=6)
    monkeypatch.setattr(chains, "materialize_counting", materialize_spy)
    selected_rows = row_multiset(
        user_network(spark, data_dir, centres=centres, max_depth=6)
    )
    assert selected_rows == row_multiset(
        all_networks_df.filter(all_networks_df.centre_id.isin(*centres))
    )
    assert selected_rows.total() <= sum(frontier_sizes) <= 2 * selected_rows.total()


def test_rings_combine_referral_and_reward_edges_and_exclude_users_outside_cycles(
    spark, shop_dir
):
    # A past reward closes the cycle of users 1, 2 and 3. User 4 connects it to the cycle of 5 and 6,
    # where 6 is missing from app_users. User 7 is a self-referral.
    referrers = {1: 2, 2: 3, 3: 4, 4: 5, 5: 6, 7: 7, 8: 1}
    rewards = [
        (1, 3, 100),
        (1, 3, -1),
        (1, 8, 20),
        (2, 1, 5),
        (5, 6, 7),
        (5, 1, 1000),
        (7, 7, 9),
    ]
    data_dir = shop_dir(
        app_users=[
            user(n, referred_by_id=referrer) for n, referrer in referrers.items()
        ],
        referral_earnings=[earning(n, *reward) for n, reward in enumerate(rewards)],
        backup_rows=[
            record(n, "withdrawals", user_id, amount_kopeks=50, status=status)
            for n, (user_id, status) in enumerate(
                [(1, "pending"), (1, "completed"), (4, "pending")]
            )
        ],
    )
    assert sorted(row_multiset(referral_rings(spark, data_dir)).elements()) == [
        (1, 1, 119, 99, 50, 3, 104),
        (1, 2, 5, 5, 0, 3, 104),
        (1, 3, 0, 0, 0, 3, 104),
        (5, 5, 1007, 7, 0, 2, 7),
        (5, 6, 0, 0, 0, 2, 7),
    ]


def test_ancestor_paths_match_sequential_reference_and_skip_completed_paths_in_later_iterations(
    spark, monkeypatch
):
    def materialize_spy(df, condition):
        materialized_df, pending_count = materialize_counting(df, condition)
        row_counts.append(materialized_df.count())
        return materialized_df, pending_count

    def get_expected_path(node):
        path = []
        while parents[node] in parents and len(path) < 20:
            path.append(node := parents[node])
        return tuple(path), parents[node] not in parents

    rng, row_counts = random.Random(3), []
    parents = {
        n: n - rng.choice([-2, *[1, 2, 3] * 9, 500]) for n in range(200)
    } | dict.fromkeys(range(1000, 3000))
    monkeypatch.setattr(chains, "materialize_counting", materialize_spy)
    paths_df = chains.find_ancestor_paths(
        spark.createDataFrame(parents.items(), "id bigint, parent_id bigint"), 20
    )
    assert collect_by_key(paths_df, "id", "path", "reaches_root") == {
        node: get_expected_path(node) for node in parents
    }
    assert len(row_counts) > 3 and max(row_counts[1:]) <= 200
