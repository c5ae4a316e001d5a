"""Tests for non-default report options and auxiliary output tables."""

import pytest
from subledger.cli import build_parser
from subledger.referrals.lost_links import referral_log_diagnostics
from subledger.referrals.network import referral_network_graph
from subledger.sales.management import period_report
from subledger.sources.logs import parse_referral_clicks
from subledger.sources.shop import Shop
from subledger.support.directory import user_directory
from tests.tables import (
    NOW,
    ago,
    ahead,
    row_multiset,
    collect_by_key,
    subscription,
    user,
)

SUBSCRIPTIONS = [
    subscription(1, 1, created_at=ago(days=9), connected_squads=["a"]),
    subscription(
        2, 1, created_at=ago(days=5), status="trial", is_trial=True, connected_squads=[]
    ),
    subscription(
        3, 1, created_at=ago(days=1), status="disabled", end_date=ahead(days=90)
    ),
    subscription(
        4,
        2,
        created_at=ago(days=9),
        status="expired",
        is_trial=True,
        connected_squads=["a"],
    ),
    subscription(
        5, 2, created_at=ago(days=1), status=None, end_date=NOW, connected_squads=["a"]
    ),
]


@pytest.fixture
def subscribers(shop_dir) -> str:
    users = [user(1), user(2, referred_by_id=1), user(3, referred_by_id=1)]
    return shop_dir(app_users=users, subscriptions=SUBSCRIPTIONS)


@pytest.mark.parametrize(
    ("policy", "first", "second"), [("main", 1, 4), ("latest", 3, 4), ("newest", 2, 5)]
)
def test_user_directory_selects_subscription_by_policy(
    spark, subscribers, policy, first, second
):
    directory_df = user_directory(spark, subscribers, policy=policy)
    assert collect_by_key(directory_df, "user_id", "subscription_id") == {
        1: first,
        2: second,
        3: None,
    }


def test_user_directory_rejects_unknown_policy(spark, subscribers):
    with pytest.raises(ValueError):
        user_directory(spark, subscribers, policy="oldest")


def test_network_nodes_optionally_include_subscription_with_latest_end_date(
    spark, subscribers
):
    nodes_df = referral_network_graph(
        spark, subscribers, with_subscriptions=True, preview=True
    )
    assert collect_by_key(
        nodes_df, "user_id", "subscription_id", "subscription_state"
    ) == {
        1: (3, "paid_expired"),
        2: (4, "trial_expired"),
        3: (None, None),
    }


def test_period_report_counts_distinct_paying_and_never_connected_users(
    spark, subscribers, out
):
    period_report(spark, subscribers, output_dir=out)
    assert row_multiset(
        Shop.open(spark, out).table("usage_counts"),
        "paying_users",
        "never_connected_users",
    ) == {(1, 1): 1}


def test_click_time_range_includes_start_and_excludes_end(spark, sample_dir, out):
    clicks_df = parse_referral_clicks(Shop.open(spark, sample_dir).table("text_lines"))
    timestamps = sorted(ts for ts, in row_multiset(clicks_df, "clicked_at").elements())
    since = timestamps[len(timestamps) // 4]
    before = timestamps[len(timestamps) // 2]
    lost_clicks = row_multiset(
        referral_log_diagnostics(
            spark, sample_dir, since=since, before=before, output_dir=out
        ),
        "clicked_at",
    )
    assert lost_clicks and all(since <= ts < before for ts, in lost_clicks)
    counts_df = Shop.open(spark, out).table("log_scan_counts")
    assert counts_df.first().clicks_found == sum(
        since <= ts < before for ts in timestamps
    )


def test_cli_parses_timestamps_as_utc():
    arguments = ["referral_log_diagnostics", "tables", "--since", "2024-01-30T23:59:59"]
    assert build_parser().parse_args(arguments).since == NOW
