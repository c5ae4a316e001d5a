"""Tests that streams look up users and subscriptions by external ID, reading only the buckets a batch needs."""

import pytest

from subledger.maintenance.buckets import table_bucketing_run
from subledger.maintenance.references import load_linked_tables, without_users
from subledger.plans.steps import publish_once
from subledger.sources.shop import Shop
from subledger.streaming.clicks import USER_ALIASES, click_stats_stream
from subledger.streaming.runner import load_latest_state
from subledger.streaming.webhooks import ACCOUNT_SUBSCRIPTIONS, panel_webhook_stream
from tests.feeds import IncrementalSource
from tests.tables import ago, as_json, row_multiset, collect_by_key, subscription, user

CHAT = 1000


@pytest.fixture(scope="module")
def feed(narrow, tmp_path_factory) -> IncrementalSource:
    """Create 200 users with one subscription each, in eight buckets. User 5's chat ID collides with user 6's ID."""
    source = IncrementalSource(tmp_path_factory.mktemp("directories") / "in")
    source.add(
        app_users=[
            user(n, telegram_id={5: 6, 7: None}.get(n, CHAT + n)) for n in range(200)
        ],
        subscriptions=[
            subscription(n, n, panel_uuid=f"account-{n // 2}" if n else None)
            for n in range(200)
        ],
    )
    table_bucketing_run(
        narrow, source.data_dir, buckets=8, output_dir=bucketed_data_dir(source)
    )
    return source


def bucketed_data_dir(feed):
    return f"{feed.data_dir}-buckets"


def count_buckets_read(opened_files, *tables):
    return [
        len({file.parent for file in opened_files if file.parents[1].name == table})
        for table in tables
    ]


def clicks(*sender_ids):
    common_fields = {"ts": ago(hours=1), "event_type": "click"}
    return [
        {**common_fields, "event_id": n, "user_id": n, "props": as_json({"k": str(n)})}
        for n in sender_ids
    ]


def test_subsequent_webhook_reads_one_lookup_bucket_without_scanning_subscriptions(
    narrow, feed, out, opened
):
    def run_stream(seq, event_name, panel_uuid):
        webhook = {
            "seq": seq,
            "event_name": event_name,
            "sent_at": ago(hours=1),
            "payload": as_json({"uuid": panel_uuid}),
        }
        feed.add(panel_feed=[webhook])
        opened.clear()
        return collect_by_key(
            panel_webhook_stream(narrow, bucketed_data_dir(feed), output_dir=out),
            "subscription_id",
            "status",
        )

    assert run_stream(1, "user.limited", "account-0") == {1: "limited"}
    assert run_stream(2, "user.expired", "account-40") == {
        1: "limited",
        80: "expired",
        81: "expired",
    }
    assert count_buckets_read(opened, "subscriptions", ACCOUNT_SUBSCRIPTIONS.name) == [
        0,
        1,
    ]


def test_aliases_are_indexed_once_erased_with_user_and_reindexed_by_new_stream(
    narrow, feed, out, opened
):
    def run_stream(data_dir, output_dir, *sender_ids):
        feed.add(events=clicks(*sender_ids))
        opened.clear()
        click_stats_stream(narrow, data_dir, output_dir=output_dir)
        return load_latest_state(Shop.open(narrow, data_dir), output_dir)

    run_stream(bucketed_data_dir(feed), out, CHAT + 1, 7, 404)
    after = run_stream(bucketed_data_dir(feed), out, 6)
    assert count_buckets_read(opened, "app_users", USER_ALIASES.name) == [0, 1]
    assert collect_by_key(after.table("click_log"), "event_id", "user_id") == {
        CHAT + 1: 1,
        7: 7,
        404: None,
        6: 5,
    }

    remaining = without_users(
        load_linked_tables(after, [USER_ALIASES.name]), narrow.range(1, 200)
    )
    assert collect_by_key(remaining[USER_ALIASES.name], "sender", "user_id") == {
        0: 0,
        CHAT: 0,
    }

    changes = {
        "app_users": after.updated(
            "app_users", narrow.sql("SELECT 9L AS id, 505L AS telegram_id")
        )
    }
    publish_once(
        after, f"{out}-moved", "new chat", lambda writer: writer.write_all(changes)
    )
    log = run_stream(f"{out}-moved", f"{out}-again", 505).table("click_log")
    assert row_multiset(log.filter("event_id = 505"), "user_id") == {(9,): 1}


def test_stream_resolves_new_users_from_unbucketed_input(narrow, arrivals, out):
    click_stats_stream(
        narrow, arrivals.add(app_users=[user(1)], events=clicks(1)), output_dir=out
    )
    stats = click_stats_stream(
        narrow, arrivals.add(app_users=[user(2)], events=clicks(2)), output_dir=out
    )
    assert collect_by_key(stats, "button_id", "known_users") == {"1": 1, "2": 1}
