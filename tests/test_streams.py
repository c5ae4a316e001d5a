"""Test that streams produce the same results regardless of batch boundaries, late data or restarts."""

import random

import pytest

from subledger.billing.autopay import autopay_run
from subledger.functions.numbers import GIB
from subledger.operators import folds
from subledger.sources.shop import Shop
from subledger.streaming.callbacks import payment_callback_stream
from subledger.streaming.clicks import click_stats_stream
from subledger.streaming.ledger import contest_event_stream, ledger_event_stream
from subledger.streaming.runner import load_latest_state
from subledger.streaming.traffic import traffic_alert_stream, traffic_spike_stream
from subledger.streaming.webhooks import STATE_EVENTS, panel_webhook_stream
from tests.feeds import Feed, counter_rows, drain_with_restart, paid, whole
from tests.tables import (
    ago,
    ahead,
    as_json,
    row_multiset,
    collect_by_key,
    catalog_entry,
    collect_scalar,
    ledger_row,
    subscription,
    user,
)


def test_each_ledger_row_is_emitted_and_counted_once(
    spark, sample_dir, tmp_path, out, monkeypatch
):
    feed = Feed(sample_dir, "ledger_entries", tmp_path / "feed", shuffled=True)
    assert row_multiset(
        drain_with_restart(spark, ledger_event_stream, feed, out, monkeypatch)
    ) == whole(ledger_event_stream, sample_dir)
    assert row_multiset(
        spark.read.parquet(f"{out}/ledger_events"), "ledger_id"
    ) == row_multiset(Shop.open(spark, sample_dir).ledger, "id")


def test_each_payment_is_credited_once(spark, sample_dir, tmp_path, out, monkeypatch):
    feed = Feed(sample_dir, "payment_callbacks", tmp_path / "feed", shuffled=True)
    settled = drain_with_restart(spark, payment_callback_stream, feed, out, monkeypatch)
    assert row_multiset(settled) == whole(payment_callback_stream, sample_dir)
    before = Shop.open(spark, feed.data_dir)
    after = load_latest_state(before, out)
    credited = settled.filter("outcome = 'credited'")
    balance_delta = collect_scalar(after.users, "sum(balance_kopeks)") - collect_scalar(
        before.users, "sum(balance_kopeks)"
    )
    assert balance_delta == collect_scalar(credited, "sum(amount_kopeks)")
    deposit_cols = ("payment_method", "external_id", "user_id", "amount_kopeks")
    assert row_multiset(
        after.ledger.join(before.ledger, "id", "anti"), *deposit_cols
    ) == row_multiset(credited, *deposit_cols)
    quarantine = collect_by_key(
        after.table("quarantined_callbacks"), "callback_id", "outcome"
    )
    assert set(quarantine.values()) == {"no_payment_id", "unknown_user", "bad_amount"}


@pytest.mark.parametrize(
    ("shuffled", "panel_statuses"),
    [(False, [None]), (True, [None, "ACTIVE", "DISABLED"])],
)
def test_webhook_stream_handles_skewed_shared_account(
    spark, shop_dir, tmp_path, out, monkeypatch, shuffled, panel_statuses
):
    monkeypatch.setattr(folds, "BLOCK_ROWS", 16)
    rng = random.Random(6)

    def make_webhook(seq):
        payload = as_json(
            {
                "uuid": f"a{rng.choice([0, rng.randrange(13)])}",
                "status": rng.choice(panel_statuses),
                "expireAt": rng.choice([None, "never", ago(minutes=20)]),
                "usedTrafficBytes": rng.choice([None, rng.randrange(2**34)]),
            }
        )
        sent_at = ago(seconds=40 * (75 - seq // 2))
        return {
            "seq": seq,
            "event_name": rng.choice(STATE_EVENTS),
            "sent_at": sent_at,
            "payload": payload,
        }

    data_dir = shop_dir(
        subscriptions=[
            subscription(
                n,
                1,
                panel_uuid=f"a{n % 12}",
                tariff_id=n % 7,
                status=status,
                end_date=ago(minutes=n),
            )
            for n, status in enumerate(
                ["active", "trial", "limited", "disabled", None] * 8
            )
        ],
        shop_catalog=[catalog_entry("tariff", 1, is_daily=True)],
        panel_feed=[make_webhook(seq) for seq in range(150)],
    )
    feed = Feed(data_dir, "panel_feed", tmp_path / "feed", shuffled=shuffled)
    feed.deliver(0, 1, 2)
    states = panel_webhook_stream(
        spark, feed.data_dir, output_dir=out, files_per_batch=2
    )
    assert row_multiset(states) == whole(panel_webhook_stream, data_dir)


def test_late_sample_retracts_spike_and_emits_suppressed_alert(spark, arrivals, out):
    def process_samples(samples):
        spikes = traffic_spike_stream(
            spark, arrivals.add(traffic_samples=samples), output_dir=out
        )
        return collect_by_key(spikes.filter("panel_uuid = 'a'"), "ts", "alerted")

    first_batch = counter_rows("a", (0, 0), (10, 6), (20, 12)) + counter_rows(
        "untouched", (0, 0), (10, 9)
    )
    assert process_samples(first_batch) == {
        ahead(minutes=10): True,
        ahead(minutes=20): False,
    }
    assert process_samples(counter_rows("a", (0, 3))) == {ahead(minutes=20): True}
    state = load_latest_state(Shop.open(spark, arrivals.data_dir), out)
    assert row_multiset(
        state.table("traffic_violations").filter("batch_id = 1"), "panel_uuid"
    ) == {("a",): 2}
    assert process_samples(counter_rows("a", (10, 8))) == {ahead(minutes=10): True}
    assert sorted(
        row_multiset(
            load_latest_state(state, out).table("traffic_alerts"), "panel_uuid", "ts"
        ).elements()
    ) == [
        ("a", ahead(minutes=10)),
        ("a", ahead(minutes=20)),
        ("untouched", ahead(minutes=10)),
    ]


@pytest.mark.parametrize(
    ("lists", "outcomes"),
    [
        ({}, ["exempt", "node_ignored", "alerted"]),
        (
            {"exempt_accounts": ("OFF",), "denied_nodes": ("n1",)},
            ["node_ignored", "exempt", "alerted"],
        ),
        (
            {"exempt_accounts": (), "allowed_nodes": ("n2",)},
            ["node_ignored", "alerted", "alerted"],
        ),
    ],
)
def test_alerts_respect_account_and_node_filters_and_shared_cooldown(
    spark, shop_dir, out, lists, outcomes
):
    high_usage_sample = {
        "panel_uuid": "nodeless",
        "metric": "usage",
        "ts": ago(hours=5),
        "byte_count": 50 * GIB,
    }
    nodes = {"partner": "n1", "off": "n2", "nodeless": None}
    spikes = [
        row
        for name, node in nodes.items()
        for row in counter_rows(name, (-20, 0), (-10, 5), node=node)
    ]
    data_dir = shop_dir(
        app_users=[
            user(1, panel_uuid="PARTNER", partner_status="approved"),
            user(2, panel_uuid="nodeless"),
        ],
        shop_catalog=[
            catalog_entry("node", 1, uuid="n1"),
            catalog_entry("node", 2, uuid="n2", is_active=None),
        ],
        traffic_samples=[high_usage_sample, *spikes],
    )
    result = traffic_alert_stream(spark, data_dir, output_dir=out, **lists)
    assert collect_by_key(result, "panel_uuid || ' ' || check_kind", "outcome") == {
        **{f"{name} spike": outcome for name, outcome in zip(nodes, outcomes)},
        "nodeless daily": "cooldown",
    }
    outbox = load_latest_state(Shop.open(spark, data_dir), out).table("traffic_alerts")
    alerts = collect_by_key(outbox, "panel_uuid", "user_id", "node_name")
    assert alerts == {
        "nodeless": (2, None),
        **({"off": (None, "node 2")} if outcomes[1] == "alerted" else {}),
    }


def test_new_users_are_credited_and_lower_callback_id_corrects_ledger(
    spark, arrivals, out, tmp_path
):
    def run_stream(**tables):
        settled = payment_callback_stream(spark, arrivals.add(**tables), output_dir=out)
        return collect_by_key(settled, "external_id", "callback_id", "outcome")

    first_batch = [
        paid(12, "raised", 1, 0),
        paid(14, "moved", 1, 400),
        paid(16, "same", 1, 60),
        paid(18, "voided", 1, 8),
    ]
    assert run_stream(app_users=[user(1)], payment_callbacks=first_batch)["raised"] == (
        12,
        "bad_amount",
    )
    second_batch = [
        paid(11, "raised", 1, 1000),
        paid(13, "moved", 2, 300),
        paid(15, "same", 1, 60),
        paid(17, "voided", 1, 0),
    ]
    assert run_stream(
        app_users=[user(2, balance_kopeks=1)],
        payment_callbacks=[*second_batch, paid(20, "new", 2, 20)],
    ) == {
        "raised": (11, "credited"),
        "moved": (13, "credited"),
        "same": (15, "credited"),
        "voided": (17, "bad_amount"),
        "new": (20, "credited"),
    }
    after = load_latest_state(Shop.open(spark, arrivals.data_dir), out)
    assert collect_by_key(after.ledger, "external_id", "user_id", "amount_kopeks") == {
        "raised": (1, 1000),
        "moved": (2, 300),
        "same": (1, 60),
        "new": (2, 20),
    }
    assert (
        after.snapshot.tables["app_users"]
        == Shop.open(spark, arrivals.data_dir).snapshot.tables["app_users"]
    )
    autopay_run(spark, after.snapshot.folder, output_dir=str(tmp_path / "next"))
    for shop in (after, Shop.open(spark, str(tmp_path / "next"))):
        assert collect_by_key(shop.users, "id", "balance_kopeks") == {1: 1060, 2: 321}


def test_ledger_streams_include_entries_from_billing_run(spark, shop_dir, out):
    autopay_run(
        spark,
        output_dir=out,
        data_dir=shop_dir(
            app_users=[
                user(1, balance_kopeks=500, referred_by_id=9, created_at=ago(days=2))
            ],
            subscriptions=[
                subscription(
                    1, 1, tariff_id=1, autopay_enabled=True, end_date=ahead(days=1)
                )
            ],
            ledger_entries=[ledger_row(1, 1, "subscription_payment", -40)],
            shop_catalog=[
                catalog_entry("tariff", 1, period_prices={30: 300}),
                catalog_entry(
                    "contest",
                    1,
                    contest_type="referral_paid",
                    start_at=ago(days=5),
                    end_at=ahead(days=5),
                ),
            ],
        ),
    )
    assert collect_by_key(
        ledger_event_stream(spark, out), "user_id", "spend_kopeks"
    ) == {1: 340}
    assert collect_by_key(
        contest_event_stream(spark, out), "referral_id", "amount_kopeks"
    ) == {1: 340}


def test_quarantines_invalid_webhooks_and_replays_history_for_new_subscription(
    spark, arrivals, out
):
    def make_webhook(seq, event_name, payload):
        return {
            "seq": seq,
            "event_name": event_name,
            "sent_at": ago(hours=9 - seq),
            "payload": payload,
        }

    def run_stream(**tables):
        states = panel_webhook_stream(spark, arrivals.add(**tables), output_dir=out)
        return collect_by_key(states, "subscription_id", "status", "event_count")

    valid_payload = as_json({"uuid": "a"})
    feed = [
        make_webhook(seq, "user.limited", text)
        for seq, text in enumerate(
            [valid_payload, valid_payload[:-2], '{"uuid": "b"}'], 1
        )
    ]
    assert run_stream(
        subscriptions=[subscription(1, 1, panel_uuid="a")], panel_feed=feed
    ) == {1: ("limited", 1)}
    updated_states = run_stream(
        subscriptions=[subscription(2, 1, panel_uuid="a")],
        panel_feed=[make_webhook(4, "user.modified", valid_payload)],
    )
    assert updated_states == {1: ("limited", 2), 2: ("limited", 2)}
    rejected = load_latest_state(Shop.open(spark, arrivals.data_dir), out).table(
        "rejected_webhooks"
    )
    assert collect_by_key(rejected, "seq", "problem") == {
        2: "unreadable",
        3: "unknown_account",
    }


def test_each_click_is_logged_with_resolved_user_id(spark, shop_dir, out):
    click = {"event_type": "click", "ts": ago(hours=1), "props": as_json({"k": 7})}
    data_dir = shop_dir(
        app_users=[user(1, telegram_id=500)],
        events=[
            {**click, "event_id": n, "user_id": sender_id}
            for n, sender_id in enumerate([500, 1, 404])
        ],
    )
    click_stats_stream(spark, data_dir, output_dir=out)
    click_log = load_latest_state(Shop.open(spark, data_dir), out).table("click_log")
    assert collect_by_key(click_log, "event_id", "user_id", "button_id") == {
        0: (1, "7"),
        1: (1, "7"),
        2: (None, "7"),
    }
