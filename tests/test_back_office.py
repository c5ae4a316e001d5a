"""Tests for searches, filters, panel requests and job output counts, using synthetic rows for each case."""

from datetime import timedelta

import pytest

from subledger.functions.numbers import GIB
from subledger.legacy.payments import legacy_payment_import
from subledger.lifecycle.notices import quota_and_balance_warnings
from subledger.maintenance.repairs import subscription_repair
from subledger.panel.drift import panel_drift, panel_orphans
from subledger.panel.push import panel_push_plan, tariff_squad_rollout
from subledger.panel.sync import panel_sync
from subledger.payments.gateways import PaymentFilter, payment_search, unified_payments
from subledger.payments.receipts import receipt_matching
from subledger.pricing.groups import eligible_catalog, promo_group_sizes
from subledger.sources.shop import Shop
from subledger.support.search import UserFilter, network_search, user_search
from subledger.support.staff import access_review, support_backlog
from subledger.support.statements import LedgerFilter, account_statements
from subledger.traffic.export import traffic_export, user_traffic_series
from subledger.traffic.nodes import node_traffic_stats
from tests.tables import (
    NOW,
    ago,
    ahead,
    as_json,
    row_multiset,
    collect_by_key,
    catalog_entry,
    ledger_row,
    legacy_row,
    record,
    registration,
    subscription,
    text_file,
    user,
)


def listing(*accounts):
    return [
        {"seq": seq, "event_name": "listing", "payload": as_json(fields)}
        for seq, fields in enumerate(accounts)
    ]


def values(df, column):
    return sorted(value for (value,) in row_multiset(df, column).elements())


@pytest.fixture
def payments_dir(shop_dir):
    callbacks = [
        ("wata", "1030", 1, "PAID", ago(days=2)),
        ("wata", "1030", 1, "open", ago(days=3)),
        ("riopay", "x", 2, "pending", ago(days=1)),
        ("riopay", "y", 2, "pending", ago(days=1, seconds=1)),
    ]
    columns = ("payment_method", "external_id", "user_id", "status", "event_at")
    return shop_dir(
        app_users=[user(1), user(2, telegram_id=1030)],
        payment_callbacks=[
            {"callback_id": n, **dict(zip(columns, row))}
            for n, row in enumerate(callbacks)
        ],
    )


def test_payment_state_reflects_latest_callback(spark, payments_dir):
    assert collect_by_key(
        unified_payments(spark, payments_dir),
        "external_id",
        "callbacks",
        "state",
        "needs_check",
    ) == {
        "1030": (2, "paid", False),
        "x": (1, "pending", True),
        "y": (1, "pending", False),
    }


@pytest.mark.parametrize(
    ("only", "found"),
    [
        (PaymentFilter(), ["1030", "x", "y"]),
        (PaymentFilter(state="paid"), ["1030"]),
        (PaymentFilter(payment_method="riopay", until=ago(days=1, seconds=1)), ["y"]),
        (PaymentFilter(since=ago(days=1)), ["x"]),
    ],
)
def test_numeric_search_matches_invoice_and_telegram_ids(
    spark, payments_dir, only, found
):
    assert (
        values(
            payment_search(spark, payments_dir, texts=("1030",), only=only),
            "external_id",
        )
        == found
    )


@pytest.mark.parametrize(
    ("only", "found"),
    [
        (LedgerFilter(user_id=2), [3]),
        (LedgerFilter(entry_type="deposit", is_completed=True), [1]),
        (LedgerFilter(payment_method="balance"), [2]),
        (LedgerFilter(is_completed=False), [3]),
        (LedgerFilter(created_from=ago(days=2), created_until=ago(days=2)), [2]),
    ],
)
def test_ledger_filters(spark, shop_dir, only, found):
    data_dir = shop_dir(
        ledger_entries=[
            ledger_row(1, 1, "deposit", 5),
            ledger_row(
                2,
                1,
                "subscription_payment",
                -5,
                payment_method="balance",
                created_at=ago(days=2),
            ),
            ledger_row(3, 2, "deposit", 5, is_completed=False, created_at=None),
        ]
    )
    assert values(account_statements(spark, data_dir, only=only), "ledger_id") == found


@pytest.mark.parametrize(
    ("only", "found"),
    [
        (UserFilter(status="blocked"), [2]),
        (UserFilter(partner_status="approved"), [1]),
        (UserFilter(promo_group_id=4), [1]),
        (UserFilter(campaign_id=7), [3]),
        (UserFilter(tariff_id=8), [2]),
        (UserFilter(min_balance_kopeks=0, max_balance_kopeks=0), [2]),
        (UserFilter(created_from=ago(days=5), created_until=ago(days=5)), [1]),
        (UserFilter(min_idle_days=3), [2]),
    ],
)
def test_user_filters(spark, shop_dir, only, found):
    data_dir = shop_dir(
        app_users=[
            user(
                1,
                username="Ann",
                promo_group_id=4,
                balance_kopeks=1,
                created_at=ago(days=5),
                partner_status="approved",
            ),
            user(
                2,
                first_name="JoANNa",
                status="blocked",
                balance_kopeks=0,
                last_activity=ago(days=3),
            ),
            user(3, email="ann@mail.example", last_activity=ago(days=3, seconds=-1)),
            user(4, username="bob", status="blocked"),
        ],
        campaign_registrations=[registration(1, 7, 3)],
        subscriptions=[subscription(n, 2, tariff_id=8) for n in (1, 2)],
    )
    assert (
        values(user_search(spark, data_dir, texts=("ann",), only=only), "user_id")
        == found
    )


def test_network_search_returns_only_members_and_campaigns(spark, shop_dir):
    data_dir = shop_dir(
        app_users=[
            user(1, username="camper"),
            user(2, referred_by_id=1),
            user(3, username="camper"),
        ],
        shop_catalog=[catalog_entry("campaign", 7)],
    )
    assert set(
        row_multiset(network_search(spark, data_dir, texts=("CAMP", "2", "c_mp")))
    ) == {
        ("CAMP", "user", 1),
        ("CAMP", "campaign", 7),
        ("2", "user", 2),
    }


def test_receipt_matches_within_one_kopek_and_ten_minutes(spark, shop_dir):
    receipts = [
        as_json(
            {
                "receiptUuid": receipt_uuid,
                "totalAmount": "100.01",
                "operationTime": ago(minutes=minutes),
            }
        )
        for receipt_uuid, minutes in (("first", 10), ("second", 0))
    ]
    deposits = [
        (10_000, NOW),
        (10_002, ahead(seconds=1)),
        (9_999, NOW),
        (10_001, ahead(minutes=10, seconds=1)),
    ]
    data_dir = shop_dir(
        text_lines=text_file("receipts", receipts),
        ledger_entries=[
            ledger_row(n, 1, "deposit", amount, created_at=ts)
            for n, (amount, ts) in enumerate(deposits)
        ],
    )
    assert collect_by_key(
        receipt_matching(spark, data_dir), "ledger_id", "receipt_uuid"
    ) == {
        0: "first",
        1: "second",
        2: None,
        3: None,
    }


def test_orphans_exclude_accounts_still_listed_in_panel(spark, shop_dir):
    data_dir = shop_dir(
        app_users=[user(n, telegram_id=n) for n in (1, 2, 3)],
        subscriptions=[subscription(n, n, panel_uuid=f"a{n}") for n in (1, 2, 3)],
        panel_feed=listing({"uuid": "a1"}, {"uuid": "other", "telegramId": 2}),
    )
    assert values(panel_orphans(spark, data_dir, preview=True), "subscription_id") == [
        3
    ]


def test_drift_is_reported_just_beyond_each_tolerance(spark, shop_dir):
    def make_account(n, hours, **fields):
        return {
            "uuid": f"a{n}",
            "status": "active",
            "expireAt": ahead(days=20) + timedelta(hours=hours),
            **fields,
        }

    data_dir = shop_dir(
        app_users=[user(1, telegram_id=77)],
        subscriptions=[
            subscription(n, 1 if n == 4 else 2, panel_uuid=f"a{n}") for n in range(1, 6)
        ],
        panel_feed=listing(
            make_account(1, 1, trafficLimitBytes=GIB, usedTrafficBytes=GIB // 2),
            make_account(
                2, 1.01, trafficLimitBytes=GIB + 1, usedTrafficBytes=GIB // 2 + 1
            ),
            make_account(3, 3.05),
            make_account(
                9,
                0,
                telegramId=77,
                status="DISABLED",
                hwidDeviceLimit=1,
                activeInternalSquads=[{"uuid": "s"}],
            ),
        ),
    )
    assert collect_by_key(
        panel_drift(spark, data_dir), "subscription_id", "matched_by", "findings"
    ) == {
        2: ("uuid", ("end_date", "limit", "usage")),
        4: ("telegram_id", ("devices", "squads", "status")),
        5: ("none", ("missing",)),
    }


def test_new_account_matches_only_verified_untrimmed_user_email(spark, shop_dir, out):
    emails = {
        1: ("a@x.example", False),
        2: (" a@x.example", True),
        3: ("A@X.example", True),
    }
    synced_df = panel_sync(
        spark,
        output_dir=out,
        data_dir=shop_dir(
            app_users=[
                user(n, email=email, email_verified=verified)
                for n, (email, verified) in emails.items()
            ],
            subscriptions=[subscription(1, 1, panel_uuid="old")],
            panel_feed=listing(
                {"uuid": "new", "email": "a@x.example "},
                {"uuid": "old"},
                {"uuid": "stranger"},
            ),
        ),
    )
    assert collect_by_key(synced_df, "target", "user_id") == {"new:new": 3, "1": 1}
    assert row_multiset(
        Shop.open(spark, out).table("panel_sync_counts"),
        "created",
        "updated",
        "dropped",
    ) == {(1, 1, 1): 1}


def test_push_requests_update_listed_accounts_once_and_omit_null_fields(
    spark, shop_dir, out
):
    plan_df = panel_push_plan(
        spark,
        output_dir=out,
        data_dir=shop_dir(
            app_users=[user(1, telegram_id=5)],
            subscriptions=[
                subscription(1, 1, panel_uuid="a"),
                subscription(
                    2,
                    1,
                    panel_uuid="a",
                    tariff_id=1,
                    traffic_limit_gb=3,
                    device_limit=2,
                    connected_squads=["s"],
                ),
                subscription(
                    3,
                    1,
                    panel_uuid="lost",
                    end_date=NOW,
                    traffic_limit_gb=-1,
                    device_limit=0,
                ),
                subscription(4, 404, panel_uuid="a"),
            ],
            shop_catalog=[catalog_entry("tariff", 1, external_squad_uuid="x")],
            panel_feed=listing({"uuid": "a"}, {"uuid": "a"}),
        ),
    )
    assert sorted(row_multiset(plan_df).elements()) == [
        (1, "superseded", "a", "ACTIVE", ahead(days=20), 0, None, (), None, 5, None),
        (2, "update", "a", "ACTIVE", ahead(days=20), 3 * GIB, 2, ("s",), "x", 5, None),
        (3, "create", None, "DISABLED", ahead(minutes=1), 0, None, (), None, 5, None),
    ]
    output_shop = Shop.open(spark, out)
    lines_df = spark.read.text(output_shop.snapshot.tables["panel_requests"].paths)
    optional_count_expr = "size(array_intersect(json_object_keys(value), array('hwidDeviceLimit', 'externalSquadUuid')))"
    assert collect_by_key(
        lines_df, "get_json_object(value, '$.action')", optional_count_expr
    ) == {"update": 2, "create": 0}
    assert collect_by_key(
        output_shop.table("panel_request_counts"), "action", "requests"
    ) == {"update": 1, "create": 1}


def test_rollout_assigns_tariff_squads_to_active_and_trial_subscriptions(
    spark, shop_dir, out
):
    squads = [("b", True), ("a", True), ("a", True), ("", True), ("off", False)]
    rollout_df = tariff_squad_rollout(
        spark,
        output_dir=out,
        data_dir=shop_dir(
            app_users=[user(1)],
            subscriptions=[
                subscription(
                    1,
                    1,
                    tariff_id=1,
                    connected_squads=["old", None, "z", "old"],
                    panel_uuid="p",
                ),
                subscription(2, 404, tariff_id=2, status="trial", panel_uuid="q"),
                subscription(3, 1, tariff_id=1, status="expired"),
            ],
            shop_catalog=[
                catalog_entry("tariff", 1, allowed_squads=["z", "y"], is_active=False),
                catalog_entry("tariff", 2),
                *(
                    catalog_entry("squad", n, uuid=uuid, is_active=active)
                    for n, (uuid, active) in enumerate(squads)
                ),
            ],
        ),
    )
    assert set(row_multiset(rollout_df)) == {
        (1, 1, ("z", "y"), ("y",), ("old",), True),
        (2, 2, ("a", "b"), ("a", "b"), (), False),
    }
    output_shop = Shop.open(spark, out)
    assert collect_by_key(output_shop.subscriptions, "id", "connected_squads") == {
        1: ("z", "y"),
        2: ("a", "b"),
        3: None,
    }
    assert collect_by_key(
        output_shop.table("squad_requests"), "uuid", "activeInternalSquads"
    ) == {"p": ("z", "y")}
    assert row_multiset(
        tariff_squad_rollout(spark, out, preview=True), "added", "removed"
    ) == {((), ()): 2}


def test_full_squads_are_offered_only_as_fallback(spark, shop_dir):
    data_dir = shop_dir(
        app_users=[user(1, promo_group_id=1), user(2, promo_group_id=2), user(3)],
        shop_catalog=[
            catalog_entry("tariff", 1),
            catalog_entry("tariff", 2, allowed_groups=[1]),
            catalog_entry(
                "squad", 1, allowed_groups=[1, 2], max_users=3, current_users=3
            ),
            catalog_entry("squad", 2, allowed_groups=[1], max_users=3, current_users=2),
            catalog_entry("promo_group", 1),
        ],
        backup_rows=[
            record(n, "group_members", user_id, promo_group_id=1)
            for n, user_id in enumerate([2, 2, 3])
        ],
    )
    assert set(row_multiset(eligible_catalog(spark, data_dir))) == {
        (1, (1, 2), (2,)),
        (2, (1,), (1,)),
        (3, (1,), (2,)),
    }
    assert row_multiset(
        promo_group_sizes(spark, data_dir), "members", "primary_users"
    ) == {(2, 1): 1}


def test_warnings_trigger_at_per_user_thresholds(spark, shop_dir):
    preferences = as_json({"traffic_warning_percent": 10, "balance_low_enabled": True})
    data_dir = shop_dir(
        app_users=[
            user(1, telegram_id=1),
            user(
                2, telegram_id=2, notification_settings=preferences, balance_kopeks=99
            ),
        ],
        subscriptions=[
            subscription(
                n,
                user_id,
                traffic_limit_gb=100,
                traffic_used_gb=n,
                autopay_enabled=True,
                end_date=ahead(days=3),
            )
            for n, user_id in ((79, 1), (80, 1), (49, 2), (50, 2))
        ],
    )
    assert set(row_multiset(quota_and_balance_warnings(spark, data_dir))) == {
        ("quota", 80, 1, 80, 80),
        ("quota", 50, 2, 50, 50),
        ("low_balance", 2, 2, 99, 100),
    }


def test_only_unexpired_roles_grant_permissions(spark, shop_dir):
    data_dir = shop_dir(
        shop_catalog=[
            catalog_entry("admin_role", n, role_level=n, permissions=["read", f"P{n}"])
            for n in (1, 2, 3)
        ],
        backup_rows=[
            record(
                n,
                "user_roles",
                7,
                role_id=n,
                is_active=True,
                expires_at=ahead(seconds=3 - n),
            )
            for n in (1, 2, 3)
        ],
    )
    assert list(row_multiset(access_review(spark, data_dir))) == [
        (7, ("admin_role 1", "admin_role 2"), ("P1", "P2", "read"), 2)
    ]


def test_traffic_reports_deduplicate_samples_and_filter_by_node(spark, shop_dir, out):
    samples = [
        ("n1", 0, 5),
        ("n1", 0, 5),
        ("n1", 6, 20),
        ("n1", 7, 300),
        ("n2", 1, 4_000),
    ]
    data_dir = shop_dir(
        app_users=[user(1, panel_uuid="a")],
        shop_catalog=[
            catalog_entry("node", 1, uuid="n1", is_connected=True),
            catalog_entry("node", 3, uuid="n3"),
        ],
        traffic_samples=[
            {
                "panel_uuid": "a",
                "metric": "usage",
                "node_uuid": node,
                "ts": ago(days=days),
                "byte_count": byte_count,
            }
            for node, days, byte_count in samples
        ],
    )
    expected_daily_bytes = (20, 0, 0, 0, 0, 0, 5)
    assert set(row_multiset(node_traffic_stats(spark, data_dir))) == {
        (1, 1, "online", 25, expected_daily_bytes, 1),
        (3, 2, "offline", 0, (0,) * 7, 0),
    }
    assert (
        collect_by_key(
            user_traffic_series(spark, data_dir), "node_uuid", "daily_bytes"
        )["n1"]
        == expected_daily_bytes
    )
    for nodes, expected in {(): (4_325, "n1"), ("n2",): (4_000, "n2")}.items():
        traffic_export(spark, data_dir, nodes=nodes, output_dir=f"{out}{len(nodes)}")
        report_df = Shop.open(spark, f"{out}{len(nodes)}").table("traffic_report")
        assert row_multiset(report_df, "total_bytes", "last_node") == {expected: 1}


def test_repair_backlog_and_import_jobs_write_counts(spark, shop_dir, out):
    data_dir = shop_dir(
        subscriptions=[
            subscription(1, 1, device_limit=0),
            subscription(2, 1, end_date=ago(minutes=5)),
        ],
        backup_rows=[
            *(record(n, "tickets", 1, status="open") for n in (1, 2)),
            record(3, "withdrawals", 1, status="pending", amount_kopeks=70),
        ],
        legacy_rows=[
            legacy_row("clients", "c", telegram_id="5"),
            legacy_row("payments", "p1", client_id="c", amount=1.005, status="PAID"),
            legacy_row("payments", "p2", client_id="nobody"),
        ],
    )

    def run_and_collect(job, table):
        job(spark, data_dir, output_dir=f"{out}/{table}")
        return set(row_multiset(Shop.open(spark, f"{out}/{table}").table(table)))

    assert run_and_collect(subscription_repair, "subscription_fix_counts") == {
        ("no_devices", 1),
        ("null_squads", 2),
        ("overdue", 1),
    }
    assert run_and_collect(support_backlog, "support_counts") == {
        ("ticket", "open", 2, 0),
        ("withdrawal", "pending", 1, 70),
    }
    assert run_and_collect(legacy_payment_import, "legacy_payment_counts") == {(2, 1)}
