"""Tests for account merges, backup export and restore, and admin bulk actions."""

from pathlib import Path

import pytest

from subledger.maintenance.dump import DUMPED_TABLES, backup_export, read_dump
from subledger.maintenance.merge import account_merge
from subledger.maintenance.restore import backup_restore
from subledger.sources.shop import Shop
from subledger.support.bulk import admin_bulk_actions
from tests.tables import (
    NOW,
    ago,
    ahead,
    row_multiset,
    collect_by_key,
    catalog_entry,
    collect_scalar,
    ledger_row,
    record,
    subscription,
    user,
)


def test_merge_reassigns_records_to_surviving_account(spark, shop_dir, out):
    def make_earning(row_id, user_id, referral_id):
        return {
            "id": row_id,
            "user_id": user_id,
            "referral_id": referral_id,
            "amount_kopeks": 10,
            "reason": "r",
        }

    data_dir = shop_dir(
        app_users=[
            user(
                1,
                telegram_id=11,
                username="Ёжик",
                balance_kopeks=5_000,
                referred_by_id=2,
            ),
            user(
                2,
                username="ёжик",
                balance_kopeks=-2_000,
                email="e@example.test",
                partner_status="approved",
            ),
            user(3, telegram_id=33, referred_by_id=2),
            user(4, username="ЁЖИК", status="deleted", balance_kopeks=1),
        ],
        subscriptions=[
            subscription(1, 1, tariff_id=1),
            subscription(2, 2, tariff_id=1, end_date=ahead(days=90)),
        ],
        ledger_entries=[ledger_row(1, 2, "deposit", 7)],
        referral_earnings=[make_earning(1, 2, 1), make_earning(2, 2, 3)],
        campaign_registrations=[
            {
                "id": n,
                "campaign_id": 1,
                "user_id": n,
                "bonus_type": "none",
                "created_at": ago(days=n),
            }
            for n in (1, 2, 3)
        ],
    )
    assert list(row_multiset(account_merge(spark, data_dir, output_dir=out))) == [
        (1, 1, 3_000, False, "approved", "e@example.test", 2, 1, 1, 10)
    ]
    output_shop = Shop.open(spark, out)
    assert collect_by_key(
        output_shop.users, "id", "status", "balance_kopeks", "referred_by_id", "email"
    ) == {
        1: ("active", 3_000, None, "e@example.test"),
        2: ("deleted", 0, None, None),
        3: ("active", None, 1, None),
        4: ("deleted", 1, None, None),
    }
    assert collect_by_key(output_shop.subscriptions, "id", "user_id", "status") == {
        1: (1, "expired"),
        2: (1, "active"),
    }
    assert collect_by_key(output_shop.ledger, "id", "user_id") == {1: 1}
    assert collect_by_key(output_shop.earnings, "id", "user_id", "referral_id") == {
        2: (1, 3)
    }
    assert collect_by_key(output_shop.registrations, "id", "user_id") == {2: 1, 3: 3}


def test_dump_round_trips_all_tables(spark, sample_dir, out):
    manifest = collect_by_key(
        backup_export(spark, sample_dir, output_dir=out),
        "table_name",
        "row_count",
        "max_id",
        "amount_total",
    )
    shop = Shop.open(spark, sample_dir)
    for name, amount_col in DUMPED_TABLES.items():
        assert row_multiset(read_dump(spark, out, name)) == row_multiset(
            shop.table(name)
        )
        assert manifest[name] == tuple(
            collect_scalar(
                shop.table(name), f"struct(count(*), max(id), sum({amount_col or 0}))"
            )
        )


def test_dump_preserves_special_characters_and_microseconds_and_lists_empty_tables(
    spark, shop_dir, out
):
    data_dir = shop_dir(
        app_users=[
            user(
                1, first_name='"a"\n\\ 🦊', last_name="", created_at=ago(microseconds=1)
            )
        ],
        subscriptions=[
            subscription(
                1, 1, traffic_used_gb=float("nan"), connected_squads=["", None]
            ),
            subscription(2, 1, traffic_used_gb=float("-inf")),
        ],
    )
    manifest = collect_by_key(
        backup_export(spark, data_dir, output_dir=out),
        "table_name",
        "row_count",
        "min_id",
        "amount_total",
    )
    assert manifest["ledger_entries"] == (0, None, 0)
    assert row_multiset(read_dump(spark, out, "app_users")) == row_multiset(
        Shop.open(spark, data_dir).users
    )
    assert collect_by_key(
        read_dump(spark, out, "subscriptions"),
        "id",
        "traffic_used_gb",
        "connected_squads",
    ) == {
        1: (0, ("", None)),
        2: (0, None),
    }


def test_restore_distinguishes_missing_from_null_and_rejects_duplicate_chat_ids(
    spark, shop_dir, out
):
    data_dir = shop_dir(
        app_users=[
            user(
                1, telegram_id=11, balance_kopeks=5, referred_by_id=2, username="kept"
            ),
            user(2, telegram_id=22),
        ],
        backup_rows=[
            record(1, "users", 1, balance_kopeks=None, email_verified="YES"),
            record(2, "users", 3, telegram_id="22"),
            record(
                3, "users", 4, telegram_id=44, balance_kopeks="n/a", referred_by_id=5
            ),
            record(4, "users", 5, telegram_id=44),
            record(5, "saved_cards", 1, is_active=True),
        ],
    )
    backup_restore(spark, data_dir, output_dir=out)
    output_shop = Shop.open(spark, out)
    assert collect_by_key(
        output_shop.users,
        "id",
        "telegram_id",
        "balance_kopeks",
        "email_verified",
        "referred_by_id",
        "username",
    ) == {
        1: (11, None, True, 2, "kept"),
        2: (22, None, False, None, None),
        4: (44, 0, False, None, None),
    }
    assert collect_by_key(
        output_shop.table("rejected_user_records"), "user_id", "rejection"
    ) == {
        3: "chat_id_taken",
        5: "chat_id_repeated",
    }
    assert output_shop.has("saved_cards") and collect_by_key(
        output_shop.table("saved_cards"), "id", "is_active"
    ) == {5: True}


@pytest.fixture
def act(spark, shop_dir, out):
    """Return a function that applies a bulk action to three users.

    User 1 has an active subscription, user 2 has a limited and an expired one on tariff 2, and user 3 has none.
    """
    data_dir = shop_dir(
        app_users=[user(1), user(2), user(3), user(4, status="blocked")],
        subscriptions=[
            subscription(
                1,
                1,
                tariff_id=1,
                traffic_limit_gb=60,
                purchased_traffic_gb=10,
                device_limit=1,
            ),
            subscription(2, 2, tariff_id=2, status="expired", end_date=ago(days=1)),
            subscription(3, 2, tariff_id=2, status="limited", end_date=ago(days=2)),
        ],
        shop_catalog=[
            catalog_entry("tariff", 1, is_daily=True),
            catalog_entry(
                "tariff", 2, traffic_limit_gb=300, device_limit=3, allowed_squads=["a"]
            ),
            catalog_entry("promo_group", 7),
        ],
        backup_rows=[
            record(1, "traffic_packs", 1, 1, traffic_gb=10),
            record(2, "group_members", 1, promo_group_id=5),
        ],
    )

    def apply_action(action, **arguments):
        report_df = admin_bulk_actions(
            spark,
            data_dir,
            action=action,
            arguments=arguments,
            segment="all",
            output_dir=out,
        )
        return [
            outcome
            for _, outcome in sorted(row_multiset(report_df, "user_id", "outcome"))
        ], Shop.open(spark, out)

    return apply_action


@pytest.mark.parametrize(
    ("action", "arguments", "second_user", "columns", "first_subscription"),
    [
        ("extend", {"days": 5}, "tariff_clash", ["end_date"], ahead(days=25)),
        (
            "cancel",
            {},
            "applied",
            ["status", "end_date", "is_daily_paused"],
            ("expired", NOW, True),
        ),
        (
            "activate",
            {},
            "tariff_clash",
            ["status", "end_date"],
            ("active", ahead(days=20)),
        ),
        ("set_devices", {"device_limit": 4}, "applied", ["device_limit"], 4),
        (
            "add_traffic",
            {"traffic_gb": 5},
            "unlimited",
            ["traffic_limit_gb", "purchased_traffic_gb"],
            (65, 15),
        ),
        (
            "change_tariff",
            {"tariff_id": 2},
            "tariff_clash",
            ["traffic_limit_gb", "connected_squads"],
            (300, ("a",)),
        ),
        ("delete", {}, "applied", ["status"], None),
    ],
)
def test_bulk_actions_apply_to_main_subscription(
    act, action, arguments, second_user, columns, first_subscription
):
    outcomes, output_shop = act(action, **arguments)
    assert outcomes == ["applied", second_user, "no_subscription"]
    assert (
        collect_by_key(output_shop.subscriptions, "id", *columns).get(1)
        == first_subscription
    )


def test_grant_skips_users_already_on_tariff(act):
    outcomes, output_shop = act("grant", tariff_id=2, days=10)
    assert outcomes == ["applied", "tariff_clash", "applied"]
    granted_df = output_shop.subscriptions.filter("id > 3")
    assert collect_by_key(
        granted_df, "user_id", "device_limit", "end_date"
    ) == dict.fromkeys((1, 3), (3, ahead(days=10)))


def test_add_balance_records_manual_deposit(act):
    _, output_shop = act("add_balance", amount_kopeks=500)
    assert collect_by_key(output_shop.users, "id", "balance_kopeks") == {
        1: 500,
        2: 500,
        3: 500,
        4: None,
    }
    assert row_multiset(output_shop.ledger, "payment_method", "amount_kopeks") == {
        ("manual", 500): 3
    }


def test_assign_group_replaces_existing_memberships(act):
    _, output_shop = act("assign_group", promo_group_id=7)
    assert collect_by_key(
        output_shop.table("group_members"), "user_id", "promo_group_id"
    ) == {1: 7, 2: 7, 3: 7}
    assert collect_by_key(output_shop.users, "id", "promo_group_id") == {
        1: 7,
        2: 7,
        3: 7,
        4: None,
    }


def test_delete_user_cascades_to_subscriptions(act):
    _, output_shop = act("delete_user")
    assert (
        list(row_multiset(output_shop.users, "id")) == [(4,)]
        and output_shop.subscriptions.isEmpty()
    )


@pytest.mark.parametrize(
    ("action", "arguments"),
    [("fly", {}), ("extend", {"days": 0}), ("change_tariff", {"tariff_id": 9})],
)
def test_invalid_action_raises_before_writing_output(act, out, action, arguments):
    with pytest.raises(ValueError):
        act(action, **arguments)
    assert not Path(out).exists()


def test_unknown_segment_raises_value_error(spark, shop_dir):
    with pytest.raises(ValueError, match="Unknown segment"):
        admin_bulk_actions(spark, shop_dir(), segment="expird")
