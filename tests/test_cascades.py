"""Tests that account merges and user erasures cascade to related tables."""

from subledger.lifecycle.expiry import traffic_pack_expiry
from subledger.maintenance.dump import table_counts
from subledger.maintenance.integrity import erasure_cascade, inactive_user_erasure
from subledger.maintenance.merge import account_merge, merge_cascade
from subledger.referrals.withdrawals import withdrawal_eligibility
from subledger.sources.shop import Shop
from tests.tables import (
    ago,
    ahead,
    row_multiset,
    collect_by_key,
    catalog_entry,
    earning,
    record,
    subscription,
    user,
)


def test_placeholder_account_withdrawals_reduce_available_balance_after_merge(
    spark, shop_dir, out
):
    account_merge(
        spark,
        output_dir=out,
        data_dir=shop_dir(
            app_users=[
                user(1, username="Ann", telegram_id=5, balance_kopeks=500_000),
                user(2, username="ann"),
                user(3),
            ],
            referral_earnings=[earning(1, 2, 3, 200_000)],
            backup_rows=[
                record(
                    1,
                    "withdrawals",
                    2,
                    amount_kopeks=200_000,
                    status="completed",
                    created_at=ago(days=60),
                )
            ],
        ),
    )
    eligibility = withdrawal_eligibility(spark, out)
    assert collect_by_key(
        eligibility, "user_id", "withdrawn_kopeks", "available_kopeks", "eligible"
    ) == {1: (200_000, 0, False)}


def test_merge_reassigns_records_to_surviving_account_and_fills_only_missing_values(
    spark, shop_dir, out
):
    callback = {"callback_id": 7, "payment_method": "wata", "user_id": 2}
    merge_log = merge_cascade(
        spark,
        output_dir=out,
        data_dir=shop_dir(
            app_users=[
                user(5, username="Ann", telegram_id=5, google_id="own"),
                user(1, username="ann", google_id="first", referred_by_id=2),
                user(
                    2,
                    username="ANN",
                    vk_id=22,
                    referral_commission_percent=30,
                    referred_by_id=8,
                ),
                user(8, username="bob"),
                user(9, username="Bob", telegram_id=9),
            ],
            backup_rows=[
                record(1, "group_members", 5, promo_group_id=1),
                record(2, "group_members", 1, promo_group_id=1),
                record(3, "poll_responses", 2, poll_id=4),
                record(4, "poll_responses", 1, poll_id=4),
                record(5, "poll_responses", 1, poll_id=4),
                record(6, "user_roles", 1, role_id=1),
                record(7, "users", 1),
                {**record(8, "round_attempts", 2), "row_json": "{cut"},
            ],
            payment_callbacks=[callback, callback],
            shop_catalog=[{**catalog_entry("campaign", 3), "partner_user_id": 1}],
        ),
    )
    assert sorted(row_multiset(merge_log).elements()) == [
        ("campaign", 3, 1, 5, "moved"),
        ("group_members", 2, 1, 5, "duplicate"),
        ("payment_callbacks", 7, 2, 5, "moved"),
        ("poll_responses", 3, 2, 5, "duplicate"),
        ("poll_responses", 4, 1, 5, "moved"),
        ("poll_responses", 5, 1, 5, "moved"),
        ("round_attempts", 8, 2, 5, "moved"),
        ("user_roles", 6, 1, 5, "revoked"),
    ]
    after = Shop.open(spark, out)
    assert collect_by_key(after.records(), "row_id", "user_id") == {
        1: 5,
        4: 5,
        5: 5,
        7: 1,
        8: 5,
    }
    assert row_multiset(after.callbacks, "user_id") + row_multiset(
        after.catalog("campaign"), "partner_user_id"
    ) == {(5,): 3}
    profiles = collect_by_key(
        after.users,
        "id",
        "google_id",
        "vk_id",
        "referral_commission_percent",
        "referred_by_id",
    )
    assert (profiles[5], profiles[1][0], profiles[2][1]) == (
        ("own", 22, 30, 9),
        None,
        None,
    )
    assert merge_cascade(spark, out, preview=True).isEmpty()


def test_erasure_deletes_or_unlinks_each_record(spark, shop_dir, out):
    erasure_log = erasure_cascade(
        spark,
        output_dir=out,
        data_dir=shop_dir(
            app_users=[
                user(1, last_activity=ago(days=90, seconds=1)),
                user(2, last_activity=ago(days=90)),
            ],
            subscriptions=[
                subscription(10, 1, end_date=ago(days=91)),
                subscription(20, 2, end_date=ago(days=91)),
            ],
            backup_rows=[
                record(1, "tickets", 1),
                record(2, "traffic_packs", 2, 10),
                record(3, "guest_purchases", 1, 20),
                record(4, "discount_offers", 2, 10),
                record(5, "discount_offers", 1, 20),
                record(6, "tickets", 404),
            ],
            shop_catalog=[
                {**catalog_entry("campaign", n), "partner_user_id": n} for n in (1, 2)
            ],
        ),
    )
    assert set(row_multiset(erasure_log)) == {
        ("tickets", 1, 1, "deleted"),
        ("traffic_packs", 2, 1, "deleted"),
        ("guest_purchases", 3, 1, "unlinked"),
        ("discount_offers", 4, 1, "unlinked"),
        ("discount_offers", 5, 1, "deleted"),
        ("campaign", 1, 1, "unlinked"),
    }
    after = Shop.open(spark, out)
    assert collect_by_key(after.records(), "row_id", "user_id", "subscription_id") == {
        3: (None, 20),
        4: (2, None),
        6: (404, None),
    }
    assert collect_by_key(
        after.catalog("campaign"), "campaign_id", "partner_user_id"
    ) == {1: None, 2: 2}
    assert row_multiset(after.users, "id") == {(2,): 1}
    assert erasure_cascade(spark, out, preview=True).isEmpty()


def test_counts_and_erasure_reflect_upstream_changes_to_related_tables(
    spark, shop_dir, out
):
    expiry_by_pack_id = {
        1: ago(days=1),
        2: ahead(days=1, microseconds=5),
        3: ahead(days=1),
    }
    traffic_pack_expiry(
        spark,
        output_dir=f"{out}/expired",
        data_dir=shop_dir(
            app_users=[user(1), user(3, last_activity=ago(days=100))],
            subscriptions=[
                subscription(1, 1, traffic_limit_gb=60),
                subscription(3, 3, end_date=ago(days=100)),
            ],
            backup_rows=[
                record(
                    pack_id,
                    "traffic_packs",
                    owner_id,
                    owner_id,
                    traffic_gb=5,
                    expires_at=expiry_by_pack_id[pack_id],
                )
                for pack_id, owner_id in {1: 1, 2: 1, 3: 3}.items()
            ],
        ),
    )
    assert (
        collect_by_key(
            table_counts(spark, f"{out}/expired"), "table_name", "row_count"
        )["traffic_packs"]
        == 2
    )
    inactive_user_erasure(spark, f"{out}/expired", output_dir=f"{out}/erased")
    after = Shop.open(spark, f"{out}/erased")
    assert collect_by_key(
        after.table("traffic_packs"), "id", "traffic_gb", "expires_at"
    ) == {2: (5, expiry_by_pack_id[2])}
    assert row_multiset(after.table("backup_rows"), "row_id") == {(2,): 1}
