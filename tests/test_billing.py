"""Tests for pricing, wallet balances and the hourly monitoring cycle."""

from dataclasses import replace
from unittest.mock import Mock

import pytest

from subledger.audience.segments import ActivityAudiences
from subledger.billing.autopay import (
    Autopay,
    CardTopups,
    autopay_run,
    read_failure_notices,
)
from subledger.billing.daily import daily_billing_run
from subledger.lifecycle.notices import NewUsageWarnings, Winback
from subledger.marketing.rewards import reward_grants
from subledger.plans.monitoring import monitoring_cycle
from subledger.pricing.classic import classic_quotes
from subledger.pricing.quotes import tariff_quotes
from subledger.referrals.commissions import referral_bonus_repair
from subledger.settings import Settings
from subledger.sources.shop import Shop
from tests.tables import (
    NOW,
    ago,
    ahead,
    row_multiset,
    collect_by_key,
    catalog_entry,
    collect_scalar,
    record,
    subscription,
    user,
)

MONTHLY_TARIFF = catalog_entry(
    "tariff",
    1,
    period_prices={30: 19_000, 90: 50_000},
    device_limit=2,
    device_price_kopeks=5_000,
)
CHEAP_TARIFF = catalog_entry("tariff", 2, period_prices={30: 4_000}, device_limit=1)
DAILY_TARIFF = catalog_entry("tariff", 3, is_daily=True, daily_price_kopeks=700)


def due_subscription(subscription_id, user_id, tariff_id, hours_left):
    return subscription(
        subscription_id,
        user_id,
        tariff_id=tariff_id,
        autopay_enabled=True,
        end_date=ahead(hours=hours_left),
    )


def test_group_and_offer_discounts_stack(spark, shop_dir):
    data_dir = shop_dir(
        app_users=[
            user(1),
            user(2, promo_group_id=1, promo_offer_discount_percent=5),
            user(
                3, promo_offer_discount_percent=50, promo_offer_discount_expires_at=NOW
            ),
        ],
        subscriptions=[
            subscription(1, 1, tariff_id=1, device_limit=4),
            *(subscription(n, n, tariff_id=1) for n in (2, 3)),
        ],
        shop_catalog=[
            MONTHLY_TARIFF,
            catalog_entry("promo_group", 1, period_discounts={30: 10}),
        ],
    )
    quotes = tariff_quotes(spark, data_dir).filter("period_days = 30")
    assert collect_by_key(quotes, "subscription_id", "final_kopeks") == {
        1: 29_000,
        2: 16_245,
        3: 19_000,
    }


def test_classic_plan_prices_base_and_purchased_traffic_separately(spark, shop_dir):
    plan = subscription(
        1,
        1,
        traffic_limit_gb=125,
        purchased_traffic_gb=100,
        device_limit=2,
        connected_squads=["a", "gone", "a"],
    )
    data_dir = shop_dir(
        app_users=[user(1)],
        subscriptions=[plan],
        shop_catalog=[catalog_entry("squad", 1, uuid="a", price_kopeks=3_000)],
    )
    prices = collect_by_key(
        classic_quotes(spark, data_dir), "period_days", "final_kopeks"
    )
    assert prices[90] == 269_000 + 3 * (2 * 3_000 + 7_000 + 15_000 + 5_000)


def test_failed_renewal_preserves_balance_and_offer_for_cheaper_renewal(
    spark, shop_dir, out
):
    data_dir = shop_dir(
        app_users=[user(1, balance_kopeks=7_000, promo_offer_discount_percent=50)],
        subscriptions=[
            due_subscription(1, 1, 1, hours_left=1),
            due_subscription(2, 1, 2, hours_left=2),
            due_subscription(3, 1, 2, hours_left=3),
        ],
        shop_catalog=[MONTHLY_TARIFF, CHEAP_TARIFF],
    )
    charges = autopay_run(spark, data_dir, output_dir=out)
    assert collect_by_key(
        charges, "subscription_id", "outcome", "price_kopeks", "balance_after"
    ) == {
        1: ("unfunded", 9_500, 7_000),
        2: ("renewed", 2_000, 5_000),
        3: ("renewed", 4_000, 1_000),
    }
    after = Shop.open(spark, out)
    assert collect_by_key(
        after.users, "id", "balance_kopeks", "promo_offer_discount_percent"
    ) == {1: (1_000, 0)}
    assert collect_by_key(after.ledger, "id", "amount_kopeks") == {1: -2_000, 2: -4_000}
    assert collect_by_key(after.subscriptions, "id", "end_date") == {
        1: ahead(hours=1),
        2: ahead(days=30, hours=2),
        3: ahead(days=30, hours=3),
    }


def test_autopay_skips_subscription_marked_expired_long_before_end_date(
    spark, shop_dir
):
    prematurely_expired = {
        **due_subscription(1, 1, 2, hours_left=24 * 60),
        "status": "expired",
    }
    data_dir = shop_dir(
        app_users=[user(1, balance_kopeks=9_000)],
        subscriptions=[prematurely_expired],
        shop_catalog=[CHEAP_TARIFF],
    )
    assert autopay_run(spark, data_dir, preview=True).isEmpty()


def test_daily_billing_resumes_subscriptions_before_charging(spark, shop_dir, out):
    data_dir = shop_dir(
        app_users=[user(1, balance_kopeks=1_000)],
        subscriptions=[
            subscription(1, 1, tariff_id=3, end_date=ago(days=2)),
            subscription(2, 1, tariff_id=3, status="disabled"),
        ],
        shop_catalog=[DAILY_TARIFF],
    )
    daily_billing_run(spark, data_dir, output_dir=out)
    assert collect_by_key(
        Shop.open(spark, out).subscriptions, "id", "status", "last_daily_charge_at"
    ) == {
        1: ("disabled", None),
        2: ("active", NOW),
    }


@pytest.mark.parametrize(
    ("job", "moved"),
    [
        (autopay_run, "-sum(IF(outcome = 'renewed', price_kopeks, 0))"),
        (daily_billing_run, "-sum(IF(outcome = 'charged', price_kopeks, 0))"),
        (reward_grants, "sum(amount_kopeks)"),
        (referral_bonus_repair, "sum(user_bonus_kopeks + referrer_bonus_kopeks)"),
    ],
)
def test_balance_changes_match_ledger_and_are_idempotent(
    spark, sample_dir, out, job, moved
):
    amount = collect_scalar(job(spark, sample_dir, output_dir=out), moved)
    before = Shop.open(spark, sample_dir)
    after = Shop.open(spark, out)
    assert amount
    assert (
        collect_scalar(after.users, "sum(balance_kopeks)")
        - collect_scalar(before.users, "sum(balance_kopeks)")
        == amount
    )
    assert (
        collect_scalar(after.ledger, "sum(amount_kopeks)")
        - collect_scalar(before.ledger, "sum(amount_kopeks)")
        == amount
    )
    assert collect_scalar(after.ledger, "count(*) = count(DISTINCT id)")
    assert not collect_scalar(job(spark, out, preview=True), moved)


def test_card_charge_is_requested_once_per_day(spark, shop_dir, tmp_path):
    shop = Shop.open(
        spark,
        shop_dir(
            app_users=[user(1, balance_kopeks=3_000), user(2)],
            subscriptions=[
                due_subscription(1, 1, 2, hours_left=60),
                due_subscription(2, 2, 2, hours_left=60),
            ],
            shop_catalog=[CHEAP_TARIFF],
            backup_rows=[
                record(8, "saved_cards", 1, is_active=True),
                record(9, "saved_cards", 2, is_active=False),
            ],
        ),
    )
    for run_index, as_of in enumerate([ago(hours=1), NOW, ahead(hours=1)]):
        shop = CardTopups().commit(
            replace(shop, settings=Settings(as_of=as_of)),
            str(tmp_path / f"run{run_index}"),
        )
    assert collect_by_key(
        shop.table("charge_requests"),
        "charge_date",
        "subscription_id",
        "card_id",
        "topup_kopeks",
    ) == {
        NOW.date(): (1, 8, 5_000),
        ahead(days=1).date(): (1, 8, 5_000),
    }


def test_usage_warning_repeats_only_after_24_hours(spark, shop_dir, tmp_path):
    near_quota_subscription = subscription(
        1, 1, traffic_limit_gb=10, traffic_used_gb=8.0
    )
    shop = Shop.open(
        spark,
        shop_dir(
            app_users=[user(1, telegram_id=11)], subscriptions=[near_quota_subscription]
        ),
    )
    warning_counts = []
    for hours in (0, 23, 24):
        later_shop = replace(shop, settings=Settings(as_of=ahead(hours=hours)))
        shop = NewUsageWarnings().commit(later_shop, str(tmp_path / f"run{hours}"))
        warning_counts.append(shop.table("usage_warnings").count())
    assert warning_counts == [1, 0, 1]


def test_failed_renewal_notifies_every_six_hours_and_adds_user_to_segment(
    spark, shop_dir, tmp_path
):
    shop = Shop.open(
        spark,
        shop_dir(
            app_users=[user(1)],
            subscriptions=[due_subscription(1, 1, 2, hours_left=9)],
            shop_catalog=[CHEAP_TARIFF],
        ),
    )
    for hours in (0, 5, 6):
        later_shop = replace(shop, settings=Settings(as_of=ahead(hours=hours)))
        shop = Autopay(with_notices=True).commit(
            later_shop, str(tmp_path / f"run{hours}")
        )
    assert collect_by_key(read_failure_notices(shop), "sent_at", "user_id") == {
        NOW: 1,
        ahead(hours=6): 1,
    }
    assert row_multiset(ActivityAudiences().decide(shop))["autopay_failed", 1] == 1


def test_monitoring_cycle_renews_before_expiring_and_resumes_after_failure(
    spark, shop_dir, out, monkeypatch
):
    data_dir = shop_dir(
        app_users=[
            user(
                1,
                balance_kopeks=5_000,
                promo_offer_discount_percent=90,
                promo_offer_discount_expires_at=ago(hours=1),
            ),
            user(2, telegram_id=22),
        ],
        subscriptions=[
            due_subscription(1, 1, 2, hours_left=-1),
            due_subscription(2, 2, 2, hours_left=-1),
            subscription(
                3, 2, end_date=ahead(hours=30), traffic_limit_gb=10, traffic_used_gb=9.0
            ),
            subscription(4, 2, end_date=ago(days=2), status="expired"),
        ],
        shop_catalog=[CHEAP_TARIFF],
        backup_rows=[
            record(
                1,
                "sent_notifications",
                1,
                1,
                notification_type="expiring",
                days_before=1,
            )
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Winback, "apply", Mock(side_effect=ConnectionError))
        monitoring_cycle(spark, data_dir, output_dir=out)
    monkeypatch.setattr(
        Autopay,
        "decide",
        Mock(side_effect=AssertionError("a finished stage ran again")),
    )

    log = monitoring_cycle(spark, data_dir, output_dir=out)
    assert sorted(row_multiset(log, "stage_number", "outcome", "records")) == [
        (1, "clear_discount", 1),
        (2, "renewed", 1),
        (2, "unfunded", 1),
        (3, "no_card", 1),
        (4, "expired", 1),
        (4, "expiring", 1),
        (5, "expiring", 1),
        (6, "expired_discount_wave2", 1),
        (7, "quota", 1),
    ]
    after = Shop.open(spark, out)
    assert collect_by_key(after.users, "id", "balance_kopeks") == {1: 1_000, 2: None}
    assert collect_by_key(after.subscriptions, "id", "status") == {
        1: "active",
        2: "expired",
        3: "active",
        4: "expired",
    }
    assert collect_by_key(
        after.table("sent_notifications"), "subscription_id", "days_before"
    ) == {3: 3, 4: None}
    assert collect_by_key(
        after.table("discount_offers"), "subscription_id", "discount_percent"
    ) == {4: 10}
