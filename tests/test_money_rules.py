"""Boundary tests for pricing, renewals, commissions and withdrawals, with hand-calculated expected values."""

from subledger.billing.autopay import card_topup_plan, classic_autopay_run
from subledger.payments.currency import currency_conversion
from subledger.plans.monitoring import EXTRA_STAGES, monitoring_cycle
from subledger.pricing.classic import traffic_reset_quotes
from subledger.pricing.landings import landing_price_audit
from subledger.pricing.quotes import addon_quotes, switch_quotes
from subledger.referrals.commissions import referral_commissions
from subledger.referrals.withdrawals import withdrawal_eligibility, withdrawal_risk
from subledger.sources.shop import Shop
from tests.tables import (
    NOW,
    ago,
    ahead,
    row_multiset,
    collect_by_key,
    catalog_entry,
    earning,
    ledger_row,
    record,
    subscription,
    user,
)


def test_classic_and_tariff_renewals_share_balance_and_promo_offer(
    spark, shop_dir, out
):
    data_dir = shop_dir(
        app_users=[user(1, balance_kopeks=70_000, promo_offer_discount_percent=50)],
        subscriptions=[
            subscription(
                n, 1, tariff_id=tariff_id, autopay_enabled=True, end_date=ahead(hours=n)
            )
            for n, tariff_id in enumerate([None, None, 1], 1)
        ],
        shop_catalog=[
            catalog_entry("tariff", 1, period_prices={14: 10_000, 30: 15_000})
        ],
        backup_rows=[record(9, "saved_cards", 1, is_active=True)],
    )
    for _ in range(2):
        assert set(
            row_multiset(classic_autopay_run(spark, data_dir, output_dir=out))
        ) == {
            (
                "autopay",
                1,
                1,
                True,
                "renewed",
                59_500,
                ahead(days=30, hours=1),
                10_500,
                None,
            ),
            ("autopay", 2, 1, True, "unfunded", 119_000, ahead(hours=2), 10_500, None),
            (
                "autopay",
                3,
                1,
                False,
                "renewed",
                10_000,
                ahead(days=14, hours=3),
                500,
                None,
            ),
            ("topup", 2, 1, True, "charge", 119_000, ahead(hours=2), 500, 118_500),
        }
    output_shop = Shop.open(spark, out)
    assert row_multiset(output_shop.ledger, "amount_kopeks") == {
        (-59_500,): 1,
        (-10_000,): 1,
    }
    assert row_multiset(
        output_shop.users, "balance_kopeks", "promo_offer_discount_percent"
    ) == {(500, 0): 1}
    assert row_multiset(
        output_shop.table("charge_requests"),
        "subscription_id",
        "card_id",
        "charge_date",
    ) == {(2, 9, NOW.date()): 1}


def test_monitoring_cycle_includes_classic_plans_and_extra_stages(spark, shop_dir):
    data_dir = shop_dir(
        app_users=[
            user(1, balance_kopeks=119_000),
            user(2, last_activity=ago(days=91)),
        ],
        subscriptions=[
            subscription(1, 1, autopay_enabled=True, end_date=ahead(hours=1))
        ],
        backup_rows=[
            record(1, "guest_purchases", None, status="paid", paid_at=ago(hours=1))
        ],
    )
    log_df = monitoring_cycle(
        spark, data_dir, with_classic=True, extra_stages=EXTRA_STAGES
    )
    assert log_df.count() == 11
    assert collect_by_key(
        log_df.filter("records > 0"),
        "stage",
        "stage_number",
        "outcome",
        "amount_kopeks",
    ) == {
        "autopay": (2, "renewed", 119_000),
        "guest_purchases": (9, "retry", 0),
        "erasure": (10, "erased", 0),
    }


def test_topup_covers_shortfall_and_enforces_minimum_amount(spark, shop_dir):
    end_dates = {
        1: ahead(days=3),
        2: ahead(days=3),
        3: ahead(days=3),
        4: ahead(days=3, seconds=1),
    }
    data_dir = shop_dir(
        app_users=[
            user(1, balance_kopeks=9_999),
            user(2, balance_kopeks=-500),
            user(3, balance_kopeks=10_000),
            user(4),
        ],
        subscriptions=[
            subscription(n, n, tariff_id=1, autopay_enabled=True, end_date=end)
            for n, end in end_dates.items()
        ],
        shop_catalog=[catalog_entry("tariff", 1, period_prices={30: 10_000})],
        backup_rows=[record(n, "saved_cards", n, is_active=n == 1) for n in end_dates],
    )
    assert set(row_multiset(card_topup_plan(spark, data_dir, preview=True))) == {
        (1, 1, "charge", 1, 5_000),
        (2, 2, "no_card", 10_500, None),
    }


def test_tariff_switch_costs_prorated_price_difference(spark, shop_dir):
    data_dir = shop_dir(
        app_users=[user(1, promo_group_id=1, promo_offer_discount_percent=50)],
        subscriptions=[
            subscription(n, 1, tariff_id=n, end_date=ahead(days=10, hours=23))
            for n in (1, 2, 3)
        ],
        shop_catalog=[
            catalog_entry("tariff", 1, period_prices={30: 3_000}),
            catalog_entry("tariff", 2, period_prices={7: 1_500, 30: 5_000}),
            catalog_entry("tariff", 3, is_daily=True, daily_price_kopeks=201),
            catalog_entry("promo_group", 1, period_discounts={30: 10, 7: 20}),
        ],
    )
    assert set(row_multiset(switch_quotes(spark, data_dir))) == {
        (1, 2, 1_142, 514),
        (2, 1, 0, 0),
        (1, 3, 201, 101),
        (2, 3, 201, 101),
        (3, 1, 3_000, 1_350),
        (3, 2, 1_500, 600),
    }


def test_addon_quotes_enforce_minimum_period_and_price(spark, shop_dir):
    data_dir = shop_dir(
        app_users=[
            user(n, promo_group_id=n, promo_offer_discount_percent=50) for n in (1, 2)
        ],
        subscriptions=[
            subscription(1, 1, tariff_id=1),
            subscription(2, 2, tariff_id=1, end_date=ahead(days=46)),
        ],
        shop_catalog=[
            catalog_entry("tariff", 1, device_price_kopeks=1_001, pack_prices={5: 60}),
            *(
                catalog_entry(
                    "promo_group", n, device_percent=10, applies_to_addons=n == 1
                )
                for n in (1, 2)
            ),
        ],
    )
    assert set(row_multiset(addon_quotes(spark, data_dir))) == {
        (1, "device", 901, 30, 901),
        (1, "pack_5", 60, 30, 100),
        (2, "device", 1_001, 46, 1_534),
        (2, "pack_5", 60, 46, 100),
    }


def test_traffic_reset_costs_greater_of_quota_price_and_base_price(spark, shop_dir):
    data_dir = shop_dir(
        subscriptions=[
            subscription(1, 1, traffic_limit_gb=5),
            subscription(2, 1, traffic_limit_gb=26),
            subscription(3, 1, traffic_limit_gb=30, purchased_traffic_gb=5),
            subscription(4, 1, traffic_limit_gb=0),
        ]
    )
    quotes_df = traffic_reset_quotes(spark, data_dir, base_kopeks=5_000)
    assert collect_by_key(quotes_df, "subscription_id", "reset_kopeks") == {
        1: 5_000,
        2: 11_000,
        3: 9_000,
    }


def test_landing_sale_window_includes_start_and_excludes_end(spark, shop_dir):
    def make_order(row_id, **overrides):
        defaults = {
            "landing_id": 1,
            "tariff_id": 1,
            "period_days": 30,
            "amount_kopeks": 751,
            "created_at": ago(days=2),
        }
        return record(row_id, "guest_purchases", None, **defaults | overrides)

    sale = {"discount_percent": 25, "sale_from": ago(days=2), "sale_until": ago(days=1)}
    data_dir = shop_dir(
        shop_catalog=[
            catalog_entry("landing", 1, allowed_tariffs=[1, 2], **sale),
            catalog_entry("tariff", 1, period_prices={30: 1_001}),
        ],
        backup_rows=[
            make_order(1),
            make_order(2, created_at=ago(days=1)),
            make_order(3, period_days=7),
            make_order(4, tariff_id=2),
            make_order(5, tariff_id=3),
            make_order(6, landing_id=2),
        ],
    )
    assert set(row_multiset(landing_price_audit(spark, data_dir))) == {
        (1, "ok", 751),
        (2, "price_differs", 1_001),
        (3, "period_not_offered", None),
        (4, "tariff_inactive", None),
        (5, "tariff_not_offered", None),
        (6, "unknown_landing", None),
    }


def test_usd_conversion_uses_latest_valid_rate(spark, shop_dir):
    payments = [
        ("USD", "2", 3),
        ("USDT", "2.5", 2),
        ("USD", "1", 0),
        ("XTR", "10", 0),
        ("RUB", "1,5", 0),
        ("TON", "1", 0),
    ]
    data_dir = shop_dir(
        shop_catalog=[
            catalog_entry("usd_rate", days, fetched_at=ago(days=days), rate=rate)
            for days, rate in ((2, 90), (1, 200))
        ],
        payment_callbacks=[
            {
                "callback_id": n,
                "currency": currency,
                "paid_amount": amount,
                "event_at": ago(days=days),
            }
            for n, (currency, amount, days) in enumerate(payments)
        ],
    )
    assert collect_by_key(
        currency_conversion(spark, data_dir), "callback_id", "rate", "roubles"
    ) == {
        0: (95, 190),
        1: (90, 225),
        2: (90, 90),
        3: (1.3, 13),
        4: (1, None),
        5: (None, None),
    }


def test_max_commissions_limits_commissions_per_referred_user(spark, shop_dir, out):
    amounts = [9_999, 10_000, 20_000, 40_000]
    data_dir = shop_dir(
        app_users=[user(1, referral_commission_percent=10), user(2, referred_by_id=1)],
        ledger_entries=[
            ledger_row(n, 2, "deposit", amount) for n, amount in enumerate(amounts)
        ],
    )
    uncapped_df = referral_commissions(spark, data_dir, preview=True)
    assert collect_by_key(uncapped_df, "ledger_id", "referrer_kopeks") == {
        0: 999,
        1: 11_000,
        2: 2_000,
        3: 4_000,
    }
    referral_commissions(spark, data_dir, max_commissions=2, output_dir=out)
    assert collect_by_key(
        Shop.open(spark, out).table("commission_earnings"),
        "amount_kopeks",
        "user_id",
        "referral_id",
        "reason",
    ) == {
        999: (1, 2, "referral_commission_topup"),
        11_000: (1, 2, "referral_first_topup"),
        2_000: (1, 2, "referral_commission_topup"),
    }


def test_withdrawal_requires_minimum_available_earnings_and_elapsed_cooldown(
    spark, shop_dir
):
    def make_withdrawal(user_id, status, created_at):
        return record(
            user_id,
            "withdrawals",
            user_id,
            amount_kopeks=50_000,
            status=status,
            created_at=created_at,
        )

    balances = {1: 100_000, 2: 99_999, 3: 900_000, 4: 900_000, 5: -5}
    data_dir = shop_dir(
        app_users=[user(n, balance_kopeks=balance) for n, balance in balances.items()],
        referral_earnings=[
            earning(n, n, 9, 150_000, created_at=ago(days=50)) for n in balances
        ],
        ledger_entries=[
            ledger_row(
                n, 1, "subscription_payment", -70, created_at=ago(days=50, seconds=n)
            )
            for n in (0, 1)
        ],
        backup_rows=[
            make_withdrawal(1, "approved", ago(days=30)),
            make_withdrawal(3, "rejected", ago(days=29)),
            make_withdrawal(4, "pending", ago(days=40)),
        ],
    )
    assert set(row_multiset(withdrawal_eligibility(spark, data_dir))) == {
        (1, 150_000, 50_000, 0, 100_000, 70, True),
        (2, 150_000, 0, 0, 99_999, 0, False),
        (3, 150_000, 0, 0, 150_000, 0, False),
        (4, 150_000, 0, 50_000, 100_000, 0, False),
        (5, 150_000, 0, 0, -5, 0, False),
    }


def test_fraud_signals_trigger_just_above_thresholds(spark, shop_dir):
    transactions = [
        (1, "deposit", 1),
        (2, "deposit", 200),
        (2, "withdrawal", -100),
        (3, "deposit", 201),
        (3, "withdrawal", -100),
        *[(15, "deposit", 5_000)] * 10,
        *[(16, "deposit", 5_000)] * 11,
        (7, "deposit", 1),
    ]
    rewards = [(4, 1), *[(5, 2_500)] * 20, *[(6, 2_500)] * 21, *[(7, 1)] * 21]
    data_dir = shop_dir(
        app_users=[
            *map(user, range(1, 8)),
            user(15, referred_by_id=5),
            user(16, referred_by_id=6),
        ],
        ledger_entries=[
            ledger_row(n, *txn, created_at=ago(days=30))
            for n, txn in enumerate(transactions)
        ],
        referral_earnings=[
            earning(n, user_id, 9, amount, created_at=ago(days=7))
            for n, (user_id, amount) in enumerate(rewards)
        ],
    )
    assert collect_by_key(
        withdrawal_risk(spark, data_dir).filter("user_id < 10"),
        "user_id",
        "risk_score",
        "risk_level",
    ) == {
        1: (40, "medium"),
        2: (0, "low"),
        3: (25, "low"),
        4: (50, "high"),
        5: (0, "low"),
        6: (60, "high"),
        7: (100, "critical"),
    }
