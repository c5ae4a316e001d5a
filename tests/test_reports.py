"""Test every report against hand-calculated results for a small synthetic shop.

User 1 is a partner who has paid since December and runs campaign 1. They referred user 2, who signed up exactly a week
ago and has paid, and user 3, who signed up a second earlier and is on a trial. User 4 is blocked.
"""

from datetime import UTC, date, datetime

import pytest

from subledger.jobs import all_jobs
from subledger.sales.ranges import TimeRange, sales_range_report
from subledger.sources.shop import Shop
from tests.tables import (
    NOW,
    ago,
    ahead,
    as_json,
    row_multiset,
    catalog_entry,
    earning,
    ledger_row,
    record,
    registration,
    subscription,
    user,
    write_tables,
)

DECEMBER = datetime(2023, 12, 10, 21, tzinfo=UTC)
WEEK = ago(days=7)
EARLIER = ago(days=7, seconds=1)
DEC = date(2023, 12, 1)
JAN = date(2024, 1, 1)
JAN_23 = WEEK.date()
PAID = {"has_had_paid_subscription": True, "has_made_first_topup": True}

SHOP_TABLES = {
    "app_users": [
        user(
            1,
            created_at=DECEMBER,
            last_activity=NOW,
            balance_kopeks=20_000,
            partner_status="approved",
            **PAID,
        ),
        user(
            2,
            created_at=WEEK,
            last_activity=ago(days=31),
            referred_by_id=1,
            vk_id=2,
            balance_kopeks=-6,
            **PAID,
        ),
        user(
            3,
            created_at=EARLIER,
            referred_by_id=1,
            auth_type="email",
            email="c@mail.example",
            email_verified=True,
        ),
        user(4, status="blocked", balance_kopeks=99_000),
    ],
    "subscriptions": [
        subscription(
            1,
            1,
            tariff_id=1,
            created_at=DECEMBER,
            start_date=ago(days=29.5),
            end_date=NOW,
        ),
        subscription(
            2, 2, tariff_id=1, created_at=WEEK, traffic_limit_gb=10, traffic_used_gb=2.5
        ),
        subscription(
            3, 3, is_trial=True, created_at=EARLIER, end_date=ahead(days=2, seconds=-1)
        ),
    ],
    "ledger_entries": [
        ledger_row(1, 1, "subscription_payment", -1_000, created_at=DECEMBER),
        ledger_row(
            2,
            1,
            "subscription_payment",
            -200,
            created_at=NOW,
            payment_method="balance",
            description="ТРАФИК",
        ),
        ledger_row(3, 2, "deposit", 501, created_at=WEEK),
        ledger_row(
            4, 2, "subscription_payment", 301, created_at=WEEK, payment_method="balance"
        ),
        ledger_row(5, 3, "deposit", 40, created_at=EARLIER, payment_method="manual"),
        ledger_row(6, 3, "deposit", 9_000, is_completed=False),
        ledger_row(7, 1, "withdrawal", -1, created_at=NOW),
    ],
    "referral_earnings": [
        earning(1, 1, 2, 30, campaign_id=1, created_at=WEEK),
        earning(2, 1, 3, 20, campaign_id=1, created_at=EARLIER),
        earning(3, 1, 2, -1, created_at=None),
    ],
    "campaign_registrations": [
        registration(1, 1, 2, created_at=WEEK, balance_bonus_kopeks=7),
        registration(2, 1, 3, created_at=EARLIER),
        registration(3, 2, 2, created_at=WEEK),
    ],
    "shop_catalog": [
        catalog_entry("tariff", 1),
        {**catalog_entry("campaign", 1), "partner_user_id": 1},
        catalog_entry("campaign", 2),
        catalog_entry(
            "contest", 1, contest_type="referral_paid", start_at=EARLIER, end_at=WEEK
        ),
        catalog_entry("landing", 1),
        catalog_entry("poll", 1, option_ids=[1, 2], reward_kopeks=5),
        catalog_entry("game_round", 1, solution="Ёж", max_winners=1),
        catalog_entry("prize", 1, manual_probability=0.25),
        catalog_entry("prize", 2, value_kopeks=100),
    ],
    "backup_rows": [
        record(
            1,
            "conversions",
            2,
            converted_at=WEEK,
            trial_duration_days=3,
            first_payment_amount_kopeks=99,
        ),
        record(2, "traffic_packs", 1, traffic_gb=5, created_at=NOW),
        record(
            3,
            "guest_purchases",
            None,
            landing_id=1,
            status="paid",
            amount_kopeks=9,
            created_at=DECEMBER,
            paid_at=NOW,
        ),
        record(
            4,
            "guest_purchases",
            None,
            landing_id=1,
            status="failed",
            amount_kopeks=8,
            created_at=WEEK,
        ),
        record(
            5,
            "poll_responses",
            1,
            poll_id=1,
            option_ids=[1, 1],
            completed_at=NOW,
            reward_given=True,
        ),
        record(6, "poll_responses", 1, poll_id=1, option_ids=[1, 9]),
        record(7, "round_attempts", 1, round_id=1, answer="no", created_at=DECEMBER),
        *(
            record(
                7 + n, "round_attempts", n, round_id=1, answer=" ёЖ", created_at=WEEK
            )
            for n in (1, 2, 3)
        ),
        record(
            11,
            "wheel_spins",
            1,
            prize_id=2,
            payment_type="stars",
            payment_value_kopeks=300,
            prize_value_kopeks=100,
        ),
        record(
            12,
            "wheel_spins",
            2,
            prize_id=1,
            payment_value_kopeks=100,
            prize_value_kopeks=0,
        ),
        *(
            record(
                n, "discount_offers", 1, notification_type="wave", claimed_at=claimed_at
            )
            for n, claimed_at in ((13, WEEK), (14, None))
        ),
    ],
    "events": [
        {
            "event_id": n,
            "event_type": "click",
            "user_id": 1,
            "ts": ts,
            "props": as_json({"k": button}),
        }
        for n, (button, ts) in enumerate(
            [("a", WEEK), ("a", EARLIER), ("a", NOW), ("b", ago(days=30, seconds=1))]
        )
    ],
}

# Report name -> (SQL predicate selecting the rows to check, expected rows).
REPORT_CASES = {
    "business_overview": (
        "true",
        [(4, 3, 1, 2, 1, 19_994, 3, 3, 1, 66.666666667, 0, 501, 1_501, 167)],
    ),
    "sales_summary": ("true", [(541, 40, 1, 200, 2, 1, 1, 1, 50)]),
    "subscription_stats": ("true", [(3, 1, 1, 0, 1, 2, 2, 1, 1, 3, 99)]),
    "user_base_stats": (
        "status = 'active'",
        [("active", 3, 0, 1, 2, 1, 1, 1, 3, 19_994, 9_997)],
    ),
    "signup_cohort_value": (
        "true",
        [
            (DEC, "direct", 0, 1, 1, 1_000, 1_000),
            (DEC, "direct", 1, 1, 1, 0, 1_000),
            (JAN, "campaign", 0, 2, 1, 501, 250.5),
        ],
    ),
    "trial_funnel": (
        "funnel_date > '2024-01-01'",
        [(JAN_23, "vk", 1, 1, 0, 1, 3), (JAN_23, "email", 1, 0, 1, 0, 0)],
    ),
    "period_report": (
        "report_date = '2024-01-31' AND report_kind != 'daily'",
        [
            (date(2024, 1, 31), "weekly", 0, 0, 0, 0, 0, 1, 200, 0, 0, 0),
            (date(2024, 1, 31), "monthly", 2, 1, 1, 2, 100, 2, 501, 0, 0, 0),
        ],
    ),
    "sales_range_report": (
        "day_label = 'total' OR range_name = '7d'",
        [
            ("7d", "total", 1, 2, 501, 501, 1, 200, 0),
            ("7d", "2024-01-23", 1, 1, 301, 301, 0, 0, None),
            ("7d", "2024-01-30", 0, 1, 200, 0, 1, 200, None),
            ("30d", "total", 1, 2, 501, 501, 1, 200, 0),
            ("90d", "total", 2, 3, 1_501, 750, 0, 0, 0),
            ("all", "total", 2, 3, 1_501, 750, 2, 1_200, None),
            ("custom", "total", 1, 1, 1_000, 1_000, 0, 0, 0),
        ],
    ),
    "addon_sales": (
        "true",
        [(NOW.date(), "traffic", 1, 200, None), (NOW.date(), "pack_5", 1, None, 5)],
    ),
    "deposit_breakdown": (
        "day_label = 'all'",
        [
            ("total", "all", "all", 3, 1_541, 513),
            ("method", "all", "manual", 1, 40, 40),
            ("method", "all", "yookassa", 2, 1_501, 750),
        ],
    ),
    "ledger_summary": (
        "grain = 'total' AND month_start = '2024-01-01'",
        [
            (JAN, "total", "income", 1, 501),
            (JAN, "total", "expenses", 1, 1),
            (JAN, "total", "profit", 2, 500),
        ],
    ),
    "recent_payments": (
        "true",
        [
            (3, 2, "deposit", "yookassa", 501, WEEK),
            (1, 1, "subscription_payment", "yookassa", 1_000, DECEMBER),
        ],
    ),
    "renewal_report": (
        "true",
        [(DEC, 1, 0, 0, 0, 0, "stable"), (JAN, 2, 1, 200, 50, 100, "up")],
    ),
    "subscription_sales": (
        "day_label = 'all'",
        [
            ("tariff", "all", "1", "tariff 1", 2),
            ("length", "all", "30", None, 1),
            ("length", "all", "0", None, 1),
        ],
    ),
    "tariff_stats": ("true", [(1, 2, 2, 0, 2, 0, 1, 1, 1_501)]),
    "user_directory": (
        "true",
        [
            (1, 1, 2, 1_200, 0, 1, "expired", 0, 0),
            (2, 2, 1, 301, 31, 2, "active", 20, 25),
            (3, 3, 0, 0, None, 3, "active", 1, 0),
            (4, 4, 0, 0, None, None, None, None, None),
        ],
    ),
    "user_activity_ranking": (
        "place < 3",
        [
            (2, 2.5, 301, 1, 2, -6, ago(days=31), WEEK, 7, 1),
            (3, 0, 0, 0, 2, None, None, EARLIER, 7, 2),
        ],
    ),
    "activity_audiences": (
        "true",
        [
            ("seen_today", 1),
            ("new_7d", 2),
            ("new_30d", 2),
            ("inactive_7d", 2),
            ("new_30d", 3),
            ("trial_zero_traffic", 3),
        ],
    ),
    "offer_audiences": (
        "true",
        [
            ("paid_expired", 1),
            ("ready_to_renew", 1),
            ("paid_active", 2),
            ("trial_active", 3),
            ("all_email", 3),
            ("email_only", 3),
            ("active_email", 3),
            ("funded_prospect", 4),
        ],
    ),
    "referrer_stats": ("true", [(1, 2, 1, 2, 2, 50, 49, 50, 30, 20, 50, "up")]),
    "earnings_by_reason": (
        "true",
        [(1, "referral_commission_topup", 3, 49, 50, 30, 20)],
    ),
    "referral_program_stats": (
        "referrers > 0",
        [("approved", 1, 1, 2, 1, 50, 49, 0, 30, 50, 50)],
    ),
    "referral_daily_series": (
        "invited > 0 OR series_date > '2024-01-28'",
        [(1, JAN_23, 2, 50), (1, date(2024, 1, 29), 0, 0)],
    ),
    "referral_program_series": ("invited > 0", [(JAN_23, 2, 50)]),
    "referral_details": (
        "true",
        [(1, 2, 29, 1, 501, True, False, 7), (1, 3, 20, 1, 40, True, False, 7)],
    ),
    "top_referrals": (
        "true",
        [(1, 1, 2, 29, 1, 501, True, False), (1, 2, 3, 20, 1, 40, True, False)],
    ),
    "top_referrers": (
        "ranked_by = 'earnings'",
        [
            ("all", "earnings", 1, 1, 2, 49),
            ("30d", "earnings", 1, 1, 2, 50),
            ("7d", "earnings", 1, 1, 1, 30),
        ],
    ),
    "contest_stats": ("true", [(1, 1, 1, 541, 301, 0)]),
    "campaign_funnel": (
        "true",
        [(1, 1, 2, 7, 1, 1, 2, 501, 50, 250), (2, 2, 1, 0, 0, 1, 1, 501, 100, 501)],
    ),
    "campaign_trends": (
        "true",
        [
            ("1", 2, 1, 99, 501, 1, 501, 0, 100),
            ("2", 1, 1, 99, 501, 1, 501, 100, 100),
            ("all", 3, 1, 99, 501, 2, 501, 100, 100),
        ],
    ),
    "campaign_network": ("campaign_id = 1", [(1, 2, 0, 1, 301, 50, 301, ())]),
    "campaign_registrants": (
        "registration_id = 1",
        [(1, 1, 2, "none", 7, WEEK, -6, True, True)],
    ),
    "campaign_revenue_series": (
        "registrations > 0",
        [(1, JAN_23, 2, 501, 301), (2, JAN_23, 1, 501, 301)],
    ),
    "partner_campaign_stats": ("true", [(1, 1, 2, 2, 2, 100, 50, 50, 30, 20)]),
    "partner_campaign_series": ("referrals > 0", [(1, 1, JAN_23, 2, 50)]),
    "partner_top_referrals": ("true", [(1, 1, 2, 30, 1), (1, 1, 3, 20, 2)]),
    "landing_stats": (
        "created + successful > 0",
        [
            (1, "total", "all", 2, 1, 0, 9, 9),
            (1, "tariff", "(none)", 2, 1, 0, 9, 9),
            (1, "day", "2024-01-23", 1, 0, 0, 0, 0),
            (1, "day", "2024-01-30", 0, 1, 0, 9, 9),
        ],
    ),
    "offer_uptake": ("true", [(1, "wave", 2, 1, 1, WEEK)]),
    "poll_results": ("true", [(1, 1, 2, 2, 1, 5), (1, 2, 0, 2, 1, 5)]),
    "round_winners": ("true", [(1, 1, 2, WEEK)]),
    "wheel_odds_audit": (
        "true",
        [(1, 1, 100, 0, 0.5, 0.25, 25), (2, 1, 300, 100, 0.5, 0.75, 25)],
    ),
    "wheel_stats": (
        "true",
        [
            ("stars", 1, 300, 100, 33.33),
            ("(none)", 1, 100, 0, 0),
            ("all", 2, 400, 100, 25),
        ],
    ),
    "wheel_top_wins": ("true", [(11, 1, 2, 100, None)]),
    "click_profile": (
        "click_count > 0",
        [("a", "hour", 23, 3), ("a", "weekday", 1, 3)],
    ),
    "click_trends": ("true", [("a", 2, 1, (0, 0, 0, 0, 0, 0, 1), 100, "up")]),
    "top_clickers": ("true", [(1, 1, 3, NOW, ("a", "a", "a"))]),
}


@pytest.fixture(scope="module")
def tiny_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tiny"), SHOP_TABLES)


@pytest.mark.parametrize("name", REPORT_CASES)
def test_report_returns_expected_rows(spark, tiny_dir, name):
    condition, expected = REPORT_CASES[name]
    assert row_multiset(
        all_jobs()[name](spark, tiny_dir).filter(condition)
    ) == dict.fromkeys(expected, 1)


def test_top_depositors_are_written_for_each_campaign(spark, tiny_dir, out):
    all_jobs()["campaign_revenue_series"](spark, tiny_dir, output_dir=out)
    depositors = Shop.open(spark, out).table("campaign_top_depositors")
    assert set(
        row_multiset(depositors, "campaign_id", "place", "user_id", "revenue_kopeks")
    ) == {(1, 1, 2, 501), (2, 1, 2, 501)}


def test_boundary_payment_counts_as_renewal_in_both_ranges(spark, shop_dir):
    timestamps = [ago(days=21), ago(days=20), ago(days=10), None]
    data_dir = shop_dir(
        ledger_entries=[
            ledger_row(n, 1, "subscription_payment", -5, created_at=ts)
            for n, ts in enumerate(timestamps)
        ]
    )
    report = sales_range_report(spark, data_dir, custom=TimeRange(ago(days=10), NOW))
    assert ("custom", "total", 0, 1, 5, 0, 1, 5, 2) in row_multiset(report)


@pytest.mark.parametrize("start", [ahead(seconds=1), ago(days=730, seconds=1)])
def test_rejects_reversed_or_too_long_range(spark, tiny_dir, start):
    with pytest.raises(ValueError):
        sales_range_report(spark, tiny_dir, custom=TimeRange(start, NOW))
