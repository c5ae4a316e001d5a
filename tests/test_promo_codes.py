"""Distributed promo code redemption matches a sequential reference implementation."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from subledger.marketing import promo_codes
from subledger.marketing.promo_codes import promo_code_redemption, promo_guessing_flags
from subledger.sources.shop import Shop
from tests.tables import (
    ago,
    ahead,
    row_multiset,
    collect_by_key,
    catalog_entry,
    collect_scalar,
    record,
    user,
)


def settle_sequentially(shop: Shop, daily_limit: int) -> dict[int, str]:
    has_paid = collect_by_key(shop.users, "id", "has_had_paid_subscription")
    term_columns = (
        "max_uses",
        "is_active",
        "valid_from",
        "valid_until",
        "first_purchase_only",
    )
    codes = collect_by_key(shop.catalog("promocode"), "promocode_id", *term_columns)
    attempts_df = shop.table("promo_attempts").filter("attempted_at IS NOT NULL")
    use_counts = Counter()
    history = defaultdict(dict)
    outcomes = {}
    for attempted_at, attempt_id, user_id, code_id in sorted(
        row_multiset(attempts_df, "attempted_at", "id", "user_id", "promocode_id")
    ):
        max_uses, is_active, valid_from, valid_until, first_purchase_only = codes.get(
            code_id, [None] * len(term_columns)
        )
        rejection_checks = {
            "unknown_user": user_id not in has_paid,
            "not_found": code_id not in codes,
            "used_up": use_counts[code_id] >= (1 if max_uses is None else max_uses),
            "inactive": not is_active,
            "not_yet_valid": valid_from and attempted_at < valid_from,
            "expired": valid_until and attempted_at > valid_until,
            "already_used": code_id in history[user_id],
            "daily_limit": sum(
                attempted_at - used_at <= timedelta(hours=24)
                for used_at in history[user_id].values()
            )
            >= daily_limit,
            "not_first_purchase": first_purchase_only and has_paid.get(user_id),
        }
        outcomes[attempt_id] = next(
            (reason for reason, rejected in rejection_checks.items() if rejected),
            "accepted",
        )
        if outcomes[attempt_id] == "accepted":
            use_counts[code_id] += 1
            history[user_id][code_id] = attempted_at
    return outcomes


def test_sample_redemptions_match_reference_and_output_tables_reconcile(
    spark, sample_dir, out
):
    report_df = promo_code_redemption(spark, sample_dir, output_dir=out)
    expected = settle_sequentially(Shop.open(spark, sample_dir), 5)
    assert collect_by_key(report_df, "attempt_id", "outcome") == expected
    after = Shop.open(spark, out)
    assert (
        collect_scalar(after.table("promo_use_counts"), "sum(uses)")
        == Counter(expected.values())["accepted"]
    )
    assert collect_scalar(
        after.table("promo_wallet_credits"), "sum(amount_kopeks)"
    ) == collect_scalar(report_df, "sum(bonus_kopeks)")


@pytest.mark.parametrize(("seed", "replay_batch"), [(1, 1000), (2, 3)])
def test_interdependent_limits_match_reference_with_user_skew(
    as_if_large, shop_dir, monkeypatch, seed, replay_batch
):
    monkeypatch.setattr(promo_codes, "REPLAY_BATCH", replay_batch)
    rng = random.Random(seed)
    data_dir = shop_dir(
        app_users=[user(n, has_had_paid_subscription=n % 4 == 0) for n in range(1, 9)],
        shop_catalog=[
            catalog_entry(
                "promocode",
                n,
                is_active=n != 1,
                max_uses=[None, 0, 2, 3, 5, 100][n % 6],
                first_purchase_only=n == 5,
                valid_from=ago(days=2) if n == 3 else None,
                valid_until=ago(days=2) if n == 11 else None,
            )
            for n in range(1, 13)
        ],
        backup_rows=[
            record(
                n,
                "promo_attempts",
                rng.choice([1, 1, 1, 1, 1, None, *range(2, 10)]),
                promocode_id=rng.randrange(14),
                attempted_at=ago(hours=6 * rng.randrange(16)),
            )
            for n in range(400)
        ],
    )
    expected = settle_sequentially(Shop.open(as_if_large, data_dir), 2)
    assert {"used_up", "daily_limit", "already_used", "accepted"} <= set(
        expected.values()
    )
    report_df = promo_code_redemption(
        as_if_large, data_dir, daily_limit=2, preview=True
    )
    assert collect_by_key(report_df, "attempt_id", "outcome") == expected


def test_flags_five_unknown_code_attempts_in_under_five_minutes(spark, shop_dir):
    offsets_by_user = {1: [0, 0, 100, 200, 299, 5_000], 2: [0, 1, 100, 200, 300]}
    data_dir = shop_dir(
        app_users=[user(1), user(2)],
        backup_rows=[
            record(
                10 * user_id + n,
                "promo_attempts",
                user_id,
                promocode_id=404,
                attempted_at=ahead(seconds=offset),
            )
            for user_id, offsets in offsets_by_user.items()
            for n, offset in enumerate(offsets)
        ],
    )
    assert list(row_multiset(promo_guessing_flags(spark, data_dir))) == [
        (1, ahead(seconds=299), 5, 6)
    ]


def test_retrying_existing_code_is_not_flagged_as_guessing(spark, shop_dir):
    attempts = [
        record(n, "promo_attempts", 1, promocode_id=1, attempted_at=ahead(seconds=n))
        for n in range(7)
    ]
    data_dir = shop_dir(
        app_users=[user(1)],
        shop_catalog=[catalog_entry("promocode", 1)],
        backup_rows=attempts,
    )
    assert promo_guessing_flags(spark, data_dir).isEmpty()
