"""Test top-up settlement and withdrawal payouts."""

import pytest

from subledger.maintenance.buckets import table_bucketing_run
from subledger.referrals.payouts import withdrawal_payout_run
from subledger.sources.shop import Shop
from subledger.streaming.runner import load_latest_state
from subledger.streaming.settlement import (
    PENDING_REFERRAL_REASON,
    topup_settlement_stream,
)
from tests.feeds import Feed, drain_with_restart, paid, whole
from tests.tables import (
    ago,
    row_multiset,
    collect_by_key,
    earning,
    collect_scalar,
    ledger_row,
    record,
    registration,
    user,
)


def make_donation_callback(callback_id, external_id, amount_kopeks, event_at):
    return {
        **paid(callback_id, external_id, 3, amount_kopeks),
        "payment_method": "tribute",
        "event_at": event_at,
    }


def test_credits_and_rewards_are_paid_exactly_once_across_batches_and_restarts(
    narrow, sample_dir, tmp_path, out, monkeypatch
):
    feed = Feed(sample_dir, "payment_callbacks", tmp_path / "feed", shuffled=False)
    settled = drain_with_restart(
        narrow, topup_settlement_stream, feed, out, monkeypatch
    )
    assert row_multiset(settled) == whole(topup_settlement_stream, sample_dir)
    before = Shop.open(narrow, feed.data_dir)
    after = load_latest_state(before, out)
    expected_delta = collect_scalar(
        settled.filter("outcome = 'credited'"),
        "sum(amount_kopeks + referrer_kopeks + bonus_kopeks)",
    )
    for table, sum_expr in {
        "app_users": "sum(balance_kopeks)",
        "ledger_entries": "sum(amount_kopeks)",
    }.items():
        assert (
            collect_scalar(after.table(table), sum_expr)
            - collect_scalar(before.table(table), sum_expr)
            == expected_delta
        )
    assert (
        set(row_multiset(after.ledger, "id").values())
        == set(row_multiset(after.earnings, "id").values())
        == {1}
    )
    assert after.snapshot.tables["app_users"] == before.snapshot.tables["app_users"]


@pytest.mark.parametrize("bucketed", [False, True])
def test_deduplicates_payments_and_calculates_referral_rewards(
    narrow, arrivals, out, bucketed
):
    data_dir = arrivals.add(
        app_users=[
            user(1, referral_commission_percent=10),
            user(2, referred_by_id=1),
            user(3),
            user(4, referred_by_id=9),
        ],
        ledger_entries=[
            ledger_row(
                1,
                3,
                "deposit",
                500,
                payment_method="tribute",
                external_id="d",
                created_at=ago(days=9),
            ),
            ledger_row(
                2,
                3,
                "deposit",
                500,
                payment_method="tribute",
                external_id="open",
                is_completed=False,
            ),
            ledger_row(
                3,
                1,
                "deposit",
                7,
                payment_method="wata",
                external_id="open",
                is_completed=False,
            ),
        ],
        referral_earnings=[
            earning(n, referrer_id, 2, 0, reason=PENDING_REFERRAL_REASON)
            for n, referrer_id in [(1, 1), (2, 3)]
        ],
        campaign_registrations=[
            registration(n, 20 + n, 2, created_at=ago(days=n)) for n in (1, 2)
        ],
    )
    if bucketed:
        table_bucketing_run(
            narrow, data_dir, buckets=3, output_dir=(data_dir := f"{out}-buckets")
        )
    first_batch = [
        make_donation_callback(1, "d", 500, ago(days=8)),
        make_donation_callback(2, "d", 501, ago(days=8)),
        make_donation_callback(3, "d", 500, ago(days=8, microseconds=-1)),
        make_donation_callback(4, "open", 500, None),
        paid(5, "open", 2, 100),
        paid(6, "small", 2, 9_999),
        paid(7, "big", 2, 0),
        paid(8, "big", 2, 20_000),
        paid(9, "", 2, 100),
    ]
    second_batch = [
        first_batch[2],
        first_batch[-1],
        make_donation_callback(10, "d", 500, ago(days=7, hours=1)),
        make_donation_callback(11, "d", 500, ago(days=6, hours=23)),
        make_donation_callback(12, "d", 500, None),
        make_donation_callback(13, "open", 500, ago(days=0)),
        paid(14, "big", 3, 5),
        paid(15, "next", 2, 30_000),
        paid(16, "lost inviter", 4, 10_000),
        paid(17, "stranger", 9, 5),
    ]
    for callbacks in (first_batch, second_batch):
        arrivals.add(payment_callbacks=callbacks)
        settled = topup_settlement_stream(narrow, data_dir, output_dir=out)
    assert collect_by_key(
        settled, "callback_id", "outcome", "referrer_kopeks", "bonus_kopeks"
    ) == {
        **dict.fromkeys([1, 5, 10, 12, 13, 14], ("repeat", 0, 0)),
        **dict.fromkeys([2, 3, 4, 11, 16], ("credited", 0, 0)),
        6: ("credited", 999, 0),
        8: ("credited", 12_000, 10_000),
        15: ("credited", 3_000, 0),
        7: ("bad_amount", 0, 0),
        17: ("unknown_user", 0, 0),
    }
    after = load_latest_state(Shop.open(narrow, data_dir), out)
    assert collect_by_key(
        after.users, "id", "balance_kopeks", "has_made_first_topup"
    ) == {
        1: (15_999, False),
        2: (69_999, True),
        3: (2_001, True),
        4: (10_000, False),
    }
    assert sorted(
        row_multiset(
            after.ledger.filter("payment_method = 'tribute' AND id > 3"), "external_id"
        ).elements()
    ) == [
        ("d_again_11",),
        ("d_again_2",),
        ("d_again_3",),
        ("open_again_4",),
    ]
    assert collect_by_key(
        after.earnings, "id", "user_id", "amount_kopeks", "reason", "campaign_id"
    ) == {
        2: (3, 0, PENDING_REFERRAL_REASON, None),
        3: (1, 999, "referral_commission_topup", 22),
        4: (1, 12_000, "referral_first_topup", 22),
        5: (1, 3_000, "referral_commission_topup", 22),
    }
    assert collect_by_key(
        after.table("quarantined_callbacks"), "callback_id", "outcome"
    ) == {
        7: "bad_amount",
        9: "no_payment_id",
        17: "unknown_user",
    }


def test_payouts_are_processed_in_order_and_not_repeated_on_rerun(spark, shop_dir, out):
    requests = {
        1: (1, 20, None),
        2: (1, 70, ago(days=3)),
        3: (1, 40, ago(days=2)),
        4: (1, -5, ago(days=9)),
        5: (2, 10, ago(days=1)),
        6: (404, 10, None),
        7: (None, None, None),
        8: (1, 20, None),
    }
    payouts = withdrawal_payout_run(
        spark,
        output_dir=out,
        data_dir=shop_dir(
            app_users=[
                user(1, balance_kopeks=100, status="blocked"),
                user(2, balance_kopeks=50),
            ],
            ledger_entries=[ledger_row(30, 2, "deposit", 50)],
            backup_rows=[
                record(9, "withdrawals", 1, amount_kopeks=1, status="PENDING"),
                *(
                    record(
                        n,
                        "withdrawals",
                        user_id,
                        amount_kopeks=amount,
                        status="pending",
                        created_at=requested_at,
                    )
                    for n, (user_id, amount, requested_at) in requests.items()
                ),
            ],
        ),
    )
    assert collect_by_key(
        payouts, "request_id", "risk_level", "outcome", "balance_after"
    ) == {
        4: ("low", "bad_amount", 100),
        2: ("low", "approved", 30),
        3: ("low", "unfunded", 30),
        1: ("low", "approved", 10),
        8: ("low", "unfunded", 10),
        5: ("medium", "held", 50),
        6: (None, "unknown_user", None),
        7: (None, "unknown_user", None),
    }
    after = Shop.open(spark, out)
    assert collect_by_key(after.users, "id", "balance_kopeks") == {1: 10, 2: 50}
    assert collect_by_key(
        after.ledger.filter("entry_type = 'withdrawal'"), "id", "amount_kopeks"
    ) == {31: -20, 32: -70}
    rerun_outcomes = collect_by_key(
        withdrawal_payout_run(spark, out, preview=True), "request_id", "outcome"
    )
    assert (
        rerun_outcomes.keys() == {3, 4, 5, 6, 7, 8}
        and "approved" not in rerun_outcomes.values()
    )
