"""Tests for renewing subscriptions on a tariff's current terms and pricing renewals in stars."""

import pytest

from subledger.functions.subscriptions import has_tariff_unique_status
from subledger.pricing.quotes import star_quotes
from subledger.sources.shop import Shop
from subledger.support.extension import tariff_renewal
from tests.awkward import write_fuzzed_copy
from tests.tables import (
    NOW,
    ago,
    ahead,
    row_multiset,
    collect_by_key,
    catalog_entry,
    record,
    subscription,
    user,
)

TARIFFS = [
    catalog_entry(
        "tariff", 1, traffic_limit_gb=100, device_limit=3, allowed_squads=["new"]
    ),
    catalog_entry("tariff", 2, traffic_limit_gb=10),
    catalog_entry("tariff", 3, traffic_limit_gb=0, allowed_squads=[]),
]


def test_renewal_keeps_packs_only_on_same_tariff_and_carries_over_only_paid_time(
    spark, shop_dir, out
):
    usage = {
        "purchased_traffic_gb": 5,
        "traffic_used_gb": 9.0,
        "device_limit": 1,
        "connected_squads": ["old"],
    }
    data_dir = shop_dir(
        shop_catalog=TARIFFS,
        subscriptions=[
            subscription(1, 1, tariff_id=1, is_daily_paused=True, **usage),
            subscription(
                2, 2, tariff_id=1, status="expired", end_date=ago(days=3), **usage
            ),
            subscription(3, 3, tariff_id=2, is_daily_paused=True, **usage),
            subscription(4, 4, tariff_id=2, status="trial", is_trial=True, **usage),
            subscription(5, 5, tariff_id=3, **usage),
            subscription(6, 6, tariff_id=1, status="pending", **usage),
            subscription(7, 7, tariff_id=99, **usage),
        ],
        backup_rows=[
            *(record(n, "traffic_packs", None, n, traffic_gb=5) for n in range(1, 8)),
            *(
                record(10 + n, "sent_notifications", n, n, days_before=3)
                for n in (1, 6)
            ),
        ],
    )
    for _ in range(2):
        tariff_renewal(spark, data_dir, retired_id=2, successor_id=1, output_dir=out)
    after = Shop.open(spark, out)
    columns = [
        "tariff_id",
        "status",
        "end_date",
        "traffic_limit_gb",
        "traffic_used_gb",
        "device_limit",
    ]
    assert collect_by_key(
        after.subscriptions, "id", *columns, "connected_squads[0]"
    ) == {
        1: (1, "active", ahead(days=50), 105, 0.0, 3, "new"),
        2: (1, "active", ahead(days=30), 100, 0.0, 3, "new"),
        3: (1, "active", ahead(days=50), 100, 0.0, 3, "new"),
        4: (1, "active", ahead(days=30), 100, 0.0, 3, "new"),
        5: (3, "active", ahead(days=50), 0, 0.0, 1, "old"),
        6: (1, "pending", ahead(days=20), None, 9.0, 1, "old"),
        7: (99, "active", ahead(days=20), None, 9.0, 1, "old"),
    }
    assert row_multiset(
        after.subscriptions.filter("is_trial OR is_daily_paused"), "id"
    ) == {(1,): 1}
    assert collect_by_key(
        after.subscriptions.filter("start_date IS NOT NULL"), "id", "start_date"
    ) == {3: NOW, 4: NOW}
    assert set(
        collect_by_key(after.table("traffic_packs"), "subscription_id", "traffic_gb")
    ) == {1, 5, 6, 7}
    assert row_multiset(after.table("sent_notifications"), "subscription_id") == {
        (6,): 1
    }


def test_renewal_avoids_duplicate_user_tariffs_and_disables_other_trials(
    as_if_large, shop_dir, out
):
    data_dir = shop_dir(
        shop_catalog=TARIFFS,
        subscriptions=[
            subscription(1, 1, tariff_id=1, end_date=ahead(days=1)),
            subscription(2, 1, tariff_id=2),
            subscription(3, 1, tariff_id=3, is_trial=True),
            subscription(4, 2, tariff_id=3, is_trial=True),
            subscription(5, 3, tariff_id=1, is_trial=None),
            subscription(6, 3, tariff_id=2),
            subscription(7, 4, tariff_id=1, is_trial=True, status="limited"),
            subscription(8, 4, tariff_id=1, status="expired"),
        ],
    )
    tariff_renewal(as_if_large, data_dir, retired_id=2, successor_id=1, output_dir=out)
    assert collect_by_key(
        Shop.open(as_if_large, out).subscriptions,
        "id",
        "tariff_id",
        "status",
        "end_date",
    ) == {
        1: (1, "active", ahead(days=31)),
        2: (2, "active", ahead(days=20)),
        3: (3, "disabled", ahead(days=20)),
        4: (3, "active", ahead(days=20)),
        5: (1, "active", ahead(days=20)),
        6: (2, "active", ahead(days=20)),
        7: (1, "limited", ahead(days=20)),
        8: (1, "expired", ahead(days=20)),
    }


def test_renewal_on_fuzzed_data_preserves_rows_and_adds_no_duplicate_keys(
    spark, sample_dir, tmp_path_factory, out
):
    def find_duplicate_keys(subscriptions_df):
        return row_multiset(
            subscriptions_df.filter(has_tariff_unique_status())
            .groupBy("user_id", "tariff_id")
            .count()
            .filter("count > 1")
        )

    data_dir = write_fuzzed_copy(sample_dir, tmp_path_factory.mktemp("awkward"), seed=1)
    assert not tariff_renewal(
        spark, data_dir, retired_id=2, successor_id=1, output_dir=out
    ).isEmpty()
    before_df, after_df = (
        Shop.open(spark, path).subscriptions for path in (data_dir, out)
    )
    assert row_multiset(after_df, "id") == row_multiset(before_df, "id")
    assert {row[:2] for row in find_duplicate_keys(after_df)} <= {
        row[:2] for row in find_duplicate_keys(before_df)
    }


@pytest.mark.parametrize(
    "arguments", [{"days": 0}, {"retired_id": 2}, {"successor_id": 1}]
)
def test_renewal_rejects_invalid_arguments(spark, shop_dir, arguments):
    with pytest.raises(ValueError):
        tariff_renewal(spark, shop_dir(), **arguments)


def test_star_quotes_round_half_to_even_with_minimum_of_one(spark, shop_dir):
    data_dir = shop_dir(
        app_users=[user(1)],
        subscriptions=[subscription(1, 1, tariff_id=1)],
        shop_catalog=[
            catalog_entry("tariff", 1, period_prices={7: 50, 30: 500, 60: 700, 90: 501})
        ],
    )
    assert collect_by_key(
        star_quotes(spark, data_dir, star_rate=2.0), "period_days", "stars"
    ) == {7: 1, 30: 2, 60: 4, 90: 3}
    with pytest.raises(ValueError):
        star_quotes(spark, data_dir, star_rate=0.0)
