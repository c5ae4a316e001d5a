"""Tests for sketch accuracy against exact results and model performance on held-out users."""

import math
from bisect import bisect_left, bisect_right
from datetime import UTC, datetime, timedelta

import pytest

from subledger.models.churn import build_churn_examples, renewal_churn_model
from subledger.models.conversion import signup_conversion_model
from subledger.models.training import load_model
from subledger.sources.shop import Shop
from subledger.storage.scratch import materialize_counting
from subledger.traffic.nodes import approx_node_users, approx_traffic_percentiles
from tests.tables import (
    NOW,
    ago,
    row_multiset,
    collect_by_key,
    collect_scalar,
    ledger_row,
    run_sql,
    user,
)


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def area_under_roc(scores) -> float:
    held_out = list(
        row_multiset(
            scores.filter("held_out").drop("user_id", "held_out").dropna()
        ).elements()
    )
    negatives = sorted(probability for label, probability in held_out if not label)
    ranks = [
        bisect_left(negatives, p) + bisect_right(negatives, p)
        for label, p in held_out
        if label
    ]
    return sum(ranks) / 2 / len(ranks) / len(negatives)


def test_distinct_account_estimates_are_within_five_percent(spark, large_dir):
    _, exact = run_sql(
        """
        WITH seen AS (
            SELECT DISTINCT node_uuid, ts::DATE AS seen_on, panel_uuid FROM traffic_samples
            WHERE metric = 'usage' AND byte_count > 0 AND panel_uuid IS NOT NULL)
        SELECT node_uuid, last_day, count(*) FILTER (seen_on = last_day), count(DISTINCT panel_uuid)
        FROM (SELECT DISTINCT node_uuid, seen_on AS last_day FROM seen) JOIN seen USING (node_uuid)
        WHERE seen_on BETWEEN last_day - 6 AND last_day GROUP BY ALL""",
        large_dir,
    )
    estimates = {
        row[:2]: row[2:] for row in row_multiset(approx_node_users(spark, large_dir))
    }
    assert estimates == {row[:2]: pytest.approx(row[2:], rel=0.05) for row in exact}


def test_percentile_rank_error_is_within_half_a_percent(spark, large_dir):
    _, exact = run_sql(
        """
        SELECT usage_date, list(bytes ORDER BY bytes) FROM (
            SELECT ts::DATE AS usage_date, panel_uuid, sum(byte_count) AS bytes
            FROM (SELECT DISTINCT * FROM traffic_samples)
            WHERE metric = 'usage' AND byte_count > 0 AND panel_uuid IS NOT NULL GROUP BY ALL)
        GROUP BY ALL""",
        large_dir,
    )
    totals_by_date = dict(exact.keys())
    estimates = row_multiset(approx_traffic_percentiles(spark, large_dir))
    assert len(estimates) == len(totals_by_date)
    for usage_date, account_count, *percentiles, max_bytes in estimates:
        totals = totals_by_date[usage_date]
        assert (account_count, max_bytes) == (len(totals), totals[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            min_rank = math.floor((quantile - 0.005) * account_count)
            max_rank = math.ceil((quantile + 0.005) * account_count)
            assert (
                totals[max(min_rank, 1) - 1]
                <= estimate
                <= totals[min(max_rank, account_count) - 1]
            )


@pytest.mark.parametrize(
    ("job", "name", "least_area"),
    [
        (renewal_churn_model, "churn", 0.62),
        (signup_conversion_model, "conversion", 0.58),
    ],
)
def test_models_meet_minimum_held_out_auc_and_are_saved(
    spark, large_dir, out, job, name, least_area
):
    scores = job(spark, large_dir, output_dir=out)
    auc = area_under_roc(scores)
    assert auc >= least_area
    assert collect_scalar(
        scores,
        f"count_if({scores.columns[-1]} BETWEEN 0 AND 1) = count(DISTINCT user_id)",
    )
    assert collect_scalar(
        Shop.open(spark, out).table(f"{name}_quality"), "held_out_auc"
    ) == pytest.approx(auc, abs=0.005)
    assert load_model(spark, out, name).stages


def test_model_scores_after_materialize_counting_in_same_session(
    spark, sample_dir, out
):
    materialize_counting(spark.range(3))
    assert not renewal_churn_model(spark, sample_dir, output_dir=out).isEmpty()
    assert load_model(spark, out, "churn")


def test_churn_features_do_not_leak_post_cutoff_data(spark, sample_dir):
    ledger = Shop.open(spark, sample_dir).ledger
    cutoff = ago(days=45)
    pre_cutoff_examples = build_churn_examples(
        ledger.filter(ledger.created_at < cutoff), cutoff
    )
    assert row_multiset(
        build_churn_examples(ledger, cutoff).drop("label")
    ) == row_multiset(pre_cutoff_examples.drop("label"))


def test_churn_labels_at_window_boundaries(spark, shop_dir):
    cutoff = datetime(2023, 12, 17, tzinfo=UTC)
    purchases = [(1, -60), (1, 0), (5, -1), (3, -61), (4, 0)]
    data_dir = shop_dir(
        ledger_entries=[
            ledger_row(
                n,
                user_id,
                "subscription_payment",
                -100,
                created_at=cutoff + timedelta(days=day_offset),
            )
            for n, (user_id, day_offset) in enumerate(purchases)
        ]
    )
    scores = renewal_churn_model(spark, data_dir)
    assert collect_by_key(scores, "user_id", "churned", "held_out") == {
        1: (False, False),
        5: (True, True),
    }


def test_conversion_labels_are_null_until_30_days_after_signup(spark, shop_dir):
    signups = {1: ago(days=30), 2: ago(days=40), 3: ago(days=29), 4: None}
    data_dir = shop_dir(
        app_users=[
            user(user_id, created_at=created_at)
            for user_id, created_at in signups.items()
        ],
        ledger_entries=[
            ledger_row(user_id, user_id, "subscription_payment", -100, created_at=NOW)
            for user_id in signups
        ],
    )
    assert collect_by_key(
        signup_conversion_model(spark, data_dir), "user_id", "converted"
    ) == {1: True, 2: False, 3: None}
