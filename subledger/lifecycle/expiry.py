"""Expiry jobs for subscriptions, traffic packs, offers and unpaid trials."""

from dataclasses import dataclass
from typing import Unpack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, least, lit, when

from subledger.functions.columns import first_matching_label, is_true, alias_columns
from subledger.functions.numbers import clamp_min, total
from subledger.functions.subscriptions import (
    is_recently_updated_by_panel,
    join_owners,
    with_daily_flags,
)
from subledger.functions.times import full_days_between
from subledger.operators.joins import broadcast_if_small
from subledger.operators.merging import union_by_name, update
from subledger.plans.steps import RunOptions, Step
from subledger.sources.shop import Shop
from subledger.storage.snapshots import Append, Changes


@dataclass(frozen=True)
class ExpirySweep(Step):
    """Classifies subscriptions near or past their end date as ``expiring``, ``expired`` or ``held``.

    Only active subscriptions of active users are considered. An ended subscription is held if the panel updated it
    recently. Daily-billed subscriptions are skipped because daily billing handles them.
    """

    days_ahead: int = 3
    decisions_table = "ending_subscriptions"

    def decide(self, shop: Shop) -> DataFrame:
        settings = shop.settings
        end_date = col("end_date")
        candidates = shop.subscriptions.filter(
            (col("status") == "active")
            & (end_date <= settings.ahead(days=self.days_ahead))
        )
        outcome = first_matching_label(
            {
                "expiring": end_date > settings.as_of,
                "held": is_recently_updated_by_panel(settings),
            },
            otherwise="expired",
        )
        return (
            with_daily_flags(
                join_owners(candidates, shop.users.filter("status = 'active'")),
                shop.catalog("tariff"),
            )
            .filter("NOT billed_daily")
            .select(
                *alias_columns(
                    subscription_id="id",
                    user_id="user_id",
                    outcome=outcome,
                    status=when(outcome == "expired", "expired").otherwise("active"),
                    days_left=clamp_min(full_days_between(settings.as_of, end_date), 0),
                )
            )
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        expired = decisions.filter("outcome = 'expired'")
        status_updates = expired.select("subscription_id", "status")
        return {
            "subscriptions": shop.updated_subscriptions(status_updates),
            "expiry_notices": Append(
                expired.select(
                    "subscription_id",
                    "user_id",
                    *alias_columns(expired_at=shop.settings.as_of)
                )
            ),
        }


def expiry_sweep(
    spark: SparkSession,
    data_dir: str,
    *,
    days_ahead: int = 3,
    **options: Unpack[RunOptions]
) -> DataFrame:
    """Expire the subscriptions that have ended, and list those about to end."""
    return ExpirySweep(days_ahead).run(spark, data_dir, **options)


@dataclass(frozen=True)
class PackExpiry(Step):
    """Subtracts expired packs from a subscription's quota, capped at its recorded purchased traffic.

    A quota smaller than the purchased traffic is corrupt, so the base quota falls back to the tariff's quota.
    """

    decisions_table = "pack_expiries"

    def decide(self, shop: Shop) -> DataFrame:
        is_expired = col("expires_at") <= shop.settings.as_of
        pack_summary = (
            shop.table("traffic_packs")
            .groupBy("subscription_id")
            .agg(
                *alias_columns(
                    has_expired=bool_or(is_expired),
                    expired_gb=total("traffic_gb", is_expired),
                    next_reset_at=F.min(when(~is_expired, col("expires_at"))),
                )
            )
        )
        quotas = shop.subscriptions.selectExpr(
            "id AS subscription_id",
            "tariff_id",
            "coalesce(purchased_traffic_gb, 0L) AS bought_gb",
            "coalesce(traffic_limit_gb, 0L) - coalesce(purchased_traffic_gb, 0L) AS base_gb",
        )
        tariffs = shop.catalog("tariff").selectExpr(
            "tariff_id", "traffic_limit_gb AS tariff_gb"
        )
        return (
            pack_summary.filter("has_expired")
            .join(quotas, "subscription_id")
            .join(broadcast_if_small(tariffs), "tariff_id", "left")
            .withColumn("removed_gb", least("expired_gb", "bought_gb"))
            .selectExpr(
                "subscription_id",
                "removed_gb",
                "bought_gb - removed_gb AS purchased_traffic_gb",
                "greatest(IF(base_gb < 0, tariff_gb, base_gb), 0) + bought_gb - removed_gb AS traffic_limit_gb",
                "next_reset_at",
            )
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        quota_updates = decisions.select(
            "subscription_id", "purchased_traffic_gb", "traffic_limit_gb"
        )
        return {
            "subscriptions": shop.updated_subscriptions(quota_updates),
            "traffic_packs": shop.table("traffic_packs").filter(
                ~is_true(col("expires_at") <= shop.settings.as_of)
            ),
        }


def traffic_pack_expiry(
    spark: SparkSession, data_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Subtract expired traffic packs from subscription quotas and report when the next pack expires."""
    return PackExpiry().run(spark, data_dir, **options)


def _build_log_entries(
    df: DataFrame, action: str, user_id_col: str, ended_at_col: str, condition: Column
) -> DataFrame:
    return df.filter(condition).select(
        *alias_columns(
            action=lit(action),
            record_id="id",
            user_id=user_id_col,
            ended_at=ended_at_col,
        )
    )


@dataclass(frozen=True)
class OfferCleanup(Step):
    """Deactivates expired discount offers and clears expired personal discounts, logging each change."""

    decisions_table = "retention_log"

    def decide(self, shop: Shop) -> DataFrame:
        now = shop.settings.as_of
        discount_expiry_col = "promo_offer_discount_expires_at"
        active_offers = shop.table("discount_offers").filter("is_active")
        users_with_discount = shop.users.filter("promo_offer_discount_percent > 0")
        return union_by_name(
            [
                _build_log_entries(
                    active_offers,
                    "end_offer",
                    "user_id",
                    "expires_at",
                    col("expires_at") < now,
                ),
                _build_log_entries(
                    users_with_discount,
                    "clear_discount",
                    "id",
                    discount_expiry_col,
                    col(discount_expiry_col) <= now,
                ),
            ]
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        offer_updates = decisions.filter("action = 'end_offer'").selectExpr(
            "record_id AS id", "false AS is_active"
        )
        user_updates = decisions.filter("action = 'clear_discount'").selectExpr(
            "record_id AS id",
            "0 AS promo_offer_discount_percent",
            "NULL AS promo_offer_discount_expires_at",
        )
        return {
            "discount_offers": update(shop.table("discount_offers"), offer_updates),
            "app_users": shop.updated("app_users", user_updates),
        }


@dataclass(frozen=True)
class RetentionSweep(OfferCleanup):
    """Extends ``OfferCleanup`` to delete the expired trials of users who never paid, so they can start a new trial."""

    def decide(self, shop: Shop) -> DataFrame:
        trials = join_owners(
            shop.subscriptions.filter("is_trial"),
            shop.users.filter("NOT has_had_paid_subscription"),
        )
        expired_trials = _build_log_entries(
            trials,
            "drop_trial",
            "user_id",
            "end_date",
            col("end_date") <= shop.settings.as_of,
        )
        return super().decide(shop).union(expired_trials)

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        ids_to_delete = decisions.filter("action = 'drop_trial'").selectExpr(
            "record_id AS id"
        )
        return {
            **super().apply(shop, decisions),
            "subscriptions": shop.subscriptions.join(ids_to_delete, "id", "anti"),
        }


def retention_sweep(
    spark: SparkSession, data_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Deactivate expired offers and personal discounts, and delete the expired trials of users who never paid."""
    return RetentionSweep().run(spark, data_dir, **options)
