"""Bulk subscription extensions, for example after an outage or a tariff change."""

from dataclasses import dataclass
from typing import Unpack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, expr, lit, struct, when

from subledger.functions.columns import is_true, alias_columns, or_else
from subledger.functions.numbers import clamp_min
from subledger.functions.subscriptions import (
    has_tariff_unique_status,
    is_running,
    join_owners,
)
from subledger.functions.times import plus_days
from subledger.operators.joins import broadcast_if_small, lookup
from subledger.operators.merging import union_by_name
from subledger.operators.ordering import last_per_key
from subledger.plans.steps import RunOptions, Step
from subledger.settings import Settings
from subledger.sources.shop import Shop
from subledger.storage.snapshots import Changes

REACTIVATABLE_STATUSES = ("expired", "disabled", "limited", "trial")


def extension_columns(days: int, settings: Settings) -> dict[str, Column]:
    """Return a subscription's status and end date after adding ``days``, counted from now if it has already ended."""
    status = col("status")
    return {
        "status": when(status.isin(*REACTIVATABLE_STATUSES), "active").otherwise(
            status
        ),
        "end_date": plus_days(clamp_min("end_date", settings.as_of), days),
    }


@dataclass(frozen=True)
class BulkExtension(Step):
    """Extends active users' paid subscriptions and disables those users' running trials, which are now redundant."""

    days: int
    decisions_table = "extensions"

    def decide(self, shop: Shop) -> DataFrame:
        is_paid = ~col("is_trial")
        paying_user_ids = (
            shop.subscriptions.filter(is_paid).selectExpr("user_id AS id").distinct()
        )
        eligible_users = shop.users.filter("status = 'active'").join(
            paying_user_ids, "id", "semi"
        )
        extended = extension_columns(self.days, shop.settings)
        return join_owners(
            shop.subscriptions.filter(is_paid | col("is_trial") & is_running()),
            eligible_users,
        ).select(
            col("id").alias("subscription_id"),
            "user_id",
            when(is_paid, "extended").otherwise("trial_disabled").alias("outcome"),
            when(is_paid, extended["status"]).otherwise("disabled").alias("status"),
            when(is_paid, extended["end_date"])
            .otherwise(col("end_date"))
            .alias("end_date"),
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        updates = decisions.select("subscription_id", "status", "end_date")
        return {"subscriptions": shop.updated_subscriptions(updates)}


def bulk_extension(
    spark: SparkSession, data_dir: str, *, days: int = 7, **options: Unpack[RunOptions]
) -> DataFrame:
    """Extend active users' paid subscriptions by ``days``, reactivating lapsed ones."""
    return BulkExtension(days).run(spark, data_dir, **options)


@dataclass(frozen=True)
class TariffRenewal(Step):
    """Extends paid subscriptions free of charge and applies their tariff's current quota, device limit and squads.

    Subscriptions on tariff ``retired_id``, including trials, migrate to ``successor_id`` and become paid. Remaining
    time carries over for paid subscriptions but not for trials. Traffic packs are kept only if the tariff is
    unchanged and the subscription has not lapsed, and an unlimited quota stays unlimited. The history of sent
    reminders is cleared, and the user's running trials are disabled.

    Tariffs are unique per user, so candidates are deduplicated by user and target tariff. The subscription already
    holding that tariff takes priority, then paid subscriptions, then the latest end date. Pending subscriptions and
    those with an unknown tariff are skipped.
    """

    days: int
    retired_id: int | None = None
    successor_id: int | None = None
    decisions_table = "tariff_renewals"

    def __post_init__(self) -> None:
        if self.days <= 0:
            raise ValueError("A renewal must add at least one day")
        if (self.retired_id is None) != (self.successor_id is None):
            raise ValueError(
                "A retired tariff and its successor must be given together"
            )

    def decide(self, shop: Shop) -> DataFrame:
        now = shop.settings.as_of
        is_migrating = col("moves")
        tariff = col("tariff")
        extended = extension_columns(self.days, shop.settings)
        is_lapsed = is_true(col("status").isin("expired", "disabled", "limited")) | (
            col("end_date") <= now
        )
        keeps_packs = ~is_migrating & ~is_lapsed
        purchased_gb = when(keeps_packs, or_else("purchased_traffic_gb", 0)).otherwise(
            0
        )
        quota = tariff["traffic_limit_gb"]
        squads = tariff["allowed_squads"]
        return self._chosen(shop).select(
            col("id").alias("subscription_id"),
            "user_id",
            "moves",
            *alias_columns(
                keeps_packs=keeps_packs,
                tariff_id="target_id",
                status=extended["status"],
                is_trial=False,
                start_date=when(is_migrating, now).otherwise(col("start_date")),
                end_date=when(
                    col("is_trial"), plus_days(lit(now), self.days)
                ).otherwise(extended["end_date"]),
                traffic_limit_gb=when(quota > 0, quota + purchased_gb).otherwise(0),
                traffic_used_gb=0.0,
                purchased_traffic_gb=purchased_gb,
                device_limit=coalesce(tariff["device_limit"], "device_limit"),
                connected_squads=when(array_size(squads) > 0, squads).otherwise(
                    col("connected_squads")
                ),
                is_daily_paused=~is_migrating & col("is_daily_paused"),
                last_daily_charge_at=when(~is_migrating, col("last_daily_charge_at")),
            ),
        )

    def _chosen(self, shop: Shop) -> DataFrame:
        """Return the subscriptions to renew, with ``target_id``, its ``tariff`` terms and a ``moves`` migration flag."""
        target_id = when(
            col("tariff_id") == self.retired_id, self.successor_id
        ).otherwise(col("tariff_id"))
        terms = struct("traffic_limit_gb", "device_limit", "allowed_squads")
        tariffs = broadcast_if_small(
            shop.catalog("tariff").select(
                *alias_columns(target_id="tariff_id", tariff=terms)
            )
        )
        candidates = shop.subscriptions.filter("tariff_id IS NOT NULL").withColumns(
            {
                "target_id": target_id,
                "moves": target_id != col("tariff_id"),
            }
        )
        is_renewable = expr(
            "status IS DISTINCT FROM 'pending' AND (moves OR NOT is_trial)"
        )
        # A subscription already holding the tariff blocks other candidates even if it is not renewable itself,
        # unless it is a running trial that will be disabled.
        retains_tariff = is_true(has_tariff_unique_status() & ~col("moves")) & ~is_true(
            col("is_trial") & is_running()
        )
        priority_order = [retains_tariff, ~col("is_trial"), "end_date", "id"]
        deduplicated = last_per_key(
            candidates.filter(is_renewable | retains_tariff),
            ["user_id", "target_id"],
            priority_order,
        )
        return deduplicated.filter(is_renewable).join(tariffs, "target_id")

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        def drop_related_rows(table_name: str, renewals: DataFrame) -> DataFrame:
            df = shop.table(table_name)
            subscription_ids = renewals.select("subscription_id")
            return lookup(
                df, subscription_ids, "subscription_id", spread="id", how="anti"
            ).select(df.columns)

        updates = decisions.drop("user_id", "moves", "keeps_packs")
        running_trials = shop.subscriptions.filter(col("is_trial") & is_running())
        disabled_trials = (
            join_owners(
                running_trials, decisions.selectExpr("user_id AS id").distinct()
            )
            .withColumns({"subscription_id": col("id"), "status": lit("disabled")})
            .join(updates, "subscription_id", "anti")
            .select(updates.columns)
        )
        return {
            "subscriptions": shop.updated_subscriptions(
                union_by_name([updates, disabled_trials])
            ),
            "traffic_packs": drop_related_rows(
                "traffic_packs", decisions.filter("NOT keeps_packs")
            ),
            "sent_notifications": drop_related_rows("sent_notifications", decisions),
        }


def tariff_renewal(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = 30,
    retired_id: int | None = None,
    successor_id: int | None = None,
    **options: Unpack[RunOptions],
) -> DataFrame:
    """Renew paid subscriptions on their tariffs' current terms, migrating those on a retired tariff to its successor."""
    return TariffRenewal(days, retired_id, successor_id).run(spark, data_dir, **options)
