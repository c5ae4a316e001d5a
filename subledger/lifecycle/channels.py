"""Enforce required channel membership for subscribers."""

from dataclasses import dataclass
from typing import Unpack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, expr, struct, when

from subledger.functions.columns import (
    first_matching_label,
    is_true,
    alias_columns,
    or_else,
)
from subledger.functions.subscriptions import is_recently_updated_by_panel, join_owners
from subledger.functions.times import SECOND, elapsed_micros
from subledger.operators.joins import broadcast_if_small
from subledger.operators.ordering import last_per_key
from subledger.plans.steps import RunOptions, Step
from subledger.sources.shop import Shop
from subledger.storage.snapshots import Changes

# A subscription's last update is attributed to a webhook received at most this long before it.
WEBHOOK_WRITE_DELAY = 10 * SECOND


def _channel_counts() -> Column:
    return struct(
        *alias_columns(
            all=count("*"),
            for_trials=count_if("disable_trial_on_leave"),
            for_paid=count_if("disable_paid_on_leave"),
        )
    )


@dataclass(frozen=True)
class ChannelCompliance(Step):
    """Disable subscriptions of users missing a required channel, and restore them once all channels are joined.

    Subscriptions that are over quota or disabled by the panel were not disabled by this rule and are not restored.
    Missing channels are counted as required minus joined, which avoids a cross join of users and channels.
    """

    decisions_table = "channel_actions"

    def decide(self, shop: Shop) -> DataFrame:
        channels = shop.catalog("channel").filter("is_active")
        membership_counts = (
            last_per_key(
                shop.table("channel_members"),
                ["user_id", "channel_id"],
                ["id"],
                ["is_member"],
            )
            .filter("is_member")
            .join(broadcast_if_small(channels), "channel_id")
            .groupBy(col("user_id").alias("id"))
            .agg(_channel_counts().alias("joined"))
        )
        users = shop.users.filter("status = 'active' AND telegram_id IS NOT NULL").join(
            membership_counts, "id", "left"
        )
        eligible_subscriptions = shop.subscriptions.filter(
            (col("end_date") > shop.settings.as_of)
            & ~is_recently_updated_by_panel(shop.settings)
        )

        def count_missing(scope: str) -> Column:
            return col(f"required.{scope}") - or_else(f"joined.{scope}", 0)

        status = col("status")
        has_other_disable_reason = is_true(
            expr("traffic_limit_gb > 0 AND traffic_used_gb >= traffic_limit_gb")
            | (
                elapsed_micros("last_webhook_update_at", "updated_at")
                <= WEBHOOK_WRITE_DELAY
            )
        )
        action = first_matching_label(
            {
                "disable": (
                    (status == "active")
                    & (
                        when(col("is_trial"), count_missing("for_trials")).otherwise(
                            count_missing("for_paid")
                        )
                        > 0
                    )
                ),
                "restore": (
                    (status == "disabled")
                    & (col("required.all") > 0)
                    & (count_missing("all") == 0)
                    & ~has_other_disable_reason
                ),
            }
        )
        return (
            join_owners(eligible_subscriptions, users, "joined")
            .withColumn("required", channels.agg(_channel_counts()).scalar())
            .select(
                *alias_columns(
                    subscription_id="id",
                    user_id="user_id",
                    action=action,
                    channels_left=count_missing("all").cast("int"),
                )
            )
            .filter("action IS NOT NULL")
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        updates = decisions.selectExpr(
            "subscription_id", "IF(action = 'disable', 'disabled', 'active') AS status"
        )
        return {"subscriptions": shop.updated_subscriptions(updates)}


def channel_compliance(
    spark: SparkSession, data_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Disable the subscriptions of users who left a required channel, and restore those of users who rejoined."""
    return ChannelCompliance().run(spark, data_dir, **options)
