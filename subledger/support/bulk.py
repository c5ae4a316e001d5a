"""Job that applies an admin action to every user in a segment."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, collect_list, expr, lit, struct

from subledger.audience.segments import BroadcastAudiences
from subledger.functions.columns import or_else
from subledger.functions.subscriptions import (
    get_current_subscriptions,
    has_tariff_unique_status,
    with_daily_flags,
)
from subledger.operators.joins import broadcast_if_small
from subledger.plans.steps import RunOptions, Step
from subledger.sources.shop import Shop
from subledger.storage.snapshots import Changes
from subledger.support.actions import ACTIONS, Action

PRIOR_STATE_COLUMNS = (
    "id",
    "tariff_id",
    "status",
    "is_trial",
    "end_date",
    "is_daily_paused",
    "traffic_limit_gb",
    "purchased_traffic_gb",
)


@dataclass(frozen=True)
class BulkAction(Step):
    """Records one outcome per user in a broadcast segment, along with their prior subscription state."""

    action: Action
    segment: str
    decisions_table = "bulk_outcomes"

    def decide(self, shop: Shop) -> DataFrame:
        tariffs = shop.catalog("tariff")
        segment_users = BroadcastAudiences().members_of(shop, self.segment)
        # The collected array is bounded: at most one entry per catalog tariff, however many subscriptions a user has.
        user_tariffs = (
            shop.subscriptions.filter(has_tariff_unique_status())
            .join(broadcast_if_small(tariffs), "tariff_id", "semi")
            .groupBy("user_id", "tariff_id")
            .agg(array(F.min("id"), F.max("id")).alias("holder_ids"))
            .groupBy("user_id")
            .agg(collect_list(struct("tariff_id", "holder_ids")).alias("held"))
        )
        other_tariffs = expr(
            "filter(held, tariff -> exists(tariff.holder_ids, id -> id != subscription_id)).tariff_id"
        )
        main_subscriptions = with_daily_flags(
            get_current_subscriptions(shop.subscriptions, *PRIOR_STATE_COLUMNS), tariffs
        )
        return (
            segment_users.join(
                main_subscriptions.withColumnRenamed("id", "subscription_id"),
                "user_id",
                "left",
            )
            .join(user_tariffs, "user_id", "left")
            .withColumn("other_tariffs", other_tariffs)
            .withColumn("outcome", or_else(self.action.refusal(shop), "applied"))
            .drop("held", "other_tariffs", "billed_daily")
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        return self.action.changes(shop, decisions.filter("outcome = 'applied'"))


def admin_bulk_actions(
    spark: SparkSession,
    data_dir: str,
    *,
    action: str = "activate",
    arguments: Mapping[str, Any] | None = None,
    segment: str = "no_live",
    **options: Unpack[RunOptions],
) -> DataFrame:
    """Apply an admin action to every user in a broadcast segment and return one outcome per user.

    ``action`` is a key of ``ACTIONS`` and ``arguments`` are that action's fields, such as ``{"days": 7}``.
    """
    if action not in ACTIONS:
        raise ValueError(
            f"Unknown action {action!r}; choose one of {', '.join(ACTIONS)}"
        )
    outcomes = BulkAction(ACTIONS[action](**(arguments or {})), segment).run(
        spark, data_dir, **options
    )
    return outcomes.select(
        "user_id", lit(action).alias("action"), "outcome", "subscription_id"
    )
