"""First-touch and last-touch campaign attribution."""

from dataclasses import dataclass
from typing import Unpack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, max_by, min_by, struct

from subledger.functions.columns import is_true, alias_columns, or_else
from subledger.functions.numbers import total
from subledger.functions.subscriptions import get_live_users
from subledger.operators.joins import lookup
from subledger.operators.ordering import nulls_last
from subledger.plans.steps import RunOptions, Step
from subledger.sources.shop import Shop
from subledger.storage.snapshots import Changes


def _first_touch() -> Column:
    return min_by("campaign_id", struct(nulls_last("created_at"), "id"))


def get_first_touch_campaigns(registrations: DataFrame) -> DataFrame:
    """Return the ``campaign_id`` of the earliest registration for each ``user_id``."""
    return registrations.groupBy("user_id").agg(_first_touch().alias("campaign_id"))


@dataclass(frozen=True)
class Attribution(Step):
    """Find each user's first-touch and last-touch campaigns.

    Referral earnings without a campaign are backfilled with the referred user's first-touch campaign.
    """

    decisions_table = "campaign_attribution"

    def decide(self, shop: Shop) -> DataFrame:
        touches = shop.registrations.groupBy("user_id").agg(
            *alias_columns(
                touches=count("*"),
                first_campaign_id=_first_touch(),
                last_campaign_id=max_by("campaign_id", struct("created_at", "id")),
                bonus_kopeks=total("balance_bonus_kopeks"),
            )
        )
        unattributed_earnings = (
            shop.earnings.filter("campaign_id IS NULL")
            .groupBy(col("referral_id").alias("user_id"))
            .agg(*alias_columns(earnings=count("*"), kopeks=F.sum("amount_kopeks")))
        )
        return (
            touches.join(
                shop.users.selectExpr("id AS user_id", "has_had_paid_subscription"),
                "user_id",
            )
            .join(get_live_users(shop.subscriptions, shop.settings), "user_id", "left")
            .join(unattributed_earnings, "user_id", "left")
            .select(
                *touches.columns,
                "has_had_paid_subscription",
                *alias_columns(
                    is_live=is_true("is_live"),
                    backfilled_earnings=or_else("earnings", 0),
                    backfilled_kopeks=or_else("kopeks", 0),
                ),
            )
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        first_touches = decisions.filter("backfilled_earnings > 0").selectExpr(
            "user_id AS referral_id", "first_campaign_id"
        )
        backfilled = lookup(
            shop.earnings, first_touches, "referral_id", spread="id"
        ).withColumn("campaign_id", coalesce("campaign_id", "first_campaign_id"))
        return {"referral_earnings": backfilled.select(shop.earnings.columns)}


def campaign_attribution(
    spark: SparkSession, data_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Attribute users to their first-touch and last-touch campaigns, and backfill missing campaign IDs on earnings."""
    return Attribution().run(spark, data_dir, **options)
