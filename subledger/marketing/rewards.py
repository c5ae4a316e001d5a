"""Rewards for campaign signups and completed polls."""

from dataclasses import dataclass
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, expr, lit

from subledger.functions.columns import alias_columns
from subledger.functions.subscriptions import new_subscriptions
from subledger.functions.times import plus_days
from subledger.operators.joins import broadcast_if_small, select_flagged_keys, lookup
from subledger.operators.merging import union_by_name, update
from subledger.payments.books import post_movements
from subledger.plans.steps import RunOptions, Step
from subledger.sources.shop import Shop
from subledger.storage.snapshots import Append, Changes

CLAIM_KEY = ["source", "source_id"]


def _campaign_claims(registrations: DataFrame, campaigns: DataFrame) -> DataFrame:
    signups = registrations.select("id", "campaign_id", "user_id")
    return signups.join(
        broadcast_if_small(campaigns), "campaign_id", "left"
    ).selectExpr(
        "'campaign' AS source",
        "id AS source_id",
        "user_id",
        "bonus_kopeks AS kopeks",
        "bonus_days AS days",
        "bonus_type = 'subscription' AS is_trial",
        """CASE WHEN is_active IS NOT TRUE THEN 'inactive'
                WHEN user_id = partner_user_id THEN 'own_campaign'
                WHEN bonus_type = 'balance' AND bonus_kopeks > 0 THEN 'credited'
                WHEN bonus_type IN ('subscription', 'tariff') AND bonus_days > 0 THEN 'granted'
                ELSE 'no_bonus' END AS due""",
    )


def _poll_claims(responses: DataFrame, polls: DataFrame) -> DataFrame:
    rewards = broadcast_if_small(polls.select("poll_id", "reward_kopeks"))
    return (
        responses.filter("completed_at IS NOT NULL")
        .join(rewards, "poll_id", "left")
        .selectExpr(
            "'poll' AS source",
            "id AS source_id",
            "user_id",
            "reward_kopeks AS kopeks",
            """CASE WHEN coalesce(reward_kopeks, 0) <= 0 THEN 'no_bonus'
                WHEN reward_given THEN 'already_paid'
                ELSE 'credited' END AS due""",
        )
    )


@dataclass(frozen=True)
class RewardGrants(Step):
    """Evaluate every signup and completed poll against the current reward terms.

    Free days are granted only to users without a subscription. Grants are logged in ``granted_rewards``, so later
    runs report those claims as already paid.
    """

    decisions_table = "reward_decisions"

    def decide(self, shop: Shop) -> DataFrame:
        claims = union_by_name(
            [
                _campaign_claims(shop.registrations, shop.catalog("campaign")),
                _poll_claims(shop.table("poll_responses"), shop.catalog("poll")),
            ]
        )
        user_flags = shop.users.selectExpr("id AS user_id", "true AS known").join(
            select_flagged_keys(shop.subscriptions, "subscribed", "user_id"),
            "user_id",
            "left",
        )
        prior_grants = shop.table_or_empty(
            "granted_rewards", "source string, source_id bigint"
        )
        return (
            lookup(claims, user_flags, "user_id", spread="source_id")
            .join(prior_grants.withColumn("paid", lit(True)), CLAIM_KEY, "left")
            .withColumn(
                "outcome",
                expr("""
                CASE WHEN known IS NULL THEN 'unknown_user'
                     WHEN paid THEN 'already_paid'
                     WHEN due = 'granted' AND subscribed THEN 'has_subscription'
                     ELSE due END"""),
            )
            .selectExpr(
                *CLAIM_KEY,
                "user_id",
                "outcome",
                "IF(outcome = 'credited', kopeks, 0) AS amount_kopeks",
                "IF(outcome = 'granted', days, 0) AS bonus_days",
                "is_trial",
            )
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        credits = decisions.filter("outcome = 'credited'").selectExpr(
            "*",
            "IF(source = 'poll', 'poll_reward', 'deposit') AS entry_type",
            # Ledger cleanup matches this description to distinguish campaign bonuses from manual top-ups.
            "IF(source = 'poll', 'Poll reward', 'Бонус за регистрацию по кампании') AS description",
        )
        # Sum a user's bonus days from multiple campaigns into a single subscription.
        grants = (
            decisions.filter("outcome = 'granted'")
            .groupBy("user_id")
            .agg(
                *alias_columns(
                    end_date=plus_days(shop.settings.as_of, F.sum("bonus_days")),
                    is_trial=bool_and("is_trial"),
                )
            )
        )
        paid_polls = credits.filter("source = 'poll'").selectExpr(
            "source_id AS id", "true AS reward_given"
        )
        return {
            **post_movements(shop, credits, CLAIM_KEY),
            "subscriptions": shop.inserted(
                "subscriptions", new_subscriptions(grants, shop.settings), ["user_id"]
            ),
            "poll_responses": update(shop.table("poll_responses"), paid_polls),
            "granted_rewards": Append(
                decisions.filter("outcome IN ('credited', 'granted')").select(CLAIM_KEY)
            ),
        }


def reward_grants(
    spark: SparkSession, data_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Determine and grant the rewards due for campaign signups and completed polls."""
    return RewardGrants().run(spark, data_dir, **options).drop("is_trial")
