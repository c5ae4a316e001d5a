"""Top-up commissions and bonuses for referrers and the users they invite."""

from dataclasses import dataclass
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from subledger.functions.columns import alias_columns
from subledger.functions.ledger import is_deposit, wallet_totals
from subledger.functions.numbers import clamp_min, percent_of
from subledger.marketing.attribution import get_first_touch_campaigns
from subledger.operators.joins import lookup
from subledger.operators.ordering import first_per_key, nulls_last, top_per_key
from subledger.payments.books import post_movements
from subledger.plans.steps import RunOptions, Step
from subledger.settings import Settings
from subledger.sources.shop import Shop
from subledger.storage.snapshots import Changes

FIRST_TOPUP = "referral_first_topup"
LATER_TOPUP = "referral_commission_topup"


def get_commission_rates(users: DataFrame, settings: Settings) -> DataFrame:
    """Return each user's commission ``percent``, keyed by ``referrer_id``."""
    user_rate = col("referral_commission_percent")
    return users.select(
        *alias_columns(
            referrer_id="id",
            percent=when(user_rate.between(0, 100), user_rate).otherwise(
                settings.default_commission_percent
            ),
        )
    )


def get_commission_terms(users: DataFrame, settings: Settings) -> DataFrame:
    """Return ``user_id``, ``referrer_id`` and the referrer's ``percent`` for each user whose referrer exists."""
    invited = users.filter("referred_by_id IS NOT NULL").selectExpr(
        "id AS user_id", "referred_by_id AS referrer_id"
    )
    return lookup(
        invited,
        get_commission_rates(users, settings),
        "referrer_id",
        spread="user_id",
        how="inner",
    )


@dataclass(frozen=True)
class Commissions(Step):
    """Recomputes commissions over the full ledger using the current terms.

    Each gateway top-up earns the referrer a percentage. A user's first top-up that meets the minimum also earns
    both parties a fixed bonus. Some of these amounts have already been paid, so results go to separate tables and
    wallets are not updated. ``max_commissions`` caps how many of a user's other top-ups earn a commission.
    """

    max_commissions: int | None = None
    decisions_table = "commissions"

    def decide(self, shop: Shop) -> DataFrame:
        settings = shop.settings
        topups = (
            shop.ledger.filter(is_deposit())
            .filter("amount_kopeks > 0 AND payment_method NOT IN ('manual', 'balance')")
            .selectExpr("id AS ledger_id", "user_id", "amount_kopeks", "created_at")
        )
        qualifying = topups.filter(
            col("amount_kopeks") >= settings.first_topup_minimum_kopeks
        )
        first_topups = first_per_key(
            qualifying,
            ["user_id"],
            [nulls_last("created_at"), "ledger_id"],
            ["ledger_id"],
        )
        terms = (
            get_commission_terms(shop.users, settings)
            .join(
                first_topups.withColumnRenamed("ledger_id", "first_id"),
                "user_id",
                "left",
            )
            .join(get_first_touch_campaigns(shop.registrations), "user_id", "left")
        )
        is_first = col("ledger_id") == col("first_id")
        referrer_bonus = when(is_first, settings.inviter_bonus_kopeks).otherwise(0)
        commissions = (
            lookup(topups, terms, "user_id", spread="ledger_id", how="inner")
            .select(
                "ledger_id",
                "user_id",
                "referrer_id",
                *alias_columns(
                    reason=when(is_first, FIRST_TOPUP).otherwise(LATER_TOPUP),
                    referrer_kopeks=percent_of("amount_kopeks", "percent")
                    + referrer_bonus,
                    bonus_kopeks=when(is_first, settings.invitee_bonus_kopeks)
                    .otherwise(0)
                    .cast("bigint"),
                ),
                "campaign_id",
                "created_at",
            )
            .filter("referrer_kopeks > 0")
        )
        if self.max_commissions is None:
            return commissions
        recurring = commissions.filter(col("reason") == LATER_TOPUP)
        oldest_first = [nulls_last("created_at"), "ledger_id"]
        capped_recurring = top_per_key(
            recurring, ["user_id"], oldest_first, self.max_commissions
        ).drop("place")
        return commissions.filter(col("reason") == FIRST_TOPUP).unionByName(
            capped_recurring
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        credits = decisions.selectExpr(
            "stack(2, referrer_id, referrer_kopeks, user_id, bonus_kopeks) AS (user_id, amount_kopeks)"
        )
        return {
            "commission_earnings": decisions.selectExpr(
                "ledger_id",
                "referrer_id AS user_id",
                "user_id AS referral_id",
                "referrer_kopeks AS amount_kopeks",
                "reason",
                "campaign_id",
                "created_at",
            ),
            "commission_wallet_credits": wallet_totals(
                credits.filter("amount_kopeks > 0")
            ),
        }


def referral_commissions(
    spark: SparkSession,
    data_dir: str,
    *,
    max_commissions: int | None = None,
    **options: Unpack[RunOptions]
) -> DataFrame:
    """Compute the commission and first-top-up bonuses owed on every top-up by an invited user."""
    return (
        Commissions(max_commissions).run(spark, data_dir, **options).drop("created_at")
    )


@dataclass(frozen=True)
class BonusRepair(Step):
    """Backfills bonuses for invited users whose earliest deposit qualified but has no first-top-up earning.

    The referrer receives the larger of the fixed bonus and the commission, not their sum.
    """

    decisions_table = "repaired_bonuses"

    def decide(self, shop: Shop) -> DataFrame:
        settings = shop.settings
        deposits = shop.ledger.filter("entry_type = 'deposit'")
        first_deposits = first_per_key(
            deposits, ["user_id"], [nulls_last("created_at"), "id"], ["amount_kopeks"]
        )
        paid_bonuses = shop.earnings.filter(col("reason") == FIRST_TOPUP).selectExpr(
            "referral_id AS user_id", "user_id AS referrer_id"
        )
        return (
            get_commission_terms(shop.users, settings)
            .join(paid_bonuses.distinct(), ["user_id", "referrer_id"], "anti")
            .join(
                first_deposits.filter(
                    col("amount_kopeks") >= settings.first_topup_minimum_kopeks
                ),
                "user_id",
            )
            .select(
                "user_id",
                "referrer_id",
                *alias_columns(
                    first_deposit_kopeks="amount_kopeks",
                    user_bonus_kopeks=lit(settings.invitee_bonus_kopeks).cast("bigint"),
                    referrer_bonus_kopeks=clamp_min(
                        percent_of("amount_kopeks", "percent"),
                        settings.inviter_bonus_kopeks,
                    ),
                ),
            )
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        earnings = decisions.select(
            *alias_columns(
                user_id="referrer_id",
                referral_id="user_id",
                amount_kopeks="referrer_bonus_kopeks",
                reason=lit(FIRST_TOPUP),
                created_at=shop.settings.as_of,
            )
        )
        rewards = decisions.withColumnRenamed("user_id", "referral_id").selectExpr(
            "referral_id",
            "'referral_reward' AS entry_type",
            """stack(2,
                referral_id, user_bonus_kopeks,     'Restored referral bonus for the first top-up',
                referrer_id, referrer_bonus_kopeks, 'Restored referral bonus for inviting user ' || referral_id
            ) AS (user_id, amount_kopeks, description)""",
        )
        movements = rewards.withColumn("is_first_topup", expr("user_id = referral_id"))
        return {
            **post_movements(shop, movements, ["referral_id", "description"]),
            "referral_earnings": shop.inserted(
                "referral_earnings", earnings, ["referral_id"]
            ),
        }


def referral_bonus_repair(
    spark: SparkSession, data_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Find unpaid first-top-up bonuses and post them for both the user and the referrer."""
    return BonusRepair().run(spark, data_dir, **options)
