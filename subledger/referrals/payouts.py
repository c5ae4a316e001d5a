"""Process withdrawal requests for referral earnings."""

from dataclasses import dataclass
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from subledger.billing.wallet import apply_charges_in_order
from subledger.functions.columns import first_matching_label, is_true
from subledger.operators.joins import lookup
from subledger.operators.merging import union_by_name
from subledger.payments.books import post_movements
from subledger.plans.steps import RunOptions, Step
from subledger.referrals.withdrawals import score_fraud_risk
from subledger.sources.shop import Shop
from subledger.storage.scratch import materialize
from subledger.storage.snapshots import Changes


@dataclass(frozen=True)
class PayoutProcessor(Step):
    """Processes each user's pending requests oldest first, null dates last. Only approved requests are applied."""

    decisions_table = "withdrawal_payouts"

    def decide(self, shop: Shop) -> DataFrame:
        pending = materialize(
            shop.table("withdrawals")
            .filter("status = 'pending'")
            .selectExpr(
                "id AS request_id",
                "user_id",
                "amount_kopeks",
                "created_at IS NULL AS is_undated",
                "created_at",
            )
        )
        wallets = shop.matching(
            "app_users", pending.selectExpr("user_id AS id"), "id"
        ).selectExpr("id AS user_id", "coalesce(balance_kopeks, 0) AS balance_kopeks")
        scored_users = wallets.join(
            score_fraud_risk(shop.users, shop.ledger, shop.earnings, shop.settings),
            "user_id",
        )
        requests = materialize(
            lookup(pending, scored_users, "user_id", spread="request_id")
        )

        user_exists = col("risk_level").isNotNull()
        payable = expr("IF(risk_level = 'low', amount_kopeks, 0)")
        charges = requests.filter(user_exists).withColumns(
            {"first_kopeks": payable, "later_kopeks": payable}
        )
        outcome = first_matching_label(
            {
                "unknown_user": ~user_exists,
                "bad_amount": ~is_true(col("amount_kopeks") > 0),
                "held": col("risk_level") != "low",
                "approved": col("is_paid"),
            },
            otherwise="unfunded",
        )
        processed = union_by_name(
            [
                apply_charges_in_order(
                    charges, ["is_undated", "created_at", "request_id"]
                ),
                requests.filter(~user_exists),
            ]
        )
        return processed.select(
            "request_id",
            "user_id",
            "amount_kopeks",
            "risk_level",
            outcome.alias("outcome"),
            "balance_after",
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        approved = decisions.filter("outcome = 'approved'")
        debits = approved.selectExpr(
            "request_id",
            "user_id",
            "'withdrawal' AS entry_type",
            "-amount_kopeks AS amount_kopeks",
            "'Referral withdrawal ' || request_id AS description",
        )
        return {
            **post_movements(shop, debits, ["request_id"]),
            "withdrawals": shop.updated(
                "withdrawals",
                approved.selectExpr("request_id AS id", "outcome AS status"),
            ),
        }


def withdrawal_payout_run(
    spark: SparkSession, data_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Process pending withdrawal requests: hold those from risky users and pay the rest from their wallets.

    A request is held unless the user's ``withdrawal_risk`` level is low. A request that exceeds the remaining balance
    is marked unfunded and skipped, so a later, smaller one can still be paid. Unapproved requests stay pending.
    """
    return PayoutProcessor().run(spark, data_dir, **options)
