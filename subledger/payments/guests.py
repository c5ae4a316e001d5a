"""Recover stalled guest purchases made on a landing page."""

from dataclasses import dataclass
from typing import Unpack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from subledger.functions.columns import (
    first_matching_label,
    is_true,
    alias_columns,
    or_else,
)
from subledger.operators.joins import lookup
from subledger.operators.merging import update
from subledger.operators.ordering import first_per_key
from subledger.plans.steps import RunOptions, Step
from subledger.settings import Settings
from subledger.sources.feeds import payment_state, with_purchase_metadata
from subledger.sources.shop import Shop
from subledger.storage.snapshots import Changes

# Grace period per status, in minutes, before a purchase is considered stalled.
GRACE_MINUTES = {"pending": 10, "paid": 5, "pending_activation": 10}


@dataclass(frozen=True)
class GuestRecovery(Step):
    """Settle pending purchases that have a paid callback, and retry or fail paid but undelivered purchases.

    Gifts without a recipient and activations without a user require manual action, so they are not retried.
    """

    max_age_hours: int = 24
    max_retries: int = 20
    decisions_table = "guest_recoveries"

    def decide(self, shop: Shop) -> DataFrame:
        join_keys = ["payment_method", "token"]
        paid_callbacks = with_purchase_metadata(
            shop.callbacks.filter(payment_state() == "paid")
        ).selectExpr(
            "payment_method",
            "purchase_token AS token",
            "callback_id",
            "amount_kopeks AS paid_kopeks",
        )
        candidates = (
            shop.table("guest_purchases")
            .withColumns(
                {
                    "unconfirmed": self._unconfirmed(shop.settings),
                    "nudge": self._nudge(shop.settings),
                }
            )
            .filter("unconfirmed OR nudge IS NOT NULL")
        )
        needs_settlement = expr("unconfirmed AND callback_id IS NOT NULL")
        settlement_action = expr(
            "IF(amount_kopeks != paid_kopeks, 'amount_mismatch', 'mark_paid')"
        )
        return (
            lookup(
                candidates,
                first_per_key(paid_callbacks, join_keys, ["callback_id"]),
                join_keys,
                spread="id",
            )
            .select(
                "retry_count",
                *alias_columns(
                    purchase_id="id",
                    action=when(needs_settlement, settlement_action).otherwise(
                        col("nudge")
                    ),
                    callback_id=when(needs_settlement, col("callback_id")),
                ),
            )
            .filter("action IS NOT NULL")
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        action = col("action")
        changes = decisions.select(
            *alias_columns(
                id="purchase_id",
                status=first_matching_label(
                    {
                        "paid": action == "mark_paid",
                        "failed": action.isin("fail", "amount_mismatch"),
                    }
                ),
                paid_at=when(action == "mark_paid", shop.settings.as_of),
                retry_count=when(action == "retry", or_else("retry_count", 0) + 1),
            )
        )
        return {
            "guest_purchases": update(
                shop.table("guest_purchases"), changes, policy="supplied"
            )
        }

    def _unconfirmed(self, settings: Settings) -> Column:
        created_at = col("created_at")
        is_overdue = created_at < settings.ago(minutes=GRACE_MINUTES["pending"])
        return (
            (col("status") == "pending")
            & is_overdue
            & (created_at > settings.ago(hours=self.max_age_hours))
        )

    def _nudge(self, settings: Settings) -> Column:
        """Return the action (``fail`` or ``retry``) for a recently paid, undelivered purchase; null if none applies."""
        status = col("status")
        paid_at = col("paid_at")

        def is_stalled(stage: str) -> Column:
            return (status == stage) & or_else(
                paid_at < settings.ago(minutes=GRACE_MINUTES[stage]), True
            )

        is_missing_recipient = is_true("is_gift") & col("gift_recipient_type").isNull()
        action = first_matching_label(
            {
                "fail": or_else("retry_count", 0) >= self.max_retries,
                "retry": (
                    is_stalled("paid") & ~is_missing_recipient
                    | is_stalled("pending_activation") & col("user_id").isNotNull()
                ),
            }
        )
        is_recent = or_else(paid_at > settings.ago(hours=self.max_age_hours), True)
        return when(status.isin("paid", "pending_activation") & is_recent, action)


def guest_purchase_recovery(
    spark: SparkSession,
    data_dir: str,
    *,
    max_age_hours: int = 24,
    max_retries: int = 20,
    **options: Unpack[RunOptions]
) -> DataFrame:
    """Find guest purchases that were paid but never recorded or delivered, and settle, retry or fail them."""
    recoveries = GuestRecovery(max_age_hours, max_retries).run(
        spark, data_dir, **options
    )
    return recoveries.select("purchase_id", "action", "callback_id")
