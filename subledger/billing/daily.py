"""Billing for daily tariffs."""

from dataclasses import dataclass
from typing import Unpack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from subledger.billing.wallet import apply_charges_in_order, build_wallet_debits
from subledger.functions.columns import first_matching_label, alias_columns, or_else
from subledger.functions.numbers import clamp_min, discounted
from subledger.payments.books import post_movements
from subledger.plans.steps import RunOptions, Step
from subledger.pricing.terms import period_discount, with_buyer, with_tariff
from subledger.settings import Settings
from subledger.sources.shop import Shop
from subledger.storage.snapshots import Changes


def _billing_priority(settings: Settings) -> Column:
    """Return the billing priority: suspended subscriptions first, then recently expired, then active."""
    status = col("status")
    has_funds = col("balance_kopeks") > 0
    cutoff = settings.ago(hours=24)
    return (
        when((status == "disabled") & has_funds, 1)
        .when((status == "expired") & has_funds & (col("updated_at") >= cutoff), 2)
        .when(
            (status == "active") & or_else(col("last_daily_charge_at") < cutoff, True),
            3,
        )
    )


@dataclass(frozen=True)
class DailyBilling(Step):
    """Charges active users one day for each unpaused daily subscription, or suspends it on insufficient funds.

    Only the promo group discount applies, and it can reduce the price to zero. A tariff without a price yields an
    ``error`` outcome and no changes.
    """

    decisions_table = "daily_charges"

    def decide(self, shop: Shop) -> DataFrame:
        unpaused = shop.subscriptions.filter("NOT is_trial AND NOT is_daily_paused")
        daily_subscriptions = with_tariff(
            unpaused, shop.catalog("tariff").filter("is_active AND is_daily")
        )
        daily_price = or_else("tariff.daily_price_kopeks", 0)
        discounted_price = discounted(daily_price, period_discount(1))
        charges = (
            with_buyer(daily_subscriptions, shop)
            .filter("user_status = 'active'")
            .select(
                "user_id",
                "status",
                "end_date",
                "last_daily_charge_at",
                "balance_kopeks",
                *alias_columns(
                    subscription_id="id",
                    stage=_billing_priority(shop.settings),
                    is_priced=daily_price > 0,
                    first_kopeks=discounted_price,
                    later_kopeks=discounted_price,
                ),
            )
            .filter("stage IS NOT NULL")
        )
        charged = expr("is_priced AND (is_paid OR price_kopeks = 0)")
        suspended = col("is_priced") & ~charged
        paid_until = clamp_min("end_date", shop.settings.ahead(days=1))
        return apply_charges_in_order(
            charges, ["stage", "end_date", "subscription_id"]
        ).select(
            "subscription_id",
            "user_id",
            *alias_columns(
                outcome=first_matching_label(
                    {"charged": charged, "suspended": suspended}, otherwise="error"
                ),
                price_kopeks="price_kopeks",
                status=first_matching_label(
                    {"active": charged, "disabled": suspended}, otherwise=col("status")
                ),
                end_date=when(charged, paid_until).otherwise(col("end_date")),
                balance_after="balance_after",
                last_daily_charge_at=when(charged, shop.settings.as_of).otherwise(
                    col("last_daily_charge_at")
                ),
            ),
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        debits = build_wallet_debits(
            decisions.filter("outcome = 'charged'"), "Daily charge"
        )
        subscription_updates = decisions.filter("outcome != 'error'").select(
            "subscription_id", "status", "end_date", "last_daily_charge_at"
        )
        return {
            **post_movements(shop, debits, ["subscription_id"]),
            "subscriptions": shop.updated_subscriptions(subscription_updates),
        }


def daily_billing_run(
    spark: SparkSession, data_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Charge daily tariffs from each user's wallet, resuming funded subscriptions and suspending unfunded ones."""
    return DailyBilling().run(spark, data_dir, **options).drop("last_daily_charge_at")
