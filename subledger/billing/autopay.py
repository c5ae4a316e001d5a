"""Automatic renewal from the wallet, falling back to a saved-card top-up when the balance is insufficient."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Unpack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    bool_or,
    coalesce,
    col,
    expr,
    least,
    lit,
    map_keys,
    nullifzero,
    when,
)

from subledger.billing.wallet import apply_charges_in_order, build_wallet_debits
from subledger.functions.columns import first_matching_label, alias_columns, or_else
from subledger.functions.numbers import clamp_min
from subledger.functions.subscriptions import is_recently_updated_by_panel
from subledger.functions.times import plus_days, full_days_between
from subledger.operators.joins import lookup
from subledger.operators.merging import union_by_name
from subledger.payments.books import append_ledger_entries
from subledger.plans.steps import RunOptions, Step
from subledger.pricing.classic import with_classic_price
from subledger.pricing.terms import (
    DAYS_PER_MONTH,
    with_buyer,
    with_period_price,
    with_tariff,
)
from subledger.settings import Settings
from subledger.sources.shop import Shop
from subledger.storage.snapshots import Append, Changes

DEFAULT_LEAD_DAYS = 3
FAILURE_QUIET_HOURS = 6
REQUEST_KEY = ["subscription_id", "card_id", "charge_date"]


def _renewal_lead_days(max_days: int) -> Column:
    """Return how many days before expiry a subscription becomes due for renewal, capped at ``max_days``."""
    return least(
        or_else(nullifzero("autopay_days_before"), DEFAULT_LEAD_DAYS), lit(max_days)
    )


def _is_recently_expired(settings: Settings, grace_hours: int) -> Column:
    return (col("status") == "expired") & (
        col("end_date") >= settings.ago(hours=grace_hours)
    )


def _price_due_renewals(shop: Shop, is_due: Column, with_classic: bool) -> DataFrame:
    """Price due, non-trial autopay subscriptions for their tariff's shortest period, defaulting to one month."""
    due = shop.subscriptions.filter("autopay_enabled AND NOT is_trial").filter(is_due)
    periodic = with_buyer(
        with_tariff(due, shop.catalog("tariff").filter("is_daily IS NOT TRUE")), shop
    )
    min_period_days = or_else(
        array_min(map_keys("tariff.period_prices")), DAYS_PER_MONTH
    )
    priced_dfs = [
        with_period_price(
            periodic.withColumn("period_days", min_period_days), shop.settings
        )
    ]
    if with_classic:
        priced_dfs.append(
            with_classic_price(
                with_buyer(due.filter("tariff_id IS NULL"), shop),
                shop,
                [DAYS_PER_MONTH],
            )
        )
    return union_by_name(priced_dfs).withColumn("is_classic", col("tariff_id").isNull())


def _apply_renewals_to_users(users: DataFrame, renewed: DataFrame) -> DataFrame:
    """Update user balances after renewals and clear any promo offers that were redeemed."""
    user_updates = renewed.groupBy(col("user_id").alias("id")).agg(
        *alias_columns(
            left_kopeks=F.min("balance_after"), used_offer=bool_or("had_offer")
        )
    )
    updated_users = users.join(user_updates, "id", "left").withColumns(
        {
            "balance_kopeks": coalesce("left_kopeks", "balance_kopeks"),
            "promo_offer_discount_percent": expr(
                "IF(used_offer, 0, promo_offer_discount_percent)"
            ),
            "promo_offer_discount_expires_at": expr(
                "IF(used_offer, NULL, promo_offer_discount_expires_at)"
            ),
        }
    )
    return updated_users.select(users.columns)


def read_failure_notices(shop: Shop) -> DataFrame:
    """Read the insufficient-funds renewal notices queued by previous runs."""
    return shop.table_or_empty(
        "autopay_failure_notices",
        "subscription_id bigint, user_id bigint, sent_at timestamp",
    )


def _build_new_failure_notices(shop: Shop, charges: DataFrame) -> DataFrame:
    recent_notices = read_failure_notices(shop).filter(
        col("sent_at") > shop.settings.ago(hours=FAILURE_QUIET_HOURS)
    )
    unnotified_failures = charges.filter("outcome = 'unfunded'").join(
        recent_notices, "subscription_id", "anti"
    )
    return unnotified_failures.select(
        "subscription_id", "user_id", lit(shop.settings.as_of).alias("sent_at")
    )


@dataclass(frozen=True)
class Autopay(Step):
    """Renews each user's due subscriptions in order of end date, as the wallet balance allows.

    ``with_notices`` also queues a notice for each unfunded renewal and clears the sent reminders of renewed
    subscriptions, so they are sent again at the next expiry. ``with_classic`` adds classic plans to the same queue.
    """

    max_lead_days: int = 3
    grace_hours: int = 2
    with_notices: bool = False
    with_classic: bool = False
    decisions_table = "autopay_charges"

    def decide(self, shop: Shop) -> DataFrame:
        now = shop.settings.as_of
        expires_soon = full_days_between(now, "end_date") <= _renewal_lead_days(
            self.max_lead_days
        )
        is_renewable = (col("status") == "active") | _is_recently_expired(
            shop.settings, self.grace_hours
        )
        is_due = (
            is_renewable & expires_soon & ~is_recently_updated_by_panel(shop.settings)
        )
        charges = _price_due_renewals(shop, is_due, self.with_classic).selectExpr(
            "id AS subscription_id",
            "user_id",
            "end_date",
            "period_days",
            "balance_kopeks",
            "offer_percent",
            "is_classic",
            "final_kopeks AS first_kopeks",
            "final_kopeks + offer_discount_kopeks AS later_kopeks",
        )
        paid = col("is_paid")
        return apply_charges_in_order(charges, ["end_date", "subscription_id"]).select(
            "subscription_id",
            "user_id",
            *alias_columns(
                outcome=first_matching_label(
                    {"renewed": paid, "no_price": col("price_kopeks") <= 0},
                    otherwise="unfunded",
                ),
                price_kopeks="price_kopeks",
                end_date=when(
                    paid, plus_days(clamp_min("end_date", now), "period_days")
                ).otherwise(col("end_date")),
                balance_after="balance_after",
                had_offer=col("offer_percent") > 0,
                is_classic="is_classic",
            ),
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        renewed = decisions.filter("outcome = 'renewed'")
        subscription_updates = renewed.selectExpr(
            "subscription_id", "end_date", "'active' AS status"
        )
        payer_ids = renewed.selectExpr("user_id AS id")
        changes = {
            "ledger_entries": append_ledger_entries(
                shop,
                build_wallet_debits(renewed, "Automatic renewal"),
                ["subscription_id"],
            ),
            "app_users": shop.patched(
                "app_users",
                payer_ids,
                lambda users: _apply_renewals_to_users(users, renewed),
            ),
            "subscriptions": shop.updated_subscriptions(subscription_updates),
        }
        if self.with_notices:
            reminders = shop.table("sent_notifications")
            renewed_ids = renewed.select("subscription_id")
            changes["sent_notifications"] = lookup(
                reminders, renewed_ids, "subscription_id", spread="id", how="anti"
            )
            changes["autopay_failure_notices"] = Append(
                _build_new_failure_notices(shop, decisions)
            )
        return changes


def autopay_run(
    spark: SparkSession, data_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Renew due subscriptions from each user's wallet, applying group discounts and a one-time offer."""
    return Autopay().run(spark, data_dir, **options).drop("had_offer", "is_classic")


@dataclass(frozen=True)
class CardTopups(Step):
    """Requests a top-up from the user's latest active card for each renewal that on its own exceeds the balance.

    By default, cards allow one more day of lead time and a longer grace period than wallet renewals. A subscription
    gets at most one request per card and date.
    """

    max_lead_days: int = 4
    grace_hours: int = 48
    least_topup_kopeks: int = 5_000
    with_classic: bool = False
    decisions_table = "card_topups"

    def decide(self, shop: Shop) -> DataFrame:
        expires_soon = col("end_date") <= plus_days(
            shop.settings.as_of, _renewal_lead_days(self.max_lead_days)
        )
        is_due = (col("status") == "active") & expires_soon | _is_recently_expired(
            shop.settings, self.grace_hours
        )
        unfunded_renewals = (
            _price_due_renewals(shop, is_due, self.with_classic)
            .filter("final_kopeks > greatest(balance_kopeks, 0)")
            .selectExpr(
                "*",
                "id AS subscription_id",
                "final_kopeks - balance_kopeks AS shortfall_kopeks",
            )
        )
        latest_cards = (
            shop.table("saved_cards")
            .filter("is_active")
            .groupBy("user_id")
            .agg(F.max("id").alias("card_id"))
        )
        has_card = col("card_id").isNotNull()
        return lookup(
            unfunded_renewals, latest_cards, "user_id", spread="subscription_id"
        ).select(
            "subscription_id",
            "user_id",
            *alias_columns(
                outcome=when(has_card, "charge").otherwise("no_card"),
                shortfall_kopeks="shortfall_kopeks",
                topup_kopeks=when(
                    has_card, clamp_min("shortfall_kopeks", self.least_topup_kopeks)
                ),
                price_kopeks="final_kopeks",
                balance_after="balance_kopeks",
            ),
            "card_id",
            "is_classic",
            "end_date",
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        existing = shop.table_or_empty(
            "charge_requests",
            "subscription_id bigint, card_id bigint, charge_date date",
        )
        requests = decisions.filter("outcome = 'charge'").withColumn(
            "charge_date", lit(shop.settings.as_of.date())
        )
        new_requests = requests.join(existing, REQUEST_KEY, "anti").select(
            *REQUEST_KEY, "user_id", "topup_kopeks"
        )
        return {"charge_requests": Append(new_requests)}


def card_topup_plan(
    spark: SparkSession, data_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Plan saved-card top-ups for autopay subscriptions whose wallet cannot cover the renewal."""
    topups = CardTopups().run(spark, data_dir, **options)
    return topups.select(
        "subscription_id", "user_id", "outcome", "shortfall_kopeks", "topup_kopeks"
    )


@dataclass(frozen=True)
class AllPlansRenewal(Step):
    """Renews classic and tariff plans, plans top-ups from the updated data, and unions the results of both stages."""

    decisions_table = "renewal_stages"
    stages = {
        "autopay": Autopay(with_classic=True),
        "topup": CardTopups(with_classic=True),
    }

    def earlier_steps(self) -> Sequence[Step]:
        return list(self.stages.values())

    def decide(self, shop: Shop) -> DataFrame:
        dfs = (
            shop.table(step.decisions_table).withColumn("stage", lit(name))
            for name, step in self.stages.items()
        )
        return union_by_name(dfs).select(
            "stage",
            "subscription_id",
            "user_id",
            "is_classic",
            "outcome",
            "price_kopeks",
            "end_date",
            "balance_after",
            "topup_kopeks",
        )


def classic_autopay_run(
    spark: SparkSession, data_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Renew classic and tariff plans using a shared wallet and offer, then plan card top-ups for unfunded renewals."""
    return AllPlansRenewal().run(spark, data_dir, **options)
