"""Advertising campaign performance. Each user is fully attributed to every campaign they registered with."""

from dataclasses import dataclass
from typing import Unpack

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    expr,
    greatest,
    lit,
    row_number,
    when,
)

from subledger.functions.columns import alias_columns, indicator, or_else
from subledger.functions.ledger import (
    is_deposit,
    is_purchase,
    absolute_amount,
    is_income_gateway,
)
from subledger.functions.numbers import floored_mean, percent, total
from subledger.functions.subscriptions import get_live_users
from subledger.functions.times import chart_dates, is_in_chart_window, utc_date
from subledger.operators.joins import broadcast_if_small, lookup
from subledger.operators.merging import union_and_sum
from subledger.operators.ordering import top_per_key
from subledger.operators.series import zero_fill_series
from subledger.plans.steps import RunOptions, Step
from subledger.settings import DEFAULTS, Settings
from subledger.sources.shop import Shop
from subledger.storage.scratch import materialize
from subledger.storage.snapshots import Changes


def get_registrants(registrations: DataFrame) -> DataFrame:
    return registrations.select("campaign_id", "user_id").distinct()


def _is_revenue(settings: Settings) -> Column:
    """Match ledger entries that count as campaign revenue: deposits made through income gateways."""
    return is_deposit() & is_income_gateway(settings)


def _expand_with_referrals(registrants: DataFrame, users: DataFrame) -> DataFrame:
    """Return each campaign's registrants and their direct referrals, deduplicated."""
    referrals = users.filter("referred_by_id IS NOT NULL").selectExpr(
        "id", "referred_by_id AS user_id"
    )
    campaign_referrals = lookup(
        referrals, registrants, "user_id", spread="id", how="inner"
    ).select("campaign_id", "id")
    return registrants.union(campaign_referrals).distinct()


def rank_campaigns(shop: Shop) -> DataFrame:
    """Compute each campaign's funnel metrics over its registrants' full history and rank by revenue.

    The payer count is the larger of two incomplete counts: users with a payment or conversion record,
    and users flagged with ``has_had_paid_subscription``.
    """
    is_revenue = _is_revenue(shop.settings)
    user_metrics = union_and_sum(
        shop.ledger.filter(is_revenue | is_purchase()).select(
            "user_id",
            *alias_columns(
                revenue_kopeks=when(is_revenue, col("amount_kopeks")),
                payments=indicator(is_purchase()),
            ),
        ),
        shop.table("conversions").selectExpr("user_id", "1 AS payments"),
        shop.subscriptions.filter("is_trial").selectExpr("user_id", "1 AS trials"),
        shop.users.filter("has_had_paid_subscription").selectExpr(
            "id AS user_id", "1 AS flagged_payers"
        ),
        by=["user_id"],
    )
    registrants = get_registrants(shop.registrations)
    campaign_metrics = union_and_sum(
        shop.registrations.selectExpr(
            "campaign_id", "1 AS registrations", "balance_bonus_kopeks AS bonus_kopeks"
        ),
        registrants.join(user_metrics, "user_id").selectExpr(
            "campaign_id",
            "revenue_kopeks",
            "flagged_payers",
            "int(payments > 0) AS seen_payers",
            "int(trials > 0) AS trial_users",
        ),
        _expand_with_referrals(registrants, shop.users).selectExpr(
            "campaign_id", "1 AS network_users"
        ),
        by=["campaign_id"],
    )
    payers = greatest("seen_payers", "flagged_payers")
    # This unpartitioned window only processes one row per campaign in the catalog.
    revenue_rank = row_number().over(
        Window.orderBy(desc("revenue_kopeks"), "campaign_id")
    )
    return (
        shop.catalog("campaign")
        .select("campaign_id")
        .join(campaign_metrics, "campaign_id", "left")
        .fillna(0)
        .select(
            "campaign_id",
            revenue_rank.alias("place"),
            "registrations",
            "bonus_kopeks",
            "trial_users",
            payers.alias("payers"),
            "network_users",
            "revenue_kopeks",
            percent(payers, "registrations", 1).alias("conversion_percent"),
            expr("revenue_kopeks div greatest(registrations, 1) AS arpu_kopeks"),
        )
    )


def campaign_funnel(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank advertising campaigns by revenue, with their funnel from registration to payment."""
    return rank_campaigns(Shop.open(spark, data_dir, settings))


@dataclass(frozen=True)
class CampaignSeries(Step):
    """Build a daily time series for each campaign, excluding today, and list its all-time top depositors."""

    days: int
    top_depositors: int
    decisions_table = "campaign_series"

    def decide(self, shop: Shop) -> DataFrame:
        in_window = is_in_chart_window("created_at", self.days, shop.settings)
        is_revenue = _is_revenue(shop.settings)
        series_date = utc_date("created_at").alias("series_date")
        transactions = shop.ledger.filter(
            in_window & (is_revenue | is_purchase())
        ).select(
            "user_id",
            series_date,
            *alias_columns(
                revenue_kopeks=when(is_revenue, col("amount_kopeks")),
                spend_kopeks=when(is_purchase(), absolute_amount()),
            ),
        )
        metrics = union_and_sum(
            shop.registrations.filter(in_window).select(
                "campaign_id", series_date, lit(1).alias("registrations")
            ),
            union_and_sum(transactions, by=["user_id", "series_date"])
            .join(get_registrants(shop.registrations), "user_id")
            .drop("user_id"),
            by=["campaign_id", "series_date"],
        )
        campaigns = shop.catalog("campaign").select("campaign_id")
        return zero_fill_series(
            metrics,
            ["campaign_id"],
            "series_date",
            chart_dates(self.days, shop.settings),
            campaigns,
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        deposits = shop.ledger.filter(_is_revenue(shop.settings)).selectExpr(
            "user_id", "amount_kopeks AS revenue_kopeks"
        )
        depositors = (
            get_registrants(shop.registrations)
            .join(broadcast_if_small(shop.catalog("campaign")), "campaign_id", "semi")
            .join(union_and_sum(deposits, by=["user_id"]), "user_id")
        )
        revenue_order = [desc("revenue_kopeks"), "user_id"]
        return {
            "campaign_top_depositors": top_per_key(
                depositors, ["campaign_id"], revenue_order, self.top_depositors
            )
        }


def campaign_revenue_series(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = 30,
    top_depositors: int = 5,
    **options: Unpack[RunOptions]
) -> DataFrame:
    """Report each campaign's daily registrations, deposits and spend, and write its top depositors."""
    return CampaignSeries(days, top_depositors).run(spark, data_dir, **options)


def summarise_campaign_networks(shop: Shop, top_inviters: int) -> DataFrame:
    """Return each campaign's registrant and referral counts, registrant spend and top inviters."""
    user_metrics = union_and_sum(
        shop.users.selectExpr("referred_by_id AS user_id", "1 AS invited"),
        shop.ledger.filter(is_purchase()).select(
            "user_id", absolute_amount().alias("spend_kopeks")
        ),
        by=["user_id"],
    )
    registrants = materialize(
        get_registrants(shop.registrations).join(user_metrics, "user_id", "left")
    )
    campaign_metrics = registrants.groupBy("campaign_id").agg(
        *alias_columns(
            direct_users=count("*"),
            invited_users=total("invited"),
            payers=count_if(col("spend_kopeks") > 0),
            spend_kopeks=total("spend_kopeks"),
        )
    )
    ranked_inviters = (
        top_per_key(
            registrants.filter("invited > 0"),
            ["campaign_id"],
            [desc("invited"), "user_id"],
            top_inviters,
        )
        .groupBy("campaign_id")
        .agg(
            expr("sort_array(collect_list(struct(place, user_id))).user_id AS leaders")
        )
    )
    return (
        shop.catalog("campaign")
        .select("campaign_id")
        .join(campaign_metrics, "campaign_id", "left")
        .join(ranked_inviters, "campaign_id", "left")
        .fillna(0)
        .select(
            *campaign_metrics.columns,
            *alias_columns(
                payer_percent=percent("payers", "direct_users", 2),
                mean_spend_kopeks=floored_mean("spend_kopeks", "payers"),
                top_inviter_ids=or_else("leaders", array()),
            ),
        )
    )


def campaign_network(
    spark: SparkSession, data_dir: str, *, top_inviters: int = 5
) -> DataFrame:
    """Report each campaign's referral reach and the spend of its paying users."""
    return summarise_campaign_networks(Shop.open(spark, data_dir), top_inviters)


def describe_registrations(shop: Shop) -> DataFrame:
    """Return existing users' registrations and bonuses, enriched with balance, payer flag and subscription status."""
    users = shop.users.selectExpr(
        "id AS user_id", "balance_kopeks", "has_had_paid_subscription"
    ).join(get_live_users(shop.subscriptions, shop.settings), "user_id", "left")
    return lookup(
        shop.registrations, users, "user_id", spread="id", how="inner"
    ).selectExpr(
        "id AS registration_id",
        "campaign_id",
        "user_id",
        "bonus_type",
        "balance_bonus_kopeks",
        "created_at",
        "balance_kopeks",
        "has_had_paid_subscription",
        "is_live IS TRUE AS is_live",
    )


def campaign_registrants(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each campaign's registrants with their bonus, balance and subscription status."""
    return describe_registrations(Shop.open(spark, data_dir, settings))
