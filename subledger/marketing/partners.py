"""Partner-facing campaign reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, lit

from subledger.functions.numbers import percent
from subledger.functions.times import chart_dates, is_in_chart_window, utc_date
from subledger.operators.joins import broadcast_if_small, lookup
from subledger.operators.merging import union_and_sum, union_by_name
from subledger.operators.ordering import top_per_key
from subledger.operators.series import zero_fill_series
from subledger.referrals.stats import earnings_by_period_columns
from subledger.settings import DEFAULTS, Settings
from subledger.sources.shop import Shop

PARTNER_CAMPAIGN_KEY = ["campaign_id", "partner_user_id"]


def get_partner_campaigns(shop: Shop) -> DataFrame:
    return (
        shop.catalog("campaign")
        .filter("partner_user_id IS NOT NULL")
        .select(PARTNER_CAMPAIGN_KEY)
    )


def get_partner_earnings(shop: Shop) -> DataFrame:
    """Return partners' earnings from their own campaigns."""
    earnings = shop.earnings.withColumnRenamed("user_id", "partner_user_id")
    return earnings.join(
        broadcast_if_small(get_partner_campaigns(shop)), PARTNER_CAMPAIGN_KEY, "semi"
    )


def get_partner_signups(shop: Shop) -> DataFrame:
    """Return registrations for partner campaigns, with ``is_referral`` set if the partner referred the user."""
    signups = shop.registrations.join(
        broadcast_if_small(get_partner_campaigns(shop)), "campaign_id"
    )
    user_referrers = shop.users.selectExpr("id AS user_id", "referred_by_id")
    return lookup(signups, user_referrers, "user_id", spread="id").withColumn(
        "is_referral", expr("referred_by_id <=> partner_user_id")
    )


def summarise_partner_campaigns(shop: Shop) -> DataFrame:
    """Aggregate registrations, referrals and earnings into one row per partner campaign.

    Earnings are retained after a referral relationship is removed, so the conversion rate can exceed 100%.
    """
    earnings = get_partner_earnings(shop).select(
        "campaign_id", "referral_id", *earnings_by_period_columns(shop.settings)
    )
    metrics = union_and_sum(
        get_partner_signups(shop).selectExpr(
            "campaign_id", "1 AS registrations", "int(is_referral) AS referrals"
        ),
        union_and_sum(earnings, by=["campaign_id", "referral_id"])
        .drop("referral_id")
        .withColumn("paid_referrals", lit(1)),
        by=["campaign_id"],
    )
    return (
        get_partner_campaigns(shop)
        .join(metrics, "campaign_id", "left")
        .fillna(0)
        .select(
            *PARTNER_CAMPAIGN_KEY,
            "registrations",
            "referrals",
            "paid_referrals",
            percent("paid_referrals", "referrals", 2).alias("conversion_percent"),
            "earned_kopeks",
            "earned_30d",
            "earned_7d",
            "earned_previous_7d",
        )
    )


def partner_campaign_stats(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report registrations, referrals and earnings for each partner campaign."""
    return summarise_partner_campaigns(Shop.open(spark, data_dir, settings))


def build_partner_daily_series(shop: Shop, days: int) -> DataFrame:
    """Aggregate each partner campaign's daily new referrals and earnings over the ``days`` days before today."""
    activity = union_by_name(
        [
            get_partner_signups(shop)
            .filter("is_referral")
            .selectExpr("campaign_id", "created_at", "1 AS referrals"),
            get_partner_earnings(shop).selectExpr(
                "campaign_id", "created_at", "amount_kopeks AS earned_kopeks"
            ),
        ]
    )
    recent_activity = activity.filter(
        is_in_chart_window("created_at", days, shop.settings)
    ).withColumn("series_date", utc_date("created_at"))
    metrics = union_and_sum(
        recent_activity.drop("created_at"), by=["campaign_id", "series_date"]
    )
    return zero_fill_series(
        metrics,
        ["campaign_id"],
        "series_date",
        chart_dates(days, shop.settings),
        get_partner_campaigns(shop),
    )


def partner_campaign_series(
    spark: SparkSession, data_dir: str, *, days: int = 30, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each partner campaign's daily referrals and earnings, zero-filling days with no activity."""
    return build_partner_daily_series(Shop.open(spark, data_dir, settings), days)


def partner_top_referrals(
    spark: SparkSession, data_dir: str, *, count: int = 5
) -> DataFrame:
    """List the top referrals by partner earnings for each partner campaign."""
    earnings = get_partner_earnings(Shop.open(spark, data_dir))
    totals = earnings.groupBy(*PARTNER_CAMPAIGN_KEY, "referral_id").agg(
        F.sum("amount_kopeks").alias("earned_kopeks")
    )
    return top_per_key(
        totals, PARTNER_CAMPAIGN_KEY, [desc("earned_kopeks"), "referral_id"], count
    )
