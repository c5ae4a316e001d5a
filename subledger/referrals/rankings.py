"""Rankings of the top referrers and of each referrer's top referrals."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit

from subledger.functions.columns import is_true, labels, alias_columns, or_else
from subledger.functions.ledger import is_deposit
from subledger.functions.subscriptions import get_live_users
from subledger.functions.times import full_days_between
from subledger.operators.merging import union_and_sum
from subledger.operators.ordering import top_per_key
from subledger.referrals.stats import get_invited_users, filter_existing_referrers
from subledger.settings import DEFAULTS, Settings
from subledger.sources.shop import Shop

REFERRAL_KEY = ["referrer_id", "referral_id"]
ACTIVE_WITHIN_DAYS = 30


def get_referral_details(shop: Shop) -> DataFrame:
    """Return each referred user with the earnings generated for their referrer, deposits and activity flags."""
    earnings_per_referral = shop.earnings.groupBy(
        col("user_id").alias("referrer_id"), "referral_id"
    ).agg(F.sum("amount_kopeks").alias("earned_kopeks"))
    deposits = (
        shop.ledger.filter(is_deposit())
        .groupBy(col("user_id").alias("referral_id"))
        .agg(
            *alias_columns(deposits=F.count("*"), deposit_kopeks=F.sum("amount_kopeks"))
        )
    )
    live_users = get_live_users(shop.subscriptions, shop.settings).withColumnRenamed(
        "user_id", "referral_id"
    )
    return (
        get_invited_users(shop.users)
        .join(deposits, "referral_id", "left")
        .join(live_users, "referral_id", "left")
        .join(earnings_per_referral, REFERRAL_KEY, "left")
        .select(
            *REFERRAL_KEY,
            *alias_columns(
                **{
                    metric: or_else(metric, 0)
                    for metric in ("earned_kopeks", "deposits", "deposit_kopeks")
                },
                is_live=is_true("is_live"),
                is_active=is_true(
                    full_days_between("last_activity", shop.settings.as_of)
                    <= ACTIVE_WITHIN_DAYS
                ),
                age_days=full_days_between("created_at", shop.settings.as_of),
            ),
        )
    )


def referral_details(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each referrer's referrals with their earnings, deposits, activity and account age."""
    return get_referral_details(Shop.open(spark, data_dir, settings))


def top_referrals(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 10,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List each referrer's top ``count`` referrals by earnings. Referrals with no earnings are ranked too."""
    referrals = get_referral_details(Shop.open(spark, data_dir, settings))
    return top_per_key(
        referrals, ["referrer_id"], [desc("earned_kopeks"), "referral_id"], count
    ).select(
        "referrer_id",
        "place",
        "referral_id",
        "earned_kopeks",
        "deposits",
        "deposit_kopeks",
        "is_live",
        "is_active",
    )


def rank_referrers(
    users: DataFrame, earnings: DataFrame, count: int, settings: Settings
) -> DataFrame:
    """Rank referrers by earnings and by referral count, over all time, 30 and 7 days. The other metric breaks ties."""
    period_filters = {
        f"{days}d": col("created_at") >= settings.ago(days=days) for days in (30, 7)
    }
    horizon = explode(labels({"all": lit(True), **period_filters})).alias("horizon")
    scores = union_and_sum(
        get_invited_users(users).select(
            horizon, "referrer_id", lit(1).alias("invited")
        ),
        earnings.select(
            horizon,
            *alias_columns(referrer_id="user_id", earned_kopeks="amount_kopeks"),
        ),
        by=["horizon", "referrer_id"],
    )
    unpivoted_scores = filter_existing_referrers(scores, users).selectExpr(
        "*",
        """stack(2,
        'earnings',    earned_kopeks, invited,
        'invitations', invited,       earned_kopeks
    ) AS (ranked_by, score, tie_break)""",
    )
    sort_order = [desc("score"), desc("tie_break"), "referrer_id"]
    return top_per_key(
        unpivoted_scores, ["horizon", "ranked_by"], sort_order, count
    ).select("horizon", "ranked_by", "place", "referrer_id", "invited", "earned_kopeks")


def top_referrers(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 10,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List the top referrers by earnings and by referral count, for all time and the last 30 and 7 days."""
    shop = Shop.open(spark, data_dir)
    return rank_referrers(shop.users, shop.earnings, count, settings)
