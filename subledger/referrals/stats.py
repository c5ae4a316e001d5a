"""Performance metrics for referrers and the referral programme."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from subledger.functions.columns import alias_columns, indicator
from subledger.functions.numbers import percent, trend
from subledger.functions.subscriptions import get_live_users
from subledger.functions.times import chart_dates, is_in_chart_window, utc_date
from subledger.operators.merging import union_and_sum, union_by_name
from subledger.operators.series import zero_fill_series
from subledger.settings import DEFAULTS, Settings
from subledger.sources.shop import Shop


def get_invited_users(users: DataFrame) -> DataFrame:
    """Return referred users, renaming ``id`` to ``referral_id`` and ``referred_by_id`` to ``referrer_id``."""
    invited = users.filter("referred_by_id IS NOT NULL")
    return invited.withColumnsRenamed(
        {"id": "referral_id", "referred_by_id": "referrer_id"}
    )


def filter_existing_referrers(df: DataFrame, users: DataFrame) -> DataFrame:
    """Keep the rows whose ``referrer_id`` exists in ``users``. Expects at most a few rows per referrer."""
    return df.join(users.selectExpr("id AS referrer_id"), "referrer_id", "semi")


def earnings_by_period_columns(settings: Settings) -> list[Column]:
    """Return an amount column per period, null outside it: all time, last 30 days, last 7 days and previous 7 days."""
    amount = col("amount_kopeks")
    created_at = col("created_at")
    return alias_columns(
        earned_kopeks=amount,
        earned_30d=when(created_at >= settings.ago(days=30), amount),
        earned_7d=when(created_at >= settings.ago(days=7), amount),
        earned_previous_7d=when(
            (created_at >= settings.ago(days=14)) & (created_at < settings.ago(days=7)),
            amount,
        ),
    )


def summarise_referrers(
    users: DataFrame, subscriptions: DataFrame, earnings: DataFrame, settings: Settings
) -> DataFrame:
    """Return one row of metrics per user with at least one referral or earning."""
    live_users = get_live_users(subscriptions, settings).withColumnRenamed(
        "user_id", "referral_id"
    )
    referrals = (
        get_invited_users(users)
        .join(live_users, "referral_id", "left")
        .select(
            "referrer_id",
            *alias_columns(
                invited=1,
                topped_up=indicator("has_made_first_topup"),
                live=indicator("is_live"),
                invited_30d=indicator(col("created_at") >= settings.ago(days=30)),
            ),
        )
    )
    period_earnings = earnings.select(
        col("user_id").alias("referrer_id"), *earnings_by_period_columns(settings)
    )
    weekly_change = col("earned_7d") - col("earned_previous_7d")
    return filter_existing_referrers(
        union_and_sum(referrals, period_earnings, by=["referrer_id"]), users
    ).select(
        "referrer_id",
        "invited",
        "topped_up",
        "live",
        "invited_30d",
        percent("topped_up", "invited", 2).alias("conversion_percent"),
        "earned_kopeks",
        "earned_30d",
        "earned_7d",
        "earned_previous_7d",
        *alias_columns(
            change_percent=percent(weekly_change, "earned_previous_7d", 2),
            trend=trend(weekly_change),
        ),
    )


def referrer_stats(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each referrer's referral counts, conversion rate, earnings and week-on-week trend."""
    shop = Shop.open(spark, data_dir)
    return summarise_referrers(shop.users, shop.subscriptions, shop.earnings, settings)


def _build_referral_activity(users: DataFrame, earnings: DataFrame) -> DataFrame:
    return union_by_name(
        [
            get_invited_users(users).selectExpr(
                "referrer_id", "created_at", "1 AS invited"
            ),
            earnings.selectExpr(
                "user_id AS referrer_id", "created_at", "amount_kopeks AS earned_kopeks"
            ),
        ]
    )


def _filter_to_series_window(
    activity: DataFrame, days: int, settings: Settings
) -> DataFrame:
    recent = activity.filter(is_in_chart_window("created_at", days, settings))
    return recent.withColumn("series_date", utc_date("created_at")).drop("created_at")


def summarise_daily_activity(
    users: DataFrame, earnings: DataFrame, days: int, settings: Settings
) -> DataFrame:
    """Aggregate daily referrals and earnings per current or former referrer over the ``days`` days before today."""
    activity = _build_referral_activity(users, earnings)
    daily_totals = union_and_sum(
        _filter_to_series_window(activity, days, settings),
        by=["referrer_id", "series_date"],
    )
    referrers = filter_existing_referrers(
        activity.select("referrer_id").distinct(), users
    )
    return zero_fill_series(
        daily_totals,
        ["referrer_id"],
        "series_date",
        chart_dates(days, settings),
        referrers,
    )


def referral_daily_series(
    spark: SparkSession, data_dir: str, *, days: int = 30, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a zero-filled daily time series of referrals and earnings for each referrer."""
    shop = Shop.open(spark, data_dir)
    return summarise_daily_activity(shop.users, shop.earnings, days, settings)


def summarise_program(
    users: DataFrame, earnings: DataFrame, settings: Settings
) -> DataFrame:
    """Aggregate users, referrals and payouts by the referrer's partner status (``pending`` is an open application)."""
    amount = col("amount_kopeks")
    period_starts = {
        "paid_today": settings.midnight(),
        **{f"paid_{days}d": settings.ago(days=days) for days in (7, 30, 365)},
    }
    per_referrer = union_and_sum(
        get_invited_users(users).select(
            "referrer_id",
            *alias_columns(
                referrals=1, paying_referrals=indicator("has_made_first_topup")
            ),
        ),
        earnings.select(
            *alias_columns(
                referrer_id="user_id",
                paid_total=amount,
                **{
                    name: when(col("created_at") >= start, amount)
                    for name, start in period_starts.items()
                },
            )
        ),
        by=["referrer_id"],
    )
    per_user = (
        users.selectExpr("id AS referrer_id", "partner_status", "1 AS user_count")
        .join(per_referrer, "referrer_id", "left")
        .withColumn("referrers", indicator(col("referrals") > 0))
    )
    return union_and_sum(per_user.drop("referrer_id"), by=["partner_status"]).select(
        "partner_status",
        "user_count",
        "referrers",
        "referrals",
        "paying_referrals",
        percent("paying_referrals", "referrals", 2).alias("paying_percent"),
        "paid_total",
        *period_starts,
    )


def referral_program_stats(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise the referral programme, comparing partners with regular referrers."""
    shop = Shop.open(spark, data_dir)
    return summarise_program(shop.users, shop.earnings, settings)


def summarise_program_by_day(
    users: DataFrame, earnings: DataFrame, days: int, settings: Settings
) -> DataFrame:
    """Aggregate daily referrals and earnings over the ``days`` days before today, including unknown referrers."""
    date_spine = users.sparkSession.tvf.explode(chart_dates(days, settings)).toDF(
        "series_date"
    )
    return union_and_sum(
        _filter_to_series_window(
            _build_referral_activity(users, earnings), days, settings
        ).drop("referrer_id"),
        date_spine,
        by=["series_date"],
    )


def referral_program_series(
    spark: SparkSession, data_dir: str, *, days: int = 30, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a zero-filled daily time series of referrals and payouts for the whole programme."""
    shop = Shop.open(spark, data_dir)
    return summarise_program_by_day(shop.users, shop.earnings, days, settings)


def summarise_earnings_by_reason(earnings: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate reward counts and net amounts by referrer and reason."""
    rewards = earnings.select(
        *alias_columns(referrer_id="user_id", reason="reason", rewards=1),
        *earnings_by_period_columns(settings),
    )
    return union_and_sum(rewards, by=["referrer_id", "reason"])


def earnings_by_reason(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down each referrer's earnings by reason, such as first top-ups and commissions."""
    return summarise_earnings_by_reason(Shop.open(spark, data_dir).earnings, settings)
