"""Signup conversion funnels and cohort analysis."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, sequence, year

from subledger.functions.columns import first_matching_label, alias_columns, indicator
from subledger.functions.ledger import is_income, is_purchase, absolute_amount
from subledger.functions.numbers import ratio, total
from subledger.functions.times import utc_date, utc_month
from subledger.operators.joins import select_flagged_keys
from subledger.operators.merging import union_and_sum
from subledger.operators.series import zero_fill_series
from subledger.settings import DEFAULTS, Settings
from subledger.sources.shop import Shop

# External login providers, in order of precedence for users who have linked several.
LOGIN_PROVIDERS = ("vk", "yandex", "google", "discord")


def login_provider() -> Column:
    provider_conditions = {
        provider: col(f"{provider}_id").isNotNull() for provider in LOGIN_PROVIDERS
    }
    return first_matching_label(
        {**provider_conditions, "email": col("auth_type") == "email"},
        otherwise="telegram",
    )


def build_daily_funnel(
    users: DataFrame, subscriptions: DataFrame, conversions: DataFrame
) -> DataFrame:
    """Count signups, trials and conversions by login provider and UTC event date."""
    users = users.withColumn("provider", login_provider())
    signup_events = users.select(
        "provider",
        *alias_columns(
            funnel_date=utc_date("created_at"),
            signups=1,
            paid_signups=indicator("has_had_paid_subscription"),
        ),
    )
    trial_events = subscriptions.filter("is_trial").select(
        "user_id", *alias_columns(funnel_date=utc_date("created_at"), trials=1)
    )
    conversion_events = conversions.select(
        "user_id",
        *alias_columns(
            funnel_date=utc_date("converted_at"),
            conversions=1,
            trial_days="trial_duration_days",
            timed=indicator(col("trial_duration_days").isNotNull()),
        ),
    )
    post_signup_metrics = union_and_sum(
        trial_events, conversion_events, by=["user_id", "funnel_date"]
    )
    attributed_metrics = post_signup_metrics.join(
        users.selectExpr("id AS user_id", "provider"), "user_id"
    ).drop("user_id")
    return (
        union_and_sum(signup_events, attributed_metrics, by=["funnel_date", "provider"])
        .filter("funnel_date IS NOT NULL")
        .withColumn("mean_trial_days", ratio("trial_days", "timed"))
        .drop("trial_days", "timed")
    )


def trial_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report signups, trials and conversions by day and login provider."""
    shop = Shop.open(spark, data_dir)
    return build_daily_funnel(shop.users, shop.subscriptions, shop.table("conversions"))


def compute_cohort_value(
    users: DataFrame, registrations: DataFrame, ledger: DataFrame, settings: Settings
) -> DataFrame:
    """Compute monthly payers and income by signup month and channel, from signup through the current month."""
    cohort_keys = ["cohort_month", "channel"]
    current_month = lit(settings.as_of.date().replace(day=1))
    channel = first_matching_label(
        {"campaign": col("registered"), "referral": col("referred_by_id").isNotNull()},
        otherwise="direct",
    )
    cohort_members = (
        users.withColumnRenamed("id", "user_id")
        .join(
            select_flagged_keys(registrations, "registered", "user_id"),
            "user_id",
            "left",
        )
        .select(
            "user_id",
            *alias_columns(cohort_month=utc_month("created_at"), channel=channel),
        )
        .filter(col("cohort_month") <= current_month)
    )
    monthly_user_metrics = (
        ledger.filter(is_purchase() | is_income(settings))
        .groupBy("user_id", utc_month("created_at").alias("month"))
        .agg(
            *alias_columns(
                payers=F.max(indicator(is_purchase())),
                income_kopeks=total(absolute_amount(), is_income(settings)),
            )
        )
    )

    def months_since_signup(month: Column) -> Column:
        return (
            (year(month) - year("cohort_month")) * 12
            + F.month(month)
            - F.month("cohort_month")
        )

    activity = (
        cohort_members.join(monthly_user_metrics, "user_id")
        .filter(col("month").between(col("cohort_month"), current_month))
        .select(
            *cohort_keys,
            months_since_signup(col("month")).alias("month_offset"),
            "payers",
            "income_kopeks",
        )
    )
    metrics = union_and_sum(
        cohort_members.select(*cohort_keys, *alias_columns(month_offset=0, joined=1)),
        activity,
        by=[*cohort_keys, "month_offset"],
    )
    cumulative_window = Window.partitionBy(*cohort_keys).orderBy("month_offset")
    cohort_size = F.sum("joined").over(cumulative_window)
    return zero_fill_series(
        metrics,
        cohort_keys,
        "month_offset",
        sequence(lit(0), months_since_signup(current_month)),
    ).select(
        *cohort_keys,
        "month_offset",
        cohort_size.alias("cohort_users"),
        "payers",
        "income_kopeks",
        (F.sum("income_kopeks").over(cumulative_window) / cohort_size).alias(
            "cumulative_income_per_user"
        ),
    )


def signup_cohort_value(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report payer retention and cumulative income per user for each signup cohort and channel."""
    shop = Shop.open(spark, data_dir)
    return compute_cohort_value(shop.users, shop.registrations, shop.ledger, settings)
