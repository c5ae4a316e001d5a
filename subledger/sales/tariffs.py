"""Sales and subscription metrics by tariff."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr

from subledger.functions.columns import alias_columns, indicator, or_else
from subledger.functions.ledger import spend_per_user
from subledger.functions.times import DAY, elapsed_micros, utc_date
from subledger.operators.joins import broadcast_if_small
from subledger.operators.merging import union_and_sum
from subledger.sales.revenue import in_period
from subledger.settings import DEFAULTS, Settings
from subledger.sources.shop import Shop


def count_sales(
    subscriptions: DataFrame, tariffs: DataFrame, days: int | None, settings: Settings
) -> DataFrame:
    """Count paid subscriptions by tariff, by day and tariff, and by duration in days. Missing tariffs are ``Unknown``."""
    duration_days = or_else(
        F.round(elapsed_micros("start_date", "end_date") / DAY).cast("bigint"), 0
    )
    base_aggregates = (
        subscriptions.filter(~col("is_trial") & in_period("created_at", days, settings))
        .groupBy(
            "tariff_id",
            *alias_columns(day=utc_date("created_at"), length=duration_days),
        )
        .count()
        .join(
            broadcast_if_small(
                tariffs.selectExpr("tariff_id", "title", "true AS known")
            ),
            "tariff_id",
            "left",
        )
        .withColumns(
            {
                "tariff": expr("IF(known, string(tariff_id), 'Unknown')"),
                "title": expr("IF(known, title, 'Unknown')"),
            }
        )
    )
    counts_by_grain = base_aggregates.selectExpr(
        "count",
        """stack(3,
        'tariff',     'all',       tariff,         title,
        'day_tariff', string(day), tariff,         title,
        'length',     'all',       string(length), NULL
    ) AS (grain, day_label, bucket, tariff_title)""",
    )
    return counts_by_grain.groupBy("grain", "day_label", "bucket", "tariff_title").agg(
        F.sum("count").alias("sold")
    )


def subscription_sales(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int | None = None,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Count paid subscriptions sold by tariff, duration and day, over the last ``days`` days or all time."""
    shop = Shop.open(spark, data_dir)
    return count_sales(shop.subscriptions, shop.catalog("tariff"), days, settings)


def summarise_tariffs(
    tariffs: DataFrame, subscriptions: DataFrame, ledger: DataFrame, settings: Settings
) -> DataFrame:
    """Return metrics per tariff, including unused ones. A user's total spend counts once for each of their tariffs."""
    is_active = col("status") == "active"
    is_trial = col("is_trial")
    cutoffs = {
        "sold_today": settings.midnight(),
        "sold_7d": settings.ago(days=7),
        "sold_30d": settings.ago(days=30),
    }
    subscribers = (
        subscriptions.filter("tariff_id IS NOT NULL")
        .groupBy("tariff_id", "user_id")
        .agg(
            *alias_columns(
                total_subscriptions=count("*"),
                active_subscriptions=count_if(is_active),
                trial_subscriptions=count_if(is_trial),
                active_users=F.max(indicator(is_active)),
                **{
                    name: count_if(~is_trial & (col("created_at") >= cutoff))
                    for name, cutoff in cutoffs.items()
                },
            )
        )
    )
    user_spend = spend_per_user(ledger).selectExpr(
        "user_id", "spend_kopeks AS subscriber_spend_kopeks"
    )
    metrics = union_and_sum(
        subscribers.join(user_spend, "user_id", "left").drop("user_id"),
        by=["tariff_id"],
    )
    return tariffs.select("tariff_id").join(metrics, "tariff_id", "left").fillna(0)


def tariff_stats(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report subscription counts, recent sales and subscriber spend for each tariff."""
    shop = Shop.open(spark, data_dir)
    return summarise_tariffs(
        shop.catalog("tariff"), shop.subscriptions, shop.ledger, settings
    )
