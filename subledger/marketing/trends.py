"""First-payment metrics and week-over-week trends for campaigns."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, struct, when

from subledger.functions.columns import alias_columns, indicator, or_else
from subledger.functions.ledger import (
    is_deposit,
    is_purchase,
    absolute_amount,
    is_income_gateway,
)
from subledger.functions.numbers import percent, total
from subledger.operators.joins import broadcast_if_small
from subledger.operators.merging import union_and_sum
from subledger.operators.ordering import nulls_last
from subledger.settings import DEFAULTS, Settings
from subledger.sources.shop import Shop


def _change_percent(current: str, previous: str) -> Column:
    """Return the percentage change, treating growth from zero as 100%."""
    change = percent(col(current) - col(previous), previous, 2)
    return when(col(previous) > 0, change).when(col(current) > 0, 100.0).otherwise(0.0)


def compare_campaign_weeks(shop: Shop) -> DataFrame:
    """Return one row of metrics per campaign, plus a ``scope`` of 'all' that deduplicates users across campaigns.

    A registrant's first payment is their first purchase or their last conversion record, whichever is earlier.
    Revenue is the sum of their deposits through income gateways.
    """
    settings = shop.settings
    created_at = col("created_at")
    this_week = created_at >= settings.ago(days=7)
    last_week = (created_at >= settings.ago(days=14)) & (
        created_at < settings.ago(days=7)
    )
    is_revenue = is_deposit() & is_income_gateway(settings)
    purchase = struct(
        *alias_columns(at=nulls_last("created_at"), id="id", kopeks=absolute_amount())
    )
    user_payments = (
        shop.ledger.filter(is_revenue | is_purchase())
        .groupBy("user_id")
        .agg(
            *alias_columns(
                purchase=F.min(when(is_purchase(), purchase)),
                revenue_kopeks=total("amount_kopeks", is_revenue),
                revenue_7d=total("amount_kopeks", is_revenue & this_week),
                revenue_before=total("amount_kopeks", is_revenue & last_week),
            )
        )
    )
    conversion = struct(
        *alias_columns(
            at=nulls_last("converted_at"),
            id="id",
            kopeks=or_else("first_payment_amount_kopeks", 0),
        )
    )
    conversions = (
        shop.table("conversions")
        .groupBy("user_id")
        .agg(F.max(conversion).alias("conversion"))
    )

    campaigns = shop.catalog("campaign").select("campaign_id")
    registrants = (
        shop.registrations.join(broadcast_if_small(campaigns), "campaign_id", "semi")
        .withColumn("scope", expr("explode(array(string(campaign_id), 'all'))"))
        .groupBy("scope", "user_id")
        .agg(
            *alias_columns(
                registrations=count("*"),
                registrations_7d=count_if(this_week),
                registrations_before=count_if(last_week),
            )
        )
    )
    first_payment = expr(
        "IF(purchase.at < conversion.at OR conversion IS NULL, purchase.kopeks, conversion.kopeks)"
    )
    metrics = union_and_sum(
        registrants.join(user_payments, "user_id", "left")
        .join(conversions, "user_id", "left")
        .withColumns(
            {
                "first_payers": indicator(first_payment.isNotNull()),
                "first_kopeks": first_payment,
            }
        )
        .drop("user_id", "purchase", "conversion"),
        campaigns.selectExpr("string(campaign_id) AS scope"),
        shop.spark.range(1).selectExpr("'all' AS scope"),
        by=["scope"],
    )
    return metrics.select(
        "scope",
        "registrations",
        "first_payers",
        expr("first_kopeks div greatest(first_payers, 1) AS mean_first_kopeks"),
        "revenue_kopeks",
        "registrations_7d",
        "revenue_7d",
        *alias_columns(
            registrations_change_percent=_change_percent(
                "registrations_7d", "registrations_before"
            ),
            revenue_change_percent=_change_percent("revenue_7d", "revenue_before"),
        ),
    )


def campaign_trends(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each campaign's mean first payment and week-over-week change, with totals that count each user once."""
    return compare_campaign_weeks(Shop.open(spark, data_dir, settings))
