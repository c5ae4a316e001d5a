"""Buyer discounts and tariff period pricing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bround, col, expr, struct, when

from subledger.functions.columns import (
    ColumnOrLiteral,
    as_column,
    alias_columns,
    or_else,
)
from subledger.functions.numbers import clamp_min, percent_of
from subledger.operators.joins import broadcast_if_small, lookup
from subledger.settings import Settings
from subledger.sources.shop import Shop

DAYS_PER_MONTH = 30


def billed_months(period_days: ColumnOrLiteral) -> Column:
    """Convert a period in days to billed months, rounded half to even with a minimum of one."""
    return clamp_min(bround(as_column(period_days) / DAYS_PER_MONTH).cast("bigint"), 1)


def period_discount(period_days: ColumnOrLiteral) -> Column:
    """Return the buyer's promo group discount percentage for this period length, or null if there is none."""
    return col("period_discounts")[as_column(period_days)]


def with_buyer(subscriptions: DataFrame, shop: Shop) -> DataFrame:
    """Enrich subscriptions with the user attributes needed for pricing and billing, dropping unknown users.

    Adds ``user_status``, ``balance_kopeks``, the unexpired ``offer_percent`` and the promo group's discounts.
    """
    is_offer_expired = col("promo_offer_discount_expires_at") <= shop.settings.as_of
    buyers = shop.users.select(
        "promo_group_id",
        *alias_columns(
            user_id="id",
            user_status="status",
            balance_kopeks=or_else("balance_kopeks", 0),
            offer_percent=when(is_offer_expired, 0).otherwise(
                col("promo_offer_discount_percent")
            ),
        ),
    )
    groups = shop.catalog("promo_group").select(
        "promo_group_id",
        "period_discounts",
        "server_percent",
        "traffic_percent",
        "device_percent",
        "applies_to_addons",
    )
    enriched = lookup(subscriptions, buyers, "user_id", spread="id", how="inner")
    return enriched.join(broadcast_if_small(groups), "promo_group_id", "left")


def with_tariff(subscriptions: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Inner join subscriptions to tariffs, adding the tariff's fields as a ``tariff`` struct."""
    tariff_structs = tariffs.select("tariff_id", struct("*").alias("tariff"))
    return subscriptions.join(broadcast_if_small(tariff_structs), "tariff_id")


def with_period_price(subscriptions: DataFrame, settings: Settings) -> DataFrame:
    """Price a renewal of ``period_days`` for each subscription. Requires the buyer and tariff columns.

    ``list_kopeks`` is the period price plus the charge for extra devices. Promo group discounts apply to each
    component (``group_discount_kopeks``), the personal offer applies to the remainder (``offer_discount_kopeks``),
    and ``final_kopeks`` is the price after both.
    """
    base_price = expr(
        "coalesce(IF(tariff.is_daily, tariff.daily_price_kopeks, tariff.period_prices[period_days]), 0)"
    )
    device_charge = (
        expr("greatest(bigint(device_limit) - tariff.device_limit, 0)")
        * or_else("tariff.device_price_kopeks", settings.default_device_kopeks)
        * billed_months("period_days")
    )
    group_price = expr("list_kopeks - group_discount_kopeks")
    return (
        subscriptions.withColumns(
            {
                "list_kopeks": base_price + device_charge,
                "group_discount_kopeks": (
                    percent_of(base_price, period_discount("period_days"))
                    + percent_of(device_charge, "device_percent")
                ),
            }
        )
        .withColumn("offer_discount_kopeks", percent_of(group_price, "offer_percent"))
        .withColumn("final_kopeks", group_price - col("offer_discount_kopeks"))
    )
