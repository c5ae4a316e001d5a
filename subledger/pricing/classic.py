"""Quotes for classic plans, which have no tariff and are priced by component: squads, traffic and devices."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    create_map,
    explode,
    expr,
    lit,
    map_from_entries,
    struct,
    when,
)

from subledger.functions.columns import alias_columns, or_else
from subledger.functions.numbers import clamp_min, discounted, percent_of
from subledger.functions.subscriptions import is_live
from subledger.operators.ordering import first_per_key
from subledger.pricing.terms import billed_months, period_discount, with_buyer
from subledger.settings import DEFAULTS, Settings
from subledger.sources.shop import Shop

# Classic price list in kopeks: price by period length in days, and monthly price by traffic quota in GB.
PERIOD_KOPEKS = {
    14: 50_000,
    30: 99_000,
    60: 189_000,
    90: 269_000,
    180: 499_000,
    360: 899_000,
}
TRAFFIC_TIER_KOPEKS = {
    5: 2_000,
    10: 3_500,
    25: 7_000,
    50: 11_000,
    100: 15_000,
    250: 17_000,
    500: 19_000,
    1000: 19_500,
}
UNLIMITED_TRAFFIC_KOPEKS = 20_000
INCLUDED_DEVICES = 1


def _tier_price(traffic_gb: Column) -> Column:
    """Return the price of the smallest tier that covers ``traffic_gb``."""
    price = when(traffic_gb <= 0, 0)
    for tier_gb, kopeks in sorted(TRAFFIC_TIER_KOPEKS.items()):
        price = price.when(traffic_gb <= tier_gb, kopeks)
    return price.otherwise(UNLIMITED_TRAFFIC_KOPEKS)


def monthly_traffic_price() -> Column:
    """Return a subscription's monthly traffic price. The base quota and purchased packs are priced separately."""
    limit = or_else("traffic_limit_gb", 0).cast("bigint")
    purchased = or_else("purchased_traffic_gb", 0)
    return when(limit == 0, UNLIMITED_TRAFFIC_KOPEKS).otherwise(
        _tier_price(limit - purchased) + _tier_price(purchased)
    )


def with_classic_price(
    plans: DataFrame, shop: Shop, periods: Iterable[int]
) -> DataFrame:
    """Return one row per plan and ``period_days``, with the list price, offer discount and final price.

    ``plans`` must include the columns added by ``with_buyer``. The list price is the period price plus monthly
    charges for squads, traffic and devices. Promo group discounts apply to each component before it is multiplied
    by the billed months; the personal offer then applies to the total. Squads missing from the catalog are free,
    and duplicate squads in a plan are charged once per occurrence.
    """
    squads = first_per_key(
        shop.catalog("squad").filter("uuid IS NOT NULL"),
        ["uuid"],
        ["squad_id"],
        ["price_kopeks"],
    )
    squad_prices = squads.agg(
        map_from_entries(collect_list(struct("uuid", "price_kopeks")))
    ).scalar()
    period_prices = create_map(
        *(lit(value) for days in periods for value in (days, PERIOD_KOPEKS[days]))
    )
    components = (
        plans.withColumn("squad_prices", squad_prices)
        .withColumns(
            {
                "squads": expr(
                    "coalesce(aggregate(connected_squads, 0L, (sum, uuid) -> sum + coalesce(squad_prices[uuid], 0)), 0)"
                ),
                "traffic": monthly_traffic_price(),
                "devices": (
                    clamp_min(col("device_limit").cast("bigint") - INCLUDED_DEVICES, 0)
                    * shop.settings.default_device_kopeks
                ),
            }
        )
        .select("*", explode(period_prices).alias("period_days", "period_kopeks"))
    )
    months = billed_months("period_days")
    group_price = discounted(
        "period_kopeks", period_discount("period_days")
    ) + months * (
        discounted("squads", "server_percent")
        + discounted("traffic", "traffic_percent")
        + discounted("devices", "device_percent")
    )
    return components.withColumn("after_group", group_price).select(
        *plans.columns,
        "period_days",
        *alias_columns(
            list_kopeks=col("period_kopeks")
            + months * expr("squads + traffic + devices"),
            offer_discount_kopeks=percent_of("after_group", "offer_percent"),
            final_kopeks=discounted("after_group", "offer_percent"),
        ),
    )


def classic_quotes(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Price the renewal of every classic plan for each period on the price list."""
    shop = Shop.open(spark, data_dir, settings)
    quotes = with_classic_price(
        with_buyer(shop.subscriptions.filter("tariff_id IS NULL"), shop),
        shop,
        PERIOD_KOPEKS,
    )
    return quotes.selectExpr(
        "id AS subscription_id", "period_days", "list_kopeks", "final_kopeks"
    )


def traffic_reset_quotes(
    spark: SparkSession,
    data_dir: str,
    *,
    base_kopeks: int = PERIOD_KOPEKS[30],
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Price a traffic usage reset for each live, paid, metered subscription.

    A reset costs the monthly quota price, with a minimum of ``base_kopeks``.
    """
    metered = (
        Shop.open(spark, data_dir)
        .subscriptions.filter(is_live(settings))
        .filter("NOT is_trial AND traffic_limit_gb > 0")
    )
    return metered.select(
        *alias_columns(
            subscription_id="id",
            quota_kopeks=monthly_traffic_price().cast("bigint"),
            reset_kopeks=clamp_min(monthly_traffic_price(), base_kopeks).cast("bigint"),
        )
    )
