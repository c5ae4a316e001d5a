"""Quotes for tariff subscriptions: renewals, tariff switches and add-ons."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    explode,
    expr,
    inline,
    isnotnull,
    map_keys,
    rint,
    struct,
    transform,
    when,
)

from subledger.functions.columns import is_true, alias_columns, or_else
from subledger.functions.numbers import clamp_min, discounted, floor_div
from subledger.functions.subscriptions import is_live
from subledger.functions.times import full_days_between
from subledger.pricing.terms import (
    DAYS_PER_MONTH,
    period_discount,
    with_buyer,
    with_period_price,
    with_tariff,
)
from subledger.settings import DEFAULTS, Settings
from subledger.sources.shop import Shop

MIN_ADDON_KOPEKS = 100


def quote_renewals(shop: Shop) -> DataFrame:
    """Price a renewal for every period that a subscription's tariff offers. Daily tariffs offer only one day."""
    subscriptions = with_tariff(
        with_buyer(shop.subscriptions, shop), shop.catalog("tariff")
    )
    periods = expr(
        "explode(IF(tariff.is_daily, array(1), map_keys(tariff.period_prices)))"
    )
    return with_period_price(
        subscriptions.withColumn("period_days", periods), shop.settings
    ).selectExpr(
        "id AS subscription_id",
        "period_days",
        "list_kopeks",
        "group_discount_kopeks",
        "offer_discount_kopeks",
        "final_kopeks",
    )


def tariff_quotes(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Price the renewal of every tariff subscription for each offered period, with stacked discounts."""
    return quote_renewals(Shop.open(spark, data_dir, settings))


def star_quotes(
    spark: SparkSession,
    data_dir: str,
    *,
    star_rate: float = 1.3,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Price every tariff renewal in chat stars, at ``star_rate`` roubles per star.

    Prices are rounded half to even to whole stars, with a minimum of one star even for a free renewal.
    """
    if star_rate <= 0:
        raise ValueError("A star must be worth more than nothing")
    stars = clamp_min(rint(col("final_kopeks") / 100 / star_rate).cast("bigint"), 1)
    return quote_renewals(Shop.open(spark, data_dir, settings)).select(
        "subscription_id",
        "period_days",
        "final_kopeks",
        when(isnotnull("final_kopeks"), stars).alias("stars"),
    )


def _live_paid_subscriptions(shop: Shop, tariffs: DataFrame) -> DataFrame:
    subscriptions = shop.subscriptions.filter(is_live(shop.settings) & ~col("is_trial"))
    days_left = full_days_between(shop.settings.as_of, "end_date")
    return with_tariff(with_buyer(subscriptions, shop), tariffs).withColumn(
        "days_left", days_left
    )


def _nearest_period(periods: Column, days: Column) -> Column:
    return array_min(
        transform(periods, lambda period: array(F.abs(period - days), period))
    )[1]


def quote_switches(shop: Shop) -> DataFrame:
    """Price a switch to every other active tariff for the subscription's remaining days.

    A switch between periodic tariffs costs the difference in daily rates, based on each tariff's shortest period;
    downgrades are not refunded. Periodic to daily costs the first day, daily to periodic costs the new tariff's
    shortest period, and daily to daily is free.
    """
    shortest_period = expr(
        "array_min(filter(map_keys(period_prices), days -> days > 0))"
    )
    tariffs = shop.catalog("tariff").select(
        "tariff_id",
        "is_active",
        *alias_columns(
            is_daily=is_true("is_daily"),
            day_price=or_else("daily_price_kopeks", 0),
            periods=map_keys("period_prices"),
            days=or_else(shortest_period, 1),
            price=or_else(col("period_prices")[shortest_period], 0),
        ),
    )
    active_tariffs = tariffs.filter("is_active").agg(collect_list(struct("*"))).scalar()
    switches = (
        _live_paid_subscriptions(shop, tariffs)
        .withColumn("on_sale", active_tariffs)
        .withColumn("new", explode("on_sale"))
        .filter("new.tariff_id != tariff_id")
    )
    old = col("tariff")
    new = col("new")
    days_left = col("days_left")
    surcharge = floor_div(
        (new.price * old.days - old.price * new.days) * days_left,
        new.days.cast("bigint") * old.days,
    )
    raw_price = (
        when(old.is_daily & new.is_daily, 0)
        .when(new.is_daily, new.day_price)
        .when(old.is_daily, new.price)
        .otherwise(clamp_min(surcharge, 0))
    )
    discount_period = (
        when(new.is_daily, when(days_left == 0, DAYS_PER_MONTH).otherwise(days_left))
        .when(old.is_daily, new.days)
        .otherwise(or_else(_nearest_period(old.periods, days_left), DAYS_PER_MONTH))
    )
    return switches.withColumns(
        {"raw_kopeks": raw_price, "group_percent": period_discount(discount_period)}
    ).select(
        *alias_columns(
            subscription_id="id",
            new_tariff_id=new.tariff_id,
            raw_kopeks="raw_kopeks",
            final_kopeks=discounted(
                discounted("raw_kopeks", "group_percent"), "offer_percent"
            ),
        )
    )


def switch_quotes(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Price switching each live paid subscription to every other active tariff."""
    return quote_switches(Shop.open(spark, data_dir, settings))


def quote_addons(shop: Shop) -> DataFrame:
    """Price an extra device and each traffic pack, prorated over the remaining days with a one-month minimum.

    Promo group discounts apply only if the group covers add-ons. Personal offers never apply.
    """
    addons = expr(
        """concat(
        array(struct('device' AS addon, device_price_kopeks AS price)),
        transform(map_entries(pack_prices), pack -> struct('pack_' || pack.key AS addon, pack.value AS price)))"""
    )
    subscriptions = _live_paid_subscriptions(
        shop, shop.catalog("tariff").select("tariff_id", addons.alias("addons"))
    )
    group_percent = expr(
        "IF(applies_to_addons, IF(addon = 'device', device_percent, traffic_percent), 0)"
    )
    prorated = floor_div(col("monthly_kopeks") * col("charged_days"), DAYS_PER_MONTH)
    final_price = when(
        col("monthly_kopeks") > 0, clamp_min(prorated, MIN_ADDON_KOPEKS)
    ).otherwise(prorated)
    return (
        subscriptions.select("*", inline("tariff.addons"))
        .filter("price IS NOT NULL")
        .select(
            *alias_columns(
                subscription_id="id",
                addon="addon",
                monthly_kopeks=discounted("price", group_percent),
                charged_days=clamp_min("days_left", DAYS_PER_MONTH),
            )
        )
        .withColumn("final_kopeks", final_price)
    )


def addon_quotes(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Price an extra device and each traffic pack, prorated over each subscription's remaining days."""
    return quote_addons(Shop.open(spark, data_dir, settings))
