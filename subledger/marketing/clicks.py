"""Menu button click analytics by time and by user."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    expr,
    row_number,
    struct,
    weekday,
)

from subledger.functions.columns import alias_columns
from subledger.functions.numbers import percent, trend
from subledger.functions.times import utc_date, utc_hour, full_days_between
from subledger.operators.joins import broadcast_if_small, lookup
from subledger.operators.ordering import top_per_key
from subledger.operators.series import zero_fill_series
from subledger.settings import DEFAULTS, Settings
from subledger.sources.feeds import extract_button_clicks
from subledger.sources.shop import Shop


def _recent_clicks(shop: Shop, days: int) -> DataFrame:
    return extract_button_clicks(
        shop.table("events").filter(col("ts") >= shop.settings.ago(days=days))
    )


def clicks_by_slot(clicks: DataFrame) -> DataFrame:
    """Count each button's clicks by UTC hour and by weekday (Monday = 0), zero-filling empty slots."""
    slot_counts = (
        clicks.groupBy(
            "button_id",
            *alias_columns(hour=utc_hour("ts"), weekday=weekday(utc_date("ts"))),
        )
        .count()
        .unpivot(["button_id", "count"], ["hour", "weekday"], "grain", "slot")
        .groupBy("button_id", struct("grain", "slot").alias("cell"))
        .agg(F.sum("count").alias("click_count"))
    )
    all_slots = expr("""concat(
        transform(sequence(0, 23), slot -> struct('hour' AS grain, slot AS slot)),
        transform(sequence(0, 6), slot -> struct('weekday' AS grain, slot AS slot)))""")
    return zero_fill_series(slot_counts, ["button_id"], "cell", all_slots).select(
        "button_id", "cell.*", "click_count"
    )


def click_profile(
    spark: SparkSession, data_dir: str, *, days: int = 30, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each button's click distribution by hour and by weekday."""
    return clicks_by_slot(_recent_clicks(Shop.open(spark, data_dir, settings), days))


def rank_clickers(clicks: DataFrame, count: int, sequence_length: int) -> DataFrame:
    """Return the top ``count`` users by clicks, each with their most recently clicked buttons, newest first."""
    clicks = clicks.filter("user_id IS NOT NULL")
    click_count_order = [desc("click_count"), "user_id"]
    top_users = (
        clicks.groupBy("user_id")
        .agg(*alias_columns(click_count=F.count("*"), last_click_at=F.max("ts")))
        .orderBy(*click_count_order)
        .limit(count)
        .withColumn("standing", row_number().over(Window.orderBy(*click_count_order)))
    )
    top_user_clicks = lookup(
        clicks, broadcast_if_small(top_users), "user_id", spread="event_id", how="inner"
    )
    recency_order = [desc("ts"), desc("event_id"), "button_id"]
    return (
        top_per_key(top_user_clicks, ["user_id"], recency_order, sequence_length)
        .groupBy("standing", "user_id", "click_count", "last_click_at")
        .agg(
            expr(
                "sort_array(collect_list(struct(place, button_id))).button_id AS recent_buttons"
            )
        )
        .withColumnRenamed("standing", "place")
    )


def top_clickers(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = 30,
    count: int = 10,
    sequence_length: int = 50,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find the most active users and their latest sequence of clicks."""
    return rank_clickers(
        _recent_clicks(Shop.open(spark, data_dir, settings), days),
        count,
        sequence_length,
    )


def compare_click_periods(
    clicks: DataFrame, days: int, settings: Settings
) -> DataFrame:
    """Compare each button's clicks in the last ``days`` days with the previous period of the same length.

    Growth from a zero baseline is reported as 0%.
    ``daily_clicks`` covers the last ``days`` UTC dates, including today, oldest first.
    """
    is_recent = col("ts") >= settings.ago(days=days)
    day_index = full_days_between(settings.midnight(days - 1), "ts")
    change = col("clicks") - col("previous_clicks")
    return (
        clicks.filter(col("ts") >= settings.ago(days=2 * days))
        .groupBy("button_id")
        .agg(
            *alias_columns(
                clicks=count_if(is_recent),
                previous_clicks=count_if(~is_recent),
                daily_clicks=array(
                    *(count_if(day_index == offset) for offset in range(days))
                ),
            )
        )
        .withColumns(
            {
                "change_percent": percent(change, "previous_clicks", 2),
                "trend": trend(change),
            }
        )
    )


def click_trends(
    spark: SparkSession, data_dir: str, *, days: int = 7, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each button's period-over-period click trend (week over week by default)."""
    return compare_click_periods(
        extract_button_clicks(Shop.open(spark, data_dir).table("events")),
        days,
        settings,
    )
