"""Streaming aggregation of menu button clicks."""

from dataclasses import dataclass
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, unix_seconds

from subledger.functions.columns import alias_columns
from subledger.functions.numbers import total
from subledger.operators.joins import lookup
from subledger.operators.merging import union_by_name
from subledger.sources.feeds import extract_button_clicks
from subledger.sources.shop import Shop
from subledger.storage.scratch import materialize
from subledger.storage.snapshots import Append, Changes
from subledger.streaming.directories import SecondaryIndex
from subledger.streaming.runner import KeyedLog, StreamJob, StreamOptions

COUNT_SCHEMA = "button_id string, clicks bigint, last_click_at timestamp"
CLICKER_SCHEMA = "button_id string, user_id bigint"
BUTTON_USERS = KeyedLog("button_users", ["user_id"])


def _build_user_aliases(shop: Shop) -> DataFrame:
    """Return one row for each id that can identify a user in a click: the Telegram chat id and the user id."""
    return shop.users.selectExpr(
        "id AS user_id", "stack(2, telegram_id, true, id, false) AS (sender, is_chat)"
    )


USER_ALIASES = SecondaryIndex(
    "user_aliases", "sender", ["app_users"], _build_user_aliases
)


def resolve_click_user_ids(clicks: DataFrame, shop: Shop) -> DataFrame:
    """Resolve each click's ``user_id``, either a chat id or a user id, to the canonical user id; null if unknown."""
    sender_clicks = clicks.withColumnRenamed("user_id", "sender")
    preferred_user_id = expr(
        "coalesce(min(IF(is_chat, user_id, NULL)), min(user_id)) AS user_id"
    )
    user_lookup = (
        USER_ALIASES.matching(shop, sender_clicks)
        .groupBy("sender")
        .agg(preferred_user_id)
    )
    return lookup(sender_clicks, user_lookup, "sender", spread="event_id").select(
        clicks.columns
    )


@dataclass(frozen=True)
class ClickStream(StreamJob):
    """Appends the resolved clicks, their counts per button and second, and each button's first-time users.

    Per-second counts give exact totals for any lookback window and as-of time without rescanning the clicks.
    """

    source_table = "events"
    own_tables = (USER_ALIASES.name,)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return extract_button_clicks(stream)

    def absorb(self, shop: Shop, batch: DataFrame, batch_id: int) -> Changes:
        clicks = materialize(resolve_click_user_ids(materialize(batch), shop))
        counts = clicks.groupBy("button_id", unix_seconds("ts").alias("second")).agg(
            *alias_columns(clicks=count("*"), last_click_at=F.max("ts"))
        )
        button_users = clicks.select("button_id", "user_id").dropna().distinct()
        new_button_users = button_users.join(
            BUTTON_USERS.matching(shop, button_users), button_users.columns, "anti"
        )
        return {
            "click_log": Append(clicks),
            "click_counts": Append(counts.drop("second")),
            **USER_ALIASES.filed(shop),
            **BUTTON_USERS.append(shop, new_button_users, batch_id),
        }


def button_stats(shop: Shop) -> DataFrame:
    """Return each button's clicks per lookback window, distinct known users and last click from the stream's tables."""
    settings = shop.settings
    window_starts = {
        "clicks_today": settings.midnight(),
        "clicks_7d": settings.ago(days=7),
        "clicks_30d": settings.ago(days=30),
    }
    combined = union_by_name(
        [
            shop.table_or_empty("click_counts", COUNT_SCHEMA),
            shop.table_or_empty(BUTTON_USERS.name, CLICKER_SCHEMA),
        ]
    )
    return combined.groupBy("button_id").agg(
        *alias_columns(
            clicks_total=total("clicks"),
            **{
                name: total("clicks", col("last_click_at") >= start)
                for name, start in window_starts.items()
            },
            known_users=count("user_id"),
            last_click_at=F.max("last_click_at"),
        )
    )


def click_stats_stream(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Resolve user ids in the click stream and incrementally update per-button click counts."""
    return button_stats(ClickStream().drain(spark, data_dir, **options))
