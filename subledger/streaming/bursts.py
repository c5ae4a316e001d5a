"""Detect chats that send bursts of start commands to the bot."""

from dataclasses import dataclass
from functools import partial
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from subledger.functions.columns import alias_columns
from subledger.functions.times import SECOND
from subledger.operators.merging import union_and_sum, union_by_name
from subledger.operators.series import trailing_sum
from subledger.sources.logs import parse_start_commands
from subledger.sources.shop import Shop
from subledger.storage.layouts import Layout
from subledger.storage.scratch import materialize
from subledger.storage.snapshots import Append, Changes
from subledger.streaming.retention import apply_retention
from subledger.streaming.runner import (
    KeyedTable,
    StreamJob,
    StreamOptions,
    read_history_window,
)

CHAT_STARTS = KeyedTable(
    "chat_starts",
    ["telegram_id"],
    "telegram_id bigint, first_flagged_at timestamp, peak_burst bigint, starts bigint",
)


@dataclass(frozen=True)
class BurstStream(StreamJob):
    """Merges each chat's metrics with the stored ones by min, max and sum, as new rows can only increase a burst."""

    least_burst: int
    window_seconds: int
    keep_days: int | None = None
    source_table = "text_lines"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_start_commands(stream)

    def absorb(self, shop: Shop, batch: DataFrame, batch_id: int) -> Changes:
        count_bursts = partial(self._count, shop, batch_id=batch_id)
        window_micros = self.window_seconds * SECOND
        return apply_retention(
            shop,
            batch,
            count_bursts,
            log="start_log",
            instant="started_at",
            keep_days=self.keep_days,
            reach=window_micros,
        )

    def _count(self, shop: Shop, batch: DataFrame, batch_id: int) -> Changes:
        new_counts = materialize(batch.groupBy("telegram_id", "started_at").count())
        history = read_history_window(
            shop,
            "start_log",
            new_counts,
            "telegram_id",
            "started_at",
            self.window_seconds * SECOND,
        )
        counts = union_and_sum(
            new_counts.withColumn("starts", col("count")),
            history,
            by=["telegram_id", "started_at"],
        )
        bursts = trailing_sum(
            counts, ["telegram_id"], "started_at", "count", self.window_seconds, "burst"
        )
        batch_stats = bursts.select(
            "telegram_id",
            "starts",
            *alias_columns(
                peak_burst="burst",
                first_flagged_at=when(
                    col("burst") >= self.least_burst, col("started_at")
                ),
            ),
        )
        existing_stats = CHAT_STARTS.matching(shop, new_counts)
        merged_stats = (
            union_by_name([batch_stats, existing_stats])
            .groupBy("telegram_id")
            .agg(
                *alias_columns(
                    first_flagged_at=F.min("first_flagged_at"),
                    peak_burst=F.max("peak_burst"),
                    starts=F.sum("starts"),
                )
            )
        )
        log_append = Append(new_counts, layout=Layout.by_day("started_at"))
        return {
            "start_log": log_append,
            **CHAT_STARTS.upsert(shop, merged_stats, batch_id),
        }


def start_burst_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    least_burst: int = 3,
    window_seconds: int = 60,
    keep_days: int | None = None,
    **options: Unpack[StreamOptions],
) -> DataFrame:
    """Flag chats in the bot's log that send at least ``least_burst`` start commands within ``window_seconds``.

    If ``keep_days`` is set, older commands expire, and any that arrive past retention go to ``start_log_overdue``.
    """
    updated_shop = BurstStream(least_burst, window_seconds, keep_days).drain(
        spark, data_dir, **options
    )
    return CHAT_STARTS.read(updated_shop).filter("first_flagged_at IS NOT NULL")
