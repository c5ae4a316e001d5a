"""Detect promo code stacking: many activations by one user within a time window."""

from dataclasses import dataclass
from typing import Unpack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window

from subledger.functions.columns import alias_columns
from subledger.functions.numbers import floor_div
from subledger.functions.times import HOUR, to_epoch_micros, plus_micros
from subledger.operators.joins import filter_by_keys, lookup
from subledger.operators.series import find_event_bursts
from subledger.sources.shop import Shop
from subledger.storage.layouts import Layout
from subledger.storage.scratch import materialize, materialize_counting
from subledger.storage.snapshots import Append, Changes
from subledger.streaming.runner import (
    KeyedTable,
    StreamJob,
    StreamOptions,
    read_history_window,
    multiplex_streams,
    demultiplex_batch,
)

ARCHIVE_TABLE = "activation_archive"
STACKING_FLAGS = KeyedTable(
    "promo_stacking_flags",
    ["activation_id"],
    """
    activation_id bigint, user_id bigint, activated_at timestamp, in_window bigint, lapses_at timestamp""",
)
USER_PERIOD_KEY = ["user_id", "period"]


@dataclass(frozen=True)
class StackingStream(StreamJob):
    """Prefilters activations with per-user sliding window counts, then computes exact counts only for candidates.

    Time is divided into periods of ``window_hours``. Each sliding window covers two periods, so it contains every
    trailing window that ends in the second. Spark keeps one count per user and window until the watermark passes it.
    Exact counts come from an archive partitioned by day, which also covers activations too late for their window.
    """

    least_activations: int
    window_hours: int
    wait_hours: int
    source_table = "promo_activations"
    own_tables = (ARCHIVE_TABLE, STACKING_FLAGS.name)

    @property
    def _span(self) -> int:
        return self.window_hours * HOUR

    def _period(self, timestamp_col: str) -> Column:
        return floor_div(to_epoch_micros(timestamp_col), self._span)

    def _per_window(self, activations: DataFrame, **aggregations: Column) -> DataFrame:
        sliding_window = window(
            "activated_at",
            f"{2 * self.window_hours} hours",
            f"{self.window_hours} hours",
        )
        windows = activations.groupBy("user_id", sliding_window).agg(
            *alias_columns(**aggregations)
        )
        return windows.select(
            "user_id", (self._period("window.start") + 1).alias("period"), *aggregations
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        activations = stream.selectExpr(
            "id AS activation_id", "user_id", "activated_at"
        ).dropna()
        watermarked = activations.withWatermark(
            "activated_at", f"{self.wait_hours} hours"
        )
        return multiplex_streams(
            activation=activations,
            window=self._per_window(watermarked, count=count("*")),
        )

    def absorb(self, shop: Shop, batch: DataFrame, batch_id: int) -> Changes:
        activations, window_counts = demultiplex_batch(batch)
        affected = self._per_window(
            activations,
            since=F.min("activated_at"),
            until=plus_micros(F.max("activated_at"), self._span),
        )
        below_threshold = window_counts.filter(col("count") < self.least_activations)
        candidates, candidate_count = materialize_counting(
            affected.join(below_threshold, USER_PERIOD_KEY, "anti")
        )
        archive_changes = {
            ARCHIVE_TABLE: Append(activations, layout=Layout.by_day("activated_at"))
        }
        if not candidate_count:
            return archive_changes
        return archive_changes | STACKING_FLAGS.upsert(
            shop, self._flags(shop, activations, candidates), batch_id
        )

    def _flags(
        self, shop: Shop, activations: DataFrame, candidates: DataFrame
    ) -> DataFrame:
        """Return the flags that new activations may add or update in the candidate periods. Counts never decrease."""
        candidate_activations = filter_by_keys(activations, candidates, "user_id")
        history = read_history_window(
            shop,
            ARCHIVE_TABLE,
            candidate_activations,
            "user_id",
            "activated_at",
            self._span,
        )
        combined = materialize(candidate_activations.unionByName(history).distinct())
        bursts = find_event_bursts(
            combined, "user_id", "activated_at", self._span, self.least_activations
        )
        with_period = bursts.withColumn("period", self._period("activated_at"))
        affected_bursts = lookup(
            with_period, candidates, USER_PERIOD_KEY, spread="activated_at", how="inner"
        ).filter("activated_at >= since AND activated_at < until")
        flags = lookup(
            combined,
            affected_bursts,
            ["user_id", "activated_at"],
            spread="activation_id",
            how="inner",
        )
        return flags.select(*activations.columns, "in_window", "lapses_at")


def promo_stacking_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    least_activations: int = 5,
    window_hours: int = 24,
    wait_hours: int = 1,
    **options: Unpack[StreamOptions],
) -> DataFrame:
    """Flag activations where a user reaches ``least_activations`` within ``window_hours``, with each flag's expiry.

    Each activation's trailing window includes all activations at its own timestamp and excludes those a full window
    older. Every activation with a user and a timestamp counts, regardless of its code or how late it arrives.
    ``wait_hours`` is the watermark delay, and only controls how long a window's count stays in state after it ends.
    """
    job = StackingStream(least_activations, window_hours, wait_hours)
    return STACKING_FLAGS.read(job.drain(spark, data_dir, **options))
