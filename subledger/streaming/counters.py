"""Detect spikes in the panel's traffic counters using expiring state, without storing history."""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Unpack

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    current_timestamp,
    struct,
    timestamp_micros,
    window,
    window_time,
)
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import ExpiredTimerInfo, TimerValues

from subledger.functions.columns import alias_columns
from subledger.functions.numbers import GIB
from subledger.functions.times import HOUR, MINUTE, to_epoch_micros, plus_micros
from subledger.session import ROCKSDB_STATE_CONF
from subledger.sources.shop import Shop
from subledger.storage.snapshots import Append, Changes
from subledger.streaming.runner import StreamJob, StreamOptions

SPIKES = "live_spikes"
SPIKE_FIELDS = "delta_bytes bigint, node_uuid string, alerted boolean"


class SpikeDetector(StatefulProcessor):
    """Tracks each account's last poll and last alert. A timer clears the state ``ttl_micros`` after that poll.

    Times are in microseconds. Expects one row per poll, with no poll arriving before the account's earlier ones.
    """

    def __init__(
        self, spike_bytes: int, poll_micros: int, cooldown_micros: int, ttl_micros: int
    ) -> None:
        self._spike_bytes = spike_bytes
        self._poll = poll_micros
        self._cooldown = cooldown_micros
        self._lapse = ttl_micros

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._account = handle.getValueState(
            "account", "polled_at bigint, reading bigint, alerted_at bigint"
        )

    def handleInputRows(
        self, key: tuple, rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        polled_at, reading, alerted_at = self._account.get() or (None, None, None)
        if polled_at is not None:
            self._handle.deleteTimer(self._timer_millis(polled_at))
        for poll in sorted(rows, key=lambda row: row.polled_at):
            if (
                polled_at == poll.polled_at - self._poll
                and (delta := poll.reading - reading) >= self._spike_bytes
            ):
                if (
                    alerted := alerted_at is None
                    or poll.polled_at - alerted_at > self._cooldown
                ):
                    alerted_at = poll.polled_at
                yield Row(
                    panel_uuid=key[0],
                    polled_at=poll.polled_at,
                    delta_bytes=delta,
                    node_uuid=poll.node,
                    alerted=alerted,
                )
            polled_at, reading = poll.polled_at, poll.reading
        self._account.update((polled_at, reading, alerted_at))
        self._handle.registerTimer(self._timer_millis(polled_at))

    def handleExpiredTimer(
        self, key: tuple, timerValues: TimerValues, expiredTimerInfo: ExpiredTimerInfo
    ) -> Iterator:
        self._account.clear()
        return iter(())

    def _timer_millis(self, polled_at: int) -> int:
        return (polled_at + self._lapse) // 1000


# Serialize the processor by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class LiveSpikeStream(StreamJob):
    """Aggregates readings map-side to one per account and poll before shuffling by account to detect spikes."""

    threshold_gb: float
    poll_minutes: int
    cooldown_minutes: int
    wait_minutes: int
    lapse_hours: int
    source_table = "traffic_samples"
    output_mode = "append"
    required_conf = {
        **ROCKSDB_STATE_CONF,
        "spark.sql.streaming.statefulOperator.allowMultiple": "true",
    }
    own_tables = (SPIKES,)

    def __post_init__(self) -> None:
        if 60 * self.lapse_hours < self.cooldown_minutes + 2 * self.poll_minutes:
            raise ValueError("State has to outlast the cooldown by two polls")

    def prepare(self, stream: DataFrame) -> DataFrame:
        readings = stream.filter("metric = 'counter'").dropna(
            subset=["panel_uuid", "ts", "byte_count"]
        )
        # A single future-dated reading would advance the watermark past all subsequent readings.
        valid_readings = readings.filter(
            plus_micros("ts", -self.wait_minutes * MINUTE) <= current_timestamp()
        )
        polls = (
            valid_readings.withWatermark("ts", f"{self.wait_minutes} minutes")
            .groupBy("panel_uuid", window("ts", f"{self.poll_minutes} minutes"))
            .agg(
                F.max(
                    struct(*alias_columns(reading="byte_count", node="node_uuid"))
                ).alias("highest")
            )
            .select(
                "panel_uuid",
                "highest.*",
                *alias_columns(
                    polled_at=to_epoch_micros("window.start"), due=window_time("window")
                ),
            )
        )
        detector = SpikeDetector(
            round(self.threshold_gb * GIB),
            self.poll_minutes * MINUTE,
            self.cooldown_minutes * MINUTE,
            self.lapse_hours * HOUR,
        )
        spikes = polls.groupBy("panel_uuid").transformWithState(
            detector,
            f"panel_uuid string, polled_at bigint, {SPIKE_FIELDS}",
            "Append",
            "EventTime",
        )
        return spikes.withColumn("polled_at", timestamp_micros("polled_at"))

    def absorb(self, shop: Shop, batch: DataFrame, batch_id: int) -> Changes:
        return {SPIKES: Append(batch)}


def live_spike_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold_gb: float = 5,
    poll_minutes: int = 10,
    cooldown_minutes: int = 60,
    wait_minutes: int = 10,
    lapse_hours: int = 24,
    **options: Unpack[StreamOptions],
) -> DataFrame:
    """Alert on traffic spikes as each poll window closes, evicting state for accounts idle for ``lapse_hours``.

    Each window is evaluated once, using its maximum reading, when the watermark (delayed by ``wait_minutes``) reaches
    its end. A spike is an increase of at least ``threshold_gb`` over the immediately preceding window, and is marked
    ``alerted`` unless the account's last alert was within the cooldown. Readings that arrive after their window has
    closed are dropped, as are those dated more than ``wait_minutes`` ahead of processing time.
    ``traffic_spike_stream`` retains the history needed to include them.
    """
    job = LiveSpikeStream(
        threshold_gb, poll_minutes, cooldown_minutes, wait_minutes, lapse_hours
    )
    updated_shop = job.drain(spark, data_dir, **options)
    return updated_shop.table_or_empty(
        SPIKES, f"panel_uuid string, polled_at timestamp, {SPIKE_FIELDS}"
    )
