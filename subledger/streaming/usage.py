"""Permanent daily traffic totals per account and node."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Unpack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, timestamp_micros, unix_date, window

from subledger.functions.columns import alias_columns, or_else
from subledger.functions.times import to_epoch_micros, utc_date
from subledger.operators.merging import union_by_name
from subledger.sources.feeds import get_usage_reports
from subledger.sources.shop import Shop
from subledger.storage.layouts import Layout
from subledger.storage.snapshots import Append, Changes
from subledger.streaming.runner import (
    StreamJob,
    StreamOptions,
    read_history_window,
    multiplex_streams,
    demultiplex_batch,
)

ACCOUNT_DAY_KEY = ["panel_uuid", "usage_date"]
DAILY_USAGE_KEY = [*ACCOUNT_DAY_KEY, "node_uuid"]
DAILY_USAGE_SCHEMA = """
    panel_uuid string, usage_date date, node_uuid string, total_bytes bigint, reports bigint,
    last_report_at timestamp"""
BOOK = "usage_book"
CORRECTIONS = "usage_corrections"
CLOSED_DAYS = "usage_closed_days"
ARCHIVE = "usage_archive"
MIN_EPOCH_DAY = -(2**31)


def _usage_aggregates(timestamp_col: Column) -> list[Column]:
    return alias_columns(
        total_bytes=F.sum("byte_count"),
        reports=count("*"),
        last_report_at=F.max(timestamp_col),
    )


def aggregate_node_totals(reports: DataFrame) -> DataFrame:
    """Aggregate already deduplicated usage reports by ``DAILY_USAGE_KEY``."""
    return reports.groupBy(
        "panel_uuid", utc_date("ts").alias("usage_date"), "node_uuid"
    ).agg(*_usage_aggregates(col("ts")))


def merge_node_totals(totals: Iterable[DataFrame]) -> DataFrame:
    """Merge partial aggregates from ``aggregate_node_totals`` into one row per key."""
    return (
        union_by_name(totals)
        .groupBy(DAILY_USAGE_KEY)
        .agg(
            *alias_columns(
                total_bytes=F.sum("total_bytes"),
                reports=F.sum("reports"),
                last_report_at=F.max("last_report_at"),
            )
        )
    )


def filter_new_reports(shop: Shop, log_table: str, reports: DataFrame) -> DataFrame:
    """Return the distinct reports that are not already in the day-partitioned ``log_table``."""
    return reports.subtract(
        read_history_window(shop, log_table, reports, "panel_uuid", "ts", 0).select(
            reports.columns
        )
    )


def _aggregate_daily_usage(reports: DataFrame) -> DataFrame:
    return aggregate_node_totals(
        reports.withColumn("node_uuid", or_else("node_uuid", ""))
    )


def _get_last_closed_day(shop: Shop) -> int:
    closed_days = shop.table_or_empty(CLOSED_DAYS, "usage_date date")
    return closed_days.agg(
        or_else(F.max(unix_date("usage_date")), MIN_EPOCH_DAY)
    ).first()[0]


def _list_archived_days_after(shop: Shop, cutoff_day: int) -> set[int]:
    return (
        {day for day in shop.snapshot.tables[ARCHIVE].folders() if day > cutoff_day}
        if shop.has(ARCHIVE)
        else set()
    )


@dataclass(frozen=True)
class DayCloseStream(StreamJob):
    """Aggregates each UTC day in a tumbling window, which Spark emits once and evicts when the watermark passes it.

    Reports are deduplicated within their window, so a report is late only if its whole day is closed. Spark drops
    such reports, but every report is also written to an archive partitioned by day. A late report is looked up in
    its day's partition, and becomes a correction unless it is a duplicate.
    """

    wait_hours: int
    source_table = "traffic_samples"
    output_mode = "append"
    required_conf = {"spark.sql.streaming.statefulOperator.allowMultiple": "true"}
    own_tables = (BOOK, CORRECTIONS, CLOSED_DAYS, ARCHIVE)

    def prepare(self, stream: DataFrame) -> DataFrame:
        reports = get_usage_reports(stream).dropna(subset=["panel_uuid", "ts"])
        closed_totals = (
            reports.withWatermark("ts", f"{self.wait_hours} hours")
            .select(
                "panel_uuid",
                "node_uuid",
                "byte_count",
                *alias_columns(day=window("ts", "1 day"), at=to_epoch_micros("ts")),
            )
            .dropDuplicates()
            .groupBy("panel_uuid", "day", or_else("node_uuid", "").alias("node_uuid"))
            .agg(*_usage_aggregates(timestamp_micros("at")))
            .withColumn("day", utc_date("day.start"))
            .withColumnRenamed("day", "usage_date")
        )
        return multiplex_streams(report=reports, closed=closed_totals)

    def absorb(self, shop: Shop, batch: DataFrame, batch_id: int) -> Changes:
        reports, closed_totals = demultiplex_batch(batch)
        closing_dates = closed_totals.select("usage_date").distinct()
        closing_days = {
            row[0] for row in closing_dates.select(unix_date("usage_date")).collect()
        }
        previous_closed_day = _get_last_closed_day(shop)
        latest_closed_day = max(closing_days | {previous_closed_day})
        report_day = unix_date(utc_date("ts"))

        late_reports = filter_new_reports(
            shop, ARCHIVE, reports.filter(report_day <= previous_closed_day)
        )
        # A day that was empty when the watermark passed it never had a window. This is detected once a later day closes.
        skipped_reports = reports.filter(
            report_day.between(previous_closed_day + 1, latest_closed_day)
            & ~report_day.isin(closing_days)
        )
        if skipped_days := {
            day
            for day in _list_archived_days_after(shop, previous_closed_day)
            - closing_days
            if day < latest_closed_day
        }:
            skipped_reports = skipped_reports.unionByName(
                shop.on_days(ARCHIVE, skipped_days)
            )
        corrections = _aggregate_daily_usage(
            late_reports.unionByName(skipped_reports.distinct())
        )

        daily_layout = Layout.by_day("usage_date")
        batch_id_col = lit(batch_id).cast("bigint")
        return {
            ARCHIVE: Append(reports, layout=Layout.by_day("ts")),
            BOOK: Append(closed_totals, layout=daily_layout),
            CORRECTIONS: Append(
                corrections.withColumn("batch_id", batch_id_col), layout=daily_layout
            ),
            **(
                {
                    CLOSED_DAYS: Append(
                        closing_dates.withColumn("batch_id", batch_id_col)
                    )
                }
                if closing_days
                else {}
            ),
        }


def get_current_daily_usage(shop: Shop) -> DataFrame:
    """Return the totals of closed days with corrections applied, plus the running totals of open days."""
    totals = [
        shop.table_or_empty(name, DAILY_USAGE_SCHEMA) for name in (BOOK, CORRECTIONS)
    ]
    if open_days := _list_archived_days_after(shop, _get_last_closed_day(shop)):
        totals.append(
            _aggregate_daily_usage(shop.on_days(ARCHIVE, open_days).distinct())
        )
    return merge_node_totals(totals)


def usage_day_close_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    wait_hours: int = 6,
    **options: Unpack[StreamOptions],
) -> DataFrame:
    """Maintain daily traffic totals per account and node: close each day once, and correct it for late reports.

    A day is published to ``usage_book`` once a report arrives with an event time ``wait_hours`` past the day's end,
    and is immutable there. Later arrivals go to ``usage_corrections``. Duplicate reports count once, however late,
    and reports without a node use an empty string. The result combines both tables with the days that are still open.
    """
    return get_current_daily_usage(
        DayCloseStream(wait_hours).drain(spark, data_dir, **options)
    )
