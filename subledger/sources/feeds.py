"""Parsers for external feeds: panel accounts and traffic, payment gateway callbacks and click events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lower

from subledger.functions.columns import first_matching_label, is_true, alias_columns
from subledger.functions.json_text import unpack_json
from subledger.functions.text import null_if_blank
from subledger.functions.times import parse_iso_timestamp
from subledger.operators.joins import aggregate_per_key

PANEL_FIELDS = {
    "uuid": "string",
    "telegramId": "bigint",
    "email": "string",
    "status": "string",
    "expireAt": "string",
    "trafficLimitBytes": "bigint",
    "usedTrafficBytes": "bigint",
    "hwidDeviceLimit": "int",
    "activeInternalSquads": "array<struct<uuid:string>>",
}

# Lowercase gateway statuses for successful and permanently failed payments.
PAID_STATUSES = ("completed", "confirmed", "paid", "paid_over", "succeeded", "success")
FAILED_STATUSES = (
    "cancel",
    "canceled",
    "cancelled",
    "declined",
    "error",
    "expired",
    "fail",
    "failed",
    "amount_mismatch",
)

# External IDs are only unique within a gateway, so payments need a composite key.
PAYMENT_KEY = ["payment_method", "external_id"]


def parse_panel_records(feed: DataFrame) -> DataFrame:
    """Parse panel payloads into typed columns. ``has_expiry`` distinguishes a malformed expiry from a missing one."""
    return unpack_json(feed, "payload", PANEL_FIELDS, readable_as="is_readable").select(
        "seq",
        "event_name",
        "sent_at",
        "is_readable",
        "email",
        "status",
        col("uuid").alias("panel_uuid"),
        col("telegramId").alias("telegram_id"),
        parse_iso_timestamp("expireAt").alias("expire_at"),
        null_if_blank("expireAt").isNotNull().alias("has_expiry"),
        col("trafficLimitBytes").alias("limit_bytes"),
        col("usedTrafficBytes").alias("used_bytes"),
        col("hwidDeviceLimit").alias("device_limit"),
        expr("coalesce(array_compact(activeInternalSquads.uuid), array())").alias(
            "squads"
        ),
    )


def parse_panel_listing(feed: DataFrame) -> DataFrame:
    """Parse the panel's account listing into typed records, keeping duplicates."""
    return parse_panel_records(feed.filter("event_name = 'listing'"))


def get_usage_reports(samples: DataFrame) -> DataFrame:
    """Return the panel's traffic usage reports. The panel sends duplicates, so apply ``distinct`` before summing."""
    return samples.filter("metric = 'usage' AND byte_count > 0").drop("metric")


def sum_bytes_per_account(usage: DataFrame, group_col: str | Column) -> DataFrame:
    """Deduplicate usage reports and aggregate ``bytes`` and ``last_ts`` by non-null ``panel_uuid`` and ``group_col``."""

    def aggregate_usage(reports: DataFrame) -> DataFrame:
        return (
            reports.distinct()
            .groupBy("panel_uuid", group_col)
            .agg(*alias_columns(bytes=F.sum("byte_count"), last_ts=F.max("ts")))
        )

    return aggregate_per_key(
        usage.filter("panel_uuid IS NOT NULL"), "panel_uuid", aggregate_usage
    )


def payment_state() -> Column:
    """Normalise a callback's ``is_paid`` flag and gateway status to ``paid``, ``cancelled`` or ``pending``."""
    status = lower("status")
    return first_matching_label(
        {
            "paid": col("is_paid") | status.isin(*PAID_STATUSES),
            "cancelled": status.isin(*FAILED_STATUSES),
        },
        otherwise="pending",
    )


def with_purchase_metadata(callbacks: DataFrame) -> DataFrame:
    """Replace the callback metadata with ``purchase_token`` and a non-null ``is_guest_purchase`` flag."""
    parsed_callbacks = unpack_json(
        callbacks, "metadata_json", {"type": "string", "purchase_token": "string"}
    )
    return parsed_callbacks.withColumn(
        "is_guest_purchase", is_true(col("type") == "guest_purchase")
    ).drop("type")


def filter_paid_topups(callbacks: DataFrame) -> DataFrame:
    """Return the callbacks for paid wallet top-ups, excluding guest purchases."""
    return with_purchase_metadata(callbacks.filter(payment_state() == "paid")).filter(
        "NOT is_guest_purchase"
    )


def extract_button_clicks(events: DataFrame) -> DataFrame:
    """Return ``event_id``, ``ts``, ``user_id`` and ``button_id`` for click events that have a button ID."""
    clicks = unpack_json(
        events.filter("event_type = 'click'"), "props", {"k": "string"}
    )
    return clicks.filter("k IS NOT NULL").selectExpr(
        "event_id", "ts", "user_id", "k AS button_id"
    )
