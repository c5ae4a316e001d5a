"""Parsers for the text files in ``text_lines``. They operate line by line, so they also support streaming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    split,
    when,
)

from subledger.functions.columns import with_columns_evaluated_once, or_else
from subledger.functions.json_text import unpack_json
from subledger.functions.text import null_if_empty, strip_whitespace

# Patterns for the log messages and metric samples that jobs extract.
LOG_TIME_PATTERN = r"(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)"
REFERRAL_CODE_PATTERN = r"(ref[\p{L}\p{N}_]+)"
START_COMMAND_PATTERN = r"📩 Сообщение от ID:(\d+): /start"
SAVED_PAYLOAD_PATTERN = (
    rf"💾 Сохранен start payload '{REFERRAL_CODE_PATTERN}' для пользователя (\d+)"
)
PAYMENT_PROCESSED_PATTERN = (
    r"Успешно обработан платеж YooKassa ([a-f0-9-]+).*?на (\d++(?:\.\d\d?)?)\d*₽"
)
RECEIPT_ISSUED_PATTERN = r"Чек NaloGO создан для платежа ([a-f0-9-]+): [\p{L}\p{N}_]"
METRIC_SAMPLE_PATTERN = r"^\s*xray_proxy_(latency_ms|status)\{(.*)\}\s+([-+]?\d*\.?\d+(?:[eE][-+]?\d+)?)\s*$"
METRIC_LABEL_PATTERN = r'(\w+)="((?:[^"\\]++|\\.)*+)"'

# Container runtimes prefix each line with "<name> | ". A separator past the maximum length is part of the message.
PREFIX_SEPARATOR = " | "
PREFIX_MAX_LENGTH = 50


def filter_by_file_kind(lines_df: DataFrame, file_kind: str) -> DataFrame:
    return lines_df.filter(col("file_kind") == file_kind)


def _parse_utc_timestamp(timestamp_text: Column) -> Column:
    return concat(timestamp_text, lit("Z")).try_cast("timestamp_ltz")


def _parse_bot_messages(lines_df: DataFrame, substring: str) -> DataFrame:
    """Return bot log messages that contain ``substring`` and start with a valid timestamp, minus the container prefix."""
    prefix_pattern = rf"(?s)\A.{{0,{PREFIX_MAX_LENGTH - len(PREFIX_SEPARATOR)}}}?\Q{PREFIX_SEPARATOR}\E"
    matched_df = filter_by_file_kind(lines_df, "bot").filter(
        col("line_text").contains(substring)
    )
    messages_df = with_columns_evaluated_once(
        matched_df,
        message=regexp_replace(strip_whitespace("line_text"), prefix_pattern, ""),
    )
    parsed_df = with_columns_evaluated_once(
        messages_df,
        logged_at=_parse_utc_timestamp(
            regexp_extract("message", f"^{LOG_TIME_PATTERN}", 1)
        ),
    )
    return parsed_df.filter("logged_at IS NOT NULL")


def parse_start_commands(lines_df: DataFrame) -> DataFrame:
    """Return ``telegram_id`` and ``started_at`` (second precision) for each start command."""
    telegram_id_text = null_if_empty(
        regexp_extract("message", rf"{START_COMMAND_PATTERN}(?U:\s|\z)", 1)
    )
    commands_df = with_columns_evaluated_once(
        _parse_bot_messages(lines_df, "/start"),
        telegram_id=telegram_id_text.try_cast("bigint"),
    )
    return commands_df.filter("telegram_id IS NOT NULL").selectExpr(
        "telegram_id", "logged_at AS started_at"
    )


def parse_referral_clicks(lines_df: DataFrame) -> DataFrame:
    """Return ``line_no``, ``telegram_id``, ``clicked_at`` and ``referral_code`` for each referral link click."""

    def extract_group(command_group: int, payload_group: int) -> Column:
        return coalesce(
            null_if_empty(
                regexp_extract(
                    "message",
                    f"{START_COMMAND_PATTERN} {REFERRAL_CODE_PATTERN}",
                    command_group,
                )
            ),
            null_if_empty(
                regexp_extract("message", SAVED_PAYLOAD_PATTERN, payload_group)
            ),
        )

    clicks_df = with_columns_evaluated_once(
        _parse_bot_messages(lines_df, "ref"),
        telegram_id=extract_group(1, 2).try_cast("bigint"),
        referral_code=regexp_replace(extract_group(2, 1), "^ref_ref", "ref"),
    )
    return clicks_df.filter("telegram_id IS NOT NULL").selectExpr(
        "line_no", "telegram_id", "logged_at AS clicked_at", "referral_code"
    )


def _parse_payment_messages(
    lines_df: DataFrame, message_pattern: str, *group_names: str
) -> DataFrame:
    pattern = f"{LOG_TIME_PATTERN}.*?{message_pattern}"
    group_columns = {
        name: regexp_extract("line_text", pattern, index)
        for index, name in enumerate(group_names, 2)
    }
    matched_df = filter_by_file_kind(lines_df, "payments").filter(
        col("line_text").rlike(message_pattern)
    )
    parsed_df = with_columns_evaluated_once(
        matched_df,
        logged_at=_parse_utc_timestamp(regexp_extract("line_text", pattern, 1)),
        **group_columns,
    )
    return parsed_df.filter("logged_at IS NOT NULL").select(
        "line_no", "logged_at", *group_names
    )


def logged_payments(lines_df: DataFrame) -> DataFrame:
    """Return ``line_no``, ``logged_at``, ``payment_id`` and ``amount_kopeks`` for each processed-payment log line."""
    payments_df = _parse_payment_messages(
        lines_df, PAYMENT_PROCESSED_PATTERN, "payment_id", "roubles"
    )
    kopeks = (col("roubles").try_cast("decimal(18,2)") * 100).cast("bigint")
    return payments_df.withColumn("amount_kopeks", kopeks).drop("roubles")


def parse_logged_receipts(lines_df: DataFrame) -> DataFrame:
    """Return ``line_no``, ``logged_at`` and ``payment_id`` for each log line that reports an issued tax receipt."""
    return _parse_payment_messages(lines_df, RECEIPT_ISSUED_PATTERN, "payment_id")


def parse_tax_receipts(lines_df: DataFrame) -> DataFrame:
    """Parse tax service receipts into ``line_no``, ``receipt_uuid``, exact decimal ``kopeks`` and ``receipt_at``."""
    fields = {
        "receiptUuid": "string",
        "totalAmount": "decimal(30,14)",
        "operationTime": "timestamp",
    }
    return (
        unpack_json(filter_by_file_kind(lines_df, "receipts"), "line_text", fields)
        .filter("receiptUuid != '' AND totalAmount IS NOT NULL")
        .selectExpr(
            "line_no",
            "receiptUuid AS receipt_uuid",
            "totalAmount * 100 AS kopeks",
            "operationTime AS receipt_at",
        )
    )


def parse_metric_samples(lines_df: DataFrame) -> DataFrame:
    """Return one row per valid sample, with its file name, line number, ``metric``, ``value`` and server labels."""
    samples_df = (
        filter_by_file_kind(lines_df, "metrics")
        .filter(col("line_text").rlike(METRIC_SAMPLE_PATTERN))
        .select(
            "file_name",
            "line_no",
            regexp_extract("line_text", METRIC_SAMPLE_PATTERN, 1).alias("metric"),
            regexp_extract("line_text", METRIC_SAMPLE_PATTERN, 2).alias("labels"),
            regexp_extract("line_text", METRIC_SAMPLE_PATTERN, 3)
            .try_cast("double")
            .alias("value"),
        )
    )
    # Reverse the arrays so that a duplicate label resolves to its last occurrence.
    labeled_df = samples_df.withColumns(
        {
            name: reverse(
                regexp_extract_all("labels", lit(METRIC_LABEL_PATTERN), group)
            )
            for name, group in (("keys", 1), ("texts", 2))
        }
    )

    def get_label(key: str) -> Column:
        escaped_value = get("texts", array_position("keys", key).cast("int") - 1)
        return replace(escaped_value, lit('\\"'), lit('"'))

    return labeled_df.select(
        "file_name",
        "line_no",
        "metric",
        "value",
        *(
            or_else(get_label(key), "").alias(key)
            for key in ("address", "instance", "protocol")
        ),
        coalesce(get_label("name"), get_label("address"), lit("")).alias("server_name"),
    )


def _parse_list_entries(lines_df: DataFrame, file_kind: str) -> DataFrame:
    entries_df = filter_by_file_kind(lines_df, file_kind).select(
        "line_no", strip_whitespace("line_text").alias("entry")
    )
    return entries_df.filter("entry != '' AND NOT startswith(entry, '#')")


def parse_blocklist_entries(lines_df: DataFrame) -> DataFrame:
    """Parse blocklist entries into ``line_no``, ``telegram_id`` (null if malformed), ``handle`` and ``reason``."""
    entry = col("entry")
    entry_parts = when(entry.contains("#"), split(entry, "#", 2)).otherwise(
        split(entry, r"(?U)\s", 2)
    )
    parsed_df = _parse_list_entries(lines_df, "blocklist").select(
        "line_no",
        strip_whitespace(entry_parts[0]).try_cast("bigint").alias("telegram_id"),
        strip_whitespace(get(entry_parts, 1)).alias("rest"),
    )
    handle_and_reason_pattern = r"(?sU)^(@\S*)?\s*(.*)"
    return parsed_df.select(
        "line_no",
        "telegram_id",
        null_if_empty(regexp_extract("rest", handle_and_reason_pattern, 1)).alias(
            "handle"
        ),
        null_if_empty(regexp_extract("rest", handle_and_reason_pattern, 2)).alias(
            "reason"
        ),
    )


def parse_disposable_domains(lines_df: DataFrame) -> DataFrame:
    """Return the distinct, lowercased disposable email domains as ``domain``."""
    return (
        _parse_list_entries(lines_df, "domains")
        .select(lower("entry").alias("domain"))
        .distinct()
    )
