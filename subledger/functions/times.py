"""Timestamp arithmetic. A day is always 24 hours, and dates are in UTC unless a time zone is given."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_add,
    date_from_unix_date,
    from_utc_timestamp,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    sequence,
    timestamp_micros,
    trunc,
    unix_micros,
    when,
)

from subledger.functions.columns import ColumnOrLiteral, as_column
from subledger.functions.numbers import floor_div
from subledger.settings import Settings

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_DATETIME_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d++)?"
_UTC_OFFSET_PATTERN = r"Z|[+-]\d\d(?::?\d\d)?"
_ISO_TIMESTAMP_PATTERN = rf"^\s*(\d{{4}}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?)({_UTC_OFFSET_PATTERN})?(?:{_UTC_OFFSET_PATTERN})?\s*$"


def to_epoch_micros(timestamp: ColumnOrLiteral) -> Column:
    return unix_micros(as_column(timestamp))


def elapsed_micros(start: ColumnOrLiteral, end: ColumnOrLiteral) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return to_epoch_micros(end) - to_epoch_micros(start)


def full_days_between(start: ColumnOrLiteral, end: ColumnOrLiteral) -> Column:
    """Return the number of days from ``start`` to ``end``, rounded down."""
    return floor_div(elapsed_micros(start, end), DAY).cast("int")


def plus_micros(timestamp: ColumnOrLiteral, micros: ColumnOrLiteral) -> Column:
    return timestamp_micros(to_epoch_micros(timestamp) + as_column(micros))


def plus_days(timestamp: ColumnOrLiteral, days: ColumnOrLiteral) -> Column:
    return plus_micros(timestamp, as_column(days) * DAY)


def utc_date(timestamp: ColumnOrLiteral) -> Column:
    return date_from_unix_date(floor_div(to_epoch_micros(timestamp), DAY).cast("int"))


def utc_month(timestamp: ColumnOrLiteral) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return trunc(utc_date(timestamp), "month")


def utc_hour(timestamp: ColumnOrLiteral) -> Column:
    return floor_div(pmod(to_epoch_micros(timestamp), lit(DAY)), HOUR).cast("int")


def local_date(timestamp: ColumnOrLiteral, time_zone: str) -> Column:
    return utc_date(from_utc_timestamp(as_column(timestamp), time_zone))


def date_range(start_date: date, days: int) -> Column:
    """Return an array of ``days`` consecutive dates beginning at ``start_date``."""
    return sequence(lit(start_date), date_add(lit(start_date), days - 1))


def chart_dates(days: int, settings: Settings) -> Column:
    """Return the chart dates for the last ``days`` days, excluding today because it is incomplete."""
    return date_range(settings.ago(days=days).date(), days)


def is_in_chart_window(
    timestamp: ColumnOrLiteral, days: int, settings: Settings
) -> Column:
    """Check whether a timestamp is before today and at most ``days`` days old, so the first date is partial."""
    return (as_column(timestamp) >= settings.ago(days=days)) & (
        as_column(timestamp) < settings.midnight()
    )


def is_in_last_utc_days(
    timestamp: ColumnOrLiteral, days: int, settings: Settings
) -> Column:
    """Check whether a timestamp falls on one of the last ``days`` UTC dates, including today."""
    return (as_column(timestamp) >= settings.midnight(days - 1)) & (
        as_column(timestamp) < settings.midnight(days_ago=-1)
    )


def parse_iso_timestamp(text: ColumnOrLiteral) -> Column:
    """Parse an ISO 8601 string, returning null if invalid. Assume UTC with no offset; use the first if given two."""
    text = as_column(text)
    local_datetime = (
        regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 1)
        .try_cast("timestamp_ntz")
        .cast("string")
    )
    utc_offset = regexp_replace(
        regexp_extract(text, _ISO_TIMESTAMP_PATTERN, 2), "^$", "Z"
    )
    # Fast path: the two common formats skip regex extraction, which is four times as expensive.
    return (
        when(text.rlike(rf"\A{_DATETIME_PATTERN}(?:Z|[+-]\d\d:\d\d)\z"), text)
        .when(text.rlike(rf"\A{_DATETIME_PATTERN}\z"), concat(text, lit("Z")))
        .otherwise(concat(local_datetime, utc_offset))
        .try_cast("timestamp_ltz")
    )
