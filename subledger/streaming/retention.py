"""Retention for a stream's date-partitioned logs, to keep its history bounded."""

import math
from collections.abc import Callable
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from subledger.functions.columns import is_true
from subledger.functions.times import DAY, utc_date
from subledger.sources.shop import Shop
from subledger.storage.snapshots import Append, Changes

EPOCH = date(1970, 1, 1)


def retention_table_names(log: str) -> tuple[str, str]:
    """Return the table names for a log's retention cutoff date and for rows that arrived past retention."""
    return f"{log}_horizon", f"{log}_overdue"


def apply_retention(
    shop: Shop,
    batch: DataFrame,
    process_batch: Callable[[DataFrame], Changes],
    *,
    log: str,
    instant: str,
    keep_days: int | None,
    reach: int = 0,
) -> Changes:
    """Run ``process_batch`` on rows from ``keep_days`` UTC days before ``as_of`` onward, and expire older partitions.

    Older rows can no longer be deduplicated or compared with adjacent rows, so they go to ``<log>_overdue`` rather
    than produce incorrect results. Each daily table that ``process_batch`` appends to retains an extra ``reach`` of
    history for lookbacks that cross the cutoff. The cutoff is based on ``as_of`` rather than event time, so a
    future-dated row cannot expire history. It never moves back, even if a later call extends or disables retention.

    Expiry is metadata-only: no data is read or deleted, and the new snapshot just omits the expired partitions.
    """
    if keep_days is not None and keep_days < 0:
        raise ValueError("keep_days cannot be negative")
    cutoff_table, overdue_table = retention_table_names(log)
    stored_cutoff = (
        shop.table(cutoff_table).first().first_date if shop.has(cutoff_table) else None
    )
    requested_cutoff = (
        None if keep_days is None else shop.settings.midnight(keep_days).date()
    )
    cutoff = max(filter(None, (stored_cutoff, requested_cutoff)), default=None)
    if cutoff is None:
        return process_batch(batch)

    is_overdue = is_true(utc_date(instant) < cutoff)
    first_day = (cutoff - EPOCH).days - math.ceil(reach / DAY)
    changes = process_batch(batch.filter(~is_overdue))
    for name, change in changes.items():
        if isinstance(change, Append) and change.layout and not change.layout.buckets:
            changes[name] = replace(change, first_day=first_day)
    if cutoff != stored_cutoff:
        changes[cutoff_table] = shop.spark.range(1).select(
            lit(cutoff).alias("first_date")
        )
    return {**changes, overdue_table: Append(batch.filter(is_overdue))}
