"""Time series operators: gap filling for charts and sliding-window totals for rate limits."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    map_from_entries,
    sequence,
    struct,
    unix_seconds,
)

from subledger.functions.columns import alias_columns, or_else
from subledger.functions.numbers import floor_div
from subledger.functions.times import plus_micros
from subledger.operators.merging import union_and_sum
from subledger.operators.ordering import running_sums
from subledger.storage.scratch import materialize

# Time bucket size in window lengths. Limits how much of one key's data a single task processes.
WINDOWS_PER_TIME_BUCKET = 16


def zero_fill_series(
    df: DataFrame,
    keys: Sequence[str],
    period_col: str,
    periods: Column,
    keys_df: DataFrame | None = None,
) -> DataFrame:
    """Return one row per key and element of the ``periods`` array, filling missing measures with zero.

    ``df`` must have at most one row per key and period, and none outside ``periods``. ``keys_df`` lists the keys to
    report and defaults to those in ``df``. Zero rows are generated after the last shuffle, so they are never shuffled.
    """
    measures = [name for name in df.columns if name not in (*keys, period_col)]
    measures_by_period = map_from_entries(
        collect_list(struct(period_col, struct(*measures)))
    )
    sparse = df.groupBy(*keys).agg(measures_by_period.alias("_by_slot"))
    if keys_df is not None:
        sparse = keys_df.join(sparse, list(keys), "left")
    period_values = col("_by_slot")[col(period_col)]
    filled = sparse.withColumn(period_col, explode(periods)).withColumns(
        {name: or_else(period_values[name], 0) for name in measures}
    )
    return filled.drop("_by_slot")


def trailing_sum(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    window_seconds: int,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the per-key sum of ``value_col`` over the ``window_seconds`` ending with the row's second.

    ``df`` must have at most one row per key and second. Rows are split into time buckets that are summed in parallel.
    Rows just before a bucket are replicated into it so that its windows are complete.
    """
    epoch_seconds = unix_seconds(time_col)
    bucket_seconds = WINDOWS_PER_TIME_BUCKET * window_seconds
    row_bucket = floor_div(epoch_seconds, bucket_seconds)
    window = (
        Window.partitionBy(*keys, "_stretch")
        .orderBy(epoch_seconds)
        .rangeBetween(1 - window_seconds, 0)
    )
    return (
        df.withColumn(
            "_stretch",
            explode(
                sequence(
                    row_bucket,
                    floor_div(epoch_seconds + window_seconds - 1, bucket_seconds),
                )
            ),
        )
        .withColumn(output_col, F.sum(value_col).over(window))
        .filter(col("_stretch") == row_bucket)
        .drop("_stretch")
    )


def find_event_bursts(
    events: DataFrame, key: str, time_col: str, window_micros: int, min_events: int
) -> DataFrame:
    """Return each key's distinct event timestamps whose trailing window contains at least ``min_events`` events.

    ``in_window`` counts those events, excluding any exactly ``window_micros`` old. ``lapses_at`` is when the count
    would fall below ``min_events``. Each event contributes +1 on arrival and -1 on expiry, so a running sum gives
    every count, and each task processes only one range partition of a key's events regardless of their density.
    """
    deltas = union_and_sum(
        events.select(key, time_col, *alias_columns(arrivals=1, change=1)),
        events.select(
            key,
            *alias_columns(
                **{time_col: plus_micros(time_col, window_micros)}, change=-1
            ),
        ),
        by=[key, time_col],
    )
    running_counts = running_sums(
        deltas, [key], [time_col], in_window="change", so_far="arrivals"
    )
    event_counts = materialize(running_counts.filter("arrivals > 0"))
    # The event whose expiry ends a burst is always among the last ``min_events`` events with its timestamp.
    expirations = event_counts.select(
        key,
        *alias_columns(
            place=expr(
                f"explode(sequence(so_far - least(arrivals, {min_events}) + 1, so_far))"
            ),
            lapses_at=plus_micros(time_col, window_micros),
        ),
    )
    bursts = event_counts.filter(col("in_window") >= min_events).withColumn(
        "place", col("so_far") - min_events + 1
    )
    return bursts.join(expirations, [key, "place"]).select(
        key, time_col, "in_window", "lapses_at"
    )
