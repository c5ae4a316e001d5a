"""Order and renewal metrics over configurable time ranges."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from subledger.functions.columns import alias_columns, indicator
from subledger.functions.ledger import is_purchase, absolute_amount
from subledger.functions.numbers import floored_mean
from subledger.functions.times import utc_date
from subledger.operators.joins import lookup
from subledger.operators.merging import union_and_sum
from subledger.settings import DEFAULTS, Settings
from subledger.sources.shop import Shop

ALL_TIME_START = datetime(2020, 1, 1, tzinfo=UTC)
MAX_CUSTOM_RANGE = timedelta(days=730)


@dataclass(frozen=True)
class TimeRange:
    """A time range from ``start`` to ``end``, both inclusive."""

    start: datetime
    end: datetime


def last_quarter(settings: Settings) -> TimeRange:
    """Return the most recent complete calendar quarter."""

    def truncate_to_quarter(timestamp: datetime) -> datetime:
        return datetime(
            timestamp.year, (timestamp.month - 1) // 3 * 3 + 1, 1, tzinfo=UTC
        )

    end = truncate_to_quarter(settings.as_of) - timedelta(seconds=1)
    return TimeRange(truncate_to_quarter(end), end)


def _range_to_struct(name: str, time_range: TimeRange) -> Column:
    """Convert a range to a struct column. ``previous_start`` is null for ``all``, which has no previous period."""
    previous_start = (
        None
        if name == "all"
        else time_range.start - (time_range.end - time_range.start)
    )
    return struct(
        *alias_columns(
            range_name=lit(name),
            start=time_range.start,
            end=time_range.end,
            previous_start=lit(previous_start).cast("timestamp"),
        )
    )


def summarise_ranges(
    ledger: DataFrame, subscriptions: DataFrame, ranges: dict[str, TimeRange]
) -> DataFrame:
    """Return a ``total`` row per range, plus a row for each UTC date in the range with a sale or payment.

    A payment is a renewal if its user had paid before the range or, for the ``all`` range, paid more than
    once. ``previous_renewals`` is the renewal count for the immediately preceding period of equal length.
    """
    exploded_ranges = inline(
        array(
            *(_range_to_struct(name, time_range) for name, time_range in ranges.items())
        )
    )
    day_labels = explode(
        array(lit("total"), utc_date("created_at").cast("string"))
    ).alias("day_label")
    in_range = expr("created_at BETWEEN start AND end")
    all_time = ranges.get("all", TimeRange(ALL_TIME_START, ALL_TIME_START))

    purchases = ledger.filter(is_purchase() & col("created_at").isNotNull())
    payers = purchases.groupBy("user_id").agg(
        *alias_columns(
            first_paid_at=F.min("created_at"),
            paid_again=count_if(col("created_at").between(all_time.start, all_time.end))
            > 1,
        )
    )
    is_renewal = in_range & expr(
        "IF(previous_start IS NULL, paid_again, first_paid_at < start)"
    )
    is_previous_renewal = expr(
        "created_at BETWEEN previous_start AND start AND first_paid_at < previous_start"
    )
    payments = (
        lookup(purchases, payers, "user_id", spread="id")
        .select("*", exploded_ranges)
        .filter(in_range | is_previous_renewal)
        .select("*", day_labels)
        .filter(in_range | (col("day_label") == "total"))
        .select(
            "range_name",
            "day_label",
            *alias_columns(
                payments=indicator(in_range),
                spend_kopeks=when(in_range, absolute_amount()),
                renewals=indicator(is_renewal),
                renewal_kopeks=when(is_renewal, absolute_amount()),
                previous_renewals=indicator(is_previous_renewal),
            ),
        )
    )
    sales = (
        subscriptions.filter("NOT is_trial")
        .select("created_at", exploded_ranges)
        .filter(in_range)
    )
    placeholder_totals = (
        ledger.sparkSession.range(1)
        .select(exploded_ranges)
        .selectExpr("range_name", "'total' AS day_label")
    )
    metrics = union_and_sum(
        payments,
        sales.select("range_name", day_labels, lit(1).alias("sold")),
        placeholder_totals,
        by=["range_name", "day_label"],
    )
    return metrics.select(
        "range_name",
        "day_label",
        "sold",
        "payments",
        "spend_kopeks",
        floored_mean("spend_kopeks", "sold").alias("average_order_kopeks"),
        "renewals",
        "renewal_kopeks",
        expr(
            "IF(day_label = 'total' AND range_name != 'all', previous_renewals, NULL) AS previous_renewals"
        ),
    )


def sales_range_report(
    spark: SparkSession,
    data_dir: str,
    *,
    trailing_days: tuple[int, ...] = (7, 30, 90),
    custom: TimeRange | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report average order value and renewals by range and day, with a previous-period comparison.

    The ranges are the midnight-aligned ``trailing_days``, all time, and ``custom`` (default: the last quarter).
    """
    custom = custom or last_quarter(settings)
    if not timedelta(0) <= custom.end - custom.start <= MAX_CUSTOM_RANGE:
        raise ValueError(
            f"A custom range must run forward, for at most {MAX_CUSTOM_RANGE.days} days"
        )
    ranges = {
        f"{days}d": TimeRange(settings.midnight(days), settings.as_of)
        for days in trailing_days
    }
    ranges |= {"all": TimeRange(ALL_TIME_START, settings.as_of), "custom": custom}
    shop = Shop.open(spark, data_dir)
    return summarise_ranges(shop.ledger, shop.subscriptions, ranges)
