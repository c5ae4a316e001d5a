"""Guest sales metrics for landing pages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, when

from subledger.functions.columns import alias_columns, indicator
from subledger.functions.numbers import floored_mean
from subledger.functions.times import date_range, utc_date
from subledger.operators.joins import broadcast_if_small
from subledger.operators.merging import union_and_sum
from subledger.settings import DEFAULTS, Settings
from subledger.sources.shop import Shop

SUCCESSFUL_STATUSES = ("paid", "delivered", "pending_activation")


def summarise_landings(
    purchases: DataFrame, landings: DataFrame, days: int, settings: Settings
) -> DataFrame:
    """Aggregate orders and revenue per landing page: in total, by tariff and by day.

    The daily series runs from ``days`` days ago through today. An order counts as created on its
    creation date and as successful on its payment date.
    """
    window_start = settings.ago(days=days)

    def to_day_bucket(timestamp_column: str) -> Column:
        in_window = (col(timestamp_column) >= window_start) & (
            col(timestamp_column) < settings.midnight(days_ago=-1)
        )
        return when(in_window, utc_date(timestamp_column).cast("string"))

    landing_ids = landings.select("landing_id")
    bucketed_purchases = (
        purchases.join(broadcast_if_small(landing_ids), "landing_id", "semi")
        .select(
            "landing_id",
            "tariff_id",
            "is_gift",
            "amount_kopeks",
            *alias_columns(
                success=col("status").isin(*SUCCESSFUL_STATUSES),
                created_day=to_day_bucket("created_at"),
                paid_day=to_day_bucket("paid_at"),
            )
        )
        .selectExpr(
            "landing_id",
            "is_gift",
            "amount_kopeks",
            """stack(4,
            'total',  'all',                                 1, success,
            'tariff', coalesce(string(tariff_id), '(none)'), 1, success,
            'day',    created_day,                           1, false,
            'day',    paid_day,                              0, success
        ) AS (grain, bucket, created, sold)""",
        )
        .filter("bucket IS NOT NULL")
        .select(
            "landing_id",
            "grain",
            "bucket",
            "created",
            *alias_columns(
                successful=indicator("sold"),
                gifts=indicator(col("sold") & col("is_gift")),
                revenue_kopeks=when(col("sold"), col("amount_kopeks")),
            )
        )
    )
    date_spine = explode(
        date_range(window_start.date(), days + 1).cast("array<string>")
    )
    required_buckets = [
        landing_ids.selectExpr("landing_id", "'total' AS grain", "'all' AS bucket"),
        landing_ids.select(
            "landing_id", *alias_columns(grain=lit("day"), bucket=date_spine)
        ),
    ]
    metrics = union_and_sum(
        bucketed_purchases, *required_buckets, by=["landing_id", "grain", "bucket"]
    )
    return metrics.withColumn(
        "mean_kopeks", floored_mean("revenue_kopeks", "successful")
    )


def landing_stats(
    spark: SparkSession, data_dir: str, *, days: int = 30, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report guest sales per landing page: in total, by tariff and by day."""
    shop = Shop.open(spark, data_dir)
    return summarise_landings(
        shop.table("guest_purchases"), shop.catalog("landing"), days, settings
    )
