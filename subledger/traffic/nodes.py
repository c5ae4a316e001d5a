"""Node load statistics and the distribution of traffic across accounts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    row_number,
    unix_date,
    xxhash64,
)

from subledger.functions.columns import (
    first_matching_label,
    is_true,
    alias_columns,
    or_else,
)
from subledger.functions.numbers import total
from subledger.functions.times import is_in_last_utc_days, utc_date, full_days_between
from subledger.operators.joins import broadcast_if_small
from subledger.settings import DEFAULTS, Settings
from subledger.sources.feeds import sum_bytes_per_account, get_usage_reports
from subledger.sources.shop import Shop

# A HyperLogLog sketch with 2^14 registers takes 8 KB and has a relative error of about 0.8%.
SKETCH_SIZE_LOG2 = 14
# Approximate percentiles have a relative rank error of at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000
PERCENTILES = {"p50_bytes": 0.5, "p90_bytes": 0.9, "p99_bytes": 0.99}


def rank_nodes(
    usage: DataFrame, nodes: DataFrame, days: int, settings: Settings
) -> DataFrame:
    """Rank all catalog nodes by traffic over the last ``days`` UTC dates, including today.

    The daily series is ordered oldest first.
    """
    day_index = full_days_between(settings.midnight(days - 1), "ts")
    node_traffic = (
        usage.filter(is_in_last_utc_days("ts", days, settings))
        .withColumnRenamed("node_uuid", "uuid")
        .join(broadcast_if_small(nodes.select("uuid")), "uuid", "semi")
        .distinct()
        .groupBy("uuid")
        .agg(
            *alias_columns(
                bytes=F.sum("byte_count"),
                by_day=array(
                    *(
                        total("byte_count", day_index == offset)
                        for offset in range(days)
                    )
                ),
                accounts=count_distinct("panel_uuid"),
            )
        )
    )
    return nodes.join(node_traffic, "uuid", "left").select(
        "node_id",
        *alias_columns(
            place=row_number().over(
                Window.orderBy(desc_nulls_last("bytes"), "node_id")
            ),
            state=first_matching_label(
                {"disabled": ~is_true("is_active"), "online": col("is_connected")},
                otherwise="offline",
            ),
            total_bytes=or_else("bytes", 0),
            daily_bytes=or_else("by_day", array_repeat(lit(0), days)),
            accounts=or_else("accounts", 0),
        ),
    )


def node_traffic_stats(
    spark: SparkSession, data_dir: str, *, days: int = 7, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank nodes by their recent traffic, with their daily series and state."""
    shop = Shop.open(spark, data_dir)
    return rank_nodes(
        get_usage_reports(shop.table("traffic_samples")),
        shop.catalog("node"),
        days,
        settings,
    )


def estimate_node_accounts(usage: DataFrame) -> DataFrame:
    """Estimate distinct accounts per node for each date and for the rolling 7-day window ending on it.

    Only HyperLogLog sketches are shuffled; weekly counts come from the union of the daily sketches.
    """
    weekly_window = (
        Window.partitionBy("node_uuid")
        .orderBy(unix_date("usage_date"))
        .rangeBetween(-6, 0)
    )
    return (
        usage.dropna(subset=["panel_uuid", "node_uuid"])
        .groupBy("node_uuid", utc_date("ts").alias("usage_date"))
        .agg(hll_sketch_agg(xxhash64("panel_uuid"), SKETCH_SIZE_LOG2).alias("sketch"))
        .select(
            "node_uuid",
            "usage_date",
            *alias_columns(
                daily_accounts=hll_sketch_estimate("sketch"),
                weekly_accounts=hll_sketch_estimate(
                    hll_union_agg("sketch").over(weekly_window)
                ),
            ),
        )
    )


def approx_node_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and weekly number of distinct accounts on every node."""
    return estimate_node_accounts(
        get_usage_reports(Shop.open(spark, data_dir).table("traffic_samples"))
    )


def estimate_daily_percentiles(usage: DataFrame) -> DataFrame:
    """Return the exact count, exact maximum and approximate percentiles of per-account traffic totals by UTC date."""
    estimates = percentile_approx(
        "bytes", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        sum_bytes_per_account(usage, utc_date("ts").alias("usage_date"))
        .groupBy("usage_date")
        .agg(
            *alias_columns(
                accounts=count("*"),
                **{name: estimates[index] for index, name in enumerate(PERCENTILES)},
                max_bytes=F.max("bytes"),
            )
        )
    )


def approx_traffic_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each day's percentiles of traffic per account, for setting abuse thresholds."""
    return estimate_daily_percentiles(
        get_usage_reports(Shop.open(spark, data_dir).table("traffic_samples"))
    )
