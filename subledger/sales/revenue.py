"""Revenue reports built from the ledger."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    explode,
    expr,
    month,
    when,
    year,
)

from subledger.functions.columns import labels, alias_columns, or_else
from subledger.functions.ledger import (
    is_completed,
    is_income,
    is_purchase,
    absolute_amount,
    is_income_gateway,
)
from subledger.functions.numbers import floored_mean, percent, total, trend
from subledger.functions.text import contains_any_ignore_case
from subledger.functions.times import utc_date, utc_month
from subledger.operators.merging import union_by_name
from subledger.settings import DEFAULTS, Settings
from subledger.sources.shop import Shop

ALL_TIME_START = datetime(2020, 1, 1, tzinfo=UTC)

# The word stem that identifies each add-on type in a payment's description.
ADDON_KEYWORDS = {"traffic": "трафик", "devices": "устройств"}


def in_period(timestamp_col: str, days: int | None, settings: Settings) -> Column:
    """Check whether a timestamp is between midnight ``days`` days ago (None: all time) and ``as_of``, inclusive."""
    return col(timestamp_col).between(
        ALL_TIME_START if days is None else settings.midnight(days), settings.as_of
    )


def income_by_day(ledger: DataFrame, days: int, settings: Settings) -> DataFrame:
    """Sum income by UTC date, starting ``days`` days before ``as_of``. Dates without income are omitted."""
    return (
        ledger.filter(
            is_income(settings) & (col("created_at") >= settings.ago(days=days))
        )
        .groupBy(utc_date("created_at").alias("revenue_date"))
        .agg(F.sum(absolute_amount()).alias("income_kopeks"))
    )


def daily_revenue(
    spark: SparkSession, data_dir: str, *, days: int = 30, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report daily revenue from income gateways for the last ``days`` days."""
    return income_by_day(Shop.open(spark, data_dir).ledger, days, settings)


def summarise_months(ledger: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate monthly counts and absolute amounts of completed entries at three grains.

    ``type`` groups by entry type, and ``method`` groups deposits and subscription payments by payment method.
    ``total`` always contains ``income``, ``expenses`` (withdrawals) and their difference, ``profit``.
    """
    base_aggregates = (
        ledger.filter("is_completed AND created_at IS NOT NULL")
        .groupBy(
            "entry_type",
            "payment_method",
            *alias_columns(
                month_start=utc_month("created_at"), income=is_income(settings)
            ),
        )
        .agg(*alias_columns(entries=F.count("*"), kopeks=F.sum(absolute_amount())))
    )
    weighted_buckets = base_aggregates.selectExpr(
        "month_start",
        "entries",
        "kopeks",
        """stack(5,
        'type',   entry_type, 1,
        'method', IF(entry_type IN ('deposit', 'subscription_payment'), coalesce(payment_method, '(none)'), NULL), 1,
        'total',  'income',   IF(income, 1, 0),
        'total',  'expenses', IF(entry_type = 'withdrawal', 1, 0),
        'total',  'profit',   CASE WHEN income THEN 1 WHEN entry_type = 'withdrawal' THEN -1 ELSE 0 END
    ) AS (grain, bucket, weight)""",
    )
    return (
        weighted_buckets.filter("bucket IS NOT NULL")
        .groupBy("month_start", "grain", "bucket")
        .agg(
            expr("sum(entries * abs(weight)) AS entries"),
            expr("sum(kopeks * weight) AS amount_kopeks"),
        )
    )


def ledger_summary(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise each month of the ledger: income, withdrawals, profit, and totals by type and method."""
    return summarise_months(Shop.open(spark, data_dir).ledger, settings)


def break_down_deposits(
    ledger: DataFrame, days: int | None, settings: Settings
) -> DataFrame:
    """Cube gateway and manual payments by day and payment method; ``all`` marks a rolled-up dimension."""
    is_gateway_or_manual = is_income_gateway(settings) | (
        col("payment_method") == "manual"
    )
    base_aggregates = (
        ledger.filter(
            is_completed("deposit", "subscription_payment")
            & is_gateway_or_manual
            & in_period("created_at", days, settings)
        )
        .groupBy(utc_date("created_at").alias("day"), "payment_method")
        .agg(*alias_columns(entries=F.count("*"), kopeks=F.sum(absolute_amount())))
    )
    return (
        base_aggregates.cube("day", "payment_method")
        .agg(
            *alias_columns(
                grain=expr(
                    "array('day_method', 'day', 'method', 'total')[int(grouping_id())]"
                ),
                entries=F.sum("entries"),
                amount_kopeks=F.sum("kopeks"),
            )
        )
        .select(
            "grain",
            *alias_columns(
                day_label=or_else(col("day").cast("string"), "all"),
                payment_method=or_else("payment_method", "all"),
            ),
            "entries",
            "amount_kopeks",
            floored_mean("amount_kopeks", "entries").alias("mean_kopeks"),
        )
    )


def deposit_breakdown(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int | None = None,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Report incoming payments by day and payment method, over the last ``days`` days or all time."""
    return break_down_deposits(Shop.open(spark, data_dir).ledger, days, settings)


def renewals_by_month(ledger: DataFrame) -> DataFrame:
    """Aggregate monthly purchases by users who also purchased in an earlier month. Growth from zero is 100%."""
    monthly_user_metrics = (
        ledger.filter(is_purchase() & col("created_at").isNotNull())
        .groupBy("user_id", utc_month("created_at").alias("month_start"))
        .agg(*alias_columns(payments=F.count("*"), kopeks=F.sum(absolute_amount())))
        .withColumn(
            "returning",
            col("month_start")
            > F.min("month_start").over(Window.partitionBy("user_id")),
        )
    )
    is_returning = col("returning")
    monthly_metrics = monthly_user_metrics.groupBy("month_start").agg(
        *alias_columns(
            payments=F.sum("payments"),
            renewals=total("payments", is_returning),
            renewal_kopeks=total("kopeks", is_returning),
        )
    )
    previous_month_window = Window.orderBy(
        year("month_start") * 12 + month("month_start")
    ).rangeBetween(-1, -1)
    renewals = col("renewals")
    previous_renewals = col("previous")
    change_percent = (
        when(
            previous_renewals > 0,
            percent(renewals - previous_renewals, previous_renewals, 1),
        )
        .when(renewals > 0, 100.0)
        .otherwise(0.0)
    )
    return monthly_metrics.withColumn(
        "previous", F.sum(renewals).over(previous_month_window)
    ).select(
        "month_start",
        "payments",
        "renewals",
        "renewal_kopeks",
        *alias_columns(
            renewal_percent=percent(renewals, "payments", 1),
            change_percent=change_percent,
            trend=trend(change_percent),
        ),
    )


def renewal_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly renewals and their month-over-month change."""
    return renewals_by_month(Shop.open(spark, data_dir).ledger)


def addons_by_day(ledger: DataFrame, traffic_packs: DataFrame) -> DataFrame:
    """Aggregate daily ``traffic`` and ``devices`` sales (matched by description) and gigabytes per pack size."""
    addon_labels = labels(
        {
            addon: contains_any_ignore_case("description", [keyword])
            for addon, keyword in ADDON_KEYWORDS.items()
        }
    )
    addon_payments = ledger.filter(is_purchase()).select(
        "created_at",
        *alias_columns(addon=explode(addon_labels), kopeks=absolute_amount()),
    )
    pack_purchases = traffic_packs.filter("traffic_gb IS NOT NULL").selectExpr(
        "created_at", "'pack_' || traffic_gb AS addon", "traffic_gb"
    )
    return (
        union_by_name([addon_payments, pack_purchases])
        .filter("created_at IS NOT NULL")
        .groupBy(utc_date("created_at").alias("sale_date"), "addon")
        .agg(
            *alias_columns(
                purchases=F.count("*"),
                amount_kopeks=F.sum("kopeks"),
                traffic_gb=F.sum("traffic_gb"),
            )
        )
    )


def addon_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily sales of extra traffic and extra devices."""
    shop = Shop.open(spark, data_dir)
    return addons_by_day(shop.ledger, shop.table("traffic_packs"))


def get_latest_payments(ledger: DataFrame, count: int, settings: Settings) -> DataFrame:
    """Return the latest ``count`` payments through income gateways, with their absolute amounts."""
    latest_payments = (
        ledger.filter(is_income(settings))
        .orderBy(desc_nulls_last("created_at"), desc("id"))
        .limit(count)
    )
    return latest_payments.select(
        col("id").alias("ledger_id"),
        "user_id",
        "entry_type",
        "payment_method",
        absolute_amount().alias("amount_kopeks"),
        "created_at",
    )


def recent_payments(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 50,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """List the latest income gateway payments for the dashboard's ticker."""
    return get_latest_payments(Shop.open(spark, data_dir).ledger, count, settings)
