"""Dashboard KPIs. Each table is aggregated before the results are combined."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    greatest,
    when,
)

from subledger.functions.columns import alias_columns, or_else
from subledger.functions.ledger import (
    is_completed,
    is_deposit,
    is_income,
    is_purchase,
    absolute_amount,
)
from subledger.functions.numbers import percent, ratio, total
from subledger.functions.subscriptions import is_running, join_owners
from subledger.functions.text import contains_any_ignore_case
from subledger.operators.joins import select_flagged_keys
from subledger.operators.merging import union_and_sum
from subledger.sales.revenue import ADDON_KEYWORDS, in_period
from subledger.settings import DEFAULTS, Settings
from subledger.sources.shop import Shop


def summarise_sales(shop: Shop, days: int) -> DataFrame:
    """Aggregate revenue, renewals, add-ons and trial conversion since midnight ``days`` days ago.

    Converted trials are updated in place and lose their trial flag, so conversions are added back to the
    denominator of the conversion rate. The conversion count is the larger of two incomplete counts:
    conversion records, and new users who have paid.
    """
    settings = shop.settings
    is_recent = in_period("created_at", days, settings)
    user_metrics = (
        shop.ledger.filter(
            is_completed("deposit", "subscription_payment")
            & (is_recent | is_purchase())
        )
        .groupBy("user_id")
        .agg(
            *alias_columns(
                income=total(absolute_amount(), is_recent & is_income(settings)),
                manual_kopeks=total(
                    absolute_amount(),
                    is_recent & is_deposit() & (col("payment_method") == "manual"),
                ),
                addon_kopeks=total(
                    absolute_amount(),
                    is_recent
                    & is_purchase()
                    & contains_any_ignore_case(
                        "description", [ADDON_KEYWORDS["traffic"]]
                    ),
                ),
                renewals=when(
                    bool_or(
                        is_purchase() & (col("created_at") < settings.midnight(days))
                    ),
                    count_if(is_recent & is_purchase()),
                ),
            )
        )
    )
    is_active = col("status") == "active"
    is_trial = col("is_trial")
    metrics = union_and_sum(
        user_metrics.drop("user_id"),
        shop.subscriptions.agg(
            *alias_columns(
                active_paid=count_if(is_active & ~is_trial),
                active_trials=count_if(is_active & is_trial),
                new_trials=count_if(is_recent & is_trial),
            )
        ),
        shop.users.filter(is_recent & col("has_had_paid_subscription")).selectExpr(
            "1 AS new_payers"
        ),
        shop.table("conversions")
        .filter(in_period("converted_at", days, settings))
        .selectExpr("1 AS recorded"),
    )
    conversions = greatest("recorded", "new_payers")
    return metrics.select(
        expr("income + manual_kopeks AS revenue_kopeks"),
        "manual_kopeks",
        "renewals",
        "addon_kopeks",
        "active_paid",
        "active_trials",
        "new_trials",
        *alias_columns(
            conversions=conversions,
            conversion_percent=percent(conversions, conversions + col("new_trials"), 1),
        ),
    )


def sales_summary(
    spark: SparkSession, data_dir: str, *, days: int = 30, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the sales KPIs for the last ``days`` days as a single row."""
    return summarise_sales(Shop.open(spark, data_dir, settings), days)


def compute_kpis(
    users: DataFrame, subscriptions: DataFrame, ledger: DataFrame, settings: Settings
) -> DataFrame:
    """Compute current user, subscription and income KPIs. All non-active users count as blocked."""
    is_active = col("status") == "active"
    created_at = col("created_at")
    cutoff_30d = settings.ago(days=30)
    metrics = union_and_sum(
        users.agg(
            *alias_columns(
                total_users=count("*"),
                active_users=count_if(is_active),
                new_users_30d=count_if(is_active & (created_at >= cutoff_30d)),
                seen_30d=count_if(is_active & (col("last_activity") >= cutoff_30d)),
                balance_kopeks=total("balance_kopeks", is_active),
                payers=count_if("has_had_paid_subscription"),
            )
        ),
        subscriptions.agg(
            *alias_columns(
                total_subscriptions=count("*"),
                active_subscriptions=count_if(is_active),
                trial_subscriptions=count_if(is_active & col("is_trial")),
                subscribers=count_distinct("user_id"),
            )
        ),
        ledger.filter(is_income(settings)).agg(
            *alias_columns(
                income_today=total(
                    absolute_amount(), created_at >= settings.midnight()
                ),
                income_month=total(
                    absolute_amount(), created_at >= settings.midnight().replace(day=1)
                ),
                income_total=total(absolute_amount()),
            )
        ),
    )
    return metrics.select(
        "total_users",
        "active_users",
        expr("total_users - active_users AS blocked_users"),
        "new_users_30d",
        "seen_30d",
        "balance_kopeks",
        "total_subscriptions",
        "active_subscriptions",
        "trial_subscriptions",
        percent("payers", "subscribers").alias("conversion_percent"),
        "income_today",
        "income_month",
        "income_total",
        ratio("income_month", "active_users").alias("arpu_kopeks"),
    )


def business_overview(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the dashboard's user, subscription, conversion and income KPIs as a single row."""
    shop = Shop.open(spark, data_dir)
    return compute_kpis(shop.users, shop.subscriptions, shop.ledger, settings)


def summarise_subscriptions(shop: Shop) -> DataFrame:
    """Aggregate trial counts, purchases over midnight-aligned lookback windows, and conversion metrics.

    A trial is resettable if it has ended and its user has never paid.
    """
    settings = shop.settings
    is_trial = col("is_trial")
    has_ended = col("end_date") <= settings.as_of
    never_paid_users = shop.users.filter("NOT has_had_paid_subscription")
    lookback_days = {"purchases_today": 0, "purchases_7d": 7, "purchases_30d": 30}
    return union_and_sum(
        shop.subscriptions.agg(
            *alias_columns(
                total_subscriptions=count("*"),
                used_trials=count_if(is_trial),
                running_trials=count_if(is_trial & is_running() & ~has_ended),
            )
        ),
        join_owners(
            shop.subscriptions.filter(is_trial & has_ended), never_paid_users
        ).selectExpr("1 AS resettable_trials"),
        shop.ledger.filter(is_purchase()).agg(
            *(
                count_if(col("created_at") >= settings.midnight(days)).alias(name)
                for name, days in lookback_days.items()
            )
        ),
        shop.table("conversions").agg(
            *alias_columns(
                conversions=count("*"),
                conversions_30d=count_if(col("converted_at") >= settings.ago(days=30)),
                mean_trial_days=avg("trial_duration_days"),
                mean_first_payment_kopeks=avg("first_payment_amount_kopeks"),
            )
        ),
    )


def subscription_stats(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return trial, recent purchase and trial conversion metrics as a single row."""
    return summarise_subscriptions(Shop.open(spark, data_dir, settings))


def summarise_users(
    users: DataFrame, subscriptions: DataFrame, settings: Settings
) -> DataFrame:
    """Count total, new, recently seen and ever-subscribed users and aggregate balances, by account status."""
    cutoffs = {
        "today": settings.midnight(),
        "7d": settings.ago(days=7),
        "30d": settings.ago(days=30),
    }
    subscribers = select_flagged_keys(
        subscriptions, "subscribed", col("user_id").alias("id")
    )
    return (
        users.join(subscribers, "id", "left")
        .groupBy(or_else("status", "(none)").alias("status"))
        .agg(
            *alias_columns(
                user_count=count("*"),
                **{
                    f"{event}_{period}": count_if(col(timestamp_col) >= cutoff)
                    for event, timestamp_col in (
                        ("new", "created_at"),
                        ("seen", "last_activity"),
                    )
                    for period, cutoff in cutoffs.items()
                },
                with_subscription=count("subscribed"),
                balance_kopeks=total("balance_kopeks"),
                mean_balance_kopeks=or_else(avg("balance_kopeks"), 0.0),
            )
        )
    )


def user_base_stats(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count users by status, with signups, activity, subscribers and wallet totals."""
    shop = Shop.open(spark, data_dir)
    return summarise_users(shop.users, shop.subscriptions, settings)
