"""User rankings by spend and activity."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, desc_nulls_last, expr, greatest, lit, when

from subledger.functions.columns import alias_columns, indicator
from subledger.functions.ledger import is_purchase, absolute_amount, spend_per_user
from subledger.functions.subscriptions import get_current_subscriptions, is_running
from subledger.functions.times import full_days_between
from subledger.operators.merging import union_and_sum
from subledger.operators.ordering import with_row_number
from subledger.settings import DEFAULTS, Settings
from subledger.sources.shop import Shop

ACTIVITY_METRICS = (
    "traffic_used_gb",
    "spend_kopeks",
    "purchases",
    "ledger_entries",
    "balance_kopeks",
    "last_activity",
)


def list_users(
    users: DataFrame,
    subscriptions: DataFrame,
    ledger: DataFrame,
    settings: Settings,
    policy: str = "main",
) -> DataFrame:
    """Rank all users by spend, newest first on ties, and join the subscription selected by ``policy``."""
    now = settings.as_of
    user_spend = (
        users.select(
            "created_at",
            *alias_columns(
                user_id="id", idle_days=full_days_between("last_activity", now)
            ),
        )
        .join(spend_per_user(ledger), "user_id", "left")
        .fillna(0, ["purchases", "spend_kopeks"])
    )
    ranked = with_row_number(
        user_spend,
        [],
        [desc("spend_kopeks"), desc_nulls_last("created_at"), "user_id"],
        "spend_rank",
    )
    subscription_columns = (
        "id",
        "status",
        "end_date",
        "traffic_used_gb",
        "traffic_limit_gb",
    )
    subscription_states = get_current_subscriptions(
        subscriptions, *subscription_columns, policy=policy
    ).select(
        "user_id",
        *alias_columns(
            subscription_id="id",
            effective_status=when(
                is_running() & (col("end_date") <= now), "expired"
            ).otherwise(col("status")),
            days_left=greatest(full_days_between(now, "end_date"), lit(0)),
            quota_percent=expr(
                "least(coalesce(try_divide(100 * traffic_used_gb, traffic_limit_gb), 0), 100)"
            ),
        ),
    )
    return ranked.select(
        "user_id", "spend_rank", "purchases", "spend_kopeks", "idle_days"
    ).join(subscription_states, "user_id", "left")


def user_directory(
    spark: SparkSession,
    data_dir: str,
    *,
    policy: str = "main",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the ranked user list with each user's spend and current subscription.

    ``policy`` selects among a user's subscriptions: the ``main`` one, the ``latest`` to end or the ``newest``.
    """
    shop = Shop.open(spark, data_dir)
    return list_users(shop.users, shop.subscriptions, shop.ledger, settings, policy)


def rank_by_activity(shop: Shop, metric: str) -> DataFrame:
    """Return all users' activity metrics, ranked by ``metric`` descending with nulls last and newest first on ties."""
    if metric not in ACTIVITY_METRICS:
        raise ValueError(
            f"Cannot rank by {metric!r}; choose one of {', '.join(ACTIVITY_METRICS)}"
        )
    activity = union_and_sum(
        shop.ledger.select(
            "user_id",
            *alias_columns(
                ledger_entries=1,
                purchases=indicator(is_purchase()),
                spend_kopeks=when(is_purchase(), absolute_amount()),
            ),
        ),
        shop.subscriptions.groupBy("user_id").agg(
            F.max("traffic_used_gb").alias("traffic_used_gb")
        ),
        by=["user_id"],
    )
    users = (
        shop.users.withColumnRenamed("id", "user_id")
        .join(activity, "user_id", "left")
        .fillna(0, activity.columns)
        .select(
            "user_id",
            *ACTIVITY_METRICS,
            "created_at",
            full_days_between("created_at", shop.settings.as_of).alias("age_days"),
        )
    )
    return with_row_number(
        users,
        [],
        [desc_nulls_last(metric), desc_nulls_last("created_at"), "user_id"],
        "place",
    )


def user_activity_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    by: str = "traffic_used_gb",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Rank all users by traffic, spend, purchases, balance or last activity. Filter on ``place`` to paginate."""
    return rank_by_activity(Shop.open(spark, data_dir, settings), by)
