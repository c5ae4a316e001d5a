"""Subscription state helpers. Column expressions reference the ``subscriptions`` table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit, when

from subledger.functions.columns import first_matching_label, is_true
from subledger.operators.joins import broadcast_if_small, lookup
from subledger.operators.merging import update, with_defaults
from subledger.operators.ordering import last_per_key
from subledger.settings import Settings


def is_live(settings: Settings) -> Column:
    """Check whether a subscription is active and has not ended. The status alone can be stale."""
    return (col("status") == "active") & (col("end_date") > settings.as_of)


def is_running() -> Column:
    """Check whether the status is active or trial, regardless of the end date."""
    return col("status").isin("active", "trial")


def has_tariff_unique_status() -> Column:
    """Check whether the status is subject to the limit of one subscription per user and tariff."""
    return expr("status IN ('active', 'trial', 'limited') AND tariff_id IS NOT NULL")


def is_recently_updated_by_panel(settings: Settings) -> Column:
    """Check for a recent webhook update that batch jobs should not overwrite. Never null."""
    return is_true(
        col("last_webhook_update_at")
        > settings.ago(seconds=settings.webhook_guard_seconds)
    )


def with_daily_flags(subscriptions: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Add the non-null flags ``is_daily`` (on a daily tariff) and ``billed_daily`` (daily and not paused)."""
    joined = subscriptions.join(
        broadcast_if_small(tariffs.select("tariff_id", "is_daily")), "tariff_id", "left"
    )
    return joined.withColumns(
        {
            "is_daily": is_true("is_daily"),
            "billed_daily": expr("is_daily IS TRUE AND is_daily_paused IS NOT TRUE"),
        }
    )


def join_owners(
    subscriptions: DataFrame, users: DataFrame, *user_columns: str
) -> DataFrame:
    """Filter subscriptions to those owned by ``users`` and add the requested user columns."""
    owners = users.select(col("id").alias("user_id"), *user_columns)
    return lookup(
        subscriptions,
        owners,
        "user_id",
        spread="id",
        how="inner" if user_columns else "semi",
    )


def get_live_users(subscriptions: DataFrame, settings: Settings) -> DataFrame:
    """Return ``user_id`` and ``is_live`` (always true) for each user with a live subscription."""
    return (
        subscriptions.filter(is_live(settings))
        .select("user_id")
        .distinct()
        .withColumn("is_live", lit(True))
    )


def subscription_state(settings: Settings) -> Column:
    """Return ``trial_`` or ``paid_`` followed by ``active`` or ``expired``. Null if ``is_trial`` is null."""
    is_inactive = (col("end_date") <= settings.as_of) | col("status").isin(
        "disabled", "pending", "expired", "limited"
    )
    prefix = first_matching_label(
        {"trial_": col("is_trial"), "paid_": ~col("is_trial")}
    )
    return concat(prefix, when(is_inactive, "expired").otherwise("active"))


def get_current_subscriptions(
    subscriptions: DataFrame, *columns: str, policy: str = "main"
) -> DataFrame:
    """Return ``user_id`` and the given columns for one subscription per user, breaking ties by highest id.

    - ``main``: prefer active, then trial, then any status; within that, latest end date, then latest creation time.
    - ``latest``: the latest end date, regardless of status.
    - ``newest``: prefer active or trial; within that, latest creation time.
    """
    status_priority = expr(
        "CASE status WHEN 'active' THEN 2 WHEN 'trial' THEN 1 ELSE 0 END"
    )
    sort_keys = {
        "main": [status_priority, "end_date", "created_at"],
        "latest": ["end_date"],
        "newest": [is_true(is_running()), "created_at"],
    }
    if policy not in sort_keys:
        raise ValueError(
            f"Unknown policy {policy!r}; choose one of {', '.join(sort_keys)}"
        )
    return last_per_key(subscriptions, ["user_id"], [*sort_keys[policy], "id"], columns)


def new_subscriptions(rows: DataFrame, settings: Settings) -> DataFrame:
    """Add missing columns with the defaults for a subscription starting at ``settings.as_of``."""
    return with_defaults(
        rows,
        {
            "status": "active",
            "is_trial": False,
            "traffic_limit_gb": 0,
            "traffic_used_gb": 0.0,
            "purchased_traffic_gb": 0,
            "device_limit": 1,
            "connected_squads": [],
            "autopay_enabled": False,
            "is_daily_paused": False,
            "start_date": settings.as_of,
            "created_at": settings.as_of,
            "updated_at": settings.as_of,
        },
    )


def updated_subscriptions(
    subscriptions: DataFrame, changes: DataFrame, settings: Settings
) -> DataFrame:
    """Return all subscriptions, applying ``changes`` and setting ``updated_at`` where ``subscription_id`` matches."""
    updates = changes.withColumnRenamed("subscription_id", "id").withColumn(
        "updated_at", lit(settings.as_of)
    )
    return update(subscriptions, updates)
