"""Drift detection between shop subscriptions and panel accounts."""

from dataclasses import dataclass
from typing import Unpack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    lit,
    sort_array,
    struct,
    upper,
    when,
)

from subledger.functions.columns import (
    first_matching_label,
    is_true,
    labels,
    alias_columns,
    or_else,
)
from subledger.functions.numbers import GIB
from subledger.functions.subscriptions import is_running, join_owners
from subledger.functions.times import HOUR, MINUTE, elapsed_micros
from subledger.operators.joins import lookup
from subledger.operators.ordering import first_per_key
from subledger.plans.steps import RunOptions, Step
from subledger.sources.feeds import parse_panel_listing
from subledger.sources.shop import Shop
from subledger.storage.scratch import materialize
from subledger.storage.snapshots import Changes

END_TOLERANCE = HOUR
LIMIT_TOLERANCE_GB = 1
USAGE_TOLERANCE_GB = 0.5
# End dates that differ by roughly Moscow's UTC offset are treated as equal: one was stored in the wrong time zone.
ZONE_OFFSET = 3 * HOUR
ZONE_OFFSET_TOLERANCE = 5 * MINUTE

# Statuses in which a subscription is not expected to have an account.
INACTIVE_STATUSES = ("disabled", "limited")


def _mismatched_fields(account: Column) -> Column:
    def to_sorted_set(uuids: Column) -> Column:
        return sort_array(array_distinct(array_compact(or_else(uuids, array()))))

    def abs_diff_gb(shop_gb_col: str, panel_bytes: Column) -> Column:
        return F.abs(or_else(shop_gb_col, 0) - or_else(panel_bytes, 0) / GIB)

    expiry_diff = F.abs(elapsed_micros("end_date", account["expire_at"]))
    return labels(
        {
            "devices": or_else("device_limit", 0)
            != or_else(account["device_limit"], 0),
            "end_date": (expiry_diff > END_TOLERANCE)
            & (F.abs(expiry_diff - ZONE_OFFSET) >= ZONE_OFFSET_TOLERANCE),
            "limit": abs_diff_gb("traffic_limit_gb", account["limit_bytes"])
            > LIMIT_TOLERANCE_GB,
            "squads": to_sorted_set(col("connected_squads"))
            != to_sorted_set(account["squads"]),
            "status": is_running() != (upper(account["status"]) == "ACTIVE"),
            "usage": abs_diff_gb("traffic_used_gb", account["used_bytes"])
            > USAGE_TOLERANCE_GB,
        }
    )


def find_drift(
    subscriptions: DataFrame, users: DataFrame, listing: DataFrame
) -> DataFrame:
    """Return subscriptions whose panel account differs or is missing, matching by uuid, then chat id, then email."""
    account = struct(
        "seq",
        "status",
        "expire_at",
        "limit_bytes",
        "used_bytes",
        "device_limit",
        "squads",
    )
    panel_accounts = materialize(
        listing.select(
            "panel_uuid", "telegram_id", "email", "seq", account.alias("account")
        )
    )

    def get_first_account_by(key: str) -> DataFrame:
        return first_per_key(
            panel_accounts, [key], ["seq"], ["account"]
        ).withColumnRenamed("account", f"by_{key}")

    owners = users.selectExpr("id AS user_id", "telegram_id", "email")
    for key in ("telegram_id", "email"):
        owners = lookup(owners, get_first_account_by(key), key, spread="user_id")
    joined_by_uuid = lookup(
        subscriptions, get_first_account_by("panel_uuid"), "panel_uuid", spread="id"
    )
    candidates = {
        "uuid": col("by_panel_uuid"),
        "telegram_id": col("by_telegram_id"),
        "email": col("by_email"),
    }
    missing_findings = labels(
        {"missing": ~is_true(col("status").isin(*INACTIVE_STATUSES))}
    )
    return (
        lookup(joined_by_uuid, owners, "user_id", spread="id")
        .withColumn("account", coalesce(*candidates.values()))
        .select(
            *alias_columns(
                subscription_id="id",
                matched_by=first_matching_label(
                    {
                        key: candidate.isNotNull()
                        for key, candidate in candidates.items()
                    },
                    otherwise="none",
                ),
                seq="account.seq",
                findings=when(col("account").isNull(), missing_findings).otherwise(
                    _mismatched_fields(col("account"))
                ),
            )
        )
        .filter("size(findings) > 0")
    )


def panel_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit subscriptions against the panel: missing accounts, and differing status, dates, limits or squads."""
    shop = Shop.open(spark, data_dir)
    return find_drift(
        shop.subscriptions, shop.users, parse_panel_listing(shop.table("panel_feed"))
    )


@dataclass(frozen=True)
class OrphanedSubscriptions(Step):
    """Disables a subscription if neither its panel uuid nor its user's chat id appears in the panel listing.

    A listing with no chat ids is treated as a failed download, and nothing is disabled.
    """

    decisions_table = "orphaned_subscriptions"

    def decide(self, shop: Shop) -> DataFrame:
        listing = materialize(
            parse_panel_listing(shop.table("panel_feed")).select(
                "telegram_id", "panel_uuid"
            )
        )
        panel_chat_ids, panel_uuids = (
            listing.select(name).dropna().distinct() for name in listing.columns
        )
        chat_users = shop.users.filter(
            col("telegram_id").isNotNull() & lit(not panel_chat_ids.isEmpty())
        )
        unmatched_users = lookup(
            chat_users, panel_chat_ids, "telegram_id", spread="id", how="anti"
        )
        enabled_subscriptions = shop.subscriptions.filter(
            ~is_true(col("status").isin(*INACTIVE_STATUSES))
        )
        unmatched_subscriptions = lookup(
            enabled_subscriptions, panel_uuids, "panel_uuid", spread="id", how="anti"
        )
        return join_owners(
            unmatched_subscriptions, unmatched_users, "telegram_id"
        ).selectExpr(
            "id AS subscription_id",
            "user_id",
            "telegram_id",
            "status AS previous_status",
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        disabled = decisions.selectExpr("subscription_id", "'disabled' AS status")
        return {"subscriptions": shop.updated_subscriptions(disabled)}


def panel_orphans(
    spark: SparkSession, data_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Disable the subscriptions of users who no longer appear in the panel."""
    return OrphanedSubscriptions().run(spark, data_dir, **options)
