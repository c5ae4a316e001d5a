"""Detect referrals that appear in the bot logs or earnings history but are missing from the users table."""

from dataclasses import dataclass
from datetime import datetime
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from subledger.functions.columns import (
    first_matching_label,
    is_true,
    alias_columns,
    is_within_bounds,
)
from subledger.operators.joins import lookup
from subledger.operators.merging import union_and_sum
from subledger.operators.ordering import first_per_key, last_per_key
from subledger.plans.steps import RunOptions, Step
from subledger.referrals.network import with_cycle_flag
from subledger.sources.logs import filter_by_file_kind, parse_referral_clicks
from subledger.sources.shop import Shop
from subledger.storage.scratch import materialize
from subledger.storage.snapshots import Changes


def lost_referrals(clicks: DataFrame, users: DataFrame) -> DataFrame:
    """Return the chats whose latest referral click did not result in a user attributed to the link's owner.

    Users who signed up before the click are excluded, because that click could not have referred them.
    """
    code_owners = users.groupBy("referral_code").agg(F.min("id").alias("referrer_id"))
    accounts = first_per_key(
        users, ["telegram_id"], ["id"], ["id", "created_at", "referred_by_id"]
    )
    latest_clicks = last_per_key(clicks, ["telegram_id"], ["clicked_at", "line_no"])
    is_new_user = ~is_true(col("created_at") < col("clicked_at"))
    reason = first_matching_label(
        {
            "not_registered": col("id").isNull(),
            "no_referrer": is_new_user & col("referred_by_id").isNull(),
            "wrong_referrer": is_new_user
            & (col("referred_by_id") != col("referrer_id")),
        }
    )
    return (
        lookup(latest_clicks, code_owners, "referral_code", spread="telegram_id")
        .join(accounts, "telegram_id", "left")
        .select(
            "telegram_id",
            "clicked_at",
            "referral_code",
            *alias_columns(
                user_id="id",
                referrer_id="referrer_id",
                reason=reason,
                repairable=is_true(expr("id != referrer_id")),
            ),
        )
        .filter("reason IS NOT NULL")
    )


@dataclass(frozen=True)
class LinkRepair(Step):
    """Backfills the referrer of each lost referral where both users are known."""

    since: datetime | None = None
    before: datetime | None = None
    decisions_table = "lost_referrals"

    def decide(self, shop: Shop) -> DataFrame:
        return lost_referrals(self._clicks(shop), shop.users)

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        lines = shop.table("text_lines")
        referrer_updates = decisions.filter("repairable").selectExpr(
            "user_id AS id", "referrer_id AS referred_by_id"
        )
        return {
            "app_users": shop.updated("app_users", referrer_updates),
            "log_scan_counts": union_and_sum(
                filter_by_file_kind(lines, "bot").selectExpr("1 AS lines_read"),
                self._clicks(shop).selectExpr("1 AS clicks_found"),
            ),
        }

    def _clicks(self, shop: Shop) -> DataFrame:
        clicks = parse_referral_clicks(shop.table("text_lines")).filter(
            is_within_bounds("clicked_at", self.since, None)
        )
        return (
            clicks
            if self.before is None
            else clicks.filter(col("clicked_at") < self.before)
        )


def referral_log_diagnostics(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime | None = None,
    before: datetime | None = None,
    **options: Unpack[RunOptions],
) -> DataFrame:
    """Scan the bot logs for referral link clicks, then detect and restore lost referrals.

    ``since`` (inclusive) and ``before`` (exclusive) optionally restrict the clicks to a time range.
    """
    return LinkRepair(since, before).run(spark, data_dir, **options)


def referral_link_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """List referral links found in earnings but not in the users table, flagging those that could create a cycle."""
    shop = Shop.open(spark, data_dir)
    historical_links = shop.earnings.selectExpr(
        "referral_id AS user_id", "user_id AS referrer_id"
    ).distinct()
    current_links = shop.users.selectExpr(
        "id AS user_id", "referred_by_id AS current_referrer_id"
    )
    joined = lookup(
        historical_links, current_links, "user_id", spread="referrer_id", how="inner"
    )
    return with_cycle_flag(
        materialize(joined.filter("NOT referrer_id <=> current_referrer_id")),
        shop.users,
    )
