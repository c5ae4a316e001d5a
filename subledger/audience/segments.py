"""Recipient lists by user segment. Segments can overlap, and a condition that evaluates to null never matches.

Subscriptions are aggregated into a few flags per user, so adding segments requires no extra joins.
"""

import re
from dataclasses import dataclass
from typing import NamedTuple, Unpack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    collect_set,
    concat,
    count,
    explode,
    expr,
    lit,
    when,
)

from subledger.billing.autopay import read_failure_notices
from subledger.functions.columns import labels, alias_columns, or_else
from subledger.functions.subscriptions import is_live, is_running, with_daily_flags
from subledger.plans.steps import RunOptions, Step
from subledger.settings import Settings
from subledger.sources.shop import Shop
from subledger.storage.snapshots import Changes, Export


class SegmentRules(NamedTuple):
    """Each of ``flags`` is set if any of a user's subscriptions matches; ``segments`` are predicates on users and flags.

    A user also belongs to each segment that ``named_segment`` yields for their subscriptions, such as a tariff segment.
    """

    flags: dict[str, Column]
    segments: dict[str, Column]
    named_segment: Column | None = None


def _get_segment_members(
    users: DataFrame, subscriptions: DataFrame, rules: SegmentRules
) -> DataFrame:
    """Return one (``segment``, ``user_id``) row for each segment a user belongs to."""
    user_flags = subscriptions.groupBy(col("user_id").alias("id")).agg(
        collect_set(lit(rules.named_segment).cast("string")).alias("named_segments"),
        *(bool_or(condition).alias(flag) for flag, condition in rules.flags.items()),
    )
    users_with_flags = users.join(user_flags, "id", "left").fillna(
        False, list(rules.flags)
    )
    segments = concat(labels(rules.segments), or_else("named_segments", array()))
    return users_with_flags.select(
        *alias_columns(segment=explode(segments), user_id="id")
    )


class Audiences(Step):
    """Base step that exports recipients partitioned by segment and computes segment sizes from those rows."""

    def layout(self, decisions: DataFrame) -> Export:
        return Export(decisions.hint("rebalance", "segment"), partition_by=["segment"])

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        return {
            f"{self.decisions_table}_sizes": decisions.groupBy("segment").agg(
                count("*").alias("recipients")
            )
        }


@dataclass(frozen=True)
class BroadcastAudiences(Audiences):
    """Segments active users by subscription status, wallet balance, activity and tariff."""

    low_balance_kopeks: int = 10_000
    decisions_table = "broadcast_recipients"

    def decide(self, shop: Shop) -> DataFrame:
        return self._by_rules(shop, self._rules(shop.settings))

    def members_of(self, shop: Shop, segment: str) -> DataFrame:
        """Return the ``user_id`` values of one segment without computing the other segments."""
        flags, segments, tariff_segment = self._rules(shop.settings)
        if segment in segments:
            return self._by_rules(
                shop, SegmentRules(flags, {segment: segments[segment]})
            ).select("user_id")
        if re.fullmatch(r"tariff_-?\d+", segment):
            tariff_rules = SegmentRules(
                {"on_tariff": tariff_segment == segment}, {segment: col("on_tariff")}
            )
            return self._by_rules(shop, tariff_rules).select("user_id")
        raise ValueError(
            f"Unknown segment {segment!r}; choose tariff_<id> or one of {', '.join(segments)}"
        )

    @staticmethod
    def _by_rules(shop: Shop, rules: SegmentRules) -> DataFrame:
        subscriptions = with_daily_flags(shop.subscriptions, shop.catalog("tariff"))
        return _get_segment_members(
            shop.users.filter("status = 'active'"), subscriptions, rules
        )

    def _rules(self, settings: Settings) -> SegmentRules:
        status = col("status")
        end_date = col("end_date")
        live = is_live(settings)
        trial = col("is_trial")
        ended = end_date <= settings.as_of
        segment_flags = {
            "active": live & ~trial,
            "trial": trial,
            "canceled": status == "disabled",
            "expiring_3d": live
            & ~col("billed_daily")
            & (end_date <= settings.ahead(days=3)),
            "expiring_7d": live
            & ~col("billed_daily")
            & (end_date <= settings.ahead(days=7)),
            "trial_ending": live & trial & (end_date <= settings.ahead(days=3)),
            "trial_expired": trial & ended,
            "zero_traffic": live & (or_else("traffic_used_gb", 0) <= 0),
        }
        flags = {
            **segment_flags,
            "has_any": lit(True),
            "has_live": live,
            "has_lapsed": status.isin("expired", "disabled") | ended,
        }
        segments = {
            "all": lit(True),
            **{name: col(name) for name in segment_flags},
            "no_live": ~col("has_live"),
            "expired": expr(
                "NOT has_live AND (has_lapsed OR NOT has_any AND has_had_paid_subscription)"
            ),
            "low_balance": (col("balance_kopeks") > 0)
            & (col("balance_kopeks") < self.low_balance_kopeks),
            **{
                f"inactive_{days}d": col("last_activity") < settings.ago(days=days)
                for days in (30, 60, 90)
            },
            "referred": col("referred_by_id").isNotNull(),
            "direct": col("referred_by_id").isNull(),
        }
        return SegmentRules(flags, segments, when(live, expr("'tariff_' || tariff_id")))


def broadcast_audiences(
    spark: SparkSession, data_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Build the recipient list for each broadcast segment."""
    return (
        BroadcastAudiences()
        .run(spark, data_dir, **options)
        .select("segment", "user_id")
    )


@dataclass(frozen=True)
class OfferAudiences(Audiences):
    """Segments active users for promo offers and mailings (verified email only), plus any user with funds to pay."""

    renewal_kopeks: int = 20_000
    purchase_kopeks: int = 99_000
    decisions_table = "offer_recipients"

    def decide(self, shop: Shop) -> DataFrame:
        status = col("status")
        trial = col("is_trial")
        live = is_live(shop.settings)
        ended = col("end_date") <= shop.settings.as_of
        expired = (status == "expired") | ended
        segment_flags = {
            "paid_active": live & ~trial,
            "trial_active": live & trial,
            "paid_expired": expired & ~trial,
            "trial_expired": expired & trial,
        }
        flags = {
            **segment_flags,
            "has_any": lit(True),
            "has_active": status == "active",
            "has_stopped": status.isin("expired", "disabled"),
            "has_ended": ended,
            "has_running": is_running(),
        }
        active = status == "active"
        balance = col("balance_kopeks")
        email_eligible = active & expr("email IS NOT NULL AND email_verified")
        segments = {
            "no_subscription": active & ~col("has_any"),
            **{name: active & col(name) for name in segment_flags},
            "all_email": email_eligible,
            "email_only": email_eligible & expr("auth_type = 'email'"),
            "telegram_with_email": email_eligible
            & expr("auth_type = 'telegram' AND telegram_id IS NOT NULL"),
            "active_email": email_eligible & col("has_active"),
            "expired_email": email_eligible & col("has_stopped"),
            "ready_to_renew": (balance >= self.renewal_kopeks) & col("has_ended"),
            "funded_prospect": (balance >= self.purchase_kopeks) & ~col("has_running"),
        }
        return _get_segment_members(
            shop.users, shop.subscriptions, SegmentRules(flags, segments)
        )


def offer_audiences(
    spark: SparkSession, data_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Build the target lists for promo offers, email mailings and renewal outreach."""
    return OfferAudiences().run(spark, data_dir, **options).select("segment", "user_id")


@dataclass(frozen=True)
class ActivityAudiences(Audiences):
    """Segments active users by signup date, last activity, zero traffic usage and recent autopay failures."""

    decisions_table = "activity_recipients"

    def decide(self, shop: Shop) -> DataFrame:
        settings = shop.settings
        created_at = col("created_at")
        last_activity = col("last_activity")
        unused = is_live(settings) & (or_else("traffic_used_gb", 0) <= 0)
        flags = {
            "paid_zero_traffic": unused & ~col("is_trial"),
            "trial_zero_traffic": unused & col("is_trial"),
        }
        segments = {
            "new_today": created_at >= settings.midnight(),
            "new_7d": created_at >= settings.ago(days=7),
            "new_30d": created_at >= settings.ago(days=30),
            "seen_today": last_activity >= settings.midnight(),
            "inactive_7d": last_activity < settings.ago(days=7),
            **{name: col(name) for name in flags},
        }
        users = shop.users.filter("status = 'active'")
        autopay_failed = (
            read_failure_notices(shop)
            .filter(col("sent_at") >= settings.ago(days=7))
            .selectExpr("'autopay_failed' AS segment", "user_id")
            .distinct()
            .join(users.selectExpr("id AS user_id"), "user_id", "semi")
        )
        return _get_segment_members(
            users, shop.subscriptions, SegmentRules(flags, segments)
        ).unionByName(autopay_failed)


def activity_audiences(
    spark: SparkSession, data_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Build recipient lists by signup date, last activity, zero traffic usage and recent autopay failures."""
    return (
        ActivityAudiences().run(spark, data_dir, **options).select("segment", "user_id")
    )
