"""User notification jobs. They select and log the messages that are due; the bot is responsible for delivery."""

from dataclasses import dataclass
from typing import NamedTuple, Unpack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    expr,
    inline,
    lit,
    struct,
    when,
)

from subledger.functions.columns import first_matching_label, alias_columns, or_else
from subledger.functions.json_text import unpack_json
from subledger.functions.numbers import clamp_min, clamp
from subledger.functions.subscriptions import (
    is_live,
    is_running,
    join_owners,
    with_daily_flags,
)
from subledger.functions.times import full_days_between
from subledger.operators.merging import upsert
from subledger.plans.steps import RunOptions, Step
from subledger.settings import DEFAULTS, Settings
from subledger.sources.shop import Shop
from subledger.storage.snapshots import Changes

# Maps each notification setting to its data type and default value.
NOTIFICATION_PREFERENCES = {
    "subscription_expiry_enabled": ("boolean", True),
    "subscription_expiry_days": ("bigint", 3),
    "traffic_warning_enabled": ("boolean", True),
    "traffic_warning_percent": ("bigint", 80),
    "balance_low_enabled": ("boolean", False),
    "balance_low_threshold": ("bigint", 100),
}
# Minimum and maximum warning threshold a user can configure, as a percentage of the quota.
QUOTA_WARNING_PERCENTS = (50, 99)


class WinbackWave(NamedTuple):
    """A follow-up that is due from ``first_day`` to ``day_after`` (exclusive) days after a subscription ends."""

    first_day: int
    day_after: int
    discount_percent: int | None


WINBACK_WAVES = {
    "expired_1d": WinbackWave(1, 2, None),
    "expired_discount_wave2": WinbackWave(2, 4, 10),
    "expired_discount_wave3": WinbackWave(5, 6, 20),
}

NOTICE_KEY = ["subscription_id", "notification_type"]


def _with_preferences(df: DataFrame) -> DataFrame:
    """Replace ``notification_settings`` with one column per preference, filling nulls with the defaults."""
    unpacked = unpack_json(
        df,
        "notification_settings",
        {name: dtype for name, (dtype, _) in NOTIFICATION_PREFERENCES.items()},
    )
    return unpacked.fillna(
        {name: default for name, (_, default) in NOTIFICATION_PREFERENCES.items()}
    )


@dataclass(frozen=True)
class ExpiryReminders(Step):
    """Selects the most urgent reminder that is due for each live subscription, unless it was already sent.

    Paid subscriptions honour the user's preferences. The final reminder before a trial ends is always sent.
    """

    warning_days: tuple[int, ...] = (1, 3)
    trial_hours: int = 2
    decisions_table = "expiry_reminders"

    def decide(self, shop: Shop) -> DataFrame:
        settings = shop.settings
        end_date = col("end_date")
        trial_cutoff = settings.ahead(hours=self.trial_hours)
        cutoff = max(settings.ahead(days=max(self.warning_days)), trial_cutoff)
        expiring = shop.subscriptions.filter(is_live(settings) & (end_date <= cutoff))
        users = shop.users.withColumnRenamed("status", "user_status")
        days_before = coalesce(
            *(
                when(end_date <= settings.ahead(days=days), days)
                for days in sorted(self.warning_days)
            )
        )
        matches_preferences = col("subscription_expiry_enabled") & (
            days_before <= clamp_min("subscription_expiry_days", 1)
        )
        is_trial = col("is_trial")
        notification_type = first_matching_label(
            {
                "expiring": ~is_trial & ~col("is_daily") & matches_preferences,
                f"trial_{self.trial_hours}h": is_trial
                & (col("user_status") == "active")
                & (end_date <= trial_cutoff),
            }
        )
        with_owners = join_owners(
            expiring, users, "user_status", "notification_settings"
        )
        enriched = with_daily_flags(with_owners, shop.catalog("tariff"))
        reminders = _with_preferences(enriched).select(
            *alias_columns(
                subscription_id="id",
                user_id="user_id",
                notification_type=notification_type,
                days_before=when(~is_trial, days_before),
            )
        )
        # A struct join key makes the comparison null-safe, since days_before can be null.
        join_key = struct(*NOTICE_KEY, "days_before").alias("notice")
        sent_keys = shop.table("sent_notifications").select(join_key).distinct()
        return (
            reminders.filter("notification_type IS NOT NULL")
            .select("*", join_key)
            .join(sent_keys, "notice", "anti")
            .drop("notice")
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        return {
            "sent_notifications": shop.inserted(
                "sent_notifications", decisions, ["subscription_id"]
            )
        }


def expiry_reminders(
    spark: SparkSession, data_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Queue each expiring subscription's most urgent due reminder exactly once, honouring the user's preferences."""
    return ExpiryReminders().run(spark, data_dir, **options)


def _due_wave(settings: Settings) -> Column:
    """Return the due wave as a ``(notification_type, discount_percent)`` struct, or null if none is due."""

    def when_due(name: str, wave: WinbackWave) -> Column:
        is_due = full_days_between("end_date", settings.as_of).between(
            wave.first_day, wave.day_after - 1
        )
        percent = lit(wave.discount_percent).cast("int")
        return when(
            is_due,
            struct(
                *alias_columns(notification_type=lit(name), discount_percent=percent)
            ),
        )

    return coalesce(*(when_due(name, wave) for name, wave in WINBACK_WAVES.items()))


@dataclass(frozen=True)
class Winback(Step):
    """Queues each of ``WINBACK_WAVES`` once. An unclaimed offer from the same wave is refreshed, not duplicated."""

    offer_hours: int = 24
    decisions_table = "winback_messages"

    def decide(self, shop: Shop) -> DataFrame:
        settings = shop.settings
        end_date = col("end_date")
        lookback_start = settings.ago(
            days=max(wave.day_after for wave in WINBACK_WAVES.values())
        )
        lapsed = shop.subscriptions.filter(
            ~col("is_trial") & end_date.between(lookback_start, settings.as_of)
        )
        open_offers = (
            shop.table("discount_offers")
            .filter("is_active AND claimed_at IS NULL")
            .groupBy(NOTICE_KEY)
            .agg(F.max("id").alias("offer_id"))
        )
        is_offer = col("discount_percent").isNotNull()
        return (
            with_daily_flags(join_owners(lapsed, shop.users), shop.catalog("tariff"))
            .filter("NOT is_daily")
            .withColumn("wave", _due_wave(settings))
            .filter("wave IS NOT NULL")
            .selectExpr("id AS subscription_id", "user_id", "wave.*")
            .join(
                shop.table("sent_notifications").select(NOTICE_KEY).distinct(),
                NOTICE_KEY,
                "anti",
            )
            .join(open_offers, NOTICE_KEY, "left")
            .select(
                "subscription_id",
                "user_id",
                "notification_type",
                "discount_percent",
                *alias_columns(
                    offer_expires_at=when(
                        is_offer, settings.ahead(hours=self.offer_hours)
                    ),
                    offer_action=when(
                        is_offer, expr("IF(offer_id IS NULL, 'created', 'refreshed')")
                    ),
                    offer_id="offer_id",
                ),
            )
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        offers = decisions.filter("offer_action IS NOT NULL").selectExpr(
            "offer_id AS id",
            "user_id",
            *NOTICE_KEY,
            "discount_percent",
            "offer_expires_at AS expires_at",
            "true AS is_active",
        )
        new_offers = shop.new_rows(
            "discount_offers", offers.filter("id IS NULL"), ["subscription_id"]
        )
        return {
            "discount_offers": upsert(
                shop.table("discount_offers"),
                offers.filter("id IS NOT NULL").unionByName(new_offers),
            ),
            "sent_notifications": shop.inserted(
                "sent_notifications", decisions, ["subscription_id"]
            ),
        }


def winback_waves(
    spark: SparkSession, data_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Follow up on lapsed paid subscriptions with a reminder, then with increasing discount offers."""
    return Winback().run(spark, data_dir, **options).drop("offer_id")


@dataclass(frozen=True)
class UsageWarnings(Step):
    """Finds running subscriptions near their quota, and users with a low balance and an upcoming autopay."""

    autopay_days: int = 3
    decisions_table = "usage_warnings"

    def decide(self, shop: Shop) -> DataFrame:
        reachable_users = shop.users.filter("telegram_id IS NOT NULL")
        subscriptions = join_owners(
            shop.subscriptions.filter(is_running()),
            reachable_users,
            "balance_kopeks",
            "notification_settings",
        )
        usage_percent = expr(
            "IF(traffic_limit_gb > 0, coalesce(traffic_used_gb, 0) / traffic_limit_gb * 100, NULL)"
        )
        usage_threshold = clamp("traffic_warning_percent", *QUOTA_WARNING_PERCENTS)
        balance = or_else("balance_kopeks", 0)
        balance_threshold = clamp_min("balance_low_threshold", 0)
        renews_soon = col("autopay_enabled") & (
            col("end_date") <= shop.settings.ahead(days=self.autopay_days)
        )
        quota_warning = when(
            col("traffic_warning_enabled") & (usage_percent >= usage_threshold),
            struct(
                *alias_columns(
                    warning=lit("quota"),
                    subject_id="id",
                    observed=usage_percent,
                    threshold=usage_threshold,
                )
            ),
        )
        balance_warning = when(
            col("balance_low_enabled") & renews_soon & (balance < balance_threshold),
            struct(
                *alias_columns(
                    warning=lit("low_balance"),
                    subject_id="user_id",
                    observed=balance.cast("double"),
                    threshold=balance_threshold,
                )
            ),
        )
        warnings = _with_preferences(subscriptions).select(
            "user_id", inline(array_compact(array(quota_warning, balance_warning)))
        )
        return warnings.select(
            "warning", "subject_id", "user_id", "observed", "threshold"
        ).distinct()


@dataclass(frozen=True)
class NewUsageWarnings(UsageWarnings):
    """Suppresses warnings already sent in the last ``quiet_hours``, so that hourly runs do not repeat them."""

    quiet_hours: int = 24

    def decide(self, shop: Shop) -> DataFrame:
        return (
            super()
            .decide(shop)
            .join(self._recently_sent(shop), ["warning", "subject_id"], "anti")
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        new_warnings = decisions.select(
            "warning", "subject_id", lit(shop.settings.as_of).alias("sent_at")
        )
        return {"sent_warnings": new_warnings.unionByName(self._recently_sent(shop))}

    def _recently_sent(self, shop: Shop) -> DataFrame:
        sent_warnings = shop.table_or_empty(
            "sent_warnings", "warning string, subject_id bigint, sent_at timestamp"
        )
        return sent_warnings.filter(
            col("sent_at") > shop.settings.ago(hours=self.quiet_hours)
        )


def quota_and_balance_warnings(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the users who are near their traffic quota or have a low balance before an autopay."""
    return UsageWarnings().decide(Shop.open(spark, data_dir, settings))
