"""Idempotent row-level repairs for the ledger and subscriptions."""

from dataclasses import dataclass
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    expr,
    max_by,
    struct,
    when,
)

from subledger.functions.columns import (
    first_matching_label,
    is_true,
    labels,
    alias_columns,
)
from subledger.functions.ledger import is_deposit, absolute_amount
from subledger.functions.subscriptions import (
    has_tariff_unique_status,
    is_recently_updated_by_panel,
    with_daily_flags,
)
from subledger.functions.text import contains_any_ignore_case, starts_with_any
from subledger.operators.joins import lookup, materialize_for_size_stats
from subledger.operators.ordering import SortOrder, last_per_key
from subledger.plans.steps import RunOptions, Step
from subledger.sources.shop import Shop
from subledger.storage.snapshots import Changes

# Description keywords that identify a deposit without a payment method as a referral reward.
REFERRAL_KEYWORDS = ("реферал", "referral", "комиссия", "бонус за первое пополнение")
# Description prefixes of deposits created by the system rather than by an administrator.
SYSTEM_DEPOSIT_PREFIXES = (
    "Выигрыш в колесе удачи:",
    "Бонус за регистрацию по кампании",
    "Бонус по промокоду",
    "Восстановленный бонус",
    "Пополнение через Tribute",
    "Пополнение через Telegram Stars",
)
DEBIT_TYPES = ("subscription_payment", "gift_payment")
CLEANED_COLUMNS = [
    "entry_type",
    "amount_kopeks",
    "payment_method",
    "external_id",
    "completed_at",
]


def normalised(ledger: DataFrame) -> DataFrame:
    """Make debits negative, default their method to ``balance``, and clear ``completed_at`` on incomplete entries."""
    is_debit = col("entry_type").isin(*DEBIT_TYPES)
    return ledger.withColumns(
        {
            "amount_kopeks": when(is_debit, -absolute_amount()).otherwise(
                col("amount_kopeks")
            ),
            "payment_method": coalesce("payment_method", when(is_debit, "balance")),
            "completed_at": when(col("is_completed"), col("completed_at")),
        }
    )


def _reclassify_deposits(ledger: DataFrame) -> DataFrame:
    """Reclassify deposits without a payment method based on their description.

    Those matching a referral keyword become referral rewards. The rest are marked manual unless system-generated.
    """
    is_unclassified = expr("entry_type = 'deposit' AND payment_method IS NULL")
    is_reward = is_true(
        is_unclassified & contains_any_ignore_case("description", REFERRAL_KEYWORDS)
    )
    is_manual = (
        is_deposit()
        & ~is_reward
        & ~is_true(starts_with_any("description", SYSTEM_DEPOSIT_PREFIXES))
    )
    return ledger.withColumns(
        {
            "entry_type": first_matching_label(
                {"referral_reward": is_reward}, otherwise=col("entry_type")
            ),
            "payment_method": coalesce("payment_method", when(is_manual, "manual")),
        }
    )


def _with_unique_external_ids(ledger: DataFrame) -> DataFrame:
    """Append ``_dup_<id>`` to the ``external_id`` of all but the first entry for each gateway payment."""
    with_payment_key = ledger.withColumn(
        "payment",
        expr("IF(external_id IS NULL, NULL, struct(payment_method, external_id))"),
    )
    duplicate_keys = (
        with_payment_key.filter("external_id IS NOT NULL")
        .groupBy("payment")
        .agg(*alias_columns(first_id=F.min("id"), bookings=count("*")))
        .filter("bookings > 1")
        .drop("bookings")
    )
    return (
        lookup(
            with_payment_key,
            materialize_for_size_stats(duplicate_keys),
            "payment",
            spread="id",
        )
        .withColumn(
            "external_id",
            expr("IF(id != first_id, external_id || '_dup_' || id, external_id)"),
        )
        .drop("payment", "first_id")
    )


@dataclass(frozen=True)
class LedgerCleanup(Step):
    """Reclassify deposits, normalize entries and make external ids unique.

    The decisions table is the cleaned ledger plus a ``changed`` flag, so the ledger is written only once.
    """

    decisions_table = "cleaned_ledger"

    def decide(self, shop: Shop) -> DataFrame:
        return (
            shop.ledger.withColumn("was", struct(CLEANED_COLUMNS))
            .transform(_reclassify_deposits)
            .transform(normalised)
            .transform(_with_unique_external_ids)
            .withColumn("changed", struct(CLEANED_COLUMNS) != col("was"))
            .drop("was")
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        return {"ledger_entries": decisions}


def ledger_cleanup(
    spark: SparkSession, data_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Rewrite the ledger with deposits reclassified, debits made negative and duplicate gateway ids made unique."""
    return (
        LedgerCleanup()
        .run(spark, data_dir, **options)
        .select("id", *CLEANED_COLUMNS, "changed")
    )


def flag_duplicate_subscriptions(
    subscriptions: DataFrame, order_by: SortOrder
) -> DataFrame:
    """Add ``is_surplus``: true if the user holds another subscription to this tariff ranked higher by ``order_by``."""
    dedup_keys = ["user_id", "tariff_id"]
    duplicate_groups = (
        subscriptions.filter(has_tariff_unique_status())
        .groupBy(dedup_keys)
        .agg(
            *alias_columns(kept_id=max_by("id", struct(*order_by)), holders=count("*"))
        )
        .filter("holders > 1")
        .drop("holders")
    )
    joined = lookup(
        subscriptions,
        materialize_for_size_stats(duplicate_groups),
        dedup_keys,
        spread="id",
    )
    return joined.select(
        *subscriptions.columns,
        is_true(has_tariff_unique_status() & expr("id != kept_id")).alias("is_surplus")
    )


@dataclass(frozen=True)
class SubscriptionRepair(Step):
    """Expire overdue subscriptions, then all but the latest per user and tariff, and fix invalid values.

    The decisions table is the repaired table plus each row's ``issues``.
    """

    overdue_minutes: int = 5
    decisions_table = "repaired_subscriptions"

    def decide(self, shop: Shop) -> DataFrame:
        settings, status = shop.settings, col("status")
        is_overdue = is_true(
            (status == "active")
            & (col("end_date") <= settings.ago(minutes=self.overdue_minutes))
            & ~is_recently_updated_by_panel(settings)
            & ~col("billed_daily")
        )
        with_overdue_expired = with_daily_flags(
            shop.subscriptions, shop.catalog("tariff")
        ).withColumns(
            {
                "is_overdue": is_overdue,
                "status": first_matching_label(
                    {"expired": is_overdue}, otherwise=status
                ),
            }
        )
        # Maps each issue to (condition, affected column, replacement value).
        repair_rules = {
            "duplicate": (col("is_surplus"), "status", "expired"),
            "negative_limit": (col("traffic_limit_gb") < 0, "traffic_limit_gb", 0),
            "negative_usage": (col("traffic_used_gb") < 0, "traffic_used_gb", 0.0),
            "no_devices": (col("device_limit") <= 0, "device_limit", 1),
            "null_squads": (
                col("connected_squads").isNull(),
                "connected_squads",
                array(),
            ),
        }
        issues = labels(
            {
                **{
                    issue: condition
                    for issue, (condition, _, _) in repair_rules.items()
                },
                "overdue": col("is_overdue"),
            }
        )
        repaired_columns = {
            column: when(condition, value).otherwise(col(column))
            for condition, column, value in repair_rules.values()
        }
        repaired = flag_duplicate_subscriptions(
            with_overdue_expired, ["created_at", "id"]
        ).withColumns({**repaired_columns, "issues": issues})
        return repaired.select(*shop.subscriptions.columns, "issues")

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        counts = (
            decisions.select(explode("issues").alias("issue"))
            .groupBy("issue")
            .agg(count("*").alias("fixes"))
        )
        return {"subscriptions": decisions, "subscription_fix_counts": counts}


def subscription_repair(
    spark: SparkSession, data_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Check all subscriptions and repair the overdue, duplicate and out-of-range ones."""
    repaired = SubscriptionRepair().run(spark, data_dir, **options)
    return repaired.select(
        "id", "status", "traffic_limit_gb", "traffic_used_gb", "device_limit", "issues"
    )


@dataclass(frozen=True)
class SingleSubscriptionCleanup(Step):
    """Drop all but each user's latest subscription, regardless of status or tariff."""

    decisions_table = "dropped_subscriptions"

    def decide(self, shop: Shop) -> DataFrame:
        latest_per_user = last_per_key(
            shop.subscriptions, ["user_id"], ["created_at", "id"], ["id"]
        ).toDF("user_id", "kept_id")
        superseded = lookup(
            shop.subscriptions, latest_per_user, "user_id", spread="id"
        ).filter("id != kept_id")
        return superseded.selectExpr("id AS subscription_id", "user_id", "kept_id")

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        return {
            "subscriptions": shop.subscriptions.join(
                decisions.selectExpr("subscription_id AS id"), "id", "anti"
            )
        }


def single_subscription_cleanup(
    spark: SparkSession, data_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Keep only each user's latest subscription, for shops that allow one per user."""
    return SingleSubscriptionCleanup().run(spark, data_dir, **options)
