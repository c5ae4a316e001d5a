"""Repair orphaned user references and erase inactive users from all tables."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from subledger.functions.columns import alias_columns
from subledger.maintenance.references import (
    load_linked_tables,
    build_replacement_changes,
    get_user_foreign_keys,
    without_users,
)
from subledger.operators.joins import filter_by_keys, broadcast_if_small, lookup
from subledger.operators.merging import union_and_sum, union_by_name
from subledger.plans.steps import RunOptions, Step
from subledger.sources.shop import Shop
from subledger.storage.scratch import materialize
from subledger.storage.snapshots import Changes

IDLE_DAYS = 90
REPAIRED_TABLES = (
    "app_users",
    "subscriptions",
    "ledger_entries",
    "referral_earnings",
    "campaign_registrations",
    "payment_callbacks",
)


def erase_users_from_tables(
    shop: Shop, user_ids: DataFrame, table_names: Iterable[str] | None = None
) -> Changes:
    """Return the changes that erase users from the given tables (default: all that reference users).

    ``user_ids`` must have exactly one column.
    """
    return build_replacement_changes(
        shop, without_users(load_linked_tables(shop, table_names), user_ids.toDF("id"))
    )


@dataclass(frozen=True)
class OrphanRepair(Step):
    """Repair foreign keys that reference missing users.

    Rows are pre-aggregated by foreign key value, so only distinct ids are joined against the user table.
    """

    decisions_table = "orphans"

    def decide(self, shop: Shop) -> DataFrame:
        references = [
            df.filter(fk.named_id.isNotNull()).select(
                *alias_columns(
                    table_name=lit(name),
                    column_name=lit(fk.column),
                    missing_user_id=fk.column,
                    action=lit(fk.on_delete),
                    row_count=1,
                )
            )
            for name, df in load_linked_tables(shop, REPAIRED_TABLES).items()
            for fk in get_user_foreign_keys(name, df.columns)
        ]
        counts = union_and_sum(
            *references, by=["table_name", "column_name", "missing_user_id", "action"]
        )
        return counts.join(shop.users, expr("missing_user_id = id"), "anti")

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        return erase_users_from_tables(
            shop, decisions.select("missing_user_id").distinct(), REPAIRED_TABLES
        )


def orphan_repair(
    spark: SparkSession, data_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Repair every reference to a missing user by nulling the foreign key or dropping the row."""
    return OrphanRepair().run(spark, data_dir, **options)


def find_idle_users(shop: Shop, idle_days: int) -> DataFrame:
    """Return the ``id`` of each active-status user with no activity or subscription in the last ``idle_days`` days."""
    cutoff = shop.settings.ago(days=idle_days)
    recent_subscribers = (
        shop.subscriptions.filter(col("end_date") >= cutoff)
        .selectExpr("user_id AS id")
        .distinct()
    )
    idle_users = shop.users.filter(
        (col("status") == "active") & (col("last_activity") < cutoff)
    )
    return materialize(idle_users.select("id").join(recent_subscribers, "id", "anti"))


def _plan_record_erasures(shop: Shop, user_ids: DataFrame) -> DataFrame:
    """Return the erasure action for each auxiliary record and campaign of the given users or their subscriptions.

    Campaigns, guest purchases and offers made to other users involve other parties, so they are only unlinked.
    """
    erased_users = broadcast_if_small(
        user_ids.selectExpr("user_id", "true AS user_is_gone")
    )
    erased_subscriptions = filter_by_keys(
        shop.subscriptions, user_ids, "user_id"
    ).selectExpr("id AS subscription_id", "user_id AS owner_id")
    records = union_by_name(
        [
            shop.records().selectExpr(
                "table_name", "row_id AS record_id", "user_id", "subscription_id"
            ),
            shop.catalog("campaign").selectExpr(
                "'campaign' AS table_name",
                "campaign_id AS record_id",
                "partner_user_id AS user_id",
            ),
        ]
    )
    should_unlink = expr(
        "table_name IN ('campaign', 'guest_purchases') OR table_name = 'discount_offers' AND user_is_gone IS NULL"
    )
    return (
        lookup(
            lookup(records, erased_users, "user_id", spread="record_id"),
            erased_subscriptions,
            "subscription_id",
            spread="record_id",
        )
        .filter("user_is_gone OR owner_id IS NOT NULL")
        .select(
            "table_name",
            "record_id",
            *alias_columns(
                erased_user_id=expr("IF(user_is_gone, user_id, owner_id)"),
                action=when(should_unlink, "unlinked").otherwise("deleted"),
                user_id=expr("IF(user_is_gone, NULL, user_id)"),
                subscription_id=expr("IF(owner_id IS NULL, subscription_id, NULL)"),
            )
        )
    )


@dataclass(frozen=True)
class Erasure(Step):
    """Erase the users returned by ``find_idle_users`` from all tables.

    The decisions table holds each user's row counts in the core tables.
    """

    idle_days: int = IDLE_DAYS
    decisions_table = "erased_users"

    def decide(self, shop: Shop) -> DataFrame:
        idle_users = find_idle_users(shop, self.idle_days)
        counts = union_and_sum(
            shop.subscriptions.selectExpr("user_id", "1 AS subscriptions_removed"),
            shop.ledger.selectExpr("user_id", "1 AS ledger_removed"),
            shop.callbacks.selectExpr("user_id", "1 AS callbacks_removed"),
            shop.registrations.selectExpr("user_id", "1 AS registrations_removed"),
            shop.earnings.selectExpr(
                "explode(array_distinct(array(user_id, referral_id))) AS user_id",
                "1 AS earnings_removed",
            ),
            shop.users.join(idle_users, "id", "anti").selectExpr(
                "referred_by_id AS user_id", "1 AS referrals_unlinked"
            ),
            by=["user_id"],
        )
        return (
            idle_users.selectExpr("id AS user_id")
            .join(counts, "user_id", "left")
            .fillna(0)
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        return erase_users_from_tables(shop, decisions.select("user_id"))


@dataclass(frozen=True)
class ErasureCascade(Step):
    """Erase users like ``Erasure``, with one decision per auxiliary record or campaign instead of per user."""

    idle_days: int
    decisions_table = "erased_records"

    def decide(self, shop: Shop) -> DataFrame:
        return _plan_record_erasures(
            shop, find_idle_users(shop, self.idle_days).toDF("user_id")
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        return erase_users_from_tables(shop, find_idle_users(shop, self.idle_days))


def inactive_user_erasure(
    spark: SparkSession,
    data_dir: str,
    *,
    idle_days: int = IDLE_DAYS,
    **options: Unpack[RunOptions]
) -> DataFrame:
    """Erase long-inactive users from all tables and return per-user counts of the affected core table rows."""
    return Erasure(idle_days).run(spark, data_dir, **options)


def erasure_cascade(
    spark: SparkSession,
    data_dir: str,
    *,
    idle_days: int = IDLE_DAYS,
    **options: Unpack[RunOptions]
) -> DataFrame:
    """Erase long-inactive users and return an audit row for each deleted or unlinked auxiliary record or campaign."""
    return (
        ErasureCascade(idle_days)
        .run(spark, data_dir, **options)
        .drop("user_id", "subscription_id")
    )
