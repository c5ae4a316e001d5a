"""Merge, delete and audit accounts in a single restartable run."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from subledger.functions.columns import alias_columns, or_else
from subledger.maintenance.integrity import IDLE_DAYS, find_idle_users
from subledger.maintenance.merge import AccountMerge
from subledger.maintenance.references import (
    load_linked_tables,
    get_referenced_user_ids,
    build_replacement_changes,
    without_users,
)
from subledger.operators.joins import lookup
from subledger.operators.merging import union_and_sum, union_by_name
from subledger.plans.steps import RunOptions, Step
from subledger.sources.schemas import TABLES
from subledger.sources.shop import Shop
from subledger.storage.snapshots import Changes

IS_USER_BACKUP = "table_name = 'users' AND user_id IS NOT NULL"


@dataclass(frozen=True)
class UserRemoval(Step):
    """Deletes idle users and the orphaned rows of missing users, keeping backups that could restore missing users."""

    idle_days: int
    decisions_table = "removed_users"

    def decide(self, shop: Shop) -> DataFrame:
        missing_users = get_referenced_user_ids(load_linked_tables(shop, TABLES)).join(
            shop.users, "id", "anti"
        )
        return union_by_name(
            [
                find_idle_users(shop, self.idle_days).selectExpr(
                    "id AS user_id", "'erased' AS fate"
                ),
                missing_users.selectExpr("id AS user_id", "'missing' AS fate"),
            ]
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        backups = shop.records()
        missing_users = decisions.filter("fate = 'missing'")
        retained_backups, other_user_backups = (
            lookup(
                backups.filter(IS_USER_BACKUP),
                missing_users,
                "user_id",
                spread="row_id",
                how=how,
            )
            for how in ("semi", "anti")
        )
        deletion_candidates = {
            "backup_rows": backups.filter(f"NOT ({IS_USER_BACKUP})").unionByName(
                other_user_backups
            )
        }
        remaining = without_users(
            load_linked_tables(shop) | deletion_candidates,
            decisions.selectExpr("user_id AS id"),
        )
        return build_replacement_changes(
            shop,
            remaining
            | {"backup_rows": remaining["backup_rows"].unionByName(retained_backups)},
        )


def _user_row_counters(shop: Shop, count_col: str) -> list[DataFrame]:
    return [
        df.filter("user_id IS NOT NULL").select(
            *alias_columns(table_name=lit(name), user_id="user_id", **{count_col: 1})
        )
        for name, df in load_linked_tables(shop, TABLES).items()
        if "user_id" in df.columns
    ]


def _assert_no_orphaned_rows(shop: Shop, placeholders: DataFrame) -> None:
    tables = load_linked_tables(shop, TABLES) | {
        "backup_rows": shop.records().filter(f"NOT ({IS_USER_BACKUP})")
    }
    valid_user_ids = shop.users.select("id").join(
        placeholders, expr("id = user_id"), "anti"
    )
    if (
        orphans := get_referenced_user_ids(tables)
        .join(valid_user_ids, "id", "anti")
        .take(10)
    ):
        raise RuntimeError(
            f"Rows still name users who are gone, among them {[row.id for row in orphans]}"
        )


@dataclass(frozen=True)
class AccountCleanup(Step):
    """Audits the tables written by the merge and removal steps, and publishes only if no orphaned rows remain."""

    idle_days: int
    decisions_table = "cleanup_audit"

    def earlier_steps(self) -> Sequence[Step]:
        return [AccountMerge(), UserRemoval(self.idle_days)]

    def decide(self, shop: Shop) -> DataFrame:
        merged = shop.before()
        placeholders = (
            merged.table(AccountMerge.decisions_table)
            .filter("member_id != keeper_id")
            .selectExpr("member_id AS user_id", "'merged' AS fate")
        )
        _assert_no_orphaned_rows(shop, placeholders)
        counts = union_and_sum(
            *_user_row_counters(merged.before(), "rows_before"),
            *_user_row_counters(shop, "rows_after"),
            by=["table_name", "user_id"],
        )
        return counts.join(
            placeholders.unionByName(shop.table(UserRemoval.decisions_table)),
            "user_id",
            "left",
        ).select(
            "table_name",
            "user_id",
            or_else("fate", "kept").alias("fate"),
            "rows_before",
            "rows_after",
        )


def account_cleanup_run(
    spark: SparkSession,
    data_dir: str,
    *,
    idle_days: int = IDLE_DAYS,
    **options: Unpack[RunOptions],
) -> DataFrame:
    """Merge placeholder accounts, delete idle and missing users from every table, and return a row count audit.

    Inactivity is evaluated after the merge, so a subscription inherited from a placeholder protects the surviving
    account from deletion. The audit has before and after counts per table and ``user_id``, with a ``fate`` of merged,
    missing, erased or kept. The job is idempotent.
    """
    return AccountCleanup(idle_days).run(spark, data_dir, **options)
