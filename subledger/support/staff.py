"""Staff access review, audit log export and support backlog."""

from dataclasses import dataclass
from datetime import datetime
from typing import Unpack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    desc_nulls_last,
    expr,
    lit,
    sort_array,
    substring,
)

from subledger.functions.columns import (
    matches_filters,
    alias_columns,
    or_else,
    is_within_bounds,
)
from subledger.functions.numbers import floor_div
from subledger.functions.times import MINUTE, elapsed_micros
from subledger.operators.joins import broadcast_if_small
from subledger.operators.merging import union_and_sum, union_by_name, update
from subledger.plans.steps import RunOptions, Step
from subledger.settings import DEFAULTS, Settings
from subledger.sources.shop import Shop
from subledger.storage.snapshots import Changes, Export
from subledger.storage.spreadsheets import csv_export, escape_formula

USER_AGENT_LENGTH = 200


def compute_effective_access(
    assignments: DataFrame, roles: DataFrame, settings: Settings
) -> DataFrame:
    """Aggregate each user's currently active roles into sorted titles, sorted permissions and the highest level."""
    active_assignments = assignments.filter("is_active AND user_id IS NOT NULL").filter(
        or_else(col("expires_at") > settings.as_of, True)
    )
    return (
        active_assignments.selectExpr("user_id", "role_id AS admin_role_id")
        .distinct()
        .join(broadcast_if_small(roles.filter("is_active")), "admin_role_id")
        .groupBy("user_id")
        .agg(
            *alias_columns(
                role_titles=sort_array(collect_set("title")),
                permissions=expr(
                    "sort_array(array_distinct(array_compact(flatten(collect_list(permissions)))))"
                ),
                top_level=or_else(F.max("role_level"), 0),
            )
        )
    )


def access_review(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """List each staff member's effective roles and permissions."""
    shop = Shop.open(spark, data_dir)
    return compute_effective_access(
        shop.table("user_roles"), shop.catalog("admin_role"), settings
    )


@dataclass(frozen=True)
class AuditFilter:
    """Filter criteria for the audit log. Fields set to None are ignored; bounds are inclusive."""

    user_id: int | None = None
    action: str | None = None
    status: str | None = None
    created_from: datetime | None = None
    created_until: datetime | None = None

    def apply(self, audit_log: DataFrame) -> DataFrame:
        fields_match = matches_filters(
            user_id=self.user_id, action=self.action, status=self.status
        )
        return audit_log.filter(
            fields_match
            & is_within_bounds("created_at", self.created_from, self.created_until)
        )


@dataclass(frozen=True)
class AuditExport(Step):
    """Exports the audit log as CSV, newest first. User-supplied text is escaped to prevent formula injection."""

    only: AuditFilter
    decisions_table = "audit_export"

    def decide(self, shop: Shop) -> DataFrame:
        return (
            self.only.apply(shop.table("audit_log"))
            .fillna("")
            .select(
                "id",
                "user_id",
                "action",
                "status",
                *alias_columns(
                    request_path=escape_formula(col("request_path")),
                    user_agent=escape_formula(
                        substring("user_agent", 1, USER_AGENT_LENGTH)
                    ),
                    created_at="created_at",
                ),
            )
        )

    def layout(self, decisions: DataFrame) -> Export:
        return csv_export(decisions.orderBy(desc_nulls_last("created_at"), desc("id")))


def audit_log_export(
    spark: SparkSession,
    data_dir: str,
    *,
    only: AuditFilter = AuditFilter(),
    **options: Unpack[RunOptions],
) -> DataFrame:
    """Export the admin audit log as CSV that is safe to open in a spreadsheet, and return the exported rows."""
    return AuditExport(only).run(spark, data_dir, **options).fillna("")


@dataclass(frozen=True)
class Backlog(Step):
    """Lists pending withdrawals, and open tickets that breach the reply SLA and have had no recent reminder."""

    deadline_minutes: int
    reminder_minutes: int
    decisions_table = "support_backlog"

    def decide(self, shop: Shop) -> DataFrame:
        settings = shop.settings

        def build_queue_columns(queue: str, queued_at_column: str) -> list[Column]:
            waited_minutes = floor_div(
                elapsed_micros(queued_at_column, settings.as_of), MINUTE
            )
            return alias_columns(
                queue=lit(queue),
                record_id="id",
                user_id="user_id",
                waited_minutes=waited_minutes,
            )

        needs_reminder = (
            (col("status") == "open")
            & (col("updated_at") <= settings.ago(minutes=self.deadline_minutes))
            & or_else(
                col("last_sla_reminder_at")
                <= settings.ago(minutes=self.reminder_minutes),
                True,
            )
        )
        return union_by_name(
            [
                shop.table("tickets")
                .filter(needs_reminder)
                .select(build_queue_columns("ticket", "updated_at")),
                shop.table("withdrawals")
                .filter("status = 'pending'")
                .select(
                    *build_queue_columns("withdrawal", "created_at"), "amount_kopeks"
                ),
            ]
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        tickets = shop.table("tickets")
        reminder_updates = decisions.filter("queue = 'ticket'").select(
            *alias_columns(id="record_id", last_sla_reminder_at=shop.settings.as_of)
        )
        return {
            "tickets": update(tickets, reminder_updates),
            "support_counts": union_and_sum(
                tickets.selectExpr("'ticket' AS queue", "status", "1 AS records"),
                shop.table("withdrawals").selectExpr(
                    "'withdrawal' AS queue", "status", "1 AS records", "amount_kopeks"
                ),
                by=["queue", "status"],
            ),
        }


def support_backlog(
    spark: SparkSession,
    data_dir: str,
    *,
    deadline_minutes: int = 5,
    reminder_minutes: int = 15,
    **options: Unpack[RunOptions],
) -> DataFrame:
    """Find tickets that breach the reply SLA and withdrawal requests awaiting review."""
    return Backlog(deadline_minutes, reminder_minutes).run(spark, data_dir, **options)
