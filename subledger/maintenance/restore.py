"""Restore tables from the shop's loosely typed JSON backup."""

from dataclasses import dataclass
from typing import Unpack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lower, map_contains_key, when

from subledger.functions.columns import first_matching_label, alias_columns, or_else
from subledger.functions.json_text import parse_string_map
from subledger.functions.times import parse_iso_timestamp
from subledger.operators.joins import select_flagged_keys, lookup
from subledger.operators.merging import conform_to_schema, update, with_defaults
from subledger.operators.ordering import last_per_key
from subledger.plans.steps import RunOptions, Step
from subledger.settings import Settings
from subledger.sources.schemas import NEW_USER_DEFAULTS, RECORD_TABLES
from subledger.sources.shop import Shop, parse_backup_records
from subledger.storage.scratch import materialize
from subledger.storage.snapshots import Changes

RESTORED_FIELDS = {
    "telegram_id": "bigint",
    "balance_kopeks": "bigint",
    "email_verified": "boolean",
    "referred_by_id": "bigint",
    "created_at": "timestamp",
}
TRUTHY_STRINGS = ("true", "1", "yes", "on")


def _coerce_field(field: str, settings: Settings) -> Column:
    """Cast a field to its column type, preserving nulls. Invalid values default to 0, false or ``settings.as_of``."""
    raw_value = col("fields")[field]
    casts_by_type = {
        "bigint": or_else(raw_value.try_cast("bigint"), 0),
        "boolean": lower(raw_value).isin(*TRUTHY_STRINGS),
        "timestamp": or_else(parse_iso_timestamp(raw_value), settings.as_of),
    }
    return when(raw_value.isNotNull(), casts_by_type[RESTORED_FIELDS[field]])


def _validate_user_records(
    backup_rows: DataFrame, users: DataFrame, settings: Settings
) -> DataFrame:
    """Parse each user's latest record into a ``fields`` map and add a ``rejection`` reason (null if valid)."""
    user_rows = backup_rows.filter("table_name = 'users' AND user_id IS NOT NULL")
    records = (
        last_per_key(user_rows, ["user_id"], ["row_id"], ["row_id", "row_json"])
        .withColumn("fields", parse_string_map("row_json"))
        .withColumn("chat", _coerce_field("telegram_id", settings))
    )
    chat_owners = users.groupBy(col("telegram_id").alias("chat")).agg(
        *alias_columns(first_id=F.min("id"), last_id=F.max("id"))
    )
    validated = materialize(
        lookup(records, chat_owners, "chat", spread="row_id").select(
            "user_id",
            "row_id",
            "fields",
            "chat",
            first_matching_label(
                {
                    "invalid_json": col("fields").isNull(),
                    "chat_id_taken": expr("first_id != user_id OR last_id != user_id"),
                }
            ).alias("rejection"),
        )
    )
    first_row_per_chat = (
        validated.filter("rejection IS NULL")
        .groupBy("chat")
        .agg(F.min("row_id").alias("first_row_id"))
    )
    return lookup(validated, first_row_per_chat, "chat", spread="row_id").selectExpr(
        "user_id",
        "row_id",
        "fields",
        "coalesce(rejection, IF(row_id != first_row_id, 'chat_id_repeated', NULL)) AS rejection",
    )


@dataclass(frozen=True)
class Restore(Step):
    """Upsert users from the backup. Present fields overwrite, even with null; missing fields keep their values."""

    decisions_table = "restored_users"

    def decide(self, shop: Shop) -> DataFrame:
        records = _validate_user_records(
            shop.table("backup_rows"), shop.users, shop.settings
        )
        is_accepted = expr("row_id IS NOT NULL AND rejection IS NULL")

        def should_overwrite(field: str) -> Column:
            return is_accepted & map_contains_key("fields", field)

        merged = (
            shop.users.selectExpr("id AS user_id", "true AS existed", *RESTORED_FIELDS)
            .join(records, "user_id", "full")
            .withColumns(
                {
                    field: when(
                        should_overwrite(field), _coerce_field(field, shop.settings)
                    ).otherwise(col(field))
                    for field in RESTORED_FIELDS
                }
            )
        )
        all_user_ids = shop.users.select("id").union(
            records.filter(is_accepted).select("user_id")
        )
        action = first_matching_label(
            {
                "untouched": col("row_id").isNull(),
                "rejected": ~is_accepted,
                "updated": col("existed"),
            },
            otherwise="inserted",
        )
        has_dangling_referrer = (
            should_overwrite("referred_by_id") & col("inviter_exists").isNull()
        )
        referrers = select_flagged_keys(
            all_user_ids, "inviter_exists", col("id").alias("referred_by_id")
        )
        return (
            lookup(merged, referrers, "referred_by_id", spread="user_id")
            .withColumn(
                "referred_by_id", when(~has_dangling_referrer, col("referred_by_id"))
            )
            .select(
                "user_id",
                action.alias("action"),
                *RESTORED_FIELDS,
                "row_id",
                "rejection"
            )
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        restored = decisions.withColumnRenamed("user_id", "id")
        inserted = with_defaults(
            restored.filter("action = 'inserted'"), NEW_USER_DEFAULTS
        ).withColumns(
            {
                "auth_type": expr("IF(telegram_id IS NULL, 'email', 'telegram')"),
                "email_verified": or_else("email_verified", False),
            }
        )
        users = update(
            shop.users,
            restored.filter("action = 'updated'").select("id", *RESTORED_FIELDS),
        )
        # Partition by table name once so that each smaller table scans only its own records.
        partitioned_backup = materialize(
            shop.table("backup_rows"), partition_by="table_name"
        )
        return {
            "app_users": users.union(conform_to_schema(inserted, users.schema)),
            "rejected_user_records": decisions.filter("action = 'rejected'").select(
                "row_id", "user_id", "rejection"
            ),
            **{
                name: parse_backup_records(partitioned_backup, name)
                for name in RECORD_TABLES
            },
        }


def backup_restore(
    spark: SparkSession, data_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Restore users from the JSON backup, rejecting conflicting chat IDs, and write other records as typed tables."""
    return Restore().run(spark, data_dir, **options).drop("row_id", "rejection")
