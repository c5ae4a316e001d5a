"""Upsert panel accounts into the subscriptions table, matching on account UUID or chat id."""

from dataclasses import dataclass
from typing import Unpack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_min,
    coalesce,
    col,
    collect_list,
    count_if,
    expr,
    greatest,
    lit,
    lower,
    size,
    struct,
    when,
)

from subledger.functions.columns import first_matching_label, alias_columns, or_else
from subledger.functions.numbers import GIB, clamp_min, floor_div
from subledger.functions.subscriptions import (
    get_current_subscriptions,
    is_recently_updated_by_panel,
    new_subscriptions,
)
from subledger.functions.text import null_if_empty, strip_whitespace
from subledger.functions.times import MINUTE, elapsed_micros
from subledger.operators.joins import lookup, materialize_for_size_stats
from subledger.operators.merging import (
    conform_to_schema,
    union_by_name,
    update,
    with_defaults,
)
from subledger.operators.ordering import last_per_key
from subledger.panel.accounts import load_panel_accounts, deduplicate_by_chat
from subledger.plans.steps import RunOptions, Step
from subledger.settings import Settings
from subledger.sources.schemas import NEW_USER_DEFAULTS
from subledger.sources.shop import Shop
from subledger.storage.scratch import materialize
from subledger.storage.snapshots import Changes

# Differences within these tolerances are treated as rounding errors and ignored.
END_TOLERANCE = MINUTE
USAGE_TOLERANCE_GB = 0.01

SYNCED_COLUMNS = ["status", "end_date", "traffic_used_gb", "device_limit"]


def _alias_account_columns(accounts: DataFrame) -> DataFrame:
    """Rename account columns that collide with subscription columns, and add usage in GiB as ``panel_gb``."""
    renamed = accounts.withColumnsRenamed(
        {"status": "panel_status", "device_limit": "panel_devices"}
    )
    return renamed.withColumn("panel_gb", or_else("used_bytes", 0) / GIB)


def _apply_panel_updates(
    matched: DataFrame, can_expire: Column, settings: Settings
) -> DataFrame:
    """Apply panel values to subscriptions joined to their accounts. Only active accounts update the end date."""
    panel_status = col("panel_status")
    current_end = col("end_date")
    panel_end = col("expire_at")
    end_changed = (
        (panel_status == "ACTIVE")
        & col("has_expiry")
        & (F.abs(elapsed_micros(current_end, panel_end)) > END_TOLERANCE)
    )
    new_end = when(end_changed, panel_end).otherwise(current_end)
    current_gb = or_else("traffic_used_gb", 0.0)
    panel_gb = col("panel_gb")
    status_conditions = {
        "active": (panel_status == "ACTIVE") & (new_end > settings.as_of),
        "limited": panel_status == "LIMITED",
        "disabled": panel_status == "DISABLED",
        "expired": (new_end <= settings.as_of) & can_expire,
    }
    return matched.select(
        "id",
        "user_id",
        "telegram_id",
        "panel_uuid",
        "squads",
        *alias_columns(
            action=lit("updated"),
            status=first_matching_label(status_conditions, otherwise=col("status")),
            end_date=new_end,
            traffic_used_gb=when(
                F.abs(panel_gb - current_gb) > USAGE_TOLERANCE_GB, panel_gb
            ).otherwise(current_gb),
            device_limit=greatest("device_limit", "panel_devices", lit(1)),
        ),
    )


def _build_new_subscriptions(accounts: DataFrame, settings: Settings) -> DataFrame:
    """Build a new subscription row for each account. Rows without a ``user_id`` are marked ``dropped``."""
    status_conditions = {
        "expired": col("expire_at") <= settings.as_of,
        "active": col("panel_status") == "ACTIVE",
    }
    return accounts.select(
        "user_id",
        "telegram_id",
        "panel_uuid",
        "squads",
        *alias_columns(
            action=expr("IF(user_id IS NULL, 'dropped', 'created')"),
            status=first_matching_label(status_conditions, otherwise="disabled"),
            end_date="expire_at",
            traffic_used_gb="panel_gb",
            traffic_limit_gb=floor_div(clamp_min("limit_bytes", 0), GIB).try_cast(
                "int"
            ),
            device_limit=clamp_min("panel_devices", 1),
        ),
    )


def _with_owner(accounts: DataFrame, users: DataFrame) -> DataFrame:
    """Add the lowest ``user_id`` that matches on chat id, falling back to a match on verified email.

    The account's email is trimmed and compared case-insensitively.
    """
    normalized_email = null_if_empty(lower(strip_whitespace("email"))).alias("address")
    owners_by_chat = users.groupBy("telegram_id").agg(F.min("id").alias("chat_owner"))
    verified_users = users.filter("email_verified")
    owners_by_email = verified_users.groupBy(lower("email").alias("address")).agg(
        F.min("id").alias("email_owner")
    )
    joined = lookup(
        accounts.select("*", normalized_email),
        owners_by_chat,
        "telegram_id",
        spread="panel_uuid",
    )
    joined = lookup(joined, owners_by_email, "address", spread="panel_uuid")
    return joined.withColumn("user_id", coalesce("chat_owner", "email_owner"))


def _with_covering_tariff(rows: DataFrame, tariffs: DataFrame) -> DataFrame:
    """Add the lowest active ``tariff_id`` that allows all of a row's ``squads``.

    The value is null if the row has no squads or no tariff matches.
    """
    active_tariffs = (
        tariffs.filter("is_active")
        .agg(collect_list(struct("tariff_id", "allowed_squads")))
        .scalar()
    )
    matching_tariffs = F.filter(
        "on_sale",
        lambda tariff: size(array_except("squads", tariff["allowed_squads"])) == 0,
    )
    min_tariff_id = when(size("squads") > 0, array_min(matching_tariffs["tariff_id"]))
    return (
        rows.withColumn("on_sale", active_tariffs)
        .withColumn("tariff_id", min_tariff_id)
        .drop("on_sale")
    )


class PanelSync(Step):
    """Base step that upserts subscriptions from the sync decisions and counts the rows per action."""

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        changes = decisions.filter("action = 'updated'").selectExpr(
            "id",
            *SYNCED_COLUMNS,
            "IF(size(squads) > 0, squads, NULL) AS connected_squads",
        )
        updated = update(shop.subscriptions, changes, policy="supplied")
        created = (
            shop.new_rows(
                "subscriptions",
                decisions.filter("action = 'created'"),
                ["panel_uuid", "telegram_id"],
            )
            .transform(_with_covering_tariff, shop.catalog("tariff"))
            .withColumnRenamed("squads", "connected_squads")
            .transform(new_subscriptions, shop.settings)
        )
        counts = (
            count_if(col("action") == action).alias(action)
            for action in ("created", "updated", "dropped")
        )
        return {
            "subscriptions": updated.union(conform_to_schema(created, updated.schema)),
            "panel_sync_counts": decisions.agg(*counts),
        }


@dataclass(frozen=True)
class SyncByAccount(PanelSync):
    """Upsert subscriptions from the latest record of each panel account, matching on ``panel_uuid``."""

    decisions_table = "panel_sync_actions"

    def decide(self, shop: Shop) -> DataFrame:
        panel_records = load_panel_accounts(shop).filter("panel_uuid IS NOT NULL")
        accounts = materialize(
            _alias_account_columns(last_per_key(panel_records, ["panel_uuid"], ["seq"]))
        )
        matched = lookup(
            shop.subscriptions, accounts, "panel_uuid", spread="id", how="inner"
        )
        unmatched = materialize_for_size_stats(
            accounts.join(
                shop.subscriptions.select("panel_uuid").distinct(), "panel_uuid", "anti"
            )
        )
        return union_by_name(
            [
                _apply_panel_updates(matched, lit(True), shop.settings),
                _build_new_subscriptions(
                    _with_owner(unmatched, shop.users), shop.settings
                ),
            ]
        )


def panel_sync(
    spark: SparkSession, data_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Upsert subscriptions from panel accounts. ``target`` is the subscription id, or ``new:<panel_uuid>`` if new."""
    actions = (
        SyncByAccount().run(spark, data_dir, **options).filter("action != 'dropped'")
    )
    return actions.selectExpr(
        "coalesce(string(id), 'new:' || panel_uuid) AS target",
        "user_id",
        *SYNCED_COLUMNS,
    )


@dataclass(frozen=True)
class SyncByChat(PanelSync):
    """Upsert each user's current subscription from the panel account with their chat id, creating missing users.

    Subscriptions recently updated by a webhook are skipped. Active subscriptions are never marked expired,
    because they may have been renewed since the account list was fetched.
    """

    decisions_table = "panel_chat_sync_actions"

    def decide(self, shop: Shop) -> DataFrame:
        owners = shop.users.groupBy("telegram_id").agg(F.min("id").alias("user_id"))
        accounts = materialize(
            _alias_account_columns(deduplicate_by_chat(load_panel_accounts(shop))).join(
                owners, "telegram_id", "left"
            )
        )
        current_subscriptions = get_current_subscriptions(
            shop.subscriptions, "id", "last_webhook_update_at", *SYNCED_COLUMNS
        )
        accounts_with_owner = accounts.filter("user_id IS NOT NULL").join(
            current_subscriptions, "user_id", "left"
        )
        matched = accounts_with_owner.filter(
            col("id").isNotNull() & ~is_recently_updated_by_panel(shop.settings)
        )
        new_user_accounts = shop.new_rows(
            "app_users", accounts.filter("user_id IS NULL"), ["telegram_id"]
        )
        return union_by_name(
            [
                _apply_panel_updates(
                    matched, expr("NOT status <=> 'active'"), shop.settings
                ),
                _build_new_subscriptions(
                    accounts_with_owner.filter("id IS NULL"), shop.settings
                ),
                _build_new_subscriptions(
                    new_user_accounts.withColumn("user_id", col("id")), shop.settings
                ).withColumn("is_new_user", lit(True)),
            ]
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        new_users = decisions.filter("is_new_user").selectExpr(
            "user_id AS id", "telegram_id", "panel_uuid"
        )
        defaults = {
            **NEW_USER_DEFAULTS,
            "auth_type": "telegram",
            "created_at": shop.settings.as_of,
        }
        users = shop.extended("app_users", with_defaults(new_users, defaults))
        return {**super().apply(shop, decisions), "app_users": users}


def panel_sync_by_chat(
    spark: SparkSession, data_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Upsert subscriptions from panel accounts by chat id, for shops that sell one subscription per user."""
    actions = SyncByChat().run(spark, data_dir, **options)
    return actions.selectExpr(
        "telegram_id",
        "user_id",
        "is_new_user IS TRUE AS is_new_user",
        "id AS subscription_id",
        *SYNCED_COLUMNS,
    )
