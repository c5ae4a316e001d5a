"""Merge placeholder accounts, created by gifts to a username, into the real account with that username."""

from dataclasses import dataclass
from typing import Unpack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bool_or,
    coalesce,
    col,
    count,
    element_at,
    expr,
    lit,
    lower,
    min_by,
    nullif,
    struct,
    when,
)

from subledger.functions.columns import first_matching_label, alias_columns
from subledger.functions.json_text import unpack_json
from subledger.functions.numbers import clamp_min, total
from subledger.maintenance.references import (
    PERSISTENT_TABLES,
    load_linked_tables,
    build_replacement_changes,
    get_user_foreign_keys,
    join_parent,
)
from subledger.maintenance.repairs import flag_duplicate_subscriptions
from subledger.operators.joins import broadcast_if_small, lookup
from subledger.operators.merging import union_and_sum, union_by_name, update
from subledger.operators.ordering import first_per_key, nulls_last
from subledger.plans.steps import RunOptions, Step
from subledger.sources.schemas import TABLES
from subledger.sources.shop import Shop
from subledger.storage.scratch import materialize
from subledger.storage.snapshots import Changes

# Ordered from lowest to highest rank; a merged account keeps the highest.
PARTNER_STATUSES = ["none", "rejected", "pending", "approved"]
REPORTED_FIELDS = [
    "balance_kopeks",
    "has_had_paid_subscription",
    "partner_status",
    "email",
]
EXTERNAL_LOGIN_FIELDS = ["google_id", "yandex_id", "discord_id", "vk_id"]
# When null on the keeper (the surviving account), these are filled from the first placeholder with a value.
INHERITED_FIELDS = [
    *EXTERNAL_LOGIN_FIELDS,
    "referral_commission_percent",
    "referred_by_id",
]
MERGED_FIELDS = [
    *REPORTED_FIELDS,
    "has_made_first_topup",
    "email_verified",
    *INHERITED_FIELDS,
]
# Maps auxiliary tables to the field that must be unique per user.
PER_USER_UNIQUE_KEYS = {
    "group_members": "promo_group_id",
    "poll_responses": "poll_id",
    "round_attempts": "round_id",
}
KEEPER_FIRST_ORDER = "struct(member_id != keeper_id, member_id)"
HISTORY_METRICS = [
    "subscription_count",
    "ledger_count",
    "referral_count",
    "earned_kopeks",
]


def find_merge_groups(users: DataFrame) -> DataFrame:
    """Return ``member_id`` and ``keeper_id`` for every matched placeholder and every account it merges into.

    A placeholder is a Telegram account without a ``telegram_id``. Its keeper is the lowest-id user with a
    ``telegram_id`` and the same username, ignoring case. A keeper is thus never a placeholder, and merges cannot chain.
    """
    eligible_users = users.filter(
        "NOT status <=> 'deleted' AND username != ''"
    ).withColumn("handle", lower("username"))
    keepers = (
        eligible_users.filter("telegram_id IS NOT NULL")
        .groupBy("handle")
        .agg(F.min("id").alias("keeper_id"))
    )
    placeholders = eligible_users.filter(
        "auth_type = 'telegram' AND telegram_id IS NULL"
    )
    pairs = lookup(placeholders, keepers, "handle", spread="id", how="inner")
    return pairs.selectExpr(
        "explode(array(id, keeper_id)) AS member_id", "keeper_id"
    ).distinct()


def _with_keeper_ids(df: DataFrame, groups: DataFrame, *columns: str) -> DataFrame:
    """Add ``<column>_keeper`` for each user id column; null if the user is not in a merge group."""
    for column in columns:
        keepers = groups.selectExpr(
            f"member_id AS {column}", f"keeper_id AS {column}_keeper"
        )
        df = lookup(df, broadcast_if_small(keepers), column, spread=struct("*"))
    return df


def _remap_user_ids(df: DataFrame, groups: DataFrame, *columns: str) -> DataFrame:
    with_keepers = _with_keeper_ids(df, groups, *columns)
    return with_keepers.withColumns(
        {column: coalesce(f"{column}_keeper", column) for column in columns}
    )


def _aggregate_accounts(members: DataFrame) -> DataFrame:
    """Aggregate group members into one row per keeper.

    Balances are summed, including negative ones. The email is the keeper's, falling back to that of the first
    placeholder that has one.
    """
    status_rank = clamp_min(
        array_position(lit(PARTNER_STATUSES), col("partner_status")), 1
    ).cast("int")

    def precedence(field: str) -> Column:
        return when(col(field).isNotNull(), expr(KEEPER_FIRST_ORDER))

    return (
        members.groupBy(col("keeper_id").alias("user_id"))
        .agg(
            *alias_columns(
                merged_accounts=count("*") - 1,
                balance_kopeks=total("balance_kopeks"),
                has_had_paid_subscription=bool_or("has_had_paid_subscription"),
                has_made_first_topup=bool_or("has_made_first_topup"),
                partner_status=element_at(lit(PARTNER_STATUSES), F.max(status_rank)),
                contact=min_by(struct("email", "email_verified"), precedence("email")),
                **{
                    field: min_by(field, precedence(field))
                    for field in INHERITED_FIELDS
                },
                **{metric: total(metric) for metric in HISTORY_METRICS},
            )
        )
        .select("*", "contact.*")
    )


def _aggregate_member_history(shop: Shop, groups: DataFrame) -> DataFrame:
    """Compute ``HISTORY_METRICS`` per ``member_id``, excluding referrals and earnings within a merge group."""
    referrals = _with_keeper_ids(
        shop.users.filter("referred_by_id IS NOT NULL"), groups, "referred_by_id", "id"
    )
    external_referrals = referrals.filter("NOT referred_by_id_keeper <=> id_keeper")
    earnings = _with_keeper_ids(shop.earnings, groups, "user_id", "referral_id")
    external_earnings = earnings.filter("NOT user_id_keeper <=> referral_id_keeper")
    return union_and_sum(
        shop.subscriptions.selectExpr(
            "user_id AS member_id", "1 AS subscription_count"
        ),
        shop.ledger.selectExpr("user_id AS member_id", "1 AS ledger_count"),
        external_referrals.selectExpr(
            "referred_by_id AS member_id", "1 AS referral_count"
        ),
        external_earnings.selectExpr(
            "user_id AS member_id", "amount_kopeks AS earned_kopeks"
        ),
        by=["member_id"],
    )


def _merge_users(users: DataFrame, members: DataFrame) -> DataFrame:
    """Update keepers with their group's merged values, soft-delete and clear placeholders, and remap referrers."""
    referrer_id = expr("IF(referred_by_id_keeper = id_keeper, NULL, referred_by_id)")
    remapped = _with_keeper_ids(
        _remap_user_ids(users, members, "referred_by_id"), members, "id"
    )
    keepers = _aggregate_accounts(members).selectExpr("user_id AS id", *MERGED_FIELDS)
    placeholders = members.filter("member_id != keeper_id").selectExpr(
        "member_id AS id",
        "'deleted' AS status",
        "0 AS balance_kopeks",
        "NULL AS email",
        "false AS email_verified",
        *(f"NULL AS {field}" for field in EXTERNAL_LOGIN_FIELDS),
    )
    return update(
        update(
            remapped.withColumn("referred_by_id", referrer_id),
            keepers,
            policy="supplied",
        ),
        placeholders,
    )


def _merge_subscriptions(subscriptions: DataFrame, members: DataFrame) -> DataFrame:
    """Remap subscriptions to keepers. Of a group's running ones on a tariff, expire all but the last to end."""
    flagged = flag_duplicate_subscriptions(
        _remap_user_ids(subscriptions, members, "user_id"), ["end_date", "id"]
    )
    return flagged.withColumn(
        "status",
        expr("IF(is_surplus AND user_id_keeper IS NOT NULL, 'expired', status)"),
    )


def _merge_earnings(earnings: DataFrame, members: DataFrame) -> DataFrame:
    remapped = _remap_user_ids(earnings, members, "user_id", "referral_id")
    return remapped.filter("(user_id_keeper = referral_id_keeper) IS NOT TRUE")


def _merge_registrations(registrations: DataFrame, members: DataFrame) -> DataFrame:
    """Remap registrations to keepers, keeping each group's earliest registration per campaign."""
    remapped = _remap_user_ids(registrations, members, "user_id")
    in_group = col("user_id_keeper").isNotNull()
    earliest = first_per_key(
        remapped.filter(in_group),
        ["campaign_id", "user_id"],
        [nulls_last("created_at"), "id"],
    )
    return remapped.filter(~in_group).unionByName(earliest)


def _plan_record_moves(shop: Shop, groups: DataFrame) -> DataFrame:
    """Return the merge action for each auxiliary record, callback and campaign owned by a placeholder.

    Admin roles are never inherited. A record is a duplicate if a higher-precedence member has one with the same
    unique key.
    """
    members = broadcast_if_small(groups.select("member_id", "keeper_id"))
    all_records = union_by_name(
        [
            shop.records()
            .filter("table_name != 'users'")
            .selectExpr(
                "table_name", "row_id AS record_id", "user_id AS member_id", "row_json"
            ),
            shop.callbacks.selectExpr(
                "'payment_callbacks' AS table_name",
                "callback_id AS record_id",
                "user_id AS member_id",
            ),
            shop.catalog("campaign").selectExpr(
                "'campaign' AS table_name",
                "campaign_id AS record_id",
                "partner_user_id AS member_id",
            ),
        ]
    )
    member_records = lookup(
        all_records, members, "member_id", spread="record_id", how="inner"
    ).distinct()
    unique_key = coalesce(
        *(
            when(col("table_name") == name, col(field))
            for name, field in PER_USER_UNIQUE_KEYS.items()
        )
    )
    parsed = unpack_json(
        member_records,
        "row_json",
        dict.fromkeys(PER_USER_UNIQUE_KEYS.values(), "bigint"),
    )
    records = materialize(parsed.withColumn("subject", unique_key))
    dedup_keys = ["keeper_id", "table_name", "subject"]
    preferred_owners = records.groupBy(dedup_keys).agg(
        min_by("member_id", expr(KEEPER_FIRST_ORDER)).alias("holder_id")
    )
    action = first_matching_label(
        {
            "revoked": expr("table_name = 'user_roles'"),
            "duplicate": expr("member_id != holder_id"),
        },
        otherwise="moved",
    )
    return lookup(
        records.filter("member_id != keeper_id"),
        preferred_owners,
        dedup_keys,
        spread="record_id",
    ).select(
        "table_name",
        "record_id",
        *alias_columns(
            placeholder_id="member_id", keeper_id="keeper_id", action=action
        ),
    )


def _merge_promo_uses(uses: DataFrame, members: DataFrame) -> DataFrame:
    """Remap promo code uses to keepers, keeping only the highest-precedence member's rows per group and code."""
    remapped = _remap_user_ids(
        uses.withColumn("member_id", col("user_id")), members, "user_id"
    )
    member_uses = remapped.withColumnRenamed("user_id_keeper", "keeper_id").filter(
        "keeper_id IS NOT NULL"
    )
    preferred_owners = member_uses.groupBy("user_id", "code_id").agg(
        expr(f"min_by(member_id, {KEEPER_FIRST_ORDER}) AS holder_id")
    )
    with_owners = lookup(
        remapped, preferred_owners, ["user_id", "code_id"], spread=uses.columns[0]
    )
    return with_owners.filter("holder_id IS NULL OR holder_id = member_id")


def _apply_record_moves(records: DataFrame, moves: DataFrame) -> DataFrame:
    return (
        records.join(
            moves.withColumnRenamed("record_id", "row_id"),
            ["table_name", "row_id"],
            "left",
        )
        .filter("action IS NULL OR action = 'moved'")
        .withColumn("user_id", coalesce("keeper_id", "user_id"))
    )


def _merge_tables(shop: Shop, members: DataFrame, moves: DataFrame) -> Changes:
    """Remap all user foreign keys to keepers, resolving conflicts with table-specific handlers where defined."""
    merge_handlers = {
        "app_users": _merge_users,
        "subscriptions": _merge_subscriptions,
        "referral_earnings": _merge_earnings,
        "campaign_registrations": _merge_registrations,
        "promo_activations": _merge_promo_uses,
        "promo_code_uses": _merge_promo_uses,
        "backup_rows": lambda records, _: _apply_record_moves(records, moves),
    }
    keepers = broadcast_if_small(
        members.selectExpr("member_id AS id", "keeper_id AS _keeper")
    )

    def merge_table(name: str, df: DataFrame) -> DataFrame:
        if name in merge_handlers:
            return merge_handlers[name](df, members).select(df.columns)
        for fk in get_user_foreign_keys(name, df.columns):
            joined = join_parent(df, fk, keepers)
            df = joined.withColumn(fk.column, coalesce("_keeper", fk.column)).drop(
                "_keeper"
            )
        return df

    tables = load_linked_tables(shop, [*TABLES, *PERSISTENT_TABLES])
    return build_replacement_changes(
        shop, {name: merge_table(name, df) for name, df in tables.items()}
    )


@dataclass(frozen=True)
class AccountMerge(Step):
    """Merge placeholders into their keepers. The decisions table holds each group member's fields and metrics.

    Referrals and earnings within a group would become self-referrals, so they are dropped. Everything else is
    reassigned to the keeper, including withdrawals, which stay with the earnings they paid out.
    """

    decisions_table = "merged_members"

    def decide(self, shop: Shop) -> DataFrame:
        groups = materialize(find_merge_groups(shop.users))
        members = groups.join(
            shop.users.selectExpr("id AS member_id", *MERGED_FIELDS), "member_id"
        )
        external_referrer_id = nullif(col("referred_by_id"), col("keeper_id"))
        return (
            _remap_user_ids(members, groups, "referred_by_id")
            .withColumn("referred_by_id", external_referrer_id)
            .select(members.columns)
            .join(_aggregate_member_history(shop, groups), "member_id", "left")
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        return _merge_tables(
            shop, decisions, materialize(_plan_record_moves(shop, decisions))
        )


@dataclass(frozen=True)
class MergeCascade(Step):
    """Merge accounts like ``AccountMerge``, with one decision per record instead of per member."""

    decisions_table = "merged_records"

    def decide(self, shop: Shop) -> DataFrame:
        return _plan_record_moves(shop, materialize(find_merge_groups(shop.users)))

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        return _merge_tables(shop, materialize(AccountMerge().decide(shop)), decisions)


def account_merge(
    spark: SparkSession, data_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Merge placeholder accounts into the real account with the same username, transferring balances and history."""
    accounts = _aggregate_accounts(AccountMerge().run(spark, data_dir, **options))
    return accounts.select(
        "user_id", "merged_accounts", *REPORTED_FIELDS, *HISTORY_METRICS
    )


def merge_cascade(
    spark: SparkSession, data_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Merge placeholder accounts and return the action taken on each of their records, callbacks and campaigns."""
    return MergeCascade().run(spark, data_dir, **options)
