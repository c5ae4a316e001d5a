"""Entity resolution from legacy clients to users.

The matching rules are sequential. In import order, each client is matched to a user by Telegram id, then by email;
if neither matches, a new user is created. A user with no email is assigned the client's email if it is unused.
Only this assignment creates dependencies between clients: it is a greedy matching of emails to users in import
order. Once that matching is computed, each client can be resolved independently.
"""

from dataclasses import dataclass
from typing import Unpack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, concat, expr, lit, lower, when

from subledger.functions.columns import is_true, alias_columns, or_else
from subledger.functions.text import is_full_match, null_if_blank, null_if_empty
from subledger.legacy.rows import (
    import_sort_key,
    kopeks,
    id_map_table_name,
    source_rows,
    read_valid_id_map,
)
from subledger.operators.joins import lookup
from subledger.operators.matching import first_come_matching
from subledger.operators.merging import (
    conform_to_schema,
    union_by_name,
    update,
    with_defaults,
)
from subledger.operators.ordering import first_per_key
from subledger.plans.steps import RunOptions, Step
from subledger.sources.schemas import NEW_USER_DEFAULTS
from subledger.sources.shop import Shop
from subledger.storage.scratch import materialize
from subledger.storage.snapshots import Changes


def _join_candidate_users(shop: Shop) -> DataFrame:
    """Join clients to existing users matched by the id map, Telegram id and email.

    ``identity`` is the email-independent user key: the Telegram id if valid, otherwise a key unique to the client.
    """
    created_at = coalesce("created_at", "updated_at")
    telegram_id = when(
        is_full_match("telegram_id", "-?[0-9]+"), col("telegram_id").try_cast("bigint")
    )
    clients = source_rows(shop, "clients").select(
        "source_pk",
        "referrer_id",
        *alias_columns(
            turn=import_sort_key(created_at),
            telegram_id=telegram_id,
            identity=coalesce(
                telegram_id.cast("string"), concat(lit("client "), "source_pk")
            ),
            email=lower(null_if_blank("email")),
            username=null_if_empty("telegram_username"),
            own_kopeks=kopeks("balance"),
            own_block=is_true("is_blocked"),
            created_at=or_else(created_at, shop.settings.as_of),
            last_activity=or_else(
                coalesce("updated_at", "created_at"), shop.settings.as_of
            ),
        ),
    )
    users_by_telegram_id = first_per_key(
        shop.users, ["telegram_id"], ["id"], ["id", "email"]
    ).selectExpr("telegram_id", "id AS chat_user", "email AS chat_user_email")
    users_by_email = shop.users.groupBy(lower("email").alias("email")).agg(
        F.min("id").alias("email_user")
    )
    user_id_map = read_valid_id_map(shop, "clients").withColumnRenamed(
        "target_id", "mapped_user"
    )
    return (
        clients.transform(
            lookup, users_by_telegram_id, "telegram_id", spread="source_pk"
        )
        .transform(lookup, users_by_email, "email", spread="source_pk")
        .join(user_id_map, "source_pk", "left")
    )


def resolve_clients(shop: Shop) -> DataFrame:
    """Resolve each client to a user, adding ``target`` and ``matched_by``.

    ``target`` is an existing user id, or ``new:`` followed by the key of the client that creates the user.
    ``email`` is kept only on the client that supplies that address to its user.
    """
    clients = materialize(_join_candidate_users(shop))
    unmapped = clients.filter("mapped_user IS NULL")
    email_candidates = unmapped.filter(
        "email IS NOT NULL AND email_user IS NULL AND chat_user_email IS NULL"
    )
    email_assignments = first_come_matching(
        email_candidates, "identity", "email", "turn"
    )
    # A user is created by the first client per identity with no email match: it has no email or claims an unused one.
    user_creations = (
        union_by_name(
            [
                email_assignments,
                unmapped.filter("email IS NULL").select("identity", "turn"),
            ]
        )
        .groupBy("identity")
        .agg(F.min("turn").alias("founded"))
    )
    matched = lookup(
        clients, user_creations, "identity", spread="source_pk"
    ).withColumns(
        {
            "matched_by": expr("""
            CASE WHEN mapped_user IS NOT NULL THEN 'map'
                 WHEN chat_user IS NOT NULL OR founded < turn THEN 'telegram_id'
                 WHEN founded = turn THEN 'new'
                 ELSE 'email' END"""),
            "target": expr("""coalesce(
            string(mapped_user), string(chat_user), IF(founded <= turn, 'new:' || founded.source_pk, NULL),
            string(email_user))"""),
        }
    )
    email_owners = matched.join(
        email_assignments.select("turn.source_pk"), "source_pk", "semi"
    ).selectExpr("email", "source_pk AS taker_pk", "target AS taker")
    return lookup(matched, email_owners, "email", spread="source_pk").withColumns(
        {
            "target": coalesce("target", "taker"),
            "email": expr("IF(source_pk = taker_pk, email, NULL)"),
        }
    )


def _first_non_null(column: str, condition: str = "true") -> Column:
    """Aggregate to the column's first non-null value, in import order, among clients matching ``condition``."""
    return expr(
        f"min_by({column}, IF({column} IS NOT NULL AND {condition}, turn, NULL))"
    )


@dataclass(frozen=True)
class UserImport(Step):
    """Insert new users and fill in missing fields on existing users.

    A user's balance is the maximum across their clients, since those are duplicates of one wallet. A user is
    blocked if any of their clients is. Reruns change neither value unless a new client is matched to the user.
    """

    decisions_table = "imported_clients"

    def decide(self, shop: Shop) -> DataFrame:
        clients = materialize(
            resolve_clients(shop).select(
                "source_pk",
                "target",
                "matched_by",
                "turn",
                "telegram_id",
                "email",
                "username",
                "referrer_id",
                "own_kopeks",
                "own_block",
                "created_at",
                "last_activity",
            )
        )
        new_users = shop.new_rows(
            "app_users",
            clients.filter("matched_by = 'new'").select("target", "turn"),
            ["turn"],
        )
        all_users = union_by_name(
            [
                new_users.select("target", "id"),
                shop.users.selectExpr("string(id) AS target", "id", "status"),
            ]
        )
        target_users = (
            clients.groupBy("target")
            .agg(
                *alias_columns(
                    balance_kopeks=F.max("own_kopeks"), blocked=bool_or("own_block")
                )
            )
            .join(all_users, "target")
            .selectExpr(
                "target",
                "id AS user_id",
                "balance_kopeks",
                "blocked OR status <=> 'blocked' AS is_blocked",
            )
        )
        return lookup(clients, target_users, "target", spread="source_pk").drop(
            "own_kopeks", "own_block"
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        referrers = decisions.selectExpr(
            "source_pk AS referrer_id", "user_id AS referred_by_id"
        )
        profiles = materialize(
            lookup(decisions, referrers, "referrer_id", spread="source_pk")
            .groupBy(col("user_id").alias("id"), "balance_kopeks", "is_blocked")
            .agg(
                *alias_columns(
                    is_new=expr("bool_or(matched_by = 'new')"),
                    has_new_clients=expr("bool_or(matched_by != 'map')"),
                    telegram_id=_first_non_null("telegram_id", "matched_by = 'new'"),
                    email=_first_non_null("email"),
                    username=_first_non_null("username"),
                    referred_by_id=_first_non_null(
                        "referred_by_id", "referred_by_id != user_id"
                    ),
                    created_at=_first_non_null("created_at"),
                    last_activity=F.max("last_activity"),
                )
            )
        )
        existing = profiles.filter("NOT is_new")
        backfilled = update(
            shop.users,
            existing.select("id", "email", "username", "referred_by_id"),
            policy="fill",
        )
        balance_status_updates = existing.filter("has_new_clients").selectExpr(
            "id", "balance_kopeks", "IF(is_blocked, 'blocked', NULL) AS status"
        )
        new_users = profiles.filter("is_new").withColumns(
            {
                "status": expr("IF(is_blocked, 'blocked', 'active')"),
                "auth_type": expr("IF(telegram_id IS NULL, 'email', 'telegram')"),
            }
        )
        users = update(backfilled, balance_status_updates, policy="supplied")
        return {
            "app_users": users.union(
                conform_to_schema(
                    with_defaults(new_users, NEW_USER_DEFAULTS), users.schema
                )
            ),
            id_map_table_name("clients"): decisions.selectExpr(
                "source_pk", "user_id AS target_id"
            ),
        }


def legacy_user_import(
    spark: SparkSession, data_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Resolve legacy clients to existing or new users, merging duplicates within the batch."""
    clients = UserImport().run(spark, data_dir, **options)
    return clients.select(
        "source_pk", "target", "matched_by", "balance_kopeks", "is_blocked"
    )
