"""The foreign key graph shared by merges, erasures, repairs and restores."""

from collections.abc import Collection, Iterable, Mapping
from graphlib import TopologicalSorter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, struct

from subledger.operators.joins import lookup
from subledger.operators.merging import union_by_name
from subledger.sources.schemas import RECORD_TABLES
from subledger.sources.shop import Shop
from subledger.storage.scratch import materialize
from subledger.storage.snapshots import PENDING, Changes

USERS = "app_users"
SUBSCRIPTIONS = "subscriptions"
LEDGER = "ledger_entries"
CATALOG = "shop_catalog"
DROP_ROW, SET_NULL = "drop_row", "set_null"

Tables = Mapping[str, DataFrame]


class ForeignKey(NamedTuple):
    """A foreign key from ``column`` to the ``id`` of ``parent``, for rows matching ``where``.

    ``kind`` optionally restricts the parent rows to one kind. ``on_delete`` is the action applied to the child row
    when its parent is deleted. A null value references nothing.
    """

    column: str
    parent: str
    on_delete: str = DROP_ROW
    where: str = "true"
    kind: str | None = None

    @property
    def named_id(self) -> Column:
        return expr(f"IF({self.where}, {self.column}, NULL)")


# Default foreign keys, matched by column name in both input tables and job outputs.
FOREIGN_KEYS_BY_COLUMN = (
    *(
        ForeignKey(column, USERS)
        for column in (
            "user_id",
            "referral_id",
            "keeper_id",
            "member_id",
            "placeholder_id",
        )
    ),
    *(
        ForeignKey(column, USERS, SET_NULL)
        for column in ("referred_by_id", "referrer_id", "partner_user_id")
    ),
    *(
        ForeignKey(column, SUBSCRIPTIONS)
        for column in ("subscription_id", "kept_id", "known_id")
    ),
    ForeignKey("ledger_id", LEDGER),
)

# Table-specific foreign keys. These override the defaults above for the same column.
FOREIGN_KEYS_BY_TABLE = {
    SUBSCRIPTIONS: [ForeignKey("tariff_id", CATALOG, SET_NULL, kind="tariff")],
    **dict.fromkeys(
        ["referral_earnings", "campaign_registrations"],
        [ForeignKey("campaign_id", CATALOG, kind="campaign")],
    ),
    # Guest purchases and offers made to other users involve other parties, so they are only unlinked.
    "backup_rows": [
        ForeignKey("user_id", USERS, SET_NULL, "table_name = 'guest_purchases'"),
        ForeignKey("user_id", USERS, DROP_ROW, "table_name != 'guest_purchases'"),
        ForeignKey(
            "subscription_id",
            SUBSCRIPTIONS,
            SET_NULL,
            "table_name IN ('guest_purchases', 'discount_offers')",
        ),
        ForeignKey(
            "subscription_id",
            SUBSCRIPTIONS,
            DROP_ROW,
            "table_name NOT IN ('guest_purchases', 'discount_offers')",
        ),
    ],
    **dict.fromkeys(
        ["contest_events", "live_contest_events", "contest_standings"],
        [ForeignKey("referrer_id", USERS)],
    ),
    "legacy_clients_map": [ForeignKey("target_id", USERS)],
    "legacy_payments_map": [ForeignKey("target_id", LEDGER)],
    "legacy_subscriptions_map": [ForeignKey("target_id", SUBSCRIPTIONS)],
    "network_edges": [
        ForeignKey("source_id", USERS, where="edge_kind != 'campaign'"),
        ForeignKey("target_id", USERS, where="edge_kind != 'partner_campaign'"),
    ],
    "scope_members": [ForeignKey("scope_id", USERS, where="scope_kind = 'partner'")],
    "sent_warnings": [
        ForeignKey("subject_id", SUBSCRIPTIONS, where="warning = 'quota'"),
        ForeignKey("subject_id", USERS, where="warning != 'quota'"),
    ],
}

# Tables excluded from the graph: audit logs of removed users, and click events, whose sender may be a chat id.
# Dumps are also excluded, since they have to match their manifest.
TABLES_WITHOUT_FOREIGN_KEYS = (
    "orphans",
    "erased_users",
    "erased_records",
    "removed_users",
    "cleanup_audit",
    "events",
)

# State that jobs persist for later runs. A merge remaps user ids in these tables but leaves past reports unchanged.
PERSISTENT_TABLES = (
    "autopay_failure_notices",
    "charge_requests",
    "expiry_notices",
    "legacy_clients_map",
    "promo_code_uses",
    "sent_warnings",
)


def get_foreign_keys(table_name: str, columns: Collection[str]) -> list[ForeignKey]:
    if table_name in TABLES_WITHOUT_FOREIGN_KEYS or table_name.endswith(
        ("_json", PENDING)
    ):
        return []
    table_fks = FOREIGN_KEYS_BY_TABLE.get(table_name, [])
    default_columns = set(columns) - {fk.column for fk in table_fks}
    return [
        *(fk for fk in FOREIGN_KEYS_BY_COLUMN if fk.column in default_columns),
        *table_fks,
    ]


def get_user_foreign_keys(
    table_name: str, columns: Collection[str]
) -> list[ForeignKey]:
    return [fk for fk in get_foreign_keys(table_name, columns) if fk.parent == USERS]


def sort_tables_topologically(tables: Tables) -> list[str]:
    """Return the table names in dependency order, parents before children."""
    parents = {
        name: {fk.parent for fk in get_foreign_keys(name, df.columns)} - {name}
        for name, df in tables.items()
    }
    return [
        name for name in TopologicalSorter(parents).static_order() if name in tables
    ]


def load_linked_tables(
    shop: Shop, table_names: Iterable[str] | None = None
) -> dict[str, DataFrame]:
    """Load the given tables (default: all) that exist and have foreign keys.

    Auxiliary tables are combined in ``backup_rows``.
    """
    stored_tables = shop.snapshot.tables
    return {
        name: shop.records() if name == "backup_rows" else shop.table(name)
        for name in (stored_tables if table_names is None else table_names)
        if name in stored_tables
        and name not in RECORD_TABLES
        and get_foreign_keys(name, stored_tables[name].columns)
    }


def build_replacement_changes(shop: Shop, tables: Tables) -> Changes:
    """Build the changes that overwrite tables from ``load_linked_tables``, preserving their format and layout."""
    changes = {
        name: shop.snapshot.tables[name].replaced_by(df) for name, df in tables.items()
    }
    return changes | (
        shop.replaced_records(tables["backup_rows"]) if "backup_rows" in tables else {}
    )


def get_referenced_user_ids(tables: Tables) -> DataFrame:
    """Return the distinct ``id`` of every user referenced by the tables."""
    user_ids = union_by_name(
        df.select(fk.named_id.alias("id"))
        for name, df in tables.items()
        for fk in get_user_foreign_keys(name, df.columns)
    )
    return user_ids.dropna().distinct()


def join_parent(df: DataFrame, fk: ForeignKey, parents: DataFrame) -> DataFrame:
    """Left join ``parents`` on the foreign key, adding all of its columns except ``id``."""
    with_join_key = df.withColumn("_parent_id", fk.named_id)
    joined = lookup(
        with_join_key,
        parents.withColumnRenamed("id", "_parent_id"),
        "_parent_id",
        spread=struct("*"),
    )
    return joined.drop("_parent_id")


def without_users(tables: Tables, user_ids: DataFrame) -> dict[str, DataFrame]:
    """Return the tables after a cascading delete of the given users. ``user_ids`` must hold distinct ``id`` values."""
    foreign_keys = {
        name: get_foreign_keys(name, df.columns) for name, df in tables.items()
    }
    parents = {fk.parent for table_fks in foreign_keys.values() for fk in table_fks} - {
        USERS,
        CATALOG,
    }
    deleted_ids = {USERS: user_ids}
    updated_tables = {}
    for name in sort_tables_topologically(tables):
        df = tables[name].withColumn("_dropped", lit(False))
        for fk in [
            *foreign_keys[name],
            *([ForeignKey("id", USERS)] if name == USERS else []),
        ]:
            if fk.parent in deleted_ids:
                column, expression = (
                    ("_dropped", "_dropped OR _gone IS TRUE")
                    if fk.on_delete == DROP_ROW
                    else (fk.column, f"IF(_gone, NULL, {fk.column})")
                )
                flagged = join_parent(
                    df, fk, deleted_ids[fk.parent].withColumn("_gone", lit(True))
                )
                df = flagged.withColumn(column, expr(expression)).drop("_gone")
        if name in parents:
            deleted_ids[name] = materialize(df.filter("_dropped").select("id"))
        updated_tables[name] = df.filter("NOT _dropped").drop("_dropped")
    return updated_tables
