"""Legacy source tables and the mappings from their primary keys to shop ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, rint, struct

from subledger.functions.columns import or_else
from subledger.functions.json_text import unpack_json
from subledger.functions.numbers import clamp_min
from subledger.functions.times import to_epoch_micros
from subledger.sources.shop import Shop

SOURCE_FIELDS = {
    "clients": {
        "telegram_id": "string",
        "email": "string",
        "telegram_username": "string",
        "referrer_id": "string",
        "balance": "double",
        "is_blocked": "boolean",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    "tariffs": {
        "name": "string",
        "duration_days": "int",
        "traffic_limit_bytes": "bigint",
        "device_limit": "int",
        "price": "double",
    },
    "subscriptions": {
        "owner_id": "string",
        "panel_uuid": "string",
        "tariff_id": "string",
        "created_at": "timestamp",
        "updated_at": "timestamp",
    },
    "payments": {
        "client_id": "string",
        "order_id": "string",
        "amount": "double",
        "status": "string",
        "provider": "string",
        "external_id": "string",
        "tariff_id": "string",
        "created_at": "timestamp",
        "paid_at": "timestamp",
    },
    "tickets": {
        "client_id": "string",
        "subject": "string",
        "status": "string",
        "created_at": "timestamp",
    },
}

# Target shop table for each source table.
TARGET_TABLES = {
    "clients": "app_users",
    "tariffs": "shop_catalog",
    "subscriptions": "subscriptions",
    "payments": "ledger_entries",
    "tickets": "tickets",
}


def source_rows(shop: Shop, source_table: str) -> DataFrame:
    """Read a source table, returning ``source_pk`` and its JSON fields as typed columns."""
    raw_rows = (
        shop.table("legacy_rows")
        .filter(col("source_table") == source_table)
        .drop("source_table")
    )
    return unpack_json(raw_rows, "row_data", SOURCE_FIELDS[source_table])


def id_map_table_name(source_table: str) -> str:
    return f"legacy_{source_table}_map"


def read_id_map(shop: Shop, source_table: str) -> DataFrame:
    """Return ``source_pk`` and ``target_id`` for previously imported rows."""
    return shop.table_or_empty(
        id_map_table_name(source_table), "source_pk string, target_id bigint"
    )


def read_valid_id_map(shop: Shop, source_table: str) -> DataFrame:
    """Return the id mappings whose target rows still exist, so rows with deleted targets are reimported."""
    target_ids = shop.table(TARGET_TABLES[source_table]).selectExpr("id AS target_id")
    return read_id_map(shop, source_table).join(target_ids, "target_id", "semi")


def kopeks(roubles_column: str) -> Column:
    """Convert floating-point roubles to integer kopeks, rounding half to even. Negative or null amounts become 0."""
    return clamp_min(rint(col(roubles_column) * 100).try_cast("bigint"), 0)


def import_sort_key(timestamp: Column) -> Column:
    """Build the sort key that defines import order: timestamp (nulls last), then ``source_pk``."""
    return struct(
        or_else(to_epoch_micros(timestamp), 2**63 - 1).alias("at"), "source_pk"
    )
