"""Loading the panel's account list."""

from dataclasses import dataclass
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, max_by, struct

from subledger.functions.columns import alias_columns, or_else
from subledger.plans.steps import RunOptions, Step
from subledger.sources.feeds import parse_panel_listing
from subledger.sources.shop import Shop
from subledger.storage.snapshots import Changes

# Fallback for accounts whose expiry cannot be parsed, so that a format change does not revoke anyone's access.
ASSUMED_DAYS_LEFT = 30
ACCOUNT_COLUMNS = [
    "panel_uuid",
    "status",
    "expire_at",
    "limit_bytes",
    "used_bytes",
    "device_limit",
    "squads",
]


def load_panel_accounts(shop: Shop) -> DataFrame:
    """Load panel accounts, defaulting null ``expire_at`` values. ``has_expiry`` is true if the panel sent a value."""
    expire_at = or_else("expire_at", shop.settings.ahead(days=ASSUMED_DAYS_LEFT))
    return parse_panel_listing(shop.table("panel_feed")).withColumn(
        "expire_at", expire_at
    )


def deduplicate_by_chat(accounts: DataFrame) -> DataFrame:
    """Return one account per chat id, with the row count before deduplication in ``records``.

    Prefers the latest expiry, then an active or trial status, then the first record in the listing.
    """
    priority = expr(
        "struct(IF(has_expiry, expire_at, NULL), (upper(status) IN ('ACTIVE', 'TRIAL')) IS TRUE, -seq)"
    )
    return (
        accounts.filter("telegram_id IS NOT NULL")
        .groupBy("telegram_id")
        .agg(
            *alias_columns(
                account=max_by(struct(*ACCOUNT_COLUMNS, "has_expiry"), priority),
                records=count("*"),
            )
        )
        .select("telegram_id", "account.*", "records")
    )


@dataclass(frozen=True)
class ListingLoad(Step):
    """Writes one account per chat id, and counts the records skipped as unparseable or missing a chat id."""

    decisions_table = "panel_accounts"

    def decide(self, shop: Shop) -> DataFrame:
        return deduplicate_by_chat(load_panel_accounts(shop)).drop("has_expiry")

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        counts = load_panel_accounts(shop).selectExpr(
            "count(*) AS records",
            "count_if(NOT is_readable) AS unreadable",
            "count_if(is_readable AND telegram_id IS NULL) AS without_chat_id",
        )
        return {"panel_listing_counts": counts}


def panel_snapshot_load(
    spark: SparkSession, data_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Read the panel's JSON account list into a typed table with one account per chat id."""
    return ListingLoad().run(spark, data_dir, **options)
