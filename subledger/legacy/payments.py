"""Import legacy payments into the ledger."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit, lower, min_by

from subledger.functions.columns import is_true, alias_columns, or_else
from subledger.functions.text import null_if_empty
from subledger.legacy.rows import (
    read_id_map,
    import_sort_key,
    kopeks,
    id_map_table_name,
    source_rows,
)
from subledger.legacy.users import UserImport
from subledger.maintenance.repairs import normalised
from subledger.operators.joins import lookup
from subledger.operators.merging import conform_to_schema, union_by_name, update
from subledger.plans.steps import RunOptions, Step
from subledger.sources.feeds import PAYMENT_KEY
from subledger.sources.shop import Shop
from subledger.storage.scratch import materialize
from subledger.storage.snapshots import Changes

# Lowercased source statuses that indicate a successful payment.
COMPLETED_STATUSES = ("paid", "success", "succeeded", "completed", "done")
UNKNOWN_PROVIDER = "legacy"


def _normalize_source_payments(shop: Shop) -> DataFrame:
    """Map source payments to ledger columns and units. ``user_id`` is null if the client is missing."""
    now = shop.settings.as_of
    payments = source_rows(shop, "payments").select(
        "source_pk",
        "client_id",
        *alias_columns(
            turn=import_sort_key(coalesce("created_at", "paid_at")),
            payment_method=or_else(lower(null_if_empty("provider")), UNKNOWN_PROVIDER),
            external_id=coalesce(
                null_if_empty("external_id"), null_if_empty("order_id"), "source_pk"
            ),
            is_completed=is_true(lower("status").isin(*COMPLETED_STATUSES)),
            for_tariff=null_if_empty("tariff_id").isNotNull(),
            amount_kopeks=kopeks("amount"),
            created_at=or_else(coalesce("created_at", "paid_at"), now),
            completed_at=or_else(coalesce("paid_at", "created_at"), now),
        ),
    )
    user_id_map = read_id_map(shop, "clients").selectExpr(
        "source_pk AS client_id", "target_id AS user_id"
    )
    return lookup(payments, user_id_map, "client_id", spread="source_pk")


@dataclass(frozen=True)
class PaymentImport(Step):
    """Upsert one ledger row per gateway payment.

    The earliest source row supplies the entry type and creation time; the latest supplies the other values.
    Wallet balances are not updated because client balances already include these payments.
    """

    decisions_table = "imported_payments"

    def earlier_steps(self) -> Sequence[Step]:
        return (UserImport(),)

    def decide(self, shop: Shop) -> DataFrame:
        deduplicated = (
            _normalize_source_payments(shop)
            .filter("user_id IS NOT NULL")
            .groupBy(PAYMENT_KEY)
            .agg(
                expr(
                    "min_by(struct(is_completed AND for_tariff AS is_purchase, created_at), turn) AS first"
                ),
                expr(
                    "max_by(struct(client_id, is_completed, amount_kopeks, user_id, completed_at), turn) AS last"
                ),
                count("*").alias("source_rows"),
            )
        )
        existing_entries = (
            shop.ledger.dropna(subset=PAYMENT_KEY)
            .groupBy(PAYMENT_KEY)
            .agg(
                *alias_columns(
                    ledger_id=F.min("id"), booked_type=min_by("entry_type", "id")
                )
            )
        )
        return deduplicated.join(existing_entries, PAYMENT_KEY, "left").selectExpr(
            *PAYMENT_KEY,
            "IF(ledger_id IS NULL, 'insert', 'update') AS action",
            "ledger_id",
            "coalesce(booked_type, IF(first.is_purchase, 'subscription_payment', 'deposit')) AS entry_type",
            "last.*",
            "source_rows",
            "first.created_at",
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        entries = normalised(decisions)
        updates = entries.filter("action = 'update'").withColumnRenamed(
            "ledger_id", "id"
        )
        inserts = shop.new_rows(
            "ledger_entries",
            entries.filter("action = 'insert'"),
            ["created_at", *PAYMENT_KEY],
        )
        ledger = update(
            shop.ledger,
            updates.select(
                "id", "user_id", "amount_kopeks", "is_completed", "completed_at"
            ),
        )
        new_entries = inserts.withColumn(
            "description", lit("Payment imported from the previous shop")
        )
        target_ids = union_by_name(
            df.selectExpr(*PAYMENT_KEY, "id AS target_id") for df in (updates, inserts)
        )
        payments = materialize(
            _normalize_source_payments(shop).select(
                "source_pk", "user_id", *PAYMENT_KEY
            )
        )
        id_map = lookup(
            payments.filter("user_id IS NOT NULL"),
            target_ids,
            PAYMENT_KEY,
            spread="source_pk",
        )
        return {
            "ledger_entries": ledger.union(
                conform_to_schema(new_entries, ledger.schema)
            ),
            id_map_table_name("payments"): id_map.select("source_pk", "target_id"),
            "legacy_payment_counts": payments.selectExpr(
                "count(*) AS payments", "count_if(user_id IS NULL) AS orphans"
            ),
        }


def legacy_payment_import(
    spark: SparkSession, data_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Import legacy users, then upsert their payments into the ledger, normalizing amounts and statuses."""
    return (
        PaymentImport()
        .run(spark, data_dir, **options)
        .drop("user_id", "created_at", "completed_at")
    )
