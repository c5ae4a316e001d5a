"""Credit gateway payments as their callbacks arrive."""

from dataclasses import dataclass, replace
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from subledger.functions.columns import first_matching_label
from subledger.operators.joins import select_flagged_keys, lookup
from subledger.operators.ordering import first_per_key
from subledger.payments.books import append_ledger_entries, update_wallets_streaming
from subledger.sources.feeds import PAYMENT_KEY, filter_paid_topups
from subledger.sources.shop import Shop
from subledger.storage.scratch import materialize, materialize_counting
from subledger.storage.snapshots import Append, Change, Changes
from subledger.streaming.runner import KeyedTable, StreamJob, StreamOptions

OUTCOME_SCHEMA = """
    payment_method string, external_id string, callback_id bigint, user_id bigint, amount_kopeks bigint,
    outcome string"""
SETTLED_PAYMENTS = KeyedTable("settled_payments", PAYMENT_KEY, OUTCOME_SCHEMA)
QUARANTINE = KeyedTable("quarantined_callbacks", ["callback_id"], OUTCOME_SCHEMA)

_CREDIT = "IF(outcome = 'credited', struct(user_id, amount_kopeks), NULL)"
_IS_CORRECTION = "old_credit IS NOT NULL AND NOT old_credit <=> credit"


def _settle_payments(callbacks: DataFrame, shop: Shop) -> DataFrame:
    """Return each payment's lowest-id callback and its ``outcome``, unless an earlier batch had an equal or lower id.

    ``credit`` holds the user and amount to credit; ``old_credit`` holds those of the superseded callback.
    """
    existing = SETTLED_PAYMENTS.matching(shop, callbacks).selectExpr(
        *PAYMENT_KEY,
        "callback_id AS old_id",
        "outcome = 'already_booked' AS was_booked",
        f"{_CREDIT} AS old_credit",
    )
    ledger_keys = select_flagged_keys(
        shop.matching("ledger_entries", callbacks, PAYMENT_KEY),
        "in_ledger",
        *PAYMENT_KEY,
    )
    unsettled = (
        first_per_key(callbacks, PAYMENT_KEY, ["callback_id"])
        .join(existing, PAYMENT_KEY, "left")
        .filter("old_id IS NULL OR callback_id < old_id")
        .join(ledger_keys, PAYMENT_KEY, "left")
    )
    outcome = first_matching_label(
        {
            # A previously settled payment may be in the ledger only because this stream deposited it.
            "already_booked": coalesce("was_booked", "in_ledger"),
            "unknown_user": col("known").isNull(),
            "credited": col("amount_kopeks") > 0,
        },
        otherwise="bad_amount",
    )
    users = shop.matching("app_users", callbacks.selectExpr("user_id AS id"), "id")
    return (
        lookup(
            unsettled,
            users.selectExpr("id AS user_id", "true AS known"),
            "user_id",
            spread="callback_id",
        )
        .select(*callbacks.columns, outcome.alias("outcome"), "old_credit")
        .withColumn("credit", expr(_CREDIT))
    )


def quarantine_invalid_callbacks(
    shop: Shop, batch: DataFrame, outcomes: DataFrame, batch_id: int
) -> Changes:
    """Return changes that quarantine callbacks with no payment id, an unknown user or an invalid amount, once each."""
    columns = [*PAYMENT_KEY, "callback_id", "user_id", "amount_kopeks", "outcome"]
    missing_id = batch.filter("coalesce(external_id, '') = ''").withColumn(
        "outcome", lit("no_payment_id")
    )
    new_missing_id = (
        missing_id.select(columns)
        .distinct()
        .join(QUARANTINE.matching(shop, missing_id), "callback_id", "anti")
    )
    rejected = outcomes.filter("outcome IN ('unknown_user', 'bad_amount')").select(
        columns
    )
    return QUARANTINE.upsert(shop, rejected.unionByName(new_missing_id), batch_id)


def _build_ledger_correction(
    shop: Shop, deposits: Append, superseded: DataFrame, affected_keys: DataFrame
) -> Change:
    """Return a change that adds the deposits and removes this stream's earlier ones for ``superseded`` payments."""

    def drop_superseded(df: DataFrame) -> DataFrame:
        return df.join(superseded, PAYMENT_KEY, "anti").select(df.columns)

    if not shop.layout("ledger_entries"):
        return replace(deposits, revise=drop_superseded)
    return shop.patched(
        "ledger_entries",
        affected_keys,
        lambda df: drop_superseded(df).unionByName(deposits.rows),
    )


@dataclass(frozen=True)
class CallbackStream(StreamJob):
    """Settles each top-up using its paid callback with the lowest id. A lower id arriving late replaces the deposit.

    For bucketed tables, a batch reads and rewrites only the buckets of its payments and users. An unbucketed users
    table is never copied: each batch reads its current state from the source and appends its wallet changes.
    """

    source_table = "payment_callbacks"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_paid_topups(stream).select(
            *PAYMENT_KEY, "callback_id", "user_id", "amount_kopeks"
        )

    def absorb(self, shop: Shop, batch: DataFrame, batch_id: int) -> Changes:
        batch = materialize(batch)
        settled, correction_count = materialize_counting(
            _settle_payments(batch.filter("external_id != ''"), shop), _IS_CORRECTION
        )
        outcomes = settled.drop("credit", "old_credit")
        superseded = settled.filter(_IS_CORRECTION)
        credited = settled.filter("credit IS NOT NULL AND NOT credit <=> old_credit")
        deposits = credited.selectExpr(
            "*",
            "'deposit' AS entry_type",
            "'Top-up through ' || payment_method AS description",
        )
        ledger_change = append_ledger_entries(shop, deposits, ["callback_id"])
        if correction_count:
            ledger_change = _build_ledger_correction(
                shop, ledger_change, superseded, settled.select(PAYMENT_KEY)
            )
        balance_deltas = credited.select("credit.*").union(
            superseded.selectExpr("old_credit.user_id", "-old_credit.amount_kopeks")
        )
        return {
            "ledger_entries": ledger_change,
            **update_wallets_streaming(shop, balance_deltas),
            **SETTLED_PAYMENTS.upsert(shop, outcomes, batch_id),
            **quarantine_invalid_callbacks(shop, batch, outcomes, batch_id),
        }


def payment_callback_stream(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Convert gateway callbacks to ledger deposits, crediting each payment once despite duplicate or late callbacks."""
    return SETTLED_PAYMENTS.read(CallbackStream().drain(spark, data_dir, **options))
