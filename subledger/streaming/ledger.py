"""Publish ledger events and incrementally update spend tiers and contest scores."""

from dataclasses import dataclass
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from subledger.functions.columns import alias_columns
from subledger.functions.ledger import is_purchase, absolute_amount
from subledger.functions.numbers import total
from subledger.operators.merging import union_by_name
from subledger.pricing.groups import with_spend_tier
from subledger.referrals.contests import (
    CONTEST_EVENT_KEY,
    CONTEST_EVENT_SCHEMA,
    build_scoring_events,
)
from subledger.sources.shop import Shop
from subledger.storage.scratch import materialize
from subledger.storage.snapshots import Changes
from subledger.streaming.runner import KeyedTable, StreamJob, StreamOptions

SPEND_TIERS = KeyedTable(
    "spend_tiers",
    ["user_id"],
    """
    user_id bigint, payment_events bigint, other_events bigint, event_kopeks bigint, spend_kopeks bigint,
    promo_group_id bigint""",
)
CONTEST_EVENTS = KeyedTable(
    "live_contest_events", CONTEST_EVENT_KEY, CONTEST_EVENT_SCHEMA
)


@dataclass(frozen=True)
class LedgerStream(StreamJob):
    """Keeps running totals in Spark's state store, one small row per user. Each batch upserts the changed rows."""

    source_table = "ledger_entries"

    def event_folders(self, stream: DataFrame) -> dict[str, DataFrame]:
        return {
            "ledger_events": stream.selectExpr(
                "IF(entry_type = 'deposit', 'payment.completed', 'transaction.created') AS event_name",
                "id AS ledger_id",
                "user_id",
                "entry_type",
                "abs(amount_kopeks) AS amount_kopeks",
                "payment_method",
                "is_completed",
                "created_at",
            )
        }

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_deposit = col("entry_type") == "deposit"
        return stream.groupBy("user_id").agg(
            *alias_columns(
                payment_events=count_if(is_deposit),
                other_events=count_if(~is_deposit),
                event_kopeks=total(absolute_amount()),
                spend_kopeks=total(absolute_amount(), is_purchase()),
            )
        )

    def absorb(self, shop: Shop, batch: DataFrame, batch_id: int) -> Changes:
        tiers = with_spend_tier(batch, shop.catalog("promo_group")).select(
            *batch.columns, "tier.promo_group_id"
        )
        return SPEND_TIERS.upsert(shop, tiers, batch_id)


def ledger_event_stream(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Publish an event per ledger row and incrementally update each user's spend tier."""
    return SPEND_TIERS.read(LedgerStream().drain(spark, data_dir, **options))


@dataclass(frozen=True)
class ContestStream(StreamJob):
    """Scores each batch's purchases and merges with stored events, keeping the earliest time and summing amounts."""

    source_table = "ledger_entries"

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(is_purchase())

    def absorb(self, shop: Shop, batch: DataFrame, batch_id: int) -> Changes:
        contests = shop.catalog("contest").filter("contest_type = 'referral_paid'")
        payers = shop.matching("app_users", batch.selectExpr("user_id AS id"), "id")
        new_events = materialize(build_scoring_events(contests, payers, batch))
        existing_events = CONTEST_EVENTS.matching(shop, new_events).drop("referrer_id")
        merged_events = (
            union_by_name([new_events, existing_events])
            .groupBy(CONTEST_EVENT_KEY)
            .agg(
                *alias_columns(
                    referrer_id=F.max("referrer_id"),
                    occurred_at=F.min("occurred_at"),
                    amount_kopeks=F.sum("amount_kopeks"),
                )
            )
        )
        return CONTEST_EVENTS.upsert(shop, merged_events, batch_id)


def contest_event_stream(
    spark: SparkSession, data_dir: str, **options: Unpack[StreamOptions]
) -> DataFrame:
    """Score paid-referral contests from the purchase stream."""
    return CONTEST_EVENTS.read(ContestStream().drain(spark, data_dir, **options))
