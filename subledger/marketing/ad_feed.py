"""Export offline conversions to an advertising platform."""

from dataclasses import dataclass
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession

from subledger.functions.ledger import is_purchase
from subledger.operators.joins import lookup
from subledger.operators.merging import union_by_name
from subledger.operators.ordering import first_per_key, last_per_key, nulls_last
from subledger.plans.steps import RunOptions, Step
from subledger.sources.shop import Shop
from subledger.storage.snapshots import Append, Changes
from subledger.storage.spreadsheets import csv_export

EVENT_KEY = ["event_name", "source_id"]


@dataclass(frozen=True)
class ConversionFeed(Step):
    """Export each tracked user's signup, first trial and purchases, skipping previously exported events.

    Users are tracked by their latest client ID. Users whose latest ID is empty or a placeholder
    (starts with an underscore) are excluded.
    """

    decisions_table = "ad_conversions"

    def decide(self, shop: Shop) -> DataFrame:
        tracked_users = (
            last_per_key(
                shop.table("ad_client_ids"), ["user_id"], ["id"], ["client_id"]
            )
            .filter("client_id != '' AND NOT startswith(client_id, '_')")
            .join(shop.users.selectExpr("id AS user_id"), "user_id", "semi")
        )
        trials = shop.subscriptions.filter("is_trial")
        first_trials = first_per_key(
            trials, ["user_id"], [nulls_last("created_at"), "id"], ["id", "created_at"]
        )
        events = union_by_name(
            [
                shop.users.selectExpr(
                    "'registration' AS event_name", "id", "id AS user_id", "created_at"
                ),
                first_trials.selectExpr("'trial-add' AS event_name", "*"),
                shop.ledger.filter(is_purchase()).selectExpr(
                    "'purchase' AS event_name",
                    "id",
                    "user_id",
                    "created_at",
                    "abs(amount_kopeks) AS amount_kopeks",
                ),
            ]
        )
        exported = shop.table_or_empty(
            "exported_conversions", "event_name string, source_id bigint"
        )
        return (
            lookup(events, tracked_users, "user_id", spread="id", how="inner")
            .selectExpr(
                "event_name",
                "id AS source_id",
                "user_id",
                "client_id",
                "created_at AS occurred_at",
                "amount_kopeks",
            )
            .join(exported, EVENT_KEY, "anti")
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        return {
            "ad_conversion_upload": csv_export(decisions),
            "exported_conversions": Append(decisions.select(EVENT_KEY)),
        }


def ad_conversion_feed(
    spark: SparkSession, data_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Export new registrations, trials and purchases as offline conversions for an advertising platform."""
    return ConversionFeed().run(spark, data_dir, **options)
