"""Build requests that sync the panel with the shop. Requests are queued as JSON lines; nothing is sent."""

from dataclasses import dataclass
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    collect_set,
    count,
    expr,
    size,
    sort_array,
    when,
)

from subledger.functions.columns import (
    first_matching_label,
    is_true,
    alias_columns,
    or_else,
)
from subledger.functions.numbers import GIB, clamp_min
from subledger.functions.subscriptions import is_running, join_owners
from subledger.functions.text import null_if_empty
from subledger.operators.joins import broadcast_if_small, lookup
from subledger.plans.steps import RunOptions, Step
from subledger.pricing.terms import with_tariff
from subledger.sources.feeds import parse_panel_listing
from subledger.sources.shop import Shop
from subledger.storage.snapshots import Changes, Export
from subledger.storage.spreadsheets import ISO_TIMESTAMP_OPTIONS

# Maps column names to the panel's request field names.
REQUEST_FIELDS = {
    "panel_uuid": "uuid",
    "panel_status": "status",
    "expire_at": "expireAt",
    "limit_bytes": "trafficLimitBytes",
    "device_limit": "hwidDeviceLimit",
    "squads": "activeInternalSquads",
    "external_squad_uuid": "externalSquadUuid",
    "telegram_id": "telegramId",
}


def _build_request_export(requests: DataFrame) -> Export:
    """Build a JSON export of panel requests. Null fields are omitted so the panel keeps their current values."""
    return Export(
        requests.withColumnsRenamed(REQUEST_FIELDS),
        "json",
        {**ISO_TIMESTAMP_OPTIONS, "ignoreNullFields": "true"},
    )


@dataclass(frozen=True)
class PanelPush(Step):
    """Queue update requests for accounts listed in the panel and create requests for the rest.

    If several subscriptions share a listed account, only the latest is used. The panel rejects past expiry
    times, so an expired subscription is queued as disabled with an expiry one minute ahead.
    """

    decisions_table = "panel_push_plan"

    def decide(self, shop: Shop) -> DataFrame:
        panel_uuids = (
            parse_panel_listing(shop.table("panel_feed"))
            .filter("panel_uuid != ''")
            .select("panel_uuid")
            .distinct()
        )
        subscriptions = join_owners(
            shop.subscriptions, shop.users, "telegram_id", "email"
        )
        latest_ids = (
            subscriptions.groupBy("panel_uuid")
            .agg(F.max("id").alias("winner_id"))
            .join(panel_uuids, "panel_uuid", "semi")
        )
        tariffs = broadcast_if_small(
            shop.catalog("tariff").select("tariff_id", "external_squad_uuid")
        )
        is_new = col("winner_id").isNull()
        is_active = is_running() & (col("end_date") > shop.settings.as_of)
        return (
            lookup(subscriptions, latest_ids, "panel_uuid", spread="id")
            .join(tariffs, "tariff_id", "left")
            .select(
                *alias_columns(
                    subscription_id="id",
                    action=first_matching_label(
                        {"create": is_new, "update": expr("id = winner_id")},
                        otherwise="superseded",
                    ),
                    panel_uuid=when(~is_new, col("panel_uuid")),
                    panel_status=when(is_active, "ACTIVE").otherwise("DISABLED"),
                    expire_at=clamp_min("end_date", shop.settings.ahead(minutes=1)),
                    limit_bytes=clamp_min("traffic_limit_gb", 0).cast("bigint") * GIB,
                    device_limit=when(col("device_limit") > 0, col("device_limit")),
                    squads=or_else("connected_squads", array()),
                    external_squad_uuid=null_if_empty("external_squad_uuid"),
                    telegram_id="telegram_id",
                    email="email",
                )
            )
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        requests = decisions.filter("action != 'superseded'")
        return {
            "panel_requests": _build_request_export(requests),
            "panel_request_counts": requests.groupBy("action").agg(
                count("*").alias("requests")
            ),
        }


def panel_push_plan(
    spark: SparkSession, data_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Build the requests that restore all subscriptions in the panel, e.g. after data loss or a migration."""
    return PanelPush().run(spark, data_dir, **options)


@dataclass(frozen=True)
class SquadRollout(Step):
    """Assign each running subscription its tariff's squads, or all active squads if the tariff specifies none."""

    decisions_table = "squad_rollout"

    def decide(self, shop: Shop) -> DataFrame:
        active_squads = (
            shop.catalog("squad")
            .filter("is_active AND uuid != ''")
            .agg(sort_array(collect_set("uuid")))
        )
        tariffs = shop.catalog("tariff").select(
            "tariff_id",
            when(size("allowed_squads") > 0, col("allowed_squads"))
            .otherwise(active_squads.scalar())
            .alias("squads"),
        )
        running = with_tariff(shop.subscriptions.filter(is_running()), tariffs)
        old_squads = or_else("connected_squads", array())
        new_squads = col("tariff.squads")
        return lookup(
            running,
            shop.users.selectExpr("id AS user_id", "true AS known"),
            "user_id",
            spread="id",
        ).select(
            *alias_columns(
                subscription_id="id",
                tariff_id="tariff_id",
                squads=new_squads,
                added=sort_array(array_compact(array_except(new_squads, old_squads))),
                removed=sort_array(array_compact(array_except(old_squads, new_squads))),
                queued=is_true(expr("known AND panel_uuid != ''")),
                panel_uuid="panel_uuid",
            )
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        squad_updates = decisions.selectExpr(
            "subscription_id", "squads AS connected_squads"
        )
        return {
            "subscriptions": shop.updated_subscriptions(squad_updates),
            "squad_requests": _build_request_export(
                decisions.filter("queued").select(
                    "subscription_id", "panel_uuid", "squads"
                )
            ),
        }


def tariff_squad_rollout(
    spark: SparkSession, data_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Apply every tariff's current squad list to its running subscriptions, and queue the panel updates."""
    return SquadRollout().run(spark, data_dir, **options).drop("panel_uuid")
