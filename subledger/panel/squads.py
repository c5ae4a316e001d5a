"""Catalog sync, occupancy reporting and subscription moves for squads (groups of servers sold as a unit)."""

from dataclasses import dataclass
from typing import Unpack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    least,
    lit,
    struct,
    when,
)

from subledger.functions.columns import alias_columns, or_else
from subledger.functions.numbers import percent
from subledger.functions.subscriptions import is_running
from subledger.operators.merging import union_and_sum, conform_to_schema, update
from subledger.operators.ordering import first_per_key
from subledger.plans.steps import RunOptions, Step
from subledger.sources.shop import Shop
from subledger.storage.snapshots import Changes


@dataclass(frozen=True)
class CatalogSync(Step):
    """Sync the shop's squad catalog from the panel. New squads are inserted as inactive, pending manual pricing.

    A squad missing from the panel is removed everywhere, unless a tariff uses it as its external squad.
    """

    decisions_table = "squad_actions"

    def decide(self, shop: Shop) -> DataFrame:
        def get_unique_entries(kind: str, alias: str) -> DataFrame:
            deduplicated = first_per_key(
                shop.catalog(kind).filter("uuid IS NOT NULL"),
                ["uuid"],
                [f"{kind}_id"],
                ["title"],
            )
            return deduplicated.select("uuid", struct("title").alias(alias))

        tariffs = shop.catalog("tariff")
        reference_counts = union_and_sum(
            shop.subscriptions.selectExpr(
                "explode(array_distinct(connected_squads)) AS uuid",
                "1 AS subscriptions",
            ),
            tariffs.selectExpr(
                "explode(array_distinct(allowed_squads)) AS uuid", "1 AS tariffs"
            ),
            tariffs.selectExpr("external_squad_uuid AS uuid", "1 AS as_external"),
            by=["uuid"],
        )
        action = expr("""
            CASE WHEN own IS NULL THEN 'added'
                 WHEN panel IS NOT NULL THEN IF(own.title <=> panel.title, 'unchanged', 'renamed')
                 WHEN as_external > 0 THEN 'kept'
                 ELSE 'removed' END""")
        return (
            get_unique_entries("squad", "own")
            .join(get_unique_entries("panel_squad", "panel"), "uuid", "full")
            .join(reference_counts, "uuid", "left")
            .withColumn("action", action)
            .selectExpr(
                "uuid AS squad_uuid",
                "action",
                "coalesce(panel, own).title AS title",
                "IF(action = 'removed', coalesce(subscriptions, 0), 0) AS subscriptions_changed",
                "IF(action = 'removed', coalesce(tariffs, 0), 0) AS tariffs_changed",
            )
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        def exclude_removed(column_name: str) -> Column:
            return expr(
                f"filter({column_name}, uuid -> array_contains(_removed, uuid) IS NOT TRUE)"
            )

        removed_uuids = (
            decisions.filter("action = 'removed'")
            .agg(collect_list("squad_uuid"))
            .scalar()
        )
        catalog = shop.table("shop_catalog")
        squad_actions = decisions.selectExpr(
            "squad_uuid", "action", "title AS new_title"
        )
        updated_catalog = (
            catalog.join(
                squad_actions,
                expr("kind = 'squad' AND squad.uuid = squad_uuid"),
                "left",
            )
            .filter("NOT action <=> 'removed'")
            .withColumn("_removed", removed_uuids)
            .withColumns(
                {
                    "title": expr("IF(action = 'renamed', new_title, title)"),
                    "tariff": col("tariff").withField(
                        "allowed_squads", exclude_removed("tariff.allowed_squads")
                    ),
                }
            )
        )
        new_squads = shop.new_rows(
            "shop_catalog", decisions.filter("action = 'added'"), ["squad_uuid"]
        ).selectExpr(
            "id",
            "'squad' AS kind",
            "title",
            "false AS is_active",
            "struct(squad_uuid AS uuid, 0 AS price_kopeks, NULL AS max_users, 0 AS current_users, array()) AS squad",
        )
        subscriptions = shop.subscriptions.withColumn("_removed", removed_uuids)
        return {
            "shop_catalog": conform_to_schema(updated_catalog, catalog.schema).union(
                conform_to_schema(new_squads, catalog.schema)
            ),
            "subscriptions": (
                subscriptions.withColumn(
                    "connected_squads", exclude_removed("connected_squads")
                ).drop("_removed")
            ),
        }


def server_catalog_sync(
    spark: SparkSession, data_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Sync the squad catalog from the panel, and remove deleted squads from subscriptions and tariffs."""
    return CatalogSync().run(spark, data_dir, **options)


@dataclass(frozen=True)
class SquadMove(Step):
    """Replace the source squad with the target in running subscriptions, preserving the order of other squads."""

    source_uuid: str | None
    target_uuid: str | None
    decisions_table = "squad_moves"

    def decide(self, shop: Shop) -> DataFrame:
        uuids_oldest_first = expr(
            "sort_array(collect_list(struct(squad_id, uuid))).uuid"
        )
        source_and_target = struct(
            *alias_columns(
                source=coalesce(lit(self.source_uuid), get(uuids_oldest_first, 0)),
                target=coalesce(lit(self.target_uuid), get(uuids_oldest_first, 1)),
            )
        )
        return (
            shop.subscriptions.filter(is_running())
            .withColumn("move", shop.catalog("squad").agg(source_and_target).scalar())
            .filter(
                "move.source != move.target AND array_contains(connected_squads, move.source)"
            )
            .withColumns(
                {
                    "others": expr("array_remove(connected_squads, move.source)"),
                    "target_added": expr(
                        "array_contains(connected_squads, move.target) IS NOT TRUE"
                    ),
                }
            )
            .selectExpr(
                "id AS subscription_id",
                "IF(target_added, array_append(others, move.target), others) AS connected_squads",
                "target_added",
            )
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        return {
            "subscriptions": shop.updated_subscriptions(decisions.drop("target_added"))
        }


def server_move(
    spark: SparkSession,
    data_dir: str,
    *,
    source_uuid: str | None = None,
    target_uuid: str | None = None,
    **options: Unpack[RunOptions],
) -> DataFrame:
    """Move all running subscriptions from one squad to another; by default from the oldest to the second oldest."""
    return SquadMove(source_uuid, target_uuid).run(spark, data_dir, **options)


@dataclass(frozen=True)
class Occupancy(Step):
    """Count running subscriptions per squad and store the counts in the catalog."""

    decisions_table = "squad_occupancy"

    def decide(self, shop: Shop) -> DataFrame:
        squad_counts = (
            shop.subscriptions.filter(is_running())
            .selectExpr(
                "user_id",
                "is_trial",
                "explode(array_distinct(connected_squads)) AS uuid",
            )
            .groupBy("uuid")
            .agg(
                *alias_columns(
                    running=count("*"),
                    trials=count_if("is_trial"),
                    running_users=count_distinct("user_id"),
                )
            )
        )
        return (
            shop.catalog("squad")
            .join(squad_counts, "uuid", "left")
            .select(
                "squad_id",
                *alias_columns(
                    **{
                        metric: or_else(metric, 0)
                        for metric in ("running", "trials", "running_users")
                    },
                    capacity_percent=when(
                        col("max_users") > 0,
                        percent(or_else("running", 0), "max_users", 1),
                    ),
                ),
            )
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        catalog = shop.table("shop_catalog")
        squads_with_counts = catalog.filter("kind = 'squad'").join(
            decisions.withColumnRenamed("squad_id", "id"), "id"
        )
        squad = col("squad").withField(
            "current_users", least("running", lit(2**31 - 1)).cast("int")
        )
        return {
            "shop_catalog": update(
                catalog,
                squads_with_counts.select("kind", "id", squad.alias("squad")),
                ["kind", "id"],
            )
        }


def server_occupancy(
    spark: SparkSession, data_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Report subscription counts and capacity utilization per squad."""
    return Occupancy().run(spark, data_dir, **options)
