"""Import legacy tariffs and subscriptions."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Unpack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    create_map,
    expr,
    least,
    lit,
    struct,
    to_json,
    when,
)

from subledger.functions.columns import first_matching_label, alias_columns, or_else
from subledger.functions.numbers import GIB, clamp_min, floor_div
from subledger.functions.subscriptions import new_subscriptions
from subledger.functions.text import null_if_empty, strip_whitespace
from subledger.functions.times import plus_days
from subledger.legacy.rows import (
    read_id_map,
    import_sort_key,
    kopeks,
    id_map_table_name,
    source_rows,
    read_valid_id_map,
)
from subledger.legacy.users import UserImport
from subledger.operators.joins import lookup
from subledger.operators.merging import conform_to_schema, union_by_name
from subledger.plans.steps import RunOptions, Step
from subledger.sources.schemas import table_schema
from subledger.sources.shop import Shop
from subledger.storage.scratch import materialize
from subledger.storage.snapshots import Changes

DEFAULT_DURATION_DAYS = 30
TERM_COLUMNS = ["status", "end_date", "traffic_limit_gb", "device_limit"]


def _tariff_term_columns() -> dict[str, Column]:
    """Convert source tariff terms to shop units. All-null fields give the defaults for a subscription with no tariff."""
    return {
        "duration_days": clamp_min(or_else("duration_days", DEFAULT_DURATION_DAYS), 1),
        "traffic_limit_gb": (
            -floor_div(-clamp_min("traffic_limit_bytes", 0), GIB)
        ).try_cast("int"),
        "device_limit": clamp_min("device_limit", 1),
    }


@dataclass(frozen=True)
class TariffImport(Step):
    """Insert each source tariff into the catalog as an inactive entry with a single period and price."""

    decisions_table = "imported_tariffs"

    def decide(self, shop: Shop) -> DataFrame:
        tariffs = source_rows(shop, "tariffs").join(
            read_valid_id_map(shop, "tariffs"), "source_pk", "left"
        )
        inserts = shop.new_rows(
            "shop_catalog", tariffs.filter("target_id IS NULL"), ["source_pk"]
        )
        return union_by_name(
            [inserts, tariffs.filter("target_id IS NOT NULL")]
        ).withColumn("target_id", coalesce("target_id", "id"))

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        terms = _tariff_term_columns()
        field_values = {
            "period_prices": to_json(
                create_map(terms["duration_days"], kopeks("price"))
            ),
            "traffic_limit_gb": terms["traffic_limit_gb"],
            "device_limit": terms["device_limit"],
            "is_daily": lit(False),
        }
        field_names = table_schema("shop_catalog")["tariff"].dataType.names
        new_entries = decisions.filter("id IS NOT NULL").select(
            "id",
            *alias_columns(
                kind=lit("tariff"),
                title=coalesce(
                    null_if_empty(strip_whitespace("name")),
                    concat(lit("Imported tariff "), "source_pk"),
                ),
                is_active=False,
                tariff=struct(
                    *(
                        field_values.get(name, lit(None)).alias(name)
                        for name in field_names
                    )
                ),
            ),
        )
        catalog = shop.table("shop_catalog")
        return {
            "shop_catalog": catalog.union(
                conform_to_schema(new_entries, catalog.schema)
            ),
            id_map_table_name("tariffs"): decisions.select("source_pk", "target_id"),
        }


@dataclass(frozen=True)
class SubscriptionImport(Step):
    """Insert each subscription that has an owner, or only link it if its panel account is already known.

    Subscriptions without a panel account are pending. Only the first subscription per owner and tariff is active.
    """

    decisions_table = "imported_subscriptions"

    def earlier_steps(self) -> Sequence[Step]:
        return UserImport(), TariffImport()

    def decide(self, shop: Shop) -> DataFrame:
        subscriptions = materialize(self._with_parents(shop))
        unmatched = subscriptions.filter("user_id IS NOT NULL AND known_id IS NULL")
        first_per_account = unmatched.groupBy("panel_uuid").agg(
            F.min("turn")["source_pk"].alias("first_pk")
        )
        classified = lookup(
            subscriptions, first_per_account, "panel_uuid", spread="source_pk"
        ).withColumn(
            "action",
            first_matching_label(
                {
                    "skipped": col("user_id").isNull(),
                    "linked": expr("known_id IS NOT NULL OR first_pk != source_pk"),
                },
                otherwise="inserted",
            ),
        )
        owner_tariff_key = ["owner_id", "tariff_id"]
        first_per_owner_tariff = (
            classified.filter("action = 'inserted' AND panel_uuid IS NOT NULL")
            .groupBy(owner_tariff_key)
            .agg(F.min("turn").alias("held_since"))
        )
        status = first_matching_label(
            {
                "pending": col("panel_uuid").isNull(),
                "expired": expr("held_since < turn"),
            },
            otherwise="active",
        )
        end_date = plus_days("start_date", "duration_days")
        return (
            lookup(
                classified, first_per_owner_tariff, owner_tariff_key, spread="source_pk"
            )
            .withColumns(
                {
                    "status": status,
                    "end_date": (
                        when(
                            status == "expired",
                            least(end_date, lit(shop.settings.ago(seconds=1))),
                        ).otherwise(end_date)
                    ),
                }
            )
            .withColumns(
                {
                    name: expr(f"IF(action = 'inserted', {name}, NULL)")
                    for name in TERM_COLUMNS
                }
            )
            .drop("held_since", "duration_days")
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        inserts = shop.new_rows(
            "subscriptions", decisions.filter("action = 'inserted'"), ["turn"]
        )
        imported = decisions.filter("action != 'skipped'").withColumn(
            "first_pk", coalesce("first_pk", "source_pk")
        )
        mapped = lookup(
            imported,
            inserts.selectExpr("source_pk AS first_pk", "id"),
            "first_pk",
            spread="source_pk",
        )
        new_rows = new_subscriptions(
            inserts.withColumn("created_at", col("start_date")), shop.settings
        )
        return {
            "subscriptions": shop.extended("subscriptions", new_rows),
            id_map_table_name("subscriptions"): mapped.selectExpr(
                "source_pk", "coalesce(known_id, id) AS target_id"
            ),
        }

    @staticmethod
    def _with_parents(shop: Shop) -> DataFrame:
        """Join source subscriptions to their user, tariff, tariff terms and existing subscription id, if any."""
        start_date = or_else(coalesce("created_at", "updated_at"), shop.settings.as_of)
        subscriptions = source_rows(shop, "subscriptions").select(
            "source_pk",
            "owner_id",
            *alias_columns(
                tariff_pk="tariff_id",
                panel_uuid=null_if_empty("panel_uuid"),
                start_date=start_date,
                turn=import_sort_key(start_date),
            ),
        )
        lookup_tables = {
            "owner_id": read_id_map(shop, "clients").selectExpr(
                "source_pk AS owner_id", "target_id AS user_id"
            ),
            "tariff_pk": shop.table(TariffImport.decisions_table).selectExpr(
                "source_pk AS tariff_pk",
                "target_id AS tariff_id",
                "duration_days",
                "traffic_limit_bytes",
                "device_limit",
            ),
            "panel_uuid": shop.subscriptions.groupBy("panel_uuid").agg(
                F.min("id").alias("known_id")
            ),
        }
        for join_key, lookup_table in lookup_tables.items():
            subscriptions = lookup(
                subscriptions, lookup_table, join_key, spread="source_pk"
            )
        return (
            subscriptions.join(
                read_valid_id_map(shop, "subscriptions"), "source_pk", "left"
            )
            .withColumns(
                {
                    **_tariff_term_columns(),
                    "known_id": coalesce("target_id", "known_id"),
                }
            )
            .drop("target_id", "tariff_pk", "traffic_limit_bytes")
        )


def legacy_subscription_import(
    spark: SparkSession, data_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Import legacy users and tariffs, then their subscriptions, linking any that already exist."""
    return (
        SubscriptionImport()
        .run(spark, data_dir, **options)
        .select("source_pk", "action", *TERM_COLUMNS)
    )
