"""Per-user traffic reports that support staff use to detect key sharing and resale."""

from dataclasses import dataclass
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    expr,
    greatest,
    struct,
)

from subledger.functions.columns import first_matching_label, alias_columns, or_else
from subledger.functions.ledger import spend_per_user
from subledger.functions.numbers import GIB, total
from subledger.functions.subscriptions import get_current_subscriptions, join_owners
from subledger.functions.text import null_if_empty
from subledger.functions.times import is_in_last_utc_days, full_days_between
from subledger.operators.joins import broadcast_if_small, select_flagged_keys
from subledger.plans.steps import RunOptions, Step
from subledger.settings import DEFAULTS, Settings
from subledger.sources.feeds import sum_bytes_per_account, get_usage_reports
from subledger.sources.shop import Shop
from subledger.storage.scratch import materialize
from subledger.storage.snapshots import Changes
from subledger.storage.spreadsheets import csv_export, escape_formula

# Exclusive upper bound of each risk level, as a ratio of allowed traffic. Ratios from the last bound up are critical.
RISK_LEVELS = {"low": 0.5, "medium": 0.8, "high": 1.2}
REPORT_COLUMNS = [
    "user_id",
    "total_bytes",
    "node_count",
    "top_node_bytes",
    "spend_kopeks",
    "risk_ratio",
    "risk_level",
]


def resolve_account_owners(users: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Map each ``panel_uuid`` to the lowest ``user_id`` linked to it, directly or through a subscription."""
    candidates = users.selectExpr("panel_uuid", "id AS user_id").union(
        join_owners(subscriptions, users).select("panel_uuid", "user_id")
    )
    return (
        candidates.filter("panel_uuid IS NOT NULL")
        .groupBy("panel_uuid")
        .agg(F.min("user_id").alias("user_id"))
    )


@dataclass(frozen=True)
class TrafficExport(Step):
    """Aggregates each account owner's traffic over the last ``days`` UTC dates and scores it against two daily limits.

    If ``nodes`` is set, only traffic on those nodes is included.
    """

    days: int
    total_gb_per_day: float
    node_gb_per_day: float
    nodes: tuple[str, ...] = ()
    decisions_table = "user_traffic"

    def decide(self, shop: Shop) -> DataFrame:
        owners = materialize(resolve_account_owners(shop.users, shop.subscriptions))
        in_period = is_in_last_utc_days("ts", self.days, shop.settings)
        catalog_nodes = select_flagged_keys(
            shop.catalog("node"), "catalogued", col("uuid").alias("node_uuid")
        )
        node_filter = (
            col("node_uuid").isin(*self.nodes)
            if self.nodes
            else col("node_uuid").isNotNull()
        )
        usage = get_usage_reports(shop.table("traffic_samples")).filter(
            in_period & node_filter
        )
        traffic = (
            sum_bytes_per_account(usage, "node_uuid")
            .join(owners, "panel_uuid")
            .groupBy("user_id", "node_uuid")
            .agg(*alias_columns(bytes=F.sum("bytes"), last_ts=F.max("last_ts")))
            .join(broadcast_if_small(catalog_nodes), "node_uuid", "left")
            .groupBy("user_id")
            .agg(
                *alias_columns(
                    total_bytes=F.sum("bytes"),
                    node_count=count("*"),
                    top_node_bytes=F.max("bytes"),
                    last_node_uuid=F.max(struct("last_ts", "node_uuid"))["node_uuid"],
                    by_node=expr(
                        "map_from_entries(collect_list(IF(catalogued, struct(node_uuid, bytes), NULL)))"
                    ),
                    other_nodes_bytes=total("bytes", col("catalogued").isNull()),
                )
            )
        )
        risk_ratio = greatest(
            col("total_bytes") / GIB / self.days / self.total_gb_per_day,
            col("top_node_bytes") / GIB / self.days / self.node_gb_per_day,
        )
        risk_level = first_matching_label(
            {name: risk_ratio < threshold for name, threshold in RISK_LEVELS.items()},
            otherwise="critical",
        )
        return (
            owners.select("user_id")
            .distinct()
            .join(traffic, "user_id", "left")
            .join(spend_per_user(shop.ledger).drop("purchases"), "user_id", "left")
            .fillna(0)
            .withColumns({"risk_ratio": risk_ratio, "risk_level": risk_level})
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        """Build the CSV export, with one column per catalog node and one for all other nodes combined."""
        nodes = (
            shop.catalog("node")
            .filter("uuid IS NOT NULL")
            .select("node_id", "title", "uuid")
            .collect()
        )
        display_name = coalesce(
            null_if_empty(concat_ws(" ", "first_name", "last_name")),
            "username",
            "email",
        )
        enriched = (
            decisions.join(
                shop.users.select(
                    *alias_columns(user_id="id", name=escape_formula(display_name))
                ),
                "user_id",
            )
            .join(
                get_current_subscriptions(shop.subscriptions, "tariff_id", "status"),
                "user_id",
                "left",
            )
            .join(
                broadcast_if_small(shop.catalog("tariff").select("tariff_id", "title")),
                "tariff_id",
                "left",
            )
        )
        detail_columns = alias_columns(
            tariff=escape_formula(col("title")),
            subscription_status="status",
            last_node="last_node_uuid",
        )
        node_columns = [
            or_else(col("by_node")[uuid], 0).alias(f"node {node_id} {title or uuid}")
            for node_id, title, uuid in sorted(nodes)
        ]
        report = enriched.select(
            "user_id",
            "name",
            *detail_columns,
            *REPORT_COLUMNS[1:],
            *node_columns,
            "other_nodes_bytes",
        )
        return {"traffic_report": csv_export(report)}


def traffic_export(
    spark: SparkSession,
    data_dir: str,
    *,
    days: int = 30,
    total_gb_per_day: float = 10,
    node_gb_per_day: float = 6,
    nodes: tuple[str, ...] = (),
    **options: Unpack[RunOptions],
) -> DataFrame:
    """Export every user's traffic per node as CSV, with their spend and an abuse risk level."""
    export = TrafficExport(days, total_gb_per_day, node_gb_per_day, nodes)
    return export.run(spark, data_dir, **options).select(REPORT_COLUMNS)


def build_user_traffic_series(shop: Shop, days: int) -> DataFrame:
    """Return total and daily bytes (oldest first) per user and node with traffic in the last ``days`` UTC dates."""
    recent_usage = (
        get_usage_reports(shop.table("traffic_samples"))
        .filter(is_in_last_utc_days("ts", days, shop.settings))
        .dropna()
    )
    node_day_key = struct(
        "node_uuid",
        full_days_between(shop.settings.midnight(days - 1), "ts").alias("day"),
    )
    return (
        sum_bytes_per_account(recent_usage, node_day_key.alias("cell"))
        .join(resolve_account_owners(shop.users, shop.subscriptions), "panel_uuid")
        .groupBy("user_id", "cell.node_uuid")
        .agg(
            *alias_columns(
                total_bytes=F.sum("bytes"),
                daily_bytes=array(
                    *(total("bytes", col("cell.day") == day) for day in range(days))
                ),
            )
        )
    )


def user_traffic_series(
    spark: SparkSession, data_dir: str, *, days: int = 7, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a time series of each user's recent daily traffic on every node they used."""
    return build_user_traffic_series(Shop.open(spark, data_dir, settings), days)
