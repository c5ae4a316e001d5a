"""Spend-based promo group assignment and product eligibility."""

from dataclasses import dataclass
from typing import Unpack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    lit,
    sort_array,
    struct,
)

from subledger.functions.columns import is_true, alias_columns, or_else
from subledger.functions.ledger import spend_per_user
from subledger.operators.joins import broadcast_if_small, lookup
from subledger.operators.merging import union_and_sum, conform_to_schema, union_by_name
from subledger.operators.ordering import first_per_key
from subledger.operators.ranges import to_contiguous_ranges, join_ranges
from subledger.plans.steps import RunOptions, Step
from subledger.sources.shop import Shop
from subledger.storage.snapshots import Changes

MEMBERSHIP_KEY = ["user_id", "promo_group_id"]
AUTOMATIC_ASSIGNERS = ("auto", "promocode")


def with_spend_tier(user_spend: DataFrame, groups: DataFrame) -> DataFrame:
    """Add a ``tier`` struct (``priority``, ``promo_group_id``) for the highest threshold ``spend_kopeks`` reaches.

    Ties on the threshold resolve to the newest group. Groups without a positive threshold are ignored.
    """
    tiers = to_contiguous_ranges(
        groups.filter("spend_threshold_kopeks > 0"),
        col("spend_threshold_kopeks"),
        ["promo_group_id"],
    )
    tier_ranges = tiers.select(
        "range_start", "range_end", _group_precedence().alias("tier")
    )
    return join_ranges(user_spend, col("spend_kopeks"), tier_ranges, "left")


def _group_precedence() -> Column:
    """Return a struct sort key that orders groups by priority, then by ID."""
    return expr("struct(coalesce(priority, 0) AS priority, promo_group_id)")


def primary_groups(memberships: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the highest-precedence ``promo_group_id`` for each ``user_id``, ignoring unknown groups."""
    precedence = broadcast_if_small(
        groups.select("promo_group_id", _group_precedence().alias("standing"))
    )
    primary_group_id = F.max("standing")["promo_group_id"].alias("promo_group_id")
    return (
        memberships.join(precedence, "promo_group_id")
        .groupBy("user_id")
        .agg(primary_group_id)
    )


def _is_automatic() -> Column:
    return is_true(col("assigned_by").isin(*AUTOMATIC_ASSIGNERS))


def _is_superseded(group_id: Column, is_automatic: Column) -> Column:
    """Check whether a membership is superseded by a different spend tier. Manual assignments never are."""
    return is_true(is_automatic & (group_id != col("tier_group_id")))


@dataclass(frozen=True)
class GroupAssignment(Step):
    """Assigns each user to their spend tier, then makes their highest-priority membership the primary group."""

    decisions_table = "group_assignments"

    def decide(self, shop: Shop) -> DataFrame:
        groups = shop.catalog("promo_group")
        precedence = broadcast_if_small(
            groups.select("promo_group_id", _group_precedence().alias("standing"))
        )
        # Pre-aggregate so each user's array has at most two entries per catalog group, regardless of duplicates.
        user_memberships = (
            shop.table("group_members")
            .join(precedence, "promo_group_id")
            .groupBy("user_id", "standing", _is_automatic().alias("automatic"))
            .count()
            .groupBy("user_id")
            .agg(collect_list(struct("standing", "automatic", "count")).alias("held"))
        )

        def should_remove(entry: Column) -> Column:
            return _is_superseded(
                entry["standing"]["promo_group_id"], entry["automatic"]
            )

        removed = F.filter("held", should_remove)
        retained = F.filter("held", lambda entry: ~should_remove(entry))
        removed_count = aggregate(
            removed["count"], lit(0).cast("bigint"), lambda acc, count: acc + count
        )
        primary_group = greatest("tier", array_max(retained["standing"]))
        return (
            shop.users.selectExpr("id AS user_id", "promo_group_id AS own_group_id")
            .join(
                with_spend_tier(spend_per_user(shop.ledger), groups), "user_id", "left"
            )
            .join(user_memberships, "user_id", "left")
            .withColumn("tier_group_id", col("tier.promo_group_id"))
            .select(
                "user_id",
                *alias_columns(
                    spend_kopeks=or_else("spend_kopeks", 0),
                    tier_group_id="tier_group_id",
                    memberships_removed=or_else(removed_count, 0),
                    primary_group_id=coalesce(
                        primary_group["promo_group_id"], "own_group_id"
                    ),
                ),
            )
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        existing = shop.table("group_members").dropna(subset=MEMBERSHIP_KEY)
        tiers = decisions.filter("tier_group_id IS NOT NULL").select(
            "user_id", "tier_group_id"
        )
        is_superseded = _is_superseded(col("promo_group_id"), _is_automatic())
        retained = lookup(existing, tiers, "user_id", spread="id").filter(
            ~is_superseded
        )
        new_memberships = tiers.selectExpr(
            "user_id", "tier_group_id AS promo_group_id", "'auto' AS assigned_by"
        ).join(existing.select(MEMBERSHIP_KEY).distinct(), MEMBERSHIP_KEY, "anti")
        memberships = union_by_name(
            [
                first_per_key(retained, MEMBERSHIP_KEY, ["id"]),
                shop.new_rows("group_members", new_memberships, ["user_id"]),
            ]
        )
        user_updates = decisions.selectExpr(
            "user_id AS id", "primary_group_id AS promo_group_id"
        )
        return {
            "group_members": conform_to_schema(memberships, existing.schema),
            "app_users": shop.updated("app_users", user_updates),
        }


def promo_group_assignment(
    spark: SparkSession, data_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Assign users to promo groups based on their spend, and update each user's primary group."""
    return GroupAssignment().run(spark, data_dir, **options)


def promo_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each promo group's distinct members and the users who have it as their primary group."""
    shop = Shop.open(spark, data_dir)
    sizes = union_and_sum(
        shop.table("group_members")
        .select(MEMBERSHIP_KEY)
        .dropna()
        .distinct()
        .selectExpr("promo_group_id", "1 AS members"),
        shop.users.selectExpr("promo_group_id", "1 AS primary_users"),
        by=["promo_group_id"],
    )
    return (
        shop.catalog("promo_group")
        .select("promo_group_id", "title")
        .join(sizes, "promo_group_id", "left")
        .fillna(0)
    )


def list_eligible_products(
    users: DataFrame, tariffs: DataFrame, squads: DataFrame
) -> DataFrame:
    """List the active tariffs and squads available to each user's promo group, in one pass without shuffling users.

    A tariff with no allowed groups is unrestricted, and a user without a group is eligible for any squad. Squads
    at capacity are included only when no eligible squad has capacity left.
    """

    def collect_active_sorted(products: DataFrame, *fields: str) -> Column:
        active_products = products.filter("is_active").selectExpr(
            *fields, "allowed_groups"
        )
        return active_products.agg(sort_array(collect_list(struct("*")))).scalar()

    return (
        users.select(
            "id",
            "promo_group_id",
            *alias_columns(
                tariffs=collect_active_sorted(
                    tariffs,
                    "tariff_id",
                    "coalesce(size(allowed_groups), 0) <= 0 AS unrestricted",
                ),
                squads=collect_active_sorted(
                    squads,
                    "squad_id",
                    "(coalesce(current_users, 0) >= max_users) IS NOT TRUE AS has_room",
                ),
            ),
        )
        .selectExpr(
            "id",
            "filter(tariffs, t -> t.unrestricted OR array_contains(t.allowed_groups, promo_group_id)) AS tariffs",
            "filter(squads, s -> promo_group_id IS NULL OR array_contains(s.allowed_groups, promo_group_id)) AS squads",
        )
        .selectExpr(
            "id AS user_id",
            "tariffs.tariff_id AS tariff_ids",
            "IF(array_contains(squads.has_room, true), filter(squads, s -> s.has_room), squads).squad_id AS squad_ids",
        )
    )


def eligible_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tariffs and squads that each user can buy."""
    shop = Shop.open(spark, data_dir)
    return list_eligible_products(
        shop.users, shop.catalog("tariff"), shop.catalog("squad")
    )
