"""Referral graph reports, limited to ``max_depth`` hops. The graph may have dangling edges, cycles and deep chains."""

from dataclasses import dataclass
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_except,
    coalesce,
    col,
    count,
    expr,
    lit,
    size,
    struct,
    try_element_at,
    when,
)

from subledger.functions.columns import (
    first_matching_label,
    is_true,
    alias_columns,
    or_else,
)
from subledger.functions.ledger import spend_per_user
from subledger.functions.numbers import total
from subledger.functions.subscriptions import (
    get_current_subscriptions,
    subscription_state,
)
from subledger.marketing.attribution import get_first_touch_campaigns
from subledger.operators.chains import (
    find_ancestor_paths,
    find_chain_roots,
    traverse_from,
)
from subledger.operators.cycles import strongly_connected_components
from subledger.operators.joins import broadcast_if_small, select_flagged_keys, lookup
from subledger.operators.merging import union_and_sum, union_by_name
from subledger.operators.ordering import first_per_key
from subledger.plans.steps import RunOptions, Step
from subledger.settings import DEFAULTS, Settings
from subledger.sources.shop import Shop
from subledger.storage.scratch import materialize
from subledger.storage.snapshots import Changes

MAX_DEPTH = 50
SCOPE_KEY = ["scope_kind", "scope_id"]


def find_inviter_paths(users: DataFrame, max_depth: int) -> DataFrame:
    """Return each ``user_id`` with its ancestor ``path`` (nearest referrer first) and a ``reaches_root`` flag."""
    paths = find_ancestor_paths(
        users.selectExpr("id", "referred_by_id AS parent_id"), max_depth
    )
    return paths.withColumnRenamed("id", "user_id")


def find_network_members(users: DataFrame, registrations: DataFrame) -> DataFrame:
    """Return ``user_id`` with ``in_network`` set to true for every referred user, referrer and campaign registrant."""
    linked_ids = users.filter("referred_by_id IS NOT NULL").selectExpr(
        "explode(array(id, referred_by_id)) AS user_id"
    )
    return select_flagged_keys(
        linked_ids.union(registrations.select("user_id")), "in_network", "user_id"
    )


def trace_ancestry(users: DataFrame, max_depth: int) -> DataFrame:
    """Return each user's distinct ancestor count, root, and a ``chain_state`` that explains a missing root."""
    path, user_id = col("path"), col("user_id")
    return find_inviter_paths(users, max_depth).select(
        "user_id",
        *alias_columns(
            ancestors=size(array_except(path, array(user_id))),
            root_id=when(
                col("reaches_root"), coalesce(try_element_at(path, lit(-1)), user_id)
            ),
            chain_state=first_matching_label(
                {
                    "rooted": col("reaches_root"),
                    "on_loop": array_contains(path, user_id),
                    "below_loop": size(array_distinct(path)) < size(path),
                },
                otherwise="too_deep",
            ),
        ),
    )


def referral_ancestry(
    spark: SparkSession, data_dir: str, *, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Trace every user's referrer chain to its root and detect referral cycles."""
    return trace_ancestry(Shop.open(spark, data_dir).users, max_depth)


def roll_up_branches(users: DataFrame, ledger: DataFrame, max_depth: int) -> DataFrame:
    """Aggregate the count, depth and spend of each user's descendants. A user in a cycle is their own descendant.

    The exploded (user, ancestor) pairs never leave their task: they are partially aggregated before the shuffle.
    """
    # A path only repeats after completing a cycle, so deduplicating it preserves each ancestor's position.
    branches = (
        find_inviter_paths(users, max_depth)
        .filter("size(path) > 0")
        .join(spend_per_user(ledger), "user_id", "left")
        .selectExpr(
            "spend_kopeks",
            "posexplode(array_distinct(path)) AS (position, ancestor_id)",
        )
        .groupBy(col("ancestor_id").alias("user_id"))
        .agg(
            *alias_columns(
                branch_users=count("*"),
                branch_depth=F.max("position") + 1,
                branch_spend_kopeks=total("spend_kopeks"),
            )
        )
    )
    return users.selectExpr("id AS user_id").join(branches, "user_id", "left").fillna(0)


def referral_branch_rollup(
    spark: SparkSession, data_dir: str, *, max_depth: int = MAX_DEPTH
) -> DataFrame:
    """Report the size, depth and total spend of each user's downline."""
    shop = Shop.open(spark, data_dir)
    return roll_up_branches(shop.users, shop.ledger, max_depth)


def _latest_subscriptions(subscriptions: DataFrame, settings: Settings) -> DataFrame:
    latest = get_current_subscriptions(
        subscriptions, "id", "end_date", "status", "is_trial", policy="latest"
    )
    return latest.select(
        "user_id",
        *alias_columns(
            subscription_id="id", subscription_state=subscription_state(settings)
        ),
    )


@dataclass(frozen=True)
class NetworkGraph(Step):
    """Writes a node for every network member, and edges for referrals, first-touch campaigns and campaign owners.

    ``with_subscriptions`` adds the id and state of each member's subscription with the latest end date.
    """

    with_subscriptions: bool = False
    decisions_table = "network_nodes"

    def decide(self, shop: Shop) -> DataFrame:
        user_spend = shop.users.selectExpr(
            "id AS user_id", "referred_by_id AS referrer_id"
        ).join(spend_per_user(shop.ledger).drop("purchases"), "user_id", "left")
        referrer_totals = union_and_sum(
            user_spend.selectExpr(
                "referrer_id AS user_id",
                "1 AS direct_referrals",
                "spend_kopeks AS direct_spend",
            ),
            shop.earnings.selectExpr("user_id", "amount_kopeks AS earned"),
            by=["user_id"],
        )
        nodes = (
            user_spend.join(referrer_totals, "user_id", "left")
            .join(get_first_touch_campaigns(shop.registrations), "user_id", "left")
            .filter(
                "referrer_id IS NOT NULL OR direct_referrals > 0 OR campaign_id IS NOT NULL"
            )
            .select(
                "user_id",
                "referrer_id",
                *alias_columns(
                    direct_referrals=or_else("direct_referrals", 0),
                    earned_kopeks=or_else("earned", 0),
                    own_spend_kopeks=or_else("spend_kopeks", 0),
                    direct_spend_kopeks=or_else("direct_spend", 0),
                    campaign_id="campaign_id",
                ),
            )
        )
        if not self.with_subscriptions:
            return nodes
        return nodes.join(
            _latest_subscriptions(shop.subscriptions, shop.settings), "user_id", "left"
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        edges = union_by_name(
            [
                decisions.selectExpr(
                    "'referral' AS edge_kind",
                    "referrer_id AS source_id",
                    "user_id AS target_id",
                ),
                decisions.selectExpr(
                    "'campaign' AS edge_kind",
                    "campaign_id AS source_id",
                    "user_id AS target_id",
                ),
                shop.catalog("campaign").selectExpr(
                    "'partner_campaign' AS edge_kind",
                    "partner_user_id AS source_id",
                    "campaign_id AS target_id",
                ),
            ]
        )
        return {"network_edges": edges.filter("source_id IS NOT NULL")}


def referral_network_graph(
    spark: SparkSession,
    data_dir: str,
    *,
    with_subscriptions: bool = False,
    **options: Unpack[RunOptions],
) -> DataFrame:
    """Write the nodes and edges of the whole referral and campaign network, and return the nodes."""
    return NetworkGraph(with_subscriptions).run(spark, data_dir, **options)


def _partner_scopes(users: DataFrame) -> DataFrame:
    return users.filter("partner_status = 'approved'").selectExpr(
        "'partner' AS scope_kind", "id AS scope_id"
    )


def _campaign_scopes(campaigns: DataFrame) -> DataFrame:
    return campaigns.selectExpr(
        "'campaign' AS scope_kind", "campaign_id AS scope_id", "campaign_id"
    )


def _scope_seeds(shop: Shop) -> DataFrame:
    """Return the distinct ``seed_id`` values for each scope."""
    partners = _partner_scopes(shop.users)
    campaigns = shop.catalog("campaign")
    owners = campaigns.selectExpr(
        "'partner' AS scope_kind", "partner_user_id AS scope_id", "campaign_id"
    )
    scopes_by_campaign = _campaign_scopes(campaigns).unionByName(
        owners.join(partners, "scope_id", "semi")
    )
    scoped_registrations = shop.registrations.join(
        broadcast_if_small(scopes_by_campaign), "campaign_id"
    )
    return union_by_name(
        [
            scoped_registrations.selectExpr(*SCOPE_KEY, "user_id AS seed_id"),
            partners.selectExpr(*SCOPE_KEY, "scope_id AS seed_id"),
        ]
    ).distinct()


@dataclass(frozen=True)
class ScopeMembers(Step):
    """Lists the users acquired by each campaign and approved partner, directly or through referrals.

    A campaign's seeds are its registrants; a partner's are the partner and their campaigns' registrants.
    """

    max_depth: int
    decisions_table = "scope_members"

    def decide(self, shop: Shop) -> DataFrame:
        # Traverse one hop beyond max_depth to determine whether a member's referrer is also a member.
        lineage = find_inviter_paths(shop.users, self.max_depth + 1).selectExpr(
            "user_id",
            "posexplode(concat(array(user_id), array_distinct(path))) AS (steps, seed_id)",
        )
        return (
            lookup(
                lineage, _scope_seeds(shop), "seed_id", spread="user_id", how="inner"
            )
            .groupBy(*SCOPE_KEY, "user_id")
            .agg(
                *alias_columns(
                    depth=F.min("steps"), inviter_is_member=F.max("steps") > 0
                )
            )
            .filter(col("depth") <= self.max_depth)
            .join(spend_per_user(shop.ledger).drop("purchases"), "user_id", "left")
        )


def scoped_network(
    spark: SparkSession,
    data_dir: str,
    *,
    max_depth: int = MAX_DEPTH,
    **options: Unpack[RunOptions],
) -> DataFrame:
    """Write the members of each campaign's and partner's sub-network, and report its size and spend."""
    members = ScopeMembers(max_depth).run(spark, data_dir, **options)
    metrics = members.selectExpr(
        *SCOPE_KEY,
        "int(depth = 0) AS seeds",
        "1 AS members",
        "int(inviter_is_member) AS edges",
        "spend_kopeks",
    )
    shop = Shop.open(spark, data_dir)
    return union_and_sum(
        metrics,
        _partner_scopes(shop.users),
        _campaign_scopes(shop.catalog("campaign")).select(SCOPE_KEY),
        by=SCOPE_KEY,
    )


def _traverse_from_all_users(users: DataFrame, max_depth: int) -> DataFrame:
    lineage = find_inviter_paths(users, max_depth).selectExpr(
        "user_id",
        "posexplode(array_distinct(concat(array(user_id), path))) AS (distance, above_id)",
    )
    return lineage.selectExpr(
        "distance",
        "stack(2, user_id, above_id, 'ancestor', above_id, user_id, 'descendant') AS (centre_id, member_id, side)",
    )


def _traverse_from_centres(
    centres: DataFrame, users: DataFrame, max_depth: int
) -> DataFrame:
    return traverse_from(
        centres, users.selectExpr("id", "referred_by_id AS parent_id"), max_depth
    ).selectExpr(
        "distance",
        "start_id AS centre_id",
        "id AS member_id",
        "IF(is_above, 'ancestor', 'descendant') AS side",
    )


def _enrich_network_members(shop: Shop, visited_nodes: DataFrame) -> DataFrame:
    members = materialize(
        first_per_key(visited_nodes, ["centre_id", "member_id"], ["side", "distance"])
    )
    ids = members.selectExpr("member_id AS id", "member_id AS user_id")
    profiles = (
        shop.matching("app_users", ids, "id")
        .selectExpr("id AS user_id", "referred_by_id")
        .join(
            _latest_subscriptions(
                shop.matching("subscriptions", ids, "user_id"), shop.settings
            ),
            "user_id",
            "left",
        )
        .withColumnRenamed("user_id", "member_id")
    )
    referrers = members.selectExpr(
        "centre_id", "member_id AS referred_by_id", "member_id AS referrer_id"
    )
    enriched = lookup(members, profiles, "member_id", spread="centre_id")
    return lookup(
        enriched, referrers, ["centre_id", "referred_by_id"], spread="member_id"
    ).selectExpr(
        "centre_id",
        "member_id",
        "IF(distance = 0, 'self', side) AS relation",
        "distance",
        "referrer_id",
        "subscription_id",
        "subscription_state",
    )


def user_network(
    spark: SparkSession,
    data_dir: str,
    *,
    centres: tuple[int, ...] = (),
    max_depth: int = MAX_DEPTH,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List users' ancestors and descendants in the referral graph, each with their latest subscription state.

    The traversal starts from the user ids in ``centres``, or from every user if none are given. A member that is
    both an ancestor and a descendant (in a cycle) is reported as an ancestor.
    ``referrer_id`` is set only if the referrer is in the same network, so the result has no dangling edges.
    """
    shop = Shop.open(spark, data_dir)
    if not centres:
        return _enrich_network_members(
            shop, _traverse_from_all_users(shop.users, max_depth)
        )
    centre_ids = spark.tvf.explode(lit(list(centres)).cast("array<bigint>")).toDF("id")
    return _enrich_network_members(
        shop, _traverse_from_centres(centre_ids, shop.users, max_depth)
    )


def partner_networks(
    spark: SparkSession,
    data_dir: str,
    *,
    max_depth: int = MAX_DEPTH,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """List the ancestors and descendants of each approved partner, in the same format as ``user_network``."""
    shop = Shop.open(spark, data_dir, settings)
    partners = materialize(_partner_scopes(shop.users).selectExpr("scope_id AS id"))
    return _enrich_network_members(
        shop, _traverse_from_centres(partners, shop.users, max_depth)
    )


def with_cycle_flag(candidates: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``closes_loop`` to each candidate edge: true if a path leads from ``referrer_id`` back to ``user_id``.

    The path may have any length and mix existing and candidate edges, so any subset of the unflagged edges is safe
    to apply. Only users with a candidate edge (forks) can have several outgoing edges, so the chains between them
    are contracted first. In the contracted graph, an edge closes a cycle if both endpoints are in the same strongly
    connected component.
    """
    forks = select_flagged_keys(candidates, "forks", col("user_id").alias("id"))
    nodes = users.select("id", "referred_by_id").join(forks, "id", "left")
    next_fork = find_chain_roots(
        nodes.selectExpr("id", "IF(forks, NULL, referred_by_id) AS parent_id")
    )
    existing = nodes.filter("forks").selectExpr(
        "id AS user_id", "referred_by_id AS referrer_id", "true AS existing"
    )
    edges = materialize(
        lookup(
            union_by_name([candidates, existing]),
            next_fork.toDF("referrer_id", "fork_id"),
            "referrer_id",
            spread="user_id",
        )
    )
    components = strongly_connected_components(edges.select("user_id", "fork_id"))
    labelled = edges.filter("existing IS NULL")
    for endpoint in ("user", "fork"):
        roots = components.toDF(f"{endpoint}_id", f"{endpoint}_root")
        labelled = lookup(
            labelled, roots, f"{endpoint}_id", spread=struct("user_id", "referrer_id")
        )
    closes_cycle = is_true(expr("user_id = fork_id OR user_root = fork_root"))
    return labelled.select(*candidates.columns, closes_cycle.alias("closes_loop"))
