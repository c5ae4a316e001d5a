"""Detect referral rings: cycles of accounts that refer and reward each other. Legitimate signups cannot form one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from subledger.functions.columns import alias_columns
from subledger.functions.numbers import total
from subledger.operators.cycles import strongly_connected_components
from subledger.operators.joins import filter_by_keys, lookup
from subledger.operators.merging import union_by_name
from subledger.sources.shop import Shop
from subledger.storage.scratch import materialize


def find_ring_members(users: DataFrame, earnings: DataFrame) -> DataFrame:
    """Return ``user_id`` and ``ring_id`` (the lowest user id in the ring) for every ring member.

    Each user has an edge to their current referrer and to everyone who ever earned a reward from them. A ring is
    therefore detected even if its edges never existed at the same time or one of its accounts was deleted.
    """
    edges = users.select("id", "referred_by_id").union(
        earnings.select("referral_id", "user_id")
    )
    return strongly_connected_components(edges).toDF("user_id", "ring_id")


def referral_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of every referral ring, with the rewards earned within it and the pending payouts to hold.

    A ring is a strongly connected component of two or more accounts. ``inside_kopeks`` is the part of a member's
    ``earned_kopeks`` that came from accounts in the same ring, and ``ring_kopeks`` is its sum over the ring.
    ``pending_kopeks`` is the total of the member's pending withdrawal requests.
    """
    shop = Shop.open(spark, data_dir)
    members = find_ring_members(shop.users, shop.earnings)
    earnings = filter_by_keys(
        shop.earnings.select("id", "user_id", "referral_id", "amount_kopeks"),
        members,
        "user_id",
    )
    facts = union_by_name(
        [
            members.select("user_id"),
            lookup(
                earnings,
                members.toDF("referral_id", "from_ring"),
                "referral_id",
                spread="id",
            ),
            shop.table("withdrawals")
            .filter("status = 'pending'")
            .selectExpr("id", "user_id", "amount_kopeks AS asked"),
        ]
    )
    metrics = materialize(
        lookup(facts, members, "user_id", spread="id", how="inner")
        .groupBy("ring_id", "user_id")
        .agg(
            *alias_columns(
                earned_kopeks=total("amount_kopeks"),
                inside_kopeks=total(
                    "amount_kopeks", col("from_ring") == col("ring_id")
                ),
                pending_kopeks=total("asked"),
            )
        )
    )
    rings = metrics.groupBy("ring_id").agg(
        *alias_columns(ring_users=count("*"), ring_kopeks=total("inside_kopeks"))
    )
    return lookup(metrics, rings, "ring_id", spread="user_id", how="inner")
