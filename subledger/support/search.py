"""Text search over users and campaigns."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit, lower

from subledger.functions.columns import (
    matches_filters,
    is_true,
    labels,
    is_within_bounds,
)
from subledger.functions.times import full_days_between
from subledger.operators.merging import union_by_name
from subledger.referrals.network import find_network_members
from subledger.settings import DEFAULTS, Settings
from subledger.sources.shop import Shop

SEARCHED_FIELDS = ("first_name", "last_name", "username", "email")
EXAMPLE_SEARCHES = ("vinki", "ЗЕНТОР", "@UNI.example", "x_", "100%", "9002654435761")


@dataclass(frozen=True)
class UserFilter:
    """Filter criteria for users. Fields set to None are ignored; bounds are inclusive."""

    status: str | None = None
    partner_status: str | None = None
    promo_group_id: int | None = None
    campaign_id: int | None = None
    tariff_id: int | None = None
    min_balance_kopeks: int | None = None
    max_balance_kopeks: int | None = None
    created_from: datetime | None = None
    created_until: datetime | None = None
    min_idle_days: int | None = None

    def apply(self, shop: Shop) -> DataFrame:
        users = shop.users.filter(
            matches_filters(
                status=self.status,
                partner_status=self.partner_status,
                promo_group_id=self.promo_group_id,
            )
            & is_within_bounds(
                "balance_kopeks", self.min_balance_kopeks, self.max_balance_kopeks
            )
            & is_within_bounds("created_at", self.created_from, self.created_until)
            & is_within_bounds(
                full_days_between("last_activity", shop.settings.as_of),
                self.min_idle_days,
                None,
            )
        )
        for table, column in (
            ("campaign_registrations", "campaign_id"),
            ("subscriptions", "tariff_id"),
        ):
            if (filter_value := getattr(self, column)) is not None:
                matching_ids = (
                    shop.table(table)
                    .filter(col(column) == filter_value)
                    .selectExpr("user_id AS id")
                    .distinct()
                )
                users = users.join(matching_ids, "id", "semi")
        return users


def _find_matches(
    df: DataFrame,
    texts: Sequence[str],
    text_columns: Sequence[str],
    numeric_columns: Sequence[str],
) -> DataFrame:
    """Return ``search_text`` and ``id`` for each match, evaluating all search terms in a single pass.

    Text columns use a literal, case-insensitive substring match. Numeric columns must match exactly.
    """

    def matches_text(text: str) -> Column:
        conditions = [col(column).contains(lower(lit(text))) for column in text_columns]
        if text.isdecimal():
            conditions += [
                col(column) == lit(text).try_cast("bigint")
                for column in numeric_columns
            ]
        return reduce(or_, conditions)

    lowercased = df.withColumns({column: lower(column) for column in text_columns})
    return lowercased.select(
        explode(labels({text: matches_text(text) for text in texts})).alias(
            "search_text"
        ),
        "id",
    )


def search_users(users: DataFrame, texts: Sequence[str]) -> DataFrame:
    """Return ``search_text`` and ``user_id`` for each match on name, username, email or Telegram ID."""
    return _find_matches(
        users, texts, SEARCHED_FIELDS, ["telegram_id"]
    ).withColumnRenamed("id", "user_id")


def user_search(
    spark: SparkSession,
    data_dir: str,
    *,
    texts: tuple[str, ...] = EXAMPLE_SEARCHES,
    only: UserFilter = UserFilter(),
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run a batch of searches by name, username, email or Telegram ID, and flag referral network members."""
    shop = Shop.open(spark, data_dir, settings)
    matches = search_users(only.apply(shop), texts).join(
        find_network_members(shop.users, shop.registrations), "user_id", "left"
    )
    return matches.select(
        "search_text", "user_id", is_true("in_network").alias("in_network")
    )


def search_network(shop: Shop, texts: Sequence[str]) -> DataFrame:
    """Return the referral network members and campaigns matching each term. Numeric terms also match node IDs."""
    members = shop.users.join(
        find_network_members(shop.users, shop.registrations),
        expr("id = user_id"),
        "semi",
    )
    campaigns = shop.catalog("campaign").withColumnRenamed("campaign_id", "id")
    return union_by_name(
        [
            _find_matches(
                members, texts, SEARCHED_FIELDS, ["id", "telegram_id"]
            ).withColumn("node_kind", lit("user")),
            _find_matches(campaigns, texts, ["title"], ["id"]).withColumn(
                "node_kind", lit("campaign")
            ),
        ]
    ).selectExpr("search_text", "node_kind", "id AS node_id")


def network_search(
    spark: SparkSession, data_dir: str, *, texts: tuple[str, ...] = EXAMPLE_SEARCHES
) -> DataFrame:
    """Search the referral network for user and campaign nodes to center the graph on."""
    return search_network(Shop.open(spark, data_dir), texts)
