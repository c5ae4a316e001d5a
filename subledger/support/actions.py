"""Bulk actions that an administrator can apply to users.

An action receives one row per user with ``user_id``, the columns of the user's main subscription (null if there is
none) including ``subscription_id`` and ``is_daily``, and ``other_tariffs``, the tariffs of their other running ones.
"""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import array_contains, col, expr, lit, when

from subledger.functions.columns import first_matching_label, alias_columns, or_else
from subledger.functions.subscriptions import (
    has_tariff_unique_status,
    new_subscriptions,
)
from subledger.maintenance.integrity import erase_users_from_tables
from subledger.operators.joins import lookup
from subledger.operators.merging import conform_to_schema
from subledger.payments.books import post_movements
from subledger.sources.shop import Shop
from subledger.storage.snapshots import Changes
from subledger.support.extension import extension_columns

ACTIVATION_DAYS = 30
PACK_DAYS = 30


def _get_catalog_entry(shop: Shop, kind: str, entry_id: int) -> Row:
    entry = shop.catalog(kind).filter(col(f"{kind}_id") == entry_id).first()
    if entry is None:
        raise ValueError(f"The catalogue has no {kind} {entry_id}")
    return entry


def _tariff_terms(shop: Shop, tariff_id: int) -> dict[str, Column]:
    tariff = _get_catalog_entry(shop, "tariff", tariff_id)
    return {
        "tariff_id": lit(tariff_id),
        "traffic_limit_gb": lit(tariff.traffic_limit_gb or 0),
        "device_limit": lit(tariff.device_limit or 1),
        "connected_squads": lit(tariff.allowed_squads or []).cast("array<string>"),
    }


def _drop_traffic_packs(shop: Shop, targets: DataFrame) -> DataFrame:
    subscription_ids = targets.select("subscription_id")
    return lookup(
        shop.table("traffic_packs"),
        subscription_ids,
        "subscription_id",
        spread="id",
        how="anti",
    )


class Action(ABC):
    """Base class for bulk actions. Subclasses are frozen dataclasses whose fields are the action's arguments."""

    def __post_init__(self) -> None:
        for name, value in vars(self).items():
            if isinstance(value, int) and not name.endswith("_id") and value <= 0:
                raise ValueError(f"{name} must be positive, not {value}")

    def refusal(self, shop: Shop) -> Column:
        """Return each user's rejection reason, or null if eligible. Raise if the action is invalid for all users."""
        return lit(None).cast("string")

    @abstractmethod
    def changes(self, shop: Shop, targets: DataFrame) -> Changes:
        """Return the updated tables after applying the action to the eligible users."""


class SubscriptionAction(Action):
    """Modifies the user's main subscription. Activation is rejected if they have another running on the same tariff."""

    switches_on: ClassVar[bool] = False

    def clashes(self, shop: Shop) -> Column:
        return lit(self.switches_on) & array_contains("other_tariffs", col("tariff_id"))

    def refusal(self, shop: Shop) -> Column:
        return first_matching_label(
            {
                "no_subscription": col("subscription_id").isNull(),
                "tariff_clash": self.clashes(shop),
            }
        )

    @staticmethod
    def _set(shop: Shop, targets: DataFrame, **values: Column) -> Changes:
        updates = targets.select("subscription_id", *alias_columns(**values))
        return {"subscriptions": shop.updated_subscriptions(updates)}


@dataclass(frozen=True)
class Extend(SubscriptionAction):
    """Extends and reactivates the subscription. If it has already ended, the days are counted from now."""

    days: int
    switches_on = True

    def changes(self, shop: Shop, targets: DataFrame) -> Changes:
        return self._set(shop, targets, **extension_columns(self.days, shop.settings))


@dataclass(frozen=True)
class Cancel(SubscriptionAction):
    """Expires the subscription now. A daily subscription is also paused so that daily billing does not resume it."""

    def changes(self, shop: Shop, targets: DataFrame) -> Changes:
        is_paused = expr("is_daily OR is_daily_paused")
        return self._set(
            shop,
            targets,
            status=lit("expired"),
            end_date=lit(shop.settings.as_of),
            is_daily_paused=is_paused,
        )


@dataclass(frozen=True)
class Activate(SubscriptionAction):
    """Activates the subscription. If it has already ended, it runs for ``ACTIVATION_DAYS`` from now."""

    switches_on = True

    def changes(self, shop: Shop, targets: DataFrame) -> Changes:
        end = col("end_date")
        new_end = when(
            end <= shop.settings.as_of, shop.settings.ahead(days=ACTIVATION_DAYS)
        ).otherwise(end)
        return self._set(shop, targets, status=lit("active"), end_date=new_end)


@dataclass(frozen=True)
class ChangeTariff(SubscriptionAction):
    """Moves the subscription to another tariff, keeping its end date.

    Applies the new limits, drops traffic packs, converts a trial to paid and records a zero-amount purchase.
    """

    tariff_id: int

    def clashes(self, shop: Shop) -> Column:
        return array_contains(
            "other_tariffs",
            _get_catalog_entry(shop, "tariff", self.tariff_id).tariff_id,
        )

    def changes(self, shop: Shop, targets: DataFrame) -> Changes:
        is_unexpired_trial = col("is_trial") & (col("end_date") > shop.settings.as_of)
        ledger_entries = targets.select(
            "user_id",
            *alias_columns(
                entry_type=lit("subscription_payment"),
                amount_kopeks=0,
                payment_method=lit("balance"),
                description=lit(
                    f"Moved to tariff {self.tariff_id} by an administrator"
                ),
            ),
        )
        return {
            **self._set(
                shop,
                targets,
                **_tariff_terms(shop, self.tariff_id),
                purchased_traffic_gb=lit(0),
                is_trial=lit(False),
                status=when(is_unexpired_trial, "active").otherwise(col("status")),
            ),
            "traffic_packs": _drop_traffic_packs(shop, targets),
            "ledger_entries": post_movements(shop, ledger_entries, ["user_id"])[
                "ledger_entries"
            ],
        }


@dataclass(frozen=True)
class SetDevices(SubscriptionAction):
    """Sets the subscription's device limit."""

    device_limit: int

    def changes(self, shop: Shop, targets: DataFrame) -> Changes:
        return self._set(shop, targets, device_limit=lit(self.device_limit))


@dataclass(frozen=True)
class AddTraffic(SubscriptionAction):
    """Adds a traffic pack and reactivates the subscription if it has time left. Rejects unlimited subscriptions."""

    traffic_gb: int
    switches_on = True

    def refusal(self, shop: Shop) -> Column:
        is_unlimited = col("subscription_id").isNotNull() & (
            or_else("traffic_limit_gb", 0) == 0
        )
        return when(is_unlimited, "unlimited").otherwise(super().refusal(shop))

    def changes(self, shop: Shop, targets: DataFrame) -> Changes:
        settings, status = shop.settings, col("status")
        is_reactivated = status.isin("disabled", "expired", "limited") & (
            col("end_date") > settings.as_of
        )
        packs = targets.select(
            "user_id",
            "subscription_id",
            *alias_columns(
                traffic_gb=self.traffic_gb,
                created_at=settings.as_of,
                expires_at=settings.ahead(days=PACK_DAYS),
            ),
        )
        return {
            **self._set(
                shop,
                targets,
                traffic_limit_gb=col("traffic_limit_gb") + self.traffic_gb,
                purchased_traffic_gb=or_else("purchased_traffic_gb", 0)
                + self.traffic_gb,
                status=when(is_reactivated, "active").otherwise(status),
            ),
            "traffic_packs": shop.inserted("traffic_packs", packs, ["user_id"]),
        }


@dataclass(frozen=True)
class Delete(SubscriptionAction):
    """Deletes the subscription and its traffic packs."""

    def changes(self, shop: Shop, targets: DataFrame) -> Changes:
        return {
            "subscriptions": shop.subscriptions.join(
                targets.selectExpr("subscription_id AS id"), "id", "anti"
            ),
            "traffic_packs": _drop_traffic_packs(shop, targets),
        }


@dataclass(frozen=True)
class Grant(Action):
    """Creates a free subscription to a tariff that the user does not already have."""

    tariff_id: int
    days: int

    def refusal(self, shop: Shop) -> Column:
        tariff_id = _get_catalog_entry(shop, "tariff", self.tariff_id).tariff_id
        has_tariff = array_contains(
            "other_tariffs", tariff_id
        ) | has_tariff_unique_status() & (col("tariff_id") == tariff_id)
        return when(has_tariff, "tariff_clash")

    def changes(self, shop: Shop, targets: DataFrame) -> Changes:
        terms = alias_columns(
            **_tariff_terms(shop, self.tariff_id),
            end_date=shop.settings.ahead(days=self.days),
        )
        granted_subscriptions = new_subscriptions(
            targets.select("user_id", *terms), shop.settings
        )
        return {
            "subscriptions": shop.inserted(
                "subscriptions", granted_subscriptions, ["user_id"]
            )
        }


@dataclass(frozen=True)
class AddBalance(Action):
    """Credits the wallet with a manual deposit."""

    amount_kopeks: int
    description: str = "Credited by an administrator"

    def changes(self, shop: Shop, targets: DataFrame) -> Changes:
        deposits = targets.select(
            "user_id",
            *alias_columns(
                entry_type=lit("deposit"),
                amount_kopeks=self.amount_kopeks,
                payment_method=lit("manual"),
                description=lit(self.description),
            ),
        )
        return post_movements(shop, deposits, ["user_id"])


@dataclass(frozen=True)
class AssignGroup(Action):
    """Replaces the user's promo groups with the given group, or clears them if ``promo_group_id`` is None."""

    promo_group_id: int | None

    def refusal(self, shop: Shop) -> Column:
        if self.promo_group_id is not None:
            _get_catalog_entry(shop, "promo_group", self.promo_group_id)
        return super().refusal(shop)

    def changes(self, shop: Shop, targets: DataFrame) -> Changes:
        members = shop.table("group_members")
        assignments = targets.select(
            "user_id",
            *alias_columns(promo_group_id=lit(self.promo_group_id).cast("bigint")),
        )
        new_members = shop.new_rows(
            "group_members",
            assignments.dropna().withColumn("assigned_by", lit("admin")),
            ["user_id"],
        )
        unchanged_members = lookup(
            members, targets.select("user_id"), "user_id", spread="id", how="anti"
        )
        return {
            "group_members": conform_to_schema(new_members, members.schema).unionByName(
                unchanged_members
            ),
            "app_users": shop.updated(
                "app_users", assignments.withColumnRenamed("user_id", "id")
            ),
        }


@dataclass(frozen=True)
class DeleteUser(Action):
    """Erases the user from every table that references users."""

    def changes(self, shop: Shop, targets: DataFrame) -> Changes:
        return erase_users_from_tables(shop, targets.select("user_id"))


ACTIONS = {
    "extend": Extend,
    "cancel": Cancel,
    "activate": Activate,
    "change_tariff": ChangeTariff,
    "set_devices": SetDevices,
    "add_traffic": AddTraffic,
    "delete": Delete,
    "grant": Grant,
    "add_balance": AddBalance,
    "assign_group": AssignGroup,
    "delete_user": DeleteUser,
}
