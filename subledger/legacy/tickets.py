"""Import legacy support tickets."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lower, when

from subledger.functions.columns import or_else
from subledger.legacy.rows import (
    read_id_map,
    id_map_table_name,
    source_rows,
    read_valid_id_map,
)
from subledger.legacy.users import UserImport
from subledger.operators.joins import lookup
from subledger.plans.steps import Step
from subledger.sources.shop import Shop
from subledger.storage.snapshots import Changes

TICKET_STATUSES = ("open", "answered", "pending", "closed")


@dataclass(frozen=True)
class TicketImport(Step):
    """Insert unmapped tickets that belong to known clients. Unrecognized statuses default to ``open``."""

    decisions_table = "imported_tickets"

    def earlier_steps(self) -> Sequence[Step]:
        return (UserImport(),)

    def decide(self, shop: Shop) -> DataFrame:
        user_id_map = read_id_map(shop, "clients").selectExpr(
            "source_pk AS client_id", "target_id AS user_id"
        )
        unmapped = source_rows(shop, "tickets").join(
            read_valid_id_map(shop, "tickets"), "source_pk", "anti"
        )
        status = lower("status")
        created_at = or_else("created_at", shop.settings.as_of)
        return lookup(
            unmapped, user_id_map, "client_id", spread="source_pk", how="inner"
        ).withColumns(
            {
                "status": when(status.isin(*TICKET_STATUSES), status).otherwise("open"),
                "created_at": created_at,
                "updated_at": created_at,
            }
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        inserts = shop.new_rows("tickets", decisions, ["created_at", "source_pk"])
        return {
            "tickets": shop.extended("tickets", inserts),
            id_map_table_name("tickets"): (
                inserts.selectExpr("source_pk", "id AS target_id").unionByName(
                    read_valid_id_map(shop, "tickets")
                )
            ),
        }
