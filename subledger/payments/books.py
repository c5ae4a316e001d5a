"""Post money movements, each as a ledger entry and a matching wallet balance update."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from subledger.functions.ledger import apply_wallet_movements, wallet_changes
from subledger.operators.ordering import SortOrder
from subledger.sources.shop import WALLET_CHANGES, Shop
from subledger.storage.snapshots import Append, Changes


def append_ledger_entries(
    shop: Shop, movements: DataFrame, order: SortOrder, created_at: Column | None = None
) -> Append:
    """Return an ``Append`` with one completed ledger entry per movement. ``created_at`` defaults to the as-of time.

    ``movements`` must have ``user_id``, ``entry_type`` and a signed ``amount_kopeks``, and may have other ledger
    columns. ``order`` must sort the rows without ties, as it determines their ids.
    """
    now = lit(shop.settings.as_of)
    timestamps = {
        "created_at": now if created_at is None else created_at,
        "completed_at": now,
    }
    return shop.inserted(
        "ledger_entries",
        movements.withColumns({"is_completed": lit(True), **timestamps}),
        order,
    )


def update_wallets(shop: Shop, movements: DataFrame) -> Changes:
    """Return the changes that apply the movements to user balances."""
    user_ids = movements.selectExpr("user_id AS id")
    return {
        "app_users": shop.patched(
            "app_users",
            user_ids,
            lambda users: apply_wallet_movements(users, movements),
        )
    }


def update_wallets_streaming(shop: Shop, movements: DataFrame) -> Changes:
    """Like ``update_wallets``, but append pending wallet changes instead of rewriting an unbucketed users table."""
    if shop.layout("app_users"):
        return update_wallets(shop, movements)
    return {WALLET_CHANGES: Append(wallet_changes(movements))}


def post_movements(shop: Shop, movements: DataFrame, order: SortOrder) -> Changes:
    """Return the changes that append the movements to the ledger and update wallet balances to match."""
    return {
        "ledger_entries": append_ledger_entries(shop, movements, order),
        **update_wallets(shop, movements),
    }
