"""Sequential processing of charges against a user's wallet balance."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, struct, when

from subledger.functions.columns import alias_columns, or_else
from subledger.operators.folds import fold_in_order


def _charge_price(wallet: Column, charge: Column) -> Column:
    return when(wallet["payments"] == 0, charge["first_kopeks"]).otherwise(
        charge["later_kopeks"]
    )


def _apply_charge(wallet: Column, charge: Column) -> Column:
    price = _charge_price(wallet, charge)
    debited_wallet = struct(
        *alias_columns(
            balance=wallet["balance"] - price, payments=wallet["payments"] + 1
        )
    )
    return when((price > 0) & (price <= wallet["balance"]), debited_wallet).otherwise(
        wallet
    )


def _wallet_at_block_start(
    opening: Column, entered: Column, left: Column, earlier: WindowSpec
) -> Column:
    return struct(
        *(
            (
                opening[field]
                + or_else(F.sum(left[field] - entered[field]).over(earlier), 0)
            ).alias(field)
            for field in ("balance", "payments")
        )
    )


def apply_charges_in_order(charges: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Apply each user's charges to their opening ``balance_kopeks``, sorted ascending by ``order_by``.

    A charge costs ``first_kopeks`` until the user's first successful payment and ``later_kopeks`` afterwards, so
    a one-time offer is redeemed only once. A charge is paid if its price is positive and covered by the balance.
    A failed charge leaves the balance available for later, cheaper charges, so a running sum would be incorrect.

    Adds ``price_kopeks``, ``is_paid`` and ``balance_after``.
    """
    opening = expr("struct(balance_kopeks AS balance, 0L AS payments)")
    charges_with_state = fold_in_order(
        charges, ["user_id"], order_by, opening, _apply_charge, _wallet_at_block_start
    )
    return charges_with_state.select(
        *charges.columns,
        *alias_columns(
            price_kopeks=_charge_price(
                col("before"), struct("first_kopeks", "later_kopeks")
            ),
            is_paid=expr("after.payments > before.payments"),
            balance_after="after.balance",
        ),
    )


def build_wallet_debits(charges: DataFrame, description_prefix: str) -> DataFrame:
    """Build ledger debits from charges with ``subscription_id``, ``user_id`` and ``price_kopeks`` columns."""
    return charges.select(
        "subscription_id",
        "user_id",
        *alias_columns(
            entry_type=lit("subscription_payment"),
            amount_kopeks=-col("price_kopeks"),
            payment_method=lit("balance"),
            description=concat(
                lit(f"{description_prefix} of subscription "), "subscription_id"
            ),
        ),
    )
