"""Expressions for classifying and aggregating ledger entries, based on the ``ledger_entries`` schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, lit

from subledger.functions.columns import alias_columns
from subledger.settings import Settings


def absolute_amount() -> Column:
    """Return the absolute amount. Debits are usually, but not always, stored as negative values."""
    return F.abs("amount_kopeks")


def is_completed(*entry_types: str) -> Column:
    return col("is_completed") & col("entry_type").isin(*entry_types)


def is_deposit() -> Column:
    """Match completed wallet top-ups."""
    return is_completed("deposit")


def is_purchase() -> Column:
    """Match completed subscription payments made by any method. These add up to a user's total spend."""
    return is_completed("subscription_payment")


def is_income_gateway(settings: Settings) -> Column:
    return col("payment_method").isin(*settings.income_gateways)


def is_income(settings: Settings) -> Column:
    """Match completed payments through income gateways, excluding bonuses, manual credits and wallet spending."""
    return is_completed("deposit", "subscription_payment") & is_income_gateway(settings)


def spend_per_user(ledger: DataFrame) -> DataFrame:
    """Return ``user_id``, ``purchases`` and ``spend_kopeks`` for each user with at least one purchase."""
    return (
        ledger.filter(is_purchase())
        .groupBy("user_id")
        .agg(
            count("*").alias("purchases"),
            F.sum(absolute_amount()).alias("spend_kopeks"),
        )
    )


def wallet_totals(movements: DataFrame) -> DataFrame:
    """Return the signed sum of ``amount_kopeks`` per ``user_id``."""
    return movements.groupBy("user_id").agg(
        F.sum("amount_kopeks").alias("amount_kopeks")
    )


def wallet_changes(movements: DataFrame) -> DataFrame:
    """Return ``wallet_totals`` plus whether any of the user's movements has the optional ``is_first_topup`` flag set."""
    has_first_topup = (
        bool_or("is_first_topup")
        if "is_first_topup" in movements.columns
        else lit(False)
    )
    return movements.groupBy("user_id").agg(
        *alias_columns(
            amount_kopeks=F.sum("amount_kopeks"), is_first_topup=has_first_topup
        )
    )


def apply_wallet_movements(users: DataFrame, movements: DataFrame) -> DataFrame:
    """Apply the movements' ``wallet_changes`` to users. A null balance is treated as 0 when it is updated."""
    updated_users = users.join(
        wallet_changes(movements).toDF("id", "_moved", "_is_first"), "id", "left"
    ).withColumns(
        {
            "balance_kopeks": expr(
                "coalesce(coalesce(balance_kopeks, 0) + _moved, balance_kopeks)"
            ),
            "has_made_first_topup": expr("has_made_first_topup OR _is_first IS TRUE"),
        }
    )
    return updated_users.select(users.columns)
