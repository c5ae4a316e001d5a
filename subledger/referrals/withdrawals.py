"""Eligibility and fraud checks for withdrawals of referral earnings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    expr,
    least,
    lit,
    max_by,
    struct,
    when,
)

from subledger.functions.columns import first_matching_label, is_true, alias_columns
from subledger.functions.ledger import is_completed, is_deposit
from subledger.functions.numbers import total
from subledger.operators.joins import lookup
from subledger.operators.merging import union_and_sum
from subledger.settings import DEFAULTS, Settings
from subledger.sources.shop import Shop

SPENDING_TYPES = ("subscription_payment", "withdrawal")

# Risk points for each fraud signal, as SQL expressions over per-user metrics.
RISK_POINTS = {
    "deposits without spending": "IF(deposited > 0 AND spent = 0, 40, 0)",
    "deposits far above spending": "IF(spent > 0 AND deposited > 2 * spent, 25, 0)",
    "earnings without referrals": "IF(earned > 0 AND referrals = 0, 50, 0)",
    "referrals who deposit often": "15 * frequent_referrals",
    "referrals who deposit much": "10 * heavy_referrals",
    "large earnings from a single referral": "IF(paying_referrals = 1 AND earned > 50000, 20, 0)",
    "a burst of earnings": "IF(earnings_this_week > 20, 15, 0)",
}
# A referral is flagged if their deposits in the last 30 days exceed either threshold.
MONTHLY_DEPOSIT_COUNT_THRESHOLD = 10
MONTHLY_KOPEKS_THRESHOLD = 50_000
# Minimum score for each risk level.
RISK_LEVELS = {"critical": 70, "high": 50, "medium": 30}


def compute_withdrawable_balances(
    shop: Shop, minimum_kopeks: int, cooldown_days: int
) -> DataFrame:
    """Compute each referrer's earnings net of paid and pending withdrawals, capped at their wallet balance.

    A referrer is eligible if that amount is at least ``minimum_kopeks`` and their latest request is neither pending
    nor within the cooldown period.
    """
    status = col("status")
    earnings_per_user = shop.earnings.groupBy("user_id").agg(
        *alias_columns(earned_kopeks=F.sum("amount_kopeks"), since=F.min("created_at"))
    )
    blocks_new_request = is_true(status == "pending") | (
        col("created_at") > shop.settings.ago(days=cooldown_days)
    )
    requests = (
        shop.table("withdrawals")
        .groupBy("user_id")
        .agg(
            *alias_columns(
                withdrawn_kopeks=total(
                    "amount_kopeks", status.isin("approved", "completed")
                ),
                pending_kopeks=total("amount_kopeks", status == "pending"),
                must_wait=max_by(
                    blocks_new_request,
                    when(col("created_at").isNotNull(), struct("created_at", "id")),
                ),
            )
        )
    )
    debits = shop.ledger.filter(is_completed(*SPENDING_TYPES))
    spending = (
        lookup(
            debits,
            earnings_per_user.select("user_id", "since"),
            "user_id",
            spread="id",
            how="inner",
        )
        .filter("created_at >= since")
        .groupBy("user_id")
        .agg(F.abs(F.sum("amount_kopeks")).alias("spent_since_kopeks"))
    )
    available = expr(
        "least(balance_kopeks, greatest(0, earned_kopeks - withdrawn_kopeks - pending_kopeks))"
    )
    return (
        earnings_per_user.join(
            shop.users.selectExpr("id AS user_id", "balance_kopeks"), "user_id"
        )
        .join(requests, "user_id", "left")
        .join(spending, "user_id", "left")
        .fillna(0)
        .select(
            "user_id",
            "earned_kopeks",
            "withdrawn_kopeks",
            "pending_kopeks",
            *alias_columns(
                available_kopeks=available,
                spent_since_kopeks="spent_since_kopeks",
                eligible=(available >= minimum_kopeks) & ~is_true("must_wait"),
            ),
        )
    )


def withdrawal_eligibility(
    spark: SparkSession,
    data_dir: str,
    *,
    minimum_kopeks: int = 100_000,
    cooldown_days: int = 30,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Report each referrer's withdrawable balance and whether they are eligible to request a withdrawal."""
    return compute_withdrawable_balances(
        Shop.open(spark, data_dir, settings), minimum_kopeks, cooldown_days
    )


def score_fraud_risk(
    users: DataFrame, ledger: DataFrame, earnings: DataFrame, settings: Settings
) -> DataFrame:
    """Return each user's risk score (the sum of ``RISK_POINTS``, capped at 100) and risk level."""
    is_paid_deposit = is_deposit() & col("payment_method").isNotNull()
    is_recent_deposit = is_paid_deposit & (col("created_at") >= settings.ago(days=30))
    wallet_metrics = (
        ledger.filter(is_paid_deposit | is_completed(*SPENDING_TYPES))
        .groupBy(col("user_id").alias("id"))
        .agg(
            *alias_columns(
                deposited=total("amount_kopeks", is_paid_deposit),
                spent=F.abs(total("amount_kopeks", is_completed(*SPENDING_TYPES))),
                pays=bool_or(is_paid_deposit),
                frequent=count_if(is_recent_deposit) > MONTHLY_DEPOSIT_COUNT_THRESHOLD,
                heavy=total("amount_kopeks", is_recent_deposit)
                > MONTHLY_KOPEKS_THRESHOLD,
            )
        )
    )
    # Emit two rows per user, one for the user and one for their referrer, so the ledger is scanned only once.
    risk_metrics = users.join(wallet_metrics, "id", "left").selectExpr(
        """stack(2,
        id,             1, deposited, spent, 0, 0,         0,             0,
        referred_by_id, 0, 0L,        0L,    1, int(pays), int(frequent), int(heavy)
    ) AS (user_id, accounts, deposited, spent, referrals, paying_referrals, frequent_referrals, heavy_referrals)"""
    )
    earnings_metrics = earnings.select(
        "user_id",
        *alias_columns(
            earned="amount_kopeks",
            earnings_this_week=(col("created_at") >= settings.ago(days=7)).cast("int"),
        ),
    )
    score = least(sum(map(expr, RISK_POINTS.values())), lit(100)).cast("int")
    level = first_matching_label(
        {
            name: col("risk_score") >= min_score
            for name, min_score in RISK_LEVELS.items()
        },
        otherwise="low",
    )
    return (
        union_and_sum(risk_metrics, earnings_metrics, by=["user_id"])
        .filter("accounts > 0")
        .select("user_id", score.alias("risk_score"))
        .withColumn("risk_level", level)
    )


def withdrawal_risk(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score every user for signs of referral fraud and money laundering."""
    shop = Shop.open(spark, data_dir)
    return score_fraud_risk(shop.users, shop.ledger, shop.earnings, settings)
