"""Referral contests, scored by the number of signups or paying referrals within a time window."""

from dataclasses import dataclass
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    struct,
    timestamp_micros,
    when,
)

from subledger.functions.columns import (
    first_matching_label,
    is_true,
    alias_columns,
    or_else,
)
from subledger.functions.ledger import (
    is_deposit,
    is_purchase,
    absolute_amount,
    spend_per_user,
)
from subledger.functions.numbers import total
from subledger.functions.times import DAY, to_epoch_micros
from subledger.operators.joins import filter_by_keys
from subledger.operators.merging import union_and_sum
from subledger.operators.ordering import with_row_number
from subledger.operators.ranges import RangeIndex
from subledger.plans.steps import RunOptions, Step
from subledger.referrals.stats import get_invited_users
from subledger.sources.shop import Shop
from subledger.storage.snapshots import Changes

CONTEST_EVENT_KEY = ["contest_id", "referral_id"]
CONTEST_EVENT_SCHEMA = "contest_id bigint, referral_id bigint, referrer_id bigint, occurred_at timestamp, amount_kopeks bigint"


def get_contest_windows(contests: DataFrame) -> DataFrame:
    """Return active contests as inclusive epoch microsecond ranges. An end at midnight includes that whole day."""
    end = to_epoch_micros("end_at")
    return contests.filter("is_active").select(
        "contest_id",
        "contest_type",
        *alias_columns(
            range_start=to_epoch_micros("start_at"),
            range_end=when(end % DAY == 0, end + (DAY - 1)).otherwise(end),
        ),
    )


def get_contest_referrals(
    contests: DataFrame, users: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return one row per active contest and user invited in its window, with in-window purchase and deposit totals.

    ``scored_at`` is the signup or first purchase time, depending on contest type, or null for a non-scoring referral.
    """
    windows = RangeIndex(get_contest_windows(contests))
    in_overall_range = col("created_at").between(
        *(timestamp_micros(lit(bound)) for bound in (windows.low, windows.high))
    )
    invited = get_invited_users(users).filter(in_overall_range)
    is_eligible_deposit = is_deposit() & col("payment_method").isNotNull()
    entries = ledger.filter((is_purchase() | is_eligible_deposit) & in_overall_range)
    payments = (
        windows.join(
            filter_by_keys(
                entries, invited.selectExpr("referral_id AS user_id"), "user_id"
            ),
            to_epoch_micros("created_at"),
        )
        .groupBy("contest_id", col("user_id").alias("referral_id"))
        .agg(
            *alias_columns(
                first_paid_at=F.min(when(is_purchase(), col("created_at"))),
                amount_kopeks=total(absolute_amount(), is_purchase()),
                deposit_kopeks=total(absolute_amount(), is_eligible_deposit),
            )
        )
    )
    scored_at = expr(
        "CASE contest_type WHEN 'referral_registered' THEN created_at WHEN 'referral_paid' THEN first_paid_at END"
    )
    return (
        windows.join(invited, to_epoch_micros("created_at"))
        .join(payments, CONTEST_EVENT_KEY, "left")
        .select(
            *CONTEST_EVENT_KEY,
            "referrer_id",
            "first_paid_at",
            *alias_columns(
                scored_at=scored_at,
                amount_kopeks=or_else("amount_kopeks", 0),
                deposit_kopeks=or_else("deposit_kopeks", 0),
            ),
        )
    )


def build_scoring_events(
    contests: DataFrame, users: DataFrame, ledger: DataFrame
) -> DataFrame:
    scored_referrals = get_contest_referrals(contests, users, ledger).filter(
        "scored_at IS NOT NULL"
    )
    return scored_referrals.selectExpr(
        *CONTEST_EVENT_KEY, "referrer_id", "scored_at AS occurred_at", "amount_kopeks"
    )


@dataclass(frozen=True)
class ContestScoring(Step):
    """Rebuilds the contest event table and counts added, deleted, updated and unchanged events per contest."""

    decisions_table = "contest_events"

    def decide(self, shop: Shop) -> DataFrame:
        return build_scoring_events(shop.catalog("contest"), shop.users, shop.ledger)

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        event = struct("referrer_id", "occurred_at", "amount_kopeks")
        previous_events = shop.table_or_empty(
            self.decisions_table, CONTEST_EVENT_SCHEMA
        ).select(*CONTEST_EVENT_KEY, event.alias("old"))
        old, new = col("old"), col("new")
        change_type = first_matching_label(
            {"added": old.isNull(), "deleted": new.isNull(), "updated": old != new},
            otherwise="unchanged",
        )
        diff = decisions.select(*CONTEST_EVENT_KEY, event.alias("new")).join(
            previous_events, CONTEST_EVENT_KEY, "full"
        )
        return {
            "contest_event_changes": diff.groupBy(
                "contest_id", change_type.alias("change")
            ).count()
        }


def contest_scoring(
    spark: SparkSession, data_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Rebuild the scoring events of all active referral contests from signups and payments."""
    return ContestScoring().run(spark, data_dir, **options)


@dataclass(frozen=True)
class ContestStandings(Step):
    """Ranks each contest's referrers by score, then by their referrals' spend, and computes per-contest totals."""

    decisions_table = "contest_standings"

    def decide(self, shop: Shop) -> DataFrame:
        referrer_stats = (
            get_contest_referrals(shop.catalog("contest"), shop.users, shop.ledger)
            .groupBy("contest_id", "referrer_id")
            .agg(
                *alias_columns(
                    score=count("scored_at"),
                    referrals=count("*"),
                    paid_referrals=count("first_paid_at"),
                    amount_kopeks=F.sum("amount_kopeks"),
                    deposit_kopeks=F.sum("deposit_kopeks"),
                )
            )
        )
        return with_row_number(
            referrer_stats,
            ["contest_id"],
            [desc("score"), desc("amount_kopeks"), "referrer_id"],
            "place",
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        referrer_stats = decisions.drop("referrer_id", "place").withColumn(
            "participants", expr("int(score > 0)")
        )
        contests = (
            shop.catalog("contest").filter(is_true("is_active")).select("contest_id")
        )
        return {
            "contest_totals": union_and_sum(referrer_stats, contests, by=["contest_id"])
        }


def contest_leaderboard(
    spark: SparkSession, data_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Rank the referrers with a positive score in each contest, and write per-contest totals."""
    return (
        ContestStandings()
        .run(spark, data_dir, **options)
        .filter("score > 0")
        .select(
            "contest_id",
            "referrer_id",
            "place",
            "score",
            "referrals",
            "paid_referrals",
            "amount_kopeks",
            "deposit_kopeks",
        )
    )


def summarise_contests(
    contests: DataFrame, users: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Count each active contest's paid and unpaid referrals, and sum their spend inside and outside its window."""
    spend = spend_per_user(ledger).withColumnRenamed("user_id", "referral_id")
    referrals = get_contest_referrals(contests, users, ledger).join(
        spend, "referral_id", "left"
    )
    metrics = referrals.selectExpr(
        "contest_id",
        "int(first_paid_at IS NOT NULL) AS paid_referrals",
        "int(first_paid_at IS NULL) AS unpaid_referrals",
        "deposit_kopeks",
        "amount_kopeks AS spend_inside_kopeks",
        "spend_kopeks - amount_kopeks AS spend_outside_kopeks",
    )
    return union_and_sum(
        metrics, get_contest_windows(contests).select("contest_id"), by=["contest_id"]
    )


def contest_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each contest's referral conversions and their spend inside and outside the contest window."""
    shop = Shop.open(spark, data_dir)
    return summarise_contests(shop.catalog("contest"), shop.users, shop.ledger)
