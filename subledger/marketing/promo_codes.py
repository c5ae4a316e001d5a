"""Resolve promo code attempts in parallel, with the same result as processing them sequentially.

Two limits count only accepted attempts: a code's maximum uses and a user's daily limit. They are interdependent,
so partitioning by code or by user alone cannot enforce both. However, the only state shared between users is each
code's cutoff, the point at which it is exhausted. User histories are therefore replayed in parallel against
estimated cutoffs, and the cutoffs are recomputed from the result until they converge. An attempt depends only on
earlier attempts, so this fixed point equals the sequential result.
"""

import json
from dataclasses import dataclass
from typing import Unpack

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    col,
    collect_list,
    concat,
    count,
    desc,
    exists,
    from_json,
    inline,
    lit,
    size,
    sort_array,
    struct,
    timestamp_seconds,
    transform,
    unix_seconds,
    when,
)

from subledger.functions.columns import (
    first_matching_label,
    is_true,
    alias_columns,
    or_else,
)
from subledger.functions.ledger import wallet_totals
from subledger.functions.times import DAY, to_epoch_micros
from subledger.operators.joins import (
    broadcast_if_small,
    lookup,
    materialize_for_size_stats,
)
from subledger.operators.merging import union_and_sum
from subledger.operators.ordering import with_row_number, top_per_key
from subledger.operators.series import trailing_sum
from subledger.plans.steps import RunOptions, Step
from subledger.sources.shop import Shop
from subledger.storage.scratch import materialize
from subledger.storage.snapshots import Changes

# Attempts per user and code added in each replay batch. Later attempts are added only if they could succeed.
REPLAY_BATCH = 1000
# Number of recent uses shown on a code's page.
LATEST_USES_LIMIT = 10


def resolve_attempts(
    attempts: DataFrame, codes: DataFrame, users: DataFrame, daily_limit: int
) -> DataFrame:
    """Return every timestamped attempt with its ``outcome`` and ``bonus_kopeks``, assuming no prior uses.

    Only a user's first ``REPLAY_BATCH`` attempts per code are replayed, which bounds per-task memory. All attempts
    are then checked against the result, and any that would have succeeded are added to the next replay.
    """
    prevalidated = materialize(_prevalidate_attempts(attempts, codes, users))

    def get_next_batch(candidates: DataFrame) -> DataFrame:
        earliest = top_per_key(
            candidates, ["user_id", "promocode_id"], ["turn"], REPLAY_BATCH
        )
        return earliest.select("user_id", "turn", "promocode_id", "max_uses")

    replay_attempts = get_next_batch(prevalidated.filter("objection IS NULL"))
    while True:
        histories = materialize(
            replay_attempts.groupBy("user_id").agg(
                sort_array(
                    collect_list(struct("turn", "promocode_id", "max_uses"))
                ).alias("attempts")
            )
        )
        accepted = materialize(_find_accepted_attempts(histories, daily_limit))
        outcomes = _assign_outcomes(prevalidated, accepted, daily_limit)
        missed_attempts = outcomes.filter("outcome = 'accepted' AND NOT was_accepted")
        if missed_attempts.isEmpty():
            return outcomes.selectExpr(
                "turn.attempt_id",
                "user_id",
                "promocode_id",
                "outcome",
                "IF(outcome = 'accepted', bonus_kopeks, 0) AS bonus_kopeks",
                "timestamp_micros(turn.at) AS attempted_at",
            )
        replay_attempts = histories.select("user_id", inline("attempts")).union(
            get_next_batch(missed_attempts)
        )


def _prevalidate_attempts(
    attempts: DataFrame, codes: DataFrame, users: DataFrame
) -> DataFrame:
    """Add each attempt's sort key (``turn``) and first failed check (``objection``), ignoring earlier attempts."""
    user_flags = users.selectExpr(
        "id AS user_id", "has_had_paid_subscription", "true AS known_user"
    )
    attempted_at = col("attempted_at")
    max_uses = or_else("max_uses", 1)
    rejection_reason = first_matching_label(
        {
            "unknown_user": col("known_user").isNull(),
            "not_found": col("known_code").isNull(),
            "used_up": max_uses <= 0,
            "inactive": ~is_true("is_active"),
            "not_yet_valid": attempted_at < col("valid_from"),
            "expired": attempted_at > col("valid_until"),
            "not_first_purchase": col("first_purchase_only")
            & col("has_had_paid_subscription"),
        }
    )
    return (
        lookup(
            attempts.filter(attempted_at.isNotNull()),
            user_flags,
            "user_id",
            spread="id",
        )
        .join(
            broadcast_if_small(codes.withColumn("known_code", lit(True))),
            "promocode_id",
            "left",
        )
        .select(
            "user_id",
            "promocode_id",
            *alias_columns(
                turn=struct(
                    *alias_columns(at=to_epoch_micros(attempted_at), attempt_id="id")
                ),
                max_uses=max_uses,
                bonus_kopeks=or_else("bonus_kopeks", 0),
                objection=rejection_reason,
            ),
        )
    )


def _reached_daily_limit(uses: Column, turn: Column, daily_limit: int) -> Column:
    return (
        size(F.filter(uses, lambda use: use["turn"]["at"] >= turn["at"] - DAY))
        >= daily_limit
    )


def _find_eligible_claims(
    histories: DataFrame, cutoffs: dict[int, dict[str, int]], daily_limit: int
) -> DataFrame:
    """Return each user's first attempt per code within per-user limits; ``in_time`` flags if it met the cutoff."""
    cutoff_map = from_json(
        lit(json.dumps(cutoffs)), "map<string, struct<at bigint, attempt_id bigint>>"
    )

    def flag_in_time(attempt: Column) -> Column:
        cutoff = cutoff_map[attempt["promocode_id"].cast("string")]
        return attempt.withField("in_time", or_else(attempt["turn"] <= cutoff, True))

    def append_if_eligible(claims: Column, attempt: Column) -> Column:
        is_duplicate = exists(
            claims, lambda claim: claim["promocode_id"] == attempt["promocode_id"]
        )
        uses = F.filter(claims, lambda claim: claim["in_time"])
        is_blocked = is_duplicate | _reached_daily_limit(
            uses, attempt["turn"], daily_limit
        )
        return when(is_blocked, claims).otherwise(concat(claims, array(attempt)))

    flagged = histories.withColumn("attempts", transform("attempts", flag_in_time))
    return flagged.select(
        "user_id",
        inline(aggregate("attempts", F.slice("attempts", 1, 0), append_if_eligible)),
    )


def _find_accepted_attempts(histories: DataFrame, daily_limit: int) -> DataFrame:
    """Return the accepted attempts in ``histories``. The driver collects at most one cutoff per catalog code."""
    cutoffs = {}
    while True:
        claims = _find_eligible_claims(histories, cutoffs, daily_limit)
        last_uses = with_row_number(claims, ["promocode_id"], ["turn"], "use").filter(
            "use = max_uses"
        )
        new_cutoffs = {
            code: turn.asDict()
            for code, turn in last_uses.select("promocode_id", "turn").collect()
        }
        if new_cutoffs == cutoffs:
            return claims.filter("in_time").drop("in_time")
        cutoffs = new_cutoffs


def _assign_outcomes(
    prevalidated: DataFrame, accepted: DataFrame, daily_limit: int
) -> DataFrame:
    """Assign each attempt an ``outcome`` based on the accepted attempts that precede it.

    The exhausted codes and each user's list of uses both have at most one entry per catalog code.
    """
    exhausted_codes = (
        accepted.groupBy("promocode_id", "max_uses")
        .agg(*alias_columns(uses=count("*"), last_turn=F.max("turn")))
        .filter("uses >= max_uses")
        .select("promocode_id", "last_turn")
    )
    uses_by_user = accepted.groupBy("user_id").agg(
        collect_list(struct("turn", "promocode_id")).alias("uses")
    )
    turn = col("turn")
    rejection_reason = col("objection")
    prior_uses = F.filter(or_else("uses", array()), lambda use: use["turn"] < turn)
    outcome = (
        when(rejection_reason.isin("unknown_user", "not_found"), rejection_reason)
        .when(turn > col("last_turn"), "used_up")
        .when(rejection_reason != "not_first_purchase", rejection_reason)
        .when(
            array_contains(prior_uses["promocode_id"], col("promocode_id")),
            "already_used",
        )
        .when(_reached_daily_limit(prior_uses, turn, daily_limit), "daily_limit")
        .otherwise(or_else(rejection_reason, "accepted"))
    )
    return (
        lookup(prevalidated, uses_by_user, "user_id", spread="turn")
        .join(
            broadcast_if_small(materialize_for_size_stats(exhausted_codes)),
            "promocode_id",
            "left",
        )
        .withColumns(
            {
                "outcome": outcome,
                "was_accepted": is_true(array_contains("uses.turn", turn)),
            }
        )
    )


@dataclass(frozen=True)
class PromoRedemption(Step):
    """Resolve the full attempt log and overwrite the derived uses, use counts and wallet credits."""

    daily_limit: int
    decisions_table = "promo_outcomes"

    def decide(self, shop: Shop) -> DataFrame:
        return resolve_attempts(
            shop.table("promo_attempts"),
            shop.catalog("promocode"),
            shop.users,
            self.daily_limit,
        )

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        uses = decisions.filter("outcome = 'accepted'").drop("outcome")
        use_counts = uses.select(
            "promocode_id",
            *alias_columns(
                uses=1,
                uses_today=(col("attempted_at") >= shop.settings.midnight()).cast(
                    "int"
                ),
            ),
        )
        credits = uses.filter("bonus_kopeks != 0").withColumnRenamed(
            "bonus_kopeks", "amount_kopeks"
        )
        newest_first = [desc("attempted_at"), desc("attempt_id")]
        return {
            "promo_uses": uses,
            "promo_use_counts": union_and_sum(
                use_counts,
                shop.catalog("promocode").select("promocode_id"),
                by=["promocode_id"],
            ),
            "promo_latest_uses": top_per_key(
                uses, ["promocode_id"], newest_first, LATEST_USES_LIMIT
            ),
            "promo_wallet_credits": wallet_totals(credits),
        }


def promo_code_redemption(
    spark: SparkSession,
    data_dir: str,
    *,
    daily_limit: int = 5,
    **options: Unpack[RunOptions]
) -> DataFrame:
    """Accept or reject each promo code attempt, enforcing per-code and per-user usage limits."""
    return (
        PromoRedemption(daily_limit)
        .run(spark, data_dir, **options)
        .drop("attempted_at")
    )


def detect_code_guessing(
    attempts: DataFrame, codes: DataFrame, least_failures: int, window_seconds: int
) -> DataFrame:
    """Return users with at least ``least_failures`` failures within ``window_seconds``, with their peak count.

    Only nonexistent codes count as failures. An existing code rejected as used or expired is not a guess.
    """
    failures = (
        attempts.dropna(subset=["user_id", "attempted_at"])
        .join(broadcast_if_small(codes.select("promocode_id")), "promocode_id", "anti")
        .groupBy(
            "user_id",
            timestamp_seconds(unix_seconds("attempted_at")).alias("failed_at"),
        )
        .count()
    )
    return (
        trailing_sum(failures, ["user_id"], "failed_at", "count", window_seconds, "run")
        .groupBy("user_id")
        .agg(
            *alias_columns(
                first_flagged_at=F.min(
                    when(col("run") >= least_failures, col("failed_at"))
                ),
                peak_failures=F.max("run"),
                failures=F.sum("count"),
            )
        )
        .filter("first_flagged_at IS NOT NULL")
    )


def promo_guessing_flags(
    spark: SparkSession,
    data_dir: str,
    *,
    least_failures: int = 5,
    window_seconds: int = 300
) -> DataFrame:
    """Flag users who seem to be guessing promo codes."""
    shop = Shop.open(spark, data_dir)
    return detect_code_guessing(
        shop.table("promo_attempts"),
        shop.catalog("promocode"),
        least_failures,
        window_seconds,
    )
