"""Reports for the prize wheel, polls and guessing games."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lower, when

from subledger.functions.columns import is_true, alias_columns, indicator, or_else
from subledger.functions.numbers import clamp_min, percent, ratio, total
from subledger.functions.text import null_if_empty, strip_whitespace
from subledger.operators.joins import broadcast_if_small
from subledger.operators.merging import union_and_sum
from subledger.operators.ordering import first_per_key, with_row_number
from subledger.sources.shop import Shop

# Lower bound on a prize's weight, regardless of its value.
MIN_PRIZE_WEIGHT = 0.01


def _sum_over_all_prizes(column: str) -> Column:
    return F.sum(column).over(Window.partitionBy())


def _with_expected_shares(prizes: DataFrame, target_payout_kopeks: float) -> DataFrame:
    """Add each prize's win probability as ``expected_share``, normalised to sum to 1.

    Manual probabilities take precedence. The remainder is split among the other active prizes,
    weighted inversely by value.
    """
    is_active = is_true("is_active")
    is_manual = is_true(col("manual_probability") > 0)
    value = col("value_kopeks")
    weight = when(
        value > 0, clamp_min(target_payout_kopeks / value, MIN_PRIZE_WEIGHT)
    ).otherwise(1.0)
    remaining_probability = clamp_min(1 - _sum_over_all_prizes("fixed"), 0.0)
    return (
        prizes.withColumns(
            {
                "fixed": when(
                    is_active & is_manual, col("manual_probability")
                ).otherwise(0.0),
                "weight": when(is_active & ~is_manual, weight).otherwise(0.0),
            }
        )
        .withColumn(
            "odds",
            col("fixed")
            + remaining_probability * ratio("weight", _sum_over_all_prizes("weight")),
        )
        .withColumn("expected_share", ratio("odds", _sum_over_all_prizes("odds")))
    )


def audit_wheel(
    spins: DataFrame, prizes: DataFrame, target_payout_kopeks: float
) -> DataFrame:
    """Compute each prize's observed and expected share of spins, and the wheel's overall return to player (RTP)."""
    spin_metrics = spins.groupBy("prize_id").agg(
        *alias_columns(
            spins=F.count("*"),
            takings_kopeks=total("payment_value_kopeks"),
            payout_kopeks=total("prize_value_kopeks"),
        )
    )
    metric_columns = spin_metrics.columns[1:]
    prize_metrics = prizes.join(spin_metrics, "prize_id", "left").fillna(
        0, metric_columns
    )
    return _with_expected_shares(prize_metrics, target_payout_kopeks).select(
        "prize_id",
        *metric_columns,
        *alias_columns(
            observed_share=ratio("spins", _sum_over_all_prizes("spins")),
            expected_share="expected_share",
            return_percent=percent(
                _sum_over_all_prizes("payout_kopeks"),
                _sum_over_all_prizes("takings_kopeks"),
            ),
        ),
    )


def wheel_odds_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    spin_kopeks: int = 1300,
    target_return_percent: int = 80
) -> DataFrame:
    """Audit the prize wheel's observed results and payout against its configured odds."""
    shop = Shop.open(spark, data_dir)
    return audit_wheel(
        shop.table("wheel_spins"),
        shop.catalog("prize"),
        spin_kopeks * target_return_percent / 100,
    )


def summarise_spins(spins: DataFrame) -> DataFrame:
    """Aggregate spins, revenue, payouts and return to player by payment type, with an ``all`` grand total row."""
    return (
        spins.fillna("(none)", ["payment_type"])
        .rollup("payment_type")
        .agg(
            *alias_columns(
                spins=F.count("*"),
                takings_kopeks=total("payment_value_kopeks"),
                payout_kopeks=total("prize_value_kopeks"),
            )
        )
        .fillna("all")
        .withColumn("return_percent", percent("payout_kopeks", "takings_kopeks", 2))
    )


def wheel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report prize wheel revenue and payouts by payment type."""
    return summarise_spins(Shop.open(spark, data_dir).table("wheel_spins"))


def wheel_top_wins(spark: SparkSession, data_dir: str, *, count: int = 10) -> DataFrame:
    """List the most valuable prizes ever won on the wheel, breaking ties by lowest spin ID."""
    wins = (
        Shop.open(spark, data_dir).table("wheel_spins").filter("prize_value_kopeks > 0")
    )
    top_wins = wins.orderBy(desc("prize_value_kopeks"), "id").limit(count)
    return top_wins.selectExpr(
        "id AS spin_id", "user_id", "prize_id", "prize_value_kopeks", "created_at"
    )


def tally_polls(responses: DataFrame, polls: DataFrame) -> DataFrame:
    """Count votes for every poll option, with poll-level totals repeated on each row."""
    # Count each response once per selected option, and once under a null option_id that holds the poll-level totals.
    votes = responses.select(
        "poll_id",
        *alias_columns(
            option_id=expr(
                "explode(array_union(array(bigint(NULL)), coalesce(option_ids, array())))"
            ),
            votes=1,
            completed=indicator(col("completed_at").isNotNull()),
            rewarded=indicator("reward_given"),
        ),
    )
    poll_options = polls.selectExpr(
        "poll_id",
        "reward_kopeks",
        "explode(array_union(array(bigint(NULL)), option_ids)) AS option_id",
    ).alias("offered")
    vote_counts = union_and_sum(votes, by=["poll_id", "option_id"]).alias("tallies")
    join_condition = expr(
        "offered.poll_id = tallies.poll_id AND offered.option_id <=> tallies.option_id"
    )

    def get_poll_total(column: str) -> Column:
        poll_total = when(col("option_id").isNull(), col(column))
        return F.max(poll_total).over(Window.partitionBy("poll_id"))

    return (
        poll_options.join(vote_counts, join_condition, "left")
        .select("offered.*", "votes", "completed", "rewarded")
        .fillna(0, ["reward_kopeks", "votes", "completed", "rewarded"])
        .select(
            "poll_id",
            "option_id",
            "votes",
            *alias_columns(
                responses=get_poll_total("votes"),
                completed=get_poll_total("completed"),
                reward_kopeks=col("reward_kopeks") * get_poll_total("rewarded"),
            ),
        )
        .filter("option_id IS NOT NULL")
    )


def poll_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses, completions, rewards and votes for every poll option."""
    shop = Shop.open(spark, data_dir)
    return tally_polls(shop.table("poll_responses"), shop.catalog("poll"))


def pick_winners(attempts: DataFrame, games: DataFrame) -> DataFrame:
    """Return the earliest correct answers for each game, counting only each user's first attempt.

    Answer matching ignores case and leading or trailing whitespace.
    """
    valid_attempts = attempts.filter("user_id IS NOT NULL AND created_at IS NOT NULL")
    solutions = games.select(
        *alias_columns(
            round_id="game_round_id",
            solution=lower(strip_whitespace(null_if_empty("solution"))),
            places=or_else("max_winners", 1),
        )
    )
    correct_attempts = (
        first_per_key(
            valid_attempts,
            ["round_id", "user_id"],
            ["created_at", "id"],
            ["created_at", "id", "answer"],
        )
        .join(broadcast_if_small(solutions), "round_id")
        .filter(lower(strip_whitespace("answer")) == col("solution"))
        .drop("answer", "solution")
    )
    return (
        with_row_number(correct_attempts, ["round_id"], ["created_at", "id"], "place")
        .filter("place <= places")
        .selectExpr(
            "round_id", "int(place) AS place", "user_id", "created_at AS attempted_at"
        )
    )


def round_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pick the winners of each guessing game from the attempt log."""
    shop = Shop.open(spark, data_dir)
    return pick_winners(shop.table("round_attempts"), shop.catalog("game_round"))
