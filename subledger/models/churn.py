"""Churn prediction for paying users."""

from datetime import datetime, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, log1p, max_by, struct, when

from subledger.functions.columns import alias_columns, or_else
from subledger.functions.ledger import is_deposit, is_purchase, absolute_amount
from subledger.functions.times import DAY, elapsed_micros
from subledger.models.training import fit_and_score
from subledger.settings import DEFAULTS, Settings
from subledger.sources.shop import Shop

# A user has churned if they purchased in the RECENT_DAYS before the cutoff but not in the OUTCOME_DAYS after it.
RECENT_DAYS = 60
OUTCOME_DAYS = 45


def build_churn_examples(ledger: DataFrame, cutoff: datetime) -> DataFrame:
    """Build one row of features per recent buyer. Only ``label`` uses data from on or after the cutoff."""
    created_at = col("created_at")
    before_cutoff = created_at < cutoff
    is_prior_purchase = is_purchase() & before_cutoff
    is_prior_deposit = is_deposit() & before_cutoff
    age_days = elapsed_micros(created_at, cutoff) / DAY

    def count_purchases_within(days: int) -> Column:
        return count_if(
            is_prior_purchase & (created_at >= cutoff - timedelta(days=days))
        )

    user_features = (
        ledger.groupBy("user_id")
        .agg(
            *alias_columns(
                label=count_if(is_purchase() & (created_at >= cutoff)) == 0,
                purchases=count_if(is_prior_purchase),
                purchases_30d=count_purchases_within(30),
                recent_purchases=count_purchases_within(RECENT_DAYS),
                purchases_180d=count_purchases_within(180),
                days_since_purchase=F.min(when(is_prior_purchase, age_days)),
                days_as_buyer=F.max(when(is_prior_purchase, age_days)),
                last_kopeks=max_by(
                    absolute_amount(), when(is_prior_purchase, struct(created_at, "id"))
                ),
                largest_recent_kopeks=F.max(
                    when(
                        is_prior_purchase & (age_days <= RECENT_DAYS), absolute_amount()
                    )
                ),
                deposits=count_if(is_prior_deposit),
                days_since_deposit=or_else(
                    F.min(when(is_prior_deposit, age_days)), 365.0
                ),
                failed_payments=count_if(before_cutoff & ~col("is_completed")),
            )
        )
        .filter("recent_purchases > 0")
    )
    mean_gap_days = expr(
        "IF(purchases > 1, (days_as_buyer - days_since_purchase) / (purchases - 1), 30)"
    )
    return user_features.select(
        "user_id",
        "label",
        *(log1p(name).alias(name) for name in user_features.columns[2:]),
        *alias_columns(
            usual_gap_days=log1p(mean_gap_days),
            gaps_overdue=log1p(col("days_since_purchase") / (mean_gap_days + 1)),
            missed_a_month=(col("days_since_purchase") > 31).cast("double"),
            bought_once=(col("purchases") == 1).cast("double"),
        ),
    )


def renewal_churn_model(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None
) -> DataFrame:
    """Train a churn model on payment history and score paying users to target win-back offers."""
    shop = Shop.open(spark, data_dir, settings)
    examples = build_churn_examples(
        shop.ledger, cutoff=settings.midnight(OUTCOME_DAYS - 1)
    )
    assembler = VectorAssembler(inputCols=examples.columns[2:], outputCol="features")
    scores = fit_and_score(shop, "churn", examples, [assembler], output_dir)
    return scores.withColumnsRenamed(
        {"label": "churned", "probability": "churn_probability"}
    )
