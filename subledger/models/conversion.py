"""Conversion prediction for new users."""

from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, when

from subledger.functions.columns import is_true, alias_columns
from subledger.functions.ledger import is_purchase
from subledger.functions.times import DAY, HOUR, elapsed_micros
from subledger.marketing.attribution import get_first_touch_campaigns
from subledger.models.training import fit_and_score
from subledger.operators.joins import select_flagged_keys, lookup
from subledger.sales.funnels import login_provider
from subledger.settings import DEFAULTS, Settings
from subledger.sources.shop import Shop

CONVERSION_DAYS = 30
# Campaign registrations up to this long after signup are attributed to the signup.
SIGNUP_SPAN = HOUR
NUM_HASHED_FEATURES = 4096


def build_signup_examples(
    users: DataFrame, registrations: DataFrame, ledger: DataFrame, settings: Settings
) -> DataFrame:
    """Build signup-time features per user with a signup date. ``label`` is null until the conversion window ends."""
    users = users.filter("created_at IS NOT NULL").withColumnRenamed("id", "user_id")
    signups = users.selectExpr("user_id", "created_at AS signed_up_at")
    time_since_signup = elapsed_micros("signed_up_at", "created_at")
    purchases = lookup(
        ledger.filter(is_purchase()), signups, "user_id", spread="id", how="inner"
    )
    converted_users = select_flagged_keys(
        purchases.filter(time_since_signup.between(0, CONVERSION_DAYS * DAY)),
        "paid",
        "user_id",
    )
    signup_touches = lookup(
        registrations, signups, "user_id", spread="id", how="inner"
    ).filter(time_since_signup <= SIGNUP_SPAN)
    return (
        users.join(converted_users, "user_id", "left")
        .join(get_first_touch_campaigns(signup_touches), "user_id", "left")
        .select(
            "user_id",
            *alias_columns(
                label=when(
                    col("created_at") <= settings.ago(days=CONVERSION_DAYS),
                    is_true("paid"),
                ),
                auth_type="auth_type",
                provider=login_provider(),
                campaign=col("campaign_id").cast("string"),
                channel=expr(
                    "concat(IF(referred_by_id IS NULL, 'alone', 'invited'), IF(campaign_id IS NULL, '', ' by ad'))"
                ),
                **{
                    f"has_{field}": col(field).isNotNull()
                    for field in ("email", "username", "first_name", "last_name")
                },
            ),
        )
    )


def signup_conversion_model(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Train a model on signup-time features to predict which users will pay within 30 days."""
    shop = Shop.open(spark, data_dir, settings)
    examples = build_signup_examples(
        shop.users, shop.registrations, shop.ledger, settings
    )
    hasher = FeatureHasher(
        inputCols=examples.columns[2:],
        outputCol="features",
        numFeatures=NUM_HASHED_FEATURES,
    )
    scores = fit_and_score(shop, "conversion", examples, [hasher], output_dir)
    return scores.withColumnsRenamed(
        {"label": "converted", "probability": "conversion_probability"}
    )
