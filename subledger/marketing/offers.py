"""Uptake of personalised discount offers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from subledger.functions.columns import alias_columns
from subledger.sources.shop import Shop


def count_claims(offers: DataFrame) -> DataFrame:
    """Count offers per user and notification type. ``unclaimed`` includes offers that expired without a claim."""
    return (
        offers.dropna(subset=["user_id", "notification_type"])
        .groupBy("user_id", "notification_type")
        .agg(
            *alias_columns(
                sent=count("*"),
                claimed=count("claimed_at"),
                unclaimed=count("*") - count("claimed_at"),
                last_claimed_at=F.max("claimed_at"),
            )
        )
    )


def offer_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the discount offers sent to and claimed by each user, by notification type."""
    return count_claims(Shop.open(spark, data_dir).table("discount_offers"))
