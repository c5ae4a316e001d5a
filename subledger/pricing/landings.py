"""Audit of guest purchases against the prices advertised on their landing pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, col, expr, lit, when

from subledger.functions.columns import first_matching_label, is_true, alias_columns
from subledger.functions.numbers import clamp_min, discounted
from subledger.operators.joins import broadcast_if_small
from subledger.sources.shop import Shop


def audit_guest_prices(
    purchases: DataFrame, landings: DataFrame, tariffs: DataFrame
) -> DataFrame:
    """Return a verdict for each order and, if its landing page offers it, the expected price at purchase time.

    During a sale, a per-tariff discount (even 0) overrides the page's discount, and the minimum price is 1 kopek.
    """
    pages = landings.drop("title", "is_active").withColumn("known_landing", lit(True))
    price = expr("period_prices[period_days]")
    rejection_reason = first_matching_label(
        {
            "unknown_landing": col("known_landing").isNull(),
            "tariff_not_offered": ~is_true(
                array_contains("allowed_tariffs", col("tariff_id"))
            ),
            "tariff_inactive": ~is_true("is_active"),
            "period_not_offered": price.isNull(),
        }
    )
    is_on_sale = expr(
        "discount_percent != 0 AND sale_from <= created_at AND created_at < sale_until"
    )
    sale_percent = expr(
        "coalesce(discount_overrides[try_cast(tariff_id AS int)], discount_percent)"
    )
    expected_price = when(
        is_on_sale, clamp_min(discounted(price, sale_percent), 1)
    ).otherwise(price)
    return (
        purchases.join(broadcast_if_small(pages), "landing_id", "left")
        .join(
            broadcast_if_small(
                tariffs.select("tariff_id", "is_active", "period_prices")
            ),
            "tariff_id",
            "left",
        )
        .withColumns({"refusal": rejection_reason, "expected": expected_price})
        .select(
            *alias_columns(
                purchase_id="id",
                verdict=expr(
                    "coalesce(refusal, IF(amount_kopeks = expected, 'ok', 'price_differs'))"
                ),
                expected_kopeks=expr("IF(refusal IS NULL, expected, NULL)"),
            )
        )
    )


def landing_price_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and reprice every guest order against its landing page's offer and sale window."""
    shop = Shop.open(spark, data_dir)
    return audit_guest_prices(
        shop.table("guest_purchases"), shop.catalog("landing"), shop.catalog("tariff")
    )
