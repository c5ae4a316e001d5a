"""Convert foreign-currency payments to roubles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from subledger.functions.columns import alias_columns, or_else
from subledger.functions.text import is_full_match
from subledger.functions.times import to_epoch_micros
from subledger.operators.ranges import to_contiguous_ranges, join_ranges
from subledger.sources.shop import Shop

# Exclusive bounds in roubles per dollar. Out-of-range rates are treated as rate service errors.
PLAUSIBLE_DOLLAR_RATES = (50, 200)
DOLLAR_CURRENCIES = ("USD", "USDT")


def convert_to_roubles(
    callbacks: DataFrame,
    rates: DataFrame,
    star_rate: float,
    fallback_dollar_rate: float,
) -> DataFrame:
    """Return each callback's exchange rate and rouble amount, using the latest valid dollar rate as of its event time.

    Both are null for unsupported currencies. The rouble amount is also null if ``paid_amount`` is not a plain decimal.
    """
    min_rate, max_rate = PLAUSIBLE_DOLLAR_RATES
    valid_rates = rates.filter((col("rate") > min_rate) & (col("rate") < max_rate))
    rate_ranges = to_contiguous_ranges(
        valid_rates, to_epoch_micros("fetched_at"), ["usd_rate_id"]
    ).select("range_start", "range_end", "rate")
    currency = col("currency")
    rate = (
        when(currency == "RUB", 1.0)
        .when(currency == "XTR", star_rate)
        .when(
            currency.isin(*DOLLAR_CURRENCIES),
            or_else(col("rate").cast("double"), fallback_dollar_rate),
        )
    )
    amount = when(
        is_full_match("paid_amount", r"[0-9]+(\.[0-9]+)?"),
        col("paid_amount").try_cast("double"),
    )
    callbacks_with_rate = join_ranges(
        callbacks, to_epoch_micros("event_at"), rate_ranges, "left"
    )
    return callbacks_with_rate.select(
        "callback_id", *alias_columns(rate=rate, roubles=amount * rate)
    ).distinct()


def currency_conversion(
    spark: SparkSession,
    data_dir: str,
    *,
    star_rate: float = 1.3,
    fallback_dollar_rate: float = 95.0
) -> DataFrame:
    """Convert crypto and Telegram Stars payments to roubles at the exchange rate in effect at payment time."""
    shop = Shop.open(spark, data_dir)
    return convert_to_roubles(
        shop.callbacks, shop.catalog("usd_rate"), star_rate, fallback_dollar_rate
    )
