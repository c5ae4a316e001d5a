"""Exact integer arithmetic for monetary amounts, and ratio helpers for reporting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import bround, call_function, greatest, least, pmod, when

from subledger.functions.columns import ColumnOrLiteral, as_column, or_else

GIB = 2**30


def total(value: ColumnOrLiteral, where: Column | None = None) -> Column:
    """Aggregate function: sum ``value`` over the rows matching ``where``, returning 0 if there are none."""
    value = as_column(value)
    return or_else(F.sum(value if where is None else when(where, value)), 0)


def clamp_min(value: ColumnOrLiteral, lower: ColumnOrLiteral) -> Column:
    """Clamp ``value`` to a minimum of ``lower``; null becomes ``lower``."""
    return greatest(as_column(value), as_column(lower))


def clamp(
    value: ColumnOrLiteral, lower: ColumnOrLiteral, upper: ColumnOrLiteral
) -> Column:
    """Clamp ``value`` between ``lower`` and ``upper``; null becomes ``lower``."""
    return least(clamp_min(value, lower), as_column(upper))


def floor_div(dividend: ColumnOrLiteral, divisor: ColumnOrLiteral) -> Column:
    """Divide by a positive divisor using only integer arithmetic, rounding toward negative infinity."""
    dividend = as_column(dividend)
    divisor = as_column(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def floored_mean(amount: ColumnOrLiteral, count: ColumnOrLiteral) -> Column:
    """Return ``amount / count`` rounded down, or 0 if ``count`` is not positive."""
    return when(as_column(count) > 0, floor_div(amount, count)).otherwise(0)


def percent_of(amount: ColumnOrLiteral, percentage: ColumnOrLiteral) -> Column:
    """Return a percentage of ``amount``, rounded down. The percentage is clamped to [0, 100], with null treated as 0."""
    return floor_div(as_column(amount).cast("bigint") * clamp(percentage, 0, 100), 100)


def discounted(amount: ColumnOrLiteral, percentage: ColumnOrLiteral) -> Column:
    """Apply a percentage discount to ``amount``. The discount is rounded down before it is subtracted."""
    return as_column(amount) - percent_of(amount, percentage)


def ratio(numerator: ColumnOrLiteral, denominator: ColumnOrLiteral) -> Column:
    """Return ``numerator / denominator``, or 0 if ``denominator`` is not positive."""
    denominator = as_column(denominator)
    return when(denominator > 0, as_column(numerator) / denominator).otherwise(0.0)


def percent(
    numerator: ColumnOrLiteral, denominator: ColumnOrLiteral, scale: int | None = None
) -> Column:
    """Return the percentage, rounded half to even if ``scale`` is given, or 0 if ``denominator`` is not positive."""
    percentage = ratio(as_column(numerator) * 100.0, denominator)
    return percentage if scale is None else bround(percentage, scale)


def trend(change: ColumnOrLiteral) -> Column:
    change = as_column(change)
    return when(change > 0, "up").when(change < 0, "down").otherwise("stable")
