"""Column expression helpers and the ``ColumnOrLiteral`` argument type used throughout this package."""

from datetime import datetime
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)

# A Column, a column name or a literal value.
ColumnOrLiteral = Column | str | int | float | datetime


def as_column(value: ColumnOrLiteral) -> Column:
    return col(value) if isinstance(value, str) else lit(value)


def or_else(
    value: ColumnOrLiteral, default: Column | str | int | float | datetime
) -> Column:
    """Coalesce ``value`` with ``default``. A string default is treated as a literal, not a column name."""
    return coalesce(as_column(value), lit(default))


def is_true(condition: ColumnOrLiteral) -> Column:
    """Return ``condition`` with null treated as false, so it is safe to negate."""
    return or_else(condition, False)


def labels(conditions: dict[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in the order given."""
    return array_compact(
        array(*(when(condition, label) for label, condition in conditions.items()))
    )


def first_matching_label(
    conditions: dict[str, Column], otherwise: Column | str | None = None
) -> Column:
    """Return the first label whose condition is true, or ``otherwise`` if none match."""
    (label, condition), *rest = conditions.items()
    case_expr = when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def indicator(condition: ColumnOrLiteral) -> Column:
    """Return 1 if the condition is true and 0 otherwise, so that summing it counts the matching rows."""
    return when(as_column(condition), 1).otherwise(0)


def alias_columns(**columns: ColumnOrLiteral) -> list[Column]:
    """Alias each value with its keyword name, for unpacking into ``select``, ``agg`` or ``struct``."""
    return [as_column(value).alias(name) for name, value in columns.items()]


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    With a plain projection, predicate pushdown copies the expression into every downstream filter. Wrapping the
    columns in a generator blocks that pushdown.
    """
    return df.select("*", inline(array(struct(*alias_columns(**columns)))))


def matches_filters(**filters: object) -> Column:
    """Check that each named column equals the given value. Filters set to None are ignored."""
    return reduce(
        and_,
        (col(name) == value for name, value in filters.items() if value is not None),
        lit(True),
    )


def is_within_bounds(value: ColumnOrLiteral, lower: object, upper: object) -> Column:
    """Check that the value is within the inclusive bounds. A bound of None means unbounded on that side."""
    value = as_column(value)
    return (lit(True) if lower is None else value >= lower) & (
        lit(True) if upper is None else value <= upper
    )
