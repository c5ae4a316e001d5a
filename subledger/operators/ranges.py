"""Range joins between facts and reference data, such as contest windows, effective rates and spend tiers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lead, sequence

from subledger.functions.columns import or_else
from subledger.functions.numbers import clamp, floor_div
from subledger.operators.joins import broadcast_if_small
from subledger.operators.ordering import SortOrder

NUM_BUCKETS = 256
_UNBOUNDED_END = 2**63 - 1


def to_contiguous_ranges(
    df: DataFrame, start: Column, tie_break: SortOrder
) -> DataFrame:
    """Assign each row a range from its ``start`` to just before the next row's.

    Among rows with the same start, only the last by ``tie_break`` gets a non-empty range.
    """
    next_start = lead("range_start").over(Window.orderBy("range_start", *tie_break))
    return (
        df.withColumn("range_start", start)
        .filter("range_start IS NOT NULL")
        .withColumn("range_end", or_else(next_start - 1, _UNBOUNDED_END))
    )


class RangeIndex:
    """Inclusive integer ranges from ``range_start`` to ``range_end``, indexed by the buckets they overlap.

    Bucketing replaces a nested loop join with a hash join. ``low`` and ``high`` bound all ranges.
    """

    def __init__(self, ranges: DataFrame) -> None:
        ranges = ranges.filter("range_start <= range_end")
        bounds = (F.min("range_start"), F.max("range_start"), F.max("range_end"))
        self.low, self._last_start, self.high = ranges.agg(
            *(or_else(bound, 0) for bound in bounds)
        ).first()
        buckets = sequence(self._bucket("range_start"), self._bucket("range_end"))
        self._listed = broadcast_if_small(
            ranges.withColumn("_bucket", explode(buckets))
        )

    def _bucket(self, value: Column | str) -> Column:
        width = (self._last_start - self.low) // NUM_BUCKETS + 1
        return floor_div(clamp(value, self.low, self._last_start) - self.low, width)

    def join(self, df: DataFrame, value: Column, how: str = "inner") -> DataFrame:
        """Join each row to the ranges that contain ``value``."""
        in_range = (self._bucket(value) == col("_bucket")) & value.between(
            col("range_start"), col("range_end")
        )
        return df.join(self._listed, in_range, how).drop(
            "_bucket", "range_start", "range_end"
        )


def join_ranges(
    df: DataFrame, value: Column, ranges: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each row to the ranges that contain ``value``, using a single-use ``RangeIndex``."""
    return RangeIndex(ranges).join(df, value, how)
