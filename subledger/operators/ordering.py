"""Row selection, ranking and running aggregates within groups of any size.

A standard window sorts each group in a single task. These operators avoid that: first-row and top-N queries reduce
the data before the shuffle, and full rankings range-partition large groups to sort them in parallel.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from subledger.storage.scratch import materialize

SortOrder = Sequence[str | Column]


def nulls_last(column: str) -> Column:
    """Return a nulls-last sort key for the column as a plain value expression, usable in ``first_per_key``."""
    return struct(col(column).isNull(), column)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    columns: Sequence[str],
    agg_fn: Callable,
) -> DataFrame:
    value_cols = columns or [name for name in df.columns if name not in keys]
    return (
        df.groupBy(*keys)
        .agg(agg_fn(struct(*value_cols), struct(*order)).alias("_row"))
        .select(*keys, "_row.*")
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder, columns: Sequence[str] = ()
) -> DataFrame:
    """Return the keys and ``columns`` (default: all) of each key's first row by ``order``; nulls sort first."""
    return _select_row_per_key(df, keys, order, columns, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder, columns: Sequence[str] = ()
) -> DataFrame:
    """Return the keys and ``columns`` (default: all) of each key's last row by ``order``; nulls sort first."""
    return _select_row_per_key(df, keys, order, columns, max_by)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, numbered from 1 in the int column ``place``.

    For limits up to ``windowGroupLimitThreshold``, Spark drops the other rows map-side, before the shuffle.
    """
    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = with_row_number(df, keys, order, "place")
        return ranked.filter(col("place") <= limit).withColumn(
            "place", col("place").cast("int")
        )
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def _range_partition(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Range-partition and sort, adding a partition id ``_slice``, null-safe ``_group`` and increasing ``_position``.

    Range boundaries are sampled, so the result is materialized to give all consumers the same partitioning.
    """
    sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    return materialize(
        sorted_df.withColumns(
            {
                "_group": struct(*keys) if keys else lit(0),
                "_slice": spark_partition_id(),
                "_position": monotonically_increasing_id(),
            }
        )
    )


def _preceding_slices_window() -> WindowSpec:
    return (
        Window.partitionBy("_group")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: SortOrder, output_col: str
) -> DataFrame:
    """Add a 1-based bigint row number as ``output_col``, per key or globally if ``keys`` is empty."""
    partitioned = _range_partition(df, keys, order)
    slice_stats = partitioned.groupBy("_group", "_slice").agg(
        count("*").alias("length"), F.min("_position").alias("start")
    )
    preceding_count = coalesce(F.sum("length").over(_preceding_slices_window()), lit(0))
    offsets = slice_stats.select(
        "_group", "_slice", (preceding_count + 1 - col("start")).alias("_shift")
    )
    return partitioned.join(offsets, ["_group", "_slice"]).select(
        *df.columns, expr("_position + _shift").alias(output_col)
    )


def running_min(
    df: DataFrame, keys: Sequence[str], order: SortOrder, column: str
) -> DataFrame:
    """Replace ``column`` with its running minimum per key, including the current row and ignoring nulls."""
    partitioned = _range_partition(df, keys, order)
    preceding_minima = (
        partitioned.groupBy("_group", "_slice")
        .agg(F.min(column).alias("least"))
        .select(
            "_group",
            "_slice",
            F.min("least").over(_preceding_slices_window()).alias("_carried"),
        )
        .filter("_carried IS NOT NULL")
    )
    running_window = (
        Window.partitionBy("_group", "_slice")
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        partitioned.join(preceding_minima, ["_group", "_slice"], "left")
        .withColumn(column, least(F.min(column).over(running_window), "_carried"))
        .select(*df.columns)
    )


def running_sums(
    df: DataFrame, keys: Sequence[str], order: SortOrder, **columns: str
) -> DataFrame:
    """Add running sums per key, including the current row.

    ``columns`` maps each output name to an input column, which must not contain nulls.
    """
    partitioned = _range_partition(df, keys, order)
    totals = partitioned.groupBy("_group", "_slice").agg(
        *(F.sum(column).alias(name) for name, column in columns.items())
    )
    preceding_sums = (
        coalesce(F.sum(name).over(_preceding_slices_window()), lit(0)).alias(name)
        for name in columns
    )
    offsets = totals.select(
        "_group", "_slice", struct(*preceding_sums).alias("_carried")
    )
    running_window = (
        Window.partitionBy("_group", "_slice")
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = (
        (F.sum(column).over(running_window) + col("_carried")[name]).alias(name)
        for name, column in columns.items()
    )
    return partitioned.join(offsets, ["_group", "_slice"]).select(*df.columns, *sums)
