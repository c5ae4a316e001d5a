"""Join-based updates, upserts and inserts that compute a table's next state."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any, Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, lit, struct, when
from pyspark.sql.types import StructType

from subledger.operators.ordering import SortOrder, with_row_number

# For matched rows, "overwrite" takes the source value, "supplied" takes it unless null, and "fill" only fills nulls.
MergePolicy = Literal["overwrite", "supplied", "fill"]


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast exactly the columns of ``schema``, filling missing columns with null."""
    existing_cols = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({f'`{field.name}`' if field.name in existing_cols else 'NULL'} AS {field.dataType.simpleString()}) "
            f"AS `{field.name}`"
            for field in schema
        )
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    return conform_to_schema(spark.range(0), schema).filter(lit(False))


def with_defaults(df: DataFrame, defaults: Mapping[str, Any]) -> DataFrame:
    """Add each column of ``defaults`` that is missing from ``df`` as a literal."""
    return df.withColumns(
        {name: lit(value) for name, value in defaults.items() if name not in df.columns}
    )


def _merge(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    policy: MergePolicy,
    how: str,
) -> DataFrame:
    unknown_cols = set(source.columns) - set(target.columns)
    if unknown_cols:
        raise ValueError(f"The table has no columns {sorted(unknown_cols)}")
    update_cols = [name for name in source.columns if name not in keys]

    def merge_column(name: str) -> Column:
        old = col(name)
        new = col(f"_incoming.{name}").cast(target.schema[name].dataType)
        match policy:
            case "overwrite":
                return when(col("_incoming").isNull(), old).otherwise(new)
            case "supplied":
                return coalesce(new, old)
            case "fill":
                return coalesce(old, new)
        raise ValueError(f"Unknown policy {policy!r}")

    joined = target.join(
        source.select(*keys, struct(*update_cols).alias("_incoming")), list(keys), how
    )
    return joined.select(
        *(
            merge_column(name).alias(name) if name in update_cols else name
            for name in target.columns
        )
    )


def update(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] = ("id",),
    policy: MergePolicy = "overwrite",
) -> DataFrame:
    """Return ``target`` with matching rows updated from the columns of ``source`` (one row per key)."""
    return _merge(target, source, keys, policy, "left")


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str] = ("id",),
    policy: MergePolicy = "overwrite",
) -> DataFrame:
    """Like ``update``, but also insert rows with new keys, filling their missing columns with null."""
    return _merge(target, source, keys, policy, "full")


def with_new_ids(df: DataFrame, existing_df: DataFrame, order: SortOrder) -> DataFrame:
    """Assign each row a sequential ``id``, starting after the maximum ``id`` in ``existing_df``.

    ``order`` must be unique across rows so that ids are deterministic on reruns.
    """
    max_id = existing_df.agg(greatest(F.max("id"), lit(0))).scalar()
    return (
        with_row_number(df, [], order, "_number")
        .withColumn("id", col("_number") + max_id)
        .drop("_number")
    )


def union_and_sum(*dfs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Union the DataFrames, group on the ``by`` columns and sum all other columns, replacing null sums with 0.

    Equivalent to a full outer join of per-key totals, but uses a single shuffle with map-side partial aggregation.
    """
    unioned = union_by_name(dfs)
    sums = (
        expr(f"coalesce(sum(`{name}`), 0) AS `{name}`")
        for name in unioned.columns
        if name not in by
    )
    return unioned.groupBy(*by).agg(*sums)
