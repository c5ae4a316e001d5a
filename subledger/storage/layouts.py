"""Partition tables by key hash or by date, so that jobs read and rewrite only the partitions they need."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, pmod, unix_date, when, xxhash64
from pyspark.sql.types import DateType, StructType

from subledger.functions.columns import or_else
from subledger.functions.times import utc_date

FOLDER_COLUMN = "_folder"
BUCKET_BYTES = 32 * 2**20
# The manifest lists every partition, so past this limit buckets grow in size rather than in number.
MOST_BUCKETS = 2**14


@dataclass(frozen=True)
class Layout:
    """A partitioning scheme: by hash of ``keys`` if ``buckets`` is set, otherwise by the key's UTC date."""

    keys: list[str]
    buckets: int | None = None

    @classmethod
    def by_day(cls, column: str) -> Self:
        return cls([column])

    @classmethod
    def fitting(cls, keys: Sequence[str], table_bytes: int) -> Self:
        """Return a layout with buckets of about ``BUCKET_BYTES``, so key lookup cost is independent of table size."""
        return cls(
            list(keys), min(max(math.ceil(table_bytes / BUCKET_BYTES), 1), MOST_BUCKETS)
        )

    def _folder(self, schema: StructType, *salt: Column) -> Column:
        key_columns = [col(key).cast(schema[key].dataType) for key in self.keys]
        if self.buckets:
            return pmod(xxhash64(*key_columns, *salt), lit(self.buckets))
        is_date = isinstance(schema[self.keys[0]].dataType, DateType)
        return or_else(
            unix_date(key_columns[0] if is_date else utc_date(key_columns[0])), 0
        )

    def folders_of(self, keys_df: DataFrame, schema: StructType) -> set[int]:
        """Return the partitions that these keys map to in a table with the given schema."""
        return {
            row[0]
            for row in keys_df.dropna(subset=self.keys)
            .select(self._folder(schema))
            .distinct()
            .collect()
        }

    def folder_column(self, df: DataFrame) -> Column:
        """Return each row's partition value. Null keys are never looked up, so they are salted with the first column."""
        has_null_key = expr(" OR ".join(f"{key} IS NULL" for key in self.keys))
        return self._folder(df.schema, when(has_null_key, col(df.columns[0])))

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add ``FOLDER_COLUMN`` and repartition bucketed data to reduce the number of output files.

        Each bucket is sorted by the first column. Date-partitioned rows arrive nearly sorted and are not shuffled.
        """
        with_partition_df = df.withColumn(FOLDER_COLUMN, self.folder_column(df))
        if not self.buckets:
            return with_partition_df
        aqe_enabled = (
            df.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "true"
        )
        repartitioned_df = (
            with_partition_df.hint("rebalance", FOLDER_COLUMN)
            if aqe_enabled
            else with_partition_df.repartition(FOLDER_COLUMN)
        )
        return repartitioned_df.sortWithinPartitions(FOLDER_COLUMN, df.columns[0])
