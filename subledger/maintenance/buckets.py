"""Bucket the large tables so that jobs touching a few keys read and write only a few files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from subledger.functions.columns import alias_columns
from subledger.operators.joins import estimate_size_bytes
from subledger.operators.merging import union_by_name
from subledger.plans.steps import publish_once
from subledger.sources.feeds import PAYMENT_KEY
from subledger.sources.shop import Shop
from subledger.storage.layouts import Layout
from subledger.storage.scratch import new_run_folder
from subledger.storage.snapshots import Export

# Key columns that streaming and billing jobs use to look up rows in each table.
LOOKUP_KEYS = {
    "app_users": ["id"],
    "subscriptions": ["id"],
    "ledger_entries": PAYMENT_KEY,
    "referral_earnings": ["referral_id"],
    "campaign_registrations": ["user_id"],
}


def table_bucketing_run(
    spark: SparkSession,
    data_dir: str,
    *,
    buckets: int | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Rewrite the core tables hash-bucketed by their lookup keys, and return the row count per bucket.

    The data is unchanged, and later jobs preserve the layout. By default, ``buckets`` is derived from each table's
    size. Rerun periodically to compact appended files and make room for growth.
    """
    shop = Shop.open(spark, data_dir)

    def build_bucketed_export(name: str) -> Export:
        keys = LOOKUP_KEYS[name]
        size_bytes = estimate_size_bytes(shop.snapshot.tables[name].read(spark))
        return Export(
            shop.table(name),
            layout=(
                Layout(keys, buckets) if buckets else Layout.fitting(keys, size_bytes)
            ),
        )

    published = publish_once(
        shop,
        output_dir or new_run_folder(spark, "buckets"),
        f"Bucketing({buckets})",
        lambda writer: writer.write_all(
            {name: build_bucketed_export(name) for name in LOOKUP_KEYS}
        ),
    )
    bucket_assignments = union_by_name(
        df.select(
            *alias_columns(
                table_name=lit(name), bucket=published.layout(name).folder_column(df)
            )
        )
        for name, df in zip(LOOKUP_KEYS, map(published.table, LOOKUP_KEYS))
    )
    return bucket_assignments.groupBy("table_name", "bucket").agg(
        count("*").alias("row_count")
    )
