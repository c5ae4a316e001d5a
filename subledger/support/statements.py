"""Per-user account statements built from the ledger."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, desc_nulls_last

from subledger.functions.columns import matches_filters, is_within_bounds
from subledger.operators.ordering import top_per_key
from subledger.sources.shop import Shop


@dataclass(frozen=True)
class LedgerFilter:
    """Filter criteria for ledger entries. Fields set to None are ignored; bounds are inclusive."""

    user_id: int | None = None
    entry_type: str | None = None
    payment_method: str | None = None
    is_completed: bool | None = None
    created_from: datetime | None = None
    created_until: datetime | None = None

    def apply(self, ledger: DataFrame) -> DataFrame:
        matches_fields = matches_filters(
            user_id=self.user_id,
            entry_type=self.entry_type,
            payment_method=self.payment_method,
            is_completed=self.is_completed,
        )
        return ledger.filter(
            matches_fields
            & is_within_bounds("created_at", self.created_from, self.created_until)
        )


def get_latest_entries(ledger: DataFrame, count: int) -> DataFrame:
    """Return each user's latest ``count`` ledger entries (null timestamps last) with their total entry count."""
    entry_counts = ledger.groupBy("user_id").agg(F.count("*").alias("total_entries"))
    latest_entries = top_per_key(
        ledger, ["user_id"], [desc_nulls_last("created_at"), desc("id")], count
    )
    return latest_entries.join(entry_counts, "user_id").selectExpr(
        "user_id",
        "place",
        "id AS ledger_id",
        "entry_type",
        "amount_kopeks",
        "created_at",
        "total_entries",
    )


def account_statements(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = 50,
    only: LedgerFilter = LedgerFilter()
) -> DataFrame:
    """Return each user's latest ledger entries with their total entry count."""
    return get_latest_entries(only.apply(Shop.open(spark, data_dir).ledger), count)
