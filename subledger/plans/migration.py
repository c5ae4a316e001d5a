"""End-to-end migration from the legacy shop as a single restartable run."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Unpack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from subledger.functions.columns import alias_columns
from subledger.legacy.payments import PaymentImport
from subledger.legacy.rows import TARGET_TABLES, read_valid_id_map
from subledger.legacy.subscriptions import SubscriptionImport, TariffImport
from subledger.legacy.tickets import TicketImport
from subledger.legacy.users import UserImport
from subledger.operators.merging import union_and_sum
from subledger.plans.steps import RunOptions, Step
from subledger.sources.shop import Shop


@dataclass(frozen=True)
class LegacyArchive(Step):
    """Archive all source rows unchanged, including rows from tables that are not imported."""

    decisions_table = "legacy_archive"

    def decide(self, shop: Shop) -> DataFrame:
        return shop.table("legacy_rows")


@dataclass(frozen=True)
class LegacyMigration(Step):
    """Import tables in dependency order, then audit row counts. A row counts as mapped only if its target exists."""

    decisions_table = "migration_audit"

    def earlier_steps(self) -> Sequence[Step]:
        return (
            LegacyArchive(),
            UserImport(),
            TariffImport(),
            SubscriptionImport(),
            PaymentImport(),
            TicketImport(),
        )

    def decide(self, shop: Shop) -> DataFrame:
        counts = union_and_sum(
            shop.table("legacy_rows").selectExpr("source_table", "1 AS source_rows"),
            shop.table(LegacyArchive.decisions_table).selectExpr(
                "source_table", "1 AS archived_rows"
            ),
            *(
                read_valid_id_map(shop, table_name).select(
                    *alias_columns(source_table=lit(table_name), mapped_rows=1)
                )
                for table_name in TARGET_TABLES
            ),
            by=["source_table"],
        )
        return counts.filter("source_rows > 0").withColumn(
            "skipped_rows", expr("source_rows - mapped_rows")
        )


def legacy_migration_run(
    spark: SparkSession, data_dir: str, **options: Unpack[RunOptions]
) -> DataFrame:
    """Migrate the entire legacy shop database, and reconcile source and imported row counts."""
    return LegacyMigration().run(spark, data_dir, **options)
