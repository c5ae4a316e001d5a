"""A consistent snapshot view of all shop tables."""

from collections.abc import Callable, Container, Sequence
from dataclasses import dataclass, field, replace
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, struct, to_json
from pyspark.sql.types import StructType

from subledger.functions.json_text import parse_number_map, unpack_json
from subledger.functions.ledger import apply_wallet_movements
from subledger.operators.joins import filter_by_keys
from subledger.operators.merging import (
    MergePolicy,
    conform_to_schema,
    empty_table,
    union_by_name,
    update,
    upsert,
    with_new_ids,
)
from subledger.operators.ordering import SortOrder
from subledger.settings import DEFAULTS, Settings
from subledger.sources.schemas import (
    CATALOG_NUMBER_MAPS,
    RECORD_TABLES,
    TABLES,
    table_schema,
)
from subledger.storage import files
from subledger.storage.layouts import Layout
from subledger.storage.snapshots import (
    PENDING,
    Append,
    Change,
    Changes,
    Patch,
    Snapshot,
    StoredTable,
)
from subledger.storage.spreadsheets import ISO_TIMESTAMP_OPTIONS

# The ``wallet_changes`` that are already in effect but not yet merged into the ``app_users`` files.
WALLET_CHANGES = f"app_users{PENDING}"


def parse_backup_records(backup_df: DataFrame, table_name: str) -> DataFrame:
    """Parse a record table from its JSON records in the backup."""
    records_df = backup_df.filter(col("table_name") == table_name)
    projected_df = records_df.selectExpr(
        "row_id AS id", "user_id", "subscription_id", "row_json"
    )
    return unpack_json(projected_df, "row_json", RECORD_TABLES[table_name])


def _to_backup_records(df: DataFrame, table_name: str) -> DataFrame:
    row_json = to_json(struct(*RECORD_TABLES[table_name]), ISO_TIMESTAMP_OPTIONS)
    records_df = df.select(
        "id", lit(table_name), "user_id", "subscription_id", row_json
    )
    return records_df.toDF(*table_schema("backup_rows").names)


@dataclass(frozen=True)
class Shop:
    """A snapshot's tables as DataFrames, along with the settings that jobs use to read them."""

    spark: SparkSession
    snapshot: Snapshot
    settings: Settings
    # File listing is slow for large tables, so each table is opened once and reused.
    _opened: dict[str, DataFrame] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> Self:
        """Open a job's output folder, or a folder with one ``<table>.parquet`` file or folder per table."""
        snapshot = Snapshot.published_in(spark, str(data_dir))
        if snapshot is None:
            folder = files.qualify_path(spark, str(data_dir))
            snapshot = Snapshot(
                folder,
                {
                    name: StoredTable(
                        [f"{folder}/{name}.parquet"], table_schema(name).jsonValue()
                    )
                    for name in TABLES
                },
            )
        return cls(spark, snapshot, settings)

    def at(self, snapshot: Snapshot) -> Self:
        return replace(self, snapshot=snapshot)

    def before(self) -> Self:
        """Open the input of the run that published this snapshot."""
        return self.open(self.spark, self.snapshot.run["input"], self.settings)

    def has(self, table_name: str) -> bool:
        """Return whether the table has its own data files in this snapshot."""
        return table_name in self.snapshot.tables

    def table(self, table_name: str) -> DataFrame:
        """Return an input table, job output or record table by name.

        Record tables have ``id``, ``user_id`` and ``subscription_id`` before their own fields. They are
        parsed from the backup until a job first modifies them.
        """
        if table_name not in self._opened:
            self._opened[table_name] = self._read(table_name)
        return self._opened[table_name]

    def layout(self, table_name: str) -> Layout | None:
        return self.snapshot.tables[table_name].layout if self.has(table_name) else None

    def matching(
        self, table_name: str, keys_df: DataFrame, on: str | Sequence[str]
    ) -> DataFrame:
        """Return the rows of a stored table whose key is in ``keys_df``, pruning buckets that cannot match."""
        return filter_by_keys(
            self._part(
                table_name, self.snapshot.tables[table_name].holding(keys_df.select(on))
            ),
            keys_df,
            on,
        )

    def on_days(self, table_name: str, epoch_days: Container[int]) -> DataFrame:
        """Return the rows of a date-partitioned table for the given days since the Unix epoch."""
        return self._part(
            table_name, self.snapshot.tables[table_name].in_folders(epoch_days)
        )

    def _part(self, table_name: str, stored_table: StoredTable) -> DataFrame:
        return self._current(
            table_name,
            stored_table.read(
                self.spark, table_schema(table_name) if table_name in TABLES else None
            ),
        )

    def _current(self, table_name: str, stored_df: DataFrame) -> DataFrame:
        """Conform stored rows to the table's declared schema and apply any pending changes."""
        if table_name in TABLES and stored_df.columns != table_schema(table_name).names:
            stored_df = conform_to_schema(stored_df, table_schema(table_name))
        return (
            apply_wallet_movements(stored_df, self.table(WALLET_CHANGES))
            if self.has(table_name + PENDING)
            else stored_df
        )

    def _read(self, table_name: str) -> DataFrame:
        if self.has(table_name):
            return self._part(table_name, self.snapshot.tables[table_name])
        if table_name not in RECORD_TABLES:
            raise KeyError(f"{self.snapshot.folder} has no table {table_name}")
        return parse_backup_records(self.table("backup_rows"), table_name)

    def records(self) -> DataFrame:
        """Return the current rows of all record tables, modified or not, in the ``backup_rows`` schema."""
        modified_tables = [name for name in RECORD_TABLES if self.has(name)]
        return union_by_name(
            [
                self.table("backup_rows").filter(
                    ~col("table_name").isin(modified_tables)
                ),
                *(
                    _to_backup_records(self.table(name), name)
                    for name in modified_tables
                ),
            ]
        )

    def replaced_records(self, records_df: DataFrame) -> Changes:
        """Return changes that overwrite all record tables with ``records_df``."""
        backup_df = conform_to_schema(records_df, table_schema("backup_rows"))
        modified_tables = {
            name: parse_backup_records(backup_df, name)
            for name in RECORD_TABLES
            if self.has(name)
        }
        return {"backup_rows": backup_df, **modified_tables}

    def table_or_empty(self, table_name: str, schema: str) -> DataFrame:
        """Return a table that a job maintains across runs, or an empty DataFrame before the first run."""
        if self.has(table_name):
            return self.table(table_name)
        return empty_table(self.spark, StructType.fromDDL(schema))

    def catalog(self, kind: str) -> DataFrame:
        """Return catalog entries of one kind: ``<kind>_id``, ``title``, ``is_active`` and the kind-specific fields."""
        fields = {
            "campaign": ["partner_user_id", "campaign.*"],
            "panel_squad": ["squad.uuid"],
        }.get(kind, [f"{kind}.*"])
        entries_df = self.table("shop_catalog").filter(col("kind") == kind)
        flattened_df = entries_df.selectExpr(
            f"id AS {kind}_id", "title", "is_active", *fields
        )
        return flattened_df.withColumns(
            {name: parse_number_map(name) for name in CATALOG_NUMBER_MAPS.get(kind, ())}
        )

    def new_rows(
        self, table_name: str, df: DataFrame, order_by: SortOrder
    ) -> DataFrame:
        """Assign each row an ``id`` not yet used in the table. ``order_by`` must order the rows without ties."""
        last_id = (
            self.snapshot.tables[table_name].last_id if self.has(table_name) else None
        )
        existing_ids_df = (
            self.table(table_name).select("id")
            if last_id is None
            else self.spark.range(last_id, last_id + 1, 1, 1)
        )
        if table_name in RECORD_TABLES:
            backup_ids_df = self.table("backup_rows").selectExpr("row_id AS id")
            existing_ids_df = (
                backup_ids_df.union(existing_ids_df)
                if self.has(table_name)
                else backup_ids_df
            )
        return with_new_ids(df, existing_ids_df, order_by)

    def extended(self, table_name: str, df: DataFrame) -> DataFrame | Append:
        """Return a change that appends rows to a table. Missing columns become null and extra columns are dropped."""
        conformed_df = conform_to_schema(
            df,
            (
                table_schema(table_name)
                if table_name in TABLES
                else self.table(table_name).schema
            ),
        )
        return (
            Append(conformed_df)
            if self.has(table_name)
            else self.table(table_name).unionByName(conformed_df)
        )

    def inserted(
        self, table_name: str, df: DataFrame, order_by: SortOrder
    ) -> DataFrame | Append:
        """Return a change that appends rows to a table with newly assigned ids."""
        return self.extended(table_name, self.new_rows(table_name, df, order_by))

    def patched(
        self,
        table_name: str,
        keys_df: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> Change:
        """Return a change that applies ``transform`` to as little of the table as possible.

        ``transform`` must only modify rows whose key is in ``keys_df``.
        """
        if not self.has(table_name):
            return transform(self.table(table_name))
        if self.has(table_name + PENDING):
            keys_df = keys_df.unionByName(
                self.table(WALLET_CHANGES).selectExpr("user_id AS id")
            )
        return Patch(
            keys_df, lambda stored_df: transform(self._current(table_name, stored_df))
        )

    def updated(
        self, table_name: str, updates_df: DataFrame, policy: MergePolicy = "overwrite"
    ) -> Change:
        """Return a change that updates rows matched on ``id`` with the columns of ``updates_df``."""
        return self.patched(
            table_name,
            updates_df.select("id"),
            lambda target_df: update(target_df, updates_df, policy=policy),
        )

    def upserted(
        self, table_name: str, updates_df: DataFrame, policy: MergePolicy = "overwrite"
    ) -> Change:
        """Like ``updated``, but rows with a new ``id`` are inserted."""
        return self.patched(
            table_name,
            updates_df.select("id"),
            lambda target_df: upsert(target_df, updates_df, policy=policy),
        )

    def updated_subscriptions(self, updates_df: DataFrame) -> Change:
        """Return a change that applies ``updates_df`` by ``subscription_id`` and sets ``updated_at``."""
        timestamped_df = updates_df.withColumn("updated_at", lit(self.settings.as_of))
        return self.updated(
            "subscriptions", timestamped_df.withColumnRenamed("subscription_id", "id")
        )

    @property
    def users(self) -> DataFrame:
        return self.table("app_users")

    @property
    def subscriptions(self) -> DataFrame:
        return self.table("subscriptions")

    @property
    def ledger(self) -> DataFrame:
        return self.table("ledger_entries")

    @property
    def earnings(self) -> DataFrame:
        return self.table("referral_earnings")

    @property
    def registrations(self) -> DataFrame:
        return self.table("campaign_registrations")

    @property
    def callbacks(self) -> DataFrame:
        return self.table("payment_callbacks")
