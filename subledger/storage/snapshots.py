"""Atomic multi-table writes on a plain file system.

Each run writes its tables to its own directory and commits by publishing a manifest last. Without the manifest the
run is uncommitted; with it, the output directory can be the input of the next job. Unchanged tables and buckets are
not copied: the manifest references their existing paths. Files are never overwritten or deleted.
"""

import json
from collections.abc import Callable, Container, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field, replace
from typing import Any, Self
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import greatest, lit
from pyspark.sql.types import StructType

from subledger.operators.joins import estimate_size_bytes
from subledger.operators.merging import empty_table
from subledger.storage import files
from subledger.storage.layouts import FOLDER_COLUMN, Layout

MANIFEST = "_manifest.json"
MAX_APPENDED_PARTS = 64
# A table is rebucketed once it needs this many times its current bucket count.
REBUCKET_GROWTH_FACTOR = 4
# A table named <name>_pending holds changes that are merged into <name> on read, until <name> is next rewritten.
PENDING = "_pending"


@dataclass(frozen=True)
class Append:
    """Rows to append to a table without rewriting it. ``layout`` applies only when the table is created.

    ``revise`` transforms previously appended rows in a table without a layout. For a table partitioned by day,
    partitions before ``first_day`` (days since the Unix epoch) are dropped.
    """

    rows: DataFrame
    revise: Callable[[DataFrame], DataFrame] | None = None
    layout: Layout | None = None
    first_day: int | None = None


@dataclass(frozen=True)
class Patch:
    """An ``edit`` that inserts, updates or deletes only rows with the given ``keys``.

    If the table is bucketed by the key columns, only the affected buckets are read and rewritten. Any other table is
    rewritten in full and, if it is large, bucketed so that later patches can skip unaffected buckets.
    """

    keys: DataFrame
    edit: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Export:
    """A full table write with a given file format or partition layout."""

    rows: DataFrame
    format: str = "parquet"
    options: Mapping[str, Any] = field(default_factory=dict)
    partition_by: Sequence[str] = ()
    layout: Layout | None = None


# A job's write operation for one table. A plain DataFrame replaces the table's contents and keeps its layout.
Change = DataFrame | Append | Patch | Export
Changes = dict[str, Change]


@dataclass(frozen=True)
class StoredTable:
    """A table's file paths, schema and read options. Bucketed tables also record their maximum id."""

    paths: Sequence[str]
    schema: Mapping[str, Any]
    format: str = "parquet"
    options: Mapping[str, Any] = field(default_factory=dict)
    partition_by: Sequence[str] = field(default_factory=list)
    layout: Layout | None = None
    last_id: int | None = None

    def __post_init__(self) -> None:
        if isinstance(self.layout, Mapping):
            object.__setattr__(self, "layout", Layout(**self.layout))

    @property
    def columns(self) -> list[str]:
        return StructType.fromJson(self.schema).names

    def read(self, spark: SparkSession, schema: StructType | None = None) -> DataFrame:
        schema = schema or StructType.fromJson(self.schema)
        if not self.paths:
            return empty_table(spark, schema)
        return (
            spark.read.format(self.format)
            .schema(schema)
            .options(**self.options)
            .load(list(self.paths))
        )

    def folders(self) -> dict[int | None, list[str]]:
        """Group the paths by layout partition, oldest first. Without a layout, all paths are keyed by None."""
        paths_by_partition: dict[int | None, list[str]] = {}
        for path in self.paths:
            paths_by_partition.setdefault(
                self.layout and int(path.rpartition("=")[2]), []
            ).append(path)
        return paths_by_partition

    def in_folders(self, wanted: Container[int]) -> Self:
        selected = (
            paths
            for partition, paths in self.folders().items()
            if partition is None or partition in wanted
        )
        return replace(self, paths=[path for paths in selected for path in paths])

    def holding(self, keys: DataFrame) -> Self:
        """Prune the table to the partitions that may contain the given keys."""
        if not self.layout or not set(self.layout.keys) <= set(keys.columns):
            return self
        return self.in_folders(
            self.layout.folders_of(keys, StructType.fromJson(self.schema))
        )

    def replaced_by(self, df: DataFrame) -> Export:
        """Return an export that writes ``df`` with this table's format, options and layout."""
        return Export(df, self.format, self.options, self.partition_by, self.layout)


@dataclass(frozen=True)
class Snapshot:
    """The state of all tables after a run. ``run`` identifies the job, its settings and its input."""

    folder: str
    tables: Mapping[str, StoredTable]
    run: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def published_in(cls, spark: SparkSession, folder: str) -> Self | None:
        """Load the snapshot in ``folder``, or return None if no run has committed there."""
        if not files.exists(spark, f"{folder}/{MANIFEST}"):
            return None
        manifest = json.loads(files.read_text(spark, f"{folder}/{MANIFEST}"))
        tables = {
            name: StoredTable(**metadata)
            for name, metadata in manifest["tables"].items()
        }
        return cls(files.qualify_path(spark, folder), tables, manifest["run"])


class SnapshotWriter:
    """Builds the next snapshot from ``base``. Each writer has its own attempt directory, so retries never conflict."""

    def __init__(self, spark: SparkSession, base: Snapshot, folder: str) -> None:
        self._spark = spark
        self._folder = files.qualify_path(spark, folder)
        if self._folder == base.folder:
            raise ValueError(
                f"{folder} is the input; the output needs a folder of its own"
            )
        self._attempt = f"{self._folder}/attempt-{uuid4().hex[:12]}"
        self._tables = dict(base.tables)

    def write(self, name: str, change: Change) -> None:
        old = self._tables.get(name)
        match change:
            case Append():
                self._tables[name] = self._append(
                    name, old or StoredTable([], {}, layout=change.layout), change
                )
                return
            case Patch():
                self._tables[name] = self._patch(name, old, change)
            case Export():
                self._tables[name] = self._store(name, change)
            case _:
                self._tables[name] = self._store(
                    name, Export(change, layout=old and old.layout)
                )
        self._tables.pop(name + PENDING, None)

    def write_all(self, changes: Changes) -> None:
        """Write the tables concurrently, so that straggler tasks in one write do not leave the cluster idle."""
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(
                    inheritable_thread_target(self._spark)(self.write), name, change
                )
                for name, change in changes.items()
            ]
        for future in futures:
            future.result()

    def share(self, name: str, source_name: str) -> None:
        """Point table ``name`` at the files of ``source_name``, or copy the rows if it has a layout to preserve."""
        if name in self._tables and self._tables[name].layout:
            self.write(name, self.read(source_name).select(self._tables[name].columns))
        else:
            self._tables[name] = self._tables[source_name]
            self._tables.pop(name + PENDING, None)

    def read(self, name: str) -> DataFrame:
        return self._tables[name].read(self._spark)

    def path_for(self, name: str) -> str:
        """Return the path of a table or other named output in this attempt's directory."""
        return f"{self._attempt}/{name}"

    def publish(self, run: Mapping[str, str]) -> Snapshot:
        manifest = {
            "run": run,
            "tables": {
                name: asdict(table) for name, table in sorted(self._tables.items())
            },
        }
        files.write_text_atomic(
            self._spark,
            f"{self._folder}/{MANIFEST}",
            json.dumps(manifest, ensure_ascii=False),
        )
        return Snapshot(self._folder, self._tables, run)

    def _store(
        self, name: str, export: Export, kept: Sequence[str] = ()
    ) -> StoredTable:
        """Write the export and return a table made up of the ``kept`` paths and the newly written ones."""
        path = self.path_for(name)
        schema = export.rows.schema.jsonValue()
        layout = export.layout
        if not layout:
            partition_by = list(export.partition_by)
            export.rows.write.save(
                path, export.format, partitionBy=partition_by or None, **export.options
            )
            return StoredTable(
                [*kept, path], schema, export.format, export.options, partition_by
            )
        layout.arrange(export.rows).write.parquet(path, partitionBy=FOLDER_COLUMN)
        new_paths = [
            f"{path}/{child}"
            for child in files.list_folder(self._spark, path)
            if child.startswith(FOLDER_COLUMN)
        ]
        written = StoredTable(new_paths, schema, layout=layout)
        last_id = None
        if layout.buckets and "id" in written.columns:
            previous_last_id = lit(self._tables[name].last_id if kept else 0)
            last_id = (
                written.read(self._spark)
                .agg(greatest(F.max("id"), previous_last_id))
                .first()[0]
            )
        return replace(written, paths=[*kept, *new_paths], last_id=last_id)

    def _append(self, name: str, old: StoredTable, change: Append) -> StoredTable:
        if change.first_day is not None:
            old = old.in_folders(range(change.first_day, 2**31))
        # Compact a partition's small appends into one part. Its first part holds most of the data and is not rewritten.
        max_parts = 1 if change.revise else MAX_APPENDED_PARTS
        df = change.rows
        to_compact = [
            path
            for paths in old.folders().values()
            if len(paths) > max_parts
            for path in paths[1:]
        ]
        if to_compact:
            existing = replace(old, paths=to_compact).read(self._spark, df.schema)
            df = df.unionByName(change.revise(existing) if change.revise else existing)
        return self._store(
            name, Export(df, layout=old.layout), _exclude_paths(old.paths, to_compact)
        )

    def _patch(self, name: str, old: StoredTable, patch: Patch) -> StoredTable:
        def estimate_layout(table: StoredTable) -> Layout:
            keys = old.layout.keys if old.layout else patch.keys.columns
            return Layout.fitting(keys, estimate_size_bytes(table.read(self._spark)))

        def needs_rebucketing(table: StoredTable, num_buckets: int) -> bool:
            return estimate_layout(table).buckets >= REBUCKET_GROWTH_FACTOR * max(
                num_buckets, 1
            )

        affected = old.holding(patch.keys)
        layout = old.layout
        if needs_rebucketing(affected, len(affected.folders())) and needs_rebucketing(
            old, layout.buckets if layout else 1
        ):
            affected, layout = old, estimate_layout(old)
        export = Export(patch.edit(affected.read(self._spark)), layout=layout)
        return self._store(name, export, _exclude_paths(old.paths, affected.paths))


def _exclude_paths(paths: Sequence[str], excluded: Sequence[str]) -> list[str]:
    excluded_set = set(excluded)
    return [path for path in paths if path not in excluded_set]
