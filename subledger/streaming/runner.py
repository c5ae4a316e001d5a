"""Base framework for streaming jobs: each micro-batch publishes a snapshot on top of the previous one.

A batch that Spark replays after a failure is skipped if its snapshot exists, so all of a batch's tables are updated
atomically and exactly once. Spark's watermarks drop late rows, so the history needed to process late data is also
stored in tables, from which a batch reads only the affected daily partitions or buckets.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from functools import partial
from threading import Lock
from typing import Any, ClassVar, TypedDict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, struct, unix_date
from pyspark.sql.streaming import StreamingQuery

from subledger.functions.times import to_epoch_micros, plus_micros, utc_date
from subledger.operators.joins import lookup
from subledger.operators.merging import union_by_name
from subledger.operators.ordering import last_per_key
from subledger.plans.steps import publish_once
from subledger.settings import DEFAULTS, Settings
from subledger.sources.schemas import table_schema
from subledger.sources.shop import Shop
from subledger.storage import files
from subledger.storage.scratch import materialize, new_run_folder
from subledger.storage.snapshots import Append, Changes, Patch, Snapshot

COMPACT_EVERY_BATCHES = 32

_query_start_lock = Lock()


class StreamOptions(TypedDict, total=False):
    """Keyword arguments shared by all streaming jobs; see ``StreamJob.drain``."""

    settings: Settings
    output_dir: str
    files_per_batch: int


def read_stream(shop: Shop, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Read a table's existing and future files as a stream. Each batch takes files from each of its directories."""
    # By default Spark ignores files that are a week older than the newest file it has seen.
    reader = shop.spark.readStream.schema(table_schema(name)).option(
        "maxFileAge", "36500d"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)

    def read_path(path: str) -> DataFrame:
        parent_dir, basename = path.rsplit("/", 1)
        # The file source rejects a single file path, but accepts a glob that matches one file.
        return reader.parquet(
            path
            if files.is_folder(shop.spark, path)
            else f"{parent_dir}/{{{basename}}}"
        )

    paths = shop.snapshot.tables[name].paths
    if not paths:
        raise FileNotFoundError(
            f"{shop.snapshot.folder} has no folder of {name} to follow"
        )
    if not shop.layout(name):
        return union_by_name(map(read_path, paths))
    buckets_by_parent = defaultdict(list)
    for parent, bucket in (path.rsplit("/", 1) for path in paths):
        buckets_by_parent[parent].append(bucket)
    return union_by_name(
        reader.parquet(f"{parent}/{{{','.join(buckets)}}}")
        for parent, buckets in buckets_by_parent.items()
    )


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Combine streams into one, so that a batch's events and its stateful output are published atomically."""
    return union_by_name(
        stream.select(struct("*").alias(name)) for name, stream in streams.items()
    )


def demultiplex_batch(batch: DataFrame) -> list[DataFrame]:
    """Split a ``multiplex_streams`` batch by stream. It is materialized because a stateful batch must run only once."""
    materialized = materialize(batch)
    return [
        materialized.filter(col(name).isNotNull()).select(f"{name}.*")
        for name in batch.columns
    ]


def load_latest_state(shop: Shop, output_dir: str) -> Shop:
    """Return the shop as of the latest batch published in ``output_dir``."""
    for name in reversed(files.list_folder(shop.spark, f"{output_dir}/batches")):
        if snapshot := Snapshot.published_in(
            shop.spark, f"{output_dir}/batches/{name}"
        ):
            return shop.at(snapshot)
    return shop


def read_history_window(
    shop: Shop, name: str, batch: DataFrame, key: str, instant: str, reach: int
) -> DataFrame:
    """Read a superset of a day-partitioned log's rows within ``reach`` microseconds of a batch row with the same key.

    Only the affected partitions are read, each filtered to the keys and time range relevant to that day.
    A late row therefore adds only its own key's day, without widening the range for other keys.
    """
    if not shop.has(name):
        return batch.filter(lit(False))
    first_day, last_day = (
        unix_date(utc_date(plus_micros(instant, offset))) for offset in (-reach, reach)
    )
    batch_days = batch.withColumn("_day", explode(sequence(first_day, last_day)))
    ranges = (
        batch_days.groupBy("_day")
        .agg(
            F.min(to_epoch_micros(instant)) - reach,
            F.max(to_epoch_micros(instant)) + reach,
        )
        .collect()
    )
    predicates = [
        f"{instant} BETWEEN timestamp_micros({low}) AND timestamp_micros({high})"
        for _, low, high in ranges
    ]
    history = shop.on_days(name, {day for day, _, _ in ranges}).filter(
        " OR ".join(predicates) or "false"
    )
    history_with_day = history.withColumn("_day", unix_date(utc_date(instant)))
    batch_keys = batch_days.select(key, "_day").distinct()
    return lookup(
        history_with_day, batch_keys, [key, "_day"], spread=instant, how="semi"
    ).drop("_day")


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key. A batch upserts by appending only the changed rows.

    Once large, it is bucketed by its keys, or by the ``found_by`` columns, which must depend only on the key.
    """

    name: str
    keys: Sequence[str]
    schema: str
    found_by: Sequence[str] = ()

    def read(self, shop: Shop) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(
            shop.table_or_empty(self.name, f"{self.schema}, batch_id bigint")
        ).drop("batch_id")

    def matching(self, shop: Shop, df: DataFrame) -> DataFrame:
        """Return the latest rows that match ``df`` on the bucketing columns, reading only the relevant buckets."""
        if not shop.has(self.name):
            return self.read(shop)
        return self._latest(
            shop.matching(self.name, df, self.found_by or self.keys)
        ).drop("batch_id")

    def upsert(self, shop: Shop, df: DataFrame, batch_id: int) -> Changes:
        """Build the change that upserts ``df``, periodically compacting the affected buckets to drop old versions."""
        updates = df.withColumn("batch_id", lit(batch_id).cast("bigint"))
        if not shop.has(self.name) or batch_id % COMPACT_EVERY_BATCHES:
            return {self.name: Append(updates)}
        updates = materialize(updates)
        affected_keys = updates.select(self.found_by or self.keys)
        return {
            self.name: Patch(
                affected_keys,
                lambda versions: self._latest(versions.unionByName(updates)),
            )
        }

    def _latest(self, versions: DataFrame) -> DataFrame:
        return last_per_key(versions, self.keys, ["batch_id"]).select(versions.columns)


@dataclass(frozen=True)
class KeyedLog:
    """An append-only table whose rows are looked up by ``keys``. Once large, it is bucketed by those keys."""

    name: str
    keys: Sequence[str]

    def matching(self, shop: Shop, df: DataFrame) -> DataFrame:
        """Return all logged rows for the keys in ``df``, reading only the relevant buckets."""
        return (
            shop.matching(self.name, df, self.keys)
            if shop.has(self.name)
            else df.filter(lit(False))
        )

    def append(self, shop: Shop, df: DataFrame, batch_id: int) -> Changes:
        """Build the change that appends ``df``, periodically compacting the affected buckets or rebucketing the log."""
        if not shop.has(self.name) or batch_id % COMPACT_EVERY_BATCHES:
            return {self.name: Append(df)}
        new_rows = materialize(df)
        return {
            self.name: Patch(
                new_rows.select(self.keys),
                lambda existing: existing.unionByName(new_rows),
            )
        }


@contextmanager
def _temporary_conf(spark: SparkSession, conf: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override the Spark config while starting a query, which keeps its own copy of the config."""
    with _query_start_lock:
        original_conf = {key: spark.conf.get(key) for key in conf}
        try:
            for key, value in conf.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_conf.items():
                spark.conf.set(key, value)


class StreamJob(ABC):
    """A streaming job over one source table. Subclasses are frozen dataclasses whose fields are the job parameters."""

    source_table: ClassVar[str]
    output_mode: ClassVar[str] = "update"
    # Spark config that the query needs in order to run and produce correct results.
    required_conf: ClassVar[Mapping[str, str]] = {}
    # Tables that must stay consistent with Spark's state, so a new stream ignores any copies in its input snapshot.
    own_tables: ClassVar[Sequence[str]] = ()

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Build the stream whose batches go to ``absorb``. For aggregations, ``output_mode`` sets what is emitted."""

    @abstractmethod
    def absorb(self, shop: Shop, batch: DataFrame, batch_id: int) -> Changes:
        """Process a batch against the previous batch's snapshot and return the table changes."""

    def event_folders(self, stream: DataFrame) -> dict[str, DataFrame]:
        """Return row-level output streams, each appended to a plain directory of that name for downstream consumers."""
        return {}

    def start(
        self, shop: Shop, output_dir: str, stream: DataFrame, **trigger: Any
    ) -> list[StreamingQuery]:
        """Start the job's queries on ``stream``, which may come from any source, with the given ``trigger`` options."""
        publish = partial(self._publish_batch, shop, output_dir)
        writers = {
            "batches": self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(publish)
        }
        for name, events in self.event_folders(stream).items():
            writers[name] = events.writeStream.format("parquet").option(
                "path", f"{output_dir}/{name}"
            )
        with _temporary_conf(stream.sparkSession, self.required_conf):
            return [
                writer.option("checkpointLocation", f"{output_dir}/progress/{name}")
                .trigger(**trigger)
                .start()
                for name, writer in writers.items()
            ]

    def _publish_batch(
        self, shop: Shop, output_dir: str, batch: DataFrame, batch_id: int
    ) -> None:
        spark = batch.sparkSession
        batch_dir, previous_dir = (
            f"{output_dir}/batches/{number:012d}" for number in (batch_id, batch_id - 1)
        )
        if Snapshot.published_in(spark, batch_dir):
            # Spark's state store advances only if the replayed batch is consumed.
            batch.write.format("noop").mode("append").save()
            return
        input_tables = {
            name: table
            for name, table in shop.snapshot.tables.items()
            if name not in self.own_tables
        }
        previous_snapshot = (
            Snapshot.published_in(spark, previous_dir)
            if batch_id
            else replace(shop.snapshot, tables=input_tables)
        )
        if previous_snapshot is None:
            raise FileNotFoundError(
                f"{previous_dir} is missing, so the stream cannot go on"
            )
        previous_shop = Shop(spark, previous_snapshot, shop.settings)
        publish_once(
            previous_shop,
            batch_dir,
            repr(self),
            lambda writer: writer.write_all(
                self.absorb(previous_shop, batch, batch_id)
            ),
        )

    def drain(
        self,
        spark: SparkSession,
        data_dir: str,
        *,
        settings: Settings = DEFAULTS,
        output_dir: str | None = None,
        files_per_batch: int | None = None,
    ) -> Shop:
        """Process all source files not yet checkpointed in ``output_dir`` and return the updated shop."""
        shop = Shop.open(spark, data_dir, settings)
        output_dir = output_dir or new_run_folder(spark, f"{self.source_table}-stream")
        queries = self.start(
            shop,
            output_dir,
            read_stream(shop, self.source_table, files_per_batch),
            availableNow=True,
        )
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return load_latest_state(shop, output_dir)
