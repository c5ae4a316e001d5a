"""Test helpers that feed tables to a streaming query one file at a time."""

import os
import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from subledger.functions.numbers import GIB
from subledger.jobs import get_equivalent_sql
from subledger.plans.steps import publish_once
from subledger.sources.schemas import TABLES
from subledger.streaming import runner
from tests.tables import NOW, ahead, arrow_table, run_sql


class Feed:
    """A copy of a data directory in which one table is split into three files for incremental delivery."""

    def __init__(
        self, data_dir: str, name: str, target_dir: Path, *, shuffled: bool
    ) -> None:
        self.data_dir = str(target_dir)
        self._arrivals = target_dir / f"{name}.parquet"
        self._arrivals.mkdir(parents=True)
        for static_table in TABLES.keys() - {name}:
            shutil.copyfile(
                f"{data_dir}/{static_table}.parquet",
                target_dir / f"{static_table}.parquet",
            )
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        indices = range(table.num_rows)
        table = (
            table.take(random.Random(1).sample(indices, len(indices)))
            if shuffled
            else table.sort_by(table.column_names[0])
        )
        part_size = table.num_rows // 3 + 1
        self._parts = [table.slice(start, part_size) for start in indices[::part_size]]

    def deliver(self, *part_indices: int) -> None:
        for index in part_indices:
            path = self._arrivals / f"part-{index}.parquet"
            pq.write_table(self._parts[index], path)
            os.utime(path, (NOW.timestamp() + index,) * 2)


def drain_with_restart(spark, job, feed, output_dir, monkeypatch):
    """Process one file, add two more, inject a failure right after the second batch is published, then restart."""

    def publish_then_fail(*args):
        publish_once(*args)
        raise ConnectionError("lost before Spark recorded the batch")

    monkeypatch.setattr(runner, "COMPACT_EVERY_BATCHES", 2)
    feed.deliver(0)
    job(spark, feed.data_dir, output_dir=output_dir)
    feed.deliver(1, 2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost before"
    ):
        patch.setattr(runner, "publish_once", publish_then_fail)
        job(spark, feed.data_dir, output_dir=output_dir, files_per_batch=1)
    return job(spark, feed.data_dir, output_dir=output_dir, files_per_batch=1)


def whole(job, data_dir):
    return run_sql(get_equivalent_sql(job), data_dir)[1]


class IncrementalSource:
    """A directory of initially empty tables to which rows are appended one file at a time."""

    def __init__(self, data_dir: Path) -> None:
        self.data_dir, self._files = str(data_dir), 0
        for name in TABLES:
            (data_dir / f"{name}.parquet").mkdir(parents=True)

    def add(self, **tables: list[dict]) -> str:
        for name, rows in tables.items():
            self._files += 1
            pq.write_table(
                arrow_table(name, rows),
                f"{self.data_dir}/{name}.parquet/{self._files}.parquet",
            )
        return self.data_dir


def counter_rows(panel_uuid, *readings, node=None):
    common_fields = {"panel_uuid": panel_uuid, "metric": "counter", "node_uuid": node}
    return [
        {**common_fields, "ts": ahead(minutes=minute), "byte_count": gb * GIB}
        for minute, gb in readings
    ]


def paid(callback_id, external_id, user_id, amount_kopeks):
    fields = {
        "callback_id": callback_id,
        "external_id": external_id,
        "user_id": user_id,
        "amount_kopeks": amount_kopeks,
    }
    return {**fields, "payment_method": "wata", "is_paid": True}
