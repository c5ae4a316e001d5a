"""Base class for jobs that write tables: compute decisions, persist them, apply them and publish a snapshot."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from typing import ClassVar, TypedDict

from pyspark.sql import DataFrame, SparkSession

from subledger.settings import DEFAULTS, Settings
from subledger.sources.shop import Shop
from subledger.storage.scratch import new_run_folder, new_scratch_folder, scratch_scope
from subledger.storage.snapshots import Changes, Export, Snapshot, SnapshotWriter

_logger = logging.getLogger(__name__)


class RunOptions(TypedDict, total=False):
    """Keyword arguments accepted by every job that modifies tables; see ``Step.run``."""

    settings: Settings
    output_dir: str
    preview: bool


def publish_once(
    shop: Shop, output_dir: str, job: str, write: Callable[[SnapshotWriter], None]
) -> Shop:
    """Call ``write``, publish its output and return the shop at the published snapshot.

    Idempotent: the write is skipped if ``output_dir`` already holds a run with the same job, input and settings.
    """
    run_metadata = {
        "job": job,
        "input": shop.snapshot.folder,
        "settings": repr(shop.settings),
    }
    snapshot = Snapshot.published_in(shop.spark, output_dir)
    if snapshot is None:
        writer = SnapshotWriter(shop.spark, shop.snapshot, output_dir)
        with scratch_scope():
            write(writer)
        snapshot = writer.publish(run_metadata)
    elif snapshot.run != run_metadata:
        raise FileExistsError(
            f"{output_dir} holds the output of another run: {snapshot.run}"
        )
    _logger.info("%s is published in %s", job, snapshot.folder)
    return shop.at(snapshot)


class Step(ABC):
    """A job that writes tables. Subclasses are frozen dataclasses whose fields are the job's parameters.

    Decisions are materialized first and all changes are derived from the stored copy. This runs the expensive
    computation only once, keeps the changed tables consistent, and leaves an audit trail for every change.
    """

    decisions_table: ClassVar[str]

    def earlier_steps(self) -> Sequence["Step"]:
        """Return the upstream steps to run first. Each reads the previous output and publishes its own snapshot."""
        return ()

    @abstractmethod
    def decide(self, shop: Shop) -> DataFrame:
        """Compute the job's findings or planned actions without modifying any table."""

    def layout(self, decisions: DataFrame) -> Export:
        """Return the storage layout for the decisions table."""
        return Export(decisions)

    def apply(self, shop: Shop, decisions: DataFrame) -> Changes:
        """Derive table changes from the decisions. A table mapped to ``decisions`` itself reuses its files."""
        return {}

    def commit(self, shop: Shop, output_dir: str) -> Shop:
        """Publish the step's snapshot to ``output_dir`` if not yet published, and return the shop at that snapshot."""

        def write(writer: SnapshotWriter) -> None:
            writer.write(self.decisions_table, self.layout(self.decide(shop)))
            decisions = writer.read(self.decisions_table)
            changes = self.apply(shop, decisions)
            for name in [
                name for name, change in changes.items() if change is decisions
            ]:
                writer.share(name, self.decisions_table)
                del changes[name]
            writer.write_all(changes)

        return publish_once(shop, output_dir, repr(self), write)

    def run(
        self,
        spark: SparkSession,
        data_dir: str,
        *,
        settings: Settings = DEFAULTS,
        output_dir: str | None = None,
        preview: bool = False,
    ) -> DataFrame:
        """Run the step on the tables in ``data_dir`` and return its decisions.

        ``output_dir`` defaults to a new folder under ``spark.checkpoint.dir``. After a failure, retry
        with the same ``output_dir``: completed steps are skipped, so each takes effect exactly once.
        ``preview`` performs a dry run that publishes nothing to ``output_dir``.
        """
        shop = Shop.open(spark, data_dir, settings)
        output_dir = output_dir or new_run_folder(spark, self.decisions_table)
        for step_number, step in enumerate(self.earlier_steps(), 1):
            folder = (
                new_scratch_folder(spark)
                if preview
                else f"{output_dir}/{step_number:02d}-{step.decisions_table}"
            )
            shop = step.commit(shop, folder)
        return (
            self.decide(shop)
            if preview
            else self.commit(shop, output_dir).table(self.decisions_table)
        )
