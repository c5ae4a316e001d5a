"""Intermediate tables written to shared storage so that they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, expr

from subledger.storage import files

_scope: ContextVar[list[files.TemporaryFolder]] = ContextVar("scratch_scope")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, or else the session's warehouse, if all executors reach that."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if warehouse_dir.startswith("file:") and not spark.sparkContext.master.startswith(
        "local"
    ):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return warehouse_dir


def new_run_folder(spark: SparkSession, name: str) -> str:
    """Return a unique output path for a run that does not specify one."""
    return f"{get_shared_folder(spark)}/subledger-runs/{name}-{uuid4().hex}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so that they do not accumulate in long-running streams."""
    created_folders: list[files.TemporaryFolder] = []
    token = _scope.set(created_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in created_folders:
            folder.remove()


def new_scratch_folder(spark: SparkSession) -> str:
    """Create an empty shared folder that is deleted when the enclosing ``scratch_scope`` or the application exits."""
    folder = files.TemporaryFolder(spark, get_shared_folder(spark))
    _scope.get([]).append(folder)
    return folder.path


def _write_and_read_back(
    rows: DataFrame, folder: str, **options: str | None
) -> DataFrame:
    rows.write.parquet(f"{folder}/rows", **options)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder}/rows")


def materialize(
    rows: DataFrame, partition_by: str | None = None, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to scratch storage and read them back, so that they are computed only once.

    Unlike a checkpoint, the Parquet copy supports column pruning and gives the optimizer accurate size statistics.
    """
    return _write_and_read_back(
        rows,
        new_scratch_folder(rows.sparkSession),
        partitionBy=partition_by,
        compression=compression,
    )


def materialize_counting(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and also return how many match a SQL condition, counted during the write."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, count_if(expr(condition)).alias("rows"))
    )
    return materialized_df, observation.get["rows"]


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate scratch tables it created."""
    folder = new_scratch_folder(spark)
    with scratch_scope():
        return _write_and_read_back(compute(), folder)
