"""Run NumPy code on the executors over Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from subledger.storage import files
from subledger.storage.scratch import get_shared_folder

SLICE_BYTES = 2**20
# Spark's default is 64 MiB, and the executor and its Python worker together hold several copies of a batch per task.
BATCH_BYTES = 6 * 2**20
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
LIBRARY_ARCHIVE = "subledger-library.zip"

_shipping_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to the executors, which may not have it installed, and cap the Arrow batch size if unset."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)
    with _shipping_lock:
        if any(name.endswith(LIBRARY_ARCHIVE) for name in spark.sparkContext.listFiles):
            return
        package_dir = Path(__file__).resolve().parents[1]
        with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        path = f"{files.TemporaryFolder(spark, get_shared_folder(spark)).path}/{LIBRARY_ARCHIVE}"
        files.write_bytes_atomic(spark, path, buffer.getvalue())
        spark.sparkContext.addPyFile(path)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with these sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def iter_chunk_ranges(sizes: np.ndarray, target_size: int) -> Iterator[tuple[int, int]]:
    """Yield consecutive index ranges whose total size exceeds ``target_size`` by less than their last item's size."""
    if len(sizes):
        boundaries = (
            np.flatnonzero(np.diff(sizes_to_offsets(sizes)[:-1] // target_size)) + 1
        )
        yield from pairwise([0, *boundaries.tolist(), len(sizes)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment of ``values``. Unlike with ``np.add.reduceat``, an empty segment sums to zero."""
    sums = np.zeros(len(offsets) - 1, values.dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def as_bytes(values: pa.Array) -> pa.LargeBinaryArray:
    """Cast string or binary values to bytes, replacing nulls with empty values."""
    return values.cast(pa.large_binary()).fill_null(b"")


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all the values, and their offsets."""
    values = as_bytes(values)
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array with the raw bytes of each segment of ``values``."""
    offsets_buffer = pa.py_buffer((offsets * values.itemsize).astype(np.int32))
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(values.ravel())],
    )


def slice_batch(
    batch: pa.RecordBatch, column: str, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices with about ``slice_bytes`` bytes in ``column``. Individual values are never split."""
    for start, end in iter_chunk_ranges(
        np.diff(flatten_bytes(batch[column])[1]), slice_bytes
    ):
        yield batch.slice(start, end - start)
    # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
    pa.default_memory_pool().release_unused()


def map_slices(
    df: DataFrame,
    column: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each slice of ``df``. It may return any number of rows."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from map(func, slice_batch(batch, column, slice_bytes))

    prepare_workers(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def sliced_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[str | Column], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of a text column, passed as bytes with nulls as empty."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in slice_batch(
                pa.record_batch({"text": as_bytes(batch)}), "text", slice_bytes
            ):
                yield func(batch_slice["text"])

    prepare_workers(spark)
    return arrow_udf(process_batches, return_type)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()
