"""Helpers for running NumPy code on size-bounded blocks inside Spark tasks."""

import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from io import BytesIO
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import reelmart
from reelmart.llm import worker
from reelmart.sources.folders import TemporaryFolder
from reelmart.sources.scratch import get_shared_folder

# Limits worker memory, since intermediate arrays are roughly 20 times the size of the input text.
BLOCK_BYTES = 2 << 20

Columns = Sequence[pa.Array | np.ndarray | list]

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_contexts_with_library: WeakSet[SparkContext] = WeakSet()


def iter_blocks(values: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield slices of about ``block_bytes`` over a string or binary array, without splitting any value."""
    sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    block_ids = (np.cumsum(sizes) - sizes) // block_bytes
    bounds = [*np.flatnonzero(np.diff(block_ids, prepend=-1)).tolist(), len(values)]
    return (slice(start, stop) for start, stop in pairwise(bounds))


def map_blocks(
    func: Callable[..., Columns], schema: str, *columns: Column | str
) -> Column:
    """Apply ``func`` to each block of rows and return the results as a struct column.

    ``func`` receives one array per column. Block boundaries are based on the first column's byte size.
    """
    step_id = _prepare_step(SparkSession.active())
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    @F.arrow_udf(spark_schema)
    def process_batch(*batch: pa.Array) -> pa.Array:
        worker.begin_step(step_id)
        results = (
            func(*(values[block] for values in batch))
            for block in iter_blocks(batch[0])
        )
        return pa.concat_arrays(
            [
                _to_record_batch(result, arrow_schema).to_struct_array()
                for result in results
            ]
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it when filtering on its result.
    return process_batch.asNondeterministic()(*columns)


def map_partitions(
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    df: DataFrame,
) -> DataFrame:
    """Apply ``func`` to each partition's record batches and return the results as a DataFrame."""
    step_id = _prepare_step(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        worker.begin_step(step_id)
        return (_to_record_batch(columns, arrow_schema) for columns in func(batches))

    return df.mapInArrow(process_partition, schema)


def map_groups(
    func: Callable[[pa.Table], Columns], schema: str, df: DataFrame, *keys: str
) -> DataFrame:
    """Group by ``keys`` and apply ``func`` to each group. The caller must ensure group sizes are bounded."""
    step_id = _prepare_step(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        worker.begin_step(step_id)
        return pa.table(_to_record_batch(func(group), arrow_schema))

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def to_list_array(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Build a list array whose row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def to_binary_array(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a binary array whose row ``i`` holds the bytes of ``values[bounds[i]:bounds[i + 1]]``."""
    offsets = bounds.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)


def flatten_binary(
    values: pa.Array, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a binary or string array into its values and row bounds, treating nulls as empty.

    This is the inverse of :func:`to_binary_array`.
    """
    filled = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, content = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    items = np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return items, (bounds - bounds[0]) // items.itemsize


def unique_name(prefix: str, suffix: str) -> str:
    """Generate a file name that is unique across task attempts."""
    return f"{prefix}-{uuid.uuid4().hex}{suffix}"


@contextmanager
def create_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file from a task under a temporary name, then rename it on success."""
    filesystem, path = _resolve_uri(uri)
    with filesystem.open_output_stream(
        f"{path}.open", compression=None, buffer_size=1 << 20
    ) as file:
        yield file
    filesystem.move(f"{path}.open", path)


def open_file(uri: str) -> pa.NativeFile:
    """Open a file for random-access reads within a task."""
    filesystem, path = _resolve_uri(uri)
    return filesystem.open_input_file(path)


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(f"s3:{rest}" if scheme == "s3a" else uri)


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.record_batch(arrays, schema=schema)


def _prepare_step(spark: SparkSession) -> str:
    """Prepare the session and return a unique step id. The Arrow batch size defaults to ``BLOCK_BYTES``."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BLOCK_BYTES)
    _ship_library(spark)
    # Model fitting leaves freed pages resident in the driver, which would inflate memory usage in later steps.
    worker.release_memory()
    return uuid.uuid4().hex


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, unless it was submitted as an archive."""
    root = Path(reelmart.__file__).parent
    if spark.sparkContext in _contexts_with_library or not root.is_dir():
        return
    buffer = BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for module in root.rglob("*.py"):
            archive.write(module, module.relative_to(root.parent))
    folder = TemporaryFolder(get_shared_folder(spark), "library")
    file = folder / unique_name(root.name, ".zip")
    file.write_bytes(buffer.getvalue())
    folder.remove_at_exit()
    spark.sparkContext.addPyFile(file.uri)
    _contexts_with_library.add(spark.sparkContext)
