"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts a plan's lineage, outlives the executors that computed it, can be read one
column at a time, and tells the planner its true size.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from reelmart.session import is_local
from reelmart.sources.folders import Folder, TemporaryFolder


def get_shared_folder(spark: SparkSession) -> Folder:
    """Return the checkpoint folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelmart-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def resolve_target_folder(spark: SparkSession, target: str | None) -> Folder:
    """Return a job's output folder: ``target`` if given, otherwise a new path under the shared folder."""
    return (
        Folder(spark, target)
        if target
        else get_shared_folder(spark) / f"target-{uuid.uuid4().hex}"
    )


class ScratchTable:
    """A temporary Parquet table, written once and exposed as ``rows``. Dropped when its ``with`` block exits.

    ``spark`` is the session that reads the table and defaults to the one that computes it. For tables
    as large as the input, prefer a stronger ``compression`` than the session default, such as ``zstd``.
    """

    def __init__(
        self,
        rows: DataFrame,
        spark: SparkSession | None = None,
        *,
        compression: str | None = None,
    ) -> None:
        spark = spark or rows.sparkSession
        self._folder = TemporaryFolder(get_shared_folder(spark), "scratch")
        rows.write.parquet(self._folder.path, compression=compression)
        self.rows = spark.read.schema(rows.schema).parquet(self._folder.path)

    def drop(self) -> None:
        """Delete the table. ``rows`` must not be read afterwards."""
        self._folder.remove()

    def keep(self) -> DataFrame:
        """Return ``rows`` and defer cleanup until the Spark application ends."""
        self._folder.remove_at_exit()
        return self.rows

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.drop()


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to a scratch table and read them back, to avoid recomputing them on reuse."""
    return ScratchTable(rows).keep()


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Clean up each step's shuffle files once its table is written, without waiting for garbage collection."""
    config_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    previous_value = spark.conf.get(config_key)
    spark.conf.set(config_key, "true")
    try:
        yield
    finally:
        spark.conf.set(config_key, previous_value)
