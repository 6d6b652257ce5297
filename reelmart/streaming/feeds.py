"""Streaming file sources, micro-batch warehouse sinks and backfills."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from reelmart.sources.folders import TemporaryFolder
from reelmart.sources.scratch import ScratchTable
from reelmart.sources.warehouse import Warehouse


def read_feed(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the Parquet files in a directory and its subdirectories as a stream."""
    return spark.readStream.schema(schema).parquet(path, recursiveFileLookup=True)


def for_each_batch(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, str], None],
) -> DataStreamWriter:
    """Call ``process_batch`` with each micro-batch and the label that its writes must use.

    The batch is first materialized to a scratch table, so it is computed only once however often it
    is read. This also moves it to a session that allows adaptive query execution, which is disabled
    for stateful streams. The checkpoint is stored in the warehouse, with the labels that depend on it.
    """

    def sink(batch: DataFrame, batch_id: int) -> None:
        with ScratchTable(batch, warehouse.spark) as scratch_table:
            process_batch(scratch_table.rows, f"{name}-{batch_id}")

    checkpoint_dir = warehouse.root / "streams" / name
    return stream.writeStream.foreachBatch(sink).option(
        "checkpointLocation", checkpoint_dir.path
    )


def backfill(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    job: Callable[[DataFrame, Warehouse], DataStreamWriter],
    deliveries: int = 3,
) -> None:
    """Backfill a streaming job from a stored table that is hash-partitioned into deliveries.

    The job runs once per delivery and stops after processing all available data, as it would under
    a scheduler. A rerun with the same ``name`` delivers only the rows missing from the landing
    directory, whether the previous run was interrupted or the table has grown since.
    """
    landing_dir = warehouse.root / "feeds" / name
    landing_dir.create()
    num_delivered = len(landing_dir.find("delivery-*"))
    if num_delivered:
        df = df.exceptAll(
            warehouse.spark.read.schema(df.schema).parquet(
                landing_dir.path, recursiveFileLookup=True
            )
        )
    partitioned_df = df.withColumn(
        "delivery", F.pmod(F.xxhash64(df.columns[0]), deliveries)
    )

    def process_available() -> None:
        stream = read_feed(warehouse.spark, landing_dir.path, df.schema)
        job(stream, warehouse).trigger(availableNow=True).start().awaitTermination()

    with TemporaryFolder(warehouse.root, "dealing") as staging_dir:
        partitioned_df.write.partitionBy("delivery").parquet(staging_dir.path)
        pending = [
            staged
            for index in range(deliveries)
            if (staged := staging_dir / f"delivery={index}").exists()
        ]
        if not (pending or num_delivered):
            # Deliver even an empty table, so that the job creates its output tables.
            pending = [staging_dir / "empty"]
            df.limit(0).write.parquet(pending[0].path)
        for index, staged in enumerate(pending, num_delivered):
            staged.move_to(landing_dir / f"delivery-{index}")
            process_available()
    if not pending:
        process_available()
