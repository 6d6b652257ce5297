"""Helpers for building small test inputs and comparing results."""

from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from reelmart.model import STAR_TABLES
from reelmart.sources import tables

BOM = "\N{BYTE ORDER MARK}"
SCHEMAS = {
    **{table.source: table.schema for table in STAR_TABLES},
    "catalog_files": tables.FILE_SCHEMA,
    "catalog_titles": tables.RECORD_SCHEMA,
    "fact_batches": tables.BATCH_SCHEMA,
    "name_replies": tables.REPLY_SCHEMA,
    "label_updates": tables.UPDATE_SCHEMA,
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
# Makes a few thousand rows behave like a table that is too large to broadcast.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def make_arrow_table(table_name, rows):
    """Build an Arrow input table from dicts or tuples of leading columns. Omitted columns are null."""
    columns = dict(column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        {column: ARROW_TYPES[sql_type] for column, sql_type in columns.items()}
    )
    records = [
        row if isinstance(row, dict) else dict(zip(columns, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, table_name, rows):
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def write_tables(data_dir, **rows):
    """Write all input tables as Parquet and return the directory path. Omitted tables are empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, rows.get(table_name, [])),
            f"{data_dir}/{table_name}.parquet",
        )
    return str(data_dir)


def to_multiset(rows):
    """Convert rows or a DataFrame to a multiset of tuples, formatting floats to nine decimal places."""
    rows = rows.collect() if hasattr(rows, "collect") else rows
    return Counter(
        tuple(f"{value:.9f}" if isinstance(value, float) else value for value in row)
        for row in rows
    )


def collect_as_dict(rows, key_col, value_col):
    """Collect two DataFrame columns into a dict mapping ``key_col`` to ``value_col``."""
    return dict(rows.select(key_col, value_col).collect())


def run_sql(sql, data_dir):
    """Run a DuckDB query over a data directory and return its column names and rows."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        result = conn.sql(sql)
        return list(result.columns), result.fetchall()


def get_physical_plan(rows):
    """Return the physical plan as text. After an action, this is the final executed plan."""
    return (
        rows._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def max_partition_share(rows):
    """Return the fraction of rows in the largest output partition."""
    partition_counts = Counter(
        row.task for row in rows.withColumn("task", F.spark_partition_id()).collect()
    )
    return max(partition_counts.values()) / partition_counts.total()


def simulate_executor_loss(spark):
    """Discard shuffle outputs and cached RDD blocks to simulate losing every executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs().keySet().toArray():
        spark_env.blockManager().master().removeRdd(rdd_id, True)


@contextmanager
def session_settings(spark, settings):
    """Override Spark SQL settings inside a ``with`` block and restore them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
