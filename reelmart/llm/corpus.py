"""Schemas and helpers for the input tables of the corpus jobs."""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.sources.folders import Folder

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir`` using its predefined schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(
        (Folder(spark, data_dir) / f"{name}.parquet").path
    )


def compute_content_hash(*dfs: DataFrame) -> str:
    """Hash the DataFrames so reruns can detect changes. Duplicate rows affect the hash; row order does not."""
    aggregates = []
    for df in dfs:
        # xxhash64 skips nulls, so also hash a null indicator for each column.
        row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
        aggregates += df.agg(
            F.count("*"), F.sum(row_hash.cast("decimal(28, 0)"))
        ).first()
    return sha256(" ".join(map(str, aggregates)).encode()).hexdigest()[:16]


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a newly read DataFrame to the default parallelism if it has fewer partitions than that."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether a row belongs to ``fold``. Folds are assigned deterministically by the CRC-32 of ``doc_id``."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
