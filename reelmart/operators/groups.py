"""Per-group operations that avoid shuffling all of a group's rows to a single task."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.operators.joins import lookup_join


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def distinct_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct combinations of ``keys``, excluding any that contain a null."""
    for key in keys:
        df = df.filter(F.isnotnull(key))
    return df.select(*keys).distinct()


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the row that sorts last by ``order_by`` for each key, plus any ``aggregates`` of its group.

    Nulls sort first and null keys form a group. Each task shuffles only one candidate per key.
    """
    value_columns = [column for column in df.columns if column not in keys]
    latest = F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("_latest")
    return (
        df.groupBy(*keys)
        .agg(latest, *aggregates)
        .select("*", "_latest.*")
        .drop("_latest")
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, numbered from 1 in the ``place`` column.

    For ``k`` up to 1,000, Spark also applies the limit before the shuffle, so a skewed group shuffles
    at most ``k`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row, equivalent to a window partitioned by ``keys``.

    A window would sort the entire group in one task, so this aggregates first and joins the results back.
    """
    return lookup_join(df, df.groupBy(*keys).agg(*aggregates), keys, match_nulls=True)


def find_duplicate_rows(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return all rows with duplicate keys, adding ``group_size`` and any extra ``aggregates``."""
    groups = df.groupBy(*keys).agg(*aggregates, F.count("*").alias("group_size"))
    return lookup_join(
        df, groups.filter(F.col("group_size") > 1), keys, "inner", match_nulls=True
    )
