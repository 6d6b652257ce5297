"""Join helpers for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from reelmart.session import get_shuffle_partitions


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup_df`` on key columns with the same names.

    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. Spark broadcasts ``lookup_df`` if it
    is small enough. Otherwise adaptive query execution (AQE) splits skewed partitions, but only if
    the join does not share a shuffle with an upstream or downstream aggregation. To prevent shuffle
    reuse, the join condition uses expressions that no aggregation groups by: null-safe equality or,
    for plain integer keys, the bitwise complement, which preserves Spark's integer fast paths.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_aliases = {key: f"_looked_up_{key}" for key in keys}
    conditions = []
    for key, alias in key_aliases.items():
        if not match_nulls:
            lookup_df = lookup_df.filter(F.isnotnull(key))
        if match_nulls or not isinstance(df.schema[key].dataType, IntegralType):
            conditions.append(F.col(key).eqNullSafe(F.col(alias)))
        else:
            conditions.append(F.bitwise_not(key) == F.bitwise_not(alias))
    return df.join(lookup_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def flag_matches(
    df: DataFrame, lookup_df: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` marking rows whose key is in ``lookup_df``, which must have unique keys."""
    joined = lookup_join(df, lookup_df.select(key, F.lit(True).alias(flag_col)), key)
    return joined.withColumn(flag_col, F.isnotnull(flag_col))


def filter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: str, max_literals: int = 1000
) -> DataFrame:
    """Return the rows whose key is in ``keys_df``, which is expected, but not required, to be small.

    Spark cannot predict that a filter is highly selective, and would shuffle all of ``df`` before
    finding out. Up to ``max_literals`` keys are pushed down as a scan filter; larger sets use a semi join.
    """
    keys = [row[key] for row in keys_df.select(key).head(max_literals + 1)]
    if len(keys) > max_literals:
        return lookup_join(df, keys_df.select(key), key, "left_semi")
    return df.filter(F.col(key).isin(keys))


def filter_by_batch_keys(existing: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the existing rows whose key occurs in ``batch``.

    The batch's key range is pushed down to the scan, so a batch of new keys reads very little
    of a large table.
    """
    min_key, max_key = batch.agg(F.min(key), F.max(key)).first()
    in_range = existing.filter(F.col(key).between(F.lit(min_key), F.lit(max_key)))
    return lookup_join(in_range, batch.select(key).distinct(), key, "left_semi")


def update_by_key(df: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Overwrite columns of matching rows with the values in ``updates``, including nulls.

    ``updates`` must have one row per key. Columns missing from ``df`` are added and are null for
    unmatched rows. Updates for unknown keys are ignored.
    """
    columns = [column for column in updates.columns if column != key]
    joined = lookup_join(
        df, updates.select(key, F.struct(*columns).alias("_update")), key
    )

    def apply_update(column: str) -> Column:
        old_value = F.col(column) if column in df.columns else None
        return F.when(F.isnotnull("_update"), F.col("_update")[column]).otherwise(
            old_value
        )

    return joined.withColumns(
        {column: apply_update(column) for column in columns}
    ).drop("_update")


def tiled_join(
    left: DataFrame, right: DataFrame, key: str, tile_rows: int = 256
) -> DataFrame:
    """Inner-join two DataFrames on a key that may be skewed on both sides.

    The cost of a hot key is the product of its row counts, which AQE cannot detect from input size.
    Each side of a hot key is salted into hash buckets of about ``tile_rows`` rows, and each pair of
    buckets (a tile) gets its own join key. Both inputs are read twice.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    tagged_keys = left.select(key, F.lit(True).alias("_is_left")).unionByName(
        right.select(key, F.lit(False).alias("_is_left"))
    )
    hot_keys = (
        tagged_keys.groupBy(key)
        .agg(
            F.ceil(F.count_if("_is_left") / tile_rows).alias("_left"),
            F.ceil(F.count_if(~F.col("_is_left")) / tile_rows).alias("_right"),
        )
        .filter(F.greatest("_left", "_right") > 1)
    )
    join_keys = [key, "_left_part", "_right_part"]

    def add_salt(df: DataFrame, side: str, other_side: str) -> DataFrame:
        salt = F.pmod(F.xxhash64(*df.columns), F.greatest(side, F.lit(1)))
        other_salts = F.sequence(F.lit(0), F.greatest(other_side, F.lit(1)) - 1)
        salted = lookup_join(df, hot_keys, key).select(
            *df.columns,
            salt.alias(f"{side}_part"),
            F.explode(other_salts).alias(f"{other_side}_part"),
        )
        # An explicit partition count stops AQE from coalescing tiles based on their small input size.
        return salted.repartition(num_partitions, *join_keys).hint("merge")

    joined = add_salt(left, "_left", "_right").join(
        add_salt(right, "_right", "_left"), join_keys
    )
    return joined.drop("_left_part", "_right_part")


def tiled_pairs(
    df: DataFrame, key: str, member_col: str, tile_rows: int = 256
) -> DataFrame:
    """Return each unordered pair of a key's distinct members once, as ``low`` and ``high``.

    This is a self-join version of :func:`tiled_join` that builds only the upper triangle of tiles.
    """
    hot_keys = (
        df.groupBy(key)
        .agg(F.ceil(F.count("*") / tile_rows).alias("_parts"))
        .filter("_parts > 1")
    )
    salt = F.pmod(F.xxhash64(member_col), "_parts")
    salted = (
        lookup_join(df, hot_keys, key).fillna({"_parts": 1}).withColumn("_part", salt)
    )
    join_keys = [key, "_first", "_second"]

    def replicate_side(
        side: str, salt_col: str, other_salt_col: str, other_salts: Column
    ) -> DataFrame:
        tiled = salted.select(key, member_col, "_part", F.explode(other_salts)).toDF(
            key, side, salt_col, other_salt_col
        )
        return tiled.repartition(
            get_shuffle_partitions(df.sparkSession), *join_keys
        ).hint("merge")

    left = replicate_side(
        "_left", "_first", "_second", F.sequence("_part", F.col("_parts") - 1)
    )
    right = replicate_side("_right", "_second", "_first", F.sequence(F.lit(0), "_part"))
    pairs = left.join(right, join_keys).filter(
        (F.col("_first") < F.col("_second")) | (F.col("_left") < F.col("_right"))
    )
    return pairs.select(
        key,
        F.least("_left", "_right").alias("low"),
        F.greatest("_left", "_right").alias("high"),
    )
