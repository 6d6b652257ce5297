"""Explode delimited list columns into rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.text import split_list


def explode_list(
    df: DataFrame, list_col: str, position_col: str, entry_col: str
) -> DataFrame:
    """Explode a list column into one row per entry, with its zero-based position.

    No rows are dropped: a null list yields one null entry at position 0.
    """
    other_cols = [column for column in df.columns if column != list_col]
    return df.select(
        *other_cols, F.posexplode(split_list(list_col)).alias(position_col, entry_col)
    )
