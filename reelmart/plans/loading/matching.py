"""Dimension lookups that match the text in catalog records to stored rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.model import DIMENSIONS, LIST_DIMENSIONS, TITLES, Dimension, Star
from reelmart.operators.groups import union_all
from reelmart.operators.joins import lookup_join
from reelmart.operators.lists import explode_list


def build_name_lookup(
    members: DataFrame, dimension: Dimension, *aggregations: Column
) -> DataFrame:
    """Return one key per name. Duplicate names resolve to the highest key, so joins do not fan out."""
    max_key = F.max(dimension.key).alias(dimension.key)
    return members.groupBy(dimension.name_column).agg(max_key, *aggregations)


def resolve_entries(records: DataFrame, dimensions: Star) -> DataFrame:
    """Return one row per list entry of each record, with its dimension key, or null if unmatched."""

    def resolve_dimension(dimension: Dimension) -> DataFrame:
        list_column = dimension.list_column
        name_column = dimension.name_column
        entries = explode_list(
            records.select("row_ord", list_column),
            list_column,
            "entry_pos",
            name_column,
        )
        return lookup_join(
            entries, build_name_lookup(dimensions[dimension], dimension), name_column
        ).select(
            "row_ord",
            F.lit(list_column).alias("list_name"),
            "entry_pos",
            F.col(name_column).alias("entry"),
            F.col(dimension.key).alias("member_id"),
        )

    return union_all(map(resolve_dimension, LIST_DIMENSIONS))


def match_titles(records: DataFrame, titles: DataFrame) -> DataFrame:
    """Match each record to the latest stored title with the same text, and count the candidates."""
    title_lookup = build_name_lookup(titles, TITLES, F.count("*").alias("candidates"))
    return lookup_join(
        records.select("row_ord", "title"), title_lookup, "title"
    ).fillna({"candidates": 0})


def with_member_names(
    facts: DataFrame, dimensions: Star, how: str = "left"
) -> DataFrame:
    """Add the member name for each foreign key in the facts, in the order of the key columns."""
    dimensions_by_key = {dimension.key: dimension for dimension in DIMENSIONS}
    for dimension in [
        dimensions_by_key[column]
        for column in facts.columns
        if column in dimensions_by_key
    ]:
        names = dimensions[dimension].select(dimension.key, dimension.name_column)
        facts = lookup_join(facts, names, dimension.key, how)
    return facts
