"""Rebuild each title's lists from the cross product in the fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.text import LIST_SEPARATOR
from reelmart.model import FACTS, LIST_DIMENSIONS, TITLES, Dimension, Star
from reelmart.operators.joins import lookup_join
from reelmart.operators.numbering import RowOrder
from reelmart.sources.csv_exports import HEADER


def build_bridge_tables(facts: DataFrame) -> Star:
    """Build one bridge table per list dimension, with each title's distinct members in their original order."""
    row_order = RowOrder(facts, "id")

    def build_bridge(dimension: Dimension) -> DataFrame:
        links = _links(facts, dimension, F.count("*").alias("fact_rows"))
        numbered = row_order.number(links, "list_pos", within=["show_id"])
        return numbered.select(
            "show_id", dimension.key, F.col("list_pos").cast("int"), "fact_rows"
        )

    return {dimension: build_bridge(dimension) for dimension in LIST_DIMENSIONS}


def flatten_catalog(star: Star) -> DataFrame:
    """Denormalize the star to one record per title: ``show_id`` followed by the export's header columns.

    Names are deduplicated before they are collected, so the memory a task needs for a title is
    bounded by the size of its output value.
    """
    records = star[TITLES]
    for dimension in LIST_DIMENSIONS:
        names = star[dimension].select(
            dimension.key, F.col(dimension.name_column).alias("name")
        )
        links = _links(star[FACTS], dimension)
        ordered_names = F.sort_array(F.collect_list(F.struct("id", "name")))["name"]
        name_lists = (
            lookup_join(
                links, names.filter(F.col("name") != ""), dimension.key, "inner"
            )
            .groupBy("show_id", "name")
            .agg(F.min("id").alias("id"))
            .groupBy("show_id")
            .agg(
                F.array_join(ordered_names, LIST_SEPARATOR).alias(dimension.list_column)
            )
        )
        records = records.join(name_lists, "show_id", "left")
    return with_header_names(records, "show_id")


def with_header_names(records: DataFrame, key: str) -> DataFrame:
    """Select the key and the export columns, renamed and ordered to match the CSV header."""
    return records.select(
        key, *(F.col(column).alias(name) for name, column in HEADER.items())
    )


def _links(facts: DataFrame, dimension: Dimension, *aggregations: Column) -> DataFrame:
    """Return the distinct (title, member) pairs, each with its lowest fact ``id``."""
    non_null_facts = facts.filter(F.isnotnull("show_id") & F.isnotnull(dimension.key))
    return non_null_facts.groupBy("show_id", dimension.key).agg(
        F.min("id").alias("id"), *aggregations
    )
