"""Derive dimension and fact rows from flat catalog records."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.dates import parse_date
from reelmart.functions.text import first_name, last_name, split_list
from reelmart.model import (
    ACTORS,
    COUNTRIES,
    FACTS,
    GENRES,
    LIST_DIMENSIONS,
    TITLES,
    Dimension,
    Star,
)
from reelmart.operators.joins import lookup_join
from reelmart.operators.lists import explode_list
from reelmart.operators.numbering import RowOrder, next_key
from reelmart.plans.loading.matching import build_name_lookup
from reelmart.session import get_shuffle_partitions

# Credits are partitioned in blocks that expand to about this many facts. This keeps a typical title in
# one file, where partial aggregation reduces it before later shuffles, and splits a very large one.
_FACTS_PER_BLOCK = 1024


class CatalogExport:
    """Catalog records ordered by one or two integer columns that uniquely identify them.

    Surrogate keys depend only on that order, so the same records always produce the same tables.
    """

    def __init__(
        self, records: DataFrame, order_cols: Sequence[str] = ("row_ord",)
    ) -> None:
        self.records = records
        self._order = RowOrder(records, *order_cols)

    def offsets(self) -> DataFrame:
        """Return the records with the running counts ``titles_before`` and ``facts_before``."""
        fact_count = math.prod(
            list_length(dimension).cast("bigint") for dimension in LIST_DIMENSIONS
        )
        return self._order.sums_before(
            self.records, {"titles_before": F.lit(1), "facts_before": fact_count}
        )

    def titles(self, first_id: int = 0) -> DataFrame:
        """Return one typed title row per record, including duplicates, numbered from ``first_id``."""
        numbered = self._order.number(self.records, TITLES.key, first_id)
        return with_typed_date(numbered).select(*TITLES.columns)

    def new_members(
        self,
        dimension: Dimension,
        existing: DataFrame | None = None,
        first_id: int | None = None,
    ) -> DataFrame:
        """Return dimension rows for list entries missing from ``existing``, keyed in first-seen order.

        Keys start at ``first_id``. By default they continue from the existing keys, or start at 1.
        """
        name_col = dimension.name_column
        members = get_first_occurrences(self.records, dimension, self._order.columns)
        if existing is not None:
            existing_names = existing.select(name_col).distinct()
            members = lookup_join(
                members, existing_names, name_col, "left_anti", match_nulls=True
            )
        if first_id is None:
            first_id = next_key(existing, dimension.key, 1)
        members = self._order.number(
            members, dimension.key, first_id, then_by=["entry_pos"]
        )
        members = members.select(dimension.key, name_col)
        return with_name_parts(members) if dimension is ACTORS else members

    def facts(
        self,
        dimensions: Star,
        first_show_id: int | None = 0,
        first_id: int = 0,
        *,
        match_on_title: bool = False,
    ) -> DataFrame:
        """Return one fact per record, genre, country and cast entry, numbered in that order.

        Foreign keys are looked up in ``dimensions``; a null entry gets a null key. A fact references its
        own record's title or, with ``match_on_title``, the last title with the same text. Title keys
        start at ``first_show_id``; if it is ``None``, the records must already have a ``show_id``.

        Ids are computed from list positions, so no sort is needed to number the facts. The cast is
        resolved first so that its large join runs before genres and countries fan out the rows.
        """
        show_id = (
            F.col("show_id")
            if first_show_id is None
            else F.col("titles_before") + first_show_id
        )
        records = self.offsets().select(
            (F.col("facts_before") + first_id).alias("id"),
            show_id.alias("show_id"),
            F.lit(1).cast("bigint").alias("stride"),
            "facts_before",
            "title",
            *(dimension.list_column for dimension in LIST_DIMENSIONS),
        )
        if match_on_title:
            records = lookup_join(
                records.drop("show_id"),
                build_name_lookup(dimensions[TITLES], TITLES),
                "title",
            )
        credits = _repartition_credits(
            _explode_dimension_keys(records, ACTORS, dimensions)
        )
        country_credits = _explode_dimension_keys(
            credits, COUNTRIES, dimensions
        ).filter(F.col("entry_pos") % F.col("shares") == F.col("share"))
        return _explode_dimension_keys(country_credits, GENRES, dimensions).select(
            *FACTS.columns
        )


def _repartition_credits(credits: DataFrame) -> DataFrame:
    """Repartition credits to balance the number of facts that each task will produce.

    A credit whose fan-out exceeds one block is replicated, and each copy handles one ``share`` of the countries.
    """
    fan_out = list_length(GENRES).cast("bigint") * list_length(COUNTRIES)
    num_splits = F.least(
        F.ceil(F.col("fan_out") / _FACTS_PER_BLOCK), list_length(COUNTRIES)
    )
    fact_offset = F.col("facts_before") + (
        F.col("entry_pos") + F.col("share") / F.col("shares")
    ) * F.col("fan_out")
    return (
        credits.withColumn("fan_out", fan_out)
        .withColumn("shares", num_splits)
        .withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
        # An explicit partition count stops AQE from coalescing blocks based on their size before fan-out.
        .repartition(
            get_shuffle_partitions(credits.sparkSession),
            F.floor(fact_offset / _FACTS_PER_BLOCK),
        )
    )


def _explode_dimension_keys(
    df: DataFrame, dimension: Dimension, dimensions: Star
) -> DataFrame:
    """Explode a dimension's list column and look up each entry's key, spacing fact ids ``stride`` apart."""
    name_col = dimension.name_column
    with_length = df.withColumn("length", list_length(dimension)).drop("entry_pos")
    entries = explode_list(
        with_length, dimension.list_column, "entry_pos", name_col
    ).withColumns(
        {
            "id": F.col("id") + F.col("entry_pos") * F.col("stride"),
            "stride": F.col("stride") * F.col("length"),
        }
    )
    return lookup_join(
        entries, build_name_lookup(dimensions[dimension], dimension), name_col
    )


def list_length(dimension: Dimension) -> Column:
    """Return the number of entries in a dimension's list column. A null list counts as one entry."""
    return F.size(split_list(dimension.list_column))


def explode_member_entries(
    records: DataFrame, dimension: Dimension, order_cols: Sequence[str] = ("row_ord",)
) -> DataFrame:
    """Explode a dimension's list column into one row per entry, stored in the dimension's name column.

    A null list maps to a null name or, for actors, to an empty string.
    """
    list_col = dimension.list_column
    name_col = dimension.name_column
    entries = explode_list(
        records.select(*order_cols, list_col), list_col, "entry_pos", name_col
    )
    return entries.fillna({name_col: ""}) if dimension is ACTORS else entries


def get_first_occurrences(
    records: DataFrame, dimension: Dimension, order_cols: Sequence[str] = ("row_ord",)
) -> DataFrame:
    """Return each distinct member with the record and list position of its first occurrence."""
    return (
        explode_member_entries(records, dimension, order_cols)
        .groupBy(dimension.name_column)
        .agg(F.min(F.struct(*order_cols, "entry_pos")).alias("first"))
        .select(dimension.name_column, "first.*")
    )


def with_typed_date(records: DataFrame) -> DataFrame:
    """Parse ``date_added`` as a date. Unparseable values become null."""
    return records.withColumn("date_added", parse_date("date_added"))


def with_name_parts(actors: DataFrame) -> DataFrame:
    """Derive ``first_name`` and ``last_name`` from ``full_name``."""
    return actors.withColumns(
        {"first_name": first_name("full_name"), "last_name": last_name("full_name")}
    )
