"""Deduplication and change detection for titles that are resent, revised or already stored."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.model import TITLES
from reelmart.operators.groups import latest_per_key
from reelmart.operators.joins import lookup_join
from reelmart.operators.lists import explode_list
from reelmart.operators.numbering import RowOrder, next_key
from reelmart.plans.loading.export import with_typed_date
from reelmart.sources.scratch import materialize

# Join key between records and stored titles. Matching is null-safe, but ``title`` must not be null.
NATURAL_KEY = ("title", "title_type", "release_year")
# Sort order for the versions of a supplier id. A late-arriving record does not supersede a newer export.
VERSION_ORDER = ("exported_at", "row_ord")

_UPDATABLE_COLUMNS = ("director", "rating", "duration", "date_added", "description")


def current_records(records: DataFrame) -> DataFrame:
    """Return the latest version per ``source_id``, with the number of ``versions``.

    A record without a ``source_id`` is the only version of its title.
    """
    has_id = F.isnotnull("source_id")
    version_count = F.count("*").alias("versions")
    keyed = latest_per_key(
        records.filter(has_id), ["source_id"], VERSION_ORDER, version_count
    )
    unkeyed = records.filter(~has_id).withColumn("versions", F.lit(1).cast("bigint"))
    return unkeyed.unionByName(keyed)


def match_latest_records(
    records: DataFrame, titles: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return the latest record per natural key, with ``extra_columns`` and its existing ``show_id``, if any."""
    latest_records = _deduplicate_by_natural_key(
        records, *_UPDATABLE_COLUMNS, *extra_columns
    )
    return materialize(
        lookup_join(
            latest_records, _get_latest_title_ids(titles), NATURAL_KEY, match_nulls=True
        )
    )


def detect_title_changes(records: DataFrame, titles: DataFrame) -> DataFrame:
    """Return the title rows that an export changes or adds, with ``outcome`` set to updated or inserted."""
    incoming = with_typed_date(match_latest_records(records, titles))

    existing = titles.select("show_id", F.struct(*_UPDATABLE_COLUMNS).alias("stored"))
    updated = existing.join(incoming, "show_id").filter(
        ~F.struct(*_UPDATABLE_COLUMNS).eqNullSafe(F.col("stored"))
    )

    unmatched = incoming.filter(F.isnull("show_id")).drop("show_id")
    inserted = RowOrder(unmatched, "row_ord").number(
        unmatched, "show_id", next_key(titles, "show_id", 0)
    )

    return updated.select(
        *TITLES.columns, F.lit("updated").alias("outcome")
    ).unionByName(inserted.select(*TITLES.columns, F.lit("inserted").alias("outcome")))


def diff_casts(
    records: DataFrame, titles: DataFrame, facts: DataFrame, actors: DataFrame
) -> DataFrame:
    """Return the names that an export has ``added`` to or ``removed`` from the casts of stored titles."""
    latest_records = _deduplicate_by_natural_key(records, "cast_names")
    matched = lookup_join(
        latest_records,
        _get_latest_title_ids(titles),
        NATURAL_KEY,
        "inner",
        match_nulls=True,
    )
    matched = materialize(matched.select("show_id", "cast_names"))

    new_cast = explode_list(matched, "cast_names", "entry_pos", "full_name")
    credits = lookup_join(
        facts.select("show_id", "actor_id"), matched, "show_id", "left_semi"
    ).distinct()
    old_cast = lookup_join(credits, actors, "actor_id", "inner")

    def tag_cast(cast: DataFrame, is_new: bool) -> DataFrame:
        named_cast = cast.filter(F.col("full_name") != "")
        return named_cast.select("show_id", "full_name", F.lit(is_new).alias("is_new"))

    change_type = F.when(F.every("is_new"), "added").when(~F.some("is_new"), "removed")
    return (
        tag_cast(new_cast, True)
        .unionByName(tag_cast(old_cast, False))
        .groupBy("show_id", "full_name")
        .agg(change_type.alias("difference"))
        .filter(F.isnotnull("difference"))
    )


def has_natural_key() -> Column:
    """Return a predicate for rows that can be matched, i.e. those with a non-null ``title``."""
    return F.isnotnull("title")


def find_untitled_records(records: DataFrame) -> DataFrame:
    """Return the records that cannot be matched because ``title`` is null, with a ``reason`` column."""
    return records.filter(~has_natural_key()).withColumn("reason", F.lit("no_title"))


def _deduplicate_by_natural_key(records: DataFrame, *extra_columns: str) -> DataFrame:
    keyed = records.filter(has_natural_key()).select(
        "row_ord", *NATURAL_KEY, *extra_columns
    )
    return latest_per_key(keyed, NATURAL_KEY, ["row_ord"])


def _get_latest_title_ids(titles: DataFrame) -> DataFrame:
    return (
        titles.filter(has_natural_key())
        .groupBy(*NATURAL_KEY)
        .agg(F.max("show_id").alias("show_id"))
    )
