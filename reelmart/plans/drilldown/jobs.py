"""Read-only jobs that expose an intermediate step of a larger job, or the ranking behind a report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.dates import parse_date, release_gap
from reelmart.functions.rules import any_null
from reelmart.model import ACTORS, FEMALE, FILM, LIST_DIMENSIONS, STAR_TABLES, TITLES
from reelmart.operators.joins import lookup_join
from reelmart.operators.lists import explode_list
from reelmart.plans.labelling import fetching, labels
from reelmart.plans.loading import export, flatten, matching
from reelmart.plans.quality.audits import is_invalid
from reelmart.plans.reports import costars, timing
from reelmart.plans.reports.costars import ANCHOR, CostarQuestion
from reelmart.sources.tables import DataFolder


def stored_table(
    spark: SparkSession, data_dir: str, table: str = TITLES.name
) -> DataFrame:
    """Read a full table from the star schema, such as ``dim_title`` or ``fact_title``."""
    return DataFolder(spark, data_dir).table(
        {spec.name: spec for spec in STAR_TABLES}[table]
    )


def named_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the title, actor, genre and country names of every fact that has all four."""
    data = DataFolder(spark, data_dir)
    return matching.with_member_names(data.facts, data.star, "inner")


def records_as_delivered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the columns of the new export that a load uses, under their source header names."""
    return flatten.with_header_names(DataFolder(spark, data_dir).records, "row_ord")


def record_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show each new record's raw date string alongside its parsed date."""
    records = DataFolder(spark, data_dir).records
    return records.select(
        "row_ord", "date_added", parse_date("date_added").alias("parsed_date")
    )


def record_list_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the lengths of each new record's three lists, whose product is its fact count."""
    lengths = [
        export.list_length(dim).alias(f"{dim.kind}_entries") for dim in LIST_DIMENSIONS
    ]
    return DataFolder(spark, data_dir).records.select("row_ord", *lengths)


def record_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each new record to the title key and first fact id that an initial load assigns it."""
    offsets = export.CatalogExport(DataFolder(spark, data_dir).records).offsets()
    return offsets.select("row_ord", "titles_before", "facts_before").toDF(
        "row_ord", "show_id", "first_id"
    )


def cast_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each new record's cast into one row per entry. A missing cast yields one null entry."""
    casts = DataFolder(spark, data_dir).records.select("row_ord", "cast_names")
    return explode_list(casts, "cast_names", "entry_pos", "entry")


def first_cast_appearances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the first occurrence of each cast name in the new export, which determines its key."""
    return export.get_first_occurrences(DataFolder(spark, data_dir).records, ACTORS)


def new_actors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the actors that the new export would insert, before their gender is populated."""
    data = DataFolder(spark, data_dir)
    return labels.with_gender_column(
        export.CatalogExport(data.records).new_members(ACTORS, data.actors)
    )


def known_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct actor names that will exist once the new export is loaded."""
    data = DataFolder(spark, data_dir)
    incoming = export.explode_member_entries(data.records, ACTORS)
    return (
        data.actors.select("full_name").union(incoming.select("full_name")).distinct()
    )


def incomplete_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the new records with a null in any title column that the audits require."""
    records = DataFolder(spark, data_dir).records
    return records.filter(any_null(TITLES.required)).select("row_ord", *TITLES.required)


def records_with_invalid_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the new records whose duration the audits would flag."""
    records = DataFolder(spark, data_dir).records
    return records.filter(is_invalid("duration")).select(
        "row_ord", "source_id", "duration"
    )


def records_with_invalid_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the new records whose rating the audits would flag."""
    records = DataFolder(spark, data_dir).records
    return records.filter(is_invalid("rating")).select("row_ord", "source_id", "rating")


def unasked_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lookup keys of stored actors that have no entry in the reply log."""
    data = DataFolder(spark, data_dir)
    return fetching.find_uncached_keys(
        fetching.get_distinct_lookup_keys(data.actors), data.replies
    )


def title_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the year and month in which each title was added, and the years since its release."""
    return DataFolder(spark, data_dir).titles.select(
        "show_id",
        F.year("date_added").alias("year_added"),
        F.month("date_added").alias("month_added"),
        release_gap().alias("time_interval"),
    )


def film_release_gaps(
    spark: SparkSession, data_dir: str, title_type: str = FILM
) -> DataFrame:
    """List the films that have both a release year and a date added, with the gap in years."""
    return timing.release_gaps(DataFolder(spark, data_dir).titles, title_type)


def films_by_release_gap(
    spark: SparkSession, data_dir: str, title_type: str = FILM
) -> DataFrame:
    """Rank all films by the gap between release and date added, longest first."""
    return timing.longest_gaps_first(DataFolder(spark, data_dir).titles, title_type)


def longest_gap_by_type_and_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the longest gap between release and date added for each type and rating."""
    grouped = DataFolder(spark, data_dir).titles.groupBy("title_type", "rating")
    return grouped.agg(F.max(release_gap()).alias("time_interval"))


def additions_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the titles added per calendar month, to compare the busiest month with the rest."""
    return timing.months_by_additions(DataFolder(spark, data_dir).titles)


def busiest_month_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the month with the most additions in each year. Ties go to the earliest month."""
    dated_titles = DataFolder(spark, data_dir).titles.filter(F.isnotnull("date_added"))
    busiest_month = F.mode(F.month("date_added"), deterministic=True)
    return dated_titles.groupBy(F.year("date_added").alias("year_added")).agg(
        busiest_month.alias("month")
    )


def first_anchor(spark: SparkSession, data_dir: str, anchor: str = ANCHOR) -> DataFrame:
    """Show which stored actor a given name resolves to in the standard reports."""
    return costars.first_anchor(
        DataFolder(spark, data_dir).actors, CostarQuestion(anchor)
    )


def costar_candidates(
    spark: SparkSession, data_dir: str, anchor: str = ANCHOR, gender: str = FEMALE
) -> DataFrame:
    """List the actors whose gender label and name make them eligible as a given actor's co-stars."""
    return costars.candidates(
        DataFolder(spark, data_dir).actors, CostarQuestion(anchor, gender)
    )


def anchor_title_facts(
    spark: SparkSession, data_dir: str, anchor: str = ANCHOR
) -> DataFrame:
    """List all facts for the titles that a given actor appears in."""
    data = DataFolder(spark, data_dir)
    titles = costars.titles_of(
        data.facts, data.actors.filter(CostarQuestion(anchor).is_anchor())
    )
    return lookup_join(data.facts, titles, "show_id", "left_semi")


def recurring_actors(
    spark: SparkSession, data_dir: str, more_than: int = 1
) -> DataFrame:
    """List the actors whose title count exceeds ``more_than``. Only recurring actors can be repeat co-stars."""
    actor_facts = DataFolder(spark, data_dir).facts.filter(F.isnotnull("actor_id"))
    title_counts = actor_facts.groupBy("actor_id").agg(
        F.count_distinct("show_id").alias("titles")
    )
    return title_counts.filter(F.col("titles") > more_than)
