"""Reporting jobs that query the stored star schema."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.model import ACTORS, FACTS, FEMALE, FILM, TITLES, TV_SHOW
from reelmart.plans.reports import (
    answers,
    casting,
    costars,
    estimates,
    growth,
    names,
    timing,
)
from reelmart.plans.reports.costars import ANCHOR, CostarQuestion
from reelmart.sources.tables import DataFolder
from reelmart.sources.warehouse import Warehouse


def answer_catalog_questions(
    spark: SparkSession,
    data_dir: str,
    anchor: str = ANCHOR,
    gender: str = FEMALE,
    film_type: str = FILM,
    show_type: str = TV_SHOW,
) -> DataFrame:
    """Answer the five standard catalog questions in one run."""
    star = DataFolder(spark, data_dir).tables(TITLES, ACTORS, FACTS)
    return answers.standing_answers(
        star, CostarQuestion(anchor, gender), film_type, show_type
    )


def top_first_name(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Find the most common first name among actors."""
    return names.commonest_first_names(DataFolder(spark, data_dir).actors, k)


def top_first_names_by_gender(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Rank the most common first names for each gender label."""
    return names.first_names_by_gender(DataFolder(spark, data_dir).actors, k)


def longest_release_gap(
    spark: SparkSession, data_dir: str, title_type: str = FILM, k: int = 1
) -> DataFrame:
    """Find the film with the longest gap in years from release to date added."""
    return timing.longest_gaps_first(
        DataFolder(spark, data_dir).titles, title_type
    ).limit(k)


def longest_gaps_per_genre(
    spark: SparkSession, data_dir: str, title_type: str = FILM, k: int = 10
) -> DataFrame:
    """Rank the films in each genre with the longest gaps from release to date added."""
    data = DataFolder(spark, data_dir)
    return timing.longest_gaps_by_genre(
        data.titles, data.facts, data.genres, title_type, k
    )


def busiest_month(spark: SparkSession, data_dir: str, k: int = 1) -> DataFrame:
    """Find the month of the year in which the most titles were added."""
    return timing.months_by_additions(DataFolder(spark, data_dir).titles).limit(k)


def monthly_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly growth in film and TV show counts."""
    return timing.monthly_series(DataFolder(spark, data_dir).titles)


def tv_growth_series(
    spark: SparkSession, data_dir: str, title_type: str = TV_SHOW
) -> DataFrame:
    """Compute the year-over-year change in TV shows for every release year."""
    return growth.growth_series(DataFolder(spark, data_dir).titles, title_type)


def peak_tv_growth(
    spark: SparkSession, data_dir: str, title_type: str = TV_SHOW
) -> DataFrame:
    """Find the release year with the highest growth in TV shows, as an integer percentage."""
    return growth.peak_in_whole_percent(DataFolder(spark, data_dir).titles, title_type)


def exact_peak_tv_growth(
    spark: SparkSession, data_dir: str, title_type: str = TV_SHOW
) -> DataFrame:
    """Find the release year with the highest growth in TV shows, to two decimal places."""
    return growth.exact_peak(DataFolder(spark, data_dir).titles, title_type)


def genre_growth_by_year(
    spark: SparkSession, data_dir: str, title_type: str = TV_SHOW
) -> DataFrame:
    """Compute the year-over-year growth in TV shows within each genre."""
    data = DataFolder(spark, data_dir)
    return growth.growth_by_genre(data.titles, data.facts, data.genres, title_type)


def repeat_costars(
    spark: SparkSession,
    data_dir: str,
    anchor: str = ANCHOR,
    gender: str = FEMALE,
    more_than: int = 1,
) -> DataFrame:
    """List actresses who appear with a given actor in more than one title."""
    data = DataFolder(spark, data_dir)
    question = CostarQuestion(anchor, gender, more_than)
    return costars.repeat_costars(data.facts, data.actors, question)


def ensemble_costars(
    spark: SparkSession,
    data_dir: str,
    anchor: str = ANCHOR,
    gender: str = FEMALE,
    more_than: int = 1,
) -> DataFrame:
    """List a given actor's female co-stars in titles with more than one actress fact row."""
    data = DataFolder(spark, data_dir)
    question = CostarQuestion(anchor, gender, more_than)
    return costars.ensemble_costars(data.facts, data.actors, question)


def genre_country_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct titles and actors by genre and country, without double counting in subtotals."""
    return casting.build_genre_country_cube(DataFolder(spark, data_dir).facts)


def cast_gender_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of credits labelled female by genre and release year."""
    data = DataFolder(spark, data_dir)
    return casting.compute_gender_share(data.facts, data.titles, data.actors)


def actor_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each actor's career: title count, active years, longest gap and main genre."""
    data = DataFolder(spark, data_dir)
    return casting.summarize_careers(data.facts, data.titles, data.actors)


def top_actors_per_country(
    spark: SparkSession, data_dir: str, k: int = 10
) -> DataFrame:
    """Rank the actors with the most titles in each country."""
    data = DataFolder(spark, data_dir)
    return casting.rank_actors_by_country(data.facts, data.actors, data.countries, k)


def director_actor_pairs(
    spark: SparkSession, data_dir: str, more_than: int = 1
) -> DataFrame:
    """Find directors and actors who work together repeatedly."""
    data = DataFolder(spark, data_dir)
    return casting.find_director_partnerships(
        data.facts, data.titles, data.actors, more_than
    )


def approx_distinct_actors(
    spark: SparkSession, data_dir: str, target: str | None = None, load: str = "first"
) -> DataFrame:
    """Estimate distinct actors per genre and country across all loads sketched so far.

    Only facts above the target's id high-water mark are sketched, so the input may be an append-only
    table or just the new facts. Facts with an independent id sequence need a different ``load`` name.
    """
    sketches = estimates.sketch_new_facts(
        DataFolder(spark, data_dir).facts, Warehouse(spark, target), load
    )
    return estimates.estimate_actors(sketches)


def approx_release_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and upper percentiles of the gap from release to date added."""
    return estimates.compute_gap_quantiles(DataFolder(spark, data_dir).titles)


def approx_frequent_first_names(
    spark: SparkSession, data_dir: str, share: float = 0.002
) -> DataFrame:
    """Find the most frequent first names in the new export's credits, without building a dimension."""
    return estimates.find_frequent_first_names(
        DataFolder(spark, data_dir).records, share
    )
