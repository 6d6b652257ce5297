"""Casting reports by genre, country, release year and director.

The fact table repeats each credit per genre and country. Every report here first deduplicates on
the keys it needs, which avoids double counting and reduces the join input.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.model import FEMALE, MALE
from reelmart.operators.groups import distinct_keys, top_per_group
from reelmart.operators.joins import lookup_join

# Aggregation levels of the genre-by-country cube, indexed by Spark's grouping id.
_GRAINS = ["genre_country", "genre", "country", "all"]


def build_genre_country_cube(facts: DataFrame) -> DataFrame:
    """Compute exact fact, title and actor counts by genre and country, with all subtotals.

    Titles and actors are counted in separate passes over their distinct key combinations. Counting
    both in one cube would expand every fact into twelve rows before the shuffle.
    """
    cube_keys = ["listed_in_id", "country_id"]

    def count_distinct(key: str, alias: str) -> DataFrame:
        return (
            facts.groupBy(*cube_keys, key)
            .count()
            .cube(*cube_keys)
            .agg(
                F.get(F.lit(_GRAINS), F.grouping_id().cast("int")).alias("grain"),
                F.sum("count").alias("fact_rows"),
                F.count_distinct(key).alias(alias),
            )
        )

    title_counts = count_distinct("show_id", "titles")
    actor_counts = count_distinct("actor_id", "actors").drop("fact_rows")
    cube = lookup_join(
        title_counts, actor_counts, ["grain", *cube_keys], match_nulls=True
    )
    return cube.select("grain", *cube_keys, "fact_rows", "titles", "actors")


def compute_gender_share(
    facts: DataFrame, titles: DataFrame, actors: DataFrame
) -> DataFrame:
    """Count female, male and unlabelled credits per genre and release year, with the female share."""
    credits = lookup_join(
        _get_genre_credits(facts, titles), actors, "actor_id", "inner"
    )
    female_count, male_count = (
        F.count_if(F.col("gender") == label) for label in (FEMALE, MALE)
    )
    return credits.groupBy("listed_in_id", "release_year").agg(
        female_count.alias("female"),
        male_count.alias("male"),
        (F.count("*") - female_count - male_count).alias("unlabelled"),
        F.try_divide(female_count, female_count + male_count).alias("female_share"),
    )


def summarize_careers(
    facts: DataFrame, titles: DataFrame, actors: DataFrame
) -> DataFrame:
    """Return each actor's count of stored titles, first and last year, longest gap and main genre."""
    credits = lookup_join(
        distinct_keys(facts, "show_id", "actor_id"), titles, "show_id", "inner"
    )
    # Pre-aggregation limits the window to one row per actor and year, regardless of credit count.
    previous_year = F.lag("release_year").over(
        Window.partitionBy("actor_id").orderBy("release_year")
    )
    career_spans = (
        credits.groupBy("actor_id", "release_year")
        .agg(F.count("*").alias("titles"))
        .withColumn("pause", F.col("release_year") - previous_year)
        .groupBy("actor_id")
        .agg(
            F.sum("titles").alias("titles"),
            *_year_span(),
            F.max("pause").alias("longest_break")
        )
    )
    main_genre = F.min_by("listed_in_id", F.struct(-F.col("count"), "listed_in_id"))
    actor_genres = (
        _get_genre_credits(facts, titles)
        .groupBy("actor_id", "listed_in_id")
        .count()
        .filter(F.isnotnull("listed_in_id"))
        .groupBy("actor_id")
        .agg(main_genre.alias("main_genre_id"))
    )
    summaries = career_spans.join(actor_genres, "actor_id", "left")
    return (
        actors.select("actor_id", "full_name")
        .join(summaries, "actor_id", "left")
        .fillna({"titles": 0})
    )


def rank_actors_by_country(
    facts: DataFrame, actors: DataFrame, countries: DataFrame, k: int = 10
) -> DataFrame:
    """Return the top ``k`` actors per country by distinct titles, skipping orphan actor and country keys."""
    title_counts = (
        distinct_keys(facts, "country_id", "actor_id", "show_id")
        .groupBy("country_id", "actor_id")
        .agg(F.count("*").alias("titles"))
    )
    with_names = lookup_join(title_counts, actors, "actor_id", "inner")
    top_actors = top_per_group(
        with_names, ["country_id"], [F.desc("titles"), F.asc("actor_id")], k
    )
    return top_actors.join(countries, "country_id").select(
        "country_id", "place", "country", "actor_id", "full_name", "titles"
    )


def find_director_partnerships(
    facts: DataFrame, titles: DataFrame, actors: DataFrame, more_than: int = 1
) -> DataFrame:
    """Return director-actor pairs sharing over ``more_than`` titles. Co-directors count as one director."""
    titles_with_director = titles.filter(F.col("director") != "")
    partnerships = (
        lookup_join(
            distinct_keys(facts, "show_id", "actor_id"),
            titles_with_director,
            "show_id",
            "inner",
        )
        .groupBy("director", "actor_id")
        .agg(F.count("*").alias("shared_titles"), *_year_span())
        .filter(F.col("shared_titles") > more_than)
    )
    return lookup_join(partnerships, actors, "actor_id", "inner").select(
        "director", "actor_id", "full_name", "shared_titles", "first_year", "last_year"
    )


def _get_genre_credits(facts: DataFrame, titles: DataFrame) -> DataFrame:
    """Return distinct credits per genre (including null), inner-joined to titles for the release year."""
    credits = facts.filter(F.isnotnull("actor_id")).select(
        "show_id", "actor_id", "listed_in_id"
    )
    return lookup_join(
        credits.distinct(), titles.select("show_id", "release_year"), "show_id", "inner"
    )


def _year_span() -> tuple[Column, Column]:
    return F.min("release_year").alias("first_year"), F.max("release_year").alias(
        "last_year"
    )
