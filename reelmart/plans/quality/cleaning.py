"""Repair invalid values and deduplicate dimension records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.rules import RATINGS
from reelmart.functions.text import full_match, name_key, normalize_text
from reelmart.model import FEMALE, FILM, MALE, TV_SHOW
from reelmart.operators.groups import find_duplicate_rows
from reelmart.operators.joins import lookup_join

_NUMBER_PATTERN = "([0-9]{1,4})"


def repair_titles(titles: DataFrame) -> DataFrame:
    """Normalize ratings and parse durations into ``minutes`` or ``seasons``. Invalid values become null.

    ``shifted`` flags titles whose duration was misplaced in the rating column.
    """
    is_shifted = F.isnull("duration") & full_match(
        F.col("rating"), "[0-9]+ min"
    ).eqNullSafe(True)
    duration = F.when(is_shifted, F.col("rating")).otherwise(F.col("duration"))
    normalized = titles.select(
        "show_id",
        "title_type",
        is_shifted.alias("shifted"),
        F.upper(F.trim("rating")).alias("rating"),
        F.lower(F.regexp_replace(duration, r"[ \t\r\n]", "")).alias("duration"),
    )

    def parse_int(pattern: str, group: int = 1) -> Column:
        return F.regexp_extract("duration", rf"\A{pattern}\z", group).try_cast("int")

    def parse_unitless(title_type: str) -> Column:
        return F.when(F.col("title_type") == title_type, parse_int(_NUMBER_PATTERN))

    hhmm = f"{_NUMBER_PATTERN}h{_NUMBER_PATTERN}m"
    minutes = [
        parse_int(f"{_NUMBER_PATTERN}min"),
        60 * parse_int(hhmm) + parse_int(hhmm, 2),
        parse_unitless(FILM),
    ]
    return normalized.select(
        "show_id",
        "shifted",
        F.when(F.col("rating").isin(*RATINGS), F.col("rating")).alias("rating"),
        F.coalesce(*minutes).alias("minutes"),
        F.coalesce(
            parse_int(f"{_NUMBER_PATTERN}seasons?"), parse_unitless(TV_SHOW)
        ).alias("seasons"),
    )


def find_duplicate_titles(titles: DataFrame) -> DataFrame:
    """Find duplicate titles by normalized title text, type, release year and director."""
    normalized = titles.withColumn("spelling", normalize_text("title")).filter(
        F.isnotnull("spelling")
    )
    dedup_keys = ["spelling", "title_type", "release_year", "director"]
    duplicates = find_duplicate_rows(
        normalized, dedup_keys, F.max("show_id").alias("keep_show_id")
    )
    return duplicates.select("show_id", "title", "keep_show_id", "group_size")


def find_name_variants(actors: DataFrame) -> DataFrame:
    """Find actors with duplicate names, ignoring case, Latin accents and spacing."""
    normalized = actors.select(
        "actor_id", "gender", name_key("full_name").alias("name_key")
    )
    variants = find_duplicate_rows(
        normalized.filter(F.isnotnull("name_key")),
        ["name_key"],
        F.min("actor_id").alias("canonical_actor_id"),
        has_label_conflict().alias("labels_conflict"),
    )
    return variants.select(
        "actor_id", "name_key", "canonical_actor_id", "group_size", "labels_conflict"
    )


def has_label_conflict() -> Column:
    """Return an aggregate expression that is true if a group of actors has both female and male labels."""
    gender = F.col("gender")
    return F.some(gender.eqNullSafe(FEMALE)) & F.some(gender.eqNullSafe(MALE))


def build_country_mapping(countries: DataFrame) -> DataFrame:
    """Map each country to the lowest id with the same name, ignoring case and surrounding commas or spaces.

    A country whose name is empty after trimming maps to null.
    """
    clean_name = F.nullif(F.btrim("country", F.lit(" ,")), F.lit(""))
    cleaned = countries.select(
        "country_id", clean_name.alias("name"), F.lower(clean_name).alias("spelling")
    )
    canonical_countries = cleaned.groupBy("spelling").agg(
        F.min("country_id").alias("canonical_id"),
        F.min_by("name", "country_id").alias("canonical_name"),
    )
    return lookup_join(cleaned, canonical_countries, "spelling").drop(
        "name", "spelling"
    )


def remap_foreign_key(
    facts: DataFrame, mapping: DataFrame, key: str, new_key: str
) -> DataFrame:
    """Replace a foreign key with its ``new_key`` from ``mapping``. Unmapped keys are left unchanged."""
    changed_keys = mapping.filter(~F.col(key).eqNullSafe(F.col(new_key)))
    joined = lookup_join(
        facts, changed_keys.select(key, F.struct(new_key).alias("move")), key
    )
    remapped_key = F.when(F.isnotnull("move"), F.col("move")[new_key]).otherwise(
        F.col(key)
    )
    return joined.withColumn(key, remapped_key).drop("move")
