"""Build the feature ``tokens`` and training ``labels`` for each model.

Facts are deduplicated to title-genre pairs first, so each title's list is bounded by the number of genres.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.rules import valid_rating
from reelmart.functions.text import full_match, name_key
from reelmart.model import FEMALE, MALE
from reelmart.operators.groups import distinct_keys
from reelmart.operators.joins import lookup_join

_MAX_SUFFIX_LENGTH = 4
_DURATION_BUCKET_MINUTES = 30


def build_name_examples(actors: DataFrame) -> DataFrame:
    """Build word and suffix tokens for named actors, labelled with their gender if it is female or male.

    Tokens include the word's position, since a suffix carries a different signal in first and last names.
    """

    def tokenize_word(word: Column, position: Column) -> Column:
        suffixes = [
            _build_token("ending", position, F.right(word, F.lit(n)))
            for n in range(1, _MAX_SUFFIX_LENGTH + 1)
        ]
        return F.array(_build_token("name", position, word), *suffixes)

    # Initials are not assigned a position, so the first full word is treated as the first name.
    words = F.split(F.coalesce(name_key("full_name"), F.lit("")), " ")
    initials = F.filter(words, lambda word: full_match(word, r"\p{L}\.?"))
    full_words = F.filter(words, lambda word: ~full_match(word, r"\p{L}\.?"))
    tokens = F.concat(F.flatten(F.transform(full_words, tokenize_word)), initials)
    return actors.filter(F.col("full_name") != "").select(
        "actor_id",
        tokens.alias("tokens"),
        F.when(F.col("gender").isin(FEMALE, MALE), F.array("gender")).alias("labels"),
    )


def build_genre_examples(
    titles: DataFrame, facts: DataFrame, genres: DataFrame
) -> DataFrame:
    """Tokenize each non-null title description and label it with all of the title's genre names."""
    pairs = lookup_join(
        distinct_keys(facts, "show_id", "listed_in_id"),
        genres.dropna(),
        "listed_in_id",
        "inner",
    )
    labels = pairs.groupBy("show_id").agg(F.collect_set("listed_in").alias("labels"))
    described_titles = titles.filter(F.isnotnull("description")).join(
        labels, "show_id", "left"
    )
    return described_titles.select(
        "show_id", _words("description").alias("tokens"), "labels"
    )


def build_rating_examples(titles: DataFrame, facts: DataFrame) -> DataFrame:
    """Build type, duration, genre and description tokens for all titles, labelled with the rating if valid.

    Films and shows use different rating scales, so genre features are crossed with the title type.
    """
    genres = (
        distinct_keys(facts, "show_id", "listed_in_id")
        .groupBy("show_id")
        .agg(F.collect_list("listed_in_id").alias("genres"))
    )
    title_type = F.lower(F.trim("title_type"))
    unit = F.regexp_extract(F.lower("duration"), "min|season", 0)
    bucket = F.floor(
        F.regexp_extract("duration", "[0-9]+", 0).try_cast("int")
        / _DURATION_BUCKET_MINUTES
    )
    tokens = F.concat(
        F.array(
            _build_token("type", title_type),
            _build_token("unit", unit),
            _build_token("length", unit, bucket),
        ),
        F.transform(
            F.coalesce("genres", F.array()),
            lambda genre: _build_token("genre", title_type, genre),
        ),
        _words("description"),
    )
    return titles.join(genres, "show_id", "left").select(
        "show_id",
        tokens.alias("tokens"),
        F.when(valid_rating(), F.array("rating")).alias("labels"),
    )


def _words(text_col: str) -> Column:
    lowercased = F.lower(F.coalesce(text_col, F.lit("")))
    return F.regexp_extract_all(lowercased, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _build_token(feature_name: str, *parts: Column) -> Column:
    return F.concat_ws(":", F.lit(f"{feature_name}="), *parts)
