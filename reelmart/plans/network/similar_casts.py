"""Set similarity join to find titles with near-identical casts, such as sequels and duplicates."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.groups import with_group_totals
from reelmart.operators.joins import lookup_join, tiled_join
from reelmart.operators.numbering import RowOrder
from reelmart.sources.scratch import materialize


def find_similar_casts(
    credits: DataFrame, min_similarity: float = 0.8, min_shared: int = 3
) -> DataFrame:
    """Return all pairs ``show_a < show_b`` that meet the minimum Jaccard similarity and shared actor count.

    The search is exact and never collects a cast into a single row. Identical casts are deduplicated
    before the search, so their cost scales only with the number of output rows.
    """
    titles = materialize(_group_titles_by_cast(credits, min_shared))
    casts = titles.filter(F.col("show_id") == F.col("cast_id"))
    cast_credits = materialize(
        lookup_join(credits, casts.select("show_id", "size"), "show_id", "inner")
    )

    threshold = Fraction(min_similarity).limit_denominator(10_000)
    similar_pairs = _verify_candidate_pairs(cast_credits, threshold).filter(
        F.col("shared_actors") >= min_shared
    )
    identical_pairs = casts.filter(F.col("copies") > 1).select(
        "cast_id", "cast_id", "size", F.lit(1.0)
    )
    return _expand_to_title_pairs(
        similar_pairs.union(identical_pairs), titles.select("cast_id", "show_id")
    )


def _group_titles_by_cast(credits: DataFrame, min_cast_size: int) -> DataFrame:
    """Return each title with its cast's ``size``, title count (``copies``) and lowest show id (``cast_id``).

    Casts are identified by an order-independent 128-bit hash of their actor ids.
    """
    digest = F.array(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "actor_id")) for seed in range(2))
    )
    casts = credits.groupBy("show_id").agg(
        F.count("*").alias("size"), digest.alias("digest")
    )
    return with_group_totals(
        casts.filter(F.col("size") >= min_cast_size),
        ["size", "digest"],
        F.min("show_id").alias("cast_id"),
        F.count("*").alias("copies"),
    ).drop("digest")


def _expand_to_title_pairs(cast_pairs: DataFrame, titles: DataFrame) -> DataFrame:
    """Expand each cast pair into all pairs of titles with those casts."""
    small_titles = materialize(
        lookup_join(titles.toDF("small_id", "one"), cast_pairs, "small_id", "inner")
    )
    return (
        tiled_join(small_titles, titles.toDF("large_id", "other"), "large_id")
        .filter(
            (F.col("small_id") != F.col("large_id")) | (F.col("one") < F.col("other"))
        )
        .select(
            F.least("one", "other").alias("show_a"),
            F.greatest("one", "other").alias("show_b"),
            "shared_actors",
            "similarity",
        )
    )


def _verify_candidate_pairs(credits: DataFrame, threshold: Fraction) -> DataFrame:
    """Count the ``shared_actors`` of each candidate pair and keep pairs that meet the Jaccard threshold."""
    small_casts = credits.select(F.col("show_id").alias("small_id"), "actor_id")
    large_casts = credits.select(F.col("show_id").alias("large_id"), "actor_id")
    candidate_credits = lookup_join(
        _generate_candidate_pairs(credits, threshold), small_casts, "small_id", "inner"
    )
    intersection_size = F.col("shared_actors")
    union_size = F.col("small_size") + F.col("large_size") - intersection_size
    return (
        lookup_join(
            candidate_credits, large_casts, ["large_id", "actor_id"], "left_semi"
        )
        .groupBy("small_id", "large_id", "small_size", "large_size")
        .agg(F.count("*").alias("shared_actors"))
        .filter(
            intersection_size * threshold.denominator
            >= union_size * threshold.numerator
        )
        .select(
            "small_id",
            "large_id",
            intersection_size,
            (intersection_size / union_size).alias("similarity"),
        )
    )


def _generate_candidate_pairs(credits: DataFrame, threshold: Fraction) -> DataFrame:
    """Generate the (smaller, larger) cast pairs that could meet the threshold.

    With each cast sorted by ascending actor frequency, two similar casts must share an actor in
    their prefixes (prefix filtering: Xiao, Wang, Lin and Yu, WWW 2008). High-frequency actors
    sort last, so they generate no candidate pairs.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    credits_with_counts = materialize(
        with_group_totals(credits, ["actor_id"], F.count("*").alias("titles"))
    )
    ranked = RowOrder(credits_with_counts, "titles", "actor_id").number(
        credits_with_counts, "rank", within=["show_id"]
    )

    # From the first shared actor onward, enough actors must remain to reach the required overlap.
    size = F.col("size")
    remaining = size - F.col("rank")
    in_large_prefix = remaining * denominator >= size * numerator
    in_small_prefix = remaining * (numerator + denominator) >= 2 * size * numerator
    prefixes = materialize(ranked.filter(in_large_prefix & (F.col("titles") > 1)))

    def alias_side(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            "actor_id", F.col("show_id").alias(f"{side}_id"), size.alias(f"{side}_size")
        )

    return (
        tiled_join(
            alias_side(prefixes.filter(in_small_prefix), "small"),
            alias_side(prefixes, "large"),
            "actor_id",
        )
        .filter(F.array("small_size", "small_id") < F.array("large_size", "large_id"))
        .filter(F.col("small_size") * denominator >= F.col("large_size") * numerator)
        .drop("actor_id")
        .distinct()
    )
