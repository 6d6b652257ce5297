"""Title co-occurrence for pairs of actors and pairs of countries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.model import FEMALE
from reelmart.operators.groups import distinct_keys, top_per_group, with_group_totals
from reelmart.operators.joins import flag_matches, lookup_join, tiled_join, tiled_pairs
from reelmart.sources.scratch import materialize


def find_repeat_partners(credits: DataFrame) -> DataFrame:
    """Return all pairs ``actor_a < actor_b`` that share more than one title, with exact counts.

    ``overlap`` is the Jaccard similarity of the two actors' title sets.

    A self-join of full casts would be quadratic in the largest cast size. However, two actors who
    share two titles must share one that is the largest title of neither. Each actor's largest title
    is therefore excluded from the self-join, which prunes large casts, and is looked up afterwards
    for the candidate pairs. Only the smaller of a pair's two largest titles can be shared.
    """
    credits, pruned_credits = _exclude_largest_titles(credits)
    # Actor structs sort by largest title first, so only the largest title of ``low`` needs a lookup.
    candidates = (
        tiled_pairs(pruned_credits, "show_id", "actor")
        .groupBy(
            F.col("low.actor_id").alias("partner_id"),
            F.col("low.largest.show_id").alias("show_id"),
            F.col("high.actor_id").alias("actor_id"),
            (F.col("low.titles") + F.col("high.titles")).alias("credits"),
        )
        .count()
    )
    shared_count = F.col("count") + F.isnotnull("cast_size").cast("int")
    return (
        lookup_join(candidates, credits, ["show_id", "actor_id"])
        .filter(shared_count > 1)
        .select(
            F.least("actor_id", "partner_id").alias("actor_a"),
            F.greatest("actor_id", "partner_id").alias("actor_b"),
            shared_count.alias("shared_titles"),
            (shared_count / (F.col("credits") - shared_count)).alias("overlap"),
        )
    )


def find_top_costars(
    credits: DataFrame, actors: DataFrame, gender: str = FEMALE, k: int = 3
) -> DataFrame:
    """Return each credited actor's ``k`` most frequent repeat co-stars with the given ``gender`` label.

    Actors with identical title sets have the same co-stars, so each group is reduced to one representative.
    Only a group's ``k + 1`` lowest eligible ids can appear in any top ``k``. The cost of a large recurring
    cast therefore scales with its output size rather than its number of pairs.
    """
    eligible = actors.filter(F.col("gender") == gender).select("actor_id", "full_name")
    credits = materialize(_filter_credits_with_costars(credits, eligible))
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), "show_id")) for seed in range(2)]
    digests = (
        credits.groupBy("actor_id")
        .agg(F.array(F.count("*"), *hashes).alias("career"))
        .filter("career[0] > 1")
    )
    members = materialize(
        with_group_totals(
            digests, ["career"], F.min("actor_id").alias("stand_in")
        ).drop("career")
    )
    candidates = materialize(
        top_per_group(
            members.join(eligible, "actor_id"), ["stand_in"], [F.asc("actor_id")], k + 1
        )
    )
    costars = candidates.select("stand_in", "actor_id", "full_name").toDF(
        "partner", "costar_id", "costar_name"
    )

    representatives = members.filter(F.col("actor_id") == F.col("stand_in"))
    pairs = _count_shared_titles(
        lookup_join(credits, representatives, "actor_id", "left_semi"),
        costars.select("partner"),
    )
    order = [F.desc("shared_titles"), F.asc("costar_id")]
    ranked = top_per_group(
        lookup_join(pairs, costars, "partner", "inner"), ["stand_in"], order, k + 1
    ).drop("place")
    actor_costars = lookup_join(members, ranked, "stand_in", "inner").filter(
        F.col("actor_id") != F.col("costar_id")
    )
    top_costars = top_per_group(actor_costars, ["actor_id"], order, k)
    return top_costars.select(
        "actor_id", "place", "costar_id", "costar_name", "shared_titles"
    )


def count_coproductions(facts: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the shared titles of each pair in ``countries``, as a count and a fraction of each country's titles.

    Facts are deduplicated by title and country first, so every generated pair
    contributes to an output row.
    """
    title_countries = lookup_join(
        distinct_keys(facts, "show_id", "country_id"),
        countries,
        "country_id",
        "left_semi",
    )
    title_countries = materialize(title_countries)
    totals = (
        title_countries.groupBy("country_id")
        .agg(F.count("*").alias("titles"))
        .join(countries, "country_id")
    )

    pairs = (
        tiled_pairs(title_countries, "show_id", "country_id")
        .groupBy(F.col("low").alias("country_a"), F.col("high").alias("country_b"))
        .agg(F.count("*").alias("shared_titles"))
    )
    for side in "ab":
        column_mapping = {"country_id": f"country_{side}", "country": f"name_{side}"}
        pairs = lookup_join(
            pairs, totals.withColumnsRenamed(column_mapping), f"country_{side}"
        )
        pairs = pairs.withColumn(
            f"share_of_{side}", F.col("shared_titles") / F.col("titles")
        ).drop("titles")
    return pairs.select(
        "country_a",
        "country_b",
        "name_a",
        "name_b",
        "shared_titles",
        "share_of_a",
        "share_of_b",
    )


def _exclude_largest_titles(credits: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return all credits with their ``cast_size``, and the credits excluding each actor's largest-cast title."""
    credits = materialize(
        with_group_totals(credits, ["show_id"], F.count("*").alias("cast_size"))
    )
    credits_with_stats = with_group_totals(
        credits,
        ["actor_id"],
        F.count("*").alias("titles"),
        F.max(F.struct("cast_size", "show_id")).alias("largest"),
    )
    pruned = credits_with_stats.filter(F.col("show_id") != F.col("largest.show_id"))
    return credits, materialize(
        pruned.select(
            "show_id", F.struct("largest", "actor_id", "titles").alias("actor")
        )
    )


def _filter_credits_with_costars(
    credits: DataFrame, eligible_actors: DataFrame
) -> DataFrame:
    """Keep credits for titles with multiple actors, at least one of whom is eligible."""
    casts = flag_matches(credits, eligible_actors, "actor_id", "is_labelled").groupBy(
        "show_id"
    )
    eligible_titles = casts.agg(
        (F.some("is_labelled") & (F.count("*") > 1)).alias("is_useful")
    ).filter("is_useful")
    return lookup_join(credits, eligible_titles, "show_id", "left_semi")


def _count_shared_titles(credits: DataFrame, partners: DataFrame) -> DataFrame:
    """Count ``shared_titles`` per (``stand_in``, ``partner``) pair, including self-pairs, and keep counts above 1."""
    credits, pruned = _exclude_largest_titles(credits)
    partner_credits = pruned.select(
        "show_id",
        F.col("actor").alias("other"),
        F.col("actor.actor_id").alias("partner"),
    )
    low = F.least("actor", "other")
    high = F.greatest("actor", "other")
    candidates = (
        tiled_join(
            pruned,
            lookup_join(partner_credits, partners, "partner", "left_semi"),
            "show_id",
        )
        .groupBy(
            F.col("actor.actor_id").alias("stand_in"),
            "partner",
            low["largest"]["show_id"].alias("show_id"),
            high["actor_id"].alias("actor_id"),
        )
        .count()
    )
    shared_count = F.col("count") + F.isnotnull("cast_size").cast("int")
    repeat_pairs = lookup_join(candidates, credits, ["show_id", "actor_id"]).filter(
        shared_count > 1
    )
    return repeat_pairs.select(
        "stand_in", "partner", shared_count.alias("shared_titles")
    )
