"""Entity resolution for actor records.

Name similarity alone is not enough, since namesakes and relatives exist. Records are merged when
their names are at most one typo apart and they share a community and an era. Each condition is
encoded in a blocking key, and records are linked through shared keys. There are no pairwise
comparisons, so a very common name costs no more per row than a rare one.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.text import first_name, name_key
from reelmart.operators.groups import find_duplicate_rows, union_all, with_group_totals
from reelmart.operators.joins import lookup_join
from reelmart.plans.network.cast_graph import (
    CastGraph,
    find_components_by_key,
    get_stored_actor_credits,
)
from reelmart.plans.network.troupes import assign_title_communities, detect_communities
from reelmart.plans.quality.cleaning import has_label_conflict, remap_foreign_key
from reelmart.session import get_shuffle_partitions
from reelmart.sources.scratch import ScratchTable, materialize

# A one-letter change to a short name is often a different name, so a typo match requires more titles.
_SHORT_NAME, _TITLES_FOR_SHORT_NAME = 7, 3
# Titles this many years apart always share an era, and those twice as far apart never do.
_ERA_YEARS = 15
# Communities larger than this are distributed across all tasks to avoid partition skew.
_LARGE_COMMUNITY_SIZE = 2_000
# Merged ids are hashed into this many buckets to bound the broadcast size.
_MERGED_BUCKETS = 2**20


def resolve_identities(
    actors: DataFrame, facts: DataFrame, titles: DataFrame
) -> DataFrame:
    """Return each actor with ``person_id`` (the person's lowest actor id) and the ``person_rows`` count.

    ``person_name`` is the spelling under which the person has the most titles.
    """
    actor_names = actors.select(
        "actor_id", "gender", name_key("full_name").alias("name_key")
    )
    actor_names = materialize(actor_names).filter(F.isnotnull("name_key"))

    with CastGraph(get_stored_actor_credits(facts, actors)) as graph:
        labels = detect_communities(graph)
        with ScratchTable(
            assign_title_communities(graph, labels).select("show_id", "troupe")
        ) as title_communities:
            memberships = (
                graph.to_casts(title_communities.rows)
                .select("actor_id", "troupe")
                .distinct()
            )
            with ScratchTable(
                lookup_join(
                    memberships, actor_names.drop("gender"), "actor_id", "inner"
                )
            ) as members:
                candidates = materialize(_find_match_candidates(members.rows))
            credits = graph.to_titles(candidates.select("actor_id").distinct())
            blocks = materialize(
                _build_community_era_blocks(credits, title_communities.rows, titles)
            )

    title_counts = labels.select("actor_id", "titles")
    match_keys = _match_within_blocks(
        candidates.join(actor_names, "actor_id"), blocks
    ).unionByName(
        _match_uncredited_variants(actor_names.join(title_counts, "actor_id", "left"))
    )
    components = find_components_by_key(actors, materialize(match_keys), "clue")
    people = materialize(
        actors.select("actor_id", "full_name")
        .join(components.toDF("actor_id", "person_id", "person_rows"), "actor_id")
        .join(title_counts, "actor_id", "left")
    )
    canonical_name = F.min_by(
        "full_name", F.struct(-F.zeroifnull("titles"), "actor_id")
    )
    return with_group_totals(
        people, ["person_id"], canonical_name.alias("person_name")
    ).drop("titles")


def remap_to_person_ids(facts: DataFrame, people: DataFrame) -> DataFrame:
    """Return all facts with ``actor_id`` replaced by the resolved ``person_id``.

    Few actors are merged, so only facts in the same hash bucket as a merged actor are shuffled for the lookup.
    """
    bucket = F.pmod(
        F.xxhash64(F.col("actor_id").cast("bigint")), F.lit(_MERGED_BUCKETS)
    )
    merged = people.filter(F.col("actor_id") != F.col("person_id"))
    buckets = F.broadcast(merged.select(bucket.alias("_bucket")).distinct())
    unchanged, candidates = (
        facts.join(buckets, bucket == F.col("_bucket"), how)
        for how in ("left_anti", "left_semi")
    )
    return unchanged.unionByName(
        remap_foreign_key(candidates, people, "actor_id", "person_id")
    )


def _find_match_candidates(members: DataFrame) -> DataFrame:
    """Return each name ``signature`` that an actor shares with another record in the same community.

    A name has one signature per letter, so names are partitioned by community first to avoid shuffling their
    signatures. Identical names are deduplicated so that a very common name does not cause skew.
    """

    def find_shared_signatures(spellings: DataFrame) -> DataFrame:
        record_count = F.sum("rows").over(Window.partitionBy("signature", "troupe"))
        signature_counts = _build_name_signatures(spellings).withColumn(
            "sharers", record_count
        )
        return signature_counts.filter(F.col("sharers") > 1).select(
            "troupe", "spelling", "signature"
        )

    members = members.withColumn("spelling", F.xxhash64("name_key"))
    skewed_keys = materialize(
        members.groupBy("troupe").count().filter(F.col("count") > _LARGE_COMMUNITY_SIZE)
    )
    unskewed_members = lookup_join(members, skewed_keys, "troupe", "left_anti")
    unskewed_members = unskewed_members.repartition(
        get_shuffle_partitions(members.sparkSession), "troupe"
    )
    matches = union_all(
        find_shared_signatures(
            subset.groupBy("troupe", "spelling", "name_key").agg(
                F.count("*").alias("rows")
            )
        )
        for subset in (
            unskewed_members,
            lookup_join(members, skewed_keys, "troupe", "left_semi"),
        )
    )
    return lookup_join(members, matches, ["troupe", "spelling"], "inner").select(
        "actor_id", "troupe", "signature"
    )


def _build_name_signatures(names: DataFrame) -> DataFrame:
    """Hash each name and each of its single-character deletions.

    Two names share a signature if they differ by one insertion, deletion, substitution or adjacent transposition.
    """
    name, index = F.col("name_key"), F.col("gap")
    deletion_variant = F.concat(F.left(name, index), F.substr(name, index + 2))
    return (
        names.withColumn("gap", F.explode(F.sequence(F.lit(0), F.length(name))))
        # Skip repeated adjacent letters, since deleting either gives the same variant.
        .filter(
            (index == 0)
            | (name.substr(index, F.lit(1)) != name.substr(index + 1, F.lit(1)))
        )
        .withColumn("signature", F.xxhash64(deletion_variant))
        .drop("name_key", "gap")
    )


def _build_community_era_blocks(
    credits: DataFrame, title_communities: DataFrame, titles: DataFrame
) -> DataFrame:
    """Count each actor's ``titles`` per community and era. Null release years form their own era."""
    dated_credits = lookup_join(
        credits, title_communities.join(titles, "show_id", "left"), "show_id"
    )
    period = F.floor(F.col("release_year") / _ERA_YEARS)
    eras = F.explode(F.array_distinct(F.array(period, period + 1)))
    return (
        dated_credits.withColumn("era", eras)
        .groupBy("actor_id", "troupe", "era")
        .agg(F.count("*").alias("titles"))
    )


def _match_within_blocks(candidates: DataFrame, blocks: DataFrame) -> DataFrame:
    """Return a match key per signature shared in a block, excluding likely relatives and ambiguous short names."""
    match_keys = lookup_join(
        candidates, blocks, ["actor_id", "troupe"], "inner"
    ).withColumn("clue", F.array("signature", "troupe", "era"))
    given_name = first_name("name_key")
    are_relatives = (F.min(given_name) != F.max(given_name)) & has_label_conflict()
    is_short_typo = (F.min("name_key") != F.max("name_key")) & (
        F.max(F.length("name_key")) <= _SHORT_NAME
    )
    is_ambiguous = are_relatives | (
        is_short_typo & (F.sum("titles") < _TITLES_FOR_SHORT_NAME)
    )
    matches = find_duplicate_rows(
        match_keys, ["clue"], is_ambiguous.alias("is_doubtful")
    )
    return matches.filter(~F.col("is_doubtful")).select("actor_id", "clue")


def _match_uncredited_variants(actor_names: DataFrame) -> DataFrame:
    """Return a match key for names that differ only in case, accents or spacing, if at most one has credits.

    Such records are otherwise indistinguishable and can resolve to only one person.
    """
    variants = find_duplicate_rows(
        actor_names,
        ["name_key"],
        F.count("titles").alias("credited"),
        F.min("actor_id").alias("first"),
    )
    return variants.filter(F.col("credited") <= 1).select(
        "actor_id", F.array("first").alias("clue")
    )
