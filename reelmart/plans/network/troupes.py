"""Community detection: find groups of actors (troupes) who mostly work with each other."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.groups import with_group_totals
from reelmart.operators.joins import lookup_join
from reelmart.plans.network.cast_graph import CastGraph
from reelmart.sources.scratch import ScratchTable

# An actor is a hub if their title count exceeds this multiple of the 90th percentile.
_HUB_FACTOR = 5
# Integer weights keep sums independent of row order. This scale is divisible by every cast size up to 16.
_AGREEMENT_SCALE = 720_720


def detect_communities(graph: CastGraph) -> DataFrame:
    """Assign each credited actor a community label (``troupe``) and count their ``home_titles`` in it.

    Uses label propagation. In each iteration, a title takes the most common label in its cast, and an
    actor takes the most common label among their titles, weighted by cast agreement. Iteration stops when
    no label changes. An actor changes label only for strictly more votes, which increases the sum over all
    titles of vote count times agreement. That sum is bounded, so labels cannot oscillate.

    Each actor starts with a unique label, so all votes are initially tied. Ties go to the actor with the
    most titles, so a community converges quickly on that actor's label. Hubs rank last instead: they lose
    the vote in every cast, so their label cannot propagate across the communities they connect.
    """
    title_count = F.col("titles")
    p90_titles = max(graph.actors().approxQuantile("titles", [0.9], 0.01), default=0)
    priority = F.when(title_count <= _HUB_FACTOR * p90_titles, title_count).otherwise(
        -title_count
    )
    state = ScratchTable(
        graph.actors().withColumns({"standing": priority, "troupe": F.col("actor_id")})
    )

    while True:
        # Materialize the title labels to free their shuffle files before the actor update starts.
        with state as previous, ScratchTable(
            assign_title_communities(graph, previous.rows)
        ) as title_labels:
            current_labels = previous.rows.select("actor_id", "troupe")
            ballots = graph.to_casts(title_labels.rows).unionByName(
                current_labels, allowMissingColumns=True
            )
            state = ScratchTable(
                graph.per_actor(ballots, _vote_actor_labels).withColumn(
                    "standing", priority
                )
            )
        if state.rows.filter(~F.col("stays")).isEmpty():
            return state.keep().select(
                "actor_id", "titles", "standing", "troupe", "home_titles"
            )


def assign_title_communities(graph: CastGraph, labels: DataFrame) -> DataFrame:
    """Return each title's community (``troupe``), cast ``agreement`` and tie-break priority (``lead``)."""
    return graph.per_title(graph.to_titles(labels), _vote_title_labels)


def summarize_communities(labels: DataFrame, actors: DataFrame) -> DataFrame:
    """Return each actor's ``troupe_id`` (the community's lowest actor id), ``troupe_size`` and ``loyalty``.

    Loyalty is the fraction of an actor's titles that belong to their community. It is low for narrators
    and guest stars, and null for actors without titles, who form singleton communities.
    """
    memberships = with_group_totals(
        labels,
        ["troupe"],
        F.min("actor_id").alias("troupe_id"),
        F.count("*").alias("troupe_size"),
    )
    return actors.join(memberships, "actor_id", "left").select(
        "actor_id",
        "full_name",
        F.coalesce("troupe_id", "actor_id").alias("troupe_id"),
        F.coalesce("troupe_size", F.lit(1)).alias("troupe_size"),
        F.zeroifnull("titles").alias("titles"),
        (F.col("home_titles") / F.col("titles")).alias("loyalty"),
    )


def _vote_title_labels(ballots: DataFrame) -> DataFrame:
    totals = ballots.groupBy("show_id", "troupe").agg(
        F.count("*").alias("ballots"), F.max("standing").alias("lead")
    )
    top_labels = _select_top_vote(totals, "show_id", "ballots", "lead", "troupe")
    agreement = F.col("ballots") * F.ceil(_AGREEMENT_SCALE / F.col("turnout"))
    return top_labels.select("show_id", "troupe", agreement.alias("agreement"), "lead")


def _vote_actor_labels(ballots: DataFrame) -> DataFrame:
    """Select each actor's next ``troupe`` label. One row with null ``agreement`` marks their current label."""
    totals = ballots.groupBy("actor_id", "troupe").agg(
        F.sum("agreement").alias("votes"),
        F.some(F.isnull("agreement")).alias("stays"),
        F.max("lead").alias("lead"),
        F.count("agreement").alias("ballots"),
    )
    top_labels = _select_top_vote(
        totals, "actor_id", "votes", "stays", "lead", "troupe", "ballots"
    )
    return top_labels.withColumnsRenamed(
        {"turnout": "titles", "ballots": "home_titles"}
    ).drop("votes", "lead")


def _select_top_vote(totals: DataFrame, key: str, *order_by: str) -> DataFrame:
    """Return the highest ``order_by`` tuple per key as columns, with the total vote count as ``turnout``."""
    winner = F.max(F.struct(*order_by)).alias("winner")
    return (
        totals.groupBy(key)
        .agg(winner, F.sum("ballots").alias("turnout"))
        .select(key, "winner.*", "turnout")
    )
