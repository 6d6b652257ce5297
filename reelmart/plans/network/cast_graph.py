"""The bipartite actor-title graph and its reachability queries.

Co-stars are connected through their shared title, never directly. A cast of n actors therefore
needs n edges, not n squared.
"""

from collections.abc import Callable
from contextlib import ExitStack
from itertools import count
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.graph import PartitionedEdges, connected_components
from reelmart.operators.groups import distinct_keys, union_all, with_group_totals
from reelmart.operators.joins import lookup_join
from reelmart.session import run_in_parallel
from reelmart.sources.scratch import materialize, shuffles_freed


class CastGraph:
    """Context manager that holds distinct credits as edges for message passing between actors and titles.

    Within the ``with`` block, each pass's shuffle files are deleted once its table is written, to limit disk usage.
    """

    def __init__(self, credits: DataFrame) -> None:
        with shuffles_freed(credits.sparkSession):
            self.credits = materialize(credits)
        self.size = self.credits.count()
        directions = [("actor_id", "show_id"), ("show_id", "actor_id")]
        self._by_actor, self._by_title = run_in_parallel(
            credits.sparkSession,
            lambda endpoints: PartitionedEdges(self.credits, *endpoints, self.size),
            directions,
        )
        self._settings = ExitStack()

    def actors(self) -> DataFrame:
        """Return each credited actor with their number of ``titles``."""
        return self.credits.groupBy("actor_id").agg(F.count("*").alias("titles"))

    def to_titles(self, actors: DataFrame) -> DataFrame:
        """Propagate each actor's row to every ``show_id`` they are credited in."""
        return self._by_actor.send(actors)

    def to_casts(self, titles: DataFrame) -> DataFrame:
        """Propagate each title's row to every ``actor_id`` in its cast."""
        return self._by_title.send(titles)

    def per_title(
        self, credits: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``aggregate``, which groups by ``show_id`` several times, to credit-level rows."""
        return self._by_title.gather(credits, aggregate)

    def per_actor(
        self, credits: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``aggregate``, which groups by ``actor_id`` several times, to credit-level rows."""
        return self._by_actor.gather(credits, aggregate)

    def __enter__(self) -> Self:
        self._settings.enter_context(shuffles_freed(self.credits.sparkSession))
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._settings.close()
        self._by_actor.release()
        self._by_title.release()


def get_distinct_credits(facts: DataFrame) -> DataFrame:
    """Return the distinct (title, actor) pairs, including those whose keys have no dimension row."""
    return distinct_keys(facts, "show_id", "actor_id")


def get_stored_actor_credits(facts: DataFrame, actors: DataFrame) -> DataFrame:
    """Return the distinct credits whose actor exists in ``actors``."""
    return lookup_join(get_distinct_credits(facts), actors, "actor_id", "left_semi")


def compute_degrees_of_separation(
    facts: DataFrame, actors: DataFrame, source_actors: DataFrame
) -> DataFrame:
    """Return each actor's BFS distance, in shared titles, to the nearest source actor, or null if unreachable."""
    levels = [
        materialize(source_actors.select("actor_id", F.lit(0).alias("separation")))
    ]
    with CastGraph(get_stored_actor_credits(facts, actors)) as graph:
        for depth in count(1):
            titles = graph.to_titles(levels[-1]).select("show_id").distinct()
            costars = graph.to_casts(titles).select("actor_id").distinct()
            # Any co-star already visited must be in one of the last two levels.
            unvisited = costars.join(union_all(levels[-2:]), "actor_id", "left_anti")
            frontier = materialize(unvisited.withColumn("separation", F.lit(depth)))
            if frontier.isEmpty():
                break
            levels.append(frontier)
    return actors.select("actor_id").join(union_all(levels), "actor_id", "left")


def find_connected_components(facts: DataFrame, actors: DataFrame) -> DataFrame:
    """Return each actor's connected component over shared titles, as its lowest actor id and its size."""
    return find_components_by_key(
        actors, get_stored_actor_credits(facts, actors), "show_id"
    )


def find_components_by_key(
    actors: DataFrame, memberships: DataFrame, key: str
) -> DataFrame:
    """Find the connected components of actors linked by shared values of ``key`` in ``memberships``.

    Returns each actor with ``component_id`` (the component's lowest actor id) and ``component_size``.
    """
    # Linking each member to its group's lowest id gives the same connectivity as linking all pairs.
    edges = with_group_totals(memberships, [key], F.min("actor_id").alias("other"))
    components = connected_components(
        edges.select(F.col("actor_id").alias("node"), "other")
    )
    actor_components = with_group_totals(
        components.withColumnRenamed("node", "actor_id"),
        ["component"],
        F.min("actor_id").alias("component_id"),
        F.count("*").alias("component_size"),
    )
    return actors.join(actor_components, "actor_id", "left").select(
        "actor_id",
        F.coalesce("component_id", "actor_id").alias("component_id"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
    )
