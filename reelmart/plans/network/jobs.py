"""Jobs that analyse the network of shared titles."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.model import FEMALE
from reelmart.plans.network import (
    cast_graph,
    identities,
    influence,
    partners,
    similar_casts,
    troupes,
)
from reelmart.plans.network.cast_graph import (
    CastGraph,
    get_distinct_credits,
    get_stored_actor_credits,
)
from reelmart.plans.reports.costars import ANCHOR, CostarQuestion
from reelmart.sources.scratch import shuffles_freed
from reelmart.sources.tables import DataFolder
from reelmart.sources.warehouse import Warehouse


def costar_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of actors who appear together in more than one title."""
    return partners.find_repeat_partners(
        get_distinct_credits(DataFolder(spark, data_dir).facts)
    )


def top_costars_per_actor(
    spark: SparkSession, data_dir: str, gender: str = FEMALE, k: int = 3
) -> DataFrame:
    """Find each actor's most frequent co-stars of a given gender (female by default)."""
    data = DataFolder(spark, data_dir)
    return partners.find_top_costars(
        get_stored_actor_credits(data.facts, data.actors), data.actors, gender, k
    )


def coproduction_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the titles co-produced by each pair of countries."""
    data = DataFolder(spark, data_dir)
    return partners.count_coproductions(data.facts, data.countries)


def similar_cast_titles(
    spark: SparkSession, data_dir: str, similarity: float = 0.8, least_shared: int = 3
) -> DataFrame:
    """Find pairs of titles with near-identical casts."""
    credits = get_distinct_credits(DataFolder(spark, data_dir).facts)
    return similar_casts.find_similar_casts(credits, similarity, least_shared)


def anchor_separation(
    spark: SparkSession, data_dir: str, anchor: str = ANCHOR
) -> DataFrame:
    """Compute every actor's degrees of separation from a given actor."""
    data = DataFolder(spark, data_dir)
    anchors = data.actors.filter(CostarQuestion(anchor).is_anchor())
    return cast_graph.compute_degrees_of_separation(data.facts, data.actors, anchors)


def costar_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-star graph to identify isolated casts."""
    data = DataFolder(spark, data_dir)
    return cast_graph.find_connected_components(data.facts, data.actors)


def actor_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each actor's PageRank centrality in the co-star graph."""
    return influence.compute_pagerank(
        get_distinct_credits(DataFolder(spark, data_dir).facts)
    )


def costar_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect actor communities, even where a hub actor connects them all."""
    data = DataFolder(spark, data_dir)
    with CastGraph(get_stored_actor_credits(data.facts, data.actors)) as graph:
        return troupes.summarize_communities(
            troupes.detect_communities(graph), data.actors
        )


def resolve_actor_identities(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Resolve duplicate actor records and write the facts with one actor key per person."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, target)
    with shuffles_freed(spark):
        people = identities.resolve_identities(data.actors, data.facts, data.titles)
        people = warehouse.replace("actor_identities", people)
        warehouse.replace(
            "resolved_facts", identities.remap_to_person_ids(data.facts, people)
        )
    return people
