"""Building blocks for iterative graph algorithms over an edge table."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reelmart.operators.joins import lookup_join
from reelmart.session import get_shuffle_partitions
from reelmart.sources.scratch import ScratchTable, materialize

# For small graphs, running a task per shuffle partition in every iteration is not worth the overhead.
_MIN_EDGES_PER_TASK = 25_000


class PartitionedEdges:
    """Edges from ``source`` to ``target``, partitioned once and cached to avoid further shuffles.

    ``size`` is the edge count. A hub, a source with more than half the average number of edges per
    partition, is salted into shards of that size. In total, hubs have fewer than four shards per partition.
    ``edges`` should be a materialized table, from which cached partitions are rebuilt after executor loss.
    """

    def __init__(self, edges: DataFrame, source: str, target: str, size: int) -> None:
        num_partitions = min(
            get_shuffle_partitions(edges.sparkSession), 2 + size // _MIN_EDGES_PER_TASK
        )
        shard_size = size / num_partitions / 2
        hub_degrees = dict(
            edges.groupBy(source).count().filter(F.col("count") > shard_size).collect()
        )
        shard_counts = [
            math.ceil(degree / shard_size) for degree in hub_degrees.values()
        ]
        # A map lookup casts its key to the map's key type, which would be 32-bit for small literals.
        hub_keys = F.lit(list(hub_degrees)).cast(
            ArrayType(edges.schema[source].dataType)
        )
        self._shards = F.coalesce(
            F.map_from_arrays(hub_keys, F.lit(shard_counts))[F.col(source)], F.lit(1)
        )
        self._source = source
        self._hubs = list(hub_degrees)
        self._tasks = num_partitions
        self._keys = [source, "_shard"] if hub_degrees else [source]
        if hub_degrees:
            edges = edges.withColumn("_shard", F.pmod(F.hash(target), self._shards))
        self._links = (
            edges.repartition(num_partitions, *self._keys)
            .sortWithinPartitions(*self._keys)
            .persist()
        )

    def send(self, values: DataFrame) -> DataFrame:
        """Join each source's row in ``values`` to all of its outgoing edges."""
        if "_shard" in self._keys:
            values = values.withColumn(
                "_shard", F.explode(F.sequence(F.lit(0), self._shards - 1))
            )
        return self._links.join(values.hint("merge"), self._keys).drop("_shard")

    def gather(
        self, messages: DataFrame, aggregate: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Aggregate messages sent back along the edges. Every grouping in ``aggregate`` must include the source.

        All groupings then share a single shuffle. Only hub rows stay spread across partitions, relying
        on partial aggregation to avoid skew.
        """
        is_hub = F.col(self._source).isin(self._hubs)
        non_hub_results = aggregate(
            messages.filter(~is_hub).repartition(self._tasks, self._source)
        )
        return (
            non_hub_results.unionByName(aggregate(messages.filter(is_hub)))
            if self._hubs
            else non_hub_results
        )

    def release(self) -> None:
        """Unpersist the cached edges."""
        self._links.unpersist()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges ``(node, other)`` with an arbitrary id for its ``component``.

    Each iteration merges every node into a nearby one and continues on the contracted graph
    (based on randomized contraction: Bögeholz, Brand and Todor, ICDE 2020). The graph shrinks by a
    constant factor, so even a long chain takes a logarithmic number of iterations. Nodes that have
    only self-loops are omitted.
    """
    mappings: list[DataFrame] = []
    graph = ScratchTable(_symmetrize_edges(edges))
    while not mappings or not graph.rows.isEmpty():
        with graph as current:
            mappings.append(
                materialize(_contract_nodes(current.rows, seed=len(mappings)))
            )
            graph = ScratchTable(
                _symmetrize_edges(_relabel_edges(current.rows, mappings[-1]))
            )
    graph.drop()

    # Compose in reverse, starting from the smallest graph, so each mapping is joined only once.
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = _compose_mappings(mapping, components)
    return materialize(components)


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and return each distinct edge in both directions."""
    reversed_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    non_loop_edges = edges.filter(F.col("node") != F.col("other"))
    return non_loop_edges.select(
        F.inline(F.array(F.struct("node", "other"), reversed_edge))
    ).distinct()


def _contract_nodes(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to its lowest-hash neighbor or that neighbor's lowest-hash neighbor, whichever hashes lower.

    Each iteration uses a new hash seed. The second hop collapses a hub and all its leaves at once.
    """

    def hash_node(node: str) -> Column:
        return F.xxhash64(F.lit(seed), node)

    min_neighbors = edges.groupBy("node").agg(
        F.min_by("other", hash_node("other")).alias("first")
    )
    hops = lookup_join(min_neighbors, min_neighbors.toDF("first", "second"), "first")
    representative = F.when(
        hash_node("first") < hash_node("second"), F.col("first")
    ).otherwise(F.col("second"))
    return hops.select("node", representative.alias("component"))


def _compose_mappings(first: DataFrame, second: DataFrame) -> DataFrame:
    """Compose two node-to-component mappings. Components missing from ``second`` are left unchanged."""
    lookup = second.select(
        F.col("node").alias("component"), F.col("component").alias("next")
    )
    joined = lookup_join(first, lookup, "component")
    return joined.select("node", F.coalesce("next", "component").alias("component"))


def _relabel_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their component ids. Only one direction per edge is needed."""
    canonical_edges = edges.filter(F.col("node") < F.col("other"))
    relabeled = lookup_join(
        lookup_join(canonical_edges, mapping, "node"),
        mapping.toDF("other", "other_component"),
        "other",
    )
    return relabeled.select("component", "other_component").toDF("node", "other")
