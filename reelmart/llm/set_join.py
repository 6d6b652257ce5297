"""Exact, size-aware Jaccard set similarity join (based on Deng, Tao and Li, SIGMOD 2018).

Uses prefix filtering: with elements sorted by ascending frequency, two sets can only be similar if they
share one element of a short prefix, and two elements of a prefix that is one longer. Sets are classified
as small or large by prefix length, with the boundary chosen to minimize estimated cost.

- A small set enumerates all element pairs of its longer prefix. Few sets share any such subset.
- A large set has too many pairs to enumerate. It scans the posting list of each prefix element instead;
  these lists contain sets of all sizes.

Similar sets co-occur in many posting lists, so each list is assigned a leader and a set is shuffled once
per leader instead of once per list. Leaders with many followers are split into tiles. Sets close enough
to the same leader to guarantee pairwise similarity form a core, whose pairs are never enumerated.
A large cluster of near-duplicates therefore takes linear time.

Similar sets compress so well that table size is a poor estimate of their size in memory. Joins that
carry them use a merge hint to prevent Spark from broadcasting them.
"""

import logging
import math
from collections.abc import Iterable
from fractions import Fraction
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.set_tiles import TILE_LINKS_SCHEMA, check_tile
from reelmart.llm.tasks import map_groups
from reelmart.operators.groups import find_duplicate_rows
from reelmart.operators.joins import lookup_join
from reelmart.session import get_shuffle_partitions
from reelmart.sources.scratch import ScratchTable, materialize

log = logging.getLogger(__name__)

# Costs are in units of postings scanned. Each subset adds a shuffled row. A scanning set is also copied
# to a tile as soon as it shares one element, which subset enumeration often avoids.
_SUBSET_COST, _COPIED_ELEMENT_COST = 200, 10
# Longer prefixes yield several times more subsets than elements, which is too risky to leave to an estimate.
_MAX_SMALL_PREFIX = 16
_ELEMENTS_PER_SET = 1000
_MIN_SETS_PER_PART = 64
# Follower roles: scans one of the leader's lists, belongs to the leader's core, or is only indexed.
_NUM_ROLES = 3
_SCANNER, _IN_CORE, _WAITING = range(_NUM_ROLES)


def min_overlap(size: Column, threshold: Fraction) -> Column:
    """Return the minimum overlap a set of this size needs with another to reach the similarity threshold."""
    scaled = size * threshold.numerator + (threshold.denominator - 1)
    return F.call_function("div", scaled, F.lit(threshold.denominator))


def link_sets(
    sets_df: DataFrame,
    threshold: Fraction,
    boundary: int | None = None,
    tile_sets: int = 1024,
) -> DataFrame:
    """Link similar sets, given a unique ``node``, a ``weight``, a ``size`` and all ``shared`` elements of each.

    The ``(node, other)`` edges have the same connected components as the full similarity graph, and a node's
    ``links`` sum to the total weight of its neighbours. ``boundary`` and ``tile_sets`` only affect performance.
    """
    with ScratchTable(_sort_by_frequency(sets_df, threshold)) as sorted_table:
        if boundary is None:
            by_prefix = sorted_table.rows.filter(
                F.col("prefix") <= _MAX_SMALL_PREFIX
            ).groupBy("prefix")
            scan_cost = F.sum(
                F.col("list_entries") + _COPIED_ELEMENT_COST * F.size("shingles")
            )
            boundary = choose_size_boundary(
                by_prefix.agg(F.count("*"), scan_cost).collect()
            )
            log.info(
                "sets with a prefix of up to %d elements enumerate subsets", boundary
            )
        # Pair enumeration would miss sets that can match on a single shared element.
        is_small = (F.col("prefix") <= boundary) & (
            min_overlap(F.col("size"), threshold) >= 2
        )
        assigned_df = _assign_leaders(_build_postings(sorted_table.rows, is_small))
        followers_table = ScratchTable(
            _assign_cores(assigned_df, sorted_table.rows, threshold)
        )
    with followers_table:
        tiles_df = _build_tiles(followers_table.rows, tile_sets)
        links_df = map_groups(
            partial(check_tile, threshold),
            TILE_LINKS_SCHEMA,
            tiles_df,
            "leader",
            "left",
            "right",
        )
        return materialize(links_df.union(_core_links(followers_table.rows)))


def choose_size_boundary(costs: Iterable[tuple[int, int, int]]) -> int:
    """Return the cheapest prefix length cutoff for small sets, given ``(prefix, num_sets, scan_cost)`` rows."""
    sorted_costs = [(0, 0, 0), *sorted(costs)]
    deltas = (
        num_sets * prefix * (prefix + 1) // 2 * _SUBSET_COST - scan_cost
        for prefix, num_sets, scan_cost in sorted_costs
    )
    return min(zip(accumulate(deltas), (prefix for prefix, _, _ in sorted_costs)))[1]


def _sort_by_frequency(sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the sets that could have a match, with ``shingles`` sorted rarest first and their ``prefix`` length.

    Elements unique to one set would sort first. They are dropped, and the prefix is shortened accordingly.
    """
    elements_df = sets_df.select("node", F.explode("shared").alias("shingle"))
    counts_df = (
        elements_df.groupBy("shingle")
        .agg(F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    ranked_df = (
        lookup_join(elements_df, counts_df.hint("merge"), "shingle", "inner")
        .groupBy("node")
        .agg(
            F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("ranked")
        )
        .join(sets_df.drop("shared").hint("merge"), "node")
        .withColumn(
            "prefix",
            (F.size("ranked") - min_overlap(F.col("size"), threshold) + 1).cast("int"),
        )
        .filter(F.col("prefix") > 0)
    )
    num_postings = F.aggregate(
        F.slice("ranked.holders", 1, "prefix"), F.lit(0.0), lambda acc, n: acc + n
    )
    return ranked_df.select(
        "node",
        "weight",
        "size",
        "prefix",
        F.col("ranked.shingle").alias("shingles"),
        num_postings.alias("list_entries"),
    )


def _build_postings(sorted_df: DataFrame, is_small: Column) -> DataFrame:
    """Return one row per set and posting list, flagging whether the set ``scans`` the list or is only indexed."""

    def hash_pairs_ending_at(last: Column, index: Column) -> Column:
        return F.transform(
            F.slice("shingles", 1, index), lambda first: F.xxhash64(first, last)
        )

    subsets = F.flatten(
        F.transform(F.slice("shingles", 1, F.col("prefix") + 1), hash_pairs_ending_at)
    )
    set_cols = ["node", "prefix"]
    subsets_df = sorted_df.filter(is_small).select(
        *set_cols, F.lit(True).alias("scans"), F.explode(subsets).alias("list")
    )
    return subsets_df.union(
        sorted_df.select(
            *set_cols, ~is_small, F.explode(F.slice("shingles", 1, "prefix"))
        )
    )


def _assign_leaders(postings_df: DataFrame) -> DataFrame:
    """Return each set's candidate-producing ``lists`` with their leaders, and its top-ranked leader as ``chief``.

    Sets are ranked by prefix length, longest first.
    """
    has_candidates = (F.some("scans") & (F.count("*") > 1)).alias("is_useful")
    leaders_df = (
        postings_df.groupBy("list")
        .agg(F.max(F.struct("prefix", "node")).alias("top"), has_candidates)
        .filter("is_useful")
    )
    entry = F.struct(F.col("top.node").alias("leader"), "list", "scans")
    assigned_df = lookup_join(
        postings_df.drop("prefix"),
        leaders_df.select("list", "top").hint("merge"),
        "list",
        "inner",
    )
    return assigned_df.groupBy("node").agg(
        F.collect_list(entry).alias("lists"), F.max("top")["node"].alias("chief")
    )


def _assign_cores(
    assigned_df: DataFrame, sorted_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Join in the set contents, and set ``core`` to the top-ranked leader for sets close enough to it.

    Two sets containing ``a`` and ``b`` of the leader's ``c`` elements share at least ``a + b - c``. Each set
    must satisfy its half of the inequality that guarantees this overlap meets the threshold.
    """
    pivots_df = sorted_df.select(
        F.col("node").alias("chief"), F.col("shingles").alias("pivot")
    )
    overlap_bound = 2 * F.size(F.array_intersect("shingles", "pivot")).cast(
        "long"
    ) - F.size("pivot")
    is_in_core = overlap_bound * sum(
        threshold.as_integer_ratio()
    ) >= 2 * threshold.numerator * F.col("size")
    return lookup_join(
        assigned_df.join(sorted_df.hint("merge"), "node"),
        pivots_df.hint("merge"),
        "chief",
    ).select(
        "node",
        "lists",
        "weight",
        "size",
        "shingles",
        F.when(is_in_core, F.col("chief")).alias("core"),
    )


def _core_links(followers_df: DataFrame) -> DataFrame:
    members_df = followers_df.filter(F.isnotnull("core")).select(
        "node", "weight", "core"
    )
    cores_df = find_duplicate_rows(
        members_df,
        ["core"],
        F.min("node").alias("other"),
        F.sum("weight").alias("total"),
    )
    return cores_df.select("node", "other", F.col("total") - F.col("weight"))


def _assign_roles(followers_df: DataFrame) -> DataFrame:
    """Return one row per set and leader, with its ``role``, the leader's ``own`` lists and ``earlier`` leaders' lists."""
    own_lists = F.filter("lists", lambda entry: entry["leader"] == F.col("leader"))
    earlier_lists = F.filter("lists", lambda entry: entry["leader"] < F.col("leader"))
    role = (
        F.when(F.col("core") == F.col("leading_core"), _IN_CORE)
        .when(F.array_contains("own.scans", True), _SCANNER)
        .otherwise(_WAITING)
    )
    leader_cores_df = followers_df.select("node", "core").toDF("leader", "leading_core")
    exploded_df = followers_df.withColumn(
        "leader", F.explode(F.array_distinct("lists.leader"))
    )
    exploded_df = exploded_df.withColumns(
        {"own": own_lists, "earlier": earlier_lists, "load": F.size("shingles")}
    ).drop("lists", "shingles")
    return lookup_join(exploded_df, leader_cores_df, "leader").withColumn("role", role)


def _build_tiles(followers_df: DataFrame, tile_sets: int) -> DataFrame:
    """Hash-partition each leader's followers into bounded parts and replicate them to each pair of parts to compare.

    Sets in the leader's core need not be compared with each other, nor do sets that scan none of its lists.
    Each role therefore gets separate parts, numbered so that ``part % _NUM_ROLES`` is the role.
    """
    roles_df = _assign_roles(followers_df)
    num_partitions = get_shuffle_partitions(followers_df.sparkSession)

    def count_parts(role: int) -> Column:
        # Count a large set as several sets to also bound the number of elements per tile.
        num_sets = F.sum(
            F.when(
                F.col("role") == role, 1 + F.floor(F.col("load") / _ELEMENTS_PER_SET)
            ).otherwise(0)
        )
        # Use smaller parts where that improves parallelism by giving every task a tile or two.
        min_parts = F.least(
            F.ceil(num_sets / _MIN_SETS_PER_PART), F.lit(math.isqrt(4 * num_partitions))
        )
        return F.greatest(F.ceil(num_sets / tile_sets), min_parts)

    def get_partner_parts(num_parts: Column, other_role: Column) -> Column:
        should_compare = (num_parts > 0) & (
            (other_role != F.col("role")) | (other_role == _SCANNER)
        )
        return F.when(
            should_compare,
            F.sequence(other_role, _NUM_ROLES * num_parts - 1, F.lit(_NUM_ROLES)),
        ).otherwise(F.array())

    part_counts_df = roles_df.groupBy("leader").agg(
        F.array(*map(count_parts, range(_NUM_ROLES))).alias("parts")
    )
    part = F.col("role") + _NUM_ROLES * F.pmod(
        F.xxhash64("node"), F.get("parts", F.col("role"))
    )
    return (
        lookup_join(roles_df, part_counts_df, "leader")
        .withColumns(
            {
                "part": part,
                "partners": F.flatten(F.transform("parts", get_partner_parts)),
            }
        )
        .filter(F.size("partners") > 0)
        .join(followers_df.select("node", "shingles").hint("merge"), "node")
        .withColumn("partner", F.explode("partners"))
        .withColumns(
            {"left": F.least("part", "partner"), "right": F.greatest("part", "partner")}
        )
        .select(
            "leader",
            "left",
            "right",
            "part",
            "node",
            "weight",
            "size",
            "core",
            "own",
            "earlier",
            "shingles",
        )
        # An explicit partition count stops AQE from coalescing tiles based on their small input size.
        .repartition(num_partitions, "leader", "left", "right")
    )
