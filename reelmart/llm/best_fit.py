"""Best-fit bin packing in bulk-synchronous supersteps.

Each superstep processes one DataFrame of unassigned items and gaps (free space in open bins):

1. Sort by descending size, gaps first on ties. Split the rows into ranges that tasks rank independently.
2. Compute a running sum, counting a gap as +1 and an item as -1. As in bracket matching, each item pairs
   with the last preceding gap at the same level of that sum. This gap is the item's successor: the
   smallest one that fits it and is not taken by a larger item. Levels are independent, so they can be
   processed in parallel, in window partitions keyed by ``lane``.
3. Allocate new bins for the largest unmatched items. The rest become candidates for an already
   matched gap, which accepts candidates in rank order for as long as they fit.
4. Update the gap sizes and repeat with the remaining items.

The number of supersteps depends on the size distribution, not on the number of items.
"""

import logging
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.operators.groups import union_all
from reelmart.session import get_shuffle_partitions
from reelmart.sources.scratch import materialize

log = logging.getLogger(__name__)

# Items that fit at least this many to a bin pack tightly in any order, so their size classes can share a superstep.
_SMALL_ITEMS_PER_BIN = 4
_MIN_ROWS_PER_RANGE = 200


class Range(NamedTuple):
    """Consecutive rows in sort order with the same ``size``, ``is_gap`` and ``shard``."""

    size: int
    is_gap: bool
    shard: int
    rows: int


@dataclass(frozen=True)
class BinAllocation:
    """Bins allocated in a superstep: ``bins`` bins numbered from ``first``, with ``items`` items each."""

    first: int
    bins: int
    items: int


def best_fit(items_df: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """Assign items to bins. Each item must have a unique ``id`` and a ``size`` from 1 to ``capacity``.

    Returns a DataFrame of ``id``, ``bin`` (zero-based) and ``offset``, plus the number of bins. Only
    range row counts are collected to the driver: two per possible size and two per task.
    """
    null_assignment = {
        "bin": F.lit(None).cast("long"),
        "offset": F.lit(None).cast("long"),
    }
    step_dfs = [
        items_df.select("id", "size", F.lit(False).alias("is_gap")).withColumns(
            null_assignment
        )
    ]
    num_bins = 0
    while True:
        state_df, ranges = _split_into_ranges(step_dfs[-1].filter(F.isnull("bin")))
        if not ranges:
            break
        lanes_df, allocation = _assign_lanes(state_df, ranges, capacity, num_bins)
        step_dfs.append(materialize(_settle(lanes_df, allocation, capacity)))
        num_bins += allocation.bins
        log.info("superstep %d: %d bins so far", len(step_dfs) - 1, num_bins)
    return (
        union_all(step_dfs).filter(F.isnotnull("bin")).select("id", "bin", "offset"),
        num_bins,
    )


def _split_into_ranges(state_df: DataFrame) -> tuple[DataFrame, list[Range]]:
    """Return the items and usable gaps with a ``shard`` column, plus the sorted ranges.

    To mitigate skew, a size that exceeds the target rows per task is hashed into multiple shards.
    """

    def collect_ranges(sharded_df: DataFrame) -> list[Range]:
        return [
            Range(*row)
            for row in sharded_df.groupBy("size", "is_gap", "shard").count().collect()
        ]

    state_df = state_df.withColumn("shard", F.lit(0))
    ranges = collect_ranges(state_df)
    min_item_size = min((r.size for r in ranges if not r.is_gap), default=None)
    if min_item_size is None:
        return state_df, []
    state_df, ranges = state_df.filter(F.col("size") >= min_item_size), [
        r for r in ranges if r.size >= min_item_size
    ]
    target_rows = max(
        sum(r.rows for r in ranges) // get_shuffle_partitions(state_df.sparkSession),
        _MIN_ROWS_PER_RANGE,
    )
    shard_counts = [1] * (max(r.size for r in ranges) + 1)
    for r in ranges:
        shard_counts[r.size] += r.rows // target_rows
    if max(shard_counts) > 1:
        shards_by_size = F.from_json(F.lit(str(shard_counts)), "array<int>")
        state_df = state_df.withColumn(
            "shard", F.pmod(F.hash("id"), shards_by_size[F.col("size").cast("int")])
        )
        ranges = collect_ranges(state_df)
    return state_df, sorted(ranges, key=lambda r: (-r.size, not r.is_gap, r.shard))


def _assign_lanes(
    state_df: DataFrame, ranges: list[Range], capacity: int, next_bin: int
) -> tuple[DataFrame, BinAllocation]:
    """Assign each row a partition key (``lane``) and sort position (``place``). Negative lanes are new bins."""
    depths = [0, *accumulate(r.rows if r.is_gap else -r.rows for r in ranges)]
    min_depths = list(accumulate(depths, min))
    positions = accumulate((r.rows for r in ranges), initial=0)
    # All shards of a (size, is_gap) key use the minimum depth reached before the key's first shard.
    min_depth_by_key = {
        r[:2]: min_depth for r, min_depth in reversed(list(zip(ranges, min_depths)))
    }
    range_starts = [
        {
            **r._asdict(),
            "depth": depth,
            "low": min_depth_by_key[r[:2]],
            "first": position,
        }
        for r, depth, position in zip(ranges, depths, positions)
    ]
    unmatched_size = next(
        (r.size for r, depth in zip(ranges, depths[1:]) if depth < 0), None
    )
    allocation = (
        _allocate_bins(ranges, unmatched_size, capacity, next_bin)
        if unmatched_size
        else BinAllocation(next_bin, 0, 1)
    )

    keys = ["size", "is_gap", "shard"]
    ranked_df = state_df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*keys).orderBy("id")) - 1
    )
    joined_df = ranked_df.join(
        F.broadcast(
            state_df.sparkSession.createDataFrame(pa.Table.from_pylist(range_starts))
        ),
        keys,
    )
    level = F.col("depth") + F.when(F.col("is_gap"), F.col("rank") + 1).otherwise(
        -F.col("rank")
    )
    # Each unmatched item sets a new minimum depth, so their levels are 0, -1, -2, ... by descending size.
    needs_new_bin = (
        ~F.col("is_gap")
        & (level <= F.col("low"))
        & (-level < allocation.bins * allocation.items)
    )
    # At most this many levels have a free gap at once, so taking levels modulo this count preserves all matches.
    num_lanes = max(
        1, *(depth - min_depth for depth, min_depth in zip(depths, min_depths))
    )
    # A lane needs only as many candidates of one size as fit in a bin. Defer the rest to their own lanes.
    is_deferred = ~F.col("is_gap") & (
        F.col("low") - level >= F.floor(capacity / F.col("size")) * num_lanes
    )
    lane = (
        F.when(needs_new_bin, -1 - F.floor(-level / allocation.items))
        .when(is_deferred, num_lanes - level)
        .otherwise(F.pmod(level, F.lit(num_lanes)))
    )
    position = F.col("first") + F.col("rank")
    return (
        joined_df.select(
            "id", "size", "is_gap", lane.alias("lane"), position.alias("place")
        ),
        allocation,
    )


def _allocate_bins(
    ranges: list[Range], unmatched_size: int, capacity: int, next_bin: int
) -> BinAllocation:
    """Allocate new bins using a lower bound on the number needed, given the largest unmatched item's size.

    Only items in the same size class (same number of items per bin) are counted. Smaller items may
    still fit in the remaining gaps.
    """
    items_per_bin = capacity // unmatched_size
    min_class_size = capacity // (items_per_bin + 1) + 1
    max_gap = max((r.size for r in ranges if r.is_gap), default=0)
    item_ranges = [r for r in ranges if not r.is_gap and r.size >= min_class_size]
    free_slots = sum(r.rows * (r.size // min_class_size) for r in ranges if r.is_gap)
    overflow = max(
        sum(r.rows for r in item_ranges) - free_slots,
        sum(r.rows for r in item_ranges if r.size > max_gap),
    )
    num_bins = -(-overflow // items_per_bin)
    if items_per_bin >= _SMALL_ITEMS_PER_BIN:
        free_space = accumulate(
            r.rows * (r.size if r.is_gap else -r.size) for r in ranges
        )
        num_bins = max(num_bins, -(min(free_space) // capacity))
    return BinAllocation(next_bin, num_bins, items_per_bin)


def _settle(swept: DataFrame, opening: BinAllocation, capacity: int) -> DataFrame:
    """Assign candidates to each gap in rank order. Return assigned items, unassigned items and remaining gaps."""
    is_gap = F.col("is_gap")
    is_new_bin = F.col("lane") < 0
    lane_window = (
        Window.partitionBy("lane")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )

    def get_gap_value(column: str, new_bin_value: Column) -> Column:
        return F.when(is_new_bin, new_bin_value).otherwise(
            F.last(F.when(is_gap, F.col(column)), True).over(lane_window)
        )

    candidates_df = swept.withColumns(
        {
            "gap": get_gap_value("id", opening.first - 1 - F.col("lane")),
            "room": get_gap_value("size", F.lit(capacity)),
        }
    )
    gap_window = Window.partitionBy("lane", "gap").orderBy("place")
    candidates_df = candidates_df.withColumns(
        {
            "wanted": F.sum(F.when(is_gap, 0).otherwise(F.col("size"))).over(
                gap_window
            ),
            "speaks_for_gap": F.row_number().over(gap_window) == 1,
        }
    )
    fits = F.col("wanted") <= F.col("room")
    full_gap_window = gap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    candidates_df = candidates_df.withColumn(
        "left",
        F.col("room") - F.max(F.when(fits, F.col("wanted"))).over(full_gap_window),
    )

    offset = capacity - F.col("room") + F.col("wanted") - F.col("size")
    item = F.struct(
        "id", "size", F.lit(False), F.when(fits, F.col("gap")), F.when(fits, offset)
    )
    gap = F.struct("gap", "left", F.lit(True), F.lit(None), F.lit(None))
    row_schema = (
        "struct<id: long, size: long, is_gap: boolean, bin: long, offset: long>"
    )
    should_emit_gap = F.col("speaks_for_gap") & (F.col("left") > 0)
    output_rows = F.array(
        F.when(~is_gap, item.cast(row_schema)),
        F.when(should_emit_gap, gap.cast(row_schema)),
    )
    return candidates_df.select(F.inline(output_rows)).filter(F.isnotnull("id"))
