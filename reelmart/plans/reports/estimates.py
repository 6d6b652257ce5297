"""Approximate aggregations using fixed-size sketches, for when an exact result is not worth the shuffle."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.dates import release_gap
from reelmart.functions.text import first_name
from reelmart.model import FACTS
from reelmart.operators.lists import explode_list
from reelmart.sources.warehouse import Warehouse, checksum

ACTOR_SKETCHES = "actor_sketches"

# 2^12 registers take at most 4 KB per sketch and give a standard error of about 1.6%.
_SKETCH_BITS = 12
_PERCENTILES = (50, 90, 99)
# Per-partition sketches are first merged into this many groups, so no single task merges them all.
_MERGE_GROUPS = 256


def sketch_new_facts(facts: DataFrame, warehouse: Warehouse, source: str) -> DataFrame:
    """Append sketches for facts above the ``id`` high-water mark of ``source``, and return all sketches.

    Each load stores a HyperLogLog sketch of the actors and the exact ``fact_rows`` per genre and country.
    Sketches do not support deletes, so an error is raised if previously loaded facts reappear with changes.
    """
    facts = facts.dropna(subset=["actor_id", "listed_in_id", "country_id"])
    audit_aggs = [
        F.count("*").alias("fact_rows"),
        checksum(FACTS.columns).alias("checksum"),
    ]
    if loads := _get_sketched_loads(warehouse, source):
        totals = (
            facts.filter(F.col("id") <= max(loads))
            .groupBy(_find_load_upper_bound(list(loads)))
            .agg(*audit_aggs)
        )
        if any(
            loads[last_id] != (row_count, digest)
            for last_id, row_count, digest in totals.collect()
        ):
            raise ValueError(
                f"facts sketched as {source!r} have changed: name another load or use a new target"
            )
        facts = facts.filter(F.col("id") > max(loads))
    sketches = facts.groupBy("listed_in_id", "country_id").agg(
        F.hll_sketch_agg("actor_id", _SKETCH_BITS).alias("sketch"),
        *audit_aggs,
        F.max("id").alias("last_id"),
    )
    warehouse.append(
        ACTOR_SKETCHES,
        sketches.withColumns({"source": F.lit(source), "load_no": F.lit(len(loads))}),
    )
    return warehouse.read(ACTOR_SKETCHES)


def estimate_actors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct actors across loads, per genre-country pair and per genre (with a null country)."""
    grouping_sets = [["listed_in_id", "country_id"], ["listed_in_id"]]
    return sketches.groupingSets(grouping_sets, "listed_in_id", "country_id").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("actors"),
        F.sum("fact_rows").alias("fact_rows"),
    )


def compute_gap_quantiles(titles: DataFrame) -> DataFrame:
    """Compute the p50, p90, p99 and maximum gap from release to date added, by type and year added.

    Gaps are whole years, so a histogram is both exact and smaller than a quantile sketch.
    """
    group_keys = ["title_type", "year_added"]
    histogram = (
        titles.filter(F.isnotnull("date_added") & F.isnotnull("release_year"))
        .groupBy(
            "title_type",
            F.year("date_added").alias("year_added"),
            release_gap().alias("gap"),
        )
        .count()
    )
    window = Window.partitionBy(*group_keys)
    cumulative_percent = (
        100 * F.sum("count").over(window.orderBy("gap")) / F.sum("count").over(window)
    )
    percentiles = [
        F.min(F.when(F.col("reached") >= percent, F.col("gap"))).alias(f"p{percent}")
        for percent in _PERCENTILES
    ]
    return (
        histogram.withColumn("reached", cumulative_percent)
        .groupBy(*group_keys)
        .agg(
            F.sum("count").alias("titles"), *percentiles, F.max("gap").alias("max_gap")
        )
    )


def find_frequent_first_names(records: DataFrame, share: float = 0.002) -> DataFrame:
    """Find first names that account for at least ``share`` of all cast entries, in a single pass.

    All such names are returned, none below ``share / 2`` is returned, and the frequency error is at
    most ``share / 4``. The sketch's count error is bounded by ``3.5 * entries / max_tracked``.
    """
    max_tracked = math.ceil(3.5 / (share / 4))
    top_k = math.ceil(2 / share)
    entries = explode_list(
        records.select("cast_names"), "cast_names", "entry_pos", "entry"
    )
    sketches = (
        entries.select(first_name("entry").alias("first_name"))
        .filter(F.col("first_name") != "")
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(first_name, {max_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("entries"),
        )
    )
    # Spark cannot merge zero sketches. Group by a constant so that empty input yields no rows instead.
    merged = sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
        F.sum("entries").alias("entries"),
    )
    return (
        merged.select(
            "entries", F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
        )
        .filter(F.col("count") >= 0.75 * share * F.col("entries"))
        .select(F.col("item").alias("first_name"), F.col("count").alias("credits"))
    )


def _get_sketched_loads(
    warehouse: Warehouse, source: str
) -> dict[int, tuple[int, int]]:
    """Return the row count and checksum of each previous load, keyed by its maximum fact id."""
    if not warehouse.has(ACTOR_SKETCHES):
        return {}
    loads = (
        warehouse.read(ACTOR_SKETCHES)
        .filter(F.col("source") == source)
        .groupBy("load_no")
    )
    totals = loads.agg(F.max("last_id"), F.sum("fact_rows"), F.bit_xor("checksum"))
    return {
        last_id: (row_count, digest)
        for _, last_id, row_count, digest in totals.collect()
    }


def _find_load_upper_bound(last_ids: list[int]) -> Column:
    return F.array_min(
        F.filter(F.lit(last_ids), lambda last_id: last_id >= F.col("id"))
    )
