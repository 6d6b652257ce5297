"""Table-level fact checks: duplicates, missing rows and unreferenced dimension members."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.model import DIMENSIONS, FACTS, FOREIGN_KEYS, LIST_DIMENSIONS, Star
from reelmart.operators.groups import union_all
from reelmart.operators.joins import flag_matches, lookup_join
from reelmart.plans.quality.constraints import find_dangling_keys
from reelmart.sources.scratch import materialize


def classify_facts(star: Star) -> DataFrame:
    """Label each fact with the first matching ``verdict``: ``no_title``, ``orphan``, ``repeat`` or ``clean``.

    For a duplicate (``repeat``), ``kept_id`` is the lowest fact id with the same four foreign keys. Facts
    are joined only to the dangling keys, which are materialized first so Spark can broadcast them if small.
    """
    duplicate_keys = (
        star[FACTS]
        .groupBy(*FOREIGN_KEYS)
        .agg(F.min("id").alias("first_id"), F.count("*").alias("copies"))
        .filter(F.col("copies") > 1)
    )
    facts = star[FACTS]
    dangling_keys = materialize(find_dangling_keys(star[FACTS], star))
    for key in FOREIGN_KEYS:
        missing_ids = dangling_keys.filter(F.col("foreign_key") == key).select(
            F.col("member_id").alias(key)
        )
        facts = flag_matches(facts, missing_ids, key, f"dangling_{key}")
    verdict = (
        F.when(F.isnull("show_id") | F.col("dangling_show_id"), "no_title")
        .when(F.greatest(*(f"dangling_{key}" for key in FOREIGN_KEYS)), "orphan")
        .when(F.col("first_id") < F.col("id"), "repeat")
        .otherwise("clean")
    )
    kept_id = F.when(F.col("verdict") == "repeat", F.col("first_id"))
    return (
        lookup_join(facts, duplicate_keys, FOREIGN_KEYS, match_nulls=True)
        .withColumn("verdict", verdict)
        .select(*FACTS.columns, "verdict", kept_id.alias("kept_id"))
    )


def find_incomplete_titles(facts: DataFrame, titles: DataFrame) -> DataFrame:
    """Return titles whose facts are not exactly the cross product of their dimension members.

    A null key counts as a member, and a title with no facts is expected to have one row.
    """
    facts_with_title = facts.filter(F.isnotnull("show_id"))
    actual_counts = (
        facts_with_title.groupBy(*FOREIGN_KEYS)
        .count()
        .groupBy("show_id")
        .agg(F.sum("count").alias("fact_rows"), F.count("*").alias("combinations"))
    )
    keys = [dimension.key for dimension in LIST_DIMENSIONS]
    cross_product_size = math.prod(F.count_if(F.col("key") == key) for key in keys)
    expected_counts = (
        facts_with_title.unpivot("show_id", keys, "key", "member_id")
        .distinct()
        .groupBy("show_id")
        .agg(cross_product_size.alias("expected_rows"))
    )
    combinations = F.col("combinations")
    return (
        actual_counts.join(expected_counts, "show_id")
        .join(titles.select("show_id"), "show_id", "full")
        .fillna({"fact_rows": 0, "combinations": 0, "expected_rows": 1})
        .filter(
            (combinations != F.col("fact_rows"))
            | (combinations != F.col("expected_rows"))
        )
    )


def find_unused_members(star: Star) -> DataFrame:
    """Return dimension rows that are not referenced by any fact."""
    return union_all(
        star[dimension]
        .join(star[FACTS].select(dimension.key).distinct(), dimension.key, "left_anti")
        .select(
            F.lit(dimension.kind).alias("dimension"),
            F.col(dimension.key).alias("member_id"),
            F.col(dimension.name_column).alias("member_name"),
        )
        for dimension in DIMENSIONS
    )
