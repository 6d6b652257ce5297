"""Append pending fact batches, each one atomically."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.model import FACTS
from reelmart.operators.groups import with_group_totals
from reelmart.operators.joins import flag_matches, lookup_join, filter_by_batch_keys
from reelmart.plans.loading.loader import LOADED, SKIPPED
from reelmart.sources.warehouse import Warehouse

REJECTED = "rejected"


def classify_batches(batches: DataFrame, facts: DataFrame) -> DataFrame:
    """Classify all batches at once as loaded, skipped or rejected.

    A batch with a null or duplicate id is rejected. A valid batch is skipped if any of its ids exists
    in ``facts`` or in an earlier valid batch. Ids in skipped batches still count as conflicts, so
    batches need not be evaluated sequentially.
    """
    ids = batches.select("batch_id", "id")
    batch_stats = ids.groupBy("batch_id").agg(
        F.count("*").alias("batch_rows"),
        (F.count_distinct("id") == F.count("*")).alias("is_sound"),
    )
    candidate_ids = lookup_join(
        ids, batch_stats.filter("is_sound"), "batch_id", "left_semi"
    )
    candidate_ids = with_group_totals(
        candidate_ids, ["id"], F.min("batch_id").alias("first_batch")
    )
    conflict_flags = (
        flag_matches(
            candidate_ids, filter_by_batch_keys(facts, batches, "id"), "id", "is_stored"
        )
        .groupBy("batch_id")
        .agg(
            F.some(
                F.col("is_stored") | (F.col("first_batch") < F.col("batch_id"))
            ).alias("collides")
        )
    )
    outcome = (
        F.when(~F.col("is_sound"), REJECTED)
        .when(F.col("collides"), SKIPPED)
        .otherwise(LOADED)
    )
    return batch_stats.join(conflict_flags, "batch_id", "left").select(
        "batch_id",
        outcome.alias("outcome"),
        "batch_rows",
        F.when(outcome == LOADED, F.col("batch_rows"))
        .otherwise(0)
        .alias("appended_rows"),
    )


def append_batches(batches: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append the loadable batches to the fact table in a single write, and return the outcomes."""
    outcomes = warehouse.replace(
        "batch_outcomes", classify_batches(batches, warehouse.read(FACTS.name))
    )
    loadable = outcomes.filter(F.col("outcome") == LOADED)
    if not loadable.isEmpty():
        warehouse.append(
            FACTS.name,
            lookup_join(batches, loadable, "batch_id", "left_semi").drop("batch_id"),
        )
    return outcomes
