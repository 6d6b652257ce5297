"""Jobs that backfill each streaming table from a stored table and return its final state."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.model import ACTORS, FACTS, FEMALE
from reelmart.plans.reports.costars import ANCHOR, CostarQuestion
from reelmart.sources.tables import DataFolder
from reelmart.sources.warehouse import Warehouse
from reelmart.streaming import actors, catalog
from reelmart.streaming.feeds import backfill


def stream_star_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the new export into a star schema and count the titles and fact rows per actor."""
    warehouse = Warehouse(spark, target)
    backfill(
        DataFolder(spark, data_dir).records, warehouse, "star", catalog.keep_star_loaded
    )
    counts = (
        warehouse.read(FACTS.name)
        .groupBy("actor_id")
        .agg(
            F.count_distinct("show_id").alias("titles"), F.count("*").alias("fact_rows")
        )
    )
    actor_dim = warehouse.read(ACTORS.name).select("full_name", "actor_id")
    return (
        actor_dim.join(counts, "actor_id", "left")
        .select("full_name", *counts.columns)
        .fillna(0)
    )


def stream_quality_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the new export and count its invalid and incomplete records per day."""
    warehouse = Warehouse(spark, target)
    backfill(
        DataFolder(spark, data_dir).records,
        warehouse,
        "quality",
        catalog.keep_quality_counts,
    )
    return warehouse.read(catalog.QUALITY_COUNTS)


def stream_monthly_additions(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the new export and count titles per month, accounting for duplicates and updates."""
    warehouse = Warehouse(spark, target)
    backfill(
        DataFolder(spark, data_dir).records,
        warehouse,
        "months",
        catalog.keep_monthly_additions,
    )
    return warehouse.read(catalog.MONTHLY_ADDITIONS)


def stream_actor_labels(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Stream the reply log and update the stored actors' gender labels as replies arrive."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, target)
    backfill(
        data.replies,
        warehouse,
        "labels",
        partial(actors.keep_actors_labelled, actors=data.actors),
    )
    return warehouse.read(actors.LABELLED_ACTORS).select(
        "actor_id", "gender", "reply_id"
    )


def stream_repeat_costars(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    anchor: str = ANCHOR,
    gender: str = FEMALE,
    more_than: int = 1,
) -> DataFrame:
    """Stream the fact table and incrementally update the list of a given actor's repeat co-stars."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, target)
    costar_query = CostarQuestion(anchor, gender, more_than)
    job = partial(actors.keep_repeat_costars, actors=data.actors, question=costar_query)
    backfill(data.facts, warehouse, "costars", job)
    return warehouse.read(actors.REPEAT_COSTARS)
