"""Incrementally update actor tables from streams of service replies or facts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reelmart.model import ACTORS
from reelmart.operators.joins import lookup_join, filter_by_keys
from reelmart.plans.labelling.labels import (
    latest_labels,
    with_gender_column,
    with_lookup_key,
)
from reelmart.plans.reports.costars import CostarQuestion, candidates, titles_of
from reelmart.sources.warehouse import Warehouse, compute_fingerprint
from reelmart.streaming.feeds import for_each_batch

LABELLED_ACTORS = "labelled_actors"
REPEAT_COSTARS = "repeat_costars"
ANCHOR_TITLES = "anchor_titles"
CANDIDATE_CREDITS = "candidate_credits"
SHARED_CREDITS = "shared_credits"
_KEYED_ACTORS = "keyed_actors"


def keep_actors_labelled(
    replies: DataFrame, warehouse: Warehouse, actors: DataFrame
) -> DataStreamWriter:
    """Update each actor with the gender label and ``reply_id`` of the latest reply for their name.

    Streaming state holds the latest reply per key, so older replies that arrive late have no effect. Actors
    are written once, sorted by lookup key, so a small micro-batch reads only the Parquet pages for its keys.
    After the first micro-batch, only actors whose key received a reply are written.
    """
    initial_actors = with_gender_column(actors).withColumn(
        "reply_id", F.lit(None).cast("bigint")
    )
    actor_names = actors.drop("gender", "reply_id")
    keyed_actors = warehouse.replace(
        _KEYED_ACTORS,
        with_lookup_key(actor_names).sort("lookup_key", ACTORS.key),
        compute_fingerprint(actor_names),
    )

    def upsert_labels(labels: DataFrame, batch_label: str) -> None:
        affected_actors = filter_by_keys(keyed_actors, labels, "lookup_key")
        updated_actors = lookup_join(
            affected_actors, labels, "lookup_key", "inner"
        ).select(*initial_actors.columns)
        warehouse.merge(
            LABELLED_ACTORS,
            updated_actors,
            ACTORS.key,
            batch_label,
            initial=initial_actors,
        )

    return for_each_batch(
        latest_labels(replies), warehouse, "labels", upsert_labels
    ).outputMode("update")


def keep_repeat_costars(
    facts: DataFrame, warehouse: Warehouse, actors: DataFrame, question: CostarQuestion
) -> DataStreamWriter:
    """Maintain a table of the actors who match the co-star query, keyed by ``actor_id``.

    A co-star is matched to the anchor actor in the micro-batch containing the later of their two credits.
    Credits can arrive in either order with unbounded delay, so state tables store the anchor's titles,
    candidate co-star credits, and credits shared with the anchor. Historical credits are scanned only
    when a micro-batch adds a title for the anchor.
    """
    anchors = actors.filter(question.is_anchor())
    costars = candidates(actors, question).select("actor_id", "full_name")

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        anchor_titles = _append_distinct(
            warehouse, ANCHOR_TITLES, titles_of(batch, anchors), batch_label
        )
        credits = lookup_join(
            batch.distinct(), costars.select("actor_id"), "actor_id", "inner"
        )
        shared_credits = _append_distinct(
            warehouse,
            SHARED_CREDITS,
            _match_anchor_credits(credits, anchor_titles, warehouse, batch_label),
            batch_label,
        )
        updated_counts = (
            shared_credits.groupBy("actor_id")
            .agg(
                F.count("*").alias("shared_titles"),
                F.bool_or("is_new").alias("has_changed"),
            )
            .filter(
                F.col("has_changed") & (F.col("shared_titles") > question.more_than)
            )
        )
        updated_costars = costars.join(
            updated_counts.drop("has_changed"), "actor_id"
        ).dropDuplicates(["actor_id"])
        warehouse.merge(REPEAT_COSTARS, updated_costars, ACTORS.key, batch_label)

    return for_each_batch(
        facts.select("show_id", "actor_id").dropna(),
        warehouse,
        "costars",
        process_batch,
    )


def _match_anchor_credits(
    credits: DataFrame, anchor_titles: DataFrame, warehouse: Warehouse, batch_label: str
) -> DataFrame:
    """Append a batch's credits. Return those matching anchor titles, plus historical ones for new anchor titles."""
    new_titles = anchor_titles.filter("is_new")
    historical_credits = (
        None if new_titles.isEmpty() else warehouse.read_or(CANDIDATE_CREDITS, None)
    )
    batch_credits = warehouse.append(CANDIDATE_CREDITS, credits, batch_label)
    matches = lookup_join(
        batch_credits, anchor_titles.select("show_id"), "show_id", "inner"
    )
    return (
        matches
        if historical_credits is None
        else matches.unionByName(
            filter_by_keys(historical_credits, new_titles, "show_id")
        )
    )


def _append_distinct(
    warehouse: Warehouse, table: str, df: DataFrame, batch_label: str
) -> DataFrame:
    """Add rows to a table, deduplicate, and return the full table with newly added rows flagged ``is_new``."""
    combined_df = df.withColumn("is_new", F.lit(True))
    if warehouse.has(table):
        combined_df = combined_df.unionByName(
            warehouse.read(table).withColumn("is_new", F.lit(False))
        )
    return warehouse.replace(
        table,
        combined_df.groupBy(*df.columns).agg(F.bool_and("is_new").alias("is_new")),
        batch_label,
    )
