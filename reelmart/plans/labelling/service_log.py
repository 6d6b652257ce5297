"""Parse and aggregate the name service's reply log. Rows with the same ``reply_id`` are duplicates."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.replies import call_succeeded, reply_label


def parse_replies(replies: DataFrame) -> DataFrame:
    """Return deduplicated replies with their label and ``outcome``: answered, malformed or failed."""
    outcome = (
        F.when(~call_succeeded(), "failed")
        .when(F.isnull("gender"), "malformed")
        .otherwise("answered")
    )
    # Parse before deduplicating to avoid shuffling the reply bodies.
    metadata_cols = ["reply_id", "lookup_key", "fetched_at"]
    parsed = replies.select(
        *metadata_cols, "status", reply_label().alias("gender")
    ).distinct()
    return parsed.select(*metadata_cols, outcome.alias("outcome"), "gender")


def compute_daily_health(replies: DataFrame) -> DataFrame:
    """Return daily counts of total, failed and malformed replies, distinct keys and repeat calls."""
    outcome = F.col("outcome")
    daily_key_counts = (
        parse_replies(replies)
        .groupBy("lookup_key", F.col("fetched_at").cast("date").alias("fetch_day"))
        .agg(
            F.count("*").alias("replies"),
            F.count_if(outcome == "failed").alias("failed"),
            F.count_if(outcome == "malformed").alias("malformed"),
        )
    )
    # After aggregation each key has only one row per day, so hot keys do not skew this window.
    first_day = F.min("fetch_day").over(Window.partitionBy("lookup_key"))
    return (
        daily_key_counts.withColumn("is_new_key", F.col("fetch_day") == first_day)
        .groupBy("fetch_day")
        .agg(
            *(
                F.sum(metric).alias(metric)
                for metric in ("replies", "failed", "malformed")
            ),
            F.count("*").alias("distinct_keys"),
            (F.sum("replies") - F.count_if("is_new_key")).alias("repeat_calls"),
        )
    )
