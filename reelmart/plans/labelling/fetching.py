"""Call the name service once per distinct name and cache its replies."""

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.replies import call_succeeded, request_url
from reelmart.model import ACTORS
from reelmart.plans.labelling.labels import label_actors, with_lookup_key
from reelmart.sources.folders import TemporaryFolder
from reelmart.sources.name_service import NameService
from reelmart.sources.scratch import get_shared_folder
from reelmart.sources.warehouse import Warehouse

REPLY_LOG = "name_replies"

_log = logging.getLogger(__name__)


def get_distinct_lookup_keys(actors: DataFrame) -> DataFrame:
    """Return the distinct keys to look up, with the number of ``actors`` for each."""
    named_actors = with_lookup_key(actors.filter(F.isnotnull("full_name")))
    return named_actors.groupBy("lookup_key").agg(F.count("*").alias("actors"))


def find_uncached_keys(keys: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the keys that have no logged reply."""
    return keys.join(replies.select("lookup_key").distinct(), "lookup_key", "left_anti")


def fetch_replies(
    keys: DataFrame,
    service: NameService,
    warehouse: Warehouse,
    *,
    retry_failed: bool = False,
    keys_per_write: int = 1_000_000,
) -> DataFrame:
    """Fetch replies for the distinct keys missing from the warehouse's reply log, and return the full log.

    Replies are appended in chunks of about ``keys_per_write``, which limits the requests repeated
    after a restart. With ``retry_failed``, keys whose calls all failed are retried.
    Keys skipped because the service is unresponsive are not logged, so the next run picks them up.
    """
    if warehouse.has(REPLY_LOG):
        reply_log = warehouse.read(REPLY_LOG)
        keys = find_uncached_keys(
            keys, reply_log.filter(call_succeeded()) if retry_failed else reply_log
        )
    key = F.col("lookup_key")
    request = request_url(key, service.url_template) if service.url_template else key
    now = F.convert_timezone(None, F.lit("UTC"), F.localtimestamp())

    requests = keys.select(key, request.alias("request"))
    key_count = keys.count()
    reply_count = 0
    num_chunks = max(1, math.ceil(key_count / keys_per_write))
    with TemporaryFolder(get_shared_folder(warehouse.spark), "requests") as folder:
        requests.withColumn(
            "chunk", F.pmod(F.xxhash64(key), num_chunks)
        ).write.partitionBy("chunk").parquet(folder.path)
        for chunk_dir in (
            folder / f"chunk={chunk_id}" for chunk_id in range(num_chunks)
        ):
            chunk_dir.create()
            replies = service.ask(
                warehouse.spark.read.schema(requests.schema).parquet(chunk_dir.path)
            )
            log_entries = replies.select(
                F.xxhash64(key, now).alias("reply_id"), "*", now.alias("fetched_at")
            )
            reply_count += warehouse.append(REPLY_LOG, log_entries).count()
    if reply_count < key_count:
        _log.warning(
            "the service hangs: %d of %d keys are left for a later run",
            key_count - reply_count,
            key_count,
        )
    return warehouse.read(REPLY_LOG)


def write_labelled_actors(
    actors: DataFrame, replies: DataFrame | NameService, warehouse: Warehouse
) -> DataFrame:
    """Label all actors from a reply log or a live service, and overwrite the actor table.

    With a live service, actors whose lookup could not be sent keep their existing label.
    """
    is_live = isinstance(replies, NameService)
    if is_live:
        replies = fetch_replies(get_distinct_lookup_keys(actors), replies, warehouse)
    return warehouse.replace(
        ACTORS.name, label_actors(actors, replies, keep_unasked=is_live)
    )
