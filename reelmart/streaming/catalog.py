"""Tables maintained incrementally from a stream of catalog records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reelmart.functions.dates import parse_date
from reelmart.functions.rules import any_null, any_of, matching_condition_names
from reelmart.model import TITLES
from reelmart.operators.joins import filter_by_keys
from reelmart.plans.loading.export import CatalogExport
from reelmart.plans.loading.loader import load_export
from reelmart.plans.quality.audits import is_invalid
from reelmart.sources.warehouse import Warehouse
from reelmart.streaming.feeds import for_each_batch

QUALITY_COUNTS = "daily_quality_counts"
OFFENDING_RECORDS = "offending_records"
MONTHLY_ADDITIONS = "monthly_additions"
TITLE_VERSIONS = "title_versions"

# A micro-batch is small below this fraction of the total title count. Only then is a merge cheaper than a rewrite.
_SMALL_BATCH_RATIO = 0.1


def keep_star_loaded(records: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Load each micro-batch into the star schema as a separate export. Assigned surrogate keys never change."""

    def load_batch(batch: DataFrame, label: str) -> None:
        load_export(CatalogExport(batch), warehouse, label, series="star-")

    return for_each_batch(records, warehouse, "star", load_batch)


def keep_quality_counts(records: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Count total, invalid and incomplete records per export day, and quarantine those that fail a check."""
    violation_conditions = {
        "invalid_durations": is_invalid("duration"),
        "invalid_ratings": is_invalid("rating"),
        "incomplete": any_null(TITLES.required),
    }

    def update_counts(batch: DataFrame, label: str) -> None:
        failed_records = batch.filter(any_of(violation_conditions.values())).withColumn(
            "faults", matching_condition_names(violation_conditions)
        )
        warehouse.append(OFFENDING_RECORDS, failed_records, label)
        deltas = batch.select(
            F.col("exported_at").cast("date").alias("export_day"),
            F.lit(1).alias("records"),
            *(
                F.when(condition, 1).otherwise(0).alias(name)
                for name, condition in violation_conditions.items()
            ),
        )
        warehouse.replace(
            QUALITY_COUNTS,
            _apply_count_deltas(warehouse, QUALITY_COUNTS, deltas),
            label,
        )

    return for_each_batch(records, warehouse, "quality", update_counts)


def keep_monthly_additions(
    records: DataFrame, warehouse: Warehouse
) -> DataStreamWriter:
    """Count titles by the ``date_added`` month of their latest version.

    An update must retract the title from its previous month, which a streaming aggregation cannot do.
    Instead, a state table holds each title's latest version, and an update emits deltas for both months.
    """
    month = F.trunc(parse_date("date_added"), "month").alias("month_start")
    versions = records.select(
        "source_id", F.struct("exported_at", "row_ord", month).alias("version")
    )

    def update_counts(batch: DataFrame, label: str) -> None:
        changes = _upsert_versions(
            batch.filter(F.isnotnull("source_id")), warehouse, label
        )
        null_key_deltas = batch.filter(F.isnull("source_id")).select(
            "version.month_start", F.lit(1)
        )
        counts = _apply_count_deltas(
            warehouse,
            MONTHLY_ADDITIONS,
            _compute_monthly_deltas(changes).union(null_key_deltas),
        )
        warehouse.replace(MONTHLY_ADDITIONS, counts.filter(F.col("titles") > 0), label)

    return for_each_batch(versions, warehouse, "months", update_counts)


def _upsert_versions(
    versions: DataFrame, warehouse: Warehouse, label: str
) -> DataFrame:
    """Upsert the latest title versions and return the rows inserted or updated by this micro-batch.

    A small micro-batch looks up and merges only its own titles. A large one rewrites the table in a single shuffle.
    """
    existing = warehouse.read_or(TITLE_VERSIONS, versions.limit(0))
    if _is_small_batch(versions, warehouse):
        matched = filter_by_keys(
            existing, versions.select("source_id").distinct(), "source_id"
        )
        warehouse.merge(
            TITLE_VERSIONS,
            _get_latest_versions(versions, matched, label),
            "source_id",
            label,
        )
    else:
        warehouse.replace(
            TITLE_VERSIONS, _get_latest_versions(versions, existing, label), label
        )
    return warehouse.read(TITLE_VERSIONS, label).filter(F.col("took_over_in") == label)


def _is_small_batch(versions: DataFrame, warehouse: Warehouse) -> bool:
    """Return whether a micro-batch is small relative to the number of titles counted so far."""
    if not warehouse.has(MONTHLY_ADDITIONS):
        return False
    total_titles = sum(
        row.titles for row in warehouse.read(MONTHLY_ADDITIONS).collect()
    )
    return versions.count() < _SMALL_BATCH_RATIO * total_titles


def _get_latest_versions(
    incoming: DataFrame, existing: DataFrame, label: str
) -> DataFrame:
    """Return each title's latest ``version``. Changed rows also get the batch label and the ``replaced`` version."""
    combined = incoming.unionByName(
        existing.select("source_id", F.col("version").alias("stored")),
        allowMissingColumns=True,
    )
    titles = combined.groupBy("source_id").agg(
        F.max("version").alias("version"), F.max("stored").alias("stored")
    )
    is_newer = F.isnull("stored") | (F.col("version") > F.col("stored"))
    return titles.select(
        "source_id",
        F.greatest("version", "stored").alias("version"),
        F.when(is_newer, F.col("stored")).alias("replaced"),
        F.when(is_newer, label).alias("took_over_in"),
    )


def _compute_monthly_deltas(changes: DataFrame) -> DataFrame:
    """Return ``titles`` deltas for each changed version: +1 for its month and -1 for the replaced version's month."""
    additions = changes.select("version.month_start", F.lit(1).alias("titles"))
    retractions = changes.filter(F.isnotnull("replaced")).select(
        "replaced.month_start", F.lit(-1)
    )
    return additions.union(retractions)


def _apply_count_deltas(
    warehouse: Warehouse, table: str, deltas: DataFrame
) -> DataFrame:
    """Return the table's counts with ``deltas`` added. The first column of ``deltas`` is the grouping key."""
    key, *count_columns = deltas.columns
    combined = (
        warehouse.read(table).unionByName(deltas) if warehouse.has(table) else deltas
    )
    return combined.groupBy(key).agg(
        *(F.sum(column).alias(column) for column in count_columns)
    )
