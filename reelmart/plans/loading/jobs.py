"""Jobs that build, update and publish the star schema."""

import hashlib
import logging
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.model import (
    ACTORS,
    COUNTRIES,
    FACTS,
    GENRES,
    LIST_DIMENSIONS,
    TITLES,
    Dimension,
)
from reelmart.operators.groups import union_all
from reelmart.operators.joins import flag_matches
from reelmart.plans.loading import (
    batches,
    flatten,
    history,
    legacy,
    matching,
    publishing,
    refresh,
    revisions,
)
from reelmart.plans.loading.export import CatalogExport
from reelmart.plans.loading.loader import load_csv, load_export
from reelmart.session import run_in_parallel
from reelmart.sources import csv_exports
from reelmart.sources.csv_output import write_csv
from reelmart.sources.jdbc import Database
from reelmart.sources.metastore import SqlDatabase
from reelmart.sources.scratch import materialize, resolve_target_folder
from reelmart.sources.tables import DataFolder
from reelmart.sources.warehouse import Warehouse, compute_fingerprint

_log = logging.getLogger(__name__)


def read_catalog_csv(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    csv_folder: str | None = None,
    null_tokens: Sequence[str] = (),
) -> DataFrame:
    """Read the delivered CSV files, or those in ``csv_folder``, into typed records in file order."""
    delivery = DataFolder(spark, data_dir).delivery(csv_folder)
    return csv_exports.read_records(delivery, Warehouse(spark, target), null_tokens)


def load_star_from_files(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    csv_folder: str | None = None,
    null_tokens: Sequence[str] = (),
    match_on_title: bool = False,
) -> DataFrame:
    """Load the delivered CSV files, or those in ``csv_folder``, and return the facts with member names.

    Values equal to one of ``null_tokens`` are read as null. With ``match_on_title``, facts reference the
    last title row with the same title text as their record.
    """
    delivery = DataFolder(spark, data_dir).delivery(csv_folder)
    star = load_csv(
        delivery,
        Warehouse(spark, target),
        null_tokens=null_tokens,
        match_on_title=match_on_title,
    )
    return matching.with_member_names(star[FACTS], star)


def load_star_from_records(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    null_tokens: Sequence[str] = (),
    match_on_title: bool = False,
) -> DataFrame:
    """Load the new export into a star, or resume an interrupted load, and return each table's outcome and row count."""
    warehouse = Warehouse(spark, target)
    records = legacy.replace_null_tokens(
        DataFolder(spark, data_dir).records, null_tokens
    )
    outcomes = load_export(
        CatalogExport(records), warehouse, match_on_title=match_on_title
    )
    return union_all(
        warehouse.read(table).select(
            F.lit(table).alias("table_name"),
            F.lit(outcome).alias("outcome"),
            F.count("*").alias("row_count"),
        )
        for table, outcome in outcomes.items()
    )


def build_dim_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the title dimension of the new export: one typed row per record, numbered from 0."""
    return CatalogExport(DataFolder(spark, data_dir).records).titles()


def build_dim_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the genre dimension of the new export, numbered from 1 in first-seen order."""
    return CatalogExport(DataFolder(spark, data_dir).records).new_members(GENRES)


def build_dim_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the country dimension of the new export, numbered from 1 in first-seen order."""
    return CatalogExport(DataFolder(spark, data_dir).records).new_members(COUNTRIES)


def build_dim_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the actor dimension of the new export, with first and last names."""
    return CatalogExport(DataFolder(spark, data_dir).records).new_members(ACTORS)


def build_fact_title(
    spark: SparkSession, data_dir: str, match_on_title: bool = False
) -> DataFrame:
    """Build the fact table of the new export: the cross product of each record's genres, countries and cast."""
    export = CatalogExport(DataFolder(spark, data_dir).records)
    members = run_in_parallel(
        spark,
        lambda dimension: materialize(export.new_members(dimension)),
        LIST_DIMENSIONS,
    )
    dimensions = dict(zip(LIST_DIMENSIONS, members, strict=True))
    if match_on_title:
        dimensions[TITLES] = export.titles()
    return export.facts(dimensions, match_on_title=match_on_title)


def resolve_list_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up every list entry of the new export in the stored dimensions."""
    data = DataFolder(spark, data_dir)
    return matching.resolve_entries(data.records, data.tables(*LIST_DIMENSIONS))


def match_titles_last_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each new record to the latest stored title with the same title text."""
    data = DataFolder(spark, data_dir)
    return matching.match_titles(data.records, data.titles)


def latest_catalog_rows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Deduplicate the new export to the current version of each title, and write it to ``current_records``."""
    current = revisions.current_records(DataFolder(spark, data_dir).records)
    written = Warehouse(spark, target).replace("current_records", current)
    return written.select(
        "row_ord", "source_id", "title", "rating", "date_added", "versions"
    )


def build_title_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write every title version in the new export, with its validity period, to ``title_history``."""
    versions = history.build_title_versions(DataFolder(spark, data_dir).records)
    return (
        Warehouse(spark, target)
        .replace("title_history", versions)
        .drop(*history.ATTRIBUTES)
    )


def reconcile_legacy_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the new export with both standard and legacy rules, and list the titles that differ."""
    return legacy.compare_loads(
        DataFolder(spark, data_dir).records, resolve_target_folder(spark, target)
    )


def reconcile_catalog_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credits that the new export adds to or removes from stored titles."""
    data = DataFolder(spark, data_dir)
    return revisions.diff_casts(data.records, data.titles, data.facts, data.actors)


def merge_dimension_members(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Insert the export's new genres, countries and actors, leaving existing rows unchanged."""
    warehouse = Warehouse(spark, target)
    data = DataFolder(spark, data_dir, warehouse)
    export = CatalogExport(data.records)
    label = compute_fingerprint(data.records)

    def merge_dimension(dimension: Dimension) -> DataFrame:
        warehouse.seed({dimension.name: data.table(dimension)})
        new_members = export.new_members(dimension, warehouse.read(dimension.name))
        new_members = warehouse.append(dimension.name, new_members, label)
        return flag_matches(
            warehouse.read(dimension.name), new_members, dimension.key, "is_new"
        ).select(
            F.lit(dimension.kind).alias("dimension"),
            F.col(dimension.key).alias("member_id"),
            F.col(dimension.name_column).alias("member_name"),
            "is_new",
        )

    return union_all(run_in_parallel(spark, merge_dimension, LIST_DIMENSIONS))


def upsert_catalog_titles(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the new export into the title dimension, and return each title with its outcome."""
    warehouse = Warehouse(spark, target)
    data = DataFolder(spark, data_dir, warehouse)
    records = data.records
    existing_titles = data.titles
    tables = {
        "title_changes": revisions.detect_title_changes(records, existing_titles),
        "untitled_records": revisions.find_untitled_records(records),
    }
    changes = warehouse.replace_all(tables)["title_changes"]
    warehouse.merge(
        TITLES.name, changes.drop("outcome"), TITLES.key, initial=existing_titles
    )
    merged = warehouse.read(TITLES.name).join(
        changes.select("show_id", "outcome"), "show_id", "left"
    )
    return merged.fillna({"outcome": "unchanged"})


def append_catalog_to_star(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the new export into a copy of the stored star, and return the appended facts."""
    warehouse = Warehouse(spark, target)
    data = DataFolder(spark, data_dir, warehouse)
    warehouse.seed({table.name: df for table, df in data.star.items()})
    label = compute_fingerprint(data.records)
    load_export(CatalogExport(data.records), warehouse, label)
    return warehouse.read(FACTS.name, label)


def refresh_star_from_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh a copy of the stored star from the new export, and return its facts with member names."""
    warehouse = Warehouse(spark, target)
    data = DataFolder(spark, data_dir, warehouse)
    star = refresh.refresh_star(data.records, data.star, warehouse)
    enriched_facts = matching.with_member_names(
        star[FACTS].withColumnRenamed("show_id", "title_key"), star
    )
    return enriched_facts.select(
        F.col("title_key").alias("show_id"), "full_name", "listed_in", "country"
    )


def append_batches_once(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Idempotently append the pending fact batches to a copy of the stored facts."""
    warehouse = Warehouse(spark, target)
    data = DataFolder(spark, data_dir, warehouse)
    warehouse.seed({FACTS.name: data.facts})
    return batches.append_batches(data.fact_batches, warehouse)


def build_title_bridges(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the actor, genre and country bridge tables, and return their union."""
    bridges = flatten.build_bridge_tables(DataFolder(spark, data_dir).facts)
    tables = {f"bridge_{dimension.kind}": df for dimension, df in bridges.items()}
    written = Warehouse(spark, target).replace_all(tables)
    return union_all(
        df.withColumnRenamed(dimension.key, "member_id").select(
            F.lit(dimension.kind).alias("bridge"), "*"
        )
        for dimension, df in zip(bridges, written.values(), strict=True)
    )


def export_flat_catalog(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the stored star to CSV in a new subfolder, and return the list columns read back from it."""
    folder = (
        resolve_target_folder(spark, target)
        / f"flat_catalog_{datetime.now(UTC):%Y%m%d_%H%M%S_%f}"
    )
    written = write_csv(
        flatten.flatten_catalog(DataFolder(spark, data_dir).star), folder
    )
    _log.info("wrote the catalog to %s", folder.path)
    return written.select(
        "show_id", "title", F.col("cast").alias("cast_names"), "country", "listed_in"
    )


def copy_star(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append the stored star to a warehouse, and return each table's row count, key range and outcome.

    A table is skipped entirely if any of its keys already exists in the warehouse.
    """
    star = DataFolder(spark, data_dir).star
    warehouse = Warehouse(spark, target)
    return union_all(
        publishing.key_ranges({table: warehouse.read(table.name)}).withColumn(
            "outcome", F.lit(outcome)
        )
        for table, outcome in publishing.append_star(star, warehouse).items()
    )


def register_star_tables(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Copy the stored star into Spark catalog tables, and report which were loaded or skipped."""
    star = DataFolder(spark, data_dir).star
    outcomes = publishing.register_star(
        star, _get_sql_database(spark, target, database)
    )
    return spark.createDataFrame(
        list(outcomes.items()), "table_name string, outcome string"
    )


def create_star_tables(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Create and populate the star's catalog tables, and return each table's row count and key range.

    The load runs twice, so the returned row counts also show that it is idempotent.
    """
    star = DataFolder(spark, data_dir).star
    sql_db = _get_sql_database(spark, target, database)
    for run in ("first", "second"):
        _log.info(
            "%s load into %s: %s",
            run,
            sql_db.name,
            publishing.register_star(star, sql_db),
        )
    return publishing.key_ranges({table: sql_db.read(table) for table in star})


def publish_star_to_database(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    connection: Mapping[str, str] | None = None,
    connections: int = 8,
) -> DataFrame:
    """Copy the stored star into a relational database, quarantining the rows it would reject.

    Later runs insert new rows and update changed labels. ``connection`` holds Spark's JDBC options.
    If it is omitted, a local session runs the job against an embedded database in the target.
    """
    warehouse = Warehouse(spark, target)
    database = Database.named_or_embedded(
        connection, warehouse.root / "database", connections
    )
    return publishing.publish_star(
        DataFolder(spark, data_dir).star, database, warehouse
    )


def _get_sql_database(
    spark: SparkSession, target: str | None, name: str | None
) -> SqlDatabase:
    """Return the target's database. The default name uses a hash of the folder path, so targets do not collide."""
    folder = resolve_target_folder(spark, target)
    return SqlDatabase(
        folder, name or f"star_{hashlib.sha256(folder.path.encode()).hexdigest()[:12]}"
    )
