"""Idempotent, resumable loading of an export into a warehouse's star schema."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.model import DIMENSIONS, FACTS, STAR_TABLES, TITLES, Star, Table
from reelmart.operators.groups import union_all
from reelmart.operators.joins import lookup_join
from reelmart.operators.numbering import next_key
from reelmart.plans.loading.export import CatalogExport
from reelmart.plans.quality.constraints import overlong_text, validate_keys
from reelmart.session import run_in_parallel
from reelmart.sources import csv_exports
from reelmart.sources.deliveries import Delivery
from reelmart.sources.tables import read_snapshot
from reelmart.sources.warehouse import (
    StagedWrite,
    Warehouse,
    checksum,
    compute_fingerprint,
)

LOADED, SKIPPED = "loaded", "skipped"
LOADED_FILES = "loaded_files"
_OVERLONG_TEXT = "overlong_text"
_FILE_IDENTITY = ["file_name", "digest", "copy_no"]

_log = logging.getLogger(__name__)


def load_export(
    export: CatalogExport,
    warehouse: Warehouse,
    label: str | None = None,
    *,
    check_keys: bool = False,
    match_on_title: bool = False,
    series: str | None = None,
) -> dict[str, str]:
    """Append an export to the star, and return whether each table was loaded or skipped.

    Tables are published one at a time, facts last, so readers never see a dangling foreign key. A
    table that already contains this export is skipped, and facts look up their keys in the published
    dimensions. A restart therefore produces the same star as an uninterrupted run.

    Args:
        export: The records to load. Each becomes a new title; existing members are reused.
        warehouse: The target warehouse, which may not contain a star yet.
        label: The identifier of the export. Defaults to a fingerprint of its records.
        check_keys: Whether to validate primary and foreign keys before each table is published.
        match_on_title: Whether facts reference the last title row with the same text instead of their own.
        series: The label prefix shared by earlier loads of this kind. If the latest load has this
            prefix, only its rows are scanned to find the next key.
    """
    label = label or compute_fingerprint(export.records)
    pending_tables = [
        table for table in STAR_TABLES if not warehouse.has(table.name, label)
    ]

    def stage_table(table: Table) -> StagedWrite:
        dimensions = read_star(warehouse, DIMENSIONS) if table is FACTS else {}
        if table is TITLES:
            df = export.titles(_get_next_key(warehouse, table, series))
        elif table is FACTS:
            batch_titles = warehouse.read(TITLES.name, label)
            first_show_id = batch_titles.agg(F.zeroifnull(F.min(TITLES.key))).first()[0]
            first_id = _get_next_key(warehouse, table, series)
            df = export.facts(
                dimensions, first_show_id, first_id, match_on_title=match_on_title
            )
        else:
            df = export.new_members(table, warehouse.read_or(table.name, None))
        staged = warehouse.draft(table.name, df, label)
        if check_keys:
            validate_keys(staged.rows, table, dimensions)
        return staged

    for phase in (DIMENSIONS, [FACTS]):
        tables_to_load = [table for table in phase if table in pending_tables]
        for staged in run_in_parallel(warehouse.spark, stage_table, tables_to_load):
            staged.publish()

    outcomes = {
        table.name: LOADED if table in pending_tables else SKIPPED
        for table in STAR_TABLES
    }
    _log.info("%s: %s", label, outcomes)
    return outcomes


def load_csv(
    delivery: Delivery,
    warehouse: Warehouse,
    *,
    null_tokens: Sequence[str] = (),
    match_on_title: bool = False,
) -> Star:
    """Incrementally load new CSV exports into the warehouse, and return the written star.

    A file is identified by its name and a checksum of its records, so a landing folder may grow between
    runs. All new files are loaded as one export. They are registered in ``loaded_files`` first, so a
    restart can resume the interrupted load before processing newer files.

    Unreadable files and records are quarantined, and keys are validated before publishing. Text that is
    too long for a relational database is kept, and reported in the ``overlong_text`` table.
    """
    records = csv_exports.read_records(
        delivery, warehouse, null_tokens, with_names=True
    )
    files = _fingerprint_files(records)

    def load_batch(label: str, batch_records: DataFrame) -> None:
        export = CatalogExport(
            batch_records.drop("file_name"), csv_exports.RECORD_ORDER
        )
        load_export(
            export, warehouse, label, check_keys=True, match_on_title=match_on_title
        )
        overlong = union_all(
            overlong_text(warehouse.read(table.name, label), table)
            for table in DIMENSIONS
        )
        warehouse.append(_OVERLONG_TEXT, overlong, label)

    def get_batch_records(manifest: DataFrame) -> DataFrame:
        if not manifest.join(files, _FILE_IDENTITY, "left_anti").isEmpty():
            raise FileNotFoundError(
                "a stopped load cannot be finished without the files that it began with"
            )
        return lookup_join(
            records,
            files.join(manifest, _FILE_IDENTITY, "left_semi"),
            "file_id",
            "left_semi",
        )

    labels = warehouse.labels(LOADED_FILES)
    label = f"files-{len(labels)}"
    if not labels:
        warehouse.append(LOADED_FILES, files, label)
        load_batch(label, records)
        return read_star(warehouse)
    if not warehouse.has(_OVERLONG_TEXT, labels[-1]):
        load_batch(
            labels[-1], get_batch_records(warehouse.read(LOADED_FILES, labels[-1]))
        )
    new_files = files.join(warehouse.read(LOADED_FILES), _FILE_IDENTITY, "left_anti")
    if not new_files.isEmpty():
        load_batch(
            label, get_batch_records(warehouse.append(LOADED_FILES, new_files, label))
        )
    return read_star(warehouse)


def read_star(warehouse: Warehouse, tables: tuple[Table, ...] = STAR_TABLES) -> Star:
    """Read the published star tables from a warehouse."""
    return read_snapshot(tables, lambda table: warehouse.read(table.name))


def _fingerprint_files(records: DataFrame) -> DataFrame:
    """Return each non-empty file with its record ``digest`` and its ``copy_no`` among same-named duplicates."""
    digests = records.groupBy("file_id", "file_name").agg(
        checksum(records.drop("file_id").columns).alias("digest")
    )
    duplicate_window = Window.partitionBy("file_name", "digest").orderBy("file_id")
    return digests.withColumn("copy_no", F.row_number().over(duplicate_window))


def _get_next_key(warehouse: Warehouse, table: Table, series: str | None) -> int:
    """Return the next surrogate key. Keys increase with each load, so the latest non-empty load has the maximum."""
    for label in reversed(warehouse.labels(table.name)):
        if not (series and label.startswith(series)):
            break
        if key := next_key(warehouse.read(table.name, label), table.key, 0):
            return key
    return next_key(warehouse.read_or(table.name, None), table.key, 0)
