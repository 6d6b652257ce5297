"""Expose the star schema as Spark catalog tables for SQL queries."""

import re

from pyspark.sql import DataFrame

from reelmart.model import Table
from reelmart.operators.joins import filter_by_batch_keys
from reelmart.sources.folders import Folder
from reelmart.sources.warehouse import compute_fingerprint

_STARTED, _FINISHED = "_STARTED", "_FINISHED"


class SqlDatabase:
    """A database in the session catalog, with one Parquet folder per table under ``folder``."""

    def __init__(self, folder: Folder, name: str) -> None:
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise ValueError(
                f"a database name may hold only letters, digits and '_': {name!r}"
            )
        self._spark = folder.spark
        self._folder = folder
        self.name = name

    def create(self, *tables: Table) -> None:
        """Create the database and tables if they do not exist."""
        self._spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.name} {_location_clause(self._folder)}"
        )
        for table in tables:
            folder = self._folder / table.name
            folder.create()
            self._spark.sql(
                f"CREATE TABLE IF NOT EXISTS {self._qualified(table)} ({table.schema}) "
                f"USING parquet {_location_clause(folder)}"
            )

    def read(self, table: Table) -> DataFrame:
        """Read a table registered in this database."""
        return self._spark.table(self._qualified(table))

    def load_once(self, table: Table, batch: DataFrame) -> bool:
        """Append a batch by column name and return True, or return False if any of its keys already exist.

        Only a key conflict skips the batch; all other errors propagate. Each load writes start and
        finish markers, so an interrupted batch is resumed rather than skipped.
        """
        existing_df = self.read(table)
        load_log = self._folder / "_loads" / table.name
        incomplete_loads = set(load_log.marked_children(_STARTED)) - set(
            load_log.marked_children(_FINISHED)
        )
        has_key_conflict = (
            not existing_df.isEmpty()
            and not filter_by_batch_keys(existing_df, batch, table.key).isEmpty()
        )
        if has_key_conflict and not incomplete_loads:
            return False
        fingerprint = compute_fingerprint(batch)
        if fingerprint in incomplete_loads:
            batch = batch.join(existing_df, table.key, "left_anti")
        elif has_key_conflict:
            return False
        (load_log / fingerprint).mark(_STARTED)
        batch.write.saveAsTable(self._qualified(table), format="parquet", mode="append")
        (load_log / fingerprint).mark(_FINISHED)
        return True

    def _qualified(self, table: Table) -> str:
        return f"{self.name}.{table.name}"


def _location_clause(folder: Folder) -> str:
    escaped = folder.path.replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped}'"
