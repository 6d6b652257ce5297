"""A folder of Parquet tables with atomic writes.

Spark's ``overwrite`` deletes a table before its replacement is ready, and an interrupted ``append``
leaves partial data visible. Here each write goes to a new subfolder of its table and is published by
a single marker file, so an interrupted job leaves the table unchanged. A write's label is an
idempotency key that lets a restarted job skip completed work. Data is never deleted, and each table
supports only one writer at a time.
"""

import re
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelmart.operators.groups import latest_per_key, union_all
from reelmart.session import run_in_parallel
from reelmart.sources.folders import Folder
from reelmart.sources.scratch import resolve_target_folder

_PUBLISH_MARKER = "_PUBLISHED"
_REPLACE = "replace"
_APPEND = "append"
_MERGE_BY = "merge-by-"
# Compact a table after this many merges to bound read amplification.
_MERGES_PER_REWRITE = 16


class _TableWrite(NamedTuple):
    """Metadata for one write to a table. The fields, joined by dots, form its subfolder name."""

    sequence: str
    mode: str
    label: str
    attempt: str


@dataclass(frozen=True)
class StagedWrite:
    """Rows that are written and can be validated, but are not yet visible to readers of the table."""

    rows: DataFrame
    folder: Folder

    def publish(self) -> DataFrame:
        """Commit the staged rows to their table and return them."""
        self.folder.mark(_PUBLISH_MARKER)
        return self.rows


class Warehouse:
    """The tables stored under ``root``, which defaults to a new subfolder of the shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = resolve_target_folder(spark, root)
        self._schemas: dict[str, StructType] = {}

    def has(self, table: str, label: str | None = None) -> bool:
        """Return whether the table exists or, given a label, whether that write was published."""
        return any(label in (None, write.label) for write in self._writes(table))

    def labels(self, table: str) -> list[str]:
        """Return the labels of a table's published writes, oldest first."""
        return [write.label for write in self._writes(table)]

    def read(self, table: str, label: str | None = None) -> DataFrame:
        """Read the table's current snapshot or, given a label, only the rows of that write.

        Later writes do not affect the returned DataFrame.
        """
        if label is None:
            writes = self._current_writes(table)
        else:
            writes = [write for write in self._writes(table) if write.label == label][
                -1:
            ]
        if not writes:
            raise FileNotFoundError(
                f"nothing is published in {(self.root / table).path}"
            )
        first_merge_index = next(
            (i for i in range(1, len(writes)) if _get_merge_key(writes[i])), None
        )
        base_df = self._scan(table, writes[:first_merge_index], like=writes[0])
        if first_merge_index is None:
            return base_df
        key = _get_merge_key(writes[first_merge_index])
        updates_df = union_all(
            self._scan(table, [write], like=writes[0]).withColumn(
                "_write", F.lit(write.sequence)
            )
            for write in writes[first_merge_index:]
        )
        return _upsert(
            base_df, latest_per_key(updates_df, [key], ["_write"]).drop("_write"), key
        )

    def read_or(self, table: str, default: DataFrame | None) -> DataFrame | None:
        """Read the table if it exists, otherwise return ``default``."""
        return self.read(table) if self.has(table) else default

    def seed(self, tables: Mapping[str, DataFrame]) -> None:
        """Initialize any missing tables from the given DataFrames."""
        self.replace_all(
            {table: df for table, df in tables.items() if not self.has(table)}
        )

    def replace(self, table: str, df: DataFrame, label: str | None = None) -> DataFrame:
        """Overwrite the table and return the written rows. Idempotent per label."""
        return self._write_once(table, df, _REPLACE, label)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite several tables in parallel and return the written rows by table name."""
        written_dfs = run_in_parallel(
            self.spark, lambda table: self.replace(table, tables[table]), tables
        )
        return dict(zip(tables, written_dfs, strict=True))

    def append(self, table: str, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append by column name and return the written rows. Idempotent per label."""
        return self._write_once(table, self._conform(table, df), _APPEND, label)

    def append_all(self, tables: Mapping[str, DataFrame], label: str) -> None:
        """Append to several tables in parallel."""
        list(
            run_in_parallel(
                self.spark,
                lambda table: self.append(table, tables[table], label),
                tables,
            )
        )

    def draft(self, table: str, df: DataFrame, label: str) -> StagedWrite:
        """Stage an append to the table. The caller is responsible for publishing it."""
        return self._draft(table, self._conform(table, df), _APPEND, label)

    def merge(
        self,
        table: str,
        df: DataFrame,
        key: str,
        label: str | None = None,
        initial: DataFrame | None = None,
    ) -> None:
        """Upsert whole rows by a unique, non-null key. Idempotent per label.

        Uses merge-on-read: between compactions, only the changed rows are written. If the table
        does not exist yet, it is initialized from ``initial``.
        """
        df = self._conform(table, df)
        write_count = len(self._current_writes(table))
        if write_count > _MERGES_PER_REWRITE or (
            write_count == 0 and initial is not None
        ):
            self.replace(table, _upsert(self.read_or(table, initial), df, key), label)
        else:
            self._write_once(table, df, _MERGE_BY + key, label)

    def _write_once(
        self, table: str, df: DataFrame, mode: str, label: str | None
    ) -> DataFrame:
        if label is not None and self.has(table, label):
            return self.read(table, label)
        return self._draft(table, df, mode, label or "").publish()

    def _draft(self, table: str, df: DataFrame, mode: str, label: str) -> StagedWrite:
        if not re.fullmatch(r"[\w-]*", label, re.ASCII):
            raise ValueError(
                f"a label may hold only letters, digits, '_' and '-': {label!r}"
            )
        sequence = (
            max((int(write.sequence) for write in self._writes(table)), default=0) + 1
        )
        write = _TableWrite(f"{sequence:09d}", mode, label, uuid.uuid4().hex[:8])
        folder = self._folder(table, write)
        df.write.parquet(folder.path)
        self._schemas[folder.path] = df.schema
        return StagedWrite(self._scan(table, [write], like=write), folder)

    def _conform(self, table: str, df: DataFrame) -> DataFrame:
        """Cast the DataFrame to the table's schema, filling missing columns with null."""
        writes = self._current_writes(table)
        if not writes:
            return df
        schema = self._schema(table, writes[0]).toNullable()
        if unknown_columns := set(df.columns) - set(schema.names):
            raise ValueError(
                f"{table} has no column {', '.join(sorted(unknown_columns))}"
            )
        return df.to(schema)

    def _writes(self, table: str) -> list[_TableWrite]:
        return [
            _TableWrite(*name.split("."))
            for name in (self.root / table).marked_children(_PUBLISH_MARKER)
        ]

    def _current_writes(self, table: str) -> list[_TableWrite]:
        """Return the table's latest overwrite and all subsequent writes."""
        writes = self._writes(table)
        start = max(
            (i for i, write in enumerate(writes) if write.mode == _REPLACE), default=0
        )
        return writes[start:]

    def _folder(self, table: str, write: _TableWrite) -> Folder:
        return self.root / table / ".".join(write)

    def _schema(self, table: str, write: _TableWrite) -> StructType:
        path = self._folder(table, write).path
        if path not in self._schemas:
            self._schemas[path] = self.spark.read.parquet(path).schema
        return self._schemas[path]

    def _scan(
        self, table: str, writes: list[_TableWrite], like: _TableWrite
    ) -> DataFrame:
        paths = [self._folder(table, write).path for write in writes]
        return self.spark.read.schema(self._schema(table, like)).parquet(*paths)


def compute_fingerprint(df: DataFrame) -> str:
    """Return a content-based label for a DataFrame of distinct rows, so a rerun can identify the same data."""
    row_count, digest = df.agg(F.count("*"), F.hex(checksum(df.columns))).first()
    return f"rows-{row_count}-{digest or 0}"


def checksum(columns: Iterable[str]) -> Column:
    """Return an aggregate checksum that is independent of row and column order. Rows must be distinct."""
    columns = sorted(columns)
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    return F.bit_xor(F.xxhash64(*columns, *map(F.isnull, columns)))


def _get_merge_key(write: _TableWrite) -> str | None:
    return (
        write.mode.removeprefix(_MERGE_BY) if write.mode.startswith(_MERGE_BY) else None
    )


def _upsert(base_df: DataFrame, updates_df: DataFrame, key: str) -> DataFrame:
    return (
        base_df.join(updates_df, key, "left_anti")
        .unionByName(updates_df)
        .select(*base_df.columns)
    )
