"""Schemas and readers for job input tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmart.model import (
    ACTORS,
    COUNTRIES,
    FACTS,
    GENRES,
    STAR_TABLES,
    TITLES,
    Star,
    Table,
)
from reelmart.sources.deliveries import Delivery
from reelmart.sources.folders import Folder
from reelmart.sources.warehouse import Warehouse

# Timestamps are UTC and stored as timestamp_ntz, so results do not depend on the session time zone.
FILE_SCHEMA = (
    "file_id bigint, file_name string, exported_at timestamp_ntz, content string"
)
RECORD_SCHEMA = (
    "row_ord bigint, source_id string, title_type string, title string, director string, "
    "cast_names string, country string, date_added string, release_year int, rating string, "
    "duration string, listed_in string, description string, exported_at timestamp_ntz"
)
BATCH_SCHEMA = f"batch_id bigint, {FACTS.schema}"
REPLY_SCHEMA = "reply_id bigint, lookup_key string, status int, body string, fetched_at timestamp_ntz"
UPDATE_SCHEMA = (
    "update_id bigint, actor_id bigint, gender string, issued_at timestamp_ntz"
)


def read_snapshot(
    tables: Sequence[Table], read_table: Callable[[Table], DataFrame]
) -> Star:
    """Read tables in reverse load order, so a concurrent load cannot cause dangling foreign keys."""
    snapshot = {
        table: read_table(table) for table in reversed(STAR_TABLES) if table in tables
    }
    return {table: snapshot[table] for table in tables}


class DataFolder:
    """A folder that stores each table as ``<name>.parquet``, read with an explicit schema.

    The folder may also be the target of an earlier job, whose tables are then read instead. Only the
    tables that a job reads need to exist. A job that modifies the star schema passes its ``target``:
    any star schema table found there takes precedence over the one in this folder.
    """

    def __init__(
        self, spark: SparkSession, path: str, target: Warehouse | None = None
    ) -> None:
        self._folder = Folder(spark, path)
        self._warehouse = Warehouse(spark, path)
        self._target = target

    def table(self, table: Table) -> DataFrame:
        """Read one star schema table."""
        if self._target and self._target.has(table.name):
            return self._target.read(table.name)
        return self._read(table.source, table.schema, written_as=table.name)

    def tables(self, *tables: Table) -> Star:
        """Read a snapshot of the given star schema tables."""
        return read_snapshot(tables, self.table)

    @property
    def star(self) -> Star:
        """All five star schema tables."""
        return self.tables(*STAR_TABLES)

    @property
    def titles(self) -> DataFrame:
        """The stored title dimension."""
        return self.table(TITLES)

    @property
    def genres(self) -> DataFrame:
        """The stored genre dimension."""
        return self.table(GENRES)

    @property
    def countries(self) -> DataFrame:
        """The stored country dimension."""
        return self.table(COUNTRIES)

    @property
    def actors(self) -> DataFrame:
        """The stored actor dimension."""
        return self.table(ACTORS)

    @property
    def facts(self) -> DataFrame:
        """The stored fact table."""
        return self.table(FACTS)

    @property
    def files(self) -> DataFrame:
        """Delivered CSV exports, one file per row. ``file_id`` defines their order."""
        return self._read("catalog_files", FILE_SCHEMA)

    def delivery(self, csv_folder: str | None = None) -> Delivery:
        """Read the CSV exports from ``csv_folder`` if given, otherwise from :attr:`files`."""
        if csv_folder:
            return Delivery.from_folder(self._folder.spark, csv_folder)
        return Delivery.from_table(self.files)

    @property
    def records(self) -> DataFrame:
        """Records of a new export, already parsed into columns. ``row_ord`` defines their order."""
        return self._read("catalog_titles", RECORD_SCHEMA)

    @property
    def fact_batches(self) -> DataFrame:
        """Pending fact batches, to be appended in ``batch_id`` order."""
        return self._read("fact_batches", BATCH_SCHEMA)

    @property
    def replies(self) -> DataFrame:
        """The log of name service replies."""
        return self._read("name_replies", REPLY_SCHEMA)

    @property
    def label_updates(self) -> DataFrame:
        """The log of requests to overwrite an actor's gender."""
        return self._read("label_updates", UPDATE_SCHEMA)

    def _read(self, name: str, schema: str, written_as: str | None = None) -> DataFrame:
        warehouse_df = self._warehouse.read_or(written_as or name, None)
        if warehouse_df is not None:
            return warehouse_df.to(StructType.fromDDL(schema))
        return self._folder.spark.read.schema(schema).parquet(
            (self._folder / f"{name}.parquet").path
        )
