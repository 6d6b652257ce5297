"""Read delivered text files from a table or folder: small files whole, large files line by line."""

import re
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.joins import lookup_join
from reelmart.operators.numbering import RowOrder
from reelmart.session import get_shuffle_partitions
from reelmart.sources.folders import Folder
from reelmart.sources.scratch import materialize

# Maximum size of a file processed by a single task.
WHOLE_FILE_BYTES = 32 << 20
_LINES_PER_BLOCK = 1000
# Hidden names that are not missed exports: writer and OS artifacts, and partition folders, which Spark does read.
_IGNORED_PATH_PATTERN = re.compile(r"_SUCCESS|_temporary|\..*\.crc|\.DS_Store|_.*=.*")


@dataclass(frozen=True)
class Delivery:
    """A set of UTF-8 files, ordered by ``file_id``.

    Attributes:
        files: Every file as ``(file_id, file_name, is_large, is_hidden, content)``. Content may be
            null for large files. Hidden files, which Spark cannot open, have null content and ID.
        lines: The lines of large files as ``(file_id, block, line, text, file_bytes)``, distributed across
            partitions. ``block`` and ``line`` define their order, and a leading BOM is stripped.
            When ``file_bytes`` is set, a trailing newline does not produce a final empty line.
    """

    files: DataFrame
    lines: DataFrame

    @classmethod
    def from_table(
        cls, files: DataFrame, whole_file_bytes: int = WHOLE_FILE_BYTES
    ) -> Self:
        """Build a delivery from ``(file_id, file_name, content)`` rows, preserving any extra columns."""
        is_large = F.zeroifnull(F.octet_length("content")) > whole_file_bytes
        lines = (
            files.filter(is_large)
            .select(
                "file_id", F.posexplode(split_lines("content")).alias("line", "text")
            )
            .withColumn("block", F.floor(F.col("line") / _LINES_PER_BLOCK))
            .withColumn("file_bytes", F.lit(None).cast("bigint"))
            .repartition(get_shuffle_partitions(files.sparkSession), "file_id", "block")
        )
        return cls(
            files.withColumns({"is_large": is_large, "is_hidden": F.lit(False)}), lines
        )

    @classmethod
    def from_folder(
        cls, spark: SparkSession, folder: str, whole_file_bytes: int = WHOLE_FILE_BYTES
    ) -> Self:
        """Read a folder recursively, assigning file IDs from 1 in path order."""

        def scan(file_format: str, **options: str | bool) -> DataFrame:
            df = spark.read.load(
                folder, file_format, recursiveFileLookup=True, **options
            )
            return df.select(
                "*", "_metadata", F.col("_metadata.file_path").alias("file_name")
            )

        listing = scan("binaryFile")
        file_size = F.col("_metadata.file_size")
        file_ids = _list_numbered_paths(listing)
        is_small = file_size.between(1, whole_file_bytes)
        is_large = file_size > whole_file_bytes

        small_files = scan("text", wholetext=True).filter(is_small)
        small_files = lookup_join(
            small_files.select("file_name", F.col("value").alias("content")),
            file_ids,
            "file_name",
        )
        other_files = file_ids.join(listing, "file_name", "left").filter(
            ~is_small.eqNullSafe(True)
        )
        files = (
            small_files.unionByName(
                other_files.select(*file_ids.columns, is_large.alias("is_large")), True
            )
            .unionByName(
                _list_hidden_paths(Folder(spark, folder)).withColumn(
                    "is_hidden", F.lit(True)
                ),
                True,
            )
            .fillna({"is_large": False, "is_hidden": False})
        )

        large_file_lines = scan("text", lineSep="\n").filter(is_large)
        lines = large_file_lines.select(
            "file_name",
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("line"),
            F.col("value").alias("text"),
            file_size.alias("file_bytes"),
        )
        return cls(files, lookup_join(lines, file_ids, "file_name").drop("file_name"))


def split_lines(content: Column | str) -> Column:
    """Strip a leading BOM and split the content on line feeds."""
    return F.split(F.regexp_replace(content, r"\A\x{FEFF}", ""), "\n")


def _list_numbered_paths(listing: DataFrame) -> DataFrame:
    """Assign IDs to the paths in Spark's file index, which, unlike a scan, includes empty files."""
    spark = listing.sparkSession
    input_files = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        listing._jdf.inputFiles()
    )
    paths = spark._jsparkSession.createDataset(
        input_files, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    # The file index and a scan format URIs without a host differently.
    file_names = DataFrame(paths.toDF(), spark).select(
        F.regexp_replace("value", ":///", ":/").alias("file_name")
    )
    sorted_names = materialize(
        file_names.sort("file_name").withColumn(
            "place", F.monotonically_increasing_id()
        )
    )
    return materialize(
        RowOrder(sorted_names, "place")
        .number(sorted_names, "file_id", 1)
        .select("file_id", "file_name")
    )


def _list_hidden_paths(folder: Folder) -> DataFrame:
    """List the files and folders that Spark skips because their name starts with ``_`` or ``.``."""
    paths = [
        path
        for path in folder.find("[_.]*")
        if not _IGNORED_PATH_PATTERN.fullmatch(path.rpartition("/")[2])
    ]
    file_names = F.explode(F.lit(paths).cast("array<string>")).alias("file_name")
    return folder.spark.range(1, numPartitions=1).select(file_names)
