"""Read CSV catalog exports from a table column or from files in a directory.

Spark's CSV source assumes that all files share one header, silently pads or truncates records, cannot
number them, and reads a file with quoted line breaks in a single task. Here, column order varies by
supplier, files can arrive truncated, and keys depend on record order, so files are read as text and
parsed with column expressions.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.csv import has_unclosed_quote, split_cells, split_records
from reelmart.functions.text import full_match
from reelmart.operators.joins import lookup_join
from reelmart.sources.csv_lines import join_lines
from reelmart.sources.deliveries import WHOLE_FILE_BYTES, Delivery, split_lines
from reelmart.sources.scratch import materialize
from reelmart.sources.warehouse import Warehouse, compute_fingerprint

# Required CSV header names, mapped to their output column names.
HEADER = {
    "type": "title_type",
    "title": "title",
    "director": "director",
    "cast": "cast_names",
    "country": "country",
    "date_added": "date_added",
    "release_year": "release_year",
    "rating": "rating",
    "duration": "duration",
    "listed_in": "listed_in",
    "description": "description",
}
RECORD_ORDER = ("file_id", "record_no")

# Sentinel ``record_no`` for file-level rows.
_WHOLE_FILE = -1
# Placeholder ``fault`` for a large file whose lines have not been read yet.
_DEFERRED = "deferred"


def read_records(
    delivery: Delivery,
    quarantine: Warehouse,
    null_tokens: Sequence[str] = (),
    *,
    with_names: bool = False
) -> DataFrame:
    """Parse exports into typed records, and quarantine invalid files and malformed records.

    ``record_no`` is the zero-based index of a data record in its file, counting quarantined records.

    Args:
        delivery: The input CSV files.
        quarantine: Destination for ``quarantined_files`` (reasons ``hidden_name``, ``empty``,
            ``cut_off`` and ``lacks_column``), their content in ``quarantined_lines``, and
            ``quarantined_records`` (reason ``surplus_cells``). Existing rows are not appended again.
        null_tokens: Strings to treat as null, in addition to the empty string.
        with_names: Whether to include the ``file_name`` column.
    """
    parsed = _process_records(
        delivery, partial(_parse_columns, null_tokens=null_tokens)
    )
    is_file_level = F.col("record_no") == _WHOLE_FILE
    is_valid = F.isnull("fault")
    reason = F.col("fault").alias("reason")
    invalid_rows = parsed.filter(~is_valid).select(
        *RECORD_ORDER, "file_name", reason, "line_no", "text"
    )
    invalid_file_rows = invalid_rows.filter(is_file_level).drop("record_no")
    quarantine_tables = {
        "quarantined_files": invalid_file_rows.filter(
            F.zeroifnull("line_no") == 0
        ).drop("line_no", "text"),
        "quarantined_lines": invalid_file_rows.filter(F.isnotnull("line_no")),
        "quarantined_records": invalid_rows.filter(~is_file_level).drop("line_no"),
    }
    for table, df in quarantine_tables.items():
        if quarantine.has(table):
            # Exclude file_id from the join keys: it changes when files are added to the directory.
            existing = quarantine.read(table).drop("file_id").distinct()
            quarantine_tables[table] = lookup_join(
                df, existing, existing.columns, "left_anti", match_nulls=True
            )
    quarantine.append_all(quarantine_tables, compute_fingerprint(invalid_rows))
    records = parsed.filter(is_valid & ~is_file_level).select(
        *RECORD_ORDER, *HEADER.values(), "file_name"
    )
    return records if with_names else records.drop("file_name")


def inspect_files(
    files: DataFrame, whole_file_bytes: int = WHOLE_FILE_BYTES
) -> DataFrame:
    """Return each file's validation result, record counts and the earlier file it duplicates, if any."""
    width_diff = F.array_size("cells") - F.col("width")
    conditions = {
        "records": F.col("index") > 0,
        "short_records": width_diff < 0,
        "wide_records": width_diff > 0,
    }

    def count_records(records: DataFrame) -> DataFrame:
        counts = [
            F.when(F.isnull("fault"), F.count_if(cond)).alias(name)
            for name, cond in conditions.items()
        ]
        return records.groupBy("file_id", "digest", "fault").agg(*counts)

    # Compare files by digest to avoid shuffling their content.
    delivery = Delivery.from_table(
        files.withColumn("digest", F.sha2("content", 256)), whole_file_bytes
    )
    file_stats = _process_records(delivery, count_records)
    originals = file_stats.groupBy("digest").agg(F.min("file_id").alias("first_id"))
    return lookup_join(file_stats, originals, "digest").select(
        "file_id",
        F.coalesce("fault", F.lit("ok")).alias("verdict"),
        *conditions,
        F.nullif("first_id", "file_id").alias("copy_of"),
    )


def _process_records(
    delivery: Delivery, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform``, which must preserve ``fault``, to all records and materialize the result.

    Each record has its file's columns plus ``index`` (0 for the header), ``text`` and ``cells``. A file
    with a ``fault`` has one row per ``line_no`` instead, or a single row if it has no content. Small files
    are parsed in one shuffle-free pass, which also detects whether large files need a second pass. Both
    paths produce the same rows.
    """

    def apply_transform(records: DataFrame) -> DataFrame:
        cells = split_cells(F.when(F.isnull("fault"), F.col("text")))
        return materialize(transform(records.withColumn("cells", cells)))

    first_pass = apply_transform(_split_small_files(delivery.files))
    is_deferred = F.col("fault").eqNullSafe(_DEFERRED)
    if first_pass.filter(is_deferred).isEmpty():
        return first_pass
    return first_pass.filter(~is_deferred).unionByName(
        apply_transform(_split_large_files(delivery))
    )


def _split_small_files(files: DataFrame) -> DataFrame:
    small_contents = files.withColumn(
        "content", F.when(~F.col("is_large"), F.col("content"))
    )
    split_df = small_contents.withColumn("records", split_records("content"))
    checked = _check_files(
        split_df,
        F.get("records", 0),
        has_unclosed_quote(F.try_element_at("records", F.lit(-1))),
    )
    error = (
        F.when(F.col("is_hidden"), "hidden_name")
        .when(F.col("is_large"), _DEFERRED)
        .otherwise(F.col("fault"))
    )
    is_valid = F.isnull("fault")
    position = F.col("place").cast("bigint")
    records_or_lines = F.when(is_valid, F.col("records")).otherwise(
        split_lines("content")
    )
    return (
        checked.withColumn("fault", error)
        .select("*", F.posexplode_outer(records_or_lines).alias("place", "text"))
        .withColumns(
            {
                "index": F.when(is_valid, position),
                "line_no": F.when(~is_valid, position),
            }
        )
        .drop("records", "content", "place")
    )


def _split_large_files(delivery: Delivery) -> DataFrame:
    truncation_flags, records, lines = join_lines(delivery.lines)
    headers = truncation_flags.join(
        records.filter(F.col("index") == 0), "file_id", "left"
    )
    files = (
        delivery.files.filter("is_large")
        .drop("content")
        .join(headers, "file_id", "left")
    )
    files = materialize(
        _check_files(files, F.col("text"), F.col("is_cut_off")).drop("index", "text")
    )
    valid_file_rows = lookup_join(
        records, files.filter(F.isnull("fault")), "file_id", "inner"
    )
    invalid_file_rows = lookup_join(
        lines, files.filter(F.isnotnull("fault")), "file_id", "inner"
    )
    # The line reader returns no rows for a file that contains only a byte-order mark.
    empty_files = files.filter(F.isnull("is_cut_off")).withColumns(
        {"line_no": F.lit(0), "text": F.lit("")}
    )
    return valid_file_rows.unionByName(
        invalid_file_rows.unionByName(empty_files), allowMissingColumns=True
    )


def _check_files(files: DataFrame, header: Column, is_truncated: Column) -> DataFrame:
    """Add each file's error code (``fault``), header ``width`` and required column positions (``places``)."""
    positions = F.array(
        *(F.array_position("names", name).cast("int") - 1 for name in HEADER)
    )
    error = (
        F.when(is_truncated, "cut_off")
        .when(header.isNull(), "empty")
        .when(F.array_min("places") < 0, "lacks_column")
    )
    return (
        files.withColumn("names", split_cells(header))
        .select(
            *files.columns, F.size("names").alias("width"), positions.alias("places")
        )
        .withColumn("fault", error)
    )


def _parse_columns(records: DataFrame, null_tokens: Sequence[str]) -> DataFrame:
    """Parse the required cells into typed columns, keeping the raw ``text`` only for invalid rows."""
    error = F.coalesce(
        "fault", F.when(F.array_size("cells") > F.col("width"), "surplus_cells")
    )

    def parse_cell(index: int, column: str) -> Column:
        cell = F.get("cells", F.col("places")[index])
        if column == "release_year":
            return F.when(full_match(cell, "[0-9]{1,4}"), cell.cast("int"))
        return F.when(~cell.isin("", *null_tokens), cell)

    return records.select(
        "file_id",
        "file_name",
        (F.zeroifnull("index").cast("bigint") + _WHOLE_FILE).alias("record_no"),
        error.alias("fault"),
        "line_no",
        F.when(error.isNotNull(), F.col("text")).alias("text"),
        *(
            parse_cell(index, column).alias(column)
            for index, column in enumerate(HEADER.values())
        ),
    )
