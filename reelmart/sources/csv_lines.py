"""Reassemble CSV records from lines read across multiple tasks.

Whether a line starts inside a quoted field depends on all preceding lines. However, each line either
preserves the quote state, toggles it, or resets it (ends in the same state regardless of how it starts).
The state therefore follows from the last reset and the toggle count since, both running aggregates.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.csv import has_unclosed_quote
from reelmart.operators.joins import lookup_join
from reelmart.operators.numbering import RowOrder
from reelmart.sources.scratch import materialize

_FILE_KEY = ("file_id",)
_LINE_ORDER = ("block", "line")


def join_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Assemble the ``lines`` of a :class:`~reelmart.sources.deliveries.Delivery` into CSV records.

    Returns:
        The files as ``(file_id, is_cut_off)``, the records of files with no unclosed quote as
        ``(file_id, index, text)``, and all lines as ``(file_id, line_no, text)``. Both ``index``
        and ``line_no`` are zero-based.
    """
    lines = materialize(_with_record_index(lines))
    is_truncated = F.max_by("ends_inside", F.struct(*_LINE_ORDER))
    files = materialize(lines.groupBy(*_FILE_KEY).agg(is_truncated.alias("is_cut_off")))

    # Exclude truncated files: an unclosed quote would turn the rest of the file into one record.
    valid_lines = lookup_join(
        lines, files.filter(~F.col("is_cut_off")), _FILE_KEY, "left_semi"
    )
    valid_lines = valid_lines.filter(F.isnotnull("index"))

    # Most records fit on one line, so only shuffle the multiline ones.
    is_fragment = F.col("starts_inside") | F.col("ends_inside")
    text = F.col("text")
    ends_with_crlf = text.endswith("\r") & ~F.col("ends_inside") & ~F.col("is_last")
    valid_lines = valid_lines.withColumn(
        "text", F.when(ends_with_crlf, F.left(text, F.length(text) - 1)).otherwise(text)
    )
    sorted_fragments = F.array_sort(F.collect_list(F.struct(*_LINE_ORDER, "text")))[
        "text"
    ]
    multiline_records = (
        valid_lines.filter(is_fragment)
        .groupBy(*_FILE_KEY, "index")
        .agg(F.array_join(sorted_fragments, "\n"))
    )
    records = (
        valid_lines.filter(~is_fragment)
        .select(*_FILE_KEY, "index", "text")
        .union(multiline_records)
    )
    return files, records, lines.select(*_FILE_KEY, "line_no", "text")


def _mark_last_line(lines: DataFrame) -> DataFrame:
    """Flag each file's final line as ``is_last``, adding an empty one if the file ends with a line feed."""
    remaining_bytes = F.max("file_bytes") - F.sum(F.octet_length("text") + 1)
    # If every line ended with a line feed, at most a 3-byte BOM is unaccounted for.
    ends_with_newline = F.coalesce(remaining_bytes.isin(0, 3), F.lit(False)).alias(
        "is_closed"
    )
    file_ends = materialize(
        lines.groupBy(*_FILE_KEY).agg(
            F.max(F.struct(*_LINE_ORDER)).alias("end"), ends_with_newline
        )
    )
    is_last = (F.struct(*_LINE_ORDER) == F.col("end")) & ~F.col("is_closed")
    empty_line_columns = {
        "line": F.col("line") + 1,
        "text": F.lit(""),
        "is_last": F.lit(True),
    }
    trailing_lines = (
        file_ends.filter("is_closed")
        .select(*_FILE_KEY, "end.*")
        .withColumns(empty_line_columns)
    )
    flagged_lines = lookup_join(lines, file_ends, _FILE_KEY).select(
        *lines.columns, is_last.alias("is_last")
    )
    return flagged_lines.drop("file_bytes").unionByName(
        _with_quote_states(trailing_lines)
    )


def _with_quote_states(lines: DataFrame) -> DataFrame:
    """Flag whether each line ends inside quotes when it starts outside (``opens``) or inside (``stays_open``)."""
    text = F.col("text")
    return lines.withColumns(
        {
            "opens": has_unclosed_quote(text),
            "stays_open": has_unclosed_quote(F.concat(F.lit('"'), text)),
        }
    )


def _with_record_index(lines: DataFrame) -> DataFrame:
    """Add each line's ``line_no``, quote state and record ``index`` (null if it is not part of a record)."""
    text = F.col("text")
    annotated = _mark_last_line(materialize(_with_quote_states(lines)))
    order = RowOrder(annotated, *_LINE_ORDER)
    annotated = order.with_ranges(annotated)
    opens = F.col("opens")
    stays_open = F.col("stays_open")
    toggle_count = F.col("flips")

    annotated = order.sums_before(
        annotated, {"flips": (opens & ~stays_open).cast("int")}, within=_FILE_KEY
    )
    state_reset = F.when(
        opens == stays_open,
        F.struct(*_LINE_ORDER, (toggle_count + opens.cast("int")).alias("parity")),
    )
    annotated = order.maxima_before(
        annotated, {"settled": state_reset}, within=_FILE_KEY
    )
    starts_inside = (toggle_count + F.zeroifnull("settled.parity")) % 2 == 1

    is_blank = (text == "") | ((text == "\r") & ~F.col("is_last"))
    starts_record = ~starts_inside & ~is_blank
    counts = {"started": starts_record.cast("int"), "line_no": F.lit(1)}
    return order.sums_before(annotated, counts, within=_FILE_KEY).select(
        *_FILE_KEY,
        *_LINE_ORDER,
        "line_no",
        "text",
        "is_last",
        F.when(starts_record, F.col("started"))
        .when(starts_inside, F.col("started") - 1)
        .alias("index"),
        starts_inside.alias("starts_inside"),
        F.when(starts_inside, stays_open).otherwise(opens).alias("ends_inside"),
    )
