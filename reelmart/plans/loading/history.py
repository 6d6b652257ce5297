"""SCD Type 2 title history: every version of each title, with its validity period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.rules import matching_condition_names
from reelmart.operators.numbering import RowOrder
from reelmart.sources.csv_exports import HEADER
from reelmart.sources.scratch import materialize

ATTRIBUTES = tuple(HEADER.values())

_TITLE_KEY = ["source_id"]


def build_title_versions(records: DataFrame) -> DataFrame:
    """Return one version per record that is the first for its ``source_id`` or differs from the previous one.

    Records are ordered by ``exported_at`` (nulls first), then ``row_ord``. A record with no ``source_id`` is
    the only version of its title. Adjacent records are found with a self-join on row number, since a window
    would sort all records of a skewed key in a single task.
    """
    # Offset from the earliest export, so values stay small enough for range boundaries to split timestamp ties.
    epoch_micros = F.timestamp_diff(
        "microsecond", F.lit("1970-01-01").cast("timestamp_ntz"), "valid_from"
    )
    dated = records.select(
        "row_ord", "source_id", F.col("exported_at").alias("valid_from"), *ATTRIBUTES
    )
    time_offset = F.coalesce(
        epoch_micros - F.lit(dated.agg(F.min(epoch_micros)).first()[0]).cast("bigint"),
        F.lit(-1),
    )
    keyed = dated.filter(F.isnotnull("source_id")).withColumn("moment", time_offset)
    row_order = RowOrder(keyed, "moment", "row_ord")

    ranked = materialize(row_order.number(keyed, "place", within=_TITLE_KEY))
    previous = ranked.select(
        *_TITLE_KEY,
        (F.col("place") + 1).alias("place"),
        F.struct(*ATTRIBUTES).alias("earlier"),
    )
    changed = matching_condition_names(
        {name: ~F.col(name).eqNullSafe(F.col("earlier")[name]) for name in ATTRIBUTES}
    )
    version_starts = (
        ranked.join(previous, [*_TITLE_KEY, "place"], "left")
        .withColumn(
            "changed_columns",
            F.when(F.isnotnull("earlier"), F.array_join(changed, ",")),
        )
        .filter(~F.col("changed_columns").eqNullSafe(""))
        .drop("earlier")
    )
    versions = materialize(
        row_order.number(
            materialize(version_starts), "version_no", 1, within=_TITLE_KEY
        )
    )
    successors = versions.select(
        *_TITLE_KEY,
        (F.col("version_no") - 1).alias("version_no"),
        F.struct("valid_from").alias("next"),
    )
    unkeyed = dated.filter(F.isnull("source_id")).withColumn("version_no", F.lit(1))
    return (
        versions.join(successors, [*_TITLE_KEY, "version_no"], "left")
        .unionByName(unkeyed, allowMissingColumns=True)
        .select(
            "row_ord",
            "source_id",
            F.col("version_no").cast("int"),
            "valid_from",
            F.col("next.valid_from").alias("valid_to"),
            F.isnull("next").alias("is_current"),
            "changed_columns",
            *ATTRIBUTES,
        )
    )
