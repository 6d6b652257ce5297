"""Validate constraints that a relational database would enforce but Parquet does not."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.dates import parse_date
from reelmart.functions.rules import any_of, matching_condition_names
from reelmart.functions.text import split_list
from reelmart.model import (
    DIMENSIONS,
    FACTS,
    FOREIGN_KEYS,
    LIST_DIMENSIONS,
    TITLES,
    Star,
    Table,
)
from reelmart.operators.groups import union_all
from reelmart.operators.joins import flag_matches, filter_by_batch_keys

BATCH_RULES = ("null_ids", "repeated_ids", "stored_ids", "dangling_rows")


class KeyConstraintError(Exception):
    """Raised when rows to be published violate a primary or foreign key constraint."""


def build_length_checks(df: DataFrame, table: Table) -> dict[str, Column]:
    """Map each length-limited column in ``df`` to a condition that is true when a value exceeds the limit."""
    constrained_columns = [column for column in df.columns if column in table.widths]
    return {
        column: F.length(column) > table.widths[column]
        for column in constrained_columns
    }


def with_overlong_reasons(df: DataFrame, table: Table) -> DataFrame:
    """Add a ``reasons`` array containing ``too_long_<column>`` for each value that exceeds its length limit."""
    rules = {
        f"too_long_{column}": condition
        for column, condition in build_length_checks(df, table).items()
    }
    return df.withColumn("reasons", matching_condition_names(rules))


def overlong_text(df: DataFrame, table: Table) -> DataFrame:
    """Return one row per dimension value that exceeds its length limit."""
    checks = build_length_checks(df, table)
    return df.filter(any_of(checks.values())).select(
        F.lit(table.name).alias("table_name"),
        F.col(table.key).alias("row_id"),
        F.explode(matching_condition_names(checks)).alias("column_name"),
    )


def with_dangling_keys(
    facts: DataFrame, dimensions: Star, output_column: str
) -> DataFrame:
    """Add an array containing ``dangling_<key>`` for each non-null foreign key with no dimension row."""
    flagged, checks = facts, {}
    for dimension in DIMENSIONS:
        key, flag = dimension.key, f"has_{dimension.kind}"
        flagged = flag_matches(flagged, dimensions[dimension], key, flag)
        checks[f"dangling_{key}"] = F.isnotnull(key) & ~F.col(flag)
    return flagged.select(
        *facts.columns, matching_condition_names(checks).alias(output_column)
    )


def count_dangling_keys(facts: DataFrame, dimensions: Star) -> DataFrame:
    """Count the orphaned ``fact_rows`` for each ``foreign_key`` column that has dangling values."""
    return (
        find_dangling_keys(facts, dimensions)
        .groupBy("foreign_key")
        .agg(F.sum("count").alias("fact_rows"))
    )


def find_dangling_keys(facts: DataFrame, dimensions: Star) -> DataFrame:
    """Return each (``foreign_key``, ``member_id``) with no dimension row, along with its fact ``count``.

    Facts are scanned once and aggregated to distinct keys before the join.
    """
    join_keys = ["foreign_key", "member_id"]
    fact_keys = facts.unpivot([], list(FOREIGN_KEYS), *join_keys).filter(
        F.isnotnull("member_id")
    )
    dimension_keys = union_all(
        dimensions[dimension]
        .select(F.lit(dimension.key), dimension.key)
        .toDF(*join_keys)
        for dimension in DIMENSIONS
    )
    return (
        fact_keys.groupBy(*join_keys)
        .count()
        .join(dimension_keys, join_keys, "left_anti")
    )


def violations(
    df: DataFrame, table: Table, dimensions: Star, widths: bool = True
) -> DataFrame:
    """Return one row per constraint that a table violates, with the number of ``violations``."""
    counts = _count_key_violations(table.key)
    if widths:
        for column, condition in build_length_checks(df, table).items():
            counts[f"too_long_{column}"] = F.count_if(condition)
    totals = df.agg(*(count.alias(rule) for rule, count in counts.items()))
    failed_rules = totals.unpivot([], list(counts), "rule", "violations").filter(
        F.col("violations") > 0
    )
    if table is FACTS:
        dangling = count_dangling_keys(df, dimensions)
        failed_rules = failed_rules.union(
            dangling.select(F.concat(F.lit("dangling_"), "foreign_key"), "fact_rows")
        )
    return failed_rules.select(
        F.lit(table.name).alias("table_name"), "rule", "violations"
    )


def validate_keys(df: DataFrame, table: Table, dimensions: Star) -> None:
    """Raise :class:`KeyConstraintError` for null or duplicate primary keys, or dangling foreign keys."""
    failed_rules = violations(df, table, dimensions, widths=False).collect()
    if failed_rules:
        summary = ", ".join(f"{row.violations} {row.rule}" for row in failed_rules)
        raise KeyConstraintError(f"{table.name} has {summary}")


def check_batches(batches: DataFrame, star: Star) -> DataFrame:
    """Count key constraint violations for each pending batch, independently of the other batches."""
    flagged = flag_matches(
        batches, filter_by_batch_keys(star[FACTS], batches, "id"), "id", "is_stored"
    )
    batch_counts = (
        with_dangling_keys(flagged, star, "dangling")
        .groupBy("batch_id")
        .agg(
            F.count("*").alias("batch_rows"),
            *(count.alias(rule) for rule, count in _count_key_violations("id").items()),
            F.count_if("is_stored").alias("stored_ids"),
            F.count_if(F.size("dangling") > 0).alias("dangling_rows"),
        )
    )
    return batch_counts.withColumn("passed", F.greatest(*BATCH_RULES) == 0)


def split_valid_records(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split records into valid and rejected DataFrames based on the star schema's column types.

    Rejected records include ``reasons``, a map from each invalid column to ``too_long`` or ``bad_date``.
    """
    length_checks = build_length_checks(records, TITLES)
    for dimension in LIST_DIMENSIONS:
        column, length_limit = (
            dimension.list_column,
            dimension.widths[dimension.name_column],
        )
        max_entry_length = F.array_max(F.transform(split_list(column), F.length))
        # Check the total length first to short-circuit the split for nearly all values.
        length_checks[column] = (F.length(column) > length_limit) & (
            max_entry_length > length_limit
        )
    errors = {
        column: F.when(condition, "too_long")
        for column, condition in length_checks.items()
    }
    is_invalid_date = F.isnotnull("date_added") & parse_date("date_added").isNull()
    errors["date_added"] = F.when(is_invalid_date, "bad_date")

    is_valid = F.coalesce(*errors.values()).isNull()
    errors_by_column = F.map_from_arrays(F.lit(list(errors)), F.array(*errors.values()))
    reasons = F.map_filter(errors_by_column, lambda _, error: error.isNotNull())
    return records.filter(is_valid), records.filter(~is_valid).withColumn(
        "reasons", reasons
    )


def _count_key_violations(key: str) -> dict[str, Column]:
    return {
        "null_ids": F.count_if(F.isnull(key)),
        "repeated_ids": F.count(key) - F.count_distinct(key),
    }
