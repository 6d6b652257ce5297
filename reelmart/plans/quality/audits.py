"""Standard data quality audits for the star schema: six validity checks and five completeness checks.

Checks are read-only and return the failing rows. Nulls are reported as missing rather than
invalid, unless the caller enables strict validation with ``include_nulls``.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.rules import (
    any_null,
    matching_condition_names,
    valid_duration,
    valid_rating,
)
from reelmart.model import (
    ACTORS,
    COUNTRIES,
    FACTS,
    FOREIGN_KEYS,
    GENRES,
    TITLES,
    Dimension,
    Star,
    Table,
)
from reelmart.operators.groups import union_all
from reelmart.operators.joins import lookup_join
from reelmart.plans.quality.constraints import count_dangling_keys

_VALUE_RULES = {"duration": valid_duration, "rating": valid_rating}
_ORPHAN_CHECKS = {
    TITLES: "orphan_show",
    ACTORS: "orphan_actor",
    GENRES: "orphan_genre",
    COUNTRIES: "orphan_country",
}


def is_invalid(column: str, include_nulls: bool = False) -> Column:
    """Return whether a title's or record's ``duration`` or ``rating`` fails validation."""
    violates_rule = ~_VALUE_RULES[column]()
    return violates_rule | F.isnull(column) if include_nulls else violates_rule


def find_invalid_values(
    titles: DataFrame, column: str, include_nulls: bool = False
) -> DataFrame:
    """Return the key and value of each title whose ``duration`` or ``rating`` fails validation."""
    return titles.filter(is_invalid(column, include_nulls)).select(TITLES.key, column)


def find_orphan_facts(
    facts: DataFrame, dimension_df: DataFrame, key: str, include_nulls: bool = False
) -> DataFrame:
    """Return the id and foreign key of each fact with no matching dimension row."""
    fact_keys = facts.select(FACTS.key, key)
    if not include_nulls:
        fact_keys = fact_keys.filter(F.isnotnull(key))
    return lookup_join(fact_keys, dimension_df.select(key), key, "left_anti")


def find_missing_values(df: DataFrame, table: Table) -> DataFrame:
    """Return rows with nulls in required columns, listing those columns in ``null_columns``."""
    report_columns = (
        [table.name_column] if isinstance(table, Dimension) else FOREIGN_KEYS
    )
    null_columns = matching_condition_names(
        {column: F.isnull(column) for column in table.required}
    )
    return df.filter(any_null(table.required)).select(
        table.key,
        *report_columns,
        F.array_join(null_columns, ",").alias("null_columns"),
    )


def build_invalid_reports(
    star: Star, include_nulls: bool = False
) -> dict[str, DataFrame]:
    """Build the six invalid-data reports, keyed by name. Each lists row keys and their invalid values."""
    value_reports = {
        f"invalid_{column}": find_invalid_values(star[TITLES], column, include_nulls)
        for column in _VALUE_RULES
    }
    orphan_reports = {
        name: find_orphan_facts(
            star[FACTS], star[dimension], dimension.key, include_nulls
        )
        for dimension, name in _ORPHAN_CHECKS.items()
    }
    return value_reports | orphan_reports


def build_missing_reports(star: Star) -> dict[str, DataFrame]:
    """Build the five missing-data reports, keyed by name, in the star schema's table order."""
    return {
        f"missing_{table.kind}": find_missing_values(df, table)
        for table, df in star.items()
    }


def union_invalid_reports(reports: Iterable[DataFrame]) -> DataFrame:
    """Union the invalid-data reports, using each checked column's name as ``check_name``."""

    def normalize_report(report: DataFrame) -> DataFrame:
        key, column = report.columns
        is_text = column in _VALUE_RULES
        return report.select(
            F.lit(column).alias("check_name"),
            F.col(key).alias("row_id"),
            (F.col(column) if is_text else F.lit(None))
            .cast("string")
            .alias("bad_text"),
            (F.lit(None) if is_text else F.col(column)).cast("bigint").alias("bad_key"),
        )

    return union_all(map(normalize_report, reports))


def union_missing_reports(reports: Star) -> DataFrame:
    """Union the per-table missing-data reports into one DataFrame."""
    return union_all(
        report.select(
            F.lit(table.kind).alias("check_name"),
            F.col(table.key).alias("row_id"),
            (F.lit(None) if table is FACTS else F.col(table.name_column))
            .cast("string")
            .alias("row_name"),
            "null_columns",
        )
        for table, report in reports.items()
    )


def build_scorecard(star: Star) -> DataFrame:
    """Return the failure count and rate for all eleven checks, without listing the failing rows."""

    def count_row_failures(table: Table) -> DataFrame:
        checks = {f"missing_{table.kind}": any_null(table.required)}
        if table is TITLES:
            checks |= {
                f"invalid_{column}": is_invalid(column) for column in _VALUE_RULES
            }
        if table is FACTS:
            # These placeholders supply the checked row count. Orphan counts are added below.
            checks |= dict.fromkeys(_ORPHAN_CHECKS.values(), F.lit(False))
        counts = [
            F.count_if(condition).alias(name) for name, condition in checks.items()
        ]
        totals = star[table].agg(F.count("*").alias("checked"), *counts)
        return totals.unpivot("checked", list(checks), "check_name", "offenders")

    orphan_counts = (
        count_dangling_keys(star[FACTS], star)
        .select(
            F.col("foreign_key").alias("check_name"),
            F.col("fact_rows").alias("offenders"),
        )
        .replace(
            {dimension.key: name for dimension, name in _ORPHAN_CHECKS.items()},
            subset="check_name",
        )
    )
    return (
        union_all(map(count_row_failures, star))
        .unionByName(orphan_counts, allowMissingColumns=True)
        .groupBy("check_name")
        .agg(F.sum("checked").alias("checked"), F.sum("offenders").alias("offenders"))
        .withColumn("offender_rate", F.try_divide("offenders", "checked"))
    )
