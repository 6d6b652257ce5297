"""Jobs that validate new exports and audit or clean the stored star schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.rules import matching_condition_names
from reelmart.model import ACTORS, COUNTRIES, FACTS, GENRES, TITLES
from reelmart.operators.groups import union_all
from reelmart.operators.joins import lookup_join
from reelmart.plans.quality import audits, cleaning, constraints, fact_checks, profile
from reelmart.sources import csv_exports
from reelmart.sources.scratch import ScratchTable
from reelmart.sources.tables import DataFolder
from reelmart.sources.warehouse import Warehouse


def check_catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each input CSV file is readable and complete, and whether it is a duplicate."""
    return csv_exports.inspect_files(DataFolder(spark, data_dir).files)


def profile_catalog_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every string column of the new export."""
    return profile.profile_text_columns(DataFolder(spark, data_dir).records)


def quarantine_catalog_rows(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Split the new export into accepted and rejected records, and list every invalid field."""
    accepted, rejected = constraints.split_valid_records(
        DataFolder(spark, data_dir).records
    )
    tables = {"accepted_records": accepted, "refused_records": rejected}
    quarantined = Warehouse(spark, target).replace_all(tables)["refused_records"]
    return quarantined.select(
        "row_ord", F.explode("reasons").alias("column_name", "reason")
    )


def gate_fact_batches(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Validate pending fact batches against the star schema's keys and quarantine those that fail."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, target)
    batches = data.fact_batches
    results = warehouse.replace(
        "batch_verdicts", constraints.check_batches(batches, data.star)
    )
    violated_rules = matching_condition_names(
        {rule: F.col(rule) > 0 for rule in constraints.BATCH_RULES}
    )
    failed_batches = results.filter(~F.col("passed")).select(
        "batch_id", violated_rules.alias("broken_rules")
    )
    warehouse.replace(
        "quarantined_batches", lookup_join(batches, failed_batches, "batch_id", "inner")
    )
    return results


def check_star_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count primary key, foreign key and string length violations in the star schema."""
    star = DataFolder(spark, data_dir).star
    return union_all(
        constraints.violations(df, table, star) for table, df in star.items()
    )


def audit_invalid_data(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the six invalid-data reports for the star schema and return their union."""
    reports = audits.build_invalid_reports(DataFolder(spark, data_dir).star)
    return audits.union_invalid_reports(
        Warehouse(spark, target).replace_all(reports).values()
    )


def audit_invalid_with_nulls(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the invalid-data reports, treating nulls as invalid, and count violations per value."""
    reports = audits.build_invalid_reports(
        DataFolder(spark, data_dir).star, include_nulls=True
    )
    strict_reports = {f"strict_{name}": report for name, report in reports.items()}
    return (
        audits.union_invalid_reports(
            Warehouse(spark, target).replace_all(strict_reports).values()
        )
        .groupBy("check_name", "bad_text", "bad_key")
        .agg(F.count("*").alias("offenders"), F.min("row_id").alias("first_row_id"))
    )


def audit_missing_data(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the five missing-data reports for the star schema and return their union."""
    star = DataFolder(spark, data_dir).star
    reports = Warehouse(spark, target).replace_all(audits.build_missing_reports(star))
    return audits.union_missing_reports(dict(zip(star, reports.values(), strict=True)))


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all eleven checks as counts and rates, to decide whether the data is ready to publish."""
    return audits.build_scorecard(DataFolder(spark, data_dir).star)


def invalid_duration(
    spark: SparkSession, data_dir: str, include_nulls: bool = False
) -> DataFrame:
    """List titles whose duration is not a number of minutes or seasons."""
    return audits.find_invalid_values(
        DataFolder(spark, data_dir).titles, "duration", include_nulls
    )


def invalid_rating(
    spark: SparkSession, data_dir: str, include_nulls: bool = False
) -> DataFrame:
    """List titles whose rating is not an accepted value."""
    return audits.find_invalid_values(
        DataFolder(spark, data_dir).titles, "rating", include_nulls
    )


def orphan_show(
    spark: SparkSession, data_dir: str, include_nulls: bool = False
) -> DataFrame:
    """List facts with no matching row in the title dimension."""
    data = DataFolder(spark, data_dir)
    return audits.find_orphan_facts(data.facts, data.titles, TITLES.key, include_nulls)


def orphan_actor(
    spark: SparkSession, data_dir: str, include_nulls: bool = False
) -> DataFrame:
    """List facts with no matching row in the actor dimension."""
    data = DataFolder(spark, data_dir)
    return audits.find_orphan_facts(data.facts, data.actors, ACTORS.key, include_nulls)


def orphan_genre(
    spark: SparkSession, data_dir: str, include_nulls: bool = False
) -> DataFrame:
    """List facts with no matching row in the genre dimension."""
    data = DataFolder(spark, data_dir)
    return audits.find_orphan_facts(data.facts, data.genres, GENRES.key, include_nulls)


def orphan_country(
    spark: SparkSession, data_dir: str, include_nulls: bool = False
) -> DataFrame:
    """List facts with no matching row in the country dimension."""
    data = DataFolder(spark, data_dir)
    return audits.find_orphan_facts(
        data.facts, data.countries, COUNTRIES.key, include_nulls
    )


def missing_actor(spark: SparkSession, data_dir: str) -> DataFrame:
    """List actors with a missing full, first or last name."""
    return audits.find_missing_values(DataFolder(spark, data_dir).actors, ACTORS)


def missing_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """List countries with a missing name."""
    return audits.find_missing_values(DataFolder(spark, data_dir).countries, COUNTRIES)


def missing_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """List genres with a missing name."""
    return audits.find_missing_values(DataFolder(spark, data_dir).genres, GENRES)


def missing_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """List titles with a missing name, release year, rating, duration or date added."""
    return audits.find_missing_values(DataFolder(spark, data_dir).titles, TITLES)


def missing_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List facts that are missing any of their four foreign keys."""
    return audits.find_missing_values(DataFolder(spark, data_dir).facts, FACTS)


def publish_clean_facts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Split the facts into clean and quarantine tables, and return each fact's classification."""
    star = DataFolder(spark, data_dir).star
    warehouse = Warehouse(spark, target)
    with ScratchTable(fact_checks.classify_facts(star)) as classified:
        is_clean = F.col("verdict") == "clean"
        tables = {
            "quarantined_facts": classified.rows.filter(~is_clean),
            "clean_facts": classified.rows.filter(is_clean).select(*FACTS.columns),
        }
        quarantined_facts, clean_facts = warehouse.replace_all(tables).values()
    return quarantined_facts.select("id", "verdict", "kept_id").unionByName(
        clean_facts.select("id", F.lit("clean").alias("verdict")),
        allowMissingColumns=True,
    )


def check_fact_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles with missing or duplicate fact rows."""
    data = DataFolder(spark, data_dir)
    return fact_checks.find_incomplete_titles(data.facts, data.titles)


def unused_dimension_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List titles, actors, genres and countries that are not referenced by any fact."""
    return fact_checks.find_unused_members(DataFolder(spark, data_dir).star)


def repair_title_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each title's rating and parse its duration into minutes or seasons."""
    return cleaning.repair_titles(DataFolder(spark, data_dir).titles)


def duplicate_title_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of duplicate titles and the record to keep from each."""
    return cleaning.find_duplicate_titles(DataFolder(spark, data_dir).titles)


def actor_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find actors stored under multiple spellings and flag conflicting labels."""
    return cleaning.find_name_variants(DataFolder(spark, data_dir).actors)


def conform_countries(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge country name variants, remap the fact foreign keys, and count titles per country."""
    data = DataFolder(spark, data_dir)
    mapping = cleaning.build_country_mapping(data.countries)
    canonical = mapping.filter(F.col("country_id") == F.col("canonical_id"))
    written_tables = Warehouse(spark, target).replace_all(
        {
            "conformed_countries": canonical.select(
                "country_id", F.col("canonical_name").alias("country")
            ),
            "conformed_facts": cleaning.remap_foreign_key(
                data.facts, mapping, "country_id", "canonical_id"
            ),
        }
    )
    title_counts = (
        written_tables["conformed_facts"]
        .groupBy(F.col("country_id").alias("canonical_id"))
        .agg(F.count_distinct("show_id").alias("titles"))
    )
    with_counts = lookup_join(mapping, title_counts, "canonical_id")
    return with_counts.withColumn(
        "titles", F.when(F.isnotnull("canonical_id"), F.zeroifnull("titles"))
    )
