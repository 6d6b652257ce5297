"""Test the tables that the data quality jobs write in addition to their returned results."""

from reelmart.model import FACTS
from reelmart.plans.quality import cleaning, fact_checks, jobs
from reelmart.sources.tables import DataFolder
from tests.support import to_multiset, collect_as_dict, get_physical_plan, write_tables


def test_export_is_split_into_accepted_and_rejected_records(
    spark, awkward_dir, warehouse, target
):
    violations_df = jobs.quarantine_catalog_rows(spark, awkward_dir, target)
    accepted_df = warehouse.read("accepted_records")
    rejected_df = warehouse.read("refused_records")
    assert to_multiset(accepted_df) + to_multiset(
        rejected_df.drop("reasons")
    ) == to_multiset(DataFolder(spark, awkward_dir).records)
    assert to_multiset(rejected_df.select("row_ord")) == to_multiset(
        violations_df.select("row_ord").distinct()
    )


def test_all_rows_of_failed_batches_are_quarantined(spark, tmp_path, warehouse, target):
    batches = [(1, 10, 5), (2, 1, 5), (2, 11, 99), (2, 12, 5), (3, None, 5)]
    data_dir = write_tables(
        tmp_path, star_titles=[(5,)], star_facts=[(1, 5)], fact_batches=batches
    )
    jobs.gate_fact_batches(spark, data_dir, target)
    violated_rules = ["stored_ids", "dangling_rows"]
    expected = {
        1: violated_rules,
        11: violated_rules,
        12: violated_rules,
        None: ["null_ids"],
    }
    assert (
        collect_as_dict(warehouse.read("quarantined_batches"), "id", "broken_rules")
        == expected
    )


def test_cleaning_is_lossless_and_idempotent(spark, awkward_dir, warehouse, target):
    jobs.publish_clean_facts(spark, awkward_dir, target)
    star = DataFolder(spark, awkward_dir).star
    clean_df = warehouse.read("clean_facts")
    quarantined_df = warehouse.read("quarantined_facts").select(*FACTS.columns)
    assert to_multiset(clean_df) + to_multiset(quarantined_df) == to_multiset(
        star[FACTS]
    )
    assert (
        fact_checks.classify_facts({**star, FACTS: clean_df})
        .filter("verdict <> 'clean'")
        .isEmpty()
    )


def test_conform_countries_remaps_facts_and_preserves_orphan_keys(
    spark, tmp_path, warehouse, target
):
    countries = [(1, "Japan,"), (2, " japan"), (3, ", "), (4, "Peru")]
    facts = [
        {"id": key or 0, "show_id": 1, "country_id": key}
        for key in (1, 2, 3, 4, 99, None)
    ]
    jobs.conform_countries(
        spark,
        write_tables(tmp_path, star_countries=countries, star_facts=facts),
        target,
    )

    conformed_df = warehouse.read("conformed_countries")
    assert to_multiset(conformed_df) == to_multiset([(1, "Japan"), (4, "Peru")])
    assert to_multiset(
        cleaning.build_country_mapping(conformed_df).drop("country_id")
    ) == to_multiset(conformed_df)
    expected = {1: 1, 2: 1, 3: None, 4: 4, 99: 99, 0: None}
    assert (
        collect_as_dict(warehouse.read("conformed_facts"), "id", "country_id")
        == expected
    )


def test_orphan_check_reads_only_key_columns(spark, sample_dir):
    plan = get_physical_plan(jobs.orphan_actor(spark, sample_dir))
    assert "ReadSchema: struct<id:bigint,actor_id:bigint>" in plan
    assert "ReadSchema: struct<actor_id:bigint>" in plan
