"""Tests for loading job output, recovery from interrupted loads and idempotent reruns."""

from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reelmart.model import ACTORS, FACTS, STAR_TABLES, TITLES
from reelmart.plans.loading import jobs
from reelmart.plans.loading.export import CatalogExport
from reelmart.plans.loading.loader import load_export, read_star
from reelmart.plans.quality.constraints import KeyConstraintError, validate_keys
from reelmart.sources.csv_exports import HEADER
from reelmart.sources.tables import DataFolder
from reelmart.sources.warehouse import StagedWrite, Warehouse, compute_fingerprint
from tests.support import (
    to_multiset,
    collect_as_dict,
    make_df,
    get_physical_plan,
    session_settings,
    write_tables,
)


def collect_star_tables(warehouse):
    return {table.name: to_multiset(df) for table, df in read_star(warehouse).items()}


@pytest.fixture(scope="module")
def export(spark, awkward_dir):
    return CatalogExport(DataFolder(spark, awkward_dir).records)


@pytest.fixture(scope="module")
def uninterrupted(spark, export):
    warehouse = Warehouse(spark)
    load_export(export, warehouse, check_keys=True)
    return collect_star_tables(warehouse)


@pytest.mark.parametrize("stop_at", [ACTORS, FACTS], ids=lambda table: table.name)
def test_restart_completes_interrupted_load(
    spark, export, uninterrupted, target, monkeypatch, stop_at
):
    original_publish = StagedWrite.publish

    def publish_or_fail(staged_write):
        if f"/{stop_at.name}/" in staged_write.folder.path:
            raise InterruptedError
        return original_publish(staged_write)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StagedWrite, "publish", publish_or_fail)
        load_export(export, Warehouse(spark, target))

    restarted_warehouse = Warehouse(spark, target)
    completed_count = STAR_TABLES.index(stop_at)
    title_files = restarted_warehouse.read(TITLES.name).inputFiles()
    outcomes = load_export(
        CatalogExport(export.records.repartition(5)), restarted_warehouse
    )
    assert list(outcomes.values()) == ["skipped"] * completed_count + ["loaded"] * (
        5 - completed_count
    )
    assert set(load_export(export, restarted_warehouse).values()) == {"skipped"}
    assert restarted_warehouse.read(TITLES.name).inputFiles() == title_files
    assert collect_star_tables(restarted_warehouse) == uninterrupted


def test_facts_violating_key_constraints_are_not_published(
    export, warehouse, monkeypatch
):
    invalid_df = make_df(
        warehouse.spark, "star_facts", [(1, 0), (1, 0), (None, 0), (2, 12345)]
    )
    monkeypatch.setattr(CatalogExport, "facts", lambda *args, **kwargs: invalid_df)
    with pytest.raises(
        KeyConstraintError, match="1 null_ids, 1 repeated_ids, 1 dangling_show_id"
    ):
        load_export(export, warehouse, check_keys=True)
    assert not warehouse.has(FACTS.name)


@pytest.mark.parametrize(
    "lengths", [(100_000, 2, 1), (20_000, 30, 30), (1000, 36, 94), (1, 1500, 1500)]
)
def test_facts_from_skewed_record_are_distributed_across_partitions(
    spark, tmp_path, lengths
):
    values = (", ".join(map(str, range(length))) for length in lengths)
    skewed_record = {
        "row_ord": 0,
        **dict(zip(["cast_names", "listed_in", "country"], values)),
    }
    facts_df = jobs.build_fact_title(
        spark, write_tables(tmp_path, catalog_titles=[skewed_record])
    )
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert 0 < get_physical_plan(facts_df).count("catalog_titles.parquet") <= 2

    actor_count, genre_count, country_count = lengths
    expected_id = (
        ((F.col("listed_in_id") - 1) * country_count + F.col("country_id") - 1)
        * actor_count
        + F.col("actor_id")
        - 1
    )
    partition_stats_df = facts_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.count_if(F.col("id") == expected_id)
    )
    _, row_counts, correct_id_counts = zip(*partition_stats_df.collect())
    assert (
        sum(row_counts)
        == sum(correct_id_counts)
        == actor_count * genre_count * country_count
        > 4 * max(row_counts)
    )


def test_fingerprint_distinguishes_null_positions(spark):
    def fingerprint_record(**fields):
        return compute_fingerprint(
            make_df(spark, "catalog_titles", [{"row_ord": 1, **fields}])
        )

    assert (
        fingerprint_record(title="Eta")
        == fingerprint_record(title="Eta")
        != fingerprint_record(title_type="Eta")
    )


def test_incremental_load_does_not_require_star_tables_in_input(
    spark, tmp_path, warehouse, target
):
    def write_export(name, **fields):
        records_df = make_df(spark, "catalog_titles", [{"row_ord": 0, **fields}])
        records_df.write.parquet(str(tmp_path / name / "catalog_titles.parquet"))
        return str(tmp_path / name)

    jobs.load_star_from_records(
        spark, write_export("first", title="Eta", cast_names="Al"), target
    )
    jobs.upsert_catalog_titles(
        spark, write_export("revised", title="Eta", rating="R"), target
    )
    jobs.append_catalog_to_star(
        spark, write_export("second", title="Theta", cast_names="Bea, Al"), target
    )

    titles_df = warehouse.read(TITLES.name)
    facts_df = warehouse.read(FACTS.name)
    assert to_multiset(titles_df.select("show_id", "title", "rating")) == to_multiset(
        [(0, "Eta", "R"), (1, "Theta", None)]
    )
    assert to_multiset(facts_df.select("id", "show_id", "actor_id")) == to_multiset(
        [(0, 0, 1), (1, 1, 2), (2, 1, 1)]
    )


def test_overlong_values_are_loaded_and_reported(spark, tmp_path, warehouse, target):
    long_name = "Al " + "o" * 253
    content = f"{','.join(HEADER)}\nMovie,Eta,,{long_name},,,,Not yet rated"
    data_dir = write_tables(tmp_path, catalog_files=[(1, "a.csv", None, content)])
    assert (
        jobs.load_star_from_files(spark, data_dir, target).first().full_name
        == long_name
    )
    expected = [("dim_title", 0, "rating"), ("dim_actor", 1, "full_name")]
    assert to_multiset(warehouse.read("overlong_text")) == to_multiset(expected)


def test_reloading_same_files_writes_nothing(spark, awkward_dir, target):
    jobs.load_star_from_files(spark, awkward_dir, target)
    written_paths = set(Path(target).rglob("*"))
    jobs.load_star_from_files(spark, awkward_dir, target)
    assert set(Path(target).rglob("*")) == written_paths


def test_append_preserves_existing_rows_and_is_idempotent(
    spark, awkward_dir, warehouse, target
):
    appended_df = jobs.append_catalog_to_star(spark, awkward_dir, target)
    snapshot = collect_star_tables(warehouse)
    assert to_multiset(
        jobs.append_catalog_to_star(spark, awkward_dir, target)
    ) == to_multiset(appended_df)
    assert collect_star_tables(warehouse) == snapshot
    for table, existing_df in DataFolder(spark, awkward_dir).star.items():
        assert to_multiset(existing_df) <= snapshot[table.name]
    validate_keys(appended_df, FACTS, read_star(warehouse))


def test_merge_inserts_actors_with_name_parts_and_null_gender(
    spark, tmp_path, warehouse, target
):
    existing_actor = (7, "Bea Stone", "Bea", "Stone", "female")
    record = {"row_ord": 0, "cast_names": "Cy de la Cruz, Bea Stone"}
    data_dir = write_tables(
        tmp_path, star_actors=[existing_actor], catalog_titles=[record]
    )
    for _ in range(2):
        jobs.merge_dimension_members(spark, data_dir, target)
    assert to_multiset(warehouse.read(ACTORS.name)) == to_multiset(
        [existing_actor, (8, "Cy de la Cruz", "Cy", "delaCruz", None)]
    )


def test_upsert_updates_last_matching_title_and_is_idempotent(
    spark, tmp_path, warehouse, target
):
    data_dir = write_tables(
        tmp_path,
        star_titles=[{"show_id": key, "title": "Eta", "rating": "R"} for key in (3, 8)],
        catalog_titles=[
            {"row_ord": 1, "title": "Eta", "rating": "G"},
            {"row_ord": 2, "title": "Theta"},
            {"row_ord": 3, "title": "Eta", "date_added": "May 2, 2021"},
            {"row_ord": 4, "rating": "PG"},
        ],
    )
    first_run_df = jobs.upsert_catalog_titles(spark, data_dir, target)
    assert to_multiset(
        first_run_df.select("show_id", "rating", "date_added", "outcome")
    ) == to_multiset(
        [
            (3, "R", None, "unchanged"),
            (8, None, date(2021, 5, 2), "updated"),
            (9, None, None, "inserted"),
        ]
    )
    second_run_df = jobs.upsert_catalog_titles(spark, data_dir, target)
    assert to_multiset(second_run_df) == to_multiset(
        first_run_df.withColumn("outcome", F.lit("unchanged"))
    )
    assert collect_as_dict(warehouse.read("untitled_records"), "row_ord", "rating") == {
        4: "PG"
    }


def test_batch_appends_are_atomic_and_idempotent(spark, tmp_path, warehouse, target):
    batches = {
        1: [10, 11],
        2: [1, 12],
        3: [12, 13],
        4: [14, 14],
        5: [14],
        6: [None, 15],
        7: [11],
    }
    rows = [
        (batch_id, fact_id)
        for batch_id, fact_ids in batches.items()
        for fact_id in fact_ids
    ]
    data_dir = write_tables(tmp_path, star_facts=[(1,)], fact_batches=rows)

    outcomes = collect_as_dict(
        jobs.append_batches_once(spark, data_dir, target), "batch_id", "outcome"
    )
    expected_outcomes = [
        "loaded",
        "skipped",
        "skipped",
        "rejected",
        "loaded",
        "rejected",
        "skipped",
    ]
    assert outcomes == dict(zip(batches, expected_outcomes))
    assert (
        jobs.append_batches_once(spark, data_dir, target)
        .filter("appended_rows > 0")
        .isEmpty()
    )
    assert to_multiset(warehouse.read(FACTS.name).select("id")) == to_multiset(
        [(1,), (10,), (11,), (14,)]
    )


def test_current_records_are_written_with_all_columns(
    spark, awkward_dir, warehouse, target
):
    jobs.latest_catalog_rows(spark, awkward_dir, target)
    current_df = warehouse.read("current_records")
    records_df = DataFolder(spark, awkward_dir).records
    assert to_multiset(current_df.drop("versions")) < to_multiset(records_df)
    assert current_df.agg(F.sum("versions")).first()[0] == records_df.count()


@pytest.fixture
def land(spark, tmp_path, target):
    """Return a function that writes and loads single-title landing files, then lists each fact's (show_id, title)."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_load(titles_by_file, **load_options):
        for filename, title in titles_by_file.items():
            (landing_dir / filename).write_text(f"{','.join(HEADER)}\nMovie,{title}")
        facts_df = jobs.load_star_from_files(
            spark, str(tmp_path), target, str(landing_dir), **load_options
        )
        return [(row.show_id, row.title) for row in facts_df.sort("id").collect()]

    return write_and_load


def test_incremental_load_ingests_each_file_once(land, warehouse):
    assert (
        land({"b.csv": "B", "c.csv": "B", "cut.csv": '"'})
        == land({})
        == [(0, "B"), (1, "B")]
    )
    assert land({"a.csv": "A"}) == [(0, "B"), (1, "B"), (2, "A")]
    assert warehouse.read("quarantined_files").count() == 1


def test_interrupted_load_completes_before_new_files_are_loaded(land, monkeypatch):
    def raise_interrupted(*args, **kwargs):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CatalogExport, "facts", raise_interrupted)
        land({"b.csv": "B"})
    assert land({"a.csv": "A"}) == [(0, "B"), (1, "A")]


def test_rerun_does_not_require_superseded_data_files(land, warehouse, target):
    land({"a.csv": "A"})
    superseded_files = list(Path(target, ACTORS.name).rglob("*.parquet"))
    warehouse.replace(ACTORS.name, warehouse.read(ACTORS.name))
    for file in superseded_files:
        file.unlink()
    assert land({}) == [(0, "A")]


def test_load_options_reproduce_legacy_loader(land):
    titles_by_file = {"a.csv": "Eta", "b.csv": "NA", "c.csv": "Eta"}
    assert land(titles_by_file, null_tokens=["NA"], match_on_title=True) == [
        (2, "Eta"),
        (None, None),
        (2, "Eta"),
    ]


def test_copy_skips_tables_with_key_collisions_and_appends_others(
    spark, tmp_path, target
):
    def run_copy(name, *keys):
        data_dir = write_tables(tmp_path / name, star_actors=[(key,) for key in keys])
        return (
            jobs.copy_star(spark, data_dir, target)
            .filter("table_name = 'dim_actor'")
            .first()[1:]
        )

    assert run_copy("first", 1, 2) == (2, 1, 2, "loaded")
    assert (
        run_copy("first", 1, 2) == run_copy("overlapping", 2, 3) == (2, 1, 2, "skipped")
    )
    assert run_copy("new", 7) == (3, 1, 7, "loaded")


def test_refresh_replaces_revised_facts_after_interruption(
    spark, tmp_path, warehouse, target, monkeypatch
):
    data_dir = write_tables(
        tmp_path,
        star_titles=[(1, "Eta"), (2, "Eta")],
        star_actors=[(5, "Al", "Al", "", "male")],
        star_facts=[(0, 1, 5), (1, 2, 5), (2, 8, 6), (3, None, 5)],
        catalog_titles=[
            {"row_ord": 1, "title": "Eta", "cast_names": "Outdated"},
            {"row_ord": 2, "title": "Theta", "listed_in": "Kids, Kids"},
            {
                "row_ord": 3,
                "title": "Eta",
                "cast_names": "Bea Ek, Al",
                "date_added": "May 2, 2021",
            },
            {"row_ord": 4, "cast_names": "Untitled"},
        ],
    )

    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(CatalogExport, "facts", raise_interrupted)
        jobs.refresh_star_from_export(spark, data_dir, target)
    unchanged_facts = [
        (1, "Al", None, None),
        (8, None, None, None),
        (None, "Al", None, None),
    ]
    new_facts = [
        (2, "Bea Ek", None, None),
        (2, "Al", None, None),
        *[(9, None, "Kids", None)] * 2,
    ]
    for _ in range(2):
        assert to_multiset(
            jobs.refresh_star_from_export(spark, data_dir, target)
        ) == to_multiset(unchanged_facts + new_facts)
    star_tables = read_star(warehouse)
    assert to_multiset(
        star_tables[TITLES].select("show_id", "date_added")
    ) == to_multiset([(1, None), (2, date(2021, 5, 2)), (9, None)])
    expected_actors = [
        (5, "Al", "Al", "", "male"),
        (7, "", "", "", None),
        (8, "Bea Ek", "Bea", "Ek", None),
    ]
    assert to_multiset(star_tables[ACTORS]) == to_multiset(expected_actors)
    assert (
        len(to_multiset(star_tables[FACTS].select("id"))) == 7
        and warehouse.read("untitled_records").count() == 1
    )


def test_legacy_load_differs_on_null_tokens_and_duplicate_titles(spark, tmp_path):
    records = [
        {"row_ord": 10, "title": "Eta", "cast_names": "Al, Bea"},
        {"row_ord": 20, "title": "NA", "country": "", "source_id": "NA"},
        {"row_ord": 30, "title": "Eta"},
        {"row_ord": 40, "title": "Theta", "cast_names": "NA, None", "rating": "na"},
    ]
    mismatches_df = jobs.reconcile_legacy_load(
        spark, write_tables(tmp_path, catalog_titles=records)
    )
    assert to_multiset(mismatches_df) == to_multiset(
        [(0, "Eta", 0, 2, 0), (1, "NA", 2, 1, 0), (2, "Eta", 0, 1, 3)]
    )


def test_history_orders_late_arriving_records_by_export_time(spark, tmp_path):
    monday = datetime(2025, 1, 6)
    tuesday = datetime(2025, 1, 7)
    revisions = [
        ("s", "R", "A", monday),
        ("s", "G", None, tuesday),
        ("s", "R", None, tuesday),
        ("s", "R", "A", None),
    ]
    records = [
        dict(
            zip(
                ["row_ord", "source_id", "rating", "title", "exported_at"], (i, *values)
            )
        )
        for i, values in enumerate([*revisions, *[(None, "R", "A", monday)] * 2])
    ]
    assert to_multiset(
        jobs.build_title_history(spark, write_tables(tmp_path, catalog_titles=records))
    ) == to_multiset(
        [
            (3, "s", 1, None, tuesday, False, None),
            (1, "s", 2, tuesday, tuesday, False, "title,rating"),
            (2, "s", 3, tuesday, None, True, "rating"),
            *((row_ord, None, 1, monday, None, True, None) for row_ord in (4, 5)),
        ]
    )
