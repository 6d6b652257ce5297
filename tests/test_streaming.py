"""Test that streaming results match batch results despite crashes, restarts and late-arriving data."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from reelmart.model import ACTORS, STAR_TABLES
from reelmart.plans.loading.loader import read_star
from reelmart.plans.quality.constraints import validate_keys
from reelmart.registry import named_sql
from reelmart.sources.warehouse import StagedWrite
from reelmart.streaming import actors, catalog, jobs
from reelmart.streaming.feeds import read_feed
from tests.support import (
    SCHEMAS,
    make_arrow_table,
    to_multiset,
    collect_as_dict,
    make_df,
    run_sql,
)

MONDAY = datetime(2025, 1, 6)
TUESDAY = datetime(2025, 1, 7)
ALEX = (1, "Alex Anchor", "Alex", "Anchor", "male")
BEA = (2, "Bea", "Bea", "", "female")


@pytest.fixture
def crash(spark, awkward_dir, target, monkeypatch):
    """Run a job and inject a failure just before it publishes its second micro-batch to the given table."""

    def run_until_crash(job, table):
        original_publish = StagedWrite.publish

        def publish_or_fail(staged_write):
            if (
                f"/{table}/" in staged_write.folder.path
                and "-1." in staged_write.folder.path
            ):
                raise InterruptedError("stopped for the test")
            return original_publish(staged_write)

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(StagedWrite, "publish", publish_or_fail)
            job(spark, awkward_dir, target)

    return run_until_crash


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    """Write one file to the landing directory, run a new streaming query to completion, and return the query."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def ingest_rows(table, rows, build_writer, *writer_args):
        pq.write_table(
            make_arrow_table(table, rows),
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
        )
        stream_df = read_feed(spark, str(landing_dir), SCHEMAS[table])
        query = (
            build_writer(stream_df, warehouse, *writer_args)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return query

    return ingest_rows


@pytest.fixture
def deliver_versions(warehouse, deliver):
    """Ingest ``(row_ord, source_id, exported_at, date_added)`` records and return title counts by month."""

    def ingest_versions(*versions):
        records = [
            dict(zip(["row_ord", "source_id", "exported_at", "date_added"], version))
            for version in versions
        ]
        deliver("catalog_titles", records, catalog.keep_monthly_additions)
        return collect_as_dict(
            warehouse.read(catalog.MONTHLY_ADDITIONS), F.month("month_start"), "titles"
        )

    return ingest_versions


def test_stream_star_load_preserves_surrogate_keys_after_crash(
    spark, awkward_dir, warehouse, target, crash
):
    crash(jobs.stream_star_load, "fact_title")
    pre_crash_keys = collect_as_dict(
        warehouse.read(ACTORS.name), "full_name", "actor_id"
    )
    result_df = jobs.stream_star_load(spark, awkward_dir, target)

    _, expected = run_sql(named_sql("facts_per_cast_name"), awkward_dir)
    assert to_multiset(result_df.drop("actor_id")) == to_multiset(expected)
    assert (
        pre_crash_keys.items()
        <= collect_as_dict(result_df, "full_name", "actor_id").items()
    )
    star = read_star(warehouse)
    for table in STAR_TABLES:
        validate_keys(star[table], table, star)


def test_monthly_additions_apply_newer_versions_and_ignore_stale_ones(
    warehouse, deliver
):
    def ingest_and_get_monthly_counts(row_ord, exported_at, date_added):
        record = {
            "row_ord": row_ord,
            "source_id": "s",
            "exported_at": exported_at,
            "date_added": date_added,
        }
        deliver("catalog_titles", [record], catalog.keep_monthly_additions)
        return collect_as_dict(
            warehouse.read(catalog.MONTHLY_ADDITIONS), F.month("month_start"), "titles"
        )

    assert ingest_and_get_monthly_counts(1, MONDAY, "2021-03-05") == {3: 1}
    assert ingest_and_get_monthly_counts(2, TUESDAY, "2021-04-05") == {4: 1}
    assert ingest_and_get_monthly_counts(3, None, "2021-05-05") == {4: 1}


def test_monthly_additions_use_no_python_udfs(deliver, capsys):
    deliver("catalog_titles", [(1, "s")], catalog.keep_monthly_additions).explain()
    plan = capsys.readouterr().out
    assert "FileScan" in plan
    assert "Pandas" not in plan and "Python" not in plan


def test_monthly_additions_handle_nulls_and_duplicates(deliver_versions):
    null_id_row = (1, None, None, "2021-03-05")
    invalid_date_row = (2, "s", None, "soon")
    assert deliver_versions() == {}
    assert deliver_versions(
        null_id_row,
        null_id_row,
        invalid_date_row,
        invalid_date_row,
        (4, "", MONDAY, "2021-04-05"),
    ) == {
        3: 2,
        None: 1,
        4: 1,
    }
    later_rows = [
        (3, "", MONDAY, "2021-05-05"),
        (5, "s", None, "2021-06-05"),
        (0, "s", MONDAY, "July 5, 2021"),
    ]
    assert deliver_versions(
        null_id_row, invalid_date_row, *later_rows, (6, "S", None, None)
    ) == {3: 3, 4: 1, 7: 1, None: 1}


def test_small_batch_writes_title_versions_incrementally(warehouse, deliver_versions):
    assert deliver_versions(
        *((key, f"s{key}", MONDAY, "2021-03-05") for key in range(100))
    ) == {3: 100}
    updated_row = (100, "s0", TUESDAY, "2021-04-05")
    stale_row = (101, "s1", None, "2021-05-05")
    assert deliver_versions(updated_row, stale_row, (102, "new", None, None)) == {
        3: 99,
        4: 1,
        None: 1,
    }
    assert warehouse.read(catalog.TITLE_VERSIONS, "months-1").count() == 3


def test_compaction_does_not_reapply_title_updates(deliver_versions, monkeypatch):
    monkeypatch.setattr("reelmart.sources.warehouse._MERGES_PER_REWRITE", 1)
    deliver_versions(*((key, f"s{key}", MONDAY, "2021-03-05") for key in range(100)))
    assert deliver_versions(
        (100, "s0", MONDAY, None), (101, "s1", MONDAY, "2021-04-05")
    ) == {3: 98, None: 1, 4: 1}
    assert deliver_versions((102, "s0", MONDAY, "2021-05-05")) == {3: 98, 4: 1, 5: 1}


def test_late_response_does_not_overwrite_newer_one(spark, warehouse, deliver):
    actors_df = make_df(
        spark, "star_actors", [(1, "Mono"), (2, "Other", None, None, "male")]
    )
    # Mock responses arrive out of order: the second was fetched before the first.
    for response_id, gender, fetched_at in [
        (1, "female", TUESDAY),
        (2, "male", MONDAY),
    ]:
        response = (
            response_id,
            "Mono",
            200,
            '{"data":{"FGNL":{"gender":"%s"}}}' % gender,
            fetched_at,
        )
        deliver("name_replies", [response], actors.keep_actors_labelled, actors_df)
    labelled_df = warehouse.read(actors.LABELLED_ACTORS).select(
        "actor_id", "gender", "reply_id"
    )
    assert to_multiset(labelled_df) == to_multiset(
        [(1, "female", 1), (2, "male", None)]
    )
