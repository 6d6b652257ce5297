"""Tests for publishing the star schema to the Spark catalog and an embedded relational database."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from reelmart.model import GENRES
from reelmart.plans.loading import jobs
from reelmart.sources.metastore import SqlDatabase
from tests.support import to_multiset, make_df


def test_second_registration_skips_all_tables(spark, awkward_dir, target):
    for outcome in ("loaded", "skipped"):
        assert to_multiset(
            jobs.register_star_tables(spark, awkward_dir, target).select("outcome")
        ) == {(outcome,): 5}


def test_batch_is_skipped_only_on_key_collision(spark, warehouse):
    database = SqlDatabase(warehouse.root / "it's here", "collisions")
    database.create(GENRES)

    def make_batch(*keys):
        return spark.createDataFrame(
            [("Kids", key) for key in keys], ["listed_in", "listed_in_id"]
        )

    loaded = [
        database.load_once(GENRES, batch_df)
        for batch_df in (make_batch(1, 3), make_batch(3, 4), make_batch(2))
    ]
    assert loaded == [True, False, True]
    assert to_multiset(database.read(GENRES)) == to_multiset(
        [(1, "Kids"), (2, "Kids"), (3, "Kids")]
    )
    with pytest.raises(AnalysisException):
        database.load_once(GENRES, make_batch(9).withColumn("extra", F.lit(1)))


def test_retry_completes_partially_committed_batch(spark, warehouse, monkeypatch):
    database = SqlDatabase(warehouse.root, "half_committed")
    original_save = DataFrameWriter.saveAsTable
    database.create(GENRES)
    batch_df = make_df(spark, "star_genres", [(key, "Kids") for key in range(4)])

    def save_partial_and_fail(_, *args, **kwargs):
        original_save(batch_df.limit(2).write, *args, **kwargs)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(DataFrameWriter, "saveAsTable", save_partial_and_fail)
        database.load_once(GENRES, batch_df)
    assert [database.load_once(GENRES, batch_df) for _ in range(2)] == [True, False]
    assert to_multiset(database.read(GENRES)) == to_multiset(batch_df)
