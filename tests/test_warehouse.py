"""Test atomic warehouse writes and scratch tables."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from reelmart.sources.scratch import ScratchTable, get_shared_folder
from reelmart.sources.warehouse import Warehouse
from tests.support import to_multiset


def create_range_df(spark, start, end, text="old"):
    return spark.range(start, end, numPartitions=2).withColumn("text", F.lit(text))


def test_failed_write_leaves_table_unchanged(spark, warehouse, target):
    warehouse.replace("table", create_range_df(spark, 0, 3))
    failing_df = create_range_df(
        spark, 0, 9, F.when(F.col("id") > 7, F.raise_error("stop")).otherwise("new")
    )
    for write in (warehouse.replace, warehouse.append):
        with pytest.raises(Exception, match="stop"):
            write("table", failing_df)
    assert to_multiset(Warehouse(spark, target).read("table")) == to_multiset(
        create_range_df(spark, 0, 3)
    )


def test_staged_write_is_not_visible_until_published(spark, warehouse):
    staged_write = warehouse.draft("table", create_range_df(spark, 0, 3), "first")
    assert staged_write.rows.count() == 3 and not warehouse.has("table")
    staged_write.publish()
    assert warehouse.has("table", "first") and not warehouse.has("table", "second")


def test_labelled_append_is_idempotent_even_after_replace(spark, warehouse):
    warehouse.append("table", create_range_df(spark, 0, 2), "first")
    warehouse.replace("table", warehouse.read("table").withColumn("text", F.lit("new")))
    warehouse.append("table", create_range_df(spark, 0, 2), "first")
    assert to_multiset(warehouse.read("table")) == to_multiset([(0, "new"), (1, "new")])


def test_read_snapshot_is_isolated_from_later_writes(spark, warehouse):
    warehouse.append("table", create_range_df(spark, 0, 2))
    snapshot_df = warehouse.read("table")
    warehouse.append("table", create_range_df(spark, 2, 4))
    assert (snapshot_df.count(), warehouse.read("table").count()) == (2, 4)


def test_append_resolves_columns_by_name(spark, warehouse):
    warehouse.append("table", create_range_df(spark, 0, 1))
    warehouse.append("table", create_range_df(spark, 1, 2).select("text", "id"))
    warehouse.append("table", spark.range(2, 3))
    assert to_multiset(warehouse.read("table")) == to_multiset(
        [(0, "old"), (1, "old"), (2, None)]
    )
    with pytest.raises(ValueError, match="no column extra"):
        warehouse.append(
            "table", create_range_df(spark, 3, 4).withColumn("extra", F.lit(1))
        )


def test_merge_writes_only_changes_until_compaction(spark, warehouse):
    expected = dict.fromkeys(range(3), "old")
    for step in range(19):
        changes_df = create_range_df(spark, step + 2, step + 4, f"step {step}")
        warehouse.merge(
            "table",
            changes_df,
            "id",
            f"step-{step}",
            initial=create_range_df(spark, 0, 3),
        )
        expected |= dict.fromkeys(range(step + 2, step + 4), f"step {step}")
        if step in (3, 18):
            assert to_multiset(warehouse.read("table")) == to_multiset(expected.items())
    assert warehouse.read("table", "step-3").count() == 2
    assert (
        len({Path(file).parent for file in warehouse.read("table").inputFiles()}) == 2
    )


def test_missing_table_and_invalid_label_raise_descriptive_errors(spark, warehouse):
    with pytest.raises(FileNotFoundError, match="absent"):
        warehouse.read("absent")
    with pytest.raises(ValueError, match="label"):
        warehouse.append("table", create_range_df(spark, 0, 1), "../elsewhere")


def test_scratch_table_uses_shared_folder_and_deletes_only_its_own_files(spark):
    shared_dir = Path(urlparse(get_shared_folder(spark).path).path)
    with ScratchTable(create_range_df(spark, 0, 3)) as table:
        table_dir = Path(urlparse(table.rows.inputFiles()[0]).path).parent
        assert table_dir.parent == shared_dir
    assert shared_dir.exists() and not table_dir.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=mock_context))
