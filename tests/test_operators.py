"""Test the generic operators against brute-force results and on skewed data."""

import random
from itertools import accumulate, product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelmart.operators import groups, joins
from reelmart.operators.graph import PartitionedEdges, connected_components
from reelmart.operators.numbering import RowOrder
from tests.support import (
    LARGE_DATA_CONF,
    to_multiset,
    collect_as_dict,
    max_partition_share,
    get_physical_plan,
    session_settings,
)

LONGS = st.integers(-(2**63), 2**63 - 1)


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame of 60,000 rows, a third of them with key 0, with the large-data config applied."""
    with session_settings(spark, LARGE_DATA_CONF):
        key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
        yield spark.range(60_000, numPartitions=16).withColumns(
            {"key": key, "load": F.xxhash64("id")}
        )


@settings(max_examples=8, deadline=None, database=None)
@given(
    sizes=st.dictionaries(LONGS, st.integers(0, 9), max_size=200),
    tasks=st.integers(1, 5),
)
def test_prefix_sums_are_correct_for_any_keys_and_partitioning(spark, sizes, tasks):
    df = spark.createDataFrame(list(sizes.items()), "key bigint, size int").repartition(
        tasks
    )
    prefix_sums_df = RowOrder(df, "key").sums_before(df, {"before": F.col("size")})
    keys = sorted(sizes)
    assert collect_as_dict(prefix_sums_df, "key", "before") == dict(
        zip(keys, accumulate(map(sizes.get, keys), initial=0))
    )


def test_row_numbering_restarts_per_group_and_splits_skewed_group(skewed):
    numbered_df = RowOrder(skewed, "id").number(
        skewed, "place", start=1, within=["key"]
    )
    expected = {
        row_id: row_id // 3 + 1 if row_id % 3 == 0 else 1 for row_id in range(60_000)
    }
    assert collect_as_dict(numbered_df, "id", "place") == expected
    assert max_partition_share(numbered_df) < 0.1


def test_row_numbering_splits_skewed_leading_sort_key_across_partitions(skewed):
    numbered_df = RowOrder(skewed, "key", "id").number(skewed, "place")
    assert [row.place for row in numbered_df.orderBy("key", "id").collect()] == list(
        range(60_000)
    )
    assert max_partition_share(numbered_df) < 0.15


def test_group_totals_split_skewed_group(skewed):
    totals_df = groups.with_group_totals(skewed, ["key"], F.count("*").alias("rows"))
    assert totals_df.filter("rows = 20000").count() == 20_000
    assert max_partition_share(totals_df) < 0.1


def test_lookup_join_uses_skew_join_when_followed_by_aggregation_on_join_key(
    spark, skewed
):
    names_df = spark.range(60_000).select(
        F.col("id").alias("key"), F.hex("id").alias("name")
    )
    aggregated_df = (
        joins.lookup_join(skewed, names_df, "key")
        .groupBy("key", "name")
        .agg(F.max("load"))
    )
    aggregated_df.collect()
    assert "skew=true" in get_physical_plan(aggregated_df)


def test_partitioned_edges_distribute_hub_across_partitions(spark):
    num_edges = 900_000
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    with session_settings(spark, LARGE_DATA_CONF):
        edges = PartitionedEdges(
            spark.range(num_edges).withColumn("key", key), "key", "id", num_edges
        )
        messages_df = edges.send(
            spark.createDataFrame([(0, "hub"), (1, "leaf")], "key bigint, value string")
        )
        assert collect_as_dict(
            messages_df.groupBy("value").count(), "value", "count"
        ) == {"hub": num_edges // 3, "leaf": 1}
        assert max_partition_share(messages_df) < 0.2
        edges.release()


def test_top_per_group_limits_before_the_shuffle(skewed):
    top_df = groups.top_per_group(skewed, ["key"], [F.desc("id")], 2)
    assert collect_as_dict(top_df.filter("key = 0"), "place", "id") == {
        1: 59_997,
        2: 59_994,
    }
    assert "row_number(), 2, Partial" in get_physical_plan(top_df)


@pytest.mark.parametrize(
    ("how", "match_nulls", "expected"),
    [
        ("left", False, [(0, "zero"), (2, None), (None, None)]),
        ("left", True, [(0, "zero"), (2, None), (None, "null")]),
        ("inner", False, [(0, "zero")]),
        ("left_semi", True, [(0,), (None,)]),
        ("left_anti", False, [(2,), (None,)]),
    ],
)
def test_lookup_join_matches_null_keys_only_when_enabled(
    spark, how, match_nulls, expected
):
    df = spark.createDataFrame([(0,), (2,), (None,)], "key int")
    lookup_df = spark.createDataFrame(
        [(0, "zero"), (None, "null")], "key int, name string"
    )
    assert to_multiset(
        joins.lookup_join(df, lookup_df, "key", how, match_nulls=match_nulls)
    ) == to_multiset(expected)


@pytest.mark.parametrize("most_literals", [2, 1000])
def test_filter_by_keys_returns_same_rows_via_filter_or_join(spark, most_literals):
    filtered_df = joins.filter_by_keys(
        spark.range(10), spark.range(7, 12), "id", most_literals
    )
    assert to_multiset(filtered_df) == to_multiset([(7,), (8,), (9,)])
    assert ("Join" in get_physical_plan(filtered_df)) == (most_literals == 2)


def test_update_by_key_writes_nulls_and_adds_no_rows(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "key int, value string")
    updates_df = spark.createDataFrame([(1, None), (2, "B"), (9, "Z")], df.schema)
    assert to_multiset(joins.update_by_key(df, updates_df, "key")) == to_multiset(
        [(1, None), (2, "B"), (3, "c")]
    )


def test_tiled_join_emits_each_pair_once_and_distributes_skewed_key(spark):
    left = [(0, number) for number in range(90)] + [
        (1, 0),
        (2, 0),
        *((3, n) for n in range(30)),
    ]
    right = [(0, number) for number in range(70)] + [(1, 5), (1, 6), (4, 0)]
    joined_df = joins.tiled_join(
        spark.createDataFrame(left, "key int, a int"),
        spark.createDataFrame(right, "key int, b int"),
        "key",
        tile_rows=10,
    )
    assert to_multiset(joined_df) == to_multiset(
        (key, a, b)
        for (key, a), (right_key, b) in product(left, right)
        if key == right_key
    )
    assert max_partition_share(joined_df) < 0.3


def test_connected_components_handle_long_chains_and_large_stars(spark):
    chain = random.Random(3).sample(range(400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, leaf) for leaf in range(1001, 1300)),
        (-1, -2),
        (-9, -9),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "node bigint, other bigint")
    )
    stats_df = (
        components_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert to_multiset(stats_df) == to_multiset(
        [(0, 399, 400), (1000, 1299, 300), (-2, -1, 2)]
    )
