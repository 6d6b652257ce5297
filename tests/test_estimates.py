"""Tests that approximate aggregates stay within their error bounds of the exact results."""

from collections import defaultdict

import pytest

from reelmart.plans.reports import jobs
from reelmart.registry import named_sql
from reelmart.sources.tables import DataFolder
from tests.support import collect_as_dict, run_sql, write_tables


def test_approx_distinct_actors_is_within_five_percent(spark, sample_dir):
    _, exact_rows = run_sql(named_sql("exact_distinct_actors"), sample_dir)
    estimates = {
        row[:2]: row for row in jobs.approx_distinct_actors(spark, sample_dir).collect()
    }
    assert len(estimates) == len(exact_rows)
    for genre, country, actor_count, fact_count in exact_rows:
        assert estimates[genre, country].actors == pytest.approx(
            actor_count, rel=0.05, abs=2
        )
        assert estimates[genre, country].fact_rows == fact_count


def test_incremental_load_merges_sketches_idempotently(spark, tmp_path, target):
    def run_load(name, actor_ids):
        data_dir = write_tables(
            tmp_path / name,
            star_facts=[(actor_id, 1, actor_id, 1, 1) for actor_id in actor_ids],
        )
        return jobs.approx_distinct_actors(spark, data_dir, target, load=name).first()

    run_load("january", range(20_000))
    for _ in range(2):
        merged = run_load("february", range(10_000, 30_000))
        assert (merged.actors, merged.fact_rows) == (
            pytest.approx(30_000, rel=0.05),
            40_000,
        )


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_release_gap_quantiles_have_correct_rank(spark, request, data):
    data_dir = request.getfixturevalue(data)
    gaps_by_group = defaultdict(list)
    for title in (
        DataFolder(spark, data_dir)
        .titles.dropna(subset=["date_added", "release_year"])
        .collect()
    ):
        year = title.date_added.year
        gaps_by_group[title.title_type, year].append(year - title.release_year)

    rows = jobs.approx_release_gap_quantiles(spark, data_dir).collect()
    assert len(rows) == len(gaps_by_group)
    for row in rows:
        gaps = gaps_by_group[row.title_type, row.year_added]
        assert (row.titles, row.max_gap) == (len(gaps), max(gaps))
        for percentile in (50, 90, 99):
            value, rank = row[f"p{percentile}"], percentile * len(gaps) / 100
            assert (
                sum(gap < value for gap in gaps)
                < rank
                <= sum(gap <= value for gap in gaps)
            )


def test_finds_frequent_names_among_many_rare_names(spark, tmp_path):
    exact_counts = {"Alex": 30_000, "Bea": 200, "bea": 150, "Cy": 99}
    names = [name for name, count in exact_counts.items() for _ in range(count)]
    names += [f"Rare{i}" for i in range(100_000 - len(names))]
    casts = [
        ", ".join(f"{name} X" for name in names[start::500]) for start in range(500)
    ]
    records = [
        {"row_ord": i, "cast_names": cast}
        for i, cast in enumerate([*casts, None, " Y, " * 900])
    ]

    result_df = jobs.approx_frequent_first_names(
        spark, write_tables(tmp_path, catalog_titles=records)
    )
    approx_counts = collect_as_dict(result_df, "first_name", "credits")
    assert {"Alex", "Bea"} <= approx_counts.keys() <= {"Alex", "Bea", "bea"}
    assert all(
        abs(approx_counts[name] - exact_counts[name]) <= 50 for name in approx_counts
    )


def test_sketches_appended_rows_once_and_rejects_changed_table(spark, tmp_path, target):
    def run_load(name, ids):
        data_dir = write_tables(
            tmp_path / name, star_facts=[(key, 1, key, 1, 1) for key in ids]
        )
        return jobs.approx_distinct_actors(spark, data_dir, target).first()[2:]

    assert run_load("first", range(6)) == run_load("first", range(6)) == (6, 6)
    assert (
        run_load("grown", range(12))
        == run_load("latest again", range(6, 12))
        == (12, 12)
    )
    with pytest.raises(ValueError, match="have changed"):
        run_load("changed", range(1, 20))
