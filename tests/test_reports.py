"""Test how the reports handle ties, nulls and rounding."""

from datetime import date

from reelmart.plans.reports import jobs
from tests.support import to_multiset, make_df, get_physical_plan, write_tables


def create_titles_df(spark, counts_by_year):
    rows = [
        {"title_type": "TV Show", "release_year": year}
        for year in counts_by_year
        for _ in range(counts_by_year[year])
    ]
    return make_df(spark, "star_titles", rows)


def test_null_can_rank_first_in_reports_but_is_excluded_from_catalog_answers(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        star_titles=[(1,), (2,), {"show_id": 3, "date_added": date(2021, 7, 1)}],
        star_actors=[(1,), (2,), (3, "Mono", "Mono")],
    )
    assert (
        to_multiset(jobs.busiest_month(spark, data_dir))
        == to_multiset(jobs.top_first_name(spark, data_dir))
        == to_multiset([(None, 2)])
    )
    expected = [("first_name", "Mono", 1.0), ("month", "7", 1.0)]
    assert to_multiset(jobs.answer_catalog_questions(spark, data_dir)) == to_multiset(
        expected
    )


def test_repeat_costars_filters_facts_to_anchor_titles_before_shuffle(
    spark, sample_dir
):
    plan = get_physical_plan(jobs.repeat_costars(spark, sample_dir))
    assert "Exchange hashpartitioning" not in plan[plan.index("LeftSemi") :]
