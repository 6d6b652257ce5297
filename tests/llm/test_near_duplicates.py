"""Tests for the Jaccard similarity join against a brute-force pairwise comparison. All texts are synthetic."""

import random
import re
from fractions import Fraction
from itertools import combinations

import duckdb
import pytest

from reelmart.llm import jobs
from reelmart.llm.near_duplicates import drop_near_duplicates, jaccard_join
from reelmart.llm.set_join import choose_size_boundary, link_sets
from reelmart.registry import get_equivalent_sql
from tests.llm.support import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import to_multiset


def brute_force_clusters(texts, width=5, threshold=0.75):
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"\S+", (text or "").encode().lower())
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    degree, component = dict.fromkeys(shingles, 0), {
        doc_id: doc_id for doc_id in shingles
    }
    for (a, shingles_a), (b, shingles_b) in combinations(shingles.items(), 2):
        if shingles_a and len(shingles_a & shingles_b) >= Fraction(
            str(threshold)
        ) * len(shingles_a | shingles_b):
            degree[a], degree[b] = degree[a] + 1, degree[b] + 1
            min_id, max_id = sorted([component[a], component[b]])
            component = {
                doc_id: min_id if old_id == max_id else old_id
                for doc_id, old_id in component.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), component[doc_id], degree[doc_id])
        for doc_id in shingles
    ]


def generate_near_duplicates():
    """Generate texts through small edits, truncations and extensions, so that many pairs fall near the threshold."""
    rng = random.Random(3)
    texts = []
    boilerplate = generate_text(99, 30).split()
    for seed, length in enumerate([1, 4, 5, 6, 8, 12, 20, 40, 80, 300, 1500]):
        variants = [generate_text(seed, length).split()]
        for step in range(22):
            words = list(rng.choice(variants))
            position = rng.randrange(len(words))
            edited = [*words[:position], f"new{step % 4}", *words[position + 1 :]]
            resized = [words[:-1] or words, [*words, "end"], words + boilerplate]
            variants.append(rng.choice([words, edited, edited, *resized]))
        texts += map(" ".join, variants)
    return dict(enumerate(rng.sample(texts, len(texts))))


@pytest.mark.parametrize(
    ("similarity", "plan"),
    [
        ({}, {"boundary": 0}),
        ({}, {"boundary": 6, "tile_sets": 4}),
        ({}, {"boundary": 100}),
        ({"width": 1, "threshold": 0.4}, {"boundary": 10}),
    ],
    ids=["all_large", "mixed_and_tiled", "mostly_small", "single_words"],
)
def test_every_join_plan_matches_brute_force(spark, similarity, plan):
    texts = generate_near_duplicates()
    result = jaccard_join(
        make_documents_df(spark, list(texts.items())), **similarity, **plan
    )
    assert to_multiset(result) == to_multiset(brute_force_clusters(texts, **similarity))


def test_handles_edge_cases_threshold_ties_and_transitive_matches(spark):
    words = generate_text(5, 40).split()
    # Adjacent chain texts have a Jaccard similarity of exactly 3/4. The near misses share 3/4 of their shingles but score 3/5.
    chain = [
        (100 + i, " ".join(words[: 4 + size])) for i, size in enumerate([16, 12, 9])
    ]
    near_misses = [(200 + i, f"{generate_text(6, 7)} own{i}") for i in range(2)]
    extra_cases = [
        (300, "Ä b"),
        (301, "ä b"),
        (302, "ä\tB"),
        (303, "ä\N{NO-BREAK SPACE}b"),
        (304, generate_text(0, 39_000)),
    ]
    rows = [*EDGE_CASE_ROWS, *chain, *near_misses, *extra_cases]
    docs = make_documents_df(spark, rows)
    texts = {
        doc_id: text
        for doc_id, text in sorted(rows, key=lambda row: row[1] or "")
        if doc_id is not None
    }

    clusters = jaccard_join(docs)
    expected = brute_force_clusters(texts)
    assert to_multiset(clusters) == to_multiset(expected)
    assert {(102, 9, 100, 1), (201, 4, 201, 0), (302, 1, 301, 1)} <= set(expected)
    canonical_rows = [
        (doc_id, texts[doc_id])
        for doc_id, _, component, _ in expected
        if doc_id == component
    ]
    assert to_multiset(drop_near_duplicates(docs, clusters)) == to_multiset(
        make_documents_df(spark, [*canonical_rows, (None, "nameless")])
    )


def test_empty_input_produces_empty_output(spark):
    assert jaccard_join(make_documents_df(spark, [])).isEmpty()


def test_counts_links_in_large_cluster_without_materializing_pairs(spark):
    # These sets are all distinct and form about 800 million matching pairs.
    elements_expr = "array_except(sequence(0L, 119L), array(id % 40, 40 + id div 40 % 40, 80 + id div 1600)) AS shared"
    sets = spark.range(40_000).selectExpr(
        "id AS node", "1 AS weight", "117 AS size", elements_expr
    )
    links = link_sets(sets, Fraction(3, 4))
    assert to_multiset(links.groupBy("other", "links").count()) == to_multiset(
        [(0, 39_999, 40_000)]
    )


def test_size_boundary_is_subset_enumeration_break_even_point():
    assert (
        choose_size_boundary([])
        == choose_size_boundary([(1, 100, 200), (5, 100, 1000)])
        == 0
    )
    assert (
        choose_size_boundary([(1, 100, 200), (3, 100, 10**9), (200, 100, 10**6)]) == 3
    )


def test_job_matches_equivalent_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = connection.sql(get_equivalent_sql(jobs.group_near_duplicates))
        result = jobs.group_near_duplicates(spark, sample_dir)
        assert (result.columns, to_multiset(result)) == (
            expected.columns,
            to_multiset(expected.fetchall()),
        )
