"""Test the network jobs against brute-force results and synthetic graphs. All people are fictional."""

import random
import re
import time
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelmart.plans.network import jobs
from reelmart.plans.network.cast_graph import CastGraph
from reelmart.plans.network.identities import remap_to_person_ids
from reelmart.plans.network.influence import compute_pagerank
from reelmart.plans.network.partners import find_top_costars, find_repeat_partners
from reelmart.plans.network.similar_casts import find_similar_casts
from reelmart.plans.network.troupes import detect_communities
from reelmart.registry import named_sql
from reelmart.sources.scratch import ScratchTable, materialize
from tests.support import (
    to_multiset,
    collect_as_dict,
    make_df,
    get_physical_plan,
    run_sql,
    session_settings,
    write_tables,
)

BIGINT_IDS = [2**31, 2**32 + 7, 2**40, 2**62]
BIGINT_ID_CASTS = [[7, *BIGINT_IDS[:2]], [7, *BIGINT_IDS[2:]]] * 2


def make_credit_rows(casts):
    return [(title, actor) for title, cast in enumerate(casts) for actor in cast]


def create_credits_df(spark, casts):
    return spark.createDataFrame(
        make_credit_rows(casts), "show_id bigint, actor_id bigint"
    )


def write_star_tables(folder, casts, actors, years=()):
    facts = [
        (fact_id, *credit) for fact_id, credit in enumerate(make_credit_rows(casts))
    ]
    titles = [
        {"show_id": title, "release_year": year} for title, year in enumerate(years)
    ]
    return write_tables(
        folder, star_facts=facts, star_actors=actors, star_titles=titles
    )


def compute_pairwise_jaccard(sets):
    for (id_a, set_a), (id_b, set_b) in combinations(sorted(sets.items()), 2):
        shared_count = len(set_a & set_b)
        yield id_a, id_b, shared_count, shared_count / len(set_a | set_b)


def solve_influence(credits):
    titles, actors = (np.unique(ids, return_inverse=True) for ids in zip(*credits))
    incidence = np.zeros((len(titles[0]), len(actors[0])))
    incidence[titles[1], actors[1]] = 1
    transition = (incidence.T / incidence.sum(axis=1)) @ (
        incidence / incidence.sum(axis=0)
    )
    num_actors = len(transition)
    scores = np.linalg.solve(
        np.eye(num_actors) - 0.85 * transition, np.full(num_actors, 0.15 / num_actors)
    )
    return dict(zip(actors[0].tolist(), scores))


def test_repeat_partners_match_brute_force_for_large_overlapping_casts(spark):
    rng = random.Random(1)
    casts = [rng.sample(range(900), size) for size in [600, 600, 500, *[5] * 200]]
    titles_by_actor = defaultdict(set)
    for title, actor in make_credit_rows(casts):
        titles_by_actor[actor].add(title)
    expected = [
        pair for pair in compute_pairwise_jaccard(titles_by_actor) if pair[2] > 1
    ]
    assert to_multiset(
        find_repeat_partners(create_credits_df(spark, casts))
    ) == to_multiset(expected)


def test_repeat_partners_avoid_pair_explosion_for_large_cast(spark):
    # Enumerating all pairs in this cast would produce 45 billion rows.
    large_cast_df = spark.range(300_000).selectExpr("-1L AS show_id", "id AS actor_id")
    pairs_df = find_repeat_partners(
        large_cast_df.union(create_credits_df(spark, [[1, 2], [2, 3, -5]]))
    )
    assert to_multiset(pairs_df.drop("overlap")) == to_multiset([(1, 2, 2), (2, 3, 2)])


@pytest.mark.parametrize(("similarity", "least_shared"), [(0.8, 3), (0.5, 1)])
def test_similar_casts_match_brute_force(spark, similarity, least_shared):
    rng, casts = random.Random(2), []
    for size in [*range(1, 26), 4, 5, 9, 10, 400]:
        cast = rng.sample(range(size + 20), size)
        casts += [
            cast,
            cast,
            cast[size // 5 :],
            cast[size // 5 + 1 :],
            [*cast[size // 9 :], -1],
        ]
    actors_by_title = {title: set(cast) for title, cast in enumerate(casts) if cast}
    expected = [
        pair
        for pair in compute_pairwise_jaccard(actors_by_title)
        if pair[2] >= least_shared and pair[3] >= similarity
    ]
    assert to_multiset(
        find_similar_casts(create_credits_df(spark, casts), similarity, least_shared)
    ) == to_multiset(expected)


def test_similar_casts_avoid_row_explosion_for_duplicate_casts(spark):
    # Counting shared actors separately for each pair would require a billion rows.
    duplicate_casts_df = spark.range(2000).selectExpr(
        "id AS show_id", "explode(sequence(id % 2, 500)) AS actor_id"
    )
    pair_counts_df = (
        find_similar_casts(duplicate_casts_df).groupBy("shared_actors").count()
    )
    assert to_multiset(pair_counts_df) == to_multiset(
        [(501, 499_500), (500, 1_499_500)]
    )


def test_similar_casts_prune_episodes_sharing_only_series_regulars(spark):
    # Four regulars and one guest per episode: five billion pairs share four actors, but none meets the threshold.
    cast_expr = "explode(array(-1, -2, -3, -4, id)) AS actor_id"
    episodes_df = spark.range(100_000).selectExpr("id AS show_id", cast_expr)
    assert find_similar_casts(episodes_df).isEmpty()


def test_separation_has_no_depth_limit(spark, tmp_path):
    actors = [(0, "Cy Cruz", "Cy", "Cruz"), *((actor,) for actor in range(1, 15))]
    casts = [[actor, actor + 1] for actor in range(12)] + [[12, 99], [99, 13]]
    distances_df = jobs.anchor_separation(
        spark, write_star_tables(tmp_path, casts, actors), anchor="Cy Cruz"
    )
    assert to_multiset(distances_df) == to_multiset(enumerate([*range(13), None, None]))


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_pagerank_is_within_one_percent_of_exact_solution(spark, request, data):
    data_dir = request.getfixturevalue(data)
    _, credits = run_sql(named_sql("credits"), data_dir)
    scores = collect_as_dict(jobs.actor_influence(spark, data_dir), "actor_id", "score")
    assert scores == pytest.approx(solve_influence(credits), rel=0.01)
    assert sum(scores.values()) == pytest.approx(1)


def test_pagerank_converges_to_tight_tolerance_on_hub_and_chain(spark):
    casts = [[0, guest] for guest in range(1, 300)] + [
        [actor, actor + 1] for actor in range(299, 340)
    ]
    casts += [[500, 501, 7], [500, 501], *[[600]] * 50]
    scores = collect_as_dict(
        compute_pagerank(create_credits_df(spark, casts), tolerance=1e-3),
        "actor_id",
        "score",
    )
    assert scores == pytest.approx(solve_influence(make_credit_rows(casts)), rel=1e-3)
    assert scores[500] == scores[501]


def test_communities_are_recovered_despite_hubs_and_random_guests(spark, tmp_path):
    rng, casts = random.Random(4), []
    for community in list(range(30)) * 40:
        cast = set(
            rng.choices(
                range(20 * community, 20 * community + 20),
                [1 / rank for rank in range(1, 21)],
                k=7,
            )
        )
        guest_probabilities = {-1: 0.5, -2: 0.2, rng.randrange(600): 0.2}
        casts.append(
            cast
            | {
                actor
                for actor, probability in guest_probabilities.items()
                if rng.random() < probability
            }
        )
    data_dir = write_star_tables(
        tmp_path, casts, [(actor,) for actor in range(-3, 600)]
    )
    rows_by_actor = {
        row.actor_id: row for row in jobs.costar_communities(spark, data_dir).collect()
    }

    members = [
        row for row in rows_by_actor.values() if row.actor_id >= 0 and row.titles
    ]
    largest_overlaps = Counter(
        (row.actor_id // 20, row.troupe_id) for row in members
    ).most_common(30)
    assert len({community_id for (_, community_id), _ in largest_overlaps}) == 30
    assert sum(size for _, size in largest_overlaps) >= 0.95 * len(members)
    assert rows_by_actor[-1].loyalty < 0.1
    assert rows_by_actor[-3][2:] == (-3, 1, 0, None)


def test_identity_resolution_requires_similar_name_and_shared_community(
    spark, tmp_path, warehouse, target
):
    community_a = [101, 102, 103, 104]
    community_b = [201, 202, 203, 204]
    # actor_id -> (name, gender, [(community, year) for each title], expected person_id)
    cases = {
        1: ("Marta Lindqvist", "female", [(community_a, 2010)], 1),
        2: ("Märta  LINDQVIST", None, [(community_a, 2012), (community_a, 2013)], 1),
        3: ("Marta Lindqvsit", "male", [(community_a, 2014)], 1),
        4: ("Marta Lindvist", None, [(community_a, 2016)], 1),
        5: ("Marta Lindqvist", "female", [(community_b, 2011)], 5),
        6: ("Marta Lindqvist", "female", [(community_a, 1950)], 6),
        7: ("Daniel Okonkwo", "male", [(community_b, 2011)], 7),
        8: ("Daniela Okonkwo", "female", [(community_b, 2011)], 8),
        9: ("daniel okonkwo", None, [], 7),
        10: ("MARTA LINDQVIST", None, [], 10),
        11: ("Al Li", None, [(community_a, 2010)], 11),
        12: ("Al Lu", None, [(community_a, 2010)], 12),
        13: (None, None, [(community_a, 2010)], 13),
        14: (None, None, [(community_a, 2010)], 14),
        15: ("Ann Lee", "female", [(community_b, 2010), (community_b, 2012)], 15),
        16: ("Ann Lea", None, [(community_b, 2011)], 15),
    }
    cast_year_pairs = [
        ([*community, key], year)
        for key, (_, _, titles, _) in cases.items()
        for community, year in titles
    ]
    actors = [
        (key, name, None, None, gender) for key, (name, gender, _, _) in cases.items()
    ]
    casts, years = zip(*cast_year_pairs)
    data_dir = write_star_tables(
        tmp_path, casts, actors + [(key,) for key in community_a + community_b], years
    )

    resolved_df = jobs.resolve_actor_identities(spark, data_dir, target)
    expected = {key: key for key in community_a + community_b} | {
        key: row[-1] for key, row in cases.items()
    }
    assert collect_as_dict(resolved_df, "actor_id", "person_id") == expected
    assert (
        collect_as_dict(resolved_df, "actor_id", "person_name")[4] == "Märta  LINDQVIST"
    )
    assert to_multiset(
        warehouse.read("resolved_facts").select("show_id", "actor_id")
    ) == to_multiset(
        (title, expected[actor]) for title, actor in make_credit_rows(casts)
    )


def test_label_propagation_runs_until_convergence(spark, tmp_path):
    # Each actor shares one more title with the previous actor than the next, so labels move one hop per iteration.
    casts = [[actor, actor + 1] for actor in range(14) for _ in range(15 - actor)]
    communities_df = jobs.costar_communities(
        spark, write_star_tables(tmp_path, casts, [(actor,) for actor in range(15)])
    )
    assert to_multiset(
        communities_df.select("troupe_id", "troupe_size", "loyalty")
    ) == to_multiset([(0, 15, 1.0)] * 15)


def test_top_costars_match_brute_force(spark):
    rng = random.Random(6)
    casts = [rng.sample(range(120), size) for size in [90, 90, 60, *[4] * 30, 1, 1]] + [
        range(200, 209)
    ] * 2
    genders = {actor: rng.choice(["female", "male", None]) for actor in range(209)}
    pair_counts = Counter(
        (a, b)
        for cast in casts
        for a in cast
        for b in cast
        if a != b and genders[b] == "female"
    )
    expected = []
    for actor in genders:
        ranked = sorted(
            (-count, costar)
            for (source, costar), count in pair_counts.items()
            if source == actor and count > 1
        )
        expected += [
            (actor, rank, costar, None, -neg_count)
            for rank, (neg_count, costar) in enumerate(ranked[:3], 1)
        ]
    actors_df = make_df(
        spark,
        "star_actors",
        [(actor, None, None, None, gender) for actor, gender in genders.items()],
    )
    assert to_multiset(
        find_top_costars(create_credits_df(spark, casts), actors_df)
    ) == to_multiset(expected)


def test_top_costars_avoid_pair_explosion_for_large_recurring_cast(spark):
    # Enumerating all pairs in this cast would produce five billion rows.
    credits_df = spark.range(100_000).selectExpr(
        "explode(array(1L, 2L)) AS show_id", "id AS actor_id"
    )
    gender_expr = "if(id % 2 = 0, 'female', 'male') AS gender"
    actors_df = spark.range(100_000).selectExpr(
        "id AS actor_id", "'' AS full_name", gender_expr
    )
    costar_counts_df = (
        find_top_costars(credits_df, actors_df).groupBy("costar_id").count()
    )
    assert collect_as_dict(costar_counts_df, "costar_id", "count") == {
        0: 99_999,
        2: 99_999,
        4: 99_999,
        6: 3,
    }


def write_bigint_id_tables(folder):
    """Write star tables with two pairs of actors with bigint IDs and a small-ID hub actor in every title."""
    names = ["Marta Lindqvist", "Marta Lindqvsit", "Daniel Okonkwo", "Ines Ferreira"]
    actors = [(7, "Alex Anchor", "Alex", "Anchor"), *zip(BIGINT_IDS, names)]
    return write_star_tables(folder, BIGINT_ID_CASTS, actors)


def test_pagerank_supports_bigint_ids_with_small_hub_id(spark, tmp_path):
    scores = collect_as_dict(
        jobs.actor_influence(spark, write_bigint_id_tables(tmp_path)),
        "actor_id",
        "score",
    )
    assert scores == pytest.approx(
        solve_influence(make_credit_rows(BIGINT_ID_CASTS)), rel=0.01
    )


def test_separation_supports_bigint_ids_with_small_hub_id(spark, tmp_path):
    distances_df = jobs.anchor_separation(spark, write_bigint_id_tables(tmp_path))
    assert to_multiset(distances_df) == to_multiset(
        [(7, 0), *((actor, 1) for actor in BIGINT_IDS)]
    )


def test_graph_iterations_clean_up_shuffle_files(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        }

    with session_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "false"}
    ):
        original_conf = spark.conf.getAll
        with CastGraph(create_credits_df(spark, [[1, 2], [2, 3], [3, 4]])) as graph:
            materialize(graph.to_titles(graph.actors()))
            files_before = list_shuffle_files()
            materialize(graph.to_titles(graph.actors()))
            # Spark removes shuffle files asynchronously.
            deadline = time.monotonic() + 5
            while list_shuffle_files() - files_before and time.monotonic() < deadline:
                time.sleep(0.1)
            assert list_shuffle_files() <= files_before
        assert spark.conf.getAll == original_conf


def test_community_detection_supports_bigint_ids_with_small_hub_id(spark, tmp_path):
    pair_a, pair_b = BIGINT_IDS[:2], BIGINT_IDS[2:]
    data_dir = write_star_tables(
        tmp_path,
        [[7, *pair_a], *[[7]] * 3, pair_b],
        [(actor,) for actor in [7, *BIGINT_IDS]],
    )
    community_by_actor = collect_as_dict(
        jobs.costar_communities(spark, data_dir), "actor_id", "troupe_id"
    )
    assert community_by_actor == dict.fromkeys([7, *pair_a], 7) | dict.fromkeys(
        pair_b, min(pair_b)
    )


def test_identity_resolution_supports_bigint_ids_with_small_hub_id(
    spark, tmp_path, warehouse, target
):
    expected = {actor: actor for actor in [7, *BIGINT_IDS]} | {
        BIGINT_IDS[1]: BIGINT_IDS[0]
    }
    resolved_df = jobs.resolve_actor_identities(
        spark, write_bigint_id_tables(tmp_path), target
    )
    assert collect_as_dict(resolved_df, "actor_id", "person_id") == expected
    assert to_multiset(
        warehouse.read("resolved_facts").select("show_id", "actor_id")
    ) == to_multiset(
        (title, expected[actor]) for title, actor in make_credit_rows(BIGINT_ID_CASTS)
    )


def test_label_propagation_does_not_shuffle_vote_counts(spark, monkeypatch):
    original_init, plans = ScratchTable.__init__, []

    def record_plan_and_init(table, rows):
        plans.append(get_physical_plan(rows))
        original_init(table, rows)

    with CastGraph(
        create_credits_df(spark, [[1, 2, 3], [4, 5, 6], [7, 8, 9]] * 2)
    ) as graph:
        monkeypatch.setattr(ScratchTable, "__init__", record_plan_and_init)
        labels_df = detect_communities(graph)
    assert to_multiset(
        labels_df.select("troupe", "titles", "home_titles")
    ) == to_multiset([(3, 2, 2), (6, 2, 2), (9, 2, 2)] * 3)
    last_partition_keys = re.findall(
        r"Exchange hashpartitioning\(.*?(\w+)#\d+L, \d+\)", "".join(plans)
    )
    assert set(last_partition_keys) == {"actor_id", "show_id"}


def test_only_hub_rows_span_multiple_partitions(spark):
    def summarize_partitioning(df):
        with_partition_df = df.withColumn("task", F.spark_partition_id())
        return with_partition_df.groupBy("actor_id").agg(
            F.count("*"), F.count_distinct("task") > 1
        )

    with CastGraph(
        create_credits_df(spark, [[7, actor] for actor in BIGINT_IDS] * 20)
    ) as graph:
        summary_df = graph.per_actor(
            graph.credits.repartition(4, "show_id"), summarize_partitioning
        )
        assert to_multiset(summary_df) == to_multiset(
            [(7, 80, True), *((actor, 20, False) for actor in BIGINT_IDS)]
        )


def test_name_matching_handles_any_community_size_without_exploding_characters(
    spark, tmp_path, target, monkeypatch
):
    original_init = ScratchTable.__init__
    row_counts = []

    def init_and_record_count(table, rows):
        original_init(table, rows)
        row_counts.append(table.rows.count())

    names = {
        actor: f"Extra {actor:04d} {actor:04d} {actor:04d}" for actor in range(2500)
    }
    names |= dict.fromkeys([0, 1, 2497, 2499], "Marta Lindqvist") | dict.fromkeys(
        [2, 2498], "Marta Lindqvsit"
    )
    data_dir = write_star_tables(
        tmp_path, [range(2497), [2497, 2498], [2499]], list(names.items())
    )
    monkeypatch.setattr(ScratchTable, "__init__", init_and_record_count)
    person_by_actor = collect_as_dict(
        jobs.resolve_actor_identities(spark, data_dir, target), "actor_id", "person_id"
    )
    assert person_by_actor == {actor: actor for actor in names} | {
        1: 0,
        2: 0,
        2498: 2497,
    }
    assert max(row_counts) == len(names)


def test_remap_to_person_ids_preserves_each_fact_exactly_once(spark):
    # With this many merged IDs, some unmerged IDs fall into the same buckets.
    mapping_df = spark.range(40_000).selectExpr(
        "id AS actor_id", "id - id % 2 AS person_id"
    )
    facts_df = spark.range(-1, 50_000).selectExpr("id", "nullif(id, -1) AS actor_id")
    expected = [
        (-1, None),
        *((key, key - key % 2 if key < 40_000 else key) for key in range(50_000)),
    ]
    assert to_multiset(remap_to_person_ids(facts_df, mapping_df)) == to_multiset(
        expected
    )
