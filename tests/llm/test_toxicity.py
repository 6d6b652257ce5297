"""Test CRF inference against brute force, and toxicity scores on held-out rows. All insults are made up."""

import gc
import random
import tracemalloc
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from reelmart.llm import jobs, toxicity
from reelmart.llm.crf import Posterior
from reelmart.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_df,
    generate_text,
    read_sample_rows,
    write_corpus,
)
from tests.support import to_multiset, collect_as_dict, get_physical_plan

INSULTS = ["zorbix", "zorbixes", "quazzle"]


def generate_labelled_texts(count):
    """Yield (doc_id, text, toxic) rows, inserting three insults into every fourth text."""
    rng = random.Random(count)
    for doc_id in range(count):
        words = generate_text(doc_id, 40).split()
        for _ in range(3 * (doc_id % 4 == 0)):
            words.insert(rng.randrange(40), rng.choice(INSULTS))
        yield doc_id, " ".join(words), int(doc_id % 4 == 0)


def fit(spark, rows, **kwargs):
    docs_df = make_documents_df(spark, [(doc_id, text) for doc_id, text, _ in rows])
    return fit_toxicity(
        docs_df,
        make_df(spark, "labels", [(doc_id, 1, toxic) for doc_id, _, toxic in rows]),
        **kwargs,
    )


@pytest.fixture(scope="module")
def model(spark):
    edge_cases = [
        (900, None, 1),
        (901, "", 0),
        (902, "zorbix", None),
        (None, "kalo", 1),
        (1, None, None),
        (0, None, 0),
    ]
    return fit(
        spark,
        [*generate_labelled_texts(200), *generate_labelled_texts(200), *edge_cases],
    )


def test_marginals_and_expected_transition_counts_match_brute_force():
    rng = np.random.default_rng(0)
    bounds = np.array([0, 0, 1, 8, 8, 13])
    emissions = rng.normal(0, 2, 13)
    transitions = rng.normal(0, 1, (2, 2))
    marginals = np.zeros(13)
    transition_counts = np.zeros((2, 2))
    for start, stop in pairwise(bounds):
        tag_sequences = list(product((0, 1), repeat=stop - start))
        transition_scores = [
            sum(transitions[tag_pair] for tag_pair in pairwise((0, *tags)))
            for tags in tag_sequences
        ]
        weights = np.exp(
            np.array(tag_sequences) @ emissions[start:stop] + transition_scores
        )
        for tags, probability in zip(tag_sequences, weights / weights.sum()):
            marginals[start:stop] += probability * np.array(tags)
            for tag_pair in pairwise((0, *tags)):
                transition_counts[tag_pair] += probability
    posterior = Posterior(emissions, transitions, bounds)
    assert posterior.marginals() == pytest.approx(marginals)
    assert posterior.expected_steps() == pytest.approx(transition_counts)


def test_marginals_are_numerically_stable_for_long_chain_with_extreme_emissions():
    emissions = np.repeat([-500.0, 500.0, -500.0], 400_000)
    marginals = Posterior(
        emissions, np.array([[3.0, -3], [-3, 3]]), np.array([0, len(emissions)])
    ).marginals()
    assert np.allclose(marginals, emissions > 0, atol=1e-6)


def test_spans_locate_toxic_words(spark, model):
    texts = [
        f"🎬é {generate_text(7, 20)}, ZORBIX! {generate_text(8, 9)} quazzle zorbixes",
        generate_text(9, 40),
        f"{generate_text(9, 30_000)} quazzle",
    ]
    rows = (
        score_toxicity(make_documents_df(spark, texts), model).sort("doc_id").collect()
    )
    span_texts = [
        [text[start:end] for start, end in row.spans] for text, row in zip(texts, rows)
    ]
    assert span_texts == [["ZORBIX", "quazzle zorbixes"], [], ["quazzle"]]
    assert rows[0].score > 0.9 and rows[1].score < 0.1


def test_crf_learns_from_span_annotations(spark):
    texts = [
        f"{'wibbly wob' if i % 2 else 'a kind one'} {generate_text(i, 20)} wob"
        for i in range(100)
    ]
    annotations = [(i, i % 2, [(0, 10)] * (i % 2)) for i in range(100)]
    labels_df = spark.createDataFrame(
        annotations,
        "doc_id long, toxic int, marks array<struct<start: long, end: long>>",
    )
    span_model = fit_toxicity(make_documents_df(spark, texts), labels_df, spans="marks")
    # Only the transition weights can distinguish the two occurrences of "wob".
    assert score_toxicity(
        make_documents_df(spark, ["wob kalo wibbly wob"]), span_model
    ).first().spans == [(9, 19)]


@pytest.mark.parametrize(
    ("sample_passages", "weighted"), [(20, 10), (60, 30), (None, 30)]
)
def test_sample_passages_limits_number_of_learned_weights(
    spark, sample_passages, weighted
):
    texts = [f"z{i:02} {generate_text(i, 7)}" for i in range(60)]
    annotations = [(i, i % 2, [(0, 3)] * (i % 2)) for i in range(60)]
    labels_df = spark.createDataFrame(
        annotations,
        "doc_id long, toxic int, marks array<struct<start: long, end: long>>",
    )
    span_model = fit_toxicity(
        make_documents_df(spark, texts),
        labels_df,
        spans="marks",
        sample_passages=sample_passages,
    )
    assert len(span_model.weights) == weighted


def test_edge_case_rows_are_scored_and_retained(spark, model):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    scored_df = score_toxicity(docs_df, model)
    assert to_multiset(scored_df.select("doc_id")) == to_multiset(
        docs_df.select("doc_id")
    )
    assert [
        collect_as_dict(scored_df, "doc_id", "score")[doc_id] for doc_id in range(3)
    ] == [0, 0, 0]
    filtered_df = drop_toxic(
        docs_df.union(make_documents_df(spark, ["zorbix quazzle zorbix"])), model
    )
    assert (
        to_multiset(filtered_df) == to_multiset(docs_df)
        and get_physical_plan(filtered_df).count("ArrowEvalPython") == 1
    )
    assert score_toxicity(make_documents_df(spark, []), model).isEmpty()


@pytest.mark.parametrize("rows", [[], [(1, "zorbix", 1)], [(1, "kalo", 0), (2, "", 1)]])
def test_predicts_non_toxic_when_training_data_lacks_a_class(spark, rows):
    assert (
        score_toxicity(make_documents_df(spark, ["zorbix kalo"]), fit(spark, rows))
        .first()
        .score
        < 0.01
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    def run_job(flipped):
        rows = list(generate_labelled_texts(120))
        labels = [(doc_id, 1, toxic ^ (doc_id in flipped)) for doc_id, _, toxic in rows]
        data_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"),
            documents=[row[:2] for row in rows],
            labels=labels,
        )
        return jobs.score_toxic_documents(spark, data_dir).drop("spans").collect()

    baseline = run_job(flipped=())
    assert to_multiset(
        run_job({row.doc_id for row in baseline if row.held_out})
    ) == to_multiset(baseline)


def test_held_out_precision_and_recall_on_sample(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    predictions = collect_as_dict(
        jobs.score_toxic_documents(spark, data_dir).filter("held_out"),
        "doc_id",
        "predicted",
    )
    confusion_matrix = to_multiset(
        (row["toxic"], predictions.get(row["doc_id"]))
        for row in read_sample_rows(data_dir, "labels")
    )
    assert (
        confusion_matrix[1, 1]
        >= 0.9 * (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        > 50
    )
    assert confusion_matrix[1, 1] >= 0.95 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_fit_peak_memory_is_small_multiple_of_sample_size():
    texts = pa.array(
        [
            generate_text(i, 500, syllables="abcdefgh") + " zorbix" * (i % 2)
            for i in range(1000)
        ]
    )
    toxicity.fit_sample(texts[:2], np.array([False, True]), None, 10)
    tracemalloc.start()
    try:
        toxicity.fit_sample(texts, np.zeros(len(texts), bool), None, 100)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 8 * texts.nbytes


def test_unreachable_arrow_buffers_are_freed_before_scoring(spark, model):
    docs_df = make_documents_df(spark, ["kalo"])
    gc.collect()
    gc.disable()
    try:
        baseline_bytes = pa.total_allocated_bytes()
        reference_cycle = [pa.allocate_buffer(1 << 24)]
        reference_cycle.append(reference_cycle)
        del reference_cycle
        drop_toxic(docs_df, model)
        assert pa.total_allocated_bytes() <= baseline_bytes
    finally:
        gc.enable()
