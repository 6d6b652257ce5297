"""Tests for GRU gradients and language identification on held-out rows. Both test languages are synthetic."""

import numpy as np
import pytest

from reelmart.llm import jobs
from reelmart.llm.gru import ByteGru
from reelmart.llm.language import fit_languages, identify_languages
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    read_sample_rows,
)
from tests.support import to_multiset, collect_as_dict

# Both languages use the same letters, so only letter order distinguishes them.
SYLLABLES = {"forward": ("abc", "def", "ghi"), "mirrored": ("cba", "fed", "ihg")}


def make_examples():
    rows = [
        (i, generate_text(i, 30, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for i in range(40)
    ]
    return [
        *rows,
        rows[0],
        (None, None, "forward"),
        (1, "123", "digits"),
        (2, "abc", None),
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_languages(make_documents_df(spark, make_examples()), steps=80)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru.random(labels=3, hidden=4, random=rng, dtype=np.float64)
    batch = (
        rng.integers(5, size=(7, 6), dtype=np.uint8),
        rng.integers(3, size=6),
        rng.random((7, 6)),
    )
    _, gradients = network.gradients(*batch)
    for name, weights, gradient in zip(network._fields, network, gradients):
        delta = rng.normal(0, 1e-6, weights.shape)
        loss_plus, loss_minus = (
            network._replace(**{name: weights + sign * delta}).gradients(*batch)[0]
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-5
        )


def test_each_position_uses_bidirectional_context():
    network = ByteGru.random(labels=2, hidden=4, random=np.random.default_rng(0))
    middle_probs = network.probabilities(
        np.array([[1, 2, 3], [9, 2, 3], [1, 2, 9]], np.uint8).T
    )[1, 0]
    assert len(set(middle_probs)) == 3


def test_pools_predictions_over_entire_text(spark, model):
    text = f"{generate_text(1, 10_000, SYLLABLES['forward'])} {generate_text(2, 30_000, SYLLABLES['mirrored'])}"
    row = identify_languages(make_documents_df(spark, [text]), model).first()
    assert row.lang_pred == "mirrored" and row.score == row.shares["mirrored"]
    assert row.shares == pytest.approx({"forward": 0.25, "mirrored": 0.75}, abs=0.03)


def test_assigns_language_only_to_edge_case_rows_with_letters(spark, model):
    rows = identify_languages(make_documents_df(spark, EDGE_CASE_ROWS), model).collect()
    expected = [
        (doc_id, any(map(str.isalpha, text or ""))) for doc_id, text in EDGE_CASE_ROWS
    ]
    assert to_multiset(
        (row.doc_id, row.lang_pred in SYLLABLES) for row in rows
    ) == to_multiset(expected)
    assert {row[1:] for row in rows if row.score < 0.5} == {("und", 0, None)}
    assert identify_languages(make_documents_df(spark, []), model).isEmpty()


def test_training_is_independent_of_partitioning(spark, model):
    retrained_model = fit_languages(
        make_documents_df(spark, make_examples()[::-1], partitions=7), steps=80
    )
    assert all(map(np.array_equal, retrained_model.network, model.network))


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(1, "abc", "only")], ("only", 1))]
)
def test_trains_on_zero_or_one_language(spark, rows, expected):
    trained_model = fit_languages(make_documents_df(spark, rows), steps=1)
    assert (
        identify_languages(make_documents_df(spark, ["abc"]), trained_model).first()[
            1:3
        ]
        == expected
    )


def test_retains_rare_language_despite_class_imbalance(spark):
    common = spark.range(200_000).selectExpr(
        "id AS doc_id", "'abc' AS text", "'common' AS lang"
    )
    duplicates = spark.range(100_000).selectExpr("0L", "'def'", "'repeated'")
    docs = common.union(duplicates).union(spark.sql("SELECT 1L, 'ghi', 'rare'"))
    assert fit_languages(docs, sample_docs=3, steps=1).languages == [
        "common",
        "rare",
        "repeated",
    ]


def test_rejects_too_many_languages(spark):
    with pytest.raises(ValueError, match="more than 1 values"):
        fit_languages(
            make_documents_df(spark, make_examples()), sample_docs=5, max_languages=1
        )


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    predicted = collect_as_dict(
        jobs.identify_document_languages(spark, sample_dir).filter("held_out"),
        "doc_id",
        "lang_pred",
    )
    ground_truth = {
        doc["doc_id"]: doc["lang"] for doc in read_sample_rows(sample_dir, "documents")
    }
    is_correct = [ground_truth[doc_id] == lang for doc_id, lang in predicted.items()]
    assert len(is_correct) > 200 and np.mean(is_correct) >= 0.98
