"""End-to-end pipeline tests on a corpus with injected test cases. All texts and the credential are synthetic."""

import numpy as np
import pytest

import corpus_pipeline
from reelmart.llm.secret_scan import MASK
from reelmart.llm.tokenizing import TOKEN_ID_DTYPE
from reelmart.sources.scratch import ScratchTable, materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    write_corpus,
)
from tests.support import to_multiset, simulate_executor_loss

ITEM = generate_text(999, 30)
CREDENTIAL = "9c41e07ab35fd2861c7e40b9a3d5f8127e6b0c4d"
CLEAN = [(doc_id, generate_text(doc_id, 80)) for doc_id in range(100, 160)]
TOXIC = [
    (
        doc_id,
        f"zorbix {generate_text(doc_id, 40)} quazzle {generate_text(doc_id + 500, 40)} zorbix",
    )
    for doc_id in range(200, 220)
]
DUPLICATES = [(300, CLEAN[0][1].upper()), (301, f"{CLEAN[1][1]} and more")]
CONTAMINATED_DOC = (400, f"{generate_text(400, 50)} {ITEM}")
SECRET_DOC = (500, f'{generate_text(500, 20)} token = "{CREDENTIAL}"')


@pytest.fixture
def planted(spark, tmp_path):
    labels = [(doc_id, 1, 0) for doc_id, _ in CLEAN[:40]] + [
        (doc_id, 1, 1) for doc_id, _ in TOXIC[:12]
    ]
    return write_corpus(tmp_path, labels=labels, benchmark=[(1, ITEM)])


def test_each_stage_changes_only_expected_rows_despite_executor_loss(
    spark, planted, encode, monkeypatch
):
    original_init = ScratchTable.__init__

    def init_with_executor_loss(*args, **kwargs):
        original_init(*args, **kwargs)
        simulate_executor_loss(spark)

    monkeypatch.setattr(ScratchTable, "__init__", init_with_executor_loss)
    rows = [*EDGE_CASE_ROWS, *CLEAN, *TOXIC, *DUPLICATES, CONTAMINATED_DOC, SECRET_DOC]
    edge_case_duplicates = [(3, "word"), (4, "!!! ... ???"), (2**63 - 1, "z")]
    masked_doc = (SECRET_DOC[0], SECRET_DOC[1].replace(CREDENTIAL, MASK))
    expected_changes = [
        (TOXIC, []),
        (DUPLICATES + edge_case_duplicates, []),
        ([CONTAMINATED_DOC], []),
        ([SECRET_DOC], [masked_doc]),
    ]
    docs, expected = make_documents_df(spark, rows), to_multiset(rows)
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), (removed, added) in zip(
        filter_stages, expected_changes, strict=True
    ):
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, planted))
        expected = expected - to_multiset(removed) + to_multiset(added)
        assert (docs.dtypes, to_multiset(docs.select("doc_id", "text"))) == (
            input_dtypes,
            expected,
        ), name
    assert docs.filter("NOT n_chars <=> length(text)").isEmpty()

    tokens_by_doc = {}
    for piece in pack(spark, docs, planted).sort("piece").collect():
        tokens_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, TOKEN_ID_DTYPE)
        )
    assert tokens_by_doc == {doc_id: [*encode(text), 2] for doc_id, text in expected}


def test_resumes_interrupted_run_and_reprocesses_changed_input(
    spark, tmp_path_factory, target, monkeypatch
):
    calls = []

    def first_stage(spark, docs, sf_dir):
        calls.append("first")
        return docs.filter("text IS NOT NULL")

    def second_stage(spark, docs, sf_dir):
        calls.append("second")
        if len(calls) == 2:
            raise InterruptedError
        return docs.select("text")

    def run_pipeline(text):
        data_dir = write_corpus(
            tmp_path_factory.mktemp("corpus"),
            documents=[(1, text), (1, text), (2, None)],
        )
        return to_multiset(corpus_pipeline.run(spark, data_dir, target))

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    )
    with pytest.raises(InterruptedError):
        run_pipeline("old")
    assert run_pipeline("old") == run_pipeline("old") == to_multiset([("old",)] * 2)
    assert calls == ["first", "second", "second"]
    assert run_pipeline("new") == to_multiset([("new",)] * 2)


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
