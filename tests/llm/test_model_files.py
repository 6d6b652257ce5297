"""Tests that saved models reproduce the trained models' predictions. All toxic terms and credentials are synthetic."""

import pytest

from reelmart.llm import jobs
from reelmart.llm.language import LanguageModel
from reelmart.llm.model_files import load_model, save_model
from reelmart.llm.toxicity import ToxicityModel
from reelmart.sources.folders import Folder
from tests.llm.support import generate_text, write_corpus

SUFFIXES = ["zorbix quazzle zorbix", "password=b71c09e4d5aa3f8e62", "abc def", ""]
DOCUMENTS = [
    (i, f"{generate_text(i, 20)} {SUFFIXES[i % 4]}", "xy"[i % 2]) for i in range(120)
]
LABELS = [(i, 1, int(i % 4 == 0)) for i in range(120)]


@pytest.mark.parametrize(
    ("job", "verdict"),
    [
        (jobs.score_toxic_documents, "predicted"),
        (jobs.identify_document_languages, "lang_pred"),
        (jobs.scan_for_secrets, "n_secrets"),
    ],
)
def test_saved_model_reproduces_predictions_without_labels(
    spark, tmp_path_factory, target, job, verdict
):
    labelled_dir = write_corpus(
        tmp_path_factory.mktemp("labelled"), documents=DOCUMENTS, labels=LABELS
    )
    unlabelled_dir = write_corpus(
        tmp_path_factory.mktemp("bare"), documents=[row[:2] for row in DOCUMENTS]
    )
    expected = sorted(job(spark, labelled_dir, model_file=target).collect())
    assert (
        sorted(job(spark, unlabelled_dir, model_file=target, train=False).collect())
        == expected
    )
    assert len({row[verdict] for row in expected}) == 2


def test_rejects_overwrite_and_model_type_mismatch(spark, target):
    model_file = Folder(spark, target)
    model = LanguageModel([], None)
    save_model(model, model_file)
    with pytest.raises(FileExistsError):
        save_model(model, model_file)
    with pytest.raises(ValueError, match="holds no ToxicityModel"):
        load_model(ToxicityModel, model_file)
    assert load_model(LanguageModel, model_file) == model


def test_requires_model_file_when_training_is_disabled(spark, tmp_path):
    with pytest.raises(ValueError, match="model_file"):
        jobs.scan_for_secrets(spark, write_corpus(tmp_path), train=False)
