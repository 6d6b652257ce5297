"""Tests that models beat the baseline on held-out data, avoid label leakage and can be reused."""

import pytest

from reelmart.functions.rules import RATINGS
from reelmart.plans.learning import jobs
from tests.support import to_multiset, collect_as_dict, write_tables


@pytest.mark.parametrize(
    ("job", "name", "least_accuracy"),
    [
        (jobs.learn_name_gender, "gender", 0.72),
        (jobs.learn_missing_genre, "genre", 0.60),
        (jobs.learn_missing_rating, "rating", 0.45),
    ],
)
def test_held_out_accuracy(
    spark, sample_dir, warehouse, target, job, name, least_accuracy
):
    predictions_df = job(spark, sample_dir, target)
    metrics = warehouse.read(f"{name}_models").first()
    assert (
        metrics.test_rows == predictions_df.filter("data_role = 'test'").count() > 200
    )
    assert metrics.accuracy >= least_accuracy > metrics.baseline_accuracy


def make_labelled_actors(test_label):
    # The names are synthetic. Keys that are multiples of 5 are held out as the test set.
    rows = [
        (1, "Mira", "female"),
        (2, "Zora", "female"),
        (3, "Igor", "male"),
        (4, "Tibor", "male"),
    ]
    rows += [
        (-5, "Kira", test_label),
        (10, "Kira", test_label),
        (11, "Kira", " "),
        (12, "Яна", None),
    ]
    return [
        (key, name, None, None, gender)
        for key, name, gender in [*rows, (13, "", None), (14, " ", None)]
    ]


def test_held_out_labels_do_not_affect_predictions(spark, tmp_path):
    first_df, second_df = (
        jobs.learn_name_gender(
            spark,
            write_tables(tmp_path / label, star_actors=make_labelled_actors(label)),
        )
        for label in ("female", "male")
    )
    assert to_multiset(first_df) == to_multiset(second_df)
    assert to_multiset(first_df.dropna().select("data_role")) == {
        ("train",): 4,
        ("test",): 2,
        ("unlabelled",): 3,
    }
    assert collect_as_dict(first_df, "actor_id", "predicted")[11] == "female"


def test_saved_model_scores_new_data(spark, tmp_path, target):
    jobs.learn_name_gender(
        spark,
        write_tables(tmp_path, star_actors=make_labelled_actors("female")),
        target,
    )
    new_data_dir = write_tables(
        tmp_path / "later", star_actors=[(1, "LÉRA Ek"), (2, "Fedor Ek")]
    )
    predictions_df = jobs.learn_name_gender(spark, new_data_dir, target, train=False)
    assert collect_as_dict(predictions_df, "actor_id", "predicted") == {
        1: "female",
        2: "male",
    }


def test_handles_single_class_or_empty_training_set(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        star_actors=[(1, "Igor", None, None, "male"), (2, "Mira")],
        star_titles=[{"show_id": 5, "rating": "R"}],
    )
    assert collect_as_dict(
        jobs.learn_name_gender(spark, data_dir), "actor_id", "p_female"
    ) == {1: 0, 2: 0}
    assert to_multiset(jobs.learn_missing_rating(spark, data_dir)) == to_multiset(
        [(5, "test", None)]
    )


def test_predicts_known_labels_for_edge_case_titles(spark, awkward_dir):
    ratings = collect_as_dict(
        jobs.learn_missing_rating(spark, awkward_dir), "show_id", "predicted_rating"
    )
    genres = collect_as_dict(
        jobs.learn_missing_genre(spark, awkward_dir), "show_id", "predicted_genre"
    )
    assert len(ratings) == 31 and set(ratings.values()) <= set(RATINGS)
    assert genres and None not in genres.values()


def test_gender_model_uses_tokens_after_first_name(spark, tmp_path):
    labelled_names = [
        ("Kim Jonsdottir", "female"),
        ("Kim Jonsson", "male"),
        ("Mira Ek", "female"),
        ("Igor Ek", "male"),
    ]
    unlabelled_names = {
        11: "Kim Olafsdottir",
        12: "Kim Olafsson",
        13: "J. Maria Ek",
        14: "J. Tibor Ek",
    }
    actors = [
        (key, name, None, None, gender)
        for key, (name, gender) in enumerate(labelled_names, 1)
    ] + list(unlabelled_names.items())
    data_dir = write_tables(tmp_path, star_actors=actors)
    predictions = collect_as_dict(
        jobs.learn_name_gender(spark, data_dir), "actor_id", "predicted"
    )
    assert [predictions[key] for key in unlabelled_names] == ["female", "male"] * 2
