"""Train models, evaluate them on a holdout set, and save them for later loads."""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.classifier import TokenClassifier
from reelmart.session import run_in_parallel
from reelmart.sources.scratch import ScratchTable
from reelmart.sources.warehouse import Warehouse

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
# Labelled rows whose key is a multiple of this are held out, so the split is deterministic.
_HOLDOUT_MODULUS = 5

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ModelTrainer:
    """Trains and applies the models stored under ``name`` in a warehouse.

    Examples have ``key``, ``tokens`` and ``labels`` columns. Each label yields one training instance,
    and ``labels`` is null for unlabelled rows. Predictions contain the key, ``labels``, the row's
    ``data_role``, the ``predicted`` label and its ``confidence``.
    """

    warehouse: Warehouse
    name: str
    key: str
    uneven_labels: bool = False

    def learn(self, examples: DataFrame) -> DataFrame:
        """Train a model and write its predictions for all examples to ``<name>_predictions``.

        Appends a row to ``<name>_models`` with the model's folder, its holdout accuracy and the
        majority-class baseline accuracy. If the training set is empty, no model is saved and all
        predictions are null.
        """
        is_held_out = F.col(self.key) % _HOLDOUT_MODULUS == 0
        with ScratchTable(_with_data_role(examples, is_held_out)) as dataset:
            train_df = dataset.rows.filter(F.col("data_role") == TRAIN)
            if train_df.isEmpty():
                null_cols = {
                    "predicted": F.lit(None).cast("string"),
                    "confidence": F.lit(None).cast("double"),
                }
                return self._write_predictions(dataset.rows.withColumns(null_cols))

            train_df = train_df.select("tokens", F.explode("labels").alias("label"))
            classifier = TokenClassifier.train(
                train_df, uneven_labels=self.uneven_labels
            )
            model_dir = f"{self.name}_model_{uuid.uuid4().hex[:8]}"
            steps = [
                lambda: self._write_predictions(classifier.predict(dataset.rows)),
                lambda: classifier.save((self.warehouse.root / model_dir).path),
            ]
            predictions, _ = run_in_parallel(
                self.warehouse.spark, lambda step: step(), steps
            )

        metrics = _evaluate(predictions, classifier.labels[0], model_dir)
        _log.info(
            "trained %s",
            self.warehouse.append(f"{self.name}_models", metrics).first().asDict(),
        )
        return predictions

    def score(self, examples: DataFrame) -> DataFrame:
        """Predict with the latest saved model. All labelled rows are treated as held out."""
        latest_model = (
            self.warehouse.read(f"{self.name}_models")
            .orderBy(F.desc("trained_at"))
            .first()
        )
        classifier = TokenClassifier.load(
            (self.warehouse.root / latest_model.folder).path
        )
        return classifier.predict(_with_data_role(examples, F.lit(True))).drop("tokens")

    def _write_predictions(self, predictions: DataFrame) -> DataFrame:
        return self.warehouse.replace(
            f"{self.name}_predictions", predictions.drop("tokens")
        )


def _with_data_role(examples: DataFrame, is_held_out: Column) -> DataFrame:
    role = (
        F.when(F.isnull("labels"), UNLABELLED).when(is_held_out, TEST).otherwise(TRAIN)
    )
    return examples.withColumn("data_role", role)


def _evaluate(predictions: DataFrame, majority_label: str, model_dir: str) -> DataFrame:
    return predictions.filter(F.col("data_role") == TEST).select(
        F.lit(model_dir).alias("folder"),
        F.current_timestamp().alias("trained_at"),
        F.count("*").alias("test_rows"),
        F.avg(F.array_contains("labels", F.col("predicted")).cast("int")).alias(
            "accuracy"
        ),
        F.lit(majority_label).alias("commonest_label"),
        F.avg(F.array_contains("labels", majority_label).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
