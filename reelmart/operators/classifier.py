"""A bag-of-tokens classifier that trains in one pass and predicts without a shuffle."""

from dataclasses import dataclass
from typing import Self

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.session import get_shuffle_partitions

_NUM_FEATURES = 1 << 16
# Well below 1, because most features of a hashed vocabulary are never seen.
_SMOOTHING = 0.1


@dataclass(frozen=True)
class TokenClassifier:
    """Naive Bayes over hashed tokens.

    The model has a fixed number of parameters per label, regardless of vocabulary size. They are
    derived from integer counts, so training is deterministic for any partitioning of the examples.
    """

    model: PipelineModel

    @classmethod
    def train(cls, examples: DataFrame, *, uneven_labels: bool = False) -> Self:
        """Train on a non-empty DataFrame with ``tokens`` and a non-null ``label``.

        Multinomial naive Bayes favors the labels that have the most text. For imbalanced classes, set
        ``uneven_labels`` to use complement naive Bayes (Rennie et al., ICML 2003), which estimates each
        label from the text of all the others. The confidence is then no longer a probability.
        """
        label_indexer = StringIndexer(inputCol="label", outputCol="label_index").fit(
            examples
        )
        model_type = "complement" if uneven_labels else "multinomial"
        stages = [
            HashingTF(
                inputCol="tokens", outputCol="features", numFeatures=_NUM_FEATURES
            ),
            NaiveBayes(
                labelCol="label_index", modelType=model_type, smoothing=_SMOOTHING
            ),
            IndexToString(
                inputCol="prediction",
                outputCol="predicted",
                labels=label_indexer.labels,
            ),
        ]
        # Each task emits a dense vector per label for merging, so cap tasks at the shuffle partition count.
        indexed = label_indexer.transform(examples).coalesce(
            get_shuffle_partitions(examples.sparkSession)
        )
        return cls(Pipeline(stages=stages).fit(indexed))

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a saved classifier."""
        return cls(PipelineModel.load(path))

    def save(self, path: str) -> None:
        """Save the classifier to ``path``, which must not already exist."""
        self.model.save(path)

    @property
    def labels(self) -> list[str]:
        """The labels seen in training, most frequent first."""
        return self.model.stages[-1].getLabels()

    def predict(self, df: DataFrame) -> DataFrame:
        """Classify each row's ``tokens``, adding the ``predicted`` label and its probability as ``confidence``."""
        confidence = F.array_max(vector_to_array(F.col("probability"))).alias(
            "confidence"
        )
        return self.model.transform(df).select(*df.columns, "predicted", confidence)
