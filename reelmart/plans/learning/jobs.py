"""Jobs that predict missing values without modifying stored rows.

Each job saves its model to ``target``. With ``train=False`` it loads the existing model instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.model import FEMALE, MALE
from reelmart.plans.learning import features
from reelmart.plans.learning.training import ModelTrainer
from reelmart.sources.tables import DataFolder
from reelmart.sources.warehouse import Warehouse


def learn_name_gender(
    spark: SparkSession, data_dir: str, target: str | None = None, train: bool = True
) -> DataFrame:
    """Predict the gender label from a name, to reduce calls to the name service."""
    examples = features.build_name_examples(DataFolder(spark, data_dir).actors)
    trainer = ModelTrainer(Warehouse(spark, target), "gender", key="actor_id")
    predictions = trainer.learn(examples) if train else trainer.score(examples)

    confidence = F.coalesce("confidence", F.lit(0.5))
    p_female = F.when(F.col("predicted") == FEMALE, confidence).otherwise(
        1 - confidence
    )
    return predictions.select(
        "actor_id",
        "data_role",
        p_female.alias("p_female"),
        F.when(p_female >= 0.5, FEMALE).otherwise(MALE).alias("predicted"),
    )


def learn_missing_genre(
    spark: SparkSession, data_dir: str, target: str | None = None, train: bool = True
) -> DataFrame:
    """Predict a genre from the description, as a suggestion for titles without a genre."""
    data = DataFolder(spark, data_dir)
    examples = features.build_genre_examples(data.titles, data.facts, data.genres)
    trainer = ModelTrainer(
        Warehouse(spark, target), "genre", key="show_id", uneven_labels=True
    )
    predictions = trainer.learn(examples) if train else trainer.score(examples)
    return predictions.select(
        "show_id", "data_role", F.col("predicted").alias("predicted_genre")
    )


def learn_missing_rating(
    spark: SparkSession, data_dir: str, target: str | None = None, train: bool = True
) -> DataFrame:
    """Predict a valid rating, as a suggestion for titles whose rating is missing or invalid."""
    data = DataFolder(spark, data_dir)
    examples = features.build_rating_examples(data.titles, data.facts)
    trainer = ModelTrainer(Warehouse(spark, target), "rating", key="show_id")
    predictions = trainer.learn(examples) if train else trainer.score(examples)
    return predictions.select(
        "show_id", "data_role", F.col("predicted").alias("predicted_rating")
    )
