"""Classify transcripts into catalog categories with multinomial naive Bayes."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    avg,
    col,
    count,
    date_sub,
    get,
    least,
    lit,
    mode,
    when,
)

from castline.functions.dates import utc_date
from castline.models.features import build_lemma_vectorizer
from castline.operators.sizing import measure

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"
TEST_DAYS = 4
SMOOTHING = 0.1
NUM_FEATURES = 1 << 16


def label_files(
    files: DataFrame, shows: DataFrame, test_days: int = TEST_DAYS
) -> DataFrame:
    """Return each file's path, split and label (its show's first category).

    Labelled files from the last ``test_days`` days are held out as the test set.
    """
    written_date = utc_date(col("written_at"))
    is_recent = written_date > date_sub(
        files.agg(F.max(written_date)).scalar(), test_days
    )
    split = (
        when(col("label").isNull(), UNLABELLED).when(is_recent, TEST).otherwise(TRAIN)
    )
    labels = measure(shows.select("podcast_id", get("categories", 0).alias("label")))
    return files.join(labels.for_join(), "podcast_id", "left").select(
        "path", split.alias("split"), "label"
    )


def train(documents: DataFrame, model_path: str, smoothing: float = SMOOTHING) -> None:
    """Fit a classifier that predicts ``label`` from the ``finished`` lemmas, and save it with its label index."""
    stages = [
        StringIndexer(inputCol="label", outputCol="class"),
        build_lemma_vectorizer(NUM_FEATURES),
        NaiveBayes(labelCol="class", smoothing=smoothing),
    ]
    Pipeline(stages=stages).fit(documents).write().overwrite().save(model_path)


def predict(documents: DataFrame, model_path: str) -> DataFrame:
    """Apply the saved model, replacing ``finished`` with the predicted category and its confidence."""
    label_indexer, vectorizer, classifier = PipelineModel.load(model_path).stages
    return classifier.transform(vectorizer.transform(documents)).select(
        *documents.drop("finished").columns,
        get(
            lit(list(label_indexer.labelsArray[0])), col("prediction").cast("int")
        ).alias("predicted"),
        least(array_max(vector_to_array("probability")), lit(1.0)).alias("confidence"),
    )


def evaluate(predictions: DataFrame) -> DataFrame:
    """Return one row with the test accuracy of the model and of always predicting the majority training class."""
    label = col("label")
    majority_label = (
        predictions.filter(col("split") == TRAIN)
        .agg(mode(label, deterministic=True))
        .scalar()
    )
    test_predictions = predictions.filter(col("split") == TEST).withColumn(
        "commonest", majority_label
    )
    return test_predictions.agg(
        count("*").alias("test_files"),
        avg((col("predicted") == label).cast("int")).alias("accuracy"),
        avg((col("commonest") == label).cast("int")).alias("baseline_accuracy"),
    )
