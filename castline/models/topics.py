"""Model paragraph topics as a mixture of word distributions.

Paragraphs are clustered by k-means on L2-normalized TF-IDF vectors, which down-weight common words. Naive Bayes
then estimates each topic's word distribution from its cluster, and the posteriors are a paragraph's topic weights.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, Normalizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    col,
    concat,
    count_if,
    desc,
    explode,
    expr,
    get,
    lit,
    log,
    posexplode,
    transform,
    zip_with,
)

from castline.functions.arrays import prevent_inlining
from castline.models.features import build_lemma_vectorizer
from castline.operators.ordered import top_n_per_group
from castline.scratch import materialize
from castline.sources.tables import overwrite_table

NUM_TOPICS = 8
NUM_TOP_TERMS = 10
# Each training iteration transfers one weight per topic and feature to and from every task.
NUM_FEATURES = 1 << 15

# Schema of the columns added by ``assign_topics``.
ASSIGNMENT_SCHEMA = "topic int, weights array<double>, top_terms array<string>"


def train(
    paragraphs: DataFrame,
    model_path: str,
    num_topics: int = NUM_TOPICS,
    steps: int = 15,
    seed: int = 7,
) -> None:
    """Fit a topic model on non-empty ``finished`` lists. Save the model and its vocabulary with per-topic counts."""
    vectorizer = build_lemma_vectorizer(NUM_FEATURES)
    features = col("features").alias("features", metadata={})
    term_frequencies = materialize(vectorizer.transform(paragraphs).select(features))
    tfidf = (
        IDF(inputCol="features", outputCol="weighted")
        .fit(term_frequencies)
        .transform(term_frequencies)
    )
    normalized = Normalizer(inputCol="weighted", outputCol="direction").transform(tfidf)
    kmeans = KMeans(
        k=num_topics,
        maxIter=steps,
        seed=seed,
        initMode="random",
        featuresCol="direction",
    ).fit(normalized)
    mixture = NaiveBayes().fit(
        kmeans.transform(normalized).withColumnRenamed("prediction", "label")
    )
    model = PipelineModel([vectorizer, mixture])
    model.write().overwrite().save(f"{model_path}/mixture")

    counts = array(
        *(count_if(col("prediction") == topic) for topic in range(mixture.numClasses))
    ).alias("uses")
    tokens = model.transform(paragraphs).select(
        "prediction", explode("finished").alias("lemma")
    )
    overwrite_table(tokens.groupBy("lemma").agg(counts), f"{model_path}/vocabulary")


def get_distinctive_terms(
    vocabulary: DataFrame, count: int = NUM_TOP_TERMS
) -> list[list[str]]:
    """Return the lemmas that contribute most to each topic's KL divergence from the mean word distribution."""
    per_topic = vocabulary.select(posexplode("uses").alias("topic", "uses")).groupBy(
        "topic"
    )
    totals = [
        total for _, total in sorted(per_topic.agg(F.sum(col("uses") + 1.0)).collect())
    ]
    probabilities = zip_with(
        "uses", lit(totals), lambda term_count, total: (term_count + 1) / total
    )
    mean = aggregate(probabilities, lit(0.0), lambda acc, x: acc + x) / len(totals)
    kl_contributions = transform(probabilities, lambda p: p * log(p / mean))
    scored = vocabulary.select(
        "lemma", posexplode(kl_contributions).alias("topic", "telling")
    )
    top = top_n_per_group(scored, ["topic"], [desc("telling"), "lemma"], count).select(
        "topic", "position", "lemma"
    )
    terms = sorted(top.collect())
    return [
        [term.lemma for term in terms if term.topic == topic]
        for topic in range(len(totals))
    ]


def assign_topics(
    paragraphs: DataFrame, model_path: str, num_topics: int = NUM_TOPICS
) -> DataFrame:
    """Apply the saved model, adding each paragraph's topic, all topic weights and the assigned topic's top_terms.

    If there were too few training paragraphs to fill ``num_topics`` topics, the weights are right-padded with zeros.
    """
    model = PipelineModel.load(f"{model_path}/mixture")
    terms = get_distinctive_terms(
        paragraphs.sparkSession.read.parquet(f"{model_path}/vocabulary")
    )
    weights = concat(
        vector_to_array("probability"), array_repeat(lit(0.0), num_topics - len(terms))
    )
    topic = expr("int(array_position(weights, array_max(weights))) - 1")
    return (
        model.transform(paragraphs)
        .withColumn("weights", prevent_inlining(weights))
        .select(
            *paragraphs.columns,
            topic.alias("topic"),
            "weights",
            get(lit(terms), topic).alias("top_terms"),
        )
    )
