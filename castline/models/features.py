"""Convert lemma lists to term frequency vectors."""

from __future__ import annotations

from pyspark.ml.feature import HashingTF


def build_lemma_vectorizer(num_features: int) -> HashingTF:
    """Return a transformer that hashes the ``finished`` lemmas into a ``features`` vector.

    Models store one weight per class and feature, so the vector size is fixed at ``num_features``. With feature
    hashing, no token is dropped however large the vocabulary grows.
    """
    return HashingTF(
        inputCol="finished", outputCol="features", numFeatures=num_features
    )
