"""Vector validation and matrix conversion helpers shared by the two embedding operators."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exists, forall, lit, size, struct


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null and nonzero, with no null or non-finite components."""
    all_finite = forall(vector, lambda value: F.abs(value) < float("inf"))
    return coalesce(all_finite & exists(vector, lambda value: value != 0), lit(False))


def most_common_dimension(df: DataFrame) -> int:
    """Return the most common dimension of valid vectors in ``vector``, the larger on a tie, or 0 if there are none."""
    dimension_counts = (
        df.filter(is_valid_vector(col("vector")))
        .groupBy(size("vector").alias("length"))
        .count()
    )
    return (
        dimension_counts.agg(F.max(struct("count", "length"))["length"]).first()[0] or 0
    )


def is_valid_with_dimension(dimension: int) -> Column:
    return is_valid_vector(col("vector")) & (size("vector") == dimension)


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    return np.asarray(pc.list_flatten(vectors), float).reshape(-1, dimension)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row, rescaling first to avoid overflow and underflow."""
    scaled = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
