"""Language identification with a string kernel.

The kernel of two texts is the number of character n-grams of lengths 1 to 4 that occur in both (the blended-spectrum
presence kernel), normalized so that self-similarity is 1. A one-vs-rest ridge regression per language is solved in the
span of a few landmark texts (the Nystrom method). N-grams are hashed to a fixed number of feature columns, so neither
model size nor task memory grows with the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from castline.llm.batches import add_columns, slice_by_bytes, text_or_empty
from castline.scratch import materialize
from castline.validation import require_positive_int

UNDETERMINED = "und"
MAX_LANGUAGES = 256

_MAX_NGRAM_LENGTH = 4
_COLUMN_BITS = 18
_COLUMNS = 1 << _COLUMN_BITS
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_BLOCK_BYTES = 64 * 1024
_FIT_TASKS = 8


def _build_presence_matrix(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram columns used by the texts, and a matrix over them with one L2-normalized row per text."""
    padded = [f" {text.lower()} " for text in texts]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    text_idx = np.repeat(
        np.arange(len(texts), dtype=np.int32), [len(text) for text in padded]
    )
    is_used, ngrams = np.zeros(_COLUMNS, bool), []
    hashes = np.ones(len(code_points) + 1, np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
        in_one_text = text_idx[: len(hashes)] == text_idx[offset:]
        columns = hashes[in_one_text] >> (32 - _COLUMN_BITS)
        is_used[columns] = True
        ngrams.append((text_idx[offset:][in_one_text], columns))

    used_columns = np.flatnonzero(is_used)
    column_positions = np.empty(_COLUMNS, np.int32)
    column_positions[used_columns] = np.arange(len(used_columns))
    presence = np.zeros((len(texts), len(used_columns)), bool)
    for rows, columns in ngrams:
        presence.put(rows * len(used_columns) + column_positions.take(columns), True)
    return used_columns, presence / np.sqrt(
        np.count_nonzero(presence, axis=1, keepdims=True)
    )


def _compute_kernel(
    texts: list[str], landmarks: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Compute the text-by-landmark kernel matrix. ``landmarks`` has a row per feature, with one bit per landmark."""
    used_columns, features = _build_presence_matrix(texts)
    return (
        features
        @ np.unpackbits(landmarks[used_columns], axis=1, count=len(scales)).astype(
            float
        )
        * scales
    )


def _text_if_has_letters(text: str) -> Column:
    return when(col(text).rlike(r"\p{L}"), text_or_empty(text))


@dataclass(frozen=True)
class LanguageModel:
    """``weights`` is the landmark presence matrix times the coefficients, so scoring takes one matrix product."""

    languages: tuple[str, ...]
    weights: np.ndarray

    def classify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        is_valid = texts.is_valid().to_numpy(zero_copy_only=False)
        if self.languages and is_valid.any():
            used_columns, features = _build_presence_matrix(
                texts.drop_null().to_pylist()
            )
            outputs = features @ self.weights[used_columns].astype(float)
            clipped = outputs.clip(min=1e-12)
            predictions[is_valid] = np.array(self.languages, object)[
                outputs.argmax(axis=1)
            ]
            scores[is_valid] = (clipped.max(axis=1) / clipped.sum(axis=1)).round(9)
        return predictions, scores

    def predict(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``lang_pred``, predicted from the full text, and ``score``, its share of the positive model outputs.

        Null texts, texts without letters and all texts scored by an empty model get ``und`` and 0. Ties are broken by
        language name. The output has one row per input row, including duplicates. Existing columns are preserved unless
        they share a name with an output column. The broadcast model takes 1 MiB per language.
        """
        model = docs.sparkSession.sparkContext.broadcast((self.languages, self.weights))
        schema = "lang_pred string, score double"
        return add_columns(
            docs,
            [_text_if_has_letters(text)],
            schema,
            lambda: LanguageModel(*model.value).classify,
            _BLOCK_BYTES,
        )


def _sample_per_language(
    labelled: DataFrame, counts: dict[str, int], rows_per_language: int
) -> DataFrame:
    """Sample the lowest-hash rows per language, ranked by ``place``. Only about twice the sample size is shuffled."""
    fractions = create_map(
        *(
            lit(item)
            for lang, n in counts.items()
            for item in (lang, 2 * rows_per_language / n)
        )
    )
    downsampled = labelled.filter(
        pmod("draw", 1 << 40) < fractions[col("lang")] * (1 << 40)
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ranked = downsampled.dropDuplicates(["lang", "draw"]).withColumn("place", rank)
    return materialize(
        ranked.filter(col("place") <= rows_per_language).repartition(_FIT_TASKS)
    )


def _landmark_presence(sample: DataFrame, num_landmarks: int) -> np.ndarray:
    """Return the presence matrix of landmarks picked round-robin by language and collected as fixed-size bitsets."""

    def encode_bitsets(texts: pa.Array) -> list[list[bytes]]:
        vectors = (
            np.bincount(_build_presence_matrix([text])[0], minlength=_COLUMNS)
            for text in texts.to_pylist()
        )
        return [[np.packbits(presence).tobytes() for presence in vectors]]

    landmarks = (
        sample.orderBy("place", "lang").limit(num_landmarks).repartition(_FIT_TASKS)
    )
    packed = add_columns(
        landmarks, [col("text")], "bits binary", lambda: encode_bitsets
    ).select("place", "lang", "bits")
    return np.unpackbits(
        [np.frombuffer(row.bits, np.uint8) for row in sorted(packed.collect())], axis=1
    )


def _normal_equations(
    sample: DataFrame, languages: tuple, landmarks: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Compute K'[K Y] for the sample's kernel matrix K and one-hot labels Y, summed across partitions."""

    def partial_sum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(scales), len(scales) + len(languages)))
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], _BLOCK_BYTES):
                kernel = _compute_kernel(
                    batch["text"][row_slice].to_pylist(), landmarks, scales
                )
                labels = np.equal.outer(
                    np.array(batch["lang"][row_slice].to_pylist(), object), languages
                )
                total += kernel.T @ np.hstack([kernel, labels])
        yield pa.record_batch({"total": [total.tobytes()]})

    totals = (
        sample.select("text", "lang").mapInArrow(partial_sum, "total binary").collect()
    )
    return sum(np.frombuffer(row.total) for row in totals).reshape(len(scales), -1)


def fit_language_model(
    docs: DataFrame,
    text: str = "text",
    label: str = "lang",
    *,
    rows_per_language: int = 1000,
    landmarks: int = 256,
    ridge: float = 0.01,
) -> LanguageModel:
    """Fit a model on at most ``rows_per_language`` full texts per language, sampled uniformly from ``docs``.

    Rows with a null label or no letters are ignored, and duplicates count once. If no rows remain, the model always
    predicts ``und``. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    require_positive_int("rows_per_language", rows_per_language)
    require_positive_int("landmarks", landmarks)
    labelled = docs.select(
        _text_if_has_letters(text).alias("text"),
        col(label).cast("string").alias("lang"),
    ).dropna()
    labelled = labelled.withColumn("draw", xxhash64("text"))
    counts = dict(
        labelled.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(counts) > MAX_LANGUAGES:
        raise ValueError(f"{label} has more than {MAX_LANGUAGES} different values")
    languages = tuple(sorted(counts))
    weights = np.zeros((_COLUMNS, len(languages)), np.float32)
    if not languages:
        return LanguageModel(languages, weights)

    sample = _sample_per_language(labelled, counts, rows_per_language)
    presence = _landmark_presence(sample, max(landmarks, len(languages)))
    scales = 1 / np.sqrt(presence.sum(axis=1))
    sums = _normal_equations(
        sample, languages, np.packbits(presence, axis=0).T.copy(), scales
    )
    column_blocks = np.array_split(np.flatnonzero(presence.any(axis=0)), 64)

    def get_normalized_block(columns: np.ndarray) -> np.ndarray:
        return presence[:, columns] * scales[:, None]

    # Whitening by the landmark kernel matrix reduces kernel ridge regression to linear ridge on Nystrom features.
    eigenvalues, eigenvectors = np.linalg.eigh(
        sum(block @ block.T for block in map(get_normalized_block, column_blocks))
    )
    above_tolerance = eigenvalues > 1e-9 * eigenvalues[-1]
    whitening = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    gram, targets = np.hsplit(whitening.T @ sums, [len(scales)])
    coefficients = whitening @ np.linalg.solve(
        gram @ whitening + ridge * np.eye(whitening.shape[1]), targets
    )
    for columns in column_blocks:
        weights[columns] = get_normalized_block(columns).T @ coefficients
    return LanguageModel(languages, weights)
