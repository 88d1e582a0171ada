"""Approximate similarity join that finds nearly all similar text pairs with far fewer comparisons than the exact join.

The exact join uses the longest n-gram that similar texts must share, even in the worst case of evenly spaced
single-character insertions. Almost all similar pairs share a longer one, and each extra character makes random
collisions many times rarer. This module therefore uses the longest n-grams that the threshold and text length allow
for a given miss probability. The size does not depend on sampling, n-gram frequencies or the number of texts.

Pairs that differ only by substitutions, or by one inserted or deleted substring, are never missed.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, least, lit, sequence

from castline.functions.similarity import SHORT_TEXT
from castline.operators.screening import max_length_ratio
from castline.operators.similarity_join import (
    MAX_NGRAM_SIZE,
    get_distinct_texts,
    gram_postings,
    shared_ngram_size,
    find_pairs_from_postings,
)
from castline.validation import require_between

MAX_MISS_PROBABILITY = 0.04


def miss_probability(matched: int, unmatched: int, ngram_size: int) -> float:
    """Return the probability that randomly placed unmatched characters break every shared n-gram.

    The matched characters are treated as a ring, and a miss occurs when every segment is shorter than ``ngram_size``.
    """
    ring_size, probability = matched + 1, 0.0
    segment_coeffs = np.array([0.0] + [1.0] * (ngram_size - 1))
    remaining_coeffs = np.ones(1)
    for cuts in range(1, min(unmatched, ring_size) + 1):
        # Count the sets of cut positions of this size, via the segment covering a fixed position, and
        # the ways to map the unmatched characters onto exactly those positions.
        cut_sets = np.convolve(
            remaining_coeffs, segment_coeffs * np.arange(ngram_size)
        )[ring_size : ring_size + 1].sum()
        surjections = sum(
            (-1) ** k * math.comb(cuts, k) * (cuts - k) ** unmatched
            for k in range(cuts)
        )
        probability += cut_sets * (surjections / ring_size**unmatched)
        remaining_coeffs = np.convolve(remaining_coeffs, segment_coeffs)
    return probability


def ngram_sizes_by_length(threshold: float, allowed_chance: float) -> list[int]:
    """Return non-decreasing n-gram sizes, indexed by the length (0 to ``SHORT_TEXT``) of a pair's shorter text."""
    substitution_safe_size = min(
        MAX_NGRAM_SIZE, 1 + math.floor(threshold / max(100 - threshold, 1e-9))
    )
    sizes = [substitution_safe_size]
    for matched in range(SHORT_TEXT, 0, -1):
        unmatched = min(
            math.floor(matched * (max_length_ratio(threshold) - 1)), 4 * SHORT_TEXT
        )
        size = min(sizes[-1], max(matched + 1, shared_ngram_size(threshold)))
        while (
            size > shared_ngram_size(threshold)
            and miss_probability(matched, unmatched, size) > allowed_chance
        ):
            size -= 1
        sizes.append(size)
    sizes_by_match_count = [sizes[-1], *sizes[:0:-1]]
    return [
        sizes_by_match_count[math.floor(length * threshold / 100)]
        for length in range(SHORT_TEXT + 1)
    ]


def most_similar_pairs(
    texts: DataFrame, threshold: float, allowed_chance: float = MAX_MISS_PROBABILITY
) -> DataFrame:
    """Return nearly all pairs found by ``similar_pairs``, with exact similarities and no false positives.

    A pair exactly at the threshold that differs only by randomly placed single-character insertions is missed with
    probability at most ``allowed_chance``. The miss probability is much lower for more similar pairs.
    """
    require_between("threshold", threshold, 0, 100)
    require_between("allowed_chance", allowed_chance, 0, 1)
    distinct_texts = get_distinct_texts(texts)
    size_lookup = lit(ngram_sizes_by_length(threshold, allowed_chance))
    length_bounds = ceil(F.length("text") / max_length_ratio(threshold)).cast(
        "int"
    ), F.length("text")
    ngram_sizes = sequence(
        *(size_lookup[least(length, lit(SHORT_TEXT))] for length in length_bounds)
    )
    return find_pairs_from_postings(
        distinct_texts, gram_postings(distinct_texts, threshold, ngram_sizes), threshold
    )
