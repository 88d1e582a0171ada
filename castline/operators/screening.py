"""Executor side of the similarity join: filter and score candidate pairs within each cell (comparison block).

If a shared n-gram is part of the common subsequence of two texts, the prefixes before it align with each
other, as do the suffixes. The character counts of these parts give a lower bound on the number of unmatched
characters. Stored as bitmasks, they prune over 99% of candidate pairs at a few nanoseconds each, and a
similar pair always passes in at least one of its cells. Only the remaining candidates are scored.

Bitmasks are not selective for long texts, which are filtered by exact unigram and bigram counts.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from castline.functions.similarity import SHORT_TEXT, TextBatch

# Join sides. Within a cell, LEFT rows are compared with RIGHT rows, and BOTH rows with all other rows.
LEFT, BOTH, RIGHT = -1, 0, 1
# Sentinel n-gram position for a long text in the single cell where it is compared with other long texts.
WHOLE_TEXT = -1

_NUM_CHAR_CLASSES = 32
_SMALL_CELL_SIZE = 24
_ROWS_PER_STEP = 48
_PAIRS_PER_BATCH = 50_000
_ROUNDING_TOLERANCE = 1e-6


def max_length_ratio(threshold: float) -> float:
    """Return the maximum length ratio between two texts that meet the similarity threshold."""
    return (200 - threshold) / max(threshold, _ROUNDING_TOLERANCE) + _ROUNDING_TOLERANCE


def _build_char_masks(texts: TextBatch, ngram_positions: np.ndarray) -> np.ndarray:
    """Build bitmasks counting 32 character classes: one for each text's prefix before its n-gram, one for the rest.

    Counts use two-bit Gray code, so adding or removing one character flips one bit.
    """
    part_ids = 2 * texts.owners + (texts.places >= ngram_positions[texts.owners])
    bin_ids = part_ids * _NUM_CHAR_CLASSES + texts.codes % _NUM_CHAR_CLASSES
    counts = np.bincount(
        bin_ids, minlength=2 * len(ngram_positions) * _NUM_CHAR_CLASSES
    ).astype(np.uint8)
    counts = counts.reshape(-1, _NUM_CHAR_CLASSES)
    return (
        np.packbits(np.hstack([(counts + 1) & 2, counts & 2]))
        .view(np.uint64)
        .reshape(-1, 2)
        .T.copy()
    )


def _shared_ngram_upper_bounds(
    texts: TextBatch, start: int, stop: int, ngram_size: int
) -> np.ndarray:
    """Return pairwise upper bounds on the number of unigrams or bigrams shared by the texts in [start, stop).

    The n-th occurrence of an n-gram in a text is a separate feature, so one matrix product sums the minimum counts.
    """
    char_indices = np.arange(texts.starts[start], texts.ends[stop - 1])
    char_indices = char_indices[
        texts.places[char_indices] + ngram_size
        <= texts.lengths[texts.owners[char_indices]]
    ]
    ngrams = sum(
        (texts.symbols[char_indices + shift] % 64).astype(np.int64) << 6 * shift
        for shift in range(ngram_size)
    )
    occurrences = np.sort((texts.owners[char_indices] - start) << 12 | ngrams)
    occurrence_ranks = np.arange(len(occurrences)) - occurrences.searchsorted(
        occurrences
    )
    features, columns = np.unique(
        occurrence_ranks << 12 | occurrences % 4096, return_inverse=True
    )
    feature_matrix = np.zeros((stop - start, len(features)), np.float32)
    feature_matrix[occurrences >> 12, columns] = 1
    return feature_matrix @ feature_matrix.T


class _CellBatch:
    """A batch of complete cells, each sorted by text length. Pairs are (2, n) arrays of row indices."""

    def __init__(self, rows: pa.RecordBatch, threshold: float) -> None:
        rows = rows.take(np.lexsort((pc.utf8_length(rows["text"]), rows["cell"])))
        self.text_column = rows["text"]
        self.texts = TextBatch(rows["text"])
        self.cells, self.sides, self.places = (
            rows[name].to_numpy() for name in ("cell", "side", "place")
        )
        self.before, self.after = _build_char_masks(self.texts, self.places)
        self.threshold = threshold
        self.ratio = max_length_ratio(threshold)
        # Each text's contribution to the maximum number of unmatched characters allowed in a pair.
        self.spare = self.texts.lengths * (1 - threshold / 100) + _ROUNDING_TOLERANCE

    def _distance(
        self, a: np.ndarray, prefix_masks: np.ndarray, suffix_masks: np.ndarray
    ) -> np.ndarray:
        return np.bitwise_count(self.before[a] ^ prefix_masks) + np.bitwise_count(
            self.after[a] ^ suffix_masks
        )

    def _in_small_cells(
        self, rows: np.ndarray, cell_stops: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield candidate pairs for all small cells at once, pairing each row with those at increasing offsets."""
        for offset in range(1, _SMALL_CELL_SIZE):
            rows = rows[rows + offset < cell_stops[rows]]
            pairs = np.array([rows, rows + offset])
            side_a, side_b = self.sides[pairs]
            yield np.where(side_a <= side_b, pairs, pairs[::-1])[
                :, side_a * side_b <= 0
            ]

    def _in_large_cell(self, start: int, stop: int) -> Iterator[np.ndarray]:
        """Yield one cell's candidate pairs that pass a length and bitmask prefilter, using uint8 distances."""
        sides = self.sides[start:stop]
        left = start + np.flatnonzero(sides != RIGHT)
        right = start + np.flatnonzero(sides != LEFT)
        is_symmetric = not sides.any()
        lengths = self.texts.lengths[right]
        prefix_masks = self.before[right]
        suffix_masks = self.after[right]
        left_budget = np.ceil(self.spare[left, None].clip(max=127)).astype(np.uint8)
        right_budget = self.spare[right].clip(max=128).astype(np.uint8)
        for offset in range(0, len(left), _ROWS_PER_STEP):
            chunk = slice(offset, offset + _ROWS_PER_STEP)
            rows = left[chunk]
            low = (
                offset
                if is_symmetric
                else lengths.searchsorted(int(self.texts.lengths[rows[0]] / self.ratio))
            )
            high = lengths.searchsorted(
                int(self.texts.lengths[rows[-1]] * self.ratio), "right"
            )
            distance = self._distance(
                rows[:, None], prefix_masks[low:high], suffix_masks[low:high]
            )
            left_idx, right_idx = np.divmod(
                np.flatnonzero(distance <= left_budget[chunk] + right_budget[low:high]),
                high - low,
            )
            pairs = np.array([rows[left_idx], right[low + right_idx]])
            yield pairs[:, pairs[0] < pairs[1]] if is_symmetric else pairs

    def _among_long_texts(self, start: int, stop: int) -> Iterator[np.ndarray]:
        """Yield a cell's long-text pairs that share enough n-grams. An unmatched character breaks one bigram."""
        shared_unigrams, shared_bigrams = (
            _shared_ngram_upper_bounds(self.texts, start, stop, size) for size in (1, 2)
        )
        for pairs in self._in_large_cell(start, stop):
            total_length, (a, b) = self.texts.lengths[pairs].sum(axis=0), pairs - start
            min_matches = np.ceil(
                total_length * (self.threshold / 200) - _ROUNDING_TOLERANCE
            )
            yield pairs[
                :,
                (shared_unigrams[a, b] >= min_matches)
                & (shared_bigrams[a, b] >= 3 * min_matches - total_length - 1),
            ]

    def _meetings(self) -> Iterator[np.ndarray]:
        _, starts, sizes = np.unique(self.cells, return_index=True, return_counts=True)
        stops = starts + sizes
        is_small = sizes <= _SMALL_CELL_SIZE
        yield from self._in_small_cells(
            np.flatnonzero(is_small.repeat(sizes)), stops.repeat(sizes)
        )
        for start, stop in zip(starts[~is_small], stops[~is_small]):
            generate_candidates = (
                self._among_long_texts
                if self.places[start] == WHOLE_TEXT
                else self._in_large_cell
            )
            yield from generate_candidates(start, stop)

    def _similar_among(self, pairs: np.ndarray) -> pa.RecordBatch:
        a, b = pairs
        length_a, length_b = self.texts.lengths[pairs]
        min_matches = np.ceil(
            (length_a + length_b) * (self.threshold / 200) - _ROUNDING_TOLERANCE
        )
        min_length = np.minimum(length_a, length_b)
        within_distance = (
            self._distance(a, self.before[b], self.after[b])
            <= length_a + length_b - 2 * min_matches
        )
        belongs_to_cell = (min_length <= SHORT_TEXT) | (self.places[a] == WHOLE_TEXT)
        a, b = pairs[:, belongs_to_cell & within_distance & (min_matches <= min_length)]
        scores = self.texts.similarities(a, b)
        is_similar = scores >= self.threshold
        text_a, text_b = (self.text_column.take(rows[is_similar]) for rows in (a, b))
        return pa.record_batch(
            {"text_a": text_a, "text_b": text_b, "similarity": scores[is_similar]}
        )

    def similar_pairs(self) -> Iterator[pa.RecordBatch]:
        buffer, pair_count = [], 0
        for pairs in self._meetings():
            buffer.append(pairs)
            pair_count += pairs.shape[1]
            if pair_count >= _PAIRS_PER_BATCH:
                yield self._similar_among(np.hstack(buffer))
                buffer, pair_count = [], 0
        if pair_count:
            yield self._similar_among(np.hstack(buffer))


def _align_batches_to_cells(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by cell so that no cell spans two batches."""
    carryover = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*carryover, batch])
        cells = rows["cell"].to_numpy()
        last_cell_start = np.searchsorted(cells, cells[-1])
        yield rows.slice(0, last_cell_start)
        carryover = [rows.slice(last_cell_start)]
    yield from carryover


def similar_in_cells(placed: DataFrame, threshold: float, tasks: int) -> DataFrame:
    """Return text_a, text_b and similarity for similar texts sharing a cell. A pair may appear once per cell.

    ``placed`` has cell, side, text and place (the n-gram's position). A task holds one batch of cells at a time.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows in _align_batches_to_cells(batches):
            yield from _CellBatch(rows, threshold).similar_pairs()

    # Cost depends on comparisons, not bytes, so set the partition count explicitly rather than by data size.
    partitioned = (
        placed.select("cell", "side", "place", "text")
        .repartition(tasks, "cell")
        .sortWithinPartitions("cell")
    )
    return partitioned.mapInArrow(
        process_partition, "text_a string, text_b string, similarity double"
    )
