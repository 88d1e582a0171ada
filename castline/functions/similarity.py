"""String similarity from 0 to 100, using a bit-parallel longest common subsequence (LCS) algorithm (Hyyrö 2004)."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DoubleType

from castline.functions.titles import sort_words

# Maximum string length that fits in a machine word at one bit per character.
SHORT_TEXT = 64


def _bits_to_int(bits: np.ndarray) -> int:
    return int.from_bytes(np.packbits(bits, bitorder="little"), "little")


class TextBatch:
    """Null-terminated strings packed into one array for vectorized pairwise scoring."""

    def __init__(self, texts: pa.Array) -> None:
        self.lengths = pc.utf8_length(texts).to_numpy().astype(np.int64)
        self.ends = np.cumsum(self.lengths + 1) - 1
        self.starts = self.ends - self.lengths
        joined = "\0".join([*texts.to_numpy(zero_copy_only=False), ""])
        # Per character: code point, string index, offset in that string, and dictionary code (0 for terminators).
        self.codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
        self.owners = np.repeat(np.arange(len(texts)), self.lengths + 1)
        self.places = np.arange(len(self.codes)) - self.starts[self.owners]
        self.symbols = pa.array(self.codes).dictionary_encode().indices.to_numpy() + 1
        self.symbols[self.ends] = 0

    def _common_with_short(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Compute LCS lengths using one machine word per pair, with one bit per character of string ``a``."""
        alphabet_size = self.symbols.max(initial=0) + 1
        match_masks = np.zeros(len(self.lengths) * alphabet_size, np.uint64)
        np.add.at(
            match_masks,
            self.owners * alphabet_size + self.symbols,
            np.uint64(1) << self.places.astype(np.uint64),
        )
        match_masks[::alphabet_size] = 0
        row_offset = a * alphabet_size
        start = self.starts[b]
        end = self.ends[b]
        unmatched = ~np.zeros(len(a), np.uint64)
        for position in range(self.lengths[b].max(initial=0)):
            matches = (
                unmatched
                & match_masks[
                    row_offset + self.symbols[np.minimum(start + position, end)]
                ]
            )
            unmatched = (unmatched + matches) | (unmatched ^ matches)
        return np.bitwise_count(~unmatched)

    def _common_with_long(self, a: int, b: np.ndarray) -> np.ndarray:
        """Compute LCS lengths between string ``a`` and each candidate in ``b``.

        The candidates are packed into one Python integer, where terminators stop carries from crossing between them.
        """
        candidates = np.concatenate(
            [
                self.symbols[start : end + 1]
                for start, end in zip(self.starts[b], self.ends[b])
            ]
        )
        query_symbols = self.symbols[self.starts[a] : self.ends[a]].tolist()
        match_masks = {
            symbol: _bits_to_int(candidates == symbol) for symbol in set(query_symbols)
        }
        unmatched = char_mask = _bits_to_int(candidates > 0)
        for symbol in query_symbols:
            matches = unmatched & match_masks[symbol]
            unmatched = ((unmatched + matches) & char_mask) | (unmatched ^ matches)
        matched = np.frombuffer(
            (unmatched ^ char_mask).to_bytes(len(candidates) // 8 + 1, "little"),
            np.uint8,
        )
        starts = np.cumsum(self.lengths[b] + 1) - (self.lengths[b] + 1)
        return np.add.reduceat(
            np.unpackbits(matched, bitorder="little"), starts, dtype=np.int64
        )

    def similarities(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return the similarity score for each pair of string indices in ``a`` and ``b``."""
        shorter, longer = np.where(self.lengths[a] <= self.lengths[b], [a, b], [b, a])
        is_short = (self.lengths[shorter] <= SHORT_TEXT) & (
            self.lengths[longer] <= 2 * SHORT_TEXT
        )
        lcs_lengths = np.zeros(len(a))
        lcs_lengths[is_short] = self._common_with_short(
            shorter[is_short], longer[is_short]
        )
        long_pairs = np.flatnonzero(~is_short)
        for text_index in np.unique(shorter[long_pairs]):
            pair_indices = long_pairs[shorter[long_pairs] == text_index]
            lcs_lengths[pair_indices] = self._common_with_long(
                text_index, longer[pair_indices]
            )
        total_lengths = self.lengths[a] + self.lengths[b]
        return np.divide(
            200 * lcs_lengths,
            total_lengths,
            out=np.full(len(a), 100.0),
            where=total_lengths > 0,
        )


def _similarity_scores(first: pa.Array, second: pa.Array) -> pa.Array:
    is_equal = pc.equal(first, second)
    is_different = pc.invert(is_equal.fill_null(True))
    pair_indices = np.arange(is_different.true_count)
    texts = TextBatch(
        pa.concat_arrays([first.filter(is_different), second.filter(is_different)])
    )
    scores = pa.array(
        texts.similarities(pair_indices, len(pair_indices) + pair_indices)
    )
    return pc.replace_with_mask(pc.if_else(is_equal, 100.0, 0.0), is_different, scores)


def similarity(first: Column, second: Column) -> Column:
    """Return 200 * LCS length / combined string length. Two empty strings score 100."""
    # Mark the UDF nondeterministic so that filtering on the score does not evaluate it twice.
    return arrow_udf(_similarity_scores, DoubleType()).asNondeterministic()(
        first, second
    )


def token_sort_similarity(first: Column, second: Column) -> Column:
    """Return the similarity of two normalized titles, ignoring word order."""
    return similarity(sort_words(first), sort_words(second))
