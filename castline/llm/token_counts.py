"""Count tokens under a unigram vocabulary without materializing them.

An Aho-Corasick automaton finds the pieces in a word, and the Viterbi algorithm stores only the best score and that
path's token count at each position. The rules follow SentencePiece's unigram encoder:

- Ties between paths are broken in favour of the longest final piece.
- An out-of-vocabulary character scores 10 less than the lowest-scoring piece. With byte fallback it counts as one token
  per UTF-8 byte; otherwise, consecutive unknown characters count as a single token.
- Control and byte pieces never match text.

Scores are summed per word in double precision, as in the tokenizers library. SentencePiece uses single precision and
can choose a worse path when the difference is lost to rounding.
"""

from __future__ import annotations

import math
import re
from pathlib import Path

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from castline.llm.batches import (
    add_columns,
    get_bytes_and_offsets,
    offsets_of,
    text_or_empty,
)

_SPACE_MARK = "▁"
_UNKNOWN_PENALTY = 10.0
_CACHE_MAX_WORDS = 500_000
_CACHE_MAX_WORD_LENGTH = 64


class _TokenCounter:
    """Per-task token counter with an Aho-Corasick automaton and a bounded cache of token counts by word."""

    def __init__(self, model_proto: bytes):
        self.model = SentencePieceProcessor(model_proto=model_proto)
        piece_ids = range(self.model.get_piece_size())
        reserved_checks = (
            self.model.is_control,
            self.model.is_unknown,
            self.model.is_byte,
            self.model.is_unused,
        )
        scores = {
            self.model.id_to_piece(piece_id).replace(
                _SPACE_MARK, " "
            ): self.model.get_score(piece_id)
            for piece_id in piece_ids
            if not any(is_reserved(piece_id) for is_reserved in reserved_checks)
        }
        self.automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self.automaton.add_word(piece, (len(piece), score))
        self.automaton.make_automaton()
        self.characters = {piece for piece in scores if len(piece) == 1}
        self.unknown_score = min(scores.values()) - _UNKNOWN_PENALTY
        self.byte_fallback = any(map(self.model.is_byte, piece_ids))
        self.pieces_span_words = any(map(re.compile("[^ ] ").search, scores))
        self.memo: dict[str, int] = {}

    def _viterbi(self, word: str) -> int:
        best_scores = [0.0]
        counts = [0]
        previous_unknown = False
        # Matches are ordered by end position, longest first.
        matches = self.automaton.iter(word)
        match = next(matches, None)
        for position, character in enumerate(word):
            max_score, count = -math.inf, 0
            while match and match[0] == position:
                length, score = match[1]
                if best_scores[-length] + score > max_score:
                    max_score = best_scores[-length] + score
                    count = counts[-length] + 1
                match = next(matches, None)
            is_unknown = (
                character not in self.characters
                and best_scores[-1] + self.unknown_score > max_score
            )
            if is_unknown:
                unknown_count = (
                    len(character.encode())
                    if self.byte_fallback
                    else int(not previous_unknown)
                )
                max_score = best_scores[-1] + self.unknown_score
                count = counts[-1] + unknown_count
            previous_unknown = is_unknown
            best_scores.append(max_score)
            counts.append(count)
        return counts[-1]

    def _count_word(self, word: str) -> int:
        count = self.memo.get(word)
        if count is None:
            count = self._viterbi(word)
            if (
                len(self.memo) < _CACHE_MAX_WORDS
                and len(word) <= _CACHE_MAX_WORD_LENGTH
            ):
                self.memo[word] = count
        return count

    def count(self, texts: pa.Array) -> list[np.ndarray]:
        normalized = [
            self.model.normalize(text).replace(_SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        data, text_offsets = get_bytes_and_offsets(
            pa.array(normalized, pa.large_string())
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self.pieces_span_words:
            is_space = data == ord(" ")
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        encoded = words.dictionary_encode()
        counts = np.fromiter(
            map(self._count_word, encoded.dictionary.to_pylist()), np.int64
        )
        return [
            np.diff(
                offsets_of(counts[encoded.indices.to_numpy()])[
                    word_offsets.searchsorted(text_offsets)
                ]
            )
        ]


def count_tokens(
    docs: DataFrame, model_path: str, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of the best segmentation of the full text. Requires no shuffle.

    Pieces, scores and normalization come from the SentencePiece model at ``model_path``, which is treated as a unigram
    vocabulary regardless of its type. Null and empty texts have 0 tokens, and runtime is linear in text or word length.
    Returns one row per input row, including duplicates; empty input yields no rows. Other columns are preserved,
    including nulls; an existing ``n_tokens`` is overwritten.
    """
    model_proto = Path(model_path).read_bytes()
    return add_columns(
        docs,
        [text_or_empty(text_column)],
        "n_tokens bigint",
        lambda: _TokenCounter(model_proto).count,
    )
