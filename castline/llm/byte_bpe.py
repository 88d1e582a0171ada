"""Byte-level BPE implemented in SQL, using one embedded DuckDB instance per partition.

Text is pre-tokenized into words. Each word missing from the task's cache is expanded to one row per byte, and a
recursive query merges its leftmost lowest-rank pair until no pair is in the merge table. Decoding joins token IDs to
their bytes and concatenates them in order. There is no shuffle, and executors do not need a copy of the rank file.
"""

from __future__ import annotations

import base64
from dataclasses import dataclass
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from castline.llm.batches import (
    add_columns,
    get_bytes_and_offsets,
    offsets_of,
    slice_by_bytes,
    text_or_empty,
)

# Pre-tokenization pattern used to build the public 50k rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Hex code points of letters and numbers recognized by the regex module but not by tiktoken's older Unicode tables.
_NEWER_CHARACTERS = """
558 58B-58C 88F C5C CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959 10EC5-10EC7
10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6
187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81
1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F 2B81E
2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_CLASS = "[{}]".format(
    "".join(regex.sub(r"\w+", r"\\x{\g<0>}", _NEWER_CHARACTERS).split())
)

_CACHE_MAX_BYTES = 16 * 1024 * 1024
_LONG_WORD_BYTES = 64
# Pre-tokenization and decoding need many times their input size in memory, so they use smaller slices than merging.
_STEP_BYTES = 512 * 1024

# Each row holds a token spanning bytes start..stop, plus the next token. A pair's rank is also the merged token's ID.
# The merged token replaces the pair's right row, so each iteration needs only joins and no sort.
MERGE_LEFTMOST_PAIR_SQL = """
WITH RECURSIVE state(word, start, stop, token, following, settled) AS (
    SELECT word, start, start + 1, token, following, false FROM byte_rows
    UNION ALL (
        WITH unsettled AS (FROM state WHERE NOT settled),
        pairs AS (
            SELECT word, start, stop, rank, (rank::BIGINT << 32) + start AS priority
            FROM unsettled JOIN merges USING (token, following)
        ),
        best AS (
            SELECT word, min(rank) AS rank, arg_min(start, priority) AS start, arg_min(stop, priority) AS seam
            FROM pairs GROUP BY word
        )
        SELECT word,
               if(own.start = best.seam, best.start, own.start),
               own.stop,
               if(own.start = best.seam, best.rank, own.token),
               if(own.stop = best.start, best.rank, own.following),
               best.rank IS NULL
        FROM unsettled AS own LEFT JOIN best USING (word)
        WHERE own.start IS DISTINCT FROM best.start
    )
)
SELECT start, token FROM state WHERE settled
"""

# One merge per iteration is quadratic in word length, so this query applies all independent merges at once. In a
# trained vocabulary a merge only creates higher-rank pairs, and ``reach`` bounds the length of any piece in the word.
# A pair with the lowest rank within that distance is therefore guaranteed to merge. In a run of identical overlapping
# pairs, every other pair merges starting from the left, so the whole run is deferred until its first pair can merge.
MERGE_INDEPENDENT_PAIRS_SQL = """
WITH RECURSIVE state(word, reach, start, token, settled) AS (
    SELECT word, reach, start, token, false FROM byte_rows
    UNION ALL (
        WITH neighbours AS (
            SELECT word, reach, start, token, lead(token) OVER in_word AS following, row_number() OVER in_word AS place
            FROM state WHERE NOT settled WINDOW in_word AS (PARTITION BY word ORDER BY start)
        ),
        pairs AS MATERIALIZED (
            SELECT word, reach, start, token, place, coalesce(rank, -1) AS rank, start // reach AS block
            FROM neighbours LEFT JOIN merges USING (token, following)
        ),
        blocks AS (SELECT word, block, min(nullif(rank, -1)) AS best FROM pairs GROUP BY word, block),
        surroundings AS (
            SELECT word, block, min(best) AS best, min(min(best)) OVER (PARTITION BY word) IS NULL AS settled
            FROM (SELECT word, block + unnest([-2, -1, 0, 1]) AS block, best FROM blocks) GROUP BY word, block
        ),
        runs AS (
            SELECT *, lag(rank) OVER in_word AS rank_before,
                   coalesce(max(if(rank = best, NULL, (place << 32) + rank + 1)) OVER earlier, 0) AS last_waiting
            FROM pairs JOIN surroundings USING (word, block)
            WINDOW in_word AS (PARTITION BY word ORDER BY start),
                   earlier AS (PARTITION BY word ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        ),
        placed AS (
            SELECT *, place - 1 - (last_waiting >> 32) AS overlapped, (last_waiting & 4294967295) - 1 AS waiting_rank
            FROM runs
        )
        SELECT word, reach, start, if(rank = best AND rank <> waiting_rank, rank, token), settled
        FROM placed WHERE overlapped % 2 = 0 OR rank_before = waiting_rank
    )
)
SELECT start, token FROM state WHERE settled
"""

CONCATENATE_PIECES_SQL = """
SELECT owner, if(count(digits) = count(*), unhex(string_agg(digits, '' ORDER BY place)), NULL) AS decoded
FROM id_rows LEFT JOIN pieces USING (token)
GROUP BY owner
"""


@dataclass(frozen=True)
class BpeVocabulary:
    """BPE tables: ``pieces`` has (token, bytes); ``merges`` has (token, following, rank) for every possible merge."""

    pieces: pa.Table
    merges: pa.Table
    pattern: str

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> BpeVocabulary:
        """Read a rank file in the tiktoken format: one base64 piece and its rank per line."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        ranks = {base64.b64decode(piece): int(rank) for piece, rank in lines}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(f"{path} must rank all 256 single bytes")
        merges = [
            (ranks[piece[:split_index]], ranks[piece[split_index:]], rank)
            for piece, rank in ranks.items()
            for split_index in range(1, len(piece))
            if piece[:split_index] in ranks and piece[split_index:] in ranks
        ]
        return cls(
            pa.table(
                {
                    "token": pa.array(ranks.values(), pa.int32()),
                    "bytes": pa.array(ranks, pa.large_binary()),
                }
            ),
            pa.table(
                list(np.array(merges, np.int32).reshape(-1, 3).T),
                names=["token", "following", "rank"],
            ),
            pattern,
        )


class _Codec:
    """Per-task BPE codec with a DuckDB connection and a bounded cache of encoded words."""

    def __init__(self, vocabulary: BpeVocabulary):
        self.pattern = regex.compile(vocabulary.pattern)
        self.database = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self.database.from_arrow(vocabulary.merges).create("merges")
        self.database.from_arrow(vocabulary.pieces).select(
            "token, hex(bytes) AS digits"
        ).create("pieces")

        pieces = vocabulary.pieces["bytes"].combine_chunks()
        tokens = vocabulary.pieces["token"].to_numpy()
        # A word in the vocabulary maps directly to its token, regardless of what merging would produce.
        self.whole_words = pieces, pa.ListArray.from_arrays(
            np.arange(len(tokens) + 1), tokens
        )
        self.words, self.encodings = self.whole_words

        data, offsets = get_bytes_and_offsets(pieces)
        is_single_byte = np.diff(offsets) == 1
        self.byte_tokens = np.zeros(256, np.int32)
        self.byte_tokens[data[offsets[:-1][is_single_byte]]] = tokens[is_single_byte]
        inner_idx = np.setdiff1d(np.arange(len(data)), offsets, assume_unique=True)
        lengths = np.diff(offsets).astype(np.int32)
        # For each byte bigram, the length of the longest piece that contains it.
        self.longest_piece = np.zeros((256, 256), np.int32)
        np.maximum.at(
            self.longest_piece,
            (data[inner_idx - 1], data[inner_idx]),
            np.repeat(lengths, lengths)[inner_idx],
        )

    def _query(self, sql: str, view_name: str, table: pa.Table) -> pa.Table:
        return self.database.register(view_name, table).sql(sql).to_arrow_table()

    def _merge(self, words: pa.Array) -> pa.ListArray:
        """Return each word's token IDs. Words are split at byte bigrams found in no piece, as these never merge."""
        data, offsets = get_bytes_and_offsets(words)
        span_lengths = np.pad(self.longest_piece[data[:-1], data[1:]], 1)
        span_lengths[offsets] = 0
        is_boundary = span_lengths == 0
        word_ids = np.cumsum(is_boundary[:-1], dtype=np.int32)
        tokens = self.byte_tokens[data]
        next_tokens = np.where(is_boundary[1:], -1, np.roll(tokens, -1))
        start = np.arange(len(data), dtype=np.int32)
        max_span = np.maximum.reduceat(span_lengths, np.flatnonzero(is_boundary))[
            word_ids - 1
        ]
        rows = pa.table(
            {
                "word": word_ids,
                "reach": max_span,
                "start": start,
                "token": tokens,
                "following": next_tokens,
            }
        )
        is_long = np.bincount(word_ids)[word_ids] > _LONG_WORD_BYTES
        merged = pa.concat_tables(
            self._query(sql, "byte_rows", rows.filter(mask))
            for sql, mask in (
                (MERGE_LEFTMOST_PAIR_SQL, ~is_long),
                (MERGE_INDEPENDENT_PAIRS_SQL, is_long),
            )
            if mask.any()
        ).sort_by("start")
        token_offsets = merged["start"].to_numpy().searchsorted(offsets)
        return pa.ListArray.from_arrays(token_offsets, merged["token"].combine_chunks())

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        if self.words.nbytes + self.encodings.nbytes > _CACHE_MAX_BYTES:
            self.words, self.encodings = self.whole_words
        cache_indices = pc.index_in(words, self.words).fill_null(-1).to_numpy().copy()
        is_cache_miss = cache_indices < 0
        if is_cache_miss.any():
            new_words = words.filter(is_cache_miss)
            cache_indices[is_cache_miss] = len(self.words) + np.arange(len(new_words))
            self.words = pa.concat_arrays([self.words, new_words])
            self.encodings = pa.concat_arrays([self.encodings, self._merge(new_words)])
        return self.encodings.take(cache_indices)

    def _words(self, texts: pa.Array) -> pa.ListArray:
        """Pre-tokenize texts. Characters unknown to tiktoken are masked with a symbol to match how it splits them."""

        def split_text(text: str, masked_text: str) -> list[str]:
            if text == masked_text:
                return self.pattern.findall(text)
            return [
                text[match.start() : match.end()]
                for match in self.pattern.finditer(masked_text)
            ]

        masked_texts = pc.replace_substring_regex(
            texts, _NEWER_CLASS, "\N{REPLACEMENT CHARACTER}"
        )
        return pa.array(
            map(split_text, texts.to_pylist(), masked_texts.to_pylist()),
            pa.list_(pa.large_string()),
        )

    def encode(self, texts: pa.Array) -> list[pa.ListArray]:
        words = pa.concat_arrays(
            [self._words(texts[chunk]) for chunk in slice_by_bytes(texts, _STEP_BYTES)]
        )
        dict_encoded = words.flatten().cast(pa.large_binary()).dictionary_encode()
        ids = self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        token_offsets = offsets_of(ids.value_lengths().to_numpy())[
            words.offsets.to_numpy()
        ]
        return [pa.ListArray.from_arrays(token_offsets, ids.flatten())]

    def _concatenate(self, ids: pa.ListArray) -> list[bytes | None]:
        tokens = ids.flatten()
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        row_indices = np.repeat(np.arange(len(ids), dtype=np.int32), lengths)
        rows = pa.table(
            {
                "owner": row_indices,
                "place": np.arange(len(tokens), dtype=np.int32),
                "token": tokens,
            }
        )
        decoded = dict(
            zip(
                *self._query(CONCATENATE_PIECES_SQL, "id_rows", rows)
                .to_pydict()
                .values()
            )
        )
        return [
            decoded.get(row, b"") if is_valid else None
            for row, is_valid in enumerate(ids.is_valid().to_pylist())
        ]

    def decode(self, ids: pa.ListArray) -> list[list[bytes | None]]:
        return [
            [
                text
                for chunk in slice_by_bytes(ids, _STEP_BYTES)
                for text in self._concatenate(ids[chunk])
            ]
        ]

    def round_trip(self, texts: pa.Array) -> list:
        (ids,) = self.encode(texts)
        return [ids, *self.decode(ids)]


def encode(
    docs: DataFrame, vocabulary: BpeVocabulary, text_column: str = "text"
) -> DataFrame:
    """Add a ``token_ids`` column with the BPE encoding of the text. Special tokens are treated as ordinary text.

    Null or empty text yields an empty array. Texts and words are never truncated, and ties between identical pairs are
    broken leftmost first. Each input row, including duplicates, yields one output row, so empty input yields no rows.
    Other columns are preserved, including nulls, but an existing ``token_ids`` column is replaced.
    """
    return add_columns(
        docs,
        [text_or_empty(text_column)],
        "token_ids array<int>",
        lambda: _Codec(vocabulary).encode,
    )


def decode(
    df: DataFrame, vocabulary: BpeVocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode token IDs to a binary ``decoded`` column: empty for an empty list, null for a null list or unknown ID."""
    return add_columns(
        df, [col(ids_column)], "decoded binary", lambda: _Codec(vocabulary).decode
    )


def encode_and_decode(
    docs: DataFrame, vocabulary: BpeVocabulary, text_column: str = "text"
) -> DataFrame:
    """Run ``encode`` and then ``decode`` in a single pass, for verifying that the encoding is lossless."""
    schema = "token_ids array<int>, decoded binary"
    return add_columns(
        docs,
        [text_or_empty(text_column)],
        schema,
        lambda: _Codec(vocabulary).round_trip,
    )
