"""Column functions for normalizing show titles and catalog ids."""

from __future__ import annotations

import functools
import re
import unicodedata
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    get,
    lit,
    lower,
    position,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    transform,
    trim,
    when,
)

# (abbreviation, expansion) pairs, applied in order.
ABBREVIATIONS = (
    ("/w", "with"),
    ("w/", "with"),
    ("&", "and"),
    ("feat.", "featuring"),
    ("ft.", "featuring"),
    ("vs.", "versus"),
    ("vs", "versus"),
    ("ep.", "episode"),
    ("ep", "episode"),
)

# Common words that don't help identify a show.
TITLE_STOPWORDS = tuple(
    "the a an show episode with and featuring versus by of in on for to at from about as that this it is".split()
)

# Removed in this order: s01e02 tags, numbered episodes and seasons, standalone numbers, punctuation.
NOISE_PATTERNS = (
    r"\bs\d{1,2}e\d{1,2}\b",
    r"\b(?:ep|episode|saison|season)\s*\d{1,2}\b",
    r"\b\d+\b",
    r"[^\w\s]",
)

# Non-null placeholders that scrapers have written for a missing id.
MISSING_IDS = ("", "None")

# No character beyond Unicode's first two planes decomposes into ASCII.
_LAST_FOLDABLE = 0x1FFFF


@functools.cache
def _ascii_decompositions() -> dict[str, str]:
    """Map each non-ASCII character to the ASCII part of its NFKD form, omitting those that have none."""
    characters = map(chr, range(0x80, _LAST_FOLDABLE + 1))
    decompositions = {
        character: unicodedata.normalize("NFKD", character)
        .encode("ascii", "ignore")
        .decode()
        for character in characters
        if unicodedata.decomposition(character)
    }
    return {
        character: ascii_text
        for character, ascii_text in decompositions.items()
        if ascii_text
    }


def fold_to_ascii(text: Column) -> Column:
    """Apply NFKD and keep only ASCII: 'é' becomes 'e', '™' becomes 'TM', 'ł' is dropped.

    Spark has no Unicode normalization, so each non-ASCII character is mapped through a literal
    lookup table. ASCII substrings pass through unchanged.
    """
    decompositions = _ascii_decompositions()
    source_chars = lit("".join(decompositions))
    replacements = split(lit("\n".join(["", *decompositions.values()])), "\n")
    tokens = regexp_extract_all(text, lit(r"\p{ASCII}+|\P{ASCII}"), 0)
    return array_join(
        transform(
            tokens,
            lambda token: when(F.ascii(token) < 0x80, token).otherwise(
                get(replacements, position(token, source_chars))
            ),
        ),
        "",
    )


def expand_abbreviations(
    text: Column,
    abbreviations: Sequence[tuple[str, str]] = ABBREVIATIONS,
    whole_words: bool = False,
) -> Column:
    """Expand abbreviations in order, including inside words unless ``whole_words`` is set."""
    for abbreviation, expansion in abbreviations:
        if whole_words:
            lookbehind = r"(?<![\p{L}\p{N}])" if abbreviation[0].isalnum() else ""
            lookahead = r"(?!\p{L})" if abbreviation[-1].isalnum() else ""
            text = regexp_replace(
                text,
                lookbehind + re.escape(abbreviation) + lookahead,
                re.sub(r"[\\$]", r"\\\g<0>", expansion),
            )
        else:
            text = replace(text, lit(abbreviation), lit(expansion))
    return text


def normalize_title(
    title: Column,
    stopwords: Sequence[str] = TITLE_STOPWORDS,
    abbreviations: Sequence[tuple[str, str]] = ABBREVIATIONS,
    whole_words: bool = False,
) -> Column:
    """Normalize a show title for matching. Returns '' if nothing remains, and null for null input."""
    text = fold_to_ascii(expand_abbreviations(lower(title), abbreviations, whole_words))
    text = regexp_replace(text, r"[\x1c-\x1f]", " ")
    for pattern in NOISE_PATTERNS:
        text = regexp_replace(text, pattern, "")
    stopword_pattern = "|".join(map(re.escape, stopwords))
    text = regexp_replace(text, rf"\b(?:{stopword_pattern})\b", "")
    return trim(regexp_replace(text, r"\s+", " "))


def sort_words(normalized_title: Column) -> Column:
    """Sort the title's words by code point so that comparisons ignore word order."""
    return array_join(sort_array(split(normalized_title, " ")), " ")


def id_or_null(catalog_id: Column) -> Column:
    """Return the id, or null if it is a placeholder for a missing id."""
    return when(~catalog_id.isin(*MISSING_IDS), catalog_id)


def id_or_empty(catalog_id: Column) -> Column:
    """Return the id, or '' if it is missing."""
    return coalesce(id_or_null(catalog_id), lit(""))
