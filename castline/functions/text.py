"""Line splitting, tokenization and whitespace normalization."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    left,
    length,
    lit,
    lower,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    trim,
    when,
)

ASCII_SPACE = " \t\n\x0b\f\r"
_UNICODE_SPACE = r"\p{IsWhite_Space}\x1c-\x1f"

# Characters stripped from words: everything except ASCII letters, digits and underscores.
PUNCTUATION_PATTERN = r"[^\w\s]"

# Stop words used when cleaning without a lexicon.
NAIVE_STOPWORDS = ("the", "is", "and", "to", "a")


def null_to_empty(value: Column) -> Column:
    """Cast the value to a string, replacing null with ''."""
    return coalesce(value.cast("string"), lit(""))


def trim_ascii(text: Column) -> Column:
    return btrim(text, lit(ASCII_SPACE))


def collapse_whitespace(text: Column) -> Column:
    """Collapse runs of ASCII whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, r"\s+", " "))


def is_blank(text: Column) -> Column:
    return trim_ascii(null_to_empty(text)) == ""


def split_lines(text: Column) -> Column:
    """Split text on LF, CRLF or CR line endings."""
    normalized = replace(replace(text, lit("\r\n"), lit("\n")), lit("\r"), lit("\n"))
    return split(normalized, "\n")


def count_words(text: Column) -> Column:
    """Count the tokens separated by ASCII whitespace."""
    return regexp_count(text, lit(r"\S+"))


def extract_normalized_words(text: Column) -> Column:
    """Tokenize text into lowercase words in their original order, keeping only a-z, 0-9 and underscores."""
    return regexp_extract_all(
        regexp_replace(lower(text), PUNCTUATION_PATTERN, ""), lit(r"\S+"), 0
    )


def naive_words(text: Column) -> Column:
    """Tokenize text into lowercase alphanumeric words, drop ``NAIVE_STOPWORDS`` and strip one trailing 's'."""
    cleaned = regexp_replace(lower(text), rf"[^\p{{L}}\p{{N}}{_UNICODE_SPACE}]+", "")
    words = regexp_extract_all(cleaned, lit(r"[\p{L}\p{N}]+"), 0)
    return transform(
        F.filter(words, lambda word: ~word.isin(*NAIVE_STOPWORDS)),
        lambda word: when(word.endswith("s"), left(word, length(word) - 1)).otherwise(
            word
        ),
    )
