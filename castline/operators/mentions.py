"""Find mentions of catalog show titles in transcripts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    count_distinct,
    explode,
    get,
    lit,
    sequence,
    xxhash64,
)

from castline.functions.arrays import prevent_inlining
from castline.functions.text import extract_normalized_words
from castline.operators.sizing import SizedFrame, measure

_SEGMENT_KEY = ["path", "line_no"]


def _bigram_hash(offset: Column) -> Column:
    """Hash the bigram starting at ``offset``. A collision only costs one extra phrase lookup."""
    return xxhash64(get("words", offset), get("words", offset + 1)).alias("opening")


def _find_candidate_starts(
    segments: DataFrame, title_prefixes: SizedFrame
) -> DataFrame:
    """Return one row per segment, word offset and title ``length`` where a title could start."""
    offset = explode(sequence(lit(0), array_size("words") - 2))
    bigrams = segments.withColumn("place", offset).select(
        "*", _bigram_hash(col("place"))
    )
    if title_prefixes.is_small:
        return bigrams.join(title_prefixes.for_join(), "opening")
    # Shuffle the bigrams without their word arrays, then join the few matches back to their segments.
    candidates = bigrams.select(*_SEGMENT_KEY, "place", "opening").join(
        title_prefixes.frame, "opening"
    )
    return candidates.join(segments, _SEGMENT_KEY)


def find_mentions(segments: DataFrame, shows: DataFrame) -> DataFrame:
    """Count the segments that contain a show's title as a contiguous phrase, per show and file.

    Single-word titles are excluded. Segment bigrams are first joined to each title's leading bigram
    to find candidate phrase lengths. Phrases of those lengths are then matched against full titles,
    so titles that share a prefix do not cause join fan-out.
    """
    has_multiple_words = array_size("words") >= 2
    titles = measure(
        shows.select(
            "podcast_id",
            prevent_inlining(extract_normalized_words(col("title"))).alias("words"),
        )
        .filter(has_multiple_words)
        .select(
            col("podcast_id").alias("mentioned_id"),
            array_join("words", " ").alias("phrase"),
            _bigram_hash(lit(0)),
            array_size("words").alias("length"),
        )
    )
    title_prefixes = measure(titles.frame.select("opening", "length").distinct())
    tokenized = segments.select(
        *_SEGMENT_KEY,
        "podcast_id",
        prevent_inlining(extract_normalized_words(col("text"))).alias("words"),
    )
    return (
        _find_candidate_starts(tokenized.filter(has_multiple_words), title_prefixes)
        .withColumn(
            "phrase", array_join(F.slice("words", col("place") + 1, col("length")), " ")
        )
        .join(titles.for_join(titles.frame.select("phrase")), "phrase", "left_semi")
        .groupBy("phrase", "path", "podcast_id")
        .agg(
            count_distinct("line_no").alias("segment_count"),
            F.min("line_no").alias("first_line_no"),
        )
        .join(titles.for_join(titles.frame.select("phrase", "mentioned_id")), "phrase")
        .select(
            "mentioned_id",
            "path",
            "segment_count",
            "first_line_no",
            col("podcast_id").eqNullSafe(col("mentioned_id")).alias("is_self"),
        )
    )
