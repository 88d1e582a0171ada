"""Parse transcript files into segments, paragraphs and speech islands.

Each file is read as a single row with its lines already in order. Parsing works within that row, so it
needs no shuffle or sort and runs in time linear in the file length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    array_size,
    col,
    count,
    expr,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    sequence,
    struct,
    transform,
    try_divide,
    when,
)

from castline.functions.arrays import prevent_inlining
from castline.functions.batches import limit_arrow_batch_size
from castline.functions.paragraphs import (
    MAX_PARAGRAPH_CHARS,
    MAX_PAUSE_SECONDS,
    build_paragraphs,
)
from castline.functions.text import count_words, split_lines
from castline.functions.timecodes import is_segment, looks_like_segment, parse_segment
from castline.operators.sizing import ensure_parallelism


def _file_columns(files: DataFrame) -> list[str]:
    return [name for name in files.columns if name != "body"]


def explode_lines(files: DataFrame) -> DataFrame:
    """Return one row per line with the file's columns, a 1-based line_no and line."""
    lines = posexplode(split_lines(col("body"))).alias("line_no", "line")
    return (
        ensure_parallelism(files)
        .select(*_file_columns(files), lines)
        .withColumn("line_no", col("line_no") + 1)
    )


def segments(files: DataFrame, clock_unit: str = "seconds") -> DataFrame:
    """Return one row per segment line with the file's columns, line_no, start_s, end_s and text."""
    segment_lines = explode_lines(files).filter(is_segment(col("line")))
    parsed = segment_lines.withColumn("segment", parse_segment(col("line"), clock_unit))
    return parsed.select(*_file_columns(files), "line_no", "segment.*")


def malformed_lines(files: DataFrame) -> DataFrame:
    """Return path, line_no and line for lines that resemble segments but are not valid segments."""
    line = col("line")
    return explode_lines(files.select("path", "body")).filter(
        looks_like_segment(line) & ~is_segment(line)
    )


def with_paragraphs(
    files: DataFrame,
    max_pause: float = MAX_PAUSE_SECONDS,
    max_chars: int = MAX_PARAGRAPH_CHARS,
    clock_unit: str = "seconds",
) -> DataFrame:
    """Replace each file's body with a ``paragraphs`` array."""
    paragraphs_col = build_paragraphs(col("body"), max_pause, max_chars, clock_unit)
    return ensure_parallelism(limit_arrow_batch_size(files)).select(
        *_file_columns(files), paragraphs_col.alias("paragraphs")
    )


def explode_paragraphs(files: DataFrame) -> DataFrame:
    """Explode ``with_paragraphs`` output into the file's columns, a 1-based segment_id, start_s, end_s and text."""
    columns = files.drop("paragraphs").columns
    exploded = files.select(
        *columns, posexplode("paragraphs").alias("place", "paragraph")
    )
    return exploded.select(*columns, expr("place + 1 AS segment_id"), "paragraph.*")


def paragraphs(
    files: DataFrame,
    max_pause: float = MAX_PAUSE_SECONDS,
    max_chars: int = MAX_PARAGRAPH_CHARS,
) -> DataFrame:
    """Parse transcript files into one row per paragraph. See ``explode_paragraphs`` for the schema."""
    return explode_paragraphs(with_paragraphs(files, max_pause, max_chars))


def with_full_text(files: DataFrame) -> DataFrame:
    """Replace each file's body with a ``text`` column of its concatenated paragraphs."""
    return (
        with_paragraphs(files)
        .withColumn("text", array_join("paragraphs.text", " "))
        .drop("paragraphs")
    )


def _with_segments(files: DataFrame) -> DataFrame:
    """Replace each file's body with a ``segments`` array."""
    parsed = transform(
        F.filter(split_lines(col("body")), is_segment), lambda line: parse_segment(line)
    )
    return ensure_parallelism(files).select(
        *_file_columns(files), prevent_inlining(parsed).alias("segments")
    )


def _segment(index: Column) -> Column:
    return get("segments", index)


def _pause_before(index: Column) -> Column:
    return _segment(index)["start_s"] - _segment(index - 1)["end_s"]


def find_speech_islands(
    files: DataFrame, max_pause: float = MAX_PAUSE_SECONDS
) -> DataFrame:
    """Group each file's segments into islands separated by pauses longer than ``max_pause``."""
    segment_count = array_size("segments")

    def is_boundary(index: Column) -> Column:
        return (
            (index == 0) | (index == segment_count) | (_pause_before(index) > max_pause)
        )

    def build_island(start_index: Column, island_index: Column) -> Column:
        stop_index = get("cuts", island_index + 1)
        return struct(
            (island_index + 1).alias("island_no"),
            _segment(start_index)["start_s"].alias("start_s"),
            _segment(stop_index - 1)["end_s"].alias("end_s"),
            (stop_index - start_index).cast("bigint").alias("segment_count"),
            _pause_before(start_index).alias("pause_before"),
        )

    return (
        _with_segments(files.select("path", "body"))
        .withColumn(
            "cuts",
            prevent_inlining(F.filter(sequence(lit(0), segment_count), is_boundary)),
        )
        .select(
            "path",
            inline(transform(F.slice("cuts", 1, array_size("cuts") - 1), build_island)),
        )
    )


def compute_file_totals(
    files: DataFrame, max_pause: float = MAX_PAUSE_SECONDS
) -> DataFrame:
    """Compute segment_count, word_count, speech_seconds, long_pauses and last_end_s per file, including empty files."""

    def add_duration(acc: Column, segment: Column) -> Column:
        return acc + greatest(segment["end_s"] - segment["start_s"], lit(0.0))

    segments_after_pause = F.filter(
        "segments", lambda _, index: _pause_before(index) > max_pause
    )
    return _with_segments(files).select(
        *_file_columns(files),
        array_size("segments").cast("bigint").alias("segment_count"),
        count_words(array_join("segments.text", " ")).alias("word_count"),
        aggregate("segments", lit(0.0), add_duration).alias("speech_seconds"),
        array_size(segments_after_pause).alias("long_pauses"),
        array_max("segments.end_s").alias("last_end_s"),
    )


def compute_fault_metrics(files: DataFrame) -> DataFrame:
    """Compute last_end_s, ``restarts`` and ``longest_repeat`` per file.

    ``restarts`` counts backward jumps in start time. ``longest_repeat`` is the length of the longest run of
    consecutive segments with the same non-empty text.
    """
    segment_count = array_size("segments")

    def is_boundary(index: Column) -> Column:
        return (
            (index == 0)
            | (index == segment_count)
            | (_segment(index)["text"] != _segment(index - 1)["text"])
        )

    def get_run_length(start_index: Column, run_index: Column) -> Column:
        return when(
            _segment(start_index)["text"] != "",
            get("cuts", run_index + 1) - start_index,
        ).otherwise(0)

    backward_jumps = F.filter(
        "segments",
        lambda segment, index: segment["start_s"] < _segment(index - 1)["start_s"],
    )
    return (
        _with_segments(files)
        .withColumn(
            "cuts",
            prevent_inlining(F.filter(sequence(lit(0), segment_count), is_boundary)),
        )
        .select(
            *_file_columns(files),
            array_max("segments.end_s").alias("last_end_s"),
            array_size(backward_jumps).cast("bigint").alias("restarts"),
            array_max(transform("cuts", get_run_length))
            .cast("bigint")
            .alias("longest_repeat"),
        )
    )


def compute_speech_profiles(
    files: DataFrame, max_pause: float = MAX_PAUSE_SECONDS
) -> DataFrame:
    """Aggregate transcript totals, speech rate and long pause counts per show."""
    metric_columns = ("segment_count", "word_count", "speech_seconds", "long_pauses")
    return (
        compute_file_totals(
            files.select("podcast_id", "body").filter("podcast_id IS NOT NULL"),
            max_pause,
        )
        .groupBy("podcast_id")
        .agg(
            count("*").alias("file_count"),
            *(F.sum(name).alias(name) for name in metric_columns),
        )
        .withColumn(
            "words_per_minute", try_divide(60 * col("word_count"), "speech_seconds")
        )
    )
