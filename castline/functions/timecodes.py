"""Parse and format timecoded transcript lines: ``[HH:MM:SS --> HH:MM:SS] text``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    floor,
    length,
    lit,
    replace,
    struct,
    substr,
    substring,
    substring_index,
    when,
)

from castline.functions.text import null_to_empty, trim_ascii
from castline.validation import require_one_of

_TIMECODE_PATTERN = r"\d{2,}:\d\d:\d\d"
SEGMENT_LINE_PATTERN = rf"^\[{_TIMECODE_PATTERN} --> {_TIMECODE_PATTERN}\] "

# 'digits' parses 01:02:03 as 102.03, the scale used by legacy paragraph files.
CLOCK_UNITS = ("seconds", "digits")


def _zero_pad(number: Column) -> Column:
    return concat(when(number < 10, "0").otherwise(""), number.cast("string"))


def format_timecode(seconds: Column) -> Column:
    """Format seconds as HH:MM:SS, dropping any fraction. Hours may have more than two digits."""
    whole_seconds = floor(seconds)
    parts = (
        floor(whole_seconds / 3600),
        floor(whole_seconds / 60) % 60,
        whole_seconds % 60,
    )
    hours, minutes, secs = map(_zero_pad, parts)
    return concat(hours, lit(":"), minutes, lit(":"), secs)


def parse_timecode(timecode: Column, unit: str = "seconds") -> Column:
    """Parse HH:MM:SS into a number in the given ``unit``."""
    require_one_of("unit", unit, CLOCK_UNITS)
    if unit == "digits":
        return replace(timecode, lit(":")).try_cast("double") / 100
    hours = substring_index(timecode, ":", 1).try_cast("double")
    return (
        hours * 3600
        + substring(timecode, -5, 2).try_cast("int") * 60
        + substring(timecode, -2, 2).try_cast("int")
    )


def format_segment(start_s: Column, end_s: Column, text: Column) -> Column:
    """Format a segment as a newline-terminated transcript line."""
    return concat(
        lit("["),
        format_timecode(start_s),
        lit(" --> "),
        format_timecode(end_s),
        lit("] "),
        trim_ascii(null_to_empty(text)),
        lit("\n"),
    )


def is_segment(line: Column) -> Column:
    return line.rlike(SEGMENT_LINE_PATTERN)


def looks_like_segment(line: Column) -> Column:
    """Check whether the line resembles a segment, even if it is malformed."""
    return line.startswith("[") & line.contains("-->")


def parse_segment(line: Column, unit: str = "seconds") -> Column:
    """Parse a segment line into a (start_s, end_s, text) struct."""
    header = substring_index(line, "]", 1)
    start = substr(substring_index(line, " ", 1), lit(2))
    return struct(
        parse_timecode(start, unit).alias("start_s"),
        parse_timecode(substring_index(header, " ", -1), unit).alias("end_s"),
        trim_ascii(substr(line, length(header) + 3)).alias("text"),
    )
