"""Date and timestamp helpers. All use UTC regardless of the session time zone, and invalid input returns null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    date_sub,
    floor,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    rpad,
    substring,
    timestamp_micros,
    translate,
    unix_micros,
    unix_seconds,
    weekday,
    when,
)

from castline.functions.timecodes import format_timecode

DAY_SECONDS = 86_400
MICROS = 1_000_000

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
FIRST_EPOCH = -62_135_596_800
LAST_EPOCH = 253_402_300_799

_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME = r"\d\d:\d\d:\d\d"
_ZONE = r"(?:Z|[+-](?:[01]\d|2[0-3])(?::?[0-5]\d)?)"


def epoch_day(epoch: Column) -> Column:
    """Convert epoch seconds to whole days since 1970-01-01."""
    return floor(epoch / DAY_SECONDS)


def utc_date(timestamp: Column) -> Column:
    return date_from_unix_date(epoch_day(unix_seconds(timestamp)).cast("int"))


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return date_sub(day, weekday(day))


def time_bucket(timestamp: Column, bucket_seconds: int) -> Column:
    """Return the index of the epoch-aligned bucket of width ``bucket_seconds`` that contains ``timestamp``."""
    return floor(unix_seconds(timestamp) / bucket_seconds)


def plus_seconds(timestamp: Column, seconds: Column | int) -> Column:
    return timestamp_micros(
        unix_micros(timestamp) + lit(MICROS).cast("bigint") * seconds
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS


def valid_epoch(epoch: Column) -> Column:
    """Return the epoch seconds if they fall within years 1 to 9999, otherwise null."""
    return when(epoch.between(FIRST_EPOCH, LAST_EPOCH), epoch)


def epoch_to_text(epoch: Column) -> Column:
    """Format epoch seconds as yyyy-MM-dd HH:mm:ss."""
    epoch = valid_epoch(epoch)
    day = date_from_unix_date(epoch_day(epoch).cast("int"))
    return concat(
        day.cast("string"), lit(" "), format_timecode(pmod(epoch, DAY_SECONDS))
    )


def format_epoch_for_display(epoch: Column) -> Column:
    """Format like ``epoch_to_text``, but return "Invalid timestamp" instead of null."""
    return coalesce(epoch_to_text(epoch), lit("Invalid timestamp"))


def _parse_utc_epoch(text: Column) -> Column:
    return unix_seconds(concat(text, lit("Z")).try_cast("timestamp"))


def text_to_epoch(text: Column) -> Column:
    """Parse a valid timestamp in the exact format yyyy-MM-dd HH:mm:ss to epoch seconds."""
    return when(text.rlike(rf"^{_DATE} {_TIME}\z"), _parse_utc_epoch(text))


def _offset_seconds(zone: Column) -> Column:
    digits = rpad(translate(zone, "Z+-:", ""), 4, "0")
    offset = (
        substring(digits, 1, 2).cast("int") * 3600
        + substring(digits, 3, 2).cast("int") * 60
    )
    return when(zone.startswith("-"), -1).otherwise(1) * offset


def full_iso_to_epoch(text: Column) -> Column:
    """Parse yyyy-MM-ddTHH:mm:ss with an optional offset (default UTC) to epoch seconds, dropping any fraction."""
    pattern = rf"^({_DATE}T{_TIME})(?:\.\d+)?({_ZONE}?)\z"
    return _parse_utc_epoch(regexp_extract(text, pattern, 1)) - _offset_seconds(
        regexp_extract(text, pattern, 2)
    )


def iso_to_epoch(text: Column) -> Column:
    """Parse an ISO 8601 calendar date and time with a UTC offset to epoch seconds.

    Separators, seconds and minutes are optional. Fractional seconds, after a period or a comma, are truncated.
    """
    fraction = rf"(?:(?<=T{_TIME}|T\d{{6}})[.,]\d+)?"
    pattern = rf"^((?:{_DATE}|(?!0000)\d{{8}})T\d\d(?:(?::\d\d){{0,2}}|(?:\d\d){{1,2}})){fraction}({_ZONE})\z"
    digits = rpad(translate(regexp_extract(text, pattern, 1), "-T:", ""), 14, "0")
    local_epoch = _parse_utc_epoch(
        regexp_replace(digits, "(....)(..)(..)(..)(..)(..)", "$1-$2-$3 $4:$5:$6")
    )
    return local_epoch - _offset_seconds(regexp_extract(text, pattern, 2))
