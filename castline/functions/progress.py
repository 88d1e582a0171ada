"""Progress percentages and retry delays for transcription tasks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_extract, try_divide, when

RETRY_BASE_SECONDS = 30


def _to_capped_percent(value: Column) -> Column:
    return when(value >= 100, 100).otherwise(value.try_cast("int"))


def message_percent(message: Column) -> Column:
    """Extract the first integer immediately followed by '%', capped at 100, or null if there is none."""
    return _to_capped_percent(
        regexp_extract(message, r"(?<!\d)(\d++)%", 1).try_cast("double")
    )


def segment_percent(
    chunk_idx: Column, chunk_count: Column, end_s: Column, chunk_duration: Column
) -> Column:
    """Return the percentage of a task's audio processed at a segment's end, or null without a chunk duration."""
    return _to_capped_percent(
        try_divide(chunk_idx + try_divide(end_s, chunk_duration), chunk_count) * 100
    )


def retry_delay(attempt: Column, base_seconds: int = RETRY_BASE_SECONDS) -> Column:
    """Return the exponential backoff in seconds after ``attempt`` fails: ``base_seconds * 2 ** attempt``."""
    return (F.pow(lit(2), attempt) * base_seconds).cast("bigint")
