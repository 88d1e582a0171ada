"""Latest-run marker: a small JSON file recording the time up to which a directory's data is complete."""

from __future__ import annotations

import json
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col

from castline.functions.dates import full_iso_to_epoch
from castline.functions.json_text import parse_object
from castline.schemas import RUN_MARKER
from castline.sources import filesystem

MARKER_NAME = "latest.json"
FALLBACK_DAYS = 2

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def datetime_from_micros(micros: int) -> datetime:
    return _EPOCH + timedelta(microseconds=micros)


def write_marker(spark: SparkSession, folder: str, timestamp: datetime) -> None:
    """Overwrite the directory's marker. Jobs call this last, so the marker never covers incomplete work."""
    utc_time = timestamp.astimezone(UTC)
    marker = {
        "date": utc_time.date().isoformat(),
        "ISO_date": utc_time.isoformat(),
        "timestamp": (utc_time - _EPOCH) // timedelta(seconds=1),
        "date_str": f"{utc_time:%Y-%m-%d %H:%M:%S}",
    }
    filesystem.write_text_atomically(
        spark, f"{folder}/{MARKER_NAME}", json.dumps(marker)
    )


def parse_marker_epoch(body: Column) -> Column:
    """Parse a marker's JSON into epoch seconds, or null if the marker is invalid."""
    return full_iso_to_epoch(parse_object(body, RUN_MARKER)["ISO_date"])


def read_marker_time(spark: SparkSession, folder: str) -> datetime | None:
    """Return the marker timestamp at second precision, or None if the marker is missing or invalid."""
    path = f"{folder}/{MARKER_NAME}"
    if filesystem.exists(spark, path):
        marker = (
            spark.read.text(path, wholetext=True)
            .select(parse_marker_epoch(col("value")))
            .first()
        )
        if marker and marker[0] is not None:
            return _EPOCH + timedelta(seconds=marker[0])
    return None


def read_marker_or_default(
    spark: SparkSession, folder: str, now: datetime, fallback_days: int = FALLBACK_DAYS
) -> datetime:
    """Return the marker timestamp, or ``fallback_days`` before ``now`` if there is no valid marker."""
    return read_marker_time(spark, folder) or now - timedelta(days=fallback_days)


def advance_marker(spark: SparkSession, folder: str, timestamp: datetime) -> None:
    """Update the marker unless it holds a later timestamp, so a backfill cannot move it backwards."""
    if timestamp >= read_marker_or_default(spark, folder, timestamp):
        write_marker(spark, folder, timestamp)
