"""Validate, deduplicate and summarize logs submitted by completed runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_distinct,
    explode,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    split,
    struct,
    translate,
    unix_seconds,
    when,
)

from castline.functions.arrays import prevent_inlining
from castline.functions.dates import epoch_to_text, utc_date
from castline.functions.json_text import parse_untyped_object, typed_field
from castline.schemas import LOG_REQUEST_FIELDS

_WARNING_OR_ERROR_PATTERN = (
    r"(?s)^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d \[(WARNING|ERROR)\] (.*)"
)


def log_path(name: Column, received_at: Column) -> Column:
    """Build a log's archive path: NAME_logs/yyyy-MM-dd--HH-mm-ss.txt."""
    timestamp_text = epoch_to_text(unix_seconds(received_at))
    file_stem = replace(translate(timestamp_text, ":", "-"), lit(" "), lit("--"))
    return concat(name, lit("_logs/"), file_stem, lit(".txt"))


def validate_log_requests(requests: DataFrame) -> DataFrame:
    """Parse each request into name, logs and path. ``problem`` is null, 'invalid_json' or 'missing_fields'."""
    fields = col("fields")
    name, logs = (typed_field(fields, field, "string") for field in LOG_REQUEST_FIELDS)
    has_required_fields = (name != "") & (logs != "")
    return requests.withColumn(
        "fields",
        prevent_inlining(parse_untyped_object(col("body"), LOG_REQUEST_FIELDS)),
    ).select(
        log_path(name, col("received_at")).alias("path"),
        name.alias("name"),
        "request_id",
        "received_at",
        logs.alias("logs"),
        when(fields.isNull(), "invalid_json")
        .when(has_required_fields, None)
        .otherwise("missing_fields")
        .alias("problem"),
    )


def get_valid_logs(requests: DataFrame) -> DataFrame:
    return (
        validate_log_requests(requests).filter(col("problem").isNull()).drop("problem")
    )


def keep_last_per_path(logs: DataFrame) -> DataFrame:
    """Keep the latest log per path. Logs with the same name received in the same second share a path."""
    latest = logs.groupBy("path", "name").agg(
        F.max(struct("received_at", "request_id", "logs")).alias("last")
    )
    return latest.select(
        "path", "name", "last.request_id", "last.received_at", "last.logs"
    )


def count_problem_patterns(logs: DataFrame) -> DataFrame:
    """Count warnings and errors per day, grouped by message with all numbers replaced by '#'."""
    line = col("line")
    return (
        logs.select(
            "path", "name", "received_at", explode(split("logs", "\n")).alias("line")
        )
        .filter(line.rlike(_WARNING_OR_ERROR_PATTERN))
        .groupBy(
            utc_date(col("received_at")).alias("log_date"),
            regexp_extract(line, _WARNING_OR_ERROR_PATTERN, 1).alias("level"),
            regexp_replace(
                regexp_extract(line, _WARNING_OR_ERROR_PATTERN, 2), r"\d+", "#"
            ).alias("pattern"),
            "name",
        )
        .agg(count("*").alias("lines"), count_distinct("path").alias("paths"))
        .groupBy("log_date", "level", "pattern")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("paths").alias("log_count"),
            count("*").alias("name_count"),
        )
    )
