"""Rejection counts and rates for landed input, by rejection reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count, lit, nullif, when

from castline.functions.dates import utc_date
from castline.functions.json_text import is_json_array
from castline.functions.timecodes import is_segment, looks_like_segment
from castline.operators.job_lists import SUBMITTED, filter_batch_files, parse_batch_jobs
from castline.operators.pages import extract_charts
from castline.operators.payloads import response_rejection_reason
from castline.operators.run_logs import validate_log_requests
from castline.operators.transcripts import explode_lines
from castline.operators.unions import union_all


def _count_by_reason(
    df: DataFrame,
    kind: str,
    timestamp_col: str,
    reason: Column,
    copies_by: str | None = None,
) -> DataFrame:
    """Count rows per day and rejection reason (null if valid). If set, ``copies_by`` deduplicates after validation."""
    outcome_cols = [
        utc_date(col(timestamp_col)).alias("landed_date"),
        lit(kind).alias("kind"),
        reason.alias("reason"),
    ]
    outcomes = (
        df.select(*outcome_cols, copies_by).distinct()
        if copies_by
        else df.select(*outcome_cols)
    )
    return outcomes.groupBy("landed_date", "kind", "reason").agg(
        count("*").alias("items")
    )


def count_page_outcomes(pages: DataFrame) -> DataFrame:
    reason = when(col("shows").isNull(), "failed").when(
        array_size("shows") == 0, "no_entries"
    )
    return _count_by_reason(extract_charts(pages), "chart_page", "scraped_at", reason)


def count_response_outcomes(responses: DataFrame) -> DataFrame:
    return _count_by_reason(
        responses,
        "catalog_answer",
        "fetched_at",
        response_rejection_reason(),
        copies_by="response_id",
    )


def count_job_outcomes(control_files: DataFrame) -> DataFrame:
    reason = nullif("outcome", lit(SUBMITTED))
    return _count_by_reason(
        parse_batch_jobs(filter_batch_files(control_files)),
        "batch_job",
        "written_at",
        reason,
    )


def count_line_outcomes(transcripts: DataFrame) -> DataFrame:
    segment_lines = explode_lines(transcripts.select("written_at", "body")).filter(
        looks_like_segment(col("line"))
    )
    return _count_by_reason(
        segment_lines,
        "transcript_line",
        "written_at",
        when(~is_segment(col("line")), "malformed"),
    )


def count_paragraph_file_outcomes(files: DataFrame) -> DataFrame:
    return _count_by_reason(
        files,
        "paragraph_file",
        "written_at",
        when(~is_json_array(col("body")), "malformed_json"),
    )


def count_log_outcomes(requests: DataFrame) -> DataFrame:
    return _count_by_reason(
        validate_log_requests(requests),
        "log_request",
        "received_at",
        col("problem"),
        copies_by="request_id",
    )


def compute_rejection_rates(*outcome_counts: DataFrame) -> DataFrame:
    """Return rejected item counts and their share of all landed items, per day, input kind and reason."""
    total_items = F.sum("items").over(Window.partitionBy("landed_date", "kind"))
    return (
        union_all(outcome_counts)
        .withColumn("share", col("items") / total_items)
        .dropna(subset="reason")
    )
