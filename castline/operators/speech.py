"""Assemble full transcripts from per-chunk speech recognition segments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from castline.functions.arrays import collect_in_order, prevent_inlining
from castline.functions.progress import segment_percent
from castline.functions.timecodes import format_segment
from castline.functions.uris import stored_path
from castline.operators.tasks import (
    COMPLETE,
    QUEUED,
    filter_progress_increases,
    summarize_task_outcomes,
)

# Nominal length of each audio chunk sent for transcription.
CHUNK_SECONDS = 600

CHUNK_KEY = ("task_id", "chunk_idx")


def keep_latest_attempt(chunk_attempts: DataFrame, *fields: str) -> DataFrame:
    """Keep the latest attempt for each chunk. The input must have one row per chunk and attempt."""
    latest = chunk_attempts.groupBy(*CHUNK_KEY).agg(
        F.max(struct("attempt", *fields)).alias("last")
    )
    return latest.select(*CHUNK_KEY, "last.*")


def compute_episode_timestamps(
    segments: DataFrame, chunk_seconds: float = CHUNK_SECONDS
) -> DataFrame:
    """Compute timestamps relative to the episode start for the segments of each chunk's latest attempt.

    Nominal timestamps assume every chunk is ``chunk_seconds`` long. Measured timestamps use the
    recorded chunk durations where available.
    """
    duration = when(col("chunk_duration") > 0, col("chunk_duration"))
    chunks = keep_latest_attempt(
        segments.groupBy(*CHUNK_KEY, "attempt").agg(F.max(duration).alias("length")),
        "length",
    )
    preceding_window = (
        Window.partitionBy("task_id")
        .orderBy("chunk_idx")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    unmeasured_count = col("chunk_idx") - count("length").over(preceding_window)
    measured_offset = coalesce(
        F.sum("length").over(preceding_window), lit(0.0)
    ) + unmeasured_count * float(chunk_seconds)
    offsets = {
        "nominal": col("chunk_idx") * float(chunk_seconds),
        "measured": col("offset"),
    }
    timestamp_cols = [
        (col(f"{boundary}_s") + offset).alias(f"{offset_type}_{boundary}")
        for offset_type, offset in offsets.items()
        for boundary in ("start", "end")
    ]
    return (
        segments.select(*CHUNK_KEY, "attempt", "seg_idx", "start_s", "end_s")
        .distinct()
        .join(chunks.withColumn("offset", measured_offset), [*CHUNK_KEY, "attempt"])
        .select(*CHUNK_KEY, "seg_idx", *timestamp_cols)
    )


def compute_attempt_progress(segments: DataFrame) -> DataFrame:
    """Return the segments at which an attempt's percentage of transcribed audio increases."""
    pct = segment_percent(
        *map(col, ("chunk_idx", "chunk_count", "end_s", "chunk_duration"))
    )
    progress_updates = segments.filter(col("chunk_duration") > 0).withColumn("pct", pct)
    return filter_progress_increases(progress_updates, ["chunk_idx", "seg_idx"])


def build_transcript_bodies(
    segments: DataFrame, chunk_seconds: float = CHUNK_SECONDS
) -> DataFrame:
    """Return task_id, line_count and body: the timestamped lines of each chunk's latest attempt, in order.

    Lines are concatenated per chunk first. The largest value held in memory is one transcript, i.e. one output file.
    """
    offset = col("chunk_idx") * float(chunk_seconds)
    line = format_segment(col("start_s") + offset, col("end_s") + offset, col("text"))
    lines = sort_array(collect_set(struct("seg_idx", "line")))["line"]
    chunk_attempts = (
        segments.select(
            *CHUNK_KEY, "attempt", "seg_idx", prevent_inlining(line).alias("line")
        )
        .groupBy(*CHUNK_KEY, "attempt")
        .agg(array_size(lines).alias("lines"), array_join(lines, "").alias("text"))
    )
    body = array_join(collect_in_order(col("text"), "chunk_idx"), "")
    chunks = keep_latest_attempt(chunk_attempts, "lines", "text")
    return chunks.groupBy("task_id").agg(
        F.sum("lines").alias("line_count"), body.alias("body")
    )


def assemble_transcripts(
    segments: DataFrame, events: DataFrame, chunk_seconds: float = CHUNK_SECONDS
) -> DataFrame:
    """Return one transcript per completed task that has segments, with the output_uri it was queued with."""
    completed = summarize_task_outcomes(
        events.filter(col("status").isin(QUEUED, COMPLETE))
    ).dropna(subset="completed_at")
    bodies = build_transcript_bodies(segments, chunk_seconds)
    return bodies.join(completed, "task_id").select(
        "task_id", "output_uri", "line_count", "body", "completed_at"
    )


def plan_resume(
    events: DataFrame, segments: DataFrame, transcripts: DataFrame
) -> DataFrame:
    """Choose each task's recovery action after an interruption: 'skip', 'upload', 'give_up', 'resume' or 'start'.

    A resumed task reprocesses its last chunk, which may be incomplete, and keeps the earlier ones.
    """
    segment_count = col("segments")
    chunk_attempts = segments.groupBy(*CHUNK_KEY, "attempt").agg(
        count_distinct("seg_idx").alias("segments")
    )
    task_progress = (
        keep_latest_attempt(chunk_attempts, "segments")
        .groupBy("task_id")
        .agg(
            F.max("chunk_idx").alias("last_chunk"),
            F.sum(segment_count).alias("segments"),
            max_by(segment_count, "chunk_idx").alias("in_last_chunk"),
        )
    )
    action = (
        when(col("is_stored"), "skip")
        .when(segment_count.isNotNull() & col("completed_at").isNotNull(), "upload")
        .when(col("is_exhausted"), "give_up")
        .when(segment_count.isNotNull(), "resume")
        .otherwise("start")
    )
    is_resume = col("action") == "resume"
    retained_count = (
        when(col("action") == "upload", segment_count)
        .when(is_resume, segment_count - col("in_last_chunk"))
        .otherwise(0)
    )
    return (
        summarize_task_outcomes(events)
        .join(task_progress, "task_id", "left")
        .withColumn("path", stored_path(col("output_uri")))
        .join(transcripts.select("path", lit(True).alias("is_stored")), "path", "left")
        .withColumn("action", action)
        .select(
            "task_id",
            "output_uri",
            "action",
            when(col("action") == "start", 0)
            .when(is_resume, col("last_chunk"))
            .alias("next_chunk"),
            retained_count.alias("kept_segments"),
        )
    )
