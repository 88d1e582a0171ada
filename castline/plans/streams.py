"""Streaming jobs backfilled from stored tables, with a stop and restart between input batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from castline.functions.dates import utc_date
from castline.scratch import new_scratch_path
from castline.sources.tables import read_table, table_path
from castline.streaming.base import StreamJob
from castline.streaming.episodes import NewEpisodes
from castline.streaming.progress import ProgressFeed
from castline.streaming.rankings import LiveRankings
from castline.streaming.replay import replay, split_by_time
from castline.streaming.results import OutputResults
from castline.streaming.task_state import RetrySchedule, TaskStates
from castline.streaming.throughput import QueueThroughput
from castline.streaming.timeouts import TimeoutWatch
from castline.streaming.transcripts import LiveChunkTexts, TranscriptIngestStream


def _folders(spark: SparkSession) -> tuple[str, str]:
    base_dir = new_scratch_path(spark, "stream")
    return f"{base_dir}/input", f"{base_dir}/output"


def _backfill(
    job_cls: type[StreamJob], df: DataFrame, arrival_col: str, deliveries: int = 2
) -> DataFrame:
    spark = df.sparkSession
    return replay(
        job_cls(spark, *_folders(spark)), split_by_time(df, arrival_col, deliveries)
    )


def task_progress_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each transcription's progress, emitting a percentage only when it increases."""
    return _backfill(
        ProgressFeed, read_table(spark, data_dir, "task_events"), "received_at"
    )


def task_state_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the current state of every transcription task."""
    return _backfill(
        TaskStates, read_table(spark, data_dir, "task_events"), "received_at"
    )


def retry_schedule_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retry schedule for failures with exponential backoff, and track whether each retry ran."""
    return _backfill(
        RetrySchedule, read_table(spark, data_dir, "task_events"), "received_at"
    )


def task_timeout_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs that exceeded the timeout, including those whose worker stopped sending events."""
    return _backfill(
        TimeoutWatch, read_table(spark, data_dir, "task_events"), "received_at"
    )


def idempotent_results_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store exactly one result per output despite at-least-once task delivery."""
    return _backfill(
        OutputResults, read_table(spark, data_dir, "task_events"), "received_at"
    )


def task_throughput_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate queue activity in ten-minute windows, counting late events separately."""
    return _backfill(
        QueueThroughput, read_table(spark, data_dir, "task_events"), "received_at"
    )


def master_ranking_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the master rankings as chart entries arrive."""
    ranked = _backfill(
        LiveRankings,
        read_table(spark, data_dir, "chart_entries"),
        "scraped_at",
        deliveries=3,
    )
    return ranked.select(
        "chart_date",
        "country",
        "position",
        "clustered_title",
        "podcast_title",
        "rank",
        "borda_score",
    )


def new_episode_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate playable episodes, keeping the record from the earliest catalog lookup."""
    return _backfill(
        NewEpisodes, read_table(spark, data_dir, "api_responses"), "fetched_at"
    )


def live_chunk_text_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each audio chunk's text as segments arrive and retries replace them."""
    return _backfill(
        LiveChunkTexts, read_table(spark, data_dir, "speech_segments"), "emitted_at"
    )


def transcript_pickup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process stored transcripts exactly once across two runs: all earlier days, then the latest day."""
    files = read_table(spark, data_dir, "transcript_files")
    written_date = utc_date(col("written_at"))
    is_historical = written_date < files.agg(F.max(written_date)).first()[0]
    job = TranscriptIngestStream(
        spark, *_folders(spark), table_path(data_dir, "lexicon")
    )
    return replay(job, [files.filter(is_historical), files.filter(~is_historical)])
