"""Job lists, the transcription queue, speech recognition output and run logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from castline.concurrency import run_concurrently
from castline.jobs.logs import LogArchive
from castline.jobs.recognition import run_recognition
from castline.jobs.text import run_episode_table
from castline.jobs.transcription import run_redo_check, run_submit, store_transcripts
from castline.models import runtime
from castline.operators import job_lists, run_logs, speech, tasks
from castline.operators.sizing import measure
from castline.scratch import materialize, new_scratch_path
from castline.sources.tables import read_table, table_path
from castline.streaming.replay import split_by_time


def _read_submitted_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    return job_lists.get_submitted_jobs(read_table(spark, data_dir, "control_files"))


def batch_submit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Submit all batch files to a new queue and report submitted jobs, rejected jobs and invalid files."""
    batch_paths = [table_path(data_dir, "control_files")]
    return run_submit(
        spark, new_scratch_path(spark, "queue"), batch_paths, file_format="packed"
    )


def job_uri_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each job's input and output URIs into connection, type, storage unit and key."""
    return job_lists.parse_job_uris(_read_submitted_jobs(spark, data_dir))


def pending_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find submitted jobs that have no transcript yet, to avoid reprocessing completed jobs."""
    return job_lists.find_unfinished_jobs(
        _read_submitted_jobs(spark, data_dir),
        read_table(spark, data_dir, "transcript_files"),
    )


def job_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each job's time fields and compute the episode's age at fetch time."""
    return job_lists.extract_job_times(_read_submitted_jobs(spark, data_dir))


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each folder's high-water mark (latest run time) and how much of its work was released since."""
    return job_lists.summarize_folder_markers(
        read_table(spark, data_dir, "control_files")
    )


def transcription_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile job lists, queue events and stored transcripts per day to show drop-off at each stage."""
    events, transcripts = (
        read_table(spark, data_dir, name)
        for name in ("task_events", "transcript_files")
    )
    return job_lists.compute_job_funnel(
        _read_submitted_jobs(spark, data_dir), events, transcripts
    )


def transcript_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much of the episode's audio each stored transcript covers."""
    return job_lists.compute_audio_coverage(
        read_table(spark, data_dir, "transcript_files"),
        _read_submitted_jobs(spark, data_dir),
    )


def transcript_redo_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check stored transcripts for crash and retry artifacts, and list the affected jobs for reprocessing."""
    transcripts = read_table(spark, data_dir, "transcript_files")
    return run_redo_check(
        transcripts,
        _read_submitted_jobs(spark, data_dir),
        new_scratch_path(spark, "redo"),
    )[0]


def transcribed_episodes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the base analytics table: one row per transcribed episode, with its chart ranking and lemmas."""
    transcripts = read_table(spark, data_dir, "transcript_files")
    lexicon_path = table_path(data_dir, "lexicon")
    return run_episode_table(
        transcripts,
        _read_submitted_jobs(spark, data_dir),
        lexicon_path,
        new_scratch_path(spark, "episodes"),
    )


def queue_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the queue depth per minute, as the basis for scaling workers."""
    return tasks.compute_backlog_by_minute(read_table(spark, data_dir, "task_events"))


def approx_task_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily percentiles of queue wait times and runtimes, for tuning timeouts and worker counts."""
    return tasks.compute_duration_percentiles(
        read_table(spark, data_dir, "task_events")
    )


def task_runtime_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on past runs to predict each job's transcription time and whether it would exceed the timeout."""
    runs, durations = run_concurrently(
        spark,
        lambda: materialize(
            runtime.get_single_attempt_runs(read_table(spark, data_dir, "task_events"))
        ),
        lambda: measure(
            runtime.get_audio_durations(_read_submitted_jobs(spark, data_dir))
        ),
    )
    model_path = new_scratch_path(spark, "runtime-model")
    runtime.train(runs.join(durations.for_join(), "output"), model_path)
    run_counts = runs.groupBy("output").agg(count("*").alias("example_count"))
    return runtime.predict(
        durations.frame.join(run_counts, "output", "left").fillna(0, ["example_count"]),
        model_path,
    )


def speech_recognition_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transcribe the ingested audio of all submitted jobs, store the transcripts and return each output's status."""
    audio, model = (
        read_table(spark, data_dir, name) for name in ("audio_files", "speech_model")
    )
    return run_recognition(
        _read_submitted_jobs(spark, data_dir),
        audio,
        model,
        new_scratch_path(spark, "recognition"),
    )


def transcript_assembly_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble a timestamped transcript per completed task and write it as a text file to the job's output path."""
    segments, events = (
        read_table(spark, data_dir, name) for name in ("speech_segments", "task_events")
    )
    return store_transcripts(segments, events, new_scratch_path(spark, "transcripts"))


def transcription_resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan each task's remaining work after an interruption, reusing stored transcripts and completed chunks."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("task_events", "speech_segments", "transcript_files")
    )
    return speech.plan_resume(*tables)


def segment_episode_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute episode-relative segment timestamps from both nominal and measured chunk durations."""
    return speech.compute_episode_timestamps(
        read_table(spark, data_dir, "speech_segments")
    )


def segment_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive strictly increasing progress percentages for each attempt from its speech segments."""
    return speech.compute_attempt_progress(
        read_table(spark, data_dir, "speech_segments")
    )


def run_log_archive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest log requests in two chronological batches and return the log archive."""
    archive = LogArchive(spark, new_scratch_path(spark, "log-archive"))
    for requests in split_by_time(
        read_table(spark, data_dir, "log_requests"), "received_at", 2
    ):
        archive.add(requests)
    return archive.logs.read()


def run_log_problems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count warnings and errors in the archived logs by day and message pattern."""
    logs = run_logs.keep_last_per_path(
        run_logs.get_valid_logs(read_table(spark, data_dir, "log_requests"))
    )
    return run_logs.count_problem_patterns(logs)
