"""Parse batch files of transcription jobs and track the jobs' outcomes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    greatest,
    isnull,
    lit,
    nullif,
    posexplode,
    sort_array,
    struct,
    substring_index,
    try_divide,
    unix_seconds,
    when,
)

from castline.functions.arrays import prevent_inlining
from castline.functions.dates import (
    DAY_SECONDS,
    format_epoch_for_display,
    epoch_to_text,
    text_to_epoch,
    utc_date,
    valid_epoch,
)
from castline.functions.json_text import parse_untyped_array, typed_field
from castline.functions.uris import parse_uri, stored_path
from castline.operators.sizing import measure
from castline.operators.tasks import COMPLETE, FAILURE_STATUSES, QUEUED, STARTED
from castline.operators.transcripts import compute_fault_metrics, compute_file_totals
from castline.schemas import BATCH_JOB_FIELDS
from castline.sources.markers import FALLBACK_DAYS, MARKER_NAME, parse_marker_epoch

BATCH_FILE_NAME = "batch_job.json"
SUBMITTED = "submitted"
REJECTED = "rejected"
BAD_FILE = "bad_file"


def filter_batch_files(control_files: DataFrame) -> DataFrame:
    return control_files.filter(col("path").endswith(BATCH_FILE_NAME))


def parse_batch_jobs(files: DataFrame) -> DataFrame:
    """Parse batch files into one row per job, with its zero-based position, fields and outcome.

    A job missing its input or output is 'rejected'. A file that isn't a JSON array produces a single
    'bad_file' row at position -1. Fields of the wrong type are null.
    """
    passthrough_cols = [name for name in files.columns if name != "body"]
    is_unreadable = col("unreadable")
    has_uris = (col("input") != "") & (col("output") != "")
    return (
        files.select(
            *passthrough_cols,
            prevent_inlining(parse_untyped_array(col("body"), BATCH_JOB_FIELDS)).alias(
                "jobs"
            ),
        )
        .withColumn("unreadable", col("jobs").isNull())
        .select(
            *passthrough_cols,
            is_unreadable,
            posexplode(coalesce("jobs", array(lit(None)))).alias("place", "job"),
        )
        .select(
            *passthrough_cols,
            is_unreadable,
            when(is_unreadable, -1).otherwise(col("place")).alias("position"),
            *(
                typed_field(col("job"), name, sql_type).alias(name)
                for name, sql_type in BATCH_JOB_FIELDS.items()
            ),
        )
        .withColumn(
            "outcome",
            when(is_unreadable, BAD_FILE).when(has_uris, SUBMITTED).otherwise(REJECTED),
        )
        .drop("unreadable")
    )


def get_submitted_jobs(control_files: DataFrame) -> DataFrame:
    """Return the jobs that have both an input and an output, across all batch files."""
    return (
        parse_batch_jobs(filter_batch_files(control_files))
        .filter(col("outcome") == SUBMITTED)
        .drop("outcome")
    )


def _latest_listing(*fields: str) -> Column:
    return F.max(struct("written_at", "path", "position", *fields))


def parse_job_uris(jobs: DataFrame) -> DataFrame:
    """Parse each distinct input and output URI into its components. Only inputs may be web URLs."""
    uris = (
        jobs.select("input", "output")
        .unpivot([], ["input", "output"], "role", "uri")
        .distinct()
    )
    parsed = uris.withColumn(
        "parts",
        prevent_inlining(parse_uri(col("uri"), allow_web=col("role") == "input")),
    )
    return parsed.select(
        "role", "uri", col("parts").isNotNull().alias("valid"), "parts.*"
    )


def has_valid_uris() -> Column:
    return (
        parse_uri(col("input")).isNotNull()
        & parse_uri(col("output"), allow_web=False).isNotNull()
    )


def find_unfinished_jobs(jobs: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Return valid jobs that have no transcript yet, one row per output.

    reusable_path points to an existing transcript of the same audio, which can be copied instead of running the job.
    """
    stored_paths = transcripts.select(
        col("path").alias("stored_path"), lit(True).alias("done")
    )
    valid_jobs = measure(
        jobs.groupBy("input", "output")
        .agg(_latest_listing("input").alias("latest"), count("*").alias("listings"))
        .withColumn("valid", prevent_inlining(has_valid_uris()))
        .filter("valid")
        .withColumn("stored_path", stored_path(col("output")))
        .join(stored_paths, "stored_path", "left")
    )
    reusable_paths = (
        valid_jobs.frame.filter("done")
        .groupBy("input")
        .agg(F.min("stored_path").alias("reusable_path"))
    )
    return (
        valid_jobs.frame.filter(col("done").isNull())
        .groupBy("output")
        .agg(F.max("latest").alias("latest"), F.sum("listings").alias("listings"))
        .select(
            "output", "latest.input", col("latest.path").alias("batch_path"), "listings"
        )
        .join(valid_jobs.for_join(reusable_paths), "input", "left")
        .select("output", "input", "batch_path", "listings", "reusable_path")
    )


def extract_job_times(jobs: DataFrame) -> DataFrame:
    """Return each job's scrape and fetch epochs, formatted release date, and episode age at fetch time."""
    fetched_epoch = text_to_epoch(col("fetched_at"))
    return jobs.select(
        "path",
        "position",
        text_to_epoch(col("scraped_at")).alias("scraped_epoch"),
        fetched_epoch.alias("fetched_epoch"),
        format_epoch_for_display(col("release_date")).alias("released_text"),
        (fetched_epoch - valid_epoch(col("release_date"))).alias("age_seconds"),
    )


def summarize_folder_markers(
    control_files: DataFrame, fallback_days: int = FALLBACK_DAYS
) -> DataFrame:
    """Return each top-level folder's watermark and the number of distinct outputs released since then.

    The watermark is read from the folder's marker. If that is missing or invalid, it defaults to
    ``fallback_days`` before the latest file.
    """
    folder = substring_index("path", "/", 1)
    is_marker = col("path") == concat(folder, lit(f"/{MARKER_NAME}"))
    fallback_epoch = control_files.agg(
        unix_seconds(F.max("written_at")) - fallback_days * DAY_SECONDS
    ).scalar()
    watermarks = measure(
        control_files.groupBy(folder.alias("folder"))
        .agg(F.max(when(is_marker, parse_marker_epoch(col("body")))).alias("marked"))
        .select(
            "folder",
            coalesce("marked", fallback_epoch).alias("since"),
            isnull("marked").alias("used_fallback"),
        )
    )
    new_job_counts = (
        get_submitted_jobs(control_files)
        .withColumn("folder", folder)
        .join(watermarks.for_join(), "folder")
        .filter("release_date >= since")
        .groupBy("folder")
        .agg(count_distinct("output").alias("new_jobs"))
    )
    return (
        watermarks.frame.join(watermarks.for_join(new_job_counts), "folder", "left")
        .fillna(0, ["new_jobs"])
        .select(
            "folder",
            "since",
            epoch_to_text(col("since")).alias("since_text"),
            "used_fallback",
            "new_jobs",
        )
    )


def compute_job_funnel(
    jobs: DataFrame, events: DataFrame, transcripts: DataFrame
) -> DataFrame:
    """Count listed, queued, started, failed, completed and stored outputs by the date they were first listed."""
    status = col("status")
    stages = {
        "started": status == STARTED,
        "failed": status.isin(*FAILURE_STATUSES),
        "completed": status == COMPLETE,
    }
    task_stages = events.groupBy("task_id").agg(
        *(bool_or(condition).alias(name) for name, condition in stages.items())
    )
    queued_outputs = (
        events.filter(status == QUEUED)
        .select("task_id", col("output_uri").alias("output"))
        .distinct()
        .join(task_stages, "task_id")
        .groupBy("output")
        .agg(lit(True).alias("queued"), *(bool_or(name).alias(name) for name in stages))
    )
    return (
        jobs.groupBy("output")
        .agg(utc_date(F.min("written_at")).alias("listed_date"))
        .join(queued_outputs, "output", "left")
        .withColumn("path", stored_path(col("output")))
        .join(transcripts.select("path", lit(True).alias("stored")), "path", "left")
        .groupBy("listed_date")
        .agg(
            count("*").alias("listed"),
            *(count_if(name).alias(name) for name in ("queued", *stages, "stored")),
        )
    )


def with_latest_job(transcripts: DataFrame, jobs: DataFrame, *fields: str) -> DataFrame:
    """Add a ``job`` struct with ``fields`` from the latest job whose output matches the path, or null if none does."""
    latest_jobs = jobs.groupBy(stored_path(col("output")).alias("stored_path")).agg(
        _latest_listing(*fields).alias("job")
    )
    return transcripts.join(
        latest_jobs.withColumnRenamed("stored_path", "path"), "path", "left"
    )


def _coverage_ratio() -> Column:
    return try_divide("last_end_s", greatest("job.duration", lit(0)))


def compute_audio_coverage(transcripts: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return each transcript with the episode from its latest job and the fraction of the audio it covers."""
    return with_latest_job(
        compute_file_totals(transcripts),
        jobs,
        "episode_id",
        "episode_title",
        "duration",
    ).select(
        "path",
        col("job.episode_id").cast("string").alias("episode_id"),
        "job.episode_title",
        "job.duration",
        "segment_count",
        "last_end_s",
        _coverage_ratio().alias("coverage"),
    )


def check_transcripts(
    transcripts: DataFrame,
    jobs: DataFrame,
    min_coverage: float = 0.5,
    repeat_threshold: int = 5,
) -> DataFrame:
    """Return each transcript with its job, crash and retry metrics, a quality verdict and a reprocessing flag.

    The verdict is the first match among 'empty', 'restarted' (timestamps go backwards), 'cut_off' (low audio
    coverage), 'stuck' (the same text keeps repeating) and 'ok'. Only jobs with valid URIs can be reprocessed.
    """
    verdict = (
        when(col("last_end_s").isNull(), "empty")
        .when(col("restarts") > 0, "restarted")
        .when(_coverage_ratio() < min_coverage, "cut_off")
        .when(col("longest_repeat") >= repeat_threshold, "stuck")
        .otherwise("ok")
    )
    return (
        with_latest_job(
            compute_fault_metrics(transcripts.select("path", "body")),
            jobs,
            *BATCH_JOB_FIELDS,
        )
        .withColumns({"coverage": _coverage_ratio(), "verdict": verdict})
        .select(
            "path",
            "job.input",
            "job.output",
            "coverage",
            "restarts",
            "longest_repeat",
            "verdict",
            "job",
        )
        .withColumn("redo", (col("verdict") != "ok") & has_valid_uris())
    )


def with_episode(transcripts: DataFrame, jobs: DataFrame) -> DataFrame:
    """Return each transcript's path and written_at, plus its job, podcast_id and episode_id (null if unknown)."""
    fields = (
        "podcast_id",
        "episode_id",
        "episode_title",
        "release_date",
        "country",
        "borda_score",
    )
    id_cols = {
        "podcast_id": nullif("job.podcast_id", lit("")),
        "episode_id": col("job.episode_id").cast("string"),
    }
    return with_latest_job(
        transcripts.select("path", "written_at"), jobs, *fields
    ).withColumns(id_cols)


def summarize_episode_rankings(transcripts: DataFrame) -> DataFrame:
    """Aggregate ``with_episode`` output to one row per episode with its chart countries, best score and latest file."""
    latest = F.max(
        struct("written_at", "path", "job.episode_title", "job.release_date")
    )
    return transcripts.groupBy("podcast_id", "episode_id").agg(
        latest["episode_title"].alias("episode_title"),
        latest["release_date"].alias("release_date"),
        sort_array(collect_set("job.country")).alias("countries"),
        F.max("job.borda_score").alias("best_score"),
        count("*").alias("transcript_count"),
        latest["path"].alias("path"),
    )
