"""Speech recognition job: transcribes the downloaded audio of submitted jobs and stores the transcripts.

Audio is processed in chunks to bound the processing time per row; Spark retries failed tasks.
Audio referenced by multiple jobs is transcribed only once. Jobs with missing or corrupt audio are retried in later runs
until their retries are exhausted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    max_by,
    struct,
    when,
)

from castline.functions.uris import stored_path
from castline.operators.acoustics import AcousticModel, split_into_chunks
from castline.operators.job_lists import has_valid_uris
from castline.operators.ordered import top_n_per_group
from castline.operators.sizing import measure, on_all_cores
from castline.operators.speech import CHUNK_SECONDS, build_transcript_bodies
from castline.operators.tasks import COMPLETE, FAILED, MAX_RETRIES
from castline.operators.unions import union_all
from castline.scratch import materialize
from castline.sources.files import WRITTEN, store_files, with_existence
from castline.sources.locations import require_reachable
from castline.sources.merge_table import MergeOnReadTable
from castline.sources.tables import overwrite_table
from castline.validation import require_columns, require_bool, require_positive_int

SKIPPED = "skipped"
INVALID_URI = "invalid_uri"
GIVEN_UP = "given_up"

_REPORT_COLUMNS = [
    "output",
    "input",
    "status",
    "retries",
    "chunk_count",
    "audio_seconds",
    "line_count",
    "error",
]


def transcribe(
    audio_files: DataFrame, model: AcousticModel, chunk_seconds: int = CHUNK_SECONDS
) -> DataFrame:
    """Transcribe each audio file into a row of uri, error, chunk_count, audio_seconds, line_count and body."""
    require_positive_int("chunk_seconds", chunk_seconds)
    chunks = materialize(split_into_chunks(audio_files, chunk_seconds))
    segments = model.segments(chunks).withColumns(
        {"task_id": col("uri"), "attempt": lit(0)}
    )
    audio_seconds = F.sum(length("samples") / col("rate")).alias("audio_seconds")
    return (
        chunks.groupBy("uri", "error")
        .agg(count("samples").alias("chunk_count"), audio_seconds)
        .join(
            build_transcript_bodies(segments, chunk_seconds).withColumnRenamed(
                "task_id", "uri"
            ),
            "uri",
            "left",
        )
        .fillna({"audio_seconds": 0, "line_count": 0, "body": ""})
    )


def _sum_retries(rows: DataFrame) -> DataFrame:
    return rows.groupBy("output", "input").agg(F.sum("retries").alias("retries"))


def _write_transcripts(transcripts: DataFrame, transcripts_dir: str) -> DataFrame:
    """Write the first output's transcript for each path, and set an error on rows whose transcript wasn't written."""
    deduplicated = top_n_per_group(
        transcripts.filter("error IS NULL"), ["path"], ["output"], 1
    )
    write_results = measure(
        store_files(
            deduplicated.selectExpr("path", "input AS stored_input", "body"),
            transcripts_dir,
        )
    )
    outcome = col("outcome")
    write_error = when(outcome != WRITTEN, outcome).when(
        col("input") != col("stored_input"), "path_taken"
    )
    results = transcripts.drop("body").join(write_results.for_join(), "path", "left")
    return results.withColumn("error", coalesce("error", write_error))


def run_recognition(
    jobs: DataFrame,
    audio_files: DataFrame,
    model: DataFrame,
    output_dir: str,
    chunk_seconds: int = CHUNK_SECONDS,
    max_retries: int = MAX_RETRIES,
    overwrite: bool = False,
) -> DataFrame:
    """Transcribe each job's input and write the transcript under ``files`` at its output URI's storage unit and key.

    Without ``overwrite``, existing transcripts are skipped, so an interrupted run can be resumed by rerunning it. Jobs
    are deduplicated by output, keeping the last one listed. A failed job never blocks the others. Returns the written
    ``report`` table, with one row per output.
    """
    require_columns(jobs, ("path", "position", "input", "output"))
    require_bool("overwrite", overwrite)
    spark = jobs.sparkSession
    transcripts_dir = f"{output_dir}/files"
    require_reachable(spark, transcripts_dir)
    failures = MergeOnReadTable(
        spark,
        f"{output_dir}/failures",
        "output string, input string, retries bigint",
        _sum_retries,
    )
    precheck_status = (
        when(~has_valid_uris(), INVALID_URI)
        .when(col("exists") & (not overwrite), SKIPPED)
        .when(col("retries") > max_retries, GIVEN_UP)
    )
    outputs = measure(
        jobs.groupBy("output")
        .agg(max_by("input", struct("path", "position")).alias("input"))
        .join(failures.read(), ["output", "input"], "left")
        .withColumns(
            {"retries": coalesce("retries", lit(0)), "path": stored_path(col("output"))}
        )
        .transform(on_all_cores)
        .transform(with_existence, transcripts_dir)
        .withColumn("status", precheck_status)
    )
    pending_jobs = outputs.frame.filter("status IS NULL").withColumn(
        "uri", col("input")
    )
    pending_audio = audio_files.join(
        outputs.for_join(pending_jobs.select("uri").distinct()), "uri", "left_semi"
    )
    transcripts = measure(
        transcribe(pending_audio, AcousticModel(model), chunk_seconds)
    )
    job_transcripts = pending_jobs.join(transcripts.for_join(), "uri", "left")
    error = when(col("body").isNull(), "no_audio").otherwise(col("error"))
    status = when(col("error").isNull(), COMPLETE).otherwise(FAILED)
    attempted_jobs = _write_transcripts(
        job_transcripts.withColumn("error", error), transcripts_dir
    ).withColumn("status", status)

    all_results = union_all(
        [attempted_jobs, outputs.frame.filter("status IS NOT NULL")]
    ).select(_REPORT_COLUMNS)
    report = overwrite_table(all_results, f"{output_dir}/report")
    failures.upsert(
        report.filter(col("status") == FAILED).withColumn("retries", lit(1))
    )
    return report
