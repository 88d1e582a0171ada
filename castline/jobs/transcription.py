"""Submit jobs to the transcription queue and store the resulting transcripts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    desc,
    format_string,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from castline.functions.json_text import to_json_with_nulls
from castline.functions.uris import parse_uri, stored_path
from castline.operators.job_lists import (
    BATCH_FILE_NAME,
    SUBMITTED,
    filter_batch_files,
    check_transcripts,
    parse_batch_jobs,
)
from castline.operators.ordered import top_n_per_group
from castline.operators.speech import CHUNK_SECONDS, assemble_transcripts
from castline.operators.unions import union_all
from castline.schemas import BATCH_JOB_FIELDS
from castline.scratch import materialize
from castline.sources.files import (
    WRITTEN,
    collect_json_array,
    load_files,
    read_files,
    store_files,
    write_files,
)
from castline.sources.locations import require_reachable
from castline.sources.merge_table import MergeOnReadTable, distinct_rows
from castline.sources.tables import overwrite_table
from castline.validation import require_positive_int

_LISTING_SCHEMA = "path string, position int"
QUEUED_JOBS_SCHEMA = ", ".join(
    [
        _LISTING_SCHEMA,
        *(f"{name} {sql_type}" for name, sql_type in BATCH_JOB_FIELDS.items()),
    ]
)
REJECTED_JOBS_SCHEMA = f"{_LISTING_SCHEMA}, input string, output string, outcome string"


class JobQueue:
    """Tracks submitted jobs in ``queue`` and rejected jobs in ``report``. Resubmitting a file is idempotent."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.queue = MergeOnReadTable(
            spark, f"{path}/queue", QUEUED_JOBS_SCHEMA, distinct_rows
        )
        self.report = MergeOnReadTable(
            spark, f"{path}/report", REJECTED_JOBS_SCHEMA, distinct_rows
        )

    def submit(self, files: DataFrame) -> None:
        """Enqueue the valid jobs from the batch files. Invalid jobs or files do not block the rest."""
        jobs = parse_batch_jobs(files)
        self.queue.upsert(jobs.filter(col("outcome") == SUBMITTED))
        self.report.upsert(jobs.filter(col("outcome") != SUBMITTED))

    def outcomes(self) -> DataFrame:
        """Return the submission outcome of every job and every invalid file."""
        rejected = self.report.read()
        return (
            self.queue.read()
            .withColumn("outcome", lit(SUBMITTED))
            .select(rejected.columns)
            .union(rejected)
        )


def _read_batches(spark: SparkSession, path: str) -> DataFrame:
    name_pattern = "*" if path.endswith(".json") else f"*{BATCH_FILE_NAME}"
    return read_files(spark, path, name_pattern, relative=False, with_empty=True)


def run_submit(
    spark: SparkSession,
    queue_dir: str,
    batch_paths: Sequence[str] = (),
    input_uri: str | None = None,
    output_uri: str | None = None,
    file_format: str = "files",
) -> DataFrame:
    """Submit batch files, directories of batch files, or a single job, and return the queue's outcomes."""
    if bool(batch_paths) == bool(input_uri or output_uri) or bool(input_uri) != bool(
        output_uri
    ):
        raise ValueError("Give either batch files, or one input and one output")
    if not batch_paths:
        job = struct(lit(input_uri).alias("input"), lit(output_uri).alias("output"))
        files = [
            spark.range(1).select(
                lit("").alias("path"), to_json_with_nulls(array(job)).alias("body")
            )
        ]
    elif file_format == "files":
        files = [_read_batches(spark, path) for path in batch_paths]
    else:
        files = [
            filter_batch_files(load_files(spark, path, file_format))
            for path in batch_paths
        ]
    queue = JobQueue(spark, queue_dir)
    queue.submit(union_all(df.select("path", "body") for df in files))
    return queue.outcomes()


def store_transcripts(
    segments: DataFrame,
    events: DataFrame,
    output_dir: str,
    chunk_seconds: float = CHUNK_SECONDS,
) -> DataFrame:
    """Assemble transcripts for completed tasks and write them under ``files`` by output URI unit and key.

    Tasks whose output cannot be written are listed in ``unstored``. If several tasks share an output path, the
    most recently completed one is written. Returns all assembled transcripts.
    """
    require_reachable(segments.sparkSession, output_dir)
    transcripts = materialize(assemble_transcripts(segments, events, chunk_seconds))
    uri = col("output_uri")
    uri_error = when(uri.isNull(), "no_output").when(
        parse_uri(uri, allow_web=False).isNull(), "invalid_uri"
    )
    validated = transcripts.withColumns(
        {"problem": uri_error, "path": stored_path(uri)}
    )
    latest = top_n_per_group(
        validated.filter("problem IS NULL"),
        ["path"],
        [desc("completed_at"), "task_id"],
        1,
    )
    write_results = store_files(
        latest.select("task_id", uri, "path", "body"), f"{output_dir}/files"
    )
    failed_writes = write_results.filter(col("outcome") != WRITTEN).select(
        "task_id", "output_uri", "outcome"
    )
    invalid = validated.filter("problem IS NOT NULL").select("task_id", uri, "problem")
    overwrite_table(invalid.union(failed_writes), f"{output_dir}/unstored")
    return transcripts.drop("completed_at")


def run_redo_check(
    transcripts: DataFrame, jobs: DataFrame, output_dir: str, jobs_per_file: int = 1000
) -> tuple[DataFrame, str]:
    """Write transcript validation results to ``report`` and create batch files to resubmit the failures.

    Returns the report and the batch directory. Each run uses its own directory so that jobs from an earlier
    check are not submitted by mistake. The transcripts are not modified.
    """
    require_positive_int("jobs_per_file", jobs_per_file)
    batch_dir = f"{output_dir}/batches/{datetime.now(UTC):%Y-%m-%d--%H-%M-%S-%f}"
    require_reachable(transcripts.sparkSession, batch_dir)
    validated = materialize(check_transcripts(transcripts, jobs))
    retry_jobs = validated.filter("redo").select(
        "path", *(f"job.{name}" for name in BATCH_JOB_FIELDS)
    )
    bucket = pmod(xxhash64("path"), 1 + retry_jobs.count() // jobs_per_file).alias(
        "part"
    )
    batches = retry_jobs.groupBy(bucket).agg(
        collect_json_array(struct(*BATCH_JOB_FIELDS), ["path"]).alias("body")
    )
    write_files(
        batches.withColumn("path", format_string(f"part=%d/{BATCH_FILE_NAME}", "part")),
        batch_dir,
    )
    return overwrite_table(validated.drop("job"), f"{output_dir}/report"), batch_dir
