"""Deduplicate at-least-once task events into exactly one result per output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, lit, struct, when

from castline.operators.tasks import COMPLETE, EVENT_ORDER, QUEUED, queued_job
from castline.schemas import TASK_EVENTS
from castline.scratch import materialize
from castline.sources.merge_table import MergeOnReadTable
from castline.streaming.base import StreamJob

_RESULTS_SCHEMA = (
    "output_uri string, task_id string, batch_id bigint, input_uri string, "
    "last struct<ts timestamp, event_id bigint>, completions bigint"
)


def _get_latest_revision(rows: DataFrame) -> DataFrame:
    revision = F.max(struct("batch_id", "input_uri", "last", "completions")).alias(
        "latest"
    )
    return (
        rows.groupBy("output_uri", "task_id")
        .agg(revision)
        .select("output_uri", "task_id", "latest.*")
    )


class OutputResults(StreamJob):
    """Upsert one row per (output_uri, task_id) for the tasks in each batch, without reading stored rows.

    Spark's state store tracks seen events and per-task aggregates, and each batch looks up only its own keys. As a
    result, replays are idempotent, a completion may arrive before its 'queued' event, and a late 'queued' event with an
    earlier timestamp reassigns the task's completions from one output to another.
    """

    input_schema = TASK_EVENTS

    def __init__(self, spark: SparkSession, input_dir: str, output_dir: str) -> None:
        super().__init__(spark, input_dir, output_dir)
        self._results = MergeOnReadTable(
            spark, f"{self.output_dir}/results", _RESULTS_SCHEMA, _get_latest_revision
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        completion = when(col("status") == COMPLETE, struct(*EVENT_ORDER))
        return (
            stream_df.filter(col("status").isin(QUEUED, COMPLETE))
            .dropDuplicates(["event_id"])
            .groupBy("task_id")
            .agg(
                F.min(queued_job()).alias("job"),
                collect_set(queued_job()["output_uri"]).alias("outputs"),
                F.max(completion).alias("last"),
                count(completion).alias("completions"),
            )
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Materializing commits the batch's streaming state, which is required even if the table already has this batch.
        completed_df = (
            materialize(batch_df)
            .filter("completions > 0")
            .withColumn("output_uri", explode("outputs"))
        )
        revision_columns = {
            "batch_id": lit(batch_id).cast("bigint"),
            "input_uri": col("job.input_uri"),
            "completions": when(
                col("output_uri") == col("job.output_uri"), col("completions")
            ).otherwise(0),
        }
        self._results.upsert(completed_df.withColumns(revision_columns), batch_id)

    def result(self) -> DataFrame:
        """Return the latest completion and the completion count per output_uri, across all tasks queued for it."""
        latest_completion = F.max(struct("last.*", "task_id", "input_uri")).alias(
            "last"
        )
        return (
            self._results.read()
            .filter("completions > 0")
            .groupBy("output_uri")
            .agg(latest_completion, F.sum("completions").alias("completions"))
            .selectExpr(
                "output_uri",
                "last.task_id",
                "last.input_uri",
                "last.ts AS completed_at",
                "completions",
            )
        )
