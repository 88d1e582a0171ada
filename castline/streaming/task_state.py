"""Track the current state of each transcription task and the retry schedule for failed attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct, when

from castline.functions.dates import plus_seconds
from castline.functions.progress import RETRY_BASE_SECONDS, retry_delay
from castline.operators.tasks import (
    ATTEMPT_KEY,
    COMPLETE,
    EVENT_ORDER,
    FAILURE_STATUSES,
    MAX_RETRIES,
    STARTED,
)
from castline.schemas import TASK_EVENTS
from castline.sources.merge_table import MergeOnReadTable
from castline.streaming.base import StreamJob

_EVENT_TYPE = "struct<ts timestamp, event_id bigint, status string, attempt int>"
_TASKS_SCHEMA = f"task_id string, completion {_EVENT_TYPE}, latest {_EVENT_TYPE}, first_ts timestamp, retries int"
_ATTEMPTS_SCHEMA = (
    f"task_id string, attempt int, failure {_EVENT_TYPE}, restarted_at timestamp"
)
_EVENT_FIELDS = (*EVENT_ORDER, "status", "attempt")


def _merge_tasks(rows: DataFrame) -> DataFrame:
    return rows.groupBy("task_id").agg(
        F.min("completion").alias("completion"),
        F.max("latest").alias("latest"),
        F.min("first_ts").alias("first_ts"),
        F.max("retries").alias("retries"),
    )


class TaskStates(StreamJob):
    """Maintain one row per task, taking its state from the first completion, if any, or else the latest event."""

    input_schema = TASK_EVENTS

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        max_retries: int = MAX_RETRIES,
    ) -> None:
        super().__init__(spark, input_dir, output_dir)
        self._max_retries = max_retries
        self._tasks = MergeOnReadTable(
            spark, f"{self.output_dir}/tasks", _TASKS_SCHEMA, _merge_tasks
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        event = struct(*_EVENT_FIELDS)
        updates_df = batch_df.select(
            "task_id",
            when(col("status") == COMPLETE, event).alias("completion"),
            event.alias("latest"),
            col("ts").alias("first_ts"),
            col("attempt").alias("retries"),
        )
        self._tasks.upsert(updates_df, batch_id)

    def result(self) -> DataFrame:
        state_event = coalesce("completion", "latest")
        retries_exhausted = state_event["status"].isin(*FAILURE_STATUSES) & (
            state_event["attempt"] >= self._max_retries
        )
        return self._tasks.read().select(
            "task_id",
            state_event["status"].alias("state"),
            state_event["ts"].alias("state_ts"),
            "first_ts",
            "retries",
            (col("completion").isNotNull() | retries_exhausted).alias("is_terminal"),
        )


def _merge_attempts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*ATTEMPT_KEY).agg(
        *(F.min(name).alias(name) for name in ("failure", "restarted_at"))
    )


class RetrySchedule(StreamJob):
    """Maintain one row per failed attempt with its retry's due time (exponential backoff) and actual start time."""

    input_schema = TASK_EVENTS

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        max_retries: int = MAX_RETRIES,
        base_seconds: int = RETRY_BASE_SECONDS,
    ) -> None:
        super().__init__(spark, input_dir, output_dir)
        self._max_retries = max_retries
        self._base_seconds = base_seconds
        self._attempts = MergeOnReadTable(
            spark, f"{self.output_dir}/schedule", _ATTEMPTS_SCHEMA, _merge_attempts
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Key each retry's start event by the previous attempt, so it can arrive before that attempt's failure."""
        is_failure = col("status").isin(*FAILURE_STATUSES)
        is_retry = (col("status") == STARTED) & (col("attempt") > 0)
        return stream_df.filter(is_failure | is_retry).select(
            "task_id",
            (col("attempt") - is_retry.cast("int")).alias("attempt"),
            when(is_failure, struct(*_EVENT_FIELDS)).alias("failure"),
            when(is_retry, col("ts")).alias("restarted_at"),
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._attempts.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        is_permanent = col("attempt") >= self._max_retries
        due_at = plus_seconds(
            col("failure.ts"), retry_delay(col("attempt"), self._base_seconds)
        )
        failed_df = self._attempts.read().dropna(subset="failure")
        return failed_df.select(
            *ATTEMPT_KEY,
            col("failure.status").alias("cause"),
            col("failure.ts").alias("failed_at"),
            when(~is_permanent, due_at).alias("due_at"),
            is_permanent.alias("permanent"),
            "restarted_at",
        )
