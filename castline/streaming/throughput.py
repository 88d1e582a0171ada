"""Aggregate queue activity over tumbling event-time windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, timestamp_seconds

from castline.functions.dates import plus_seconds, time_bucket, utc_date
from castline.operators.tasks import COMPLETE, FAILED, QUEUED, STARTED, TIMED_OUT
from castline.schemas import TASK_EVENTS
from castline.scratch import materialize
from castline.sources.merge_table import MergeOnReadTable, all_rows
from castline.streaming.base import StreamJob, collect_distinct_dates

WINDOW_SECONDS = 600
LATE_AFTER_SECONDS = 600

_STATUS_BY_COUNTER = {
    "queued": QUEUED,
    "started": STARTED,
    "completed": COMPLETE,
    "failed": FAILED,
    "timed_out": TIMED_OUT,
}
_COUNTER_COLUMNS = (*_STATUS_BY_COUNTER, "timely_events", "late_events")
_ACTIVITY_SCHEMA = "window_start timestamp, task_id string, " + ", ".join(
    f"{name} bigint" for name in _COUNTER_COLUMNS
)


def _sum_counters(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start", "task_id").agg(
        *(F.sum(name).alias(name) for name in _COUNTER_COLUMNS)
    )


class QueueThroughput(StreamJob):
    """Count events per window and route late-arriving events to a separate table.

    Lateness depends on the event's own timestamps, not on its batch. Duplicates share an event date, so each batch
    is deduplicated only against the stored event IDs for its own dates, regardless of age. Counters are stored per
    window and task, so the active task count stays exact when a window is updated.
    """

    input_schema = TASK_EVENTS

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        window_seconds: int = WINDOW_SECONDS,
        late_after_seconds: int = LATE_AFTER_SECONDS,
    ) -> None:
        super().__init__(spark, input_dir, output_dir)
        self._window_seconds = window_seconds
        self._late_after_seconds = late_after_seconds
        self._seen = MergeOnReadTable(
            spark,
            f"{self.output_dir}/seen",
            "day date, event_id bigint",
            all_rows,
            by_day="day",
        )
        self._activity = MergeOnReadTable(
            spark, f"{self.output_dir}/activity", _ACTIVITY_SCHEMA, _sum_counters
        )
        self._late = MergeOnReadTable(
            spark, f"{self.output_dir}/late_events", TASK_EVENTS, all_rows
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        event_date = utc_date(col("ts"))
        seen_df = self._seen.unmerged(collect_distinct_dates(batch_df, event_date))
        new_events_df = materialize(
            batch_df.dropDuplicates(["event_id"]).join(seen_df, "event_id", "left_anti")
        )
        is_late = col("received_at") > plus_seconds(col("ts"), self._late_after_seconds)
        counter_conditions = {
            name: ~is_late & (col("status") == status)
            for name, status in _STATUS_BY_COUNTER.items()
        }
        counter_conditions |= {"timely_events": ~is_late, "late_events": is_late}
        window_start = timestamp_seconds(
            time_bucket(col("ts"), self._window_seconds) * self._window_seconds
        )
        activity_df = new_events_df.select(
            window_start.alias("window_start"),
            "task_id",
            *(
                condition.cast("bigint").alias(name)
                for name, condition in counter_conditions.items()
            ),
        )
        self._late.upsert(new_events_df.filter(is_late), batch_id)
        self._activity.upsert(activity_df, batch_id)
        # Mark events as seen last, so a replay does not drop them as duplicates before the other tables are written.
        self._seen.upsert(new_events_df.withColumn("day", event_date), batch_id)

    def late_events(self) -> DataFrame:
        return self._late.read()

    def result(self) -> DataFrame:
        return (
            self._activity.read()
            .groupBy("window_start")
            .agg(
                *(F.sum(name).alias(name) for name in _STATUS_BY_COUNTER),
                count_if(col("timely_events") > 0).alias("active_tasks"),
                F.sum("late_events").alias("late_events"),
            )
        )
