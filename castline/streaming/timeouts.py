"""Detect transcription runs that exceed their time limit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, explode, lit, sequence

from castline.functions.dates import plus_seconds, time_bucket, utc_date
from castline.operators.tasks import (
    ATTEMPT_KEY,
    TERMINAL_STATUSES,
    STARTED,
    TIME_LIMIT_SECONDS,
)
from castline.schemas import TASK_EVENTS
from castline.sources.merge_table import MergeOnReadTable
from castline.streaming.base import StreamJob, collect_distinct_dates

_END_EVENTS_SCHEMA = "day date, task_id string, attempt int, slot bigint, first_ts timestamp, last_ts timestamp"
_RUNS_SCHEMA = "day date, event_id bigint, task_id string, attempt int, started_at timestamp, deadline timestamp, ended boolean"
_RUN_KEY = ("event_id", *ATTEMPT_KEY, "started_at", "deadline")


def _merge_end_events(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day", *ATTEMPT_KEY, "slot").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    )


def _merge_runs(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day", *_RUN_KEY).agg(bool_or("ended").alias("ended"))


def _get_max_event_time(rows: DataFrame) -> DataFrame:
    return rows.agg(F.max("ts").alias("ts"))


class TimeoutWatch(StreamJob):
    """Flag runs that have no end event by their deadline, once the maximum event time has passed that deadline.

    This detects unresponsive workers, and a late-arriving end event within the deadline clears the flag.
    End events are stored as min and max timestamps per time bucket, with the time limit as the bucket width.
    A run overlaps two buckets: it ended in time if the first bucket's max is at or after its start, or the
    second bucket's min is at or before its deadline. This avoids a pairwise join of start and end events.

    Each batch reads only the date partitions within the time limit of its events, and writes only the runs
    that it opens or closes.
    """

    input_schema = TASK_EVENTS

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str,
        limit_seconds: int = TIME_LIMIT_SECONDS,
    ) -> None:
        super().__init__(spark, input_dir, output_dir)
        self._limit = limit_seconds
        self._clock = MergeOnReadTable(
            spark, f"{self.output_dir}/clock", "ts timestamp", _get_max_event_time
        )
        self._endings = MergeOnReadTable(
            spark,
            f"{self.output_dir}/endings",
            _END_EVENTS_SCHEMA,
            _merge_end_events,
            by_day="day",
        )
        self._runs = MergeOnReadTable(
            spark, f"{self.output_dir}/runs", _RUNS_SCHEMA, _merge_runs, by_day="day"
        )

    def _with_ended(self, runs_df: DataFrame, end_events_df: DataFrame) -> DataFrame:
        buckets = array(
            *(
                time_bucket(col(name), self._limit)
                for name in ("started_at", "deadline")
            )
        )
        ended_in_time = (col("last_ts") >= col("started_at")) & (
            col("first_ts") <= col("deadline")
        )
        joined_df = runs_df.withColumn("slot", explode(buckets)).join(
            end_events_df.drop("day"), [*ATTEMPT_KEY, "slot"], "left"
        )
        return joined_df.groupBy(runs_df.columns).agg(
            bool_or(ended_in_time.eqNullSafe(True)).alias("ended")
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        ts, status = col("ts"), col("status")
        events_df = batch_df.filter(
            status.isin(STARTED, *TERMINAL_STATUSES)
        ).withColumn("day", utc_date(ts))
        end_event_columns = {
            "slot": time_bucket(ts, self._limit),
            "first_ts": ts,
            "last_ts": ts,
        }
        self._endings.upsert(
            events_df.filter(status != STARTED).withColumns(end_event_columns), batch_id
        )

        date_range = sequence(
            *(
                utc_date(plus_seconds(ts, seconds))
                for seconds in (-self._limit, self._limit)
            )
        )
        dates = collect_distinct_dates(events_df, explode(date_range))
        run_columns = {
            "started_at": ts,
            "deadline": plus_seconds(ts, self._limit),
            "is_new": lit(True),
        }
        open_runs_df = (
            self._runs.read(dates)
            .filter("NOT ended")
            .select("day", *_RUN_KEY, lit(False).alias("is_new"))
        )
        runs_df = (
            events_df.filter(status == STARTED)
            .withColumns(run_columns)
            .select(open_runs_df.columns)
            .union(open_runs_df)
        )
        self._runs.upsert(
            self._with_ended(runs_df, self._endings.unmerged(dates)).filter(
                "is_new != ended"
            ),
            batch_id,
        )
        self._clock.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        max_event_time = _get_max_event_time(self._clock.unmerged()).scalar()
        return (
            self._runs.read()
            .filter(~col("ended") & (col("deadline") < max_event_time))
            .select(*_RUN_KEY)
        )
