"""Task outcomes and load metrics derived from transcription queue events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    percentile_approx,
    sequence,
    struct,
    timestamp_seconds,
    unix_micros,
    when,
)

from castline.functions.dates import MICROS, seconds_between, time_bucket, utc_date
from castline.operators.ordered import in_order, min_before, sum_before
from castline.operators.sizing import on_all_cores

QUEUED = "queued"
STARTED = "started"
PROGRESS = "progress"
COMPLETE = "complete"
FAILED, TIMED_OUT = "failed", "timed_out"
FAILURE_STATUSES = (FAILED, TIMED_OUT)
TERMINAL_STATUSES = (COMPLETE, *FAILURE_STATUSES)

ATTEMPT_KEY = ("task_id", "attempt")
EVENT_ORDER = ("ts", "event_id")

# Queue limits.
MAX_RETRIES = 3
TIME_LIMIT_SECONDS = 600
MAX_WORKERS = 5

PERCENTILE_ACCURACY = 10_000

_MINUTES_PER_DAY = 1440


def first_event_time(*statuses: str) -> Column:
    """Return an aggregate expression for the earliest ts among events with the given statuses."""
    return F.min(when(col("status").isin(*statuses), col("ts")))


def queued_job() -> Column:
    """Return a struct of a 'queued' event's sort keys and job URIs. The minimum per task identifies its job."""
    return when(
        col("status") == QUEUED, struct(*EVENT_ORDER, "input_uri", "output_uri")
    )


def summarize_task_outcomes(events: DataFrame) -> DataFrame:
    """Return each task's output_uri, latest completion time (if any) and whether its retries are exhausted."""
    status = col("status")
    return events.groupBy("task_id").agg(
        F.min(queued_job())["output_uri"].alias("output_uri"),
        F.max(when(status == COMPLETE, col("ts"))).alias("completed_at"),
        bool_or(status.isin(*FAILURE_STATUSES) & (col("attempt") >= MAX_RETRIES)).alias(
            "is_exhausted"
        ),
    )


def filter_progress_increases(
    progress_updates: DataFrame, order_cols: Sequence[str]
) -> DataFrame:
    """Keep the updates whose ``pct`` exceeds that of every earlier update for the same task and attempt.

    Only the first update at each percentage can be an increase, and it qualifies if it precedes the first
    update at every higher percentage. The window therefore processes at most 101 rows per attempt.
    """
    pct_desc_window = Window.partitionBy(*ATTEMPT_KEY).orderBy(desc("pct"))
    return (
        progress_updates.groupBy(*ATTEMPT_KEY, "pct")
        .agg(F.min(struct(*order_cols)).alias("first"))
        .withColumn("earliest", F.min("first").over(pct_desc_window))
        .filter(col("first") == col("earliest"))
        .select(*ATTEMPT_KEY, "pct", "first.*")
    )


def _build_minute_spine(events: DataFrame) -> DataFrame:
    """Generate one row per minute from the first event to the last, parallelized by day."""
    minute = time_bucket(col("ts"), 60)
    bounds = events.agg(F.min(minute).alias("first"), F.max(minute).alias("last"))
    days = bounds.select(
        "last", explode(sequence("first", "last", lit(_MINUTES_PER_DAY))).alias("start")
    )
    day_end = least("last", col("start") + (_MINUTES_PER_DAY - 1))
    return on_all_cores(days).select(
        explode(sequence("start", day_end)).alias("minute")
    )


def compute_backlog_by_minute(
    events: DataFrame, max_workers: int = MAX_WORKERS
) -> DataFrame:
    """Compute the queue depth, oldest waiting task's enqueue time and desired worker count for every minute.

    Enqueues and dequeues are aggregated per minute and accumulated in reverse time order. Queue depth is
    the number of later dequeues minus the number of later enqueues. The earliest enqueue time among
    tasks dequeued later then belongs to the oldest waiting task.
    """

    def ceil_to_minute(timestamp_col: str) -> Column:
        return floor((unix_micros(timestamp_col) - 1) / (60 * MICROS)) + 1

    open_end_sentinel = lit(2**62)
    wait_intervals = (
        events.groupBy("task_id")
        .agg(
            first_event_time(QUEUED).alias("since"),
            F.min(when(col("status") != QUEUED, col("ts"))).alias("until"),
        )
        .select(
            "since",
            ceil_to_minute("since").alias("enters"),
            coalesce(ceil_to_minute("until"), open_end_sentinel).alias("leaves"),
        )
        .filter(col("enters") < col("leaves"))
    )
    is_dequeue = col("move") == "leaves"
    deltas = wait_intervals.unpivot(
        "since", ["enters", "leaves"], "move", "minute"
    ).select(
        "minute",
        when(is_dequeue, 1).otherwise(-1).alias("leaving"),
        when(is_dequeue, col("since")).alias("since"),
    )
    minute_deltas = (
        deltas.unionByName(
            _build_minute_spine(events).withColumn("reported", lit(True)),
            allowMissingColumns=True,
        )
        .groupBy("minute")
        .agg(
            F.sum("leaving").alias("leaving"),
            F.min("since").alias("since"),
            bool_or("reported").alias("reported"),
        )
    )
    backlog = in_order(minute_deltas, [], [desc("minute")]).with_running(
        waiting=sum_before(col("leaving")), oldest=min_before(col("since"))
    )
    return backlog.rows.filter("reported").select(
        timestamp_seconds(col("minute") * 60).alias("minute_ts"),
        "waiting",
        when(col("waiting") > 0, col("oldest")).alias("oldest_queued_at"),
        least("waiting", lit(max_workers)).cast("int").alias("workers_wanted"),
    )


def compute_duration_percentiles(events: DataFrame) -> DataFrame:
    """Compute the daily count, maximum and approximate percentiles of queue wait and run times, in seconds."""
    start = col("start")
    # A task waits only once, before attempt 0, regardless of the attempt number on its 'queued' events.
    attempt = (
        when(col("status") == QUEUED, 0).otherwise(col("attempt")).alias("attempt")
    )
    durations = (
        events.filter(col("status") != PROGRESS)
        .groupBy("task_id", attempt)
        .agg(
            first_event_time(QUEUED).alias("queued"),
            first_event_time(STARTED).alias("start"),
            first_event_time(*TERMINAL_STATUSES).alias("end"),
        )
        .select(
            utc_date(start).alias("start_date"),
            seconds_between(col("queued"), start).alias("wait"),
            seconds_between(start, col("end")).alias("run"),
        )
        .unpivot("start_date", ["wait", "run"], "measure", "seconds")
        .filter(col("seconds") >= 0)
    )
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = percentile_approx(
        "seconds", list(percentiles.values()), PERCENTILE_ACCURACY
    )
    return durations.groupBy("start_date", "measure").agg(
        count("*").alias("value_count"),
        F.max("seconds").alias("max_s"),
        *(estimates[index].alias(name) for index, name in enumerate(percentiles)),
    )
