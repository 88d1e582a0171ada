"""Streaming progress feed for running transcriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

from castline.functions.arrays import prevent_inlining
from castline.functions.dates import DAY_SECONDS, plus_seconds
from castline.functions.progress import message_percent
from castline.operators.tasks import ATTEMPT_KEY, PROGRESS, filter_progress_increases
from castline.schemas import TASK_EVENTS
from castline.sources.merge_table import MergeOnReadTable
from castline.streaming.base import StreamJob

# Attempts last only minutes, so each batch is compared with just this window of the feed.
LOOKBACK_DAYS = 7

_PROGRESS_SCHEMA = "task_id string, attempt int, pct int, event_id bigint, ts timestamp, received_at timestamp"


def _filter_increases_by_arrival(readings: DataFrame) -> DataFrame:
    return filter_progress_increases(readings, ["received_at", "event_id", "ts"])


class ProgressFeed(StreamJob):
    """Appends a row whenever an attempt reports a higher percentage than any previously received.

    The same filter is reapplied across batches on read, so the result is exact even if files arrive out of
    order or an attempt reports progress again after the lookback window.
    """

    input_schema = TASK_EVENTS

    def __init__(self, spark: SparkSession, input_dir: str, output_dir: str) -> None:
        super().__init__(spark, input_dir, output_dir)
        self.feed = MergeOnReadTable(
            spark,
            f"{self.output_dir}/feed",
            _PROGRESS_SCHEMA,
            _filter_increases_by_arrival,
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(col("status") == PROGRESS)

    def _peaks_before(self, cutoff_micros: int) -> DataFrame:
        end_ts = timestamp_micros(lit(cutoff_micros))
        start_ts = plus_seconds(end_ts, -LOOKBACK_DAYS * DAY_SECONDS)
        recent_df = self.feed.unmerged().filter(
            (col("received_at") >= start_ts) & (col("received_at") < end_ts)
        )
        return recent_df.groupBy(*ATTEMPT_KEY).agg(F.max("pct").alias("peak"))

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        min_micros = batch_df.agg(F.min(unix_micros("received_at"))).first()[0]
        if min_micros is None:
            return
        pct_df = batch_df.withColumn(
            "pct", prevent_inlining(message_percent(col("message")))
        ).dropna(subset="pct")
        increases_df = _filter_increases_by_arrival(pct_df).join(
            self._peaks_before(min_micros), list(ATTEMPT_KEY), "left"
        )
        self.feed.upsert(increases_df.filter("pct > coalesce(peak, -1)"), batch_id)

    def result(self) -> DataFrame:
        return self.feed.read().drop("received_at")
