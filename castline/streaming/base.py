"""Base class for streaming jobs with a file source, checkpointing and idempotent micro-batches."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

MAX_BATCH_BYTES = 64 * 1024**3


def collect_distinct_dates(df: DataFrame, date_col: Column) -> list[str]:
    """Collect the distinct dates to the driver. The result size depends on the date range, not the row count."""
    return [
        value
        for (value,) in df.select(date_col.alias("day"))
        .selectExpr("string(day)")
        .distinct()
        .collect()
    ]


class StreamJob(ABC):
    """Streams Parquet files from ``input_dir`` and incrementally updates tables under ``output_dir``.

    The checkpoint is also stored in ``output_dir``. On restart, Spark replays the uncommitted batch with
    the same ID. Every write is keyed by that ID, so no data is lost or duplicated.

    Late data is always accepted, so there are no watermarks. Cost scales with the batch: it is either reduced
    by key and merged on read, or combined with only the date partitions or state store keys it affects.
    """

    input_schema: str

    def __init__(self, spark: SparkSession, input_dir: str, output_dir: str) -> None:
        self.spark = spark
        self.input_dir = input_dir
        self.output_dir = output_dir.rstrip("/")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``apply_batch``."""
        return stream_df

    @abstractmethod
    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the output tables. Must be idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current output."""

    def start(
        self, interval: str | None = None, max_batch_bytes: int = MAX_BATCH_BYTES
    ) -> StreamingQuery:
        """Start the query with a trigger ``interval`` (e.g. '30 seconds'). If unset, process available files and stop."""
        reader = self.spark.readStream.schema(self.input_schema).option(
            "maxBytesPerTrigger", max_batch_bytes
        )
        writer = (
            self.prepare(reader.parquet(self.input_dir))
            .writeStream.outputMode("update")
            .option("checkpointLocation", f"{self.output_dir}/checkpoint")
            .foreachBatch(self.apply_batch)
        )
        return (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        ).start()

    def run_available(self) -> None:
        """Process the files that have arrived since the last run, then stop."""
        self.start().awaitTermination()
