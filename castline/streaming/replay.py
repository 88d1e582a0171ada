"""Backfill a streaming job by replaying a stored table in its original arrival order."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)

from castline.streaming.base import StreamJob
from castline.validation import require_positive_int


def split_by_time(df: DataFrame, time_column: str, num_splits: int) -> list[DataFrame]:
    """Split ``df`` into consecutive time ranges with approximately equal row counts."""
    require_positive_int("parts", num_splits)
    quantiles = [i / num_splits for i in range(num_splits)]
    boundaries = (
        df.agg(percentile_approx(unix_micros(time_column), quantiles, 100)).first()[0]
        or [0] * num_splits
    )
    splits, remaining_df = [], df
    for boundary in boundaries[1:]:
        is_earlier = col(time_column) < timestamp_micros(lit(boundary))
        splits.append(remaining_df.filter(is_earlier))
        remaining_df = df.filter(~is_earlier)
    return [*splits, remaining_df]


def replay(job: StreamJob, batches: Iterable[DataFrame]) -> DataFrame:
    """Append and process each input batch in turn. The job stops after each one and resumes from its checkpoint."""
    for batch_df in batches:
        batch_df.write.mode("append").parquet(job.input_dir)
        job.run_available()
    return job.result()
