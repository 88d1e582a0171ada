"""Archiving and export of run logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from castline.functions.uris import is_safe_relative_path
from castline.operators.run_logs import (
    get_valid_logs,
    validate_log_requests,
    keep_last_per_path,
)
from castline.sources.files import write_files
from castline.sources.merge_table import MergeOnReadTable, distinct_rows

ARCHIVED_LOGS_SCHEMA = (
    "path string, name string, request_id bigint, received_at timestamp, logs string"
)
REJECTED_REQUESTS_SCHEMA = "request_id bigint, received_at timestamp, problem string"


class LogArchive:
    """Stores the latest log for each path, along with rejected requests.

    Data is clustered by name rather than partitioned by it. Lookups by name use Parquet statistics for
    data skipping. High-volume names span several files, while low-volume names share one.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.logs = MergeOnReadTable(
            spark,
            f"{path}/logs",
            ARCHIVED_LOGS_SCHEMA,
            keep_last_per_path,
            cluster_by=("name", "path"),
        )
        self.rejected = MergeOnReadTable(
            spark, f"{path}/rejected", REJECTED_REQUESTS_SCHEMA, distinct_rows
        )

    def add(self, requests: DataFrame) -> None:
        """Upsert logs from valid requests and record rejected ones. Existing logs at other paths are retained."""
        self.logs.upsert(get_valid_logs(requests))
        self.rejected.upsert(validate_log_requests(requests).dropna(subset="problem"))

    def export(self, name: str, output_dir: str) -> int:
        """Write the logs for ``name`` as text files at their paths under ``output_dir`` and return the file count."""
        logs = self.logs.read().filter(
            (col("name") == name) & is_safe_relative_path(col("path"))
        )
        written_count, _ = write_files(
            logs.withColumnRenamed("logs", "body"), output_dir
        )
        return written_count
