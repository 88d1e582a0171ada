"""Choose join strategies and parallelism from measured DataFrame sizes."""

from __future__ import annotations

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr, spark_partition_id
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from castline.scratch import materialize
from castline.sources.filesystem import get_file_size

_FIELD_BYTES = 8
# Minimum file split size that Spark assigns to a scan task.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024
_MIN_ROWS_PER_TASK = 50_000


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, that may be broadcast."""
    return int(
        spark.conf.get("spark.castline.maxBroadcastBytes", str(64 * 1024 * 1024))
    )


def task_edge_limit(spark: SparkSession) -> int:
    """Return the maximum number of graph edges that one task may hold in memory."""
    return int(spark.conf.get("spark.castline.maxEdgesPerTask", "100000"))


def tile_limit(spark: SparkSession) -> int:
    """Return the maximum number of texts that one task screens against each other."""
    return int(spark.conf.get("spark.castline.maxTextsPerTile", "4096"))


@dataclass(frozen=True)
class SizedFrame:
    """A checkpointed DataFrame, or a subset of one, with its row count and uncompressed size."""

    frame: DataFrame
    rows: int
    size_bytes: int

    @property
    def is_small(self) -> bool:
        return self.size_bytes <= broadcast_limit(self.frame.sparkSession)

    def for_join(self, derived_df: DataFrame | None = None) -> DataFrame:
        """Prepare the frame, or a ``derived_df`` that is no larger, for use as one side of a join.

        It is broadcast if the measured size is within the limit. Otherwise the join shuffles it from a checkpoint,
        which lets AQE split skewed keys. AQE can't do that when a join side comes directly from an aggregation.
        """
        if self.is_small:
            return broadcast(self.frame if derived_df is None else derived_df)
        return self.frame if derived_df is None else measure(derived_df).for_join()


def _size_sql(field: StructField, parent: str = "") -> str:
    column_ref = f"{parent}`{field.name}`"
    if isinstance(field.dataType, StructType):
        return " + ".join(
            [
                str(_FIELD_BYTES),
                *(_size_sql(child, f"{column_ref}.") for child in field.dataType),
            ]
        )
    if isinstance(field.dataType, (StringType, BinaryType, ArrayType)):
        return (
            f"{_FIELD_BYTES} + coalesce(octet_length(CAST({column_ref} AS string)), 0)"
        )
    return str(_FIELD_BYTES)


def measure(rows: DataFrame) -> SizedFrame:
    """Checkpoint ``rows``, counting rows and bytes in the same pass."""
    size_expr = expr(
        f"sum({_FIELD_BYTES}L + {' + '.join(map(_size_sql, rows.schema))}) AS bytes"
    )
    observation = Observation()
    checkpointed = materialize(
        rows.observe(observation, expr("count(*) AS rows"), size_expr)
    )
    metrics = observation.get
    return SizedFrame(checkpointed, metrics["rows"], metrics["bytes"] or 0)


def task_count(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Return a task count that caps each task at about ``rows_per_task`` and uses every core given enough rows."""
    return max(
        min(spark.sparkContext.defaultParallelism, 2 + rows // _MIN_ROWS_PER_TASK),
        1 + rows // rows_per_task,
    )


def on_all_cores(rows: DataFrame) -> DataFrame:
    """Repartition small but compute-heavy rows across all cores. By size alone, Spark would use a single task."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition for expensive per-row work if the scan leaves cores idle, e.g. a few files of one row group each.

    Inputs that already use most cores are returned unchanged, without a shuffle.
    """
    spark = rows.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    # Keep the file listing in the JVM, where the scan already holds it. Fetch names only if there are few files.
    files = [] if rows.isStreaming else rows._jdf.inputFiles()
    if not 0 < len(files) < num_cores:
        return rows
    could_split = (
        sum(get_file_size(spark, unquote(uri)) for uri in files)
        >= num_cores * _MIN_SPLIT_BYTES
    )
    if (
        could_split
        and rows.select(spark_partition_id()).distinct().count() > num_cores / 2
    ):
        return rows
    return on_all_cores(rows)
