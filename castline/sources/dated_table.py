"""Parquet table partitioned by ``date=D``, written with dynamic partition overwrite."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws
from pyspark.sql.types import StructType

from castline.operators.ordered import deduplicate_and_sort
from castline.operators.sizing import task_count
from castline.sources import filesystem
from castline.sources.tables import empty_dataframe
from castline.validation import require_columns

# Partition values as strings: the date (yyyy-MM-dd), followed by any additional partition column values.
Partition = tuple[str, ...]

_SUCCESS_MARKER = "_SUCCESS"
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SEPARATOR = "\x00"
# Each write task sorts its rows, so this bounds per-task memory.
_ROWS_PER_WRITER = 200_000


def _parse_partition_path(partition_dir: str) -> Partition:
    values = (segment.split("=", 1)[1] for segment in partition_dir.split("/"))
    return tuple(
        "" if value == _HIVE_DEFAULT_PARTITION else unquote(value) for value in values
    )


@dataclass(frozen=True)
class DatePartitionedTable:
    """Table partitioned by chart_date and the string columns in ``split_by``.

    A partition is committed once it has a success marker, and overwriting it removes the marker.
    Partial output from an interrupted run is therefore never read or treated as complete. Partition lists
    are held on the driver: their size depends on the number of dates and countries, not on the row count.
    """

    spark: SparkSession
    path: str
    schema: str
    split_by: tuple[str, ...] = ()
    # Whether partition size is bounded. If not, large partitions are split across write tasks.
    bounded: bool = False

    def _folders(self, finished_only: bool) -> dict[Partition, str]:
        pattern = "/".join(f"{name}=*" for name in ("date", *self.split_by))
        paths = filesystem.find(
            self.spark,
            self.path,
            f"{pattern}/{_SUCCESS_MARKER}" if finished_only else pattern,
        )
        partition_dirs = (path.removesuffix(f"/{_SUCCESS_MARKER}") for path in paths)
        return {
            _parse_partition_path(partition_dir): partition_dir
            for partition_dir in partition_dirs
        }

    def _values(self) -> list[Column]:
        return [col(name).cast("string") for name in ("chart_date", *self.split_by)]

    def _stored_schema(self) -> StructType:
        return StructType.fromDDL(f"date date, {self.schema}")

    def finished(self) -> set[Partition]:
        return set(self._folders(finished_only=True))

    def partitions_in(self, df: DataFrame) -> dict[Partition, int]:
        """Return the row count for each table partition present in ``df``."""
        return {
            tuple(values): row_count
            for *values, row_count in df.groupBy(*self._values()).count().collect()
        }

    def belongs_to(self, partitions: Collection[Partition]) -> Column:
        return concat_ws(_SEPARATOR, *self._values()).isin(
            [_SEPARATOR.join(values) for values in partitions]
        )

    def read(self, dates: Collection[str] | None = None) -> DataFrame:
        """Read the committed partitions for ``dates`` (default: all). Data files for other dates are not listed."""
        committed_dirs = self._folders(finished_only=True)
        # A date with no uncommitted partitions is read as a single directory.
        incomplete_dates = {
            day
            for day, *_ in self._folders(finished_only=False).keys()
            - committed_dirs.keys()
        }
        paths = sorted(
            {
                f"{self.path}/{partition_dir if day in incomplete_dates else partition_dir.split('/')[0]}"
                for (day, *_), partition_dir in committed_dirs.items()
                if dates is None or day in dates
            }
        )
        schema = self._stored_schema()
        if paths:
            require_columns(
                self.spark.read.option("basePath", self.path).parquet(paths[-1]),
                schema.names,
            )
            df = (
                self.spark.read.schema(schema)
                .option("basePath", self.path)
                .parquet(*paths)
            )
        else:
            df = empty_dataframe(self.spark, schema.toDDL())
        return (
            df.select(schema.names)
            .fillna("", list(self.split_by))
            .withColumnRenamed("date", "chart_date")
        )

    def arrange_distinct(
        self, df: DataFrame, sort_cols: Sequence[str], row_count: int
    ) -> DataFrame:
        """Deduplicate ``df`` and sort by partition, then ``sort_cols``, using enough tasks for ``row_count`` rows.

        Both steps share one shuffle. Large partitions span several write tasks, and small ones share a task.
        """
        num_tasks = task_count(self.spark, row_count, _ROWS_PER_WRITER)
        return deduplicate_and_sort(
            df, ["chart_date", *self.split_by, *sort_cols], num_tasks
        )

    def write_unfinished(self, df: DataFrame, arranged: bool = False) -> None:
        """Overwrite only the partitions present in ``df``, without committing them.

        Set ``arranged`` to skip rebalancing when ``df`` comes from ``arrange_distinct``.
        """
        partition_cols = ["date", *self.split_by]
        output_df = df.withColumnRenamed("chart_date", "date").select(
            self._stored_schema().names
        )
        if self.bounded:
            output_df = output_df.repartition(
                self.spark.sparkContext.defaultParallelism, *partition_cols
            )
        elif not arranged:
            output_df = output_df.hint("rebalance", *partition_cols)
        writer = output_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(*partition_cols).parquet(self.path)

    def mark_finished(self, partitions: Collection[Partition]) -> None:
        dirs = self._folders(finished_only=False)
        filesystem.touch(
            self.spark,
            self.path,
            [f"{dirs[partition]}/{_SUCCESS_MARKER}" for partition in partitions],
        )

    def write(
        self, df: DataFrame, overwrite: bool = True, distinct_along: Sequence[str] = ()
    ) -> tuple[set[Partition], set[Partition]]:
        """Write ``df`` and return the partitions written and those skipped as already committed.

        If ``distinct_along`` is set, rows are sorted by those columns and deduplicated on all columns.
        ``df`` is evaluated more than once, so it should be a scan or a checkpoint.
        """
        row_counts = self.partitions_in(df)
        incoming = set(row_counts)
        skipped = set() if overwrite else incoming & self.finished()
        to_write = incoming - skipped
        if to_write:
            df = df.filter(self.belongs_to(to_write)) if skipped else df
            if distinct_along:
                df = self.arrange_distinct(
                    df,
                    distinct_along,
                    sum(row_counts[partition] for partition in to_write),
                )
            self.write_unfinished(df, arranged=bool(distinct_along))
            self.mark_finished(to_write)
        return to_write, skipped

    def write_empty(self, partitions: Collection[Partition]) -> None:
        """Overwrite the given committed partitions with empty ones."""
        if not partitions:
            return
        partition_dirs = self._folders(finished_only=True)
        empty_df = empty_dataframe(self.spark, self.schema).drop(*self.split_by)
        for partition in partitions:
            empty_df.write.mode("overwrite").parquet(
                f"{self.path}/{partition_dirs[partition]}"
            )
        self.mark_finished(partitions)
