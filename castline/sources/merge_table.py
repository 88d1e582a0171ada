"""Keyed merge-on-read Parquet table that supports upserts without rewriting existing data."""

from __future__ import annotations

import json
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from castline.sources import filesystem
from castline.sources.tables import empty_dataframe

_STATE_FILE = "_current.json"
_DATE_PARTITION = "date"


def distinct_rows(rows: DataFrame) -> DataFrame:
    """Deduplicate on all columns. Merge function for tables keyed by the entire row."""
    return rows.distinct()


def all_rows(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged. Merge function for append-only tables."""
    return rows


class _LoadRange(NamedTuple):
    """Inclusive range of load IDs whose merged rows are stored in one directory."""

    first: int
    last: int


class _TableState(NamedTuple):
    """Current directories (oldest first), the previous snapshot's directories, and the owning query ID, if any."""

    folders: list[_LoadRange]
    previous: list[_LoadRange]
    stream: str | None


@dataclass(frozen=True)
class MergeOnReadTable:
    """Table that writes each load to its own directory and merges rows by key on read.

    ``merge`` reduces rows of the table's schema to one per key. Its result must not depend on how rows
    were grouped into loads. The cost of an upsert then depends only on its input. To limit the directory
    count, tiered compaction combines every ``fan_in`` loads into one, then every ``fan_in`` of those, and so on.

    A small state file, replaced last, tracks the committed directories. Reads need no directory discovery, a failed
    upsert leaves the previous snapshot readable, and concurrent readers are unaffected. Only one writer may run at once.
    """

    spark: SparkSession
    path: str
    schema: str
    merge: Callable[[DataFrame], DataFrame]
    cluster_by: tuple[str, ...] = ()
    fan_in: int = 8
    # Date column to partition each load by, enabling partition pruning. Must be determined by the key.
    by_day: str | None = None

    def _folder(self, load_range: _LoadRange) -> str:
        return f"{self.path}/loads-{load_range.first:010d}-{load_range.last:010d}"

    def _state(self) -> _TableState:
        state_json = filesystem.read_text(self.spark, f"{self.path}/{_STATE_FILE}")
        current, previous, query_id = (
            _TableState(**json.loads(state_json)) if state_json else ([], [], None)
        )
        return _TableState(
            list(map(_LoadRange._make, current)),
            list(map(_LoadRange._make, previous)),
            query_id,
        )

    def _scan(
        self, load_ranges: list[_LoadRange], dates: Collection[date | str] | None = None
    ) -> DataFrame:
        paths = list(map(self._folder, load_ranges))
        if dates is not None:
            paths = [
                f"{path}/{_DATE_PARTITION}={day}" for path in paths for day in dates
            ]
            paths = [path for path in paths if filesystem.exists(self.spark, path)]
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(*paths)
        )

    def exists(self) -> bool:
        """Return whether any load has been committed."""
        return bool(self._state().folders)

    def unmerged(self, dates: Collection[date | str] | None = None) -> DataFrame:
        """Read rows without merging, optionally limited to ``dates``. The result may contain duplicate keys."""
        return self._scan(self._state().folders, dates)

    def read(self, dates: Collection[date | str] | None = None) -> DataFrame:
        """Read the merged table, optionally limited to ``dates``."""
        load_ranges = self._state().folders
        df = self._scan(load_ranges, dates)
        return self.merge(df).select(df.columns) if len(load_ranges) > 1 else df

    def _due_for_combining(
        self, committed: list[_LoadRange], last_load_id: int, load_id: int
    ) -> list[_LoadRange]:
        """Return the ranges to compact: those in the largest ID block that ``load_id`` completes. IDs may have gaps."""
        span = 1
        while (load_id + 1) // (span * self.fan_in) > (last_load_id + 1) // (
            span * self.fan_in
        ):
            span *= self.fan_in
        return [
            load_range
            for load_range in committed
            if load_range.first >= (last_load_id + 1) // span * span
        ]

    def _write(self, rows: DataFrame, load_range: _LoadRange) -> None:
        df = self.merge(rows).select(rows.columns)
        partition_cols = []
        if self.by_day:
            df = df.withColumn(_DATE_PARTITION, col(self.by_day).cast("string"))
            partition_cols = [_DATE_PARTITION]
            df = df.hint("rebalance", _DATE_PARTITION)
        if self.cluster_by:
            df = df.orderBy(*self.cluster_by)
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
        writer.partitionBy(partition_cols).parquet(self._folder(load_range))

    def upsert(self, rows: DataFrame, load_id: int | None = None) -> None:
        """Upsert ``rows``. Streaming queries pass their batch ID as ``load_id``, so a replayed batch is skipped.

        Batch IDs are scoped to a checkpoint, so a table written by one streaming query rejects any other query.
        """
        committed, _, owner_id = self._state()
        query_id = (
            owner_id
            if load_id is None
            else self.spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        )
        last_load_id = committed[-1].last if committed else -1
        load_id = last_load_id + 1 if load_id is None else load_id
        if load_id < last_load_id or (committed and query_id != owner_id):
            raise ValueError(
                f"{self.path} already holds load {last_load_id}: a new stream checkpoint needs a new table"
            )
        if load_id == last_load_id:
            return

        to_compact = self._due_for_combining(committed, last_load_id, load_id)
        new_range = _LoadRange(to_compact[0].first if to_compact else load_id, load_id)
        rows = rows.select(StructType.fromDDL(self.schema).names)
        self._write(
            rows.unionByName(self._scan(to_compact)) if to_compact else rows, new_range
        )
        state = _TableState(
            [*committed[: len(committed) - len(to_compact)], new_range],
            committed,
            query_id,
        )
        filesystem.write_text_atomically(
            self.spark, f"{self.path}/{_STATE_FILE}", json.dumps(state._asdict())
        )

    def superseded(self) -> list[str]:
        """Return old directories unreferenced by the current and previous snapshots, for a retention job to expire."""
        current, previous, _ = self._state()
        listed = (
            _LoadRange(*map(int, name.split("-")[1:]))
            for name in filesystem.find(self.spark, self.path, "loads-*")
        )
        older = (
            load_range
            for load_range in listed
            if current and load_range.last < current[-1].last
        )
        return [
            self._folder(load_range)
            for load_range in older
            if load_range not in current + previous
        ]
