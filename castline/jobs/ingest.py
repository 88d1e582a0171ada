"""Ingest job: loads raw chart pages into the date-partitioned chart store."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, sha2, to_json, unix_micros

from castline.concurrency import run_concurrently
from castline.operators.charts import filter_by_allowlists, with_chart_date
from castline.operators.pages import (
    extract_charts,
    explode_chart_entries,
    get_page_status,
)
from castline.operators.unions import union_all
from castline.schemas import CHART_ENTRIES, CHART_PAGES, ENTRY_KEY, SCRAPE_JOBS
from castline.scratch import materialize
from castline.sources import filesystem
from castline.sources.dated_table import DatePartitionedTable, Partition
from castline.sources.markers import datetime_from_micros, write_marker
from castline.sources.tables import read_parquet
from castline.validation import Names, require_bool, require_non_empty_string

logger = logging.getLogger(__name__)

_STANDBY = "standby"


@dataclass(frozen=True)
class _ChartTable(DatePartitionedTable):
    """A chart store table that reads a partition from its standby copy while it is being overwritten."""

    standby_copies: Callable[[], dict[str, str]] = dict

    def finished(self) -> set[Partition]:
        return super().finished() | {(day,) for day in self.standby_copies()}

    def read(self, days: Collection[str] | None = None) -> DataFrame:
        standby_dirs = {
            day: folder
            for day, folder in self.standby_copies().items()
            if days is None or day in days
        }
        if not standby_dirs:
            return super().read(days)
        primary_days = {
            day for (day,) in super().finished() if days is None or day in days
        } - standby_dirs.keys()
        table_name = self.path.rsplit("/", 1)[1]
        standby_dfs = (
            DatePartitionedTable(
                self.spark, f"{folder}/{table_name}", self.schema
            ).read([day])
            for day, folder in standby_dirs.items()
        )
        return union_all([super().read(primary_days), *standby_dfs])


class ChartStore:
    """Stores chart ``entries`` and scrape ``status`` partitioned by day, plus the latest-run marker.

    Before a completed day is overwritten, both new outputs are written to a standby copy. Both tables read from that
    copy from the start of the overwrite until it completes, so readers never see a partially written day.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        require_non_empty_string("path", path)
        self.spark = spark
        self.path = path.rstrip("/")
        self.entries = _ChartTable(
            spark,
            f"{self.path}/entries",
            CHART_ENTRIES,
            standby_copies=self._standby_copies,
        )
        self.status = _ChartTable(
            spark,
            f"{self.path}/status",
            SCRAPE_JOBS,
            standby_copies=self._standby_copies,
        )

    def finished_days(self) -> set[str]:
        """Return the days that are complete in both tables, ignoring standby copies."""
        return {
            day
            for (day,) in DatePartitionedTable.finished(self.entries)
            & DatePartitionedTable.finished(self.status)
        }

    def _standby_copies(self) -> dict[str, str]:
        """Map each incomplete day to the directory of its latest complete standby copy, if it has one."""
        standby_dirs = [
            f"{self.path}/{name}"
            for name in filesystem.find(self.spark, self.path, f"{_STANDBY}-*")
        ]
        finished_days = self.finished_days() if standby_dirs else set()
        return {
            day: folder
            for folder in standby_dirs
            for day in ChartStore(self.spark, folder).finished_days() - finished_days
        }

    def load(self, entries: DataFrame, jobs: DataFrame) -> None:
        """Load charts that are already in tabular form, for example to backfill historical data."""
        run_concurrently(
            self.spark,
            lambda: self.entries.write(
                with_chart_date(entries), distinct_along=ENTRY_KEY
            ),
            lambda: self.status.write(with_chart_date(jobs), distinct_along=["job_id"]),
        )

    def job_summary(self) -> DataFrame:
        """Return each scrape job's status and its number of stored entries."""
        join_keys = ["chart_date", "job_id"]
        entry_counts = (
            self.entries.read()
            .groupBy(join_keys)
            .agg(F.count("*").alias("entry_count"))
        )
        return (
            self.status.read()
            .select(*join_keys, "status")
            .join(entry_counts, join_keys, "left")
            .fillna(0, ["entry_count"])
        )


@dataclass(frozen=True)
class IngestReport:
    written_days: list[str]
    kept_days: list[str]
    days_without_entries: list[str]


class ChartIngest:
    """A multi-step ingest run. If interrupted after any step, rerun it to complete the store."""

    def __init__(
        self, pages: DataFrame, store: ChartStore, overwrite: bool = False
    ) -> None:
        require_bool("overwrite", overwrite)
        self.store = store
        self._standby = filesystem.StagingDirectory(store.spark, store.path, _STANDBY)
        pages, day_col = with_chart_date(pages), col("chart_date").cast("string")
        skipped_days = set() if overwrite else store.finished_days()
        if skipped_days:
            skipped_days &= {day for (day,) in store.entries.partitions_in(pages)}
            pages = pages.filter(~day_col.isin(list(skipped_days)))
        # Defer deduplication to the write, where it shares the shuffle that repartitions by day.
        self._charts = materialize(extract_charts(pages, keep_copies=True))
        daily_counts = (
            self._charts.groupBy(day_col)
            .agg(F.count("*"), F.sum(array_size("shows")))
            .collect()
        )
        self._page_counts = {day: count for day, count, _ in daily_counts}
        self._entry_counts = {day: count for day, _, count in daily_counts if count}
        days_with_entries = self._entry_counts.keys()
        self.report = IngestReport(
            sorted(days_with_entries),
            sorted(skipped_days),
            sorted(self._page_counts.keys() - days_with_entries),
        )

    def _charts_of(self, days: Collection[str]) -> DataFrame:
        return self._charts.filter(col("chart_date").cast("string").isin(list(days)))

    def _entries_of(self, days: Collection[str]) -> DataFrame:
        """Deduplicate and repartition these days' pages for writing, exploding to entries only after the shuffle."""
        # A write task sorts each entry twice (nested in its page, then as a row), which halves its capacity.
        weighted_count = 2 * sum(self._entry_counts.get(day, 0) for day in days)
        return explode_chart_entries(
            self.store.entries.arrange_distinct(
                self._charts_of(days), ["job_id"], weighted_count
            )
        )

    def _status_of(self, days: Collection[str]) -> DataFrame:
        """Return these days' deduplicated status rows. A hash keeps pages distinct when only their shows differ."""
        status = get_page_status(
            self._charts_of(days), sha2(to_json("shows"), 256).alias("digest")
        )
        page_count = sum(self._page_counts.get(day, 0) for day in days)
        return self.store.status.arrange_distinct(status, ["job_id"], page_count)

    def write_entries(self, days: Collection[str]) -> None:
        """Write entries (step 1), leaving these days incomplete. Days being overwritten get a standby copy first."""
        if overwritten_days := self.store.finished_days().intersection(
            days, self.report.written_days
        ):
            standby = ChartStore(self.store.spark, self._standby.path)
            for table, df in (
                (standby.entries, self._entries_of(overwritten_days)),
                (standby.status, self._status_of(overwritten_days)),
            ):
                table.write_unfinished(df, arranged=True)
                table.mark_finished([(day,) for day in overwritten_days])
        self.store.entries.write_unfinished(self._entries_of(days), arranged=True)

    def write_status(self, days: Collection[str]) -> None:
        """Write status rows (step 2), then mark these days complete in both tables."""
        self.store.status.write_unfinished(self._status_of(days), arranged=True)
        for table in (self.store.status, self.store.entries):
            table.mark_finished([(day,) for day in days])

    def write_marker(self) -> None:
        """Set the marker to the last scrape time of the store's latest complete day, regardless of this run's days."""
        last_day = max(self.store.finished_days())
        last_scrape_micros = (
            self.store.status.read([last_day])
            .agg(F.max(unix_micros("scraped_at")))
            .first()[0]
        )
        write_marker(
            self.store.spark, self.store.path, datetime_from_micros(last_scrape_micros)
        )

    def run(self) -> IngestReport:
        report = self.report
        for day in report.days_without_entries:
            logger.warning("No entries for %s: nothing is written for that day", day)
        for day in report.kept_days:
            logger.warning(
                "Charts of %s are already stored and overwrite is off: day skipped", day
            )
        if report.written_days:
            self.write_entries(report.written_days)
            self.write_status(report.written_days)
            self._standby.discard()
            logger.info("Stored the charts of %s", ", ".join(report.written_days))
        if report.written_days or report.kept_days:
            self.write_marker()
        else:
            logger.warning("The pages gave no entries: nothing was written")
        return report


def run_ingest(
    spark: SparkSession,
    pages_path: str,
    output_dir: str,
    overwrite: bool = False,
    sources: Names = None,
    platforms: Names = None,
    countries: Names = None,
) -> IngestReport:
    """Parse the allowlisted pages and write their entries and status rows, partitioned by day.

    Completed days are fully replaced if ``overwrite`` is set, and skipped otherwise. Days whose
    pages produce no entries are never written.
    """
    pages = filter_by_allowlists(
        read_parquet(spark, pages_path, CHART_PAGES), sources, platforms, countries
    )
    return ChartIngest(pages, ChartStore(spark, output_dir), overwrite).run()
