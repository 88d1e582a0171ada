"""Enrichment job: builds rankings, episode lists and transcription job lists from stored charts."""

from __future__ import annotations

import logging
from collections.abc import Collection, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    map_from_arrays,
    rtrim,
    struct,
    unix_micros,
    unix_seconds,
)

from castline.concurrency import run_concurrently
from castline.functions.dates import epoch_to_text
from castline.jobs.ingest import ChartStore
from castline.operators.catalog import EPISODES_PER_SHOW, MAX_EPISODE_LIMIT
from castline.operators.job_lists import BATCH_FILE_NAME, parse_batch_jobs
from castline.operators.matching import (
    CANDIDATES_PER_SEARCH,
    ID_REQUIREMENTS,
    MATCH_THRESHOLD,
    resolve_ids,
)
from castline.operators.ranking import RankingSettings, rank_shows
from castline.operators.work_lists import (
    JOBS_PER_COUNTRY,
    TranscriptTarget,
    attach_episodes,
    select_transcription_jobs,
    lookback_start,
)
from castline.schemas import API_RESPONSES, BATCH_JOB_FIELDS
from castline.scratch import materialize
from castline.sources import filesystem
from castline.sources.dated_table import DatePartitionedTable, Partition
from castline.sources.files import collect_json_array
from castline.sources.markers import (
    FALLBACK_DAYS,
    advance_marker,
    datetime_from_micros,
    read_marker_time,
    read_marker_or_default,
)
from castline.sources.tables import empty_dataframe, read_parquet
from castline.validation import (
    Names,
    as_names,
    require_between,
    require_bool,
    require_one_of,
    require_positive_int,
    require_non_empty_string,
)

logger = logging.getLogger(__name__)

# title_limit records the ranking limit of the run that wrote the row.
RANKING_SCHEMA = (
    "country string, position int, clustered_title string, podcast_title string, rank double, "
    "borda_score double, scraped_at timestamp, itunes_id string, podcasting_index_id string, title_limit int"
)
# since is the inclusive start of the run's episode window, in epoch seconds.
EPISODES_SCHEMA = (
    "country string, podcast_clustered_title string, podcast_title string, podcast_api_id string, "
    "podcast_id string, rank double, borda_score double, scraped_at timestamp, fetched_at timestamp, "
    "episode_id string, episode_title string, release_date bigint, duration int, transcription string, "
    "audio_source string, since bigint"
)


@dataclass(frozen=True)
class EnrichSettings:
    """Limits and thresholds for an enrichment run, validated on construction."""

    ranking: RankingSettings = RankingSettings()
    match_threshold: float = MATCH_THRESHOLD
    candidate_limit: int = CANDIDATES_PER_SEARCH
    required_ids: str = "both"
    episode_limit: int = EPISODES_PER_SHOW
    lookback_days: int = 1
    # Incremental mode: select episodes since the marker, or from the last fallback_days if there is no valid marker.
    since_marker: bool = False
    fallback_days: int = FALLBACK_DAYS
    job_limit: int = JOBS_PER_COUNTRY
    take_turns: bool = True
    playable_only: bool = False
    target: TranscriptTarget = TranscriptTarget()

    def __post_init__(self) -> None:
        require_between("match_threshold", self.match_threshold, 0, 100)
        require_one_of("required_ids", self.required_ids, ID_REQUIREMENTS)
        for name in (
            "candidate_limit",
            "episode_limit",
            "lookback_days",
            "fallback_days",
            "job_limit",
        ):
            require_positive_int(name, getattr(self, name))
        require_between("episode_limit", self.episode_limit, 1, MAX_EPISODE_LIMIT)
        for name in ("since_marker", "take_turns", "playable_only"):
            require_bool(name, getattr(self, name))


@dataclass(frozen=True)
class EnrichReport:
    """The days a run processed and, for each output, the partitions written or skipped as already complete."""

    days: list[str]
    written: dict[str, set[Partition]] = field(default_factory=dict)
    kept: dict[str, set[Partition]] = field(default_factory=dict)


class EnrichmentStore:
    """Stores ``rankings`` and ``episodes`` partitioned by day and country, plus the job lists and the marker."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        require_non_empty_string("path", path)
        self.spark = spark
        self.path = path.rstrip("/")
        self.rankings = DatePartitionedTable(
            spark, f"{self.path}/rankings", RANKING_SCHEMA, ("country",), bounded=True
        )
        self.episodes = DatePartitionedTable(
            spark, f"{self.path}/episodes", EPISODES_SCHEMA, ("country",), bounded=True
        )
        self._job_folder = f"{self.path}/jobs"

    def job_list_days(self) -> set[str]:
        paths = filesystem.find(
            self.spark, self._job_folder, f"date=*/{BATCH_FILE_NAME}"
        )
        return {path.split("/")[0].removeprefix("date=") for path in paths}

    def _job_files(self, days: Collection[str]) -> DataFrame:
        if not days:
            return empty_dataframe(self.spark, "body string, chart_date date")
        reader = self.spark.read.schema("value string, date date").option(
            "basePath", self._job_folder
        )
        paths = [f"{self._job_folder}/date={day}/{BATCH_FILE_NAME}" for day in days]
        return reader.text(paths, wholetext=True).toDF("body", "chart_date")

    def jobs(self) -> DataFrame:
        """Read the jobs from all daily job lists, with their chart_date and position in the file."""
        return parse_batch_jobs(self._job_files(self.job_list_days()))

    def write_job_lists(self, jobs: DataFrame, days: Collection[str]) -> None:
        """Write one JSON array per day, ordered by job_index. Days without jobs get an empty array.

        Files are staged by Spark and then renamed, so they need no storage configuration beyond what tables use.
        """
        formatted_columns = {
            "scraped_at": epoch_to_text(unix_seconds("scraped_at")),
            "fetched_at": epoch_to_text(unix_seconds("fetched_at")),
            "episode_id": col("episode_id").cast("bigint"),
        }
        json_by_day = (
            jobs.withColumns(formatted_columns)
            .groupBy(col("chart_date").cast("string").alias("day"))
            .agg(
                collect_json_array(struct(*BATCH_JOB_FIELDS), ["job_index"]).alias(
                    "body"
                )
            )
        )
        requested_days = self.spark.range(1, numPartitions=1).select(
            explode(lit(sorted(days))).alias("day")
        )
        files = requested_days.join(json_by_day, "day", "left").select(
            "day", coalesce(rtrim("body", lit("\n")), lit("[]"))
        )
        staging_dir = filesystem.StagingDirectory(
            self.spark, self._job_folder, "_drafts"
        )
        files.write.partitionBy("day").text(staging_dir.path, compression="none")
        for part_file in filesystem.find(self.spark, staging_dir.path, "day=*/part-*"):
            partition_dir = f"{self._job_folder}/date={part_file.split('/')[0].removeprefix('day=')}"
            filesystem.make_dir(self.spark, partition_dir)
            filesystem.atomic_rename(
                self.spark,
                f"{staging_dir.path}/{part_file}",
                f"{partition_dir}/{BATCH_FILE_NAME}",
            )
        staging_dir.discard()

    def publish_current_job_list(self) -> None:
        """Copy the latest day's job list to the fixed path that the transcription queue reads."""
        latest_path = (
            f"{self._job_folder}/date={max(self.job_list_days())}/{BATCH_FILE_NAME}"
        )
        filesystem.write_text_atomically(
            self.spark,
            f"{self.path}/{BATCH_FILE_NAME}",
            filesystem.read_text(self.spark, latest_path),
        )


def _end_of_day(day: str) -> datetime:
    """Return midnight UTC at the end of a chart day, which is when its enrichment is due."""
    return datetime.fromisoformat(day).replace(tzinfo=UTC) + timedelta(days=1)


class Enrichment:
    """A multi-step enrichment run over a set of days. If interrupted after any step, rerun it to complete it."""

    def __init__(
        self,
        charts: ChartStore,
        days: Sequence[str],
        responses: DataFrame,
        store: EnrichmentStore,
        settings: EnrichSettings = EnrichSettings(),
        overwrite: bool = False,
    ) -> None:
        self.store = store
        self.settings = settings
        self.overwrite = overwrite
        self.report = EnrichReport(sorted(days))
        self._charts, self._responses = charts, responses
        ranked_shows = rank_shows(
            charts.entries.read(days), settings.ranking, with_charts=False
        )
        resolved_shows = resolve_ids(
            ranked_shows,
            responses,
            settings.required_ids,
            settings.match_threshold,
            settings.candidate_limit,
        )
        self._rankings = materialize(
            resolved_shows.withColumn("title_limit", lit(settings.ranking.limit))
        )

    def _covers(self, day: str, country: str) -> bool:
        countries = as_names(self.settings.ranking.countries)
        return day in self.report.days and (not countries or country in countries)

    def _write(
        self, output_name: str, table: DatePartitionedTable, df: DataFrame
    ) -> None:
        """Write an output table. With overwrite, also truncate partitions in this run's scope that now have no rows."""
        written, skipped = table.write(df, self.overwrite)
        if self.overwrite:
            table.write_empty(
                [
                    partition
                    for partition in table.finished() - written
                    if self._covers(*partition)
                ]
            )
        self._record(output_name, written, skipped)

    def _record(
        self, output_name: str, written: set[Partition], skipped: set[Partition]
    ) -> None:
        self.report.written[output_name], self.report.kept[output_name] = (
            written,
            skipped,
        )
        logger.info("Wrote %d partitions of %s", len(written), output_name)
        for partition in sorted(skipped):
            logger.info("Kept the existing %s of %s", output_name, "/".join(partition))

    def write_rankings(self) -> None:
        self._write("rankings", self.store.rankings, self._rankings)

    def _catch_up_start(self) -> Column:
        """Return each day's window start: the marker for the first day, then the end of the previous window."""
        days, store = self.report.days, self.store
        marker_time = read_marker_or_default(
            store.spark, store.path, _end_of_day(days[0]), self.settings.fallback_days
        )
        window_starts = [
            int(start.timestamp())
            for start in (marker_time, *map(_end_of_day, days[:-1]))
        ]
        return map_from_arrays(lit(days), lit(window_starts))[
            col("chart_date").cast("string")
        ].cast("bigint")

    def write_episodes(self) -> DataFrame:
        """Write and return the episodes of the ranked shows."""
        settings = self.settings
        window_start = (
            self._catch_up_start()
            if settings.since_marker
            else lookback_start(settings.lookback_days)
        )
        show_episodes = attach_episodes(
            self._rankings, self._responses, settings.episode_limit, since=window_start
        )
        episodes = materialize(show_episodes.withColumn("since", window_start))
        self._write("episodes", self.store.episodes, episodes)
        return episodes

    def write_job_lists(self, episodes: DataFrame) -> None:
        settings = self.settings
        days = set(self.report.days)
        skipped_days = set() if self.overwrite else days & self.store.job_list_days()
        if days - skipped_days:
            selection_args = (
                settings.job_limit,
                settings.take_turns,
                settings.target,
                settings.playable_only,
            )
            self.store.write_job_lists(
                select_transcription_jobs(episodes, *selection_args),
                days - skipped_days,
            )
        self._record(
            "jobs",
            {(day,) for day in days - skipped_days},
            {(day,) for day in skipped_days},
        )
        self.store.publish_current_job_list()

    def write_marker(self) -> None:
        """Advance the marker, never backward, to the latest enriched scrape (its end of day in incremental mode)."""
        last_day = self.report.days[-1]
        if self.settings.since_marker:
            marker_time = _end_of_day(last_day)
        else:
            entries = self._charts.entries.read([last_day])
            marker_time = datetime_from_micros(
                entries.agg(F.max(unix_micros("scraped_at"))).first()[0]
            )
        advance_marker(self.store.spark, self.store.path, marker_time)

    def run(self) -> EnrichReport:
        _, episodes = run_concurrently(
            self.store.spark, self.write_rankings, self.write_episodes
        )
        self.write_job_lists(episodes)
        self.write_marker()
        return self.report


def _days_to_enrich(charts: ChartStore, days: Names) -> list[str]:
    available_days = {day for (day,) in charts.entries.finished()}
    requested_days = {date.fromisoformat(day).isoformat() for day in as_names(days)}
    if requested_days - available_days:
        raise FileNotFoundError(
            f"No finished charts in {charts.path} for {', '.join(sorted(requested_days - available_days))}"
        )
    return sorted(requested_days or available_days)


def run_enrich(
    spark: SparkSession,
    charts_dir: str,
    responses_path: str,
    output_dir: str,
    settings: EnrichSettings = EnrichSettings(),
    days: Names = None,
    overwrite: bool = False,
) -> EnrichReport:
    """Enrich the given days of a chart store (all days by default) in a single pass.

    Without ``overwrite``, completed outputs are skipped and only missing ones are written, so an interrupted
    run can be resumed by rerunning it. The current job list is always replaced, and the marker never moves backward.
    With ``since_marker``, days up to the marker are skipped, so episode windows have no gaps or overlaps.
    """
    require_bool("overwrite", overwrite)
    require_non_empty_string("responses_path", responses_path)
    charts = ChartStore(spark, charts_dir)
    store = EnrichmentStore(spark, output_dir)
    selected_days = _days_to_enrich(charts, days)
    if settings.since_marker and (marker_time := read_marker_time(spark, store.path)):
        selected_days = [day for day in selected_days if _end_of_day(day) > marker_time]
    if not selected_days:
        logger.warning("No new charts in %s: nothing to enrich", charts.path)
        return EnrichReport([])
    responses = read_parquet(spark, responses_path, API_RESPONSES)
    return Enrichment(
        charts, selected_days, responses, store, settings, overwrite
    ).run()
