"""Queries that enrich master rankings with episodes and transcription jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, count, min_by

from castline.functions.arrays import collect_in_order
from castline.jobs.daily import ENRICHED_FOLDER, run_daily
from castline.jobs.enrich import Enrichment, EnrichmentStore, EnrichSettings, run_enrich
from castline.jobs.ingest import ChartStore
from castline.operators import catalog, matching, work_lists
from castline.operators.charts import with_chart_date
from castline.operators.ranking import RANKING_KEY, RankingSettings, rank_shows
from castline.scratch import new_scratch_path
from castline.sources.tables import read_table, table_path


def _build_resolved_ranking(
    spark: SparkSession, data_dir: str, require: str
) -> DataFrame:
    ranking = rank_shows(
        read_table(spark, data_dir, "chart_entries"), with_charts=False
    )
    return matching.resolve_ids(
        ranking, read_table(spark, data_dir, "api_responses"), require
    )


def resolved_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the master ranking's shows found in both catalogs, with ids resolved by fuzzy search."""
    return _build_resolved_ranking(spark, data_dir, "both")


def master_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest episodes that each ranked show released on its chart date."""
    return work_lists.attach_episodes(
        resolved_ranking(spark, data_dir), read_table(spark, data_dir, "api_responses")
    )


def episodes_with_id_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest episodes of ranked shows, including shows found in only one catalog."""
    return work_lists.attach_episodes(
        _build_resolved_ranking(spark, data_dir, "any"),
        read_table(spark, data_dir, "api_responses"),
    )


def transcription_work_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select three episodes to transcribe per day and country, round-robin across shows, with output paths."""
    return work_lists.select_transcription_jobs(
        master_episodes(spark, data_dir)
    ).select(
        "chart_date",
        "job_index",
        "country",
        "turn",
        "input",
        "output",
        "is_submittable",
        "podcast_clustered_title",
        "podcast_id",
        "rank",
        "borda_score",
        "episode_id",
        "release_date",
        "duration",
    )


def fair_backlog_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prioritize the full back catalog for transcription, round-robin across shows."""
    episodes = catalog.current_episodes(read_table(spark, data_dir, "api_responses"))
    return work_lists.prioritize_backlog(episodes, resolved_ranking(spark, data_dir))


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each catalog category's share of the daily ranking per country."""
    shows = catalog.current_shows(read_table(spark, data_dir, "api_responses"))
    return matching.compute_category_shares(resolved_ranking(spark, data_dir), shows)


def _create_stores(
    spark: SparkSession, data_dir: str
) -> tuple[ChartStore, EnrichmentStore]:
    """Create a chart store loaded with the chart history, and an empty enrichment store."""
    scratch_dir = new_scratch_path(spark, "enrichment")
    charts = ChartStore(spark, f"{scratch_dir}/charts")
    charts.entries.write(with_chart_date(read_table(spark, data_dir, "chart_entries")))
    return charts, EnrichmentStore(spark, f"{scratch_dir}/enriched")


def enrich_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every chart date and summarize the output per day and country."""
    charts, store = _create_stores(spark, data_dir)
    run_enrich(spark, charts.path, table_path(data_dir, "api_responses"), store.path)
    join_keys = list(RANKING_KEY)
    rankings = store.rankings.read().groupBy(join_keys)
    episode_ids = collect_in_order(col("episode_id").cast("string"), "position").alias(
        "episode_ids"
    )
    summary = charts.entries.read().select(join_keys).distinct()
    for counts in (
        rankings.agg(
            count("*").alias("ranking_rows"),
            min_by("clustered_title", "position").alias("top_title"),
        ),
        store.episodes.read().groupBy(join_keys).agg(count("*").alias("episode_rows")),
        store.jobs().groupBy(join_keys).agg(count("*").alias("job_rows"), episode_ids),
    ):
        summary = summary.join(counts, join_keys, "left")
    count_columns = ["ranking_rows", "episode_rows", "job_rows"]
    return summary.fillna(0, count_columns).select(
        *join_keys,
        *count_columns,
        "top_title",
        coalesce("episode_ids", array()).alias("job_episode_ids"),
    )


def enrich_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a top-10 run interrupted before its last three days, rerun with defaults and return the rankings."""
    charts, store = _create_stores(spark, data_dir)
    top10_settings = EnrichSettings(ranking=RankingSettings(limit=10))
    processed_days = sorted(day for (day,) in charts.entries.finished())[:-3]
    Enrichment(
        charts,
        processed_days,
        read_table(spark, data_dir, "api_responses"),
        store,
        top10_settings,
    ).write_rankings()
    run_enrich(spark, charts.path, table_path(data_dir, "api_responses"), store.path)
    is_from_first_run = (col("title_limit") == top10_settings.ranking.limit).alias(
        "kept"
    )
    rankings = store.rankings.read()
    return rankings.select(
        *RANKING_KEY,
        "position",
        "clustered_title",
        "borda_score",
        "podcasting_index_id",
        is_from_first_run,
    )


def enrich_catch_up_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate marker-based incremental runs with a three-day outage before the last, and return the stored episodes.

    The last run's window covers the outage. job_index is an episode's position in its day's job list, if any.
    """
    charts, store = _create_stores(spark, data_dir)
    days = sorted(day for (day,) in charts.entries.finished())
    pre_outage_days = [
        day
        for day in days
        if (date.fromisoformat(days[-1]) - date.fromisoformat(day)).days > 3
    ]
    responses_path = table_path(data_dir, "api_responses")
    settings = EnrichSettings(since_marker=True)
    for run_days in filter(None, (pre_outage_days, days[-1:])):
        run_enrich(spark, charts.path, responses_path, store.path, settings, run_days)
    join_keys = [*RANKING_KEY, "podcast_clustered_title", "episode_id"]
    jobs = store.jobs().withColumn("episode_id", col("episode_id").cast("string"))
    joined = store.episodes.read().join(
        jobs.select(*join_keys, col("position").alias("job_index")), join_keys, "left"
    )
    return joined.select(
        *join_keys, "podcast_id", "release_date", "audio_source", "since", "job_index"
    )


def daily_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily pipeline on landed pages and return the 'us' rankings with episode and job counts per show."""
    scratch_dir = new_scratch_path(spark, "daily")
    run_daily(
        spark,
        table_path(data_dir, "chart_pages"),
        table_path(data_dir, "api_responses"),
        scratch_dir,
    )
    store = EnrichmentStore(spark, f"{scratch_dir}/{ENRICHED_FOLDER}")
    rankings = store.rankings.read().drop("country", "scraped_at", "title_limit")
    outputs = {"episode_count": store.episodes.read(), "job_count": store.jobs()}
    summary = rankings
    for name, df in outputs.items():
        per_show = df.groupBy(
            "chart_date", col("podcast_clustered_title").alias("clustered_title")
        )
        summary = summary.join(
            per_show.agg(count("*").alias(name)),
            ["chart_date", "clustered_title"],
            "left",
        )
    return summary.fillna(0, list(outputs)).select(*rankings.columns, *outputs)
