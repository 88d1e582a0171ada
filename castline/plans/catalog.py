"""Show and episode queries over catalog API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from castline.jobs.catalog import CatalogStore
from castline.operators import catalog, matching, payloads
from castline.scratch import new_scratch_path
from castline.sources.tables import read_table
from castline.streaming.replay import split_by_time


def _read_responses_and_record_rejects(
    spark: SparkSession, data_dir: str, endpoint: str
) -> DataFrame:
    """Return all responses for an endpoint after recording the invalid ones as rejects."""
    responses = read_table(spark, data_dir, "api_responses").filter(
        col("endpoint") == endpoint
    )
    CatalogStore(spark, new_scratch_path(spark, "catalog")).set_aside(responses)
    return responses


def catalog_search_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct search hits from both APIs. Invalid responses are quarantined with a reason."""
    return payloads.extract_search_candidates(
        _read_responses_and_record_rejects(spark, data_dir, "search")
    ).distinct()


def episode_payload_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct episode lookup results from both APIs. Invalid responses are quarantined with a reason."""
    return payloads.extract_lookup_episodes(
        _read_responses_and_record_rejects(spark, data_dir, "episodes")
    ).distinct()


def catalog_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert search responses in two chronological batches and return the stored show catalog."""
    store = CatalogStore(spark, new_scratch_path(spark, "catalog"))
    for batch in split_by_time(
        read_table(spark, data_dir, "api_responses"), "fetched_at", 2
    ):
        store.load_searches(batch)
    return store.shows()


def episode_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert lookup responses in two chronological batches and return the stored episode table."""
    store = CatalogStore(spark, new_scratch_path(spark, "catalog"))
    for batch in split_by_time(
        read_table(spark, data_dir, "api_responses"), "fetched_at", 2
    ):
        store.load_lookups(batch)
    return store.episodes()


def recent_episode_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five latest episodes of the past day for each poll of the recent-episode feeds."""
    return catalog.recent_feed(read_table(spark, data_dir, "api_responses"))


def latest_episodes_per_show(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog show's five latest episodes, with the audio URL if it is playable."""
    return catalog.latest_episodes(
        catalog.current_episodes(read_table(spark, data_dir, "api_responses"))
    )


def catalog_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each catalog show's title history, for diagnosing chart titles that stopped matching."""
    return catalog.build_title_history(read_table(spark, data_dir, "api_responses"))


def release_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each show's release frequency and playable audio totals, for sizing lookback windows and limits."""
    return catalog.compute_publishing_profile(
        catalog.current_episodes(read_table(spark, data_dir, "api_responses"))
    )


def search_best_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-matching catalog hit for each searched title."""
    return matching.find_best_search_matches(
        read_table(spark, data_dir, "api_responses")
    )


def catalog_fuzzy_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chart title's best fuzzy match in the full catalog, including titles never searched for."""
    shows = catalog.current_shows(read_table(spark, data_dir, "api_responses"))
    return matching.match_catalog(read_table(spark, data_dir, "chart_entries"), shows)


def chart_id_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all chart entries with store ids backfilled from search matches."""
    return matching.backfill_ids(
        read_table(spark, data_dir, "chart_entries"), search_best_match(spark, data_dir)
    )
