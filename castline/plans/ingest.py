"""Queries for chart page parsing, chart store ingestion and data quality checks on scraped and landed inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from castline.jobs.ingest import ChartIngest, ChartStore, run_ingest
from castline.operators import charts, rejects
from castline.operators.chart_history import find_outages
from castline.operators.pages import (
    extract_charts,
    explode_chart_entries,
    get_page_status,
)
from castline.scratch import new_scratch_path
from castline.sources.tables import read_table, table_path


def _extract_entries_for_layout(
    spark: SparkSession, data_dir: str, layout: str
) -> DataFrame:
    return explode_chart_entries(
        extract_charts(read_table(spark, data_dir, "chart_pages"), layout)
    )


def card_page_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ranked titles from pages with a card layout."""
    return _extract_entries_for_layout(spark, data_dir, "cards").select(
        "job_id", "rank", "podcast_title"
    )


def table_page_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ranked titles from pages with a table layout, excluding header and ad rows."""
    return _extract_entries_for_layout(spark, data_dir, "table").select(
        "job_id", "rank", "podcast_title"
    )


def embedded_page_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ranked titles and store ids from pages that embed their chart as JSON."""
    return _extract_entries_for_layout(spark, data_dir, "embedded").select(
        "job_id", "rank", "podcast_title", "itunes_id"
    )


def scrape_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scrape status and entry count of each landed page."""
    return get_page_status(
        extract_charts(read_table(spark, data_dir, "chart_pages"))
    ).drop("chart_date")


def chart_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all landed pages into a new chart store and return its entries."""
    store = ChartStore(spark, new_scratch_path(spark, "charts"))
    run_ingest(spark, table_path(data_dir, "chart_pages"), store.path)
    return store.entries.read()


def _create_store_with_history(spark: SparkSession, data_dir: str) -> ChartStore:
    store = ChartStore(spark, new_scratch_path(spark, "charts"))
    store.load(
        read_table(spark, data_dir, "chart_entries"),
        read_table(spark, data_dir, "scrape_jobs"),
    )
    return store


def chart_day_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite re-scraped date partitions from the landed pages and return the chart history."""
    store = _create_store_with_history(spark, data_dir)
    run_ingest(spark, table_path(data_dir, "chart_pages"), store.path, overwrite=True)
    return store.entries.read()


def chart_ingest_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate an ingest interrupted between its two writes, rerun it and return the store's job summary."""
    store = _create_store_with_history(spark, data_dir)
    interrupted_ingest = ChartIngest(read_table(spark, data_dir, "chart_pages"), store)
    interrupted_ingest.write_entries(interrupted_ingest.report.written_days[:1])
    run_ingest(spark, table_path(data_dir, "chart_pages"), store.path)
    return store.job_summary()


def chart_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each scrape job for duplicates, blank titles, rank gaps, missing ids and consistency with its status."""
    return charts.validate_scrape_jobs(
        read_table(spark, data_dir, "chart_entries"),
        read_table(spark, data_dir, "scrape_jobs"),
    )


def chart_scope_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter entries by platform, country and genre allow-lists, and add default ranking columns."""
    return charts.charts_in_scope(
        read_table(spark, data_dir, "chart_entries"),
        platforms=("orvella", "nosuch"),
        countries=("us", "pl"),
        genres=("top_podcasts", "news"),
    )


def missing_chart_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find planned chart lists that have no entries on a given day, with the reason."""
    tables = (
        read_table(spark, data_dir, name)
        for name in ("chart_plans", "scrape_jobs", "chart_entries")
    )
    return charts.find_missing_lists(*tables)


def scrape_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each chart list's consecutive scrape failures and when it recovered."""
    return find_outages(read_table(spark, data_dir, "scrape_jobs"))


def rejected_input_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily rejection rates by input type and reason. A spike indicates a format change."""
    return rejects.compute_rejection_rates(
        rejects.count_page_outcomes(read_table(spark, data_dir, "chart_pages")),
        rejects.count_response_outcomes(read_table(spark, data_dir, "api_responses")),
        rejects.count_job_outcomes(read_table(spark, data_dir, "control_files")),
        rejects.count_line_outcomes(read_table(spark, data_dir, "transcript_files")),
        rejects.count_paragraph_file_outcomes(
            read_table(spark, data_dir, "paragraph_files")
        ),
        rejects.count_log_outcomes(read_table(spark, data_dir, "log_requests")),
    )
