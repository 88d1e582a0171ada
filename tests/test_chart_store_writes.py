"""Tests for chart store writes: shuffle counts, deduplication, null or empty values and skewed date partitions."""

import json
from datetime import UTC, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from castline.jobs.ingest import ChartIngest, ChartStore, IngestReport
from castline.schemas import CHART_ENTRIES, CHART_PAGES, ENTRY_COLUMNS, SCRAPE_JOBS
from tests.support import read_files_recursively, collect_sorted_tuples

NOON, NEXT_NOON = (datetime(2024, 9, day, 12, tzinfo=UTC) for day in (5, 6))
CHART_LIST = ("site", "app", "us", "news")


@pytest.fixture
def shuffles(spark, monkeypatch):
    """Record a (target name, shuffle count) pair for each checkpoint and Parquet write."""
    df_class = type(spark.range(0))
    original_parquet = DataFrameWriter.parquet
    original_checkpoint = df_class.checkpoint
    shuffle_counts = []

    def record_shuffle_count(name, df):
        shuffle_counts.append(
            (name, df._jdf.queryExecution().executedPlan().toString().count("Exchange"))
        )

    def spy_parquet(writer, path):
        record_shuffle_count(path.rsplit("/", 1)[1], writer._df)
        original_parquet(writer, path)

    def spy_checkpoint(df, eager):
        record_shuffle_count("checkpoint", df)
        return original_checkpoint(df, eager)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_parquet)
    monkeypatch.setattr(df_class, "checkpoint", spy_checkpoint)
    return shuffle_counts


def load(spark, store_dir, entries, jobs):
    store = ChartStore(spark, str(store_dir))
    store.load(
        spark.createDataFrame(entries, CHART_ENTRIES),
        spark.createDataFrame(jobs, SCRAPE_JOBS),
    )
    return store


def test_history_is_loaded_with_one_shuffle_per_table(spark, tmp_path, shuffles):
    load(
        spark,
        tmp_path,
        [(1, *CHART_LIST, 1, "quiz night", NOON, "")],
        [(1, *CHART_LIST, NOON, "success")],
    )
    assert sorted(shuffles) == [("entries", 1), ("status", 1)]


def test_load_drops_only_exact_duplicates(spark, tmp_path):
    entries = [
        (1, *CHART_LIST, 1, "quiz night", NOON, ""),
        (1, *CHART_LIST, 1, "quiz night", NOON, None),
        (1, *CHART_LIST, 1, "quiz night", NEXT_NOON, ""),
        (1, *CHART_LIST, 1, "", NOON, ""),
        (1, *CHART_LIST, 1, None, NOON, ""),
        (None, None, None, None, None, None, None, NOON, None),
    ]
    jobs = [
        (1, *CHART_LIST, NOON, "success"),
        (1, *CHART_LIST, NOON, "failed"),
        (None, *CHART_LIST, NEXT_NOON, None),
    ]
    store = load(spark, tmp_path, entries * 3, jobs * 3)
    assert collect_sorted_tuples(
        store.entries.read(), *ENTRY_COLUMNS
    ) == collect_sorted_tuples(spark.createDataFrame(entries, CHART_ENTRIES))
    assert collect_sorted_tuples(
        store.status.read().drop("chart_date")
    ) == collect_sorted_tuples(spark.createDataFrame(jobs, SCRAPE_JOBS))
    assert store.finished_days() == {"2024-09-05", "2024-09-06"}


def test_empty_load_writes_no_files(spark, tmp_path):
    load(spark, tmp_path, [], [])
    assert read_files_recursively(tmp_path) == {}


def test_skewed_date_partition_is_split_across_writers_without_fragmenting_small_partitions(
    spark, tmp_path
):
    entries_df = spark.range(300_000).selectExpr(
        "if(id < 240000, 0, id div 10) AS job_id",
        *(
            f"'{value}' AS {name}"
            for name, value in zip(
                ("source", "platform", "country", "sort_by"), CHART_LIST
            )
        ),
        "int(id) AS rank",
        "'quiz night' AS podcast_title",
        "timestamp_seconds(86400 * if(id < 240000, 0, 1 + id div 10 % 20)) AS scraped_at",
        "'' AS itunes_id",
    )
    ChartStore(spark, str(tmp_path)).load(
        entries_df, spark.createDataFrame([], SCRAPE_JOBS)
    )
    rows_per_file = [
        pq.read_metadata(path).num_rows for path in tmp_path.glob("entries/*/*.parquet")
    ]
    assert sum(rows_per_file) == 300_000 and max(rows_per_file) < 120_000
    assert len(rows_per_file) < 21 + spark.sparkContext.defaultParallelism


def page(job_id, titles, scraped_at=NOON):
    """Build a synthetic chart page row. If `titles` is None, the HTML is null to simulate a failed scrape."""
    chart_json = json.dumps(
        {
            "props": {
                "pageProps": {"podcasts": [{"name": title} for title in titles or []]}
            }
        }
    )
    html = f'<div role="list"></div><script id="__NEXT_DATA__">{chart_json}</script>'
    url = "https://charts.example/news"
    return (
        job_id,
        "site",
        "embedded",
        "app",
        "us",
        "news",
        scraped_at,
        url,
        None if titles is None else html,
    )


def test_ingest_shuffles_once_per_write_and_not_before_checkpoint(
    spark, tmp_path, shuffles
):
    store = ChartStore(spark, str(tmp_path))
    pages_df = spark.createDataFrame([page(1, ["quiz night"])], CHART_PAGES)
    ChartIngest(pages_df, store).run()
    ChartIngest(pages_df, store, overwrite=True).run()
    table_writes = [("entries", 1), ("status", 1)]
    assert shuffles == [
        ("checkpoint", 0),
        *table_writes,
        ("checkpoint", 0),
        *table_writes,
        *table_writes,
    ]


def test_restart_deduplicates_identical_pages_and_keeps_distinct_pages_of_same_job(
    spark, tmp_path
):
    page_rows = [
        page(1, ["quiz", "talk"]),
        page(1, ["quiz", "news"]),
        page(None, ["brief"]),
        page(2, []),
        page(3, None),
        page(4, None, NEXT_NOON),
    ]
    store = ChartStore(spark, str(tmp_path))
    pages_df = spark.createDataFrame(page_rows * 3, CHART_PAGES)
    interrupted_ingest = ChartIngest(pages_df, store)
    interrupted_ingest.write_entries([])
    interrupted_ingest.write_entries(interrupted_ingest.report.written_days)
    assert ChartIngest(pages_df, store).run() == IngestReport(
        ["2024-09-05"], [], ["2024-09-06"]
    )

    expected_entries = [
        (1, 1, "quiz"),
        (1, 1, "quiz"),
        (1, 2, "news"),
        (1, 2, "talk"),
        (None, 1, "brief"),
    ]
    expected_statuses = [
        (1, "success"),
        (1, "success"),
        (2, "success"),
        (3, "failed"),
        (None, "success"),
    ]
    assert (
        collect_sorted_tuples(store.entries.read(), "job_id", "rank", "podcast_title")
        == expected_entries
    )
    assert (
        collect_sorted_tuples(store.status.read(), "job_id", "status")
        == expected_statuses
    )
