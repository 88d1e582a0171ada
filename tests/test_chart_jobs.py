"""Tests for the output written by the ingest job, the enrichment job and the daily pipeline."""

import json
from datetime import UTC, datetime

import pytest

from castline.cli import main
from castline.jobs.catalog import CatalogStore, TitleRegistry
from castline.jobs.daily import run_daily
from castline.jobs.enrich import EnrichmentStore, EnrichSettings, run_enrich
from castline.jobs.ingest import ChartIngest, ChartStore, run_ingest
from castline.operators.catalog import episode_limit
from castline.operators.charts import (
    charts_in_scope,
    validate_scrape_jobs,
    with_chart_date,
)
from castline.operators.ranking import (
    RankingSettings,
    rank_shows,
    aggregate_by_show,
    score_entries,
)
from castline.operators.work_lists import (
    TranscriptTarget,
    attach_episodes,
    select_transcription_jobs,
)
from castline.schemas import API_RESPONSES, BATCH_JOB_FIELDS, CHART_ENTRIES
from castline.sources.tables import read_table
from tests.brute_force import catalog, ingest, ranking
from tests.brute_force.common import load_json
from tests.support import (
    assert_same_rows,
    read_files_recursively,
    collect_rows,
    collect_sorted_tuples,
)

NOON = datetime(2024, 9, 5, 12, tzinfo=UTC)


def get_chart_pages_path(tables):
    return f"{tables.folder}/chart_pages.parquet"


def get_api_responses_path(tables):
    return f"{tables.folder}/api_responses.parquet"


def test_ingest_is_idempotent(spark, awkward, tmp_path):
    first_report = run_ingest(spark, get_chart_pages_path(awkward), str(tmp_path))
    output_files = read_files_recursively(tmp_path)
    second_report = run_ingest(spark, get_chart_pages_path(awkward), str(tmp_path))
    assert (second_report.written_days, second_report.kept_days) == (
        [],
        first_report.written_days,
    )
    assert read_files_recursively(tmp_path) == output_files

    assert first_report.days_without_entries == ["2024-09-10", "2024-09-14"]
    ingested_pages = [
        page
        for page in awkward.rows("chart_pages")
        if str(page["scraped_at"].date()) in first_report.written_days
    ]
    assert (
        json.loads(output_files["latest.json"])["ISO_date"]
        == max(page["scraped_at"] for page in ingested_pages).isoformat()
    )


def test_ingest_filters_by_source_and_country(spark, awkward, tmp_path):
    assert (
        run_ingest(
            spark, get_chart_pages_path(awkward), str(tmp_path), sources="nosuch"
        ).written_days
        == []
    )
    assert read_files_recursively(tmp_path) == {}
    main(
        [
            "ingest",
            get_chart_pages_path(awkward),
            str(tmp_path),
            "--sources",
            "alpha",
            "nosuch",
            "--countries",
            "pl",
        ]
    )
    expected = [
        row
        for row in ingest.chart_ingest_job(awkward)
        if (row["source"], row["country"]) == ("alpha", "pl")
    ]
    assert_same_rows(
        collect_rows(ChartStore(spark, str(tmp_path)).entries.read()), expected
    )


def test_interrupted_overwrite_marks_day_incomplete_and_preserves_other_days(
    spark, awkward, tmp_path
):
    store = ChartStore(spark, str(tmp_path))
    pages_df = read_table(spark, awkward.folder, "chart_pages")
    day, *other_days = ChartIngest(pages_df, store).run().written_days
    other_files = {
        path: content
        for path, content in read_files_recursively(tmp_path).items()
        if day not in path
    }
    ChartIngest(pages_df, store, overwrite=True).write_entries([day])
    assert store.finished_days() == set(other_days)
    assert ChartIngest(pages_df, store).run().written_days == [day]
    assert other_files.items() <= read_files_recursively(tmp_path).items()


def test_interrupted_overwrite_keeps_reads_consistent_and_backfill_preserves_marker(
    spark, awkward, tmp_path
):
    store = ChartStore(spark, str(tmp_path))
    pages_df = read_table(spark, awkward.folder, "chart_pages")
    day = ChartIngest(pages_df, store).run().written_days[0]
    initial_summary = collect_sorted_tuples(store.job_summary())
    marker = (tmp_path / "latest.json").read_text()
    rescraped_df = with_chart_date(pages_df).filter(
        f"chart_date = '{day}' AND source != 'alpha'"
    )

    ChartIngest(rescraped_df, store, overwrite=True).write_entries([day])
    interrupted_summary = collect_sorted_tuples(store.job_summary())
    ChartIngest(rescraped_df, store).run()
    assert (
        initial_summary
        != interrupted_summary
        == collect_sorted_tuples(store.job_summary())
    )
    assert (tmp_path / "latest.json").read_text() == marker


def test_catch_up_starts_at_marker_and_backfill_does_not_rewind_it(
    spark, small, tmp_path
):
    entries_df = read_table(spark, small.folder, "chart_entries")
    ChartStore(spark, f"{tmp_path}/charts").entries.write(with_chart_date(entries_df))
    store = EnrichmentStore(spark, f"{tmp_path}/out")
    marker_path = tmp_path / "out/latest.json"

    def enrich_and_read_marker(day, *options):
        main(
            [
                "enrich",
                f"{tmp_path}/charts",
                get_api_responses_path(small),
                store.path,
                "--days",
                f"2024-09-{day}",
                *options,
            ]
        )
        return json.loads(marker_path.read_text())["date_str"]

    marker_path.parent.mkdir()
    marker_path.write_text("unreadable")
    assert (
        enrich_and_read_marker("10", "--since-marker", "--fallback-days", "3")
        == "2024-09-11 00:00:00"
    )
    first_run_files = {
        path: content
        for path, content in read_files_recursively(store.path).items()
        if "date=" in path
    }
    assert (
        enrich_and_read_marker("14", "--since-marker")
        == enrich_and_read_marker("12", "--since-marker")
        == enrich_and_read_marker("03")
        == "2024-09-15 00:00:00"
    )
    assert first_run_files.items() <= read_files_recursively(store.path).items()
    episodes_df = store.episodes.read()
    windows_df = episodes_df.selectExpr(
        "day(chart_date)", "day(timestamp(since))", "day(timestamp(release_date))"
    )
    assert {row[:2] for row in collect_sorted_tuples(windows_df)} == {
        (3, 3),
        (10, 8),
        (14, 11),
    }
    assert {
        release_day
        for day, _, release_day in collect_sorted_tuples(windows_df)
        if day == 14
    } == {11, 12, 13, 14}


def test_similarity_setting_controls_word_order_sensitivity(spark, tmp_path):
    titles = enumerate(("morning quiz", "quiz morning"), 1)
    rows = [
        (1, "site", "app", "us", "news", rank, title, NOON, "")
        for rank, title in titles
    ]
    entries_df = spark.createDataFrame(rows, CHART_ENTRIES)
    for similarity, expected_count in (("word_sorted", 1), ("plain", 2)):
        assert (
            rank_shows(entries_df, RankingSettings(similarity=similarity)).count()
            == expected_count
        )
    registry = TitleRegistry(spark, str(tmp_path), similarity="plain")
    registry.merge(entries_df)
    assert len(set(collect_sorted_tuples(registry.read(), "show_title"))) == 2


def test_daily_pipeline_writes_outputs_and_stricter_rerun_clears_day(
    spark, small, tmp_path
):
    main(
        [
            "daily",
            get_chart_pages_path(small),
            get_api_responses_path(small),
            str(tmp_path),
            "--job-limit",
            "2",
            "--storage-type",
            "s3",
        ]
    )
    output_files = read_files_recursively(tmp_path)
    job_list_paths = sorted(
        path for path in output_files if path.startswith("enriched/jobs/")
    )
    assert output_files["enriched/batch_job.json"] == output_files[job_list_paths[-1]]
    assert output_files["enriched/latest.json"] and output_files["charts/latest.json"]
    assert {
        path.split("/")[1] for path in output_files if path.startswith("logs/")
    } == {"ingest_logs", "enrich_logs"}
    jobs = json.loads(output_files[job_list_paths[0]])
    assert [list(job) for job in jobs] == [list(BATCH_JOB_FIELDS)] * 2
    output_prefix = "default+s3://media/transcriptions/date=2024-09-15/country=us"
    assert [job["output"] for job in jobs] == [
        f"{output_prefix}/0.txt",
        f"{output_prefix}/1.txt",
    ]

    # Similarity scores never exceed 100, so this run matches no shows for its day.
    strict_settings = EnrichSettings(
        RankingSettings(countries="us"), match_threshold=100
    )
    run_enrich(
        spark,
        f"{tmp_path}/charts",
        get_api_responses_path(small),
        f"{tmp_path}/enriched",
        strict_settings,
        "2024-09-15",
        True,
    )
    store = EnrichmentStore(spark, f"{tmp_path}/enriched")
    for df in (store.rankings.read(), store.episodes.read(), store.jobs()):
        assert {
            chart_date.day for (chart_date,) in collect_sorted_tuples(df, "chart_date")
        } == {16, 17}


def test_failed_stage_writes_log_but_no_marker(spark, small, tmp_path):
    with pytest.raises(Exception, match="absent.parquet"):
        run_daily(
            spark,
            get_chart_pages_path(small),
            f"{tmp_path}/absent.parquet",
            str(tmp_path),
        )
    (log,) = read_files_recursively(tmp_path / "logs/enrich_logs").values()
    assert b"[ERROR] Stage enrich failed" in log
    assert not (tmp_path / "enriched/latest.json").exists()


def test_enrich_raises_for_day_without_charts(spark, small, tmp_path):
    with pytest.raises(FileNotFoundError, match="2020-01-01"):
        run_enrich(
            spark,
            f"{tmp_path}/charts",
            get_api_responses_path(small),
            f"{tmp_path}/out",
            days="2020-01-01",
        )


def test_catalog_loads_are_order_independent_and_idempotent(spark, awkward, tmp_path):
    store = CatalogStore(spark, str(tmp_path))
    responses_df = read_table(spark, awkward.folder, "api_responses")
    for remainder in (1, 0, 1):
        responses_df.filter(f"response_id % 2 = {remainder}").write.mode(
            "ignore"
        ).parquet(f"{tmp_path}/{remainder}")
        main(["load-catalog", f"{tmp_path}/{remainder}", str(tmp_path)])
    assert_same_rows(collect_rows(store.shows()), catalog.catalog_upsert(awkward))
    assert_same_rows(collect_rows(store.episodes()), catalog.episode_upsert(awkward))
    invalid_responses = [
        row
        for row in awkward.distinct("api_responses")
        if row["http_status"] != 200 or load_json(row["payload"], dict) is None
    ]
    assert_same_rows(
        collect_rows(store.unusable.read().drop("reason")), invalid_responses
    )


def test_title_registry_merge_is_idempotent(spark, awkward, tmp_path):
    registry = TitleRegistry(spark, f"{tmp_path}/titles")
    entries_df = read_table(spark, awkward.folder, "chart_entries")
    registry.merge(entries_df)
    ChartStore(spark, f"{tmp_path}/charts").entries.write(with_chart_date(entries_df))
    main(
        [
            "register-titles",
            f"{tmp_path}/charts",
            f"{tmp_path}/titles",
            "--days",
            "2024-09-06",
            "2024-09-11",
        ]
    )
    assert_same_rows(
        collect_rows(registry.read()), ranking.title_registry_merge(awkward)
    )


def test_aggregate_by_show_can_prefer_first_known_id(spark):
    rows = [
        (job_id, "site", "app", "us", "news", 1, "Quiz", NOON, itunes_id)
        for job_id, itunes_id in enumerate(("None", "7", "8"))
    ]
    clustered_df = score_entries(spark.createDataFrame(rows, CHART_ENTRIES)).selectExpr(
        "*", "'quiz' AS clustered_title"
    )
    assert collect_sorted_tuples(aggregate_by_show(clustered_df), "itunes_id") == [
        ("",)
    ]
    assert collect_sorted_tuples(
        aggregate_by_show(clustered_df, prefer_known_id=True), "itunes_id"
    ) == [("7",)]


def test_lookback_round_robin_and_playable_only_options(spark):
    def make_episodes_response(show_id, urls):
        items = [
            {
                "id": show_id * 10 + age_days,
                "datePublished": int(NOON.timestamp()) - age_days * 86400,
                "enclosureUrl": url,
            }
            for age_days, url in enumerate(urls)
        ]
        return (
            show_id,
            "index",
            "episodes",
            str(show_id),
            NOON,
            200,
            json.dumps({"items": items}),
        )

    responses_df = spark.createDataFrame(
        [
            make_episodes_response(1, ["page", "b.mp3", "c.mp3"]),
            make_episodes_response(2, ["d.mp3"]),
        ],
        API_RESPONSES,
    )
    resolved_df = spark.range(1, 3).selectExpr(
        *(
            "date'2024-09-05' AS chart_date",
            "'us' AS country",
            "now() AS scraped_at",
            "'' AS itunes_id",
        ),
        *(
            f"string(id) AS {name}"
            for name in ("clustered_title", "podcast_title", "podcasting_index_id")
        ),
        *("double(id) AS rank", "1 / id AS borda_score"),
    )

    def select_episode_ids(episodes_df, **options):
        return [
            episode_id
            for _, episode_id in collect_sorted_tuples(
                select_transcription_jobs(episodes_df, **options),
                "job_index",
                "episode_id",
            )
        ]

    recent_episodes_df = attach_episodes(
        resolved_df, responses_df, limit=2, lookback_days=7
    )
    assert select_episode_ids(recent_episodes_df, job_limit=9) == ["10", "20", "11"]
    assert select_episode_ids(recent_episodes_df, take_turns=False) == [
        "10",
        "11",
        "20",
    ]
    assert select_episode_ids(recent_episodes_df, playable_only=True) == ["11", "20"]
    assert select_episode_ids(
        attach_episodes(
            resolved_df, responses_df, lookback_days=7, since=int(NOON.timestamp())
        )
    ) == ["10", "20"]


def test_defaults_do_not_overwrite_existing_columns(spark, awkward):
    entries_df = read_table(spark, awkward.folder, "chart_entries").selectExpr(
        "*", "'x' AS podcasting_index_id"
    )
    scoped_df = charts_in_scope(
        entries_df.filter("rank = 1"), genres=["news", "*"], top=10
    )
    assert set(
        collect_sorted_tuples(scoped_df, "podcasting_index_id", "borda_score")
    ) == {("x", 10)}
    assert len(set(collect_sorted_tuples(scoped_df, "sort_by"))) > 1


@pytest.mark.parametrize(
    "operator", [rank_shows, charts_in_scope, lambda df: validate_scrape_jobs(df, df)]
)
def test_missing_chart_column_is_named_in_error(spark, awkward, operator):
    with pytest.raises(ValueError, match="sort_by"):
        operator(read_table(spark, awkward.folder, "chart_entries").drop("sort_by"))


@pytest.mark.parametrize(
    "kind, values",
    [
        (RankingSettings, {"top": 0}),
        (RankingSettings, {"top": 1.5}),
        (RankingSettings, {"cluster_threshold": 101}),
        (RankingSettings, {"countries": " US "}),
        (RankingSettings, {"similarity": "phonetic"}),
        (EnrichSettings, {"job_limit": True}),
        (EnrichSettings, {"episode_limit": 3001}),
        (EnrichSettings, {"required_ids": "none"}),
        (TranscriptTarget, {"storage_type": "https"}),
    ],
)
def test_invalid_settings_are_rejected(kind, values):
    with pytest.raises(ValueError, match="must be"):
        kind(**values)


def test_out_of_range_episode_limit_is_clamped_for_index_api_and_rejected_for_store_api():
    assert [episode_limit("index", limit) for limit in (0, 7, 5000)] == [1, 7, 3000]
    with pytest.raises(ValueError, match="limit"):
        episode_limit("store", 5000)
