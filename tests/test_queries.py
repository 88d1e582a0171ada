"""Test each exact query against its brute-force reference and, where available, its SQL reference."""

from functools import cache
from importlib import import_module

import duckdb
import pytest

from castline.plans import (
    get_all_queries,
    catalog_sql,
    ingest_sql,
    ranking_sql,
    streams_sql,
    text_sql,
    transcription_sql,
)
from castline.schemas import TABLES
from tests.query_columns import QUERY_SCHEMAS
from tests.support import LARGE_INPUT_CONF, assert_same_rows, collect_rows, settings

QUERIES = get_all_queries()

# Approximate queries and ML models have no single correct result, so they are tested separately.
APPROXIMATE_QUERIES = {
    "approx_distinct_titles",
    "approx_frequent_lemmas",
    "approx_similar_title_pairs",
    "approx_task_percentiles",
    "next_day_rank_forecast",
    "paragraph_topics",
    "transcript_category_classifier",
}

SQL_QUERIES = {
    "chart_validation": ingest_sql.JOB_CHECKS,
    "chart_scope_filter": ingest_sql.ENTRIES_IN_SCOPE,
    "missing_chart_lists": ingest_sql.MISSING_LISTS,
    "scrape_outages": ingest_sql.OUTAGES,
    "adaptive_top_entries": ranking_sql.ENTRIES_TO_COMMON_DEPTH,
    "weighted_borda_entries": ranking_sql.WEIGHTED_SCORES,
    "catalog_search_rows": catalog_sql.SEARCH_HITS,
    "episode_payload_rows": catalog_sql.LISTED_EPISODES,
    "catalog_upsert": catalog_sql.CURRENT_SHOWS,
    "episode_upsert": catalog_sql.CURRENT_EPISODES,
    "latest_episodes_per_show": catalog_sql.LATEST_EPISODES,
    "catalog_title_history": catalog_sql.TITLE_VERSIONS,
    "release_cadence": catalog_sql.PUBLISHING_PROFILES,
    "queue_backlog": transcription_sql.QUEUE_LENGTHS,
    "transcript_assembly_job": transcription_sql.ASSEMBLED_TRANSCRIPTS,
    "transcription_resume_plan": transcription_sql.RESUME_ACTIONS,
    "segment_episode_clock": transcription_sql.EPISODE_TIMESTAMPS,
    "segment_progress": transcription_sql.SEGMENT_PROGRESS_INCREASES,
    "run_log_archive_job": transcription_sql.ARCHIVED_LOGS,
    "run_log_problems": transcription_sql.LOG_PROBLEMS,
    "transcript_segments": text_sql.SEGMENTS,
    "pause_islands": text_sql.SPEECH_ISLANDS,
    "show_speech_profile": text_sql.SPEECH_PROFILES,
    "paragraph_token_job": text_sql.LEMMA_LISTS,
    "naive_clean_job": text_sql.CLEANED_WITHOUT_LEXICON,
    "task_progress_stream": streams_sql.PROGRESS_INCREASES,
    "task_state_stream": streams_sql.TASK_STATES,
    "retry_schedule_stream": streams_sql.RETRY_SCHEDULE,
    "task_timeout_stream": streams_sql.OVERDUE_RUNS,
    "idempotent_results_stream": streams_sql.OUTPUT_RESULTS,
    "task_throughput_stream": streams_sql.WINDOW_COUNTS,
    "new_episode_stream": streams_sql.FIRST_SEEN_EPISODES,
    "live_chunk_text_stream": streams_sql.CHUNK_TEXTS,
}

# Together, these queries cover every step that switches code path when its measured input size is large.
SIZE_DEPENDENT_QUERIES = [
    "catalog_fuzzy_match",
    "catalog_title_history",
    "cluster_threshold_sweep",
    "consensus_walk_ranking",
    "daily_rank_movers",
    "fair_backlog_order",
    "paragraph_rejoin",
    "paragraph_token_job",
    "queue_backlog",
    "release_cadence",
    "scrape_outages",
    "show_identity_groups",
    "show_mentions",
    "spoken_phrases",
    "transcribed_episodes_job",
    "transcript_keywords",
    "transcript_search",
    "transcript_search_index",
]


@pytest.fixture(scope="module")
def result_of(spark, tables):
    @cache
    def run_query(query_name):
        result_df = QUERIES[query_name](spark, tables.folder)
        assert ", ".join(map(" ".join, result_df.dtypes)) == QUERY_SCHEMAS[query_name]
        return collect_rows(result_df)

    return run_query


@pytest.fixture(scope="module")
def no_input(request):
    return request.config.getoption("--tables") == "empty"


@pytest.fixture(scope="module")
def database(tables):
    with duckdb.connect() as connection:
        for table_name in TABLES:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{tables.folder}/{table_name}.parquet'"
            )
        yield connection


def brute_force(name, tables):
    return getattr(
        import_module(
            QUERIES[name].__module__.replace("castline.plans", "tests.brute_force")
        ),
        name,
    )(tables)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in APPROXIMATE_QUERIES]
)
def test_query_matches_brute_force(name, result_of, tables, no_input):
    assert_same_rows(result_of(name), brute_force(name, tables), no_input)


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_query_matches_sql(name, result_of, database, no_input):
    sql_result = database.sql(SQL_QUERIES[name])
    columns = list(sql_result.columns)
    assert all(list(row) == columns for row in result_of(name))
    assert_same_rows(
        result_of(name),
        [dict(zip(columns, row)) for row in sql_result.fetchall()],
        no_input,
    )


@pytest.mark.parametrize("name", SIZE_DEPENDENT_QUERIES)
def test_large_input_code_paths_match_brute_force(name, spark, tables, no_input):
    with settings(spark, LARGE_INPUT_CONF):
        assert_same_rows(
            collect_rows(QUERIES[name](spark, tables.folder)),
            brute_force(name, tables),
            no_input,
        )
