"""Expected output schema of each built-in query, including column order."""

QUERY_SCHEMAS = {
    "card_page_entries": "job_id bigint, rank int, podcast_title string",
    "table_page_entries": "job_id bigint, rank int, podcast_title string",
    "embedded_page_entries": "job_id bigint, rank int, podcast_title string, itunes_id string",
    "scrape_status": (
        "job_id bigint, source string, platform string, country string, sort_by string, scraped_at timestamp, "
        "status string, entry_count bigint"
    ),
    "chart_ingest_job": (
        "chart_date date, job_id bigint, source string, platform string, country string, sort_by string, rank int, "
        "podcast_title string, scraped_at timestamp, itunes_id string"
    ),
    "chart_day_overwrite": (
        "chart_date date, job_id bigint, source string, platform string, country string, sort_by string, rank int, "
        "podcast_title string, scraped_at timestamp, itunes_id string"
    ),
    "chart_ingest_restart": "chart_date date, job_id bigint, status string, entry_count bigint",
    "chart_validation": (
        "job_id bigint, status string, entry_count bigint, repeated_rows bigint, blank_titles bigint, "
        "repeated_titles bigint, missing_ranks bigint, missing_ids bigint, consistent boolean"
    ),
    "chart_scope_filter": (
        "chart_date date, job_id bigint, source string, platform string, country string, sort_by string, rank int, "
        "podcast_title string, scraped_at timestamp, itunes_id string, podcasting_index_id string, borda_score int"
    ),
    "missing_chart_lists": (
        "chart_date date, source string, platform string, country string, sort_by string, reason string"
    ),
    "scrape_outages": (
        "first_job_id bigint, source string, platform string, country string, sort_by string, "
        "first_failed_at timestamp, last_failed_at timestamp, failures bigint, recovered_at timestamp"
    ),
    "rejected_input_report": "landed_date date, kind string, reason string, items bigint, share double",
    "title_normalize": "podcast_title string, normalized_title string",
    "similar_title_pairs": "title_a string, title_b string, similarity double",
    "approx_similar_title_pairs": "title_a string, title_b string, similarity double",
    "title_clusters": "chart_date date, normalized_title string, clustered_title string, entry_count bigint",
    "cluster_threshold_sweep": (
        "threshold int, chart_date date, title_count bigint, cluster_count bigint, largest_cluster bigint, "
        "mixed_clusters bigint, split_ids bigint"
    ),
    "title_registry_merge": "normalized_title string, show_title string, first_seen date, last_seen date",
    "show_identity_groups": "normalized_title string, group_title string, title_count bigint, id_count bigint",
    "adaptive_top_entries": (
        "chart_date date, country string, job_id bigint, rank int, source string, platform string, sort_by string, "
        "podcast_title string, top_used int"
    ),
    "weighted_borda_entries": (
        "chart_date date, country string, job_id bigint, rank int, source string, platform string, sort_by string, "
        "source_count bigint, source_weight double, borda_score double"
    ),
    "title_rollup": (
        "chart_date date, country string, clustered_title string, podcast_title string, source string, "
        "itunes_id string, platform array<string>, sort_by array<string>, rank double, raw_score double, "
        "scraped_at timestamp, entry_count bigint"
    ),
    "master_ranking": (
        "chart_date date, country string, position int, clustered_title string, podcast_title string, source string, "
        "platform array<string>, sort_by array<string>, rank double, borda_score double, scraped_at timestamp, "
        "itunes_id string"
    ),
    "genre_master_ranking": (
        "chart_date date, country string, position int, clustered_title string, podcast_title string, source string, "
        "platform array<string>, sort_by array<string>, rank double, borda_score double, scraped_at timestamp, "
        "itunes_id string"
    ),
    "weekly_master_ranking": (
        "week_start date, country string, position int, show_title string, raw_score double, mean_rank double, "
        "day_count int, previous_position int"
    ),
    "daily_rank_movers": (
        "chart_date date, source string, platform string, country string, sort_by string, normalized_title string, "
        "previous_date date, rank int, previous_rank int, movement string"
    ),
    "chart_streaks": (
        "country string, normalized_title string, first_date date, last_date date, day_count int, best_rank int, "
        "entry_count bigint"
    ),
    "consensus_walk_ranking": "country string, normalized_title string, score double, votes_received bigint",
    "source_agreement": "source string, placings bigint, confirmed bigint, confirmed_share double, mean_gap double",
    "approx_distinct_titles": "period string, country string, row_count bigint, distinct_titles bigint",
    "next_day_rank_forecast": (
        "source string, platform string, country string, sort_by string, normalized_title string, previous_rank int, "
        "actual_rank int, predicted_rank double"
    ),
    "catalog_search_rows": (
        "response_id bigint, position int, api string, search_term string, fetched_at timestamp, podcast_id string, "
        "title string, categories array<string>"
    ),
    "episode_payload_rows": (
        "response_id bigint, position int, api string, podcast_id string, fetched_at timestamp, episode_id string, "
        "episode_title string, release_date bigint, duration int, transcription string, audio_source string"
    ),
    "catalog_upsert": (
        "api string, podcast_id string, title string, categories array<string>, first_seen timestamp, "
        "last_seen timestamp"
    ),
    "episode_upsert": (
        "api string, podcast_id string, episode_id string, episode_title string, release_date bigint, duration int, "
        "transcription string, audio_source string, fetched_at timestamp, first_seen timestamp"
    ),
    "recent_episode_feed": (
        "response_id bigint, recency int, api string, feed_id string, feed_title string, episode_id string, "
        "episode_title string, release_date bigint, released_text string, duration int, audio_source string"
    ),
    "latest_episodes_per_show": (
        "api string, podcast_id string, recency int, episode_id string, episode_title string, release_date bigint, "
        "duration int, audio_source string"
    ),
    "catalog_title_history": (
        "api string, podcast_id string, version int, title string, valid_from timestamp, valid_to timestamp, "
        "sightings bigint"
    ),
    "release_cadence": (
        "api string, podcast_id string, episode_count bigint, first_release bigint, last_release bigint, "
        "median_gap_s double, busiest_day_count bigint, playable_count bigint, playable_seconds bigint"
    ),
    "search_best_match": "api string, search_term string, podcast_id string, matched_title string, similarity double",
    "catalog_fuzzy_match": (
        "normalized_title string, api string, podcast_id string, similarity double, candidate_count bigint"
    ),
    "chart_id_backfill": "job_id bigint, rank int, podcast_title string, itunes_id string, outcome string",
    "resolved_ranking": (
        "chart_date date, country string, position int, clustered_title string, podcast_title string, rank double, "
        "borda_score double, scraped_at timestamp, itunes_id string, podcasting_index_id string"
    ),
    "master_episodes": (
        "chart_date date, country string, podcast_clustered_title string, podcast_title string, "
        "podcast_api_id string, podcast_id string, rank double, borda_score double, scraped_at timestamp, "
        "fetched_at timestamp, episode_id string, episode_title string, release_date bigint, duration int, "
        "transcription string, audio_source string"
    ),
    "episodes_with_id_fallback": (
        "chart_date date, country string, podcast_clustered_title string, podcast_title string, "
        "podcast_api_id string, podcast_id string, rank double, borda_score double, scraped_at timestamp, "
        "fetched_at timestamp, episode_id string, episode_title string, release_date bigint, duration int, "
        "transcription string, audio_source string"
    ),
    "transcription_work_list": (
        "chart_date date, job_index int, country string, turn int, input string, output string, "
        "is_submittable boolean, podcast_clustered_title string, podcast_id string, rank double, borda_score double, "
        "episode_id string, release_date bigint, duration int"
    ),
    "fair_backlog_order": (
        "job_index bigint, podcast_id string, episode_id string, turn int, best_score double, input string"
    ),
    "category_share": (
        "chart_date date, country string, category string, show_count bigint, best_position int, score double, "
        "share double"
    ),
    "enrich_job": (
        "chart_date date, country string, ranking_rows bigint, episode_rows bigint, job_rows bigint, "
        "top_title string, job_episode_ids array<string>"
    ),
    "enrich_restart": (
        "chart_date date, country string, position int, clustered_title string, borda_score double, "
        "podcasting_index_id string, kept boolean"
    ),
    "enrich_catch_up_job": (
        "chart_date date, country string, podcast_clustered_title string, episode_id string, podcast_id string, "
        "release_date bigint, audio_source string, since bigint, job_index int"
    ),
    "daily_run_job": (
        "chart_date date, position int, clustered_title string, podcast_title string, rank double, "
        "borda_score double, itunes_id string, podcasting_index_id string, episode_count bigint, job_count bigint"
    ),
    "batch_submit_job": "path string, position int, input string, output string, outcome string",
    "job_uri_parse": (
        "role string, uri string, valid boolean, conn_name string, conn_type string, storage_unit string, "
        "key_path string"
    ),
    "pending_jobs": "output string, input string, batch_path string, listings bigint, reusable_path string",
    "job_freshness": (
        "path string, position int, scraped_epoch bigint, fetched_epoch bigint, released_text string, "
        "age_seconds bigint"
    ),
    "high_water_marks": "folder string, since bigint, since_text string, used_fallback boolean, new_jobs bigint",
    "transcription_funnel": (
        "listed_date date, listed bigint, queued bigint, started bigint, failed bigint, completed bigint, "
        "stored bigint"
    ),
    "transcript_coverage": (
        "path string, episode_id string, episode_title string, duration int, segment_count bigint, last_end_s double, "
        "coverage double"
    ),
    "transcript_redo_job": (
        "path string, input string, output string, coverage double, restarts bigint, longest_repeat bigint, "
        "verdict string, redo boolean"
    ),
    "queue_backlog": "minute_ts timestamp, waiting bigint, oldest_queued_at timestamp, workers_wanted int",
    "approx_task_percentiles": (
        "start_date date, measure string, value_count bigint, max_s double, p50 double, p90 double, p99 double"
    ),
    "task_runtime_model": "output string, duration int, example_count bigint, predicted_s double, over_limit boolean",
    "speech_recognition_job": (
        "output string, input string, status string, retries bigint, chunk_count bigint, audio_seconds double, "
        "line_count bigint, error string"
    ),
    "transcript_assembly_job": "task_id string, output_uri string, line_count bigint, body string",
    "transcription_resume_plan": (
        "task_id string, output_uri string, action string, next_chunk int, kept_segments bigint"
    ),
    "segment_episode_clock": (
        "task_id string, chunk_idx int, seg_idx int, nominal_start double, nominal_end double, measured_start double, "
        "measured_end double"
    ),
    "segment_progress": "task_id string, attempt int, pct int, chunk_idx int, seg_idx int",
    "run_log_archive_job": "path string, name string, request_id bigint, received_at timestamp, logs string",
    "run_log_problems": (
        "log_date date, level string, pattern string, line_count bigint, log_count bigint, name_count bigint"
    ),
    "transcript_segments": "path string, line_no int, start_s double, end_s double, text string",
    "pause_islands": (
        "path string, island_no int, start_s double, end_s double, segment_count bigint, pause_before double"
    ),
    "show_speech_profile": (
        "podcast_id string, file_count bigint, segment_count bigint, word_count bigint, speech_seconds double, "
        "long_pauses bigint, words_per_minute double"
    ),
    "paragraph_segmentation_job": "path string, segment_id int, start_s double, end_s double, text string",
    "transcript_text_job": (
        "path string, segment_id int, podcast_id string, start_s double, end_s double, finished array<string>"
    ),
    "paragraph_token_job": "path string, position int, finished array<string>",
    "paragraph_rejoin": (
        "path string, position int, episode_id string, segment_id int, start_s double, end_s double, text string"
    ),
    "naive_clean_job": "path string, position int, text string, word_count int",
    "lemma_frequencies": (
        "lemma string, occurrences bigint, paragraph_count bigint, file_count bigint, show_count bigint, "
        "in_lexicon boolean"
    ),
    "transcript_keywords": (
        "path string, position int, lemma string, occurrences bigint, file_count bigint, score double"
    ),
    "trending_terms": "spoken_date date, position int, lemma string, occurrences bigint, earlier bigint, lift double",
    "approx_frequent_lemmas": "country string, lemma string, estimated_count bigint, total_tokens bigint",
    "transcript_search_index": (
        "lemma string, path string, occurrences bigint, segment_ids array<int>, first_start_s double"
    ),
    "transcript_search": (
        "search_id bigint, path string, position int, occurrences bigint, segment_ids array<int>, "
        "first_start_s double"
    ),
    "spoken_phrases": "first_lemma string, second_lemma string, occurrences bigint, file_count bigint, lift double",
    "transcribed_episodes_job": (
        "podcast_id string, episode_id string, episode_title string, release_date bigint, countries array<string>, "
        "best_score double, transcript_count bigint, path string, finished array<string>"
    ),
    "show_mentions": "mentioned_id string, path string, segment_count bigint, first_line_no int, is_self boolean",
    "paragraph_topics": (
        "path string, segment_id int, token_count int, topic int, weights array<double>, top_terms array<string>"
    ),
    "transcript_category_classifier": "path string, split string, label string, predicted string, confidence double",
    "task_progress_stream": "task_id string, attempt int, pct int, event_id bigint, ts timestamp",
    "task_state_stream": (
        "task_id string, state string, state_ts timestamp, first_ts timestamp, retries int, is_terminal boolean"
    ),
    "retry_schedule_stream": (
        "task_id string, attempt int, cause string, failed_at timestamp, due_at timestamp, permanent boolean, "
        "restarted_at timestamp"
    ),
    "task_timeout_stream": "event_id bigint, task_id string, attempt int, started_at timestamp, deadline timestamp",
    "idempotent_results_stream": (
        "output_uri string, task_id string, input_uri string, completed_at timestamp, completions bigint"
    ),
    "task_throughput_stream": (
        "window_start timestamp, queued bigint, started bigint, completed bigint, failed bigint, timed_out bigint, "
        "active_tasks bigint, late_events bigint"
    ),
    "master_ranking_stream": (
        "chart_date date, country string, position int, clustered_title string, podcast_title string, rank double, "
        "borda_score double"
    ),
    "new_episode_stream": (
        "api string, podcast_id string, episode_id string, episode_title string, release_date bigint, "
        "audio_source string, first_seen timestamp, delay_seconds bigint"
    ),
    "live_chunk_text_stream": (
        "task_id string, chunk_idx int, attempt int, segment_count bigint, last_end_s double, text string"
    ),
    "transcript_pickup_stream": "path string, run_no int, paragraph_count bigint, token_count bigint",
}
