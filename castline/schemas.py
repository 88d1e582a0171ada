"""Schemas for the input tables and the JSON documents they contain."""

CHART_ENTRIES = (
    "job_id bigint, source string, platform string, country string, sort_by string, "
    "rank int, podcast_title string, scraped_at timestamp, itunes_id string"
)
SCRAPE_JOBS = (
    "job_id bigint, source string, platform string, country string, sort_by string, "
    "scraped_at timestamp, status string"
)
CHART_PAGES = (
    "job_id bigint, source string, layout string, platform string, country string, "
    "sort_by string, scraped_at timestamp, url string, html string"
)
CHART_PLANS = (
    "source string, platform string, countries array<string>, genres array<string>"
)
API_RESPONSES = (
    "response_id bigint, api string, endpoint string, request_key string, "
    "fetched_at timestamp, http_status int, payload string"
)
CONTROL_FILES = "path string, written_at timestamp, body string"
TASK_EVENTS = (
    "event_id bigint, task_id string, attempt int, ts timestamp, received_at timestamp, "
    "status string, message string, input_uri string, output_uri string"
)
SPEECH_SEGMENTS = (
    "task_id string, attempt int, chunk_idx int, seg_idx int, chunk_count int, "
    "chunk_duration double, start_s double, end_s double, text string, emitted_at timestamp"
)
TRANSCRIPT_FILES = "path string, podcast_id string, written_at timestamp, body string"
PARAGRAPH_FILES = "path string, written_at timestamp, body string"
LOG_REQUESTS = "request_id bigint, received_at timestamp, body string"
LEXICON = "form string, lemma string, is_stopword boolean"
AUDIO_FILES = "uri string, content binary"
SPEECH_MODEL = "unit_id bigint, word string, samples array<int>"
SAVED_SEARCHES = "search_id bigint, text string"

TABLES = {
    "chart_entries": CHART_ENTRIES,
    "scrape_jobs": SCRAPE_JOBS,
    "chart_pages": CHART_PAGES,
    "chart_plans": CHART_PLANS,
    "api_responses": API_RESPONSES,
    "control_files": CONTROL_FILES,
    "task_events": TASK_EVENTS,
    "speech_segments": SPEECH_SEGMENTS,
    "transcript_files": TRANSCRIPT_FILES,
    "paragraph_files": PARAGRAPH_FILES,
    "log_requests": LOG_REQUESTS,
    "lexicon": LEXICON,
    "audio_files": AUDIO_FILES,
    "speech_model": SPEECH_MODEL,
    "saved_searches": SAVED_SEARCHES,
}

# Key columns that identify a chart list and a single chart entry.
LIST_KEY = ("source", "platform", "country", "sort_by")
ENTRY_KEY = ("job_id", "rank")
ENTRY_COLUMNS = (
    "job_id",
    *LIST_KEY,
    "rank",
    "podcast_title",
    "scraped_at",
    "itunes_id",
)

# Response payloads of the two catalog APIs.
STORE_SEARCH = "results array<struct<collectionId bigint, collectionName string, genres array<string>>>"
INDEX_SEARCH = (
    "feeds array<struct<id bigint, title string, categories map<string, string>>>"
)
STORE_EPISODES = (
    "results array<struct<trackId bigint, trackName string, releaseDate string, "
    "trackTimeMillis bigint, trackViewUrl string>>"
)
INDEX_EPISODES = (
    "items array<struct<id bigint, title string, datePublished bigint, duration int, "
    "transcriptUrl string, enclosureUrl string, feedId bigint, feedTitle string>>"
)

# Chart embedded in a page's data script. Shows stay JSON strings so a malformed one doesn't affect the others.
EMBEDDED_CHART = "props struct<pageProps struct<podcasts array<string>>>"
EMBEDDED_SHOW = "name string, itunes_id string"

# One element of a paragraph file.
PARAGRAPH = (
    "struct<start double, end double, text string, episode_id string, segment_id int>"
)

# Control files and log requests.
RUN_MARKER = "date string, ISO_date string, timestamp bigint, date_str string"
LOG_REQUEST_FIELDS = ("aciName", "logs")
BATCH_JOB_FIELDS = {
    "input": "string",
    "output": "string",
    "country": "string",
    "podcast_title": "string",
    "podcast_clustered_title": "string",
    "podcast_api_id": "string",
    "podcast_id": "string",
    "rank": "double",
    "borda_score": "double",
    "scraped_at": "string",
    "fetched_at": "string",
    "episode_id": "bigint",
    "episode_title": "string",
    "release_date": "bigint",
    "duration": "int",
}
