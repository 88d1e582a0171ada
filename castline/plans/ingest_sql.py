"""DuckDB SQL for data quality checks on scraped charts, run against views named after the input tables."""

ENTRIES = "SELECT DISTINCT make_timestamp(epoch_us(scraped_at))::DATE AS chart_date, * FROM chart_entries"

JOB_CHECKS = r"""
WITH copies AS (
    SELECT job_id, rank, itunes_id, count(*) AS copies,
           CASE WHEN regexp_matches(podcast_title, '[^ \t\n\v\f\r]') THEN podcast_title END AS title
    FROM chart_entries GROUP BY ALL
)
SELECT job_id, status,
       count(rank) AS entry_count,
       coalesce(sum(copies - 1), 0)::BIGINT AS repeated_rows,
       count(rank) - count(title) AS blank_titles,
       count(title) - count(DISTINCT title) AS repeated_titles,
       coalesce(max(rank), 0) - count(rank) AS missing_ranks,
       count(rank) FILTER (coalesce(itunes_id, '') IN ('', 'None')) AS missing_ids,
       coalesce((status = 'success') = (count(rank) > 0), false) AS consistent
FROM scrape_jobs FULL JOIN copies USING (job_id)
GROUP BY job_id, status
"""

ENTRIES_IN_SCOPE = f"""
SELECT chart_date, job_id, source, platform, country, sort_by, rank, podcast_title, scraped_at, itunes_id,
       '' AS podcasting_index_id, 16 - rank AS borda_score
FROM ({ENTRIES})
WHERE platform IN ('orvella', 'nosuch') AND country IN ('us', 'pl') AND sort_by IN ('top_podcasts', 'news')
"""

MISSING_LISTS = f"""
WITH attempts AS (SELECT make_timestamp(epoch_us(scraped_at))::DATE AS chart_date, * FROM scrape_jobs),
by_country AS (SELECT source, platform, unnest(countries) AS country, genres FROM chart_plans),
planned AS (SELECT source, platform, country, unnest(genres) AS sort_by FROM by_country),
missing AS (
    SELECT unnest((SELECT list(DISTINCT chart_date) FROM attempts)) AS chart_date, *
    FROM planned WHERE country IS NOT NULL AND sort_by IS NOT NULL
    EXCEPT SELECT chart_date, source, platform, country, sort_by FROM ({ENTRIES})
)
SELECT missing.*,
       CASE max(status) WHEN 'success' THEN 'empty' WHEN 'failed' THEN 'failed' ELSE 'not_attempted' END AS reason
FROM missing LEFT JOIN attempts USING (chart_date, source, platform, country, sort_by)
GROUP BY ALL
"""

OUTAGES = """
WITH attempts AS (
    SELECT *, count(*) FILTER (status = 'success') OVER in_order AS successes,
           lead(scraped_at) OVER in_order AS next_at
    FROM scrape_jobs
    WINDOW in_order AS (PARTITION BY source, platform, country, sort_by ORDER BY scraped_at, job_id)
)
SELECT first(job_id ORDER BY scraped_at, job_id) AS first_job_id, source, platform, country, sort_by,
       min(scraped_at) AS first_failed_at, max(scraped_at) AS last_failed_at, count(*) AS failures,
       last(next_at ORDER BY scraped_at, job_id) AS recovered_at
FROM attempts WHERE status = 'failed'
GROUP BY source, platform, country, sort_by, successes
"""
