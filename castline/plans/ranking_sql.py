"""DuckDB SQL for scoring chart entries, run against views named after the input tables."""

from castline.plans.ingest_sql import ENTRIES

ENTRIES_TO_COMMON_DEPTH = f"""
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY chart_date, country, source, platform, sort_by) AS size FROM ({ENTRIES})
)
SELECT chart_date, country, job_id, rank, source, platform, sort_by, podcast_title,
       least(15, min(size) OVER (PARTITION BY chart_date, country))::INT AS top_used
FROM sized QUALIFY rank <= top_used
"""

WEIGHTED_SCORES = f"""
WITH counted AS (
    SELECT * EXCLUDE (podcast_title, top_used),
           count(DISTINCT source) OVER (PARTITION BY chart_date, country, platform, sort_by) AS source_count
    FROM ({ENTRIES_TO_COMMON_DEPTH})
)
SELECT *, 1 / source_count AS source_weight, (16 - rank) * (1 / source_count) AS borda_score FROM counted
"""
