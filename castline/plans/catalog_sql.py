"""DuckDB SQL queries for catalog shows and episodes, over views named after the input tables."""

_ELEMENTS = """
SELECT * EXCLUDE (elements), unnest(elements) AS element, generate_subscripts(elements, 1)::INT AS position
FROM (
    SELECT * EXCLUDE (payload), api = 'store' AS in_store,
           from_json(
               (CASE WHEN json_valid(payload) THEN payload END)
               -> (CASE WHEN api = 'store' THEN 'results' WHEN endpoint = 'search' THEN 'feeds' ELSE 'items' END),
               '["JSON"]'
           ) AS elements
    FROM (SELECT DISTINCT * FROM api_responses WHERE http_status = 200)
)
"""

SEARCH_HITS = f"""
SELECT response_id, position, api, request_key AS search_term, fetched_at,
       coalesce(element ->> if(in_store, 'collectionId', 'id'), '') AS podcast_id,
       coalesce(element ->> if(in_store, 'collectionName', 'title'), '') AS title,
       if(in_store, element ->> '$.genres[*]', element ->> '$.categories.*') AS categories
FROM ({_ELEMENTS}) WHERE endpoint = 'search'
"""

LISTED_EPISODES = rf"""
SELECT response_id, position, api, request_key AS podcast_id, fetched_at,
       coalesce(element ->> if(in_store, 'trackId', 'id'), '') AS episode_id,
       coalesce(element ->> if(in_store, 'trackName', 'title'), '') AS episode_title,
       CASE WHEN NOT in_store THEN (element ->> 'datePublished')::BIGINT
            WHEN regexp_matches(element ->> 'releaseDate', 'T.*(Z|[+-]\d\d:?\d\d)$')
            THEN floor(epoch(try_cast(element ->> 'releaseDate' AS TIMESTAMPTZ)))::BIGINT END AS release_date,
       coalesce(
           if(in_store, round_even((element ->> 'trackTimeMillis')::BIGINT / 1000, 0), (element ->> 'duration')::INT), 0
       )::INT AS duration,
       if(in_store, NULL, coalesce(element ->> 'transcriptUrl', '')) AS transcription,
       coalesce(element ->> if(in_store, 'trackViewUrl', 'enclosureUrl'), '') AS audio_source
FROM ({_ELEMENTS})
WHERE endpoint = 'episodes' AND (NOT in_store OR episode_id IS DISTINCT FROM request_key)
"""

CURRENT_SHOWS = f"""
SELECT api, podcast_id, title, categories,
       min(fetched_at) OVER (PARTITION BY api, podcast_id) AS first_seen, fetched_at AS last_seen
FROM ({SEARCH_HITS}) WHERE podcast_id != ''
QUALIFY row_number() OVER (PARTITION BY api, podcast_id ORDER BY fetched_at DESC, response_id DESC, position) = 1
"""

CURRENT_EPISODES = f"""
SELECT api, podcast_id, episode_id, episode_title, release_date, duration, transcription, audio_source, fetched_at,
       min(fetched_at) OVER episode AS first_seen
FROM ({LISTED_EPISODES}) WHERE podcast_id != '' AND episode_id != ''
WINDOW episode AS (PARTITION BY api, podcast_id, episode_id)
QUALIFY row_number() OVER (episode ORDER BY fetched_at DESC, response_id DESC, position) = 1
"""

IS_PLAYABLE = r"regexp_matches(audio_source, '\.(mp3|m4a|wav)(\?|$)')"

LATEST_EPISODES = f"""
SELECT api, podcast_id,
       (row_number() OVER (PARTITION BY api, podcast_id ORDER BY release_date DESC, episode_id))::INT AS recency,
       episode_id, episode_title, release_date, duration, if({IS_PLAYABLE}, audio_source, NULL) AS audio_source
FROM ({CURRENT_EPISODES}) WHERE release_date IS NOT NULL
QUALIFY recency <= 5
"""

TITLE_VERSIONS = f"""
WITH marked AS (
    SELECT *, row_number() OVER in_order AS place, title IS DISTINCT FROM lag(title) OVER in_order AS is_new
    FROM ({SEARCH_HITS}) WHERE podcast_id != '' AND title != ''
    WINDOW in_order AS (PARTITION BY api, podcast_id ORDER BY fetched_at, response_id, position)
),
numbered AS (SELECT *, (sum(is_new::INT) OVER (PARTITION BY api, podcast_id ORDER BY place))::INT AS number FROM marked)
SELECT api, podcast_id, number AS version, title, min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY api, podcast_id ORDER BY number) AS valid_to, count(*) AS sightings
FROM numbered GROUP BY api, podcast_id, number, title
"""

PUBLISHING_PROFILES = f"""
WITH episodes AS (
    SELECT *, release_date - lag(release_date) OVER (PARTITION BY api, podcast_id ORDER BY release_date) AS gap,
           count(release_date) OVER (PARTITION BY api, podcast_id, floor(release_date / 86400)) AS that_day
    FROM ({CURRENT_EPISODES})
)
SELECT api, podcast_id, count(*) AS episode_count, min(release_date) AS first_release,
       max(release_date) AS last_release, median(gap) AS median_gap_s, max(that_day) AS busiest_day_count,
       count(*) FILTER ({IS_PLAYABLE}) AS playable_count,
       sum(if({IS_PLAYABLE}, greatest(duration, 0), 0))::BIGINT AS playable_seconds
FROM episodes GROUP BY api, podcast_id
"""
