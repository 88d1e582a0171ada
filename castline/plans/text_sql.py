"""DuckDB SQL for transcript segments and stored paragraphs, run against views named after the input tables."""

SEGMENTS = r"""
WITH files AS (SELECT path, regexp_split_to_array(body, '\r\n|\r|\n') AS lines FROM transcript_files),
numbered AS (SELECT path, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line FROM files),
parsed AS (
    SELECT path, line_no, unnest(regexp_extract(
        line, '^\[(\d{2,}):(\d\d):(\d\d) --> (\d{2,}):(\d\d):(\d\d)\] [ \t\v\f]*(.*?)[ \t\v\f]*$',
        ['h0', 'm0', 's0', 'h1', 'm1', 's1', 'text']
    ))
    FROM numbered
)
SELECT path, line_no, h0::DOUBLE * 3600 + m0::INT * 60 + s0::INT AS start_s,
       h1::DOUBLE * 3600 + m1::INT * 60 + s1::INT AS end_s, text
FROM parsed WHERE h0 != ''
"""

_PAUSES = f"SELECT *, start_s - lag(end_s) OVER (PARTITION BY path ORDER BY line_no) AS pause FROM ({SEGMENTS})"

SPEECH_ISLANDS = f"""
WITH numbered AS (
    SELECT *, (1 + count(*) FILTER (pause > 6.5) OVER (PARTITION BY path ORDER BY line_no))::INT AS island_no
    FROM ({_PAUSES})
)
SELECT path, island_no, arg_min(start_s, line_no) AS start_s, arg_max(end_s, line_no) AS end_s,
       count(*) AS segment_count, max(pause) FILTER (pause > 6.5) AS pause_before
FROM numbered GROUP BY path, island_no
"""

SPEECH_PROFILES = rf"""
SELECT podcast_id, count(DISTINCT path) AS file_count, count(line_no) AS segment_count,
       coalesce(sum(len(regexp_extract_all(text, '[^ \t\v\f]+'))), 0)::BIGINT AS word_count,
       sum(greatest(end_s - start_s, 0)) AS speech_seconds, count(*) FILTER (pause > 6.5) AS long_pauses,
       60 * word_count / nullif(speech_seconds, 0) AS words_per_minute
FROM transcript_files LEFT JOIN ({_PAUSES}) USING (path)
WHERE podcast_id IS NOT NULL GROUP BY podcast_id
"""

# DuckDB's lower() doesn't handle the Greek word-final sigma, so replace it explicitly.
_PARAGRAPHS = r"""
SELECT path, position, lower(regexp_replace(element ->> 'text', '(\pL)Σ(\PL|$)', '\1ς\2', 'g')) AS lowered
FROM (
    SELECT path, generate_subscripts(elements, 1)::INT AS position, unnest(elements) AS element
    FROM (SELECT path, from_json(CASE WHEN json_valid(body) THEN body END, '["JSON"]') AS elements FROM paragraph_files)
)
WHERE lowered IS NOT NULL
"""

LEMMA_LISTS = rf"""
WITH split AS (
    SELECT *, regexp_extract_all(regexp_replace(lowered, '[^\w \t\n\v\f\r]', '', 'g'), '\w+') AS words
    FROM ({_PARAGRAPHS})
),
tokens AS (SELECT path, position, generate_subscripts(words, 1) AS place, unnest(words) AS form FROM split),
lists AS (
    SELECT path, position, list(coalesce(lemma, form) ORDER BY place) AS lemmas
    FROM tokens LEFT JOIN (SELECT form, min(lemma) AS lemma FROM lexicon GROUP BY form) USING (form)
    WHERE form NOT IN (SELECT lower(form) FROM lexicon WHERE is_stopword)
    GROUP BY path, position
)
SELECT path, position, coalesce(lemmas, []) AS finished FROM split LEFT JOIN lists USING (path, position)
"""

CLEANED_WITHOUT_LEXICON = rf"""
WITH split AS (
    SELECT *, regexp_extract_all(regexp_replace(lowered, '[^\pL\pN\pZ\t-\r\x1c-\x1f\x85]', '', 'g'), '[\pL\pN]+')
           AS words
    FROM ({_PARAGRAPHS})
),
cleaned AS (
    SELECT *, [regexp_replace(word, 's$', '') FOR word IN words IF word NOT IN ('the', 'is', 'and', 'to', 'a')] AS kept
    FROM split
)
SELECT path, position, coalesce(array_to_string(kept, ' '), '') AS text, len(kept)::INT AS word_count FROM cleaned
"""
