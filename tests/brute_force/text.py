"""Brute-force reference implementations for transcript segmentation, lemmatization and text analytics."""

import math
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import timedelta
from functools import cache
from itertools import pairwise

from tests.brute_force.catalog import catalog_upsert
from tests.brute_force.common import (
    WHITESPACE,
    get_column_values,
    groups,
    index,
    load_json,
    add_row_numbers,
)

SEGMENT_PATTERN = re.compile(
    r"\[(\d{2,}):(\d\d):(\d\d) --> (\d{2,}):(\d\d):(\d\d)\] (.*)", re.ASCII | re.DOTALL
)


def parse_segments(body):
    for line_no, line in enumerate(re.split("\r\n|\r|\n", body), 1):
        if match := SEGMENT_PATTERN.match(line):
            start, end = (
                float(sum(int(match[hour_group + n]) * 60 ** (2 - n) for n in range(3)))
                for hour_group in (1, 4)
            )
            yield {
                "line_no": line_no,
                "start_s": start,
                "end_s": end,
                "text": match[7].strip(WHITESPACE),
            }


def build_paragraphs(body, max_pause=6.5, max_chars=1400):
    merged = []
    for segment in parse_segments(body):
        if (
            merged
            and segment["start_s"] - merged[-1]["end_s"] <= max_pause
            and len(merged[-1]["text"]) <= max_chars
        ):
            merged[-1] |= {
                "end_s": segment["end_s"],
                "text": f"{merged[-1]['text']} {segment['text']}",
            }
        else:
            merged.append(
                segment if merged else {**segment, "text": " " + segment["text"]}
            )
    paragraphs = [row for row in merged if row["text"] or row is not merged[-1]]
    return [
        {**row, "text": row["text"].strip(" ")}
        for row in add_row_numbers(paragraphs, "segment_id")
    ]


def tokenize(text):
    return list(
        filter(
            None,
            (
                re.sub("[^a-z0-9_]", "", word)
                for word in re.split(f"[{WHITESPACE}]", text.lower())
            ),
        )
    )


@cache
def _build_lemmatizer(tables):
    stopwords = {
        row["form"].lower() for row in tables.rows("lexicon") if row["is_stopword"]
    }
    entries_by_form = index(
        [row for row in tables.rows("lexicon") if row["lemma"] is not None], "form"
    )
    lemma_by_form = {
        form: min(get_column_values(rows, "lemma"))
        for (form,), rows in entries_by_form.items()
    }
    return lambda text: [
        lemma_by_form.get(word, word)
        for word in tokenize(text)
        if word not in stopwords
    ]


@cache
def transcript_segments(tables):
    return [
        {**file, **segment}
        for file in tables.rows("transcript_files")
        for segment in parse_segments(file["body"])
    ]


def pause_islands(tables):
    result = []
    for _, segments in groups(transcript_segments(tables), "path"):
        islands = []
        for segment in segments:
            pause = segment["start_s"] - islands[-1]["end_s"] if islands else None
            if pause is None or pause > 6.5:
                islands.append({**segment, "segment_count": 0, "pause_before": pause})
            islands[-1] |= {
                "end_s": segment["end_s"],
                "segment_count": islands[-1]["segment_count"] + 1,
            }
        result += add_row_numbers(islands, "island_no")
    return result


def show_speech_profile(tables):
    result = []
    for key, files in groups(tables.rows("transcript_files"), "podcast_id"):
        parsed_files = [list(parse_segments(file["body"])) for file in files]
        segments = [segment for file in parsed_files for segment in file]
        word_count = sum(
            len(re.findall(f"[^{WHITESPACE}]+", segment["text"]))
            for segment in segments
        )
        speech_seconds = float(
            sum(max(segment["end_s"] - segment["start_s"], 0) for segment in segments)
        )
        profile = {
            "file_count": len(files),
            "segment_count": len(segments),
            "word_count": word_count,
            "speech_seconds": speech_seconds,
            "long_pauses": sum(
                curr["start_s"] - prev["end_s"] > 6.5
                for file in parsed_files
                for prev, curr in pairwise(file)
            ),
            "words_per_minute": (
                60 * word_count / speech_seconds if speech_seconds else None
            ),
        }
        if key["podcast_id"] is not None:
            result.append({**key, **profile})
    return result


def paragraph_segmentation_job(tables):
    return [
        {**file, **row}
        for file in tables.rows("transcript_files")
        for row in build_paragraphs(file["body"])
    ]


@cache
def transcript_text_job(tables):
    return [
        {**row, "finished": _build_lemmatizer(tables)(row["text"])}
        for row in paragraph_segmentation_job(tables)
    ]


def _iter_stored_paragraphs(tables):
    for file in tables.rows("paragraph_files"):
        elements = load_json(file["body"], list) or []
        episode_ids = [
            element["episode_id"]
            for element in elements
            if element.get("episode_id") is not None
        ]
        for position, element in enumerate(elements, 1):
            non_null_fields = {
                name: value for name, value in element.items() if value is not None
            }
            if "text" in non_null_fields:
                defaults = {
                    "segment_id": position,
                    "episode_id": next(iter(episode_ids), None),
                }
                times = {
                    "start_s": non_null_fields.get("start"),
                    "end_s": non_null_fields.get("end"),
                }
                yield {
                    "path": file["path"],
                    "position": position,
                    **defaults,
                    **non_null_fields,
                    **times,
                }


def paragraph_token_job(tables):
    return [
        {**row, "finished": _build_lemmatizer(tables)(row["text"])}
        for row in _iter_stored_paragraphs(tables)
    ]


def paragraph_rejoin(tables):
    return [
        {**row, "text": " ".join(row["finished"])}
        for row in paragraph_token_job(tables)
    ]


def naive_clean_job(tables):
    result = []
    for row in _iter_stored_paragraphs(tables):
        cleaned = "".join(
            char
            for char in row["text"].lower()
            if unicodedata.category(char)[0] in "LN" or char.isspace()
        )
        words = [
            word.removesuffix("s")
            for word in cleaned.split()
            if word not in ("the", "is", "and", "to", "a")
        ]
        result.append({**row, "text": " ".join(words), "word_count": len(words)})
    return result


@cache
def _index_lemma_occurrences(tables):
    """Map each lemma to the paragraphs containing it, with one entry per occurrence."""
    occurrences = defaultdict(list)
    for paragraph in transcript_text_job(tables):
        for lemma in paragraph["finished"]:
            occurrences[lemma].append(paragraph)
    return occurrences


def lemma_frequencies(tables):
    lexicon_lemmas = set(get_column_values(tables.rows("lexicon"), "lemma"))
    return [
        {
            "lemma": lemma,
            "occurrences": len(rows),
            "paragraph_count": len(index(rows, "path", "segment_id")),
            "file_count": len(index(rows, "path")),
            "show_count": len(set(get_column_values(rows, "podcast_id")) - {None}),
            "in_lexicon": lemma in lexicon_lemmas,
        }
        for lemma, rows in _index_lemma_occurrences(tables).items()
    ]


@cache
def transcript_search_index(tables):
    return [
        {
            **key,
            "lemma": lemma,
            "occurrences": len(rows),
            "segment_ids": sorted(set(get_column_values(rows, "segment_id"))),
            "first_start_s": rows[0]["start_s"],
        }
        for lemma, occurrences in _index_lemma_occurrences(tables).items()
        for key, rows in groups(occurrences, "path")
    ]


def transcript_search(tables):
    postings = defaultdict(dict)
    for row in transcript_search_index(tables):
        postings[row["path"]][row["lemma"]] = row
    result = []
    for search in tables.distinct("saved_searches"):
        lemmas = set(_build_lemmatizer(tables)(search["text"] or ""))
        matches = (
            [by_lemma[lemma] for lemma in lemmas]
            for by_lemma in postings.values()
            if lemmas and lemmas <= by_lemma.keys()
        )
        hits = [
            {
                **search,
                "path": rows[0]["path"],
                "occurrences": sum(get_column_values(rows, "occurrences")),
                "segment_ids": sorted(
                    set.intersection(*map(set, get_column_values(rows, "segment_ids")))
                ),
                "first_start_s": min(get_column_values(rows, "first_start_s")),
            }
            for rows in matches
        ]
        result += add_row_numbers(
            sorted(hits, key=lambda hit: (-hit["occurrences"], hit["path"])), "position"
        )
    return result


def spoken_phrases(tables):
    bigrams = [
        (a, b, row["path"])
        for row in transcript_text_job(tables)
        for a, b in pairwise(row["finished"])
        if a != b
    ]
    first_counts, second_counts = (
        Counter(bigram[i] for bigram in bigrams) for i in (0, 1)
    )
    file_counts = Counter(bigram[:2] for bigram in set(bigrams))
    return [
        {
            "first_lemma": a,
            "second_lemma": b,
            "occurrences": count,
            "file_count": file_counts[a, b],
            "lift": count * len(bigrams) / (first_counts[a] * second_counts[b]),
        }
        for (a, b), count in Counter(bigram[:2] for bigram in bigrams).items()
        if file_counts[a, b] >= 3
        and count * len(bigrams) >= 10 * first_counts[a] * second_counts[b]
    ]


def transcript_keywords(tables):
    postings = transcript_search_index(tables)
    num_files = len(set(get_column_values(postings, "path")))
    doc_freqs = Counter(get_column_values(postings, "lemma"))
    rows = [{**row, "file_count": doc_freqs[row["lemma"]]} for row in postings]
    rows = [
        {
            **row,
            "score": row["occurrences"]
            * math.log((num_files + 1) / (row["file_count"] + 1)),
        }
        for row in rows
    ]
    rows.sort(key=lambda row: (-round(row["score"], 9), row["lemma"]))
    return [
        row
        for _, file_rows in groups(rows, "path")
        for row in add_row_numbers(file_rows[:10], "position")
    ]


def trending_terms(tables):
    daily_counts, result = defaultdict(Counter), []
    for paragraph in transcript_text_job(tables):
        daily_counts[paragraph["written_at"].date()].update(paragraph["finished"])
    for day, counts in daily_counts.items():
        baseline = sum(
            (
                daily_counts.get(day - timedelta(days=lag), Counter())
                for lag in range(1, 8)
            ),
            Counter(),
        )
        candidates = [
            lemma for lemma, count in counts.items() if count >= 5 and baseline
        ]
        candidates.sort(
            key=lambda lemma: (
                -counts[lemma] / (baseline[lemma] + 1),
                -counts[lemma],
                lemma,
            )
        )
        for position, lemma in enumerate(candidates[:20], 1):
            lift = (counts[lemma] / counts.total()) / (
                (baseline[lemma] + 1) / baseline.total()
            )
            metrics = {
                "position": position,
                "occurrences": counts[lemma],
                "earlier": baseline[lemma],
                "lift": lift,
            }
            result.append({"spoken_date": day, "lemma": lemma, **metrics})
    return result


def show_mentions(tables):
    shows_by_first_token = defaultdict(list)
    for show in catalog_upsert(tables):
        if show["api"] == "index" and len(title_tokens := tokenize(show["title"])) >= 2:
            shows_by_first_token[title_tokens[0]].append(
                (title_tokens, show["podcast_id"])
            )
    mentions = []
    for segment in transcript_segments(tables):
        tokens = tokenize(segment["text"])
        mentioned_ids = {
            podcast_id
            for offset, token in enumerate(tokens)
            for title_tokens, podcast_id in shows_by_first_token.get(token, [])
            if tokens[offset : offset + len(title_tokens)] == title_tokens
        }
        mentions += [
            {**segment, "mentioned_id": podcast_id} for podcast_id in mentioned_ids
        ]
    return [
        {
            **key,
            "segment_count": len(rows),
            "first_line_no": rows[0]["line_no"],
            "is_self": rows[0]["podcast_id"] == key["mentioned_id"],
        }
        for key, rows in groups(mentions, "mentioned_id", "path")
    ]
