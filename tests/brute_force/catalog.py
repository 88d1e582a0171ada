"""Reference implementations for catalog API responses, shows, episodes and title matching."""

from collections import Counter
from datetime import datetime
from fractions import Fraction
from functools import cache
from itertools import groupby, pairwise
from statistics import median

from tests.brute_force.common import (
    make_key_func,
    get_column_values,
    to_epoch_seconds,
    format_epoch,
    groups,
    load_json,
    add_row_numbers,
    to_str_or_empty,
)
from tests.brute_force.ranking import entries, real_id
from tests.brute_force.titles import normalize, ratio, compute_ratio_with_cutoff


def playable(url):
    extensions = (".mp3", ".m4a", ".wav")
    return (
        url
        if url.endswith(extensions)
        or any(extension + "?" in url for extension in extensions)
        else None
    )


def _iter_successful_responses(tables, endpoint, index_field):
    for response in tables.distinct("api_responses"):
        if response["endpoint"] == endpoint and response["http_status"] == 200:
            payload = load_json(response["payload"], dict)
            if payload is not None:
                items = payload.get(
                    "results" if response["api"] == "store" else index_field
                )
                yield response, items if isinstance(items, list) else []


def _parse_search_result(api, item):
    if api == "store":
        fields = (
            item.get("collectionId"),
            item.get("collectionName"),
            item.get("genres") or [],
        )
    else:
        fields = (
            item.get("id"),
            item.get("title"),
            list((item.get("categories") or {}).values()),
        )
    return {
        "podcast_id": to_str_or_empty(fields[0]),
        "title": to_str_or_empty(fields[1]),
        "categories": fields[2],
    }


def _parse_release_epoch(text):
    try:
        timestamp = datetime.fromisoformat(text)
    except (TypeError, ValueError):
        return None
    return to_epoch_seconds(timestamp) if timestamp.tzinfo else None


def _parse_episode(api, item):
    if api == "store":
        return {
            "episode_id": to_str_or_empty(item.get("trackId")),
            "episode_title": to_str_or_empty(item.get("trackName")),
            "release_date": _parse_release_epoch(item.get("releaseDate")),
            "duration": round(Fraction(item.get("trackTimeMillis") or 0, 1000)),
            "audio_source": to_str_or_empty(item.get("trackViewUrl")),
            **dict.fromkeys(("transcription", "feed_id", "feed_title")),
        }
    string_field_map = {
        "episode_id": "id",
        "episode_title": "title",
        "transcription": "transcriptUrl",
        "audio_source": "enclosureUrl",
        "feed_id": "feedId",
        "feed_title": "feedTitle",
    }
    numeric_fields = {
        "release_date": item.get("datePublished"),
        "duration": item.get("duration") or 0,
    }
    return {
        **{
            column: to_str_or_empty(item.get(field))
            for column, field in string_field_map.items()
        },
        **numeric_fields,
    }


@cache
def catalog_search_rows(tables):
    return [
        {
            **response,
            "search_term": response["request_key"],
            "position": position,
            **_parse_search_result(response["api"], item),
        }
        for response, items in _iter_successful_responses(tables, "search", "feeds")
        for position, item in enumerate(items, 1)
    ]


def _extract_episode_rows(tables, endpoint):
    return [
        {
            **response,
            "podcast_id": response["request_key"],
            "position": position,
            **_parse_episode(response["api"], item),
        }
        for response, items in _iter_successful_responses(tables, endpoint, "items")
        for position, item in enumerate(items, 1)
    ]


@cache
def episode_payload_rows(tables):
    rows = _extract_episode_rows(tables, "episodes")
    return [
        row
        for row in rows
        if row["api"] == "index" or row["episode_id"] != row["podcast_id"]
    ]


def _get_latest_records(rows, *key_columns):
    result = []
    for _, records in groups(
        [row for row in rows if all(make_key_func(*key_columns)(row))], *key_columns
    ):
        latest = max(
            records,
            key=lambda row: (row["fetched_at"], row["response_id"], -row["position"]),
        )
        result.append(
            {
                **latest,
                "first_seen": min(get_column_values(records, "fetched_at")),
                "last_seen": latest["fetched_at"],
            }
        )
    return result


@cache
def catalog_upsert(tables):
    return _get_latest_records(catalog_search_rows(tables), "api", "podcast_id")


@cache
def episode_upsert(tables):
    return _get_latest_records(
        episode_payload_rows(tables), "api", "podcast_id", "episode_id"
    )


def recent_episode_feed(tables):
    recent_episodes = [
        {**row, "released_text": format_epoch(row["release_date"])}
        for row in _extract_episode_rows(tables, "recent")
        if row["release_date"] is not None
        and row["release_date"] >= to_epoch_seconds(row["fetched_at"]) - 86400
    ]
    recent_episodes.sort(key=lambda row: (-row["release_date"], row["position"]))
    return [
        row
        for _, response_rows in groups(recent_episodes, "response_id")
        for row in add_row_numbers(response_rows[:5], "recency")
    ]


def sort_newest_first(episodes):
    return sorted(
        episodes,
        key=lambda row: (
            row["release_date"] is None,
            -(row["release_date"] or 0),
            row["episode_id"],
        ),
    )


def latest_episodes_per_show(tables):
    dated_episodes = sort_newest_first(
        row for row in episode_upsert(tables) if row["release_date"] is not None
    )
    return [
        {**row, "audio_source": playable(row["audio_source"])}
        for _, episodes in groups(dated_episodes, "api", "podcast_id")
        for row in add_row_numbers(episodes[:5], "recency")
    ]


def catalog_title_history(tables):
    valid_rows = [
        row for row in catalog_search_rows(tables) if row["podcast_id"] and row["title"]
    ]
    result = []
    for _, records in groups(
        sorted(valid_rows, key=make_key_func("fetched_at", "response_id", "position")),
        "api",
        "podcast_id",
    ):
        runs = [list(run) for _, run in groupby(records, key=make_key_func("title"))]
        for version, (run, next_run) in enumerate(zip(runs, runs[1:] + [None]), 1):
            validity = {
                "valid_from": run[0]["fetched_at"],
                "valid_to": next_run and next_run[0]["fetched_at"],
            }
            result.append(
                {**run[0], **validity, "version": version, "sightings": len(run)}
            )
    return result


def release_cadence(tables):
    result = []
    for key, episodes in groups(episode_upsert(tables), "api", "podcast_id"):
        dates = sorted(
            date
            for date in get_column_values(episodes, "release_date")
            if date is not None
        )
        gaps = [later - earlier for earlier, later in pairwise(dates)]
        durations = [
            max(row["duration"], 0) for row in episodes if playable(row["audio_source"])
        ]
        stats = {
            "episode_count": len(episodes),
            "first_release": min(dates, default=None),
            "last_release": max(dates, default=None),
            "median_gap_s": float(median(gaps)) if gaps else None,
            "busiest_day_count": max(
                Counter(date // 86400 for date in dates).values(), default=0
            ),
            "playable_count": len(durations),
            "playable_seconds": sum(durations),
        }
        result.append({**key, **stats})
    return result


@cache
def search_best_match(tables):
    responses = sorted(
        _iter_successful_responses(tables, "search", "feeds"),
        key=lambda pair: make_key_func("fetched_at", "response_id")(pair[0]),
    )
    latest_results = {
        make_key_func("api", "request_key")(response): items
        for response, items in responses
    }
    result = []
    for (api, term), items in latest_results.items():
        if term is not None:
            best_match = {"podcast_id": None, "matched_title": None, "similarity": None}
            for candidate in (_parse_search_result(api, item) for item in items[:3]):
                score = ratio(normalize(term), normalize(candidate["title"]))
                if score > (best_match["similarity"] or 90):
                    best_match = {
                        "podcast_id": candidate["podcast_id"],
                        "matched_title": candidate["title"],
                        "similarity": score,
                    }
            result.append({"api": api, "search_term": term, **best_match})
    return result


def get_matched_podcast_ids(tables, api):
    return {
        row["search_term"]: row["podcast_id"] or ""
        for row in search_best_match(tables)
        if row["api"] == api
    }


def catalog_fuzzy_match(tables):
    result = []
    for key, shows in groups(catalog_upsert(tables), "api"):
        for title in set(
            filter(None, get_column_values(entries(tables), "normalized_title"))
        ):
            candidates = (
                (
                    -compute_ratio_with_cutoff(title, normalize(show["title"]), 90),
                    show["podcast_id"],
                )
                for show in shows
            )
            if matches := sorted(
                candidate for candidate in candidates if candidate[0] < -90
            ):
                best_match = {
                    "podcast_id": matches[0][1],
                    "similarity": -matches[0][0],
                    "candidate_count": len(matches),
                }
                result.append({**key, "normalized_title": title, **best_match})
    return result


def chart_id_backfill(tables):
    matched_ids = get_matched_podcast_ids(tables, "store")
    result = []
    for key, rows in groups(entries(tables), "chart_date", "podcast_title"):
        replacement_id = (
            ""
            if all(real_id(row["itunes_id"]) for row in rows)
            else matched_ids.get(key["podcast_title"])
        )
        for row in rows:
            old_id = real_id(row["itunes_id"])
            new_id = replacement_id or old_id
            outcome = (
                "missing"
                if not new_id
                else (
                    "filled"
                    if not old_id
                    else "kept" if new_id == old_id else "replaced"
                )
            )
            result.append({**row, "itunes_id": new_id, "outcome": outcome})
    return result
