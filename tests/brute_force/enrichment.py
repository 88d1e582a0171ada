"""Reference implementations for ranking ID resolution, episode selection and transcription work lists."""

from collections import Counter

from tests.brute_force.catalog import (
    catalog_upsert,
    episode_upsert,
    get_matched_podcast_ids,
    sort_newest_first,
    playable,
)
from tests.brute_force.common import (
    EPOCH,
    make_key_func,
    get_column_values,
    groups,
    index,
    add_row_numbers,
)
from tests.brute_force.ingest import chart_ingest_job
from tests.brute_force.ranking import (
    assign_title_clusters,
    entries,
    master_ranking,
    prepare_entries,
    rank_entries,
)

OUTPUT_URI_TEMPLATE = "default+az://media/transcriptions/date={chart_date}/country={country}/{job_index}.txt"


def _resolve_ranking(tables, ranking, id_predicate=all):
    store_ids = get_matched_podcast_ids(tables, "store")
    index_ids = get_matched_podcast_ids(tables, "index")
    enriched_rows = (
        {
            **row,
            "itunes_id": row["itunes_id"] or store_ids.get(row["podcast_title"], ""),
            "podcasting_index_id": index_ids.get(row["podcast_title"], ""),
        }
        for row in ranking
    )
    resolved_rows = [
        row
        for row in enriched_rows
        if id_predicate(make_key_func("itunes_id", "podcasting_index_id")(row))
    ]
    return [
        row
        for _, rows in groups(resolved_rows, "chart_date", "country")
        for row in add_row_numbers(rows, "position")
    ]


def _get_next_midnight_epoch(day):
    return ((day - EPOCH.date()).days + 1) * 86400


def _episodes(tables, resolved_rows):
    dated_episodes = (
        row for row in episode_upsert(tables) if row["release_date"] is not None
    )
    episodes_by_show = index(sort_newest_first(dated_episodes), "api", "podcast_id")
    result = []
    for show in resolved_rows:
        api, id_column = (
            ("index", "podcasting_index_id")
            if show["podcasting_index_id"]
            else ("store", "itunes_id")
        )
        window_end = _get_next_midnight_epoch(show["chart_date"])
        window_start = show.get("since", window_end - 86400)
        for episode in [
            row
            for row in episodes_by_show[api, show[id_column]]
            if window_start <= row["release_date"] < window_end
        ][:5]:
            podcast_fields = {
                "podcast_api_id": id_column,
                "podcast_clustered_title": show["clustered_title"],
            }
            result.append(
                {
                    **show,
                    **episode,
                    **podcast_fields,
                    "audio_source": playable(episode["audio_source"]),
                }
            )
    return result


def _build_jobs(episodes):
    def episode_sort_key(row):
        return (
            -row["borda_score"],
            row["rank"],
            -row["release_date"],
            row["episode_id"],
            row["podcast_clustered_title"],
        )

    show_groups = groups(
        sorted(episodes, key=episode_sort_key), "chart_date", "country", "podcast_id"
    )
    round_robin_rows = [
        row for _, rows in show_groups for row in add_row_numbers(rows, "turn")
    ]
    round_robin_rows.sort(
        key=lambda row: (
            row["turn"],
            -row["borda_score"],
            row["rank"],
            row["podcast_id"],
        )
    )
    selected_episodes = [
        row
        for _, rows in groups(round_robin_rows, "chart_date", "country")
        for row in rows[:3]
    ]
    return [
        {
            **job,
            "input": job["audio_source"],
            "is_submittable": job["audio_source"] is not None,
            "output": OUTPUT_URI_TEMPLATE.format(**job),
        }
        for _, day_rows in groups(
            sorted(selected_episodes, key=make_key_func("country"), reverse=True),
            "chart_date",
        )
        for job in add_row_numbers(day_rows, "job_index", 0)
    ]


def resolved_ranking(tables):
    return _resolve_ranking(tables, master_ranking(tables))


def master_episodes(tables):
    return _episodes(tables, resolved_ranking(tables))


def episodes_with_id_fallback(tables):
    return _episodes(tables, _resolve_ranking(tables, master_ranking(tables), any))


def transcription_work_list(tables):
    return _build_jobs(master_episodes(tables))


def fair_backlog_order(tables):
    best_scores = {
        podcast_id: round(max(get_column_values(rows, "borda_score")), 9)
        for (podcast_id,), rows in index(
            resolved_ranking(tables), "podcasting_index_id"
        ).items()
    }
    index_api_episodes = [
        row for row in episode_upsert(tables) if row["api"] == "index"
    ]
    episodes = sort_newest_first(
        row for row in index_api_episodes if playable(row["audio_source"])
    )
    round_robin_rows = [
        {
            **row,
            "best_score": best_scores.get(row["podcast_id"]),
            "input": row["audio_source"],
        }
        for _, rows in groups(episodes, "podcast_id")
        for row in add_row_numbers(rows, "turn")
    ]
    round_robin_rows.sort(
        key=lambda row: (
            row["turn"],
            -best_scores.get(row["podcast_id"], -1),
            row["podcast_id"],
        )
    )
    return add_row_numbers(round_robin_rows, "job_index", 0)


def category_share(tables):
    categories_by_id = {
        show["podcast_id"]: show["categories"]
        for show in catalog_upsert(tables)
        if show["api"] == "index"
    }
    result = []
    for key, shows in groups(resolved_ranking(tables), "chart_date", "country"):
        contributions = []
        for show in shows:
            categories = set(categories_by_id.get(show["podcasting_index_id"], [])) - {
                None
            } or {"Unknown"}
            contributions += [
                {
                    **show,
                    "category": category,
                    "part": show["borda_score"] / len(categories),
                }
                for category in categories
            ]
        total_score = sum(get_column_values(contributions, "part"))
        for category_key, rows in groups(contributions, "category"):
            score = sum(get_column_values(rows, "part"))
            stats = {
                "show_count": len(rows),
                "best_position": min(get_column_values(rows, "position")),
            }
            result.append(
                {
                    **key,
                    **category_key,
                    **stats,
                    "score": score,
                    "share": score / total_score if total_score else None,
                }
            )
    return result


def enrich_job(tables):
    outputs = (
        resolved_ranking(tables),
        master_episodes(tables),
        transcription_work_list(tables),
    )
    rankings, episodes, jobs = (
        index(rows, "chart_date", "country") for rows in outputs
    )
    return [
        {
            "chart_date": key[0],
            "country": key[1],
            "ranking_rows": len(rankings[key]),
            "episode_rows": len(episodes[key]),
            "job_rows": len(jobs[key]),
            "top_title": rankings[key][0]["clustered_title"] if rankings[key] else None,
            "job_episode_ids": get_column_values(jobs[key], "episode_id"),
        }
        for key in index(entries(tables), "chart_date", "country")
    ]


def enrich_restart(tables):
    processed_days = sorted(set(get_column_values(entries(tables), "chart_date")))[:-3]
    partial_ranking = [
        row
        for row in master_ranking(tables)
        if row["position"] <= 10 and row["chart_date"] in processed_days
    ]
    existing_rows = [
        {**row, "kept": True} for row in _resolve_ranking(tables, partial_ranking)
    ]
    existing_partitions = set(
        map(make_key_func("chart_date", "country"), existing_rows)
    )
    new_rows = (
        row
        for row in resolved_ranking(tables)
        if make_key_func("chart_date", "country")(row) not in existing_partitions
    )
    return existing_rows + [{**row, "kept": False} for row in new_rows]


def enrich_catch_up_job(tables):
    days = sorted(set(get_column_values(entries(tables), "chart_date")))
    window_starts, watermark = {}, None
    for day in (day for day in days if (days[-1] - day).days not in (1, 2, 3)):
        window_starts[day], watermark = watermark or _get_next_midnight_epoch(
            day
        ) - 172800, _get_next_midnight_epoch(day)
    rankings = index(resolved_ranking(tables), "chart_date")
    shows = [
        {**row, "since": window_start}
        for day, window_start in window_starts.items()
        for row in rankings[day,]
    ]
    episodes = _episodes(tables, shows)
    episode_key = make_key_func(
        "chart_date", "country", "podcast_clustered_title", "episode_id"
    )
    job_indexes = {episode_key(job): job["job_index"] for job in _build_jobs(episodes)}
    return [{**row, "job_index": job_indexes.get(episode_key(row))} for row in episodes]


def daily_run_job(tables):
    clustered_rows = assign_title_clusters(prepare_entries(chart_ingest_job(tables)))
    resolved_rows = _resolve_ranking(
        tables, rank_entries([row for row in clustered_rows if row["country"] == "us"])
    )
    episodes = _episodes(tables, resolved_rows)
    show_key = make_key_func("chart_date", "clustered_title")
    episode_counts = Counter(map(show_key, episodes))
    job_counts = Counter(map(show_key, _build_jobs(episodes)))
    return [
        {
            **row,
            "episode_count": episode_counts[show_key(row)],
            "job_count": job_counts[show_key(row)],
        }
        for row in resolved_rows
    ]
