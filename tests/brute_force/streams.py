"""Batch reference implementations that compute the final output of each streaming query."""

import re
from datetime import timedelta

from tests.brute_force.catalog import episode_payload_rows, playable
from tests.brute_force.common import (
    EPOCH,
    WHITESPACE,
    make_key_func,
    get_column_values,
    to_epoch_seconds,
    groups,
    index,
    to_str_or_empty,
)
from tests.brute_force.ranking import master_ranking
from tests.brute_force.text import transcript_text_job
from tests.brute_force.transcription import (
    TERMINAL_STATUSES,
    FAILURE_STATUSES,
    events,
    final_segments,
    first_ts,
    filter_by_status,
    compute_increases,
)

TEN_MINUTES = timedelta(seconds=600)


def task_progress_stream(tables):
    return compute_increases(
        {**event, "pct": min(int(match[1]), 100)}
        for event in sorted(
            filter_by_status(events(tables), "progress"),
            key=make_key_func("received_at", "event_id"),
        )
        if (match := re.search("([0-9]+)%", to_str_or_empty(event["message"])))
    )


def task_state_stream(tables):
    result = []
    for key, rows in groups(events(tables), "task_id"):
        state_event = next(iter(filter_by_status(rows, "complete")), rows[-1])
        retries_exhausted = (
            state_event["status"] in FAILURE_STATUSES and state_event["attempt"] >= 3
        )
        state = {
            "state": state_event["status"],
            "state_ts": state_event["ts"],
            "first_ts": rows[0]["ts"],
        }
        retry_status = {
            "retries": max(get_column_values(rows, "attempt")),
            "is_terminal": retries_exhausted or state_event["status"] == "complete",
        }
        result.append({**key, **state, **retry_status})
    return result


def retry_schedule_stream(tables):
    events_by_attempt = index(events(tables), "task_id", "attempt")
    result = []
    for (task_id, attempt), (failure, *_) in index(
        filter_by_status(events(tables), *FAILURE_STATUSES), "task_id", "attempt"
    ).items():
        schedule = {
            "cause": failure["status"],
            "failed_at": failure["ts"],
            "due_at": (
                failure["ts"] + timedelta(seconds=30 * 2**attempt)
                if attempt < 3
                else None
            ),
            "permanent": attempt >= 3,
            "restarted_at": first_ts(
                events_by_attempt[task_id, attempt + 1], "started"
            ),
        }
        result.append({**failure, **schedule})
    return result


def task_timeout_stream(tables):
    terminal_events = index(
        filter_by_status(events(tables), *TERMINAL_STATUSES), "task_id", "attempt"
    )
    start_events = filter_by_status(events(tables), "started")
    runs = (
        {**row, "started_at": row["ts"], "deadline": row["ts"] + TEN_MINUTES}
        for row in start_events
    )
    return [
        run
        for run in runs
        if run["deadline"] < events(tables)[-1]["ts"]
        and not any(
            run["ts"] <= event["ts"] <= run["deadline"]
            for event in terminal_events[run["task_id"], run["attempt"]]
        )
    ]


def idempotent_results_stream(tables):
    jobs_by_task = {
        task_id: rows[0]
        for (task_id,), rows in index(
            filter_by_status(events(tables), "queued"), "task_id"
        ).items()
    }
    completions = [
        {**jobs_by_task[event["task_id"]], "completed_at": event["ts"]}
        for event in filter_by_status(events(tables), "complete")
        if jobs_by_task.get(event["task_id"], {}).get("output_uri") is not None
    ]
    return [
        {**rows[-1], "completions": len(rows)}
        for _, rows in groups(completions, "output_uri")
    ]


def task_throughput_stream(tables):
    windowed_events = [
        {**row, "window_start": row["ts"] - (row["ts"] - EPOCH) % TEN_MINUTES}
        for row in events(tables)
    ]
    result = []
    for key, rows in groups(windowed_events, "window_start"):
        on_time_events = [
            row for row in rows if row["received_at"] - row["ts"] <= TEN_MINUTES
        ]
        status_counts = {
            status: len(filter_by_status(on_time_events, status))
            for status in ("queued", "started", *TERMINAL_STATUSES)
        }
        window_metrics = {
            "active_tasks": len(set(get_column_values(on_time_events, "task_id"))),
            "late_events": len(rows) - len(on_time_events),
        }
        result.append(
            {
                **key,
                **status_counts,
                **window_metrics,
                "completed": status_counts["complete"],
            }
        )
    return result


def master_ranking_stream(tables):
    return master_ranking(tables)


def new_episode_stream(tables):
    playable_episodes = [
        row
        for row in sorted(
            episode_payload_rows(tables),
            key=make_key_func("fetched_at", "response_id", "position"),
        )
        if row["podcast_id"] and row["episode_id"] and playable(row["audio_source"])
    ]
    result = []
    for _, (first_record, *_) in groups(
        playable_episodes, "api", "podcast_id", "episode_id"
    ):
        delay = (
            None
            if first_record["release_date"] is None
            else to_epoch_seconds(first_record["fetched_at"])
            - first_record["release_date"]
        )
        result.append(
            {
                **first_record,
                "first_seen": first_record["fetched_at"],
                "delay_seconds": delay,
            }
        )
    return result


def live_chunk_text_stream(tables):
    return [
        {
            **rows[0],
            "segment_count": len(rows),
            "last_end_s": max(get_column_values(rows, "end_s")),
            "text": " ".join(
                filter(
                    None,
                    (to_str_or_empty(row["text"]).strip(WHITESPACE) for row in rows),
                )
            ),
        }
        for _, rows in groups(final_segments(tables), "task_id", "chunk_idx")
    ]


def transcript_pickup_stream(tables):
    files = tables.rows("transcript_files")
    paragraphs_by_path = index(transcript_text_job(tables), "path")
    latest_day = max((file["written_at"].date() for file in files), default=None)
    return [
        {
            "path": file["path"],
            "run_no": 2 if file["written_at"].date() == latest_day else 1,
            "paragraph_count": len(paragraphs_by_path[(file["path"],)]),
            "token_count": sum(
                len(row["finished"]) for row in paragraphs_by_path[(file["path"],)]
            ),
        }
        for file in files
    ]
