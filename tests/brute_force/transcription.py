"""Brute-force reference implementations for batch jobs, queue events, speech recognition and run logs."""

import re
from datetime import UTC, datetime, timedelta
from functools import cache
from itertools import groupby, pairwise
from statistics import linear_regression

import numpy as np

from tests.brute_force.common import (
    WHITESPACE,
    make_key_func,
    get_column_values,
    to_epoch_seconds,
    format_epoch,
    groups,
    index,
    load_json,
    to_str_or_empty,
)
from tests.brute_force.text import parse_segments, transcript_text_job

FAILURE_STATUSES = ("failed", "timed_out")
TERMINAL_STATUSES = ("complete", *FAILURE_STATUSES)
JOB_FIELDS = {
    **dict.fromkeys(
        (
            "input",
            "output",
            "scraped_at",
            "fetched_at",
            "episode_title",
            "podcast_id",
            "country",
        ),
        str,
    ),
    **dict.fromkeys(("episode_id", "release_date", "duration"), int),
    "borda_score": float,
}


def _cast_or_none(value, target_type):
    return (
        target_type(value)
        if type(value) is target_type or (type(value), target_type) == (int, float)
        else None
    )


@cache
def batch_submit_job(tables):
    result = []
    for file in sorted(
        tables.rows("control_files"), key=make_key_func("written_at", "path")
    ):
        if file["path"].endswith("batch_job.json"):
            jobs = load_json(file["body"], list)
            if jobs is None:
                result.append(
                    {
                        **file,
                        "position": -1,
                        "input": None,
                        "output": None,
                        "outcome": "bad_file",
                    }
                )
            for position, job in enumerate(jobs or []):
                job = job if isinstance(job, dict) else {}
                fields = {
                    name: _cast_or_none(job.get(name), field_type)
                    for name, field_type in JOB_FIELDS.items()
                }
                outcome = (
                    "submitted" if fields["input"] and fields["output"] else "rejected"
                )
                result.append(
                    {**file, **fields, "position": position, "outcome": outcome}
                )
    return result


def _get_submitted_jobs(tables):
    """Return submitted jobs in the order they are listed in the batch files."""
    return [job for job in batch_submit_job(tables) if job["outcome"] == "submitted"]


def _strip_scheme(uri):
    return uri.split("://", 1)[1] if uri and "://" in uri else None


def _get_stored_paths(tables):
    return set(get_column_values(tables.rows("transcript_files"), "path"))


def parse_uri(uri, role):
    scheme_match = re.fullmatch(r"([^+]*)\+?(.*)", uri.split("://")[0], re.DOTALL)
    path_match = re.fullmatch(r"([^/]+)/(.+)", _strip_scheme(uri) or "", re.DOTALL)
    conn_type = scheme_match[2] or scheme_match[1]
    is_http = conn_type in ("http", "https")
    conn_name = scheme_match[1] if scheme_match[2] or is_http else "default"
    is_valid = bool(path_match) and (
        conn_type in ("s3", "az")
        or (is_http and role == "input" and conn_name == conn_type)
    )
    parts = (conn_name, conn_type, *path_match.groups()) if is_valid else (None,) * 4
    return {
        "valid": is_valid,
        **dict(zip(("conn_name", "conn_type", "storage_unit", "key_path"), parts)),
    }


def job_uri_parse(tables):
    uris = {
        (role, job[role])
        for job in _get_submitted_jobs(tables)
        for role in ("input", "output")
    }
    return [{"role": role, "uri": uri, **parse_uri(uri, role)} for role, uri in uris]


def pending_jobs(tables):
    stored_paths = _get_stored_paths(tables)
    roles = ("input", "output")
    jobs = [
        job
        for job in _get_submitted_jobs(tables)
        if all(parse_uri(job[role], role)["valid"] for role in roles)
    ]
    completed_by_input = index(
        [job for job in jobs if _strip_scheme(job["output"]) in stored_paths], "input"
    )
    result = []
    for key, submissions in groups(
        [job for job in jobs if _strip_scheme(job["output"]) not in stored_paths],
        "output",
    ):
        latest = submissions[-1]
        reusable_path = min(
            (
                _strip_scheme(job["output"])
                for job in completed_by_input[(latest["input"],)]
            ),
            default=None,
        )
        summary = {
            "batch_path": latest["path"],
            "listings": len(submissions),
            "reusable_path": reusable_path,
        }
        result.append({**latest, **key, **summary})
    return result


def _parse_epoch_if_matches(text, pattern):
    try:
        timestamp = datetime.fromisoformat(re.fullmatch(pattern, text, re.ASCII)[0])
    except (TypeError, ValueError):
        return None
    return to_epoch_seconds(
        timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def job_freshness(tables):
    result = []
    for job in _get_submitted_jobs(tables):
        pattern = r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d"
        scraped_epoch, fetched_epoch = (
            _parse_epoch_if_matches(job[name], pattern)
            for name in ("scraped_at", "fetched_at")
        )
        released_text = format_epoch(job["release_date"])
        age_seconds = (
            fetched_epoch - job["release_date"]
            if released_text and fetched_epoch is not None
            else None
        )
        times = {
            "scraped_epoch": scraped_epoch,
            "fetched_epoch": fetched_epoch,
            "released_text": released_text or "Invalid timestamp",
        }
        result.append({**job, **times, "age_seconds": age_seconds})
    return result


def high_water_marks(tables):
    files = tables.rows("control_files")
    body_by_path = {file["path"]: file["body"] for file in files}
    result = []
    for folder in {path.split("/")[0] for path in body_by_path}:
        marker = load_json(body_by_path.get(f"{folder}/latest.json"), dict) or {}
        marker_epoch = _parse_epoch_if_matches(
            marker.get("ISO_date"),
            r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:?\d\d)?",
        )
        since = (
            to_epoch_seconds(max(get_column_values(files, "written_at"))) - 172800
            if marker_epoch is None
            else marker_epoch
        )
        jobs = (
            job
            for job in _get_submitted_jobs(tables)
            if job["path"].split("/")[0] == folder
        )
        new_outputs = {
            job["output"]
            for job in jobs
            if job["release_date"] is not None and job["release_date"] >= since
        }
        watermark = {
            "since": since,
            "since_text": format_epoch(since),
            "used_fallback": marker_epoch is None,
        }
        result.append({"folder": folder, **watermark, "new_jobs": len(new_outputs)})
    return result


@cache
def events(tables):
    return sorted(tables.distinct("task_events"), key=make_key_func("ts", "event_id"))


def filter_by_status(rows, *statuses):
    return [row for row in rows if row["status"] in statuses]


def first_ts(rows, *statuses):
    return min(get_column_values(filter_by_status(rows, *statuses), "ts"), default=None)


def _get_output_uri(task_events):
    return next(
        iter(get_column_values(filter_by_status(task_events, "queued"), "output_uri")),
        None,
    )


def transcription_funnel(tables):
    events_by_task = index(events(tables), "task_id")
    queued_by_output = index(filter_by_status(events(tables), "queued"), "output_uri")
    stored_paths = _get_stored_paths(tables)
    outputs = []
    for (output,), submissions in index(_get_submitted_jobs(tables), "output").items():
        statuses = {
            event["status"]
            for queued in queued_by_output[(output,)]
            for event in events_by_task[(queued["task_id"],)]
        }
        stage_flags = {
            "listed": True,
            "queued": "queued" in statuses,
            "started": "started" in statuses,
            "failed": bool(statuses & set(FAILURE_STATUSES)),
            "completed": "complete" in statuses,
            "stored": _strip_scheme(output) in stored_paths,
        }
        outputs.append(
            {"listed_date": submissions[0]["written_at"].date(), **stage_flags}
        )
    return [
        {
            **key,
            **{
                name: sum(get_column_values(rows, name))
                for name in rows[0]
                if name not in key
            },
        }
        for key, rows in groups(outputs, "listed_date")
    ]


def transcript_coverage(tables):
    job_by_path = {
        _strip_scheme(job["output"]): job for job in _get_submitted_jobs(tables)
    }
    result = []
    for file in tables.rows("transcript_files"):
        job, end_times = job_by_path.get(
            file["path"], dict.fromkeys(JOB_FIELDS)
        ), get_column_values(parse_segments(file["body"]), "end_s")
        metrics = {
            "episode_id": to_str_or_empty(job["episode_id"]) or None,
            "segment_count": len(end_times),
            "last_end_s": max(end_times, default=None),
            "coverage": (
                max(end_times) / job["duration"]
                if end_times and (job["duration"] or 0) > 0
                else None
            ),
        }
        result.append({**job, **metrics, "path": file["path"]})
    return result


def transcript_redo_job(tables):
    result = []
    for file, row in zip(tables.rows("transcript_files"), transcript_coverage(tables)):
        segments = list(parse_segments(file["body"]))
        restarts = sum(
            curr < prev
            for prev, curr in pairwise(get_column_values(segments, "start_s"))
        )
        longest_repeat = max(
            (
                len(list(run))
                for text, run in groupby(get_column_values(segments, "text"))
                if text
            ),
            default=0,
        )
        is_truncated = row["coverage"] is not None and row["coverage"] < 0.5
        issue_flags = {
            "empty": not segments,
            "restarted": restarts,
            "cut_off": is_truncated,
            "stuck": longest_repeat >= 5,
        }
        verdict = next(filter(issue_flags.get, issue_flags), "ok")
        should_reprocess = verdict != "ok" and all(
            parse_uri(row[role] or "", role)["valid"] for role in ("input", "output")
        )
        result.append(
            {
                **row,
                "restarts": restarts,
                "longest_repeat": longest_repeat,
                "verdict": verdict,
                "redo": should_reprocess,
            }
        )
    return result


def transcribed_episodes_job(tables):
    file_job_pairs = zip(tables.rows("transcript_files"), transcript_coverage(tables))
    transcripts = (
        {**job, "written_at": file["written_at"]} for file, job in file_job_pairs
    )
    keyed_transcripts = [
        row for row in transcripts if row["podcast_id"] and row["episode_id"]
    ]
    paragraphs_by_path = index(transcript_text_job(tables), "path")
    return [
        {
            **rows[-1],
            "countries": sorted(set(get_column_values(rows, "country")) - {None}),
            "best_score": max(
                set(get_column_values(rows, "borda_score")) - {None}, default=None
            ),
            "transcript_count": len(rows),
            "finished": [
                lemma
                for paragraph in paragraphs_by_path[rows[-1]["path"],]
                for lemma in paragraph["finished"]
            ],
        }
        for _, rows in groups(
            sorted(keyed_transcripts, key=make_key_func("written_at", "path")),
            "podcast_id",
            "episode_id",
        )
    ]


def queue_backlog(tables):
    if not events(tables):
        return []
    first_minute, last_minute = (
        events(tables)[i]["ts"].replace(second=0, microsecond=0) for i in (0, -1)
    )
    wait_intervals = [
        (
            first_ts(rows, "queued"),
            first_ts(rows, "started", "progress", *TERMINAL_STATUSES),
        )
        for _, rows in groups(events(tables), "task_id")
        if filter_by_status(rows, "queued")
    ]
    result = []
    for minute in (
        first_minute + timedelta(minutes=step)
        for step in range((last_minute - first_minute) // timedelta(minutes=1) + 1)
    ):
        queued_times = [
            start
            for start, end in wait_intervals
            if start <= minute and (end is None or end > minute)
        ]
        backlog = {
            "waiting": len(queued_times),
            "oldest_queued_at": min(queued_times, default=None),
        }
        result.append(
            {
                "minute_ts": minute,
                **backlog,
                "workers_wanted": min(len(queued_times), 5),
            }
        )
    return result


def get_wait_and_run_durations(tables):
    """Return one row per queue wait or run duration, with its start_date, measure and seconds."""
    result = []
    for _, task_events in groups(events(tables), "task_id"):
        for key, rows in groups(task_events, "attempt"):
            started_at = first_ts(rows, "started")
            queued_at = first_ts(task_events, "queued") if key["attempt"] == 0 else None
            for measure, start, end in (
                ("wait", queued_at, started_at),
                ("run", started_at, first_ts(rows, *TERMINAL_STATUSES)),
            ):
                if start and end and end >= start:
                    seconds = (end - start).total_seconds()
                    result.append(
                        {
                            "start_date": started_at.date(),
                            "measure": measure,
                            "seconds": seconds,
                        }
                    )
    return result


def task_runtime_model(tables):
    jobs_by_output = index(
        [job for job in _get_submitted_jobs(tables) if (job["duration"] or 0) > 0],
        "output",
    )
    durations = {
        output: max(get_column_values(jobs, "duration"))
        for (output,), jobs in jobs_by_output.items()
    }
    examples = []
    for _, rows in groups(
        filter_by_status(events(tables), "queued", "started", *TERMINAL_STATUSES),
        "task_id",
    ):
        if (
            sorted(get_column_values(rows, "status"))
            == ["complete", "queued", "started"]
            and _get_output_uri(rows) in durations
        ):
            seconds = (
                first_ts(rows, "complete") - first_ts(rows, "started")
            ).total_seconds()
            examples.append(
                {
                    "output": _get_output_uri(rows),
                    "x": durations[_get_output_uri(rows)],
                    "y": seconds,
                }
            )
    xs = get_column_values(examples, "x")
    ys = get_column_values(examples, "y")
    model = linear_regression(xs, ys) if len(set(xs)) > 1 else None
    result = []
    for output, duration in durations.items():
        predicted = model and model.intercept + model.slope * duration
        summary = {
            "output": output,
            "duration": duration,
            "example_count": get_column_values(examples, "output").count(output),
        }
        result.append(
            {
                **summary,
                "predicted_s": predicted,
                "over_limit": model and predicted > 600,
            }
        )
    return result


@cache
def final_segments(tables):
    """Return the segments from each chunk's latest attempt, in chunk and segment order."""
    sorted_segments = sorted(
        tables.distinct("speech_segments"), key=make_key_func("chunk_idx", "seg_idx")
    )
    chunks = (
        index(rows, "attempt")
        for _, rows in groups(sorted_segments, "task_id", "chunk_idx")
    )
    return [segment for attempts in chunks for segment in attempts[max(attempts)]]


def _clock(seconds):
    minutes, second = divmod(int(seconds), 60)
    return "{:02d}:{:02d}:{:02d}".format(*divmod(minutes, 60), second)


def _decode_wav(content):
    """Return the sample rate and samples of a WAV file, or an error code if it cannot be decoded."""
    offset = 12
    while content and content[:4] == b"RIFF" and offset + 8 <= len(content):
        size = int.from_bytes(content[offset + 4 : offset + 8], "little")
        if content[offset : offset + 4] == b"data":
            samples = content[offset + 8 : offset + 8 + size]
            return (
                (int.from_bytes(content[24:28], "little"), samples)
                if len(samples) == size
                else "cut_off"
            )
        offset += 8 + size + size % 2
    return "not_wav" if content else "no_audio"


@cache
def heard(tables, uri):
    """Return the speech recognition result for one input URI, with the transcript in ``body`` on success."""
    audio = next(
        (file for file in tables.rows("audio_files") if file["uri"] == uri), None
    )
    decoded = _decode_wav(audio and audio["content"])
    if isinstance(decoded, str):
        counts = dict.fromkeys(
            ("chunk_count", "audio_seconds", "line_count"), audio and 0
        )
        return {"status": "failed", "error": decoded, **counts}
    (sample_rate, samples), units = decoded, sorted(
        tables.rows("speech_model"), key=make_key_func("unit_id")
    )
    templates = np.array(get_column_values(units, "samples"))
    frame_size, lines = templates.shape[1], []
    frames = [
        list(samples[start : start + frame_size])
        for start in range(0, len(samples) - frame_size + 1, frame_size)
    ]
    nearest_units = (
        units[abs(templates - frame).sum(axis=1).argmin()] for frame in frames
    )
    timed_words = [
        (frame_idx * frame_size / sample_rate, unit["word"])
        for frame_idx, unit in enumerate(nearest_units)
    ]
    for (_, is_pause), run in groupby(
        timed_words, lambda timed_word: (timed_word[0] // 10, timed_word[1] is None)
    ):
        start_times, words = zip(*run)
        if not is_pause:
            start_text, end_text = (
                format_epoch(int(seconds))[-8:]
                for seconds in (
                    start_times[0],
                    start_times[-1] + frame_size / sample_rate,
                )
            )
            lines.append(f"[{start_text} --> {end_text}] {' '.join(words)}\n")
    audio_stats = {
        "chunk_count": -(-len(samples) // (600 * sample_rate)),
        "audio_seconds": len(samples) / sample_rate,
    }
    return {
        "status": "complete",
        **audio_stats,
        "line_count": len(lines),
        "body": "".join(lines),
    }


def speech_recognition_job(tables):
    defaults = dict.fromkeys(("chunk_count", "audio_seconds", "line_count", "error"))
    defaults |= {"status": "invalid_uri", "retries": 0}
    result = []
    for job in {
        job["output"]: job
        for job in sorted(
            _get_submitted_jobs(tables), key=make_key_func("path", "position")
        )
    }.values():
        is_valid = all(
            parse_uri(job[role], role)["valid"] for role in ("input", "output")
        )
        result.append(
            {**job, **defaults, **(heard(tables, job["input"]) if is_valid else {})}
        )
    input_by_path = {}
    for row in sorted(
        filter_by_status(result, "complete"), key=make_key_func("output")
    ):
        path = _strip_scheme(row["output"])
        if {"", ".", ".."}.intersection(path.split("/")):
            row |= {"status": "failed", "error": "unusable_path"}
        elif input_by_path.setdefault(path, row["input"]) != row["input"]:
            row |= {"status": "failed", "error": "path_taken"}
    return result


def transcript_assembly_job(tables):
    def format_line(row):
        start, end = (
            _clock(row[column] + 600 * row["chunk_idx"])
            for column in ("start_s", "end_s")
        )
        return f"[{start} --> {end}] {to_str_or_empty(row['text']).strip(WHITESPACE)}\n"

    events_by_task = index(events(tables), "task_id")
    return [
        {
            "task_id": task_key[0],
            "output_uri": _get_output_uri(events_by_task[task_key]),
            "line_count": len(rows),
            "body": "".join(map(format_line, rows)),
        }
        for task_key, rows in index(final_segments(tables), "task_id").items()
        if filter_by_status(events_by_task[task_key], "complete")
    ]


def transcription_resume_plan(tables):
    segments_by_task = index(final_segments(tables), "task_id")
    stored_paths = _get_stored_paths(tables)
    result = []
    for task_key, rows in index(events(tables), "task_id").items():
        chunk_indices = get_column_values(segments_by_task[task_key], "chunk_idx")
        if _strip_scheme(_get_output_uri(rows)) in stored_paths:
            plan = "skip", None, 0
        elif chunk_indices and filter_by_status(rows, "complete"):
            plan = "upload", None, len(chunk_indices)
        elif any(
            event["attempt"] >= 3 for event in filter_by_status(rows, *FAILURE_STATUSES)
        ):
            plan = "give_up", None, 0
        else:
            plan = (
                (
                    "resume",
                    max(chunk_indices),
                    len(chunk_indices) - chunk_indices.count(max(chunk_indices)),
                )
                if chunk_indices
                else ("start", 0, 0)
            )
        plan_fields = dict(zip(("action", "next_chunk", "kept_segments"), plan))
        result.append(
            {"task_id": task_key[0], "output_uri": _get_output_uri(rows), **plan_fields}
        )
    return result


def compute_increases(progress_updates):
    max_pct_by_attempt, result = {}, []
    for update in progress_updates:
        attempt_key = make_key_func("task_id", "attempt")(update)
        if update["pct"] > max_pct_by_attempt.get(attempt_key, -1):
            max_pct_by_attempt[attempt_key] = update["pct"]
            result.append(update)
    return result


def segment_episode_clock(tables):
    chunk_durations = {
        chunk_key: max((row["chunk_duration"] or 0 for row in rows)) or 600
        for chunk_key, rows in index(
            final_segments(tables), "task_id", "chunk_idx"
        ).items()
    }
    result = []
    for row in final_segments(tables):
        measured_offset = sum(
            chunk_durations.get((row["task_id"], chunk_idx), 600)
            for chunk_idx in range(row["chunk_idx"])
        )
        offsets = {"nominal": 600 * row["chunk_idx"], "measured": measured_offset}
        times = {
            f"{timeline}_{bound}": row[f"{bound}_s"] + offsets[timeline]
            for timeline in offsets
            for bound in ("start", "end")
        }
        result.append({**row, **times})
    return result


def segment_progress(tables):
    return compute_increases(
        {
            **row,
            "pct": min(
                100,
                int(
                    (row["chunk_idx"] + row["end_s"] / row["chunk_duration"])
                    / row["chunk_count"]
                    * 100
                ),
            ),
        }
        for row in sorted(
            tables.distinct("speech_segments"),
            key=make_key_func("chunk_idx", "seg_idx"),
        )
        if row["chunk_duration"]
    )


def run_log_archive_job(tables):
    archive = {}
    for request in sorted(
        tables.rows("log_requests"), key=make_key_func("received_at", "request_id")
    ):
        body = load_json(request["body"], dict) or {}
        name, logs = body.get("aciName"), body.get("logs")
        if all(isinstance(value, str) and value for value in (name, logs)):
            path = f"{name}_logs/{request['received_at']:%Y-%m-%d--%H-%M-%S}.txt"
            archive[path] = {**request, "path": path, "name": name, "logs": logs}
    return list(archive.values())


def run_log_problems(tables):
    lines = [
        {
            **log,
            "log_date": log["received_at"].date(),
            "level": match[1],
            "pattern": re.sub("[0-9]+", "#", match[2]),
        }
        for log in run_log_archive_job(tables)
        for line in log["logs"].split("\n")
        if (
            match := re.match(
                r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d \[(WARNING|ERROR)\] (.*)",
                line,
                re.ASCII,
            )
        )
    ]
    return [
        {
            **key,
            "line_count": len(rows),
            "log_count": len(index(rows, "path")),
            "name_count": len(index(rows, "name")),
        }
        for key, rows in groups(lines, "log_date", "level", "pattern")
    ]
