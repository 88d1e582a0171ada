"""Test that streams match the batch result for any micro-batch split, including after a failure before commit."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from castline.cli import STREAMS, main
from castline.sources.merge_table import MergeOnReadTable
from castline.streaming.progress import ProgressFeed
from castline.streaming.task_state import TaskStates
from castline.streaming.throughput import QueueThroughput
from castline.streaming.timeouts import TimeoutWatch
from castline.streaming.transcripts import TranscriptIngestStream
from tests.brute_force import streams
from tests.support import assert_same_rows, collect_rows, collect_sorted_tuples

# Maps each stream name to its source table and brute-force reference implementation.
CASES = {
    "progress": ("task_events", streams.task_progress_stream),
    "task-states": ("task_events", streams.task_state_stream),
    "retries": ("task_events", streams.retry_schedule_stream),
    "timeouts": ("task_events", streams.task_timeout_stream),
    "results": ("task_events", streams.idempotent_results_stream),
    "throughput": ("task_events", streams.task_throughput_stream),
    "rankings": ("chart_entries", streams.master_ranking_stream),
    "new-episodes": ("api_responses", streams.new_episode_stream),
    "chunk-texts": ("speech_segments", streams.live_chunk_text_stream),
}


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "in").mkdir()
    return tmp_path / "in"


def write_input_batch(input_dir, table):
    pq.write_table(table, input_dir / f"{len(list(input_dir.iterdir()))}.parquet")


def fail_before_commit(job):
    """Process a micro-batch, then fail before Spark commits it to the checkpoint."""
    original_apply_batch = job.apply_batch

    def apply_batch_and_fail(batch_df, batch_id):
        original_apply_batch(batch_df, batch_id)
        raise RuntimeError("power cut")

    job.apply_batch = apply_batch_and_fail
    with pytest.raises(StreamingQueryException, match="power cut"):
        job.run_available()


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_reference_after_out_of_order_batches_and_crash(
    name, spark, awkward, inbox, tmp_path
):
    table_name, reference_fn = CASES[name]
    table = pq.read_table(f"{awkward.folder}/{table_name}.parquet")
    shuffled_indices = random.Random(1).sample(range(len(table)), len(table))

    def create_job():
        return STREAMS[name](spark, str(inbox), f"{tmp_path}/out")

    write_input_batch(
        inbox, table.take(shuffled_indices[: len(shuffled_indices) * 2 // 3])
    )
    create_job().run_available()
    write_input_batch(inbox, table.take(shuffled_indices[len(shuffled_indices) // 2 :]))
    fail_before_commit(create_job())
    main(["stream", name, str(inbox), f"{tmp_path}/out"])
    assert_same_rows(collect_rows(create_job().result()), reference_fn(awkward))


def events(dataset, *rows):
    """Build a task events table from (event_id, task_id, status, event_time_sec, arrival_time_sec, message) tuples."""
    records = [
        {
            "event_id": event_id,
            "task_id": task_id,
            "attempt": 0,
            "status": status,
            "message": message,
        }
        | {"ts": event_time_sec * 10**6, "received_at": arrival_time_sec * 10**6}
        for event_id, task_id, status, event_time_sec, arrival_time_sec, message in rows
    ]
    return pa.Table.from_pylist(
        records, pq.read_schema(f"{dataset.folder}/task_events.parquet")
    )


def test_timeout_is_flagged_until_late_completion_event_arrives(
    spark, awkward, inbox, tmp_path
):
    job = TimeoutWatch(spark, str(inbox), f"{tmp_path}/out")
    for event, expected_timeouts in (
        ((1, "silent", "started", 0, 0, None), []),
        ((2, "other", "queued", 601, 601, None), [("silent",)]),
        ((3, "silent", "complete", 600, 9000, None), []),
    ):
        write_input_batch(inbox, events(awkward, event))
        job.run_available()
        assert collect_sorted_tuples(job.result(), "task_id") == expected_timeouts


def test_only_progress_increases_are_appended_to_feed(spark, awkward, inbox, tmp_path):
    job = ProgressFeed(spark, str(inbox), f"{tmp_path}/out")
    for updates in ([(1, "50%")], [(2, "20%"), (3, "50%"), (4, "60%")]):
        write_input_batch(
            inbox,
            events(
                awkward,
                *((n, "task", "progress", n, n, message) for n, message in updates),
            ),
        )
        job.run_available()
    assert collect_sorted_tuples(job.feed.unmerged(), "event_id", "pct") == [
        (1, 50),
        (4, 60),
    ]


def test_late_events_go_to_the_side_output(spark, awkward, inbox, tmp_path):
    job = QueueThroughput(spark, str(inbox), f"{tmp_path}/out")
    write_input_batch(
        inbox,
        events(
            awkward,
            (1, "a", "queued", 10, 610, None),
            (2, "b", "queued", 10, 611, None),
        ),
    )
    job.run_available()
    assert collect_sorted_tuples(job.late_events(), "event_id") == [(2,)]
    assert collect_sorted_tuples(
        job.result(), "queued", "active_tasks", "late_events"
    ) == [(1, 1, 1)]


def test_transcript_ingest_resumes_after_crash_and_rerun_is_idempotent(
    spark, awkward, inbox, tmp_path
):
    lexicon_path = f"{awkward.folder}/lexicon.parquet"

    def create_job():
        return TranscriptIngestStream(
            spark, str(inbox), f"{tmp_path}/out", lexicon_path
        )

    write_input_batch(
        inbox, pq.read_table(f"{awkward.folder}/transcript_files.parquet")
    )
    fail_before_commit(create_job())
    for _ in range(2):
        main(["pick-up", str(inbox), lexicon_path, f"{tmp_path}/out"])
    expected = [
        {**row, "run_no": 1} for row in streams.transcript_pickup_stream(awkward)
    ]
    assert_same_rows(collect_rows(create_job().result()), expected)


def test_events_forty_days_out_of_order_are_counted_once(
    spark, awkward, inbox, tmp_path
):
    job = QueueThroughput(spark, str(inbox), f"{tmp_path}/out")
    forty_days_sec = 40 * 86400
    old_events = [(2, "a", "queued", 10, 10, None), (3, "b", "queued", 10, 700, None)]
    for rows in (
        [(1, "c", "queued", forty_days_sec, forty_days_sec, None)],
        old_events,
        old_events,
    ):
        write_input_batch(inbox, events(awkward, *rows))
        job.run_available()
    assert collect_sorted_tuples(job.result(), "queued", "late_events") == [
        (1, 0),
        (1, 1),
    ]
    assert collect_sorted_tuples(job.late_events(), "event_id") == [(3,)]


def test_checkpoint_reset_raises_instead_of_dropping_first_batch(
    spark, awkward, inbox, tmp_path
):
    job = TaskStates(spark, str(inbox), f"{tmp_path}/out")
    write_input_batch(inbox, events(awkward, (1, "a", "queued", 0, 0, None)))
    job.run_available()
    job.output_dir = f"{tmp_path}/reset"
    with pytest.raises(StreamingQueryException, match="needs a new table"):
        job.run_available()


@pytest.mark.parametrize("name", ["timeouts", "results", "throughput"])
def test_small_batch_io_is_independent_of_history_size(
    name, spark, awkward, tmp_path, monkeypatch
):
    def make_daily_events(day):
        statuses = enumerate(["queued", "started", "complete", "started"] * 10)
        return [
            (
                day * 100 + n,
                f"{day}-{n // 4}",
                status,
                day * 86400 + 40_000 + n,
                0,
                None,
            )
            for n, status in statuses
        ]

    def count_rows(files):
        return sum(pq.read_metadata(file).num_rows for file in files)

    original_scan = MergeOnReadTable._scan
    scan_row_counts = []
    io_counts = []

    def scan_and_count_rows(*args):
        df = original_scan(*args)
        scan_row_counts.append(
            count_rows(file.removeprefix("file://") for file in df.inputFiles())
        )
        return df

    monkeypatch.setattr(MergeOnReadTable, "_scan", scan_and_count_rows)
    for history_days in (5, 50):
        input_dir = tmp_path / f"in{history_days}"
        output_dir = tmp_path / f"out{history_days}"
        input_dir.mkdir()
        for batch_days in (range(history_days), [history_days]):
            scan_row_counts.clear()
            existing_files = set(output_dir.rglob("*.parquet"))
            table = events(
                awkward,
                *(event for day in batch_days for event in make_daily_events(day)),
            )
            write_input_batch(
                input_dir,
                table.drop_columns("output_uri").append_column(
                    "output_uri", table["task_id"]
                ),
            )
            STREAMS[name](spark, str(input_dir), str(output_dir)).run_available()
        io_counts.append(
            (
                sum(scan_row_counts),
                count_rows(set(output_dir.rglob("*.parquet")) - existing_files),
            )
        )
    assert io_counts[0] == io_counts[1] and io_counts[0][1] > 0
