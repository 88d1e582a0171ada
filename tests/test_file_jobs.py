"""Test the file-based jobs through the CLI. The truncated input files are synthetic."""

import json

import pytest

from castline.cli import main
from castline.jobs.logs import LogArchive
from castline.jobs.text import search_index
from castline.jobs.transcription import JobQueue, run_submit
from tests.brute_force import text, transcription
from tests.brute_force.common import load_json
from tests.support import (
    assert_same_rows,
    read_files_recursively,
    collect_rows,
    collect_sorted_tuples,
)


def write_files(files, output_dir):
    for file in files:
        target = output_dir / file["path"]
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(file["body"].encode())
    return str(output_dir)


@pytest.fixture
def transcripts(awkward, tmp_path):
    return write_files(awkward.rows("transcript_files"), tmp_path / "transcripts")


@pytest.fixture
def lexicon(awkward):
    return f"{awkward.folder}/lexicon.parquet"


def filter_text_files(rows):
    return [row for row in rows if row["path"].endswith(".txt")]


def test_lemmatize_writes_lemma_lists_and_overwrites_on_rerun(
    spark, awkward, transcripts, lexicon, tmp_path
):
    for _ in range(2):
        main(["lemmatize", transcripts, lexicon, f"{tmp_path}/out"])
    tokens_df = spark.read.parquet(f"{tmp_path}/out/tokens").drop("podcast_id")
    assert_same_rows(
        collect_rows(tokens_df), filter_text_files(text.transcript_text_job(awkward))
    )
    malformed_lines = collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/malformed_lines"), "line"
    )
    assert malformed_lines
    assert all(
        line.startswith("[") and not text.SEGMENT_PATTERN.match(line)
        for (line,) in malformed_lines
    )


def test_segment_then_tokenize_matches_lemmatize(
    spark, awkward, transcripts, lexicon, tmp_path
):
    main(["segment", transcripts, str(tmp_path)])
    expected = filter_text_files(text.transcript_text_job(awkward))
    first = json.loads(
        read_files_recursively(tmp_path / "paragraphs")[f"{expected[0]['path']}.json"]
    )[0]
    assert list(first.values()) == [
        expected[0][name] for name in ("start_s", "end_s", "text", "path", "segment_id")
    ]
    assert list(first) == ["start", "end", "text", "episode_id", "segment_id"]

    (tmp_path / "paragraphs/empty.json").touch()
    (tmp_path / "paragraphs/cut.json").write_text('[{"text": "a"}')
    main(["tokenize", f"{tmp_path}/paragraphs", lexicon, f"{tmp_path}/out"])
    expected_tokens = [
        {**row, "path": f"{row['path']}.json", "position": row["segment_id"]}
        for row in expected
    ]
    assert_same_rows(
        collect_rows(spark.read.parquet(f"{tmp_path}/out/tokens")), expected_tokens
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/unreadable_files")
    ) == [("cut.json",), ("empty.json",)]


def test_clean_preserves_paragraph_order_and_fills_missing_ids(
    spark, lexicon, tmp_path
):
    paragraphs = [
        {"start": 0.5, "text": " The CATS!"},
        {"episode_id": "e"},
        {"text": "Running dogs", "segment_id": 9},
    ]
    input_dir = write_files(
        [{"path": "a.json", "body": json.dumps(paragraphs, indent=2)}], tmp_path / "in"
    )
    for options, expected_texts in (
        ([], ("cat", "running dog")),
        (["--lexicon", lexicon], ("Cat", "ran dogs")),
    ):
        main(["clean", input_dir, f"{tmp_path}/out", *options])
        assert json.loads((tmp_path / "out/cleaned/a.json").read_text()) == [
            {
                "start": 0.5,
                "end": None,
                "text": expected_texts[0],
                "episode_id": "e",
                "segment_id": 1,
            },
            {
                "start": None,
                "end": None,
                "text": expected_texts[1],
                "episode_id": "e",
                "segment_id": 9,
            },
        ]


def test_search_returns_files_containing_all_query_lemmas(
    spark, awkward, transcripts, lexicon, tmp_path
):
    main(["index", transcripts, lexicon, f"{tmp_path}/index"])
    postings = filter_text_files(text.transcript_search_index(awkward))
    cat_paths, run_paths = (
        {row["path"] for row in postings if row["lemma"] == lemma}
        for lemma in ("Cat", "run")
    )
    matches_df = search_index(spark, f"{tmp_path}/index", "the cats RAN, cats")
    assert (
        {path for (path,) in collect_sorted_tuples(matches_df, "path")}
        == cat_paths & run_paths
        != set()
    )
    searches_path = f"{awkward.folder}/saved_searches.parquet"
    main(
        [
            "search",
            f"{tmp_path}/index",
            "--searches",
            searches_path,
            "--save",
            f"{tmp_path}/hits",
        ]
    )
    hits_df = spark.read.parquet(f"{tmp_path}/hits").drop("position")
    assert_same_rows(
        collect_rows(hits_df), filter_text_files(text.transcript_search(awkward))
    )


def test_faulty_transcript_jobs_can_be_resubmitted(spark, awkward, tmp_path):
    input_paths = [
        f"{awkward.folder}/{name}.parquet"
        for name in ("transcript_files", "control_files")
    ]
    main(["check-transcripts", *input_paths, f"{tmp_path}/out", "--format", "packed"])
    outcomes_df = run_submit(
        spark, f"{tmp_path}/queue", [f"{tmp_path}/out/batches"]
    ).select("input", "output", "outcome")
    verdicts = transcription.transcript_redo_job(awkward)
    assert_same_rows(
        collect_rows(outcomes_df),
        [{**row, "outcome": "submitted"} for row in verdicts if row["redo"]],
    )
    assert {row["verdict"] for row in verdicts} >= {"empty", "restarted", "stuck", "ok"}


def test_every_transcript_is_assigned_to_episode_or_reported(
    spark, awkward, lexicon, tmp_path
):
    input_paths = [
        f"{awkward.folder}/{name}.parquet"
        for name in ("transcript_files", "control_files")
    ]
    main(["episodes", *input_paths, lexicon, str(tmp_path), "--format", "packed"])
    counts = [
        count
        for (count,) in collect_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/episodes"), "transcript_count"
        )
    ]
    unassigned_df = spark.read.parquet(f"{tmp_path}/unassigned")
    assert sum(counts) + unassigned_df.count() == len(awkward.rows("transcript_files"))
    assert set(collect_sorted_tuples(unassigned_df, "reason")) == {
        ("no_job",),
        ("no_ids",),
    }


def test_batch_files_and_single_jobs_are_queued_once(spark, awkward, tmp_path):
    batch_dir = write_files(
        [*awkward.rows("control_files"), {"path": "batch_job.json", "body": ""}],
        tmp_path / "control",
    )
    for options in (
        ["--batch", batch_dir],
        ["--batch", batch_dir],
        ["--input-uri", "s3://a/b", "--output-uri", "s3://a/c"],
    ):
        main(["submit", f"{tmp_path}/queue", *options])
    batch_outcomes = [
        *transcription.batch_submit_job(awkward),
        {
            "path": "batch_job.json",
            "position": -1,
            "input": None,
            "output": None,
            "outcome": "bad_file",
        },
    ]
    single_outcome = {
        "path": "",
        "position": 0,
        "input": "s3://a/b",
        "output": "s3://a/c",
        "outcome": "submitted",
    }
    expected = [
        *({**row, "path": f"file:{batch_dir}/{row['path']}"} for row in batch_outcomes),
        single_outcome,
    ]
    assert_same_rows(
        collect_rows(JobQueue(spark, f"{tmp_path}/queue").outcomes()), expected
    )
    with pytest.raises(ValueError, match="either"):
        run_submit(spark, f"{tmp_path}/queue", input_uri="s3://a/b")


def test_transcripts_are_written_to_output_uris_or_reported(spark, awkward, tmp_path):
    input_paths = [
        f"{awkward.folder}/{name}.parquet"
        for name in ("speech_segments", "task_events")
    ]
    main(["assemble", *input_paths, f"{tmp_path}/out"])
    written_files = read_files_recursively(tmp_path / "out/files")
    problems_by_task = dict(
        collect_sorted_tuples(
            spark.read.parquet(f"{tmp_path}/out/unstored"), "task_id", "problem"
        )
    )
    bodies_by_path = {}
    for row in transcription.transcript_assembly_job(awkward):
        if row["task_id"] not in problems_by_task:
            assert not row["output_uri"].startswith("http")
            bodies_by_path.setdefault(row["output_uri"].split("://", 1)[1], []).append(
                row["body"].encode()
            )
    assert written_files and written_files.keys() == bodies_by_path.keys()
    assert all(body in bodies_by_path[path] for path, body in written_files.items())
    assert "invalid_uri" in problems_by_task.values()


def test_log_archive_reports_rejected_and_exports_accepted_logs(
    spark, awkward, tmp_path
):
    for _ in range(2):
        main(
            [
                "archive-logs",
                f"{awkward.folder}/log_requests.parquet",
                f"{tmp_path}/archive",
            ]
        )
    archive = LogArchive(spark, f"{tmp_path}/archive")
    expected = transcription.run_log_archive_job(awkward)
    assert_same_rows(collect_rows(archive.logs.read()), expected)
    invalid_ids = [
        (row["request_id"],)
        for row in awkward.distinct("log_requests")
        if load_json(row["body"], dict) is None
    ]
    assert sorted(
        collect_sorted_tuples(
            archive.rejected.read().filter("problem = 'invalid_json'"), "request_id"
        )
    ) == sorted(invalid_ids)
    archive.export("ranker", f"{tmp_path}/export")
    expected_files = {
        row["path"]: row["logs"].encode() for row in expected if row["name"] == "ranker"
    }
    assert read_files_recursively(tmp_path / "export") == expected_files


def test_archives_21_mb_log_without_truncation(spark, tmp_path):
    logs_expr = r"repeat('a line of the log...\n', 1000000 + int(id))"
    body_expr = (
        f"to_json(named_struct('aciName', 'ranker', 'logs', {logs_expr})) AS body"
    )
    archive = LogArchive(spark, str(tmp_path))
    archive.add(
        spark.range(1).selectExpr("id AS request_id", "now() AS received_at", body_expr)
    )
    assert collect_sorted_tuples(archive.logs.read().selectExpr("length(logs)")) == [
        (21_000_000,)
    ]


def test_query_command_prints_or_saves_result(spark, small, tmp_path, capsys):
    main(["query", "title_normalize", small.folder])
    assert "normalized_title" in capsys.readouterr().out
    main(["query", "title_normalize", small.folder, "--save", f"{tmp_path}/titles"])
    assert spark.read.parquet(f"{tmp_path}/titles").count() > 0
