"""Test the speech recognition job's output files, reruns and retries. The audio and model are synthetic."""

from castline.cli import main
from castline.jobs.recognition import run_recognition
from castline.schemas import AUDIO_FILES
from castline.sources.tables import read_table
from tests.awkward import encode_wav
from tests.brute_force.transcription import heard
from tests.support import read_files_recursively, collect_sorted_tuples

UP = b"\x10\xf0"
DOWN = b"\xf0\x10"
PAUSE = b"\x80\x80"


def test_queued_job_writes_timestamped_transcript_across_chunks(
    spark, awkward, tmp_path
):
    uri = awkward.rows("audio_files")[0]["uri"]
    main(
        [
            "submit",
            f"{tmp_path}/queue",
            "--input-uri",
            uri,
            "--output-uri",
            "s3://media/a/1.txt",
        ]
    )
    input_paths = [
        f"{awkward.folder}/{name}.parquet" for name in ("audio_files", "speech_model")
    ]
    main(["recognise", f"{tmp_path}/queue", *input_paths, f"{tmp_path}/out"])
    assert heard(awkward, uri)["chunk_count"] == 3
    assert read_files_recursively(tmp_path / "out/files") == {
        "media/a/1.txt": heard(awkward, uri)["body"].encode()
    }


def test_reruns_skip_completed_jobs_and_retry_failures_up_to_max_retries(
    spark, awkward, tmp_path
):
    rows = [
        ("list", n, f"s3://audio/{name}", f"s3://text/{name}")
        for n, name in enumerate(("good", "late", "lost"))
    ]
    jobs_df = spark.createDataFrame(
        rows, "path string, position int, input string, output string"
    )
    wav = encode_wav(UP + DOWN + PAUSE * 2 + DOWN * 2)
    model_df = read_table(spark, awkward.folder, "speech_model")

    def run_job(late_content):
        audio_df = spark.createDataFrame(
            [("s3://audio/good", wav), ("s3://audio/late", late_content)], AUDIO_FILES
        )
        report_df = run_recognition(
            jobs_df, audio_df, model_df, str(tmp_path), max_retries=1
        )
        return [
            row[1:]
            for row in collect_sorted_tuples(
                report_df, "output", "status", "retries", "error"
            )
        ]

    assert run_job(wav[:-3]) == [
        ("complete", 0, None),
        ("failed", 0, "cut_off"),
        ("failed", 0, "no_audio"),
    ]
    assert run_job(wav) == [
        ("skipped", 0, None),
        ("complete", 1, None),
        ("failed", 1, "no_audio"),
    ]
    assert run_job(wav) == [
        ("skipped", 0, None),
        ("skipped", 1, None),
        ("given_up", 2, None),
    ]
    expected_body = (
        b"[00:00:00 --> 00:00:01] up down\n[00:00:02 --> 00:00:03] down down\n"
    )
    assert read_files_recursively(tmp_path / "files") == {
        "text/good": expected_body,
        "text/late": expected_body,
    }
