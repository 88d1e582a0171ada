"""Streaming jobs that assemble live chunk text and incrementally ingest transcript files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_remove,
    array_size,
    col,
    collect_set,
    count,
    explode,
    lit,
    sort_array,
    struct,
)

from castline.functions.text import null_to_empty, trim_ascii
from castline.operators.lemmas import with_lemmas, build_lemma_lookup
from castline.operators.speech import CHUNK_KEY, keep_latest_attempt
from castline.operators.transcripts import paragraphs
from castline.schemas import LEXICON, SPEECH_SEGMENTS, TRANSCRIPT_FILES
from castline.sources import filesystem
from castline.sources.merge_table import MergeOnReadTable, all_rows
from castline.sources.tables import read_parquet
from castline.streaming.base import StreamJob

_CHUNKS_SCHEMA = "task_id string, chunk_idx int, attempt int, segments array<struct<seg_idx int, end_s double, text string>>"
_PARAGRAPHS_SCHEMA = "path string, segment_id int, podcast_id string, start_s double, end_s double, text string, finished array<string>"


def _merge_chunks(rows: DataFrame) -> DataFrame:
    segments_df = rows.select(
        *CHUNK_KEY, "attempt", explode("segments").alias("segment")
    )
    attempts_df = segments_df.groupBy(*CHUNK_KEY, "attempt").agg(
        sort_array(collect_set("segment")).alias("segments")
    )
    return keep_latest_attempt(attempts_df, "segments")


class LiveChunkTexts(StreamJob):
    """Maintain the current text of each audio chunk. A retry replaces all of the chunk's segments from earlier attempts.

    Each stored row holds the segments of one chunk, which is at most ten minutes of speech.
    """

    input_schema = SPEECH_SEGMENTS

    def __init__(self, spark: SparkSession, input_dir: str, output_dir: str) -> None:
        super().__init__(spark, input_dir, output_dir)
        self._chunks = MergeOnReadTable(
            spark, f"{self.output_dir}/chunks", _CHUNKS_SCHEMA, _merge_chunks
        )

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        segment = struct(
            "seg_idx", "end_s", trim_ascii(null_to_empty(col("text"))).alias("text")
        )
        self._chunks.upsert(batch_df.withColumn("segments", array(segment)), batch_id)

    def result(self) -> DataFrame:
        return self._chunks.read().select(
            *CHUNK_KEY,
            "attempt",
            array_size("segments").cast("bigint").alias("segment_count"),
            array_max("segments.end_s").alias("last_end_s"),
            array_join(array_remove("segments.text", ""), " ").alias("text"),
        )


class TranscriptIngestStream(StreamJob):
    """Convert new transcript files into paragraphs and lemma lists on each scheduled run."""

    input_schema = TRANSCRIPT_FILES

    def __init__(
        self, spark: SparkSession, input_dir: str, output_dir: str, lexicon_path: str
    ) -> None:
        super().__init__(spark, input_dir, output_dir)
        self._words = build_lemma_lookup(read_parquet(spark, lexicon_path, LEXICON))
        self._finished_runs = f"{self.output_dir}/finished_runs"
        self._files = MergeOnReadTable(
            spark, f"{self.output_dir}/files", "path string, run_no int", all_rows
        )
        self.paragraphs = MergeOnReadTable(
            spark, f"{self.output_dir}/paragraphs", _PARAGRAPHS_SCHEMA, all_rows
        )

    def _run_no(self) -> int:
        """Return the current run number. An interrupted run resumes with the same number."""
        return len(filesystem.find(self.spark, self._finished_runs, "run-*")) + 1

    def run_available(self) -> None:
        super().run_available()
        filesystem.touch(self.spark, self._finished_runs, [f"run-{self._run_no()}"])

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        paragraphs_df = paragraphs(batch_df).withColumn("spoken", col("text"))
        self.paragraphs.upsert(
            with_lemmas(paragraphs_df, self._words).withColumnRenamed("spoken", "text"),
            batch_id,
        )
        self._files.upsert(batch_df.withColumn("run_no", lit(self._run_no())), batch_id)

    def result(self) -> DataFrame:
        """Return each processed file with its run number, paragraph count and token count."""
        aggregates = {
            "paragraph_count": count("*"),
            "token_count": F.sum(array_size("finished")),
        }
        counts_df = (
            self.paragraphs.read()
            .groupBy("path")
            .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        )
        return (
            self._files.read()
            .join(counts_df, "path", "left")
            .fillna(0, list(aggregates))
        )
