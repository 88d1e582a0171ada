"""Transcribe landed WAV files into timed segments, using an acoustic model with a template waveform per unit.

Audio is 8-bit mono, with one acoustic unit per template-length frame. Python UDFs parse the files and match each
frame to its nearest template; segmentation, grouping and timing use Spark expressions.
"""

from __future__ import annotations

import io
import wave

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    arrow_udf,
    ceil,
    col,
    get,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
    sequence,
    struct,
    transform,
    when,
)

from castline.functions.arrays import prevent_inlining
from castline.operators.sizing import measure, on_all_cores

# Maximum segment duration. A pause ends a segment earlier.
SEGMENT_SECONDS = 10

_CHUNKS_SCHEMA = "struct<error string, rate int, chunks array<binary>>"


def _split_audio(
    content: bytes | None, chunk_seconds: int
) -> tuple[str | None, int | None, list[bytes]]:
    if not content:
        return "no_audio", None, []
    try:
        reader = wave.open(io.BytesIO(content))
    except (wave.Error, EOFError, RuntimeError):
        return "not_wav", None, []
    channels, sample_width, sample_rate, num_samples, *_ = reader.getparams()
    if (channels, sample_width) != (1, 1) or not 0 < sample_rate < 2**31:
        return "unsupported_format", None, []
    chunks = list(iter(lambda: reader.readframes(chunk_seconds * sample_rate), b""))
    return (
        (None, sample_rate, chunks)
        if sum(map(len, chunks)) == num_samples
        else ("cut_off", None, [])
    )


def split_into_chunks(files: DataFrame, chunk_seconds: int) -> DataFrame:
    """Split each file's content into chunks, returning uri, error, rate, chunk_idx and samples.

    A file with no chunks still produces one row.
    """

    def split_batch(contents: pa.Array) -> pa.Array:
        result_type = pa.struct(
            {"error": pa.string(), "rate": pa.int32(), "chunks": pa.list_(pa.binary())}
        )
        return pa.array(
            [_split_audio(content.as_py(), chunk_seconds) for content in contents],
            result_type,
        )

    audio = files.select(
        "uri",
        arrow_udf(split_batch, _CHUNKS_SCHEMA)
        .asNondeterministic()("content")
        .alias("sound"),
    )
    chunks = posexplode_outer("sound.chunks").alias("chunk_idx", "samples")
    return audio.select("uri", "sound.error", "sound.rate", chunks)


class AcousticModel:
    """A template-matching model built from a table of unit_id, word (null for a pause) and samples.

    The table must be small enough to broadcast.
    """

    def __init__(self, units: DataFrame) -> None:
        measured = measure(units.select("unit_id", "word", "samples"))
        if not measured.is_small:
            raise ValueError(
                f"An acoustic model of {measured.size_bytes} bytes is too large to send to every task"
            )
        table = measured.frame.toArrow().sort_by("unit_id")
        self._words = table["word"].to_pylist() or [None]
        self._sounds = np.array(table["samples"].to_pylist() or [[0]], np.int32)

    def _words_heard(self) -> Column:
        """Return the word of each frame's nearest template by L1 distance, which is robust to audio clicks."""
        words = np.array(self._words, object)
        templates = self._sounds

        def decode_chunk(samples: bytes) -> np.ndarray:
            frame_size = templates.shape[1]
            frames = np.frombuffer(
                samples, np.uint8, len(samples) // frame_size * frame_size
            ).reshape(-1, frame_size)
            distances = sum(
                np.abs(observed[:, None] - expected)
                for observed, expected in zip(frames.T, templates.T)
            )
            return words[distances.argmin(axis=1)]

        def decode_batch(chunks: pa.Array) -> pa.Array:
            return pa.array(
                map(decode_chunk, chunks.to_pylist()), pa.list_(pa.string())
            )

        return arrow_udf(decode_batch, "array<string>").asNondeterministic()("samples")

    def segments(self, chunks: DataFrame) -> DataFrame:
        """Return uri, chunk_idx, seg_idx, start_s, end_s and text for each speech segment.

        Ties between templates go to the lowest unit_id. Chunks are distributed individually across partitions, so a
        long episode is decoded by many tasks in parallel.
        """
        frame_seconds = self._sounds.shape[1] / col("rate")

        def is_speech(frame: Column) -> Column:
            return get("words", frame).isNotNull()

        def is_boundary(frame: Column) -> Column:
            return (is_speech(frame) != is_speech(frame - 1)) | (
                frame % ceil(SEGMENT_SECONDS / frame_seconds) == 0
            )

        def build_segment(start: Column, index: Column) -> Column:
            stop = get("cuts", index + 1)
            text = array_join(
                transform(sequence(start, stop - 1), lambda frame: get("words", frame)),
                " ",
            )
            times = (start * frame_seconds).alias("start_s"), (
                stop * frame_seconds
            ).alias("end_s")
            return when(is_speech(start), struct(*times, text.alias("text")))

        segments = posexplode(
            F.filter(transform("cuts", build_segment), isnotnull)
        ).alias("seg_idx", "segment")
        return (
            on_all_cores(chunks.dropna(subset="samples"))
            .select("uri", "chunk_idx", "rate", self._words_heard().alias("words"))
            .withColumn(
                "cuts",
                prevent_inlining(
                    F.filter(sequence(lit(0), array_size("words")), is_boundary)
                ),
            )
            .select("uri", "chunk_idx", segments)
            .select("uri", "chunk_idx", "seg_idx", "segment.*")
        )
