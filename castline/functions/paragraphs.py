"""Group transcript segments into paragraphs.

Each paragraph's end depends on its start, and Spark can only evaluate such a fold element by element in
interpreted mode. Cumulative text lengths reduce it to a binary search, which runs here on whole Arrow batches.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from castline.functions.batches import in_slices, group_into_lists
from castline.functions.timecodes import CLOCK_UNITS, SEGMENT_LINE_PATTERN
from castline.validation import require_between, require_one_of, require_positive_int

# A paragraph ends when the pause between segments or its text length exceeds these limits.
MAX_PAUSE_SECONDS = 6.5
MAX_PARAGRAPH_CHARS = 1400


def _parse_timecodes(timecodes: pa.Array, unit: str) -> np.ndarray:
    hours, minutes, seconds = (
        pc.split_pattern(timecodes, ":")
        .flatten()
        .cast(pa.float64())
        .to_numpy()
        .reshape(-1, 3)
        .T
    )
    if unit == "digits":
        return (hours * 10_000 + minutes * 100 + seconds) / 100
    return hours * 3600 + minutes * 60 + seconds


def _parse_segments(
    bodies: pa.Array, clock_unit: str
) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
    """Return the file index, start time, end time and text of each segment line."""
    lines = pc.split_pattern(pc.replace_substring(bodies, "\r", "\n"), "\n")
    is_segment = pc.match_substring_regex(lines.flatten(), SEGMENT_LINE_PATTERN)
    fields = pc.split_pattern(lines.flatten().filter(is_segment), " ", max_splits=3)
    start, end = (
        _parse_timecodes(
            pc.ascii_trim(pc.list_element(fields, index), "[]"), clock_unit
        )
        for index in (0, 2)
    )
    file_indices = pc.list_parent_indices(lines).filter(is_segment).to_numpy()
    return (
        file_indices,
        start,
        end,
        pc.ascii_trim_whitespace(pc.list_element(fields, 3)),
    )


def _paragraph_boundaries(
    lengths: np.ndarray, is_forced_break: np.ndarray, max_chars: int
) -> np.ndarray:
    """Return the index of each paragraph's first segment, followed by the total segment count."""
    count = len(lengths)
    offsets = np.concatenate([[0], np.cumsum(lengths + 1)])
    next_length_break = offsets.searchsorted(offsets[:-1] + 1 + max_chars, "right")
    next_forced_break = np.append(np.flatnonzero(is_forced_break), count)[
        np.cumsum(is_forced_break)
    ]
    next_break = np.minimum(next_length_break, next_forced_break)
    bounds = [0]
    while bounds[-1] < count:
        bounds.append(next_break[bounds[-1]])
    return np.array(bounds, np.int32)


def _build_paragraphs_batch(
    bodies: pa.Array, max_pause: float, max_chars: int, clock_unit: str
) -> pa.ListArray:
    file_indices, start, end, texts = _parse_segments(bodies, clock_unit)
    is_file_start = np.diff(file_indices, prepend=-1) > 0
    follows_pause = start - np.roll(end, 1) > max_pause
    bounds = _paragraph_boundaries(
        pc.utf8_length(texts).to_numpy() + is_file_start,
        is_file_start | follows_pause,
        max_chars,
    )
    first, last = bounds[:-1], bounds[1:] - 1
    joined = pc.binary_join(pa.ListArray.from_arrays(bounds, texts), " ")
    is_file_end = np.roll(is_file_start, -1)[last]
    keep_mask = (
        ~is_file_end | is_file_start[first] | (pc.binary_length(joined).to_numpy() > 0)
    )
    paragraphs = pa.record_batch(
        {
            "start_s": start[first],
            "end_s": end[last],
            "text": pc.ascii_trim(joined, " "),
        }
    )
    return group_into_lists(
        paragraphs.filter(keep_mask).to_struct_array(),
        file_indices[first][keep_mask],
        len(bodies),
    )


def build_paragraphs(
    body: Column,
    max_pause: float = MAX_PAUSE_SECONDS,
    max_chars: int = MAX_PARAGRAPH_CHARS,
    clock_unit: str = "seconds",
) -> Column:
    """Return a transcript's paragraphs as an array of (start_s, end_s, text) structs.

    A new paragraph starts after a pause longer than ``max_pause`` or once the current one exceeds ``max_chars``.
    A file's first paragraph counts one extra leading space. Its last is dropped if empty, unless it is also the first.
    """
    require_between("max_pause", max_pause, 0, float("inf"))
    require_positive_int("max_chars", max_chars)
    require_one_of("clock_unit", clock_unit, CLOCK_UNITS)

    def process_batch(bodies: pa.Array) -> pa.Array:
        return in_slices(
            bodies,
            lambda chunk: _build_paragraphs_batch(
                chunk, max_pause, max_chars, clock_unit
            ),
        )

    return arrow_udf(
        process_batch, "array<struct<start_s double, end_s double, text string>>"
    ).asNondeterministic()(body)
