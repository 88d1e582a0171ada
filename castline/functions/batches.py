"""Helpers for processing Arrow batches."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 1024 * 1024
_SLICE_BYTES = 2 * 1024 * 1024


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Lower the session's Arrow batch size limit unless it is already configured, and return ``df`` unchanged.

    By default, Spark sends Python up to 64 MiB per batch, and both the JVM and the Python worker hold several
    off-heap copies of it.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return df


def in_slices(values: pa.Array, func: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """Apply ``func`` to slices of a few megabytes to keep intermediate arrays small, then release unused memory."""
    slice_rows = max(1, len(values) * _SLICE_BYTES // max(1, values.nbytes))
    result = pa.concat_arrays(
        [
            func(values.slice(start, slice_rows))
            for start in range(0, max(1, len(values)), slice_rows)
        ]
    )
    pa.default_memory_pool().release_unused()
    return result


def group_into_lists(
    elements: pa.Array, parent_indices: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group ``elements`` into ``num_lists`` lists. The input must already be sorted by ``parent_indices``."""
    return pa.ListArray.from_arrays(
        parent_indices.searchsorted(np.arange(num_lists + 1)).astype(np.int32), elements
    )
