"""Running NumPy and Arrow code inside tasks, on a few megabytes of rows at a time."""

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from castline.functions.batches import limit_arrow_batch_size

SLICE_BYTES = 2560 * 1024
_ROW_BYTES = 256
_ELEMENT_BYTES = 4

# Takes one Arrow array per input column and gives one sequence of the same length per output column.
SliceFunction = Callable[..., Sequence]


def slice_by_bytes(values: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    """Cut an array of texts or lists into stretches of about ``limit`` bytes. No value is split."""
    if pa.types.is_nested(values.type):
        sizes = (
            pc.list_value_length(values).fill_null(0).to_numpy().astype(np.int64)
            * _ELEMENT_BYTES
        )
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    stretch = offsets_of(sizes + _ROW_BYTES)[:-1] // limit
    starts = np.flatnonzero(np.diff(stretch, prepend=-1)).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(values)])]


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive stretches starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def temp_column_name() -> str:
    """A name for a working column that no input column has."""
    return f"_{uuid.uuid4().hex}"


def text_or_empty(name: str) -> Column:
    """The text as Python can read it: null becomes empty, and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit("")))


def add_columns(
    rows: DataFrame,
    inputs: Sequence[Column],
    schema: str,
    start: Callable[[], SliceFunction],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns of ``schema``, replacing those of the same name. Only ``inputs`` leave the JVM.

    Each task calls ``start`` once and applies the function it returns to slices, which are sized by the first input.
    """
    outputs = StructType.fromDDL(schema)
    fields = list(to_arrow_type(outputs))

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        function = None
        for batch in batches:
            function = function or start()
            columns = batch.flatten()
            for stretch in slice_by_bytes(columns[0], slice_bytes):
                results = function(*(column[stretch] for column in columns))
                arrays = [
                    pa.array(result, field.type)
                    for result, field in zip(results, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)
            pa.default_memory_pool().release_unused()

    # Without this mark the optimizer would run the function once more for a filter on its result.
    once = arrow_udf(compute, outputs).asNondeterministic()
    packed = temp_column_name()
    arguments = struct(
        *(column.alias(f"input{number}") for number, column in enumerate(inputs))
    )
    unpacked = {name: col(packed)[name] for name in outputs.names}
    return (
        limit_arrow_batch_size(rows)
        .withColumn(packed, once(arguments))
        .withColumns(unpacked)
        .drop(packed)
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of some texts without nulls, and the offsets that delimit each text."""
    values = values.cast(pa.large_binary())
    _, bounds, data = values.buffers()
    offsets = np.frombuffer(bounds, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )
