"""Split a table into contiguous shards of nearly equal byte size.

Rows are range-partitioned and their sizes are summed per partition. A prefix sum over these totals gives each row a
global byte offset, and the byte range is split into equal intervals. Each task processes only its own partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    row_number,
    spark_partition_id,
    struct,
)

from castline.llm.batches import offsets_of, temp_column_name
from castline.operators.sizing import measure
from castline.scratch import materialize
from castline.validation import require_positive_int


def line_bytes(text_column: str = "text") -> Column:
    """Return the UTF-8 byte length of a text plus its trailing separator. Null texts count only the separator."""
    return coalesce(octet_length(text_column), lit(0)).cast("bigint") + 1


def _compute_prefix_sums(sizes: DataFrame) -> tuple[DataFrame, int]:
    """Add each row's global ``byte_offset`` and ``index``, ordered by key and row, and also return the total size."""
    # Range bounds come from sampling. Checkpoint so that the totals and retried tasks all see the same partitions.
    partitioned = materialize(
        sizes.repartitionByRange("key", "row").withColumn("part", spark_partition_id())
    )
    totals = {
        partition_id: sums
        for partition_id, *sums in partitioned.groupBy("part")
        .agg(F.sum("size"), count("*"))
        .collect()
    }
    ordered_totals = [
        totals.get(partition_id, (0, 0))
        for partition_id in range(max(totals, default=0) + 1)
    ]
    byte_offsets, row_offsets = map(offsets_of, zip(*ordered_totals))

    running_window = (
        Window.partitionBy("part")
        .orderBy("key", "row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offset = (
        lit(byte_offsets)[col("part")]
        + F.sum("size").over(running_window)
        - col("size")
    )
    index = lit(row_offsets)[col("part")] + row_number().over(running_window) - 1
    return partitioned.withColumns({"byte_offset": offset, "index": index}), int(
        byte_offsets[-1]
    )


def _assign_shard_positions(sizes: DataFrame, shards: int) -> DataFrame:
    """Add byte_offset, shard and slot."""
    with_offsets, total_bytes = _compute_prefix_sums(sizes)
    doubled_midpoint = (2 * col("byte_offset") + col("size")).cast("decimal(20, 0)")
    shard = least(
        call_function("div", doubled_midpoint * shards, lit(max(1, 2 * total_bytes))),
        lit(shards - 1),
    )
    assignments = materialize(
        with_offsets.select(
            "row", "byte_offset", "index", shard.cast("int").alias("shard")
        )
    )
    shard_starts = measure(
        assignments.groupBy("shard").agg(F.min("index").alias("start"))
    )
    return assignments.join(shard_starts.for_join(), "shard").withColumn(
        "slot", col("index") - col("start")
    )


def assign_shards(
    df: DataFrame, shards: int, size: Column, order: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add a zero-based ``shard``, a ``slot`` (consecutive from 0 within each shard) and a global ``byte_offset``.

    Each row is assigned to the shard containing its midpoint, so a shard deviates from the target size by at most the
    largest row, and may be empty if a row exceeds that target. Nulls sort first, and null or negative sizes count as 0.
    Rows that tie on ``order``, such as duplicates, get consecutive positions in arbitrary order. Empty input yields no
    rows. Other columns are preserved unless they share an output name. They skip the sort and are joined back after it.
    """
    require_positive_int("shards", shards)
    row_id_column = temp_column_name()
    position_column = temp_column_name()
    output_columns = ("byte_offset", "shard", "slot")
    # Row ids also let a heavily skewed key span partitions. The checkpoint keeps the ids stable.
    with_ids = materialize(df.withColumn(row_id_column, monotonically_increasing_id()))
    sizes = with_ids.select(
        struct(*order), row_id_column, greatest(size.cast("bigint"), lit(0))
    ).toDF("key", "row", "size")
    joined = with_ids.join(
        _assign_shard_positions(sizes, shards)
        .select("row", struct(*output_columns))
        .toDF(row_id_column, position_column),
        row_id_column,
    )
    return joined.withColumns(
        {name: col(position_column)[name] for name in output_columns}
    ).drop(row_id_column, position_column)


def write_shards(df: DataFrame, path: str) -> None:
    """Write the result of ``assign_shards`` as Parquet, partitioned into ``shard=N`` directories and sorted by slot.

    Large shards are written by multiple tasks. ``path`` must not already exist.
    """
    df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
