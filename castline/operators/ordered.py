"""Order-dependent operators that handle skew by spreading large groups across tasks.

A plain window sorts each group in a single task. Here rows are first range-partitioned by the
sort order into roughly equal partitions, so a hot key spans many of them. Windows run within each
partition, and one summary row per partition carries running totals across partition boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from castline.scratch import materialize
from castline.validation import require_positive_int

SortOrder = Sequence[Column | str]

_SLICE = "_slice"
_GLOBAL_GROUP = "_only_group"
_COPY = "_copy"
_TOP_N_SALT_BUCKETS = 256


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    limit: int,
    rank_col: str = "position",
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their 1-based position in ``rank_col``.

    For limits up to ``windowGroupLimitThreshold``, Spark applies the group limit before the shuffle.
    For larger limits, a salted first pass prunes each group instead.
    """
    require_positive_int("limit", limit)

    def take_top_n(input_df: DataFrame, *group_cols: Column | str) -> DataFrame:
        ranked = input_df.withColumn(
            rank_col, row_number().over(Window.partitionBy(*group_cols).orderBy(*order))
        )
        return ranked.filter(col(rank_col) <= limit)

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_n(df, *keys, pmod(xxhash64(*df.columns), _TOP_N_SALT_BUCKETS))
    return take_top_n(df, *keys)


def deduplicate_and_sort(
    df: DataFrame, order: Sequence[str], num_partitions: int
) -> DataFrame:
    """Return the distinct rows, sorted by ``order`` across ``num_partitions`` roughly equal range partitions.

    Duplicates land in the same partition, so one shuffle and one sort handle both ordering and deduplication.
    ``df`` is evaluated twice, first to sample the range boundaries, so it should cost little more than a scan.
    """
    dedup_window = Window.partitionBy(*order, *df.drop(*order).columns).orderBy(*order)
    partitioned = df.repartitionByRange(num_partitions, *order)
    return (
        partitioned.withColumn(_COPY, row_number().over(dedup_window))
        .filter(col(_COPY) == 1)
        .drop(_COPY)
    )


@dataclass(frozen=True)
class Running:
    """A running aggregate over a group's preceding rows, with a function to merge two partial results."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def sum_before(value: Column) -> Running:
    """Define a running sum over preceding rows (0 for the first row)."""
    return Running(
        value,
        F.sum,
        lambda left, right: coalesce(left, lit(0)) + coalesce(right, lit(0)),
    )


def min_before(value: Column) -> Running:
    """Define a running minimum over preceding rows (null for the first row)."""
    return Running(value, F.min, least)


def max_before(value: Column) -> Running:
    """Define a running maximum over preceding rows (null for the first row)."""
    return Running(value, F.max, greatest)


@dataclass(frozen=True)
class OrderedRows:
    """Range-partitioned rows with a total order within each group. Create instances with ``in_order``."""

    sliced: DataFrame
    keys: Sequence[str]
    order: SortOrder

    @property
    def rows(self) -> DataFrame:
        return self.sliced.drop(_SLICE, _GLOBAL_GROUP)

    def with_column(self, name: str, value: Column) -> OrderedRows:
        return replace(self, sliced=self.sliced.withColumn(name, value))

    def with_running(self, **aggs: Running) -> OrderedRows:
        """Add one column per running aggregate."""
        group_cols = [_SLICE, *self.keys]
        frame_bounds = (Window.unboundedPreceding, -1)
        row_window = (
            Window.partitionBy(*group_cols)
            .orderBy(*self.order)
            .rowsBetween(*frame_bounds)
        )
        partition_window = (
            Window.partitionBy(*self.keys).orderBy(_SLICE).rowsBetween(*frame_bounds)
        )
        carry_cols = {name: f"_carried_{name}" for name in aggs}

        # Only a partition's first group can continue from an earlier one, so this has at most one row per partition.
        carryover = (
            self.sliced.groupBy(*group_cols)
            .agg(*(agg.aggregate(agg.value).alias(name) for name, agg in aggs.items()))
            .select(
                *group_cols,
                count("*").over(partition_window).alias("_earlier_slices"),
                *(
                    agg.aggregate(col(n)).over(partition_window).alias(carry_cols[n])
                    for n, agg in aggs.items()
                ),
            )
            .filter(col("_earlier_slices") > 0)
            .drop("_earlier_slices")
        )
        partial_aggs = {
            name: agg.aggregate(agg.value).over(row_window)
            for name, agg in aggs.items()
        }
        final_aggs = {
            name: agg.combine(col(name), col(carry_cols[name]))
            for name, agg in aggs.items()
        }
        joined = self.sliced.withColumns(partial_aggs).join(
            broadcast(carryover), group_cols, "left"
        )
        return replace(
            self, sliced=joined.withColumns(final_aggs).drop(*carry_cols.values())
        )


def in_order(df: DataFrame, keys: Sequence[str], order: SortOrder) -> OrderedRows:
    """Range-partition ``df`` for running aggregates. Keys must not be null, and the order must have no ties.

    Range boundaries come from sampling, so the result is checkpointed to keep partitions stable across task retries.
    """
    partitioned = df.repartitionByRange(*keys, *order).withColumn(
        _SLICE, spark_partition_id()
    )
    if not keys:
        partitioned = partitioned.withColumn(_GLOBAL_GROUP, lit(0))
        keys = [_GLOBAL_GROUP]
    return OrderedRows(materialize(partitioned), keys, order)


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    output_col: str,
    start: int = 1,
) -> DataFrame:
    """Assign consecutive row numbers from ``start`` within each group, or globally if ``keys`` is empty."""
    counted = in_order(df, keys, order).with_running(**{output_col: sum_before(lit(1))})
    return counted.rows.withColumn(output_col, col(output_col) + start)


def find_consecutive_runs(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per maximal run of equal ``value_col`` values in each group, taken in ascending ``order``.

    The output has the keys, the value, run_no (1-based), run_length, and three structs of the order columns:
    ``first`` and ``last`` for the run's first and last rows, and ``next`` for the following row, if any.
    """
    sort_key = struct(*order)
    previous = col("_previous")
    is_run_start = previous.isNull() | ~previous[value_col].eqNullSafe(col(value_col))
    numbered = (
        in_order(df.select(*keys, *order, value_col), keys, order)
        .with_running(_previous=max_before(struct(*order, value_col)))
        .with_column("_opens", is_run_start.cast("int"))
        .with_running(_runs_before=sum_before(col("_opens")))
        .rows
    )
    # Also emit each run's first row under the previous run to populate that run's ``next`` column.
    run_no = col("_runs_before") + col("_opens")
    target_runs = when(
        is_run_start & previous.isNotNull(), array(run_no, run_no - 1)
    ).otherwise(array(run_no))
    is_member = col("run_no") == run_no
    return (
        numbered.withColumn("run_no", explode(target_runs))
        .groupBy(*keys, "run_no")
        .agg(
            F.max(when(is_member, col(value_col))).alias(value_col),
            count_if(is_member).alias("run_length"),
            F.min(sort_key).alias("first"),
            F.max(when(is_member, sort_key)).alias("last"),
            F.max(when(~is_member, sort_key)).alias("next"),
        )
    )
