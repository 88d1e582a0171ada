"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker 1989).

Each source is a queue of documents, randomly reordered for every pass. A document's virtual finish time is its source's
cumulative word count, including the document, divided by the source's target. Sorting by that time interleaves the
sources so that every prefix of the mix has the target proportions, and the mix is truncated at the budget.
Both running sums use range partitions, so a source that holds most of the corpus is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
)

from castline.llm.batches import temp_column_name
from castline.operators.ordered import in_order, number_rows, sum_before
from castline.operators.sizing import SizedFrame, measure
from castline.scratch import materialize
from castline.validation import require_between, require_positive_int

# Takes one row per source, with the columns source and source_size, and adds a weight column.
Weighting = Callable[[DataFrame], DataFrame]


def word_count(text: str = "text") -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return coalesce(regexp_count(text, lit(r"[^\x20\x09-\x0D]+")), lit(0)).cast(
        "bigint"
    )


def named_weights(
    weights: Mapping[str | None, float], others: float = 0.0
) -> Weighting:
    """Assign weights by source name, defaulting to ``others``. The key None matches the null source."""
    weight = when(lit(False), 0.0)
    for name, value in weights.items():
        weight = weight.when(col("source").eqNullSafe(name), float(value))
    return lambda sources: sources.withColumn("weight", weight.otherwise(float(others)))


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources in code point order, with the null source last."""
    weight = lit([float(value) for value in weights])[
        (col("place") % len(weights)).cast("int")
    ]
    order = [col("source").asc_nulls_last()]
    return (
        lambda sources: number_rows(sources, [], order, "place", start=0)
        .withColumn("weight", weight)
        .drop("place")
    )


def _allocate_budget(sources: DataFrame, budget: float, max_passes: int) -> DataFrame:
    """Allocate the budget by weight, capping each source at ``max_passes`` passes and redistributing the excess."""
    weight = greatest("weight", lit(0.0))
    capacity = col("source_size") * max_passes
    scale, previous_num_capped = 0.0, -1
    while True:
        is_capped = weight * scale > capacity
        num_capped, capped_total, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, capacity)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == previous_num_capped or not uncapped_weight:
            return sources.select(
                "source", "source_size", least(weight * scale, capacity).alias("target")
            )
        scale = max(scale, (budget - (capped_total or 0)) / uncapped_weight)
        previous_num_capped = num_capped


@dataclass(frozen=True)
class Mix:
    """A planned mix. ``schedule`` has one row per document occurrence, with its pass and starting word offset."""

    docs: DataFrame
    key: Column
    documents: DataFrame
    schedule: SizedFrame

    def usage(self) -> DataFrame:
        """Return one row per document: id, source, size, source_size, target (per source), copies and taken (words)."""
        copy_counts = self.schedule.frame.groupBy("document").agg(
            count("*").alias("copies")
        )
        with_counts = self.documents.join(copy_counts, "document", "left").fillna(
            {"copies": 0}
        )
        words_used = (col("copies") * col("document.size")).alias("taken")
        return with_counts.select(
            "document.*", "source_size", "target", "copies", words_used
        ).drop("text_hash")

    def rows(self) -> DataFrame:
        """Return one input row per occurrence, with a zero-based ``mix_pass`` and ``mix_offset``, the training order."""
        join_key = temp_column_name()
        mix_column = temp_column_name()
        mix_struct = struct("mix_pass", "mix_offset").alias(mix_column)
        schedule = self.schedule.for_join(
            self.schedule.frame.select(col("document").alias(join_key), mix_struct)
        )
        joined = (
            self.docs.withColumn(join_key, self.key)
            .dropDuplicates([join_key])
            .join(schedule, join_key)
        )
        return joined.withColumns(
            {name: col(mix_column)[name] for name in ("mix_pass", "mix_offset")}
        ).drop(join_key, mix_column)


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    size: Column,
    *,
    budget_share: float = 1.0,
    max_passes: int = 1,
    seed: int = 0,
    id_column: str = "doc_id",
    source: str = "source",
    text: str | None = "text",
) -> Mix:
    """Plan a mix of ``budget_share`` times the total size, using each document at most ``max_passes`` times.

    No text is shuffled. Documents are never split, so a source may fall short of its target by less than one document.
    Null is treated as a separate source, and documents of size 0 or null are never selected. Rows are deduplicated by
    id, source, size and text; different texts are different documents even with a null or duplicate id.
    Use ``text=None`` for tables without a text column. Ties in finish time are broken by hash, so the mix is
    deterministic for a given input and seed. Empty input gives an empty mix. Other columns are ignored.
    """
    require_between("budget_share", budget_share, 0, float("inf"))
    require_positive_int("max_passes", max_passes)
    clamped_size = greatest(size.cast("bigint"), lit(0)).alias("size")
    text_hash = (xxhash64(text) if text else lit(0)).alias("text_hash")
    key = struct(
        col(id_column).alias("id"), col(source).alias("source"), clamped_size, text_hash
    )
    doc_keys = materialize(docs.select(key.alias("document")).distinct())
    doc_size = col("document.size")

    totals = materialize(
        doc_keys.groupBy("document.source").agg(F.sum(doc_size).alias("source_size"))
    )
    budget = budget_share * (totals.agg(F.sum("source_size")).first()[0] or 0)
    # Wrap the source in a struct to get a null-safe join and grouping key.
    targets = _allocate_budget(
        materialize(weighting(totals)), budget, max_passes
    ).withColumn("queue", struct("source"))
    queued = doc_keys.withColumn("queue", struct("document.source"))
    documents = queued.join(measure(targets.drop("source")).for_join(), "queue")

    num_passes = least(
        floor(col("target") / col("source_size")) + 1, lit(max_passes)
    ).cast("int")
    occurrences = (
        documents.filter((doc_size > 0) & (col("target") > 0))
        .withColumn(
            "mix_pass", explode(when(doc_size > 0, sequence(lit(0), num_passes - 1)))
        )
        .withColumn("draw", xxhash64("document", "mix_pass", lit(seed)))
    )
    cumulative = (
        in_order(occurrences, ["queue"], ["mix_pass", "draw", "document"])
        .with_running(served=sum_before(doc_size))
        .rows
    )
    finish_time = ((col("served") + doc_size) / col("target")).alias("finish")
    with_finish = materialize(
        cumulative.select("document", "mix_pass", "draw", finish_time)
    )
    schedule = (
        in_order(with_finish, [], ["finish", "draw", "document"])
        .with_running(mix_offset=sum_before(doc_size))
        .rows
    )
    within_budget = schedule.filter(col("mix_offset") + doc_size <= budget).select(
        "document", "mix_pass", "mix_offset"
    )
    return Mix(docs, key, documents, measure(within_budget))
